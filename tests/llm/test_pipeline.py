"""Stage-level and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_random_text
from tests.support import make_df, collect_rows
from tillhouse.storage.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = generate_random_text(rng, 30)
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, benchmark_text)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean_rows = [
        (
            n,
            generate_random_text(rng, 400),
            "xx" if n else None,
            ["a", "b", None][n % 3],
        )
        for n in range(30)
    ]
    rejected_rows = [
        (40, None, "xx", "a"),
        (41, "1 2 3", "xx", "a"),
        (42, "другой язык", None, "a"),
    ]
    duplicate_rows = [clean_rows[1], (50, clean_rows[2][1].upper(), "xx", "b")]
    contaminated_row = (
        60,
        f"{generate_random_text(rng, 300)} {benchmark_text}",
        "xx",
        "b",
    )

    docs = input_df = documents(
        spark, [*clean_rows, *rejected_rows, *duplicate_rows, contaminated_row]
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_rows(docs, "doc_id")]

    assert ids_by_stage["language_id"] == sorted([*range(30), 1, 50, 60])
    assert ids_by_stage["near_dedup"] == [*range(30), 60]
    assert ids_by_stage["decontamination"] == [*range(30)]
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert Counter(collect_rows(docs, "source")) == {("a",): 5, ("b",): 10, (None,): 15}
    assert len(set(collect_rows(docs, "shard", "slot"))) == 30


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_empty_input_and_null_rows(spark, data_root, name, stage):
    sf_dir = str(data_root / "sf0.001")
    assert collect_rows(stage(spark, documents(spark, []), sf_dir)) == []
    expected_count = {"language_id": 0, "near_dedup": 1, "mixing": 0}.get(name, 2)
    assert (
        len(collect_rows(stage(spark, documents(spark, [(None,), (None,)]), sf_dir)))
        == expected_count
    )


def test_runs_end_to_end_on_sample_data(spark, data_root):
    result_df = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert (
        len(set(collect_rows(result_df, "text")))
        == len(set(collect_rows(result_df, "doc_id")))
        > 0
    )
