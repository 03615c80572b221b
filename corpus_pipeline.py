"""From raw documents to a mixed, sharded training corpus.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import filter_by_language, train_language_filter
from tillhouse.llm.mixing import apply_mixture, build_mixture_plan
from tillhouse.llm.queries import (
    MAX_BIT_DISTANCE,
    SHARDS,
    SHINGLE_WORDS,
    read_table,
    source_weights,
)
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.llm.simhash import keep_one_per_group, find_near_duplicates
from tillhouse.session import build_session, apply_runtime_defaults
from tillhouse.storage.scratch import materialize, workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language filter on the `lang` labels and drop documents in unknown languages.

    Null texts and texts without letters are dropped. Rows with a null `lang` are classified like
    any other. If no row is labeled, no language is learned and every text with a letter is kept.
    """
    apply_runtime_defaults(spark)
    return filter_by_language(docs, train_language_filter(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, with the lowest ID. Blank and null texts form one group."""
    apply_runtime_defaults(spark)
    groups = find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    return keep_one_per_group(docs, groups)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy benchmark match. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their ID.

    A null source is treated as a separate source. Texts without words are dropped.
    """
    apply_runtime_defaults(spark)
    return apply_mixture(docs, build_mixture_plan(docs, source_weights()))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Copies of a document share a shard but get distinct slots."""
    apply_runtime_defaults(spark)
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, storing each one's result in `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
