"""Test token counts and their cache against the underlying tokenizer libraries."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lower

from tests.llm.corpus import documents, documents_from_texts, edge_case_texts
from tests.support import collect_rows, stop_before_publishing
from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens, read_tokenizer


def get_vocabulary_path(file_name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))


def read_cached_digests(spark, cache_dir: Path) -> list[bytes]:
    return [
        row[0]
        for row in collect_rows(
            spark.read.parquet(str(cache_dir), recursiveFileLookup=True)
        )
    ]


@pytest.fixture(scope="module")
def pieces(spark):
    return read_tokenizer(spark, get_vocabulary_path(queries.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def encode(pieces):
    return sentencepiece.SentencePieceProcessor(model_proto=pieces.content).encode


def test_sample_counts_match_sentencepiece(spark, data_root, encode):
    data_dir = data_root / "sf0.01"
    rows = collect_rows(pq.read_table(data_dir / "documents.parquet"), "doc_id", "text")
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows
    ]
    counts_df = queries.document_token_counts(spark, str(data_dir))
    assert collect_rows(counts_df) == [(*row, row[2] > 4096) for row in expected_counts]


def test_per_word_counting_matches_full_text_encoding(pieces, encode):
    rng = random.Random(1)
    token_counter = pieces.counter()
    fragments = [*"   \n\t\r▁_.,é1ﬁ日😀́ \x00", "the", "ing", "<s>", "</s>", " " * 20]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert token_counter(text) == len(encode(text)), repr(text)


def test_handles_edge_case_and_duplicate_rows(spark, tmp_path, pieces, encode):
    rows = [
        (None, "a b"),
        *enumerate(edge_case_texts()),
        (9, "a"),
        (9, "a"),
        (9, "a b c"),
    ]
    counts_df = count_tokens(documents(spark, rows), pieces, str(tmp_path))
    assert collect_rows(counts_df) == [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert len(read_cached_digests(spark, tmp_path)) == len(
        {text or "" for _, text in rows}
    )


def test_appends_only_distinct_cache_misses(spark, tmp_path, pieces):
    count_tokens(
        documents_from_texts(spark, ["one", "two", "one"]), pieces, str(tmp_path)
    )
    second_batch_df = documents_from_texts(spark, ["TWO", "Three", "three"])
    with stop_before_publishing("counts-"):
        count_tokens(second_batch_df, pieces, str(tmp_path), normalise=lower)
    for _ in range(2):
        counts_df = count_tokens(
            second_batch_df, pieces, str(tmp_path), normalise=lower
        )
        assert collect_rows(counts_df, "n_tokens") == [(1,)] * 3
    expected = sorted(sha256(text).digest() for text in (b"one", b"two", b"three"))
    assert read_cached_digests(spark, tmp_path) == expected


def test_cache_is_isolated_per_tokenizer(spark, tmp_path, pieces):
    text = "Wörter <|endoftext|> 12345"
    bpe_path = get_vocabulary_path("byte_bpe_50k.json")
    sentencepiece_count, bpe_count = (
        count_tokens(
            documents_from_texts(spark, [text]), tokenizer, str(tmp_path)
        ).first()["n_tokens"]
        for tokenizer in (pieces, read_tokenizer(spark, bpe_path))
    )
    expected = tokenizers.Tokenizer.from_file(bpe_path).encode(
        text, add_special_tokens=False
    )
    assert sentencepiece_count != bpe_count == len(expected)


def test_empty_input(spark, tmp_path, pieces):
    assert collect_rows(count_tokens(documents(spark, []), pieces, str(tmp_path))) == []
