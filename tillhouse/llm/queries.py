"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    row_number,
)

from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.language import identify_language, train_language_filter
from tillhouse.llm.lm_scoring import cross_entropy_difference
from tillhouse.llm.mixing import build_mixture_plan
from tillhouse.llm.sharding import assign_shards, shard_of
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.token_counts import count_tokens, read_tokenizer
from tillhouse.llm.toxicity import train_toxicity_model, score_toxicity
from tillhouse.session import apply_runtime_defaults
from tillhouse.storage.scratch import new_scratch_path

SHARDS = 16
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
CONTEXT_TOKENS = 4096
VOCABULARY_FILE = "piece_bpe_32k.model"

# DuckDB reference query for `exact_duplicate_groups`, used by the tests.
EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents)
WINDOW same AS (PARTITION BY folded)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as `documents`, `labels` or `benchmark`."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def source_weights() -> Column:
    """Assign the weights 1, 2, 3, 1, 2, … to the sources in code-point order, nulls last."""
    return (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % 3 + 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(2, of=4)
    model = train_language_filter(docs.filter(~is_held_out))
    return identify_language(docs, model).select(
        "doc_id", is_held_out, "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` 20% from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    terms = array_join("terms", " ").alias("terms")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", predicted, terms
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the highest id with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources at constant corpus size, with each document's sampled words in `taken`."""
    plan = build_mixture_plan(
        read_table(spark, data_dir, "documents"), source_weights()
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def quality_loss_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower is closer to the high-quality set."""
    high_quality_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), high_quality_df
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    By default the vocabulary is read from the local directory named by the TOKENIZER_DIR
    environment variable, and the cache starts empty.
    """
    if vocabulary is None:
        vocabulary = (
            f"file://{Path(os.environ['TOKENIZER_DIR'], VOCABULARY_FILE).resolve()}"
        )
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(spark, vocabulary),
        cache or new_scratch_path(spark, "token-counts"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination, with the leak count and the items and positions as JSON."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.selectExpr(
        "doc_id", "contaminated", "size(leaks) AS n_leaks", "to_json(leaks) AS leaks"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(manifest_df, SHARDS, ties=["text_crc32"])
    return sharded_df.withColumn("grown_shard", shard_of("doc_id", SHARDS + 1))


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
