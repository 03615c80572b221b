"""Exact deduplication using deterministic block IDs. No Python code runs on executors.

Implements the doubling algorithm of Karp, Miller and Rosenberg (STOC 1972). Texts are split into
fixed-size blocks, which are sorted and assigned an integer ID from their rank (a "name" in the
paper and in the `name` column). Adjacent IDs are paired and ranked the same way until each text has
a single ID. Hashes are used only for partitioning; IDs come from comparing the values, so two texts
share an ID only if they are equal.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    rank,
    regexp_extract_all,
    row_number,
    sha2,
    sqrt,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.rows import select_id_and_text
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import MaterializeFn, materialize, workspace

_BUCKETS = 1 << 24
# Salt at most this many of the largest buckets. No other bucket can hold over 0.01% of the rows.
_MAX_SPLIT_BUCKETS = 10_000


def find_exact_duplicates(
    docs: DataFrame,
    *,
    fold_case: bool = True,
    block_chars: int = 2048,
    split_above: int = 256,
) -> DataFrame:
    """Group identical texts and mark the document with the largest ID in each group as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and, for manifests, the `text_sha256` of the
    compared text. With `fold_case`, ASCII letters are compared case-insensitively; no other
    normalisation is applied. Null and empty texts are treated as equal. Rows with the same ID and
    equal texts count as one document and produce one row; rows that share only an ID are distinct
    documents. Null IDs rank lowest. Empty input produces an empty result.

    Texts are shuffled once; each later pass shuffles only block IDs and halves their number. To
    limit skew, long texts are distributed by block, and values with more than `split_above` rows
    are salted across tasks.
    """
    text = _lowercase_ascii(col("text")) if fold_case else col("text")
    texts = select_id_and_text(docs).withColumn("text", text)
    with workspace(docs.sparkSession) as materialize_fn:
        text_ids_df = materialize(
            _assign_text_ids(texts, block_chars, split_above, materialize_fn)
        )
    groups_df = text_ids_df.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    joined_df = lookup_join(text_ids_df, groups_df, ["identity"])
    digest = lower(F.hex("digest")).alias("text_sha256")
    return joined_df.select("doc_id", "keep_id", "group_size", is_kept, digest)


def _lowercase_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster `lower` when the text is all ASCII."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _assign_text_ids(
    texts: DataFrame, block_chars: int, split_above: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Assign each document an `identity`: the level at which it reduces to one ID, and that ID."""
    # The digest only distinguishes rows that share a doc_id. It is not used to detect duplicates.
    doc_key = struct("doc_id", unhex(sha2("text", 256)).alias("digest"))
    num_blocks = greatest(ceil(length("text") / block_chars), lit(1))
    blocks = regexp_extract_all("text", lit(f"(?s).{{1,{block_chars}}}"), 0)
    max_blocks_obs = Observation()
    values_df = materialize_fn(
        texts.select(doc_key.alias("document"), num_blocks.alias("places"), "text")
        .select("document", "places", posexplode_outer(blocks).alias("place", "value"))
        .fillna({"place": 0, "value": ""})
        .observe(max_blocks_obs, F.max("places").alias("places"))
    )

    resolved_dfs = []
    for level in range(((max_blocks_obs.get["places"] or 1) - 1).bit_length() + 1):
        value_ids_df = _assign_value_ids(values_df, split_above, materialize_fn)
        identity = struct(lit(level).alias("level"), "name").alias("identity")
        resolved_dfs.append(
            value_ids_df.filter("places = 1").select("document.*", identity)
        )
        values_df = _pair_adjacent_ids(value_ids_df.filter("places > 1"))
    return reduce(DataFrame.union, resolved_dfs).distinct()


def _pair_adjacent_ids(named: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into one value, padding an unpaired last ID with null."""
    pair_ids = (
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return named.groupBy(
        "document",
        expr("(places + 1) DIV 2").alias("places"),
        expr("place DIV 2").alias("place"),
    ).agg(array(*pair_ids).alias("value"))


def _assign_value_ids(
    values_df: DataFrame, split_above: int, materialize_fn: MaterializeFn
) -> DataFrame:
    """Replace each `value` with an ID (`name`) built from its hash bucket and rank in that bucket.

    A skewed bucket of n rows is salted into sqrt(n) sub-buckets (`lane`), which are sorted
    separately. Only the first row of each value in each sub-bucket is shuffled again to map the
    sub-bucket ranks to bucket-wide ranks.
    """
    bucketed_df = values_df.withColumn("bucket", pmod(xxhash64("value"), lit(_BUCKETS)))
    skewed_buckets_df = (
        bucketed_df.groupBy("bucket")
        .count()
        .filter(col("count") > split_above)
        .orderBy(desc("count"), "bucket")
        .limit(_MAX_SPLIT_BUCKETS)
    )
    salt = pmod(xxhash64("document", "place"), ceil(sqrt("count")))
    salted_window = Window.partitionBy("bucket", "lane").orderBy("value")
    is_salted = col("lane").isNotNull()
    is_first = row_number().over(salted_window) == rank().over(salted_window)
    ranked_df = materialize_fn(
        bucketed_df.join(broadcast(skewed_buckets_df), "bucket", "left")
        .withColumn("lane", salt)
        .select(
            *("document", "places", "place", "bucket", "lane"),
            dense_rank().over(salted_window).alias("rank"),
            when(is_salted & is_first, col("value")).alias("value"),
        )
    )

    def with_value_id(df: DataFrame, rank_col: str) -> DataFrame:
        value_id = col(rank_col).cast("long") * _BUCKETS + col("bucket")
        return df.select("document", "places", "place", value_id.alias("name"))

    bucket_rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value"))
    join_keys = ["bucket", "lane", "rank"]
    rank_map_df = ranked_df.filter("value IS NOT NULL").select(
        *join_keys, bucket_rank.alias("merged_rank")
    )
    return with_value_id(ranked_df.filter(~is_salted), "rank").union(
        with_value_id(
            ranked_df.filter(is_salted).join(rank_map_df, join_keys), "merged_rank"
        )
    )
