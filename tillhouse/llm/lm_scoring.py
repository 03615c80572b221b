"""Data selection by cross-entropy difference (Moore and Lewis, ACL 2010).

Two n-gram models with the same vocabulary, order and smoothing are built from exact counts: one on
the target documents and one on the whole corpus. The count tables and vocabulary grow with the
corpus, so they are never collected to the driver. Texts are grouped into blocks of a few megabytes,
and words are mapped to IDs with a join. Each block sends its distinct n-grams and local counts
through a butterfly network, which returns their corpus-wide counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import split_record_batches
from tillhouse.llm.butterfly import (
    REQUEST_COLUMNS,
    ButterflyNetwork,
    distinct_keys,
    pack_integers,
    unpack_integers,
)
from tillhouse.llm.rows import select_id_and_text
from tillhouse.session import short_lived_shuffles
from tillhouse.storage.scratch import MaterializeFn, materialize, workspace

# ID 0 is reserved for zero-padding lower-order n-gram keys. Word IDs start after the pad tokens.
_UNKNOWN, _END, _FIRST_PAD = 1, 2, 3


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 1000.0,
    block_bytes: int = 2 << 20,
    shard_ngrams: int = 2_000_000,
    max_fan_out: int = 512,
) -> DataFrame:
    """Score each row by its similarity to the documents whose `doc_id` is in `target_ids`.

    Returns `doc_id`, `n_tokens`, `target_loss` and `background_loss` (in bits per token), and
    `loss_difference`, target minus background: lower means more similar to the target. To use
    external text as the target, add it to `docs` with new IDs.

    Texts are lowercased and split on ASCII whitespace; an end-of-text token is also predicted. The
    vocabulary has no size cap and contains every token that occurs at least `min_count` times. All
    others map to a single unknown token. Unigrams use add-one smoothing, and each higher order is
    interpolated with the next lower order using `prior_weight` pseudo-counts. Background counts are
    scaled to the target size so that both models are smoothed equally. Scoring is leave-one-out: a
    row's own counts are excluded so that they cannot improve its score.

    A null or empty text contains only the end-of-text token. Duplicate rows are each counted and
    scored; duplicate and null target IDs are ignored. If the target is empty, all differences are
    0. Empty input produces an empty result.
    Each task holds `block_bytes` of text or about `shard_ngrams` n-grams at a time, and sends them
    in at most `max_fan_out` messages. These three settings do not affect the result.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    with short_lived_shuffles(spark), workspace(spark) as materialize_fn:
        with workspace(spark) as materialize_temp:
            tokenized_df = materialize_temp(
                _tokenize_into_blocks(select_id_and_text(docs), block_bytes)
            )
            vocab_df = materialize_temp(
                _build_vocabulary(tokenized_df, min_count, _FIRST_PAD + order - 1)
            )
            # Add 2 for the unknown and end-of-text tokens, which can also be predicted.
            vocab_size = vocab_df.count() + 2
            encoded_df = _encode_blocks(
                tokenized_df, materialize_temp(_lookup_word_ids(tokenized_df, vocab_df))
            )
            blocks_df, token_counts = _mark_target_docs(
                encoded_df, target_ids, materialize_fn
            )
        network = ButterflyNetwork.with_nodes(
            max(token_counts) * order // shard_ngrams + 1, max_fan_out, order
        )
        return materialize(
            _score_blocks(
                blocks_df, token_counts, order, network, vocab_size, prior_weight
            )
        )


def _score_blocks(
    blocks_df: DataFrame,
    token_counts: tuple[int, int],
    order: int,
    network: ButterflyNetwork,
    vocab_size: int,
    prior_weight: float,
) -> DataFrame:
    target_size, corpus_size = token_counts
    scale = target_size / max(corpus_size, 1)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            block = _NgramBlock(row, order)
            yield network.requests(row["block"], block.ngrams, block.counts())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            block = _NgramBlock(row, order)
            totals = network.totals(block.ngrams, row["answers"])
            target_counts, corpus_counts = block.counts_elsewhere(
                totals, target_size, corpus_size
            )
            target_loss = block.losses(target_counts, vocab_size, prior_weight)
            background_loss = block.losses(
                corpus_counts * scale, vocab_size, prior_weight
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "target_loss": target_loss,
                    "background_loss": background_loss,
                    "loss_difference": target_loss - background_loss,
                }
            )

    responses_df = network.answers(
        blocks_df.mapInArrow(build_requests, REQUEST_COLUMNS)
    )
    return blocks_df.join(
        responses_df.withColumnRenamed("sender", "block"), "block"
    ).mapInArrow(
        score,
        "doc_id long, n_tokens long, target_loss double, background_loss double, "
        "loss_difference double",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    tokens = token_lists.flatten()
    is_token = pc.not_equal(tokens, "")
    rows = pc.list_parent_indices(token_lists).filter(is_token).to_numpy()
    return tokens.filter(is_token), np.bincount(rows, minlength=len(texts))


def _tokenize_into_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Build dictionary-encoded blocks: distinct `words`, their `counts`, and `tokens` as indices."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_record_batches(batches, block_bytes):
            tokens, lengths = _tokenize(chunk["text"])
            encoded = tokens.dictionary_encode()
            indices = encoded.indices.to_numpy()
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_list_array(chunk["doc_id"]),
                    "lengths": [lengths],
                    "size": [int(lengths.sum()) + len(chunk)],
                    "words": _to_single_list_array(encoded.dictionary),
                    "counts": _to_single_list_array(pa.array(np.bincount(indices))),
                    "tokens": [pack_integers(indices)],
                }
            )

    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_ids array<long>, lengths array<long>, size long, words array<string>, "
        "counts array<long>, tokens binary",
    ).withColumn("block", monotonically_increasing_id())


def _build_vocabulary(
    tokenized_df: DataFrame, min_count: int, first_id: int
) -> DataFrame:
    """Assign an `id` to each `word` that occurs at least `min_count` times.

    Words are ranked in parallel within hash buckets, and the buckets' IDs are interleaved. Frequent
    words get small IDs, which pack more compactly.
    """
    num_buckets = int(
        tokenized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rank = (
        row_number().over(Window.partitionBy("bucket").orderBy(desc("n"), "word")) - 1
    )
    return (
        tokenized_df.select(inline(arrays_zip("words", "counts")).alias("word", "n"))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_count)
        .withColumn("bucket", pmod(xxhash64("word"), lit(num_buckets)))
        .select(
            "word",
            (rank.cast("long") * num_buckets + col("bucket") + first_id).alias("id"),
        )
    )


def _lookup_word_ids(tokenized_df: DataFrame, vocab_df: DataFrame) -> DataFrame:
    """Collect the index (`place`) and `id` of each block's in-vocabulary words into `known`."""
    return (
        tokenized_df.select("block", posexplode("words").alias("place", "word"))
        .join(vocab_df, "word")
        .groupBy("block")
        .agg(collect_list(struct("place", "id")).alias("known"))
    )


def _encode_blocks(tokenized_df: DataFrame, word_ids_df: DataFrame) -> DataFrame:
    """Replace each block's dictionary-encoded tokens with packed vocabulary `ids`."""
    passthrough_cols = ["block", "doc_ids", "lengths", "size"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, (tokens, word_ids) in enumerate(
                zip(batch["tokens"], batch["known"])
            ):
                indices = unpack_integers(tokens.as_py())
                ids = np.full(indices.max(initial=0) + 1, _UNKNOWN)
                if word_ids.is_valid:
                    ids[word_ids.values.field("place").to_numpy()] = (
                        word_ids.values.field("id")
                    )
                packed = pa.array([pack_integers(ids[indices])])
                yield batch.slice(row_idx, 1).select(passthrough_cols).append_column(
                    "ids", packed
                )

    joined_df = tokenized_df.select(*passthrough_cols, "tokens").join(
        word_ids_df, "block", "left"
    )
    return joined_df.mapInArrow(
        encode,
        "block long, doc_ids array<long>, lengths array<long>, size long, ids binary",
    )


def _mark_target_docs(
    encoded_df: DataFrame, target_ids: DataFrame, materialize_fn: MaterializeFn
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the blocks with target document indices (`targets`) and (target, corpus) token counts."""
    corpus_obs = Observation()
    target_obs = Observation()
    total_tokens = coalesce(F.sum("size"), lit(0)).alias("size")
    blocks_df = materialize_fn(encoded_df.observe(corpus_obs, total_tokens))
    targets_df = materialize_fn(
        blocks_df.select("block", posexplode(arrays_zip("doc_ids", "lengths")))
        .select("block", "pos", col("col.doc_ids").alias("doc_id"), "col.lengths")
        .join(target_ids.select("doc_id"), "doc_id", "semi")
        .groupBy("block")
        .agg(
            collect_list("pos").alias("targets"),
            F.sum(col("lengths") + 1).alias("size"),
        )
        .observe(target_obs, total_tokens)
    )
    marked_df = blocks_df.join(targets_df, "block", "left").drop("size")
    return marked_df, (target_obs.get["size"], corpus_obs.get["size"])


class _NgramBlock:
    """The n-grams ending at each position of a block's padded texts, with one row per order."""

    def __init__(self, row: Mapping[str, Any], order: int) -> None:
        self.sizes = np.array(row["lengths"]) + 1
        padded_lengths = self.sizes + order - 1
        ends = np.cumsum(padded_lengths)
        self.text = np.repeat(np.arange(len(padded_lengths)), padded_lengths)
        self.is_target = np.isin(np.arange(len(padded_lengths)), row["targets"] or [])[
            self.text
        ]

        positions = np.arange(ends[-1]) - (ends - padded_lengths)[self.text]
        self.is_predicted = positions >= order - 1
        ids = np.where(self.is_predicted, 0, positions + _FIRST_PAD)
        ids[ends - 1] = _END
        ids[ids == 0] = unpack_integers(row["ids"])
        # An n-gram's key is its token IDs in reverse order, padded with zeros.
        keys = np.zeros((order, order, len(ids)), np.int64)
        for lag in range(order):
            keys[lag, lag:] = np.roll(ids, lag)
        self.ngrams, inverse = distinct_keys(keys.reshape(order, -1))
        self.which, self.distinct = inverse.reshape(order, -1), self.ngrams.shape[1]

    def counts(self) -> np.ndarray:
        """Count each n-gram in this block's target texts and in all of its texts."""
        occurrences = (self.which[:, self.is_target], self.which)
        return np.array(
            [np.bincount(x.ravel(), minlength=self.distinct) for x in occurrences]
        ).T

    def counts_elsewhere(
        self, totals: np.ndarray, target_size: int, corpus_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return leave-one-out target and corpus n-gram counts per position, from order 0 up."""
        doc_counts = [self.sizes[self.text]]
        for ngram_indices in self.which:
            doc_ngram_keys = self.text * self.distinct + ngram_indices
            _, inverse, key_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            doc_counts.append(key_counts[inverse])

        def leave_one_out(
            counts: np.ndarray, size: int, is_counted: np.ndarray | bool
        ) -> np.ndarray:
            global_counts = [size, *counts[self.which]]
            return np.array(
                [
                    total - own * is_counted
                    for total, own in zip(global_counts, doc_counts)
                ]
            )

        target_counts = leave_one_out(totals[:, 0], target_size, self.is_target)
        return target_counts, leave_one_out(totals[:, 1], corpus_size, True)

    def losses(
        self, counts: np.ndarray, vocab_size: int, prior_weight: float
    ) -> np.ndarray:
        """Return each text's cross-entropy in bits per token under the model given by `counts`."""
        probs = (counts[1] + 1) / (counts[0] + vocab_size)
        for lower_order, higher_order in pairwise(counts[1:]):
            probs = (higher_order + prior_weight * probs) / (
                np.roll(lower_order, 1) + prior_weight
            )
        token_losses = -np.log2(probs[self.is_predicted])
        return np.bincount(self.text[self.is_predicted], token_losses) / self.sizes


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
