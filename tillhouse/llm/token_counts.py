"""Token counting with a persistent cache, so each distinct text is encoded once per tokenizer."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from importlib import import_module
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex, xxhash64

from tillhouse.llm.batches import split_record_batches
from tillhouse.llm.rows import select_id_and_text
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.scratch import materialize, workspace

_CACHE_COLUMNS = "digest binary, n_tokens long"
_LIBRARIES = {"model": "sentencepiece", "json": "tokenizers"}
_WORD_BOUNDARY_MARKER = "▁"
_SINGLE_SPACE = re.compile(r" (?<=[\w.,] )(?=\w)")
_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED_WORD = 40

_TokenCounter = Callable[[str], int]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file and the name of the library that loads it."""

    library: str
    content: bytes = field(repr=False)

    @property
    def version(self) -> str:
        """SHA-256 digest of the library name, library version and vocabulary."""
        library_version = f"{self.library} {import_module(self.library).__version__}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> _TokenCounter:
        """Return a function that counts tokens without special tokens, truncation or padding."""
        library = import_module(self.library)
        if self.library == "sentencepiece":
            return _build_sentencepiece_counter(
                library.SentencePieceProcessor(model_proto=self.content)
            )
        model = library.Tokenizer.from_str(self.content.decode())
        model.no_truncation()
        model.no_padding()
        return lambda text: len(model.encode(text, add_special_tokens=False))


def read_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a SentencePiece `.model` or a Hugging Face `.json` from any path that Spark can read."""
    library = _LIBRARIES.get(path.rpartition(".")[2])
    if library is None:
        raise ValueError(f"Expected a .model or .json file, not {path}")
    return Tokenizer(library, HadoopFileSystem(spark, path).read_bytes(path))


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    *,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for the full text of each row.

    Counts are cached in `cache_dir`, keyed by tokenizer version and the SHA-256 of the text. Cache
    misses are deduplicated before encoding, and the new counts are appended in a single commit.
    Runs can share the cache or be retried, because duplicate entries are harmless.

    Texts are normalised before hashing and counting: null becomes empty, invalid UTF-8 is replaced,
    and then `normalise` is applied. Duplicate rows are preserved. Empty input gives empty output.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    if normalise:
        texts_df = select_id_and_text(
            texts_df.withColumn("text", normalise(col("text")))
        )
    texts_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("long")
    digests_df = materialize(
        texts_df.select("doc_id", "digest", n_bytes.alias("n_bytes"))
    )
    # Fetch each uncached text by one representative's id hash, so duplicates do not skew the join.
    id_hash = xxhash64("doc_id")
    representatives_df = materialize(
        digests_df.groupBy("digest").agg(F.min(id_hash).alias("holder"))
    )

    partition_dir = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}"
    fs = HadoopFileSystem(spark, partition_dir)
    fs.make_folder(partition_dir)

    def read_cached_counts() -> DataFrame:
        """Read the cache entries for these texts. A small corpus avoids shuffling the cache."""
        cache_df = spark.read.schema(_CACHE_COLUMNS).parquet(
            partition_dir, recursiveFileLookup=True
        )
        hits_df = cache_df.join(representatives_df, "digest", "semi")
        return hits_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    with workspace(spark) as materialize_temp, fs.draft(partition_dir) as staging_dir:
        misses_df = materialize_temp(
            representatives_df.join(read_cached_counts(), "digest", "anti")
        )
        if not misses_df.isEmpty():
            join_keys = ["holder", "digest"]
            uncached_df = (
                texts_df.withColumn("holder", id_hash)
                .drop("doc_id")
                .join(misses_df, join_keys, "semi")
            )
            _compute_token_counts(
                uncached_df.dropDuplicates(join_keys), tokenizer
            ).write.parquet(staging_dir)
            fs.publish(staging_dir, f"{partition_dir}/counts-{uuid4().hex}")
    return lookup_join(digests_df, read_cached_counts(), ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _compute_token_counts(texts_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_fn = tokenizer.counter()
        for batch in split_record_batches(batches):
            counts = [count_fn(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return texts_df.select("digest", "text").mapInArrow(
        count_partition_tokens, _CACHE_COLUMNS
    )


def _build_sentencepiece_counter(model: Any) -> _TokenCounter:
    """Build a token counter that caches per-word counts when safe, since most words repeat.

    Counting word by word gives the same result if the model prefixes every text with the word
    boundary marker and none of its pieces spans a word boundary.
    """

    def count_uncached(text: str) -> int:
        return len(model.encode(text))

    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    adds_dummy_prefix = (
        model.normalize("a b") == f"{_WORD_BOUNDARY_MARKER}a{_WORD_BOUNDARY_MARKER}b"
    )
    if not adds_dummy_prefix or any(
        _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        return count_uncached
    word_cache = _WordTokenCountCache(count_uncached)
    return lambda text: sum(map(word_cache.__getitem__, _SINGLE_SPACE.split(text)))


class _WordTokenCountCache(dict):
    """Bounded cache of token counts for short words, cleared when full."""

    def __init__(self, count_fn: _TokenCounter) -> None:
        self._count = count_fn

    def __missing__(self, word: str) -> int:
        n_tokens = self._count(word)
        if len(word) <= _LONGEST_REMEMBERED_WORD:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = n_tokens
        return n_tokens
