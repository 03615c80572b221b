"""Sparse all-reduce that turns per-block key counts into corpus-wide totals.

With an all-to-all exchange, the message count would be quadratic in corpus size, and the reducer
of a hot key would receive from every block. Counts are routed through a butterfly network instead
(Zhao and Canny, ICPP 2014). Each node sums the counts from a bounded number of senders for one
partition of the keys, and forwards the sums to a bounded number of nodes. The last level holds the
totals, which return along the same paths. Load per node is thus bounded, regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

REQUEST_COLUMNS = "node long, sender long, keys binary, counts binary"
_RESPONSE_COLUMNS = "node long, sender long, counts binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ButterflyNetwork:
    """A butterfly network with `fan_out` ** `levels` nodes per level.

    Each block builds its `requests`, Spark aggregates all requests into `answers`, and each block
    decodes its `totals` from them. Keys are sorted, distinct integers; counts have one row per key.
    Composite keys of `key_width` integers are matrix columns, as returned by `distinct_keys`.
    """

    fan_out: int
    levels: int
    key_width: int = 1

    @classmethod
    def with_nodes(
        cls, min_nodes: int, max_fan_out: int, key_width: int = 1
    ) -> ButterflyNetwork:
        """Create the network with the fewest levels that has at least `min_nodes` nodes per level."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        levels = next(n for n in count(1) if max_fan_out**n >= min_nodes)
        return cls(
            min(math.ceil(min_nodes ** (1 / levels)), max_fan_out), levels, key_width
        )

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, level: int = 0
    ) -> pa.RecordBatch:
        """Partition a sender's counts into one message per destination node at `level`."""
        order, digits = self._deal(keys, level)
        unique_digits, starts = np.unique(digits, return_index=True)
        # Each hop drops one digit of the source address and appends one digit of the key's hash.
        address = sender if level else _hash_keys(np.array([sender]))[0]
        partitions = np.split(order, starts[1:])
        return pa.record_batch(
            {
                "node": address % self.fan_out ** (self.levels - 1) * self.fan_out
                + unique_digits,
                "sender": np.full(len(unique_digits), sender),
                "keys": [
                    _pack_keys(np.atleast_2d(keys).take(indices, axis=1))
                    for indices in partitions
                ],
                "counts": [pack_integers(counts[indices].T) for indices in partitions],
            }
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one row per `sender` in `requests`, with its responses (`answers`) in node order."""
        sorted_responses = sort_array(collect_list(struct("node", "counts")))["counts"]
        return (
            self._replies(requests, 0)
            .groupBy("sender")
            .agg(sorted_responses.alias("answers"))
        )

    def totals(
        self, keys: np.ndarray, responses: Sequence[bytes], level: int = 0
    ) -> np.ndarray:
        """Decode `responses` into the counts of a sender's keys, summed over all senders."""
        order, digits = self._deal(keys, level)
        partitioned_totals = _unpack_counts(
            responses, np.unique(digits, return_counts=True)[1]
        )
        totals = np.empty_like(partitioned_totals)
        totals[order] = partitioned_totals
        return totals

    def _deal(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort keys by their routing digit at `level`, and the sorted digits."""
        digits = _hash_keys(keys) // self.fan_out**level % self.fan_out
        order = np.argsort(
            digits.astype(np.min_scalar_type(self.fan_out)), kind="stable"
        )
        return order, digits[order]

    def _replies(self, requests: DataFrame, level: int) -> DataFrame:
        next_level = level + 1

        def respond_with_totals(messages: pa.Table) -> pa.Table:
            received = _NodeMessages(messages, self.key_width)
            return received.replies(received.sums())

        def forward_requests(messages: pa.Table) -> pa.Table:
            received = _NodeMessages(messages, self.key_width)
            node = messages["node"][0].as_py()
            return pa.table(
                self.requests(node, received.keys, received.sums(), next_level)
            )

        def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            received = _NodeMessages(messages, self.key_width)
            payloads = responses.sort_by("node")["counts"].to_pylist()
            return received.replies(self.totals(received.keys, payloads, next_level))

        requests_by_node = requests.groupBy("node")
        if next_level == self.levels:
            return requests_by_node.applyInArrow(respond_with_totals, _RESPONSE_COLUMNS)
        next_responses = self._replies(
            requests_by_node.applyInArrow(forward_requests, REQUEST_COLUMNS), next_level
        )
        return requests_by_node.cogroup(next_responses.groupBy("sender")).applyInArrow(
            relay_responses, _RESPONSE_COLUMNS
        )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers by byte plane, so the zero high bytes of small values take almost no space."""
    planes = np.ascontiguousarray(values, "<i8").reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_integers(data: bytes) -> np.ndarray:
    """Decode the output of `pack_integers` into a flat array."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").ravel()


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of a non-negative integer matrix, and the inverse indices."""
    codes = keys[0]
    for component in keys[1:]:
        # Dense ranks preserve sort order and are small enough to combine without overflow.
        if (int(codes.max()) + 1) * (int(component.max()) + 1) >= 1 << 63:
            codes, component = (
                np.unique(x, return_inverse=True)[1] for x in (codes, component)
            )
        codes = codes * (component.max() + 1) + component
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    unique_indices = np.empty(len(unique_codes), np.intp)
    unique_indices[inverse] = np.arange(len(inverse))
    return keys.take(unique_indices, axis=1), inverse


def _pack_keys(keys: np.ndarray) -> bytes:
    return pack_integers(np.vstack([np.diff(keys[0], prepend=0), keys[1:]]))


def _unpack_keys(data: bytes, width: int) -> np.ndarray:
    keys = unpack_integers(data).reshape(width, -1)
    keys[0] = np.cumsum(keys[0])
    return keys


class _NodeMessages:
    """The messages received by one node, and their distinct `keys`."""

    def __init__(self, messages: pa.Table, key_width: int) -> None:
        message_keys = [
            _unpack_keys(data, key_width) for data in messages["keys"].to_pylist()
        ]
        self._messages = messages
        self._sizes = [keys.shape[1] for keys in message_keys]
        self.keys, self._which = distinct_keys(np.hstack(message_keys))

    def sums(self) -> np.ndarray:
        counts = _unpack_counts(self._messages["counts"].to_pylist(), self._sizes)
        return np.array(
            [np.bincount(self._which, column) for column in counts.T], np.int64
        ).T

    def replies(self, totals: np.ndarray) -> pa.Table:
        indices_by_sender = np.split(self._which, np.cumsum(self._sizes)[:-1])
        counts = pa.array(
            [pack_integers(totals[indices].T) for indices in indices_by_sender]
        )
        return self._messages.select(["node", "sender"]).append_column("counts", counts)


def _unpack_counts(payloads: Sequence[bytes], sizes: Sequence[int]) -> np.ndarray:
    return np.hstack(
        [
            unpack_integers(x).reshape(-1, n)
            for x, n in zip(payloads, sizes, strict=True)
        ]
    ).T


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 40-bit hash of each integer, or of each column of a matrix."""
    hashes = np.uint64(0)
    for row in np.atleast_2d(keys):
        hashes = (hashes + row.view(np.uint64)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return ((hashes * _HASH_MULTIPLIER) >> np.uint64(24)).view(np.int64)
