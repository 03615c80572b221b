"""Key upserts and the differences between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    nvl2,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.comparison import differs
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup


class DuplicateKeyError(ValueError):
    """A batch has a key twice and nothing says which of its rows should win."""


class KeySieve:
    """Picks the rows with a key of one batch from a large table, without shuffling the others.

    The range of the first key column is pushed to the scan, which skips most files where ids grow
    with time. Whatever the ids, a Bloom filter then drops nearly all other rows where they are
    read. It is broadcast, so it has at most `MAX_WORDS` 64-bit words; from a few tens of millions
    of keys on, it lets ever more rows through to the exact join.
    """

    MAX_WORDS = 1 << 22

    def __init__(self, batch: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._batch = batch.select(*keys)
        self.size, *self._range = batch.agg(
            count("*"), F.min(keys[0]), F.max(keys[0])
        ).first()

    def likely(self, rows: DataFrame) -> DataFrame:
        """The rows with a key of the batch and a few others, without a shuffle."""
        code = xxhash64(*self._keys)
        word = pmod(
            shiftright("_code", 18), lit(min(self.size // 2 + 1, self.MAX_WORDS))
        )
        bits = expr(
            " | ".join(f"shiftleft(1L, int((_code >> {n}) & 63))" for n in (0, 6, 12))
        )
        coded = self._batch.select(code.alias("_code"))
        words = coded.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
        is_set = (word == col("_word")) & (col("_bits").bitwiseAND(bits) == bits)
        in_range = col(self._keys[0]).between(*map(lit, self._range))
        candidates = rows.filter(in_range).withColumn("_code", code)
        return candidates.join(broadcast(words), is_set, "left_semi").drop("_code")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Exactly the rows with a key of the batch."""
        return self.likely(rows).join(self._batch, self._keys, "left_semi")


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DuplicateKeyError`, naming an example, if `batch` repeats a key."""
    example = batch.groupBy(*keys).count().filter(col("count") > 1).first()
    if example is not None:
        key = ", ".join(f"{name}={example[name]!r}" for name in keys)
        raise DuplicateKeyError(f"The batch has {example['count']} rows for {key}")


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """The rows of `target` after upserting `batch`: matched rows are replaced, others inserted.

    With `precedence`, a row is replaced only by one that is strictly greater in those columns,
    which makes the result independent of how rows are split into batches, and of replays.
    Without it the batch always wins, and must have each key once.
    """
    if not precedence:
        kept = target.join(batch.select(*keys), list(keys), "left_anti")
        return kept.unionByName(batch).select(*target.columns)
    both = target.withColumn("_stored", lit(True)).unionByName(
        batch.withColumn("_stored", lit(False))
    )
    return latest_per_key(both, keys, [*precedence, "_stored"]).drop("_stored")


def upsert_pairs(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
    ignoring: Sequence[str] = (),
    deleting: str | None = None,
) -> DataFrame:
    """What `merge_upsert` would change: each `new` row with the `old` one it replaces, or null.

    Both sides must have each key once. Without `precedence`, a row that differs from the stored
    one in nothing but the `ignoring` columns is no change. Where the batch's boolean column
    `deleting` is true, the stored row goes and `new` is null.

    All of `target` is joined, so pass a large one through a `KeySieve` first.
    """
    values = [name for name in batch.columns if name != deleting]
    keys = list(keys)
    old, new = col("old"), col("new")
    if precedence:
        wins = _fields(new, precedence) > _fields(old, precedence)
    else:
        wins = differs(old, new, (name for name in values if name not in ignoring))
    is_deleted = col(deleting) if deleting else lit(False)
    offered = batch.select(*keys, when(~is_deleted, struct(*values)).alias("new"))
    paired = offered.join(target.select(*keys, struct("*").alias("old")), keys, "left")
    return paired.filter((old.isNull() != new.isNull()) | wins).select(old, new)


def merge_actions(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Each key with the `merge_action` that a plain upsert takes on it: insert, update or keep."""
    stored = target.select(*keys, lit(True).alias("_stored"))
    offered = batch.select(*keys, lit(True).alias("_offered"))
    action = (
        when(col("_stored").isNull(), "insert")
        .when(col("_offered").isNull(), "keep")
        .otherwise("update")
    )
    return stored.join(offered, list(keys), "full").select(
        *keys, action.alias("merge_action")
    )


def pair_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Line up two states of a keyed table as the structs `old` and `new`, null where absent."""
    values = _other_columns(after, keys)
    olds = before.select(*keys, struct(*values).alias("old"))
    news = after.select(*keys, struct(*values).alias("new"))
    return olds.join(news, list(keys), "full")


def table_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The keys whose rows differ: `old`, `new` and a `change_type` of insert, update or delete."""
    paired = pair_by_key(before, after, keys).filter(~col("old").eqNullSafe(col("new")))
    return paired.withColumn("change_type", _change_type())


def undo_changes(
    present: DataFrame, removed: DataFrame, added: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """A table's rows before it lost and gained some. Only the rows of those `keys` are compared."""
    touched = added.select(*keys)
    same, changed = (
        present.join(touched, list(keys), how).select(*added.columns)
        for how in ("left_anti", "left_semi")
    )
    return same.union(changed.unionByName(removed).exceptAll(added))


def corrected(
    rows: DataFrame, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """`rows` with the values of `corrections`, nulls too, in place of theirs where `keys` match."""
    values = _other_columns(corrections, keys)
    correction = col("correction")
    return (
        lookup(
            rows, corrections.select(*keys, struct(*values).alias("correction")), keys
        )
        .withColumns(
            {name: nvl2(correction, correction[name], col(name)) for name in values}
        )
        .drop("correction")
    )


def rows_to_correct(
    rows: DataFrame, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows that `corrected` would alter, with their new values as the struct `correction`."""
    values = struct(*_other_columns(corrections, keys))
    matched = lookup(
        rows, corrections.select(*keys, values.alias("correction")), keys, "inner"
    )
    return matched.filter(values != col("correction"))


def row_balance(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that the sides hold unequally often, with the `surplus` of `after`."""
    signed = before.withColumn("surplus", lit(-1)).unionByName(
        after.withColumn("surplus", lit(1))
    )
    balance = signed.groupBy(*after.columns).agg(F.sum("surplus").alias("surplus"))
    return balance.filter(col("surplus") != 0)


def _other_columns(rows: DataFrame, keys: Sequence[str]) -> list[str]:
    return [column for column in rows.columns if column not in keys]


def _fields(row: Column, names: Sequence[str]) -> Column:
    return struct(*(row[name].alias(name) for name in names))


def _change_type() -> Column:
    return (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
