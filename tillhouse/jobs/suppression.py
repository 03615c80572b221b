"""Prevent later loads from reintroducing deleted orders and erased contact details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, struct, when

from tillhouse.catalog import DELETED_ORDERS, ERASED_IDENTIFIERS
from tillhouse.feeds import CUSTOMERS, ORDERS, Feed
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.customers import normalized_contact_columns
from tillhouse.storage.lakehouse import Lakehouse

CONTACT_COLUMNS = ("email", "phone")


def apply_suppressions(lake: Lakehouse, feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Drop deleted orders and null out erased contact details in a feed's raw rows.

    Versions of a deleted order that are newer than its last known version are not suppressed.
    """
    if feed is ORDERS and not (deleted_table := lake.table(DELETED_ORDERS)).is_empty:
        return join_deletes(raw_df, deleted_table.read(), "left_anti")
    if (
        feed is CUSTOMERS
        and not (erased_table := lake.table(ERASED_IDENTIFIERS)).is_empty
    ):
        return nullify_contact_details(
            flag_erased_rows(raw_df, erased_table.read())
        ).drop("erased")
    return raw_df


def join_deletes(orders_df: DataFrame, tombstones_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join orders to tombstones, matching versions up to the tombstone's `updated_at`."""
    last_known_df = tombstones_df.select(
        ORDERS.key, struct("updated_at").alias("last_known")
    )
    is_deleted_version = struct("updated_at") <= col("last_known")
    return lookup_join(
        orders_df, last_known_df, [ORDERS.key], how, condition=is_deleted_version
    )


def hash_identifiers() -> list[Column]:
    """Return SHA-256 hashes of the customer id, email and phone; null if missing or invalid."""
    columns = {
        "id": col(CUSTOMERS.key),
        **dict(zip(CONTACT_COLUMNS, normalized_contact_columns())),
    }
    return [
        sha2(concat(lit(f"{kind}:"), column), 256) for kind, column in columns.items()
    ]


def flag_erased_rows(df: DataFrame, identifiers_df: DataFrame) -> DataFrame:
    """Add an `erased` flag by matching `identifiers_df` on id, or on email or phone if id is null."""
    id_hash, email_hash, phone_hash = hash_identifiers()
    lookup_df = identifiers_df.select("digest", lit(True).alias("is_listed"))
    df = df.withColumn("erased", lit(False))
    for contact_hash in (email_hash, phone_hash):
        digest = coalesce(id_hash, contact_hash)
        joined_df = lookup_join(df.withColumn("digest", digest), lookup_df, ["digest"])
        is_erased = col("erased") | col("is_listed").isNotNull()
        df = joined_df.withColumn("erased", is_erased).drop("digest", "is_listed")
    return df


def nullify_contact_details(df: DataFrame) -> DataFrame:
    """Set the contact details to null in rows flagged as `erased`."""
    return df.withColumns(
        {name: when(~col("erased"), col(name)) for name in CONTACT_COLUMNS}
    )
