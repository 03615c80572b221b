"""Masking expressions for personally identifiable information (PII)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring

# Masks that replace contact details for users without PII access.
EMAIL_VISIBLE_CHARACTERS = 2
EMAIL_MASK = "***@masked.com"
PHONE_MASK = "***-***-****"


def mask_email(email: Column | str) -> Column:
    """Keep the first two characters of an email and append a fixed mask. Nulls are preserved."""
    return concat(substring(email, 1, EMAIL_VISIBLE_CHARACTERS), lit(EMAIL_MASK))


def mask_phone(_phone: Column | str) -> Column:
    """Return a fixed mask, even for nulls, to avoid revealing whether a number is on file."""
    return lit(PHONE_MASK)
