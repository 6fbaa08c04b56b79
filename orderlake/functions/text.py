"""Predicates and normalization for free-text columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected order statuses.
COMPLETED, PENDING, CANCELLED = STATUSES = ("COMPLETED", "PENDING", "CANCELLED")
UNKNOWN_STATUS = "UNKNOWN"


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def normalize_status(status: Column) -> Column:
    """Trim and uppercase a status, defaulting to UNKNOWN if it is null or blank."""
    trimmed = F.trim(status)
    already_normalized = F.when(status.isin(*STATUSES), status)
    return already_normalized.when(trimmed != "", F.upper(trimmed)).otherwise(
        UNKNOWN_STATUS
    )


def normalize_category(category: Column) -> Column:
    """Trim and lowercase a category, replacing null with an empty string."""
    return F.coalesce(F.lower(F.trim(category)), F.lit(""))


def normalize_email(email: Column) -> Column:
    """Trim an email and lowercase its ASCII letters. Placeholders without an @ become null."""
    lowercased = F.translate(
        F.trim(email), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(email.contains("@"), lowercased)
