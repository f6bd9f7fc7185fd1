"""String helpers shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    octet_length,
    sha2,
    trim,
    unhex,
    when,
)


def sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Escape and quote a name as a Spark SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text so that manually entered values can be compared."""
    return lower(trim(text))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null so that counts and joins ignore them."""
    return nullif(text, lit(""))


def byte_size(value: Column | str) -> Column:
    """Return the size of a string or binary value in bytes."""
    return octet_length(value).cast("bigint")


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash, for comparing large values without shuffling them."""
    return unhex(sha2(value, 256))


def plain_number(text: Column | str) -> Column:
    """Parse an unsigned decimal as a double. Values with signs, commas or exponents return null."""
    trimmed = trim(text)
    return when(trimmed.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), trimmed.try_cast("double"))
