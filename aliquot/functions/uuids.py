"""UUID format detection, validation and canonicalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

NIL_UUID = "00000000-0000-0000-0000-000000000000"

_GROUPS = [f"([0-9a-f]{{{digits}}})" for digits in (8, 4, 4, 4, 12)]
_HYPHENATED = "-".join(_GROUPS)
_UUID_FORMATS = {
    "hyphenated": _HYPHENATED,
    "braced": f"[{{]{_HYPHENATED}[}}]",
    "urn": f"urn:uuid:{_HYPHENATED}",
    "plain": "".join(_GROUPS),
}


def _anchor_pattern(pattern: str) -> str:
    return rf"(?i)\A(?:{pattern})\z"


def detect_uuid_format(text: Column) -> Column:
    """Classify a UUID's format as ``hyphenated``, ``braced``, ``urn`` or ``plain``.

    Returns ``missing`` for null and ``invalid`` for any other value.
    """
    uuid_format = when(text.isNull(), "missing")
    for name, pattern in _UUID_FORMATS.items():
        uuid_format = uuid_format.when(text.rlike(_anchor_pattern(pattern)), name)
    return uuid_format.otherwise("invalid")


def valid_uuid_sql(expr: str) -> str:
    """Build a SQL predicate that matches any supported UUID format. Null input yields null."""
    return f"{expr} RLIKE r'{_anchor_pattern('|'.join(_UUID_FORMATS.values()))}'"


def canonical_uuid_sql(expr: str) -> str:
    """Build SQL that converts a valid UUID to lowercase 8-4-4-4-12, and null to the nil UUID."""
    pattern = "[{]?(?:urn:uuid:)?" + "-?".join(_GROUPS) + "[}]?"
    return f"coalesce(regexp_replace(lower({expr}), '{pattern}', '$1-$2-$3-$4-$5'), '{NIL_UUID}')"
