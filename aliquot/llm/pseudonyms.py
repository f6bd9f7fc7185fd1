"""Format-preserving pseudonymization of PII with a keyed Feistel network, entirely on the JVM.

A value that passes its format's validation is encoded as mixed-radix digits, such that every digit
sequence represents one valid value. The network permutes those sequences. As a result, pseudonyms
are also valid, equal values get the same pseudonym regardless of location or formatting, distinct
values never collide, and anyone with the secret can reverse the mapping.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    format_string,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from aliquot.operators.evaluation import with_column_once

FEISTEL_STEPS = 10

# These two centuries have 17 * 4297 days.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
DAY_RADICES = (17, 4297)

MONTHS = (
    "January February March April May June July August September October November December"
).split()
SHORT_MONTHS = [name[:3] for name in MONTHS]
_MONTH_NAME = f"(?i:{'|'.join(MONTHS + SHORT_MONTHS)})"


@dataclass(frozen=True)
class Format:
    """A text format for one kind of PII, with conversions to and from mixed-radix digits."""

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def feistel(
    key: Column, digits: Column, radices: Column, inverse: bool = False
) -> Column:
    """Permute an array of digits, each below its radix. Odd and even indices are the two halves."""

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_digits(seed: Column) -> Column:
            def shift_digit(digit: Column, i: Column) -> Column:
                shift = pmod(xxhash64(seed, i), radices[i])
                shifted = pmod(digit - shift if inverse else digit + shift, radices[i])
                return when(i % 2 == round_index % 2, shifted.cast("int")).otherwise(
                    digit
                )

            return transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
        message = concat(array(round_index), radices, fixed_half).cast("array<string>")
        return _let(sha2(concat_ws(",", key, message), 384), shift_digits)

    rounds = list(range(FEISTEL_STEPS))
    return aggregate(lit(rounds[::-1] if inverse else rounds), digits, apply_round)


def _extract_all(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_numbers(value: Column, pattern: str) -> Column:
    return _extract_all(value, pattern).cast("array<int>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(value, pattern),
        replacements.cast("array<string>"),
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(parts, "")


def _decimal_format(
    kind: str, pattern: str, secret_digit: str, seal=lambda value: value
) -> Format:
    """Build a format for sensitive decimal digits. ``seal`` sets and validates the check digits."""
    return Format(
        kind,
        pattern,
        read=lambda value: _extract_numbers(value, secret_digit),
        radices=lambda value: array_repeat(
            lit(10), size(_extract_all(value, secret_digit))
        ),
        write=lambda value, digits: _let(
            _replace_matches(value, secret_digit, digits), seal
        ),
        is_valid=lambda value: seal(value) == value,
    )


def _with_luhn_digit(card: Column) -> Column:
    def apply_weight(digit: Column, i: Column) -> Column:
        return when(i % 2 == 0, lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit]).otherwise(
            digit
        )

    weighted = transform(reverse(_extract_numbers(card, r"\d(?!\z)")), apply_weight)
    total = aggregate(weighted, lit(0), lambda acc, digit: acc + digit)
    return _replace_matches(card, r"\d\z", array(pmod(-total, 10)))


def _with_iban_digits(iban: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    country = substring(iban, 1, 2)
    account = substr(iban, lit(5))
    remainder = aggregate(
        _extract_all(concat(account, country, lit("00")), r"\w"), lit(0), update_mod97
    )
    return concat(country, format_string("%02d", 98 - remainder), account)


@dataclass(frozen=True)
class _NumericField:
    """An integer from ``lowest`` to ``highest``, excluding ``barred``, zero-padded to ``width``."""

    lowest: int
    highest: int
    width: int = 1
    barred: int = 2**31 - 1

    @property
    def radix(self) -> int:
        return self.highest - self.lowest + (self.barred > self.highest)

    def allows(self, number: Column) -> Column:
        return number.between(self.lowest, self.highest) & (number != self.barred)

    def read(self, number: Column) -> Column:
        return number - self.lowest - (number > self.barred).cast("int")

    def write(self, digit: Column) -> Column:
        number = digit + self.lowest
        return format_string(
            f"%0{self.width}d", number + (number >= self.barred).cast("int")
        )


def _numeric_fields_format(
    kind: str, pattern: str, fields: Sequence[_NumericField]
) -> Format:
    """Build a format for a sequence of numeric fields, each with its own range."""

    def map_fields(
        func: Callable[[_NumericField, Column], Column], values: Column
    ) -> Column:
        return _let(
            values, lambda arr: array(*(func(f, arr[i]) for i, f in enumerate(fields)))
        )

    return Format(
        kind,
        pattern,
        read=lambda value: map_fields(
            _NumericField.read, _extract_numbers(value, r"\d+")
        ),
        radices=lambda value: lit([field.radix for field in fields]),
        write=lambda value, digits: _replace_matches(
            value, r"\d+", map_fields(_NumericField.write, digits)
        ),
        is_valid=lambda value: array_min(
            map_fields(_NumericField.allows, _extract_numbers(value, r"\d+"))
        ),
    )


def _month_name(month: Column, like: Column) -> Column:
    """Return the English month name, matching the abbreviation style and case of ``like``."""
    names = when(initcap(like).isin(MONTHS), lit(MONTHS)).otherwise(lit(SHORT_MONTHS))
    name = names[month - 1]
    case_variants = (
        when(like == to_case(like), to_case(name)) for to_case in (upper, lower)
    )
    return coalesce(*case_variants, name)


def _date_format(pattern: str, order: str, named_month: bool = False) -> Format:
    """Build a format for dates whose three parts appear in the given ``order``, such as ``dmy``."""

    def extract_parts(value: Column) -> list[Column]:
        return [_extract_all(value, r"\w+")[order.index(part)] for part in "ymd"]

    def to_day_offset(value: Column) -> Column:
        year, month, day = extract_parts(value)
        if named_month:
            month = array_position(lit(SHORT_MONTHS), initcap(substring(month, 1, 3)))
        return datediff(
            concat_ws("-", year, month, day).try_cast("date"), lit(FIRST_DAY)
        )

    def read(value: Column) -> Column:
        return _let(
            to_day_offset(value),
            lambda day: array((day / radix).cast("int"), day % radix),
        )

    def write(value: Column, digits: Column) -> Column:
        day = date_add(lit(FIRST_DAY), digits[0] * radix + digits[1])
        parts = {
            part: split(day.cast("string"), "-")[i] for i, part in enumerate("ymd")
        }
        if named_month:
            parts["m"] = _month_name(F.month(day), like=extract_parts(value)[1])
        return _replace_matches(value, r"\w+", array(*(parts[part] for part in order)))

    radix = DAY_RADICES[1]
    return Format(
        "date",
        pattern,
        read,
        radices=lambda value: lit(list(DAY_RADICES)),
        write=write,
        is_valid=lambda value: to_day_offset(value).between(
            0, (LAST_DAY - FIRST_DAY).days
        ),
    )


def _email_format(pattern: str) -> Format:
    """Build an email format. ASCII letters and digits in the local part keep class and case."""
    char_pattern = r"[A-Za-z0-9](?=.*@)"

    def get_codes(value: Column) -> Column:
        return transform(_extract_all(value, char_pattern), lambda char: F.ascii(char))

    def get_base_code(code: Column) -> Column:
        return coalesce(*(when(code >= ord(first), ord(first)) for first in "aA0"))

    def get_radix(code: Column) -> Column:
        return when(code <= ord("9"), 10).otherwise(26)

    def write(value: Column, digits: Column) -> Column:
        chars = zip_with(
            get_codes(value),
            digits,
            lambda code, digit: F.char(get_base_code(code) + digit),
        )
        return _replace_matches(value, char_pattern, chars)

    return Format(
        "email",
        pattern,
        read=lambda value: transform(
            get_codes(value), lambda code: code - get_base_code(code)
        ),
        radices=lambda value: transform(get_codes(value), get_radix),
        write=write,
    )


FORMATS = (
    _email_format(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,63}"
    ),
    _decimal_format(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        secret_digit=r"(?<=.{4})\d",
        seal=_with_iban_digits,
    ),
    _decimal_format(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        secret_digit=r"(?<=.)\d(?=.)",
        seal=_with_luhn_digit,
    ),
    _decimal_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        secret_digit=r"(?<!\+)\d",
    ),
    _decimal_format(
        "phone", r"\+[2-9](?:[ -]?\d){7,14}", secret_digit=r"(?<=\d\D?\d\D?\d\D?)\d"
    ),
    _numeric_fields_format(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        [
            _NumericField(1, 899, width=3, barred=666),
            _NumericField(1, 99, width=2),
            _NumericField(1, 9999, width=4),
        ],
    ),
    _numeric_fields_format(
        "ip",
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})",
        [_NumericField(0, 255)] * 4,
    ),
    _date_format(r"\d{4}[-/]\d\d[-/]\d\d", "ymd"),
    _date_format(r"\d\d?\.\d\d?\.\d{4}", "dmy"),
    _date_format(r"\d\d?/\d\d?/\d{4}", "mdy"),
    _date_format(
        rf"\d\d?[ -]{_MONTH_NAME}\.?[ -](?:19|20)\d\d", "dmy", named_month=True
    ),
    _date_format(rf"{_MONTH_NAME}\.? \d\d?,? (?:19|20)\d\d", "mdy", named_month=True),
)

# A match must not be part of a longer word or number, though a time of day may follow a date.
_BEFORE = r"(?<![A-Za-z\d])(?<!\d[.-])"
_AFTER = r"(?:(?![A-Za-z\d]|[.-]\d)|(?=T\d\d:))"
_CANDIDATE = f"{_BEFORE}(?:{'|'.join(fmt.pattern for fmt in FORMATS)}){_AFTER}"


def _pseudonymize_value(value: Column, key: str, inverse: bool) -> Column:
    """Return a candidate's ``kind`` and new ``value``, or null and the original if invalid."""

    def dispatch(format_index: Column, func: Callable[[Format], Column]) -> Column:
        branches = ((format_index == i, func(fmt)) for i, fmt in enumerate(FORMATS))
        return reduce(lambda acc, branch: acc.when(*branch), branches, F)

    def build_replacement(format_index: Column) -> Column:
        kind = dispatch(format_index, lambda fmt: lit(fmt.kind))
        digits = dispatch(format_index, lambda fmt: fmt.read(value))
        permuted = _let(
            dispatch(format_index, lambda fmt: fmt.radices(value)),
            lambda radices: feistel(concat(lit(key), kind), digits, radices, inverse),
        )
        formatted = _let(
            permuted,
            lambda new_digits: dispatch(
                format_index, lambda fmt: fmt.write(value, new_digits)
            ),
        )
        return when(
            dispatch(format_index, lambda fmt: fmt.is_valid(value)),
            struct(kind.alias("kind"), formatted.alias("value")),
        ).otherwise(
            struct(lit(None).cast("string").alias("kind"), value.alias("value"))
        )

    matches = (
        when(value.rlike(rf"\A(?:{fmt.pattern})\z"), i) for i, fmt in enumerate(FORMATS)
    )
    return _let(coalesce(*matches), build_replacement)


def pseudonymize(docs: DataFrame, secret: str, inverse: bool = False) -> DataFrame:
    """Replace card, account, phone and social security numbers, email and IP addresses, and dates.

    Return one row per input row, regardless of ID: ``doc_id``, the new ``text``, and
    ``pseudonyms``, the ``kind`` and new ``value`` of each replacement in order. Values that fail
    validation are left unchanged, and null text stays null. No shuffle is required.

    ``inverse`` restores the originals, with days and months padded to two digits. An abbreviated
    month that became "May" is restored as a full name. A key derived from the secret appears in
    the query plan, so protect plans and event logs as you would the secret.
    """
    if not secret:
        raise ValueError("Pseudonyms need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    text = col("text").cast("string")
    candidates = when(text.rlike(r"[\d@]"), _extract_all(text, _CANDIDATE)).otherwise(
        array()
    )
    replacements = transform(
        candidates, lambda value: _pseudonymize_value(value, key, inverse)
    )
    scanned_df = with_column_once(docs.select("doc_id", "text"), "found", replacements)
    pseudonyms = F.filter("found", lambda candidate: candidate["kind"].isNotNull())
    rewritten = when(
        size(pseudonyms) > 0, _replace_matches(text, _CANDIDATE, col("found.value"))
    )
    return scanned_df.select(
        "doc_id",
        coalesce(rewritten, text).alias("text"),
        pseudonyms.alias("pseudonyms"),
    )
