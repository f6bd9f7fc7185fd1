import re
from datetime import date, timedelta
from ipaddress import IPv4Address

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from aliquot.llm import jobs
from aliquot.llm.pseudonyms import (
    DAY_RADICES,
    FIRST_DAY,
    LAST_DAY,
    feistel,
    pseudonymize,
)
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

# The secret and all PII in this module are synthetic test data.
SECRET = "made-up secret"
VALID_PII = {
    "Jane.Doe_7@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (229) 555-0138": "phone",
    "229-555-0138": "phone",
    "+44 20 7946 0958": "phone",
    "899-12-3456": "ssn",
    "192.0.2.17": "ip",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
}
INVALID_PII = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "666-12-3456",
    "123-00-3456",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "x4111111111111111",
    "version 2.0 of 12345",
]


def pseudonymize_values(spark, values, secret=SECRET):
    docs = make_documents_df(
        spark, [(n, f"é {value}, then") for n, value in enumerate(values)]
    )
    rows = sorted(
        collect_rows(
            pseudonymize(docs, secret).select("doc_id", "text", "pseudonyms.kind")
        )
    )
    assert all(text.startswith("é ") and text.endswith(", then") for _, text, _ in rows)
    return {value: (text[2:-6], kinds) for value, (_, text, kinds) in zip(values, rows)}


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(card):
    indexed_digits = enumerate(map(int, reversed(extract_digits(card))))
    return (
        sum(sum(divmod(digit * (1 + index % 2), 10)) for index, digit in indexed_digits)
        % 10
        == 0
    )


def passes_mod_97(iban):
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def test_pseudonyms_are_format_preserving_and_consistent(spark):
    validators = {"card": passes_luhn, "iban": passes_mod_97, "ip": IPv4Address}
    results = pseudonymize_values(spark, [*VALID_PII, *INVALID_PII])
    for value, kind in VALID_PII.items():
        pseudonymized, kinds = results[value]
        assert (
            kinds == [kind]
            and pseudonymized != value
            and validators.get(kind, bool)(pseudonymized)
        )
        assert kind == "ip" or shape(pseudonymized) == shape(value)
    assert all(results[value] == (value, []) for value in INVALID_PII)

    pseudonymized = {value: text for value, (text, _) in results.items()}
    assert (
        extract_digits(pseudonymized["4111 1111 1111 1111"])
        == pseudonymized["4111111111111111"]
    )
    assert extract_digits(pseudonymized["+1 (229) 555-0138"]) == "1" + extract_digits(
        pseudonymized["229-555-0138"]
    )
    day = date.fromisoformat(pseudonymized["2024-02-29"])
    assert (pseudonymized["29.02.2024"], pseudonymized["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    other_secret_results = pseudonymize_values(
        spark, list(VALID_PII), "another made-up secret"
    )
    assert all(other_secret_results[value] != results[value] for value in VALID_PII)


def test_feistel_network_is_a_permutation(spark):
    all_inputs = spark.range(3 * 7 * 4).selectExpr(
        "array(id % 3, id DIV 3 % 7, id DIV 21) AS digits"
    )
    permuted = feistel(lit("key"), col("digits").cast("array<int>"), lit([3, 7, 4]))
    pairs = collect_rows(all_inputs.select("digits", permuted))
    assert sorted(new for _, new in pairs) == sorted(old for old, _ in pairs)
    assert sum(old == new for old, new in pairs) < 8


def test_date_pseudonyms_are_unique_and_in_range(spark):
    assert DAY_RADICES[0] * DAY_RADICES[1] == (LAST_DAY - FIRST_DAY).days + 1
    days = [
        str(day + timedelta(n))
        for day in (FIRST_DAY, date(2099, 1, 1))
        for n in range(365)
    ]
    pseudonyms = {
        date.fromisoformat(text)
        for text, _ in pseudonymize_values(spark, days).values()
    }
    assert (
        len(pseudonyms) == len(days)
        and FIRST_DAY <= min(pseudonyms)
        and max(pseudonyms) <= LAST_DAY
    )


def test_round_trips_with_secret_and_leaves_edge_cases_unchanged(spark):
    pii_text = "\n".join([*VALID_PII, *INVALID_PII, "2024-02-29T10:00:00"] * 20)
    pseudonymized = pseudonymize(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, pii_text)]), SECRET
    )
    assert_rows(
        pseudonymized.where("size(pseudonyms) = 0").drop("pseudonyms"), EDGE_CASE_ROWS
    )
    assert pseudonymized.agg(F.sum(size("pseudonyms"))).first()[0] == 20 * (
        len(VALID_PII) + 1
    )
    restored = pseudonymize(pseudonymized, SECRET, inverse=True)
    assert_rows(restored.drop("pseudonyms"), [*EDGE_CASE_ROWS, (1, pii_text)])


def test_empty_table(spark):
    assert pseudonymize(make_documents_df(spark, []), SECRET).count() == 0


def test_job_replaces_all_emails_phone_numbers_and_ips(spark, lab_dir):
    def extract_pii(df):
        texts = " ".join(text for (text,) in collect_rows(df.select("text")))
        return re.findall(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", texts)

    before = extract_pii(spark.read.parquet(f"{lab_dir}/documents.parquet"))
    after = extract_pii(jobs.pseudonymous_texts(spark, lab_dir, SECRET))
    assert len(after) == len(before) > 0 and len(set(after)) == len(set(before))
    assert not set(before) & set(after)


def test_dates_with_month_names_preserve_format_and_map_consistently(spark):
    formats = ["%Y-%m-%d", "%d %B %Y", "%B %d, %Y", "%d-%b-%Y", "%b. %d %Y"]

    def format_date_variants(day, formats):
        text = "; ".join(map(day.strftime, formats))
        return f"{text}; {text.upper()}; {text.lower()}"

    days = [
        date(1900 + 17 * month - 9, month, 2 * month)
        for month in range(1, 13)
        if month != 5
    ]
    invalid_dates = "31 April 2020, February 29, 1900, Marching 3, 2021 and May 2021"
    rows = [
        *enumerate(format_date_variants(day, formats) for day in days),
        (-1, invalid_dates),
        (-2, "2 Jan 1908"),
    ]
    pseudonymized = pseudonymize(make_documents_df(spark, rows), SECRET)
    texts = dict(pseudonymized.select("doc_id", "text").collect())
    restored = dict(
        pseudonymize(pseudonymized, SECRET, inverse=True)
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, day in enumerate(days):
        pseudonym = date.fromisoformat(texts[doc_id][:10])
        assert pseudonym != day and texts[doc_id] == format_date_variants(
            pseudonym, formats
        )
        full_month_formats = [fmt.replace("%b", "%B") for fmt in formats]
        assert restored[doc_id] == format_date_variants(
            day, full_month_formats if pseudonym.month == 5 else formats
        )
    assert texts[-1] == invalid_dates
    assert texts[-2] == date.fromisoformat(texts[0][:10]).strftime("%d %b %Y")
