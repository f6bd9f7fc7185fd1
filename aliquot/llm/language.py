"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from byte trigram counts in labelled documents. The other two factors are
estimated from the pages themselves by summing their text-only language probabilities. Priors are
smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and TLD towards
all pages. Short pages therefore follow their host's prior, while long pages have enough text to
override an incorrect language declaration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    exp,
    lit,
    log,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from aliquot.llm.arrays import (
    is_alphanumeric,
    sliced_udf,
    iter_slices,
    to_padded_utf8_buffer,
)
from aliquot.llm.corpus import sanitize_text
from aliquot.operators.evaluation import with_column_once
from aliquot.operators.joins import skew_join
from aliquot.workspace import materialize

BUCKET_BITS = 16
UNDETERMINED = "und"

# Country-code TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}


def language_code(tag: Column | str) -> Column:
    """Extract the two- or three-letter primary subtag from a tag such as ``en-GB``, or null."""
    return nullif(regexp_extract(lower(tag), r"\A\s*([a-z]{2,3})(?![a-z])", 1), lit(""))


def declared_language(html: Column) -> Column:
    """Extract the language from ``<html lang>``, falling back to the content-language meta tag."""
    patterns = (
        r"(?i)<html\b[^<>]*?[\s:]lang\s*=\s*[\"']?([a-z]+)",
        r"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*[\"']?([a-z]+)",
    )
    return coalesce(
        *(language_code(regexp_extract(html, pattern, 1)) for pattern in patterns)
    )


def extract_main_text(html: Column) -> Column:
    """Strip tags, entities, comments, scripts, styles and site boilerplate from a page."""
    non_content = (
        r"<(script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    )
    return regexp_replace(html, rf"(?is){non_content}|<[^<>]*>|&#?\w+;", " ")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram hash bucket at each byte (0 if it has no letters) and the text offsets."""
    data, offsets = to_padded_utf8_buffer(pc.utf8_lower(texts))
    letters = np.append(
        data * (is_alphanumeric(data) & (data > ord("9"))), np.zeros(2, np.uint8)
    )
    trigrams = letters[2:].astype(np.uint32)
    trigrams[offsets[1:] - 1] = 0
    for preceding_bytes in (letters[1:-1], letters[:-2]):
        trigrams <<= 8
        trigrams |= preceding_bytes
    trigrams *= np.uint32(0x9E3779B1)
    return (trigrams >> (32 - BUCKET_BITS)).astype(np.intp), offsets


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities over a fixed number of trigram hash buckets."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column | str) -> Column:
        """Return the text's log likelihood for each language, or all zeros if it has no letters."""

        def score_batch(texts: pa.Array) -> pa.Array:
            buckets, offsets = _hash_trigrams(texts)
            sums = [
                np.add.reduceat(profile.take(buckets), offsets[:-1])
                for profile in log_probs
            ]
            # Each byte appears in three trigrams but should only count once.
            return pa.array(list(np.column_stack(sums) / 3), pa.list_(pa.float64()))

        log_probs = self.log_probabilities
        return sliced_udf(lambda: score_batch, "array<double>")(sanitize_text(text))


def train_profiles(docs: DataFrame, smoothing: float = 0.01) -> LanguageProfiles:
    """Train trigram profiles on every ``text`` whose ``lang`` is a language code.

    Each profile is mixed with a uniform distribution of weight ``smoothing``. Only aggregated
    counts are collected to the driver. With no labelled text, the only language is ``und``.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_slices(texts):
                    chunk_counts = np.bincount(
                        _hash_trigrams(texts[chunk])[0], minlength=2**BUCKET_BITS
                    )
                    counts_by_language[language] = (
                        counts_by_language.get(language, 0) + chunk_counts
                    )
        for language, bucket_counts in counts_by_language.items():
            buckets = np.flatnonzero(bucket_counts[1:]) + 1
            yield pa.record_batch(
                [pa.repeat(language, len(buckets)), buckets, bucket_counts[buckets]],
                column_names,
            )

    column_names = ["lang", "bucket", "n"]
    labelled = (
        docs.select(language_code("lang"), sanitize_text())
        .toDF("lang", "text")
        .dropna()
    )
    partial_counts = labelled.mapInArrow(
        count_trigrams, "lang string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    if not len(totals):
        return LanguageProfiles([UNDETERMINED], np.zeros((1, 2**BUCKET_BITS)))
    languages, language_indices = np.unique(
        totals["lang"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    counts[language_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    log_probs = np.log((1 - smoothing) * frequencies + smoothing / 2**BUCKET_BITS)
    log_probs[:, 0] = 0
    return LanguageProfiles(languages.tolist(), log_probs)


def _total(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def _with_softmax(df: DataFrame, output_column: str, logits: Column) -> DataFrame:
    """Add the softmax of ``logits`` as ``output_column``."""
    df = with_column_once(df, "logs", logits)
    df = with_column_once(df, "top", array_max("logs"))
    exp_logits = transform("logs", lambda x: exp(x - col("top")))
    df = with_column_once(df, "sum", _total(exp_logits))
    return df.withColumn(
        output_column, transform(exp_logits, lambda x: x / col("sum"))
    ).drop("logs", "top", "sum")


def _extract_language_signals(
    pages: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Extract URL parts, declared language, text log likelihoods and their softmax (``vote``)."""
    html = sanitize_text("html")
    host_pattern = r"\A\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
    host = regexp_extract(lower(coalesce("url", lit(""))), host_pattern, 1)
    signals = pages.select(
        "page_id",
        host.alias("host"),
        coalesce(declared_language(html), lit("")).alias("declared"),
        profiles.log_likelihoods(extract_main_text(html)).alias("likelihoods"),
    )
    has_letters = (array_min("likelihoods") < 0).cast("double")
    with_votes = _with_softmax(signals, "vote", col("likelihoods"))
    return with_votes.withColumns(
        {
            "vote": transform("vote", lambda prob: prob * has_letters),
            "domain": substring_index("host", ".", -2),
            "suffix": substring_index("host", ".", -1),
        }
    )


def identify_languages(
    pages: DataFrame,
    profiles: LanguageProfiles,
    prior_strength: float = 10.0,
    hint_confidence: float = 0.9,
) -> DataFrame:
    """Identify the language of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``declared``, ``text_language`` (the text-only prediction),
    ``language`` and its posterior ``probability``. Missing signals are null and contribute no
    evidence, so a page with no signals gets the most common language. Ties are broken
    alphabetically. Every row is kept and counted regardless of its ID; other columns are ignored.

    Each smoothing level has a pseudocount of ``prior_strength`` pages. ``hint_confidence`` is the
    prior probability that a declared language or country-code TLD is correct. Each page is excluded
    from its own prior (leave-one-out). Only the likelihoods are shuffled, never the HTML.
    """
    languages = lit(profiles.languages)
    n_languages = len(profiles.languages)
    signals = materialize(_extract_language_signals(pages, profiles))
    vote_sums = array(
        *(coalesce(F.sum(col("vote")[i]), lit(0.0)) for i in range(n_languages))
    )

    def with_leave_one_out_counts(df: DataFrame, key: str) -> DataFrame:
        counts_by_key = (
            signals.where(col(key) != "").groupBy(key).agg(vote_sums.alias("tally"))
        )
        joined = skew_join(df, counts_by_key, [key], "left")
        other_counts = zip_with(
            coalesce("tally", "vote"), "vote", lambda total, vote: F.abs(total - vote)
        )
        return with_column_once(joined.drop("others"), "others", other_counts).drop(
            "tally"
        )

    def apply_language_hint(language: Column, base_probs: Column) -> Column:
        def interpolate(code: Column, base_prob: Column) -> Column:
            return (
                hint_confidence * (code == language).cast("double")
                + (1 - hint_confidence) * base_prob
            )

        is_known = array_contains(languages, language)
        return when(is_known, zip_with(languages, base_probs, interpolate)).otherwise(
            base_probs
        )

    counts_by_has_declared = dict(
        signals.groupBy(col("declared") != "").agg(vote_sums).collect()
    )
    global_counts = sum(
        map(np.array, counts_by_has_declared.values()), np.ones(n_languages)
    )
    tld_language_pairs = [
        (tld, code) for code, tlds in COUNTRY_SUFFIXES.items() for tld in tlds
    ]
    tld_language = map_from_arrays(*map(lit, map(list, zip(*tld_language_pairs))))[
        col("suffix")
    ]
    prior = apply_language_hint(
        tld_language, lit((global_counts / global_counts.sum()).tolist())
    )
    df = signals.withColumn("prior", prior)
    for level in ("suffix", "domain", "host"):
        df = with_column_once(
            with_leave_one_out_counts(df, level),
            "weight",
            _total("others") + prior_strength,
        )
        prior = zip_with(
            "others", "prior", lambda n, p: (n + prior_strength * p) / col("weight")
        )
        df = df.withColumn("prior", prior).drop("weight")

    declared_counts = lit(counts_by_has_declared.get(True, [0.0] * n_languages))
    declaration_prior = apply_language_hint(
        col("declared"), lit([1 / n_languages] * n_languages)
    )
    df = with_column_once(
        with_leave_one_out_counts(df, "declared"), "expected", declaration_prior
    )

    def log_posterior(text_log_likelihood: Column, i: Column) -> Column:
        smoothed_count = col("others")[i] + prior_strength * col("expected")[i]
        declaration_prob = smoothed_count / (
            declared_counts[i] - col("vote")[i] + prior_strength
        )
        declaration_log_likelihood = when(
            col("declared") != "", log(declaration_prob)
        ).otherwise(0.0)
        return text_log_likelihood + declaration_log_likelihood + log(col("prior")[i])

    def argmax_language(column: str) -> Column:
        return languages[(array_position(column, array_max(column)) - 1).cast("int")]

    return _with_softmax(
        df, "posterior", transform("likelihoods", log_posterior)
    ).select(
        "page_id",
        *(nullif(col(name), lit("")).alias(name) for name in ("host", "declared")),
        when(array_max("vote") > 0, argmax_language("vote")).alias("text_language"),
        argmax_language("posterior").alias("language"),
        array_max("posterior").alias("probability"),
    )
