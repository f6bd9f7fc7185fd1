import pytest
from pyspark.sql.functions import lit

from aliquot.llm import jobs
from aliquot.llm.language import (
    declared_language,
    identify_languages,
    extract_main_text,
    train_profiles,
)
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

# Synthetic languages labelled with real language codes.
SYLLABLES = {
    "de": "sch ein ung keit über".split(),
    "en": "the ing wh ly ough".split(),
    "fr": "eau oi qué ç aux".split(),
}


def make_html_page(language=None, declared=None, seed=0):
    text = generate_text(seed, 60, SYLLABLES[language]) if language else "404"
    return f"<html{f' lang={declared!r}' if declared else ''}><p>{text}</p></html>"


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return df.withColumns({name: lit("extra") for name in ("host", "vote", "prior")})


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (code.upper(), generate_text(n, 50, SYLLABLES[code]))
        for code in SYLLABLES
        for n in range(20)
    ]
    rows += [
        (None, "no label"),
        ("not a code", None),
        ("?", "text"),
        ("en", None),
        ("en-GB", ""),
    ]
    return train_profiles(spark.createDataFrame(rows, "lang string, text string"))


def test_falls_back_to_strongest_available_signal(spark, profiles):
    sites = {"www.a.com": ("en", 90), "www.b.com": ("fr", 30), "de.b.com": ("de", 15)}
    background_rows = [
        (None, f"https://{host}/{n}", make_html_page(language, language, n))
        for host, (language, n_pages) in sites.items()
        for n in range(n_pages)
    ]
    cases = {
        "text overrules all": ("https://www.b.com/", make_html_page("de", "fr"), "de"),
        "declaration": ("https://new.org/", make_html_page(declared="fr-CA"), "fr"),
        "host": ("https://user@DE.b.com:8080/?to=//www.a.com", make_html_page(), "de"),
        "domain": ("https://new.b.com/", make_html_page(), "fr"),
        "country": ("https://new.at/", make_html_page(), "de"),
        "unknown declaration": (
            "https://www.b.com/",
            make_html_page(declared="tlh"),
            "fr",
        ),
        "nothing": (None, None, "en"),
        "broken address": ("not an address", "", "en"),
        "very long": (None, make_html_page("fr") * 3_000 + "<" * 50_000, "fr"),
    }
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases.values())]
    result = identify_languages(
        make_pages_df(spark, background_rows + rows + rows[:1]), profiles
    ).toPandas()
    assert len(result) == len(background_rows) + len(rows) + 1
    assert result.probability.between(1 / 3, 1).all()
    predictions = dict(zip(result.page_id, result.language))
    assert {name: predictions[n] for n, name in enumerate(cases)} == {
        name: language for name, (_, _, language) in cases.items()
    }


def test_prior_is_smoothed_from_suffix_to_host(spark, profiles):
    rows = [(n, "http://a.site.org/", make_html_page("de", seed=n)) for n in range(4)]
    rows += [
        (4, "http://other.org/", make_html_page("en")),
        (5, "http://a.site.org/", make_html_page()),
    ]
    prior = (4 + 1) / (5 + 3)
    for german_votes, total_votes in [(4, 5), (4, 4), (4, 4)]:
        prior = (german_votes + 10 * prior) / (total_votes + 10)
    prior_only_page = identify_languages(make_pages_df(spark, rows), profiles).where(
        "page_id = 5"
    )
    assert_rows(prior_only_page, [(5, "a.site.org", None, None, "de", prior)])


def test_extracts_declared_language_and_main_text_from_html(spark):
    html = lit(
        '<HTML dir=ltr><meta content="pt-BR" http-equiv="Content-Language">'
        '<script>a="</p>"</script>'
        "<nav>menu</nav><!-- <b>note</b> -->one&nbsp;<b>two</b><style>never closed"
    )
    parsed = (
        spark.range(1).select(declared_language(html), extract_main_text(html)).first()
    )
    assert (parsed[0], parsed[1].split()) == ("pt", ["one", "two"])


def test_empty_tables(spark, profiles):
    assert not identify_languages(make_pages_df(spark, []), profiles).collect()
    unlabelled_profiles = train_profiles(make_documents_df(spark, EDGE_CASE_ROWS))
    result = identify_languages(
        make_pages_df(spark, [(1, None, make_html_page("de", "de"))]),
        unlabelled_profiles,
    )
    assert_rows(result.select("language", "probability"), [("und", 1.0)])


def test_job_predictions_agree_with_url_paths_and_labels(spark, lab_dir):
    urls = spark.read.parquet(f"{lab_dir}/pages.parquet").select("page_id", "url")
    predictions = jobs.languages(spark, lab_dir)
    joined = predictions.join(urls, "page_id").toPandas()
    expected = joined.url.str.split("/").str[3]
    assert (joined.text_language == expected).mean() > 0.95
    assert (joined.language == expected).mean() >= (
        joined.text_language == expected
    ).mean()
    docs = spark.read.parquet(f"{lab_dir}/documents.parquet")
    assert (
        predictions.join(docs, "doc_id").where("language = lang").count()
        > 0.97 * docs.count()
    )
