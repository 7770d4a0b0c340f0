"""Tests for language identification: held-out accuracy and the effect of each signal. Hostnames are fictional."""

import html

import pytest

from stargauge.llm import language, queries
from stargauge.llm.tables import SCHEMAS, read_table
from tests.llm.rows import read_parquet_rows, table, collect_sorted_rows

ENGLISH = "the quick brown fox jumps over the lazy dog and then they all went through the woods"
GERMAN = "der schnelle braune Fuchs springt über den faulen Hund und dann gingen sie durch den Wald"


def compute_page_signals(spark, pages):
    return language.extract_page_signals(table(spark, pages, SCHEMAS["pages"]))


def create_labelled_df(spark, rows):
    return table(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_text_model(
        create_labelled_df(
            spark, [(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("?", None)]
        )
    )


def test_held_out_accuracy_with_incorrect_lang_attributes(spark, larger_data):
    fitted_model = language.fit_text_model(
        read_table(spark, larger_data, "documents").filter("doc_id % 2 = 0")
    )
    held_out = [
        row
        for row in read_parquet_rows(larger_data, "documents", "doc_id", "text", "lang")
        if row[0] % 2
    ]
    pages = [
        (
            doc_id,
            f"http://h{doc_id % 9}.example/",
            f"<html lang={lang if doc_id % 5 else 'en'}><p>{html.escape(text)}",
        )
        for doc_id, text, lang in held_out
    ]
    predictions = dict(
        collect_sorted_rows(
            language.identify_languages(
                compute_page_signals(spark, pages), fitted_model
            ),
            "page_id",
            "lang",
        )
    )
    assert sum(
        predictions[doc_id] == lang for doc_id, _, lang in held_out
    ) > 0.98 * len(held_out)


def test_sample_page_predictions_match_url_path_language(spark, sample_data):
    rows = queries.text_languages(spark, sample_data).collect()
    pages = [row for row in rows if row.page_id is not None]
    assert len(rows) - len(pages) == len(
        read_parquet_rows(sample_data, "documents", "doc_id")
    )
    assert len(pages) == len(read_parquet_rows(sample_data, "pages", "page_id"))
    assert sum(f"/{page.lang}/" in page.url for page in pages) >= 0.95 * len(pages)


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [("https://www.a.com/", ENGLISH)] * 60 + [
        ("https://shop.b.com/", GERMAN)
    ] * 20
    crawl += [("https://de.a.com/", GERMAN)] * 15 + [
        (f"https://c{i}.berlin/", GERMAN) for i in range(15)
    ]
    cases = [
        ("https://shop.b.com/", f"<html lang=de>{ENGLISH * 3}", "en"),
        ("https://new.org/", '<HTML class=x xml:lang="DE-at">', "de"),
        ("https://new.org/", "<meta content='de' http-equiv='Content-Language'>", "de"),
        ("HTTP://user@DE.A.COM.:80/x", "12345", "de"),
        ("https://new.b.com/", "", "de"),
        ("https://new.berlin/", None, "de"),
        ("unseen.de/page", "<html lang=xx>", "de"),
        ("https://new.org/", "", "en"),
        (None, None, "en"),
        ("not an address", GERMAN * 20_000, "de"),
    ]
    rows = [(None, *page) for page in crawl] + [
        (page_id, url, page_html) for page_id, (url, page_html, _) in enumerate(cases)
    ]
    result = language.identify_languages(
        compute_page_signals(spark, rows), model
    ).collect()
    assert len(result) == len(rows) and all(
        0.5 <= page.confidence <= 1 for page in result
    )
    predictions = {page.page_id: page.lang for page in result}
    assert [predictions[page_id] for page_id in range(len(cases))] == [
        expected for _, _, expected in cases
    ]


def test_prior_uses_hierarchical_smoothing(spark, model):
    rows = [
        (1, "http://x.a.org/", GERMAN * 9),
        (2, "http://y.a.org/", ENGLISH * 9),
        (3, "http://b.org/", GERMAN * 9),
    ]
    signals_df = compute_page_signals(spark, [*rows, (4, "http://x.a.org/", "")])
    global_prior = (2 + 1) / (3 + 2)
    suffix_prior = (2 + 10 * global_prior) / (3 + 10)
    domain_prior = (1 + 10 * suffix_prior) / (2 + 10)
    host_prior = (1 + 10 * domain_prior) / (1 + 10)
    blank_page = (
        language.identify_languages(signals_df, model).filter("page_id = 4").first()
    )
    assert (blank_page.lang, blank_page.confidence, blank_page.text_lang) == (
        "de",
        pytest.approx(host_prior),
        None,
    )


def test_empty_tables(spark, model):
    assert (
        language.identify_languages(compute_page_signals(spark, []), model).count() == 0
    )
    empty_model = language.fit_text_model(create_labelled_df(spark, []))
    signals_df = compute_page_signals(spark, [(1, "http://a.org/", ENGLISH)])
    assert collect_sorted_rows(
        language.identify_languages(signals_df, empty_model), "lang"
    ) == [("und",)]
