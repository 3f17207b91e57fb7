"""Tests for URL rules and the character n-gram models that classify unmatched URLs."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from loanloom.errors import InputError
from loanloom.llm.queries import URL_RULES, url_verdicts
from loanloom.llm.url_filter import drop_blocked, classify_urls
from loanloom.llm.url_rules import ALLOW, BLOCK, Rule
from tests.llm.corpus import (
    sort_rows,
    generate_words,
    table_rows,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string"
# All URLs in this file are synthetic.
CASES = [
    (
        "http://A.Example.COM/en/1?x=/y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", BLOCK),
    (
        "http://m.www.example.com/en/#a",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("ftp://net/fr/a://b.com/", "net", "/fr/a://b.com/", "net/fr/", BLOCK),
    ("http://example.com", "example.com", "", None, None),
    ("http://example.com?to=/en/", "example.com", "", None, None),
    ("http://Ü@example.com:80/en/\nx", "Ü@example.com:80", "/en/\nx", None, None),
    ("http://a.net/" + "long/" * 20_000, "a.net", "/" + "long/" * 20_000, None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), SCHEMA)


def create_rules_df(spark, rules):
    rules_df = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    return rules_df.selectExpr("*", "'extra' AS ruling", "'extra' AS domain")


def extract_ngrams(url, order):
    normalised = re.sub(r"[^a-z0./:?&=#_%~-]", "*", re.sub("[0-9]", "0", url.lower()))
    padded = "^" * order + normalised + "$"
    return [padded[start : start + order + 1] for start in range(len(padded) - order)]


def fit_markov_model(urls, order):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_ngrams(url, order)):
        for start in range(order + 1):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def log_probability(ngram):
        probability = 1 / 40
        for start in reversed(range(order + 1)):
            if counts := counts_by_context.get(ngram[start:-1]):
                probability = (counts[ngram[-1]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    return log_probability


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, any_ansi_mode):
    rows = [
        *enumerate(case[0] for case in CASES),
        (0, CASES[0][0]),
        (None, CASES[0][0]),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result = classify_urls(pages_df, URL_RULES).collect()
    assert {row.verdict for row in result} == {ALLOW, BLOCK}
    actual = [(r.page_id, r.host, r.path, r.rule, r.rule and r.verdict) for r in result]
    assert sort_rows(actual) == sort_rows(
        (page_id, *CASES[page_id or 0][1:]) for page_id, _ in rows
    )


def test_rules_dataframe_gives_same_verdicts_as_rule_list(spark, as_on_a_cluster):
    urls = [case[0] for case in CASES] + ["http://" + "a." * 20_000 + "net/es/"]
    pages_df = pages(
        spark, urls + [f"http://hot.example.com/en/{n}" for n in range(30)]
    )
    unused_rules = [Rule(BLOCK, "example.com", f"/page/{n}") for n in range(2_000)]
    result_df = classify_urls(
        pages_df, create_rules_df(spark, [*URL_RULES, *URL_RULES, *unused_rules])
    )
    columns = ["page_id", "host", "path", "rule", "verdict"]
    assert sort_rows(result_df.select(columns)) == sort_rows(
        classify_urls(pages_df, URL_RULES).select(columns)
    )


def test_rules_dataframe_edge_cases(spark):
    rules = [(ALLOW, "a.org", "/"), (BLOCK, "A.org", None), (BLOCK, None, "/")]
    pages_df = pages(spark, ["http://www.a.org/x", "http://b.org/", None])
    result_df = classify_urls(pages_df, create_rules_df(spark, rules)).select(
        "page_id", "rule", "verdict"
    )
    assert sort_rows(result_df) == [
        (0, "a.org/", BLOCK),
        (1, None, ALLOW),
        (2, None, ALLOW),
    ]
    assert drop_blocked(pages_df, create_rules_df(spark, [])).count() == 3
    with pytest.raises(InputError):
        classify_urls(pages_df, create_rules_df(spark, [(None, "a.org", "/")]))


def test_drops_blocked_pages_and_preserves_columns(spark, as_on_a_cluster):
    allowed = [(1, "http://a.good/"), (1, "http://a.good/"), *[(None, None)] * 20]
    blocked = [(1, "http://a.bad/"), *[(None, "http://b.bad/")] * 20]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(allowed + blocked, SCHEMA)
    )
    pages_df = pages_df.selectExpr("*", "1 AS address", "2 AS verdict", "3 AS page")
    filtered_df = drop_blocked(pages_df, [Rule(BLOCK, "bad")])
    assert filtered_df.columns == pages_df.columns
    assert sort_rows(filtered_df.select("page_id", "url")) == sort_rows(allowed)


def test_log_ratios_match_reference_witten_bell_models(spark, medium_dir):
    result = url_verdicts(spark, medium_dir).collect()
    urls = {row["page_id"]: row["url"] for row in table_rows(medium_dir, "pages")}
    train_rows = [
        r for r in result if r.rule and zlib.crc32(urls[r.page_id].encode()) % 5
    ]
    allow_model, block_model = (
        fit_markov_model(
            [urls[row.page_id] for row in train_rows if row.verdict == verdict], 4
        )
        for verdict in (ALLOW, BLOCK)
    )
    assert len(result) == len(urls)
    for row in result:
        log_ratios = [
            block_model(ngram) - allow_model(ngram)
            for ngram in extract_ngrams(urls[row.page_id], 4)
        ]
        assert row.log_ratio == pytest.approx(sum(log_ratios) / len(log_ratios))


def test_unmatched_urls_get_verdict_of_similar_matched_urls(spark, as_on_a_cluster):
    def generate_urls(domain, seed):
        names = generate_words(seed, 60)
        news = [
            f"https://{name}.{domain}/news/science/{name}.html" for name in names[:30]
        ]
        spam = [
            f"http://win-{name}-casino.{domain}/?bonus={len(name)}77"
            for name in names[30:]
        ]
        return news, spam

    news, spam = generate_urls("org", 3)
    urls = [*news, *spam, *generate_urls("good", 1)[0], *generate_urls("bad", 2)[1]]
    result_df = classify_urls(
        pages(spark, urls), [Rule(ALLOW, "good"), Rule(BLOCK, "bad")]
    )
    unmatched_rows = result_df.where("rule IS NULL").orderBy("page_id").collect()
    assert [row.verdict for row in unmatched_rows] == [ALLOW] * 30 + [BLOCK] * 30


def test_allows_unmatched_urls_without_examples_of_both_classes(spark):
    result_df = classify_urls(
        pages(spark, ["http://a.bad/", "http://a.bed/"]), [Rule(BLOCK, "bad")]
    )
    assert sort_rows(result_df.select("verdict", "block_probability")) == [
        (ALLOW, None),
        (BLOCK, None),
    ]
    assert classify_urls(pages(spark, []), []).count() == 0


def test_rejects_unknown_verdict(spark):
    with pytest.raises(InputError):
        classify_urls(pages(spark, []), [Rule("maybe", "com")])
