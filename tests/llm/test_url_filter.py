import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from trusswork.llm import url_filter
from trusswork.llm.policy import URL_RULES
from trusswork.llm.queries import url_verdicts
from trusswork.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

SCHEMA = "url string"
RULES = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]


def random_urls(rng, host, language, count):
    return [
        f"http://{host}/{random_text(rng, 4, language).replace(' ', '-')}"
        for _ in range(count)
    ]


def log_likelihood(url, training_urls, order, min_count):
    """Compute the mean log-probability per character under a reference Witten-Bell model."""

    def ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[n - order : n], padded[n]) for n in range(order, len(padded))]

    context_counts = defaultdict(Counter)
    for context, symbol in (
        ngram for example in training_urls for ngram in ngrams(example)
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][symbol] += 1
    total = 0
    for context, symbol in ngrams(url):
        p = 1 / 256
        for backoff in range(order, -1, -1):
            if (counts := context_counts[context[backoff:]]).total() >= min_count:
                p = (counts[symbol] + len(counts) * p) / (counts.total() + len(counts))
        total += math.log(p)
    return total / (len(url) + 1)


def test_log_ratios_match_reference_and_classify_unmatched_urls(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(url_filter, "_MOST_COMMON_GRAMS", 500)
    rng = random.Random(0)
    allowed = random_urls(rng, "good.test", "en", 40)
    blocked = random_urls(rng, "bad.test", "ru", 40)
    unmatched = dict.fromkeys(random_urls(rng, "new.test", "en", 10), ALLOW)
    unmatched |= dict.fromkeys(random_urls(rng, "new.test", "ru", 10), BLOCK)
    pages = make_documents_df(
        spark,
        [(url,) for url in [*allowed, *blocked, *unmatched, *[blocked[0]] * 50]],
        SCHEMA,
    )
    rows_by_url = {
        row.url: row
        for row in classify_urls(add_edge_case_columns(pages), RULES, order=3).collect()
    }

    training_sets = [
        {url for url in urls if zlib.crc32(url.encode()) % 5}
        for urls in (blocked, allowed)
    ]
    for url, verdict in unmatched.items():
        block_score, allow_score = (
            log_likelihood(url, urls, 3, 2) for urls in training_sets
        )
        assert rows_by_url[url].log_ratio == pytest.approx(block_score - allow_score)
        assert (rows_by_url[url].rule, rows_by_url[url].verdict) == (None, verdict)
        assert (rows_by_url[url].block_probability > 0.5) == (verdict == BLOCK)


def test_rule_matching_handles_edge_case_urls(spark):
    long_path = "/" + "é" * 200_000
    expected = [
        (
            "HTTP://WWW.Example.COM/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", BLOCK),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", BLOCK),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", BLOCK),
        (f"http://com{long_path}", "com", long_path, "com/", ALLOW),
    ]
    unmatched = [
        ("http://a.com?/", "a.com", ""),
        ("://Ä.com:80/", "Ä.com:80", "/"),
        ("a.com/", "", ""),
    ]
    unscored = [(None, "", ""), ("", "", "")]
    pages = add_edge_case_columns(
        make_documents_df(
            spark, [row[:1] for row in expected + unmatched + unscored], SCHEMA
        ),
        "Host",
        "rule",
    )
    classified_df = classify_urls(pages, URL_RULES)
    columns = ("url", "host", "path", "rule", "verdict")
    assert row_counts(classified_df.where("rule IS NOT NULL"), *columns) == Counter(
        expected
    )
    assert row_counts(classified_df.where("rule IS NULL"), *columns[:3]) == Counter(
        unmatched + unscored
    )
    assert row_counts(classified_df.where("log_ratio IS NULL"), "verdict", "label") == {
        (ALLOW, "own label"): 2
    }


def test_allows_unmatched_urls_without_blocked_examples(spark):
    pages = make_documents_df(
        spark, [("http://good.test/a",), ("http://new.test/a",)], SCHEMA
    )
    assert row_counts(classify_urls(pages, RULES), "verdict", "log_ratio") == {
        (ALLOW, None): 2
    }


def test_tied_rules_block_and_invalid_verdict_raises(spark):
    pages = make_documents_df(spark, [("http://a.test/",)], SCHEMA)
    assert row_counts(
        classify_urls(pages, [UrlRule(ALLOW, "test"), UrlRule(BLOCK, "test")]),
        "verdict",
    ) == {(BLOCK,): 1}
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages, [UrlRule("maybe", "test")])


def test_rules_dataframe_matches_brute_force(spark):
    rng = random.Random(1)

    def random_location(max_labels):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("x/é", k=rng.randrange(4)))

    def find_best_match(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        ranked = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in matches
        ]
        return (host, path, *max(ranked)[2:]) if ranked else None

    rules = [(rng.choice([ALLOW, BLOCK]), *random_location(3)) for _ in range(150)] + [
        (BLOCK, "c", "")
    ]
    locations = [random_location(5) for _ in range(600)] + [("a." * 50_000 + "c", "/")]
    edge_case_rules = [*rules[:-1], rules[0], (BLOCK, "c", None), (BLOCK, None, "/")]
    rules_df = add_edge_case_columns(
        make_documents_df(
            spark, edge_case_rules, "verdict string, host string, path string"
        ),
        "blocks",
    )
    classified_df = classify_urls(
        make_documents_df(
            spark, [(f"x://{host}{path}",) for host, path in locations], SCHEMA
        ),
        rules_df,
    )
    expected = Counter(
        filter(None, (find_best_match(*location) for location in locations))
    )
    assert 100 < expected.total() < len(locations) == classified_df.count()
    assert (
        row_counts(
            classified_df.where("rule IS NOT NULL"), "host", "path", "verdict", "rule"
        )
        == expected
    )


def test_large_rule_table_with_skewed_host(spark):
    location_exprs = (
        "if(id % 2 = 0, 'wiki.test', id || '.test') AS host",
        "'/' || id || '/' AS path",
    )
    rules_df = spark.range(100_000).selectExpr(f"'{BLOCK}' AS verdict", *location_exprs)
    locations_df = spark.range(95_000, 105_000).selectExpr("id", *location_exprs)
    classified_df = classify_urls(
        locations_df.selectExpr("id", "'http://www.' || host || path || 'a' AS url"),
        rules_df,
    )
    verdicts_df = classified_df.selectExpr("id < 100000 AS is_listed", "verdict")
    assert row_counts(verdicts_df, "*") == {(True, BLOCK): 5000, (False, ALLOW): 5000}


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_documents_df(spark, [], SCHEMA), []).collect() == []


def test_query_classifies_every_page_without_python_udfs(spark, data_root, monkeypatch):
    plans, original_snapshot = [], url_filter.snapshot

    def snapshot_spy(df, **metrics):
        plans.append(get_executed_plan(df))
        return original_snapshot(df, **metrics)

    monkeypatch.setattr(url_filter, "snapshot", snapshot_spy)
    data_dir = str(data_root / "sf0.01")
    classified_df = url_verdicts(spark, data_dir)
    assert not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(classified_df)]
        for keyword in ("Python", "Arrow", "RDD")
    )
    assert row_counts(classified_df, "page_id") == row_counts(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )
    matched_rows = classified_df.where("rule IS NOT NULL").collect()
    assert sum(
        (row.block_probability > 0.5) == (row.verdict == BLOCK) for row in matched_rows
    ) > 0.8 * len(matched_rows)
