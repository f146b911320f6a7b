"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from trusswork.llm.queries import secret_findings
from trusswork.llm.secret_scan import (
    SECRET,
    STRONG_PATTERNS,
    WEAK_PATTERNS,
    find_secrets,
    redact_secrets,
)

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_TOKEN = "aB3dE5gH7jK9mN1pQ2sT4vW6yZ8cF0hJ/Lx+RuXo"


def find_high_confidence_secrets(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_regex}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def scan_secrets(spark, texts, **options):
    return [
        row.secrets
        for row in sorted(
            find_secrets(
                make_documents_df(spark, enumerate(texts)), **options
            ).collect()
        )
    ]


def test_strong_patterns_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "toKen",
        "ToKeN",
        "ſecret",
        "api_key",
        "=",
        ":",
        " ",
        "'",
        "🙂",
        "abc",
        "0f" * 6,
        ACCESS_KEY[:12],
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1000)]
    texts += ["token:token:abcdef", ACCESS_KEY[:-1]]
    strong_kinds = {rule.kind for rule in STRONG_PATTERNS}
    for text, findings in zip(texts, scan_secrets(spark, texts), strict=True):
        assert [
            (finding.kind, finding.start, finding.end)
            for finding in findings
            if finding.kind in strong_kinds
        ] == find_high_confidence_secrets(text)


def test_weak_patterns_require_complementary_match_in_same_scope(spark):
    cases = {
        HIGH_ENTROPY_TOKEN: [],
        f"{ACCESS_KEY} {HIGH_ENTROPY_TOKEN}": ["access", "opaque"],
        f"{ACCESS_KEY} {'z' * 40}": ["access"],
        f"{ACCESS_KEY}{' ' * 200}{HIGH_ENTROPY_TOKEN}": ["access", "opaque"],
        f"{ACCESS_KEY}{' ' * 201}{HIGH_ENTROPY_TOKEN}": ["access", "opaque"],
        f"{ACCESS_KEY}\n \r\n{HIGH_ENTROPY_TOKEN}": ["access"],
        "[a]\nuser=kim\npwd=x7!k": ["account", "passcode"],
        "[a]\nuser=kim\n[b]\npwd=x7!k": [],
        "user=kim host=db.test 10.0.0.1": [],
        f"pwd=x7!k {HIGH_ENTROPY_TOKEN}": [],
        f"user={HIGH_ENTROPY_TOKEN[:32]}": [],
        "postgres://db.test:5432/x pin: 1234": ["address", "passcode"],
    }
    results = scan_secrets(spark, cases)
    assert (
        dict(
            zip(cases, ([finding.kind for finding in findings] for findings in results))
        )
        == cases
    )


def test_links_matches_at_any_distance_within_but_not_across_scopes(spark):
    section = "[default]\naws_access_key_id = {}\naws_session_token = {}\naws_secret_access_key = {}\n"
    filler = " filler" * 20_000
    cross_scope_texts = [
        f"user=kim{filler}\n\npwd=x7!k",
        f"[a]\npwd=x7!k\n[b]\nuser=kim{filler}",
    ]
    cases = {
        section.format(ACCESS_KEY, "Zz" * 400, HIGH_ENTROPY_TOKEN): section.format(
            *["<SECRET>"] * 3
        ),
        f"pwd=x7!k{filler} user=kim": f"pwd=<SECRET>{filler} user=<SECRET>",
    } | {text: text for text in cross_scope_texts}
    redacted = redact_secrets(make_documents_df(spark, enumerate(cases)))
    assert [row.text for row in sorted(redacted.collect())] == list(cases.values())
    kinds = [
        [finding.kind for finding in findings]
        for findings in scan_secrets(spark, cases)
    ]
    assert kinds == [
        ["account", "access", "assign", "passcode", "opaque"],
        ["passcode", "account"],
        [],
        [],
    ]


def test_redacts_credentials_in_urls_and_sections_with_blank_lines_but_not_benign_text(
    spark,
):
    commit_sha = "3f" * 20
    benign_texts = [
        "Set primary_key=True as shown at https://docs.example.org/orm",
        f"Fixed in {commit_sha}, see https://git.example.org/x and version 1.2.3.4",
        "Write to https://example.org:8080/team/kim@example.org",
        f"[a]\nuser=kim\n[{'long name ' * 30}]\npwd=x7!k",
    ]
    cases = {
        "postgres://admin:madeUpPw9@db.test:5432/app": "postgres://<SECRET>:<SECRET>@db.test:5432/app",
        "redis://:madeUp@cache.test": "redis://:<SECRET>@cache.test",
        "[db]\nuser=kim\n\npwd=x7!k": "[db]\nuser=<SECRET>\n\npwd=<SECRET>",
        f"client_id=shop7 {commit_sha}": "client_id=<SECRET> <SECRET>",
    } | {text: text for text in benign_texts}
    redacted = redact_secrets(make_documents_df(spark, enumerate(cases)))
    assert [row.text for row in sorted(redacted.collect())] == list(cases.values())
    assert [
        [finding.kind for finding in findings]
        for findings in scan_secrets(spark, benign_texts)
    ] == [[], ["hex"], [], []]


def test_max_gap_limits_link_distance(spark):
    texts = [f"{ACCESS_KEY}{' ' * gap}{HIGH_ENTROPY_TOKEN}" for gap in (200, 201)]
    results = scan_secrets(spark, texts, max_gap=200)
    assert [[finding.kind for finding in findings] for findings in results] == [
        ["access", "opaque"],
        ["access"],
    ]


def test_links_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    fragments = [
        "user=kim",
        "pwd=x7!k",
        "10.0.0.1",
        "token=abcdefg",
        ACCESS_KEY,
        "\n\n",
        "filler",
        "filler" * 4,
    ]
    texts = [" ".join(rng.choices(fragments, k=20)) for _ in range(200)]
    rules = [rule for rule in STRONG_PATTERNS + WEAK_PATTERNS if not rule.min_entropy]
    for text, findings in zip(
        texts, scan_secrets(spark, texts, max_gap=30), strict=True
    ):
        matches = [
            (m.start(), m.end(), rule)
            for rule in rules
            for m in re.finditer(rule.pattern, text)
        ]
        expected = []
        for start, end, rule in matches:
            candidates = [
                (max(other_start - end, start - other_end), other_start)
                for other_start, other_end, other_rule in matches
                if (rule.role == SECRET) != (other_rule.role == SECRET)
                and 0 <= max(other_start - end, start - other_end) <= 30
                and "\n\n"
                not in text[min(start, other_start) : max(start, other_start)]
            ]
            if candidates or rule.strong:
                expected.append(
                    (rule.kind, start, min(candidates)[1] if candidates else None)
                )
        assert Counter(
            (finding.kind, finding.start, finding.linked_to) for finding in findings
        ) == Counter(expected)


def test_redaction_masks_only_secret_values(spark):
    long_text = random_text(random.Random(2), 200_000)
    cases = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (f'é token = "{"0f" * 20}" end', 'é token = "<SECRET>" end'),
        (f"{ACCESS_KEY} {HIGH_ENTROPY_TOKEN}", "<SECRET> <SECRET>"),
        (f"{long_text} password=abcdef", f"{long_text} password=<SECRET>"),
    ] * 2
    docs = add_edge_case_columns(
        make_documents_df(spark, [(None, text) for text, _ in cases]),
        "secrets",
        "masked",
    )
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes and "Exchange" not in get_executed_plan(
        redacted
    )
    assert row_counts(redacted, "text", "masked") == Counter(
        (masked, "own masked") for _, masked in cases
    )
    assert find_secrets(redacted).where("size(secrets) = 0").count() == len(cases)


def test_handles_empty_input(spark):
    assert (
        scan_secrets(spark, [])
        == redact_secrets(make_documents_df(spark, [])).collect()
        == []
    )


def test_query_reports_finding_counts_and_spans(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        findings = find_high_confidence_secrets(texts[row.doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in findings]
        counts = Counter(kind for kind, _, _ in findings)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
