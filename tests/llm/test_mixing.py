import hashlib
import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
    random_text,
    spaced_words,
)
from trusswork.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from trusswork.llm.queries import training_mixture

SCHEMA = "doc_id long, text string, domain string, lang string, source string"


def expected_budgets(config, capacities, budget, node=()):
    """Compute the exact budget of every node by weighted water-filling, capping each child at its capacity."""
    limits = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(node)] == node != leaf:
            limits[leaf[: len(node) + 1]] += capacity
    budgets, saturated = {node: budget}, set()
    while limits:
        active, remaining = limits.keys() - saturated, Fraction(
            budget - sum(limits[child] for child in saturated)
        )
        level = remaining / (sum(map(config.weight, active)) or 1)
        if not (
            newly_saturated := {
                child
                for child in active
                if level * config.weight(child) >= limits[child]
            }
        ):
            break
        saturated |= newly_saturated
    for child in limits:
        child_budget = (
            limits[child] if child in saturated else level * config.weight(child)
        )
        budgets |= expected_budgets(config, capacities, child_budget, child)
    return budgets


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def assert_matches_recipe(df, rows, config):
    """Assert that each leaf yields a prefix of its shuffled epochs and each node is within one document of budget."""
    candidates = defaultdict(list)
    supply = Counter()
    tokens_by_key = Counter()
    for (doc_id, text, *leaf), epoch in itertools.product(
        rows, range(config.max_epochs)
    ):
        if tokens := len(spaced_words(text)):
            key = md5(
                f"{config.seed}:{epoch}:{md5(text) if doc_id is None else doc_id}"
            )
            candidates[tuple(leaf)].append((epoch, key, tokens, doc_id, *leaf))
            supply[tuple(leaf)] += tokens
            tokens_by_key[tuple(leaf), key] += tokens
    columns = ("epoch", "shuffle_key", "n_tokens", "doc_id", "domain", "lang", "source")
    selected = row_counts(mix_sources(df, config), *columns)
    target_tokens = config.tokens or round(
        config.share * supply.total() / config.max_epochs
    )
    budgets = expected_budgets(config, supply, min(target_tokens, supply.total()))

    expected, selected_tokens = Counter(), Counter()
    for leaf, entries in candidates.items():
        cutoff = max((entry[:2] for entry in entries if entry in selected), default=())
        prefix = [entry for entry in entries if entry[:2] <= cutoff]
        expected.update(prefix)
        selected_tokens.update(
            {
                leaf[:depth]: sum(entry[2] for entry in prefix)
                for depth in range(len(leaf) + 1)
            }
        )
        assert abs(selected_tokens[leaf] - budgets[leaf]) <= max(
            tokens_by_key[leaf, entry[1]] for entry in entries
        )
    assert selected == expected
    assert all(
        abs(selected_tokens[node] - budgets[node])
        <= max(tokens_by_key.values(), default=0)
        for node in budgets
    )


def test_weights_multiply_across_hierarchy_levels():
    config = MixtureConfig(
        {("web",): 3, (WILDCARD, "en"): 2, ("web", "de"): 4}, tokens=1200
    )
    supply = {
        (domain, language): 10_000
        for domain in ("web", "books")
        for language in ("en", "de")
    }
    expected = {
        ("web", "en"): 300,
        ("web", "de"): 600,
        ("books", "en"): 200,
        ("books", "de"): 100,
    }
    assert config.allocate(supply) == expected


def test_reallocates_shortfall_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 500, ("b", "y"): 500}
    assert list(MixtureConfig(tokens=400).allocate(supply).values()) == [
        10,
        190,
        100,
        100,
    ]
    assert list(
        MixtureConfig(tokens=400).allocate(supply | {("a", "y"): 90}).values()
    ) == [10, 90, 150, 150]
    assert list(MixtureConfig(tokens=400, max_epochs=3).allocate(supply).values()) == [
        30,
        170,
        100,
        100,
    ]


def test_budgets_sum_to_target_and_respect_limits_and_zero_weights():
    rng = random.Random(0)
    for _ in range(200):
        supply = {
            tuple(rng.choices(["a", "b", "c", None], k=3)): rng.randint(1, 50)
            for _ in range(12)
        }
        config = MixtureConfig(
            {("a",): 0.7, (WILDCARD, "b"): 0, (WILDCARD, WILDCARD, "c"): 5},
            tokens=rng.randint(0, 900),
            max_epochs=2,
        )
        limits = {
            leaf: 0 if leaf[1] == "b" else 2 * tokens for leaf, tokens in supply.items()
        }
        budgets = config.allocate(supply)
        assert sum(budgets.values()) == min(config.tokens, sum(limits.values()))
        assert all(0 <= budgets[leaf] <= limit for leaf, limit in limits.items())


def test_rejects_invalid_config():
    for options in (
        {"weights": {("a",): -1}},
        {"share": float("nan")},
        {"max_epochs": 0},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**options)


def test_multi_epoch_selection_matches_reference(spark, either_size):
    rng = random.Random(1)
    leaves = [("web", "en", "hot")] * 12 + [
        ("web", "de", "a"),
        ("books", "en", "b"),
        ("books", "en", "c"),
    ]
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), *rng.choice(leaves))
        for n in range(400)
    ]
    assert_matches_recipe(
        make_documents_df(spark, rows, SCHEMA),
        rows,
        MixtureConfig({("web",): 3}, share=0.8, max_epochs=3, seed=7),
    )


def test_many_small_sources_do_not_outweigh_one_large_source(spark):
    rows = [(n, "word " * 1000, "small", "en", f"source {n}") for n in range(500)]
    rows += [(n, "word " * 1000, "large", "en", "one") for n in range(500, 1000)]
    assert_matches_recipe(
        make_documents_df(spark, rows, SCHEMA), rows, MixtureConfig(tokens=100_000)
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [(n, text, "web", None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, random_text(rng, 5), None, None, None) for _ in range(20)]
    rows += [(50, "twice over", "a", "b", "c")] * 9
    rows += [(60, random_text(rng, 100_000), "books", "en", "long")]
    docs = add_edge_case_columns(
        make_documents_df(spark, rows, SCHEMA), "epoch", "n_tokens", "counts"
    )
    assert_matches_recipe(docs, rows, MixtureConfig(tokens=90, max_epochs=2))


def test_uses_precomputed_token_counts_without_shuffling_texts(spark):
    docs = make_documents_df(
        spark,
        [(1, None, "a", 10), (2, "x", "a", None)],
        "doc_id long, text string, s string, n int",
    )
    mixture = mix_sources(
        docs, MixtureConfig(tokens=20, max_epochs=5), levels=["s"], tokens_col="n"
    )
    assert "hashpartitioning" not in get_executed_plan(mixture)
    assert row_counts(mixture, "doc_id", "epoch") == Counter([(1, 0), (1, 1)])


def test_handles_empty_input(spark):
    assert_matches_recipe(make_documents_df(spark, [], SCHEMA), [], MixtureConfig())


def test_query_approximates_target_weights(spark, data_root):
    mixture = training_mixture(spark, str(data_root / "sf0.1"))
    tokens = dict(mixture.groupBy("domain").sum("n_tokens").collect())
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(
        {"web": 0.5, "books": 0.25, "encyclopedia": 0.25}, abs=0.01
    )
