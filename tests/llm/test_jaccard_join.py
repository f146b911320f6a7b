import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    replace_random_words,
    random_text,
    spaced_words,
)
from tests.sql_check import assert_matches_sql
from trusswork.llm import jaccard_join
from trusswork.llm.jaccard_join import (
    ShingleIndex,
    drop_near_duplicates,
    similar_groups,
)
from trusswork.llm.kernels.arrays import mix64
from trusswork.llm.kernels.shingles import prefix_signatures
from trusswork.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text, width):
    words = spaced_words(text)
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(rows, threshold=Fraction(3, 4), width=5):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    labels = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    return Counter(
        (doc_id, len(doc_shingles), label)
        for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels)
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 5), Fraction(1)])
def test_similar_sets_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    universe = np.sort(mix64(np.arange(300, dtype=np.uint64)))
    for _ in range(1500):
        counts = rng.choice([2, 3, 70, 80], len(universe), p=rng.dirichlet([0.3] * 4))
        sampled = rng.permutation(len(universe))[
            : rng.choice([1, 2, 4, 9, 20, 60, 250])
        ]
        overlap = -(-len(sampled) * threshold.numerator // threshold.denominator)
        # Worst case for prefix filtering: the sets differ in their rarest tokens.
        sampled = (
            sampled[np.lexsort((sampled, counts[sampled]))][::-1]
            if rng.random() < 0.5
            else sampled
        )
        is_left = rng.random(len(sampled) - overlap) < rng.choice([0, 0.5])
        overlap_bounds = []
        for unshared in (sampled[overlap:][is_left], sampled[overlap:][~is_left]):
            members = np.sort(np.r_[sampled[:overlap], unshared])
            overlap_bounds.append(
                dict(
                    zip(
                        *prefix_signatures(
                            universe[members], counts[members], threshold, 64
                        )
                    )
                )
            )
        assert any(
            min(bound, overlap_bounds[1].get(key, 0)) >= overlap
            for key, bound in overlap_bounds[0].items()
        )


def test_combination_signatures_scale_linearly_with_set_size():
    tokens = np.sort(mix64(np.arange(50_000, dtype=np.uint64)))
    keys, _ = prefix_signatures(tokens, np.full(len(tokens), 100), Fraction(3, 4), 64)
    assert len(keys) < 2 * len(tokens)
    assert not np.isin(keys, tokens).any()


@pytest.mark.parametrize(
    ("threshold", "width", "frequent"), [(0.75, 5, 4), (0.5, 1, 10)]
)
def test_groups_pairs_and_copies_match_brute_force(
    spark, monkeypatch, threshold, width, frequent
):
    monkeypatch.setattr(jaccard_join, "_TILE_MEMBERS", 4)
    rng, texts = random.Random(width), []
    for size in (3, 6, 12, 40, 90, 90, 200):
        variants = [random_text(rng, size)]
        for _ in range(25):
            variants.append(
                replace_random_words(
                    rng, rng.choice(variants), rng.randint(0, max(1, size // 25))
                )
            )
        texts += variants + [f"{variants[0]} {random_text(rng, size // 3)}"]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    index = ShingleIndex.build(
        make_documents_df(spark, rows),
        threshold,
        width,
        frequent=frequent,
        block_bytes=20_000,
    )
    groups = row_counts(index.groups(), "row_key.id", "n_shingles", "first_key.id")
    assert groups == brute_force(rows, Fraction(threshold), width)

    canonical_ids = {
        shingles(text, width): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    expected_copies = Counter(
        (doc_id, canonical_ids[shingles(text, width)]) for doc_id, text in rows
    )
    assert row_counts(index.copies(), "row_key.id", "first_key.id") == expected_copies
    assert row_counts(index.pairs(), "one.id", "other.id", "similarity") == Counter(
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in itertools.combinations(
            sorted(canonical_ids, key=canonical_ids.get), 2
        )
        if len(a & b) >= threshold * len(a | b)
    )
    shingle_sets = [shingles(text, width) for _, text in rows]
    assert row_counts(index.link_counts(), "row_key.id", "n_links") == Counter(
        (doc_id, sum(len(a & b) >= threshold * len(a | b) for b in shingle_sets) - 1)
        for (doc_id, _), a in zip(rows, shingle_sets)
    )


def test_duplicate_rows_spanning_blocks_count_as_separate_documents(spark):
    rng = random.Random(3)
    text = random_text(rng, 80)
    rows = (
        [(7, text)] * 40
        + [(None, text)] * 20
        + [(8, None)] * 30
        + [(5, replace_random_words(rng, text, 1)), (9, "x")]
    )
    index = ShingleIndex.build(make_documents_df(spark, rows), block_bytes=4_000)
    assert row_counts(
        index.groups(), "row_key.id", "n_shingles", "first_key.id"
    ) == brute_force(rows)
    expected_links = {(7, 60): 40, (None, 60): 20, (8, 0): 30, (5, 60): 1, (9, 0): 1}
    assert row_counts(index.link_counts(), "row_key.id", "n_links") == expected_links


def test_handles_edge_case_rows_with_large_scale_plans(spark, as_if_huge):
    rng = random.Random(0)
    long_text = random_text(rng, 50_000)
    words = [f"w{n}" for n in range(20)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, replace_random_words(rng, long_text, 500)),
        (22, long_text[: len(long_text) // 2]),
    ]
    rows += [
        (30, " ".join(words[:12])),
        (31, " ".join(words[:10]).upper()),
        (32, " ".join(words[3:12])),
    ]
    rows += [
        (None, "two words"),
        (40, "Two\twords"),
        (40, "Two\twords"),
        (40, "other"),
        (None, "alone"),
    ]
    actual = row_counts(
        similar_groups(
            add_edge_case_columns(make_documents_df(spark, rows), "n_shingles")
        ),
        *RESULT_COLUMNS,
    )
    assert actual == brute_force(rows)
    assert actual[31, 6, 30] == actual[32, 5, 32] == 1


def test_large_duplicate_group_needs_few_comparisons_per_document(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_verify = jaccard_join._verify
    base_text = random_text(rng, 200)
    rows = list(
        enumerate(
            [base_text] * 300
            + [replace_random_words(rng, base_text, 2) for _ in range(600)]
        )
    )

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.row_count)
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    assert row_counts(
        similar_groups(make_documents_df(spark, rows)), "component_id"
    ) == {(0,): 900}
    assert sum(pair_counts) < 4 * 600


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = random_text(random.Random(2), 100)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
        (5, "other"),
        (None, "x"),
    ]
    docs = add_edge_case_columns(make_documents_df(spark, rows), "stays")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(5, text), (8, None), (9, None), (5, "other"), (None, "x")]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir), NEAR_DUPLICATE_GROUPS_SQL, data_dir
    )
