import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    random_text,
)
from tests.sql_check import assert_matches_sql
from trusswork.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    find_contamination,
)
from trusswork.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

ITEMS_SCHEMA = "item_id long, text string"


def brute_force(rows, items, window, slop):
    """Yield each row's ID, word count, matched word count, matched item IDs and ``(item, position)`` hits."""
    ngrams = set()
    for item_id, text in items:
        words = alphanumeric_words(text)
        item_key = None if item_id is None else str(item_id)
        ngrams |= {
            (item_key, tuple(words[n : n + window]))
            for n in range(max(len(words) - window + 1, bool(words)))
        }
    for doc_id, text in rows:
        words, hits = alphanumeric_words(text), set()
        for item_key, ngram in ngrams:
            for start in (n for n, word in enumerate(words) if word == ngram[0]):
                remaining = list(ngram)
                for pos, word in enumerate(
                    words[start : start + len(ngram) + slop], start
                ):
                    if (
                        remaining
                        and word == remaining[0]
                        and not (remaining := remaining[1:])
                    ):
                        hits |= {(item_key, n) for n in range(start, pos + 1)}
        matched_items = sorted({item_key for item_key, _ in hits} - {None})
        yield doc_id, len(words), len({pos for _, pos in hits}), tuple(
            matched_items
        ), frozenset(hits)


def summary(result_df):
    for row in result_df.collect():
        hits = frozenset(
            (match.item, n)
            for match in row.matches
            for n in range(match.start, match.end)
        )
        yield row.row_key.id, row.n_words, row.n_hit, tuple(row["items"]), hits


@pytest.fixture(scope="module")
def indexed(spark, tmp_path_factory):
    """Build a multi-segment index over texts with a tiny vocabulary, to produce many overlapping matches."""
    rng = random.Random(0)
    path = str(tmp_path_factory.mktemp("index") / "segments")
    rows = [
        (
            n,
            " ".join(
                rng.choices(["a", "B,", "c", "é", "9"], [8, 4, 2, 1, 1], k=n % 40)
            ),
        )
        for n in range(150)
    ]
    PositionalIndex.build(make_documents_df(spark, rows), path, segment_bytes=1_000)
    return rows, PositionalIndex.load(spark, path)


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"), [(5, 0, 10**6), (6, 2, 400), (1, 0, 10**6)]
)
def test_phrase_and_proximity_search_matches_brute_force(
    spark, indexed, window, slop, block_bytes
):
    rows, index = indexed
    items = [(n % 11, text[:24]) for n, text in rows[3::9]] + [
        (100, "9 é"),
        (101, "a a unknown a a"),
    ]
    result_df = index.search(
        make_documents_df(spark, items, ITEMS_SCHEMA),
        window,
        slop,
        block_bytes=block_bytes,
    )
    assert index.segments.select("segment").distinct().count() > 5
    assert Counter(summary(result_df)) == Counter(
        brute_force(rows, items, window, slop)
    )


def test_handles_edge_case_rows(spark, as_if_huge):
    passage = " ".join(f"w{n}" for n in range(12))
    head, tail = passage[:14], passage[15:]
    items = [(10, passage), (10, passage), (9, passage.upper()), (None, "no name")]
    items += [(1, None), (2, "..."), (3, "中文")]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, head),
        (21, tail),
        (22, passage),
        (22, passage),
        (22, "clean"),
    ]
    rows += [
        (None, "with NO-name"),
        (None, "clean"),
        (30, f"{random_text(random.Random(1), 100_000)} {passage[3:]}"),
    ]
    docs = add_edge_case_columns(make_documents_df(spark, rows), "n_hit")
    benchmark = add_edge_case_columns(
        make_documents_df(spark, items, ITEMS_SCHEMA), "item"
    )
    expected = list(brute_force(rows, items, 10, 0))
    assert Counter(summary(find_contamination(docs, benchmark))) == Counter(expected)

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert row_counts(clean_df, "doc_id", "text") == Counter(
        row for row, result in zip(rows, expected) if not result[2]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_handles_empty_input(spark, rows, items):
    result_df = find_contamination(
        make_documents_df(spark, rows), make_documents_df(spark, items, ITEMS_SCHEMA)
    )
    assert list(summary(result_df)) == list(brute_force(rows, items, 10, 0))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), BENCHMARK_OVERLAP_SQL, data_dir
    )
