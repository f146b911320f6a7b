import hashlib
import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    replace_random_words,
    random_text,
)
from trusswork.llm import text_blocks
from trusswork.llm.kernels.prefix_free import PrefixFreeParse
from trusswork.llm.kernels.texts import ConcatenatedTexts
from trusswork.llm.queries import repeated_passages
from trusswork.llm.suffix_dedup import remove_duplicate_substrings


def brute_force(rows, length):
    """Yield the expected document ID, size in bytes, removed spans and retained bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        removed_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - length + 1):
            if min_id_by_window[data[start : start + length]] < doc_id:
                removed_mask[start : start + length] = b"\1" * length
        boundaries = [
            pos
            for pos, (a, b) in enumerate(itertools.pairwise([0, *removed_mask, 0]))
            if a != b
        ]
        retained = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(zip(boundaries[::2], boundaries[1::2])), retained


def assert_matches_brute_force(df, rows, length=50, **options):
    result_rows = remove_duplicate_substrings(df, length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force(rows, length))


@given(
    st.lists(st.text("ab\x00", max_size=90), min_size=1, max_size=4),
    st.sampled_from([10, 11, 20, 50]),
)
@settings(deadline=None)
def test_prefix_free_parse_sorts_all_windows(texts, length):
    texts = [*texts, "a" * length]
    parser = PrefixFreeParse(length)
    concatenated = ConcatenatedTexts.of(pa.array(texts))
    positions, heads, tails = parser.phrases(concatenated)
    phrase_indices, offsets, differs_from_prev = parser.suffix_array(
        parser.contexts(concatenated.data, positions, heads, tails)
    )
    windows = [
        concatenated.data[start : start + length]
        for start in positions[phrase_indices] - offsets
    ]
    expected = sorted(
        text[n : n + length].encode()
        for text in texts
        for n in range(len(text) - length + 1)
    )
    assert windows == expected
    assert differs_from_prev.tolist() == [
        a != b for a, b in zip([None, *expected], expected)
    ]


@pytest.mark.parametrize(
    ("length", "crowded", "direct"), [(50, 2000, 99), (50, 3, 1), (13, 20, 99)]
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(
    spark, monkeypatch, length, crowded, direct
):
    monkeypatch.setattr(text_blocks, "_MOST_DIRECT_BLOCKS", direct)
    rng = random.Random(length + crowded)
    passages = [
        random_text(rng, rng.randint(3, 25), language)
        for language in ("en", "de", "ru")
        for _ in range(3)
    ]
    texts = [
        " ".join(rng.choice([random_text(rng, 6), *passages]) for _ in range(6))
        for _ in range(60)
    ]
    texts += [texts[0]] * 30 + [
        replace_random_words(rng, texts[1], 1) for _ in range(10)
    ]
    texts += ["ab" * 200, "ba" * 90, "a" * 300] * 2
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, length, block_bytes=5_000, crowded=crowded
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    passage = random_text(rng, 40)
    long_text = random_text(rng, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, passage),
        (None, passage),
        (20, passage),
        (20, passage),
    ]
    rows += [
        (20, f"also {passage}"),
        (21, passage[:49]),
        (22, passage[:50]),
        (23, f"{passage} | {passage}"),
    ]
    rows += [
        (30, long_text[:30]),
        (31, long_text[30:60]),
        (32, long_text),
        (2**62, f"{long_text[-70:]}!{long_text[:70]}"),
    ]
    assert_matches_brute_force(
        add_edge_case_columns(make_documents_df(spark, rows), "kept"), rows
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_null_input(spark, rows):
    assert_matches_brute_force(make_documents_df(spark, rows), rows)


def test_rejects_out_of_range_length(spark):
    with pytest.raises(ValueError, match="10 to 500"):
        remove_duplicate_substrings(make_documents_df(spark, []), 5)


def test_query_reports_sizes_and_digests(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert row_counts(repeated_passages(spark, data_dir), "*") == Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows, 50)
    )
