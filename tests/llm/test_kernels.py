from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import alphanumeric_words, spaced_words
from trusswork.llm.kernels import arrays, parcels
from trusswork.llm.kernels.texts import ALPHANUMERIC, NON_SPACE, TokenizedTexts

TEXTS = st.lists(
    st.none() | st.text(max_size=40) | st.text("aB \x00.é\n", max_size=60), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_regex_reference_without_hash_collisions(texts):
    for char_class, reference_tokenizer in (
        (NON_SPACE, spaced_words),
        (ALPHANUMERIC, alphanumeric_words),
    ):
        tokens = TokenizedTexts.of(pa.array(texts, pa.string()), char_class)
        expected = [
            word.encode() for text in texts for word in reference_tokenizer(text)
        ]
        assert tokens.values().to_pylist() == expected
        assert tokens.counts.tolist() == [
            len(reference_tokenizer(text)) for text in texts
        ]
        assert (
            len(set(zip(expected, tokens.hashes())))
            == len(set(expected))
            == len(set(tokens.hashes()))
        )


def test_long_token_hash_depends_on_every_character():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(TokenizedTexts.of(pa.array(variants), NON_SPACE).hashes())) == 100


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
@settings(deadline=None)
def test_merged_spans_preserve_coverage_and_do_not_overlap_or_touch(spans):
    starts = np.array([start for start, _ in spans], dtype=int)
    ends = np.array([start + size for start, size in spans], dtype=int)
    merged_starts, merged_ends = arrays.merge_spans(starts, ends)
    covered = [pos for span in zip(merged_starts, merged_ends) for pos in range(*span)]
    assert covered == sorted(
        {pos for span in zip(starts, ends) for pos in range(*span)}
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_batch_slices_cover_all_items_and_isolate_oversized_item():
    assert list(arrays.batch_slices(np.array([2, 2, 9, 1, 0]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(arrays.batch_slices(np.array([], dtype=int), 4)) == []


def test_router_returns_corpus_wide_counts_to_each_block():
    rng = np.random.default_rng(0)
    blocks = [
        arrays.mix64(rng.integers(0, 400, size).astype(np.uint64))
        for size in (300, 0, 200)
    ]
    expected = Counter(np.concatenate(blocks).tolist())

    def filter_by_block(block, table):
        return table.filter(pc.equal(table["block"], block))

    router = parcels.BlockRouter(3)
    partial_counts = parcels.concat_packets(
        [router.tally(hashes, block) for block, hashes in enumerate(blocks)]
    )
    totals = parcels.concat_packets(
        [
            router.total_repeats(filter_by_block(block, partial_counts))
            for block in range(3)
        ]
    )
    for block, hashes in enumerate(blocks):
        counts = router.corpus_counts(hashes, filter_by_block(block, totals))
        assert counts.tolist() == [expected[value] for value in hashes.tolist()]


def test_packets_stay_compact_with_ten_million_blocks():
    hashes = arrays.mix64(np.arange(700_000, dtype=np.uint64))
    packets = parcels.BlockRouter(10**7, span=3162).tally(hashes, block=5)
    assert len(packets) <= 3163 and packets.nbytes < 8 * len(hashes)
