import random
from collections import Counter

import pyarrow as pa

from tests.llm.corpora import (
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    random_text,
)
from trusswork.llm import text_blocks
from trusswork.llm.kernels.parcels import PACKET_SCHEMA
from trusswork.llm.suffix_dedup import remove_duplicate_substrings
from trusswork.llm.text_blocks import TextBlocks


def test_spreads_heavily_duplicated_rows_across_blocks(spark, either_size, monkeypatch):
    monkeypatch.setattr(text_blocks, "_LOT_ROWS", 64)
    rng = random.Random(0)
    rows = (
        [(n, random_text(rng, 20)) for n in range(300)]
        + [(1, random_text(rng, 20))] * 700
        + [(None, None)] * 640
    )
    blocks = TextBlocks(
        add_edge_case_columns(make_documents_df(spark, rows), "repeat"),
        "doc_id",
        "text",
        block_bytes=16_000,
    )

    def with_block_size(block: pa.Table, _: pa.Table) -> pa.Table:
        return block.select(["id", "text"]).append_column(
            "rows", pa.array([len(block)] * len(block))
        )

    empty_packets_df = spark.createDataFrame([], PACKET_SCHEMA)
    result_rows = blocks.visit(
        empty_packets_df, with_block_size, "id long, text string, rows long"
    ).collect()
    assert Counter((row.id, row.text) for row in result_rows) == Counter(rows)
    assert (
        max(row.rows for row in result_rows)
        < 2 * len(rows) / blocks.addressing.blocks
        < 640
    )


def test_identical_rows_in_different_blocks_are_not_deduplicated_against_each_other(
    spark,
):
    passage = random_text(random.Random(1), 60)
    rows = [(2, passage)] * 50 + [(3, f"<{passage}>")] * 50 + [(None, passage)] * 50
    deduplicated_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), block_bytes=4_000
    )
    counts = row_counts(
        deduplicated_df.selectExpr("doc_id", "string(kept) AS kept"), "doc_id", "kept"
    )
    assert counts == {(2, passage): 50, (3, "<>"): 50, (None, passage): 50}
