"""Near-duplicate clustering by exact Jaccard similarity of word shingles.

Shingle frequencies are counted across the corpus, and each distinct set is indexed by its prefix
signatures: single tokens where they are rare, and token pairs where they are frequent. Similar sets
are guaranteed to share a signature. Sets that share one form a *bucket* (the ``circle`` column).

Clustering avoids all-pairs comparison within a bucket. Members are first verified against the bucket's
representative, which resolves even a huge cluster of near duplicates with one comparison each. Only
members left in a different component are compared with the rest of the bucket. Pairs within a
component are skipped because they cannot change it, so the groups match those of the full join.
"""

from __future__ import annotations

import functools
import hashlib
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.llm.frames import row_key, unpack_row, pack_row
from trusswork.llm.kernels.arrays import lists
from trusswork.llm.kernels.parcels import BlockRouter
from trusswork.llm.kernels.shingles import shingle_sets, prefix_signatures
from trusswork.llm.text_blocks import BLOCK_BYTES, TextBlocks
from trusswork.operators.components import connected_components
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import (
    Snapshot,
    combine,
    run_in_snapshot_scope,
    settled,
    get_shuffle_partitions,
    snapshot,
)

_BANDS_PER_DOUBLING = 16
_TILE_MEMBERS = 64
_SETS_SCHEMA = (
    "id long, text_hash long, node long, size long, digest binary, "
    "tokens array<long>, signature array<long>, reach array<long>"
)


@dataclass(frozen=True)
class ShingleIndex:
    """An index of a corpus's shingle sets for a given Jaccard similarity ``threshold``.

    ``sets`` has one row per document. ``distinct`` has one row per distinct set that could match, with
    its ``first`` document and its number of ``copies``. ``circles`` has one row per bucket and member.
    Results identify documents by ``row_key``.
    """

    threshold: Fraction
    sets: Snapshot
    distinct: Snapshot
    circles: Snapshot

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
        frequent: int = 64,
        block_bytes: int = BLOCK_BYTES,
    ) -> ShingleIndex:
        """Build an index of 64-bit shingle hashes, splitting on ASCII whitespace and lowercasing A-Z.

        A text with fewer than ``shingle_words`` words is a single shingle. Null or blank text has no
        shingles and matches nothing. Long texts are not truncated, and the threshold is inclusive. Each
        row is a document, even if its integer id is duplicated or null, and null ids sort last. Empty
        input gives empty results, and other columns are ignored. ``frequent`` (the count at which shingles
        switch to pair signatures) and ``block_bytes`` (text size per task step) do not affect results.
        """
        if not 0 < threshold <= 1 or shingle_words < 1 or frequent < 2:
            raise ValueError(
                "need 0 < threshold <= 1, shingle_words >= 1 and frequent >= 2"
            )
        exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
        blocks = TextBlocks(docs, id_col, text_col, block_bytes)
        indexer = _Indexer(shingle_words, exact_threshold, frequent, blocks.addressing)
        sets = settled(
            blocks.visit(blocks.repeats(indexer.tokens), indexer.index, _SETS_SCHEMA)
        )
        distinct_sets = snapshot(
            sets.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("node"), F.min(_dedup_sort_key()), F.count("*"))
            .toDF("digest", "node", "first", "copies")
        )
        return cls(
            exact_threshold, sets, distinct_sets, _group_signatures(sets, distinct_sets)
        )

    def copies(self) -> DataFrame:
        """Return ``(row_key, n_shingles, first_key)``, mapping each document to the first with an identical set."""
        return self._with_firsts(self.distinct.project("digest", "first"))

    def pairs(self) -> DataFrame:
        """Return ``(one, other, similarity)`` for all similar pairs of distinct sets, keyed by their first documents.

        A cluster of n near duplicates has up to n (n - 1) / 2 pairs. :meth:`groups` avoids enumerating them.
        """
        first_docs = self.distinct.project("node AS id", "first")
        return ENDPOINTS.attach(self._all_links, first_docs).selectExpr(
            "least(src_first, dst_first).row_key AS one",
            "greatest(src_first, dst_first).row_key AS other",
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Return ``(row_key, n_links)``: how many other documents each one matches, including exact duplicates.

        Exact duplicates are counted without generating their pairs, so this costs no more than :meth:`pairs`.
        """
        weighted_edges = ENDPOINTS.attach(
            self._all_links, self.distinct.project("node AS id", "copies")
        )
        neighbour_counts = weighted_edges.selectExpr(
            "stack(2, src, dst_copies, dst, src_copies) AS (node, n_links)"
        )
        duplicate_counts = self.distinct.selectExpr(
            "node", "digest", "copies - 1 AS n_links"
        )
        agg_exprs = F.max("digest").alias("digest"), F.sum("n_links").alias("n_links")
        counts = (
            union_all([duplicate_counts, neighbour_counts])
            .groupBy("node")
            .agg(*agg_exprs)
            .drop("node")
        )
        return self._per_document(counts).selectExpr(
            "own.row_key", "zeroifnull(n_links) AS n_links"
        )

    def groups(self) -> DataFrame:
        """Return ``(row_key, n_shingles, first_key)``, mapping each document to the first in its component."""
        labelled = _with_component(self.distinct, self._components())
        first_docs = labelled.groupBy("component").agg(F.min("first").alias("first"))
        by_digest = lookup_join(
            labelled.select("digest", "component"), first_docs, ["component"]
        )
        return self._with_firsts(by_digest.drop("component"))

    def _components(self) -> Snapshot:
        """Return ``(node, component)`` for sets that match at least one other distinct set."""
        # The representative is the member with the smallest fraction of tokens rarer than the signature.
        representative_expr = F.expr(
            "max(struct(reach / size AS share, node, size, reach)) AS other"
        )
        representatives = snapshot(
            self.circles.groupBy("circle").agg(representative_expr)
        )
        edges = self._links(lookup_join(self.circles, representatives, ["circle"]))
        labels = connected_components(edges).project("id AS node", "component")

        labelled = snapshot(_with_component(self.circles, labels))
        bucket_labels = _with_component(
            representatives.select("circle", "other.node"), labels
        ).select("circle", "component")
        unmatched = snapshot(
            lookup_join(labelled, bucket_labels, ["circle", "component"], "left_anti")
        )
        if unmatched.row_count:
            candidates = _generate_candidates(labelled, unmatched, self.threshold)
            extra_edges = self._links(candidates.where("component != other.component"))
            if extra_edges.row_count:
                return connected_components(combine([edges, extra_edges])).project(
                    "id AS node", "component"
                )
        return labels

    def _links(self, candidates: DataFrame) -> Snapshot:
        """Prune candidate pairs by size and overlap bound (``reach``), then verify the rest."""
        may_match = _meets_threshold(
            F.least("reach", "other.reach"), F.expr("size + other.size"), self.threshold
        )
        pairs = candidates.where(may_match & F.expr("node != other.node")).selectExpr(
            "least(node, other.node) AS src", "greatest(node, other.node) AS dst"
        )
        return _verify(snapshot(pairs.distinct()), self._tokens, self.threshold)

    @functools.cached_property
    def _all_links(self) -> Snapshot:
        return self._links(
            _generate_candidates(self.circles, self.circles, self.threshold)
        )

    @functools.cached_property
    def _tokens(self) -> Snapshot:
        members = snapshot(self.circles.select("node").distinct()).sized_for_join()
        return settled(
            self.sets.join(members, "node", "left_semi").selectExpr(
                "node AS id", "tokens"
            )
        )

    def _with_firsts(self, first_docs: DataFrame) -> DataFrame:
        return self._per_document(first_docs).selectExpr(
            "own.row_key AS row_key",
            "size AS n_shingles",
            "coalesce(first, own).row_key AS first_key",
        )

    def _per_document(self, by_digest: DataFrame) -> DataFrame:
        # Many sets have a null digest, so give each a unique join key to avoid skew.
        digest = F.expr("coalesce(digest, binary(string(node))) AS digest")
        rows = self.sets.select("size", digest, _dedup_sort_key().alias("own"))
        return lookup_join(rows, by_digest, ["digest"], "left")


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", **options: Any
) -> DataFrame:
    """Build a temporary index with the given options and return its :meth:`ShingleIndex.groups`.

    Prepends the id column and ``component_id``: the smallest id in the component, or null if all are null.
    """
    groups = run_in_snapshot_scope(
        docs.sparkSession,
        lambda: ShingleIndex.build(docs, id_col=id_col, **options).groups(),
    )
    return groups.select(
        F.col("row_key.id").alias(id_col),
        F.col("first_key.id").alias("component_id"),
        "*",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: Any
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`similar_groups`, preserving all columns.

    Null ids sort last, and rows with the same id and text are deduplicated.
    """
    dedup_status = snapshot(
        similar_groups(docs, id_col=id_col, text_col=text_col, **options)
        .groupBy("row_key")
        .agg(
            F.expr("bool_or(row_key = first_key) AS stays"), F.count("*").alias("times")
        )
        .where("NOT stays OR times > 1"),
        repeated_firsts=F.count_if("stays"),
    )
    flagged = lookup_join(
        pack_row(docs, row_key=row_key(id_col, text_col)),
        dedup_status,
        ["row_key"],
        "left",
    )
    deduplicated = flagged.where("stays IS NULL")
    if dedup_status.metrics["repeated_firsts"]:
        deduplicated = deduplicated.unionByName(
            flagged.where("stays").dropDuplicates(["row_key"])
        )
    return unpack_row(deduplicated)


@dataclass(frozen=True)
class _Indexer:
    width: int
    threshold: Fraction
    frequent: int
    addressing: BlockRouter

    def tokens(self, rows: pa.Table) -> np.ndarray:
        return shingle_sets(rows["text"], self.width)[0]

    def index(self, rows: pa.Table, count_packets: pa.Table) -> pa.Table:
        """Index each row's set. Sets that could match get a digest; only its first row has non-empty arrays."""
        tokens, sizes = shingle_sets(rows["text"], self.width)
        counts = self.addressing.corpus_counts(tokens, count_packets)
        split_indices = np.cumsum(sizes)[:-1]
        digests, entries, seen = [], [], {None}
        for doc_tokens, doc_counts in zip(
            np.split(tokens, split_indices), np.split(counts, split_indices)
        ):
            signatures, overlap_bounds = prefix_signatures(
                doc_tokens, doc_counts, self.threshold, self.frequent
            )
            digest = hashlib.sha256(doc_tokens).digest() if len(signatures) else None
            digests.append(digest)
            entries.append(
                [
                    array[:0] if digest in seen else array
                    for array in (doc_tokens, signatures, overlap_bounds)
                ]
            )
            seen.add(digest)

        columns = {
            "id": rows["id"],
            "text_hash": rows["text_hash"],
            "node": (rows["block"][0].as_py() << 32) + np.arange(len(rows)),
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
        }
        for name, arrays in zip(("tokens", "signature", "reach"), zip(*entries)):
            columns[name] = lists(
                [len(array) for array in arrays], np.concatenate(arrays).view(np.int64)
            )
        return pa.table(columns)


def _group_signatures(sets: Snapshot, distinct_sets: Snapshot) -> Snapshot:
    """Return ``(circle, node, size, reach)``. Signatures shared by exactly the same sets form one bucket."""
    postings = (
        sets.where("size(signature) > 0")
        .join(distinct_sets.project("node").sized_for_join(), "node", "left_semi")
        .selectExpr("node", "size", "inline(arrays_zip(signature, reach))")
    )
    shared_signatures = settled(
        postings.groupBy("signature")
        .agg(F.expr("bit_xor(xxhash64(node)) AS circle"), F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )
    members = lookup_join(postings, shared_signatures, ["signature"]).groupBy(
        "circle", "node", "size"
    )
    return settled(members.agg(F.max("reach").alias("reach")))


def _generate_candidates(
    members: Snapshot, others: Snapshot, threshold: Fraction
) -> DataFrame:
    """Pair each member with the sets in ``others`` that share its bucket and could be similar.

    Members are binned into bands by size, and each set in ``others`` probes only the bands that pass the
    size and overlap bounds. A dissimilar set can therefore skip a large cluster entirely. Large bands are
    salted into tiles to spread them across tasks.
    """
    band_keys = ["circle", "band"]
    tile_keys = ["circle", "band", "tile"]
    banded = members.withColumn("band", F.floor(F.log2("size") * _BANDS_PER_DOUBLING))
    agg_exprs = F.ceil(F.count("*") / _TILE_MEMBERS), F.min("size"), F.max("reach")
    band_stats = (
        banded.groupBy(*band_keys)
        .agg(*agg_exprs)
        .toDF(*band_keys, "tiles", "least_size", "most_reach")
    )
    probes = snapshot(
        lookup_join(
            others.selectExpr("circle", "struct(*) AS other"), band_stats, ["circle"]
        )
        .where(
            _meets_threshold(
                F.least("most_reach", "other.reach"),
                F.expr("least_size + other.size"),
                threshold,
            )
        )
        .select(*band_keys, "tiles", "other")
    )

    probed_members = lookup_join(
        banded, probes.derive(probes.drop("other").distinct()), band_keys
    )
    salted = probed_members.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    replicated_probes = probes.selectExpr(
        *band_keys, "other", "explode(sequence(0, tiles - 1)) AS tile"
    )
    # The join fans out, so set the partition count explicitly rather than deriving it from the input size.
    return salted.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_keys
    ).join(replicated_probes, tile_keys)


def _verify(pairs: Snapshot, tokens: Snapshot, threshold: Fraction) -> Snapshot:
    overlaps = ENDPOINTS.attach(pairs, tokens).selectExpr(
        "src",
        "dst",
        "size(src_tokens) + size(dst_tokens) AS sizes",
        # The generator blocks filter pushdown, so the intersection is computed only once.
        "explode(array(size(array_intersect(src_tokens, dst_tokens)))) AS overlap",
    )
    matches = overlaps.where(
        _meets_threshold(F.col("overlap"), F.col("sizes"), threshold)
    )
    return settled(
        matches.selectExpr("src", "dst", "overlap / (sizes - overlap) AS similarity")
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold in exact arithmetic for two sets whose sizes sum to ``total_size``."""
    overlap = overlap.cast("long")
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _with_component(nodes: DataFrame, labels: Snapshot) -> DataFrame:
    labelled = lookup_join(nodes, labels, ["node"], "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _dedup_sort_key() -> Column:
    return F.expr("struct(id IS NULL AS unnamed, struct(id, text_hash) AS row_key)")
