"""Queries that apply the corpus operators to a dataset's tables with production settings.

Each query takes ``(spark, data_dir)`` and processes every row of its table. Where the result can be
expressed in SQL, the query is paired with a DuckDB reference statement for testing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.llm.decontamination import find_contamination
from trusswork.llm.jaccard_join import similar_groups
from trusswork.llm.language_id import LanguageModel
from trusswork.llm.license_scan import find_notices
from trusswork.llm.mixing import mix_sources
from trusswork.llm.policy import (
    CORE_LICENSE_NAMES,
    TRAINING_MIX,
    URL_RULES,
    with_domain,
)
from trusswork.llm.secret_scan import STRONG_PATTERNS, find_secrets
from trusswork.llm.sharding import ShardTree, assign_shards
from trusswork.llm.suffix_dedup import remove_duplicate_substrings
from trusswork.llm.url_filter import classify_urls
from trusswork.llm.vector_search import PivotIndex
from trusswork.llm.vectors import quantize
from trusswork.llm.warc import normalise_archives, read_archives, write_archives
from trusswork.plans.snapshots import new_scratch_path
from trusswork.sources.tables import read_table

_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWER_SQL.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 50+ bytes and return per-document counts and a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the data from training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture as one row per sampled document and epoch, with its shuffle key."""
    mixture_df = mix_sources(
        with_domain(read_table(spark, data_dir, "documents")), TRAINING_MIX
    )
    return mixture_df.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "shuffle_key"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the crawl rules, falling back to models trained on those rules."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read back each record's metadata."""
    scratch_dir = new_scratch_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), f"{scratch_dir}/streams")
    normalise_archives(spark, f"{scratch_dir}/streams", f"{scratch_dir}/members")
    records_df = read_archives(spark, f"{scratch_dir}/members")
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with a Jaccard similarity of at least 0.75 over five-word shingles."""
    groups_df = similar_groups(
        read_table(spark, data_dir, "documents"), threshold=0.75, shingle_words=5
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL.format('text')}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(1, greatest(2, len(w) - 3)), lambda i: array_to_string(w[i:i + 4], ' ')))
            AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses found in each document. The ``base`` columns cover only exact core name matches."""

    def concat_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    exact_matches = F.filter(
        "notices",
        lambda match: (match.edits == 0) & match.notice.isin(*CORE_LICENSE_NAMES),
    )
    return (
        find_notices(read_table(spark, data_dir, "documents"))
        .withColumn("base", exact_matches)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            concat_labels("base").alias("base_labels"),
            concat_labels("notices").alias("labels"),
            F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        )
    )


EXACT_LICENSE_NAMES_SQL = f"""
WITH words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
names(phrase, label) AS (
    VALUES (['mit', 'license'], 'mit'), (['apache', 'license'], 'apache'),
        (['general', 'public', 'license'], 'gpl')),
places AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(w)), lambda i: w[i + 1:i + len(phrase)] = phrase)) AS place
    FROM words JOIN names ON list_contains(w, phrase[1]))
SELECT doc_id, any_value(len(w)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's findings as ``kind:start:end``, with counts and a hash of the strong matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return F.array_join(spans, ",")

    strong_kinds = [rule.kind for rule in STRONG_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*strong_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    quantized = quantize(F.col("embedding"), 256)
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 50 = 0"), k=5, skip_own_id=True
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: words covered and items matched."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item,
        unnest(list_transform(range(1, greatest(2, len(w) - 8)), lambda i: w[i:i + 9])) AS passage
    FROM (SELECT item_id, {_WORDS_SQL} AS w FROM benchmark) WHERE len(w) > 0),
passages AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS place,
        unnest(list_transform(range(1, len(w) - n + 2), lambda i: w[i:i + n - 1])) AS passage
    FROM words JOIN (SELECT DISTINCT len(passage) AS n FROM windows) ON n <= len(w)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(passage))) AS word
    FROM passages JOIN windows USING (passage))
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Build a manifest of the sharded corpus with each document's size, checksum, shard and slot.

    Shard assignment depends only on the key; ``grown_shard`` is the assignment after adding one shard.
    Size is the text length in bytes plus one separator. Null text is treated as empty, with checksum 0.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = (
        ShardTree.regular(n_shards + 1)
        .place(F.col("doc_id"))["shard"]
        .alias("grown_shard")
    )
    return assign_shards(manifest_df, ShardTree.regular(n_shards)).select(
        *manifest_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "region",
        "rack",
    )
