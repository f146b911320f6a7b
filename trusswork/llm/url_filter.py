"""Classify URLs with allow/block rules, falling back to character n-gram models when no rule matches.

URLs allowed and blocked by the rules train two character-level language models (variable-order Markov
chains with Witten-Bell smoothing). Unmatched URLs are scored by their per-character log-likelihood
ratio, which is calibrated to a probability on held-out URLs. Rules and models are stored as
DataFrames, and every step uses built-in Spark SQL functions.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trusswork.llm.frames import string_column, unpack_row, pack_row
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import (
    Snapshot,
    run_in_snapshot_scope,
    get_shuffle_partitions,
    snapshot,
)

ALLOW, BLOCK = "allow", "block"

_PARTS = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER = 1 / 256
_CALIBRATION_FOLDS = 5
# An n-gram is common if it accounts for at least 1/N of all occurrences, so at most N can be common.
_MOST_COMMON_GRAMS = 400_000
# Variance floor that keeps calibration finite when all held-out URLs in a class have the same score.
_LEAST_VARIANCE = 1e-4


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    url_col: str = "url",
    order: int = 4,
    min_context_count: int = 2,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability`` to each row.

    The longest matching rule applies; ties prefer the longer host, then block over allow. An unmatched
    URL is blocked if its ``block_probability``, which assumes equal class priors, exceeds
    ``block_threshold``. The models use up to ``order`` characters of context, backing off from contexts
    seen fewer than ``min_context_count`` times. Each distinct URL is counted once, without truncation.

    ``rules`` may be a ``(verdict, host, path)`` DataFrame of any size, such as a blocklist. Null paths
    are treated as empty, null hosts never match, and duplicate rules and extra columns are ignored.

    A URL that is null or lacks ``://`` has an empty host and path. Null or empty URLs are allowed with
    a null score, as are all unmatched URLs if either model has no training data. Empty input produces
    empty output, and existing columns with the same names as the added ones are overwritten.
    """
    spark = pages.sparkSession
    packed_df = pack_row(pages, url=F.coalesce(string_column(url_col), F.lit("")))

    def score_distinct_urls() -> DataFrame:
        urls_df = snapshot(packed_df.where("url != ''").select("url").distinct())
        return _score_urls(
            _apply_rules(urls_df, _build_rule_table(spark, rules)),
            order,
            min_context_count,
        )

    model_verdict = F.when(
        F.col("block_probability") > block_threshold, BLOCK
    ).otherwise(ALLOW)
    scored_df = lookup_join(
        _with_host_and_path(packed_df),
        run_in_snapshot_scope(spark, score_distinct_urls),
        ["url"],
        "left",
    )
    scored_df = scored_df.withColumn("verdict", F.coalesce("label", model_verdict))
    return unpack_row(
        scored_df, "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def _with_host_and_path(urls_df: DataFrame) -> DataFrame:
    host, path = (F.regexp_extract("url", _PARTS, group) for group in (1, 2))
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls_df.withColumns({"host": lower_host, "path": path})


def _build_rule_table(
    spark: SparkSession, rules: Sequence[UrlRule] | DataFrame
) -> Snapshot:
    """Return ``(host, path, blocks)``, deduplicated by host and path.

    The ``dots`` metric is the maximum number of dots in any host.
    """
    if not isinstance(rules, DataFrame):
        rules_json = F.lit(json.dumps([rule._asdict() for rule in rules]))
        parsed_rules = F.from_json(
            rules_json, "array<struct<verdict: string, host: string, path: string>>"
        )
        rules = spark.range(0, 1, numPartitions=1).select(F.inline(parsed_rules))
    is_valid = F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    deduplicated_df = rules.groupBy(
        "host", F.coalesce("path", F.lit("")).alias("path")
    ).agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("blocks"),
        F.bool_and(is_valid).alias("is_valid"),
    )
    dot_count = F.regexp_count("host", F.lit(r"\."))
    rule_table = snapshot(
        deduplicated_df,
        invalid=F.count_if(~F.col("is_valid")),
        dots=F.zeroifnull(F.max(dot_count)),
    )
    if rule_table.metrics["invalid"]:
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    return rule_table.project("host", "path", "blocks")


def _apply_rules(urls_df: Snapshot, rules: Snapshot) -> DataFrame:
    """Return ``(url, rule, label)`` with each URL's best matching rule and verdict, or nulls if unmatched.

    Each URL is expanded to its host suffixes, then to only the path prefix lengths used by each suffix's
    rules. This avoids joining a URL against every rule for a host, no matter how many there are.
    """
    exploded_df = _with_host_and_path(urls_df).selectExpr(
        "*",
        f"explode(sequence(0, least(regexp_count(host, '[.]'), {rules.metrics['dots']}))) AS dots",
    )
    host_suffixes_df = exploded_df.selectExpr(
        "url", "substring_index(host, '.', -1 - dots) AS host", "path"
    )
    path_lengths_df = rules.derive(
        rules.selectExpr("host", "length(path) AS length").distinct()
    )
    candidates_df = lookup_join(host_suffixes_df, path_lengths_df, ["host"]).selectExpr(
        "url", "host", "left(path, length) AS path"
    )
    matches_df = lookup_join(candidates_df, rules, ["host", "path"]).selectExpr(
        "url",
        "struct(length(host || path), length(host), blocks, host || path AS rule) AS claim",
    )
    return (
        union_all([urls_df, matches_df])
        # Prevent partition coalescing, since each URL is later exploded into one row per character.
        .repartition(get_shuffle_partitions(urls_df.sparkSession), "url")
        .groupBy("url")
        .agg(F.max("claim").alias("winner"))
        .selectExpr(
            "url",
            "winner.rule",
            f"CASE winner.blocks WHEN true THEN '{BLOCK}' WHEN false THEN '{ALLOW}' END AS label",
        )
    )


def _score_urls(urls_df: DataFrame, order: int, min_context_count: int) -> DataFrame:
    is_held_out = F.crc32("url") % _CALIBRATION_FOLDS == 0
    urls_df = snapshot(urls_df.withColumn("held_out", is_held_out))
    # Split into characters once to keep the cost linear; each substring call would rescan from the start.
    symbols = F.regexp_extract_all(
        F.concat(F.lit(_START * order), "url", F.lit(_END)), F.lit("(?s)."), 0
    )
    ngrams_df = (
        urls_df.select(
            F.unhex(F.md5("url")).alias("key"),
            "label",
            "held_out",
            symbols.alias("symbols"),
        )
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.size("symbols") - order)))
        .withColumn("gram", F.array_join(F.slice("symbols", "place", order + 1), ""))
        .drop("symbols")
    )
    train_counts = (
        F.expr(f"count_if(label = '{label}' AND NOT held_out) AS {label}")
        for label in (ALLOW, BLOCK)
    )
    counts = snapshot(
        ngrams_df.groupBy("gram").agg(*train_counts, F.count("*").alias("uses")),
        learned=F.least(F.max(ALLOW), F.max(BLOCK)),
        uses=F.sum("uses"),
    )
    rule_results_df = urls_df.drop("held_out")
    if not counts.metrics["learned"]:
        return rule_results_df.selectExpr(
            "*", "double(NULL) AS log_ratio", "double(NULL) AS block_probability"
        )

    model = snapshot(_ngram_log_ratios(counts, order, min_context_count))
    log_ratios_df = snapshot(
        _join_log_ratios(ngrams_df, model, counts.metrics["uses"])
        .groupBy("key", "label", "held_out")
        .agg(F.avg("log_ratio").alias("log_ratio"))
    )
    calibrated_df = log_ratios_df.select(
        "key",
        "log_ratio",
        _calibrated_probability(log_ratios_df).alias("block_probability"),
    )
    return (
        rule_results_df.withColumn("key", F.unhex(F.md5("url")))
        .join(calibrated_df, "key")
        .drop("key")
    )


def _join_log_ratios(
    ngrams_df: DataFrame, model: Snapshot, total_occurrences: int
) -> DataFrame:
    """Join each n-gram to its log ratio. For large models, broadcast common n-grams and shuffle the rest.

    None of the shuffled n-grams is frequent enough to cause skew.
    """
    if model.is_small:
        return ngrams_df.join(model.sized_for_join(), "gram")
    is_common = F.col("uses") >= total_occurrences / _MOST_COMMON_GRAMS
    common_df = F.broadcast(model.where(is_common))
    rare_df = ngrams_df.join(common_df, "gram", "left_anti").join(
        model.where(~is_common).hint("merge"), "gram"
    )
    return ngrams_df.join(common_df, "gram").unionByName(rare_df)


def _ngram_log_ratios(
    counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character.

    With Witten-Bell smoothing, a character's probability is ``own + escape * p``, where ``p`` is its
    probability given the next shorter context. Each context has at most one row per character.
    """
    lengths = F.explode(F.sequence(F.lit(1), F.lit(order + 1)))
    suffixes_df = counts.withColumn("length", lengths).withColumn(
        "ending", F.right("gram", "length")
    )
    context_window = Window.partitionBy(F.left("ending", F.length("ending") - 1))

    def build_smoothing_terms(label: str) -> Column:
        total = F.sum(label).over(context_window)
        distinct_chars = F.count_if(F.col(label) > 0).over(context_window)
        has_min_count = total >= max(1, min_context_count)
        discounted_prob = F.when(
            has_min_count, F.col(label) / (total + distinct_chars)
        ).otherwise(0.0)
        backoff_weight = F.when(
            has_min_count, distinct_chars / (total + distinct_chars)
        ).otherwise(1.0)
        return F.struct(
            discounted_prob.alias("own"), backoff_weight.alias("escape")
        ).alias(label)

    def compute_probability(label: str) -> Column:
        return F.aggregate(
            "steps",
            F.lit(_UNSEEN_CHARACTER),
            lambda p, step: step[label]["own"] + step[label]["escape"] * p,
        )

    suffix_counts_df = suffixes_df.groupBy("ending").agg(
        F.sum(ALLOW).alias(ALLOW), F.sum(BLOCK).alias(BLOCK)
    )
    model = suffix_counts_df.select(
        "ending", build_smoothing_terms(ALLOW), build_smoothing_terms(BLOCK)
    )
    return (
        lookup_join(
            suffixes_df.select("gram", "uses", "length", "ending"), model, ["ending"]
        )
        .groupBy("gram", "uses")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", ALLOW, BLOCK))).alias(
                "steps"
            )
        )
        .select(
            "gram",
            "uses",
            F.log(compute_probability(BLOCK) / compute_probability(ALLOW)).alias(
                "log_ratio"
            ),
        )
    )


def _calibrated_probability(log_ratios_df: DataFrame) -> Column:
    """Return the block probability from two equal-variance Gaussians fitted to the held-out log ratios.

    Falls back to using the raw log ratio as the log-odds if the held-out URLs do not separate the classes.
    """
    held_out_by_label = log_ratios_df.where("held_out AND label IS NOT NULL").groupBy(
        "label"
    )
    moments_df = held_out_by_label.agg(
        F.avg("log_ratio").alias("mean"), F.var_pop("log_ratio").alias("variance")
    )
    class_stats = {row.label: row for row in moments_df.collect()}
    slope, midpoint = 1.0, 0.0
    if len(class_stats) == 2 and class_stats[BLOCK].mean > class_stats[ALLOW].mean:
        variance = max(
            _LEAST_VARIANCE,
            (class_stats[BLOCK].variance + class_stats[ALLOW].variance) / 2,
        )
        slope = (class_stats[BLOCK].mean - class_stats[ALLOW].mean) / variance
        midpoint = (class_stats[BLOCK].mean + class_stats[ALLOW].mean) / 2
    return 1 / (1 + F.exp(slope * (midpoint - F.col("log_ratio"))))
