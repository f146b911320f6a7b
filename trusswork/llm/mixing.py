"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into leaves, by default one per domain, language and source. The budget is
allocated top-down by weight. A node's shortfall is redistributed to its siblings first, and only the
remainder goes to the siblings of its parent. Each leaf then fills its budget with full epochs of its
documents plus one partial epoch, each in its own seeded order.

Document text is never shuffled. Running token totals are computed over evenly sized partitions,
regardless of leaf size, to find each partial epoch's cutoff. A second scan selects rows up to it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.llm.frames import quoted_col, string_column, unpack_row, pack_row
from trusswork.llm.kernels.texts import NON_SPACE
from trusswork.plans.joins import lookup_join
from trusswork.plans.ordering import RangePartitionedRows
from trusswork.plans.snapshots import run_in_snapshot_scope, snapshot

WILDCARD = "*"

# Budgets are allocated on the driver, which collects one row per leaf.
MAX_LEAVES = 200_000

_BUDGET_TYPE = pa.struct(
    {"leaf": pa.list_(pa.string()), "whole_epochs": pa.int32(), "rest": pa.int64()}
)
_PLAN_TYPE = pa.struct(
    [*list(_BUDGET_TYPE)[:2], ("last_key", pa.string()), ("is_taken", pa.bool_())]
)

Path = tuple[str | None, ...]


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``weights`` maps a node's path to its weight relative to its siblings: ``("web",)``, ``("web", "en")``,
    or ``(WILDCARD, "en")`` to match a name under any parent. Unlisted nodes, including null ones, use
    ``default_weight``. The budget is ``tokens`` if set, otherwise ``share`` times the available tokens.
    No document is used more than ``max_epochs`` times, so a mixture can fall short of its budget.
    """

    weights: Mapping[Path, float] = field(default_factory=dict)
    default_weight: float = 1
    tokens: int | None = None
    share: float = 1
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = [
            *self.weights.values(),
            self.default_weight,
            self.tokens or 0,
            self.share,
        ]
        if not all(0 <= value < math.inf for value in values) or self.max_epochs < 1:
            raise ValueError(
                "weights and budgets must be finite and not negative, and max_epochs positive"
            )

    def weight(self, path: Path) -> Fraction:
        wildcard_path = (*[WILDCARD] * (len(path) - 1), path[-1])
        return Fraction(
            str(
                self.weights.get(
                    path, self.weights.get(wildcard_path, self.default_weight)
                )
            )
        )

    def allocate(self, token_counts: Mapping[Path, int]) -> dict[Path, int]:
        """Return the token budget for each leaf, given its available token count."""
        total_budget = (
            round(self.share * sum(token_counts.values()))
            if self.tokens is None
            else self.tokens
        )
        capacities = {
            leaf: tokens
            * self.max_epochs
            * all(self.weight(leaf[: depth + 1]) for depth in range(len(leaf)))
            for leaf, tokens in token_counts.items()
        }
        return self._descend((), capacities, total_budget)

    def _descend(
        self, node: Path, capacities: Mapping[Path, int], budget: int
    ) -> dict[Path, int]:
        if node in capacities:
            return {node: budget}
        subtrees = defaultdict(dict)
        for leaf, capacity in capacities.items():
            subtrees[leaf[: len(node) + 1]][leaf] = capacity
        children = sorted(subtrees, key=lambda child: (child[-1] is None, child[-1]))
        limits = [sum(subtrees[child].values()) for child in children]
        budgets = {}
        for child, child_budget in zip(
            children, _allocate_budget(budget, [*map(self.weight, children)], limits)
        ):
            budgets |= self._descend(child, subtrees[child], child_budget)
        return budgets


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    levels: Sequence[str] = ("domain", "lang", "source"),
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Sample documents according to ``config``, returning each full row once per epoch that includes it.

    Adds or overwrites ``n_tokens``, ``epoch`` (zero-based) and ``shuffle_key``, the seeded sort key
    within an epoch. Tokens are words separated by ASCII whitespace, unless ``tokens_col`` provides a
    count. Documents are never split. The document that crosses a leaf's budget is included if that
    brings the running total closer to the cumulative budget, and the difference carries over to the next
    leaf. This keeps every node within one document of its budget, regardless of how many leaves it has.

    A null in any of the ``levels`` is treated as a regular node. Rows without tokens, such as those with
    null or empty text, are never selected. Rows are ordered by ID, falling back to text if the ID is
    null; tied rows, such as duplicates, are selected together. Empty input produces empty output.
    """
    word_count = F.regexp_count(string_column(text_col), F.lit(f"{NON_SPACE}+"))
    packed_df = pack_row(
        docs,
        leaf=F.array(*map(string_column, levels)),
        name=F.coalesce(string_column(id_col), F.md5(string_column(text_col))),
        counts=F.array(
            (quoted_col(tokens_col) if tokens_col else word_count).cast("long")
        ),
    )
    # Explode to block predicate pushdown, which would recompute the word count for the filter.
    packed_df = packed_df.withColumn("n_tokens", F.explode_outer("counts")).where(
        "n_tokens > 0"
    )
    plan_df = run_in_snapshot_scope(
        docs.sparkSession,
        lambda: _build_sampling_plan(
            packed_df.select("leaf", "name", "n_tokens"), config
        ),
    )
    selected_df = (
        lookup_join(packed_df, plan_df, ["leaf"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "whole_epochs")))
        .withColumn("shuffle_key", _shuffle_key(config, "epoch"))
        .where(
            "epoch < whole_epochs OR shuffle_key < last_key OR (shuffle_key = last_key AND is_taken)"
        )
    )
    return unpack_row(selected_df, "n_tokens", "epoch", "shuffle_key")


def _build_sampling_plan(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``whole_epochs``, partial-epoch cutoff ``last_key``, and inclusion flag ``is_taken``."""
    sizes_df = snapshot(sizes_df)
    leaves = sizes_df.groupBy("leaf").agg(F.sum("n_tokens")).take(MAX_LEAVES + 1)
    if len(leaves) > MAX_LEAVES:
        raise ValueError(
            f"the levels make over {MAX_LEAVES} leaves; group rare values under one name"
        )
    token_counts = {tuple(leaf): tokens for leaf, tokens in leaves}
    budgets = [
        (leaf, *divmod(budget, token_counts[leaf]))
        for leaf, budget in config.allocate(token_counts).items()
    ]

    def create_df(rows: Sequence[tuple], schema: pa.StructType) -> DataFrame:
        return sizes_df.sparkSession.createDataFrame(
            pa.Table.from_struct_array(pa.array(rows, schema))
        )

    keyed_df = (
        lookup_join(sizes_df, create_df(budgets, _BUDGET_TYPE), ["leaf"])
        .where("rest > 0")
        .groupBy("leaf", "rest", _shuffle_key(config, "whole_epochs").alias("key"))
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    totals_df = (
        RangePartitionedRows.of(keyed_df, ["leaf"], ["key"])
        .with_running_sums(through=F.col("n_tokens"))
        .rows
    )
    cutoffs_df = totals_df.where("through - n_tokens < rest AND rest <= through")
    cutoff_by_leaf = {tuple(row.leaf): row for row in cutoffs_df.collect()}

    # Leaves are in tree order, so each leaf's surplus or deficit carries over to its siblings.
    plan, deficit = [], 0
    for leaf, whole_epochs, remainder in budgets:
        key, include_cutoff = None, False
        if cutoff := cutoff_by_leaf.get(leaf):
            deficit += remainder - (cutoff.through - cutoff.n_tokens)
            key = cutoff.key
            include_cutoff = (
                cutoff.through == remainder or 2 * deficit >= cutoff.n_tokens
            )
            deficit -= cutoff.n_tokens * include_cutoff
        plan.append((leaf, whole_epochs, key, include_cutoff))
    return create_df(plan, _PLAN_TYPE)


def _shuffle_key(config: MixtureConfig, epoch_col: str) -> Column:
    return F.md5(F.concat_ws(":", F.lit(config.seed), epoch_col, "name"))


def _allocate_budget(
    budget: int, weights: Sequence[Fraction], limits: Sequence[int]
) -> list[int]:
    """Split a budget by weight, redistributing any excess over a limit. No tokens are lost to rounding."""
    allocations = [0] * len(weights)
    eligible = sorted(
        (i for i, limit in enumerate(limits) if limit),
        key=lambda i: limits[i] / weights[i],
    )
    remaining_weight = sum(weights[i] for i in eligible)
    for i in eligible:
        allocations[i] = min(
            limits[i], math.ceil(budget * weights[i] / remaining_weight)
        )
        budget = budget - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations
