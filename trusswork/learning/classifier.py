"""Regularised logistic regression with an intercept-only fallback for empty or single-class data."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.plans.snapshots import snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModel:
    """Fitted weights keyed by feature column. Scoring uses a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        reg_param: float = 0.01,
    ) -> LogisticModel:
        """Fit a model that predicts a 0/1 ``label`` from non-null features.

        If either class is missing, return an intercept-only model that scores every row with the
        Laplace-smoothed positive rate.
        """
        train_df = snapshot(
            train_df.select(*features, F.col(label).cast("double").alias("label")),
            ones=F.expr("count_if(label = 1)"),
        )
        positive_count = train_df.metrics["ones"]
        negative_count = train_df.row_count - positive_count
        if not positive_count or not negative_count:
            log.warning(
                "no model can be learned from %d ones and %d zeros",
                positive_count,
                negative_count,
            )
            return cls(math.log((positive_count + 1) / (negative_count + 1)), {})
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=reg_param).fit(vectors)
        return cls(model.intercept, dict(zip(features, map(float, model.coefficients))))

    @property
    def score(self) -> Column:
        """The predicted probability that a row's label is 1."""
        margin = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))
