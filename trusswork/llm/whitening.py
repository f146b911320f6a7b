"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Raw embeddings are concentrated along a few directions, which then dominate every inner product. Vectors
are deduplicated so that each counts once, and executors aggregate the mean and then the centred products.
Only the covariance is collected to the driver, where :mod:`.kernels.spectrum` finds its leading
eigenvectors. Its size depends only on the number of dimensions, as does that of the broadcast projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.llm.frames import quoted_col
from trusswork.llm.kernels.arrays import counts_to_offsets
from trusswork.llm.kernels.spectrum import leading_eigenpairs
from trusswork.llm.vectors import is_finite_vector
from trusswork.plans.snapshots import Snapshot, settled
from trusswork.sources.folders import Folder

# A covariance matrix with this many dimensions takes 128 MiB.
MAX_DIMENSIONS = 4096

_MODEL_FILE = "whitening.json"
_ARRAY_FIELDS = ("origin", "offset", "components", "variances")


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on ``count`` distinct vectors.

    ``sums`` holds the per-dimension sums, which are exact for integers. The mean is ``origin + offset``,
    stored in two parts to preserve precision for vectors far from zero. The columns of ``components`` are
    unit eigenvectors of the population covariance (divisor ``count``), ordered by descending ``variances``.
    ``identity_error`` is the maximum absolute difference between the identity matrix and the covariance
    of the whitened vectors, measured after fitting.
    """

    count: int
    sums: tuple[float, ...]
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        components: int,
        vector_col: str = "embedding",
        dimensions: int | None = None,
    ) -> Whitening:
        """Fit up to ``components`` principal components on all distinct vectors of length ``dimensions``.

        ``dimensions`` defaults to the most common length, taking the largest on a tie. Vectors that are
        null, empty, of another length, or contain a null or non-finite value are excluded. Other columns
        are ignored. Zero-variance directions cannot be whitened and are dropped, so empty input or a
        single vector yields no components. The order of components with equal variance is unspecified.
        """
        if components < 1:
            raise ValueError(f"components must be at least 1, not {components}")
        selected_df = rows.select(quoted_col(vector_col).alias("vector"))
        length = F.size("vector")
        valid_df = selected_df.where(is_finite_vector(F.col("vector")) & (length > 0))
        distinct_df = settled(
            valid_df.distinct(), shortest=F.min(length), longest=F.max(length)
        )
        dimensions = dimensions or _most_common_length(distinct_df)
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"at most {MAX_DIMENSIONS} dimensions can be whitened, not {dimensions}"
            )
        vectors = distinct_df.where(length == dimensions)

        by_dimension = vectors.select(F.posexplode("vector")).groupBy("pos")
        totals = sorted(
            by_dimension.agg(
                F.sum("col").alias("total"), F.count("*").alias("n")
            ).collect()
        )
        count = totals[0].n if totals else 0
        sums = tuple(row.total for row in totals)
        origin = (
            np.array([total / count for total in sums])
            if count
            else np.zeros(dimensions)
        )
        offset, covariance = _mean_and_covariance(vectors, origin)
        eigenpairs = leading_eigenpairs(covariance, components)
        model = cls(
            count,
            sums,
            origin,
            offset,
            eigenpairs.vectors,
            eigenpairs.values,
            float(covariance.trace()),
        )

        identity = np.eye(len(eigenpairs.values))
        _, whitened_cov = _mean_and_covariance(
            model.transform(vectors, "vector", "vector"), np.zeros(len(identity))
        )
        distinct_df.release()
        return replace(
            model,
            identity_error=float(np.abs(whitened_cov - identity).max(initial=0.0)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        """Load a model written by :meth:`save`, with no loss of precision."""
        fields = Folder(spark, path).read_json(_MODEL_FILE)
        arrays = {name: np.array(fields[name], dtype=float) for name in _ARRAY_FIELDS}
        arrays["components"] = arrays["components"].reshape(
            len(fields["origin"]), len(fields["variances"])
        )
        return cls(**fields | arrays | {"sums": tuple(fields["sums"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so new vectors can be whitened into the same space. Never overwrites a model."""
        if Folder(spark, f"{path}/{_MODEL_FILE}").exists():
            raise FileExistsError(
                f"{path} holds a model already; choose another folder"
            )
        arrays = {name: getattr(self, name).tolist() for name in _ARRAY_FIELDS}
        Folder(spark, path).write_json(_MODEL_FILE, vars(self) | arrays)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def explaining(self, share: float) -> Whitening:
        """Return a model with the fewest components whose explained variance ratios sum to at least ``share``.

        All components are kept if the target cannot be reached. ``identity_error`` remains an upper bound.
        """
        if not 0 < share <= 1:
            raise ValueError(f"share must be above 0 and at most 1, not {share}")
        count = int(np.searchsorted(np.cumsum(self.explained), share)) + 1
        return replace(
            self,
            components=self.components[:, :count],
            variances=self.variances[:count],
        )

    def transform(
        self,
        rows: DataFrame,
        vector_col: str = "embedding",
        output_col: str = "whitened",
    ) -> DataFrame:
        """Add or replace ``output_col`` with the whitened vector (one value per component), without a shuffle.

        All rows are preserved, including duplicates. The output is null for vectors :meth:`fit` would exclude.
        """
        params = (self.origin, self.offset, self.components / np.sqrt(self.variances))
        return rows.withColumn(
            output_col,
            _projection_column(rows.sparkSession, quoted_col(vector_col), params),
        )

    def restore(
        self,
        rows: DataFrame,
        whitened_col: str = "whitened",
        output_col: str = "restored",
    ) -> DataFrame:
        """Apply the inverse of :meth:`transform`. Reconstruction is lossy unless all components were kept.

        All rows are preserved. The output is null unless the input has one finite value per component.
        """
        zeros = np.zeros(len(self.variances))
        params = (
            zeros,
            zeros,
            (self.components * np.sqrt(self.variances)).T,
            self.origin + self.offset,
        )
        return rows.withColumn(
            output_col,
            _projection_column(rows.sparkSession, quoted_col(whitened_col), params),
        )

    def deviation(self, vector: Column, integer_type: str = "long") -> Column:
        """Return the squared distance from the mean, multiplied by ``count`` squared.

        For integers the result is exact, or the job fails on overflow. Beyond tens of millions of vectors,
        set ``integer_type`` to ``decimal(38)``.
        """
        dtype = (
            integer_type
            if all(isinstance(total, int) for total in self.sums)
            else "double"
        )
        sums = F.lit(list(self.sums)).cast(f"array<{dtype}>")
        diffs = F.zip_with(
            vector, sums, lambda x, total: x.cast(dtype) * self.count - total
        )
        return F.aggregate(
            diffs, F.lit(0).cast(dtype), lambda acc, diff: acc + diff * diff
        )


def _most_common_length(vectors: Snapshot) -> int:
    if vectors.metrics["shortest"] == vectors.metrics["longest"]:
        return vectors.metrics["longest"] or 0
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    return length_counts.orderBy(F.desc("count"), F.desc("length")).first().length


def _mean_and_covariance(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean relative to ``origin``, which should be close to it, and the covariance matrix."""
    partial_sums = vectors.select("vector").mapInArrow(
        partial(_sum_products, origin), "cell int, total double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    upper = np.zeros((len(origin) + 1, len(origin) + 1))
    upper.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    moments = (upper + np.triu(upper, 1).T) / max(1.0, upper[-1, -1])
    offset = moments[-1, :-1].copy()
    return offset, moments[:-1, :-1] - np.outer(offset, offset)


def _sum_products(
    origin: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's centred products. An appended column of ones also yields the sums and row count."""
    products = np.zeros((len(origin) + 1, len(origin) + 1))
    for batch in batches:
        centred = np.c_[
            _to_matrix(batch["vector"], len(origin)) - origin, np.ones(len(batch))
        ]
        products += centred.T @ centred
    flat_indices = np.flatnonzero(np.triu(products)).astype(np.int32)
    yield pa.record_batch({"cell": flat_indices, "total": products.flat[flat_indices]})


def _projection_column(
    spark: SparkSession, vector: Column, params: tuple[np.ndarray, ...]
) -> Column:
    broadcast_params = spark.sparkContext.broadcast(params)

    def project(vectors: pa.Array) -> pa.Array:
        return _project(vectors, *broadcast_params.value)

    return F.arrow_udf(project, "array<double>")(vector)


def _project(
    vectors: pa.Array,
    origin: np.ndarray,
    offset: np.ndarray,
    projection: np.ndarray,
    new_origin: np.ndarray | float = 0.0,
) -> pa.Array:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    is_valid = (lengths == len(origin)) & (lengths > 0)
    matrix = _to_matrix(vectors.filter(is_valid), len(origin))
    is_valid[np.flatnonzero(is_valid)] = is_finite = np.isfinite(matrix).all(axis=1)
    projected = (matrix[is_finite] - origin - offset) @ projection + new_origin
    list_offsets = pa.array(
        counts_to_offsets(is_valid * projection.shape[1]), pa.int32()
    )
    return pa.ListArray.from_arrays(
        list_offsets, projected.ravel(), mask=pa.array(~is_valid)
    )


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles with one row per vector. Null entries become NaN."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(vectors), dimensions)
    )
