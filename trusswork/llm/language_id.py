"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labeled texts: each task computes partial counts, and Spark sums them.
The model is a single matrix of log-probabilities whose size is independent of the corpus size. It is
broadcast, and each batch of texts is scored as a sparse matrix, without a shuffle.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.llm.frames import annotate_with_kernel, limit_batch_bytes, string_column
from trusswork.llm.kernels.arrays import counts_to_offsets
from trusswork.llm.kernels.texts import text_batch_slices
from trusswork.plans.snapshots import snapshot

UNDETERMINED = "und"

# 128 MiB of 32-bit weights, or 512 languages with the default features.
MOST_WEIGHTS = 2**25

_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_UNKNOWN_ODDS = 0.01
_CHARACTERS_AT_ONCE = 256 * 1024
_HASH_FACTOR = np.uint32(0x9E3779B1)
_GAP = np.uint32(ord(" "))


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets.

    Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 16

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield blocks of the n-gram count matrix in CSR format, with implicit values of one.

        Each block holds the row indices, each row's start offset into the buckets, and the buckets.
        Texts with no letters are omitted, and a long text may span several blocks.
        """
        for batch in text_batch_slices(texts):
            code_points, bounds = _normalized_code_points(texts[batch])
            for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
                overlap = min(start, self.longest)
                stop = min(start + _CHARACTERS_AT_ONCE, len(code_points))
                text_starts = bounds[(bounds >= start - overlap) & (bounds < stop)] - (
                    start - overlap
                )
                buckets = self._buckets(
                    code_points[start - overlap : stop], text_starts
                )[overlap:]
                offsets = bounds.clip(start, stop) - start
                rows = np.flatnonzero(np.diff(offsets))
                yield batch.start + rows, offsets[rows] * self.longest, buckets.ravel()

    def count(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition's ``(lang, text)`` rows into one row of nonzero bucket counts per language."""
        totals = defaultdict(lambda: np.zeros(2**self.bits, dtype=np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, _, buckets in self.sparse_rows(texts):
                    totals[language.as_py()] += np.bincount(
                        buckets, minlength=2**self.bits
                    )
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"lang": [language], "bucket": [nonzero], "count": [counts[nonzero]]}
            )

    def _buckets(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Hash each n-gram to a bucket by extending its prefix's hash. Texts are left-padded with spaces."""
        buckets = np.empty((len(code_points), self.longest), dtype=np.intp)
        hashes = np.zeros_like(code_points)
        padding_hash = np.zeros(1, dtype=np.uint32)
        for order in range(self.longest):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[text_starts] = padding_hash
            hashes = _extend_hashes(prefix_hashes, code_points)
            padding_hash = _extend_hashes(padding_hash, _GAP)
            buckets[:, order] = hashes >> np.uint32(32 - self.bits)
        return buckets


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``log_likelihoods`` has one row per language and one column per bucket."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        features: NgramFeatures = NgramFeatures(),
        smoothing: float = 0.5,
    ) -> LanguageModel:
        """Train on the full text of every row. A language's prior is its share of all n-grams.

        Rows with a null label or no letters are ignored, and duplicate rows are counted each time.
        With no usable rows, the model has no languages. Raises ``ValueError`` if the model would exceed
        ``MOST_WEIGHTS`` weights, which suggests the wrong label column was passed.
        """
        text = F.make_valid_utf8(string_column(text_col))
        examples_df = labeled_df.select(
            string_column(lang_col).alias("lang"), text.alias("text")
        ).dropna()
        with limit_batch_bytes(labeled_df.sparkSession):
            counts_df = snapshot(
                examples_df.mapInArrow(
                    features.count, "lang string, bucket array<long>, count array<long>"
                )
                .selectExpr("lang", "inline(arrays_zip(bucket, count))")
                .groupBy("lang", "bucket")
                .agg(F.sum("count").alias("count"))
            )
        max_languages = MOST_WEIGHTS >> features.bits
        languages = sorted(
            row.lang
            for row in counts_df.select("lang").distinct().take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"{lang_col} has over {max_languages} values; use fewer labels or hash bits"
            )
        counts_table = counts_df.toArrow()
        counts_df.release()

        counts = np.zeros((len(languages), 2**features.bits))
        rows = pc.index_in(
            counts_table["lang"], value_set=pa.array(languages, pa.string())
        )
        counts[rows.to_numpy(), counts_table["bucket"].to_numpy()] = counts_table[
            "count"
        ].to_numpy()
        totals = counts.sum(axis=1)
        likelihoods = (counts + smoothing) / (
            totals[:, None] + smoothing * counts.shape[1]
        )
        return cls(
            features,
            tuple(languages),
            np.log(totals / totals.sum()),
            np.log(likelihoods, dtype="f4"),
        )

    def predict(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and its probability ``score``, based on the full text.

        Probabilities include a background class for unknown languages. A text unlike any known language
        still gets the closest one, but with a score near 0.

        Null texts and texts with no letters get ``und`` and 0, as do all texts if the model has no
        languages. Ties go to the language that sorts first. Existing output columns are overwritten.
        Rows are scored independently, so duplicates get the same result and empty input stays empty.
        """
        features = self.features
        params = (self.languages, self.log_priors, self.log_likelihoods)
        broadcast_params = docs_df.sparkSession.sparkContext.broadcast(params)

        def classify(texts: pa.Array) -> pa.StructArray:
            return _Scorer(features, *broadcast_params.value).classify(texts)

        return annotate_with_kernel(docs_df, text_col, classify, _PREDICTION)


@dataclass(frozen=True)
class _Scorer:
    """The executor-side part of the model. It references nothing that executors would need to import."""

    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return predictions for one batch of texts."""
        sums = np.zeros((len(self.languages) + 1, len(texts)))
        is_scored = np.zeros(len(texts), dtype=bool)
        for rows, offsets, buckets in (
            self.features.sparse_rows(texts) if self.languages else ()
        ):
            weights_by_class = [*self.log_likelihoods, self._unknown_language]
            sums[:, rows] += [
                np.add.reduceat(weights.take(buckets), offsets)
                for weights in weights_by_class
            ]
            is_scored[rows] = True

        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if is_scored.any():
            # Each character ends one n-gram of each length, so average over lengths to avoid overconfidence.
            log_priors = np.append(self.log_priors, np.log(_UNKNOWN_ODDS))
            log_joint = sums[:, is_scored] / self.features.longest + log_priors[:, None]
            odds = np.exp(log_joint - log_joint.max(axis=0))
            label_ids[is_scored], scores[is_scored] = log_joint[:-1].argmax(
                axis=0
            ), odds[:-1].max(axis=0) / odds.sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], _PREDICTION.names)

    @functools.cached_property
    def _unknown_language(self) -> np.ndarray:
        """Background log-likelihoods: 90% uniform, 10% n-grams common to all known languages, such as spaces."""
        min_likelihoods = np.exp(self.log_likelihoods.min(axis=0))
        return np.log(
            0.9 / len(min_likelihoods) + 0.1 * min_likelihoods / min_likelihoods.sum()
        )


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all lowercased words, each followed by one space, and each text's offset."""
    padded = [f" {text.lower()} " if text else " " for text in texts.to_pylist()]
    starts = counts_to_offsets([len(text) for text in padded])[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    mask = is_letter | np.roll(is_letter, 1)
    return np.where(is_letter, code_points, _GAP)[mask], counts_to_offsets(
        np.add.reduceat(mask, starts, dtype=np.int32)
    )


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint32(15))) + code_points) * _HASH_FACTOR
