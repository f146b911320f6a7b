"""Five-stage pipeline that builds a training mixture from raw documents.

Documents have the columns ``doc_id, text, lang, source, n_chars``. Each stage takes the session, the
previous stage's full output, and the dataset directory. All stages but the last preserve their input
columns, including any extra ones, and every stage returns an empty result for empty input. Texts are
always processed in full, regardless of length, and are never truncated.

    python corpus_pipeline.py TABLES OUTPUT [--work-dir FOLDER]
"""

from __future__ import annotations

import argparse
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.llm.decontamination import drop_contaminated
from trusswork.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_batch_bytes,
    string_column,
    unpack_row,
    pack_row,
)
from trusswork.llm.jaccard_join import drop_near_duplicates
from trusswork.llm.language_id import LanguageModel
from trusswork.llm.mixing import mix_sources
from trusswork.llm.policy import TRAINING_MIX, with_domain
from trusswork.llm.secret_scan import redact_secrets
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import Snapshot, settled
from trusswork.session import build_session
from trusswork.sources.folders import compute_fingerprint
from trusswork.sources.ledger import AtomicTableStore
from trusswork.sources.tables import read_table

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and set ``lang`` to the predicted language.

    Drops documents whose text is null, has no letters or scores below ``MIN_LANGUAGE_SCORE``. A null
    ``lang`` is filled with the prediction. If no document is labelled, all documents containing a letter
    are kept unlabelled. Ties are broken by language sort order, and duplicate rows get the same result.
    """
    _configure_spark(spark)
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.where(string_column("text").rlike(r"\p{L}"))
    predictions = model.predict(pack_row(docs, text=F.col("text"))).where(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_row(
        predictions.withColumn(
            "row", F.col("row").withField("lang", F.col("lang_pred"))
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group of exact and near duplicates.

    Null IDs sort last, duplicate rows collapse to one, and each null or empty text forms its own group.
    """
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and recompute ``n_chars``, preserving all rows and null texts."""
    _configure_spark(spark)
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the training mixture: one row per document and epoch, to be read in ``shuffle_key`` order.

    Adds or replaces ``domain``, ``n_tokens``, ``epoch`` and ``shuffle_key``. A null language or source
    is a separate category, texts without words are excluded, and duplicate rows are selected together.
    """
    return mix_sources(with_domain(docs), TRAINING_MIX)


def _configure_spark(spark: SparkSession) -> None:
    """Set the default batch size if unset. Stages evaluate lazily, so only a full run can restore it."""
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, BATCH_BYTES)
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with limit_batch_bytes(spark):
            previous_docs, docs = docs, settled(stage(spark, docs, sf_dir))
        if isinstance(previous_docs, Snapshot):
            previous_docs.release()
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage under ``work_dir`` and return the outputs by stage name.

    A rerun resumes after the last completed stage. Raises :class:`ProgressMismatch` if the input files
    have changed since the previous run.
    """
    store = AtomicTableStore(spark, work_dir)
    fingerprints = [
        compute_fingerprint(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    ]
    store.claim(inputs=fingerprints, stages=[name for name, _ in STAGES])
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        with limit_batch_bytes(spark):
            results[name] = docs = store.ensure(
                name, partial(stage, spark, docs, sf_dir)
            )
    return results


def build_stage_report(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return the output size of each stage in ``results`` as ``(step, stage, documents, characters)``."""
    agg_exprs = ("count(*) AS documents", "zeroifnull(sum(length(text))) AS characters")
    stage_stats = [
        docs.selectExpr(*agg_exprs).select(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "*"
        )
        for step, (name, docs) in enumerate(results.items(), start=1)
    ]
    return union_all(stage_stats).orderBy("step")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and resume from those it holds",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    if args.work_dir:
        results = run_resumable(spark, args.tables, args.work_dir)
        build_stage_report(results).show()
        *_, mixture = results.values()
    else:
        mixture = run(spark, args.tables)
    mixture.write.parquet(args.output)


if __name__ == "__main__":
    main()
