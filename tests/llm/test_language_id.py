import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
    random_text,
)
from trusswork.llm import language_id
from trusswork.llm.language_id import LanguageModel, NgramFeatures
from trusswork.llm.queries import document_languages

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (language, random_text(rng, 1000, language))
        for language in SYLLABLES
        for _ in range(20)
    ]
    rows += [(None, random_text(rng, 50)), ("xx", None), ("yy", "1234 ..."), *rows[:3]]
    return LanguageModel.fit(
        add_edge_case_columns(make_documents_df(spark, rows, LABELLED_SCHEMA), "bucket")
    )


def get_feature_buckets(features, texts):
    buckets_per_text = [[] for _ in texts]
    for rows, offsets, buckets in features.sparse_rows(pa.array(texts, pa.string())):
        for row, row_buckets in zip(rows, np.split(buckets, offsets[1:]), strict=True):
            buckets_per_text[row] += row_buckets.tolist()
    return buckets_per_text


def test_features_are_independent_of_batching_case_and_punctuation(monkeypatch):
    features = NgramFeatures()
    texts = ["Ab, c!", None, "7", "ab c", "é", "a longer one"]
    rows = get_feature_buckets(features, texts)
    assert rows == [get_feature_buckets(features, [text])[0] for text in texts]
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 3)
    assert rows == get_feature_buckets(features, texts)
    assert rows[0] == rows[3] and len(rows[0]) == 4 * len("ab c ")
    assert rows[1] == rows[2] == []


def test_fit_computes_smoothed_likelihoods_from_all_labelled_texts(spark):
    rows = [("a", "one two"), ("b", "three"), ("a", "one two"), ("a", "four")]
    features = NgramFeatures(longest=2, bits=6)
    model = LanguageModel.fit(
        make_documents_df(spark, rows, LABELLED_SCHEMA), features=features, smoothing=1
    )
    for language, weights in zip(model.languages, model.log_likelihoods, strict=True):
        buckets = np.concatenate(
            get_feature_buckets(
                features, [text for label, text in rows if label == language]
            )
        )
        assert np.exp(weights) == pytest.approx(
            (np.bincount(buckets, minlength=64) + 1) / (len(buckets) + 64)
        )


def test_posteriors_match_reference_naive_bayes(spark):
    def ngrams(text):
        padded = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        return [
            padded[end - size : end]
            for end in range(4, len(padded) + 1)
            for size in range(1, 5)
        ]

    # Use enough buckets to avoid hash collisions between these n-grams.
    rows = [("a", "The cat sat."), ("b", "Die Katze saß"), ("a", "a hat")]
    num_buckets = 2**22
    smoothing = 1e-6
    counts = {label: Counter() for label, _ in rows}
    for label, text in rows:
        counts[label].update(ngrams(text))

    def likelihood(label, gram):
        return (counts[label][gram] + smoothing) / (
            counts[label].total() + smoothing * num_buckets
        )

    def min_likelihood(gram):
        return min(likelihood(label, gram) for label in counts)

    total_counts = counts["a"] + counts["b"]
    normaliser = sum(map(min_likelihood, total_counts)) + (
        num_buckets - len(total_counts)
    ) * min_likelihood(None)
    options = {"features": NgramFeatures(bits=22), "smoothing": smoothing}
    model = LanguageModel.fit(
        make_documents_df(spark, rows, LABELLED_SCHEMA), **options
    )
    for row in model.predict(
        make_documents_df(spark, enumerate(["at", "sa", "e", "dat", "the katze"]))
    ).collect():
        grams = ngrams(row.text)
        scores = {
            label: counts[label].total()
            / total_counts.total()
            * math.prod(likelihood(label, g) ** 0.25 for g in grams)
            for label in counts
        }
        unknown_score = 0.01 * math.prod(
            (0.9 / num_buckets + 0.1 * min_likelihood(g) / normaliser) ** 0.25
            for g in grams
        )
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            max(scores.values()) / (sum(scores.values()) + unknown_score), rel=1e-4
        )


def test_classifies_unseen_texts_without_shuffle(spark, model):
    rng = random.Random(1)
    rows = [
        (language, random_text(rng, 8, language).upper())
        for language in SYLLABLES
        for _ in range(50)
    ]
    predicted = model.predict(make_documents_df(spark, rows, LABELLED_SCHEMA)).where(
        "lang = lang_pred AND score > 0.9"
    )
    assert model.languages == ("de", "en", "ru")
    assert predicted.count() == len(rows)
    assert (
        "Exchange" not in get_executed_plan(predicted)
        and get_executed_plan(predicted).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    mostly_german = f"{random_text(rng, 20_000)} {random_text(rng, 80_000, 'de')}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "12 + 3"),
        (9, mostly_german),
        (9, mostly_german),
    ]
    docs = add_edge_case_columns(make_documents_df(spark, rows), "SCORE")
    predicted = model.predict(docs)
    assert predicted.columns == [name for name in docs.columns if name != "SCORE"] + [
        "lang_pred",
        "score",
    ]
    for row in predicted.collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    assert row_counts(predicted.where("doc_id = 9"), "lang_pred") == {("de",): 2}


def test_breaks_ties_by_language_order(spark):
    docs = make_documents_df(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    predicted = (
        LanguageModel.fit(docs).predict(docs).select("lang_pred", "score").collect()
    )
    assert predicted == [("a", pytest.approx(0.5, abs=0.001))] * 2


def test_unknown_languages_score_near_zero(spark, model):
    docs = make_documents_df(
        spark,
        enumerate(["καλημέρα σε όλους τους φίλους", "qxjv zzpq fxqj vvkq jjxp qqfv"]),
    )
    assert model.predict(docs).where("lang_pred != 'und' AND score < 0.01").count() == 2


def test_handles_empty_input(spark, model):
    empty_df = make_documents_df(spark, [], LABELLED_SCHEMA)
    assert model.predict(empty_df).collect() == []
    predicted = LanguageModel.fit(empty_df).predict(
        make_documents_df(spark, [(1, "words")])
    )
    assert row_counts(predicted, "lang_pred", "score") == {("und", 0.0): 1}


def test_rejects_too_many_labels(spark):
    docs = make_documents_df(
        spark, [(str(n), "text") for n in range(33)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="over 32 values"):
        LanguageModel.fit(docs, features=NgramFeatures(bits=20))


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.95
    )
