"""Tests for the quality and toxicity classifiers, using synthetic text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm.quality import CoTrainingOptions, fit_quality_model
from pricewright.llm.string_kernel import Landmarks
from pricewright.llm.toxicity import fit_toxicity_model
from pricewright.sources.tables import create_small_table
from tests.llm import brute_force
from tests.llm.corpus import INSULTS, EDGE_CASE_TEXTS, documents, prose, insert_words

WORDS = ["nitwit", "nitxwit", "wit", "a", "banana", "\N{GRINNING FACE}é", "tarelo"]


def labels(spark, rows):
    df = create_small_table(spark, rows, "doc_id bigint, quality int")
    return df.withColumn("toxic", F.col("quality"))


def test_co_training_learns_unlabeled_spam_pattern_from_metadata(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(500):
        words, is_spam = prose(rng, 100).split(" "), doc_id % 2
        if is_spam:
            words = [word.upper() if doc_id < 200 else f"#{word[1:]}" for word in words]
        rows.append(
            (doc_id, " ".join(words), f"{'spam' if is_spam else 'news'}{doc_id % 3}")
        )
    docs = create_small_table(
        spark, rows, "doc_id bigint, text string, label string"
    ).coalesce(2)
    train_labels = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)])
    holdout_docs = docs.filter("doc_id >= 400").withColumn("label", F.lit("elsewhere"))

    def compute_accuracy(rounds):
        options = CoTrainingOptions(
            metadata=("label",), rounds=rounds, min_confidence=0.8
        )
        model = fit_quality_model(docs.filter("doc_id < 400"), train_labels, options)
        assert all(model.n_pseudo_labels) == (rounds > 0)
        scored = model.score(holdout_docs).collect()
        return np.mean([(row.content_score < 0.5) == row.doc_id % 2 for row in scored])

    assert compute_accuracy(rounds=0) < 0.7 and compute_accuracy(rounds=2) == 1


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize("label", [0, 1, None])
def test_single_class_labels_predict_that_class_and_null_labels_score_half(
    spark, fit, label
):
    rng = random.Random(2)
    docs = documents(spark, [prose(rng, 30) for _ in range(12)])
    docs = docs.withColumns(
        dict.fromkeys(["lang", "source", "score"], F.lit(None).cast("string"))
    )
    scored = (
        fit(docs, labels(spark, [(i, label) for i in range(12)])).score(docs).collect()
    )
    assert {np.sign(row.score - 0.5) for row in scored} == {
        {0: -1, 1: 1, None: 0}[label]
    }


def test_subsequence_kernel_matches_brute_force():
    landmarks = Landmarks(WORDS)
    (actual,) = landmarks.kernel(WORDS)
    expected = [
        [brute_force.subsequence_kernel(left, right) for left in WORDS]
        for right in WORDS
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    features = actual @ landmarks.nystrom_map()
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-5)


def test_toxicity_model_trained_on_sentences_detects_obfuscated_insults(spark):
    rng = random.Random(3)
    sentences = [
        insert_words(rng, prose(rng, 10), rng.choices(INSULTS, k=i % 4 == 0))
        for i in range(800)
    ]
    train_labels = labels(spark, [(i, int(i % 4 == 0)) for i in range(800)])
    model = fit_toxicity_model(documents(spark, sentences), train_labels)

    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "w r e t c h",
        "blockxhead",
        "buffooon",
        "block7head",
    ]
    toxic = [insert_words(rng, prose(rng, 10), [word]) for word in obfuscated]
    toxic.append(prose(rng, 3000) + " you nitwit and wretch")
    clean = [
        *EDGE_CASE_TEXTS,
        "ahead",
        "with a twist",
        "x" * 100_000,
        prose(rng, 20_000),
    ]
    scores = dict(
        model.score(documents(spark, toxic + clean)).select("text", "score").collect()
    )
    assert [text[-80:] for text in toxic if scores[text] < 0.5] == []
    assert [text[:80] for text in clean if not 0 <= scores[text] < 0.5] == []
