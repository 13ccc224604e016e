import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from pricewright.features import components, tfidf, wide_pca
from pricewright.features.components import TextComponents, TextOptions, pca_fit
from pricewright.sources.tables import create_small_table
from pricewright.workspace import materialize
from tests.brute_force import DensePca, assert_same_up_to_rotation
from tests.support import assert_same_rows, get_final_plan

NEW_TEXTS = ["w3 W1 w1", "w1 unheard w1 w3", "unheard", "", None]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    random_texts = [
        " ".join(f"w{int(25 * rng.random() ** 2)}" for _ in range(3))
        for _ in range(300)
    ]
    return random_texts + ["w0 hot"] * 150 + [None, "", "x", "Ŵ1 w2"]


def make_text_df(spark, texts):
    return create_small_table(spark, enumerate(texts), "id int, text string")


def compute_whitened_scores(spark, model, texts):
    score_rows = (
        model.whiten(make_text_df(spark, texts), "scores").orderBy("id").collect()
    )
    return np.array([row.scores for row in score_rows])


def test_tfidf_weights_match_worked_example(spark):
    df = make_text_df(spark, ["aa bb", "aa cc cc", "aa", "x"])
    corpus = tfidf.build_corpus(df, ["text"])
    vocabulary = tfidf.tfidf_fit(corpus, tfidf.count_documents(corpus))
    idf = dict(vocabulary.select("term", "idf").collect())
    assert idf == pytest.approx({"aa": 1.223144, "bb": 1.916291, "cc": 1.916291})
    weights_df = tfidf.join_to_source_rows(
        tfidf.tfidf_transform(corpus, vocabulary), df, ["text"], ["id"]
    )
    weights = {f"{row.id} {row.term}": row.weight for row in weights_df.collect()}
    expected = {
        "0 aa": 0.538029,
        "0 bb": 0.842926,
        "1 aa": 0.304035,
        "1 cc": 0.952661,
        "2 aa": 1,
    }
    assert weights == pytest.approx(expected, abs=1e-6)


def test_broadcast_vocabulary_gives_same_weights_without_shuffle(spark, request):
    def make_corpus(column, texts):
        df = make_text_df(spark, texts).toDF("id", column)
        return tfidf.build_document_corpus(df, "id", column)

    # The same terms have different weights in the two columns.
    train_corpus = make_corpus("one", ["aa bb", "aa cc", "aa"]).union(
        make_corpus("two", ["aa bb", "bb", ""])
    )
    vocabulary = tfidf.tfidf_fit(train_corpus, 3)
    texts = ["aa aa bb new", "new", None, "", "cc aa"]
    corpus = materialize(make_corpus("one", texts).union(make_corpus("two", texts)))
    broadcast_df = tfidf.tfidf_transform(corpus, vocabulary)
    assert (
        "ShuffleQueryStage" not in get_final_plan(broadcast_df)
        and broadcast_df.count() == 7
    )
    assert tfidf.tfidf_transform(corpus, vocabulary.where("idf < 0")).count() == 0

    request.getfixturevalue("no_broadcast")
    shuffle_join_df = tfidf.tfidf_transform(corpus, vocabulary)
    assert "ShuffleQueryStage" in get_final_plan(shuffle_join_df)
    assert_same_rows(broadcast_df, shuffle_join_df)


def test_pruning_drops_rare_terms_first_and_breaks_ties_by_term(spark):
    corpus = tfidf.build_corpus(
        make_text_df(spark, ["rare " * 9 + "zz zz cc bb", "zz cc bb"]), ["text"]
    )
    vocabulary = tfidf.index_terms(tfidf.tfidf_fit(corpus, 2, min_df=2, max_features=2))
    assert_same_rows(
        vocabulary.select("term", "term_index", "n_occurrences"),
        [("bb", 0, 2), ("zz", 1, 3)],
    )


@pytest.mark.parametrize("max_exact_terms", [4096, 0], ids=["exact", "iterative"])
def test_components_match_dense_pca(spark, texts, max_exact_terms):
    model = pca_fit(
        make_text_df(spark, texts), "text", TextOptions(max_exact_terms=max_exact_terms)
    )
    expected = DensePca(texts)
    np.testing.assert_allclose(model.eigenvalues, expected.eigenvalues)
    assert model.total_variance == pytest.approx(expected.spectrum.sum())
    scores = compute_whitened_scores(spark, model, texts + NEW_TEXTS)
    assert_same_up_to_rotation(scores, expected.scores(texts + NEW_TEXTS))
    train_scores = scores[: len(texts)]
    np.testing.assert_allclose(train_scores.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(
        np.cov(train_scores, rowvar=False), np.eye(model.n_components), atol=1e-9
    )


def test_loadings_too_large_to_broadcast_are_joined(
    spark, texts, tmp_path, monkeypatch, no_broadcast
):
    model = pca_fit(make_text_df(spark, texts), "text")
    model.save(spark, str(tmp_path))
    monkeypatch.setattr(components, "MAX_BROADCAST_BYTES", 0)
    loaded_model = TextComponents.load(spark, str(tmp_path))
    assert isinstance(loaded_model.terms, DataFrame)
    expected = compute_whitened_scores(spark, model, texts + NEW_TEXTS)
    np.testing.assert_allclose(
        compute_whitened_scores(spark, loaded_model, texts + NEW_TEXTS),
        expected,
        atol=1e-12,
    )


def test_iterative_pca_adds_components_until_variance_threshold_is_met(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(components, "_FIRST_WIDE_COMPONENTS", 10)
    model = pca_fit(make_text_df(spark, texts), "text", TextOptions(max_exact_terms=0))
    assert model.n_components == len(DensePca(texts).eigenvalues) > 10


def test_pca_on_large_high_rank_vocabulary_matches_exact_svd(spark):
    rng = random.Random(2)
    common_texts = [
        " ".join(f"c{rng.randrange(40)}" for _ in range(3)) for _ in range(100)
    ]
    rare_texts = [
        " ".join([*(f"r{n}x{i}" for i in range(14)), common_texts[n % 100]])
        for n in range(300)
    ]
    texts = common_texts * 40 + rare_texts
    model = pca_fit(make_text_df(spark, texts), "text")
    assert model.n_terms > 4096 and len(rare_texts) > wide_pca.get_sketch_width(128)

    terms = model.terms.to_pandas()
    counts = pd.DataFrame(
        [Counter(text.split()) for text in common_texts + rare_texts],
        columns=terms.term,
    )
    sample_weights = np.array([40] * len(common_texts) + [1] * len(rare_texts))
    idf = (
        np.log((1 + len(texts)) / (1 + sample_weights @ counts.notna().to_numpy())) + 1
    )
    vectors = counts.fillna(0).to_numpy() * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centred = vectors - np.average(vectors, axis=0, weights=sample_weights)
    cov_factor = centred * np.sqrt(sample_weights / (len(texts) - 1))[:, None]
    _, singular_values, vt = np.linalg.svd(cov_factor, full_matrices=False)
    top_k = slice(
        np.count_nonzero(
            np.cumsum(singular_values**2) <= 0.9 * singular_values @ singular_values
        )
        + 1
    )

    loadings = np.stack(terms.loadings)
    np.testing.assert_allclose(
        model.eigenvalues, singular_values[top_k] ** 2, rtol=1e-9
    )
    np.testing.assert_allclose(
        cov_factor.T @ (cov_factor @ loadings), loadings * model.eigenvalues, atol=1e-7
    )
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(model.n_components), atol=1e-9
    )
    expected = centred @ vt[top_k].T / singular_values[top_k]
    actual = compute_whitened_scores(spark, model, common_texts + rare_texts)
    np.testing.assert_allclose((actual**2).sum(1), (expected**2).sum(1), rtol=1e-4)


def test_pca_raises_on_non_convergence(spark, texts, monkeypatch):
    monkeypatch.setattr(wide_pca, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        pca_fit(
            make_text_df(spark, texts),
            "text",
            TextOptions(max_exact_terms=0, max_components=2),
        )


def test_text_scores_are_independent_of_batch(spark, texts):
    model = pca_fit(make_text_df(spark, texts), "text", TextOptions(max_components=3))
    batch_scores = compute_whitened_scores(spark, model, NEW_TEXTS + texts)
    assert batch_scores.shape[1] == 3
    assert (
        compute_whitened_scores(spark, model, NEW_TEXTS[:1]) == batch_scores[:2]
    ).all()


def test_batched_term_counts_match_sql_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "_COUNT_STEP_TEXTS", 2)
    texts = [None, "", "x -", "中文"]
    texts += ["Cœur ﬁn ½ İSTANBUL a_b\x1fzz", "été ETE e\u0301te\xa0aa 10 9"]
    df = make_text_df(spark, texts).coalesce(1)
    corpus = tfidf.build_document_corpus(df, "id", "text")
    assert "lambdafunction" not in get_final_plan(corpus)
    actual = [terms for _, terms in sorted(corpus.select("text_id", "terms").collect())]
    expected = sorted(df.select("id", tfidf.words("text")).collect())
    assert actual == [sorted(Counter(tokens).items()) for _, tokens in expected]
