from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from pricewright.features.featurizer import Featurizer
from pricewright.functions import mape
from pricewright.models import (
    packed_trees,
    search,
    stopping,
    training_set,
    tree_kernels,
)
from pricewright.models.boosting import BoostingParams, fit_squared_log, gbt_fit
from pricewright.models.packing import Bins, is_packed, select_features, pack_features
from pricewright.sources.tables import create_small_table
from pricewright.spec import FeatureSpec
from pricewright.workspace import materialize

SPEC = FeatureSpec("id", "price", ["size", "age"], ["form"], ["maker", "substance"])
PARAMS = BoostingParams(max_depth=3, learning_rate=0.5, n_estimators=2, max_bins=32)
STUMP_PARAMS = replace(PARAMS, max_depth=1, n_estimators=1)
N_ROWS = 1200


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic products with at most 32 distinct values per feature, so binning methods agree."""
    rng = np.random.default_rng(1)
    makers = ["aa", "bb cc", "cc dd dd", "ee", None]
    substances = ["ff gg", "hh", "gg ii", "jj", "kk ff", "-", "ll"]
    records = []
    for row_id in range(N_ROWS):
        size, age, form, maker, substance = rng.integers([20, 9, 3, 5, 7]).tolist()
        label = (
            1 + size / 10 + form / 2 + maker % 2 + substance % 3 + rng.normal(0, 0.1)
        )
        texts = makers[maker], substances[substance]
        records.append((row_id, size, age, "xyz"[form], *texts, label))
    input_schema = (
        "id int, size int, age int, form string, maker string, substance string"
    )
    return materialize(
        create_small_table(
            spark, records, f"{input_schema}, logprice double"
        ).repartition(2)
    )


@pytest.fixture(scope="module")
def featurizer(rows):
    return Featurizer.fit(rows, SPEC)


@pytest.fixture(scope="module")
def vectors(rows, featurizer):
    return materialize(featurizer.transform(rows, ["id", "logprice"]))


@pytest.fixture(scope="module")
def packed(rows, featurizer):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training_set, "MAX_VECTOR_CELLS", 0)
        with training_set.training_set(rows, featurizer) as packed_df:
            yield packed_df


def predictions(booster, df):
    prediction_rows = booster.predict(df).select("id", "prediction").collect()
    return [prediction for _, prediction in sorted(prediction_rows)]


def test_large_training_set_packs_all_rows_with_one_byte_per_feature(
    packed, featurizer
):
    assert is_packed(packed) and packed.count() == N_ROWS
    assert sum(map(len, packed.first().features)) == len(featurizer.layout)


@pytest.mark.parametrize("shrink_first_tree", [False, True])
def test_packed_fit_matches_mllib(packed, vectors, shrink_first_tree):
    params = replace(PARAMS, shrink_first_tree=shrink_first_tree, min_child_weight=90.5)
    booster = gbt_fit(packed, params)
    expected = predictions(gbt_fit(vectors, params), vectors)
    assert predictions(booster, packed) == pytest.approx(expected)
    assert predictions(booster, vectors) == pytest.approx(expected)


def test_packed_squared_log_fit_matches_vector_fit(packed, vectors):
    params = replace(PARAMS, subsample=0.6, min_child_weight=0.5)
    expected = predictions(fit_squared_log(vectors, params), vectors)
    assert predictions(fit_squared_log(packed, params), packed) == pytest.approx(
        expected
    )


def test_deep_tree_with_task_local_subtrees_matches_mllib(packed, vectors, monkeypatch):
    monkeypatch.setattr(tree_kernels, "HISTOGRAM_BINS", 2000)
    params = replace(PARAMS, max_depth=8, n_estimators=1, min_child_weight=2.5)
    expected = predictions(gbt_fit(vectors, params), vectors)
    assert predictions(gbt_fit(packed, params), packed) == pytest.approx(expected)


def test_packed_trees_ignore_dropped_features(packed):
    (tree,) = gbt_fit(select_features(packed, [1, 2]), STUMP_PARAMS).trees
    assert tree["feature"][0] == 2


def test_packed_search_resumes_only_with_same_features(packed, tmp_path):
    options = search.SearchOptions(
        bounds={"learning_rate": (0.2, 0.5)}, fixed=STUMP_PARAMS
    )
    first_run = search.bayes_search(
        packed, packed, str(tmp_path), options, stop_after=1
    )
    assert (
        search.bayes_search(packed, packed, str(tmp_path), options, stop_after=1)
        == first_run
    )
    pruned_df = packed.withColumn("features", packed.features.dropFields("part_2"))
    mismatched_df = pruned_df.withMetadata(
        "features", packed.schema["features"].metadata
    )
    with pytest.raises(ValueError, match="other features"):
        search.bayes_search(mismatched_df, packed, str(tmp_path), options)


def test_packed_early_stopping_is_independent_of_cache_interval(packed, monkeypatch):
    params = replace(STUMP_PARAMS, n_estimators=50)
    expected = predictions(gbt_fit(packed, replace(params, n_estimators=4)), packed)
    monkeypatch.setattr(packed_trees, "_LEVELS_PER_CACHE", 1)
    monkeypatch.setattr(packed_trees, "_MAX_LINEAGE", 2)
    # Predictions increase from the base score and overshoot these labels after the first tree.
    validation_df = packed.withColumn("logprice", packed.logprice / 2)
    fit = stopping.fit_with_early_stopping(packed, validation_df, params, patience=3)
    assert (fit.kept.n_trees, fit.grown.n_trees) == (1, 4)
    assert predictions(fit.grown, packed) == pytest.approx(expected)
    assert fit.validation_mape == pytest.approx(
        fit.kept.predict(validation_df).agg(mape()).first()[0]
    )


def test_each_packed_tree_subsamples_duplicate_rows_independently(spark, packed):
    duplicates_df = materialize(
        packed.filter("id = 0").crossJoin(spark.range(4000).toDF("copy"))
    )
    booster = gbt_fit(
        duplicates_df, replace(STUMP_PARAMS, subsample=0.25, n_estimators=2)
    )
    sample_sizes = [tree["n_rows"][0] for tree in booster.trees]
    assert (
        sample_sizes == pytest.approx([1000, 1000], rel=0.1)
        and sample_sizes[0] != sample_sizes[1]
    )
    assert set(
        predictions(gbt_fit(packed, replace(STUMP_PARAMS, subsample=0.0)), packed)
    ) == {0.5}


def test_held_out_rows_do_not_affect_bin_edges(rows, featurizer):
    packed_df = pack_features(rows, featurizer, ["id"], hidden=rows["size"] > 2)
    assert (
        Bins.of(packed_df).edges[0].tolist() == [0.5, 1.5]
        and packed_df.count() == N_ROWS
    )


def test_packed_feature_importances_match_mllib(packed, vectors):
    params = replace(STUMP_PARAMS, max_depth=2)
    actual, expected = (
        gbt_fit(df, params).ensemble.featureImportances for df in (packed, vectors)
    )
    assert list(actual.indices) == list(expected.indices)
    assert actual.values == pytest.approx(expected.values)


@pytest.fixture
def n_open_fits(monkeypatch):
    """Record the number of open fits as each one starts, with cache capacity for only one fit."""
    monkeypatch.setattr("pricewright.models.packing._MAX_CACHED_ROWS", N_ROWS)
    open_fits, counts = set(), []

    class TrackedFit(packed_trees.PackedFit):
        def __init__(self, *args):
            open_fits.add(self)
            counts.append(len(open_fits))
            super().__init__(*args)

        def close(self):
            super().close()
            open_fits.remove(self)

    monkeypatch.setattr("pricewright.models.boosting.PackedFit", TrackedFit)
    return counts


def test_packed_files_are_deleted_on_context_exit(rows, featurizer, monkeypatch):
    monkeypatch.setattr(training_set, "MAX_VECTOR_CELLS", 0)
    with training_set.training_set(rows, featurizer) as packed_df:
        files = [Path(urlparse(uri).path) for uri in packed_df.inputFiles()]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_large_trials_run_sequentially(packed, n_open_fits, tmp_path):
    options = search.SearchOptions(
        bounds={"learning_rate": (0.2, 0.5)}, fixed=STUMP_PARAMS
    )
    search.bayes_search(packed, packed, str(tmp_path), options, stop_after=2)
    assert n_open_fits == [1, 1]


@pytest.mark.parametrize("n_splits", [0, 1, 6, 31, 32])
def test_leaf_indices_from_deduplicated_bins_match_row_wise_traversal(n_splits):
    rng = np.random.default_rng(n_splits)
    child_stats = [1.0, 1.0, 1.0]
    bins = rng.integers(4, size=(500, 5), dtype=np.uint8)
    feature_groups = np.array([0, 3]), np.array([1, 2, 4])
    groups = [
        (indices, *tree_kernels.deduplicate_bins(bins[:, indices]))
        for indices in feature_groups
    ]
    splits = {
        node: (rng.integers(5), rng.integers(3), 1.0, child_stats, child_stats)
        for node in range(1, n_splits + 1)
    }
    tree = tree_kernels.build_tree(splits)
    expected = tree_kernels.find_leaf_indices(
        tree, lambda feature_ids: bins[np.arange(500), feature_ids], 500
    )
    assert (
        tree_kernels.find_block_leaf_indices(tree, (groups, {})).tolist()
        == expected.tolist()
    )
