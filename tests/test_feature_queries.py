"""Test feature queries with no SQL equivalent against dense NumPy and pandas references."""

import numpy as np
import pandas as pd
import pytest

from pricewright.drugs import CATEGORICAL_FEATURES, DRUG_SPEC
from pricewright.queries import features, quality
from tests import brute_force
from tests.brute_force import DensePca, assert_same_up_to_rotation
from tests.support import assert_same_rows, to_sorted_rows

NUMERIC = list(DRUG_SPEC.numeric)


@pytest.fixture(scope="module")
def dense(training_rows):
    return {
        column: DensePca(training_rows[column].tolist()) for column in DRUG_SPEC.texts
    }


def build_category_codes(values):
    return {
        value: code
        for code, value in enumerate(sorted({*values.dropna(), "<unknown>"}))
    }


def build_expected_features(df, training_rows, pca_by_column):
    tabular_df = df[NUMERIC].fillna(training_rows[NUMERIC].mean())
    for name in CATEGORICAL_FEATURES:
        codes, imputed = build_category_codes(training_rows[name]), df[name].fillna(
            training_rows[name].mode().min()
        )
        tabular_df[name] = [codes.get(value, codes["<unknown>"]) for value in imputed]
    component_dfs = [
        pd.DataFrame(pca.scores(df[name].tolist())).add_prefix(f"feat_{name[:5]}_")
        for name, pca in pca_by_column.items()
    ]
    return pd.concat([tabular_df, *component_dfs], axis=1)


def summarise_features(df):
    squared_norms = [
        (df.filter(like=prefix) ** 2).sum(axis=1)
        for prefix in ("feat_activ", "feat_pharm")
    ]
    tabular_df = df[[*NUMERIC, *CATEGORICAL_FEATURES]].assign(n_features=df.shape[1])
    return pd.concat([tabular_df, *squared_norms], axis=1)


def to_tuples(*frames):
    return list(pd.concat(frames, axis=1).itertuples(index=False, name=None))


def test_training_feature_table(result, training_rows, dense):
    expected = summarise_features(
        build_expected_features(training_rows, training_rows, dense)
    )
    actual = result(features.training_feature_table)
    assert_same_rows(
        actual, to_tuples(training_rows[["drug_id", "logprice"]], expected)
    )


def test_scoring_feature_table(result, training_rows, scoring_rows, dense):
    expected = summarise_features(
        build_expected_features(scoring_rows, training_rows, dense)
    )
    actual = result(features.scoring_feature_table)
    assert_same_rows(actual, to_tuples(scoring_rows.drug_id, expected))


def test_expand_components(result, training_rows, scoring_rows, dense):
    expected = (
        build_expected_features(scoring_rows, training_rows, dense)
        .groupby(scoring_rows.drug_id)
        .sum()
    )
    actual = result(features.expand_components).to_pandas().groupby("drug_id").sum()
    pd.testing.assert_frame_equal(actual.abs(), expected.abs(), check_dtype=False)


def test_assemble_features(result, training_rows, dense):
    mean_squares = (
        build_expected_features(training_rows, training_rows, dense) ** 2
    ).mean()
    roles = ["numeric"] * 31 + ["category"] * 6 + ["text"] * (len(mean_squares) - 37)
    expected = list(
        zip(range(len(mean_squares)), mean_squares.index, roles, mean_squares.tolist())
    )
    assert_same_rows(result(features.assemble_features), expected)


def test_fitted_state_versions(result, training_rows):
    expected = []
    for version, df in [
        ("latest", training_rows.query("part != 'test'")),
        ("v2", training_rows),
    ]:
        expected += [
            (version, "mean", name, "", float(df[name].mean())) for name in NUMERIC
        ]
        for name in CATEGORICAL_FEATURES:
            mode = df[name].mode().min()
            expected.append(
                (version, "mode", name, mode, float((df[name] == mode).sum()))
            )
            expected += [
                (version, "code", name, value, float(code))
                for value, code in build_category_codes(df[name]).items()
            ]
        for name in DRUG_SPEC.texts:
            pca = DensePca(df[name].tolist())
            expected += [
                (version, "idf", name, *term)
                for term in zip(pca.terms, pca.idf.tolist())
            ]
    assert_same_rows(result(features.fitted_state_versions), expected)


def assert_distinct_text_scores(actual, pivot_column, df, pca_by_column):
    by_column = actual.to_pandas().groupby("text_column")
    for name, pca in pca_by_column.items():
        group = by_column.get_group(name)
        counts = df[name].fillna("").value_counts()
        assert group.groupby("text_value").n_rows.first().to_dict() == counts.to_dict()
        scores = group.pivot(index="text_value", columns=pivot_column, values="score")
        assert_same_up_to_rotation(scores.to_numpy(), pca.scores(scores.index))


def test_approx_feature_quantiles(result, training_rows):
    actual = to_sorted_rows(result(quality.approx_feature_quantiles))
    assert len(actual) == 33 * 7
    for name, percentile, n_non_null, value in actual:
        values = training_rows[name].dropna()
        rank = percentile / 100 * n_non_null
        assert n_non_null == len(values) and value in set(values)
        assert (values < value).sum() - 1 <= rank <= (values <= value).sum() + 1


def test_approx_distinct_profile(result, catalogue_dir):
    actual = to_sorted_rows(result(quality.approx_distinct_profile))
    assert len(actual) == 12
    for table, column, n_values, estimate in actual:
        values = (
            pd.read_parquet(f"{catalogue_dir}/{table}.parquet")[column]
            .dropna()
            .tolist()
        )
        if column == "description":
            values = [" ".join(value.lower().split()) for value in values]
        elif column in DRUG_SPEC.texts:
            values = [term for value in values for term in brute_force.tokens(value)]
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)
