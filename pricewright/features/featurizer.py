"""Fit a model's feature state and use it to transform rows into feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.features.components import TextComponents, TextOptions, pca_fit
from pricewright.features.tabular import TabularState
from pricewright.functions.columns import quoted
from pricewright.session import run_together
from pricewright.sources.folders import Folder
from pricewright.spec import FEATURES, FeatureSpec, require_columns


class Feature(NamedTuple):
    """The name, role and source column of one element of the feature vector."""

    name: str
    role: str
    source: str


@dataclass(frozen=True)
class Featurizer:
    """Imputation values, label encodings and text components, fitted on the same dataset."""

    spec: FeatureSpec
    tabular: TabularState
    texts: tuple[TextComponents, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, spec: FeatureSpec, text_options: TextOptions = TextOptions()
    ) -> Featurizer:
        """Fit on ``df``, which is scanned several times and so should be materialized."""
        require_columns(df, spec.inputs, "the training table")
        text_jobs = [
            partial(pca_fit, df, column, text_options) for column in spec.texts
        ]
        tabular, *texts = run_together(
            df.sparkSession,
            [
                partial(TabularState.fit, df, spec.numeric, spec.categories),
                *text_jobs,
            ],
        )
        return cls(spec, tabular, tuple(texts))

    @property
    def layout(self) -> list[Feature]:
        """The features in vector order: numeric, then categorical, then text components."""
        return [
            *(Feature(name, "numeric", name) for name in self.spec.numeric),
            *(Feature(name, "category", name) for name in self.spec.categories),
            *(
                Feature(name, "text", text.column)
                for text in self.texts
                for name in text.names
            ),
        ]

    def transform(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Return ``passthrough_columns`` unchanged, plus the ``features`` vector.

        Each row's vector is independent of other rows. No shuffle is needed as long as the fitted
        state is small enough to broadcast.
        """
        require_columns(df, self.spec.inputs, "the table to featurize")
        df = df.select(F.struct(*passthrough_columns).alias("_kept"), *self.spec.inputs)
        df = self.tabular.label_encode(self.tabular.impute(df))
        blocks = [
            F.array(*self.spec.numeric, *self.spec.categories).cast("array<double>")
        ]
        for text in self.texts:
            df, scores = text.scores_over(df, text.column)
            blocks.append(scores)
        return df.select("_kept.*", array_to_vector(F.concat(*blocks)).alias(FEATURES))

    def expand(self, featurized_df: DataFrame) -> DataFrame:
        """Replace the ``features`` vector with one named column per feature."""
        feature_exprs = [
            f"{FEATURES}[{i}] AS {quoted(feature.name)}"
            for i, feature in enumerate(self.layout)
        ]
        array_df = featurized_df.withColumn(FEATURES, vector_to_array(FEATURES))
        return array_df.selectExpr("*", *feature_exprs).drop(FEATURES)

    def save(self, path: str) -> None:
        spark = self.tabular.dictionary.sparkSession
        text_jobs = [
            partial(text.save, spark, f"{path}/text_{i}")
            for i, text in enumerate(self.texts)
        ]
        run_together(spark, [partial(self.tabular.save, path), *text_jobs])
        Folder(spark, path).write_json("roles.json", asdict(self.spec))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Featurizer:
        spec = FeatureSpec(**Folder(spark, path).read_json("roles.json"))
        texts = (
            TextComponents.load(spark, f"{path}/text_{i}")
            for i in range(len(spec.texts))
        )
        return cls(spec, TabularState.load(spark, path), tuple(texts))
