"""A fitted ensemble of regression trees."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.metrics import mape_denominator
from pricewright.spec import FEATURES, LABEL, PREDICTION


class _LazyEnsembleModel(GBTRegressionModel):
    """Creates Python tree wrappers lazily. The PySpark base class creates them on construction."""

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return [DecisionTreeRegressionModel(tree) for tree in self._call_java("trees")]


@dataclass(frozen=True)
class Booster:
    """Predicts a constant ``offset`` plus a weighted sum of tree predictions."""

    ensemble: GBTRegressionModel
    offset: float = 0.0

    @classmethod
    def of(
        cls,
        trees: Sequence[DecisionTreeRegressionModel],
        weights: Sequence[float],
        offset: float,
    ) -> Booster:
        """Build a booster with MLlib's public JVM constructor, which PySpark does not expose."""
        jvm = SparkSession.active()._jvm
        regression = jvm.org.apache.spark.ml.regression
        new_array = GBTRegressionModel._new_java_array
        ensemble = regression.GBTRegressionModel(
            f"gbtr_{uuid.uuid4().hex[:12]}",
            new_array(
                [tree._java_obj for tree in trees],
                regression.DecisionTreeRegressionModel,
            ),
            new_array([float(weight) for weight in weights], jvm.double),
        )
        return cls(_LazyEnsembleModel(ensemble), offset)

    @property
    def n_trees(self) -> int:
        return self.ensemble.getNumTrees

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add a column with the predicted log price."""
        predictions_df = self.ensemble.transform(features_df)
        return predictions_df.withColumn(PREDICTION, F.col(PREDICTION) + self.offset)

    def first(self, n_trees: int) -> Booster:
        """Return the model truncated to its first ``n_trees`` trees."""
        if n_trees >= self.n_trees:
            return self
        trees = self.ensemble.trees[:n_trees]
        weights = self.ensemble.treeWeights[:n_trees]
        return Booster.of(trees, weights, self.offset)

    def mape_curve(self, labelled_df: DataFrame) -> list[float]:
        """Return the MAPE after each boosting iteration.

        MAPE is absolute error weighted by 1 / |label|, so MLlib can evaluate it for all
        iterations in one pass.
        """
        weighted_df = labelled_df.select(
            FEATURES,
            (F.col(LABEL) - self.offset).alias("rest"),
            (1 / mape_denominator(LABEL)).alias("weight"),
        )
        mean_weight = weighted_df.agg(F.avg("weight")).first()[0]
        if mean_weight is None:
            raise ValueError("there are no rows to validate on")
        model = self.ensemble.copy(
            {self.ensemble.labelCol: "rest", self.ensemble.weightCol: "weight"}
        )
        return [
            error * mean_weight
            for error in model.evaluateEachIteration(weighted_df, "absolute")
        ]
