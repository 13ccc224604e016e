"""A tree ensemble fitted on packed features that can score both packed features and vectors."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.metrics import mape_denominator
from pricewright.models.booster import Booster
from pricewright.models.packing import Bins, is_packed
from pricewright.models.tree_kernels import Tree, iter_staged_predictions, unpack_bins
from pricewright.sources.tables import create_small_table
from pricewright.spec import FEATURES, LABEL, PREDICTION
from pricewright.workspace import create_scratch_dir

_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass(frozen=True, eq=False)
class PackedBooster:
    """A ``Booster`` equivalent. Packed input must come from the dataset the model was fitted on.

    The ``trees`` split on bin indices from ``bins``, and their values already include shrinkage.
    """

    spark: SparkSession
    trees: list[Tree]
    offset: float
    bins: Bins

    @property
    def n_trees(self) -> int:
        return len(self.trees)

    def first(self, n_trees: int) -> PackedBooster:
        return replace(self, trees=self.trees[:n_trees])

    def predict(self, features_df: DataFrame) -> DataFrame:
        if not is_packed(features_df):
            return Booster(self.ensemble, self.offset).predict(features_df)
        trees, offset = self.trees, self.offset

        @F.arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            *_, final_predictions = iter_staged_predictions(
                trees, unpack_bins(features), offset
            )
            return pa.array(final_predictions)

        return features_df.withColumn(PREDICTION, predict_batch(FEATURES))

    def mape_curve(self, labelled_df: DataFrame) -> list[float]:
        if not is_packed(labelled_df):
            return Booster(self.ensemble, self.offset).mape_curve(labelled_df)
        trees, offset = self.trees, self.offset

        def sum_batch_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels, denominators = batch[1].to_numpy(), batch[2].to_numpy()
                staged_predictions = iter_staged_predictions(
                    trees, unpack_bins(batch[0]), offset
                )
                errors = [
                    (np.abs(labels - predictions) / denominators).sum()
                    for predictions in staged_predictions
                ]
                row_counts = np.full(len(trees), len(batch))
                yield pa.record_batch(
                    {"tree": np.arange(len(trees)), "error": errors, "n": row_counts}
                )

        eval_df = labelled_df.select(
            FEATURES, LABEL, mape_denominator(LABEL).alias("divisor")
        )
        partial_sums_df = eval_df.mapInArrow(
            sum_batch_errors, "tree bigint, error double, n bigint"
        )
        curve = sorted(
            partial_sums_df.groupBy("tree").agg(F.sum("error") / F.sum("n")).collect()
        )
        if not curve:
            raise ValueError("there are no rows to validate on")
        return [error for _, error in curve]

    @cached_property
    def ensemble(self) -> GBTRegressionModel:
        """The equivalent MLlib model for feature vectors.

        MLlib can only import externally trained trees by loading them as a saved model.
        """
        spark = self.spark
        path = create_scratch_dir(self.spark, "trees")
        model_metadata = self._described("GBTRegressionModel", numTrees=self.n_trees)
        tree_ids = range(self.n_trees)
        tree_metadata = [
            (tree_id, self._described("DecisionTreeRegressionModel"), 1.0)
            for tree_id in tree_ids
        ]
        nodes = [
            (tree_id, node)
            for tree_id, tree in enumerate(self.trees)
            for node in self._nodes(tree)
        ]
        create_small_table(spark, [(model_metadata,)], "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        for name, records, schema in (
            (
                "treesMetadata",
                tree_metadata,
                "treeID int, metadata string, weights double",
            ),
            ("data", nodes, _NODES_SCHEMA),
        ):
            create_small_table(spark, records, schema).coalesce(1).write.parquet(
                f"{path}/{name}"
            )
        return GBTRegressionModel.load(path)

    def _described(self, class_name: str, **extra_metadata: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": self.spark.version,
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "paramMap": {"impurity": "variance"},
            "defaultParamMap": {},
            "numFeatures": len(self.bins.shown),
        }
        return json.dumps(metadata | extra_metadata)

    def _nodes(self, tree: Tree) -> Iterator[tuple]:
        """Yield the tree's nodes in MLlib's saved-model format.

        Node impurity (variance) is set to 0, as predictions and feature importances do not use it.
        """
        vector_indices = {feature: i for i, feature in enumerate(self.bins.shown)}
        field_names = ("value", "curvature", "n_rows", "gain", "left", "feature", "bin")
        for node_id, node in enumerate(
            zip(*(tree[name].tolist() for name in field_names))
        ):
            value, weight, n_rows, gain, left_child, feature, split_bin = node
            node_stats = (
                node_id,
                value,
                0.0,
                [weight, weight * value, weight * value * value],
                int(n_rows),
            )
            if left_child == node_id:
                yield *node_stats, -1.0, -1, -1, (-1, [], -1)
            else:
                split = (
                    vector_indices[feature],
                    [self.bins.edges[feature][split_bin]],
                    -1,
                )
                yield *node_stats, gain, left_child, left_child + 1, split
