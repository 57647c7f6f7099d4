"""Train a classifier and evaluate it on held-out matches."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.sql import aggregate
from pitchframe.schemas import MATCH
from pitchframe.session import materialize
from pitchframe.sources.parquet import save_new

logger = logging.getLogger("pitchframe")

# Hold out one in every N matches. Rows within a match are correlated, so splitting by match avoids leakage.
HOLD_OUT_EVERY = 4
EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class Classifier:
    """Random forest classifier that predicts one of `labels` from numeric `features`.

    Falls back to the first label when there is no training data.
    """

    labels: Sequence[str]
    features: Sequence[str]
    label_column: str
    prediction_column: str

    def fit(self, df: DataFrame) -> RandomForestClassificationModel | None:
        """Train on the labelled examples with balanced class weights."""
        labelled_df = df.filter(F.col(self.label_column).isin(list(self.labels)))
        label_counts = dict(labelled_df.groupBy(self.label_column).count().collect())
        if not label_counts:
            return None
        total = sum(label_counts.values())
        label_index = (
            F.array_position(F.lit(list(self.labels)), F.col(self.label_column)).cast(
                "int"
            )
            - 1
        )
        class_weights = F.lit(
            [
                total / len(label_counts) / label_counts.get(label, 1)
                for label in self.labels
            ]
        )
        # Random forest sampling depends on partitioning and row order. Pin both for reproducible training.
        sorted_df = labelled_df.repartition(
            1 + total // EXAMPLES_PER_TASK, *self.features
        ).sortWithinPartitions(*self.features, self.label_column)
        train_df = sorted_df.select(
            self._vector().alias("features"),
            label_index.cast("double").alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "vals": list(self.labels)}},
            ),
            class_weights[label_index].alias("weight"),
        )
        forest = RandomForestClassifier(
            weightCol="weight", numTrees=40, maxDepth=5, minInstancesPerNode=3, seed=1
        )
        return forest.fit(materialize(train_df))

    def predict(
        self, df: DataFrame, model: RandomForestClassificationModel | None
    ) -> DataFrame:
        """Add a non-null predicted label to each row."""
        if model is None:
            return df.withColumn(self.prediction_column, F.lit(self.labels[0]))
        predicted_label = F.lit(list(self.labels))[F.col("prediction").cast("int")]
        scored_df = model.transform(df.withColumn("features", self._vector()))
        return scored_df.select(
            *df.columns, predicted_label.alias(self.prediction_column)
        )

    def apply_saved(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Predict with the model that `learn` saved in `model_dir`."""
        return self.predict(
            df, RandomForestClassificationModel.load(f"{model_dir}/model")
        )

    def learn(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Train on the matches that aren't `held_out`, and return predictions for all rows.

        Saves the model to `<model_dir>/model` and its `evaluation` metrics to `<model_dir>/evaluation`.
        """
        df = materialize(df.withColumn("held_out", F.col(MATCH) % HOLD_OUT_EVERY == 0))
        model = self.fit(df.filter("NOT held_out"))
        if model is not None:
            model.save(f"{model_dir}/model")
        predictions_df = materialize(self.predict(df, model))
        for row in save_new(
            self.evaluation(predictions_df), f"{model_dir}/evaluation"
        ).collect():
            logger.info(
                "Held-out %s: %d of %d right", row.label, row.right, row.examples
            )
        return predictions_df

    def evaluation(self, predictions_df: DataFrame) -> DataFrame:
        """Compute per-label recall and overall accuracy (label 'all') on the holdout set, reported as `share`."""
        holdout_df = predictions_df.filter(
            f"held_out AND {self.label_column} IS NOT NULL"
        ).selectExpr(
            f"explode(array({self.label_column}, 'all')) AS label",
            f"{self.label_column} = {self.prediction_column} AS is_right",
        )
        return aggregate(
            holdout_df,
            ["label"],
            examples="count(*)",
            right="count_if(is_right)",
            share="avg(INT(is_right))",
        )

    def _vector(self) -> Column:
        feature_exprs = ", ".join(
            f"coalesce(DOUBLE({name}), 0)" for name in self.features
        )
        return array_to_vector(F.expr(f"array({feature_exprs})"))
