"""Classifiers built on Spark MLlib, as cheaper alternatives to training the full network."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.faults import argmax
from sensorlens.kernels.network import log_softmax
from sensorlens.operators.examples import TRAIN
from sensorlens.operators.scoring import with_prediction
from sensorlens.operators.tensors import TensorRows
from sensorlens.schemas import N_CLASSES
from sensorlens.sources.folders import glob_paths

# These estimators run many short iterations, so each task needs enough examples to amortize its startup overhead.
_EXAMPLES_PER_TASK = 20_000

# Logit for classes with no training examples: finite, but low enough never to be predicted.
_UNSEEN_CLASS_LOGIT = -1e30


def _build_training_set(
    examples: DataFrame, features_col: str
) -> tuple[DataFrame, list[int]]:
    """Return the training fold as ``features`` and a contiguous ``label`` index, plus the class ID for each index."""
    train_examples = examples.filter(F.col("fold") == TRAIN)
    class_counts = dict(train_examples.groupBy("label_class").count().take(N_CLASSES))
    classes = sorted(class_counts)
    label = (
        F.array_position(F.lit(classes).cast("array<int>"), F.col("label_class")) - 1
    )
    train_df = train_examples.select(
        array_to_vector(F.col(features_col)).alias("features"),
        label.cast("double").alias("label"),
    )
    return (
        train_df.coalesce(sum(class_counts.values()) // _EXAMPLES_PER_TASK + 1),
        classes,
    )


def fit_softmax_layer(
    examples: DataFrame,
    features_col: str,
    regularization: float = 1e-3,
    iterations: int = 50,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit a six-class softmax layer. Return its kernel and bias, or None with fewer than two training classes."""
    train_df, classes = _build_training_set(examples, features_col)
    if len(classes) < 2:
        return None
    model = LogisticRegression(
        family="multinomial", regParam=regularization, maxIter=iterations
    ).fit(train_df)
    kernel = np.zeros((model.numFeatures, N_CLASSES), np.float32)
    bias = np.full(N_CLASSES, _UNSEEN_CLASS_LOGIT, np.float32)
    kernel[:, classes] = model.coefficientMatrix.toArray().T
    bias[classes] = model.interceptVector.toArray()
    return kernel, bias


def apply_softmax_layer(
    features: TensorRows, kernel: np.ndarray, bias: np.ndarray
) -> DataFrame:
    """Add the softmax layer's ``probabilities`` and prediction to each row."""
    scored = features.then(lambda values: np.exp(log_softmax(values @ kernel + bias)))
    return with_prediction(scored.to_frame("probabilities array<double>"))


@dataclass(frozen=True)
class BoostedTrees:
    """A one-vs-rest classifier with one gradient-boosted tree ensemble per class."""

    ensembles: dict[int, GBTClassificationModel]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        classes = sorted(
            int(folder.partition("-")[2])
            for folder in glob_paths(spark, path, "class-*")
        )
        if not classes:
            raise FileNotFoundError(f"No boosted trees in {path}")
        return cls(
            {
                class_id: GBTClassificationModel.load(f"{path}/class-{class_id}")
                for class_id in classes
            }
        )

    def save(self, path: str) -> None:
        with ThreadPoolExecutor(len(self.ensembles)) as pool:
            list(
                pool.map(
                    lambda class_id: self.ensembles[class_id].save(
                        f"{path}/class-{class_id}"
                    ),
                    self.ensembles,
                )
            )

    def predict(self, examples: DataFrame, features_col: str) -> DataFrame:
        """Replace the features with the predicted ``fault_class``, avoiding ``OneVsRestModel``'s per-row Python UDFs."""
        scored_df = examples.withColumn(
            "features", array_to_vector(F.col(features_col))
        )
        for class_id, model in self.ensembles.items():
            output_params = {
                model.rawPredictionCol: f"margin_{class_id}",
                model.probabilityCol: "",
                model.predictionCol: "",
            }
            scored_df = model.transform(scored_df, output_params)
        margins = F.array(
            *(
                vector_to_array(F.col(f"margin_{class_id}"))[1]
                for class_id in self.ensembles
            )
        )
        fault_class = F.get(
            F.lit(list(self.ensembles)), argmax(margins).cast("int")
        ).cast("long")
        return scored_df.select(
            *examples.drop(features_col).columns, fault_class.alias("fault_class")
        )


def fit_boosted_trees(
    examples: DataFrame,
    features_col: str,
    n_trees: int = 10,
    max_depth: int = 3,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> BoostedTrees | None:
    """Fit one-vs-rest gradient-boosted trees on the training fold. Return None if it has fewer than two classes."""
    train_df, classes = _build_training_set(examples, features_col)
    if len(classes) < 2:
        return None
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=learning_rate,
        minInstancesPerNode=3,
        seed=seed,
    )
    return BoostedTrees(
        dict(
            zip(
                classes,
                OneVsRest(classifier=gbt, parallelism=len(classes))
                .fit(train_df)
                .models,
            )
        )
    )
