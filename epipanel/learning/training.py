"""Fit a model on the training set, save it, and evaluate it on the test set."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    md5,
    sqrt,
    when,
)

from epipanel.scratch import materialize
from epipanel.session import run_in_parallel
from epipanel.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"


def split_by_name(name_column: str) -> Column:
    """Assign about 25% of names to the test set by hash, so each name's split is stable."""
    return when(md5(name_column) < "4", TEST).otherwise(TRAIN)


def _all_finite(*values: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.abs(sum(value.cast("double") for value in values)) < math.inf


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for models saved in the warehouse as ``models.<name>``.

    ``features`` returns the feature expressions. Rows with a null or non-finite feature are
    excluded from training and get a null prediction.
    """

    name: str
    features: Callable[[], Sequence[Column]]

    output: ClassVar[str]
    model_type: ClassVar[type]
    labels_needed: ClassVar[int]

    @abstractmethod
    def _fit(self, train_df: DataFrame) -> Model:
        """Fit the model on a ``features`` vector column and a numeric ``label`` column."""

    @abstractmethod
    def _estimate(self) -> Column:
        """Extract the prediction from the fitted model's output columns."""

    def train(self, examples: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Fit and save the model, and return ``examples`` with predictions in ``self.output``.

        ``examples`` must have ``split`` and ``label`` columns. The test RMSE is appended to
        ``audit.model_errors``. If the training set has too few distinct labels, the predictions
        are null and any previously saved model is kept.
        """
        examples = materialize(examples, self.name)
        label = col("label").cast("double")
        is_valid = _all_finite(label, *self.features())
        train_df = examples.filter((col("split") == TRAIN) & is_valid).withColumn(
            "label", label
        )
        label_bounds = set(
            train_df.agg(F.min("label"), F.max("label")).collect()[0]
        ) - {None}
        if len(label_bounds) < self.labels_needed:
            log.warning(
                "%s was not fitted: too few different labels to train on", self.name
            )
            return examples.withColumn(self.output, lit(None).cast("double"))

        model = self._fit(self._with_features(train_df).select("features", "label"))
        scored = self._apply(model, examples)
        rmse = sqrt(avg((col(self.output) - label) ** 2))
        test_metrics = scored.filter((col("split") == TEST) & is_valid).select(
            lit(self.name).alias("model"),
            rmse.alias("rmse"),
            count("*").alias("test_rows"),
            current_timestamp().alias("fitted_at"),
        )
        save_model = partial(warehouse.files(f"models.{self.name}").commit, model.save)
        append_metrics = partial(
            warehouse.table("audit.model_errors").append, test_metrics
        )
        _, stored_metrics = run_in_parallel(warehouse.spark, save_model, append_metrics)
        log.info(
            "%s: root mean squared error %s on %d test rows",
            *stored_metrics.first()[:3],
        )
        return scored

    def score(self, df: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Add predictions from the latest saved model. No label column is required."""
        model_path = warehouse.files(f"models.{self.name}").latest()
        return self._apply(self.model_type.load(model_path), df)

    def _with_features(self, df: DataFrame) -> DataFrame:
        feature_columns = [
            coalesce(feature.cast("double"), lit(math.nan))
            for feature in self.features()
        ]
        return df.withColumn("features", array_to_vector(array(*feature_columns)))

    def _apply(self, model: Model, df: DataFrame) -> DataFrame:
        scored = model.transform(self._with_features(df))
        prediction = when(_all_finite(*self.features()), self._estimate())
        return scored.select(*df.columns, prediction.alias(self.output))


class Regression(Learner):
    """Linear regression, solved with the normal equations in a single pass over the data."""

    output = "prediction"
    model_type = LinearRegressionModel
    labels_needed = 1

    def _fit(self, train_df: DataFrame) -> Model:
        # Light regularization keeps the fit well-defined when features are constant or collinear.
        return LinearRegression(solver="normal", regParam=1e-9).fit(train_df)

    def _estimate(self) -> Column:
        return col("prediction")


class Classifier(Learner):
    """Logistic regression that predicts the probability of the positive class."""

    output = "probability"
    model_type = LogisticRegressionModel
    labels_needed = 2

    def _fit(self, train_df: DataFrame) -> Model:
        return LogisticRegression(regParam=0.05, tol=1e-4).fit(train_df)

    def _estimate(self) -> Column:
        return vector_to_array(col("probability"))[1]
