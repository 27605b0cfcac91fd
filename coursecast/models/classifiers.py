"""A `ModelSpec` adapter for probabilistic MLlib classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

from coursecast.models.training import (
    FitFn,
    ModelSpec,
    TrainingSet,
    with_feature_vector,
)
from coursecast.schema import LABEL, PROBABILITY


@dataclass(frozen=True)
class Classifier(ModelSpec):
    """Wraps an MLlib classifier or pipeline that uses default column names as a `ModelSpec`."""

    estimator: Estimator

    def fitter(self, data: TrainingSet, subsets: Sequence[Column]) -> FitFn:
        train_df = with_feature_vector(data.rows, data.features).withColumnRenamed(
            LABEL, "label"
        )

        def fit_subset(subset_idx: int) -> FittedClassifier:
            model = self.estimator.copy().fit(train_df.where(subsets[subset_idx]))
            return FittedClassifier(model, data.features)

        return fit_subset

    def with_setting(self, name: str, value: object) -> Classifier:
        return Classifier(self.estimator.copy({self.estimator.getParam(name): value}))


@dataclass(frozen=True)
class FittedClassifier:
    model: Transformer
    features: tuple[str, ...]

    def score(self, df: DataFrame) -> DataFrame:
        scored_df = self.model.transform(with_feature_vector(df, self.features))
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias(PROBABILITY)
        )

    def importances(self) -> dict[str, float]:
        if not hasattr(self.model, "featureImportances"):
            return {}
        feature_importances = self.model.featureImportances.toArray().tolist()
        return dict(zip(self.features, feature_importances, strict=True))
