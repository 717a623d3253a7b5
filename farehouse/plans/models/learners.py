"""Two regularised linear models built on MLlib. Training saves a model that can later score any DataFrame.

Categorical features are hashed into a fixed-length vector, so model size does not depend on the data, and null or
unseen categories need no special handling. Neutral synthetic examples are added to the training data so that a model
can be fitted even on empty input.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform

from farehouse.operators.projection import create_local_df, union_all
from farehouse.sources.schemas import BIGINT, DOUBLE, build_schema
from farehouse.sources.workspace import materialize_measured

# The regression solves its normal equations directly, at a cost that is cubic in the number of features.
_REGRESSION_NUM_FEATURES = 512
_CLASSIFIER_NUM_FEATURES = 8_192

# Ridge penalty strength, in equivalent training rows: categories with fewer rows are shrunk strongly towards the mean.
_PRIOR_ROWS = 5.0


def _alias_feature_columns(
    columns: Mapping[str, Column], data_type: str
) -> dict[str, Column]:
    """Cast the feature columns and prefix their names to avoid collisions with trip columns."""
    return {f"_{name}": column.cast(data_type) for name, column in columns.items()}


@dataclass(frozen=True, eq=False)
class Classifier:
    """A logistic regression on categorical features (``categories``), saved at ``path``."""

    path: str
    categories: Mapping[str, Column]

    def train(self, df: DataFrame, label: Column) -> None:
        """Fit and save a model of the probability that ``label`` is true.

        Rows are pre-aggregated into counts per feature combination and label, so the optimiser does not scan raw rows.
        """
        categorical_cols = _alias_feature_columns(self.categories, "string")
        counts_df = (
            df.withColumns({**categorical_cols, "label": label.cast("double")})
            .groupBy(*categorical_cols, "label")
            .count()
        )
        prior_df = create_local_df(
            df.sparkSession,
            [(0.0, 1), (1.0, 1)],
            build_schema(label=DOUBLE, count=BIGINT),
        )
        training_df, metrics = materialize_measured(
            union_all([counts_df, prior_df]), "examples", rows=F.sum("count")
        )
        reg_param = _PRIOR_ROWS / metrics["rows"]
        estimator = LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
        )
        estimator.fit(self._with_features(training_df)).write().overwrite().save(
            self.path
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's positive-class probability to ``df`` as ``output_col``."""
        features_df = self._with_features(
            df.withColumns(_alias_feature_columns(self.categories, "string"))
        )
        scored_df = LogisticRegressionModel.load(self.path).transform(features_df)
        return scored_df.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    def _with_features(self, df: DataFrame) -> DataFrame:
        categorical_cols = [f"_{name}" for name in self.categories]
        return FeatureHasher(
            inputCols=categorical_cols,
            outputCol="features",
            numFeatures=_CLASSIFIER_NUM_FEATURES,
        ).transform(df)


@dataclass(frozen=True, eq=False)
class Regression:
    """A ridge regression on finite numeric (``numbers``) and categorical (``categories``) features, saved at ``path``."""

    path: str
    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]

    def train(self, df: DataFrame, label: Column) -> None:
        """Fit a model of ``label`` in a single pass and save it. A model trained on empty input always predicts 0."""
        training_df = self._with_features(df).select(
            "features", label.alias("label"), lit(1.0).alias("weight")
        )
        estimator = GeneralizedLinearRegression(weightCol="weight", fitIntercept=False)
        estimator.fit(
            training_df.union(self._penalty(df.sparkSession))
        ).write().overwrite().save(self.path)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's prediction to ``df`` as ``output_col``."""
        scored_df = GeneralizedLinearRegressionModel.load(self.path).transform(
            self._with_features(df)
        )
        return scored_df.select(*df.columns, col("prediction").alias(output_col))

    def _with_features(self, df: DataFrame) -> DataFrame:
        numeric_cols = _alias_feature_columns(
            {"intercept": lit(1), **self.numbers}, "double"
        )
        categorical_cols = _alias_feature_columns(self.categories, "string")
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_slots",
            numFeatures=_REGRESSION_NUM_FEATURES,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_slots"], outputCol="features"
        )
        return assembler.transform(
            hasher.transform(df.withColumns(numeric_cols | categorical_cols))
        )

    def _penalty(self, spark: SparkSession) -> DataFrame:
        """Encode the ridge penalty as one zero-label example per feature, which avoids counting the training rows."""
        num_features = 1 + len(self.numbers) + _REGRESSION_NUM_FEATURES
        one_hot = transform(
            sequence(lit(0), lit(num_features - 1)),
            lambda index: (index == col("id")).cast("double"),
        )
        return spark.range(num_features, numPartitions=1).select(
            array_to_vector(one_hot), lit(0.0), lit(_PRIOR_ROWS)
        )
