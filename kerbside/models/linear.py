"""L2-regularised linear models on categorical and numeric features, trained with Spark ML and saved for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column
from kerbside.functions.numbers import is_finite
from kerbside.sources.storage import checkpoint, exists

# Training stops when the relative loss improvement falls below this. Reaching the iteration limit first is an error.
_TOLERANCE = 1e-6


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` so that outliers cannot dominate a fit. Non-finite values become null."""
    return F.when(
        is_finite(value), F.least(F.greatest(as_column(value), F.lit(low)), F.lit(high))
    )


@dataclass(frozen=True)
class LinearModel:
    """Specification of a linear model that predicts the ``label`` column.

    Attributes:
        categories: String columns to one-hot encode.
        numbers: Numeric columns, pre-scaled so that 0 is typical and 1 is a large deviation. Nulls are imputed as 0.
        is_binary: Whether to fit a logistic regression on a 0/1 label and predict its probability. Otherwise,
            fit a linear regression with Huber loss for robustness to outliers.
        penalty: L2 regularisation strength. It does not grow with the row count, so rare categories shrink most.
        give_up_after: Maximum number of iterations. Training fails if it has not converged by then.
    """

    categories: Sequence[str]
    numbers: Sequence[str]
    is_binary: bool
    penalty: float
    give_up_after: int = 5_000

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit on all examples until convergence and save the model to ``path``. Do nothing if ``path`` exists.

        Raises:
            ArithmeticError: The fit did not converge.
        """
        if exists(examples.sparkSession, path):
            return
        labelled = examples.select(
            *self.categories, *self.numbers, F.col("label").cast("double")
        )
        smoothed = labelled.unionByName(self._prior(examples), allowMissingColumns=True)
        # Training scans the data many times, so first aggregate duplicate examples into weighted rows.
        training = checkpoint(
            smoothed.withColumns(self._inputs())
            .groupBy(*self._inputs(), "label")
            .count()
        )

        input_cols, index_cols, one_hot_cols = (
            [f"{prefix}_{name}" for name in self.categories]
            for prefix in ("input", "no", "is")
        )
        estimator = (
            LogisticRegression() if self.is_binary else LinearRegression(loss="huber")
        )
        reg_param = self.penalty / training.agg(F.sum("count")).first()[0]
        estimator.setParams(
            weightCol="count",
            regParam=reg_param,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=self.give_up_after,
        )
        stages = [
            StringIndexer(
                inputCols=input_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, *(f"input_{name}" for name in self.numbers)],
                outputCol="features",
            ),
            estimator,
        ]
        model = Pipeline(stages=stages).fit(training)
        if model.stages[-1].summary.totalIterations >= self.give_up_after:
            raise ArithmeticError(
                f"The fit did not converge in {self.give_up_after} passes"
            )
        model.save(path)

    def predict(self, df: DataFrame, path: str) -> DataFrame:
        """Add ``prediction`` using the model saved at ``path``. Categories unseen in training have no effect."""
        scored = PipelineModel.load(path).transform(df.withColumns(self._inputs()))
        prediction = (
            vector_to_array("probability")[1] if self.is_binary else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias("prediction"))

    def _inputs(self) -> dict[str, Column]:
        defaults = {
            **dict.fromkeys(self.categories, ""),
            **dict.fromkeys(self.numbers, 0.0),
        }
        imputed = {
            name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
        }
        # Add a prefix because Spark ML rejects empty category names.
        imputed |= {
            name: F.concat(F.lit("="), imputed[name]) for name in self.categories
        }
        return {f"input_{name}": value for name, value in imputed.items()}

    def _prior(self, examples: DataFrame) -> DataFrame:
        """Return two featureless rows with opposite labels (Laplace smoothing), so the fit is defined for any input."""
        labels = [0.0, 1.0] if self.is_binary else [-0.1, 0.1]
        return examples.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(labels)).alias("label")
        )
