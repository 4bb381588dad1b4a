"""The purchase model as an MLlib ``Estimator`` that produces a portable ``PipelineModel``.

The fitted pipeline contains only built-in MLlib stages, so Scala, Java or Python code can load it
and apply it to batch or streaming data without this library. It adds ``class_probabilities``, the
standard probability vector for labels 0 and 1, and, if calibrated, a scalar ``probability``.
"""

from dataclasses import replace

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasValidationIndicatorCol
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
)

from basketcast.domain import CANDIDATE_DAYS
from basketcast.operators import fitting
from basketcast.operators.model import PurchaseModel, features_of
from basketcast.sources.literals import create_small_dataframe

CLASS_PROBABILITIES = "class_probabilities"
# Log-odds low enough that the probability is exactly 0 in double precision.
ZERO_PROBABILITY_LOG_ODDS = -1000.0

# Calibration bins scores by log-odds, which limits its training data to at most 700 rows.
LOG_ODDS_BIN_WIDTH = 0.1
MIN_PROBABILITY = 1e-15


class PurchaseClassifier(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasValidationIndicatorCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fits null handling and a logistic regression, run to convergence, on numeric ``inputCols``.

    If ``validationIndicatorCol`` is set, rows where it is true are held out from the regression
    and used for calibration. If either split is missing one of the two classes, all probabilities
    are 0. The input is scanned several times and should be materialized.
    """

    window = Param(
        Params._dummy(), "window", "days that the features cover", TypeConverters.toInt
    )
    logScale = Param(
        Params._dummy(),
        "logScale",
        "take logarithms of the inputs",
        TypeConverters.toBoolean,
    )
    balanced = Param(
        Params._dummy(),
        "balanced",
        "give both labels the same weight",
        TypeConverters.toBoolean,
    )
    penalty = Param(
        Params._dummy(),
        "penalty",
        "cost of the squared coefficients",
        TypeConverters.toFloat,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCols: list[str] | None = None,
        labelCol: str = "label",
        validationIndicatorCol: str | None = None,
        window: int = CANDIDATE_DAYS,
        logScale: bool = True,
        balanced: bool = True,
        penalty: float | None = None,
    ):
        super().__init__()
        self._setDefault(
            window=CANDIDATE_DAYS, logScale=True, balanced=True, penalty=None
        )
        self._set(
            **{
                key: value
                for key, value in self._input_kwargs.items()
                if value is not None
            }
        )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        spark = dataset.sparkSession
        get_param = self.getOrDefault
        table = dataset.withColumn("label", col(self.getLabelCol()).cast("int"))
        features = features_of(
            self.getInputCols(), get_param(self.logScale), get_param(self.window)
        )

        def fit_regression(df: DataFrame) -> PurchaseModel:
            return fitting.fit(
                df, features, get_param(self.penalty), get_param(self.balanced)
            )

        if not self.isSet(self.validationIndicatorCol):
            return to_pipeline_model(spark, fit_regression(table))

        is_validation = col(self.getValidationIndicatorCol()).eqNullSafe(True)
        model = fit_regression(table.filter(~is_validation))
        validation = table.filter(is_validation)
        if validation.select("label").distinct().count() < 2:
            model = replace(model, positives=0)
        uncalibrated = to_pipeline_model(spark, model)
        scored = uncalibrated.transform(
            validation if model.is_trained else validation.limit(0)
        )
        return PipelineModel([*uncalibrated.stages, fit_calibration(scored)])


def to_pipeline_model(spark: SparkSession, model: PurchaseModel) -> PipelineModel:
    """Convert ``model`` to an MLlib pipeline that produces the same probabilities."""
    inputs = {
        f"_input_{i}": feature.sql() for i, feature in enumerate(model.coefficients)
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in inputs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(inputs), outputCol="_inputs"),
        _to_mllib_regression(spark, model),
        SQLTransformer(
            statement=f"SELECT * EXCEPT (_inputs, {', '.join(inputs)}) FROM __THIS__"
        ),
    ]
    return PipelineModel(stages)


def raw_probability() -> Column:
    """Return the uncalibrated purchase probability of rows scored by the pipeline."""
    return vector_to_array(col(CLASS_PROBABILITIES))[1].alias("raw_probability")


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit a non-decreasing mapping from raw probability to the observed rate of ``label`` 1.

    MLlib's isotonic regression runs its final step on the driver, so it is fitted on binned scores
    instead of individual rows. For empty input, the mapping is 0 everywhere.
    """
    raw_prob = col("raw_probability")
    epsilon = lit(MIN_PROBABILITY)
    log_odds = log(greatest(raw_prob, epsilon) / greatest(1 - raw_prob, epsilon))
    bins = scored.select("label", raw_probability()).groupBy(
        floor(log_odds / LOG_ODDS_BIN_WIDTH).alias("at")
    )
    # Use each bin's midpoint because, unlike the mean, it does not depend on summation order.
    points = bins.agg(
        (F.min(raw_prob) + F.max(raw_prob)) / 2, avg("label"), count("*")
    ).drop("at")
    rows = [tuple(row) for row in points.collect()] or [(0.0, 0.0, 1)]
    table = create_small_dataframe(
        scored.sparkSession, rows, "features double, label double, n double"
    )
    calibrator = IsotonicRegression(weightCol="n", predictionCol="probability").fit(
        table
    )
    return calibrator.setFeaturesCol(CLASS_PROBABILITIES).setFeatureIndex(1)


def _to_mllib_regression(
    spark: SparkSession, model: PurchaseModel
) -> LogisticRegressionModel:
    """Convert ``model`` to a ``LogisticRegressionModel``.

    MLlib only creates one by fitting, so this fits dummy data with the lower and upper bounds both
    set to the model's coefficients and intercept.
    """
    weights = [
        weight if model.is_trained else 0.0 for weight in model.coefficients.values()
    ]
    coefficients = Matrices.dense(1, len(weights), weights)
    intercept = Vectors.dense(
        model.intercept if model.is_trained else ZERO_PROBABILITY_LOG_ODDS
    )
    constrained_lr = LogisticRegression(
        featuresCol="_inputs",
        probabilityCol=CLASS_PROBABILITIES,
        maxIter=0,
        lowerBoundsOnCoefficients=coefficients,
        upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercept,
        upperBoundsOnIntercepts=intercept,
    )
    # The inputs 0, 1 and 2 have a standard deviation of 1, so MLlib's standardization is a no-op.
    inputs = array_to_vector(array_repeat(col("id").cast("double"), len(weights)))
    dummy_data = spark.range(0, 3, 1, 1).withColumns(
        {"label": col("id") % 2, "_inputs": inputs}
    )
    return constrained_lr.fit(dummy_data).setRawPredictionCol("").setPredictionCol("")
