"""Predict which events the provider will pay out late.

The model is an L2-regularized logistic regression on a few categorical features available at event time. The
penalty is a fixed prior, so it shrinks predictions towards the overall late rate when there are few events and
matters less as the data grows. Events with identical features are aggregated into weighted rows before fitting:
the events are scanned once, and the optimizer iterates over a few thousand rows regardless of the input size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tieout.errors import DataTestError
from tieout.functions.sql import named_columns
from tieout.operators.insights.provider import with_payment_method
from tieout.policy import Policy

_PREDICTORS = {
    "in_currency": "currency",
    "by_method": "payment_method_type",
    "corridor": "to_json(array(currency, payment_method_type))",
    "of_type": "event_type",
    "on_weekday": "dayofweek(event_date)",
    "size_band": "floor(log2(abs(event_amount_eur) + 1))",
}

# Prior variance of each category's coefficient, in squared log odds.
_PRIOR_VARIANCE = 0.2
_MAX_ITERATIONS = 500


def build_event_features(
    event_mapping: DataFrame, attempts: DataFrame, policy: Policy
) -> DataFrame:
    """Return each event's features and its ``is_late`` label, which is null until the event has a dated payout."""
    return with_payment_method(event_mapping, attempts).select(
        "financial_event_id",
        "event_date",
        *named_columns(
            is_late=f"settlement_delay_days > {policy.settlement_days}",
            **{
                name: f"coalesce(CAST({expr} AS STRING), '(none)')"
                for name, expr in _PREDICTORS.items()
            },
        ),
    )


def count_outcomes(event_features: DataFrame) -> DataFrame:
    """Count settled events by features and ``label``, returning the count as ``weight``.

    A pseudo-count of 0.5 per label, with null features, acts as the prior on the overall late rate. It keeps the
    fit well defined when one or both labels are absent from the data.
    """
    pseudo_counts = event_features.sparkSession.range(2, numPartitions=1).selectExpr(
        "CAST(id AS DOUBLE) AS label", "0.5D AS weight"
    )
    return (
        event_features.filter("is_late IS NOT NULL")
        .groupBy(*_PREDICTORS, *named_columns(label="CAST(is_late AS DOUBLE)"))
        .agg(*named_columns(weight="CAST(count(*) AS DOUBLE)"))
        .unionByName(pseudo_counts, allowMissingColumns=True)
        # Sort to make the fit deterministic, since floating-point sums depend on row order.
        .orderBy(*_PREDICTORS, "label")
    )


def fit_regression(outcome_counts: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of :func:`count_outcomes`.

    Raises:
        DataTestError: The optimizer did not converge.
    """
    (event_count,) = outcome_counts.selectExpr("sum(weight)").first()
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_PRIOR_VARIANCE * event_count),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    hasher = FeatureHasher(
        inputCols=list(_PREDICTORS), outputCol="features", numFeatures=2**15
    )
    model = Pipeline(stages=[hasher, regression]).fit(outcome_counts)
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise DataTestError(
            f"the lateness model did not converge in {_MAX_ITERATIONS} iterations"
        )
    return model


def predict_late_probability(
    model: PipelineModel, event_features: DataFrame
) -> DataFrame:
    """Add ``late_probability``. Categories not seen in training do not affect the prediction."""
    return model.transform(event_features).select(
        *event_features.columns,
        vector_to_array("probability")[1].alias("late_probability"),
    )
