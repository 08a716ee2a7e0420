"""Train, persist and apply the late payout prediction model."""

from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tieout.functions.dates import within
from tieout.functions.sql import literal
from tieout.operators.insights import lateness
from tieout.plans.books import Books
from tieout.policy import Period
from tieout.sources.scratch import materialize
from tieout.sources.store import TableStore


def publish_model(features: DataFrame, store: TableStore, before: date) -> None:
    """Fit the model on all events before the given date, and publish it."""
    outcome_counts = materialize(
        lateness.count_outcomes(features.filter(f"event_date < {literal(before)}"))
    )
    model_dir = f"regression/{uuid4().hex}"
    lateness.fit_regression(outcome_counts).save(str(store.root / model_dir))
    store.commit(regression=model_dir, trained_before=str(before))


def score_events(features: DataFrame, store: TableStore) -> DataFrame:
    """Predict each event's ``late_probability`` using the latest model published to the store."""
    predictions = lateness.predict_late_probability(
        PipelineModel.load(str(store.root / store.notes["regression"])), features
    )
    return predictions.select("financial_event_id", "is_late", "late_probability")


def score_period(books: Books, store: TableStore, period: Period) -> DataFrame:
    """Train and publish a model on the events before ``period``, then use it to score the events in the period."""
    mapping = books.event_settlement_mapping.filter(
        f"event_date <= {literal(period.end)}"
    )
    features = materialize(
        lateness.build_event_features(
            mapping, books.sources["payment_attempts"], books.policy
        )
    )
    publish_model(features, store, before=period.start)
    return score_events(features.filter(within("event_date", period)), store)
