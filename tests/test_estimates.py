"""Tests that validate estimation and prediction queries against exact results or held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.scenarios import SourceDataBuilder
from tests.support import collect_dicts
from tieout.queries import insights, sql


def test_fee_schedule_fit_matches_least_squares_regression(spark, tmp_path):
    builder = SourceDataBuilder()
    points_by_method = defaultdict(list)
    for method, amounts in {
        "CARD": [100, 999, 5000, 123456],
        None: [700, 900],
        "PAYPAL": [800, 800],
    }.items():
        for cents in amounts:
            sale = builder.sale(cents, "EUR")
            sale.attempt["payment_method_type"] = method
            builder.reversal(sale, 1)
            points_by_method[method].append((cents, sale.item["fee_eur_minor"]))
    fits_df = insights.fee_schedule_fit(spark, builder.write(tmp_path))
    fits = {row.pop("payment_method_type"): row for row in collect_dicts(fits_df)}
    assert list(fits.pop("PAYPAL").values()) == [2, None, None]
    assert set(fits) == {"CARD", None}
    for method, fit in fits.items():
        slope, intercept = np.polyfit(*zip(*points_by_method[method]), deg=1)
        assert list(fit.values()) == pytest.approx(
            [len(points_by_method[method]), slope * 10_000, intercept], abs=1e-6
        )


def roc_auc(labels, scores):
    negative_scores = np.sort(scores[~labels])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return (num_below + num_at_or_below).mean() / 2 / len(negative_scores)


@pytest.mark.parametrize("n_late", [12, 0])
def test_late_settlement_model_handles_small_training_set(spark, tmp_path, n_late):
    # Other jobs observe metrics, after which a model that references the session can't be serialized to tasks.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    builder = SourceDataBuilder()
    for cents in [90_000] * n_late + [100] * 12:
        builder.sale(
            cents, "EUR", date(2025, 12, 1), payout_days=9 if cents > 100 else 1
        )
    builder.sale(90_000, "EUR")
    builder.sale(100, "EUR")
    risk_df = insights.late_settlement_risk(spark, builder.write(tmp_path)).orderBy(
        "financial_event_id"
    )
    large_sale_risk, small_sale_risk = (
        row["late_probability"] for row in collect_dicts(risk_df)
    )
    assert (
        small_sale_risk < 0.4 < 0.6 < large_sale_risk
        if n_late
        else 0 < small_sale_risk < large_sale_risk < 0.1
    )
