"""Test that the models outperform simple baselines on held-out data and are deterministic."""

import math
import random
from datetime import date, timedelta
from statistics import fmean

import pytest
from pytest import approx

from tests import by_hand
from tests.compare import assert_rows_equal, to_multiset
from tests.made_up import make_sale, write_source
from tillhouse import plans
from tillhouse.plans.models.forecast import forecast_last_week


def count_daily_transactions(source_dir):
    lines = by_hand.get_current_sales_lines(source_dir)
    valid_lines = (
        row for row in lines if None not in (row["loc_id"], row["business_dt"])
    )
    lines_by_loc_day = by_hand.group_rows_by(
        valid_lines, lambda row: (row["loc_id"], row["business_dt"].date())
    )
    return {
        loc_day: len({row["txn_id"] for row in rows})
        for loc_day, rows in lines_by_loc_day.items()
    }


def test_forecast_covers_last_week_for_every_known_location(spark, source_dir):
    counts = count_daily_transactions(source_dir)
    last_date = max((day for _, day in counts), default=date.max)
    test_week = [last_date - timedelta(days) for days in range(7)]
    known_locations = {loc for loc, day in counts if day not in test_week}
    forecasts = plans.forecast_location_sales(spark, source_dir).collect()
    assert to_multiset(row[:3] for row in forecasts) == to_multiset(
        (loc, day, counts.get((loc, day), 0))
        for loc in known_locations
        for day in test_week
    )
    assert all(0 <= row.forecast_txns < math.inf for row in forecasts)


def test_forecast_beats_zero_and_seasonal_naive_baselines(spark, sample_source):
    counts = count_daily_transactions(sample_source)
    forecasts = plans.forecast_location_sales(spark, sample_source).collect()

    def sum_squared_errors(predict):
        return sum((row.actual_txns - predict(row)) ** 2 for row in forecasts)

    def predict_seasonal_naive(row):
        return counts.get((row.loc_id, row.business_date - timedelta(7)), 0)

    baseline_sse = min(
        sum_squared_errors(lambda row: 0), sum_squared_errors(predict_seasonal_naive)
    )
    assert sum_squared_errors(lambda row: row.forecast_txns) < 0.8 * baseline_sse


@pytest.mark.parametrize("last_week", [1, 500])
def test_forecast_reproduces_weekly_seasonality_without_test_leakage(spark, last_week):
    weekly_pattern = [10, 10, 10, 10, 20, 40, 5]
    rows = [
        (1, date(2025, 1, 6) + timedelta(day), txns)
        for day, txns in enumerate(weekly_pattern * 4 + [last_week] * 7)
    ]
    counts_df = spark.createDataFrame(
        rows, "loc_id bigint, business_date date, txns bigint"
    )
    forecasts = forecast_last_week(counts_df).orderBy("business_date").collect()
    assert [row.forecast_txns for row in forecasts] == approx(weekly_pattern)


def test_predicts_finite_cost_for_every_line_with_an_amount(spark, source_dir):
    def get_line_role(row):
        return (
            "impute"
            if row["sales_cost"] is None
            else "train" if row["txn_id"] % 5 else "test"
        )

    predictions = plans.impute_sales_cost(spark, source_dir).collect()
    assert to_multiset(row[:5] for row in predictions) == to_multiset(
        (
            row["txn_id"],
            row["item_id"],
            row["sales_amount"],
            row["sales_cost"],
            get_line_role(row),
        )
        for row in by_hand.get_current_sales_lines(source_dir)
        if row["sales_amount"] is not None
    )
    assert all(math.isfinite(row.predicted_cost) for row in predictions)


def test_cost_model_beats_global_ratio_baseline_on_held_out_lines(spark, sample_source):
    predictions = plans.impute_sales_cost(spark, sample_source).collect()
    lines_by_role = by_hand.group_rows_by(predictions, lambda row: row.line_role)
    train = lines_by_role["train"]
    test = lines_by_role["test"]
    cost_ratio = sum(row.sales_cost for row in train) / sum(
        row.sales_amount for row in train
    )
    baseline_mae = fmean(
        abs(row.sales_cost - cost_ratio * row.sales_amount) for row in test
    )
    assert (
        fmean(abs(row.sales_cost - row.predicted_cost) for row in test)
        < 0.2 * baseline_mae
    )


def test_cost_model_is_fit_on_training_lines_only(spark, tmp_path):
    sales = [
        make_sale(1, 1, sales_cost=4.0),
        make_sale(5, 1, sales_cost=9999.0),
        make_sale(6, 1, sales_amount=-15.0, sales_discount=-5.0, sales_cost=None),
        make_sale(7, 2, sales_cost=None),
    ]
    predictions_df = plans.impute_sales_cost(
        spark, write_source(tmp_path, v_sales_txn_day=sales)
    )
    assert_rows_equal(
        predictions_df.select("txn_id", "predicted_cost"),
        [(1, 4), (5, 4), (6, -8), (7, 4)],
    )


def test_segments_are_non_empty_ordered_and_match_nearest_centroid(spark, source_dir):
    lines_by_location = by_hand.group_rows_by(
        by_hand.get_current_sales_lines(source_dir), lambda row: row["loc_id"]
    )
    lines_by_location.pop(None, None)
    assignments = sorted(plans.segment_locations(spark, source_dir).collect())
    assert [row.loc_id for row in assignments] == sorted(lines_by_location)
    for row in assignments:
        lines = lines_by_location[row.loc_id]
        counts = (
            len({line["txn_id"] for line in lines}),
            sum(bool(line["sales_discount"]) for line in lines),
            sum(
                line["business_dt"].weekday() > 4
                for line in lines
                if line["business_dt"]
            ),
        )
        assert row[1:4] == tuple(count / len(lines) for count in counts)

    segments = by_hand.group_rows_by(assignments, lambda row: row.segment_id)
    assert list(segments) == [1, 2, 3, 4][: len({row[1:4] for row in assignments})]
    centroids = {
        key: list(map(fmean, zip(*rows)))[1:4] for key, rows in segments.items()
    }
    nearest_segments = [
        min(centroids, key=lambda key: math.dist(row[1:4], centroids[key]))
        for row in assignments
    ]
    assert sum(
        row.segment_id != key for row, key in zip(assignments, nearest_segments)
    ) <= 0.05 * len(assignments)


def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path):
    sales = [
        make_sale(loc, 1, loc_id=loc, sales_discount=float(loc % 2)) for loc in range(5)
    ]
    segments_df = plans.segment_locations(
        spark, write_source(tmp_path, v_sales_txn_day=sales)
    )
    assert_rows_equal(
        segments_df.select("loc_id", "segment_id"),
        [(loc, 1 + loc % 2) for loc in range(5)],
    )


def test_every_transaction_has_finite_anomaly_score(spark, source_dir):
    scores = plans.score_unusual_transactions(spark, source_dir).collect()
    expected_txn_ids = {
        row["txn_id"] for row in by_hand.get_current_sales_lines(source_dir)
    }
    assert sorted(row.txn_id for row in scores) == sorted(expected_txn_ids)
    assert all(0 <= row.score < math.inf for row in scores)


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(1)

    def make_line(txn_id, item_id, units=1.0, unit_price=10.0, discount_rate=0.0):
        gross_amount = units * unit_price
        measures = dict(
            sales_amount=gross_amount * (1 - discount_rate),
            sales_discount=gross_amount * discount_rate,
        )
        return make_sale(
            txn_id, item_id, loc_id=txn_id % 3, sales_quantity=units, **measures
        )

    # Normal sales, where item 0 is always half price, plus four synthetic fraudulent transactions.
    sales = [
        make_line(
            txn,
            txn % 10,
            units=float(rng.randint(1, 3)),
            discount_rate=0.0 if txn % 10 else 0.5,
        )
        for txn in range(1000)
    ]
    sales += [
        make_line(2001, 1, units=900.0),
        make_line(2002, 2, units=20.0, unit_price=1.0),
    ]
    sales += [
        make_line(2003, 3, units=4.0, discount_rate=0.5),
        make_line(2004, 4, units=-2.0),
    ]
    scores_df = plans.score_unusual_transactions(
        spark, write_source(tmp_path, v_sales_txn_day=sales)
    )
    assert_rows_equal(
        scores_df.orderBy("score", ascending=False)
        .limit(4)
        .select("txn_id", "main_signal"),
        [(2001, "amount"), (2002, "price"), (2003, "discount"), (2004, "returns")],
    )


@pytest.mark.parametrize(
    "job",
    [plans.forecast_location_sales, plans.impute_sales_cost, plans.segment_locations],
    ids=lambda job: job.__name__,
)
def test_result_does_not_depend_on_partitioning(spark, sample_source, request, job):
    expected = sorted(job(spark, sample_source).collect(), key=repr)
    request.getfixturevalue("as_if_large")
    assert sorted(job(spark, sample_source).collect(), key=repr) == expected
