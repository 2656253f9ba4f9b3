"""Each model must beat its baseline on held-out data, without data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit, to_date

from marketlens.cli import discover_jobs
from marketlens.models import cancellations, categories, forecasts, segments
from marketlens.session import configured
from marketlens.sources.tables import read_table
from tests.support import NO_BROADCAST_CONF, assert_same_rows, collect_sorted, sql

MODEL_JOBS = [
    name
    for name, job in discover_jobs().items()
    if job.__module__.startswith("marketlens.models")
]


@pytest.fixture
def large(samples) -> str:
    return str(samples / "sf0.1")


def query_to_pandas(source: str, query: str) -> pd.DataFrame:
    result = sql(source, query)
    return pd.DataFrame(result.fetchall(), columns=list(result.columns))


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_models_handle_empty_and_edge_case_input(spark, source, awkward, name):
    assert discover_jobs()[name](spark, source()).isEmpty()
    with configured(spark, NO_BROADCAST_CONF):
        rows = discover_jobs()[name](spark, awkward).collect()
    assert rows and all(
        np.isfinite(value) and value >= 0
        for row in rows
        for value in row
        if isinstance(value, float)
    )


def test_revenue_forecast_beats_seasonal_naive_baseline(
    spark, large, output, warehouse
):
    forecast_pdf = forecasts.sales_forecast(spark, large, output).toPandas()
    daily_sales_query = """
        SELECT user_id, order_ts::DATE, coalesce(sum(sale_price), 0)
        FROM order_ledger WHERE order_ts IS NOT NULL GROUP BY ALL"""
    sales = {
        (user_id, day): amount
        for user_id, day, amount in sql(large, daily_sales_query).fetchall()
    }
    assert len(forecast_pdf) == 28 * len(
        {user_id for user_id, day in sales if day < date(2024, 3, 3)}
    )
    for row in forecast_pdf.itertuples():
        same_weekday = date(2024, 2, 25) + timedelta(
            (row.sale_date - date(2024, 3, 3)).days % 7
        )
        assert (row.actual, row.baseline) == tuple(
            sales.get((row.user_id, day), 0) for day in (row.sale_date, same_weekday)
        )

    model_error, baseline_error = (
        ((forecast_pdf[name] - forecast_pdf.actual) ** 2.0)
        .groupby(forecast_pdf.user_id)
        .mean()
        .pow(0.5)
        .sum()
        for name in ("forecast", "baseline")
    )
    assert (
        model_error < 0.85 * baseline_error
        and forecast_pdf.forecast.sum()
        == pytest.approx(forecast_pdf.actual.sum(), rel=0.2)
    )
    metrics = warehouse.read("sales_forecast_errors").first()
    assert (metrics.forecast_error, metrics.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )


def test_demand_forecast_beats_last_four_weeks_and_zero_baselines(
    spark, large, output, warehouse
):
    forecast_df = forecasts.product_demand_forecast(spark, large, output)
    units_query = """
        SELECT user_id, product_name,
               sum(IF(order_ts::DATE BETWEEN '2024-03-03' AND '2024-03-30', quantity, 0)),
               sum(IF(order_ts::DATE BETWEEN '2024-02-04' AND '2024-03-02', quantity, 0))
        FROM order_ledger WHERE quantity > 0 AND product_name <> '' GROUP BY ALL HAVING min(order_ts) < '2024-03-03'"""
    assert_same_rows(
        forecast_df.drop("forecast_units").collect(), sql(large, units_query).fetchall()
    )
    forecast_pdf = forecast_df.toPandas()
    metrics = warehouse.read("product_demand_errors").first()
    assert metrics.forecast_error == pytest.approx(
        ((forecast_pdf.forecast_units - forecast_pdf.actual_units) ** 2).mean() ** 0.5
    )
    assert metrics.forecast_error < 0.9 * min(
        metrics.baseline_error, metrics.zero_error
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_revenue, forecasts.forecast_demand]
)
def test_forecast_does_not_leak_future_data(spark, awkward, forecast):
    ledger_df = read_table(spark, awkward, "order_ledger")
    cutoff = date(2024, 3, 3)
    with_future_df, without_future_df = (
        forecast(df, cutoff).drop("actual", "actual_units")
        for df in (ledger_df, ledger_df.where(to_date("order_ts") < cutoff))
    )
    assert_same_rows(with_future_df.collect(), without_future_df.collect())


def test_reorder_plan_reflects_stock_and_demand(spark, source):
    stocks = {
        "sold out": "품절",
        "some": "100",
        "plenty": "9,000",
        "unlimited": "무제한",
        "returned": "5",
    }
    sales = [
        {
            "product_order_number": f"{name}-{line_no}",
            "product_name": name,
            "payment_date": datetime(2024, 2, 29, 12) - timedelta(line_no // 2),
            "order_status": "반품완료" if name == "returned" else "구매확정",
        }
        for name in stocks
        for line_no in range(730)
    ]
    products = [
        {"product_number": name, "product_name": name, "stock": stock}
        for name, stock in stocks.items()
    ]
    plan = {
        row.product_name: row
        for row in forecasts.stock_optimisation(
            spark, source(ably_products=products, ably_sales=sales)
        ).collect()
    }
    assert [plan[name].action for name in stocks] == [
        "order_now",
        "order_later",
        "overstocked",
        "not_tracked",
        "no_demand",
    ]
    assert plan["some"].daily_demand == pytest.approx(2, rel=0.01)
    # At 2 units per day: 14 units of lead-time demand, 7 of safety stock and 56 for the review period.
    sold_out = plan["sold out"]
    assert (sold_out.reorder_point, sold_out.reorder_units, sold_out.reorder_date) == (
        21,
        77,
        date(2024, 3, 1),
    )
    assert (plan["some"].reorder_units, plan["some"].reorder_date) == (
        56,
        date(2024, 3, 1) + timedelta(39),
    )


def test_reorder_points_meet_service_level_for_the_following_week(spark, large):
    plan_pdf = (
        forecasts.stock_optimisation(spark, large, date(2023, 12, 1))
        .where("daily_demand > 0")
        .toPandas()
    )
    week_sales_query = """
        SELECT user_id, product_name, count(DISTINCT product_order_number) AS sold FROM ably_sales
        WHERE payment_date::DATE BETWEEN '2023-12-01' AND '2023-12-07' AND NOT regexp_matches(order_status, '취소|반품')
        GROUP BY ALL"""
    backtest_pdf = plan_pdf.merge(
        query_to_pandas(large, week_sales_query), how="left"
    ).fillna({"sold": 0})
    for listings_pdf in (backtest_pdf, backtest_pdf[backtest_pdf.daily_demand > 0.1]):
        assert (
            len(listings_pdf) > 30
            and (listings_pdf.sold <= listings_pdf.reorder_point).mean() >= 0.95
        )


def test_risk_beats_payment_method_baseline_and_saved_model_reproduces_scores(
    spark, large, output, warehouse
):
    risk_df = cancellations.cancellation_risk(spark, large, output)
    latest_orders_query = """
        SELECT user_id, mall_id, order_id, payment_method_name AS method, order_date >= '2023-10-01' AS later, canceled
        FROM cafe24_orders WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, mall_id, order_id ORDER BY row_id DESC) = 1
            AND later IS NOT NULL"""
    orders_pdf = query_to_pandas(large, latest_orders_query)
    assert risk_df.count() == orders_pdf.later.sum()
    labelled_pdf = orders_pdf[orders_pdf.canceled.isin(["T", "F"])].assign(
        label=lambda pdf: pdf.canceled == "T"
    )
    train_pdf = labelled_pdf[~labelled_pdf.later]
    test_pdf = labelled_pdf.merge(risk_df.toPandas())
    baseline_scores = test_pdf.method.map(
        train_pdf.groupby("method").label.mean()
    ).fillna(train_pdf.label.mean())
    auc = area_under_roc(test_pdf.label, test_pdf.risk)
    assert auc > area_under_roc(test_pdf.label, baseline_scores) + 0.03
    assert test_pdf.risk.mean() == pytest.approx(test_pdf.label.mean(), abs=0.02)
    assert warehouse.read(
        "cancellation_quality"
    ).first().area_under_roc == pytest.approx(auc)

    null_outcome_columns = dict.fromkeys(
        ("canceled", "paid", "actual_order_amount", "payment_amount"),
        lit(None).cast("string"),
    )
    features_df = cancellations.build_order_features(
        read_table(spark, large, "cafe24_orders").withColumns(null_outcome_columns)
    )
    model = PipelineModel.load(*warehouse.output("cancellation_model").paths())
    rescored_df = cancellations.score(
        model, features_df.where("order_date >= '2023-10-01'")
    )
    assert_same_rows(
        rescored_df.drop("was_canceled").collect(),
        risk_df.drop("was_canceled").collect(),
    )


def test_risk_is_zero_when_training_data_has_no_cancellations(spark, source):
    orders = [
        {"order_id": str(year), "order_date": date(year, 1, 1), "canceled": "F"}
        for year in (2023, 2024)
    ]
    risk_df = cancellations.cancellation_risk(spark, source(cafe24_orders=orders))
    assert collect_sorted(risk_df, "order_id", "risk") == [("2024", 0)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_members_are_assigned_to_nearest_centroid(
    spark, samples, output, warehouse, size
):
    members_pdf = segments.customer_segments(
        spark, str(samples / size), output
    ).toPandas()
    log_rfm = np.log1p(
        members_pdf[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = scaled_rfm.groupby(members_pdf.segment).mean()
    squared_distances = (
        (scaled_rfm.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.monetary.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == members_pdf.segment).mean() >= 0.97
    assert (
        squared_distances[members_pdf.index, members_pdf.segment].sum()
        <= 0.45 * (scaled_rfm**2).to_numpy().sum()
    )
    written = collect_sorted(
        warehouse.read("segment_centres"), "segment", "members", "centre"
    )
    assert [count for _, count, _ in written] == members_pdf.groupby(
        "segment"
    ).size().tolist()
    assert np.allclose([centroid for _, _, centroid in written], centroids)


def test_identical_members_share_a_segment(spark, source):
    orders = [
        {"order_id": name, "member_id": name, "order_date": date(2024, 1, 1)}
        for name in "abcde"
    ]
    assert (
        collect_sorted(
            segments.customer_segments(spark, source(cafe24_orders=orders)), "segment"
        )
        == [(0,)] * 5
    )


def test_suggested_categories_match_actual_categories(spark, large, output, warehouse):
    labelled_pdf = (
        categories.category_suggestion(spark, large, output)
        .where("filed_category IS NOT NULL")
        .toPandas()
    )
    accuracy = (labelled_pdf.filed_category == labelled_pdf.suggested_category).mean()
    assert len(labelled_pdf) >= 1000 and accuracy >= 0.85
    assert tuple(warehouse.read("category_accuracy").first()) == pytest.approx(
        (len(labelled_pdf), accuracy)
    )


def test_category_suggestion_depends_only_on_name_and_is_never_null(spark, source):
    train_examples = [
        ("wool coat", 1),
        ("rain coat", 1),
        ("linen skirt", 2),
        ("long skirt", 2),
        ("mini skirt", 2),
    ]
    products = [
        {"product_name": name, "category_no": number, "created_date": date(2022, 1, 1)}
        for name, number in train_examples
    ]
    products += [
        {"product_name": "new COAT", "category_no": 2},
        {"product_name": "New Coat", "user_id": 9},
        {"product_name": "?"},
    ]
    category_rows = [
        {"category_no": 1, "mid_category": "outer"},
        {"category_no": 2, "mid_category": "skirts"},
    ]
    suggestions_df = categories.category_suggestion(
        spark, source(cafe24_products=products, cafe24_categories=category_rows)
    )
    assert collect_sorted(suggestions_df, "row_id", "suggested_category") == [
        (6, "outer"),
        (7, "outer"),
        (8, "skirts"),
    ]


def test_forecasts_beat_baselines_at_an_earlier_cutoff(spark, large, output, warehouse):
    forecasts.sales_forecast(spark, large, output, date(2023, 9, 3))
    revenue_metrics = warehouse.read("sales_forecast_errors").first()
    assert revenue_metrics.forecast_error < revenue_metrics.baseline_error
    forecasts.product_demand_forecast(spark, large, output, date(2023, 9, 3))
    demand_metrics = warehouse.read("product_demand_errors").first()
    assert demand_metrics.forecast_error < min(
        demand_metrics.baseline_error, demand_metrics.zero_error
    )
