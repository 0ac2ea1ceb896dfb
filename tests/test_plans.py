"""Physical plans: no Python runs per row, filters and column pruning reach
the Parquet scan, and skew-prone steps use partial aggregation."""

import pytest

from quotelake.plans import cleaning, gold, reports, silver


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def bronze_scans(df):
    """How often the plan that ran reads bronze."""
    df.collect()
    return plan_text(df).split("== Initial Plan ==")[0].count("FileScan parquet")


def test_silver_reads_bronze_and_shuffles_it_once(spark, sf001):
    df = silver.silver_quotes(spark, sf001)  # its hot ticker is cut into slices
    assert bronze_scans(df) == 1
    final = plan_text(df).split("== Initial Plan ==")[0]
    assert "__slice" in final and final.count("REPARTITION_BY_NUM") - final.count("ReusedExchange") == 1


def test_newest_silver_rows_read_only_their_tickers(spark, sf001):
    df = silver.recent_silver_quotes(spark, sf001)
    assert bronze_scans(df) == 1
    assert "In(symbol" in plan_text(df).replace(" ", "") or "EqualTo(symbol" in plan_text(df).replace(" ", "")


def test_validation_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(cleaning.validate_quotes(spark, sf001))
    assert "PushedFilters" in text and "GreaterThanOrEqual(volume,0)" in text.replace(" ", "")


def test_projection_prunes_columns(spark, sf001):
    text = plan_text(reports.bronze_time_range(spark, sf001))
    assert "ReadSchema: struct<timestamp:timestamp>" in text


def test_snapshot_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(gold.latest_quotes(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "partial_min" in text  # deduplication combines copies map-side


def test_approx_distinct_within_error(spark, sf001):
    approx = {r.ingestion_date: r.estimated_symbols for r in reports.approx_distinct_symbols(spark, sf001).collect()}
    exact = {r.ingestion_date: r.symbols for r in reports.daily_bronze_counts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (1 if n < 100 else 0.05 * n), day
