"""Regression tests for physical plan properties whose impact is only visible at scale."""

import re

import pytest
from pricecast.operators.joins import BROADCAST_LIMIT_ROWS, Lookup
from pricecast.plans.catalogue import QUERIES
from pricecast.plans.shared import build_feature_frame


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("hourly_panel_a", 1),
        ("hour_profile_week", 1),
        ("resample_minute", 2),
        ("smoothed_price", 2),
        ("seasonal_decomposition", 2),
        ("hourly_pacf", 2),
        ("lag_features", 2),
        ("half_split_baseline", 2),
        ("arx_order_selection", 2),
    ],
)
def test_quotes_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, tiny_dir, plan_of, name, n_shuffles
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert (
        count_plan_operators("Scan parquet", plan) == 1
        and count_plan_operators("Exchange", plan) == n_shuffles
    )
    assert plan.index("partial_avg") < plan.index(") Exchange")
    assert "description" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "weather_price_panel",
        "weather_request_plan",
        "storm_day_profile",
        "kernel_calendar_predictions",
    ],
)
def test_unbounded_tables_use_sort_merge_join_even_for_small_inputs(
    spark, tiny_dir, plan_of, name
):
    assert (
        count_plan_operators("SortMergeJoin", plan_of(QUERIES[name](spark, tiny_dir)))
        == 1
    )


def test_product_filters_are_pushed_down_to_scan(spark, tiny_dir, plan_of):
    assert "EqualTo(display_name,orvoGO)" in plan_of(
        QUERIES["hourly_price_band"](spark, tiny_dir)
    )


def test_live_prices_push_down_period_filter_and_prune_nested_fields(
    spark, tiny_dir, plan_of
):
    plan = plan_of(QUERIES["forecast_vs_actual"](spark, tiny_dir))
    assert plan.count("GreaterThanOrEqual(record_time") == 2
    assert (
        "prices:array<struct<display_name:string,low_estimate:double,high_estimate:double>>>"
        in plan
    )


def test_single_week_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tiny_dir, plan_of
):
    frame = build_feature_frame(spark, tiny_dir)
    assert re.search(
        r"PartitionFilters: .*week_start", plan_of(frame.only(frame.weeks[-1:]).rows)
    )
    assert "GreaterThanOrEqual(record_time," in plan_of(
        QUERIES["next_week_frame"](spark, tiny_dir)
    )


def test_compressible_lookup_over_row_limit_is_not_broadcast(spark):
    assert not Lookup.of(spark.range(BROADCAST_LIMIT_ROWS + 1)).is_small
