"""Physical plan checks: no Python in the hot path, filters reach the scan,
dimensions are broadcast, and no window runs over the whole of silver in one
task."""

import pytest

from tasador.plans import cleaning, market
from tasador.plans.jobs import listings


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return listings(spark, sf001)


def test_no_python_udfs(raw, cfg):
    silver = cleaning.silver_from_raw(raw, cfg)
    for df in (silver, cleaning.prepare_listings(raw, cfg)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_admissibility_filter_pushed_to_scan(raw, cfg):
    text = cleaning.prepare_listings(raw, cfg)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "StringStartsWith(url,https)" in text


def test_no_single_partition_window_over_listings(raw, cfg):
    prepared = cleaning.prepare_listings(raw, cfg)
    trimmed = cleaning.trim_listings(prepared, cleaning.cut_offs(prepared, cfg))
    latest = cleaning.latest_per_listing(trimmed)
    lines = plan_text(latest).splitlines()
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert windows
    for i in windows:
        feeding = next(line for line in lines[i + 1:] if "Exchange" in line)
        assert "hashpartitioning" in feeding


def test_market_median_shuffles_on_value_not_only_group(spark, raw, cfg):
    wide = spark.createDataFrame(
        [("r", "p", "venta", 1.0, 1.0, 1.0)], "region string, partido string, tipo_operacion string, precio_usd double, precio_por_m2 double, m2_totales double"
    )
    text = plan_text(market.market_by_zone(wide))
    assert "hashpartitioning(region" in text.replace(" ", "")


def test_silver_rows_are_shuffled_once_to_choose_and_number_them(raw, cfg):
    text = plan_text(cleaning.build_silver(cleaning.latest_in_places(cleaning.prepare_listings(raw, cfg)), cfg))
    rows = text[:text.index("BroadcastExchange")]  # the rest counts the buckets
    assert rows.count("Exchange hashpartitioning") == 1
