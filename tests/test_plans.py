"""Physical-plan properties: staging never shuffles, filters reach the scan, no Python UDFs."""

import pytest

from shoplake import jobs
from shoplake.plans import marts, staging
from shoplake.sources import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return RawTables(spark, f"{data_dir}/sf0.001")


def test_staging_has_no_shuffle_beyond_input_spread(raw):
    for df in (staging.stg_orders(raw.table("shop_orders")), staging.stg_order_lines(raw.table("shop_orders")),
               staging.stg_customers(raw.customers)):
        assert "Exchange" not in _plan(df)


def test_filters_and_pruning_reach_the_scan(raw):
    plan = _plan(marts.order_rollup(staging.stg_order_lines(raw.table("shop_orders"))))
    assert "PushedFilters: [IsNotNull(id), IsNull(deleted_at)" in plan
    assert "EqualNullSafe(financial_status,paid)" in plan
    assert "ReadSchema: struct<id:bigint,deleted_at:timestamp,financial_status:string,line_items:string>" in plan


@pytest.mark.parametrize("name", ["mart_revenue_monthly", "mart_customer_ltv", "mart_marketing_performance",
                                  "source_checks", "orders_in_eur", "rfm_segments", "top_products_monthly",
                                  "refund_adjusted_revenue", "channel_roas", "cohort_retention"])
def test_no_python_in_plans(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
