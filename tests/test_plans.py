"""Physical plans keep the properties large inputs depend on."""

import os
import re

from pyspark.sql import functions as F

from patitas import jobs
from patitas.plans import history
from patitas.plans.warehouse import Warehouse
from patitas.sources.raw import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_freshness_reads_only_the_stamp(spark, small):
    plan = _plan(jobs.source_freshness(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all(s == "struct<_loaded_at:timestamp_ntz>" for s in schemas)


def test_column_pruning_reaches_the_scan(spark, small):
    plan = _plan(jobs.stage_movements(spark, small).select("tipo_evento"))
    assert "ReadSchema: struct<tipo_evento:string>" in plan


def test_top1_is_limited_before_the_shuffle(spark, small):
    plan = _plan(Warehouse(spark, small).dim_campaigns)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_history_windows_share_one_shuffle(spark, small):
    h = history.build_history(Tables(spark, small).raw("adopters"), history.adopters_spec())
    plan = _plan(h)
    assert len(re.findall(r"Exchange hashpartitioning\(user_key", plan)) == 1


def test_reference_tables_are_broadcast(spark, small):
    plan = _plan(jobs.stage_animals(spark, small))
    assert plan.count("BroadcastExchange") >= 2


def test_no_python_udfs_in_reports(spark, small):
    for name in ["stage_users", "stage_animals", "current_movements", "campaign_roi", "site_daily_occupancy"]:
        plan = _plan(getattr(jobs, name)(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_push_into_the_scan(spark, small):
    raw = Tables(spark, small).raw("movimientos").filter(F.col("_loaded_at") > F.lit("2026-01-01").cast("timestamp_ntz"))
    assert "PushedFilters: [IsNotNull(_loaded_at), GreaterThan(_loaded_at" in _plan(raw)
