"""Published tables are stored whole, and reruns replace them."""

import os

from pyspark.sql import functions as F

from patitas import jobs
from patitas.operators.store import VersionedTable
from patitas.plans.build import NightlyBuild
from patitas.plans.staging import stage_donations
from patitas.session import job_dir
from patitas.sources.raw import LOADED_AT, RAW_TABLES, Tables


def test_dimension_is_replaced_on_every_run(spark, small):
    first = jobs.dim_sites(spark, small)
    again = jobs.dim_sites(spark, small)
    stored = VersionedTable(spark, job_dir(spark, "dim_sites", small)).read()
    assert stored.count() == first.count() > 0
    assert stored.exceptAll(again).isEmpty() and stored.exceptAll(first).isEmpty()


def test_quarantine_splits_donations(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = Tables(spark, folder).raw("donations")
    bad = jobs.donation_payload_validation(spark, folder)
    good = VersionedTable(spark, job_dir(spark, "donation_payload_validation", folder) + "/loadable").read()
    assert good.columns == raw.columns and good.count() + bad.count() == raw.count()
    assert len(stage_donations(good).collect()) == good.count()


def test_nightly_build_again_changes_nothing(spark, small):
    first = {r.table_name: r.rows for r in jobs.warehouse_nightly_build(spark, small).collect()}
    assert len(first) == 17 and all(first.values())
    assert {r.table_name: r.rows for r in jobs.warehouse_nightly_build(spark, small).collect()} == first


def test_sources_may_drop_loads_that_bronze_holds(spark, small, scratch):
    raw, border = Tables(spark, small), F.lit("2025-06-01").cast("timestamp_ntz")
    for part in ("before", "after"):
        for name in [*RAW_TABLES, "map_razas", "map_especies_reglas"]:
            rows = raw.read(name)
            if name in ("adopters", "animales", "movimientos", "visitas_medicas", "donations"):
                rows = rows.filter(F.col(LOADED_AT) < border if part == "before" else F.col(LOADED_AT) >= border)
            rows.write.parquet(f"{scratch}/{part}/{name}.parquet")
        build = NightlyBuild(spark, f"{scratch}/{part}", f"{scratch}/warehouse", jobs.AS_OF)
        found = build.run(jobs.BUILD_NOW)
    for name in RAW_TABLES:
        stored, given = build.table("bronze", name).read(), raw.raw(name)
        assert stored.exceptAll(given).isEmpty() and given.exceptAll(stored).isEmpty()
    whole = {r.table_name: r.rows for r in jobs.warehouse_nightly_build(spark, small).collect()}
    assert {r.table_name: r.rows for r in found.collect()} == whole
