"""Streaming jobs: results equal the batch answers whatever the batching, and
a rerun after the stream is consumed changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from patitas import jobs
from patitas.plans import movements as moves
from patitas.sources.raw import Tables
from patitas.streaming import jobs as streams


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The odd tables (nulls, repeats), with movements and donations cut into 6 files each,
    written in an order unrelated to their load stamps."""
    src = os.path.join(data_root, "odd")
    out = str(tmp_path_factory.mktemp("split"))
    for name in ["adopters", "animales", "movimientos", "donations", "sedes", "zip_codes", "map_razas",
                 "map_especies_reglas", "visitas_medicas"]:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name in ("movimientos", "donations"):
            df = df.repartition(6, F.xxhash64(*df.columns))
        else:
            df = df.coalesce(1)
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_site_occupancy_stream(spark, split_tables, scratch):
    t = Tables(spark, split_tables)
    got = streams.site_occupancy(spark, t, os.path.join(scratch, "occ"), max_files_per_trigger=1)
    status = moves.animal_status(jobs._wh(spark, split_tables).current_movements)
    want = status.filter("status = 'in_shelter'").groupBy(F.col("current_sede_id").alias("sede_id")).agg(
        F.count(F.lit(1)).alias("animals_present"))
    assert _same(got, want)
    again = streams.site_occupancy(spark, t, os.path.join(scratch, "occ"), max_files_per_trigger=1)
    assert _same(again, want)


def test_donations_stream_equals_current_donations(spark, split_tables, scratch):
    wh = jobs._wh(spark, split_tables)
    state = os.path.join(scratch, "don")
    got = streams.donations_to_fact(spark, wh.tables, wh.dim_users, state, max_files_per_trigger=1)
    want = wh.current_donations.select(
        "donation_key", "transaction_id", "usuario_key", "campana_key", F.col("donation_date").alias("fecha_key"),
        F.col("donation_amount").alias("importe"), F.col("payment_method").alias("metodo_pago"))
    assert _same(got, want)
    assert got.groupBy("donation_key").count().filter("count > 1").isEmpty()
    hourly = streams.hourly_donation_windows(spark, wh.tables, state, max_files_per_trigger=1)
    assert hourly.agg(F.sum("donations")).first()[0] == want.filter(F.col("fecha_key").isNotNull()).count()


def test_load_audit_stream(spark, split_tables, scratch):
    t = Tables(spark, split_tables)
    got = streams.load_volume_audit(spark, t, os.path.join(scratch, "audit"), max_files_per_trigger=1)
    raw = t.raw("movimientos")
    want = raw.groupBy(F.col("_loaded_at").alias("loaded_at")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id_movimiento").alias("distinct_ids"))
    assert _same(got.filter("source = 'movimientos'").drop("source"), want)
    rerun = streams.load_volume_audit(spark, t, os.path.join(scratch, "audit"), max_files_per_trigger=1)
    assert _same(rerun, got)


def test_movements_stream_one_row_per_key(spark, split_tables, scratch):
    wh = jobs._wh(spark, split_tables)
    got = streams.movements_to_fact(spark, wh.tables, wh.dim_animals, wh.dim_users, wh.dim_sites,
                                    os.path.join(scratch, "mov"), max_files_per_trigger=1)
    assert got.groupBy("movimiento_key").count().filter("count > 1").isEmpty()
    assert got.count() == wh.stage_movements.select("movimiento_key").distinct().count()
