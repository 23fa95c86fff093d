"""Erased people leave nothing personal in any stored file, and everyone else stays. People are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from patitas import jobs
from patitas.plans import history
from patitas.plans.erasure import ERASED, Erasure, erase_inactive
from patitas.plans.warehouse import Warehouse
from patitas.session import job_dir
from patitas.sources.raw import LOADED_AT, RAW_COLUMNS

CUTOFF = dt.datetime(2025, 1, 1)


def people(spark, rows):
    columns = RAW_COLUMNS["adopters"]
    made = [tuple({"id_usuario": i, "nombre_completo": n, "email": e, "telefono": "600"}.get(c) for c in columns) + (at,) for i, n, e, at in rows]
    return spark.createDataFrame(made, ", ".join(f"{c} string" for c in columns) + f", {LOADED_AT} timestamp_ntz")


def events(spark, rows):
    return (
        spark.createDataFrame(rows, "user_id string, fecha_evento timestamp_ntz"),
        spark.createDataFrame([], "user_id string, donation_at timestamp_ntz"),
    )


def everything_stored(spark, root):
    """All rows of all files below ``root``, published or not."""
    folders = {os.path.dirname(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}
    return [str(r) for folder in folders for r in spark.read.parquet(folder).collect()]


def test_nothing_erased_stays_or_comes_back(spark, scratch):
    old, new = dt.datetime(2024, 3, 1), dt.datetime(2025, 5, 1)
    rows = [("U1", "Ana Gone", "a@gone", old), ("U1", "Ana Gone", "b@gone", old + dt.timedelta(1)), ("U2", "Bea", "b@b", old), ("U3", "Cai", "c@c", new)]
    source = people(spark, rows)
    seen = events(spark, [("U2", new), ("u1", new), (None, new)])
    # Filled before anybody was erased, in the same run.
    erasure = Erasure(spark, scratch)
    erasure.raw.overwrite(source)
    erasure.history.apply(source)
    assert any("gone" in r for r in everything_stored(spark, scratch))
    erasure.add(source.filter("id_usuario = 'U1'").groupBy("id_usuario").agg(F.max(LOADED_AT).alias("last_seen_at")))
    erasure.clean(erasure.raw)
    erasure.clean(erasure.versions)
    assert not any("one'" in r or "gone" in r.lower() for r in everything_stored(spark, scratch))
    assert erasure.versions.read().filter("id_usuario = 'U1'").count() == 2
    # Reruns, a late row that rebuilds the history, and a new load of an erased person.
    gone = ("U1", old + dt.timedelta(1), 2, 2)
    late = ("U4", old, 1, 1)
    for more, expected in (([], [gone]), ([("U4", "Dan", "d@d", old)], [gone, late]), ([("U1", "Ana Back", "a@back", new)], [late])):
        source = source.union(people(spark, more))
        result = erase_inactive(spark, scratch, source, *seen, CUTOFF).collect()
        assert sorted(map(tuple, result)) == expected
        stored = everything_stored(spark, scratch)
        assert not any("gone" in r.lower() for r in stored)
    assert any("a@back" in r for r in stored) and any("b@b" in r for r in stored)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_inactive_people_change(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    result = jobs.erase_inactive_people(spark, tables)
    again = jobs.erase_inactive_people(spark, tables)
    assert not result.isEmpty() and result.exceptAll(again).isEmpty() and again.exceptAll(result).isEmpty()
    wh = Warehouse(spark, tables, jobs.AS_OF)
    gone = [r.id_usuario for r in result.collect()]
    erasure = Erasure(spark, job_dir(spark, "erase_inactive_people", tables))
    raw = wh.raw("adopters")
    for stored, source in ((erasure.raw.read(), raw), (erasure.versions.read(), history.build_history(raw, history.adopters_spec()))):
        hidden = F.col("id_usuario").isin(gone)
        expected = source.select(*(F.when(~hidden, F.col(c)).alias(c) if c in ERASED else c for c in source.columns))
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored.select(*expected.columns)).isEmpty()
