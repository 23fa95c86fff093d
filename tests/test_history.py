"""Single-pass histories equal the literal load-by-load application."""

import os

import pyarrow.parquet as pq
import pytest

from patitas.operators.store import VersionedTable
from patitas.plans import history
from patitas.sources.raw import LOADED_AT, RAW_COLUMNS

from brute import md5_key, sequential_history

CASES = {
    "adopters": (
        lambda r: md5_key(r["id_usuario"], r["nombre_completo"], r["fecha_nacimiento"] or "1900-01-01"),
        ["email", "telefono", "tipo_usuario", "es_socio"],
        history.adopters_spec,
    ),
    "animales": (
        lambda r: md5_key(r["id_animal"], r["nombre"], r["fecha_nacimiento_estimada"]),
        ["peso_kg", "tiene_microchip", "condicion_ingreso"],
        history.animals_spec,
    ),
    "visitas_medicas": (
        lambda r: r["id_visita"],
        [*RAW_COLUMNS["visitas_medicas"], LOADED_AT],
        history.visits_spec,
    ),
}


def _rows(folder, table):
    t = pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=[*RAW_COLUMNS[table], LOADED_AT])
    return t.to_pylist()


def _expected(rows, table):
    key, tracked, _ = CASES[table]
    return sequential_history(rows, key, tracked)


def _as_dict(df, spec):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[(d[spec.key], d["valid_from"])] = d
    return out


@pytest.mark.parametrize("table", list(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_load_by_load(spark, data_root, table, folder):
    path = os.path.join(data_root, folder)
    spec = CASES[table][2]()
    got = _as_dict(history.build_history(spark.read.parquet(os.path.join(path, f"{table}.parquet")), spec), spec)
    want = _expected(_rows(path, table), table)
    assert set(got) == set(want)
    for k, (row, valid_to) in want.items():
        g = got[k]
        assert g["valid_to"] == valid_to
        for c in RAW_COLUMNS[table]:
            assert g[c] == row[c], (k, c)


def test_history_laws(spark, data_root):
    spec = history.adopters_spec()
    h = history.build_history(spark.read.parquet(os.path.join(data_root, "odd", "adopters.parquet")), spec)
    assert h.filter("valid_to is null").groupBy("user_key").count().filter("count > 1").isEmpty()
    assert h.filter("valid_to is not null and valid_to <= valid_from").isEmpty()


@pytest.mark.parametrize("table", ["adopters", "visitas_medicas"])
def test_stored_history_in_steps_equals_one_pass(spark, data_root, scratch, table):
    """Applying loads in several commits (and replaying) gives the same history."""
    spec = CASES[table][2]()
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet"))
    stamps = sorted(r[0] for r in raw.select(LOADED_AT).distinct().collect())
    cuts = [stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3], stamps[-1]]
    store = history.StoredHistory(VersionedTable(spark, os.path.join(scratch, table)), spec)
    for cut in cuts:
        store.apply(raw.filter(raw[LOADED_AT] <= cut))
    before = store.table.manifest()["version"]
    assert store.apply(raw)["changed"] is False
    assert store.table.manifest()["version"] == before
    one_pass = history.build_history(raw, spec)
    stored = store.read().select(*one_pass.columns)
    assert stored.exceptAll(one_pass).isEmpty() and one_pass.exceptAll(stored).isEmpty()
