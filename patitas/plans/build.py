"""The nightly build: raw tables to star schema and checks, under one base path.

Order: source freshness, bronze (the raw loads as they came), reference seeds,
the three histories (load by load), silver tables, dimensions, the two facts
(load by load), then the declared checks. Every table is a ``VersionedTable`` in a folder per layer::

    <base>/bronze/<raw table>   <base>/reference/<seed>   <base>/history/<name>
    <base>/silver/<name>        <base>/gold/<name>        <base>/reports/<name>

Each table is published only after its write completes. Everything behind
bronze reads bronze, so a source may drop loads that a build has taken in.
Bronze and the two event tables of silver (movements, donations) only append
the loads they have not seen; the others are rebuilt from the histories. Silver tables are written before
any gold table, so a strict-cast failure in staging stops the
build before a dimension or fact changes. A rerun with no new load changes no
table: the build records the newest stamp of every raw source and returns the
stored tables untouched when they have not moved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.operators.loads import load_sizes, must_rebuild
from patitas.operators.store import VersionedTable
from patitas.plans import history, marts, quality, staging
from patitas.sources.raw import LOADED_AT, RAW_TABLES, Tables

SEEDS = ["map_razas", "map_especies_reglas", "zip_codes"]

HISTORIES = {
    "snapshot_adopters": history.adopters_spec,
    "snapshot_animales": history.animals_spec,
    "snapshot_visits": history.visits_spec,
}

REPORT_ORDER = [
    "snapshot_adopters", "snapshot_animales", "snapshot_visits",
    "stage_users", "stage_animals", "stage_visits", "stage_donations", "stage_movements",
    "stage_sites", "stage_postal_codes",
    "dim_users", "dim_animals", "dim_sites", "dim_campaigns", "dim_date",
    "fact_movements", "fact_donations",
]


class NightlyBuild:
    def __init__(self, spark: SparkSession, tables_dir: str, base: str, as_of: dt.date = staging.DEFAULT_AS_OF):
        self.spark = spark
        self.raw = Tables(spark, tables_dir)
        self.base = base.rstrip("/")
        self.as_of = as_of

    def table(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.base}/{layer}/{name}")

    def _publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        t = self.table(layer, name)
        t.overwrite(df)
        return t.read()

    def _append_new_loads(self, layer: str, name: str, raw: DataFrame, stage=lambda rows: rows) -> DataFrame:
        """Stage only loads newer than the last stored one and append them.

        Staging these tables is row by row at most, so earlier loads never change and
        the table grows by one part per build instead of being rewritten. Only
        late rows in an applied load make it start anew.
        """
        t = self.table(layer, name)
        found = load_sizes(raw, LOADED_AT)
        meta = {} if must_rebuild(found, t.meta) else t.meta
        applied = meta.get("applied_through")
        new = raw
        if applied is not None:  # '' if all rows so far had no stamp, or there were none
            new = raw.filter(F.col(LOADED_AT) > F.lit(applied).cast("timestamp_ntz") if applied else F.col(LOADED_AT).isNotNull())
        newest = max(found, default="")
        if not t.exists() or newest > (applied or ""):
            staged = stage(new)
            parts = (t.parts() if meta else []) + [t.write_part(staged)]
            t.commit(parts, staged.schema, {"applied_through": newest, "loads": {**meta.get("loads", {}), **found}})
        return t.read()

    def _fingerprint(self) -> dict:
        parts = [self.raw.raw(n).agg(F.max(LOADED_AT).alias("m"), F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "m", "n")
                 for n in RAW_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        state = {r["t"]: [None if r["m"] is None else r["m"].isoformat(sep=" "), r["n"]] for r in out.collect()}
        for seed in SEEDS:  # corrected mappings carry no load stamp, so their content counts
            rows = self.raw.read(seed)
            content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
            state[f"content of {seed}"] = list(rows.agg(content, F.count(F.lit(1))).first())
        return state

    def run(self, now: dt.datetime) -> DataFrame:
        """Run the build; returns (table_name, rows) of every table written."""
        from patitas.plans.facts import DONATION_MARK, MOVEMENT_MARK, maintain_fact, movement_prefer

        state = self.table("reports", "build_state")
        sources = {n: self.raw.raw(n) for n in RAW_TABLES}
        # Sources go stale exactly when nothing new arrives, so this comes first.
        self._publish("reports", "source_freshness", quality.freshness(sources, now))
        fingerprint = self._fingerprint()
        if state.meta.get("fingerprint") == fingerprint:
            return self.table("reports", "table_rows").read()

        sources = {n: self._append_new_loads("bronze", n, rows) for n, rows in sources.items()}
        for seed in SEEDS:
            self._publish("reference", seed, self.raw.read(seed))
        breeds = self.table("reference", "map_razas").read()
        rules = self.table("reference", "map_especies_reglas").read()
        zips = self.table("reference", "zip_codes").read()

        hist = {}
        for name, spec_fn in HISTORIES.items():
            spec = spec_fn()
            stored = history.StoredHistory(self.table("history", name), spec)
            stored.apply(sources[spec.table])
            hist[name] = stored.read()
        from patitas.functions.keys import surrogate_key

        open_visits = hist["snapshot_visits"].filter(F.col("valid_to").isNull())
        open_visits = open_visits.select(surrogate_key(F.col("id_visita")).alias("visita_medica_key"), *open_visits.columns)

        silver = {
            "stage_users": staging.stage_users(hist["snapshot_adopters"].filter(F.col("valid_to").isNull()), self.as_of),
            "stage_animals": staging.stage_animals(hist["snapshot_animales"].filter(F.col("valid_to").isNull()), breeds, rules, self.as_of),
            "stage_visits": staging.stage_visits(open_visits),
            "stage_sites": staging.stage_sites(sources["sedes"]),
            "stage_postal_codes": staging.stage_postal_codes(zips),
        }
        stored_silver = {n: self._publish("silver", n, df) for n, df in silver.items()}
        stored_silver["stage_donations"] = self._append_new_loads(
            "silver", "stage_donations", sources["donations"], lambda df: staging.stage_donations(df, extra=[LOADED_AT])
        )
        stored_silver["stage_movements"] = self._append_new_loads(
            "silver", "stage_movements", sources["movimientos"], lambda df: staging.stage_movements(df, extra=[LOADED_AT])
        )

        gold = {
            "dim_users": marts.dim_users(stored_silver["stage_users"], stored_silver["stage_postal_codes"]),
            "dim_animals": marts.dim_animals(stored_silver["stage_animals"]),
            "dim_sites": marts.dim_sites(stored_silver["stage_sites"]),
            "dim_campaigns": marts.dim_campaigns(stored_silver["stage_donations"].drop(LOADED_AT)),
            "dim_date": marts.calendar(
                stored_silver["stage_movements"], stored_silver["stage_visits"], stored_silver["stage_donations"]
            ),
        }
        stored_gold = {n: self._publish("gold", n, df) for n, df in gold.items()}

        moves = stored_silver["stage_movements"].withColumnRenamed(LOADED_AT, "_run")
        move_runs = marts.key_movements(moves, stored_gold["dim_animals"], stored_gold["dim_users"], stored_gold["dim_sites"], extra=["_run"])
        fact_m = maintain_fact(self.table("gold", "fact_movements"), move_runs, "movimiento_key", MOVEMENT_MARK, movement_prefer(),
                               loads=load_sizes(sources["movimientos"], LOADED_AT))
        gifts = stored_silver["stage_donations"].withColumnRenamed(LOADED_AT, "_run")
        gift_runs = marts.key_donations(gifts, stored_gold["dim_users"], extra=["_run"])
        fact_d = maintain_fact(self.table("gold", "fact_donations"), gift_runs, "donation_key", DONATION_MARK,
                               loads=load_sizes(sources["donations"], LOADED_AT))

        all_tables = {**hist, **stored_silver, **stored_gold, "fact_movements": fact_m, "fact_donations": fact_d}
        checked = {**stored_silver, **stored_gold, "fact_movements": fact_m, "fact_donations": fact_d}
        self._publish("reports", "data_quality", quality.quality_report(checked))

        counts = None
        for name in REPORT_ORDER:
            part = all_tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            counts = part if counts is None else counts.unionByName(part)
        rows = self._publish("reports", "table_rows", counts)
        state.overwrite(self.spark.range(0), {"fingerprint": fingerprint})
        return rows
