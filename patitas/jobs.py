"""Jobs over a folder of raw tables: one function per published table or report.

Every job takes the Spark session and the folder holding the raw tables (one
``<table>.parquet`` each) and returns a DataFrame. Jobs that keep state
(histories, incremental facts, streams) store it under the session's
``spark.checkpoint.dir``, one folder per job and input folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.functions.dates import month_start
from patitas.operators import checks
from patitas.operators.components import connected_components
from patitas.operators.dedup import latest_per_key
from patitas.operators.history import change_log, versions_at
from patitas.operators.incremental import HighWaterMark
from patitas.operators.loads import load_sizes
from patitas.operators.store import VersionedTable
from patitas.plans import donations as gifts
from patitas.plans import history, marts, staging
from patitas.plans import movements as moves
from patitas.plans.changes import EarlierTables, PublishedStar
from patitas.plans.erasure import erase_inactive
from patitas.plans.facts import DONATION_MARK, MOVEMENT_MARK, maintain_fact, movement_prefer
from patitas.plans.people import match_people
from patitas.plans.repair import animal_keys_by_load, keyed_as_built, repair_animal_keys
from patitas.plans.warehouse import Warehouse
from patitas.session import job_dir
from patitas.sources.csv_ingest import ingest_exports
from patitas.sources.raw import LOADED_AT, RAW_TABLES, Tables

AS_OF = dt.date(2026, 7, 1)
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2026, 6, 30)
BUILD_NOW = dt.datetime(2026, 7, 1, 12, 0, 0)


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse(spark, tables_dir, AS_OF)


# -- history --------------------------------------------------------------------
def _stored_history(spark, tables_dir, name: str, spec: history.HistorySpec) -> DataFrame:
    store = history.StoredHistory(VersionedTable(spark, job_dir(spark, name, tables_dir)), spec)
    store.apply(Tables(spark, tables_dir).raw(spec.table))
    return store.read()


def snapshot_adopters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored type-2 history of people, extended with every new load."""
    return _stored_history(spark, tables_dir, "snapshot_adopters", history.adopters_spec())


def snapshot_animales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored type-2 history of animals, extended with every new load."""
    return _stored_history(spark, tables_dir, "snapshot_animales", history.animals_spec())


def snapshot_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored type-2 history of veterinary visits (every reload versions)."""
    h = _stored_history(spark, tables_dir, "snapshot_visits", history.visits_spec())
    from patitas.functions.keys import surrogate_key

    return h.select(surrogate_key(F.col("id_visita")).alias("visita_medica_key"), *h.columns)


def users_as_of_date(spark: SparkSession, tables_dir: str, at: dt.datetime = dt.datetime(2025, 6, 30, 23, 59, 59)) -> DataFrame:
    """People's tracked contact and membership state at a past instant."""
    h = _wh(spark, tables_dir).users_history
    return versions_at(h, at).select("user_key", "id_usuario", "email", "telefono", "tipo_usuario", "es_socio", "valid_from")


def animal_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tracked change of an animal record, old and new values."""
    h = _wh(spark, tables_dir).animals_history
    return change_log(h, "animal_key", ["peso_kg", "tiene_microchip", "condicion_ingreso"], carry=["id_animal"])


def erase_inactive_people(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1)
) -> DataFrame:
    """People not seen since ``cutoff``, whose name and contacts are erased from the stored raw table and history."""
    wh, root = _wh(spark, tables_dir), job_dir(spark, "erase_inactive_people", tables_dir)
    return erase_inactive(spark, root, wh.raw("adopters"), wh.stage_movements, wh.stage_donations, cutoff)


# -- silver ---------------------------------------------------------------------
def clean_user_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, standardised contact columns of every people row."""
    return staging.clean_contacts(Tables(spark, tables_dir).raw("adopters"), AS_OF)


def stage_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stage_users


def validate_animal_biology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).animal_biology.drop("_has_rule")


def stage_animals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stage_animals


def stage_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stage_visits


def stage_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stage_donations


def stage_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stage_movements


def stage_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stage_sites


def stage_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stage_postal_codes


def donation_payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quarantine of donation rows that cannot be staged, with the reason.

    All other rows are stored beside it, as they came and ready for staging.
    """
    raw = Tables(spark, tables_dir).raw("donations")
    base = job_dir(spark, "donation_payload_validation", tables_dir)
    loadable, quarantine = (VersionedTable(spark, f"{base}/{name}") for name in ("loadable", "quarantine"))
    rows = raw.withColumn("problem", staging.donation_problem())
    split = loadable.write_split(rows.withColumn("_failed", F.col("problem").isNotNull()), "_failed")
    loadable.commit([split[False]] if False in split else [], raw.schema)
    failed = [f"{loadable.root}/data/{split[True]}"] if True in split else []
    quarantine.commit(failed, rows.schema)
    return quarantine.read().select("transaction_id", "_loaded_at", "problem")


# -- gold -----------------------------------------------------------------------
def _stored(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    """Replace the stored table at ``root`` in one step and read it back."""
    store = VersionedTable(spark, root)
    store.overwrite(table)
    return store.read()


def _published(spark: SparkSession, tables_dir: str, name: str, table: DataFrame) -> DataFrame:
    return _stored(spark, job_dir(spark, name, tables_dir), table)


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_users", _wh(spark, tables_dir).dim_users)


def dim_animals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_animals", _wh(spark, tables_dir).dim_animals)


def dim_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_sites", _wh(spark, tables_dir).dim_sites)


def dim_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "dim_campaigns", _wh(spark, tables_dir).dim_campaigns)


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension covering every day from the earliest to the latest
    event date of movements, visits and donations."""
    wh = _wh(spark, tables_dir)
    return marts.calendar(wh.stage_movements, wh.stage_visits, wh.stage_donations)


def fact_movements_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "fact_movements_initial", _wh(spark, tables_dir).fact_movements_initial)


def fact_donations_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published(spark, tables_dir, "fact_donations_initial", _wh(spark, tables_dir).fact_donations_initial)


def _loads(spark: SparkSession, tables_dir: str, name: str) -> dict[str, int]:
    return load_sizes(Tables(spark, tables_dir).raw(name), LOADED_AT)


def fact_movements_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements fact maintained load by load with a strict event-time mark."""
    store = VersionedTable(spark, job_dir(spark, "fact_movements_incremental", tables_dir))
    return maintain_fact(store, _wh(spark, tables_dir).movement_runs(), "movimiento_key", MOVEMENT_MARK, movement_prefer(),
                         loads=_loads(spark, tables_dir, "movimientos"))


def fact_movements_lookback(spark: SparkSession, tables_dir: str, lookback: str = "7 days") -> DataFrame:
    """Movements fact with a lookback on the mark, so late rows still load."""
    store = VersionedTable(spark, job_dir(spark, "fact_movements_lookback", tables_dir))
    mark = HighWaterMark("fecha_evento", lookback=lookback)
    return maintain_fact(store, _wh(spark, tables_dir).movement_runs(), "movimiento_key", mark, movement_prefer(),
                         loads=_loads(spark, tables_dir, "movimientos"))


def fact_donations_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations fact maintained load by load with a strict day-grain mark."""
    store = VersionedTable(spark, job_dir(spark, "fact_donations_incremental", tables_dir))
    return maintain_fact(store, _wh(spark, tables_dir).donation_runs(), "donation_key", DONATION_MARK,
                         loads=_loads(spark, tables_dir, "donations"))


def repair_stranded_movement_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements whose stored animal key was outdated by a rename or late registration, with the old and the repaired key.

    The fact is kept as nightly builds leave it, each run with the animal keys of its day; the repaired
    fact is published beside it.
    """
    base, wh = job_dir(spark, "repair_stranded_movement_keys", tables_dir), _wh(spark, tables_dir)
    nightly, repaired = (VersionedTable(spark, f"{base}/{name}") for name in ("nightly", "repaired"))
    # The keys of each load and the current dimension both come from the history, which is built once.
    wh.animals_history = _stored(spark, f"{base}/animals_history", wh.animals_history)
    runs = keyed_as_built(wh.movement_runs(extra=["animal_id"], with_animals=False), animal_keys_by_load(wh.animals_history))
    maintain_fact(nightly, runs, "movimiento_key", MOVEMENT_MARK, movement_prefer(), loads=_loads(spark, tables_dir, "movimientos"))
    return repair_animal_keys(nightly, repaired, wh.dim_animals)


def late_movements_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements the strict high-water-mark load never stored."""
    wh = _wh(spark, tables_dir)
    stored = fact_movements_incremental(spark, tables_dir).select("movimiento_key").distinct()
    staged = wh.staged_movements_with_load()
    per_key = staged.groupBy("movimiento_key").agg(
        F.min("movimiento_id").alias("movimiento_id"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.min("fecha_evento").alias("fecha_evento"),
    )
    missed = per_key.join(stored, "movimiento_key", "left_anti")
    return missed.select(
        "movimiento_key", "movimiento_id", "first_loaded_at", "fecha_evento",
        F.datediff(F.to_date("first_loaded_at"), F.to_date("fecha_evento")).alias("delay_days"),
    )


# -- checks ---------------------------------------------------------------------
def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of every column declared unique."""
    wh = _wh(spark, tables_dir)
    declared = [
        ("stage_users", wh.stage_users, "user_key"),
        ("stage_animals", wh.stage_animals, "animal_key"),
        ("stage_visits", wh.stage_visits, "visita_medica_key"),
        ("stage_donations", wh.stage_donations, "donation_key"),
        ("stage_donations", wh.stage_donations, "transaction_id"),
        ("stage_sites", wh.stage_sites, "sede_key"),
        ("stage_sites", wh.stage_sites, "sede_id"),
        ("stage_postal_codes", wh.stage_postal_codes, "zip_code_key"),
        ("stage_postal_codes", wh.stage_postal_codes, "zip_code"),
        ("stage_movements", wh.stage_movements, "movimiento_key"),
        ("stage_movements", wh.stage_movements, "movimiento_id"),
        ("dim_users", wh.dim_users, "dim_usuario_key"),
        ("dim_animals", wh.dim_animals, "dim_animal_key"),
        ("dim_sites", wh.dim_sites, "dim_sede_key"),
        ("fact_movements_initial", wh.fact_movements_initial, "movimiento_key"),
        ("fact_donations_initial", wh.fact_donations_initial, "donation_key"),
    ]
    # All declared columns are stacked into (table, column, value) rows and
    # counted by one aggregation: one shuffle, combined map-side, instead of
    # one per column.
    values = None
    for t, df, col in declared:
        part = df.select(F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"))
        values = part if values is None else values.unionByName(part)
    return (
        values.filter(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_fact_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact foreign keys that point at no dimension row."""
    wh = _wh(spark, tables_dir)
    fm, fd = wh.fact_movements_initial, wh.fact_donations_initial
    rels = [
        ("fact_movements_initial.dim_animal_key", fm, "dim_animal_key", wh.dim_animals, "dim_animal_key"),
        ("fact_movements_initial.dim_usuario_key", fm, "dim_usuario_key", wh.dim_users, "dim_usuario_key"),
        ("fact_movements_initial.dim_sede_key", fm, "dim_sede_key", wh.dim_sites, "dim_sede_key"),
        ("fact_donations_initial.usuario_key", fd, "usuario_key", wh.dim_users, "dim_usuario_key"),
    ]
    parts = [checks.orphans(c, cc, p, pf).select(F.lit(n).alias("check_name"), "child_value", "child_rows") for n, c, cc, p, pf in rels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements, visits and donations whose ids match no dimension member."""
    wh = _wh(spark, tables_dir)
    animals = wh.dim_animals.select(F.col("natural_animal_id").alias("_id"))
    users = wh.dim_users.select(F.col("natural_user_id").alias("_id"))
    sites = wh.dim_sites.select(F.col("natural_sede_id").alias("_id"))
    checks_ = [
        ("movements.animal", wh.stage_movements, "animal_id", animals),
        ("movements.user", wh.stage_movements, "user_id", users),
        ("movements.site", wh.stage_movements, "sede_id", sites),
        ("visits.animal", wh.stage_visits, "animal_id", animals),
        ("donations.user", wh.stage_donations, "user_id", users),
    ]
    parts = []
    for name, child, col, parent in checks_:
        # Count per distinct id first, so only distinct ids meet the parents.
        per_id = child.groupBy(F.col(col).alias("_id")).agg(F.count(F.lit(1)).alias("_rows"))
        matched = per_id.join(parent.distinct().withColumn("_hit", F.lit(True)), "_id", "left")
        orphan = F.col("_id").isNotNull() & F.col("_hit").isNull()
        parts.append(
            matched.agg(
                F.coalesce(F.sum(F.when(F.col("_id").isNotNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("checked_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count_if(orphan).alias("distinct_orphans"),
                F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
            ).select(F.lit(name).alias("check_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_movement_before_birth(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    a = wh.dim_animals.select("dim_animal_key", "natural_animal_id", "fecha_nacimiento").filter(F.col("fecha_nacimiento").isNotNull())
    j = wh.fact_movements_initial.join(a, "dim_animal_key")
    return j.filter(F.col("fecha_nacimiento") > F.to_date("fecha_evento")).select(
        "movimiento_key", "natural_movimiento_id", "fecha_evento", "natural_animal_id", "fecha_nacimiento"
    )


def check_negative_movement_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _wh(spark, tables_dir).fact_movements_initial
    return f.filter(F.col("coste_operacion") < 0).select("movimiento_key", "natural_movimiento_id", "tipo_evento", "coste_operacion")


def check_signup_before_birth(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _wh(spark, tables_dir).dim_users
    return d.filter(F.col("fecha_alta_at") < F.col("fecha_nacimiento")).select(
        "dim_usuario_key", "natural_user_id", "fecha_nacimiento", "fecha_alta_at"
    )


# -- movements analytics --------------------------------------------------------
def current_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).current_movements


def latest_intake_per_animal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.latest_intake(_wh(spark, tables_dir).current_movements)


def animal_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).animal_status


def animal_stay_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).stays


def _profiles(wh: Warehouse) -> DataFrame:
    return wh.dim_animals.select(
        F.col("natural_animal_id").alias("animal_id"), "especie_animal", "raza_animal", "sexo_animal"
    )


def adoption_speed_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from intake to adoption by species, breed and sex."""
    wh = _wh(spark, tables_dir)
    per = moves.adoption_intervals(wh.current_movements).join(_profiles(wh), "animal_id")
    return per.groupBy("especie_animal", "raza_animal", "sexo_animal").agg(
        F.count(F.lit(1)).alias("adoptions"),
        F.avg("days").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"),
    )


def adoption_waiting_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each animal profile still waiting for adoption after any number of days, animals that still wait included."""
    wh = _wh(spark, tables_dir)
    return moves.waiting_curves(wh.stays.join(_profiles(wh), "animal_id"), ["especie_animal", "raza_animal", "sexo_animal"], AS_OF)


def stagnant_animals_by_profile(spark: SparkSession, tables_dir: str, threshold_days: int = 90) -> DataFrame:
    wh = _wh(spark, tables_dir)
    waiting = moves.waiting_since_latest_intake(wh.current_movements, AS_OF).filter(F.col("days_waiting") > threshold_days)
    per = waiting.join(_profiles(wh), "animal_id")
    return per.groupBy("especie_animal", "raza_animal", "sexo_animal").agg(
        F.count(F.lit(1)).alias("stagnant_animals"), F.avg("days_waiting").alias("mean_days_waiting")
    )


def adoption_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.adoption_returns(_wh(spark, tables_dir).current_movements, 180)


def medical_cost_per_animal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and spend per animal member; orphan spend on the unknown animal."""
    wh = _wh(spark, tables_dir)
    per_id = wh.stage_visits.groupBy("animal_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("coste_visita").alias("total_cost")
    )
    dims = wh.dim_animals.select(F.col("natural_animal_id").alias("animal_id"), "dim_animal_key")
    j = per_id.join(dims, "animal_id", "left").withColumn(
        "dim_animal_key", F.coalesce("dim_animal_key", F.lit(marts.UNKNOWN_ANIMAL_KEY))
    )
    return j.groupBy("dim_animal_key").agg(
        F.sum("visits").cast("bigint").alias("visits"), F.sum("total_cost").cast("decimal(20,2)").alias("total_cost")
    )


def person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person ids linked through a shared cleaned email or phone.

    Each shared value links its holders to the smallest of them (a star, not
    all pairs), and connected components run as distributed join rounds.
    """
    users = _wh(spark, tables_dir).stage_users.select("user_id", "email", "telefono")
    stars = []
    for col in ("email", "telefono"):
        holders = users.filter(F.col(col).isNotNull()).select(col, "user_id").distinct()
        first = holders.groupBy(col).agg(F.min("user_id").alias("v"))
        stars.append(holders.join(first, col).select(F.col("user_id").alias("u"), "v"))
    edges = stars[0].unionByName(stars[1])
    labels = connected_components(users.select(F.col("user_id").alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def match_person_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each row of the people table, judged by what the row says, not by its id.

    Golden records and measured quality are stored beside the result.
    """
    return match_people(spark, _wh(spark, tables_dir).stage_users, job_dir(spark, "match_person_records", tables_dir))


def microchip_coverage_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    present = wh.animal_status.filter(F.col("status") == "in_shelter").select("animal_id", F.col("current_sede_id").alias("sede_id"))
    chips = wh.dim_animals.select(F.col("natural_animal_id").alias("animal_id"), "tiene_microchip")
    j = present.join(chips, "animal_id", "left")
    m = F.col("tiene_microchip")
    agg = j.groupBy("sede_id").agg(
        F.count(F.lit(1)).alias("animals"),
        F.count_if(m.eqNullSafe(True)).alias("chipped"),
        F.count_if(m.eqNullSafe(False)).alias("unchipped"),
        F.count_if(m.isNull()).alias("unknown"),
    )
    return agg.withColumn("coverage", F.col("chipped") / F.col("animals"))


def site_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    present = wh.animal_status.filter(F.col("status") == "in_shelter").groupBy(
        F.col("current_sede_id").alias("natural_sede_id")
    ).agg(F.count(F.lit(1)).alias("animals_present"))
    sites = wh.dim_sites.select("natural_sede_id", "nombre_sede", "capacidad_maxima")
    best = latest_per_key(
        sites, ["natural_sede_id"], [F.col("capacidad_maxima").desc_nulls_last(), F.col("nombre_sede").asc_nulls_last()]
    )
    j = best.join(present, "natural_sede_id", "left")
    cap = F.col("capacidad_maxima")
    return j.select(
        "natural_sede_id", "nombre_sede", "capacidad_maxima",
        F.coalesce("animals_present", F.lit(0)).cast("bigint").alias("animals_present"),
        F.when(cap.isNotNull() & (cap != 0), F.coalesce("animals_present", F.lit(0)) / cap).alias("occupancy_ratio"),
    )


def site_daily_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.daily_presence(_wh(spark, tables_dir).current_movements, PERIOD_START, PERIOD_END)


def site_capacity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that held more animals than their capacity on any day."""
    return moves.capacity_alerts(site_daily_occupancy(spark, tables_dir), _wh(spark, tables_dir).dim_sites)


def stay_cost_of_care(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each shelter stay cost: its movements and the veterinary visits made during it."""
    wh = _wh(spark, tables_dir)
    return moves.stay_cost_of_care(moves.costed_stays(wh.current_movements), wh.stage_visits)


def site_monthly_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return moves.monthly_site_workload(wh.current_movements, wh.stage_visits)


def site_transfer_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moves.transfer_flows(_wh(spark, tables_dir).current_movements)


def visit_cost_by_reason_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = _wh(spark, tables_dir).stage_visits.filter(F.col("fecha_visita").isNotNull())
    agg = v.groupBy("motivo_visita", month_start(F.col("fecha_visita")).alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("coste_visita").alias("costed_visits"),
        gifts.money_sum("coste_visita").alias("total_cost"),
    )
    return agg.withColumn(
        "mean_cost", F.when(F.col("costed_visits") > 0, F.col("total_cost").cast("double") / F.col("costed_visits"))
    )


def intake_method_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import Window

    cur = _wh(spark, tables_dir).current_movements.filter(F.col("tipo_evento") == moves.INTAKE)
    per = cur.groupBy(month_start(F.col("fecha_evento")).alias("month"), "metodo_evento").agg(F.count(F.lit(1)).alias("intakes"))
    total = F.sum("intakes").over(Window.partitionBy("month"))
    return per.select("month", "metodo_evento", "intakes", (F.col("intakes") / total).alias("share"))


def adoptions_by_province_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    adoptions = wh.current_movements.filter(F.col("is_adoption"))
    prov = wh.dim_users.groupBy(F.col("natural_user_id").alias("user_id")).agg(F.min("provincia").alias("provincia"))
    j = adoptions.join(prov, "user_id", "left")
    return j.groupBy(
        F.coalesce("provincia", F.lit("Desconocido")).alias("provincia"), month_start(F.col("fecha_evento")).alias("month")
    ).agg(F.count(F.lit(1)).alias("adoptions"), F.count_distinct("user_id").alias("adopters"))


def monthly_network_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return gifts.monthly_kpis(wh.current_movements, wh.stage_visits, wh.donation_versions, PERIOD_START, dt.date(2026, 6, 1))


def biological_rule_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _wh(spark, tables_dir).animal_biology
    return b.groupBy("especie_animal").agg(
        F.count(F.lit(1)).alias("animals"),
        F.count_if(F.col("weight_raw").isNotNull() & F.col("peso_kg").isNull()).alias("weight_rejected"),
        F.count_if(F.col("birth_candidate").isNotNull() & F.col("fecha_nacimiento").isNull()).alias("birth_rejected"),
        F.bool_or("_has_rule").alias("has_rule"),
    )


def contact_data_quality_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = _wh(spark, tables_dir).stage_users
    return u.groupBy("canal_captacion").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("email").alias("with_email"),
        F.count("telefono").alias("with_phone"),
        F.count("codigo_postal").alias("with_postal_code"),
        F.count_if(F.col("nombre_completo") == "Anónimo").alias("anonymous"),
    )


def approx_visit_cost_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate cost percentiles per site (rank error at most 1/10000)."""
    v = _wh(spark, tables_dir).stage_visits.filter(F.col("coste_visita").isNotNull())
    q = F.percentile_approx(F.col("coste_visita").cast("double"), [0.5, 0.9, 0.99], 10000)
    return v.groupBy("sede_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q")).select(
        "sede_id", "visits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_stay_length_quantiles_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    closed = wh.stays.filter(F.col("stay_days").isNotNull())
    species = wh.dim_animals.select(F.col("natural_animal_id").alias("animal_id"), "especie_animal")
    j = closed.join(species, "animal_id", "left").withColumn("especie_animal", F.coalesce("especie_animal", F.lit("Desconocido")))
    q = F.percentile_approx(F.col("stay_days").cast("double"), [0.25, 0.5, 0.75, 0.95], 10000)
    return j.groupBy("especie_animal").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q")).select(
        "especie_animal", "stays",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])],
    )


# -- donations analytics --------------------------------------------------------
def current_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wh(spark, tables_dir).current_donations


def donor_state_at_gift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every donation with the donor's type and membership at the time of the gift."""
    wh = _wh(spark, tables_dir)
    return gifts.donor_state_at_gift(wh.donation_versions, wh.users_history)


def donations_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly audit of the stored donations fact against the source's current gifts."""
    return gifts.reconcile(_wh(spark, tables_dir).donation_versions, fact_donations_incremental(spark, tables_dir))


def campaign_roi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money raised per campaign against its budget."""
    wh = _wh(spark, tables_dir)
    return gifts.campaign_roi(wh.donation_versions, wh.dim_campaigns)


def top_loyal_donors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return gifts.top_loyal_donors(_wh(spark, tables_dir).current_donations, k)


def donations_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return gifts.donations_by_province(wh.current_donations, wh.dim_users)


def campaign_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _wh(spark, tables_dir)
    return gifts.campaign_running_totals(wh.donation_versions, wh.dim_campaigns)


def donor_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gifts.donor_retention(_wh(spark, tables_dir).current_donations)


def donor_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gifts.donor_lifetime(_wh(spark, tables_dir).current_donations)


def payment_method_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gifts.payment_method_mix(_wh(spark, tables_dir).donation_versions)


def approx_unique_donors_by_campaign_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gifts.unique_donors_by_campaign_month(_wh(spark, tables_dir).donation_versions)


def campaign_daily_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gifts.campaign_daily_anomalies(_wh(spark, tables_dir).donation_versions)


# -- sources --------------------------------------------------------------------
def source_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = dt.datetime(2026, 7, 1, 12, 0, 0)) -> DataFrame:
    """Age of each raw source's newest load: pass, warn (>24 h) or error (>48 h)."""
    from patitas.plans.quality import freshness

    t = Tables(spark, tables_dir)
    return freshness({name: t.raw(name) for name in RAW_TABLES}, now)


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, blanks, lengths and approximate distinct values of every raw column."""
    from patitas.plans.quality import profile_columns

    t = Tables(spark, tables_dir)
    return profile_columns({name: t.raw(name) for name in RAW_TABLES})


def quarantine_rejected_csv_records(spark: SparkSession, tables_dir: str, now: dt.datetime = BUILD_NOW) -> DataFrame:
    """Records of the sites' CSV exports that don't fit their header, with file and reason, for the sites to repair.

    The good records of the same files are loaded into bronze tables.
    """
    files = Tables(spark, tables_dir).read("csv_exports")
    return ingest_exports(files, job_dir(spark, "quarantine_rejected_csv_records", tables_dir), now)


# -- whole build and checks -----------------------------------------------------
def warehouse_nightly_build(spark: SparkSession, tables_dir: str, now: dt.datetime = BUILD_NOW) -> DataFrame:
    """Run the nightly build into the job's folder; rows of every table written."""
    from patitas.plans.build import NightlyBuild

    return NightlyBuild(spark, tables_dir, job_dir(spark, "warehouse", tables_dir), AS_OF).run(now)


def data_quality_report(spark: SparkSession, tables_dir: str, now: dt.datetime = BUILD_NOW) -> DataFrame:
    """Every declared check after a build: failures found and status."""
    from patitas.plans.build import NightlyBuild

    build = NightlyBuild(spark, tables_dir, job_dir(spark, "warehouse", tables_dir), AS_OF)
    build.run(now)
    return build.table("reports", "data_quality").read()


def star_schema_changes(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2026, 6, 1)) -> DataFrame:
    """Rows of the star schema that the loads from ``since`` on added, changed or removed."""
    earlier = _wh(spark, tables_dir)
    earlier.tables = EarlierTables(spark, tables_dir, since)
    star = PublishedStar(spark, f"{job_dir(spark, 'star_schema_changes', tables_dir)}/run-{uuid.uuid4().hex}")
    star.store(earlier)
    return star.publish_warehouse(_wh(spark, tables_dir))


# -- streams ----------------------------------------------------------------------
def stream_load_volume_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids per raw source and load, counted as loads stream in."""
    from patitas.streaming import jobs as streams

    return streams.load_volume_audit(spark, Tables(spark, tables_dir), job_dir(spark, "stream_load_volume_audit", tables_dir))


def stream_donations_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations fact upserted continuously from the donation stream."""
    from patitas.streaming import jobs as streams

    wh = _wh(spark, tables_dir)
    return streams.donations_to_fact(spark, wh.tables, wh.dim_users, job_dir(spark, "stream_donations_to_fact", tables_dir))


def stream_movements_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements fact upserted continuously from the movement stream."""
    from patitas.streaming import jobs as streams

    wh = _wh(spark, tables_dir)
    return streams.movements_to_fact(
        spark, wh.tables, wh.dim_animals, wh.dim_users, wh.dim_sites, job_dir(spark, "stream_movements_to_fact", tables_dir)
    )


def stream_site_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animals present per site, kept live from the movement stream."""
    from patitas.streaming import jobs as streams

    return streams.site_occupancy(spark, Tables(spark, tables_dir), job_dir(spark, "stream_site_occupancy", tables_dir))


def stream_hourly_donation_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event-time donation totals per campaign from the donation stream."""
    from patitas.streaming import jobs as streams

    return streams.hourly_donation_windows(spark, Tables(spark, tables_dir), job_dir(spark, "stream_hourly_donation_windows", tables_dir))


# -- predictive reports -----------------------------------------------------------
LAPSE_CUTOFF = dt.date(2025, 7, 1)


def adoption_time_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted days to adoption for animals now in shelters."""
    from patitas.plans import models

    wh = _wh(spark, tables_dir)
    out, _ = models.adoption_time(wh.stays, wh.dim_animals, job_dir(spark, "adoption_time_model", tables_dir))
    return out


def stagnation_risk_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk that recently admitted animals stay longer than 90 days."""
    from patitas.plans import models

    wh = _wh(spark, tables_dir)
    out, _ = models.stagnation_risk(wh.stays, wh.dim_animals, AS_OF, job_dir(spark, "stagnation_risk_scoring", tables_dir))
    return out


def donor_lapse_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a known donor stops giving after the cutoff."""
    from patitas.plans import models

    wh = _wh(spark, tables_dir)
    out, _ = models.donor_lapse(wh.current_donations, wh.dim_users, LAPSE_CUTOFF, PERIOD_END,
                                job_dir(spark, "donor_lapse_model", tables_dir))
    return out
