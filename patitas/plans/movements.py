"""Animal movement analytics: current movements, status, stays, occupancy.

Per-animal windows are partitioned by animal id, so each window group holds
one animal's movements (a handful of rows) however skewed sites are. Site
level results are aggregations, which combine partially before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patitas.functions import text
from patitas.functions.dates import month_start
from patitas.functions.numbers import money_sum
from patitas.operators.dedup import latest_per_key

INTAKE, TRANSFER, EXIT = "ENTRADA", "TRASLADO", "SALIDA"


def is_adoption(tipo, metodo) -> F.Column:
    """An exit whose method, lower-cased without accents, is ``adopcion``."""
    return F.coalesce((tipo == EXIT) & (F.lower(text.strip_accents(metodo)) == "adopcion"), F.lit(False))


def current_movements(staged_with_load: DataFrame) -> DataFrame:
    """One current version per movement, with animal order and adoption flag.

    ``staged_with_load`` is ``stage_movements`` plus ``loaded_at``.
    """
    newest = latest_per_key(
        staged_with_load,
        ["movimiento_key"],
        [
            F.col("loaded_at").desc(),
            F.col("fecha_evento").desc_nulls_last(),
            F.col("coste_operacion").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in ("movimiento_id", "animal_id", "user_id", "sede_id", "tipo_evento", "metodo_evento")],
        ],
    )
    kept = newest.filter(F.col("animal_id").isNotNull() & F.col("fecha_evento").isNotNull()).withColumn(
        "animal_id", text.normalize_id(F.col("animal_id"))
    )
    seq = Window.partitionBy("animal_id").orderBy("fecha_evento", "movimiento_key")
    return kept.select(
        "movimiento_key", "movimiento_id", "animal_id", "user_id", "sede_id", "tipo_evento",
        "metodo_evento", "coste_operacion", "fecha_evento", "loaded_at",
        F.row_number().over(seq).alias("animal_seq"),
        is_adoption(F.col("tipo_evento"), F.col("metodo_evento")).alias("is_adoption"),
    )


def _by_animal():
    return Window.partitionBy("animal_id").orderBy("animal_seq")


def latest_intake(current: DataFrame) -> DataFrame:
    """Newest intake per animal and the animal's number of intakes."""
    intakes = current.filter(F.col("tipo_evento") == INTAKE)
    return intakes.groupBy("animal_id").agg(
        F.max_by(F.struct("movimiento_key", "fecha_evento", "sede_id", "metodo_evento"), F.col("animal_seq")).alias("_last"),
        F.count(F.lit(1)).alias("intakes"),
    ).select("animal_id", "_last.movimiento_key", "_last.fecha_evento", "_last.sede_id", "_last.metodo_evento", "intakes")


def animal_status(current: DataFrame) -> DataFrame:
    """Where each animal is now and its lifetime movement counts."""
    t = F.col("tipo_evento")
    agg = current.groupBy("animal_id").agg(
        F.max_by(F.struct("tipo_evento", "sede_id", "fecha_evento"), F.col("animal_seq")).alias("_last"),
        F.count_if(t == INTAKE).alias("intakes"),
        F.count_if(t == TRANSFER).alias("transfers"),
        F.count_if(t == EXIT).alias("exits"),
        F.count_if(F.col("is_adoption")).alias("adoptions"),
    )
    out = F.coalesce(F.col("_last.tipo_evento") == EXIT, F.lit(False))
    return agg.select(
        "animal_id",
        F.when(out, F.lit("out")).otherwise(F.lit("in_shelter")).alias("status"),
        F.when(~out, F.col("_last.sede_id")).alias("current_sede_id"),
        F.col("_last.fecha_evento").alias("last_event_at"),
        F.col("_last.tipo_evento").alias("last_event_type"),
        "intakes", "transfers", "exits", "adoptions",
    )


def stay_episodes(current: DataFrame) -> DataFrame:
    """Shelter stays from intake to exit."""
    return costed_stays(current).drop("movement_cost")


def costed_stays(current: DataFrame) -> DataFrame:
    """Shelter stays with the summed cost of their movements, intake and exit included.

    A stay starts at an intake that is the animal's first row or follows an
    exit, and ends at the first later exit (or stays open). Rows after an
    exit and before the next start belong to no stay.
    """
    w = _by_animal()
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = F.col("tipo_evento")
    prev = F.lag("tipo_evento").over(w)
    first = F.lag(F.lit(1)).over(w).isNull()
    marked = current.withColumn(
        "_start", (t == INTAKE) & (first | F.coalesce(prev == EXIT, F.lit(False)))
    )
    marked = marked.select(
        "*",
        F.max(F.when(F.col("_start"), F.col("animal_seq"))).over(upto).alias("_stay_seq"),
        F.max(F.when(t == EXIT, F.col("animal_seq"))).over(before).alias("_exit_before"),
    )
    members = marked.filter(
        F.col("_stay_seq").isNotNull() & (F.col("_exit_before").isNull() | (F.col("_exit_before") < F.col("_stay_seq")))
    )
    stays = members.groupBy("animal_id", "_stay_seq").agg(
        F.max_by(F.struct("movimiento_key", "fecha_evento", "sede_id"), F.when(F.col("_start"), F.col("animal_seq"))).alias("_in"),
        F.max_by(F.struct("fecha_evento", "sede_id", "metodo_evento", "is_adoption"), F.when(t == EXIT, F.col("animal_seq"))).alias("_out"),
        F.count_if(t == TRANSFER).alias("transfers"),
        money_sum("coste_operacion").alias("movement_cost"),
    )
    return stays.select(
        F.col("_in.movimiento_key").alias("intake_key"),
        "animal_id",
        F.col("_in.fecha_evento").alias("intake_at"),
        F.col("_in.sede_id").alias("intake_sede_id"),
        F.col("_out.fecha_evento").alias("exit_at"),
        F.col("_out.sede_id").alias("exit_sede_id"),
        F.col("_out.metodo_evento").alias("exit_method"),
        F.coalesce(F.col("_out.is_adoption"), F.lit(False)).alias("adopted"),
        "transfers",
        F.datediff(F.to_date(F.col("_out.fecha_evento")), F.to_date(F.col("_in.fecha_evento"))).alias("stay_days"),
        "movement_cost",
    )


def waiting_curves(stays: DataFrame, profile: list[str], as_of) -> DataFrame:
    """Share of a profile's stays still waiting for adoption after each number of days (Kaplan-Meier estimate).

    Open stays and those that ended in another way count as waiting up to their last
    day. Leaving them out would make waits look shorter than they are. Stays are counted per
    profile and day first, so a window holds no more rows than there are days.
    """
    wait = F.coalesce("stay_days", F.datediff(F.lit(as_of), F.to_date("intake_at")))
    days = (
        stays.withColumn("days", wait).filter("days is not null")
        .groupBy(*profile, "days")
        .agg(F.count(F.lit(1)).alias("ended"), F.count_if("adopted").alias("adoptions"))
    )
    order = Window.partitionBy(*profile).orderBy("days")
    at_risk = F.sum("ended").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("at_risk", at_risk)
        .withColumn("still_waiting", F.product(1 - F.col("adoptions") / F.col("at_risk")).over(so_far))
        .filter("adoptions > 0")
        .select(*profile, "days", "at_risk", "adoptions", "still_waiting")
    )


def stay_cost_of_care(stays: DataFrame, visits: DataFrame) -> DataFrame:
    """Cost of each stay: its movements plus the veterinary visits made during it.

    A visit belongs to its animal's last stay that began by that day, if the
    stay had not ended before. Visits are summed per animal and day first, so
    the window over an animal's stays and visit days stays small.
    """
    stay = F.struct("intake_key", "adopted", "stay_days", "movement_cost", F.to_date("exit_at").alias("exit_day"))
    none = F.lit(0).cast("bigint")
    begun = stays.select(
        "animal_id", F.to_date("intake_at").alias("day"), F.struct("intake_at", "intake_key").alias("order"), stay.alias("stay"),
        none.alias("visits"), F.lit(0).cast("decimal(20,2)").alias("visit_cost"),
    )
    seen = (
        visits.filter(F.col("fecha_visita").isNotNull() & F.col("animal_id").isNotNull())
        .groupBy(text.normalize_id(F.col("animal_id")).alias("animal_id"), F.to_date("fecha_visita").alias("day"))
        .agg(F.count("*").alias("visits"), money_sum("coste_visita").alias("visit_cost"))
    )
    # Visit days come after the stays that begin on the same day.
    upto = Window.partitionBy("animal_id").orderBy("day", F.col("order").asc_nulls_last())
    events = begun.unionByName(seen, allowMissingColumns=True).withColumn("in", F.last("stay", ignorenulls=True).over(upto))
    inside = F.col("stay").isNotNull() | F.col("in.exit_day").isNull() | (F.col("in.exit_day") >= F.col("day"))
    sums = (
        events.filter(F.col("in").isNotNull() & inside)
        .groupBy("in.intake_key", "animal_id", "in.adopted", "in.stay_days", "in.movement_cost")
        .agg(F.sum("visits").alias("visits"), F.sum("visit_cost").cast("decimal(20,2)").alias("visit_cost"))
    )
    return sums.select(
        "intake_key", "animal_id", "adopted", "stay_days", "movement_cost", "visits", "visit_cost",
        (F.col("movement_cost") + F.col("visit_cost")).cast("decimal(20,2)").alias("total_cost"),
    )


def capacity_alerts(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites that held more animals than their capacity on any day of ``daily``: how often, when and how badly."""
    capacity = sites.groupBy("natural_sede_id").agg(F.max("capacidad_maxima").cast("bigint").alias("capacidad_maxima"))
    present = daily.join(capacity.filter("capacidad_maxima is not null"), F.col("sede_id") == F.col("natural_sede_id"))
    over_day = F.when(F.col("animals_present") > F.col("capacidad_maxima"), F.col("day"))
    return present.groupBy("natural_sede_id", "capacidad_maxima").agg(
        F.count(over_day).alias("days_over"),
        F.min(over_day).alias("first_day_over"),
        F.max(over_day).alias("last_day_over"),
        F.max("animals_present").cast("bigint").alias("peak_animals"),
        F.min_by("day", F.struct(-F.col("animals_present"), "day")).alias("peak_day"),
    ).filter("days_over > 0")


def adoption_intervals(current: DataFrame) -> DataFrame:
    """Each adoption with its preceding intake (latest earlier ENTRADA)."""
    w = _by_animal().rowsBetween(Window.unboundedPreceding, -1)
    with_intake = current.withColumn(
        "_intake_at", F.last(F.when(F.col("tipo_evento") == INTAKE, F.col("fecha_evento")), ignorenulls=True).over(w)
    )
    return with_intake.filter(F.col("is_adoption") & F.col("_intake_at").isNotNull()).select(
        "animal_id", "movimiento_key", "fecha_evento",
        F.datediff(F.to_date("fecha_evento"), F.to_date("_intake_at")).alias("days"),
    )


def adoption_returns(current: DataFrame, within_days: int = 180) -> DataFrame:
    """Adoptions followed by the animal's next intake within ``within_days``."""
    w = _by_animal().rowsBetween(1, Window.unboundedFollowing)
    nxt = current.withColumn(
        "_ret",
        F.first(F.when(F.col("tipo_evento") == INTAKE, F.struct("movimiento_key", "fecha_evento")), ignorenulls=True).over(w),
    )
    days = F.datediff(F.to_date("_ret.fecha_evento"), F.to_date("fecha_evento"))
    return nxt.filter(F.col("is_adoption") & F.col("_ret").isNotNull() & (days <= within_days)).select(
        F.col("movimiento_key").alias("adoption_key"),
        "animal_id", "user_id",
        F.col("fecha_evento").alias("adoption_at"),
        F.col("_ret.movimiento_key").alias("return_key"),
        F.col("_ret.fecha_evento").alias("return_at"),
        days.alias("days_to_return"),
    )


def waiting_since_latest_intake(current: DataFrame, as_of: dt.date) -> DataFrame:
    """Animals whose newest intake has no later exit, with days waited."""
    w = _by_animal().rowsBetween(1, Window.unboundedFollowing)
    marked = current.withColumn(
        "_exit_after", F.max(F.when(F.col("tipo_evento") == EXIT, F.lit(1))).over(w)
    )
    intakes = marked.filter(F.col("tipo_evento") == INTAKE)
    last = intakes.groupBy("animal_id").agg(
        F.max_by(F.struct("fecha_evento", "_exit_after"), F.col("animal_seq")).alias("_l")
    )
    return last.filter(F.col("_l._exit_after").isNull()).select(
        "animal_id", F.datediff(F.lit(as_of), F.to_date("_l.fecha_evento")).alias("days_waiting")
    )


def transfer_flows(current: DataFrame) -> DataFrame:
    """Transfers between sites, from the previous row's site to the transfer's."""
    w = _by_animal()
    flows = current.select(
        "animal_id", "tipo_evento", "animal_seq",
        F.lag("sede_id").over(w).alias("origin_sede_id"),
        F.col("sede_id").alias("destination_sede_id"),
    ).filter((F.col("tipo_evento") == TRANSFER) & (F.col("animal_seq") > 1))
    return flows.groupBy("origin_sede_id", "destination_sede_id").agg(
        F.count(F.lit(1)).alias("transfers"), F.count_distinct("animal_id").alias("animals")
    )


def daily_presence(current: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Animals present per site at the end of each day in [first_day, last_day].

    Each animal's last row of a day sets its state (a site, or out) until its
    next movement day. Arrivals and departures are summed per site and day, and
    a running sum over each site's days gives the level until the next change.
    """
    w = _by_animal()
    rows = current.select("animal_id", "animal_seq", "sede_id", "tipo_evento", F.to_date("fecha_evento").alias("day"))
    rows = rows.withColumn("_next_row_day", F.lead("day").over(w))
    # The last row of each day sets the state; all windows share the
    # partitioning by animal, so this adds no shuffle.
    per_day = rows.filter(F.col("_next_row_day").isNull() | (F.col("_next_row_day") != F.col("day")))
    states = per_day.select(
        "animal_id", "sede_id", "tipo_evento", "day",
        F.lead("day").over(w).alias("_next"),
    ).filter(~F.col("tipo_evento").eqNullSafe(EXIT))
    start = F.greatest(F.col("day"), F.lit(first_day))
    end = F.least(F.coalesce(F.date_sub("_next", 1), F.lit(last_day)), F.lit(last_day))
    spans = states.select("sede_id", "animal_id", start.alias("_from"), end.alias("_to")).filter(F.col("_from") <= F.col("_to"))
    came = F.struct(F.col("_from").alias("day"), F.lit(1).alias("by"))
    left = F.struct(F.date_add("_to", 1).alias("day"), F.lit(-1).alias("by"))
    changes = spans.select("sede_id", F.explode(F.array(came, left)).alias("c")).groupBy("sede_id", "c.day").agg(F.sum("c.by").alias("by"))
    site = Window.partitionBy("sede_id").orderBy("day")
    levels = changes.select(
        "sede_id", F.col("day").alias("_from"), F.sum("by").over(site).alias("animals_present"), F.lead("day").over(site).alias("_next")
    ).filter("animals_present > 0")
    return levels.select("sede_id", F.explode(F.sequence("_from", F.date_sub("_next", 1))).alias("day"), "animals_present")


def monthly_site_workload(current: DataFrame, visits: DataFrame) -> DataFrame:
    """Movements and visits per site and month, outer-combined."""
    t = F.col("tipo_evento")
    moves = current.groupBy("sede_id", month_start(F.col("fecha_evento")).alias("month")).agg(
        F.count_if(t == INTAKE).alias("intakes"),
        F.count_if(t == TRANSFER).alias("transfers"),
        F.count_if(t == EXIT).alias("exits"),
        F.sum("coste_operacion").alias("movement_cost"),
    )
    vis = visits.filter(F.col("fecha_visita").isNotNull()).groupBy(
        "sede_id", month_start(F.col("fecha_visita")).alias("month")
    ).agg(F.count(F.lit(1)).alias("visits"), F.sum("coste_visita").alias("visit_cost"))
    joined = moves.join(vis, (moves["sede_id"].eqNullSafe(vis["sede_id"])) & (moves["month"] == vis["month"]), "full")
    zero = F.lit(0).cast("decimal(20,2)")
    return joined.select(
        F.coalesce(moves["sede_id"], vis["sede_id"]).alias("sede_id"),
        F.coalesce(moves["month"], vis["month"]).alias("month"),
        F.coalesce("intakes", F.lit(0)).cast("bigint").alias("intakes"),
        F.coalesce("transfers", F.lit(0)).cast("bigint").alias("transfers"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        F.coalesce("movement_cost", zero).cast("decimal(20,2)").alias("movement_cost"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("visit_cost", zero).cast("decimal(20,2)").alias("visit_cost"),
    )
