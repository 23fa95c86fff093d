"""Donation analytics over the current donations.

Campaign ``C-001`` alone receives a large share of all gifts, so nothing here
partitions a window by campaign over raw gifts: gifts are first aggregated to
one row per campaign and day (partial aggregation before the shuffle), and
windows then run over days, a group size bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patitas.functions import flags, text
from patitas.functions.dates import month_start
from patitas.functions.keys import surrogate_key
from patitas.functions.numbers import money_sum, zero
from patitas.operators.dedup import latest_per_key
from patitas.operators.lookups import lookup
from patitas.operators.sketches import approx_distinct
from patitas.plans.marts import UNKNOWN_USER_KEY


def current_versions(staged_with_load: DataFrame) -> DataFrame:
    """One current version per donation (newest load, then newest event),
    with its hashed campaign key; reports that need no donor key start here."""
    cols = [c for c in staged_with_load.columns if c != "loaded_at"]
    newest = latest_per_key(
        staged_with_load,
        ["donation_key"],
        [F.col("loaded_at").desc(), F.col("donation_at").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in cols]],
    )
    return newest.withColumn("campana_key", surrogate_key(F.col("campaign_id")))


def current_donations(staged_with_load: DataFrame, users: DataFrame) -> DataFrame:
    """One current version per donation with donor and campaign keys."""
    newest = current_versions(staged_with_load)
    # A person id may hold several dimension rows (one per postal-code match),
    # all with the same key; one row per id keeps one row per donation.
    user_keys = users.select("natural_user_id", "dim_usuario_key").distinct()
    keyed = lookup(newest, user_keys, "user_id", "natural_user_id", {"usuario_key": "dim_usuario_key"},
                   unknown={"usuario_key": UNKNOWN_USER_KEY})
    return keyed.select(
        "donation_key", "transaction_id", "user_id", "usuario_key", "campaign_id", "campana_key",
        "donation_at", "donation_date", "donation_amount", "payment_method", "loaded_at",
    )


def donor_state_at_gift(gifts: DataFrame, versions: DataFrame) -> DataFrame:
    """Each gift with the donor's type and membership as they stood when it was made.

    ``versions`` is the type-2 history of people. Of several versions valid at
    the time, which a renamed person can have, the newest counts.
    """
    state = versions.select(
        "id_usuario", "user_key", "valid_from", "valid_to",
        text.upper_trim(F.col("tipo_usuario")).alias("tipo_usuario"), flags.parse_boolean(F.col("es_socio")).alias("es_socio"),
    )
    # Anonymous gifts get a key of their own that no person has, so they don't meet in one task.
    donor = F.coalesce("user_id", F.concat(F.lit("\u0000"), "donation_key"))
    at = F.col("donation_at")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    gifts = gifts.select("donation_key", "user_id", "donation_at", "donation_amount", donor.alias("_donor"))
    joined = gifts.join(state, (F.col("_donor") == F.col("id_usuario")) & valid, "left")
    newest = latest_per_key(joined, ["donation_key"], [F.col("valid_from").desc_nulls_last(), F.col("user_key")])
    return newest.select(
        "donation_key", "user_id", "donation_at", "donation_amount", "tipo_usuario", "es_socio", F.col("valid_from").alias("state_since")
    )


def reconcile(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Month by month, the source's current gifts against the rows of the stored fact, in number and money."""
    rows = stored.select("donation_key", "fecha_key", "importe").distinct().withColumn("_stored", F.lit(True))
    same = F.col("fecha_key").eqNullSafe(F.col("donation_date")) & F.col("importe").eqNullSafe(F.col("donation_amount"))
    gifts = (
        source.select("donation_key", "donation_date", "donation_amount").join(rows, "donation_key", "left")
        .groupBy("donation_key", "donation_date", "donation_amount")
        .agg(F.bool_or("_stored").isNull().alias("missing"), F.coalesce(F.bool_or(F.col("_stored") & ~same), F.lit(False)).alias("differs"))
        .groupBy(month_start(F.col("donation_date")).alias("month"))
        .agg(
            F.count("*").alias("source_gifts"),
            F.sum("donation_amount").alias("source_amount"),
            F.count_if("missing").alias("missing_gifts"),
            F.sum(F.when(F.col("missing"), F.col("donation_amount"))).alias("missing_amount"),
            F.count_if("differs").alias("differing_gifts"),
        )
    )
    kept = stored.groupBy(month_start(F.col("fecha_key")).alias("month")).agg(
        F.count("*").alias("stored_rows"), F.sum("importe").alias("stored_amount")
    )
    number = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    money = lambda name: money_sum(name).alias(name)
    return gifts.unionByName(kept, allowMissingColumns=True).groupBy("month").agg(
        number("source_gifts"), money("source_amount"), number("stored_rows"), money("stored_amount"),
        number("missing_gifts"), money("missing_amount"), number("differing_gifts"),
    )


def campaign_roi(current: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Money raised per campaign against its budget (aggregated before the join)."""
    raised = current.groupBy("campana_key").agg(
        F.count(F.lit(1)).alias("donations"), money_sum("donation_amount").alias("amount_raised")
    )
    joined = raised.join(campaigns, raised["campana_key"] == campaigns["dim_campana_key"], "left")
    budget = F.col("campaign_budget")
    ok = budget.isNotNull() & (budget != 0)
    amount = F.col("amount_raised").cast("double")
    return joined.select(
        "campana_key", "natural_campaign_id", "campaign_name", "campaign_budget", "donations", "amount_raised",
        F.when(ok, amount / budget).alias("raised_over_budget"),
        F.when(ok, (amount - budget) / budget).alias("roi"),
    )


def known_donor_gifts(current: DataFrame) -> DataFrame:
    return current.filter(F.col("usuario_key") != UNKNOWN_USER_KEY)


def top_loyal_donors(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most loyal known donors (a top-k report: the limit is the feature)."""
    per = known_donor_gifts(current).groupBy("usuario_key").agg(
        F.count_distinct(month_start(F.col("donation_date"))).alias("active_months"),
        F.count(F.lit(1)).alias("donations"),
        money_sum("donation_amount").alias("amount"),
    )
    order = [F.col("active_months").desc(), F.col("donations").desc(), F.col("amount").desc(), F.col("usuario_key").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "usuario_key", "active_months", "donations", "amount",
    )


def donations_by_province(current: DataFrame, users: DataFrame) -> DataFrame:
    """Gifts, donors and amount per donor province."""
    provinces = users.groupBy("dim_usuario_key").agg(F.min("provincia").alias("provincia"))
    joined = current.join(provinces, current["usuario_key"] == provinces["dim_usuario_key"], "left")
    prov = F.when(F.col("usuario_key") == UNKNOWN_USER_KEY, F.lit("Desconocido")).otherwise(
        F.coalesce("provincia", F.lit("Desconocido"))
    )
    return joined.groupBy(prov.alias("provincia")).agg(
        F.count(F.lit(1)).alias("donations"),
        F.count_distinct(F.when(F.col("usuario_key") != UNKNOWN_USER_KEY, F.col("usuario_key"))).alias("donors"),
        money_sum("donation_amount").alias("amount"),
    )


def campaign_running_totals(current: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Daily and cumulative money per campaign with the budget share reached."""
    daily = current.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id", "campana_key", F.col("donation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("daily_donations"), money_sum("donation_amount").alias("daily_amount")
    )
    # Gifts without a date sort after every real day, so they never enter a
    # real day's running total.
    w = Window.partitionBy("campaign_id").orderBy(F.col("day").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    budgets = campaigns.select(F.col("dim_campana_key").alias("campana_key"), "campaign_budget")
    out = daily.withColumn("cumulative_amount", F.sum("daily_amount").over(w).cast("decimal(20,2)")).join(
        budgets, "campana_key", "left"
    )
    b = F.col("campaign_budget")
    return out.select(
        "campaign_id", "day", "daily_donations", "daily_amount", "cumulative_amount",
        F.when(b.isNotNull() & (b != 0), F.col("cumulative_amount").cast("double") / b).alias("budget_share"),
    )


def _months_between(later: F.Column, earlier: F.Column) -> F.Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def donor_retention(current: DataFrame) -> DataFrame:
    """Active donors per first-gift cohort and months since the first gift."""
    donor_months = known_donor_gifts(current).select("usuario_key", month_start(F.col("donation_date")).alias("month")).filter(
        F.col("month").isNotNull()
    ).distinct()
    w = Window.partitionBy("usuario_key")
    with_cohort = donor_months.withColumn("cohort_month", F.min("month").over(w))
    active = with_cohort.groupBy("cohort_month", _months_between(F.col("month"), F.col("cohort_month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_donors")
    )
    sizes = active.filter(F.col("months_since") == 0).select("cohort_month", F.col("active_donors").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_donors", "cohort_size",
        (F.col("active_donors") / F.col("cohort_size")).alias("retention"),
    )


def donor_lifetime(current: DataFrame) -> DataFrame:
    """Per known donor: first and last gift, counts, amounts and mean gap."""
    per = known_donor_gifts(current).groupBy("usuario_key").agg(
        F.min("donation_date").alias("first_donation_date"),
        F.max("donation_date").alias("last_donation_date"),
        F.count(F.lit(1)).alias("donations"),
        money_sum("donation_amount").alias("total_amount"),
        F.count("donation_amount").alias("_amounts"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )
    return per.select(
        "usuario_key", "first_donation_date", "last_donation_date", "donations", "total_amount",
        F.when(F.col("_amounts") > 0, F.col("total_amount").cast("double") / F.col("_amounts")).alias("mean_amount"),
        "campaigns",
        F.when(
            F.col("donations") > 1,
            F.datediff("last_donation_date", "first_donation_date") / (F.col("donations") - 1),
        ).cast("double").alias("mean_gap_days"),
    )


def payment_method_mix(current: DataFrame) -> DataFrame:
    """Gifts and money per payment method and month, with the month share."""
    per = current.groupBy(month_start(F.col("donation_date")).alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("donations"), money_sum("donation_amount").alias("amount")
    )
    total = F.sum("amount").over(Window.partitionBy("month"))
    return per.select(
        "month", "payment_method", "donations", "amount",
        F.when(total != 0, F.col("amount").cast("double") / total.cast("double")).alias("share_of_amount"),
    )


def unique_donors_by_campaign_month(current: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct donors per campaign and month (HLL sketches).

    The sketch keeps exact coupon lists for small counts and a fixed-size
    register array beyond (relative error about 1.6% at lgK=12); sketches
    merge across partitions, so a hot campaign needs no single task.
    """
    return current.groupBy("campaign_id", month_start(F.col("donation_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("donations"),
        approx_distinct(F.col("user_id"), lg_config_k).alias("approx_donors"),
    )


def campaign_daily_anomalies(current: DataFrame, window_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Days whose amount exceeds mean + 3 std of the previous 28 days.

    Each campaign's series covers every day from its first to last gift, days
    without gifts at 0; days are generated with ``sequence`` per campaign, so
    no campaign-by-calendar grid is built.
    """
    gifts = current.filter(F.col("campaign_id").isNotNull() & F.col("donation_date").isNotNull())
    daily = gifts.groupBy("campaign_id", F.col("donation_date").alias("day")).agg(
        F.coalesce(F.sum("donation_amount"), F.lit(0)).cast("decimal(20,2)").alias("amount")
    )
    spans = daily.groupBy("campaign_id").agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    calendar = spans.select("campaign_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    series = calendar.join(daily, ["campaign_id", "day"], "left").withColumn(
        "amount", F.coalesce("amount", F.lit(0).cast("decimal(20,2)"))
    )
    w = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(-window_days, -1)
    x = F.col("amount").cast("double")
    scored = series.select(
        "campaign_id", "day", "amount",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(x).over(w).alias("baseline_mean"),
        F.stddev_pop(x).over(w).alias("baseline_std"),
    )
    return scored.filter(
        (F.col("_n") == window_days) & (x > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))
    ).select("campaign_id", "day", "amount", "baseline_mean", "baseline_std")


def monthly_kpis(current_moves: DataFrame, visits: DataFrame, current_gifts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Network-wide monthly indicators over [first, last] months."""
    from patitas.plans.movements import EXIT, INTAKE, TRANSFER

    spark = current_moves.sparkSession
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    months = spark.range(n).select(F.add_months(F.lit(first), F.col("id").cast("int")).alias("month"))
    t = F.col("tipo_evento")
    moves = current_moves.groupBy(month_start(F.col("fecha_evento")).alias("month")).agg(
        F.count_if(t == INTAKE).alias("intakes"),
        F.count_if(F.col("is_adoption")).alias("adoptions"),
        F.count_if((t == EXIT) & ~F.col("is_adoption")).alias("other_exits"),
        F.count_if(t == TRANSFER).alias("transfers"),
    )
    vis = visits.groupBy(month_start(F.col("fecha_visita")).alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), money_sum("coste_visita").alias("visit_cost")
    )
    gifts = current_gifts.groupBy(month_start(F.col("donation_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("donations"),
        F.count_distinct("user_id").alias("donors"),
        money_sum("donation_amount").alias("amount"),
    )
    out = months.join(moves, "month", "left").join(vis, "month", "left").join(gifts, "month", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "month",
        *[F.coalesce(c, z).alias(c) for c in ("intakes", "adoptions", "other_exits", "transfers", "visits")],
        F.coalesce("visit_cost", zero()).alias("visit_cost"),
        F.coalesce("donations", z).alias("donations"),
        F.coalesce("donors", z).alias("donors"),
        F.coalesce("amount", zero()).alias("amount"),
    )
