"""Streaming jobs: each reads raw tables as streams and keeps a stored result.

Sources are file streams over the raw tables; a glob path lets a table kept as
one file or as a folder of part files stream alike. Every job keeps its
progress in a streaming checkpoint and its result in a stored table: facts hold one
row per key and are merged bucket by bucket, counts are a ``Changelog``. A
restart after a stop neither loses nor repeats rows. ``run_to_end`` processes
everything available and stops (``availableNow``); a service would run the
same query with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patitas.operators.buckets import BucketedTable
from patitas.operators.store import VersionedTable
from patitas.plans import donations as gifts
from patitas.plans import marts, staging
from patitas.plans import movements as moves
from patitas.sources.raw import LOADED_AT, RAW_COLUMNS, RAW_TABLES, Tables
from patitas.streaming.changelog import Changelog, newest_per_key, summed


def stream_table(spark: SparkSession, tables: Tables, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of its files."""
    schema = tables.read(name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables.path(name) + "*")


def run_to_end(stream: DataFrame, sink: BucketedTable | Changelog, checkpoint: str, prepare=lambda df: df) -> None:
    """Feed ``stream`` into ``sink`` batch by batch until all input is consumed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.append(prepare(batch), batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- load volume audit ------------------------------------------------------------
def load_volume_audit(spark: SparkSession, tables: Tables, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and distinct ids each load brought to each raw source.

    Micro-batches are pre-aggregated to (source, load, id, rows) before they
    are stored; reading sums the counts, so batches may split a load anyhow.
    """
    streams = [
        stream_table(spark, tables, name, max_files_per_trigger).select(
            F.lit(name).alias("source"),
            F.col(LOADED_AT).alias("loaded_at"),
            F.col(RAW_COLUMNS[name][0]).cast("string").alias("id"),
        )
        for name in RAW_TABLES
    ]
    unioned = streams[0]
    for s in streams[1:]:
        unioned = unioned.unionByName(s)
    sink = Changelog(VersionedTable(spark, state_dir + "/counts"), summed(["source", "loaded_at", "id"], "rows"))
    run_to_end(
        unioned, sink, state_dir + "/checkpoint",
        prepare=lambda b: b.groupBy("source", "loaded_at", "id").agg(F.count(F.lit(1)).alias("rows")),
    )
    counts = sink.current()
    return counts.groupBy("source", "loaded_at").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("id").alias("distinct_ids")
    )


# -- donations ----------------------------------------------------------------------
def _staged_donations(batch: DataFrame) -> DataFrame:
    return staging.stage_donations(batch, extra=[LOADED_AT]).withColumnRenamed(LOADED_AT, "loaded_at")


def _donation_versions(spark: SparkSession, tables: Tables, state_dir: str, max_files_per_trigger=None) -> BucketedTable:
    def resolve(df: DataFrame) -> DataFrame:
        cols = [c for c in df.columns if c != "loaded_at"]
        order = [F.col("loaded_at").desc(), F.col("donation_at").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in cols]]
        return newest_per_key(["donation_key"], order)(df)

    sink = BucketedTable(VersionedTable(spark, state_dir + "/donations"), "donation_key", resolve)
    run_to_end(stream_table(spark, tables, "donations", max_files_per_trigger), sink, state_dir + "/checkpoint", prepare=_staged_donations)
    return sink


def donations_to_fact(spark: SparkSession, tables: Tables, users: DataFrame, state_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Donations fact upserted from the stream; the newest load of a gift wins."""
    sink = _donation_versions(spark, tables, state_dir, max_files_per_trigger)
    current = gifts.current_donations(sink.table.read(), users)
    return current.select(
        "donation_key", "transaction_id", "usuario_key", "campana_key",
        F.col("donation_date").alias("fecha_key"), F.col("donation_amount").alias("importe"),
        F.col("payment_method").alias("metodo_pago"),
    )


def hourly_donation_windows(spark: SparkSession, tables: Tables, state_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Hourly event-time totals per campaign over the current donations.

    The stream keeps every gift's current version (newest load wins); the
    hourly totals are aggregated from those versions, so a re-sent or late
    gift counts once, in its current window, whatever the arrival order.
    """
    sink = _donation_versions(spark, tables, state_dir, max_files_per_trigger)
    current = sink.current().filter(F.col("donation_at").isNotNull())
    return current.groupBy(F.window("donation_at", "1 hour").start.alias("window_start"), "campaign_id").agg(
        F.count(F.lit(1)).alias("donations"), gifts.money_sum("donation_amount").alias("amount")
    )


# -- movements ----------------------------------------------------------------------
def _staged_movements(batch: DataFrame) -> DataFrame:
    return staging.stage_movements(batch, extra=[LOADED_AT]).withColumnRenamed(LOADED_AT, "loaded_at")


def _movement_order(cols):
    return [
        F.col("loaded_at").desc(), F.col("fecha_evento").desc_nulls_last(), F.col("coste_operacion").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in cols if c not in ("loaded_at", "fecha_evento", "coste_operacion")],
    ]


def movements_to_fact(spark: SparkSession, tables: Tables, animals: DataFrame, users: DataFrame, sites: DataFrame,
                      state_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Movements fact upserted from the stream, keyed per batch against the
    dimensions; the newest load of a movement wins, one row per key."""

    def prepare(batch: DataFrame) -> DataFrame:
        return marts.key_movements(_staged_movements(batch), animals, users, sites, extra=["loaded_at"])

    def resolve(df: DataFrame) -> DataFrame:
        return newest_per_key(["movimiento_key"], _movement_order(df.columns))(df)

    sink = BucketedTable(VersionedTable(spark, state_dir + "/movements"), "movimiento_key", resolve)
    run_to_end(stream_table(spark, tables, "movimientos", max_files_per_trigger), sink, state_dir + "/checkpoint", prepare=prepare)
    return sink.current().select(*marts.MOVEMENT_FACT_COLUMNS)


def site_occupancy(spark: SparkSession, tables: Tables, state_dir: str, max_files_per_trigger=None) -> DataFrame:
    """Live count of animals present per site, maintained batch by batch.

    The stored state holds each movement's current version. For a batch, only
    the animals it touches are re-evaluated: their status before and after
    the batch gives a -1 at the old site and a +1 at the new one, appended to
    an additive count table. Late or reordered rows therefore move an animal
    to wherever its full movement history puts it, whatever the arrival order.
    """
    from patitas.functions.text import normalize_id

    def resolve(df: DataFrame) -> DataFrame:
        return newest_per_key(["movimiento_key"], _movement_order(df.columns))(df)

    versions = Changelog(VersionedTable(spark, state_dir + "/movements"), resolve)
    counts = Changelog(VersionedTable(spark, state_dir + "/counts"), summed(["sede_id"], "animals_present"))

    def present(rows: DataFrame, ids: DataFrame, sign: int) -> DataFrame:
        status = moves.animal_status(moves.current_movements(rows)).join(
            ids, F.col("animal_id") == F.col("_a"), "left_semi"
        )
        return status.filter(F.col("status") == "in_shelter").select(
            F.col("current_sede_id").alias("sede_id"), F.lit(sign).cast("bigint").alias("animals_present")
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = _staged_movements(batch)
        stored = versions.table.read()
        # Each use reads the stored versions afresh, so no join below pairs a
        # DataFrame with one derived from it.
        stored_again = versions.table.read()
        stored_third = versions.table.read()
        # Animals touched: those of the batch and those of stored versions of
        # the same movements (a re-sent movement may name another animal).
        ids = staged.select(normalize_id(F.col("animal_id")).alias("_a"))
        if stored is not None:
            same_moves = stored.join(staged.select("movimiento_key").distinct(), "movimiento_key", "left_semi")
            ids = ids.unionByName(same_moves.select(normalize_id(F.col("animal_id")).alias("_a")))
        ids = ids.filter(F.col("_a").isNotNull()).distinct()

        # Every version of every movement that any version ties to a touched
        # animal (a newer version may have lost its animal id).
        def keys_of(rows: DataFrame) -> DataFrame:
            return rows.join(ids, normalize_id(F.col("animal_id")) == F.col("_a"), "left_semi").select("movimiento_key")

        keys = keys_of(staged) if stored is None else keys_of(staged).unionByName(keys_of(stored_again))
        keys = keys.distinct()
        before = stored_third.join(keys, "movimiento_key", "left_semi") if stored is not None else staged.limit(0)
        after = before.unionByName(staged.join(keys, "movimiento_key", "left_semi"))
        delta = present(after, ids, 1).unionByName(present(before, ids, -1))
        counts.append(delta.groupBy("sede_id").agg(F.sum("animals_present").cast("bigint").alias("animals_present")), batch_id)
        versions.append(staged, batch_id)

    query = (
        stream_table(spark, tables, "movimientos", max_files_per_trigger).writeStream.foreachBatch(handle)
        .option("checkpointLocation", state_dir + "/checkpoint-occupancy")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = counts.current()
    if current is None:
        return spark.createDataFrame([], "sede_id string, animals_present bigint")
    return current.filter(F.col("animals_present") > 0)
