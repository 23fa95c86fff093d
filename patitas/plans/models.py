"""Predictive reports trained with Spark ML on warehouse tables.

Every model is a Spark ML pipeline (categorical indexing, feature assembly,
a random forest), so training and scoring are distributed; forests grow
their trees in parallel in a few passes over the data. Held-out
examples are those whose key ends in ``0`` or ``1``; the held-out metric of
the model and of a trivial baseline are stored next to the fitted pipeline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patitas.operators.store import VersionedTable
from patitas.plans.marts import UNKNOWN_USER_KEY

ANIMAL_CATEGORIES = ["especie_animal", "raza_animal", "sexo_animal", "condicion_ingreso", "intake_sede_id", "microchip"]
ANIMAL_NUMBERS = ["age_days", "peso", "intake_month"]

# Profile features of each model (a subset of the above: the others added
# noise on held-out stays).
WAIT_CATEGORIES = ["especie_animal", "raza_animal", "sexo_animal"]
WAIT_NUMBERS = ["age_days", "peso"]
RISK_CATEGORIES = ["especie_animal", "sexo_animal", "condicion_ingreso"]
RISK_NUMBERS = ["age_days", "peso", "intake_month"]


#: Free text such as breeds can take any number of values, so categories are
#: hashed into at most ``BUCKETS``, which a tree can split on with ``BINS``.
BUCKETS, BINS = 500, 512


def held_out(key: str) -> F.Column:
    return F.substring(F.col(key), -1, 1).isin("0", "1")


def animal_features(stays: DataFrame, animals: DataFrame) -> DataFrame:
    """Stay rows with the animal's profile at intake; missing values allowed."""
    profile = animals.select(
        F.col("natural_animal_id").alias("animal_id"),
        "especie_animal", "raza_animal", "sexo_animal", "fecha_nacimiento", "peso_kg", "tiene_microchip", "condicion_ingreso",
    )
    j = stays.join(profile, "animal_id", "left")
    return j.select(
        "*",
        F.coalesce(F.datediff(F.to_date("intake_at"), F.col("fecha_nacimiento")).cast("double"), F.lit(-1.0)).alias("age_days"),
        F.coalesce(F.col("peso_kg").cast("double"), F.lit(-1.0)).alias("peso"),
        F.month("intake_at").cast("double").alias("intake_month"),
        F.coalesce(F.col("tiene_microchip").cast("string"), F.lit("unknown")).alias("microchip"),
    )


def _pipeline(categories: list[str], numbers: list[str], learner) -> Pipeline:
    indexed = [c + "_ix" for c in categories]
    indexer = StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=indexed + numbers, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[indexer, assembler, learner])


def _fill_categories(df: DataFrame, categories: list[str]) -> DataFrame:
    """Each category as the number of its hash bucket, missing values included."""
    bucket = lambda c: F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit("(none)"))), F.lit(BUCKETS)).cast("string")
    return df.withColumns({c: bucket(c) for c in categories})


def _written(examples: DataFrame, store_root: str) -> DataFrame:
    """``examples`` as stored: fitting reads them a dozen times, and each would repeat the joins and windows behind them."""
    table = VersionedTable(examples.sparkSession, f"{store_root}/examples")
    table.overwrite(examples)
    return table.read()


def _save(store_root: str, model: PipelineModel, metrics: dict, spark) -> None:
    model.write().overwrite().save(f"{store_root}/model")
    VersionedTable(spark, f"{store_root}/metrics").overwrite(
        spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double"), metrics
    )


def adoption_time(stays: DataFrame, animals: DataFrame, store_root: str, seed: int = 7) -> tuple[DataFrame, dict]:
    """Days to adoption learnt from adopted stays, predicted for open stays."""
    spark = stays.sparkSession
    data = _fill_categories(animal_features(stays, animals), WAIT_CATEGORIES)
    data = _written(data.select("intake_key", "animal_id", "exit_at", "adopted", "stay_days", *WAIT_CATEGORIES, *WAIT_NUMBERS), store_root)
    examples = data.filter(F.col("adopted") & F.col("stay_days").isNotNull()).withColumn(
        "label", F.log1p(F.col("stay_days").cast("double"))
    )
    train = examples.filter(~held_out("intake_key"))
    test = examples.filter(held_out("intake_key"))
    # Waits are skewed to the right: learning log(1 + days) and mapping back
    # predicts a typical (median-like) wait rather than the mean.
    learner = RandomForestRegressor(labelCol="label", numTrees=80, maxDepth=6, maxBins=BINS, minInstancesPerNode=5, seed=seed)
    model = _pipeline(WAIT_CATEGORIES, WAIT_NUMBERS, learner).fit(train)
    median = train.agg(F.percentile_approx("stay_days", 0.5, 10000)).first()[0]
    scored = model.transform(test)
    mae = scored.agg(F.avg(F.abs(F.expm1("prediction") - F.col("stay_days")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(median) - F.col("stay_days")))).first()[0]
    metrics = {"heldout_mae_model": mae or 0.0, "heldout_mae_median": base or 0.0, "train_median": float(median or 0.0)}
    _save(store_root, model, metrics, spark)
    open_stays = data.filter(F.col("exit_at").isNull())
    out = model.transform(open_stays).select(
        "intake_key", "animal_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_days")
    )
    return out, metrics


def stagnation_risk(stays: DataFrame, animals: DataFrame, as_of: dt.date, store_root: str, days: int = 90,
                    seed: int = 7) -> tuple[DataFrame, dict]:
    """Risk that a stay lasts longer than ``days``, for recent open stays."""
    spark = stays.sparkSession
    data = _fill_categories(animal_features(stays, animals), RISK_CATEGORIES)
    data = _written(data.select("intake_key", "animal_id", "intake_at", "exit_at", "stay_days", *RISK_CATEGORIES, *RISK_NUMBERS), store_root)
    intake_age = F.datediff(F.lit(as_of), F.to_date("intake_at"))
    long_stay = F.when(F.col("exit_at").isNull(), F.lit(True)).otherwise(F.col("stay_days") > days)
    examples = data.filter(intake_age >= days).withColumn("label", long_stay.cast("double"))
    train = examples.filter(~held_out("intake_key"))
    test = examples.filter(held_out("intake_key"))
    learner = RandomForestClassifier(labelCol="label", numTrees=80, maxDepth=6, maxBins=BINS, minInstancesPerNode=5, seed=seed)
    model = _pipeline(RISK_CATEGORIES, RISK_NUMBERS, learner).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    metrics = {"heldout_auc": auc}
    _save(store_root, model, metrics, spark)
    recent = data.filter(F.col("exit_at").isNull() & (intake_age < days))
    out = model.transform(recent).select(
        "intake_key", "animal_id", vector_to_array("probability")[1].alias("risk")
    )
    return out, metrics


DONOR_CATEGORIES = ["genero_usuario", "tipo_usuario", "canal_captacion", "provincia", "es_socio_s", "top_method"]
DONOR_NUMBERS = ["recency_days", "gifts", "amount", "mean_amount", "max_amount", "months_active", "campaigns",
                 "methods", "tenure_days", "age_years"]


def donor_lapse(current: DataFrame, users: DataFrame, cutoff: dt.date, end: dt.date, store_root: str,
                seed: int = 7) -> tuple[DataFrame, dict]:
    """Probability that a known donor gives nothing from ``cutoff`` to ``end``."""
    spark = current.sparkSession
    known = current.filter(F.col("usuario_key") != UNKNOWN_USER_KEY)
    before = known.filter(F.col("donation_date") < F.lit(cutoff))
    after = known.filter((F.col("donation_date") >= F.lit(cutoff)) & (F.col("donation_date") <= F.lit(end)))
    method_counts = before.filter(F.col("payment_method").isNotNull()).groupBy("usuario_key", "payment_method").count()
    top_method = method_counts.groupBy("usuario_key").agg(
        F.max_by("payment_method", F.struct("count", F.col("payment_method"))).alias("top_method")
    )
    history = before.groupBy("usuario_key").agg(
        F.datediff(F.lit(cutoff), F.max("donation_date")).cast("double").alias("recency_days"),
        F.datediff(F.lit(cutoff), F.min("donation_date")).cast("double").alias("tenure_days"),
        F.count(F.lit(1)).cast("double").alias("gifts"),
        F.coalesce(F.sum("donation_amount"), F.lit(0)).cast("double").alias("amount"),
        F.coalesce(F.avg("donation_amount"), F.lit(0)).cast("double").alias("mean_amount"),
        F.coalesce(F.max("donation_amount"), F.lit(0)).cast("double").alias("max_amount"),
        F.count_distinct(F.trunc("donation_date", "month")).cast("double").alias("months_active"),
        F.count_distinct("campaign_id").cast("double").alias("campaigns"),
        F.count_distinct("payment_method").cast("double").alias("methods"),
    )
    returned = after.select("usuario_key").distinct().withColumn("_back", F.lit(True))
    profile = users.groupBy("dim_usuario_key").agg(
        F.first("genero_usuario").alias("genero_usuario"), F.first("tipo_usuario").alias("tipo_usuario"),
        F.first("canal_captacion").alias("canal_captacion"), F.min("provincia").alias("provincia"),
        F.first(F.col("es_socio").cast("string")).alias("es_socio_s"),
        F.first(F.year(F.lit(cutoff)) - F.year("fecha_nacimiento")).cast("double").alias("age_years"),
    )
    examples = (
        history.join(top_method, "usuario_key", "left")
        .join(returned, "usuario_key", "left")
        .join(profile, history["usuario_key"] == profile["dim_usuario_key"], "left")
        .withColumn("label", F.col("_back").isNull().cast("double"))
        .withColumn("age_years", F.coalesce("age_years", F.lit(-1.0)))
    )
    examples = _fill_categories(examples, DONOR_CATEGORIES)
    examples = _written(examples.select("usuario_key", "label", *DONOR_CATEGORIES, *DONOR_NUMBERS), store_root)
    train = examples.filter(~held_out("usuario_key"))
    test = examples.filter(held_out("usuario_key"))
    learner = RandomForestClassifier(labelCol="label", numTrees=80, maxDepth=6, maxBins=BINS, minInstancesPerNode=5, seed=seed)
    model = _pipeline(DONOR_CATEGORIES, DONOR_NUMBERS, learner).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    metrics = {"heldout_auc": auc}
    _save(store_root, model, metrics, spark)
    out = model.transform(examples).select("usuario_key", vector_to_array("probability")[1].alias("lapse_probability"))
    return out, metrics
