"""Silver tables: typed and cleansed views of raw rows and open versions.

Everything here is a lazy DataFrame of column expressions; nothing runs until
a caller writes or reads it. Strict casts raise inside the tasks, so a bad
value stops the job before any downstream table is published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patitas.functions import dates, flags, geo, numbers, species, text
from patitas.functions.keys import surrogate_key
from patitas.operators.dedup import latest_per_key
from patitas.operators.lookups import bounded_broadcast

# Reference date for ages and future checks of the published reports.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Test and placeholder people removed from the published tables.
JUNK_NAMES = ["maria final", "test", "usuario prueba"]
JUNK_NAME_PART = "Prueba"


# -- people -----------------------------------------------------------------
def clean_contacts(rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Standardised contact columns of people rows (one out per row in)."""
    return rows.select(
        "id_usuario",
        "_loaded_at",
        text.clean_email(F.col("email")).alias("email"),
        text.clean_phone(F.col("telefono")).alias("telefono"),
        text.clean_postal_code(F.col("codigo_postal")).alias("codigo_postal"),
        dates.plausible_birth_date(F.col("fecha_nacimiento"), as_of).alias("fecha_nacimiento"),
        dates.parse_date(F.col("fecha_alta")).alias("fecha_alta_at"),
    )


def stage_users(open_users: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleansed current people from open history versions, test records dropped."""
    staged = open_users.select(
        "user_key",
        F.col("id_usuario").alias("user_id"),
        text.clean_person_name(F.col("nombre_completo")).alias("nombre_completo"),
        species.person_gender(F.col("genero")).alias("genero_usuario"),
        dates.plausible_birth_date(F.col("fecha_nacimiento"), as_of).alias("fecha_nacimiento"),
        text.clean_email(F.col("email")).alias("email"),
        text.clean_phone(F.col("telefono")).alias("telefono"),
        text.clean_postal_code(F.col("codigo_postal")).alias("codigo_postal"),
        text.null_word_to_null(F.col("profesion")).alias("profesion"),
        text.upper_trim(F.col("tipo_usuario")).alias("tipo_usuario"),
        text.upper_trim(F.col("canal_captacion")).alias("canal_captacion"),
        flags.parse_boolean(F.col("es_socio")).alias("es_socio"),
        dates.parse_date(F.col("fecha_alta")).alias("fecha_alta_at"),
        F.col("_loaded_at").alias("ingested_at"),
    )
    name = F.col("nombre_completo")
    junk = F.lower(name).isin(JUNK_NAMES) | name.contains(JUNK_NAME_PART)
    return staged.filter(~F.coalesce(junk, F.lit(False)))


# -- animals ----------------------------------------------------------------
def animal_base(open_animals: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per open animal version: cleansed columns before the reference joins."""
    return open_animals.select(
        "animal_key",
        text.normalize_id(F.col("id_animal")).alias("animal_id"),
        text.upper_trim(F.col("nombre"), "SIN NOMBRE").alias("nombre_animal"),
        species.classify_species(F.col("especie")).alias("_species_class"),
        text.upper_trim(F.col("raza")).alias("_breed"),
        text.upper_trim(F.col("color"), "DESCONOCIDO").alias("color_animal"),
        species.animal_sex(F.col("genero")).alias("sexo_animal"),
        dates.repair_date(F.col("fecha_nacimiento_estimada"), as_of).alias("birth_candidate"),
        numbers.clean_numeric(F.col("peso_kg")).alias("weight_raw"),
        flags.parse_boolean(F.col("tiene_microchip")).alias("tiene_microchip"),
        text.upper_trim(F.col("condicion_ingreso")).alias("condicion_ingreso"),
        dates.strict_timestamp(F.col("fecha_actualizacion"), "fecha_actualizacion").alias("actualizado_en_origen_at"),
        F.col("_loaded_at").alias("ingested_at"),
    )


def correct_species_and_breed(base: DataFrame, breeds: DataFrame) -> DataFrame:
    """Apply the breed map on (species class, breed); a miss keeps both.

    Identical map rows count once; different matches each give a row.
    """
    mapping = bounded_broadcast(
        breeds.select("especie_origen", "raza_original", "raza_limpia", "especie_correcta").distinct()
    )
    joined = base.join(
        mapping,
        (base["_species_class"] == mapping["especie_origen"]) & (base["_breed"] == mapping["raza_original"]),
        "left",
    )
    return joined.select(
        *[c for c in base.columns if c not in ("_species_class", "_breed")],
        F.coalesce("especie_correcta", "_species_class").alias("especie_animal"),
        F.coalesce("raza_limpia", "_breed", F.lit("DESCONOCIDO")).alias("raza_animal"),
    )


def apply_biology_rules(animals: DataFrame, rules: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Null out birth dates older than the species' maximum age and weights
    outside its bounds. Without a rule the weight is NULL and the date kept."""
    r = bounded_broadcast(
        rules.select(
            F.col("especie").alias("_rule_species"),
            F.col("peso_min_kg").cast("decimal(10,2)").alias("_min"),
            F.col("peso_max_kg").cast("decimal(10,2)").alias("_max"),
            F.col("edad_maxima_biologica").cast("int").alias("_max_age"),
        )
    )
    joined = animals.join(r, animals["especie_animal"] == r["_rule_species"], "left")
    too_old = dates.year_gap(F.col("birth_candidate"), as_of) > F.col("_max_age")
    in_range = F.col("weight_raw").between(F.col("_min"), F.col("_max"))
    return joined.select(
        *animals.columns,
        F.when(~F.coalesce(too_old, F.lit(False)), F.col("birth_candidate")).alias("fecha_nacimiento"),
        F.when(F.coalesce(in_range, F.lit(False)), F.col("weight_raw")).alias("peso_kg"),
        F.col("_rule_species").isNotNull().alias("_has_rule"),
    )


def validate_animal_biology(open_animals: DataFrame, breeds: DataFrame, rules: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Repaired birth date and rule-validated age and weight, per animal row."""
    checked = apply_biology_rules(correct_species_and_breed(animal_base(open_animals, as_of), breeds), rules, as_of)
    return checked.select(
        "animal_key", "especie_animal", "birth_candidate", "fecha_nacimiento", "weight_raw", "peso_kg", "_has_rule"
    )


def stage_animals(open_animals: DataFrame, breeds: DataFrame, rules: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleansed current animals with corrected species and breed."""
    checked = apply_biology_rules(correct_species_and_breed(animal_base(open_animals, as_of), breeds), rules, as_of)
    return checked.select(
        "animal_key", "animal_id", "nombre_animal", "especie_animal", "raza_animal", "color_animal",
        "sexo_animal", "fecha_nacimiento", "peso_kg", "tiene_microchip", "condicion_ingreso",
        "actualizado_en_origen_at", "ingested_at",
    )


# -- visits -----------------------------------------------------------------
PENDING_DIAGNOSIS = "Pendiente de diagnóstico"


def stage_visits(open_visits: DataFrame) -> DataFrame:
    """Cleansed current veterinary visits; orphan animals are kept."""
    return open_visits.select(
        "visita_medica_key",
        F.col("id_visita").alias("visita_id"),
        F.col("id_animal").alias("animal_id"),
        F.col("id_sede").alias("sede_id"),
        dates.strict_timestamp(F.col("fecha_visita"), "fecha_visita").alias("fecha_visita"),
        text.upper_trim(F.col("motivo")).alias("motivo_visita"),
        text.default_when_null_word(F.col("diagnostico"), PENDING_DIAGNOSIS).alias("diagnostico"),
        F.abs(numbers.strict_decimal(F.col("coste_visita"), "coste_visita")).alias("coste_visita"),
        F.col("_loaded_at").alias("ingested_at"),
    )


# -- donations --------------------------------------------------------------
def parse_payload(raw: DataFrame) -> DataFrame:
    """Adds ``_payload`` (VARIANT) parsed once; blank or NULL text is NULL.

    ``parse_json`` is strict: malformed text fails the job.
    """
    p = F.col("payload_donacion")
    return raw.withColumn("_payload", F.when(numbers.strip_white_space(p) != "", F.parse_json(p)))


def _budget_is_no_number(payload: Column) -> Column:
    """Whether a campaign budget is given as anything but a JSON number or null."""
    kind = F.schema_of_variant(F.try_variant_get(payload, "$.campaign.budget", "variant"))
    return F.coalesce(~kind.rlike("^(VOID|(TINY|SMALL|BIG)?INT|DECIMAL|FLOAT|DOUBLE)"), F.lit(False))


def stage_donations(raw: DataFrame, extra=()) -> DataFrame:
    """Flattened donation events with cleaned amount and payment method.

    Amounts and budgets that are numbers but too large for their type are NULL.

    ``extra`` raw columns (such as the load stamp) are carried along.
    """
    parsed = parse_payload(raw)
    v = F.col("_payload")
    at = dates.strict_timestamp(F.col("event_timestamp"), "event_timestamp")
    return parsed.select(
        surrogate_key(F.col("transaction_id")).alias("donation_key"),
        "transaction_id",
        F.variant_get(v, "$.user_id", "string").alias("user_id"),
        at.alias("donation_at"),
        F.to_date(at).alias("donation_date"),
        numbers.clean_money(F.variant_get(v, "$.importe", "string")).alias("donation_amount"),
        text.upper_trim(F.variant_get(v, "$.metodo_pago", "string")).alias("payment_method"),
        F.variant_get(v, "$.campaign.campaign_id", "string").alias("campaign_id"),
        F.variant_get(v, "$.campaign.campaign_name", "string").alias("campaign_name"),
        F.when(_budget_is_no_number(v), F.raise_error(F.lit("campaign budget is not a number")).cast("decimal(10,2)"))
        .otherwise(F.try_variant_get(v, "$.campaign.budget", "decimal(10,2)"))
        .alias("campaign_budget"),
        *extra,
    )


def donation_problem() -> Column:
    """Why a raw donation cannot be staged: the first reason that applies, or NULL."""
    p = F.col("payload_donacion")
    v = F.try_parse_json(p)
    ts = dates.whole_timestamp(F.col("event_timestamp"))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    amount_text = F.try_variant_get(v, "$.importe", "string")
    return (
        F.when(ts.isNull(), F.lit("bad_timestamp"))
        .when(p.isNull() | (numbers.strip_white_space(p) == "") | v.isNull() | ~F.coalesce(is_object, F.lit(False)), F.lit("bad_json"))
        .when(numbers.clean_money(amount_text).isNull(), F.lit("bad_amount"))
        .when(_budget_is_no_number(v), F.lit("bad_budget"))
    )


def donation_problems(raw: DataFrame) -> DataFrame:
    """Rows that cannot be staged, with the reason."""
    return raw.select("transaction_id", "_loaded_at", donation_problem().alias("problem")).filter(F.col("problem").isNotNull())


# -- movements --------------------------------------------------------------
def stage_movements(raw: DataFrame, extra=()) -> DataFrame:
    """Typed movements; every raw row kept and foreign ids as given.

    ``extra`` raw columns (such as the load stamp) are carried along.
    """
    return raw.select(
        surrogate_key(F.col("id_movimiento")).alias("movimiento_key"),
        F.col("id_movimiento").alias("movimiento_id"),
        F.col("id_animal").alias("animal_id"),
        F.col("id_usuario").alias("user_id"),
        F.col("id_sede").alias("sede_id"),
        text.upper_trim(F.col("tipo_evento")).alias("tipo_evento"),
        text.title_case_trimmed(F.col("metodo_evento")).alias("metodo_evento"),
        numbers.strict_decimal(F.col("coste_operacion"), "coste_operacion").alias("coste_operacion"),
        dates.strict_timestamp(F.col("fecha_evento"), "fecha_evento").alias("fecha_evento"),
        *extra,
    )


# -- sites ------------------------------------------------------------------
def stage_sites(raw: DataFrame) -> DataFrame:
    """Typed site list; repeated site ids are kept."""
    return raw.select(
        surrogate_key(F.col("id_sede")).alias("sede_key"),
        F.col("id_sede").alias("sede_id"),
        text.title_case_trimmed(F.col("nombre_sede")).alias("nombre_sede"),
        text.title_case_trimmed(F.col("tipo_instalacion"), "No Definido").alias("tipo_instalacion"),
        F.abs(numbers.strict_integer(F.col("capacidad_maxima"), "capacidad_maxima")).alias("capacidad_maxima"),
        text.title_case_trimmed(F.col("direccion")).alias("direccion"),
        text.title_case_trimmed(F.col("ciudad")).alias("ciudad"),
        F.col("codigo_postal"),
        text.remove_chars(F.col("telefono"), "-").alias("telefono"),
        text.title_case_trimmed(F.col("responsable_sede")).alias("responsable_sede"),
        flags.parse_active_flag(F.col("es_activa")).alias("is_active"),
    )


# -- postal codes -----------------------------------------------------------
def stage_postal_codes(zip_codes: DataFrame) -> DataFrame:
    """One row per raw code (as written) with padded code, city and province."""
    first = latest_per_key(
        zip_codes.select("codigo_postal", "municipio_nombre"),
        ["codigo_postal"],
        [F.col("municipio_nombre").asc_nulls_last()],
    )
    padded = text.pad_left(F.col("codigo_postal"), 5)
    return first.select(
        surrogate_key(F.col("codigo_postal")).alias("zip_code_key"),
        padded.alias("zip_code"),
        text.title_case_trimmed(F.col("municipio_nombre")).alias("city_name"),
        geo.province_from_postal_code(padded).alias("province_name"),
    )
