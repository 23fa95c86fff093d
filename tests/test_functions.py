"""Cleansing expressions on hand-picked values, odd ones included.

Names, e-mails, phones and postal codes below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patitas.functions import dates, flags, geo, keys, numbers, species, text

AS_OF = dt.date(2026, 1, 1)


def run(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_surrogate_key_null_and_values(spark):
    out = spark.range(1).select(
        keys.surrogate_key(F.lit(None).cast("string")).alias("a"),
        keys.surrogate_key(F.lit("-1")).alias("b"),
    ).first()
    assert out.a == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    assert out.b == "6bb61e3b7bce0931da574d19d1d82c88"
    assert keys.literal_key(None) == out.a and keys.literal_key("-1") == out.b


def test_parse_boolean(spark):
    assert run(spark, flags.parse_boolean, [" si ", "y", "0", "f", "Sí", "quizá", None]) == [
        True, True, False, False, None, None, None]


def test_active_flag(spark):
    assert run(spark, flags.parse_active_flag, ["Sí", "T", "yes", "no", None]) == [True, True, False, False, False]


def test_clean_numeric(spark):
    assert run(spark, numbers.clean_numeric, ["12,5", "1,005", "12kg", "123456789", "1e3", " 7 "]) == [
        Decimal("12.50"), Decimal("1.01"), None, None, None, Decimal("7.00")]


def test_clean_money(spark):
    assert run(spark, numbers.clean_money, ["25,50€", "-5", "1,234", "1.234,56€", "$5", "12.5 €", None]) == [
        Decimal("25.50"), Decimal("-5.00"), Decimal("1.23"), None, None, Decimal("12.50"), None]


def test_strict_decimal_fails_on_text(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception):
        df.select(numbers.strict_decimal(F.col("v"), "cost")).collect()


def test_strict_integer(spark):
    assert run(spark, lambda c: F.abs(numbers.strict_integer(c, "cap")), ["-40", "12", None]) == [40, 12, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("12.5",)], "v string").select(numbers.strict_integer(F.col("v"), "cap")).collect()


def test_title_case(spark):
    got = run(spark, text.title_case, ["ana-maría c/mayor", "o'neil", "JUAN  pérez", "", None, "x.y"])
    assert got == ["Ana-María C/Mayor", "O'neil", "Juan  Pérez", "", None, "X.Y"]


def test_person_name(spark):
    got = run(spark, text.clean_person_name, ["ana3 LÓPEZ", "Terror", "NULL x", "  ", None, "123"])
    assert got == ["Ana López", "Anónimo", "Anónimo", "Anónimo", "Anónimo", ""]


def test_email_phone_postal(spark):
    assert run(spark, text.clean_email, [" A@Example.COM ", "@.", "a@b", "null"]) == ["a@example.com", "@.", None, None]
    assert run(spark, text.clean_phone, ["+34 600-000-001", "0034600000001", "341234567", "60000"]) == [
        "600000001", None, None, None]
    assert run(spark, text.clean_postal_code, ["CP 28001", "8001", "null"]) == ["28001", None, None]


def test_species_and_sex(spark):
    got = run(spark, species.classify_species, ["perrito", "pájaro", "tortuga", "condor", "hámster", "T-Rex", None])
    assert got == ["PERRO", "AVE", "EXÓTICO", "CONEJO", "HÁMSTER", "DESCONOCIDO", "DESCONOCIDO"]
    assert run(spark, species.animal_sex, ["H", "M", "x"]) == ["HEMBRA", "MACHO", "DESCONOCIDO"]
    assert run(spark, species.person_gender, ["H", "M", "mujer"]) == ["DESCONOCIDO", "MASCULINO", "FEMENINO"]


def test_dates(spark):
    assert run(spark, dates.parse_date, ["2021-03-04 10:00:00", "3/15/2021", "04-Mar-2021", "2021", "1990-02-30", " 2021-1-2 "]) == [
        dt.date(2021, 3, 4), dt.date(2021, 3, 15), dt.date(2021, 3, 4), None, None, dt.date(2021, 1, 2)]
    repaired = run(spark, lambda c: dates.repair_date(c, AS_OF), ["2023-02-30", "2024-02-00", "2023-13-01", "2030-01-01", "2030-02-30"])
    assert repaired == [dt.date(2023, 2, 28), dt.date(2024, 2, 29), None, None, dt.date(2030, 2, 28)]
    births = run(spark, lambda c: dates.plausible_birth_date(c, AS_OF), ["1926-01-01", "1925-12-31", "2026-01-02", "1990-02-30"])
    assert births == [dt.date(1926, 1, 1), None, None, None]


def test_postal_geography(spark):
    padded = run(spark, lambda c: text.pad_left(c, 5), ["8001", "52001", "123456"])
    assert padded == ["08001", "52001", "123456"]
    assert run(spark, geo.province_from_postal_code, ["08001", "52001", "53001"]) == ["Barcelona", "Melilla", "Desconocido"]
