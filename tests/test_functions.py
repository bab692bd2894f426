"""Standardisation rules on small inline rows, including NULLs and awkward spellings."""

from pyspark.sql import functions as F

from unirec.functions import (
    digits_only_tax_id,
    entity_id,
    geo_key,
    house_number_digits,
    house_number_rest,
    mask_postal_code,
    mask_tax_id,
    standardize_street,
    standardize_text,
    strict_iso_date,
    surrogate_key,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_text_keeps_accents_tabs_and_nbsp(spark):
    assert one(spark, standardize_text, " São José ") == "SÃO JOSÉ"
    assert one(spark, standardize_text, "\tbar ") == "\tBAR"
    assert one(spark, standardize_text, " café") == " CAFÉ"
    assert one(spark, standardize_text, None) is None


def test_street_prefix(spark):
    assert one(spark, standardize_street, "r. das Flores") == "RUA DAS FLORES"
    assert one(spark, standardize_street, "Av. Brasil") == "AV. BRASIL"
    assert one(spark, standardize_street, " R. Sol") == "RUA SOL"
    assert one(spark, standardize_street, "R.Sol") == "RUA SOL"
    assert one(spark, standardize_street, "R.  Sol") == "RUA SOL"
    assert one(spark, standardize_street, "Rua R. Sol") == "RUA R. SOL"
    assert one(spark, standardize_street, None) is None


def test_house_number_split(spark):
    assert one(spark, house_number_digits, "77b") == "77"
    assert one(spark, house_number_rest, "77b") == "b"
    assert one(spark, house_number_rest, "77") == ""
    assert one(spark, house_number_digits, "S/N") == ""
    assert one(spark, house_number_rest, "S/N") == "S/N"
    assert one(spark, house_number_digits, "12-14") == "1214"
    assert one(spark, house_number_digits, None) is None


def test_postal_codes(spark):
    for v in ("1310100", "01310100", "01310-100"):
        assert one(spark, mask_postal_code, v) == "01310-100"
    assert one(spark, lambda c: mask_postal_code(c, trim_first=True), " 1310100 ") == "01310-100"
    assert one(spark, mask_postal_code, "123456789") == "12345-678"
    assert one(spark, mask_postal_code, None) is None


def test_tax_ids(spark):
    assert one(spark, mask_tax_id, "9876543000110") == "09.876.543/0001-10"
    assert one(spark, mask_tax_id, "98.765.432/0001-10") == "98..76.5.4/32/0-00"
    assert one(spark, mask_tax_id, "") == "00.000.000/0000-00"
    assert one(spark, mask_tax_id, None) is None
    assert one(spark, lambda c: mask_tax_id(c, trim_first=True), " 9876543000110 ") == "09.876.543/0001-10"
    for v in ("98.765.432/0001-10", "98765432000110", " 98765432000110"):
        assert one(spark, digits_only_tax_id, v) == "98.765.432/0001-10"
    assert one(spark, digits_only_tax_id, "9876543000110") == "09.876.543/0001-10"
    assert one(spark, digits_only_tax_id, "abc") is None
    assert one(spark, digits_only_tax_id, "123456789012345") is None
    assert one(spark, digits_only_tax_id, None) is None


def test_geo_key(spark):
    df = spark.createDataFrame([(-23.5, -46.25), (None, -46.0), (0.0001, -46.0)], "a double, b double")
    got = [r[0] for r in df.select(geo_key("a", "b")).collect()]
    assert got == ["-23.5-46.25", None, "0.0001-46"]


def test_keys(spark):
    assert one(spark, surrogate_key, "100001") == "e2a6a1ace352668000aed191a817d143"
    df = spark.createDataFrame([("a", None, None), (None, "a", None)], "x string, y string, z string")
    ids = [r[0] for r in df.select(entity_id("x", "y", "z")).collect()]
    assert ids[0] != ids[1] and None not in ids


def test_strict_dates(spark):
    vals = ["2020-01-05", "0000-00-00", "05/01/2020", "2020-02-30", "2020-1-5", None, "12345-01-01"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(strict_iso_date("v")).collect()]
    assert str(got[0]) == "2020-01-05 00:00:00"
    assert got[1:] == [None] * 6
