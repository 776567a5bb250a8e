import datetime as dt
import unicodedata
from decimal import Decimal

from pyspark.sql import functions as F

from dimkit.functions import (
    date_parts,
    find_text,
    fixed_char,
    fold_text,
    full_name,
    line_total,
    locale_decimal,
    text_equal_ignoring_case,
)


def test_full_name_keeps_two_blanks_for_missing_middle_name(spark):
    df = spark.createDataFrame([("Ann", None, "Lee"), (" Bo", "K.", "Wu ")], "f string, m string, l string")
    names = [r[0] for r in df.select(full_name("f", "m", "l")).collect()]
    assert names == ["Ann  Lee", " Bo K. Wu "]


def test_line_total_is_money_and_null_without_price(spark):
    df = spark.createDataFrame([(Decimal("2.2900"), 3), (None, 2)], "p decimal(19,4), q smallint")
    rows = df.select(line_total("p", "q").alias("t")).collect()
    assert rows[0]["t"] == Decimal("6.8700") and rows[1]["t"] is None
    assert df.select(line_total("p", "q").alias("t")).schema["t"].dataType.simpleString() == "decimal(19,4)"


def test_locale_decimal_rewrites_separators_and_nulls_overflow(spark):
    df = spark.createDataFrame([("67,97",), ("1.169,29",), ("n/a",), ("",), ("100,00",)], "v string")
    vals = [r[0] for r in df.select(locale_decimal("v", 4, 2)).collect()]
    assert vals == [Decimal("67.97"), None, None, None, None]
    wide = [r[0] for r in df.select(locale_decimal("v", 6, 2)).collect()]
    assert wide[1] == Decimal("1169.29") and wide[4] == Decimal("100.00")


def test_fixed_char_pads_and_cuts(spark):
    df = spark.createDataFrame([("M",), ("Female",), (None,)], "g string")
    assert [r[0] for r in df.select(fixed_char("g", 3)).collect()] == ["M  ", "Fem", None]


def test_find_text_is_one_based_and_zero_when_absent(spark):
    df = spark.createDataFrame([("<a>Graduate Degree</a>",), ("none",)], "x string")
    assert [r[0] for r in df.select(find_text("Graduate", "x")).collect()] == [4, 0]


def test_date_parts_use_english_names_and_sunday_one(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),)], "d date")
    parts = date_parts("d")
    row = df.select(parts["week_day_name"], parts["month_name"], parts["week_day_number"]).first()
    assert tuple(row) == ("Sunday", "January", 1)


def test_case_folding_ignores_case_and_trailing_blanks_not_accents(spark):
    df = spark.createDataFrame(
        [("Road Bike", "ROAD BIKE  "), ("Straße", "STRASSE"), ("Café", "Cafe"), (None, None), ("a", None)],
        "a string, b string",
    )
    got = [r[0] for r in df.select(text_equal_ignoring_case("a", "b")).collect()]
    assert got == [True, True, False, True, False]
    assert df.select(fold_text(F.lit(" Ab "))).first()[0] == " ab"


def test_case_folding_equals_unicode(spark):
    letters = [chr(c) for c in range(0x20, 0x2000) if chr(c).isalpha() and unicodedata.category(chr(c)) != "Lo" and not 0x13A0 <= c < 0x1400]
    df = spark.createDataFrame([(c, c.casefold()) for c in letters], "letter string, folded string")
    assert df.filter(fold_text("letter") != fold_text("folded")).collect() == []
    assert df.select(fold_text("letter")).distinct().count() == len({c.casefold() for c in letters})
