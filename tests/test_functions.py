from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from starload.functions import dates
from starload.functions.numbers import zero_if_null, safe_divide
from starload.functions.text import WHITESPACE, clean_id, clean_text, recode, trim_text
from starload.operators.relational import literal_table, alias_columns
from starload.plans.calendar import calendar_days
from starload.sources.schemas import TEXT, schema_of
from tests.support import collect_records, sorted_rows


def evaluate_expression(spark, expression):
    return collect_records(spark.range(1).select(expression.alias("value")))[0]["value"]


def timestamp_ntz_literal(text: str):
    return F.lit(text).cast("timestamp_ntz")


def test_text_cleaning_matches_python_strip_and_upper(spark):
    texts = [f"{space}a {space}ß{space}" for space in WHITESPACE]
    texts += [f"a{space}" for space in WHITESPACE]
    texts += ["", " ", "~~", "!", "\u200ba\ufeff", "\x00", "ǆ ﬁ ŉ ı", "𝒳 "]
    df = literal_table(spark, zip(texts), schema_of(text=TEXT))
    result_df = df.select(
        "text", *alias_columns(trimmed=trim_text("text"), cleaned=clean_text("text"))
    )
    assert sorted_rows(result_df) == sorted(
        (text, text.strip(), text.strip().upper()) for text in texts
    )
    assert result_df.filter(clean_id("text") != F.col("cleaned")).isEmpty()


def test_default_applies_only_to_null_and_unmapped_codes_pass_through(spark):
    df = literal_table(spark, zip(["\tgprs ", "sms", "  ", None]), schema_of(code=TEXT))
    labels_df = df.select(
        recode(clean_text("code", "NONE"), {"GPRS": "Data"}).alias("label")
    )
    assert sorted_rows(labels_df) == [("",), ("Data",), ("NONE",), ("SMS",)]


def test_date_key_round_trip(spark):
    assert (
        evaluate_expression(
            spark, dates.date_key(timestamp_ntz_literal("2024-02-29 23:59:59.999999"))
        )
        == 20240229
    )
    assert (
        evaluate_expression(
            spark, dates.date_key(timestamp_ntz_literal(None), missing=-1)
        )
        == -1
    )
    assert evaluate_expression(spark, dates.day_of_key(F.lit(20240229))) == date(
        2024, 2, 29
    )
    assert evaluate_expression(spark, dates.day_of_key(F.lit(-1))) is None
    assert dates.date_from_key(dates.key_from_date(date(1900, 1, 1))) == date(
        1900, 1, 1
    )


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    before_gap = timestamp_ntz_literal("2024-03-09 23:30")
    in_gap = timestamp_ntz_literal("2024-03-10 00:30:00.5")
    assert evaluate_expression(
        spark, dates.seconds_between(before_gap, in_gap)
    ) == Decimal("3600.5")
    assert (
        evaluate_expression(
            spark, dates.time_bucket(in_gap, 3600) - dates.time_bucket(before_gap, 3600)
        )
        == 1
    )
    assert evaluate_expression(spark, dates.start_of_day(in_gap)).hour == 0


def test_zero_if_null_preserves_type_and_division_by_zero_is_null(spark):
    null_decimal = F.lit(None).cast("decimal(8,2)")
    assert spark.range(1).select(zero_if_null(null_decimal).alias("x")).dtypes == [
        ("x", "decimal(8,2)")
    ]
    assert (
        evaluate_expression(spark, safe_divide(F.lit(1), zero_if_null(null_decimal)))
        is None
    )


def test_calendar_range_and_attributes(spark):
    days = {day["sk_fecha"]: day for day in collect_records(calendar_days(spark))}
    assert (len(days), min(days), max(days)) == (4018, 20200101, 20301231)
    assert sum(day["es_fin_semana"] for day in days.values()) == 1148
    assert sum(day["es_fin_mes"] for day in days.values()) == 132
    leap_day = (
        date(2024, 2, 29),
        2024,
        2,
        29,
        "Febrero",
        "Jueves",
        1,
        202402,
        False,
        True,
    )
    assert tuple(days[20240229].values())[1:] == leap_day
