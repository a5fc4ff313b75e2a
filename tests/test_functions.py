import sys
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.functions import money, text, times


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("raw"))
    return [
        row[0] for row in df.select(column_fn(F.col("raw").cast(data_type))).collect()
    ]


def test_whitespace_matches_python_isspace_except_information_separators():
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_strip_preserves_inner_whitespace_and_zero_width_characters(spark):
    inputs = [f"{text.WHITE_SPACE}a \tb{text.WHITE_SPACE}", "​x", " ", None]
    assert evaluate(spark, text.strip, inputs) == ["a \tb", "​x", "", None]


def test_capitalize_matches_python_for_unicode_and_multiword_strings(spark):
    inputs = ["pORT vELA", "éLAN", "зЕРВА", "ßad", "", "1st AVE", "😀A"]
    assert evaluate(spark, text.capitalize, inputs) == [
        value.capitalize() for value in inputs
    ]


def test_parse_money_accepts_only_plain_decimals_in_range(spark):
    valid_prices = {
        " +1.005 ": "1.01",
        "-1.005": "-1.01",
        "007": "7.00",
        "99999999.994": "99999999.99",
    }
    invalid_prices = [
        "99999999.995",
        "1.",
        ".5",
        "1e3",
        "1,250.00",
        "",
        "١٢",
        "7\n",
        "\t7",
        "NaN",
        "4" * 50,
    ]
    assert evaluate(spark, money.parse_money, valid_prices) == [
        Decimal(price) for price in valid_prices.values()
    ]
    assert evaluate(spark, money.parse_money, invalid_prices) == [None] * len(
        invalid_prices
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.decimals("-99999999.99", "99999999.99", places=2), min_size=1, max_size=9
    )
)
def test_exact_mean_rounds_half_away_from_zero(spark, amounts):
    expected = (sum(amounts) / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert evaluate(spark, money.exact_mean, map(str, amounts), "decimal(10,2)") == [
        expected
    ]


def test_exact_mean_avoids_double_rounding(spark):
    # The mean is 0.00499975...; rounding to six places first would give 0.005, which then rounds up to 0.01.
    amounts_df = spark.range(20001).select(
        F.when(F.col("id") < 10000, 0.01).otherwise(0).cast("decimal(10,2)").alias("x")
    )
    assert amounts_df.agg(money.exact_mean("x")).first()[0] == 0


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    inputs = ["2025-03-09 02:30:00.12", "2025-03-09 02:00:00"]
    assert evaluate(spark, times.time_text, inputs, "timestamp_ntz") == [
        "2025-03-09 02:30:00.120000",
        "2025-03-09 02:00:00.000000",
    ]
    hours = evaluate(
        spark, lambda ts: times.hour_start(ts).cast("string"), inputs, "timestamp_ntz"
    )
    assert hours == ["2025-03-09 02:00:00"] * 2


def test_time_buckets_have_equal_width_before_and_after_unix_epoch(spark):
    inputs = [
        "1969-12-31 23:55:00",
        "1969-12-31 23:59:59.9",
        "1970-01-01 00:00:00",
        "1970-01-01 00:04:59.9",
    ]
    buckets = evaluate(
        spark,
        lambda ts: times.time_bucket(ts, timedelta(minutes=5)),
        inputs,
        "timestamp_ntz",
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 0, 1, 1]


def test_add_months_crosses_year_boundaries():
    assert times.add_months(date(2026, 1, 31), -1) == date(2025, 12, 1)
    assert times.add_months(date(2026, 7, 1), 18) == date(2028, 1, 1)
