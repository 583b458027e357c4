import hashlib
import unicodedata
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DateType, FloatType, IntegerType, LongType, StructField

from reelmart.functions.casts import NULL_TOKENS, is_bad_value, strict_cast
from reelmart.functions.randomness import random_key
from reelmart.functions.sql_text import identifier, literal
from reelmart.functions.text import normalize_text
from reelmart.functions.values import decade_of, utc_day
from reelmart.operators.rows import create_literal_df
from reelmart.runtime.session import session_settings
from tests.helpers import utc_timestamp


def column(spark, values, data_type="string"):
    return create_literal_df(spark, [(value,) for value in values], f"x {data_type}")


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        (
            LongType(),
            {
                "90": 90,
                "90.0": 90,
                "-7.00": -7,
                "007": 7,
                "9223372036854775807.0": 2**63 - 1,
            },
            [
                "90.5",
                "abc",
                "95 min",
                " 7",
                "7\n",
                "9223372036854775808",
                "1,000",
                "nan",
                "٣",
            ],
        ),
        (
            IntegerType(),
            {"2147483647": 2**31 - 1, "-2147483648": -(2**31)},
            ["2147483648", "20200000000"],
        ),
        (
            FloatType(),
            {"3.5": 3.5, "4": 4.0, ".5": 0.5, "2.5E-1": 0.25},
            ["1f", "Infinity", "1e99", "3,5", "0x1p1"],
        ),
        (
            DateType(),
            {"2020-02-29": date(2020, 2, 29), "1874-01-01": date(1874, 1, 1)},
            [
                "2021-02-29",
                "2020-1-1",
                "2020",
                "01/02/2020",
                "2020-01-01 10:00",
                "0000-01-01",
            ],
        ),
    ],
    ids=["bigint", "int", "float", "date"],
)
def test_strict_cast_accepts_valid_and_rejects_invalid_values(spark, kind, good, bad):
    good = good | dict.fromkeys(NULL_TOKENS)
    cast_expr = strict_cast("x", StructField("value", kind))
    assert dict(column(spark, good).selectExpr("x", cast_expr).collect()) == good
    bad_value_flags = dict(
        column(spark, [*good, *bad]).selectExpr("x", is_bad_value("x", kind)).collect()
    )
    assert bad_value_flags == dict.fromkeys(good, False) | dict.fromkeys(bad, True)
    with pytest.raises(PySparkException, match=f"value must be {kind.simpleString()}"):
        column(spark, bad).selectExpr(cast_expr).collect()


def test_normalize_text_unifies_case_and_spaces_but_preserves_accents_and_tabs(spark):
    expected = {
        "  ZOÉ   Ash ": "zoé ash",
        "Zoé Ash": "zoé ash",
        "Zoe\tAsh": "zoe\tash",
        "  ": "",
        None: None,
    }
    assert (
        dict(column(spark, expected).select("x", normalize_text("x")).collect())
        == expected
    )


def test_normalize_text_matches_unicode_nfc(spark):
    texts = [
        f"{chr(code)}{mark}"
        for code in (*range(0xDF, 0x100), 0x2FF, 0x212B)
        for mark in ("", "\u0300", "\u0304")
    ]
    expected = {text: unicodedata.normalize("NFC", text).lower() for text in texts}
    assert (
        dict(column(spark, expected).select("x", normalize_text("x")).collect())
        == expected
    )


def test_decade_rounds_down_for_positive_and_negative_years(spark):
    expected = {2020: 2020, 2029: 2020, -1: -10, None: None}
    assert (
        dict(column(spark, expected, "int").select("x", decade_of("x")).collect())
        == expected
    )


def test_utc_day_ignores_session_time_zone(spark):
    timestamps_df = column(
        spark,
        [
            utc_timestamp("2024-03-31 23:59:59.999999"),
            utc_timestamp("1969-12-31 23:00"),
        ],
        "timestamp",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert [day for (day,) in timestamps_df.select(utc_day("x")).collect()] == [
            date(2024, 3, 31),
            date(1969, 12, 31),
        ]


def test_random_key_is_md5_of_seed_and_values(spark):
    def collect_keys(seed):
        return [
            key
            for (key,) in column(spark, ["é", None])
            .select(random_key(["x"], seed))
            .collect()
        ]

    assert collect_keys(42) == [
        hashlib.md5(text.encode()).hexdigest() for text in ("42:é", "42")
    ]
    assert collect_keys(None) != collect_keys(None)


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    special_text = "it's a `\\n` name"
    assert spark.sql(
        f"SELECT {literal(special_text)} AS {identifier(special_text)}"
    ).first().asDict() == {special_text: special_text}
