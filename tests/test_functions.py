"""Test column expressions against pure Python reference implementations and hand-picked edge cases."""

import random
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit

from weirhouse.functions import cells, dates, money, text
from weirhouse.sources.tables import create_local_dataframe

EXACT_DECIMAL_CONTEXT = Context(prec=500, rounding=ROUND_HALF_UP)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate the expression with each value as column ``x`` and return the results in input order."""
    df = (
        create_local_dataframe(spark, enumerate(values), f"position int, x {data_type}")
        .repartition(1)
        .orderBy("position")
    )
    return df.select(expression.alias("result")).toArrow()["result"].to_pylist()


def assert_maps(spark, expression, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, data_type)))
        == expected
    )


def number(cell):
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell
    )
    return Decimal(cell) if is_number else None


def to_amount(value):
    rounded = (
        None
        if value is None
        else value.quantize(Decimal("0.0001"), context=EXACT_DECIMAL_CONTEXT)
    )
    return rounded if rounded is not None and abs(rounded) < 10**14 else None


@pytest.fixture(scope="module")
def number_cells():
    rng = random.Random(1)
    parts = [
        ["", "", "", " ", "\t"],
        ["", "", "-", "+"],
        [
            "",
            "0",
            "7",
            "007",
            "120",
            "99999999999999",
            "9223372036854775807",
            "9223372036854775808",
            "1,2",
            "٣",
        ],
        [
            "",
            "",
            ".",
            ".0",
            ".5",
            ".00005",
            ".99995",
            ".000049",
            "." + "0" * 40,
            "." + "0" * 40 + "1",
            "." + "9" * 40,
        ],
        ["", "", "", "e0", "E1", "e-1", "e+5", "e-18", "e19", "e-60", "e41", "e", "d"],
        ["", "", "", " ", "\n"],
    ]
    return [
        "NaN",
        "inf",
        "Infinity",
        "0x10",
        "1_0",
        *{"".join(map(rng.choice, parts)) for _ in range(6000)},
    ]


def test_as_integer_accepts_only_whole_64_bit_values(spark, number_cells):
    def expected_integer(cell):
        value = number(cell)
        return (
            int(value)
            if value is not None and value == int(value) and -(2**63) <= value < 2**63
            else None
        )

    assert_maps(
        spark,
        cells.as_integer("x"),
        {cell: expected_integer(cell) for cell in number_cells},
    )


def test_as_amount_rounds_half_away_from_zero_and_is_null_on_overflow(
    spark, number_cells
):
    assert_maps(
        spark,
        cells.as_amount("x"),
        {cell: to_amount(number(cell)) for cell in number_cells},
    )


def test_extreme_exponents_are_parsed_without_expansion(spark):
    assert_maps(
        spark,
        cells.as_amount("x"),
        {"1e999999999": None, "1e-999999999": 0, "0e999999999": 0},
    )
    assert_maps(
        spark,
        cells.as_integer("x"),
        {"1e999999999": None, "1e-999999999": None, "0e999999999": 0},
    )


def test_as_time_requires_valid_full_date_without_timezone(spark):
    invalid = [
        "2024",
        "2024-2-03",
        "2023-02-29",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        None,
    ]
    invalid += [
        "2024-01-01 23:59:60",
        "2024-01-01T10:00:00Z",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01\n",
    ]
    valid = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000),
    }
    assert_maps(spark, cells.as_time("x"), {**dict.fromkeys(invalid), **valid})


def test_as_text_is_null_only_for_exact_null_markers(spark):
    assert_maps(
        spark,
        cells.as_text("x"),
        {"NA": None, "": None, "#N/A N/A": None, "na": "na", " NA": " NA"},
    )


def test_as_flag_is_never_null(spark):
    assert_maps(
        spark,
        cells.as_flag("x"),
        {"\xa0TRUE ": True, "t": True, "1": True, "yes": False, None: False},
    )


def test_line_totals_are_rounded_once(spark):
    rng = random.Random(2)

    def random_amount():
        return Decimal(
            rng.randint(-(10 ** rng.randint(0, 17)), 10 ** rng.randint(0, 17))
        ).scaleb(-4)

    lines = [
        (rng.randint(-3, 10 ** rng.randint(0, 18)), random_amount(), random_amount())
        for _ in range(3000)
    ]
    lines += [
        (1, Decimal("0.0001"), Decimal("0.5001")),
        (2**63 - 1, Decimal("99999999999999.9999"), Decimal(1)),
    ]
    expected = {
        line: to_amount(
            EXACT_DECIMAL_CONTEXT.multiply(
                EXACT_DECIMAL_CONTEXT.multiply(line[0], line[1]), 1 - line[2]
            )
        )
        for line in lines
    }
    total = money.line_total(col("x.quantity"), col("x.price"), col("x.discount"))
    assert_maps(
        spark,
        total,
        expected,
        "struct<quantity bigint, price decimal(18,4), discount decimal(18,4)>",
    )


def test_formats_money_and_discounts(spark):
    amounts = {
        "1234.505": "$1,234.51",
        "-1234.505": "$-1,234.51",
        "-0.004": "$0.00",
        "0.125": "$0.13",
    }
    assert_maps(spark, money.format_money(col("x").cast(money.AMOUNT_TYPE)), amounts)
    discounts = {"0": "-", "0.125": "12%", "0.135": "14%", "0.004": "0%", "1.5": "150%"}
    assert_maps(
        spark, money.format_discount(col("x").cast(money.AMOUNT_TYPE)), discounts
    )


def test_mean_scores_round_exact_halves_away_from_zero(spark):
    expected = {1: Decimal("0.001"), -1001: Decimal("-0.501")}
    assert_maps(spark, money.mean_score(col("x"), lit(2000)), expected, "int")


def test_iso_timestamps_and_derived_dates_use_utc(spark):
    expected = {
        "2025-01-01T03:00:00+07:00": datetime(2024, 12, 31, 20, tzinfo=UTC),
        "2024-12-31T23:30:00.1234569-00:45": datetime(
            2025, 1, 1, 0, 15, 0, 123_456, tzinfo=UTC
        ),
        "1969-12-31T23:59:59.5": datetime(
            1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC
        ),
        **dict.fromkeys(
            [
                "2024-01-01",
                "2024-01-01 10:00:00Z",
                "2024-01-01T10:00:00+0700",
                "-1",
                "",
                None,
            ]
        ),
    }
    assert_maps(spark, dates.parse_iso_timestamp(col("x")), expected)
    expected_dates = {
        cell: timestamp and timestamp.date() for cell, timestamp in expected.items()
    }
    assert_maps(
        spark, dates.to_utc_date(dates.parse_iso_timestamp(col("x"))), expected_dates
    )


def test_parses_both_date_formats_and_converts_date_keys(spark):
    day = date(2024, 3, 17)
    expected = {
        "03/17/2024": day,
        "2024-03-17 10:00:00.5": day,
        "17/03/2024": None,
        "2024-03-17T10:00:00": None,
    }
    assert_maps(spark, dates.parse_date(col("x")), expected)
    assert_maps(spark, dates.date_key("x"), {day: 20240317, None: -1}, "date")
    assert_maps(
        spark, dates.date_from_key(col("x")), {20240317: day, -1: None}, "bigint"
    )


def test_clean_text_preserves_words_and_case(spark):
    expected = {
        "Love it ❤\ufe0f @shop_é1, see https://x.y/@a#b\xa0#Kayak": "Love it , see Kayak",
        "a@b.c HTTP://x http:// \u200d": "a.c HTTP://x http:// \u200d",
        "@ahttp://x z\N{CANOE} \N{PLAYING CARD BACK}": "z \N{PLAYING CARD BACK}",
        "word " * 10_000 + "@end": ("word " * 10_000).strip(),
        None: "",
    }
    assert_maps(spark, text.clean_text("x"), expected)


def test_builds_hashtags_and_short_names(spark):
    assert_maps(
        spark,
        text.hashtag("x"),
        {"sit-on\xa0TOP  kayaks": "SitOnTopKayaks", "éclair's": "Éclair's", "-": ""},
    )
    assert_maps(
        spark, text.short_name("x"), {"Oar , XL, red": "Oar", "Oar": "Oar", ",": ""}
    )


def test_decode_utf8_replaces_invalid_sequences_like_python(spark):
    # Simulated corruption: random sequences of UTF-8 lead, continuation and ASCII bytes.
    rng = random.Random(3)
    contents = [
        bytes(rng.choices(b"a\xc3\xa9\xe2\x82\xf0\x9f\xed\xa0\xff\xef\xbb\xbf", k=6))
        for _ in range(2000)
    ]
    expected = {
        content: content.decode("utf-8-sig", "replace")
        for content in [*contents, b"\xef\xbb\xbf" * 2, b""]
    }
    assert_maps(spark, text.decode_utf8("x"), expected, "binary")
