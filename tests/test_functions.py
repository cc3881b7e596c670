"""Test cell parsers, exact arithmetic and page text extraction. Invalid cells and page texts are synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import cells, numeric, page_text

PARSER_CASES = {
    cells.parse_amount: {
        "12": Decimal("12.00"),
        " +1.005\n": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "999999999999999.995": Decimal("1000000000000000.00"),
        **dict.fromkeys(
            [None, "", " ", "1e3", ".5", "5.", "1,000", "१२", "1" * 16, "1\n2"]
        ),
    },
    cells.parse_price: {None: 0, "": 0, " ": None, "2.5": Decimal("2.5"), "free": None},
    cells.parse_count: {None: 0, "": 0, "2.999": 2, "-2.9": -2, " +3 ": 3, "two": None},
    cells.parse_account_id: {
        "7": 7,
        "007.000": 7,
        **dict.fromkeys(["7.5", "-7", "7.", "1" * 19]),
    },
    cells.parse_timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00 ": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-01-01 24:00:00", "2024-01-01 10:00"]
        ),
    },
    cells.parse_leading_date: {
        " 2024-12-21\nlate": date(2024, 12, 21),
        "21/12/2024": None,
    },
    cells.parse_day_count: {
        "10 Days": 10,
        "1 DAY": 1,
        "7": 7,
        "2 weeks": None,
        "12345": None,
    },
    cells.folded: {
        "\u3000 Needs Review ": "needs review",
        None: "",
        "\u200ba": "\u200ba",
    },
    page_text.return_id_in: {
        "Return ID: RT42, Refund ID: X": "RT42",
        "refund#\n q7": "q7",
        "Return ID is X1": "is",
        "return number ab-12": "ab",
        "no id here": None,
    },
    page_text.refund_digits_in: {
        "Refund Amount: ₹ 1,23,456.00": "123456.00",
        "Amount: 12.5 Amount: 99": "12",
        "Your refund, if any": "",
        "Refund: Rs. 500": None,
        "refund" + " " * 200_000 + "follows. Amount: 5": "5",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, configure, parser, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = spark.createDataFrame(
        [(text,) for text in PARSER_CASES[parser]], "text string"
    )
    assert (
        dict(input_df.select("text", parser("text")).collect()) == PARSER_CASES[parser]
    )


def test_division_rounds_half_up_without_double_rounding(spark):
    cases = {
        ("0.01", 2): Decimal("0.01"),
        ("-0.01", 2): Decimal("-0.01"),
        ("4999999999.99", 10**12): Decimal("0.00"),
        ("19999999999999999.98", 2): Decimal("9999999999999999.99"),
        ("5.00", 0): None,
    }
    input_df = spark.createDataFrame(list(cases), "total string, n bigint")
    ratios_df = input_df.select(
        "*", numeric.divide_round_half_up(F.col("total"), F.col("n"))
    )
    assert {(total, n): ratio for total, n, ratio in ratios_df.collect()} == cases


def test_normal_cdf_matches_erfc_reference(spark):
    z_scores = [step / 20 for step in range(-200, 201)] + [-1e9, 1e300]
    input_df = spark.createDataFrame([(z,) for z in [*z_scores, None]], "z double")
    actual = dict(
        input_df.select("z", numeric.standard_normal_cdf(F.col("z"))).collect()
    )
    assert actual.pop(None) is None
    expected = {z: math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores}
    assert actual == pytest.approx(expected, rel=0, abs=1e-14)
