from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import FloatType

from tests.support import at, create_df, collect_sorted_rows
from tidemark.functions.codes import normalize_code
from tidemark.functions.money import to_cents, included_vat, prorated_discount
from tidemark.functions.nulls import empty_if_null, zero_if_null
from tidemark.functions.times import (
    microseconds_between,
    truncate_to_month,
    format_timestamp,
    time_literal,
)
from tidemark.shop.codes import gender_label, payment_method


def evaluate_expression(spark, data_type, expression, values) -> dict:
    return dict(
        collect_sorted_rows(
            create_df(spark, f"x {data_type}", [(value,) for value in values]).select(
                "x", expression
            )
        )
    )


def test_gender_codes_are_matched_exactly(spark):
    labels = {
        "m": "male",
        "f": "female",
        **dict.fromkeys(["M", "f ", "x", "", None], "unknown"),
    }
    assert (
        evaluate_expression(spark, "string", gender_label(col("x")), labels) == labels
    )


def test_payment_method_uses_two_character_prefix(spark):
    labels = {"AM-1": "Amazon", "PP": "PayPal", "OOPS": "Ogone", "AY-1": "Adyen"}
    labels |= dict.fromkeys(["pp-1", " PP-1", "ZZ-1", "A", "", None], "Other")
    assert (
        evaluate_expression(spark, "string", payment_method(col("x")), labels) == labels
    )


def test_normalize_code_only_trims_spaces_and_uppercases_ascii(spark):
    expected = {" save10 ": "SAVE10", "\tgrißé": "\tGRIßé", None: None}
    assert (
        evaluate_expression(spark, "string", normalize_code(col("x")), expected)
        == expected
    )


def test_null_defaults(spark):
    assert evaluate_expression(spark, "int", zero_if_null("x"), [None, -3]) == {
        None: 0,
        -3: -3,
    }
    assert evaluate_expression(spark, "string", empty_if_null("x"), [None, " "]) == {
        None: "",
        " ": " ",
    }


def test_line_discount_and_vat(spark):
    cases = [
        # price, order total, order discount, VAT rate, expected line discount, expected line VAT
        (30, 120, 10, 20, 2.5, 5),
        (90, 120, 10, 20, 7.5, 15),
        (105, 105, 0, 5, 0, 5),
        (50, 100, -5, -100, 0, 0),
        (50, 100, None, None, 0, 0),
        (None, 100, 10, 20, 0, 0),
        (-30, 120, 10, 20, -2.5, -5),
        (60, 0, 0, 20, 0, 10),
        (60, 0, 10, 20, None, 10),
        (60, None, 10, 20, None, 10),
        (0, 0, 10, 20, None, 0),
    ]
    lines_df = create_df(
        spark,
        "price double, total double, discount double, rate double",
        [case[:4] for case in cases],
    )
    result_df = lines_df.select(
        "*",
        prorated_discount("price", "total", "discount"),
        included_vat("price", "rate"),
    )
    assert [tuple(row) for row in result_df.collect()] == cases


def test_float_money_rounds_every_step_to_32_bits(spark):
    rng = random.Random(3)
    cases = [
        tuple(round(rng.uniform(0.01, 200_000), 2) for _ in range(4))
        for _ in range(2_000)
    ]
    lines_df = create_df(
        spark, "price double, total double, discount double, rate double", cases
    )
    result = lines_df.select(
        prorated_discount("price", "total", "discount", FloatType()),
        included_vat("price", "rate", FloatType()),
    ).toArrow()

    price, total, discount, rate = np.array(cases, dtype=np.float32).T
    assert np.array_equal(result[0].to_numpy(), price / total * discount)
    assert np.array_equal(result[1].to_numpy(), price / (np.float32(100) + rate) * rate)


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {0.125: 13, -0.125: -13, 19.99: 1999, 0.004: 0, None: 0}
    assert evaluate_expression(spark, "double", to_cents("x"), expected) == expected


@pytest.mark.parametrize(
    ("pattern", "text"),
    [
        ("yyyy-MM-dd HH:mm:ss", "2024-03-10 02:30:59"),
        ("MMM d, yyyy '\"'H", 'Mar 10, 2024 "2'),
    ],
)
def test_format_timestamp_preserves_time_in_dst_gap(spark, pattern, text):
    expected = {at("2024-03-10 02:30:59.999999"): text, None: ""}
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", format_timestamp(col("x"), pattern), expected
        )
        == expected
    )


def test_timestamp_arithmetic_ignores_dst(spark):
    elapsed_micros = microseconds_between(
        time_literal(at("2024-03-10 01:30")), col("x")
    )
    durations = {
        at("2024-03-10 03:30:00.000001"): 7_200_000_001,
        at("2024-03-10 01:29:59"): -1_000_000,
    }
    assert (
        evaluate_expression(spark, "timestamp_ntz", elapsed_micros, durations)
        == durations
    )
    months = {at("2024-03-31 23:59:59.999999"): date(2024, 3, 1), None: None}
    assert (
        evaluate_expression(spark, "timestamp_ntz", truncate_to_month("x"), months)
        == months
    )
