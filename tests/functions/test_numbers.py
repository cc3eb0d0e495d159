import random
from decimal import Decimal

import pytest

from cleanmart.functions.numbers import coerce_decimal, coerce_integer, coerce_number
from tests import brute_force as brute
from tests.helpers import evaluate, session_settings

NON_NUMERIC_VALUES = [
    None,
    "",
    " ",
    ".",
    "+",
    "e2",
    "1e",
    "1,00",
    "4d",
    "1f",
    "inf",
    "NaN",
    "0x10",
    "１",
]
NON_NUMERIC_VALUES += ["1 2", "1.2.3", "--1", "\xa01", "\x001"]


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.parametrize("function", [coerce_number, coerce_integer, coerce_decimal])
def test_non_numeric_values_return_null(spark, function):
    assert evaluate(spark, function, NON_NUMERIC_VALUES) == [None] * len(
        NON_NUMERIC_VALUES
    )


def test_coerce_number_returns_finite_value_or_null(spark):
    cases = {"12.": 12.0, ".5": 0.5, " -1E2\t": -100.0, "1e-999": 0.0, "1e999": None}
    assert evaluate(spark, coerce_number, list(cases)) == list(cases.values())


def test_coerce_integer_returns_exact_value_or_null(spark):
    cases = {
        "42.00": 42,
        "0042": 42,
        "\x0b+4.2e1\n": 42,
        "4200e-2": 42,
        "1.50": None,
        "12345678901234567.00": 12345678901234567,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "-9223372036854775808.0": -(2**63),
        "1." + "0" * 50: 1,
        "1." + "0" * 50 + "1": None,
        "0." + "9" * 19: None,
        "0." + "9" * 30: None,
        "0" * 60 + "7": 7,
        "1" + "0" * 60 + "e-60": 1,
        "-0.0e99999999999": 0,
        "1e-999999999": None,
        "1e999999999": None,
    }
    assert evaluate(spark, coerce_integer, list(cases)) == list(cases.values())


def test_coerce_decimal_rounds_half_away_from_zero(spark):
    cases = {
        "50.495": "50.50",
        "-0.005": "-0.01",
        "0.0049": "0",
        "1e-999999999": "0",
        "1e2": "100",
    }
    assert evaluate(spark, coerce_decimal, list(cases)) == list(
        map(Decimal, cases.values())
    )
    assert (
        evaluate(spark, coerce_decimal, ["99999999.995", "1e8", "1e999999999"])
        == [None] * 3
    )


def test_coercion_matches_python_decimal_on_random_input(spark):
    rng = random.Random(1)

    def make_digits():
        return "".join(rng.choices("0000159", k=rng.choice([0, 1, 2, 3, 9, 19, 25])))

    def make_numeric_string():
        exponent = rng.choice(["", f"e{rng.randint(-30, 30)}"])
        return (
            rng.choice(["", "-", "+"])
            + make_digits()
            + rng.choice(["", "."])
            + make_digits()
            + exponent
        )

    texts = [make_numeric_string() for _ in range(3000)]
    assert evaluate(spark, coerce_integer, texts) == list(map(brute.whole, texts))
    assert evaluate(spark, coerce_decimal, texts) == list(map(brute.money, texts))
