from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col

from claimwright.functions import parsing


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", column_fn(col("text"))).collect())


def with_parsed_number(column_fn, *args):
    return lambda text: column_fn(text, parsing.parse_number(text), *args)


def test_parse_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024": date(2024, 1, 1),
        "2024-3": date(2024, 3, 1),
        "\t2024-1-5 \n": date(2024, 1, 5),
        "2024-01-05T09:30:00": date(2024, 1, 5),
        "2024-01-05 any\nthing": date(2024, 1, 5),
    }
    invalid = [
        *(
            None,
            "",
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "20240105",
            "12024-01-05",
            "+2024-01-05",
            "2024/01/05",
        ),
        *(
            "01/05/2024",
            "2024-01T00",
            "2024-01-05x",
            "2024-001-05",
            "\u00a02024-01-05",
            "\x012024-01-05",
            "２０２４",
        ),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_date, expected) == expected


def test_parse_amount(spark):
    valid = {
        **{
            "0.004": "0.00",
            "0.005": "0.01",
            "-0.005": "-0.01",
            "999999.995": "1000000.00",
            ".5": "0.50",
            "7.": "7.00",
        },
        **{
            " +1.5E+3\t": "1500.00",
            "99999999.99": "99999999.99",
            "0e99": "0.00",
            "1e-999999999": "0.00",
        },
        "0" * 50 + "1.00": "1.00",
        "0.00" + "4" + "9" * 60: "0.00",
    }
    invalid = [
        None,
        "",
        ".",
        "1e",
        "abc",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1,200",
        "$5",
        "１２",
    ]
    invalid += ["99999999.995", "1e999"]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_amount, expected) == expected


def test_random_amounts_match_decimal_arithmetic(spark):
    rng = Random(3)
    texts = [
        f"{rng.choice('+- ')}{rng.randrange(10**5)}.{rng.randrange(10**4):04d}e{rng.randint(-6, 4)}"
        for _ in range(2_000)
    ]
    rounded_amounts = {
        text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in texts
    }
    expected = {
        text: value if abs(value) < 10**8 else None
        for text, value in rounded_amounts.items()
    }
    assert evaluate(spark, parsing.parse_amount, texts) == expected


def test_threshold_checks_are_exact_beyond_double_precision(spark):
    above_cases = {
        "100000": False,
        "1e5": False,
        "100000.00000000000000000001": True,
        "1e400": True,
        "x": None,
    }
    below_cases = {"0.01": False, "0.00999999999999999999999": True}
    positive_cases = {
        "1e-400": True,
        "-1e-400": False,
        "0.00": False,
        "0e5": False,
        "-0": False,
        "x": None,
    }
    assert (
        evaluate(spark, with_parsed_number(parsing.is_above, 100_000), above_cases)
        == above_cases
    )
    assert (
        evaluate(
            spark, with_parsed_number(parsing.is_below, Decimal("0.01")), below_cases
        )
        == below_cases
    )
    assert (
        evaluate(spark, with_parsed_number(parsing.is_positive), positive_cases)
        == positive_cases
    )


def test_dollar_formatting(spark):
    expected = {
        "123456.7": "$123,456.70",
        "100000.005": "$100,000.01",
        "123456789012345678901.23": "$123,456,789,012,345,678,901.23",
        " +" + "123" * 13 + "4.565": "$1," + "231," * 12 + "234.57",
        "9" * 39 + ".995": "$1" + ",000" * 13 + ".00",
        "0.1E401": "$10" + ",000" * 133 + ".00",
        "1e99999999999": "$1e99999999999",
    }
    assert evaluate(spark, with_parsed_number(parsing.dollars), expected) == expected
