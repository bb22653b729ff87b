import datetime as dt

from pyspark.sql import functions as F
from tickerforge.functions.numeric import round2_half_even
from tickerforge.plans import gold


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (1.015,), (0.545,), (10.125,), (10.375,)], "x double")
    got = [r[0] for r in df.select(round2_half_even(F.col("x"))).collect()]
    assert got == [0.12, 1.0, 1.01, 0.55, 10.12, 10.38]


def test_gold_from_hand_sized_prices(spark):
    rows = [
        ("AAA", dt.date(2023, 1, 3), 10.0, 10.25, 100),
        ("AAA", dt.date(2023, 1, 4), 10.25, 10.5, 201),
        ("AAA", dt.date(2024, 2, 28), 12.0, 13.0, 50),
        ("AAA", dt.date(2024, 2, 29), 0.0, 12.0, 0),
        ("BBB", dt.date(2023, 1, 3), 40.0, 41.0, 1000),
        ("BBB", dt.date(2024, 12, 31), 50.0, 51.0, 7),
    ]
    schema = "symbol string, date date, open_price double, close_price double, volume bigint"
    prices = spark.createDataFrame(rows, schema)
    by_bank = gold.order_bank_months(gold.summarize_by_bank(prices)).collect()
    assert [tuple(r) for r in by_bank] == [
        ("AAA", dt.date(2024, 2, 1), 6.0, 12.5, 25.0),
        ("AAA", dt.date(2023, 1, 1), 10.12, 10.38, 150.5),
        ("BBB", dt.date(2024, 12, 1), 50.0, 51.0, 7.0),
        ("BBB", dt.date(2023, 1, 1), 40.0, 41.0, 1000.0),
    ]
    by_month = sorted(tuple(r) for r in gold.summarize_by_month(prices).collect())
    assert by_month == [(dt.date(2023, 1, 1), 20.08, 20.58, 433.67), (dt.date(2024, 2, 1), 6.0, 12.5, 25.0),
                        (dt.date(2024, 12, 1), 50.0, 51.0, 7.0)]
