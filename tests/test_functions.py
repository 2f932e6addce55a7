import datetime as dt

from pyspark.sql import functions as F

from tillsight.functions import age_years, amount_band, format_currency, parse_date_strict, parse_timestamp_strict, safe_divide, safe_mean, title_case, valid_email
from tillsight.functions.text import normalize_label, strip_unicode


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_title_case_follows_non_letters(spark):
    assert one(spark, normalize_label("v"), "harbor's café") == "Harbor'S Café"
    assert one(spark, normalize_label("v"), "HARBOR'S CAFÉ \t") == "Harbor'S Café"
    assert one(spark, normalize_label("v"), " auto.fuel  ") == "Auto.Fuel"
    assert one(spark, normalize_label("v"), "dining & cafés") == "Dining & Cafés"
    assert one(spark, title_case("v"), "3d prints") == "3D Prints"
    assert one(spark, title_case("v"), None) is None
    assert one(spark, title_case("v"), "") == ""


def test_strip_unicode_white_space(spark):
    assert one(spark, strip_unicode("v"), " \t Ana 　\n") == "Ana"
    assert one(spark, strip_unicode("v"), "a b") == "a b"


def test_valid_email(spark):
    assert one(spark, valid_email("v"), "ana.lee@mail.example") is True
    for bad in ("ana@@mail.example", "ana@mail", "ana lee@mail.example", "ana.mail.example", None):
        assert one(spark, valid_email("v"), bad) is False


def test_strict_dates(spark):
    d = lambda s, t=True: one(spark, parse_date_strict("v", allow_time=t), s)
    assert d("2024-03-05") == dt.date(2024, 3, 5)
    assert d("2024-03-05 23:10:00") == dt.date(2024, 3, 5)
    assert d("2024-03-05 23:10:00", False) is None
    for bad in ("2023-02-30", "31/12/2022", "unknown", "", None, "2024-3-5"):
        assert d(bad) is None
    assert one(spark, parse_timestamp_strict("v"), "2024-02-29 10:11:12") == dt.datetime(2024, 2, 29, 10, 11, 12)
    assert one(spark, parse_timestamp_strict("v"), "2023-02-29 10:11:12") is None


def test_age_years_leap_day(spark):
    f = lambda b, ref: one(spark, age_years("v", ref), b, "v date")
    assert f(dt.date(2000, 2, 29), dt.date(2025, 2, 28)) == 24
    assert f(dt.date(2000, 2, 29), dt.date(2025, 3, 1)) == 25
    assert f(dt.date(1990, 1, 1), dt.date(2025, 1, 1)) == 35
    assert f(dt.date(1990, 1, 2), dt.date(2025, 1, 1)) == 34


def test_amount_band_bounds(spark):
    vals = [9.99, 10.0, 49.99, 50.0, 199.99, 200.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double").select(amount_band("v").alias("b"))
    assert [r["b"] for r in df.collect()] == ["Small", "Medium", "Medium", "Large", "Large", "Very Large"]


def test_format_currency(spark):
    assert one(spark, format_currency("v"), 1234.5, "v double") == "$1,234.50"
    assert one(spark, format_currency("v"), -1234.5, "v double") == "$-1,234.50"
    assert one(spark, format_currency("v"), 0.0, "v double") == "$0.00"


def test_exact_quantiles_match_numpy_with_ties(spark):
    import numpy as np

    from tillsight.operators.quantiles import exact_quantiles, lower_rank_quantiles

    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=4001), np.full(3000, 0.25), rng.integers(0, 5, 2000).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    q = exact_quantiles(df, {"x": [0.1, 0.25, 0.5, 0.8, 1.0]}, window=200)["x"]
    for p, v in q.items():
        assert abs(v - float(np.quantile(vals, p))) < 1e-12
    s = np.sort(vals)
    lr = lower_rank_quantiles(df, "x", [0.25, 0.75], window=200)
    assert lr == {p: float(s[int(np.floor(p * (len(s) - 1)))]) for p in (0.25, 0.75)}


def test_full_match_rejects_trailing_line_break(spark):
    assert one(spark, valid_email("v"), "ana@mail.example\n") is False
    from tillsight.operators.quality import count_violations, purchase_line_rules
    import datetime as dt

    df = spark.createDataFrame([("TXN_1\n", "CUST_1", "2024-01-01", 1.0)], "transaction_id string, customer_id string, transaction_date string, amount double")
    got = {r["rule"]: r["violations"] for r in count_violations(df, purchase_line_rules(dt.date(2025, 1, 1))).collect()}
    assert got["transaction_id_format"] == 1 and got["customer_id_format"] == 0


def test_safe_arithmetic(spark):
    nan, inf = float("nan"), float("inf")
    pairs = [(6.0, 3.0, 2.0), (1.0, 0.0, -1.0), (None, 2.0, -1.0), (1.0, None, -1.0), (nan, 2.0, -1.0), (1.0, nan, -1.0), (inf, 2.0, -1.0), (1.0, inf, 0.0), (1e300, 1e-300, -1.0)]
    got = spark.createDataFrame(pairs, "a double, b double, want double").select(safe_divide("a", "b", -1.0).alias("r"), "want").collect()
    assert [r.r for r in got] == [r.want for r in got]
    groups = {"mixed": [2.0, None, nan, 4.0, 0.0], "none": [None, nan], "whole": [3.0], "endless": [inf, 1.0]}
    rows = [(name, v) for name, values in groups.items() for v in values]
    means = spark.createDataFrame(rows, "name string, v double").groupBy("name").agg(safe_mean("v", -1.0).alias("m"))
    assert {r.name: r.m for r in means.collect()} == {"mixed": 2.0, "none": -1.0, "whole": 3.0, "endless": inf}
    assert spark.createDataFrame([], "v int").agg(safe_mean("v").alias("m")).first().m == 0.0
