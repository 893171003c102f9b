"""Column functions on hand-built values."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from lakeworks.functions import (
    classify_congestion,
    derive_season,
    exact_sum,
    matched_format,
    parse_plain_number,
    parse_timestamp,
    rounded_ratio,
    strip_text,
    title_case,
)


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_accepts_the_four_layouts(spark):
    texts = ["2023-01-05 10:00:00", "05/04/2023 06:07", "2023-01-05T10:00:09", "2023-01-05T10:00"]
    rows = _one_col(spark, texts).select(parse_timestamp(F.col("v")).alias("p"), matched_format(F.col("v")).alias("f")).collect()
    got = [(r.p.isoformat(sep=" "), r.f) for r in rows]
    assert got == [
        ("2023-01-05 10:00:00", "yyyy-MM-dd HH:mm:ss"),
        ("2023-04-05 06:07:00", "dd/MM/yyyy HH:mm"),
        ("2023-01-05 10:00:09", "yyyy-MM-dd'T'HH:mm:ss"),
        ("2023-01-05 10:00:00", "yyyy-MM-dd'T'HH:mm"),
    ]


def test_parse_rejects_junk_and_impossible_times(spark):
    texts = ["25/:61", "2099-13-40", "2099-00-00 99:99", "TBD", "unknown", "nan", None, "2023-02-30 10:00:00",
             " 2023-01-05 10:00:00", "2023-01-05 10:00:00\n", "2023-1-05 10:00:00", "2023-01-05 10:00:60"]
    rows = _one_col(spark, texts).select(parse_timestamp(F.col("v")).alias("p"), matched_format(F.col("v")).alias("f")).collect()
    assert all(r.p is None and r.f is None for r in rows)


def test_parse_with_only_the_canonical_layout(spark):
    rows = _one_col(spark, ["05/04/2023 06:07"]).select(parse_timestamp(F.col("v"), ["yyyy-MM-dd HH:mm:ss"])).collect()
    assert rows[0][0] is None


def test_title_case_matches_python_on_letter_runs(spark):
    texts = ["st-john o'neil", "  rain ", "SNOW", "\tHail", "1st  two", "nan", "ÉCOLE über", "a  b", "x'", "", "Chelsea "]
    got = [r[0] for r in _one_col(spark, texts).select(title_case(strip_text(F.col("v")))).collect()]
    assert got == [t.strip().title() for t in texts]


def test_title_case_is_idempotent(spark):
    texts = ["st-john o'neil", "HIGH ", "mIxEd-CaSe"]
    once = F.col("v").alias("v")
    df = _one_col(spark, texts).select(title_case(once).alias("v"))
    assert [r[0] for r in df.collect()] == [r[0] for r in df.select(title_case(F.col("v"))).collect()]


def test_strip_keeps_null(spark):
    assert _one_col(spark, [None]).select(strip_text(F.col("v"))).collect()[0][0] is None


def test_season_of_month(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12]
    df = spark.createDataFrame([(m,) for m in months], "m int").select(
        derive_season(F.make_timestamp_ntz(F.lit(2023), F.col("m"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    )
    assert [r[0] for r in df.collect()] == ["Winter", "Spring", "Spring", "Summer", "Summer", "Autumn", "Autumn", "Winter"]


def test_congestion_rules_treat_null_comparisons_as_false(spark):
    rows = [(500, 70.0), (5000, 50.0), (2000, 10.0), (2000, 50.0), (None, None), (None, 10.0), (500, None)]
    df = spark.createDataFrame(rows, "v long, s double").select(classify_congestion(F.col("v"), F.col("s")))
    assert [r[0] for r in df.collect()] == ["Low", "High", "High", "Medium", "Medium", "High", "Medium"]


def test_plain_numbers_only(spark):
    texts = ["100", " 300 ", "1234.0", "low", "N/A", "nan", "5d", "1e3", "-5", None]
    got = [r[0] for r in _one_col(spark, texts).select(parse_plain_number(F.col("v"))).collect()]
    assert got == [100.0, 300.0, 1234.0, None, None, None, None, None, -5.0, None]


def test_rounding_is_exact_half_away_from_zero(spark):
    rows = [(Decimal("2.010"), 2), (Decimal("-2.010"), 2), (Decimal("1.004"), 1), (Decimal("10.000"), 3), (None, 1), (Decimal("1.000"), 0)]
    total = F.struct((F.col("s") * 1000).cast("decimal(38,0)").alias("thousandths"), F.lit(0).cast("decimal(38,0)").alias("beyond"))
    df = spark.createDataFrame(rows, "s decimal(18,3), n long").select(rounded_ratio(total, F.col("n")))
    assert [r[0] for r in df.collect()] == [1.01, -1.01, 1.0, 3.33, None, None]


def test_means_are_exact_at_any_number_of_decimals(spark):
    rng = random.Random(4)
    groups = [[10.0049], [1.005], [-1.005], [0.0049999999999999], [-0.005, 1e-17], [-0.0051, 0.0001], [1e12, 0.01, 0.02], [None, 2.5], [None], [0.1] * 3]
    groups += [[round(rng.uniform(-9, 9), rng.randrange(16)) for _ in range(rng.randrange(1, 6))] for _ in range(200)]
    df = spark.createDataFrame([(g, v) for g, values in enumerate(groups) for v in values], "g int, v double")
    got = dict(df.groupBy("g").agg(rounded_ratio(exact_sum(F.col("v")), F.count("v"))).collect())
    with localcontext() as exact:
        exact.prec = 80
        for g, values in enumerate(groups):
            held = [Decimal(repr(v)) for v in values if v is not None]
            want = float((sum(held) / len(held)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if held else None
            assert got[g] == want, (values, got[g])


def test_numbers_with_any_white_space_around_them(spark):
    texts = ["5", " 5", "5\n", "5\u2028", "\u00a05\t", "-0.5 ", "5 5", "5d", "", None]
    got = [r[0] for r in _one_col(spark, texts).select(parse_plain_number(F.col("v"))).collect()]
    assert got == [5.0, 5.0, 5.0, 5.0, 5.0, -0.5, None, None, None, None]
