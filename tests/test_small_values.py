"""Worked examples on tiny series built in the tests, with odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from soakrun.functions.columns import clock_from_index, parse_minute_clock, parse_reading, round2, student_t_two_sided_p
from soakrun.operators.ema import ewm
from soakrun.operators.outliers import mask_outliers, median_test
from soakrun.operators.spikes import detect
from soakrun.operators.stats import describe_aggs, paired_ttest, unpack_quartiles
from soakrun.operators.windows import centred_average, moving_average, rolling_median

SCHEMA = StructType([StructField("k", LongType()), StructField("seq", LongType()), StructField("x", DoubleType())])


def series_of(spark, values, key=1):
    return spark.createDataFrame([(key, i, None if v is None else float(v)) for i, v in enumerate(values)], SCHEMA)


def column(df, name="x"):
    return [r[name] for r in df.orderBy("seq").collect()]


def close(a, b, tol=1e-6):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < tol) for x, y in zip(a, b))


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_rolling_median_even_width(spark, block):
    s = series_of(spark, [10, 11, 50, 12, None, 13])
    out = rolling_median(s, ["k"], "seq", "x", 4, block, out="m")
    assert close(column(out, "m"), [10.5, 11, 11.5, 12, 13, 12.5])


@pytest.mark.parametrize("block", [1, 4, 100])
def test_outlier_drop_and_mask(spark, block):
    s = series_of(spark, [10, 11, 50, 12, None, 13])
    t = median_test(s, ["k"], "seq", "x", 4, 5.0, block)
    outcome = {r["seq"]: r["outcome"] for r in t.collect()}
    assert [i for i, v in sorted(outcome.items()) if v == "kept"] == [0, 1, 3, 5]
    assert sum(v == "outlier" for v in outcome.values()) == 1
    m = mask_outliers(s, ["k"], "seq", ["x"], 4, 5.0, block)
    assert column(m) == [10, 11, None, 12, None, 13]


def test_outlier_at_exact_threshold(spark):
    s = series_of(spark, [0.0, 0.0, 5.0, 0.0, 0.0])
    t = median_test(s, ["k"], "seq", "x", 5, 5.0, 2)
    assert {r["seq"]: r["outcome"] for r in t.collect()}[2] == "outlier"


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_moving_and_centred_means(spark, block):
    vals = [1.0, None, 3.0, 4.0, None, None, 10.0]
    s = series_of(spark, vals)
    mv = column(moving_average(s, ["k"], "seq", ["x"], 3, block))
    assert close(mv, [1.0, 1.0, 2.0, 3.5, 3.5, 4.0, 10.0])
    ce = column(centred_average(s, ["k"], "seq", ["x"], 4, block))
    # frame i-2..i+1 over 1, -, 3, 4, -, -, 10
    assert close(ce, [1.0, 2.0, 8 / 3, 3.5, 3.5, 7.0, 10.0])
    one = column(moving_average(s, ["k"], "seq", ["x"], 1, block))
    assert one == vals


@pytest.mark.parametrize("block", [3, 1000])
@pytest.mark.parametrize("width", [1, 2, 7, 23])
def test_means_at_any_width_and_size_of_reading(spark, width, block):
    # a logger overload and a tiny reading among ordinary ones
    vals = [1 / 3, 1e-13, None, 20.0, 1e37] + [0.1 * i for i in range(40)]
    s = series_of(spark, vals)

    def means(before, after):
        frames = [[v for v in vals[max(0, i - before) : i + after + 1] if v is not None] for i in range(len(vals))]
        return [math.fsum(f) / len(f) if f else None for f in frames]

    def same(got, expected):
        return all(a == b or math.isclose(a, b, rel_tol=1e-14) for a, b in zip(got, expected, strict=True))

    trailing = column(moving_average(s, ["k"], "seq", ["x"], width, block))
    assert same(trailing, means(width - 1, 0))
    centred = column(centred_average(s, ["k"], "seq", ["x"], width, block))
    assert same(centred, means(width // 2, (width - 1) // 2))
    if width == 1:
        assert trailing == centred == vals


@pytest.mark.parametrize("block", [1, 2, 50])
def test_exponential_average_examples(spark, block):
    s = series_of(spark, [None, 10, 20, None, 40])
    rec = column(ewm(s, ["k"], "seq", ["x"], 0.3, False, block))
    assert close(rec, [None, 10, 13, 13, 23.253165])
    adj = column(ewm(s, ["k"], "seq", ["x"], 0.3, True, block))
    assert close(adj, [None, 10, 15.882353, 15.882353, 29.039825])


def test_exponential_average_all_missing_series(spark):
    s = series_of(spark, [None, None, None])
    assert column(ewm(s, ["k"], "seq", ["x"], 0.3, False, 2)) == [None, None, None]


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_spike_events_and_starts(spark, block):
    s = series_of(spark, [0, 0, 6, 7, 7, 14])
    out = detect(s, ["k"], "seq", "x", 2, 5.0, block).orderBy("seq").collect()
    assert [r["seq"] for r in out if r["event"]] == [2, 3, 5]
    assert [r["seq"] for r in out if r["start"]] == [2, 5]
    assert out[0]["window_change"] is None and out[1]["window_change"] is None


def test_describe_and_ttest(spark):
    d = spark.createDataFrame([(1, float(v) if v is not None else None) for v in [1, 2, 4, 8, None]], "g long, d double")
    r = unpack_quartiles(d.groupBy("g").agg(*describe_aggs())).collect()[0]
    assert r["n"] == 4 and abs(r["mean_diff"] - 3.75) < 1e-9 and abs(r["std_diff"] - 3.095696) < 1e-6
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 3.0, 5.0)
    t = paired_ttest(spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "g long, d double"), ["g"]).collect()[0]
    assert abs(t["t"] - 3.464102) < 1e-6 and abs(t["p"] - 0.074180) < 1e-6
    assert t["t_strict"] == t["t"]


def test_ttest_missing_pair_and_zero_variance(spark):
    t = paired_ttest(spark.createDataFrame([(1, 1.0), (1, 2.0), (1, None), (2, 2.0), (2, 2.0)], "g long, d double"), ["g"])
    rows = {r["g"]: r for r in t.collect()}
    assert rows[1]["n_rows"] == 3 and rows[1]["n"] == 2 and rows[1]["t_strict"] is None and rows[1]["t"] is not None
    assert rows[2]["t"] is None and rows[2]["p"] is None


@pytest.mark.parametrize("t", [0.3, 1.7, 12.0])
def test_p_value_closed_forms(spark, t):
    got = spark.range(1).select(
        student_t_two_sided_p(F.lit(t), F.lit(1)).alias("p1"), student_t_two_sided_p(F.lit(t), F.lit(2)).alias("p2")
    ).collect()[0]
    assert abs(got["p1"] - (1 - 2 * math.atan(abs(t)) / math.pi)) < 1e-12
    assert abs(got["p2"] - (1 - abs(t) / math.sqrt(2 + t * t))) < 1e-12


def test_scalar_functions(spark):
    r = spark.range(1).select(
        clock_from_index(F.lit(86399)).alias("a"), clock_from_index(F.lit(86400)).alias("b"),
        round2(F.lit(0.125)).alias("r1"), round2(F.lit(1.015)).alias("r2"), round2(F.lit(2.675)).alias("r3"),
        parse_minute_clock(F.lit("55:50.5")).alias("c"), parse_minute_clock(F.lit("5:50.5")).alias("bad"),
    ).collect()[0]
    assert (r["a"], r["b"]) == ("23:59:59", "00:00:00")
    assert (r["r1"], r["r2"], r["r3"]) == (0.12, 1.01, 2.68)
    assert str(r["c"]) == "1900-01-01 00:55:50.500000" and r["bad"] is None


def test_parse_reading_rejects_junk(spark):
    # junk cells as a logger writes them: errors, NaN, infinities, padding
    cells = ["75.3", " 75.3", "", "NaN", "inf", "ERR", "-1e2", ".5", "1d", "Infinity"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r["v"] for r in df.select(parse_reading("c").alias("v")).collect()]
    assert got == [75.3, 75.3, None, None, None, None, -100.0, 0.5, None, None]
