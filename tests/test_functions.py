"""Column expressions on small hand-made inputs, edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratecraft.functions import columns as C


def _utc(*args) -> int:
    return int(dt.datetime(*args, tzinfo=dt.timezone.utc).timestamp())


def test_release_year_examples(spark):
    titles = ["A (1995)", "2001: X (1968)", "A (B) (1999)", "A (995)", "X", "A (95)", "A (1995) ", "Über (1985/I)",
              "Q (2001)", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r[0] for r in df.select(C.release_year(F.col("title"))).collect()]
    assert got == [1995, 1968, 1999, 995, None, None, None, None, 2001, None]


def test_nearest_sunday_halfway_goes_later(spark):
    times = [_utc(2024, 1, 10, 11, 59, 59), _utc(2024, 1, 10, 12, 0, 0), _utc(2024, 1, 7), -1]
    df = spark.createDataFrame([(t,) for t in times], "s bigint")
    got = [r[0] for r in df.select(C.nearest_sunday("s")).collect()]
    assert got == [_utc(2024, 1, 7), _utc(2024, 1, 14), _utc(2024, 1, 7), _utc(1970, 1, 4)]


def test_nearest_month_start(spark):
    times = [_utc(2024, 1, 16, 11, 59, 59), _utc(2024, 1, 16, 12, 0, 0), _utc(2024, 2, 15, 12), _utc(2023, 12, 31)]
    df = spark.createDataFrame([(t,) for t in times], "s bigint")
    got = [r[0] for r in df.select(C.nearest_month_start("s")).collect()]
    assert got == [_utc(2024, 1, 1), _utc(2024, 2, 1), _utc(2024, 3, 1), _utc(2024, 1, 1)]


def test_time_bin_edges(spark):
    days = [-4.0, 0.0, 10.0, 10.001, 90.0, 90.001, 500.0, None]
    df = spark.createDataFrame([(d,) for d in days], "d double")
    got = [r[0] for r in df.select(C.time_bin(F.col("d"), 10)).collect()]
    assert got == [1, 1, 1, 2, 9, 10, 10, None]


def test_drift_zero_and_exponent_zero(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (-9.0,)], "x double")
    got = [r[0] for r in df.select(C.user_drift(F.col("x"), -0.01, 0.5)).collect()]
    assert got[0] == 0.0 and abs(got[1] + 0.02) < 1e-15 and abs(got[2] - 0.03) < 1e-15
    got0 = [r[0] for r in df.select(C.user_drift(F.col("x"), 2.0, 0.0)).collect()]
    assert got0 == [0.0, 2.0, -2.0]


def test_genre_tokens(spark):
    rows = [("Noir|War",), ("War | Anti-War |",), ("(none)",), ("",), ("noir|Noir|Noir",), ("Period Piece",), (None,)]
    df = spark.createDataFrame(rows, "g string")
    got = [r[0] for r in df.select(C.genre_tokens(F.col("g"))).collect()]
    assert got == [["Noir", "War"], ["War", "Anti-War"], ["(none)"], [], ["noir", "Noir"], ["Period Piece"], None]


def test_rating_validity_and_reason(spark):
    rows = [(4.0, 1), (0.5, 1), (4.25, 1), (0.0, 1), (5.5, 1), (None, 1), (3.0, None), (None, None), (float("nan"), 1)]
    df = spark.createDataFrame(rows, "rating double, epoch_s bigint")
    got = [(r[0], r[1]) for r in df.select(C.rating_is_valid(), C.rating_reject_reason()).collect()]
    assert got == [
        (True, None), (True, None), (False, "off_scale_rating"), (False, "off_scale_rating"),
        (False, "off_scale_rating"), (False, "null_rating"), (False, "null_time"), (False, "null_rating"),
        (False, "off_scale_rating"),
    ]


def test_split_hash_text(spark):
    import hashlib

    df = spark.createDataFrame([(12, -3)], "u bigint, i bigint")
    got = df.select(C.split_hash(1978, "u", "i")).first()[0]
    assert got == hashlib.md5(b"1978:12:-3").hexdigest()
