"""Column functions against Python's own string methods and hand-made rows."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from trackreel.functions import text


def all_names(root):
    values = set()
    for folder in ["odd", "sf0.01"]:
        for table, cols in [("tracks", ["track_name", "artist", "album"]), ("people", ["primaryName"]),
                            ("titles", ["primaryTitle", "originalTitle", "genres", "titleType"])]:
            t = pq.read_table(f"{root}/{folder}/{table}.parquet", columns=cols)
            for c in cols:
                values.update(v for v in t.column(c).to_pylist() if v is not None)
    return sorted(values)


def test_clean_text_and_key_match_python_on_every_value(spark):
    from conftest import data_root

    values = all_names(data_root())
    # Made-up edge cases: sharp s, digraphs, final sigma, circled and modifier letters.
    values += ["ß straße", "ǆemal", "ΟΔΟΣ σοφοκλεους", "ʰello", "ⓐbc", "  tabbed\t", "a$ap rocky", "don't", ""]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", text.clean_text("s").alias("c"), text.match_key(text.clean_text("s")).alias("k")).collect()
    for r in rows:
        assert r.c == r.s.strip().title(), r.s
        assert r.k == re.sub(r"[^a-zA-Z0-9 ]", "", r.s.strip().title()).strip().lower(), r.s


@pytest.mark.parametrize(
    "raw, number",
    [("1990", 1990.0), ("1990.0", 1990.0), ("-1", -1.0), ("7,5", None), ("NaN", None), ("", None),
     ("TBD", None), ("20O4", None), ("1h 30m", None), (" 12", None), ("1e3", None), (None, None)],
)
def test_parse_number(spark, raw, number):
    got = spark.createDataFrame([(raw,)], "s string").select(text.parse_number("s")).first()[0]
    assert got == number


@pytest.mark.parametrize(
    "raw, precision, day",
    [("2019", "year", dt.date(2019, 1, 1)), ("2019-07", "month", dt.date(2019, 7, 1)),
     ("2019-07-04", "day", dt.date(2019, 7, 4)), ("0000", None, None), ("2019-13", None, None),
     ("2019-13-45", None, None), ("2019-02-30", None, None), ("04/07/2019", None, None),
     ("unknown", None, None), (" 2019", None, None), ("0000-01-01", None, None)],
)
def test_release_dates(spark, raw, precision, day):
    r = spark.createDataFrame([(raw,)], "s string").select(
        text.release_precision("s").alias("p"), text.release_day("s").alias("d")
    ).first()
    assert (r.p, r.d) == (precision, day)


@pytest.mark.parametrize("raw, flag", [("0", False), ("1", True), ("2", True), ("0.5", False), ("x", None),
                                       ("yes", None), ("", None), (None, None)])
def test_to_flag(spark, raw, flag):
    assert spark.createDataFrame([(raw,)], "s string").select(text.to_flag("s")).first()[0] == flag


def test_rounded_mean_is_exact_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 7.1), ("a", 7.15), ("b", 6.99), ("b", 7.002), ("c", 1.005)], "g string, v double")
    got = {r.g: (r.m, r.r) for r in df.groupBy("g").agg(
        text.exact_mean("v").alias("m"), text.rounded_mean("v").alias("r")).collect()}
    assert got["a"][1] == 7.13  # 7.125 rounds up
    assert float(got["b"][0]) < 7 and got["b"][1] == 7.0  # 6.996 stays below the threshold
    assert got["c"][1] == 1.01
