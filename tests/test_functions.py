"""Column expressions against direct computations."""

import hashlib
import hmac
import math
import random

from pyspark.sql import functions as F

from trialcart.functions import  money, text


def haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lng2 - lng1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371000.0 * math.asin(min(1.0, math.sqrt(a)))


def test_trigram_similarity(spark):
    rows = spark.createDataFrame([("word", "two words"), ("shirt", "shrit"), ("", ""), ("ab", None)],
                                 "a string, b string")
    out = rows.select(text.similarity(text.trigrams(F.col("a")), text.trigrams(F.col("b"))).alias("s"),
                      text.similar_enough(text.trigrams(F.col("a")), text.trigrams(F.col("b"))).alias("ok")
                      ).collect()
    assert abs(out[0].s - 4 / 11) < 1e-12 and out[0].ok
    assert abs(out[1].s - 0.2) < 1e-12 and out[1].ok
    assert out[2].s == 0.0 and not out[2].ok
    assert out[3].s == 0.0


def test_contains_pattern_wildcards_and_backslash(spark):
    rows = spark.createDataFrame([("Blue Shirt", "s%t"), ("Blue Shirt", "sh_rt"), ("a\\b", "a\\b"),
                                  ("ab", "a\\b"), (None, "x")], "t string, n string")
    got = [r.m for r in rows.select(text.contains_pattern(F.col("t"), F.col("n")).alias("m")).collect()]
    assert got == [True, True, True, False, False]


def test_money_parsing(spark):
    rows = spark.createDataFrame([(" 35.50 ",), ("N/A",), ("₹35",), ("",), (None,), ("40",), ("-3",)], "m string")
    got = [(r.v, r.b) for r in rows.select(money.parse_money(F.col("m")).alias("v"),
                                           money.is_bad_money(F.col("m")).alias("b")).collect()]
    assert got == [(35.5, 0), (None, 1), (None, 1), (None, 1), (None, 0), (40.0, 0), (-3.0, 0)]


def thin_reference(points, gap):
    if not points:
        return []
    kept = [points[0]]
    for p in points[1:]:
        if haversine(kept[-1][0], kept[-1][1], p[0], p[1]) >= gap:
            kept.append(p)
    if points[-1] != kept[-1]:
        kept.append(points[-1])
    return kept
