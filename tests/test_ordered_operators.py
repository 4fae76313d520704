"""Order-dependent operators equal their sequential definitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from trialcart.operators.ordering import bucketed_row_number, bucketed_running_sum


def reserve_reference(stock, lines):
    remaining = dict(stock)
    out = {}
    for key, item, q in sorted(lines, key=lambda x: x[0]):
        r = remaining.get(item)
        ok = r is not None and q is not None and r >= q
        if ok:
            remaining[item] = r - q
        out[key] = (ok, remaining.get(item))
    return out


def test_bucketed_rank_and_sum_equal_plain_windows(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "hot", "hot", "hot"]), rnd.randint(0, 5000), i, rnd.randint(-3, 9))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v int")
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = {(r.id): (r.n, r.s) for r in df.select(
        "id", F.row_number().over(w).alias("n"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s")).collect()}
    ranked = bucketed_row_number(df, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / 100), "n")
    summed = bucketed_running_sum(ranked, ["k"], [F.col("t"), F.col("id")], F.floor(F.col("t") / 100),
                                  F.col("v"), "s")
    got = {r.id: (r.n, r.s) for r in summed.collect()}
    assert got == plain
    glob = bucketed_row_number(df, [], [F.col("t").desc(), F.col("id")], -F.floor(F.col("t") / 64), "g")
    want = {r.id: r.g for r in df.select("id", F.row_number().over(Window.orderBy(F.col("t").desc(), "id")).alias("g")).collect()}
    assert {r.id: r.g for r in glob.collect()} == want


def settle_reference(rows, shops):
    accepted_t, accepted_x, out = set(), set(), {}
    for rid, seq, t, x, company, kept in sorted(rows, key=lambda r: r[1]):
        if not kept:
            out[rid] = True
            continue
        ok = company in shops and t not in accepted_t and (x is None or x not in accepted_x)
        if ok:
            if t is not None:
                accepted_t.add(t)
            if x is not None:
                accepted_x.add(x)
        out[rid] = ok
    return out
