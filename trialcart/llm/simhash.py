"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits``.  The links are found by a generalised pigeonhole search:
the bits are grouped into parts, every part gets a threshold of its own, and
the thresholds are chosen so that any two fingerprints within the distance
agree in at least one part up to that part's threshold.  Only fingerprints that
meet in such a part are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialcart.llm.common import materialise
from trialcart.llm.graph import connected_components

BITS = 64
HASH_SEED = 42
SAMPLE_FINGERPRINTS = 4096
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of one text as a signed 64-bit number.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text of fewer than ``shingle`` words is one shingle; a text
    without words, or a null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[:-shingle] + 1).tolist()]
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(octets), 255):  # sums of 255 bits fit one byte, which is much faster
        counts += np.add.reduce(np.unpackbits(octets[at:at + 255], axis=1, bitorder="little"), axis=0, dtype=np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    """``fingerprint`` over a text column."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")
    return of(text)


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal 64 bit positions into ``parts`` groups of correlated bits.

    ``bits`` is a (fingerprints, 64) sample.  Bits that move together carry
    little information twice, so they share a part and leave the other parts
    more selective.
    """
    spread = bits.astype(float) - bits.mean(axis=0)
    norm = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(spread.T @ spread) / np.outer(norm, norm)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = (BITS * (k + 1)) // parts - (BITS * k) // parts
        rest = sorted(left)
        group = [max(rest, key=lambda b: alike[b, rest].sum())]
        left.remove(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b: alike[b, group].sum())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: np.ndarray, total: int) -> tuple[float, list[int]]:
    """Thresholds of least cost, ``costs[part, threshold + 1]``, that sum to ``total``.

    -1 leaves a part out.  Solved part by part, keeping the cheapest way to
    reach each partial sum.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for have, (cost, chosen) in best.items():
            for threshold, extra in enumerate(row, start=-1):
                key, value = have + threshold, cost + float(extra)
                if key not in new or value < new[key][0]:
                    new[key] = (value, [*chosen, threshold])
        best = new
    return best[total]


def plan_parts(sample: np.ndarray, rows: int, max_bits: int) -> list[tuple[int, int, list[int]]]:
    """``(part, threshold, bit positions)`` of the cheapest search of ``rows`` fingerprints.

    The candidates of a part at a threshold are estimated from the share of
    sample pairs that agree there, floored by what independent bits would
    give; each probe costs as much as a candidate.  Any two values within
    ``max_bits`` are within the threshold of some part because the thresholds
    sum to ``max_bits - parts + 1``.
    """
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    options = []
    for parts in range(1, max_bits + 2):
        groups = group_bits(bits, parts)
        top = min(max_bits, 3)
        costs = np.full((parts, top + 2), np.inf)
        costs[:, 0] = 0
        for k, group in enumerate(groups):
            own = bits[:, group].astype(np.float32)
            apart = own @ (1 - own).T
            apart += apart.T
            near = apart[np.triu_indices(len(own), 1)]
            ball = 0
            for threshold in range(top + 1):
                ball += len(list(combinations(range(len(group)), threshold)))
                share = max(float((near <= threshold).mean()) if len(near) else 0.0, ball / 2.0 ** len(group))
                costs[k, threshold + 1] = rows * float(ball) + share * rows * rows / 2
        if parts * top >= max_bits - parts + 1:
            cost, thresholds = allocate(costs, max_bits - parts + 1)
            options.append((cost, [(k, t, g) for k, (t, g) in enumerate(zip(thresholds, groups)) if t >= 0]))
    return min(options, key=lambda x: x[0])[1]


def _signed(positions) -> int:
    value = sum(1 << int(p) for p in positions)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of the distinct ``prints(fingerprint)`` within ``max_bits``.

    Thresholds and parts are fitted on a bounded sample of fingerprints; they
    change only the cost, never the result.
    """
    rows = prints.count()
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_FINGERPRINTS).collect()],
                      np.int64)
    if rows < 2:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    held, probes = [], []
    for part, threshold, group in plan_parts(sample, rows, max_bits):
        masked = F.col("fingerprint").bitwiseAND(F.lit(_signed(group)))
        flips = [_signed(c) for n in range(threshold + 1) for c in combinations(group, n)]
        held.append(F.struct(F.lit(part).alias("part"), masked.alias("value")))
        probes.append(F.array(*(F.struct(F.lit(part).alias("part"), masked.bitwiseXOR(F.lit(x)).alias("value"))
                                for x in flips)))
    index = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*held)).alias("k")).select("b", "k.*")
    asked = prints.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*probes)).alias("k")).select("a", "k.*")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return (asked.hint("merge").join(index, (asked["part"] == index["part"]) & (asked["value"] == index["value"]) & near)
            .select("a", "b").distinct())


def _fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    return materialise(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                   fingerprint_column(F.col("text"), shingle).alias("fingerprint")), "fingerprints")


def _roots(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, first_id, root)``: the smallest ``doc_id`` of each fingerprint, and what names its group."""
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    return (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
            .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    Equal fingerprints count once in the search, so copies cost nothing.
    Texts without words share fingerprint 0 and are linked like any others.
    Repeated rows return repeated rows; a null ``doc_id`` is never a
    ``component_id`` unless its whole group has none.
    """
    prints = _fingerprints(docs, shingle)
    named = _roots(prints, max_bits)
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest ``doc_id``, null last.

    A document is known by its ``doc_id`` and text, so different texts without a
    ``doc_id``, or with the same one, each stay if they are in groups of their own.
    """
    prints = _fingerprints(docs, shingle)
    texts = prints.groupBy("fingerprint", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "rows"))
    kept = materialise(texts.join(_roots(prints, max_bits), "fingerprint").groupBy("root").agg(first.alias("k"))
                       .select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash"), F.col("k.rows").alias("_rows")), "kept")
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))

    def those(chosen: DataFrame) -> DataFrame:
        return hashed.join(chosen, (F.col("_text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")

    again = materialise(kept.filter("_rows > 1"), "repeated")
    return those(kept.filter("_rows = 1")).unionByName(those(again).dropDuplicates(["doc_id", "_text_hash"])).drop("_text_hash")
