"""Approximate nearest neighbours by multi-index hashing.

Vectors get binary codes from a learned rotation.  The code is split into
substrings, and rows are looked up by each of them.  Codes within a Hamming
radius r must agree with the query in some substring up to a radius of about r
divided by the number of substrings, so probing these buckets finds all of them;
they are then ranked by their original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialcart.llm.common import materialise
from trialcart.llm.vectors import stack, usable

CODE_BITS = 128
SUBSTRINGS = CODE_BITS // 16
TRAINING_ROWS = 4096
ROW_BLOCK = 16384
QUERY_BLOCK = 2048


@dataclass(frozen=True)
class Coder:
    """Binary codes whose Hamming distance follows the inner product, and the radius to search."""

    mean: np.ndarray
    turns: np.ndarray
    longest: float
    radius: int

    def codes(self, rows: np.ndarray, query: bool = False) -> np.ndarray:
        """Codes as 16-bit substrings.  Rows get one more component that makes all equally long,
        so that the largest inner product is the smallest angle."""
        rest = np.zeros(len(rows)) if query else np.sqrt(np.maximum(self.longest ** 2 - (rows ** 2).sum(axis=1), 0))
        bits = (np.column_stack([rows, rest]) - (0 if query else self.mean)) @ self.turns > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def learn(sample: np.ndarray, longest: float, neighbours: int = 20, recall: float = 0.97, seed: int = 5) -> Coder:
    """Rotations that bring a bounded sample close to its own signs, and the radius that holds the
    share ``recall`` of true neighbours within the sample.  In more rows true neighbours are
    nearer, so the radius is on the safe side."""
    draw = np.random.default_rng(seed)
    full = np.column_stack([sample, np.sqrt(np.maximum(longest ** 2 - (sample ** 2).sum(axis=1), 0))])
    mean, width, turns = full.mean(axis=0), full.shape[1], []
    while sum(t.shape[1] for t in turns) < CODE_BITS:
        turn = np.linalg.qr(draw.standard_normal((width, width)))[0]
        for _ in range(10):
            u, _, v = np.linalg.svd(np.sign((full - mean) @ turn).T @ (full - mean))
            turn = (u @ v).T
        turns.append(turn)
    coder = Coder(mean, np.column_stack(turns)[:, :CODE_BITS], longest, CODE_BITS)
    asked = sample[:256]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    true = np.argsort(-scores, axis=1)[:, :min(neighbours, len(sample) - 1)]
    apart = _distance(coder.codes(asked, True)[:, None], coder.codes(sample)[true])
    return Coder(mean, coder.turns, longest, int(np.quantile(apart, recall)) if apart.size else CODE_BITS)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int32)


class Index:
    """Rows by each substring of their code."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.buckets = [np.unique(codes[:, part], return_inverse=True) for part in range(SUBSTRINGS)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code is within ``radius`` of ``code``."""
        each, more = divmod(radius, SUBSTRINGS)
        hit = np.zeros(len(self.codes), bool)
        for part, (values, place) in enumerate(self.buckets):
            near = np.bitwise_count(values ^ code[part]) <= (each if part <= more else each - 1)
            hit |= near[place]
        rows = np.flatnonzero(hit)
        return rows[_distance(self.codes[rows], code) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the rows of largest inner product for each query.

    Both tables have ``(vec_id, embedding)``; a query never finds its own ``vec_id``.  Ties go to the
    smaller ``vec_id``.  Vectors that ``usable`` leaves out take no part, nor do
    queries of another length.  Where the radius holds too few rows it is enlarged, so a query has
    fewer than ``neighbours`` only when there are no more rows.  Rows and queries meet in
    blocks of bounded size.
    """
    rows = materialise(usable(vectors), "rows")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest"), F.max(F.size("embedding")).alias("width")).first()
    asked = materialise(usable(queries).filter(F.size("embedding") == (facts["width"] or 0)).distinct(), "queries")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).toPandas()
    coder = learn(stack(sample["embedding"]), facts["longest"], neighbours) if len(sample) > 1 else None
    row_blocks, query_blocks = -(-max(facts["n"], 1) // ROW_BLOCK), -(-max(asked.count(), 1) // QUERY_BLOCK)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            ids, points, sought = right["vec_id"].to_numpy(), stack(right["embedding"]), stack(left["embedding"])
            if coder:
                index = Index(coder.codes(points))
                codes = coder.codes(sought, True)
            for at, (query, vector) in enumerate(zip(left["vec_id"], sought)):
                radius, near = (coder.radius, None) if coder else (CODE_BITS, np.arange(len(ids)))
                while near is None or len(near) <= neighbours and radius < CODE_BITS:
                    radius = radius if near is None else min(CODE_BITS, radius + SUBSTRINGS)
                    near = index.within(codes[at], radius)
                near = near[ids[near] != query]
                scores = points[near] @ vector
                best = np.lexsort((ids[near], -scores))[:neighbours]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = (dealt(asked, "q", query_blocks, "r", row_blocks).groupBy("q", "r")
             .cogroup(dealt(rows, "r", row_blocks, "q", query_blocks).groupBy("q", "r"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
