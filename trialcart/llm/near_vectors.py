"""Near-duplicate embeddings by descent in a neighbour graph.

Each vector keeps a short list of its nearest neighbours so far, and another of
those outside its group, so that a dense group does not hide what it is linked
to.  Lists start from vectors that lie close in several random orders, and
improve by comparing the neighbours of a vector with one another.  Links come
from all compared pairs, not only from the lists.  New random orders, of all
vectors and of a few from each group, audit the result, and rounds go on until
they join hardly any groups.  Links are counted in whole groups at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialcart.llm.common import materialise
from trialcart.llm.graph import connected_components
from trialcart.llm.vectors import runs, stack, unit, usable

NEIGHBOURS = 12
ORDERS = 12
WINDOW_ROWS = 256
EXPLORE = 0.5
BLOCK_ROWS = 2048
REPRESENTATIVES = 16
PAIRS = "a long, b long, cosine double"
POINTS = "id long, group long, embedding array<double>"


def _forest(linked: np.ndarray) -> np.ndarray:
    """Pairs ``(i, j)`` of links that hold together what the symmetric matrix ``linked`` does."""
    unseen, pairs = linked.any(axis=1), []
    while unseen.any():
        reached = [int(unseen.argmax())]
        unseen[reached[0]] = False
        for i in reached:  # grows while it is read
            new = np.flatnonzero(linked[i] & unseen).tolist()
            unseen[new] = False
            pairs += [(i, j) for j in new]
            reached += new
    return np.array(pairs, np.int64).reshape(-1, 2)


def _best(run: pd.DataFrame, least: float) -> pd.DataFrame:
    """The nearest others of each row, and the nearest of other groups, that reach ``EXPLORE``.

    All links of cosine >= ``least`` among the rows count, however many a row has:
    those that hold the rows together are returned too.
    """
    ids, groups, rows = run["id"].to_numpy(), run["group"].to_numpy(), stack(run["embedding"])
    near = rows @ rows.T
    np.fill_diagonal(near, -2)
    i, j = _forest(near >= least).T
    found = [(i, j)]
    count = min(NEIGHBOURS, len(ids) - 1)
    same = groups[:, None] == groups[None]
    for cosine in [near, np.where(same, -2, near)][:1 + (same.sum() > len(ids))] if count else []:
        top = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        i, k = np.nonzero(np.take_along_axis(cosine, top, axis=1) >= EXPLORE)
        found.append((i, top[i, k]))
    i, j = np.concatenate(found, axis=1)
    return pd.DataFrame({"a": ids[i], "b": ids[j], "cosine": near[i, j]})


def _ordered_neighbours(points: DataFrame, seed: int, orders: int, least: float) -> DataFrame:
    """Neighbours among rows that stand together when sorted by signs of random projections."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = stack(batch["embedding"])
            for order in range(orders):
                planes = np.random.default_rng([seed, order]).standard_normal((rows.shape[1], 32))
                code = ((rows @ planes) > 0) @ (1 << np.arange(31, -1, -1, dtype=np.int64))
                yield batch.assign(order=order, code=code)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(batches, ["order"], WINDOW_ROWS):
            yield _best(run, least)

    keyed = points.mapInPandas(keys, f"{POINTS}, order int, code long")
    return (keyed.repartitionByRange("order", "code", F.xxhash64("id")).sortWithinPartitions("order", "code", F.xxhash64("id"))
            .mapInPandas(compare, PAIRS))


def _shortened(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The nearest ``NEIGHBOURS`` of each vector in its group and as many outside; ties fall by hash, so that no vector is in every list."""
    order = Window.partitionBy("a", "apart").orderBy(F.desc("cosine"), F.xxhash64("a", "b"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    left, right = points.select(F.col("id").alias("a"), F.col("group").alias("_a")), points.select(F.col("id").alias("b"), F.col("group").alias("_b"))
    return (both.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).join(left, "a").join(right, "b")
            .withColumn("apart", F.col("_a") != F.col("_b")).withColumn("_n", F.row_number().over(order))
            .filter(F.col("_n") <= NEIGHBOURS).select("a", "b", "cosine"))


def _joined_neighbours(graph: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """Compares the neighbours of each vector with one another."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(batches, ["a"], WINDOW_ROWS):
            yield _best(run, least)

    both = graph.select("a", "b").unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    return (both.join(points, both["b"] == points["id"]).select("a", "id", "group", "embedding")
            .repartition("a").sortWithinPartitions("a").mapInPandas(compare, PAIRS))


def _links(pairs: DataFrame, least: float) -> DataFrame:
    return pairs.filter(F.col("cosine") >= least).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _grouped(points: DataFrame, links: DataFrame) -> DataFrame:
    """``points`` with the ``group`` that ``links`` put each in."""
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    return materialise(points.select("id", "embedding").join(groups, "id", "left")
                       .select("id", F.coalesce("component", "id").alias("group"), "embedding"), "grouped")


def _representatives(points: DataFrame, seed: int) -> DataFrame:
    """About ``REPRESENTATIVES`` vectors of each group, others for each seed, so that no group fills a window."""
    sizes = points.groupBy("group").agg(F.count(F.lit(1)).alias("_size"))
    return (points.join(sizes, "group").filter(F.pmod(F.xxhash64("id", F.lit(seed)), F.col("_size")) < REPRESENTATIVES)
            .select("id", "group", "embedding"))


def neighbour_links(points: DataFrame, least: float, recall: float = 0.999) -> DataFrame:
    """Links ``(a, b)`` that hold the groups of vectors with cosine >= ``least`` together.

    Rounds go on until new orders join hardly any groups: at most ``1 - recall``
    of the joins that are known.  Each further round has joined some, so they end.
    """
    points = points.select("id", F.col("id").alias("group"), "embedding")
    pairs = materialise(_ordered_neighbours(points, 0, ORDERS, least), "pairs")
    links, number = materialise(_links(pairs, least), "links"), 0
    graph = materialise(_shortened(pairs, points), "graph")
    while True:
        number += 1
        points = _grouped(points, links)
        pairs = materialise(_joined_neighbours(graph, points, least), "pairs")
        links = materialise(links.unionByName(_links(pairs, least)).distinct(), "links")
        points = _grouped(points, links)
        fresh = materialise(_ordered_neighbours(points, 2 * number, ORDERS, least).unionByName(
            _ordered_neighbours(_representatives(points, number), 2 * number + 1, ORDERS, least)), "audit")
        # A link inside a known group is no miss: what counts is which vectors hang together.
        asked = materialise(_links(fresh, least), "asked")
        left, right = points.select(F.col("id").alias("a"), F.col("group").alias("_a")), points.select(F.col("id").alias("b"), F.col("group").alias("_b"))
        missed = (asked.join(left, "a").join(right, "b").filter("_a != _b")
                  .select(F.least("_a", "_b"), F.greatest("_a", "_b")).distinct().count())
        links = materialise(links.unionByName(asked).distinct(), "links")
        if missed <= (1 - recall) * points.filter(F.col("id") != F.col("group")).count():
            return links
        graph = materialise(_shortened(graph.unionByName(pairs).unionByName(fresh), points), "graph")


def _count_links(members: DataFrame, least: float) -> DataFrame:
    """``(id, n)``: the copies of other vectors in the group of each that reach ``least``.

    Groups are cut into blocks, and each pair of blocks is compared by one call;
    only counts leave it.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = (members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    asking = dealt.select("group", F.col("own").alias("i"), F.col("other").alias("j"), F.lit(True).alias("asks"), "id", "copies", "embedding")
    asked = dealt.select("group", F.col("other").alias("i"), F.col("own").alias("j"), F.lit(False).alias("asks"), "id", "copies", "embedding")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in runs(batches, ["group", "i", "j"]):
            asks = run["asks"].to_numpy()
            ids, copies, rows = run["id"].to_numpy(), run["copies"].to_numpy(), unit(stack(run["embedding"]))
            for at in range(0, int(asks.sum()), 512):
                own = np.flatnonzero(asks)[at:at + 512]
                near = (rows[own] @ rows[~asks].T >= least) & (ids[own][:, None] != ids[~asks][None])
                yield pd.DataFrame({"id": ids[own], "n": near @ copies[~asks]})

    return (asking.unionByName(asked).repartition("group", "i", "j").sortWithinPartitions("group", "i", "j")
            .mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each row of ``vectors(vec_id, embedding)``.

    Two vectors are linked when their cosine is ``least`` or more.  Equal vectors
    are searched for once and counted as often as they occur.  Vectors that
    ``usable`` leaves out link with nothing and are kept.  Of each component the
    vector of the smallest ``vec_id`` is kept.
    """
    sound = materialise(usable(vectors), "vectors")
    alike = sound.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(embedding=list(unit(stack(batch["embedding"])))) if len(batch) else batch

    distinct = materialise(alike.select("id", "copies", "embedding"), "distinct")
    points = materialise(distinct.select("id", "embedding").mapInPandas(scale, "id long, embedding array<double>"), "points")
    groups = materialise(connected_components(neighbour_links(points, least)), "groups")
    members = distinct.join(groups, distinct["id"] == groups["node"]).select(F.col("component").alias("group"), "id", "copies", "embedding")
    counts = _count_links(members, least)
    found = (distinct.join(groups, distinct["id"] == groups["node"], "left").join(counts, "id", "left")
             .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    linked = sound.join(found, "embedding").select("vec_id", "n_links", "component_id")
    apart = vectors.select("vec_id").exceptAll(sound.select("vec_id")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(apart).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
