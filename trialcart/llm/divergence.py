"""How far the sources of each language differ in the words they use.

Every source is compared with every other one of its language over the whole
vocabulary.  The work is a cube: two axes are blocks of sources, the third is
blocks of terms.  A task owns one cell, gets the counts of its sources for its
terms, and returns a part of each distance; the parts are added up along the
term axis.  No task holds a whole vocabulary or all sources.

Shares are whole numbers of billionths and distances are sums of whole numbers,
so results do not depend on the order of the work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialcart.llm.common import materialise

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SOURCES_IN_BLOCK = 32
TERMS_IN_BLOCK = 4096
# Counts held in a task before they are passed on.
MOST_HELD = 200_000
# Letters A-Z become small, other ASCII characters separate terms; bytes of other characters stay.
_FOLD = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 0x20 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)``: occurrences of each term and the documents that hold it.

    Nulls in ``text``, ``lang`` and ``source`` count as empty.  Each group has a row without a term too.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}

        def rows() -> pa.RecordBatch:
            found = [(*key, term, n, in_docs[term]) for key, (times, in_docs) in held.items() for term, n in times.items()]
            found += [(*key, None, 0, 0) for key in held]
            kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
            return pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.string()), *columns[3:]],
                                              names=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                terms = text.translate(_FOLD).split()
                times, in_docs = held.setdefault((lang, source), (Counter(), Counter()))
                times.update(terms)
                in_docs.update(set(terms))
                if len(terms) > MOST_HELD:
                    yield rows()
                    held.clear()
            if sum(len(times) for times, _ in held.values()) > MOST_HELD:
                yield rows()
                held.clear()
        if held:
            yield rows()

    named = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (named.mapInArrow(count, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def _share(count: str, total: str) -> Column:
    """Billionths of all words, smoothed and never 0; exact for any count."""
    return F.expr(f"1 + CAST(CAST(1000000000 AS DECIMAL(19, 0)) * ({count} + 2) div ({total}) AS BIGINT)")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``_share`` for arrays: a long division by thousands, which stays within 64 bits up to 9e15 words."""
    result, rest = np.zeros(np.broadcast(counts, totals).shape, dtype=np.int64), counts + 2
    for _ in range(3):
        rest = rest * 1000
        result = result * 1000 + rest // totals
        rest = rest % totals
    return result + 1


def _cell(slices: pd.DataFrame) -> pd.DataFrame:
    """Parts of the distances between the sources of two blocks over one block of terms."""
    lang, i, j, _ = slices[["lang", "i", "j", "block"]].iloc[0]
    counts = np.zeros((len(slices), int(slices["n_terms"].iloc[0])), dtype=np.int64)
    for row, (places, times) in enumerate(zip(slices["places"], slices["times"])):
        if places is not None:
            counts[row, places] = times
    p = shares(counts, slices["total"].to_numpy()[:, None])
    place, own = slices["place"].to_numpy(), slices["own"].to_numpy()
    left, right = (np.flatnonzero(own == side) for side in (i, j))
    found = [np.zeros((3, 0), dtype=np.int64)]
    for row in left:
        others = right[place[right] > place[row]]
        gap, both = p[others] - p[row], p[others] + p[row]
        found.append(np.stack([np.full(len(others), place[row]), place[others], (gap * gap // both).sum(axis=1)]))
    a, b, part = np.concatenate(found, axis=1)
    return pd.DataFrame({"lang": lang, "a": a, "b": b, "part": part})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How the sources of each language differ: ``(lang, source, part, item, value, rank)``.

    Rows with the part ``pair`` give the distance to each other source; those with
    ``term`` the ``top`` terms that a source uses more than its language does.  Only
    terms in ``least_documents`` documents of the language count.  ``docs`` needs
    ``text``, ``lang`` and ``source``, nulls being empty; other columns are left aside.  An empty
    table gives an empty result, and sources of a language without such terms have distance 0.
    """
    counts = materialise(term_counts(docs), "term_counts")
    terms = counts.filter("term IS NOT NULL")
    kept = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("d")).filter(
        F.col("d") >= least_documents).drop("d")
    langs = materialise(counts.select("lang").distinct().join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("all_n")), "lang", "left")
        .na.fill(0).withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("v") / TERMS_IN_BLOCK))), "languages")
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    vocabulary = materialise(kept.join(langs, "lang").withColumn("block", F.expr("pmod(xxhash64(term), blocks)"))
                             .select("lang", "term", "lang_n", "block", (F.row_number().over(in_block) - 1).alias("at")), "vocabulary")
    used = materialise(terms.drop("documents").join(vocabulary, ["lang", "term"]), "used")

    # Sources by name, so that their places sort like their names.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = materialise(counts.filter("term IS NULL").select("lang", "source", place.alias("place"))
                          .join(totals, ["lang", "source"], "left").join(langs.select("lang", "v"), "lang")
                          .selectExpr("lang", "source", "place", "coalesce(n, 0) + 2 * v AS total"), "sources")

    sizes = vocabulary.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("n_terms"))
    blocks = (langs.select("lang", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
              .join(sizes, ["lang", "block"], "left").na.fill(0))
    packed = used.groupBy("lang", "source", "block").agg(F.collect_list(F.struct("at", "n")).alias("cells"))
    group_blocks = sources.groupBy("lang").agg((F.expr(f"max(place) div {SOURCES_IN_BLOCK}")).alias("last"))
    slices = (sources.join(blocks, "lang").join(packed, ["lang", "source", "block"], "left").join(group_blocks, "lang")
              .withColumn("own", F.expr(f"place div {SOURCES_IN_BLOCK}"))
              .withColumn("other", F.explode(F.expr("sequence(0L, last)")))
              .select("lang", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "block", "own", "place", "total", "n_terms",
                      F.col("cells.at").alias("places"), F.col("cells.n").alias("times")))
    parts = slices.groupBy("lang", "i", "j", "block").applyInPandas(_cell, "lang string, a long, b long, part long")
    distances = parts.groupBy("lang", "a", "b").agg(F.sum("part").alias("value"))
    both = distances.select("lang", "value", F.explode(F.array(
        F.struct(F.col("a").alias("place"), F.col("b").alias("other")), F.struct(F.col("b").alias("place"), F.col("a").alias("other")))).alias("p")
    ).select("lang", "value", "p.*")
    names = sources.select("lang", "place", "source")
    pairs = (both.join(names, ["lang", "place"]).join(names.selectExpr("lang", "place AS other", "source AS item"), ["lang", "other"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))

    compared = (used.join(sources.select("lang", "source", "total"), ["lang", "source"]).join(langs.select("lang", "v", "all_n"), "lang")
                .withColumn("p", _share("n", "total")).withColumn("q", _share("lang_n", "all_n + 2 * v")).filter("n > 0 AND p > q")
                .selectExpr("lang", "source", "'term' AS part", "term AS item", "(p - q) * (p - q) div (p + q) AS value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = compared.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT d, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 10),
langs AS (SELECT l.lang, count(k.term) AS v, coalesce(sum(k.n), 0) AS total
          FROM (SELECT DISTINCT lang FROM docs) l LEFT JOIN kept k USING (lang) GROUP BY l.lang),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT s.lang, s.source, coalesce(sum(u.n), 0) AS total
            FROM (SELECT DISTINCT lang, source FROM docs) s LEFT JOIN used u USING (lang, source) GROUP BY ALL),
p AS (SELECT s.lang, s.source, k.term, coalesce(u.n, 0) AS n,
             (1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 2) // (s.total + 2 * l.v)::HUGEINT)::HUGEINT AS p,
             (1 + 1000000000::HUGEINT * (k.n + 2) // (l.total + 2 * l.v)::HUGEINT)::HUGEINT AS q
      FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang)
      LEFT JOIN used u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term),
pairs AS (SELECT a.lang, a.source, b.source AS item, coalesce(f.value, 0) AS value
          FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
                     FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL) f
            ON f.lang = a.lang AND f.source = a.source AND f.item = b.source),
both_parts AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM both_parts QUALIFY part = 'pair' OR rank <= 10
"""
