"""The operators of this subpackage over the stored tables, ``job(spark, root)``.

Each job runs one operator over its whole table and returns a short digest of
what it found: counts, spans as text and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm import (alignment, bpe, divergence, extraction, mixing, near_vectors, nearest, pii, secrets, simhash,
                           toxicity, urls)
from trialcart.llm.common import materialise
from trialcart.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def ranks_path() -> str:
    """The rank file of the 50k byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end``, joined by commas, of spans in order."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings with cosine 0.9 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    rows = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest.nearest(rows, rows.filter("vec_id % 20 = 0"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document; words that reveal an entity have the kind ``term``."""
    found = pii.protect(_table(spark, root, "documents"))
    kinds = (*pii.PATTERNS, "term")
    plain = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["kind"].alias("kind"), e["end"].alias("end")))
    terms = F.transform("terms", lambda t: F.struct(t["start"].alias("start"), F.lit(len(kinds) - 1).alias("kind"),
                                                    t["end"].alias("end")))
    return found.select("doc_id", *(_count(F.col("entities"), i).alias(f"n_{k}") for i, k in enumerate(pii.PATTERNS)),
                        F.sha2(_written(plain, kinds), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat(plain, terms)), kinds).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    sizes = mixing.measured(_table(spark, root, "documents").select("doc_id", "source", "text")).drop("text")
    return mixing.mix_sized(materialise(sizes, "sizes")).select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked."""
    judged = urls.judge_urls(_table(spark, root, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document; those found by guess cost have the kind ``guess``."""
    found = secrets.scan_documents(_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select("doc_id", *(_count(F.col("secrets"), i).alias(f"n_{k}") for i, k in enumerate(secrets.KINDS[:3])),
                        F.sha2(_written(base, secrets.KINDS), 256).alias("base_sha256"),
                        _written(F.col("secrets"), secrets.KINDS).alias("spans"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count, id checksum and round-trip checksum of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, ranks_path())


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return toxicity.score_documents(docs, _table(spark, root, "labels")).drop("text")


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_documents(_table(spark, root, "documents").select("doc_id", "text"),
                                     os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(_table(spark, root, "documents").select("text", "lang", "source"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.extract_pages(_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
