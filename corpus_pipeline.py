"""Prepares the stored documents for training a language model, in stages.

Toxic documents go, one document of each near-duplicate group stays, personal
data is generalised, sources are mixed to their target weights, and the texts of
the mix are encoded.  Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialcart.llm import bpe, mixing, pii, simhash, toxicity
from trialcart.llm.common import materialise
from trialcart.llm.queries import ranks_path
from trialcart.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = toxicity.score_documents(docs, labels)
    return scored.filter("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def generalise_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind; ``n_chars`` follows."""
    return pii.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts of the mix in its order, repeated as often as it takes them."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long")).orderBy("slot")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix as token ids; ``slot`` gives their order."""
    return bpe.encode_texts(docs.select("slot", "doc_id", "source", "text"), ranks_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", generalise_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
