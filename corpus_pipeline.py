"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``; the last returns each document as often as the mix takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.decontaminate import drop_leaks
from dockcast.llm.mixing import mix_sources
from dockcast.llm.ngram_join import drop_near_duplicates
from dockcast.llm.suffix_dedup import without_earlier_strings
from dockcast.llm.toxicity import drop_toxic, fit_toxicity
from dockcast.session import materialize


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that a model of the labelled ones calls toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With the first document of each group of near duplicates only."""
    return drop_near_duplicates(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the strings of 100 bytes that an earlier document or place has."""
    return without_earlier_strings(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target takes it."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_contaminated_documents),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a data folder after all stages; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
