"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm import (decontaminate, divergence, fertility, minhash, mixing, ngram_join, quality_model, suffix_dedup, toxicity,
                          window_dedup)
from dockcast.session import materialize


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 words that stand in several places."""
    kept = window_dedup.remove_repeated_windows(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with the group of near duplicates that each belongs to."""
    groups = ngram_join.near_duplicate_groups(table(spark, sf_dir, "documents"))
    return groups.withColumnRenamed("component", "component_id")


def _fold(parts: int):
    """The part of a document: crc32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _judged(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure the model."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0))
    return _judged(toxicity.score_toxicity(docs, model), _fold(5) == 0)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to measure the model."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = quality_model.fit_quality(docs, labels.where(_fold(3) != 1))
    return _judged(quality_model.score_quality(docs, model), _fold(3) == 1)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources with weights 1, 2, 3 takes."""
    return mixing.plan_mix(table(spark, sf_dir, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the word rules and the tokenizer bands of their language."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    measured = materialize(fertility.measure_texts(table(spark, sf_dir, "documents"), vocabulary))
    judged = fertility.judge_texts(measured, fertility.language_bands(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *fertility.MEASURES, "band_failed")


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the strings of 100 bytes that start earlier in the corpus."""
    kept = suffix_dedup.remove_earlier_strings(table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"),
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with the benchmark items that they hold a passage of."""
    return decontaminate.find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents with their group of near duplicates by MinHash, and whether they stand for it."""
    return minhash.near_duplicates(table(spark, sf_dir, "documents")).withColumnRenamed("component", "component_id")


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms that set each apart."""
    return divergence.audit_sources(table(spark, sf_dir, "documents"))
