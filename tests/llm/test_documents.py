"""Classifiers, mixing, tokenizer rules, chats and URL lists on small made-up rows."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from dockcast.llm import chat_format, fertility, mixing, quality_model, toxicity, url_lists

DOCS = "doc_id bigint, text string, source string, score string"


def _labelled(spark, tmp_path, bad):
    """Made-up texts of which every third has the given words or marks."""
    rows = [(i, f"plain words number {i} about the weather" + (f" {bad} again" if i % 3 == 0 else ""), "s", "x") for i in range(300)]
    path = str(tmp_path / "labelled")
    spark.createDataFrame(rows + [(1000, None, None, None), (1001, "", None, None)], DOCS).write.parquet(path)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, label int")
    return spark.read.parquet(path), labels


def test_toxicity_learns_words_and_drops_documents(spark, tmp_path):
    docs, labels = _labelled(spark, tmp_path, "you idiot")
    model = toxicity.fit_toxicity(docs, labels, label="label")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert scores[1000] == scores[1001] < 0.5
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 202
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0), label="label")).agg(F.max("score")).first()[0] == 0.5


def test_fits_do_not_depend_on_the_order_of_rows(spark, tmp_path):
    docs, labels = _labelled(spark, tmp_path, "you idiot")
    dealt = docs.repartition(7, "text")
    assert toxicity.fit_toxicity(docs, labels, label="label") == toxicity.fit_toxicity(dealt, labels, label="label")
    assert (quality_model.fit_quality(docs, labels, label="label") == quality_model.fit_quality(dealt, labels, label="label")).all()


def test_quality_learns_marks(spark, tmp_path):
    docs, labels = _labelled(spark, tmp_path, "%%% !!")
    weights = quality_model.fit_quality(docs, labels.withColumn("label", 1 - F.col("label")), label="label")
    scores = {r.doc_id: r.score for r in quality_model.score_quality(docs, weights).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 != 0) for i in range(200, 300))


def test_targets_fill_small_sources_first(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 600), ("c", 390), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    # a is full at 30, the empty source at 0; b and c share 970 by 2 to 3.
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 30, "b": 388, "c": 582, None: 0}


def test_mix_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(i, "a b c", "big" if i % 10 else "small", None) for i in range(4000)], DOCS)
    planned = mixing.plan_mix(docs)
    rates = planned.groupBy("source").agg((F.sum(F.col("mix_size") * F.col("mix_copies")) / F.first("mix_target")).alias("r")).collect()
    assert all(abs(r.r - 1) < 0.05 for r in rates)
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == planned.agg(F.sum("mix_copies")).first()[0]
    assert mixed.exceptAll(mixing.mix_sources(docs)).count() == 0


def test_sources_of_few_uneven_documents_meet_their_targets(spark):
    # Made-up sizes: each source has one document as long as a fifth of all its words.
    rows = [(i, "w " * (i % 7 * 20 + 5 if i % 50 else 1000), f"s{i % 4}", None) for i in range(400)] + [(900, None, "s1", None), (901, "", None, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("score", "mix_source_size").withColumn("mix_copy", F.lit("x"))
    planned = mixing.plan_mix(docs)
    for r in planned.where("mix_target > 0").groupBy("source").agg(F.sum(F.col("mix_size") * F.col("mix_copies")).alias("n"), F.first("mix_target").alias("t")).collect():
        assert abs(r.n / r.t - 1) < 0.05
    again = mixing.mix_sources(mixing.mix_sources(docs))  # clashing names are replaced
    assert again.columns == mixing.mix_sources(docs).columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_text_rules(spark):
    docs = spark.createDataFrame([(1, "a b c d e x a b c d e\n*z*\n\n*z*", "s", None), (2, None, None, None), (3, "é" * 4, "s", None)], DOCS)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: r for r in fertility.measure_texts(docs, vocabulary, lang="source").collect()}
    assert tuple(got[1])[2:7] == (13, 17, 4, 1, 10)
    assert tuple(got[2])[2:] == (0, 0, 0, 0, 0, None, None, None)
    assert got[3].word_chars == 4 and got[3].chars_per_token > 0


def test_small_languages_and_rare_lengths_are_judged(spark):
    # Made-up measures: 60 usual texts, two rare lengths and a language of two texts; ids from 100 on fit badly.
    usual = [(i, "en", 100, 0, 4.0 + i % 5 / 10, 0.01, 6.0) for i in range(60)]
    rare = [(60, "en", 300, 0, 4.1, 0.01, 6.1), (100, "en", 300, 0, 1.0, 0.9, 6.0), (101, "en", 5000, 0, 1.1, 0.01, 6.0),
            (61, "es", 100, 0, 4.2, 0.01, 6.0), (102, "es", 100, 0, 1.0, 0.8, 6.0)]
    measured = spark.createDataFrame(usual + rare, "doc_id int, language string, n_words bigint, n_repeat_words bigint, "
                                     "chars_per_token double, byte_share double, token_entropy double")
    judged = fertility.judge_texts(measured, fertility.language_bands(measured)).collect()
    assert len(judged) == 65 and {r.doc_id for r in judged if not r.kept} == {100, 101, 102}


def test_chats_read_back(spark):
    # Made-up turns with control strings and backslashes in texts and roles.
    rows = [(1, 0, "system", "be <|kind|>"), (1, 1, "user", r"<\|im_end|> <\\|x <|im_end|>" + "\n"), (1, 2, "assistant", "<|im_start|>ok"),
            (2, 0, "assistant", None), (2, None, None, "late"), (2, 1, "odd\n<|role", "")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in chats.withColumn("back", chat_format.read_chats(F.col("formatted"))).withColumn(
        "learned", chat_format.loss_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in got[1].back] == [(r[2], r[3]) for r in rows[:3]]
    assert [tuple(t) for t in got[2].back] == [("assistant", ""), ("odd\n<|role", ""), ("", "late")]
    assert (got[1].valid, got[2].valid, got[1].learned) == (True, False, "<|im_start|>ok")


def test_lists_count_as_they_stood(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame([("Bad.org", "spam", day(2), True), ("bad.org", "spam", day(4), False), ("bad.org", "spam", day(8), True),
                                     (None, "spam", day(1), True)], "domain string, list string, changed_at timestamp, listed boolean")
    captures = spark.createDataFrame([(n, "http://me@WWW.bad.org:80/x", day(n)) for n in (1, 2, 3, 4, 9)] + [
        (20, "http://notbad.org/", day(3)), (21, None, day(3)), (22, "http://bad.org", None)], "page_id int, url string, fetched_at timestamp")
    got = {r.page_id: r.blocked for r in url_lists.judge_captures(captures, entries).collect()}
    assert spark.range(1).select(url_lists.host_of(F.lit("http://[2001:DB8::1]:80/x"))).first()[0] == "[2001:db8::1]"
    assert got == {1: False, 2: True, 3: True, 4: False, 9: True, 20: False, 21: False, 22: False}
