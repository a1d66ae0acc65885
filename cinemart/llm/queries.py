"""The corpus operators applied to stored tables.

Each function takes a session and the folder of the tables ``documents``, ``labels`` and
``pages`` (Parquet), reads its whole table and returns one row per row of it, with digests
in place of long values such as token ids. Tokenizer files are read from a folder that
defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemart.llm import byte_bpe, fill_middle, fingerprints, language_models, main_text, mixing, near_duplicates
from cinemart.llm import periodic_runs, quality_model, quality_rules, repeated_passages, token_counts, toxicity
from cinemart.llm.text import in_held_out_fold


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, of an edited version, and their likeness."""
    return fingerprints.compare_with_edits(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, whether it fails by itself, and the verdict with its host's."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    return quality_rules.with_quality_verdict(docs).drop("text", "source")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and sentencepiece tokens of each document, and whether it exceeds the context length."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model", tokenizers)).drop("text")


def token_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document encoded to byte-level BPE ids and decoded again, as checksums."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return byte_bpe.with_token_ids(docs, ranks, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality of each document, by a model that never saw the held-out fold."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = quality_model.fit_quality_model(docs, _table(spark, root, "labels"))
    scored = quality_model.with_quality_score(docs, model)
    return scored.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", _at_least(0.3))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, by a model that never saw the held-out fold."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(docs, _table(spark, root, "labels"))
    scored = toxicity.with_toxicity_score(docs, model)
    return scored.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", _at_least(0.5))


def _at_least(threshold: float):
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mixed corpus takes, next to its source's target."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "source")
    counted = mixing.with_copies(docs).withColumn("taken", F.col("size") * F.col("copies"))
    return counted.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.with_main_text(pages).select("page_id", "url", "text", "n_chars")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of each document, and which document of it is kept."""
    return near_duplicates.duplicate_groups(_table(spark, root, "documents"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much better a model of documents labelled good predicts each document than one of the whole corpus."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    good = _table(spark, root, "labels").where("quality = 1")
    return language_models.with_loss_difference(docs, good).drop("text")


def _digest(text) -> Column:
    return F.sha2(text.cast("binary"), 256)


def middles_moved_last(spark: SparkSession, root: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, and put back together, as checksums."""
    done = fill_middle.with_middle_last(_table(spark, root, "documents").select("doc_id", "text"))
    return done.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        _digest(F.col("output")).alias("output_sha256"),
        _digest(fill_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def first_passages_only(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the words of passages that stand earlier in the corpus."""
    done = repeated_passages.with_repeats_removed(_table(spark, root, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest run, and checksums of all runs and of the collapsed text."""
    done = periodic_runs.with_runs_collapsed(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    return done.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.col3")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.col3")).cast("long").alias("exponent_milli"),
        _digest(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")).alias("runs_sha256"),
        _digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
