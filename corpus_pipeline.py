"""From raw documents to a mixed, tokenized training corpus.

``STAGES`` run in order: drop documents of low quality by a trained score, then by rules,
keep one of each group of near duplicates, mix the sources to their target weights, and
encode. Each stage gets what the one before kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemart.llm.byte_bpe import with_token_ids
from cinemart.llm.mixing import mix
from cinemart.llm.near_duplicates import drop_near_duplicates
from cinemart.llm.quality_model import fit_quality_model, with_quality_score
from cinemart.llm.quality_rules import with_quality_verdict
from cinemart.llm.queries import tokenizer_file
from cinemart.llm.text import on_own_columns
from cinemart.session import new_work_dir


def drop_low_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or more."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return on_own_columns(docs, lambda rows: with_quality_score(rows, model).where("score >= 0.3"))


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host isn't rejected."""
    return on_own_columns(docs, lambda rows: with_quality_verdict(rows).where("kept"))


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: word sets alike by 0.8 or more."""
    return drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source nears its target share of words."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document in place of its text."""
    encoded = with_token_ids(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


STAGES = [
    ("quality classifier", drop_low_scores),
    ("quality rules", drop_rule_failures),
    ("near duplicates", keep_one_of_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; the result of the last."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
