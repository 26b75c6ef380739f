"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before kept and returns the ones it
keeps, with the same columns; the last returns token ids. :func:`run` writes
every stage's result as Parquet in the shared folder and reads it again, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewstat.llm.languages import fit_languages, identify
from viewstat.llm.mixing import draw, label_domains, mix
from viewstat.llm.pieces import add_pieces, read_vocabulary
from viewstat.llm.repeats import remove_repeats
from viewstat.llm.similar_sets import similar_groups
from viewstat.session import fresh_dir


def on_text(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``work`` keeps, with the columns of ``docs`` whatever names ``work`` adds.

    ``work`` sees doc_id and text; the other columns travel as one.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    done = work(docs.select("doc_id", "text", F.struct(F.lit(0).alias("__none"), *others).alias("__others")))
    return done.select([F.col(c) if c in ("doc_id", "text") else F.col("__others")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language like the labelled ones; null texts and those without letters go."""
    model = fit_languages(docs)
    return on_text(docs, lambda rows: identify(rows, model).where("accepted"))


def first_of_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near duplicates the document with the smallest id; rows without an id go."""
    first = similar_groups(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document with nothing left goes."""

    def cut(rows: DataFrame) -> DataFrame:
        return remove_repeats(rows, characters=True).where("n_removed = 0 OR n_removed < n_bytes").withColumn("text", F.col("kept").cast("string"))

    left = on_text(docs, cut)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def mixed_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by rates that bring each domain to its target weight."""
    labels = label_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return on_text(docs, lambda rows: draw(mix(rows, labels)[0]))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, token_ids, n_tokens, round_trip)"""
    return add_pieces(docs.select("doc_id", "text"), read_vocabulary(), without=("text",))


STAGES = [
    ("language", known_language),
    ("near_duplicates", first_of_group),
    ("repeated_passages", without_repeats),
    ("mixing", mixed_domains),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
