"""From raw documents to token ids: quality, near duplicates, repeated passages, source mix, encoding.

Each stage takes the documents that the one before it kept and returns documents with the same columns; the last one
returns their token ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.llm import bpe, mixing, near_duplicates, quality, repeated_passages
from sluice.session import materialize

KNOWN = ("doc_id", "source", "lang", "text", "n_chars")


def beside_others(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Carry all other columns of the documents through a stage under neutral names, so that none clashes with its own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        renamed = docs.toDF(*(c if c in KNOWN else f"_other_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, renamed, folder).toDF(*docs.columns)
    return run


@beside_others
def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose quality score is 0.7 or more."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(quality.fold("doc_id", 4) != 2)
    model = quality.train(docs, labels, metadata=["n_chars"])
    return quality.score(docs, model, docs.columns, into="_score").filter("_score >= 0.7").drop("_score")


@beside_others
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


@beside_others
def new_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out the passages that a document with a smaller id has; the rest keeps its lines."""
    left = repeated_passages.without_repeats(docs, keep=docs.columns, spacing=True)
    return _documents(left.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))), docs)


@beside_others
def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares of one and a half times all words."""
    mixed = mixing.mix(docs, lambda place, _: (5, 2, 1)[place % 3], share=1.5)
    return _documents(mixing.repeat(mixed, whole=True), docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text.

    The ids are written before they are decoded: in one stage each task would need a Python process for either step, and
    executors keep these for later stages.
    """
    tokenizer = bpe.read_tokenizer()
    encoded = materialize(bpe.encode(docs, tokenizer, ["doc_id", "source", "lang", "text"]))
    decoded = bpe.decode(encoded, tokenizer, ["doc_id", "source", "lang", "text", "ids"])
    return decoded.select("doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


def _documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the lengths of the changed texts."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("source mix", mixed_sources),
    ("encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result and the next reads it back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
