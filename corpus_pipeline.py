"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the columns of ``documents``; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soakrun.llm.neardup import near_duplicates
from soakrun.llm.packing import pack_documents
from soakrun.llm.passages import cut_repeated_passages
from soakrun.llm.pii import mask_personal_data
from soakrun.llm.tokens import default_tokenizer
from soakrun.llm.toxicity import held_out, score_toxicity
from soakrun.session import run_dir
from soakrun.sources.tables import table


def _without(documents: DataFrame, judged: DataFrame) -> DataFrame:
    """``documents`` less the rows with an id and text in ``judged``."""
    gone = judged.select(F.col("doc_id").alias("_id"), "text_hash").distinct()
    text_hash = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    same = documents["doc_id"].eqNullSafe(gone["_id"]) & (text_hash == gone["text_hash"])
    return documents.join(gone, same, "left_anti")


def _with_text(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``documents``, characters counted anew."""
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(documents.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic."""
    scored = score_toxicity(spark, docs, table(spark, sf_dir, "labels").where(~held_out()))
    return _without(docs, scored.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates,
    once if its row is repeated."""
    kept = _without(docs, near_duplicates(spark, docs).where(~F.col("kept")))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return _with_text(docs, cut_repeated_passages(spark, docs))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(docs, mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is
    written to the shared folder and read again by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
