"""Prepares the documents for training: clean, de-duplicate, decontaminate, protect, pack.

Each stage takes the session, the documents that the stage before it kept and
the folder of the input tables, and returns a DataFrame.  Between stages the
documents are written as Parquet and read again, so a lost executor costs no
more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.decontamination import drop_contaminated
from lectern.llm.near_duplicates import drop_near_duplicates
from lectern.llm.packing import pack_documents
from lectern.llm.pii import replace_personal_data
from lectern.llm.quality import keep_clean
from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of enough clean text, without their failing lines."""
    return keep_clean(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose members share four fifths of their five-word runs."""
    return drop_near_duplicates(docs, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark passages don't take up too much of."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    return replace_personal_data(docs, key="corpus pipeline").withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, cut and packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
