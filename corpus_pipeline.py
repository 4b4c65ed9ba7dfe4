"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and works on all of them. Between
stages the documents are written as Parquet to the shared folder and read back, so a run
survives lost executors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.mixing import mixed
from habitlake.llm.near_duplicates import without_near_duplicates
from habitlake.llm.packing import packed_pieces
from habitlake.llm.personal_data import learn_contexts, redact
from habitlake.llm.quality import good_documents
from habitlake.llm.storage import stored
from habitlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the base rules or the rules learned from ``labels`` reject."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return redact(docs, learn_contexts(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources meet their weights."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece."""
    return packed_pieces(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_dir`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
