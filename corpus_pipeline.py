"""Prepare a text corpus for training: from raw documents to packed token sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables. Its result is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settleflow.llm.language_id import identify_languages, learn_languages
from settleflow.llm.mixing import mix_sources
from settleflow.llm.near_duplicates import drop_near_duplicates
from settleflow.llm.packing import pack_documents
from settleflow.llm.secret_scan import mask_secrets
from settleflow.llm.shared import read_table, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts that no learned language explains; fill in missing languages."""
    found = identify_languages(docs.select(*COLUMNS), learn_languages(docs)).where("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts; every document stays."""
    return mask_secrets(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    return mix_sources(docs.select(*COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of the mixed documents into sequences for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole table of documents."""
    docs = read_table(spark, tables_dir, "documents", *COLUMNS)
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES):
            docs = stored(docs)
    return docs
