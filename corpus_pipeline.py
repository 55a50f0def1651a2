"""The corpus pipeline: from raw documents to packed training windows.

``STAGES`` lists its steps in order.  Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame, which is written as Parquet and read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.llm.common import read, ship_package
from smogscope.llm.decontamination import decontaminate
from smogscope.llm.language_id import UNDETERMINED, language_of, learn_languages
from smogscope.llm.line_quality import clean
from smogscope.llm.packing import default_encoding, pack
from smogscope.llm.simhash import deduplicate
from smogscope.sources.storage import saved


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that are short, repetitive or mostly boilerplate; remove boilerplate lines from the others."""
    return clean(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents whose language cannot be told, and set ``lang`` to what the text shows in the others."""
    ship_package(spark)
    found = language_of(spark, learn_languages(docs))(F.col("doc.text"))
    told = docs.select(F.struct("*").alias("doc")).withColumn("told", found["lang"]).where(F.col("told") != UNDETERMINED)
    return told.select(*[(F.col("told") if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns])


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    ship_package(spark)
    return deduplicate(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate(docs, read(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into windows of 1024 tokens."""
    ship_package(spark)
    return pack(docs, default_encoding())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, applied to the documents of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
