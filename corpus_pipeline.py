"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdcflow.llm import decontamination, lines, near_duplicates, packing, quality
from cdcflow.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.filtered(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a source repeats on many documents; near copies stay whole for the next stage."""
    return lines.without_boilerplate(docs, max_loss=0.5)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return decontamination.clean(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the texts into pieces and give each its place in a training sequence."""
    return packing.packed(docs, with_text=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written below the shared folder and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        made = stage(spark, docs, folder)
        made.write.parquet(f"{out}/{name}")
        docs = spark.read.schema(made.schema).parquet(f"{out}/{name}")
    return docs
