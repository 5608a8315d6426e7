"""Each operator over its whole table, with production parameters: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.llm import decontamination, html, languages, lines, near_duplicates, packing, quality, token_counts, token_files, urls
from cdcflow.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 words."""
    return packing.packed(_table(spark, folder, "documents"))


#: Hosts and paths whose pages are let in or kept out.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, winning rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judged_urls(_table(spark, folder, "pages"), rules)


def drop_boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats on many of them."""
    return lines.without_boilerplate(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    found = quality.judged(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *[c for c in found.columns if c not in first])


def count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Greedy word pieces of every document; `tokenizer` is a sentencepiece model file, by default that in TOKENIZER_DIR."""
    tokenizer = tokenizer or _vocabulary("piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, folder, "documents"), token_counts.sentencepiece_vocabulary(tokenizer))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it occurs in benchmark items, and in which."""
    found = decontamination.searched(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html.extracted(_table(spark, folder, "pages"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held = languages.held_out(F.col("doc_id"))
    found = languages.predicted(docs, languages.learned(docs.filter(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: three-word shingles, similarity of at least 0.85."""
    return near_duplicates.grouped(_table(spark, folder, "documents"), shingle=3, percent=85)


def write_and_read_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files they were written to.

    `tokenizer` is a file of the tokenizers library, by default that in TOKENIZER_DIR.
    """
    with open(tokenizer or _vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    path = run_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, folder, "documents"), path, model, end_id=1)
    return token_files.read_tokens(spark, path)
