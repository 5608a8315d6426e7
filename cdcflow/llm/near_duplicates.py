"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each document keeps a bottom-k sketch: the k smallest hashes of its shingles, all from one
   hash function. Documents with equal shingle sets form a class that goes on as one document.
2. Inverted lists of the retained values bring documents together. Two similar sketches share
   most values, so each document is listed only under its rarest ones, as many as it takes to
   meet every similar document; a passage that many documents share hardly ever counts.
3. In each list all documents meet its most typical ones, its hubs. A list of up to one more than
   the number of hubs compares all its pairs; a longer one grows by a fixed number of pairs a document.
4. The union of two sketches estimates the similarity. Pairs that may reach the threshold are
   confirmed on their full shingle sets, the most similar partner first; pairs that are
   connected by then need no comparison.
5. A document of a long list may resemble others there but no hub. So what a list holds outside its
   largest group meets all of the list's documents in other groups. Set sizes and parity bitmaps of
   the whole sets are compared within the join, so hardly any pair below the threshold leaves it.

Texts with fewer words than a shingle count as one shingle; null texts and texts without words
resemble nothing. Rows that repeat an id are one document. A document without id stays by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdcflow.llm.components import components, written
from cdcflow.llm.words import SPACED, hashed_words, in_parts, mix

SKETCH = 48
HUBS = 8
#: Documents of one list are dealt to so many parts when the list's outsiders meet them.
SPREAD = 16
#: Bits in the parity bitmap of a set.
PARITY_BITS = 512
#: Bits in the bitmap of documents whose texts are compared; it is sent to all tasks.
MEMBER_BITS = 1 << 25
#: How far the estimate from sketches may fall short of the threshold.
MARGIN = 0.2


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as non-negative integers."""
    words = hashed_words(texts, SPACED)
    hashes, whole = words.windows(size)
    hashes = (hashes >> np.uint64(1)).astype(np.int64)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(hashes[a : b - size + 1]))
        elif b > a:
            one = np.uint64(b - a)
            for h in words.hashes[a:b]:
                one = mix(np.array([one ^ h]))[0]
            sets.append(np.array([one >> np.uint64(1)], np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
    return sets


def parities(shingles: np.ndarray) -> np.ndarray:
    """A bitmap that tells for each of its places whether an odd number of shingles falls there.

    Shingles that two sets share cancel out, so the bitmaps differ in no more bits than the sets in shingles.
    """
    odd = np.bincount(shingles & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sketch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, "text"):
        sets = shingle_sets(batch["text"], size)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
            pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "digest", "sketch", "parity"])


def _similarity(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(in_parts(batches, "text_a"), "text_b"):
        shared, union = [], []
        for x, y in zip(shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size), strict=True):
            shared.append(len(np.intersect1d(x, y, assume_unique=True)))
            union.append(len(x) + len(y) - shared[-1])
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared, pa.int64()), pa.array(union, pa.int64())], ["a", "b", "shared", "union"])


def _may_reach(x: Column, y: Column, estimate: Column, threshold: float) -> Column:
    """Whether two sketches leave room for the threshold; two that hold whole sets tell for certain."""
    whole = F.greatest(F.size(x), F.size(y)) < SKETCH
    return estimate >= F.when(whole, threshold - 1e-9).otherwise(threshold - MARGIN)


def _estimate(x: Column, y: Column) -> Column:
    """Similarity by the smallest values of the union of two sketches, or by all if both hold whole sets."""
    union = F.array_union(x, y)
    shared = F.size(x) + F.size(y) - F.size(union)
    least = F.slice(F.array_sort(union), 1, SKETCH)
    return F.when(F.greatest(F.size(x), F.size(y)) < SKETCH, shared / F.size(union)).otherwise(F.size(F.array_intersect(F.array_intersect(least, x), y)) / F.size(least))


def _shared(n: Column, threshold: float) -> Column:
    """How many of the n values of its sketch a document has in common with every similar one.

    Exact where both sketches hold whole sets; otherwise less four standard deviations.
    """
    whole = n <= SKETCH * threshold
    return F.ceil(n * F.when(whole, threshold - 1e-9).otherwise(threshold - 4 * (threshold * (1 - threshold) / SKETCH) ** 0.5))


def listed(classes: DataFrame, threshold: float) -> DataFrame:
    """`value`, `doc` and `weight`: each class under the rarest values of its sketch that others share."""
    entries = classes.select("doc", F.size("sketch").alias("n"), F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1")
    shared = entries.join(common, "value").groupBy("doc").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("docs", "value"))).alias("values"), F.sum("docs").alias("weight"))
    # Values of its own come first in the order of rarity and bring no one together.
    needed = F.col("n") - _shared(F.col("n"), threshold) + 1 - (F.col("n") - F.size("values"))
    chosen = F.slice("values", 1, F.greatest(needed, F.lit(0)).cast("int"))
    return shared.select("doc", "weight", F.explode(chosen).alias("x")).select("x.value", "doc", "weight")


def _meetings(entries: DataFrame) -> DataFrame:
    """Pairs of each document with the hubs of its lists."""
    order = Window.partitionBy("value").orderBy(F.desc("weight"), "doc")
    hubs = entries.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= HUBS).select("value", F.col("doc").alias("hub"))
    return entries.join(hubs, "value").filter("doc <> hub").select(F.greatest("doc", "hub").alias("a"), F.least("doc", "hub").alias("b")).distinct()


def _marks(threshold: float) -> list[Column]:
    """Size and parity bitmap of a set in flat columns, and in how many bits it may differ from a similar set's.

    Sets of this size that reach the threshold differ in `most` shingles at the utmost, and their bitmaps in no
    more bits. Large sets hit places twice; their bitmaps differ in fewer bits, give or take six standard deviations.
    """
    most = F.col("n_shingles") * (2 * (1 - threshold) / (1 + threshold)) + 1e-6
    odd = (1 - F.pow(F.lit(1 - 2 / PARITY_BITS), most)) / 2
    limit = F.least(most, odd * PARITY_BITS + F.sqrt(odd * (1 - odd) * PARITY_BITS) * 6).cast("int")
    return [F.col("n_shingles"), limit.alias("limit"), *[F.col("parity")[i].alias(f"bits_{i}") for i in range(PARITY_BITS // 64)]]


def _near_by_marks(x: str, y: str, threshold: float) -> Column:
    """Whether the marks of two sets leave room for the threshold."""
    of = lambda name: (F.col(f"{x}.{name}"), F.col(f"{y}.{name}"))
    differ = sum((F.bit_count(p.bitwiseXOR(q)) for p, q in (of(f"bits_{i}") for i in range(PARITY_BITS // 64))), F.lit(0))
    return (F.least(*of("n_shingles")) >= F.greatest(*of("n_shingles")) * (threshold - 1e-9)) & (differ <= F.greatest(*of("limit")))


def _outsiders_meetings(entries: DataFrame, classes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs from different groups that share a long list and may be similar by size and parity."""
    grouped = entries.join(groups, entries["doc"] == groups["node"], "left").select("value", "doc", F.coalesce("component", "doc").alias("of"))
    sizes = grouped.groupBy("value", "of").agg(F.count(F.lit(1)).alias("docs"))
    mixed = sizes.groupBy("value").agg(F.max_by("of", F.struct("docs", "of")).alias("largest"), F.sum("docs").alias("all"), F.max("docs").alias("most"))
    mixed = mixed.filter((F.col("all") > HUBS + 1) & (F.col("most") < F.col("all"))).select("value", "largest")
    members = written(grouped.join(mixed, "value").join(classes.select("doc", *_marks(threshold)), "doc"), "members").withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(SPREAD)).cast("int"))
    x = members.filter("of <> largest").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).alias("x")
    # Few bytes but many comparisons: a fixed number of partitions keeps Spark from merging them into one.
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    y = members.repartition(tasks, "value", "part").alias("y")
    near = (F.col("x.of") != F.col("y.of")) & _near_by_marks("x", "y", threshold)
    met = x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.part") == F.col("y.part")) & near)
    return met.select(F.greatest("x.doc", "y.doc").alias("a"), F.least("x.doc", "y.doc").alias("b")).distinct()


def _estimated(pairs: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    side = lambda c: classes.select(F.col("doc").alias(c), F.col("sketch").alias(f"sketch_{c}"), F.struct(*_marks(threshold)).alias(f"marks_{c}"))
    met = pairs.join(side("a"), "a").join(side("b"), "b").filter(_near_by_marks("marks_a", "marks_b", threshold))
    near = met.withColumn("estimate", _estimate(F.col("sketch_a"), F.col("sketch_b")))
    return near.filter(_may_reach(F.col("sketch_a"), F.col("sketch_b"), F.col("estimate"), threshold)).select("a", "b", "estimate")


def _texts(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of all documents in the pairs.

    A bitmap of fixed size, kept in words of 64 bits, holds back most other texts before they are shuffled.
    """
    members = written(pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct(), "members")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MEMBER_BITS))
    bit = F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {MEMBER_BITS}) & 63 AS int))").alias("bit")
    words = members.select(*bit).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    likely = rows.select("*", *bit).join(F.broadcast(words), "word").filter(F.col("bit").bitwiseAND(F.col("bits")) != 0).select("doc_id", "text")
    return written(likely.join(members, "doc_id").dropDuplicates(["doc_id"]), "texts")


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    measured = both.select("a", "b", "text_a", "text_b").mapInArrow(partial(_similarity, size), "a long, b long, shared long, union long")
    return measured.filter(F.col("shared") * 100 >= F.col("union") * percent).select("a", "b")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs that aren't in one component yet."""
    of = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}"))
    known = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    return known.filter(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select(*pairs.columns)


def grouped(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id` (the smallest id that it is linked
    with over any number of links) and `kept`, true for one document of each component.

    Documents are linked if their shared shingles are at least `percent` per cent of all their shingles.
    """
    spark = docs.sparkSession
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
    sketches = written(rows.mapInArrow(partial(_sketch, shingle), "doc_id long, n_shingles long, digest binary, sketch array<long>, parity array<long>"), "sketches")
    classes = written(
        sketches.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc"), *[F.first(c).alias(c) for c in ("sketch", "n_shingles", "parity")]), "classes")
    threshold = percent / 100
    entries = written(listed(classes, threshold), "lists")
    pairs = written(_estimated(_meetings(entries), classes, threshold), "pairs")
    texts = _texts(rows, pairs)
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("estimate", F.negative("b"))).alias("b"))
    links = written(_confirmed(best, texts, shingle, percent), "links")
    groups = components(spark, links)
    rest = written(_estimated(_outsiders_meetings(entries, classes, groups, threshold), classes, threshold), "pairs")
    more = [_confirmed(_apart(pairs, groups), texts, shingle, percent), _confirmed(rest, _texts(rows, rest), shingle, percent)]
    groups = components(spark, links.unionByName(more[0]).unionByName(more[1]))
    of_class = classes.join(groups, classes["doc"] == groups["node"], "left").select("digest", F.coalesce("component", "doc").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The documents without all but one of each group of near duplicates, with all their columns."""
    gone = grouped(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")
