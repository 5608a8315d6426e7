"""Hard negatives: for an anchor and a row of its own label, the closest rows of other labels within a window of scores.

A score is the integer inner product of two vectors, whose components x count as floor(scale * x). Higher
scores come first, ties by smaller id.

1. An anchor's best rows of its own label are its positives. A positive allows negatives up to an upper limit,
   and down to a lower one.
2. The upper limits split all scores into disjoint slots, so a row falls into one slot of an anchor, however many
   windows hold it. Each task keeps the best rows of every slot, and the tasks' lists are merged.
3. From the lowest slot upwards, merging a slot with what lies below gives the best rows under its limit; those
   that reach the lower limit are the answer.

Anchors are a stated set of queries. They meet all rows in blocks of fixed size, which alone are sent to the
tasks; no row is shuffled but the ones kept.

Rows without id, label or vector, or with a component that is null or not finite, take no part. A repeated row
counts once; an id with different vectors is as many rows, and as an anchor only the least of them by label and
vector. A vector shorter than an anchor's is filled up with zeros, a longer one is cut. Scores must fit a long. An
empty table, or one without anchors, gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdcflow.llm.components import written
from cdcflow.session import run_dir

#: Anchors that meet the rows together, and scores that a task holds at once.
BLOCK, SCORES = 8192, 1 << 21
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Anchors:
    """ids, labels: of each anchor; vectors: one row each; limits: falling upper limits of its slots; least: no lower score is asked for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray
    least: np.ndarray


def integer_vectors(lists: pa.Array, scale: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The scaled vectors in a matrix of so many columns, and which of them are whole and finite."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null turns into NaN
    row = np.repeat(np.arange(len(lists)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    finite = np.isfinite(values)
    whole = lists.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~finite], minlength=len(lists)) == 0)
    inside = finite & (column < width)
    matrix = np.zeros((len(lists), width))
    matrix[row[inside], column[inside]] = np.floor(scale * values[inside])
    return matrix, whole


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of x and y."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * max(1, x.shape[1]) < 2**53:
        return x @ y.T
    return x.astype(np.int64) @ y.astype(np.int64).T


class _Kept:
    """The best rows of every slot of every anchor so far."""

    def __init__(self, anchors: int, slots: int, k: int) -> None:
        self.k, self.found, self.new = k, [np.zeros(0, np.int64)] * 4, []
        self.worst = np.full((anchors, slots), np.iinfo(np.int64).min)  # of the k kept rows of a full slot

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        good = score >= self.worst[anchor, slot]
        self.new.append([c[good] for c in (anchor, slot, score, row_id)])
        if sum(len(n[0]) for n in self.new) > max(1 << 18, len(self.found[0])):
            self.merge()

    def merge(self) -> list[np.ndarray]:
        anchor, slot, score, row_id = (np.concatenate(c) for c in zip(self.found, *self.new, strict=True))
        order = np.lexsort((row_id, -score, slot, anchor))
        anchor, slot, score, row_id = (c[order] for c in (anchor, slot, score, row_id))
        if len(anchor):
            starts = np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(slot) != 0)])
            fresh = starts | np.concatenate([[True], (np.diff(score) != 0) | (np.diff(row_id) != 0)])
            anchor, slot, score, row_id, starts = (c[fresh] for c in (anchor, slot, score, row_id, starts))
            begin = np.flatnonzero(starts)
            rank = np.arange(len(anchor)) - np.repeat(begin, np.diff(np.append(begin, len(anchor))))
            full = rank == self.k - 1
            self.worst[anchor[full], slot[full]] = score[full]
            anchor, slot, score, row_id = (c[rank < self.k] for c in (anchor, slot, score, row_id))
        self.found, self.new = [anchor, slot, score, row_id], []
        return self.found


def _best(anchors: Anchors, same_label: bool, k: int, scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every slot of every anchor the best k rows of its own label, or of the others."""
    kept = _Kept(*anchors.limits.shape, k)
    step = max(1, SCORES // len(anchors.ids))
    for batch in batches:
        for at in range(0, len(batch), step):
            rows = batch.slice(at, step)
            vectors, whole = integer_vectors(rows["embedding"], scale, anchors.vectors.shape[1])
            ids, labels, vectors = rows["vec_id"].to_numpy()[whole], rows["label"].to_numpy()[whole], vectors[whole]
            scores = _products(anchors.vectors, vectors)
            least = np.maximum(anchors.least, kept.worst.min(axis=1))
            fits = (scores >= least[:, None]) & (scores <= anchors.limits[:, :1]) & ((anchors.labels[:, None] == labels) == same_label)
            anchor, row = np.nonzero(fits)
            score = scores[anchor, row].astype(np.int64)
            other = ids[row] != anchors.ids[anchor]
            anchor, score, row_id = anchor[other], score[other], ids[row[other]]
            slot = (anchors.limits[anchor] >= score[:, None]).sum(axis=1) - 1
            kept.add(anchor, slot, score, row_id)
    anchor, slot, score, row_id = kept.merge()
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, slot, score, row_id)], ["anchor", "slot", "score", "id"])


def _over_all(rows: DataFrame, anchors: Anchors, same_label: bool, k: int, scale: int) -> DataFrame:
    """The tasks' best rows merged: `anchor` (its place in the block), `slot`, `score` and `id`."""
    found = rows.mapInArrow(partial(_best, anchors, same_label, k, scale), "anchor long, slot long, score long, id long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.dense_rank().over(order)).filter(F.col("place") <= k).drop("place").distinct()


def _answers(anchor_ids: np.ndarray, positives: dict[int, list[tuple[int, int]]], k: int, low: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each anchor's slots from the lowest upwards; positives: (score, id) by anchor, the best first."""
    for batch in batches:
        out = []
        for anchor, found in zip(batch["anchor"].to_pylist(), batch["found"].to_pylist(), strict=True):
            slots, below = defaultdict(list), []
            for c in found:
                slots[c["slot"]].append((-c["score"], c["id"]))
            for i, (score, positive) in reversed(list(enumerate(positives[anchor]))):
                below = sorted(below + slots[i])[:k]
                chosen = [(-s, n) for s, n in below if 100 * -s >= low * score]
                out += [(int(anchor_ids[anchor]), positive, rank, n, score, s) for rank, (s, n) in enumerate(chosen, 1)]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*out, strict=True)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in RESULT.split(", ")])


def mined(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256) -> DataFrame:
    """For each anchor and each of its first `positives` other rows of the same label, the first `negatives` rows of
    other labels whose score is from `low` to `high` per cent of the positive's.

    vectors: `vec_id`, `label` (whole numbers) and `embedding` (an array of numbers). Returns `anchor_id`,
    `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and `negative_score`.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        vectors["vec_id"].cast("long").alias("vec_id"), vectors["label"].cast("long").alias("label"), vectors["embedding"].alias("embedding"), is_anchor.alias("asks"))
    rows = rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    asking = rows.filter("asks").filter(finite).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("least"))
    queue = written(asking.select("vec_id", "least.*"), "anchors").toLocalIterator()
    rows, out = rows.select("vec_id", "label", "embedding"), run_dir(spark, "negatives")
    spark.createDataFrame([], RESULT).write.parquet(out)
    while block := list(islice(queue, BLOCK)):
        width = max(len(r.embedding) for r in block)
        matrix, _ = integer_vectors(pa.array([r.embedding for r in block], pa.list_(pa.float64())), scale, width)
        ids, labels = (np.array([r[c] for r in block], np.int64) for c in ("vec_id", "label"))
        top, bottom = np.iinfo(np.int64).max, np.iinfo(np.int64).min
        anchors = Anchors(ids, labels, matrix, np.full((len(block), 1), top), np.full(len(block), bottom))
        chosen = defaultdict(list)
        for r in _over_all(rows, anchors, True, positives, scale).collect():  # at most `positives` for each anchor of the block
            chosen[r.anchor].append((-r.score, r.id))
        chosen = {a: [(-s, i) for s, i in sorted(found)] for a, found in chosen.items()}
        # An anchor with fewer positives has further slots, under which nothing can lie.
        anchors.limits = np.full((len(block), positives), bottom)
        anchors.least = np.full(len(block), top)
        for a, found in chosen.items():
            anchors.limits[a, : len(found)] = [high * s // 100 for s, _ in found]
            anchors.least[a] = min(-(-low * s // 100) for s, _ in found)
        best = _over_all(rows, anchors, False, negatives, scale).groupBy("anchor").agg(F.collect_list(F.struct("slot", "score", "id")).alias("found"))
        best.mapInArrow(partial(_answers, ids, chosen, negatives, low), RESULT).write.mode("append").parquet(out)
    return spark.read.schema(RESULT).parquet(out)
