"""Find passages of benchmark items in documents by a multi-pattern search over words.

A pattern is a run of 13 consecutive words of an item, or all words of a shorter one. The search
slides over a document's words. A shift table, indexed by the hash of the last two words under the
window, says how many words the window can move on; where it says none, the bucket of patterns that
end in these two words is compared with the text. Patterns of equal length share one table.

A document counts as contaminated if at least a twentieth of its words lie in such passages.
Null and empty texts have no words and no hits; null items have no patterns; repeated rows are
judged one by one; items that share an id count as one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.words import LETTERED, hashed_words, in_parts, mix

WINDOW = 13
SHARE = 20
#: Items are searched for in blocks of so many, so the tables of one block stay within some 50 MB.
ITEMS_PER_BLOCK = 20_000
_SLOTS = 1 << 18


class PatternTable:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.shift = np.full(_SLOTS, min(length - self.block + 1, 255), np.uint8)
        self.buckets: dict[int, dict[bytes, set[str]]] = defaultdict(dict)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Per word the slot of the block of words that ends with it."""
        ends = hashes.copy()
        if self.block == 2:
            ends[1:] = mix(hashes[1:] + hashes[:-1] * np.uint64(3))
        return (ends % np.uint64(_SLOTS)).astype(np.int64)

    def add(self, pattern: np.ndarray, item: str) -> None:
        slots = self.slots(pattern)
        for at in range(self.block - 1, self.length):
            self.shift[slots[at]] = min(self.shift[slots[at]], self.length - 1 - at)
        self.buckets[int(slots[-1])].setdefault(pattern.tobytes(), set()).add(item)

    def occurrences(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each pattern found; `first` has where each text begins, and the end."""
        slots = self.slots(hashes)
        shifts = self.shift[slots].tobytes()
        at, stop, starts = self.length - 1, len(hashes), None
        while at < stop:
            if step := shifts[at]:
                at += step
                continue
            start = at - self.length + 1
            items = self.buckets.get(int(slots[at]), {}).get(hashes[start : at + 1].tobytes())
            if items:
                starts = first if starts is None else starts
                if np.searchsorted(starts, start, "right") == np.searchsorted(starts, at, "right"):  # not across two texts
                    yield start, items
            at += 1


def pattern_tables(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[PatternTable]:
    """The tables for all windows of the items, given as (id, text)."""
    tables: dict[int, PatternTable] = {}
    words = hashed_words(pa.array([text for _, text in items], pa.string()), LETTERED)
    for (item, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=True):
        length = min(window, b - a)
        if length:
            table = tables.setdefault(int(length), PatternTable(int(length)))
            for at in range(a, b - length + 1):
                table.add(words.hashes[at : at + length], item)
    return list(tables.values())


def _searcher(tables: list[PatternTable]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            words = hashed_words(batch["text"], LETTERED)
            hits, items = defaultdict(set), defaultdict(set)
            for table in tables:
                for start, found in table.occurrences(words.hashes, words.first):
                    text = int(np.searchsorted(words.first, start, "right")) - 1
                    at = start - int(words.first[text])
                    hits[text].update(range(at, at + table.length))
                    items[text] |= found
            n = range(len(batch))
            yield pa.RecordBatch.from_arrays([
                batch["row_no"], batch["doc"], pa.array(np.diff(words.first), pa.int64()),
                pa.array([list(hits.get(i, ())) for i in n], pa.list_(pa.int32())), pa.array([list(items.get(i, ())) for i in n], pa.list_(pa.string())),
            ], ["row_no", "doc", "n_words", "hits", "items"])

    return search


def searched(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in `keep` as `doc`, `n_words`, `n_hit` (words inside benchmark
    passages), `items` (ids of the items they come from, as sorted text) and `contaminated`.

    The benchmark is a set of queries: it reaches the tasks in blocks of bounded size.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter(F.col("text").isNotNull())
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*[docs[c] for c in keep]).alias("doc"), docs["text"].alias("text"))
    schema = f"row_no long, doc {rows.schema['doc'].dataType.simpleString()}, n_words long, hits array<int>, items array<string>"
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    passes = [rows.mapInArrow(_searcher(pattern_tables([(r.item or "", r.text) for r in items.filter(part == b).toLocalIterator()])), schema) for b in range(blocks)]
    found = passes[0]
    if blocks > 1:
        for p in passes[1:]:
            found = found.unionByName(p)
        found = found.groupBy("row_no").agg(F.first("doc").alias("doc"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    found = found.select("doc", "n_words", F.size(F.array_distinct("hits")).cast("long").alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * SHARE >= F.col("n_words")))


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, with all their columns."""
    return searched(docs, benchmark, tuple(docs.columns)).filter(~F.col("contaminated")).select("doc.*")
