"""Pack texts into sequences of a fixed number of words with little room left over.

Texts are cut into pieces of at most `capacity` words; a piece that fills a sequence stands alone,
the rest are packed best-fit, the longest first: each goes to the sequence with the least room that
still takes it. No sequence holds two pieces of one source or of one cluster of duplicates.

Documents are dealt to blocks of bounded size by a hash, so each block packs on its own and a
source or cluster of any size is spread over all blocks. Null texts and texts without words have
no piece; a null source or cluster conflicts with nothing. Repeated rows are packed one by one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
#: Bytes of text that one block packs together, on average.
BLOCK = 64 << 20


class Sequences:
    """Open sequences ordered by the room they have left, each with a bitmap of what it holds."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.count = capacity, 0
        self.rooms: list[int] = []  # in ascending order, those with open sequences
        self.open: dict[int, dict[int, list[tuple[int, int]]]] = {}  # room -> bitmap -> (sequence, pieces in it)

    def place(self, size: int, bits: int) -> tuple[int, int]:
        """The sequence and the position in it of a piece: the tightest sequence that shares no bit with it."""
        at, found = bisect_left(self.rooms, size), None
        while found is None and at < len(self.rooms):
            room = self.rooms[at]
            found = next((held for held in self.open[room] if not held & bits), None)
            at += 1
        if found is None:
            room, found, number, pieces = self.capacity, 0, self.count, 0
            self.count += 1
        else:
            same = self.open[room][found]
            number, pieces = same.pop()
            if not same:
                del self.open[room][found]
                if not self.open[room]:
                    del self.open[room]
                    self.rooms.pop(at - 1)
        left = room - size
        if left:
            if left not in self.open:
                insort(self.rooms, left)
                self.open[left] = {}
            self.open[left].setdefault(found | bits, []).append((number, pieces + 1))
        return number, pieces


def _bitmaps(columns: list[list]) -> list[int]:
    """Per row a bitmap of its values: one bit for each value that several rows share."""
    rows = [0] * len(columns[0])
    bit = 1
    for column in columns:
        bits = {}
        for value, n in Counter(column).items():
            if n > 1 and value is not None:
                bits[value] = bit
                bit <<= 1
        for i, value in enumerate(column):
            rows[i] |= bits.get(value, 0)
    return rows


def _packer(capacity: int):
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequences, block = Sequences(capacity), rows["block"][0].as_py()
        bitmaps = _bitmaps([rows["source_key"].to_pylist(), rows["cluster_key"].to_pylist()])
        placed = [sequences.place(size, bits) for size, bits in zip(rows["n_words"].to_pylist(), bitmaps, strict=True)]
        rows = rows.drop_columns(["source_key", "cluster_key", "block"])
        rows = rows.append_column("sequence_id", pa.array([block << 32 | number for number, _ in placed], pa.int64()))
        return rows.append_column("position", pa.array([position for _, position in placed], pa.int32()))

    return pack


def pieces(text: Column, capacity: int) -> Column:
    """The text cut behind every `capacity` words; joined, the pieces give the text from its first word on."""
    return F.regexp_extract_all(text, F.lit(r"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){1,%d}+" % capacity), F.lit(0))


def packed(docs: DataFrame, cluster: Column | None = None, capacity: int = CAPACITY, with_text: bool = False) -> DataFrame:
    """One row per piece: `doc_id`, `piece` (its number in the document), `n_words`, `sequence_id`
    and `position` in the sequence, with `text` if asked for.

    cluster: marks duplicates of each other; by default, texts that agree but for case and white space.
    """
    if cluster is None:
        cluster = F.xxhash64(F.lower(F.regexp_replace(docs["text"], r"[\x20\x09-\x0D]+", " ")))
    blocks = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK))
    count = lambda piece: F.regexp_count(piece, F.lit(r"[^\x20\x09-\x0D]++"))
    cut = F.transform(pieces(docs["text"], capacity), lambda p: F.struct(count(p).alias("n_words"), (p if with_text else F.lit(None).cast("string")).alias("text")))
    rows = docs.select("doc_id", docs["source"].alias("source_key"), cluster.alias("cluster_key"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.posexplode(cut).alias("piece", "cut"))
    rows = rows.select("doc_id", "piece", "cut.n_words", *(["cut.text"] if with_text else []), "source_key", "cluster_key", "block")
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([f"`{c}` {types[c]}" for c in rows.columns if c not in ("source_key", "cluster_key", "block")] + ["sequence_id long", "position int"])
    return rows.groupBy("block").applyInArrow(_packer(capacity), schema)
