"""Token ids of documents in files that give direct access to every token.

Texts are encoded in ascending order of their document ids and written as one long sequence. Each file
holds whole documents, little-endian, in this order:

    8 bytes   the mark `DACTOK01`
    6 uint64  partition, tokens of the partition before this file, documents, tokens, levels, 0
    documents x int64    their ids (0 where the id is null)
    documents x uint8    1 where the id is not null
    documents x uint64   end of each document within the file, in tokens
    per level:
        uint64           chunks
        chunks x uint8   8 bits of an id, the lowest in the first level
        bitmap           bit i is set if chunk i goes on in the next level
        uint32s          set bits before every 512th bit
    1 byte    a line feed

The chunk that continues chunk i of one level is found in the next at the number of set bits before i,
so any token is read with a few steps, without decoding its neighbours.

Null and empty texts hold the end id alone. Repeated ids keep all their rows, in no fixed order among
themselves; rows without an id come first. An empty table gives no documents. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cdcflow.llm.words import in_parts

MARK = b"DACTOK01"
#: Bits between two entries of a rank directory.
STRIDE = 512
SPACES = (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")
#: A file is closed once it holds so many tokens.
FILE_TOKENS = 1 << 22
#: Words that the tokenizer gets at once, bytes of text that are looked up at once, and tokens that are read from a file at once.
_WORDS, _PIECE, _READ = 1 << 12, 1 << 20, 1 << 18
#: Bytes that a Python worker may use to remember the ids of words, and what a word takes besides its letters.
_REMEMBERED, _ENTRY = 48 << 20, 140


def packed_levels(ids: np.ndarray) -> list[bytes]:
    """The ids in chunk levels, each with its continuation bitmap and rank directory."""
    out, rest = [], ids.astype(np.uint32, copy=False)
    while True:
        goes_on = rest > 255
        bits = np.packbits(goes_on, bitorder="little").tobytes()
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(rest), STRIDE), dtype=np.uint16), dtype=np.int64)]) if len(rest) else np.zeros(1)
        out += [np.uint64(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(), bits, before.astype("<u4").tobytes()]
        rest = rest[goes_on]
        rest >>= np.uint32(8)
        if not len(rest):
            return out


def packed_file(partition: int, before: int, doc_ids: list[int | None], sizes: list[int], ids: np.ndarray) -> bytes:
    levels = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    return b"".join([
        MARK, np.array([partition, before, len(sizes), len(ids), levels, 0], "<u8").tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.array([d is not None for d in doc_ids], np.uint8).tobytes(),
        np.cumsum(sizes).astype("<u8").tobytes(), *packed_levels(ids), b"\n",
    ])


class TokenFile:
    """Reads tokens from the content of one file: bytes, or anything else with a buffer, such as a memory map."""

    def __init__(self, content) -> None:
        if bytes(content[:8]) != MARK:
            raise ValueError("not a file of token ids")
        self._content, self._at = content, 8
        self.partition, self.before, docs, self.tokens, levels, _ = self._take("<u8", 6).tolist()
        self.doc_ids, self.has_id, self.ends = self._take("<i8", docs), self._take("u1", docs), self._take("<u8", docs)
        self._levels = []
        for _ in range(levels):
            n = int(self._take("<u8", 1)[0])
            self._levels.append((self._take("u1", n), self._take("u1", -(-n // 8)), self._take("<u4", -(-n // STRIDE) + 1)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self._content, kind, n, self._at)
        self._at += found.nbytes
        return found

    @staticmethod
    def _rank(bits: np.ndarray, directory: np.ndarray, i: int) -> int:
        """Set bits before bit i."""
        block = i // STRIDE
        near = int.from_bytes(bits[block * STRIDE // 8 : i // 8 + 1].tobytes(), "little") & ((1 << (i - block * STRIDE)) - 1)
        return int(directory[block]) + near.bit_count()

    def __getitem__(self, i: int) -> int:
        """The token at place i."""
        if not 0 <= i < self.tokens:
            raise IndexError(i)
        found = 0
        for level, (chunks, bits, directory) in enumerate(self._levels):
            found |= int(chunks[i]) << 8 * level
            if not bits[i // 8] >> (i % 8) & 1:
                break
            i = self._rank(bits, directory, i)
        return found

    def between(self, start: int, stop: int) -> np.ndarray:
        """The tokens from place `start` up to `stop`."""
        out = np.zeros(stop - start, np.uint32)
        where = np.arange(stop - start)
        for level, (chunks, bits, directory) in enumerate(self._levels):
            if start >= stop:
                break
            out[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            goes_on = np.unpackbits(bits[first : -(-stop // 8)], bitorder="little")[start - first * 8 : stop - first * 8].astype(bool)
            start = self._rank(bits, directory, start)
            where = where[goes_on]
            stop = start + len(where)
        return out

    def documents(self) -> Iterator[np.ndarray]:
        """The tokens of each document, read for some documents at once, so memory doesn't follow the size of the file."""
        ends, i, start = self.ends.astype(np.int64), 0, 0
        while i < len(ends):
            stop = max(i + 1, int(np.searchsorted(ends, start + _READ, "right")))
            ids, cuts = self.between(start, int(ends[stop - 1])), [0, *(ends[i:stop] - start).tolist()]
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False))
            i, start = stop, int(ends[stop - 1])


#: The first steps of CLIP's tokenizer: it lower-cases texts and parts runs of letters from all else.
_LOWER = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_LETTER_RUNS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]}
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [ord(c) for c in SPACES])
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122)
_OTHER = (_BYTES < 128) & ~_LETTER & ~_SPACE


def _words(texts: pa.Array, letter_runs: bool, whole: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the number of words up to the end of each text.

    They are cut at ASCII white space only; the tokenizer itself sees any other. With `letter_runs`, also between an ASCII letter
    and another ASCII character, and A-Z are lower-cased, but for letters that a combining mark may follow: it joins some
    capitals in another way than small letters. What is in `whole`, in any case, stays as it is.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if letter_runs and len(data):
        cut, lower = _LETTER[data[:-1]] & _OTHER[data[1:]], _UPPER[data]
        lower[:-1] &= data[1:] < 128
        folded = data.tobytes().lower()
        for name in whole:
            at = folded.find(name.lower())
            while at >= 0:
                cut[at : at + len(name) - 1] = lower[at : at + len(name)] = False
                at = folded.find(name.lower(), at + 1)
        begins[1:] |= cut
        data = data + (lower.view(np.uint8) << 5)
    opens = bounds[:-1][bounds[:-1] < len(data)]
    begins[opens] = inside[opens]
    starts = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data[inside])])
    return words, np.searchsorted(np.flatnonzero(begins), bounds[1:])


@lru_cache(1)
def _word_encoder(tokenizer: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encodes texts word by word into one array and the ends of the texts in it.

    What was encoded once is remembered while the Python worker lives. When that takes too much memory, words that came up only once are forgotten.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker for each core
    from tokenizers import Tokenizer

    model, spec = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
    added = spec.get("added_tokens") or []
    letter_runs = spec.get("normalizer") == _LOWER and spec.get("pre_tokenizer") == _LETTER_RUNS and not any(t["single_word"] or t["normalized"] for t in added)
    whole = [t["content"].encode() for t in added]
    letters_only = letter_runs and not any(w.isalpha() for w in whole)
    merge = model.model.tokenize
    known: dict[bytes, int] = {}  # word -> its place in `first`
    first, flat = np.zeros(1, np.int64), np.zeros(0, np.uint32)
    again, held = np.zeros(0, bool), 0  # whether each known word came up in a later lookup, and the bytes that all take

    def taken(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the known words at these places one after another, and where each word begins, with the end."""
        sizes = first[at + 1] - first[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return flat[np.arange(ends[-1]) + np.repeat(first[at] - ends[:-1], sizes)], ends

    def forget() -> None:
        nonlocal first, flat, again, held
        kept = [w for w, a in zip(known, again.tolist(), strict=True) if a]
        held = sum(map(len, kept)) + _ENTRY * len(kept)
        if held > _REMEMBERED // 2:
            kept, again, held = [], np.zeros(len(again), bool), 0
        flat, first = taken(np.flatnonzero(again))
        known.clear()
        known.update(zip(kept, range(len(kept)), strict=True))
        again = np.zeros(len(kept), bool)

    def made(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and their end for each. Small ASCII letters alone are one piece already, so the model takes them as they are."""
        plain = [letters_only and w.isalpha() and w.islower() for w in words]
        others = iter(model.encode_batch_fast([w.decode() for w, p in zip(words, plain, strict=True) if not p], add_special_tokens=False))
        ids, ends = [], []  # no list for each word, as Python's garbage collector would go through them again and again
        for w, p in zip(words, plain, strict=True):
            ids += [t.id for t in merge(w.decode())] if p else next(others).ids
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.array(ends, np.int64)

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nonlocal first, flat, again, held
        words, counts = _words(texts, letter_runs, whole)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if held > _REMEMBERED:
            forget()
        new, firsts, flats, total = [w for w in distinct if w not in known], [first], [flat], len(flat)
        for part in (new[i : i + _WORDS] for i in range(0, len(new), _WORDS)):
            ids, ends = made(part)
            known.update(zip(part, range(len(known), len(known) + len(part)), strict=True))
            firsts.append(ends + total)
            flats.append(ids)
            total += len(ids)
        at = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
        again[at[at < len(again)]] = True
        if new:
            first, flat, again = np.concatenate(firsts), np.concatenate(flats), np.append(again, np.zeros(len(new), bool))
            held += sum(map(len, new)) + _ENTRY * len(new)
        ids, ends = taken(at[words.indices.to_numpy()])
        return ids, ends[counts]

    return encode


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text cut at white space into pieces of bounded length; a longer word stays whole."""
    at = 0
    while len(text) - at > _PIECE:
        cut = max(text.rfind(c, at + 1, at + _PIECE) for c in SPACES)
        if cut < 0:
            cut = min((c for c in (text.find(c, at + 1) for c in SPACES) if c > 0), default=len(text))
        yield text[at:cut]
        at = cut
    yield text[at:]


def _files(tokenizer: str, end_id: int, file_tokens: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, partition = _word_encoder(tokenizer), TaskContext.get().partitionId()
    before, held, doc_ids, sizes, found = 0, 0, [], [], []
    packed = lambda: pa.RecordBatch.from_arrays([pa.array([packed_file(partition, before, doc_ids, sizes, np.concatenate(found))], pa.binary())], ["content"])
    for batch in in_parts(batches, "text", _PIECE):
        if len(batch) == 1:  # may be longer than a piece
            ids = np.concatenate([encode(pa.array([piece], pa.binary()))[0] for piece in _pieces(batch["text"].cast(pa.binary())[0].as_py() or b"")])
            ends = np.array([len(ids)])
        else:
            ids, ends = encode(batch["text"])
        found.append(np.insert(ids, ends, np.uint32(end_id)))
        doc_ids += batch["doc_id"].to_pylist()
        sizes += (np.diff(ends, prepend=0) + 1).tolist()
        held += len(found[-1])
        if held >= file_tokens:
            yield packed()
            before, held, doc_ids, sizes, found = before + held, 0, [], [], []
    if sizes:
        yield packed()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, file_tokens: int = FILE_TOKENS) -> None:
    """Encode all texts, each followed by `end_id`, and write them below `path` in ascending order of `doc_id`.

    tokenizer: the JSON text of a tokenizer that drops white space and never joins what white space parts.
    Spark's own writer commits the files, one for each row, so any file system will do and lost tasks are made again.
    """
    ordered = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(partial(_files, tokenizer, end_id, file_tokens), "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads = np.array([np.frombuffer(c.as_buffer(), "<u8", 6, len(MARK)) for c in batch["head"]], np.int64).reshape(-1, 6)
        yield pa.RecordBatch.from_arrays([pa.array(heads[:, 0]), pa.array(heads[:, 3])], ["partition", "tokens"])


def _documents(with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            file = TokenFile(content.as_buffer())
            ends = file.ends.astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            ids = list(file.documents()) if with_ids else file.documents()
            columns = {
                "partition": pa.array(np.full(len(ends), file.partition, np.int64)), "doc_id": pa.array(file.doc_ids, mask=file.has_id == 0),
                "place": pa.array(starts + file.before), "n_tokens": pa.array(ends - starts),
                "ids_crc32": pa.array([zlib.crc32(i.astype("<u4", copy=False)) for i in ids], pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.uint32())).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files below `path`: `doc_id`, `start` (tokens of all documents before it), `n_tokens`,
    `ids_crc32` (of its ids as little-endian unsigned 32-bit integers) and, if asked for, the `ids` themselves."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    heads = files.select(F.substring("content", 1, len(MARK) + 6 * 8).alias("head"))  # Python needs no more of a file here
    totals = heads.mapInArrow(_heads, "partition long, tokens long").groupBy("partition").agg(F.sum("tokens").alias("tokens"))
    # One row per partition of the writing job, however much it wrote.
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("partition", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("begin"))
    schema = "partition long, doc_id long, place long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    found = files.mapInArrow(partial(_documents, with_ids), schema).join(begins, "partition")
    return found.select("doc_id", (F.col("begin") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
