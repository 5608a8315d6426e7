"""Predict the language of texts by cross-parsing them with labelled text.

For each language a suffix automaton holds a sample of labelled text. A new text is cut greedily
into the longest phrases that occur in the sample; the fewer phrases it needs for its length, the
closer it is to the language. The language with the fewest phrases wins.

Letters count in lower case, everything between words as one space. Texts that are null or have no
letter get `und` and score 0. Ties go to the language that comes first in the alphabet. Documents without a
language or text teach nothing. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdcflow.llm.words import in_parts

#: Symbols of labelled text that each language learns from, and the documents they come from.
SAMPLE_SYMBOLS = 20_000
SAMPLE_DOCS = 200
#: Long texts are parsed in stretches of so many symbols, many stretches at a time.
STRETCH = 1024
LANES = 4096
#: Letters written with one symbol, and values of a digit of the others.
SINGLE, DIGITS = 240, 250
UNDETERMINED = "und"
_BREAK = np.uint32(1 << 31)


def suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Edges of the states that read all substrings of a text; state 0 has read nothing."""
    edges, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in edges[at]:
            edges[at][c] = new
            at = link[at]
        if at >= 0:
            to = edges[at][c]
            if length[to] > length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = copy
                while at >= 0 and edges[at].get(c) == to:
                    edges[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return edges


class CrossParser:
    """Suffix automata of several languages as one table of moves.

    Symbol 0 is the space between words, 1 a letter that no sample has, the last one padding. Letters
    beyond the first `SINGLE` of all samples are written with three symbols: a mark and two digits.
    """

    def __init__(self, samples: dict[str, str]) -> None:
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text if c.isalpha()})
        self.symbol_of = np.zeros(0x110000, np.uint8)
        for code in range(0x250):
            self.symbol_of[code] = chr(code).isalpha()
        self.symbol_of[0x250:] = 1
        self.wide = np.zeros(0x110000, np.uint32)  # number of a letter that takes three symbols, from 1
        for i, c in enumerate(letters):
            self.symbol_of[ord(c)] = i + 2 if i < SINGLE else SINGLE + 2 + (i - SINGLE) // DIGITS**2
            self.wide[ord(c)] = max(0, i - SINGLE + 1)
        self.width = len(letters) + 3 if len(letters) <= SINGLE else 256
        tables, self.roots, base = [], [], 0
        for language in self.languages:
            edges = suffix_automaton(self.symbols([samples[language]])[0][:SAMPLE_SYMBOLS].tolist())
            start = np.full(self.width, base, np.uint32)
            for c, to in edges[0].items():
                start[c] = base + to
            table = np.tile(start | _BREAK, (len(edges), 1))  # no edge: a new phrase begins with this symbol
            for at, out in enumerate(edges):
                table[at, list(out)] = [base + to for to in out.values()]
            table[:, -1] = np.arange(base, base + len(edges))
            tables.append(table)
            self.roots.append(base)
            base += len(edges)
        self.moves = np.concatenate(tables).ravel() if tables else np.zeros(0, np.uint32)

    def symbols(self, texts: list[str]) -> list[np.ndarray]:
        """Each text as symbols, with one space between words."""
        out = []
        for text in texts:
            codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            s, wide = self.symbol_of[codes], self.wide[codes]
            if wide.any():
                at = np.flatnonzero(wide)
                s = np.repeat(s, np.where(wide, 3, 1))
                first, number = at + 2 * np.arange(len(at)), wide[at] - 1
                s[first + 1], s[first + 2] = number // DIGITS % DIGITS + 2, number % DIGITS + 2
            gap = s == 0
            out.append(s[~(gap & np.concatenate([[True], gap[:-1]]))])
        return out

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text and language."""
        pieces, owner = [], []
        for i, s in enumerate(self.symbols(texts)):
            for at in range(0, len(s), STRETCH):
                pieces.append(s[at : at + STRETCH])
                owner.append(i)
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        order = sorted(range(len(pieces)), key=lambda i: len(pieces[i]))
        for lo in range(0, len(order), LANES):
            lanes = order[lo : lo + LANES]
            steps = np.full((len(pieces[lanes[-1]]), len(lanes)), self.width - 1, np.uint8)
            for k, i in enumerate(lanes):
                steps[: len(pieces[i]), k] = pieces[i]
            state = np.repeat(np.array(self.roots, np.uint32)[:, None], len(lanes), 1)
            found = np.ones(state.shape, np.int64)
            for symbols in steps:
                state = self.moves[state.astype(np.int64) * self.width + symbols]
                found += state >> np.uint32(31)
                state &= ~_BREAK
            np.add.at(counts, [owner[i] for i in lanes], found.T)
        return counts


def _predictor(parser: CrossParser):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            counts = parser.phrases([t or "" for t in batch["text"].to_pylist()])
            best = counts.argmin(1)
            ranked = np.sort(np.maximum(counts, 1), 1)
            score = ranked[:, 1] / (ranked[:, 0] + ranked[:, 1]) if ranked.shape[1] > 1 else np.ones(len(counts))
            yield pa.RecordBatch.from_arrays([
                batch["doc"], batch["has_letter"], pa.array([parser.languages[i] for i in best], pa.string()), pa.array(score, pa.float64()),
            ], ["doc", "has_letter", "lang_pred", "score"])

    return predict


def learned(docs: DataFrame) -> CrossParser:
    """Learn from a bounded sample of documents with `lang` and `text`, the same for the same documents."""
    usable = docs.filter(docs["lang"].isNotNull() & docs["text"].rlike(r"\p{L}"))
    ranked = usable.select("lang", F.substring("text", 1, SAMPLE_SYMBOLS // 10).alias("text"), F.xxhash64("text").alias("h"))
    few = ranked.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text"))).filter(F.col("n") <= SAMPLE_DOCS)
    samples: dict[str, list[str]] = {}
    for row in few.orderBy("lang", "n").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text)
    return CrossParser({lang: " ".join(texts) for lang, texts in samples.items()})


def predicted(docs: DataFrame, parser: CrossParser, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in `keep`, `lang_pred` and `score`, from 0 to 1."""
    letter = F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), docs["text"].alias("text"), letter.alias("has_letter"))
    if not parser.languages:
        return rows.select("doc.*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(_predictor(parser), f"doc {rows.schema['doc'].dataType.simpleString()}, has_letter boolean, lang_pred string, score double")
    known = F.col("has_letter")
    return found.select("doc.*", F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"), F.when(known, F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by the checksum of their id, that teach nothing and measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
