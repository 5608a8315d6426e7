"""Count the word pieces of texts without building them.

A word is cut greedily: the longest piece of the vocabulary that starts it, then the longest
continuation piece, and so on. A trie over the pieces carries failure links, so a word is read once
from left to right: when no edge fits, the link pops as many pieces as were computed beforehand
and moves to the state of what is left.

A word that no marked piece starts begins with the bare mark, followed by continuation pieces. A
character without a piece counts as its UTF-8 bytes if the vocabulary has pieces for bytes. Without
them, or without the bare mark, a word that can't be cut up is one unknown token.

Null and empty texts have no tokens. Repeated rows are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.words import SPACED, hashed_words, in_parts

#: Marks the pieces that start a word.
WORD_START = "▁"
_REMEMBERED = 1 << 20


class PieceCounter:
    """Automaton over word pieces; state 0 reads the start of a word, state 1 a continuation.

    An empty string among `starts` is the bare mark. With `has_bytes`, any character can be written in bytes.
    """

    def __init__(self, starts: Iterable[str], continuations: Iterable[str], has_bytes: bool = False) -> None:
        starts, continuations = list(starts), list(continuations)
        self.has_bytes = has_bytes
        self.edges: list[dict[str, int]] = [{}, {}]
        cost: dict[int, int] = {}  # tokens of the piece that ends in a state
        for root, pieces in ((0, starts), (1, continuations)):
            for piece in pieces:
                at = root
                for c in piece:
                    if c not in self.edges[at]:
                        self.edges[at][c] = len(self.edges)
                        self.edges.append({})
                    at = self.edges[at][c]
                if piece or root == 0:
                    cost[at] = 1
        if has_bytes:
            for c in {c for piece in (*starts, *continuations) for c in piece}:
                at = self.edges[1].setdefault(c, len(self.edges))
                if at == len(self.edges):
                    self.edges.append({})
                cost.setdefault(at, len(c.encode()))
            cost.setdefault(0, len(WORD_START.encode()))
        self.link: list[int] = [-1] * len(self.edges)
        self.pops: list[int] = [0] * len(self.edges)
        if 0 in cost:
            self.link[0], self.pops[0] = 1, cost[0]
        level = [0, 1]
        while level:  # in order of length, as links lead to shorter strings
            below = []
            for parent in level:
                for c, at in self.edges[parent].items():
                    below.append(at)
                    if at in cost:
                        self.link[at], self.pops[at] = 1, cost[at]
                        continue
                    back, popped = self.link[parent], self.pops[parent]
                    while back >= 0 and c not in self.edges[back]:
                        popped += self.pops[back]
                        back = self.link[back]
                    if back >= 0:
                        self.link[at], self.pops[at] = self.edges[back][c], popped
            level = below

    def count(self, word: str) -> int:
        """Number of pieces, or 0 if the word can't be cut up."""
        at, pieces, edges, link, pops = 0, 0, self.edges, self.link, self.pops
        for c in word:
            while c not in edges[at]:
                pieces += pops[at]
                at = link[at]
                if at < 0:
                    if not self.has_bytes:
                        return 0
                    pieces, at = pieces + len(c.encode()), 1
                    break
            else:
                at = edges[at][c]
        while at > 1:
            pieces += pops[at]
            at = link[at]
        return pieces if at == 1 else 0


def sentencepiece_vocabulary(path: str) -> tuple[list[str], list[str], bool]:
    """Of a sentencepiece model file: pieces that start a word, without their mark, all others, and whether bytes have pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p[1:] for p in pieces if p[0] == WORD_START], [p for p in pieces if p[0] != WORD_START], any(model.is_byte(i) for i in ids)


def _counter(pieces: PieceCounter):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}  # hash of a word -> its pieces
        for batch in in_parts(batches, "text"):
            words = hashed_words(batch["text"], SPACED_AS_IS)
            distinct, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(known) > _REMEMBERED:
                known.clear()
            sizes = np.zeros(len(distinct), np.int64)
            current, text = -1, b""
            for i in np.argsort(at).tolist():  # in the order of the texts, so each text is decoded once
                h, a = int(distinct[i]), int(at[i])
                n = known.get(h)
                if n is None:
                    t = int(np.searchsorted(words.first, a, "right")) - 1
                    if t != current:
                        current, text = t, batch["text"][t].as_py().encode()
                    n = known[h] = pieces.count(text[words.start[a] : words.end[a]].decode())
                sizes[i] = n
            per_word = sizes[which]
            total = np.concatenate([[0], np.cumsum(np.maximum(per_word, 1))])
            unknown = np.concatenate([[0], np.cumsum(per_word == 0)])
            yield pa.RecordBatch.from_arrays([
                batch["doc"], pa.array(np.diff(words.first), pa.int64()),
                pa.array(np.diff(total[words.first]), pa.int64()), pa.array(np.diff(unknown[words.first]), pa.int64()),
            ], ["doc", "n_words", "n_tokens", "n_unknown"])

    return count


#: White-space separated words with their case.
SPACED_AS_IS = np.where(SPACED == 0, 0, np.arange(256)).astype(np.uint8)


def token_counts(docs: DataFrame, vocabulary: tuple[list[str], list[str]] | tuple[list[str], list[str], bool], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in `keep`, `n_words`, `n_tokens` and `n_unknown`.

    vocabulary: pieces that start a word, an empty one for the bare mark, continuation pieces, and whether bytes have pieces.
    """
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("doc"), docs["text"].alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_words long, n_tokens long, n_unknown long"
    return rows.mapInArrow(_counter(PieceCounter(*vocabulary)), schema).select("doc.*", "n_words", "n_tokens", "n_unknown")
