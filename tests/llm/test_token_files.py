"""Files of token ids: every token, place and checksum against the tokenizer itself. All texts are made up for the test."""

import json
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cdcflow.llm import token_files
from cdcflow.llm.queries import write_and_read_tokens
from cdcflow.llm.token_files import TokenFile, packed_file

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "Plain words, and Plain words again.", None, "", " \n\t ", "no\u00a0break \x1c and\u2028line", "ÀÉ ΑΣ İ e\u0301 \u0301x", "it's 12,345 <|endoftext|>!",
    "\x00 nul", "x" * 5000, "long text " * 3000, "日本語のテキスト 한국어", "Plain words, and Plain words again.",
]


def test_any_token_is_read_directly():
    rng = np.random.default_rng(3)
    for ids in (rng.integers(0, 50_000, 3000), rng.integers(0, 256, 700), np.array([0, 255, 256, 65535, 65536, 2**32 - 1]), np.zeros(0, int)):
        ids = ids.astype(np.uint32)
        file = TokenFile(packed_file(0, 0, [7], [len(ids)], ids))
        assert [file[i] for i in range(len(ids))] == ids.tolist()
        for a, b in ((0, len(ids)), (1, len(ids) // 2), (len(ids) // 3, len(ids)), (len(ids), len(ids))):
            assert file.between(a, max(a, b)).tolist() == ids[a : max(a, b)].tolist()
        with pytest.raises(IndexError):
            file[len(ids)]


@pytest.mark.parametrize("small", [True, False])
def test_round_trip(spark, tmp_path, monkeypatch, small):
    rows = [(i * 3, t, "clash", 1) for i, t in reversed(list(enumerate(TEXTS)))] + [(None, "without id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)
    with open(MODEL, encoding="utf-8") as file:
        token_files.write_tokens(docs, str(tmp_path / "t"), file.read(), end_id=1, file_tokens=50 if small else 1 << 20)
    model, start = Tokenizer.from_file(MODEL), 0
    found = sorted(token_files.read_tokens(spark, str(tmp_path / "t"), with_ids=True).collect(), key=lambda r: r.start)
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, [(None, "without id"), *((i * 3, t) for i, t in enumerate(TEXTS))], strict=True):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_long_texts_are_cut_at_white_space(monkeypatch):
    monkeypatch.setattr(token_files, "_PIECE", 10)
    for text in (b"", b"short", b"one two three four", b"averyveryverylongword and more", b"averyveryverylongword", b" " * 35):
        pieces = list(token_files._pieces(text))
        assert b"".join(pieces) == text
        assert [w for p in pieces for w in p.split()] == text.split()


def test_words_are_encoded_once_whatever_case_and_signs_they_stand_in(monkeypatch):
    asked = []

    class Recorded:
        def __init__(self, found):
            self.found, self.model = found, self

        def tokenize(self, word):
            asked.append(word)
            return self.found.model.tokenize(word)

        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return self.found.encode_batch_fast(words, **options)

    with open(MODEL, encoding="utf-8") as file:
        content = file.read()
    found = Tokenizer.from_str(content)
    monkeypatch.setattr("tokenizers.Tokenizer.from_str", lambda _: Recorded(found))
    monkeypatch.setattr(token_files.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    token_files._word_encoder.cache_clear()
    texts = ["Stone, stone. STONE; stone", "stone! Stone: river, River."]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": texts})
    (file,) = token_files._files(content, 1, 1 << 20, iter([batch]))
    token_files._word_encoder.cache_clear()
    content = TokenFile(file["content"][0].as_buffer())
    assert content.between(0, content.tokens).tolist() == [i for t in texts for i in [*found.encode(t, add_special_tokens=False).ids, 1]]
    assert sorted(asked) == ["!", ",", ".", ":", ";", "river", "stone"]


def test_only_words_that_come_again_stay_remembered(monkeypatch):
    with open(MODEL, encoding="utf-8") as file:
        content = file.read()
    model, asked = Tokenizer.from_str(content), []

    class Recorded:
        def __init__(self):
            self.model = self

        def tokenize(self, word):
            asked.append(word)
            return model.model.tokenize(word)

        def encode_batch_fast(self, words, **options):
            return model.encode_batch_fast(words, **options)

    monkeypatch.setattr("tokenizers.Tokenizer.from_str", lambda _: Recorded())
    monkeypatch.setattr(token_files, "_REMEMBERED", 20_000)
    token_files._word_encoder.cache_clear()
    encode = token_files._word_encoder(content)
    token_files._word_encoder.cache_clear()
    rng = random.Random(7)
    made = lambda n: ["".join(rng.choices("abcdefghij", k=9)) for _ in range(n)]  # made-up words
    once = [" ".join(["stone", *made(60)]) for _ in range(6)]
    often = made(110)
    asked_first = None
    for i, text in enumerate([*once, once[0], *[" ".join(rng.sample(often, 80)) for _ in range(20)], *once]):
        ids, ends = encode(pa.array([text]))
        assert ids.tolist() == model.encode(text, add_special_tokens=False).ids and ends.tolist() == [len(ids)]
        if i == len(once):
            asked_first = list(asked)
    assert asked_first.count("stone") == 1 and asked_first.count(once[0].split()[1]) == 2


def test_reading_takes_little_memory_however_much_a_file_holds():
    ids = np.random.default_rng(5).integers(0, 50_000, 3 << 20).astype(np.uint32)
    sizes = [1 << 10] * (2 << 10) + [1 << 20]
    batch = pa.RecordBatch.from_pydict({"content": pa.array([packed_file(0, 0, list(range(len(sizes))), sizes, ids)], pa.binary())})
    tracemalloc.start()
    (found,) = token_files._documents(False, iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    ends = np.cumsum(sizes)
    assert found["ids_crc32"].to_pylist() == [zlib.crc32(i.tobytes()) for i in np.split(ids, ends[:-1])]
    assert peak < 40 << 20


@pytest.mark.parametrize("change", ["none", "cased", "joined signs", "added letters"])
def test_words_in_any_surroundings(change):
    with open(MODEL, encoding="utf-8") as file:
        spec = json.load(file)
    if change == "cased":
        spec["normalizer"] = None
    elif change == "joined signs":
        spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = r"\S+"
    elif change == "added letters":
        spec["added_tokens"].append(spec["added_tokens"][0] | {"id": 49408, "content": "stop"})
    tokenizer = json.dumps(spec)
    # Made-up texts of pieces that tokenizers treat in a special way, among them letters that only join a mark in lower case.
    parts = ["H\u0331", "h\u0331", "I\u0307", "=\u0338", "E\u0301", "\u03a3", "\u212a", "'S", "'", "'re", "'LL", "Stop", "stop", "x", "X", "12", "_", "...", "-", " ", "\t",
             "\x1c", "\x00", "\u00a0", "\u00df", "<|endoftext|>", "<|EndOfText|>", "<|", "|>", "endoftext", "\u65e5\u672c", "\U0001f600"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)] + [None, ""]
    ids, ends = token_files._word_encoder(tokenizer)(pa.array(texts)[7:])
    model = Tokenizer.from_str(tokenizer)
    assert [i.tolist() for i in np.split(ids, ends)[:-1]] == [model.encode(t or "", add_special_tokens=False).ids for t in texts[7:]]


def test_empty_table_and_missing_setting(spark, tmp_path, monkeypatch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert write_and_read_tokens(spark, str(tmp_path), MODEL).count() == 0
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        write_and_read_tokens(spark, str(tmp_path))
