"""The training-data operators against plain-Python versions, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

import corpus_pipeline
from cdcflow.llm import decontamination, html, languages, lines, near_duplicates, packing, quality, token_counts, urls
from cdcflow.llm.components import components
from cdcflow.llm.words import LETTERED, SPACED, hashed_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string"
RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choice("abcdeéü") for _ in range(RANDOM.randint(2, 6))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(VOCABULARY) for _ in range(n))


def edited(text: str, at: list[int]) -> str:
    words = text.split()
    for i in at:
        words[i] = f"new{i}"
    return " ".join(words)


BASE = prose(200, 1)
ODD = [None, "", " \n\t", "One", "one two", "Ünï\u00a0code 3 ***", "a b c a b c a b c\na b c a b c a b c\n\nx", "w " * 3000, "a\x00b c d e", "a b c d e"]
TEXTS = [*ODD, BASE, BASE.upper().replace("É", "é").replace("Ü", "ü"), edited(BASE, [20]), edited(BASE, list(range(0, 200, 5))), prose(300, 2), prose(90, 3) + "\n" + BASE]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "xx", None if i % 5 == 0 else f"s{i % 2}", None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.select("doc_id", *columns).collect()}


@pytest.mark.parametrize(("classes", "pattern"), [(SPACED, r"[^\x20\x09-\x0D]+"), (LETTERED, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_agree_with_words(classes, pattern):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in TEXTS]
    found = hashed_words(pa.array(TEXTS), classes)
    hash_of = {}
    for text, a, b in zip(lower, found.first[:-1], found.first[1:], strict=True):
        words = re.findall(pattern, text)
        assert len(words) == b - a
        assert all(hash_of.setdefault(w, h) == h for w, h in zip(words, found.hashes[a:b].tolist(), strict=True))
    assert len(set(hash_of.values())) == len(hash_of)


def test_quality_measures(docs):
    found = by_id(quality.judged(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in enumerate(TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered), failed)
        assert found[i][:-1] == expected
        assert not (failed and found[i][-1])
    kept = {r.doc_id for r in quality.filtered(docs).collect()}
    assert kept == {i for i, row in found.items() if row[-1]}


def test_lines_of_a_site(spark):
    rows = [(i, f"own line {i}\nsame on all pages\n\nend {i}", "xx", "s" if i % 2 else None, 0, "x") for i in range(20)]
    rows += [(50, None, None, "s", None, None), (51, "same on all pages", None, "other", 1, None)]
    found = by_id(lines.without_boilerplate(spark.createDataFrame(rows, SCHEMA), max_share=0.3), "text", "n_chars")
    for i in range(20):
        assert found[i][0] == f"own line {i}\n\nend {i}"
        assert found[i][1] == len(found[i][0])
    assert found[50][0] is None
    assert found[51][0] == "same on all pages"


def test_one_of_many_copies_stays_whole(spark, tmp_path):
    page = lambda seed: "\n".join(prose(12, seed + i) + " the of and" for i in range(8))
    rows = [(i, page(9000) if i < 10 else page(100 * i) + "\nsame on all other pages", "xx", "s", 0, "x") for i in range(40)]
    near = lambda i: page(5000) + f"\nown words of copy {i}"
    rows += [(i, near(i), "xx", "s", 0, "x") for i in range(40, 50)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(30, 7))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    whole = defaultdict(dict)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        whole[r.doc_id][r.piece] = r.text
    assert {i: "".join(t for _, t in sorted(x.items())) for i, x in whole.items()} == {
        0: page(9000), **{i: page(100 * i) for i in range(10, 40)}, 40: near(40)}


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block")], "host string, path string, verdict string")
    given = {
        "http://A.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.org?q=/es/": ("x.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "x://y.org/a://b/": ("y.org", "/a://b/", "org/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls_given = [*given, None]
    found = urls.judged_urls(spark.createDataFrame(list(enumerate(urls_given)), "page_id long, url string"), rules)
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {i: given[u] for i, u in enumerate(urls_given)}


def test_packing_keeps_all_words_and_rules(docs):
    rows = packing.packed(docs, capacity=120, with_text=True).collect()
    whole, filled, sources, copies = defaultdict(dict), Counter(), Counter(), Counter()
    source_of = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        whole[r.doc_id][r.piece] = r.text
        filled[r.sequence_id] += r.n_words
        sources[r.sequence_id, source_of[r.doc_id]] += source_of[r.doc_id] is not None
        copies[r.sequence_id, " ".join((TEXTS[r.doc_id] or "").lower().split())] += 1
    for i, text in enumerate(TEXTS):
        assert "".join(t for _, t in sorted(whole[i].items())) == (text or "").lstrip(" \t\n")
    assert max(filled.values()) <= 120
    assert max(sources.values()) == 1
    assert max(copies.values()) == 1


def test_tightest_compatible_sequence():
    s = packing.Sequences(10)
    assert [s.place(7, 1), s.place(6, 2), s.place(3, 1), s.place(3, 0), s.place(1, 2)] == [(0, 0), (1, 0), (1, 1), (0, 1), (2, 0)]


def test_greedy_piece_counts():
    starts, more = ["a", "ab", "abc", "b"], ["a", "b", "c", "bc", "cab", "bcab"]
    counter = token_counts.PieceCounter(starts, more)

    def greedy(word):
        n, at = 0, 0
        while at < len(word):
            size = max((len(p) for p in (more if at else starts) if word.startswith(p, at)), default=0)
            if not size:
                return 0
            n, at = n + 1, at + size
        return n

    r = random.Random(1)
    for _ in range(3000):
        word = "".join(r.choice("aabbccd") for _ in range(r.randint(1, 12)))
        assert counter.count(word) == greedy(word), word


def test_greedy_piece_counts_with_bare_mark_and_bytes():
    starts, more = ["", "a", "ab", "abc"], ["b", "bc", "cab", "ñ", "éa"]
    counter = token_counts.PieceCounter(starts, more, has_bytes=True)

    def greedy(word):
        at = max(len(p) for p in starts if word.startswith(p))
        n = 1
        while at < len(word):
            size = max((len(p) for p in more if word.startswith(p, at)), default=0)
            n, at = n + (1 if size else len(word[at].encode())), at + max(size, 1)
        return n

    r = random.Random(1)
    for _ in range(3000):
        word = "".join(r.choice("aabbccñé字") for _ in range(r.randint(1, 12)))
        assert counter.count(word) == greedy(word), word
    assert counter.count("字" * 1000) == 3001
    assert token_counts.PieceCounter(["", "a"], ["1"]).count("111") == 4
    assert token_counts.PieceCounter(["a"], ["1"], has_bytes=True).count("1") == 4


def test_token_counts(docs):
    found = by_id(token_counts.token_counts(docs, (["w", "one"], ["x"])), "n_words", "n_tokens", "n_unknown")
    assert found[0] == found[1] == (0, 0, 0)
    assert found[4] == (2, 2, 1)
    assert found[7] == (3000, 3000, 0)


def test_benchmark_passages(spark, docs):
    words = BASE.split()
    items = [(1, " ".join(words[10:40])), (2, "one two"), (10, " ".join(words[12:30])), (3, None), (4, "")]
    found = decontamination.searched(docs, spark.createDataFrame(items, "item_id long, text string"))
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in found.collect():
        text, hit, ids = lower(TEXTS[r.doc.doc_id]), set(), set()
        for item, t in items:
            t = lower(t)
            n = min(13, len(t))
            for window in {tuple(t[i : i + n]) for i in range(len(t) - n + 1)} if n else ():
                for at in range(len(text) - n + 1):
                    if tuple(text[at : at + n]) == window:
                        hit.update(range(at, at + n))
                        ids.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(text), len(hit), sorted(ids))
        assert r.contaminated == bool(hit and 20 * len(hit) >= len(text))


def test_main_text():
    # A page made up for the test.
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="ad">Buy now</div><article><h1>A &amp; B</h1><p><b>Short.<br><p>Two
      lines&nbsp;here</p><div class="share"><a href="#">Share</a></div><p>End.</p><section class="comments"><p>Nice page!</p></section></article>
      <aside><p>More</p></aside><footer>&copy; us</footer>"""
    assert html.main_text(page) == "A & B\nShort.\nTwo lines here\nEnd."
    assert html.main_text(None) == html.main_text("") == ""


def test_article_keeps_links_and_text_behind_open_buttons():
    assert html.main_text("<article><p>One.</p><p><a href=x>A linked paragraph</a></p><p>Two.</p></article>") == "One.\nA linked paragraph\nTwo."
    assert html.main_text("<article><p>One.</p><button>Go<p>Two.</p><select><option>x</select><p>Three.</p></article>") == "One.\nGo\nTwo.\nThree."
    assert html.main_text("<main><p>One.</p></main><aside><article><p>Other news</p></article></aside>") == "One."


@pytest.mark.parametrize("text", [
    "The cat and the dog of the house were in the garden for most of the day, and it was warm.",
    "Кошка и собака весь день сидели в саду возле старого дома, и погода была очень хорошая.",
])
def test_blocks_of_pages_without_an_article(text):
    # Pages made up for the test: nothing but the text of the blocks tells the menu from the article.
    menu = "<div><a>Home</a> <a>News</a> <a>About</a></div>"
    page = f"""{menu}<div>Log in</div><h1>Title</h1><p>By Ann</p><p>{text}</p><p>Short.</p><p><a>One link</a></p><p>{text}</p>
      <div>Tags</div><div>All of them</div><div><a>a</a></div><div><a>b</a></div><div><a>c</a></div><p>© us</p>"""
    found = html.blocks(page)
    first = html.first_labels(found)
    assert first == [False, None, None, None, True, None, None, True, None, None, False, False, False, False]
    assert html.final_labels(found, first) == [False, False, *[True] * 7, False, *[False] * 4]
    assert html.main_text(page) == f"Title\nBy Ann\n{text}\nShort.\nOne link\n{text}\nTags"
    assert html.main_text(f"{menu}<p>Short text only.</p>") == "Short text only."


def test_pages_with_odd_rows(spark):
    rows = [(1, "u", None, "x"), (1, "u", "<p>a", "y"), (None, None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html.extracted(pages).collect()), key=str) == [(1, "u", "", 0), (1, "u", "a", 1), (None, None, "", 0)]
    assert html.extracted(pages.limit(0)).collect() == []


def test_near_duplicates(docs):
    found = by_id(near_duplicates.grouped(docs, shingle=3, percent=85), "n_shingles", "component_id", "kept")
    shingles = []
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(TEXTS)))
    for i, x in enumerate(shingles):
        for j in range(i):
            if x and shingles[j] and 100 * len(x & shingles[j]) >= 85 * len(x | shingles[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(shingles)}


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 35), (30, 40)]
    found = {r.node: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, 35: 30, 40: 30}


def test_languages(spark):
    texts = {"aa": "the cat and the dog of that house were in the garden ", "bb": "der hund und die katze waren nicht im garten "}
    rows = [(i, texts[lang] * 5, lang) for i, lang in enumerate(["aa", "bb"] * 10)] + [(90, None, "aa"), (91, "12 !", "bb"), (92, "The garden of that cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(languages.predicted(docs, languages.learned(docs)), "lang_pred", "score")
    assert all(found[i][0] == lang for i, _, lang in rows[:20])
    assert found[90] == found[91] == ("und", 0.0)
    assert found[92][0] == "aa"


def test_languages_with_many_letters():
    letters = {"xa": [chr(0x4E00 + i) for i in range(600)], "xb": [chr(0x5E00 + i) for i in range(600)]}
    r = random.Random(6)
    made = lambda lang, n: "".join(r.choice(letters[lang]) for _ in range(n))
    parser = languages.CrossParser({lang: made(lang, 6000) + "abc" for lang in letters})
    assert len({tuple(s.tolist()) for s in parser.symbols([c for both in letters.values() for c in both])}) == 1200
    for lang, column in (("xa", 0), ("xb", 1)):
        counts = parser.phrases([made(lang, 200)])[0]
        assert counts[column] < counts[1 - column]
