"""Drop the lines that a site repeats on many of its pages.

A line counts once per page, and pages with the same lines count as one, so copies of a document
don't make its lines boilerplate. A line's frequency is the number of the site's different pages
that hold it, divided by all different pages of the site; lines above the ratio on at least
`min_pages` pages are boilerplate and go. Blank lines stay, and a page that loses all its lines keeps an empty text.
Null texts stay null; pages without a site form one site of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.expressions import WORD

MAX_SHARE = 0.05
MIN_PAGES = 4
#: Pages of one site are dealt to so many groups when they meet the site's boilerplate lines.
SPREAD = 64


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(pages: DataFrame, site: Column, text: Column, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site (`site`), the hashes of its boilerplate lines (`lines`).

    The list is short by definition: a site whose pages have n distinct lines on average
    has at most n / max_share of them.
    """
    hashes = F.transform(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)), _line_hash)
    different = pages.select(site.alias("site"), F.coalesce(F.array_distinct(hashes), F.array().cast("array<long>")).alias("held")).distinct()
    # null marks the page itself, so pages and their lines are counted in one pass
    found = different.select("site", F.explode(F.concat(F.array(F.lit(None).cast("long")), "held")).alias("line"))
    counts = found.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("line").isNull() | (F.col("pages") >= min_pages))
    per_site = counts.groupBy("site").agg(
        F.max(F.when(F.col("line").isNull(), F.col("pages"))).alias("total"),
        F.collect_list(F.when(F.col("line").isNotNull(), F.struct("line", "pages"))).alias("counted"),
    )
    over = F.filter("counted", lambda x: x["pages"] > F.col("total") * max_share)
    return per_site.select("site", F.transform(over, lambda x: x["line"]).alias("lines")).filter(F.size("lines") > 0)


def without_boilerplate(docs: DataFrame, site: str = "source", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, max_loss: float = 1.0) -> DataFrame:
    """All documents with `text` freed from boilerplate lines; `n_chars`, if there, follows the text.

    A document that would lose more than `max_loss` of its characters stays whole: boilerplate frames a text, so one that
    consists of frequent lines is rather one of many near copies, which a search for near duplicates reduces to one.
    """
    lines = boilerplate(docs, docs[site], docs["text"], max_share, min_pages)
    lines = lines.select("site", "lines", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[site].alias("site_of_doc"), F.pmod(F.xxhash64(docs["text"]), F.lit(SPREAD)).cast("int").alias("part_of_doc"))
    joined = rows.join(lines, rows["site_of_doc"].eqNullSafe(lines["site"]) & (rows["part_of_doc"] == lines["part"]), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n", -1), lambda x: ~(x.rlike(WORD) & F.array_contains("lines", _line_hash(x)))), "\n")
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(kept)
    out = joined.select("doc", text.alias("new_text"))
    if max_loss < 1:
        whole = F.length("new_text") < F.length("doc.text") * (1 - max_loss)
        out = out.select("doc", F.when(whole, F.col("doc.text")).otherwise(F.col("new_text")).alias("new_text"))
    changed = {"text": out["new_text"], "n_chars": F.length(out["new_text"]).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": out["new_text"]}
    return out.select(*[changed.get(c, out["doc"][c]).alias(c) for c in docs.columns])
