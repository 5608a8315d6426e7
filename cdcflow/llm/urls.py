"""Judge urls by a list of host and path rules.

Every url is expanded into pairs of a host suffix and a path prefix. A pair meets a rule in an
equi-join on the first 32 bits of its SHA-256, then the whole digest has to agree. Of all rules
that fit, the longest wins; of two equally long ones the one with the longer host, then `block`.

Urls without `://` and null urls have an empty host and path, which no rule fits. A url that no
rule fits is allowed. Repeated rows are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
#: One rule meets urls in so many groups, so that a rule for a large domain isn't one task's work.
SPREAD = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The text behind the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The text behind the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judged_urls(pages: DataFrame, rules: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """One row per page: the columns in `keep`, `host`, `path`, the winning `rule` or null, and `verdict`.

    rules: `host`, `path` and `verdict` (allow or block). A rule holds for its host and all hosts
    below it, for paths that start with the rule's path.
    """
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    # Only label counts and path lengths that occur in rules are worth expanding: two short lists of numbers.
    shape = rules.agg(F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"), F.collect_set(F.length("rule_path")).alias("lengths")).first()
    urls = pages.select(F.monotonically_increasing_id().alias("row_no"), F.struct(*[pages[c] for c in keep]).alias("page"), host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"))
    suffixes = F.array_compact(F.array(*[F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in sorted(shape["labels"])])) if shape["labels"] else F.array().cast("array<string>")
    prefixes = F.array_compact(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(shape["lengths"])])) if shape["lengths"] else F.array().cast("array<string>")
    pairs = urls.withColumn("suffix", F.explode_outer(suffixes)).withColumn("prefix", F.explode_outer(prefixes))
    pairs = pairs.withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
    pairs = pairs.withColumns({"short": F.substring("digest", 1, 8), "part": F.pmod("row_no", F.lit(SPREAD)).cast("int")})
    rules = rules.withColumn("rule_digest", _digest(F.col("rule_host"), F.col("rule_path")))
    rules = rules.select("*", F.substring("rule_digest", 1, 8).alias("rule_short"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("rule_part"))
    met = pairs.join(rules, (pairs["short"] == rules["rule_short"]) & (pairs["part"] == rules["rule_part"]), "left")
    rule = F.concat("rule_host", "rule_path")
    order = F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"), (F.col("rule_verdict") == "block").alias("b"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))
    best = met.groupBy("row_no").agg(
        F.first("page").alias("page"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max(F.when(F.col("digest") == F.col("rule_digest"), order)).alias("best"),
    )
    return best.select(*[best["page"][c].alias(c) for c in keep], "host", "path", best["best"]["rule"].alias("rule"), F.coalesce(best["best"]["verdict"], F.lit(DEFAULT_VERDICT)).alias("verdict"))
