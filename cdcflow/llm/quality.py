"""Quality rules: measures of a text held against a table of thresholds, in one Spark projection.

`measured` counts with built-in expressions alone; `judged` compiles a table of rules into them.
A null or empty text has no words, so all its measures are 0 and the length rule rejects it.
Repeated rows are judged one by one; columns of the input never clash with the measures,
because only the id and the measures are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcflow.llm.expressions import WORD, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are with as be at this have from or by an not but "
    "der die das und ist von zu den mit sich des auf für nicht ein eine als auch es im dem "
    "le la les de des et est un une du en que qui dans pour pas sur par avec au "
    "el los las y del se por con para al lo como más su"
).split()

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Keep a text while `share` of `measure` in `of` lies between the bounds, both included."""

    name: str
    measure: str
    of: str | None = None
    at_least: float | None = None
    at_most: float | None = None


#: At least 50 words, and at most half of all words in repeated three-word windows.
BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repetitive", "n_repeat_words", "n_words", at_most=0.5),
)
#: Bounds for running prose.
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", "n_words", at_most=0.25),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
)


def _neighbours_agree(keys: Column, bits: Column, hashes: Column):
    """Whether a sorted key stands for the same window as the key before or behind it."""
    place = lambda key: F.call_function("shiftrightunsigned", F.call_function("shiftleft", key, 64 - bits), 64 - bits).cast("int")
    same = lambda key, other: F.coalesce(F.get(hashes, place(key)) == F.get(hashes, place(other)), F.lit(False))
    return lambda key, i: same(key, F.get(keys, i + 1)) | ((i > 0) & same(key, F.get(keys, F.greatest(i - 1, F.lit(0))))), place


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: all its columns in `doc`, and in `m` counts of its text, all long.

    The steps are separate columns, so each is computed once. Windows are compared by 64-bit
    hashes; to find equal ones, hashes are sorted with their positions in the low bits.
    """
    text = F.coalesce("doc.text", F.lit(""))
    stop = sorted(set(STOP_WORDS))
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    bits = F.length(F.bin(F.size("windows")))
    keys = F.sort_array(F.transform("windows", lambda h, i: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i)))
    agree, place = _neighbours_agree(F.col("keys"), F.col("bits"), F.col("windows"))
    # Each repeated window covers three words, less what the next one covers again.
    steps = F.transform("repeated", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("repeated", i + 1) - p, F.lit(3))))
    return (
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
        .select("doc", words(text).alias("words"), F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)).alias("lines"))
        .select("doc", "words", "lines", windows.alias("windows"))
        .select("*", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), bits).alias("bits"))
        .select("*", F.when(F.col("bits").isNotNull(), keys).alias("keys"))
        .select("*", F.sort_array(F.transform(F.filter("keys", agree), place)).alias("repeated"))
        # The id is a barrier: a filter on the measures stays above the steps and doesn't repeat them.
        .select("doc", F.when(F.monotonically_increasing_id() >= 0, F.struct(*[c.cast("long").alias(name) for name, c in {
            "n_words": F.size("words"),
            "word_chars": F.length(F.array_join("words", "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0)),
            "n_lines": F.size("lines"),
            "n_stop_words": F.size(F.filter("words", lambda w: F.lower(w).isin(stop))),
        }.items()])).alias("m"))
    )


def broken(rule: Rule, m: Column) -> Column:
    """Whether the measures `m` break the rule. A share of nothing is 0."""
    value = m[rule.measure].cast("double")
    total = m[rule.of].cast("double") if rule.of else F.lit(1.0)
    bounds = [value < total * rule.at_least] if rule.at_least is not None else []
    bounds += [value > total * rule.at_most] if rule.at_most is not None else []
    test = bounds[0]
    for b in bounds[1:]:
        test |= b
    return test


def judged(docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = PROSE_RULES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns in `keep`, all measures, `base_failed`, the names of
    broken rules in `reasons`, and `kept` for documents that break none."""
    m = F.col("m")
    reasons = F.array_compact(F.array(*[F.when(broken(r, m), F.lit(r.name)) for r in (*base, *rules)]))
    found = measured(docs.select(*dict.fromkeys([*keep, "text"]))).select(F.struct(*[F.col("doc")[c].alias(c) for c in keep]).alias("kept_columns"), "m", reasons.alias("reasons"))
    failed = F.arrays_overlap("reasons", F.array(*[F.lit(r.name) for r in base]))
    return found.select("kept_columns.*", "m.*", failed.alias("base_failed"), "reasons", (F.size("reasons") == 0).alias("kept"))


def filtered(docs: DataFrame) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    broke = [broken(rule, F.col("m")) for rule in (*BASE_RULES, *PROSE_RULES)]
    return measured(docs).filter(~F.greatest(*broke)).select("doc.*")
