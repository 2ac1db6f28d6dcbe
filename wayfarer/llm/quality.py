"""Quality rules: one projection of text measures held against a table of thresholds.

Null and empty texts have no words, so they fail the length rule. Repeated rows
are judged alike, each on its own. Columns other than the id and the text are
not read, so their names cannot clash.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import words_of


class Rule(NamedTuple):
    """A measure and the range it must lie in; None leaves a side open."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as be this by are from at or an was "
    "der die das und den von zu mit sich des auf ist im dem nicht ein eine für "
    "le la les de et des en un une du est que dans qui par pour sur au "
    "el los las del se con no su para al lo como más y"
).split()

RULES = (
    Rule("words", "n_words", 50, None),
    Rule("word length", "mean_word_length", 2, 16),
    Rule("symbols", "symbols_per_word", None, 0.2),
    Rule("shouting", "shouted_share", None, 0.5),
    Rule("stop words", "stop_word_share", 0.04, None),
    Rule("repeated lines", "dup_line_share", None, 0.4),
    Rule("repeated words", "repeat_word_share", None, 0.5),
)


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole: bool = False) -> DataFrame:
    """Counts and ratios of every text; one row per input row.

    With ``whole``, the input row comes along as the struct ``input``.

    A three-word window that occurs twice or more marks its words as repeated.
    Equal windows have equal hashes, so only texts with fewer distinct hashes than
    windows can have one; these compare the windows themselves.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    along = ["doc_id", "input"] if whole else ["doc_id"]
    row = [F.struct("*").alias("input")] if whole else []
    rows = docs.select(F.col(id_col).alias("doc_id"), *row, text.alias("text"))
    rows = rows.select("*", words_of(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    windows = F.transform(
        starts,
        lambda w, i: F.struct(
            F.concat_ws(" ", w, F.get("words", i + 1), F.get("words", i + 2)).alias("window"), i.alias("at")
        ),
    )
    stop = [w for x in STOP_WORDS for w in (x, x.capitalize(), x.upper())]
    rows = rows.select(
        *along,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^A-Z]+", "")).alias("capitals"),
        F.size(F.filter("words", lambda w: w.isin(stop))).alias("stop_words"),
        lines.alias("lines"),
        "words",
        hashes.alias("hashes"),
    )
    rows = rows.select(
        "*",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(windows)).alias("ordered"),
    )

    def repeated(x: Column, i: Column) -> Column:
        same = [x["window"].eqNullSafe(F.get("ordered", i + step)["window"]) for step in (-1, 1)]
        return F.when(same[0] | same[1], F.sequence(x["at"], x["at"] + 2)).otherwise(F.array().cast("array<int>"))

    covered = F.size(F.array_distinct(F.flatten(F.transform("ordered", repeated))))
    n = F.greatest(F.col("n_words"), F.lit(1))
    return rows.select(
        *along, "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.when(F.col("ordered").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
        (F.col("word_chars") / n).alias("mean_word_length"),
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("capitals") / F.greatest(F.col("word_chars"), F.lit(1))).alias("shouted_share"),
        (F.col("stop_words") / n).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest(F.size("lines"), F.lit(1))).alias("dup_line_share"),
    ).withColumn("repeat_word_share", F.col("n_repeat_words") / n)


def broken_rules(rules=RULES) -> Column:
    """Names of the rules that a row of ``measures`` breaks, in table order."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        broken.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def judge(
    docs: DataFrame, rules=RULES, id_col: str = "doc_id", text_col: str = "text", whole: bool = False
) -> DataFrame:
    """Measures of every text, the rules it breaks and whether it is kept (breaks none).

    The query's observed metrics ``quality rules`` count the texts seen and kept. Because
    they count all texts, Spark also leaves a later filter on the verdict above the
    measures, rather than working these out again inside it.
    """
    rows = measures(docs, id_col, text_col, whole).withColumn("broken", broken_rules(rules))
    rows = rows.withColumn("kept", F.size("broken") == 0)
    return rows.observe("quality rules", F.count(F.lit(1)).alias("seen"), F.count_if("kept").alias("kept"))
