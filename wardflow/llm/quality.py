"""Quality rules: a table of thresholds compiled into Spark projections.

No user functions run: word, symbol, stop-word and line statistics and the
verdict are built-in expressions over each whole text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import WORD_GAP, settled, words

LANGUAGES = ("en", "fr", "es", "de")
#: Frequent function words of these languages.
STOP_WORDS = (
    "the of and to in a is that it for on was with as by are be this "
    "de la le les et un une des en du que qui dans pour est "
    "el los las y por con para se no lo al "
    "der die das und zu den von mit ist nicht ein eine im für auf"
).split()

_ANY_CASE = [form for w in STOP_WORDS for form in {w, w.capitalize(), w.upper()}]

#: Scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"

STATISTICS = ("n_words", "word_chars", "spaced_chars", "n_listed_words", "n_symbols", "n_text_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")
WINDOW = 8  # words in a repeated passage


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; a missing bound is open."""

    name: str
    measure: str  # SQL over the columns of ``text_statistics``
    low: float | None = None
    high: float | None = None


#: Wide bounds: they refuse junk and leave unusual but readable text.
RULES = (
    Rule("short_words", "word_chars / n_words", 2, None),
    Rule("long_words", "spaced_chars / n_words", None, 16),
    Rule("symbols", "n_symbols / n_words", None, 0.25),
    Rule("stop_words", "n_stop_words / n_listed_words", 0.01, None),
    Rule("repeated_lines", "n_dup_lines / n_text_lines", None, 0.5),
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over the whole ``text`` (null: none of anything).

    ``n_listed_words`` is the number of words where the column ``lang`` names a
    language with a list of stop words, else null: nothing can be said of other
    languages.  ``spaced_chars`` leaves out scripts without spaces, in which a
    whole sentence is one word.  ``n_repeat_words`` counts the words in windows of eight words that the text
    holds twice or more.  Windows are compared by a 64-bit hash, and only texts
    with an equal pair are sorted.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"{WORD_GAP[0]}^{WORD_GAP[1:]}"))
    listed = F.lower(F.substring(F.col("lang").cast("string"), 1, 2)).isin(*LANGUAGES) if "lang" in docs.columns else F.lit(False)
    d = docs.withColumns({"_words": words("text"), "_lines": lines})
    d = d.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "spaced_chars": F.length(F.regexp_replace(F.array_join("_words", ""), UNSPACED, "")).cast("long"),
        "n_listed_words": F.when(listed, F.size("_words").cast("long")),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_text_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*_ANY_CASE))).cast("long"),
        "_windows": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    for step in (1, 2, 4):  # from hashes of words to hashes of two, four and eight words
        d = d.withColumn("_windows", F.transform("_windows", lambda h, i: F.xxhash64(h, F.get("_windows", i + step))))
    d = d.withColumn("_windows", F.slice("_windows", F.lit(1), F.greatest(F.size("_windows") - WINDOW + 1, F.lit(0))))
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    d = d.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(placed))
                     .otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))).drop("_windows")
    same = lambda x, i: (F.get("_sorted", i - 1)["h"] == x["h"]) | (F.get("_sorted", i + 1)["h"] == x["h"])
    starts = F.sort_array(F.transform(F.filter("_sorted", same), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return settled(d.withColumn("n_repeat_words", covered.cast("long")).drop("_sorted"), STATISTICS)


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """One expression for all rules; a measure that can't be taken (no words) passes."""
    verdict = F.lit(True)
    for r in rules:
        measure = F.expr(f"try_divide({r.measure.replace(' / ', ', ')})" if " / " in r.measure else r.measure)
        if r.low is not None:
            verdict &= F.coalesce(measure >= r.low, F.lit(True))
        if r.high is not None:
            verdict &= F.coalesce(measure <= r.high, F.lit(True))
    return verdict


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Add the statistics, ``base_failed`` (too short, or more than
    ``most_repeated`` percent of the words in repeated passages) and ``kept``.

    Every row comes back, repeated ones too; a null or empty text has no words
    and isn't kept.  Columns of the same names in ``docs`` are replaced.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))
