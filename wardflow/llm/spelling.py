"""Spelling variants: words that differ from a much more frequent one by one letter.

Two such words agree exactly on one half of the shorter split, before or after the
error.  Each half is looked up exactly in a full-text index of the vocabulary, and
the match is then extended letter by letter over the other half, where one error
may occur.  An index works on ranks of sorted suffixes: a pattern is an interval of
ranks, and one more letter narrows it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import written

LETTERS = r"([A-Za-zÀ-ÿ]+)"
#: Words that one index holds, about; more that share one half are dealt to several.
INDEX_WORDS = 100_000
#: Patterns that are extended together.
TOGETHER = 8192


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each run of letters of each document as ``word``, next to its ``doc_id``; only A-Z become lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(1))).alias("word"))
    return runs.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


class WordIndex:
    """An FM-index of different words that grows patterns from their first letter on.

    It sorts all beginnings of words by their letters from last to first.  Words are
    rows of symbols from 1, given by ``symbols`` and ``bounds``; 0 stands before a word.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, size: int):
        lengths = np.diff(bounds)
        n = self.words = len(lengths)
        # The beginnings of one word, its first 0, 1, ... letters, lie one after another.
        owner = np.repeat(np.arange(n), lengths + 1)
        place = np.arange(len(owner)) - (bounds[:-1] + np.arange(n))[owner]
        letter = np.zeros(len(owner), np.int64)
        letter[place > 0] = symbols
        width = int(size - 1).bit_length()
        step = 62 // width
        last = np.zeros(len(owner), np.int64)  # the last letters as one number
        for k in range(step):
            inner = np.flatnonzero(place > k)
            last[inner] |= letter[inner - k] << (width * (step - 1 - k))
        second = np.where(place < step, owner, -1)  # equal ones of different words keep the words' order
        rank = last
        while True:
            order = np.lexsort((second, rank))
            new = (np.diff(rank[order]) != 0) | (np.diff(second[order]) != 0)
            rank = np.empty(len(order), np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(new)])
            if new.all():
                break
            second = np.where(place >= step, rank[np.maximum(np.arange(len(owner)) - step, 0)], -1)
            step *= 2
        # The letter that follows each beginning in its word; 0 after the last.
        following = np.where(place < lengths[owner], np.append(letter[1:], 0), 0)[order]
        self.ends = owner[order][following == 0]
        at = np.arange(len(following))
        self.bits = np.zeros((len(following) // 64 + 1, size), np.uint64)
        np.bitwise_or.at(self.bits, (at >> 6, following), np.uint64(1) << (at & 63).astype(np.uint64))
        counts = np.bitwise_count(self.bits).astype(np.int64)
        self.counts = np.cumsum(counts, axis=0) - counts
        total = counts.sum(axis=0)
        self.start = np.cumsum(total) - total

    def before(self, at: np.ndarray, letter: np.ndarray | None = None) -> np.ndarray:
        """How often a letter, or each one, follows the beginnings ranked before ``at``."""
        block, mask = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        if letter is None:
            return self.counts[block] + np.bitwise_count(self.bits[block] & mask[:, None])
        return self.counts[block, letter] + np.bitwise_count(self.bits[block, letter] & mask)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.start[letter] + self.before(low, letter), self.start[letter] + self.before(high, letter)

    def near(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pattern, word) for words one error away that begin with the pattern's first ``exact`` letters."""
        pattern = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.words)
        for k in range(int(exact.max(initial=0))):
            on = np.flatnonzero((exact > k) & (low < high))
            low[on], high[on] = self.extend(low[on], high[on], symbols[starts[on] + k])
        alive = low < high
        pattern, low, high, place = pattern[alive], low[alive], high[alive], exact[alive]
        late = [np.zeros(0, np.int64)] * 4  # with their error behind them
        found = []
        while len(pattern) or len(late[0]):
            more = [late]
            if len(pattern):
                inside = place < lengths[pattern]
                more.append([x[inside] for x in (pattern, place + 1, low, high)])  # the word lacks this letter
                lows, highs = (self.start + self.before(x) for x in (low, high))
                row, letter = np.nonzero(lows[:, 1:] < highs[:, 1:])
                letter += 1
                lows, highs = lows[row, letter], highs[row, letter]
                more.append([pattern[row], place[row], lows, highs])  # the word has a letter more
                same = inside[row]
                same[same] = symbols[starts[pattern[row[same]]] + place[row[same]]] == letter[same]
                other = inside[row] & ~same
                more.append([pattern[row[other]], place[row[other]] + 1, lows[other], highs[other]])
                pattern, place, low, high = pattern[row[same]], place[row[same]] + 1, lows[same], highs[same]
            owner, at, lo, hi = (np.concatenate(x) for x in zip(*more, strict=True))
            ended = at == lengths[owner]
            whole = [x[ended] for x in (owner, lo, hi)]
            zero = np.zeros(len(whole[0]), np.int64)
            a, b = self.before(whole[1], zero), self.before(whole[2], zero)
            found.append((whole[0][a < b], self.ends[a[a < b]]))  # one at most, as words are different
            owner, at, lo, hi = (x[~ended] for x in (owner, at, lo, hi))
            lo, hi = self.extend(lo, hi, symbols[starts[owner] + at])
            on = lo < hi
            late = [owner[on], at[on] + 1, lo[on], hi[on]]
        pairs = np.unique(np.concatenate([p * self.words + w for p, w in found])) if found else np.zeros(0, np.int64)
        return pairs // self.words, pairs % self.words


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of one bucket's patterns, as far as they agree on the bucket's side of the word."""
    left = bool(rows["left"].iloc[0])
    texts = rows[rows["holds"]].drop_duplicates("word")
    asks = rows[rows["asks"]]
    every = [w if left else w[::-1] for part in (texts, asks) for w in part["word"]]
    code = np.frombuffer("".join(every).encode("utf-32-le"), np.uint32)
    letters, symbols = np.unique(code, return_inverse=True)
    symbols += 1
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in every])])
    n = len(texts)
    found = []
    if n:
        index = WordIndex(symbols[:bounds[n]], bounds[:n + 1], len(letters) + 1)
        exact = asks["exact"].to_numpy(np.int64)
        for k in range(0, len(asks), TOGETHER):
            some = slice(n + k, min(n + k + TOGETHER, len(every)))
            p, w = index.near(symbols, bounds[some], np.diff(bounds)[some], exact[k:k + TOGETHER])
            found.append((p + k, w))
    p, w = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    word, near = asks["word"].to_numpy()[p], texts["word"].to_numpy()[w]
    if not left:  # those that agree on the first half are found there
        new = np.array([not b.startswith(a[:len(a) // 2]) for a, b in zip(word, near, strict=True)], bool)
        p, w, word, near = p[new], w[new], word[new], near[new]
    pairs = pd.DataFrame({"word": word, "form": near, "form_n": texts["n"].to_numpy()[w]})
    best = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True]).drop_duplicates("word")
    return best.merge(pairs.groupby("word").size().rename("n_near").reset_index(), on="word")[["word", "n_near", "form", "form_n"]]


def near_words(spark: SparkSession, vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """For each ``word`` with near ones: how many, and the most frequent (``form``, ``form_n``), ties by code points.

    ``vocabulary`` has different words of two letters or more and their ``n``.  Words
    meet where they share the half that one of them looks up.  A half that very many
    words share is dealt to several indexes, each of which its patterns visit.
    """
    length = F.length("word")

    def half(size: Column, left: bool) -> Column:
        return F.shiftright(size, 1) if left else size - F.shiftright(size, 1)

    sides = []
    for left in (True, False):
        part = F.array_distinct(F.array(*(half(length + k, left) for k in (-1, 0, 1))))
        side = vocabulary.select("word", "n", F.lit(left).alias("left"), half(length, left).alias("own"), F.explode(part).alias("exact"))
        cut = F.expr("left(word, exact)" if left else "right(word, exact)")
        sides.append(side.withColumns({"key": F.xxhash64(F.lit(left), cut), "asks": F.col("exact") == F.col("own")}).drop("own"))
    rows = written(spark, sides[0].union(sides[1]), "halves")
    buckets = max(1, -(-rows.count() // index_words))
    shared = rows.groupBy("key").agg(F.ceil(F.count("*") / index_words).alias("parts")).where("parts > 1")
    dealt = (rows.join(shared, "key", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)).cast("int") - 1)))
             .withColumn("holds", F.col("_part") == F.coalesce(F.pmod(F.xxhash64("word"), "parts"), F.lit(0))).where("holds OR asks")
             .withColumn("bucket", F.when(F.col("parts").isNull(), F.pmod("key", F.lit(buckets)) * 2 + F.col("left").cast("int")).otherwise(F.xxhash64("key", "_part"))))
    found = (dealt.select("bucket", "word", "n", "left", "exact", "asks", "holds").repartition(2 * buckets, "bucket").groupBy("bucket")
             .applyInPandas(lambda rows: _search(rows), "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_variants(spark: SparkSession, words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word's likely spelling: the most frequent word one letter away.

    ``words`` has one row per occurrence; null ones are left out.  Counted are words of
    ``min_length`` code points (2 or more) that occur ``min_count`` times.  Returns
    ``word``, ``form`` (the near word of largest count, if that is ``ratio`` times the
    word's own, else null), ``root`` (the last of the chain of forms; the word itself
    without one), ``n``, ``n_near`` and ``form_n``.  A form is always more frequent, so
    chains end.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = written(spark, counted, "vocabulary")
    near = near_words(spark, vocabulary)
    likely = F.col("form_n") >= ratio * F.col("n")
    formed = written(spark, vocabulary.join(near, "word", "left").select(
        "word", F.when(likely, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(likely, F.col("form_n")).alias("form_n")), "forms")
    # Each pass doubles the length of the chains that are followed.
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
        longer = written(spark, longer, "roots")
        links = longer.drop("_moved")
        if longer.where("_moved").isEmpty():
            break
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
