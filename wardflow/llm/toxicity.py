"""Score texts for toxicity by their nearest labelled examples.

Texts are TF-IDF vectors over all words and word beginnings of the examples.
A term counts for more the better it tells the labels apart, so common words
weigh little without being left out.  An inverted index of examples gives each
text's neighbours by cosine, and their votes, weighted by it, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.common import ragged, span_hashes, text_blocks
from wardflow.llm.shingles import word_spans

BEGINNINGS = (4, 5, 6, 8)  # bytes
DENSE = 1024  # most common terms, whose weights are kept for every example
BATCH = 256  # texts compared at a time
SLICES = 256  # of the terms, whose document counts are summed up apart


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words and their beginnings, lower-cased; stops at a word's ends don't count.

    Gives each word's text and which distinct word it is, then (distinct word, hash) of
    the terms.  Words recur, so their terms are worked out once.
    """
    data, starts, ends, at = word_spans(data, bounds)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    stop = np.isin(data, np.frombuffer(b".,;:!?\"'()", np.uint8))
    for _ in range(2):
        starts = starts + (stop[np.minimum(starts, len(data) - 1)] & (starts < ends))
        ends = ends - (stop[np.maximum(ends - 1, 0)] & (ends > starts))
    whole, at, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, sizes = starts[at], (ends - starts)[at]
    longer = [np.flatnonzero(sizes > n) for n in BEGINNINGS]
    owner, n = np.concatenate(longer), np.repeat(BEGINNINGS, [len(x) for x in longer])
    beginnings = span_hashes(data, starts[owner], starts[owner] + n) ^ n.astype(np.uint64)
    return text, word, np.concatenate([np.arange(len(whole)), owner]), np.concatenate([whole, beginnings])


def per_text(text: np.ndarray, word: np.ndarray, owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every word's terms, from those of the distinct words."""
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(word.max(initial=-1) + 2))
    sizes = np.diff(cuts)[word]
    return np.repeat(text, sizes), term[order][ragged(cuts[word], sizes)]


@dataclass
class Index:
    """Examples by term: those of term t are at ``starts[t]`` to ``starts[t + 1]``.

    They are ordered by how often the term occurs in them.  Examples with the same number
    are a run, so that weights are kept by run, not by example.
    """

    terms: np.ndarray  # sorted hashes
    worth: np.ndarray  # weight of each term, before lengths are made 1
    labels: np.ndarray
    votes: np.ndarray  # labelled texts for which each example stands
    base: float  # share of label 1
    starts: np.ndarray
    example: np.ndarray
    runs: np.ndarray  # those of term t are at ``runs[t]`` to ``runs[t + 1]``
    times: np.ndarray  # how often the term occurs in each example of a run
    sizes: np.ndarray  # examples in a run
    lengths: np.ndarray  # of the examples' vectors
    dense: np.ndarray | None = None  # common term by example; made on first use, so that less is sent around
    column: np.ndarray | None = None  # each term's row of ``dense``, or -1

    def known(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, times) of the terms in each text."""
        text, word, owner, found = features(data, bounds)
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        known = self.terms[at] == found
        text, term = per_text(text, word, owner[known], at[known])
        pair, times = np.unique(text * len(self.terms) + term, return_counts=True)
        return pair // len(self.terms), pair % len(self.terms), times

    def vectors(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, weight) of the terms in each text, weights of a text having length 1."""
        text, term, times = self.known(data, bounds)
        weight = (1 + np.log(times)) * self.worth[term]
        return text, term, weight / np.sqrt(np.bincount(text, weight * weight, len(bounds)))[text]

    def spread(self) -> None:
        """Lay out how much the most common terms count in each example, for products of matrices."""
        sizes = np.diff(self.starts)
        common = np.sort(np.argsort(-sizes, kind="stable")[:DENSE])
        self.column = np.full(len(self.terms), -1, np.int32)
        self.column[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), len(self.labels)), np.float32)
        for row, t in zip(self.dense, common.tolist(), strict=True):
            runs = slice(self.runs[t], self.runs[t + 1])
            row[self.example[self.starts[t]:self.starts[t + 1]]] = np.repeat(self.worth[t] * (1 + np.log(self.times[runs], dtype=np.float64)), self.sizes[runs])

    def nearest(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, n: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of n texts the k examples with the greatest cosine above 0, and their cosines."""
        if self.dense is None:
            self.spread()
        column, cuts = self.column[term], np.searchsorted(text, np.arange(n + 1))
        for first in range(0, n, BATCH):
            last = min(first + BATCH, n)
            mine = slice(cuts[first], cuts[last])
            common = column[mine] >= 0
            x = np.zeros((last - first, len(self.dense)), np.float32)
            x[text[mine][common] - first, column[mine][common]] = weight[mine][common]
            # The other terms' examples are listed once for all texts, and their weights worked out by run.
            t, w = term[mine][~common], weight[mine][~common]
            distinct, which = np.unique(t, return_inverse=True)
            lists = [self.example[a:b] for a, b in zip(self.starts[distinct].tolist(), self.starts[distinct + 1].tolist(), strict=True)]
            runs = self.runs[t + 1] - self.runs[t]
            run = ragged(self.runs[t], runs)
            part, sizes = np.repeat(w * self.worth[t], runs) * (1 + np.log(self.times[run], dtype=np.float64)), self.sizes[run]
            at = np.searchsorted(text[mine][~common], np.arange(first, last + 1))
            run_at = np.append(0, np.cumsum(runs))[at]
            for i, product in enumerate(x @ self.dense):
                examples = np.concatenate([self.example[:0], *map(lists.__getitem__, which[at[i]:at[i + 1]].tolist())])
                own = slice(run_at[i], run_at[i + 1])
                cosine = (product + np.bincount(examples, np.repeat(part[own], sizes[own]), len(product))) / self.lengths
                who = greatest(cosine, k)
                who = who[cosine[who] > 0]
                yield who, cosine[who]


def greatest(values: np.ndarray, k: int) -> np.ndarray:
    """Where the k greatest values are, in descending order; of equal ones the earlier come first."""
    who, groups = np.arange(len(values)), 16 * k
    if len(values) > groups:
        # The k-th greatest of the groups' maxima is reached by k values at least.
        tops = values[:len(values) // groups * groups].reshape(-1, groups).max(axis=0)
        who = np.flatnonzero(values >= np.partition(tops, -k)[-k])
    return who[np.lexsort((who, -values[who]))][:k]


def held_out(doc_id: str) -> Column:
    """The third of the documents from which no label is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def telling(toxic: np.ndarray, clean: np.ndarray, bad: int, good: int) -> np.ndarray:
    """How well terms in so many toxic and clean texts tell the labels apart: the
    root of the log-likelihood ratio, about 1 for a term that has nothing to do with them."""
    total, seen = bad + good, toxic + clean
    ratio = np.zeros(len(seen))
    for there, of, among in ((toxic, bad, seen), (clean, good, seen), (bad - toxic, bad, total - seen), (good - clean, good, total - seen)):
        ratio += there * np.log(np.maximum(there, 1) * total / np.maximum(among * of, 1))
    return np.sqrt(np.maximum(2 * ratio, 0))


def document_counts(spark: SparkSession, docs: DataFrame, index: Index) -> np.ndarray:
    """In how many documents each term occurs."""
    shared, size = spark.sparkContext.broadcast(index), len(index.terms)
    cuts = np.linspace(0, size, SLICES + 1).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, _, data, bounds in text_blocks(batch, "text"):
                total += np.bincount(shared.value.known(data, bounds)[1], minlength=size)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([total[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slice", "counts"])

    kind = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect()
    shared.destroy()
    return np.frombuffer(b"".join(bytes(r.counts) for r in sorted(rows, key=lambda r: r.slice)), np.int64)


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, toxic: int = 4096, clean: int = 16_384) -> Index:
    """Choose examples, weigh their terms and index them.

    Up to ``toxic`` and ``clean`` texts of either label are picked by hash, and
    all their terms are indexed.  A term's weight is its inverse frequency among
    all documents, times how well it tells the examples' labels apart.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = known.where("toxic = 1").orderBy(*order).limit(toxic).union(known.where("toxic = 0").orderBy(*order).limit(clean))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column(0).to_numpy()
            for first, last, data, bounds in text_blocks(batch, "text"):
                text, word, owner, found = features(data, bounds)
                text, found = per_text(text, word, owner, found)
                order = np.lexsort((text, found))
                text, found = text[order], found[order]
                if not len(found):
                    continue
                start = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                once = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))
                is_toxic = label[first:last][text] == 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[start].view(np.int64)), pa.array(np.add.reduceat(once & is_toxic, start, dtype=np.int64)),
                     pa.array(np.add.reduceat(once & ~is_toxic, start, dtype=np.int64))],
                    ["term", "toxic", "clean"])

    seen = rows.mapInArrow(count, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    hashes, in_toxic, in_clean = (seen.column(k).to_numpy() for k in range(3))
    order = np.argsort(hashes.view(np.uint64))
    none = np.zeros(0)
    index = Index(hashes.view(np.uint64)[order], none, none, none, 0.0, none, none, none, none, none, none)
    if not len(hashes):
        return index
    totals = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    inverse = np.log1p(docs.count() / np.maximum(document_counts(spark, docs, index), 1))
    index.worth = inverse * (telling(in_toxic[order], in_clean[order], bad, good) + 1e-6)
    shared = spark.sparkContext.broadcast(index)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch, "text"):
                text, term, times = shared.value.known(data, bounds)
                cuts = np.searchsorted(text, np.arange(last - first + 1)).tolist()
                parts = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for x in (term.astype(np.int32), times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first).cast(pa.int32()), *(pa.array(x, pa.binary()) for x in parts)], ["toxic", "term", "times"])

    found = rows.mapInArrow(weigh, "toxic int, term binary, times binary").toArrow()
    shared.destroy()
    index.labels = found.column("toxic").to_numpy().astype(float)
    # Examples stand for their share of the labelled texts.
    all_bad, all_good = (known.where(f"toxic = {k}").count() for k in (1, 0))
    index.votes = np.where(index.labels == 1, all_bad / max(bad, 1), all_good / max(good, 1))
    index.base = all_bad / (all_bad + all_good)
    index.starts = np.concatenate([[0], np.cumsum((in_toxic + in_clean)[order])])
    index.example = np.zeros(index.starts[-1], np.min_scalar_type(len(index.labels)))
    all_times, index.lengths = np.zeros(index.starts[-1], np.uint8), np.zeros(len(index.labels))
    free, first = index.starts[:-1].copy(), 0
    for batch in found.to_batches(max_chunksize=1024):
        terms = [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(1)]
        term, times = np.concatenate(terms), np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in batch.column(2)])
        who = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        index.lengths[first:first + len(terms)] = np.sqrt(np.bincount(who, ((1 + np.log(times)) * index.worth[term]) ** 2, len(terms)))
        order = np.argsort(term, kind="stable")
        distinct, start, n = np.unique(term[order], return_index=True, return_counts=True)
        at = free[term[order]] + np.arange(len(term)) - np.repeat(start, n)
        if (kind := np.min_scalar_type(times.max(initial=0))).itemsize > all_times.itemsize:
            all_times = all_times.astype(kind)
        index.example[at], all_times[at] = who[order] + first, times[order]
        free[distinct] += n
        first += len(terms)
    index.lengths[index.lengths == 0] = 1  # texts without words
    index.runs, index.times, index.sizes = by_times(index.starts, index.example, all_times)
    return index


def by_times(starts: np.ndarray, example: np.ndarray, times: np.ndarray, terms: int = 1 << 14) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order each term's examples by ``times``, in place and some terms at once; gives where
    each term's runs of equal times start, and the runs' times and sizes."""
    counts, kinds, sizes = [np.zeros(1, np.int64)], [times[:0]], [np.zeros(0, np.int32)]
    for first in range(0, len(starts) - 1, terms):
        cuts = starts[first:first + terms + 1]
        mine = slice(cuts[0], cuts[-1])
        term = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        order = np.lexsort((times[mine], term))
        example[mine], ordered = example[mine][order], times[mine][order]
        new = np.flatnonzero(np.append(True, (ordered[1:] != ordered[:-1]) | (term[1:] != term[:-1]))[:len(term)])
        counts.append(np.bincount(term[new], minlength=len(cuts) - 1))
        kinds.append(ordered[new])
        sizes.append(np.diff(new, append=len(term)).astype(np.int32))
    return np.cumsum(np.concatenate(counts)), np.concatenate(kinds), np.concatenate(sizes)


def score(spark: SparkSession, docs: DataFrame, index: Index, k: int = 15, prior: float = 0.5) -> DataFrame:
    """Per row: doc_id, score, evidence (the nearest examples' cosines and labels).

    The score is the neighbours' mean label, weighted by cosine and by how many
    labelled texts each stands for, with the base rate as one more neighbour of
    weight ``prior``.  Texts that share no word with an example, and empty or
    null ones, get the base rate.
    """
    shared = spark.sparkContext.broadcast(index)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch, "text"):
                n = last - first
                scores, evidence = np.full(n, index.base), [[] for _ in range(n)]
                if len(index.terms):
                    for i, (who, cosine) in enumerate(index.nearest(*index.vectors(data, bounds), n, k)):
                        vote = cosine * index.votes[who]
                        scores[i] = (vote @ index.labels[who] + prior * index.base) / (vote.sum() + prior)
                        evidence[i] = [{"cosine": c, "toxic": int(y)} for c, y in zip(cosine[:3].tolist(), index.labels[who[:3]], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(scores), pa.array(evidence, pa.list_(pa.struct([("cosine", pa.float64()), ("toxic", pa.int32())])))],
                    ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double, evidence array<struct<cosine:double,toxic:int>>")
