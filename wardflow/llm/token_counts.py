"""Token counts of texts by byte-pair merging on ragged arrays.

A batch's pre-tokens lie one after another in one array of symbols.  In each
step every pre-token merges its pair of lowest rank, wherever that pair occurs
in it, and all pre-tokens take the step together.  What is left is counted.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.common import text_blocks
from wardflow.llm.tokens import Encoder

#: Longer pre-tokens are merged pair by pair: steps over the whole of them would take quadratic time.
LONG = 2048
#: Code points that stand for added tokens among those of the byte-level alphabet.
ADDED = 0xE000

_mergers: dict[str, RankMerger] = {}


class RankMerger(Encoder):
    """An encoder that merges pairs itself instead of asking the library.

    It takes byte-level tokenizers whose file holds nothing but merges and added
    tokens, and raises ValueError for any other.
    """

    def __init__(self, path: str):
        super().__init__(path)
        spec = json.loads(self.tokenizer.to_str())
        model, split, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
        plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        if not plain or split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{path} has added tokens that depend on their surroundings")
        vocabulary = model["vocab"]
        self.symbol = np.zeros(ADDED + len(added), np.int64)  # by code point
        for text, i in vocabulary.items():
            if len(text) == 1:
                self.symbol[ord(text)] = i
        for k, t in enumerate(added):
            self.symbol[ADDED + k] = t["id"]
        self.added = {t["content"]: chr(ADDED + k) for k, t in enumerate(added)}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.size = len(self.bytes) + len(added)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)  # by rank

    def split(self, text: str) -> list[str]:
        """The pre-tokens in the byte-level alphabet; an added token is one character."""
        parts = self.added_pattern.split(text) if self.added_pattern else [text]
        out = []
        for k, part in enumerate(parts):
            out += [self.added[part]] if k % 2 else [t for t, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)] if part else []
        return out

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Each pair's rank; ``len(self.merged)`` if it never merges."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], len(self.merged))

    def merge_together(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of all sequences, in their order, and how many each keeps."""
        never, done = len(self.merged), []
        owner = np.repeat(np.arange(len(lengths)), lengths)
        while len(symbols):
            rank = np.full(len(symbols), never)
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.rank_of(symbols[:-1], symbols[1:]), never)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            ended = lowest == never
            done.append((owner[ended], symbols[ended]))
            at = np.flatnonzero((rank == lowest) & ~ended)
            # In a row of equal symbols the pairs overlap; every second one merges.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stays = ~ended
            stays[at + 1] = False
            owner, symbols = owner[stays], symbols[stays]
        if not done:
            return symbols, np.zeros(len(lengths), np.int64)
        owner = np.concatenate([o for o, _ in done])
        return np.concatenate([s for _, s in done])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))

    def merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols left of one sequence, merged from a heap of its pairs."""
        ids, n, never = symbols.tolist(), len(symbols), len(self.merged)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        first = self.rank_of(symbols[:-1], symbols[1:]).tolist()
        heap = [(r, i) for i, r in enumerate(first) if r < never]
        heapq.heapify(heap)
        rank = [*first, never]
        known: dict[tuple[int, int], int] = {}

        def renew(i: int) -> None:
            pair = (ids[i], ids[after[i]]) if after[i] < n else (-1, -1)
            if pair not in known:
                known[pair] = int(self.rank_of(*(np.array([x]) for x in pair))[0]) if pair[0] >= 0 else never
            rank[i] = known[pair]
            if rank[i] < never:
                heapq.heappush(heap, (rank[i], i))

        while heap:
            r, i = heapq.heappop(heap)
            if rank[i] != r:  # changed since
                continue
            gone = after[i]
            ids[i], ids[gone], rank[gone] = int(self.merged[r]), -1, never
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            renew(i)
            if before[i] >= 0:
                renew(before[i])
        left = np.array(ids, np.int64)
        return left[left >= 0]

    def ids_of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        parts = [self.split(t.decode()) for t in texts]
        words = [w for p in parts for w in p]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbol[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        long = np.flatnonzero(lengths > LONG)
        if len(long):
            ends = np.cumsum(lengths)
            cuts = [self.merge_long(symbols[ends[k] - lengths[k]:ends[k]]) for k in long]
            whole = np.repeat(lengths > LONG, lengths)
            rest, counts = self.merge_together(symbols[~whole], np.where(lengths > LONG, 0, lengths))
            counts[long] = [len(c) for c in cuts]
            whole = np.repeat(lengths > LONG, counts)
            flat = np.zeros(len(whole), np.int64)
            flat[~whole], flat[whole] = rest, np.concatenate(cuts)
        else:
            flat, counts = self.merge_together(symbols, lengths)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)]
        return flat.astype(self.type), np.diff(ends)


def merger(path: str) -> RankMerger:
    """The worker's merger for this file, which later tasks find warm."""
    if path not in _mergers:
        _mergers[path] = RankMerger(path)
    return _mergers[path]


def count_tokens(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's UTF-8 bytes (``n_bytes``) and tokens (``n_tokens``) under its ``key``.

    Counts equal those of the tokenizers library for the file at ``path``, without
    special tokens around the text.  A null text counts as empty and has no tokens.
    Repeated rows are counted each for itself; other columns are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch, "_text"):
                _, ends = merger(path).encode(data, bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(np.diff(bounds)), pa.array(np.diff(ends))], names)

    names = [key, "n_bytes", "n_tokens"]
    rows = docs.select(key, F.col(text).alias("_text"))
    return rows.mapInArrow(count, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")
