"""Token ids of texts by a given tokenizer, inside Spark tasks."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from wardflow.llm.common import ragged, span_hashes

SLOTS = 1 << 22  # of a worker's table of known pieces; it starts anew when half full

_SPACE, _NEWLINE = 0x20, 0x0A
_STOPS = np.isin(np.arange(256), list(b".,;:!?"))
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_VISIBLE = np.array([0x20 < b < 0x7F for b in range(256)])
#: First bytes of two-byte characters above U+00BF, none of which is white space.
_LEAD = np.array([0xC3 <= b <= 0xDF for b in range(256)])

_encoders: dict[str, Encoder] = {}


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that byte-level BPE gives the same ids.

    These are some of the places where its split pattern always ends one token
    and begins the next: before a space or line end that follows a visible
    character, before a stop that follows a letter, and after a lone line end.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        this, before = data[1:], data[:-1]
        solid = _VISIBLE[before]
        solid[1:] |= _LEAD[data[:-2]] & (before[1:] >= 0x80)
        gap = ((this == _SPACE) | (this == _NEWLINE)) & solid
        lone = np.zeros(len(data), bool)
        lone[2:] = gap[:-1] & (data[1:-1] == _NEWLINE) & (_VISIBLE[data[2:]] | _LEAD[data[2:]])
        cut[1:-1] = gap | (_STOPS[this] & _LETTER[before]) | lone[1:]
    cut[bounds[:-1]] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes texts piece by piece and keeps the ids of pieces seen before.

    The ids equal those of the whole text, for tokenizers that split by the
    usual byte-level pattern.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # In byte-level vocabularies each character stands for a byte.
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.entry = np.zeros(SLOTS, np.int32)
        self.start = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int64)
        self.ids = np.zeros(1 << 18, self.type)
        self.entries = self.used = 0

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or the free one where it belongs."""
        at = (keys >> np.uint64(20)).astype(np.int64) & (SLOTS - 1)
        left = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] != 0))
        while len(left):
            at[left] = (at[left] + 1) & (SLOTS - 1)
            there = self.keys[at[left]]
            left = left[(there != keys[left]) & (there != 0)]
        return at

    def ids_of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has.

        Pieces that begin with a space and end visibly are encoded many at a
        time, as one text, and told apart by their tokens' lengths.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        raw = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(sizes)
        joint = (raw[ends - sizes] == _SPACE) & _VISIBLE[raw[ends - 1]]
        order = np.concatenate([np.flatnonzero(joint), np.flatnonzero(~joint)])
        n = int(joint.sum())
        runs = [b"".join([texts[i] for i in order[k:min(k + 1000, n)]]).decode() for k in range(0, n, 1000)]
        found = self.tokenizer.encode_batch_fast(runs + [texts[i].decode() for i in order[n:]], add_special_tokens=False)
        flat = np.fromiter(chain.from_iterable([e.ids for e in found]), self.type)
        bounds = np.searchsorted(np.cumsum(self.bytes[flat]), np.cumsum(sizes[order]), "left") + 1
        counts = np.diff(bounds, prepend=0)
        back = np.argsort(order)
        return flat[ragged((bounds - counts)[back], counts[back])], counts[back]

    def learn(self, keys: np.ndarray, texts: list[bytes]) -> None:
        flat, lengths = self.ids_of(texts)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.entries + len(keys) > len(self.start):
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
        new = slice(self.entries, self.entries + len(keys))
        self.ids[self.used:self.used + len(flat)] = flat
        self.start[new] = self.used + np.cumsum(lengths) - lengths
        self.length[new] = lengths
        left, entry = keys, np.arange(new.start, new.stop, dtype=np.int32)
        while len(left):  # of several keys that want one free slot, the last gets it
            at = self.slots(left)
            self.keys[at] = left
            self.entry[at[self.keys[at] == left]] = entry[self.keys[at] == left]
            missed = self.keys[at] != left
            left, entry = left[missed], entry[missed]
        self.entries, self.used = new.stop, self.used + len(flat)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block of UTF-8 bytes, and each text's bounds in them."""
        starts = piece_starts(data, bounds)
        starts = starts[starts < len(data)]
        if not len(starts):
            return np.zeros(0, self.type), np.zeros(len(bounds), np.int64)
        ends = np.append(starts[1:], len(data))
        keys = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        at = self.slots(keys)
        missing = np.flatnonzero(self.keys[at] != keys)
        if len(missing):
            new, first = np.unique(keys[missing], return_index=True)
            if self.entries + len(new) > SLOTS // 2:
                self.forget()
                new, first = np.unique(keys, return_index=True)
                if len(new) > SLOTS // 2:
                    return self.encode_slices(data, bounds, [*starts[::SLOTS // 2].tolist(), len(data)])
                missing = np.arange(len(keys))
            raw = data.tobytes()
            chosen = missing[first]
            self.learn(new, [raw[a:b] for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist(), strict=True)])
            at = self.slots(keys)
        entry = self.entry[at]
        lengths = self.length[entry]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ragged(self.start[entry], lengths)], before[np.searchsorted(starts, bounds)]

    def encode_slices(self, data: np.ndarray, bounds: np.ndarray, cuts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for more different pieces than the table holds: slice by slice, cut between pieces."""
        parts = [self.encode(data[a:b], np.clip(bounds, a, b) - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return np.concatenate([ids for ids, _ in parts]), np.sum([ends for _, ends in parts], axis=0)


def encoder(path: str) -> Encoder:
    """The worker's encoder for this file, which later tasks find warm."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
