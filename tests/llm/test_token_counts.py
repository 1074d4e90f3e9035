"""Token counts against the tokenizers library, on texts made up for the tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardflow.llm.token_counts import LONG, count_tokens, merger
from wardflow.llm.tokens import tokenizer_file


def texts():
    """Prose, white space of all kinds, other scripts, special strings and very long words."""
    rng = random.Random(1)
    alphabet = [*"abdt \n\t.,'s12é Ж世😀", "<|endoftext|>", "  ", "'ll", " the"]
    letters = "abcdefghijklmnopqrstuvwxyz"
    return ["", " ", "\n\n \n", "a" * 5000, "ab" * 3000, " " * 3000, "x  <|endoftext|>  \n y", "<|endoftext|>" * 3, "<|endoftext",
            "".join(rng.choice(letters) for _ in range(3 * LONG)), " ".join("".join(rng.choice(letters) for _ in range(9)) for _ in range(3000)),
            *("".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(2000))]


def test_ids_equal_the_librarys():
    library = Tokenizer.from_file(tokenizer_file())
    every = [t.encode() for t in texts()]
    ids, ends = merger(tokenizer_file()).encode(np.frombuffer(b"".join(every), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in every])]))
    for k, t in enumerate(texts()):
        assert ids[ends[k]:ends[k + 1]].tolist() == library.encode(t, add_special_tokens=False).ids, t[:80]


def test_counts_with_odd_rows(spark):
    library = Tokenizer.from_file(tokenizer_file())
    rows = [(i, t, 1) for i, t in enumerate([None, "", "twice", "twice", "word " * 2000])] + [(None, "no id", 1), (2, "twice", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = sorted(map(tuple, count_tokens(docs, tokenizer_file()).collect()), key=str)
    assert got == sorted(((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows), key=str)
    assert count_tokens(docs.limit(0), tokenizer_file()).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        merger(tokenizer_file(name="word_bpe_49k.json"))
