"""The prefix trie against a dictionary of all prefixes, on chat turns made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict

from wardflow.llm.conversation_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    members, children, totals, out = defaultdict(list), defaultdict(list), {}, []
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        n_words = len([w for w in re.split(r"[\x20\x09-\x0D]+", node[-1][1]) if w]) if node else 0
        below = [totals[k] for k in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * n_words)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def table(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def found(trie):
    return sorted(map(tuple, trie.collect()), key=str)


def test_equals_all_prefixes(spark):
    rng = random.Random(2)
    made = {c: [("user", rng.choice(["one word", "two", "\t"])) for _ in range(rng.choice([1, 2, 3, 5, 9, 40]))] for c in range(60)}
    made |= {c: [("system", "same start"), ("user", "a b c")] for c in range(100, 300)}  # one hot conversation
    expected = brute_force(made)
    assert found(prefix_trie(spark, table(spark, made))) == expected
    assert found(prefix_trie(spark, table(spark, made), chunk=4)) == expected  # long conversations in chunks


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", "x"), (1, 0, None, None, "x"), (1, 0, None, None, "x"), (2, 7, "user", "first", "x"), (2, 9, "", "", "x"),
            (-3, 1, "user", "", "x"), (None, 1, "user", "no conversation", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    more = spark.createDataFrame([(4,), (1,), (None,)], "conv_id long")
    made = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")], -3: [("user", "")], 4: []}
    assert found(prefix_trie(spark, turns, more)) == brute_force(made)
    assert found(prefix_trie(spark, turns.limit(0), more.where("conv_id = 4"))) == brute_force({4: []})
    assert prefix_trie(spark, turns.limit(0)).count() == 0
