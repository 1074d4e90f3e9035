"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

import random

from wardflow.llm.spelling import letter_runs, near_words, spelling_variants


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, x in enumerate(a) if x != b[i]), len(a))
    return a != b and (a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:])


def brute_force(counts, ratio=10):
    form, near = {}, {w: [x for x in counts if one_error(w, x)] for w in counts}
    for w, some in near.items():
        best = min(some, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    out = []
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return sorted(out)


def made_up(seed, letters, n):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.choice([7, 8, 9, 12]))) for _ in range(n)})


def test_near_words_equal_all_pairs(spark):
    words = made_up(3, "ab", 300) + made_up(4, "abcé÷", 300) + ["a" * k for k in range(7, 12)] + ["a" * 3000, "a" * 2999 + "b"]
    counts = {w: 1 + i % 7 for i, w in enumerate(sorted(set(words)))}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {w: [x for x in counts if one_error(w, x)] for w in counts}
    best = {w: min(some, key=lambda x: (-counts[x], x)) for w, some in near.items() if some}
    expected = sorted((w, len(near[w]), f, counts[f]) for w, f in best.items())
    assert sorted(map(tuple, near_words(spark, vocabulary).collect())) == expected
    assert sorted(map(tuple, near_words(spark, vocabulary, index_words=20).collect())) == expected  # halves that many words share


def test_chains_of_forms(spark):
    counts = {"spelling": 300, "speling": 30, "spelin": 9, "speliing": 3, "spellings": 2, "another": 2, "anothér": 20, "unrelated": 5}
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("once-only",)], "word string")
    del counts["spelin"]  # too short
    assert sorted(map(tuple, spelling_variants(spark, words).collect())) == brute_force(counts)
    assert spelling_variants(spark, words.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ, x2y\nΩmega"), (2, None), (3, ""), (None, "A")], "doc_id long, text string")
    assert sorted(map(tuple, letter_runs(docs).collect()), key=str) == sorted(
        [(1, "Été"), (1, "d"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (1, "mega"), (None, "a")], key=str)
