"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import itertools
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import common, jaccard, lines, mixing, packing, quality, records, sharding, substrings, tokens, toxicity, vectors
from wardflow.llm.tokens import Encoder, encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string"
WORDS = [f"word{k}" for k in range(400)]
GAP = re.compile(r"[\x20\x09-\x0D]+")


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


def texts():
    """Prose with near and exact copies, shared lines, odd rows and other scripts."""
    base = sentence(1, 120)
    shared = sentence(2, 30)
    return [base, base, base.replace("word7", "other", 1), f"{shared}\n{sentence(3, 60)}", f"{sentence(4, 50)}\n{shared}", None, "", " \n\t ",
            "short", "short", "世界 é ü 😀  two  spaces\n\n.", "a b\n" * 40, sentence(5, 3000), "%%% ### $$$ " * 20]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i else None, "x", "y") for i, t in enumerate(texts())], SCHEMA).cache()


OPERATORS = {
    "quality": lambda s, d: quality.judge(d), "lines": lambda s, d: lines.delete_repeats(s, d), "plan": lambda s, d: mixing.plan_mix(d),
    "mix": lambda s, d: mixing.mix(d), "shards": lambda s, d: sharding.assign_shards(d, ["a", "b", "c"]),
    "groups": lambda s, d: jaccard.near_duplicates(s, d), "one": lambda s, d: jaccard.keep_one(s, d),
    "pack": lambda s, d: packing.pack(s, d, tokenizer_file(), 64), "strings": lambda s, d: substrings.remove_repeats(s, d),
    "records": lambda s, d: records.store_records(s, d, tokenizer_file()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_and_repeated_rows(spark, docs, name):
    assert OPERATORS[name](spark, docs.limit(0)).count() == 0
    odd = docs.union(docs.where("doc_id < 3")).union(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long")))
    n = OPERATORS[name](spark, odd).count()
    if name not in ("mix", "pack", "one"):
        assert n == odd.count()


def test_statistics(docs):
    for r in quality.judge(docs).collect():
        text = r.text or ""
        w = [x for x in GAP.split(text) if x]
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(8)} if len(w) < 1000 else set()
        full = [x for x in text.split("\n") if GAP.sub("", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(full) - len(set(full)), len(covered))


def test_lines(spark, docs):
    runs, want = set(), {}
    for i, t in enumerate(texts()):
        cut, gone = (t or "").split("\n"), set()
        for a, n in itertools.product(range(len(cut)), range(1, 5)):
            run = tuple(cut[a:a + n])
            if len(run) == n and (n == 4 or len(" ".join(run).split()) >= 20):
                gone |= set(range(a, a + n)) if run in runs else set()
                runs.add(run)
        want[i] = None if t is None else "\n".join(x for a, x in enumerate(cut) if a not in gone)
    assert {r.doc_id: r.text for r in lines.delete_repeats(spark, docs).collect()} == want


def test_short_runs_of_short_lines(spark):
    passage = [sentence(k, 18) for k in range(3)]
    rows = [(0, "\n".join(["top", *passage])), (1, "\n".join([*passage, "end"])), (2, "\n".join(["one", *passage[1:], "two"])), (3, passage[0])]
    found = {r.doc_id: r.text for r in lines.delete_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: rows[0][1], 1: "end", 2: "one\ntwo", 3: passage[0]}


def test_mix_meets_targets(docs):
    rows = mixing.plan_mix(docs).collect()
    assert sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), abs=3)
    for _, mine in itertools.groupby(sorted(rows, key=lambda r: r.source or ""), key=lambda r: r.source):
        mine = list(mine)
        assert sum(r.taken for r in mine) == pytest.approx(mine[0].target, abs=1) and mine[0].target <= 3 * mine[0].source_size
    assert all(r.taken <= 3 * r.size and all(0 <= u.position <= 1 for u in r.uses) for r in rows)


def test_mix_keeps_documents_whole(docs):
    whole = {r.doc_id: r.text for r in docs.collect()}
    mixed, due = mixing.mix(docs).collect(), {}
    assert all(r.text == whole[r.doc_id] for r in mixed)
    for r in mixing.plan_mix(docs).collect():
        due[r.doc_id] = sum(2 * u.words >= r.size for u in r.uses)
    assert {i: sum(r.doc_id == i for r in mixed) for i in whole} == due


def test_targets_follow_weights(spark):
    """Worked out by hand: 1200 words at weights 1, 2, 3; c can give 3 * 100, and a and b share the other 900."""
    sizes = spark.createDataFrame([("a", 600), ("b", 500), ("c", 100)], "source string, size long")
    target = lambda schedule: {r.source: round(r.target, 6) for r in mixing.source_targets(sizes, schedule).collect()}
    assert target(mixing.SCHEDULE) == {"a": 300, "b": 600, "c": 300}
    assert target(((0.0, 0.0), (1.0, 1.0), (0.0, 2.0))) == {"a": 0, "b": 900, "c": 300}
    assert target(((0.0, 0.0),)) == {"a": 0, "b": 0, "c": 0}


def test_source_that_enters_later(docs):
    """A weight that rises from 0 crowds a source's documents towards the end."""
    rows = mixing.plan_mix(docs, ((0.0, 2.0),)).collect()
    places = [u.position for r in rows for u in r.uses]
    assert all(0 <= p <= 1 for p in places) and sum(r.taken for r in rows) == pytest.approx(sum(r.size for r in rows), abs=3)


def test_languages_without_stop_words_are_kept(spark):
    """The texts are made up: words of one kind in a row, which no rule but that of stop words can refuse."""
    russian = " ".join(f"слово{chr(0x430 + k)}" for k in range(30))
    chinese = " ".join("这是一个没有空格的很长很长的句子我们不应该把它当作垃圾" + chr(0x4E00 + k) for k in range(30))
    names = " ".join(f"name{k}" for k in range(30))
    rows = [(russian, "ru"), (russian, None), (chinese, "zh"), (names, "en"), (names, "pl"), ("the " + names, "EN-gb"), (names.replace(" ", "x" * 20 + " "), "pl")]
    found = quality.judge(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert [r.kept for r in found] == [True, True, True, False, True, True, False]
    assert quality.judge(spark.createDataFrame([(russian,)], "text string")).first().kept


def test_records_in_slices(spark, docs, monkeypatch):
    monkeypatch.setattr(records, "SLICE", 500)
    whole = {tuple(r) for r in records.store_records(spark, docs, tokenizer_file()).collect()}
    monkeypatch.undo()
    assert whole == {tuple(r) for r in records.store_records(spark, docs, tokenizer_file()).collect()}


def test_damaged_record(spark, docs, tmp_path):
    """One byte is changed on purpose."""
    index = records.write_records(spark, docs, tokenizer_file(), str(tmp_path / "data"))
    row = index.where("bytes > 100").first()
    path = tmp_path / "data" / row.file
    assert len(records.records(f"file://{path}", row["at"], row.bytes)) == 1
    raw = bytearray(path.read_bytes())
    raw[row["at"] + 50] ^= 1
    path.write_bytes(raw)
    with pytest.raises(ValueError, match="damaged"):
        records.records(f"file://{path}", row["at"], row.bytes)


def test_slots_are_shared_evenly():
    table = sharding.slot_table([f"s{k}" for k in range(7)], 1009)
    assert {table.count(k) for k in range(7)} <= {144, 145}
    more = sharding.slot_table([f"s{k}" for k in range(8)], 1009)
    assert sum(a != b for a, b in zip(table, more, strict=True)) < 1009 / 3


@pytest.mark.parametrize("at_once", [common.SORTED_AT_ONCE, 50])
def test_jaccard_groups(spark, docs, at_once, monkeypatch):
    monkeypatch.setattr(common, "SORTED_AT_ONCE", at_once)  # the number of buckets changes nothing
    sets = []
    for t in texts():
        w = [x for x in GAP.split((t or "").lower()) if x]
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(spark, docs, 4, 85).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_pieces_cover_all_ids(spark, docs):
    e = encoder(tokenizer_file()).tokenizer
    rows = packing.pack(spark, docs, tokenizer_file(), 64).collect()
    for i, t in enumerate(texts()):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in mine) == np.array([*e.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    for _, s in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in s:
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_more_pieces_than_the_table_holds(monkeypatch):
    monkeypatch.setattr(tokens, "SLOTS", 64)
    rows = [(t or "").encode() for t in texts()]
    e = Encoder(tokenizer_file())
    ids, bounds = e.encode(np.frombuffer(b"".join(rows), np.uint8), np.cumsum([0, *map(len, rows)]))
    for k, row in enumerate(rows):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == e.tokenizer.encode(row.decode(), add_special_tokens=False).ids


def test_records_come_back(spark, docs):
    e, start = encoder(tokenizer_file()).tokenizer, 0
    found = {r.doc_id: r for r in records.store_records(spark, docs, tokenizer_file()).collect()}
    for i, t in enumerate(texts()):
        ids = np.array([*e.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


@pytest.mark.parametrize("at_once", [common.SORTED_AT_ONCE, 50])
def test_repeated_strings(spark, docs, at_once, monkeypatch):
    monkeypatch.setattr(common, "SORTED_AT_ONCE", at_once)
    seen, want = set(), {}
    for i, t in enumerate(texts()):
        raw = (t or "").encode()
        gone = np.zeros(len(raw), bool)
        for a in range(len(raw) - 99):
            gone[a:a + 100] |= raw[a:a + 100] in seen
            seen.add(raw[a:a + 100])
        kept = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        want[i] = (len(raw), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    found = substrings.remove_repeats(spark, docs).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want


def test_vectors(spark):
    x = np.random.default_rng(0).normal(size=(60, 16))
    x[20:40] = x[:20] + np.random.default_rng(1).normal(size=(20, 16)) * 0.25
    x[40:45] = x[0]
    odd = [(60, None), (61, [0.0] * 16), (62, [float("nan")] * 16), (63, [1.0]), (64, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (u @ u.T >= 0.95).sum(axis=1) - 1
    found = {r.vec_id: r for r in vectors.near_vectors(spark, rows).collect()}
    assert [found[i].n_links for i in range(65)] == [*links.tolist(), 0, 0, 0, 0, 0]
    assert found[44].component_id == 0 and found[60].kept
    assert vectors.near_vectors(spark, rows.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.01, 0.3, 2.0])
def test_groups_of_near_copies(spread):
    """Tiles in which all, some or few pairs are near give the same links and groups as comparing all pairs."""
    rng = np.random.default_rng(5)
    x = vectors.unit(np.repeat(rng.normal(size=(3, 16)), 70, axis=0) + spread * rng.normal(size=(210, 16)))
    near = vectors.similar(x, x, np.linalg.eigh(x.T @ x)[1][:, ::-1], 0.95)
    assert (near == (x @ x.T >= 0.95)).all()
    few, all_ = vectors.connecting(np.triu(near, 1)), np.nonzero(np.triu(near, 1))
    assert [v.tolist() for v in vectors.roots(*few)] == [v.tolist() for v in vectors.roots(*all_)]


def test_vectors_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)
    x = np.random.default_rng(2).normal(size=(150, 8))
    x[100:] = x[:50] * 2
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {r.vec_id: r for r in vectors.near_vectors(spark, rows).collect()}
    assert [found[i].n_links for i in range(150)] == ((u @ u.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(found[i].component_id == found[i - 100].component_id for i in range(100, 150))


def test_vectors_of_two_lengths(spark):
    rows = [(0, [1.0, 2.0, 3.0]), (1, [2.0, 4.0, 6.0]), (2, [3.0, -1.0, 0.0]), (3, [1.0, 5.0]), (4, [1.0, 5.0])]
    found = vectors.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3)}


def test_toxicity_on_held_out_texts(spark):
    rows = [(i, sentence(i, 40) + (" vile nasty " + WORDS[i % 300] + " vile" if i % 4 == 0 else "")) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 900").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    found = toxicity.score(spark, docs, toxicity.fit(spark, docs, labels)).withColumn("out", toxicity.held_out("doc_id")).where("out or doc_id >= 900").collect()
    assert all((r.score >= 0.7) == (r.doc_id < 900 and r.doc_id % 4 == 0) for r in found)
    assert toxicity.score(spark, docs, toxicity.fit(spark, docs, labels.limit(0))).count() == 902


def test_toxicity_from_few_examples_and_shared_words(spark):
    """The texts are made up: the same insult always ends them, and some harmless ones have it too."""
    rows = [(i, sentence(i, 40) + (" you fool" if i % 3 == 0 or i % 50 == 1 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    found = toxicity.score(spark, docs, toxicity.fit(spark, docs, labels)).where(toxicity.held_out("doc_id")).collect()
    lowest = min(r.score for r in found if r.doc_id % 3 == 0)
    assert lowest > max(r.score for r in found if r.doc_id % 3 and r.doc_id % 50 != 1)


def test_nearest_examples_equal_a_full_comparison(spark):
    """More examples than one group of the search, some terms many times in a text, and an example without words."""
    rows = [(i, sentence(i, 30) + " again" * (i % 7)) for i in range(500)] + [(500, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = toxicity.fit(spark, docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    full = np.zeros((len(index.labels), len(index.terms)))
    for t in range(len(index.terms)):
        times = np.repeat(index.times[index.runs[t]:index.runs[t + 1]], index.sizes[index.runs[t]:index.runs[t + 1]])
        full[index.example[index.starts[t]:index.starts[t + 1]], t] = index.worth[t] * (1 + np.log(times, dtype=float))
    lengths = np.linalg.norm(full, axis=1)
    assert np.allclose(lengths[lengths > 0], index.lengths[lengths > 0])
    full /= index.lengths[:, None]
    texts = [r[1].encode() for r in rows[::50]]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    text, term, weight = index.vectors(data, bounds)
    vectors_ = np.zeros((len(texts), len(index.terms)))
    vectors_[text, term] = weight
    for x, (who, cosine) in zip(vectors_, index.nearest(text, term, weight, len(texts), 10), strict=True):
        expected = np.sort(full @ x)[::-1][:10]
        assert np.allclose(cosine, expected[expected > 0], atol=1e-5) and np.allclose(full[who] @ x, cosine, atol=1e-5)
