"""Each stage of the pipeline on small rows made up for the tests."""

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, n_words string, n_lines string, n_deleted string, size string"
PROSE = ["the cat and the dog walk to the old house by the river, and a bird sings in the tree on the hill " + end
         for end in ("while rain falls.", "before snow comes again to us all today.", "as the sun sets over quiet fields of corn and wheat.")]
LINE = "this line of the page is on each of the sites and says that all of the rights are kept by the owner"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or ""), "mine", "own", "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)


def result(spark, stage, docs):
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.kept, r.n_words, r.n_lines, r.n_deleted, r["size"], r.n_chars) == ("mine", "own", "a", "b", "c", len(r.text)) for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_quality_rules(spark):
    assert result(spark, "quality rules", table(spark, [*PROSE, "too short", None, "", "# $ % " * 20])) == dict(enumerate(PROSE))


def test_line_dedup(spark):
    found = result(spark, "line dedup", table(spark, [f"{PROSE[0]}\n{LINE}", f"{LINE}\n{PROSE[1]}", LINE]))
    assert found == {0: f"{PROSE[0]}\n{LINE}", 1: PROSE[1]}


def test_near_duplicates(spark):
    long = " ".join(f"w{k}" for k in range(200))
    assert result(spark, "near duplicates", table(spark, [long, long + " more", PROSE[0], PROSE[0], PROSE[2]])) == {0: long, 2: PROSE[0], 4: PROSE[2]}


def test_source_mix(spark):
    texts = [f"{k} {PROSE[k % 3]}" for k in range(40)]
    found = result(spark, "source mix", table(spark, texts))
    assert found and all(texts[i] == t for i, t in found.items())


def test_packing(spark):
    rows = dict(corpus_pipeline.STAGES)["packing"](spark, table(spark, [*PROSE, None, ""]), "").collect()
    assert {r.doc_id for r in rows} == set(range(5))


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_no_rows(spark, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, table(spark, PROSE).limit(0), "").count() == 0
