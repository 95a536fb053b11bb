"""The stages of the corpus pipeline on made-up documents with nulls, copies and clashing columns."""

import random

import corpus_pipeline
from chartlake.session import materialize

SCHEMA = "doc_id long, text string, n_chars long, kept string, n_words string, document string, n_dropped_lines string"


def prose(seed, n=120):
    rng = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "is", "that", "it"]
    return " ".join(rng.choice(common) if i % 3 == 0 else rng.choice("bcdfglmnprst") + rng.choice("aeiou") * 2 + rng.choice(
        "bcdfglmnprst") + rng.choice(["en", "ing", "er", "al"]) for i in range(n)) + "."


NOTE = "this notice belongs to every page of our old archive and says nothing new"


def test_all_stages(spark, tmp_path):
    texts = {i: prose(i) + "\n" + NOTE for i in range(12)}
    texts |= {20: texts[3], 21: texts[3].replace("the", "that", 1), 30: None, 31: "", 32: "too short", 33: prose(99)}
    rows = [(i, t, len(t or ""), "a", "b", "c", "d") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    seen = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, seen = seen.count(), materialize(stage(spark, seen, str(tmp_path)))
        assert seen.columns == docs.columns and seen.count() <= before, name
        assert {(r.kept, r.n_words, r.document, r.n_dropped_lines) for r in seen.collect()} == {("a", "b", "c", "d")}
    left = {r.doc_id: r for r in seen.collect()}
    assert set(left) == {*range(12), 33}
    assert all(left[i].text == prose(i) and left[i].n_chars == len(prose(i)) for i in range(12))
    pieces = corpus_pipeline.STAGES[-1][1](spark, seen, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == set(left)
    assert corpus_pipeline.drop_boilerplate_lines(spark, docs.limit(0), "").count() == 0


def test_texts_lose_their_boilerplate_lines_once(spark):
    docs = spark.createDataFrame([(1, "one line\nanother"), (2, "one line\nmore")], "doc_id long, text string")
    plan = corpus_pipeline.drop_boilerplate_lines(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython [_without") == 1
