"""Quality of documents in languages with few of them."""

import random

from docledger.llm import quality
from docledger.llm.quality import judge_quality
from docledger.session import materialized


def test_rare_languages_are_judged_by_all_documents(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9)))
    good = [" ".join(word() for _ in range(draw.randint(60, 300))) for _ in range(60)]
    junk = " ".join(word() + "###" for _ in range(100))
    made = [(i, t, "en" if i % 2 else "de", "s") for i, t in enumerate(good)] + [(100, junk, "fr", "s")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    found = judge_quality(docs).select("doc.doc_id", "distance", "kept").collect()
    assert all(r.distance is not None for r in found)
    assert [r.doc_id for r in found if not r.kept] == [100]
    assert judge_quality(docs.where("doc_id = 3")).first().distance is not None
    assert not judge_quality(docs.selectExpr("doc_id", "'few words' text", "lang", "source")).where("kept").count()


def test_texts_are_counted_once_for_filters_and_results(spark, monkeypatch):
    plans = []
    plan_of = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(quality, "materialized", lambda df: plans.append(plan_of(df)) or materialized(df))
    docs = spark.createDataFrame([(i, f"word{i} " * 60, "en", "s") for i in range(3)],
                                 "doc_id long, text string, lang string, source string")
    kept = judge_quality(docs).where("kept").select("doc.*")
    assert [p.count("ArrowEvalPython") for p in (plans[0], plan_of(kept))] == [1, 1]
