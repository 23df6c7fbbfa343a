"""The corpus pipeline, stage by stage.  All texts and the credential are made up."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

PROSE = " ".join(f"The {a} {b} was seen near the old {c} in the morning." for a, b, c in zip(
    "red small quick brown tired happy young brave quiet proud".split(),
    "fox bird horse cat dog wolf hare owl bear deer".split(),
    "mill barn gate road lake farm wall tree hill yard".split()))
ROWS = [
    (1, PROSE, "en", "web", 0), (2, PROSE, "en", "web", 0), (2, PROSE, "en", "web", 0), (3, "too short", "en", "web", 0),
    (4, None, None, None, None), (5, PROSE[::-1] + " password = 'hunter2hunter2hunter2'", None, "shop", 0), (None, PROSE, "en", "web", 0),
]


def test_stages_keep_rows_whole_and_take_effect(spark):
    names = ("key", "spans", "document", "component_id", "count", "topic")
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", *(f"concat('{name}', doc_id) as {name}" for name in names))
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality rules"](spark, docs, "")
    assert not {3, 4} & {r.doc_id for r in kept.collect()} and kept.columns == docs.columns
    single = stages["near duplicates"](spark, docs, "")
    assert sorted(str(r.doc_id) for r in single.collect()) == ["1", "3", "4", "5"]
    clean = stages["secret redaction"](spark, docs, "").collect()
    secret = next(r for r in clean if r.doc_id == 5)
    assert len(clean) == len(ROWS) and "hunter2" not in secret.text and secret.n_chars == len(secret.text)
    assert all(r.spans == r.doc_id and r.spans is None or r.spans == f"spans{r.doc_id}" for r in clean)
    tokens = stages["tokenization"](spark, stages["source mixing"](spark, docs, ""), "")
    assert all(r.n_tokens == len(r.ids) > 0 for r in tokens.collect())


def test_stages_run_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []
