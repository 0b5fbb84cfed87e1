"""Every stage of the corpus pipeline on odd rows: NULLs, repeats, empty tables and columns with clashing names."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tillroll.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, lang_pred string, number int, _slots string"
SENTENCES = ["the cat sat on the mat and the dog lay by the door while it rained all day",
             "der hund lag vor der tür und die katze saß auf der matte während es den ganzen tag regnete"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: two languages, exact and near copies, and rows with missing parts."""
    rows = [(n, f"{SENTENCES[n % 2]} {n} " * (n % 4 + 1), ["en", "de"][n % 2], ["a", "b", None][n % 3], 1, "s", "mine", n, "x") for n in range(60)]
    copy = " ".join(f"word{n}" for n in range(200))
    rows += [(100 + n, copy + f" end{n % 3}", None, "a", 1, "s", None, 0, "x") for n in range(9)]
    rows += [(200, None, "en", "a", None, None, None, None, None), (201, "", "en", "b", 0, None, None, None, None),
             (202, " 12 -- ", "de", None, 0, None, None, None, None), (None, SENTENCES[0] * 2, None, "b", 1, None, None, None, None),
             (3, f"{SENTENCES[1]} 3 " * 4, "de", "a", 1, "s", "mine", 3, "x"), (300, "wort " * 30_000, "de", "b", 1, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_language_stage(spark, docs):
    found = corpus_pipeline.identified_language(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert {row.doc_id for row in docs.collect()} - {row.doc_id for row in rows} == {200, 201, 202}
    assert all(row.lang == ["en", "de"][row.doc_id % 2] and row.lang_pred == "mine" for row in rows if row.doc_id is not None and row.doc_id < 60)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_copies_stage(spark, docs):
    found = corpus_pipeline.without_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    kept = Counter(row.doc_id for row in found.collect())
    assert [n for n in kept if n is not None and 100 <= n < 109] == [100]
    assert kept[None] == kept[200] == kept[201] == kept[202] == kept[3] == kept[300] == 1


def test_mixing_stage(spark, docs):
    found = corpus_pipeline.mixed_sources(spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    taken = Counter(row.doc_id for row in rows)
    assert max(count for doc, count in taken.items() if doc != 3) <= 3 and not taken[200] and not taken[201]
    whole = {(row.doc_id, row.text, row.size, row.number) for row in docs.collect()}
    assert {(row.doc_id, row.text, row.size, row.number) for row in rows} <= whole


def test_token_stage(spark, docs):
    rows = corpus_pipeline.encoded_tokens(spark, docs, "").collect()
    assert len(rows) == docs.count()
    assert all((row.n_tokens == 0) == (row.doc_id in (200, 201)) for row in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_without_rows(spark, docs, stage):
    assert stage(spark, docs.limit(0), "").count() == 0


def test_schedule_decides_the_mixture(spark, monkeypatch):
    """With points that fall on the first source only, nothing else is taken."""
    docs = spark.createDataFrame([(n, "w " * 50, ["a", "b"][n % 2]) for n in range(40)], "doc_id long, text string, source string")
    order = [row.source for row in mixing.mix_documents(docs).collect()]
    assert Counter(order).keys() == {"a", "b"} and order != sorted(order)
    monkeypatch.setattr(mixing, "GOLDEN", 0.0)
    assert {row.source for row in mixing.mix_documents(docs).collect()} == {"a"}
    assert {row.taken for row in mixing.mix_report(docs).filter("doc_id % 2 = 1").collect()} == {0}
