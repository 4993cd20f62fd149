"""The corpus pipeline's stages on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

# Made up: a null and an empty text, repeated rows, copies, personal data and column names that operators might use.
PASSAGE = " ".join(f"shared{i}" for i in range(60))
TEXTS = [None, "", "short", "short", f"first {PASSAGE} end", f"{PASSAGE} second " + " ".join(f"own{i}" for i in range(60)), "Mail ann@example.com", "plain text"]
ROWS = [(i, t, "en", "src", len(t or ""), f"f{i}", i, "x") for i, t in enumerate(TEXTS)]
ROWS += [(7, "plain text", "en", "src", 10, "f7", 7, "x"), (None, "no id", "en", "src", 5, "f", 9, "x")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, first string, number int, _text string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 0, 0) for i in range(3)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_clean_documents(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    ids = [r.doc_id for r in rows]
    assert {None, 0, 2, 4, 5, 6, 7} <= set(ids) and all(r.first == f"f{r.doc_id}" for r in rows if r.doc_id is not None)
    texts = {r.doc_id: r.text for r in rows}
    assert texts[0] is None and texts[7] == "plain text"
    assert (3 in ids) == (stage is not corpus_pipeline.keep_one_of_each)
    assert texts[5].startswith("second") == (stage is corpus_pipeline.drop_repeated_passages)
    assert ("ann@example.com" in texts[6]) == (stage is not corpus_pipeline.replace_private_data)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_packs_the_ids_of_what_is_left(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {None, 0, 1, 2, 4, 5, 6, 7} and len(rows) == 8
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.length for r in rows)


def test_toxic_documents_are_dropped(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, small_dir).join(labels, "doc_id")
    assert kept.where("toxic = 1").count() <= 0.2 * labels.where("toxic = 1").count()
    assert kept.where("toxic = 0").count() >= 0.9 * labels.where("toxic = 0").count()
