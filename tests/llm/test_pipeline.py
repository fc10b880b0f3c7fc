"""Every stage of the pipeline on odd documents whose own columns have the names that the stages use."""

import random

import pytest

import corpus_pipeline

OWN = ["n_words", "kept", "_lines", "_quality", "quality", "_row", "row", "_text", "component_id", "own 1", "score"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose that is labelled good, junk, copies, and rows without text or id."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8)))
    rows, labels = [], []
    for i in range(200):
        good = i % 4 > 0
        text = " ".join(word() for _ in range(60)) if good else "$$$ " + " ".join("### %%%" for _ in range(30))
        rows.append((i, text, "en", "web"))
        labels.append((i, int(good), 0))
    rows += [(900, rows[1][1], "en", "web"), (None, rows[2][1], None, None), (901, None, "en", None), (902, "", None, "web"), (None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(*row, *([f"own {row[0]}"] * len(OWN))) for row in rows], ["doc_id", "text", "lang", "source", *OWN])
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = set(map(tuple, docs.collect()))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for some in (docs, docs.limit(0)):
            got = stage(spark, some, folder)
            assert got.columns == docs.columns
            rows = list(map(tuple, got.collect()))
            assert set(rows) <= whole and bool(rows) == (some is docs)


def test_whole_pipeline_packs_good_documents_once(spark, folder):
    packed = {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()}
    good = {i for i in range(200) if i % 4}
    assert packed <= good | {900, 901, 902, None} and len(good - packed) <= 2 and 900 not in packed
