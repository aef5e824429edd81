"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, apply_rules, drop_lines, keep_good, keep_one_of_each, pack, run

SHARED = "This notice stands at the foot of every page of the site."
#: Columns that operators add themselves.
CLASHES = "kept string, grade string, n_words string, n_lines string, n_dropped string, doc string"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up prose: clean texts, one with a shared line only, junk, blank and null ones."""
    words = "the river runs past an old mill and the miller counts his sacks of grain before the rain comes down again".split()
    clean = [" ".join(f"{w}" if k % 3 else f"{w}{(i * 7 + k) % 97}" for k, w in enumerate(words * 5)) for i in range(8)]
    texts = [f"{x}\n{SHARED}" for x in clean] + [f"{SHARED}\n\n", "#$% " * 80, "", None, "   ", clean[0]]
    rows = [(i, x, "en", 7, *(f"{c}{i}" for c in "abcdef")) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, n_chars int, {CLASHES}").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{path}/documents.parquet")
    rated = [(i, int(i < 8), 0) for i in range(10)] + [(None, 1, 0), (3, None, 1)]
    spark.createDataFrame(rated, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("stage", [keep_good, apply_rules, drop_lines, keep_one_of_each])
def test_stages_keep_all_columns(spark, documents, folder, stage):
    found = stage(spark, documents, folder)
    assert found.columns == documents.columns and found.dtypes == documents.dtypes
    given = {r.doc_id: r for r in documents.collect()}
    kept = found.collect()
    assert set(range(1, 8)) <= {r.doc_id for r in kept} and len({r.doc_id for r in kept}) == len(kept)
    changing = {"text", "n_chars"} if stage is drop_lines else set()
    for r in kept:
        assert all(r[c] == given[r.doc_id][c] for c in documents.columns if c not in changing)
    assert stage(spark, documents.limit(0), folder).count() == 0


def test_documents_of_shared_lines_only_go(spark, documents, folder):
    found = {r.doc_id: r for r in drop_lines(spark, documents, folder).collect()}
    # The largest doc_id with the line keeps it.
    assert found[8].text == f"{SHARED}\n\n" and SHARED not in found[0].text and found[0].n_chars == len(found[0].text)
    more = documents.unionByName(documents.where("doc_id = 8").withColumn("doc_id", F.lit(99).cast("long")))
    assert {8, 99} & {r.doc_id for r in drop_lines(spark, more, folder).collect()} == {99}


def test_all_stages_in_turn(spark, documents, folder):
    docs = documents
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    kept = {r.doc_id for r in docs.collect()}
    assert kept <= set(range(8)) | {13} and len(kept) >= 7
    found = run(spark, folder).collect()
    assert {r.doc_id for r in found} == kept
    assert sum(r.length for r in found) == sum(r.length for r in pack(spark, docs, folder).collect())


def test_only_near_duplicates_go(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcde")
    rows = [(5, a), (2, f"{a} more"), (None, a), (None, b), (None, c), (7, d), (7, e), (8, None), (None, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int").repartition(3)
    found = keep_one_of_each(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter(
        [(2, f"{a} more"), (None, b), (None, c), (7, d), (7, e), (8, None), (None, "")])
