"""Stages of the corpus pipeline keep clean text and survive odd rows."""

import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import cut_repeated_text, keep_good_text, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(r, n):
    return " ".join("".join(r.choices("abcdefghij", k=r.randrange(2, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def test_a_shared_passage_stays_once(spark):
    """Invented texts: ten share a passage, one is nothing but that passage, and odd rows have none."""
    r = random.Random(1)
    shared, own = prose(r, 90), [prose(r, 50) for _ in range(10)]
    rows = [(i, f"{t} {shared} {t[::-1]}") for i, t in enumerate(own)] + [(10, shared), (11, None), (12, ""), (None, own[0][:90]), (13, own[1][:90]), (13, own[1][:90])]
    rows += [(100 + i, prose(r, 40)) for i in range(100)]
    left = cut_repeated_text(spark, table(spark, rows), "").collect()
    assert sum(shared in (x.text or "") for x in left) == 1
    # Letters next to the passage may be the same in two texts, and then belong to it.
    assert all(sum(t[:-9] in (x.text or "") for x in left) == 1 for t in own)
    assert {x.doc_id for x in left} >= {*range(10), None, *range(11, 14), *range(100, 200)} and len(left) in (114, 115)
    assert all(x.n_chars == len(x.text or "") for x in left)


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    """The smallest documents table, with odd rows added for the test: nulls, no text, a repeated row and a long text."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    long = prose(random.Random(2), 200_000)
    odd = spark.createDataFrame([(None, None, None, None, None), (900_001, "", "en", "web", 0), (900_002, None, "en", "web", 0), (900_003, long, "en", "web", len(long))], docs.schema)
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.unionByName(odd).unionByName(docs.limit(3)).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_rules_keep_good_documents(spark, documents):
    docs = spark.read.parquet(f"{documents}/documents.parquet")
    kept = keep_good_text(spark, docs, documents)
    assert kept.schema == docs.schema
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "labels.parquet")).collect()
    ids = {x.doc_id for x in kept.select("doc_id").collect()}
    good = [x.doc_id in ids for x in labels if x.quality]
    assert sum(good) > 0.9 * len(good) and not ids & {None, 900_001, 900_002}


def test_whole_pipeline_packs_what_is_left(spark, documents):
    pieces = run(spark, documents).collect()
    totals = {}
    for x in pieces:
        totals.setdefault((x.doc_id, x.doc_tokens), []).append(x.length)
    assert len(totals) > 50 and all(sum(lengths) == total for (_, total), lengths in totals.items())


def test_whole_pipeline_on_an_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert run(spark, str(tmp_path)).count() == 0
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near duplicates", "repeated text", "packing"]
