"""Each stage of the corpus pipeline on made-up documents whose columns clash with the stages' own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

OWN = ("size", "score", "items", "n_removed", "_version", "kept", "doc")


def _words(seed, n):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))


TEXTS = {1: _words(1, 80), 2: _words(1, 80) + " more", 3: _words(3, 70) + " " + _words(1, 60), 4: _words(4, 40),
         5: _words(5, 30) + " " + _words(9, 20), 6: "", 7: None}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", 0, *[f"{c}{i}" for c in OWN]) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint, "
                                 + ", ".join(f"`{c}` string" for c in OWN)).repartition(2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, _words(9, 20)), (None, _words(4, 15))], "item_id bigint, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    # Without labels every document scores 0.5, below the threshold.
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(df, docs):
    """Texts by id; every other column must have come through unchanged."""
    assert df.columns[:len(docs.columns)] == docs.columns
    rows = df.collect()
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in OWN)
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_stages(spark, docs, folder):
    assert corpus_pipeline.keep_good(spark, docs, folder).collect() == []
    assert _rows(corpus_pipeline.keep_one_of_similar(spark, docs, folder), docs).keys() == {1, 3, 4, 5, 6, 7}
    cut = _rows(corpus_pipeline.cut_repeats(spark, docs, folder), docs)
    want = {i: t or "" for i, t in TEXTS.items()} | {2: " more", 3: _words(3, 70)}
    assert {i: r.text.rstrip() for i, r in cut.items()} == {i: t.rstrip() for i, t in want.items()}
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert _rows(corpus_pipeline.drop_contaminated(spark, docs, folder), docs).keys() == {1, 2, 3, 6, 7}
    mixed = _rows(corpus_pipeline.mix(spark, docs, folder), docs)
    assert mixed.keys() == {1, 2, 3, 4, 5}
    assert all(r.taken == r.copies * len(TEXTS[i].split()) for i, r in mixed.items())
