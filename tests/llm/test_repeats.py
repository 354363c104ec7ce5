"""Repeat removal and near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from ledgerstar.llm import near_texts, pieces
from ledgerstar.llm.near_texts import group_similar
from ledgerstar.llm.near_vectors import link_vectors
from ledgerstar.llm.phrase_dedup import remove_repeated_passages
from ledgerstar.llm.suffix_dedup import remove_repeated_text

SPACE = r"[^\x20\x09-\x0D]+"


def _texts():
    """Made-up documents: passages shared in part, copies, repetition, odd and empty texts."""
    draw = random.Random(5)
    words = ["the", "of", "été", "日本", "and", "x", "longerword", "The", "a\u00a0b"]

    def some(n):
        return " ".join(draw.choice(words) for _ in range(n))

    shared = [some(n) for n in (49, 50, 51, 80, 200)]
    docs = [None, "", " \n\t", "one", "one two three four", "ONE two three four", "ab " * 400,
            "ab " * 90, "é" * 120, "é" * 300]
    for _ in range(60):
        docs.append(draw.choice(["", " ", "\n"]).join(
            [some(draw.randrange(30)), draw.choice(shared), some(draw.randrange(30)),
             draw.choice(shared)]))
    docs += docs[12:16]
    base = docs[20].split(" ")
    for cut in range(0, 60, 4):
        docs.append(" ".join(base[cut:]))
    return list(enumerate(docs))


def _expected(texts, split, join):
    first, out = {}, {}
    parsed = {i: split(t or "") for i, t in texts}
    for i, x in parsed.items():
        for k in range(len(x) - 49):
            first.setdefault(tuple(x[k:k + 50]), i)
    for i, x in parsed.items():
        gone = [False] * len(x)
        for k in range(len(x) - 49):
            if first[tuple(x[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(x), sum(gone), runs, join([c for c, g in zip(x, gone) if not g]))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    # The column names clash with those that the operators add or use themselves.
    rows = [(i, t, i, "v") for i, t in _texts()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept int, version string") \
        .repartition(3)


def test_repeated_bytes(docs):
    want = _expected(_texts(), lambda t: t.encode(), bytes)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_repeated_text(docs).collect()}
    assert got == want
    for r in remove_repeated_text(docs, ["doc_id"], whole_characters=True).collect():
        assert len(bytes(r.kept).decode()) * 4 >= len(r.kept)


def test_repeated_passages(docs):
    want = _expected(_texts(), lambda t: re.findall(SPACE, t), " ".join)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept)
           for r in remove_repeated_passages(docs).collect()}
    assert got == {i: (n, gone, kept) for i, (n, gone, _, kept) in want.items()}


@pytest.mark.parametrize("tile", [4096, 3])
def test_similar_documents(docs, tile):
    sets = {}
    for i, t in _texts():
        w = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs, tile).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_similar_vectors(spark):
    draw = random.Random(2)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [[c + draw.gauss(0, 0.25) for c in centres[k % 12]] for k in range(150)]
    rows += [rows[3]] * 5 + [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8,
                             [float("inf")] * 8, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<float>")
    data = {r.vec_id: r.embedding for r in df.collect()}

    def cosine(a, b):
        dot = [sum(x * y for x, y in zip(p, q)) for p, q in ((a, b), (a, a), (b, b))]
        return dot[0] / (dot[1] * dot[2]) ** 0.5

    usable = [i for i in data if i < 155]
    near = {i: {j for j in usable if i != j and cosine(data[i], data[j]) >= 0.9} for i in usable}
    for tile in (2048, 20):
        got = {r.vec_id: r for r in link_vectors(df, missed=1e-9, tile=tile).collect()}
        assert {i: r.n_links for i, r in got.items()} == {i: len(near.get(i, ())) for i in data}
        for i in data:
            reached, new = {i}, {i}
            while new:
                new = set().union(*(near.get(j, set()) for j in new)) - reached
                reached |= new
            assert got[i].component_id == min(reached)
            assert got[i].kept == (min(reached) == i)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeated_text(none).count() == remove_repeated_passages(none).count() == 0
    assert group_similar(none).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")) \
        .count() == 0


def test_null_ids_and_repeated_rows(spark):
    text = " ".join(str(k) for k in range(120))
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "a b")],
                               "doc_id bigint, text string")
    removed = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(df).collect())
    assert removed == [(0, 120), (1, 0), (1, 0), (2, 0)]
    assert len(remove_repeated_text(df).collect()) == 4
    groups = sorted((r.doc_id or 0, r.component_id) for r in group_similar(df).collect())
    assert groups == [(0, 1), (1, 1), (1, 1), (2, 2)]


def test_many_texts_with_one_id(spark):
    """Texts that share an id, or have none, keep their own words and shingles."""
    base = " ".join(f"b{k}" for k in range(60))
    texts = [" ".join(f"w{i}x{k}" for k in range(5 + i % 40)) for i in range(400)]
    texts = [f"{base} {t}" if i % 4 == 0 else t for i, t in enumerate(texts)]
    rows = [(0, base)] + [(None if i % 2 else 7, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = sorted([(0, 60, 0, base)] + [
        (-1 if i % 2 else 7, len(t.split()), 60 * (i % 4 == 0), t.removeprefix(base).strip())
        for i, t in enumerate(texts)])
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept)
           for r in remove_repeated_passages(df).collect()]
    assert sorted(got) == want
    removed = sum(r.n_removed for r in remove_repeated_text(df).collect())
    assert removed >= 100 * len(base)
    shingles = sorted(r.n_shingles for r in group_similar(df).collect())
    assert shingles == sorted(len(t.split()) - 4 for _, t in rows)


def test_unrelated_texts_without_id_stay(spark):
    """Of made-up texts, only near copies are dropped, and none is used for another."""
    def text(name, n=80):
        return " ".join(f"{name}{k}" for k in range(n))

    rows = [(1, text("a")), (2, text("b")), (None, text("a", 79)), (None, text("b", 79)),
            (None, text("c")), (None, text("d")), (5, text("e")), (5, text("f"))]
    df = spark.createDataFrame([(*r, "web") for r in rows], "doc_id bigint, text string, source string")
    want = sorted(t for i, t in rows if len(t.split()) == 80)
    kept = corpus_pipeline.keep_one_of_similar(spark, df, "")
    assert sorted(r.text for r in kept.collect()) == want
    assert {r.doc_id: r.component_id for r in group_similar(df).collect() if r.doc_id} \
        == {1: 1, 2: 2, 5: 5}
    mixed = corpus_pipeline.mix(spark, kept, "").collect()
    assert len({r.text for r in mixed}) == len(mixed) >= 4


def test_large_family_with_texts_apart(spark, monkeypatch):
    """Texts apart from a large family's main group are not compared with it once for each tile."""
    base = [f"w{k}" for k in range(200)]
    rows = [" ".join([*base, f"copy{i}"]) for i in range(200)]
    # These share about 65 % of their shingles with the copies, too few for a link.
    rows += [" ".join([*base[:158], *(f"other{i}x{k}" for k in range(40))]) for i in range(12)]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    sent, compare = [], near_texts._exact_links

    def counted(members, docs):
        sent.append(members.count())
        return compare(members, docs)

    monkeypatch.setattr(near_texts, "_exact_links", counted)
    groups = {r.doc_id: r.component_id for r in group_similar(df, tile=4).collect()}
    assert groups == {i: 0 if i < 200 else i for i in range(212)}
    assert len(sent) == 2 and sent[1] <= 3 * 212 + 12 * 53


@pytest.mark.parametrize("remove, split, join", [
    (remove_repeated_text, lambda t: t.encode(), bytes),
    (remove_repeated_passages, lambda t: re.findall(SPACE, t), " ".join)])
def test_common_anchors_do_not_fill_a_bucket(spark, monkeypatch, remove, split, join):
    """A line in every made-up text, each time between other words, is dealt by single windows."""
    line = " ".join(f"line{k}" for k in range(55))
    texts = list(enumerate([f"{' '.join(f'a{i}x{k}' for k in range(60))} {line} b{i} c{i}"
                            for i in range(300)]))
    df = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(4)
    monkeypatch.setattr(pieces, "BUCKET_BYTES", 4_000)
    written, save = [], pieces.saved

    def noted(table, name):
        written.append(name)
        return save(table, name)

    monkeypatch.setattr(pieces, "saved", noted)
    got = {r.doc_id: (r.n_removed, r.kept if isinstance(r.kept, str) else bytes(r.kept))
           for r in remove(df).collect()}
    assert got == {i: (gone, kept) for i, (_, gone, _, kept) in _expected(texts, split, join).items()}
    assert "windows" in written
