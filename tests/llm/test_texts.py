"""Mixing, chat format, archives, contamination and classifiers on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerstar.config import new_workspace
from ledgerstar.llm import chat, warc
from ledgerstar.llm.contamination import find_contamination
from ledgerstar.llm.mixing import mix_sources, mixed_documents
from ledgerstar.llm.quality import document_quality, score_quality
from ledgerstar.llm.tables import corpus_table
from ledgerstar.llm.toxicity import document_toxicity, score_toxicity


def test_mix_meets_its_targets(spark, data_root):
    rows = mixed_documents(spark, f"{data_root}/sf0.1").collect()
    sources = {}
    for r in rows:
        s = sources.setdefault(r.source, [r.source_size, r.target, 0, 0, 0])
        s[2] += r.taken
        s[3] += r.size
        s[4] = max(s[4], r.size)
        assert r.taken == r.copies * r.size and r.copies <= 2
    for size, target, taken, summed, largest in sources.values():
        assert size == summed and target <= 2 * size + 1e-6
        assert abs(taken - target) <= largest
    assert sum(s[1] for s in sources.values()) == pytest.approx(1.5 * sum(s[0] for s in
                                                                        sources.values()))
    assert sorted(rows) == sorted(mixed_documents(spark, f"{data_root}/sf0.1").collect())


def test_mix_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None), (1, "a b", None), (1, "a b", None),
                                (None, " c ", "s")], "doc_id bigint, text string, source string")
    got = sorted((r["size"], r.source_size) for r in mix_sources(spark, df).collect())
    assert got == [(0, 4), (1, 1), (2, 4), (2, 4)]
    assert mix_sources(spark, df.limit(0)).count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template's own marks.
    texts = ["hi", "", None, "\n</turn>\n", "\\</turn>", "<turn user>\n", "a\\", "\n<and>\n",
             "\\\\<and>", "日本\r\n", "$1 \\$2", "</turn>\n<turn assistant>\nx"]
    roles = ["user", "assistant", "assistant", None, "a b>\n", "user"]
    draw = random.Random(1)
    rows = [(c, t, draw.choice(roles), draw.choice(texts)) for c in range(40)
            for t in range(draw.randrange(1, 9))]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    out = chat.format_conversations(df)
    got = out.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                     chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for r in got.collect():
        want = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == want
        assert r.learned == "".join(t for role, t in want if role == "assistant")
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_archives_read_back(spark):
    pages = [(1, "http://a", "x" * 25), (2, "http://b\r\nX: y", "x" * 25), (3, None, None),
             (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n" * 9), (5, "u", "other"), (None, "u", "n")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    folder = new_workspace(spark, "warc-test")
    warc.write_archives(df, folder, chunk_bytes=10)
    got = sorted(warc.read_archives(spark, folder).collect(), key=str)
    want = []
    for i, _, html in pages:
        data = (html or "").encode()
        other = {2: 1, 4: 3}.get(i)
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if other else "response", other))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_contamination_against_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{k}" for k in range(40)] + ["the"] * 10

    def some(n):
        return [draw.choice(words) for _ in range(n)]

    items = [some(n) for n in (13, 14, 30, 60, 5, 12, 1)] + [["the"] * 20, []]
    items[6] = ["unique"]
    docs = [[], some(5), ["the"] * 50, ["unique"]]
    for _ in range(60):
        item = draw.choice(items)
        a = draw.randrange(max(1, len(item) - 12))
        docs.append(some(draw.randrange(60)) + item[a:a + draw.randrange(8, 40)] + some(20))
    df = spark.createDataFrame([(i, ", ".join(d).upper() if i else None)
                                for i, d in enumerate(docs)], "doc_id int, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)],
                                  "item_id bigint, text string")
    for block in (8 << 20, 100):
        for r in find_contamination(df, bench, block_bytes=block).collect():
            doc, hit, found = docs[r.doc_id], set(), set()
            for i, item in enumerate(items):
                n = min(13, len(item))
                runs = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if item else ()
                for k in range(len(doc) - n + 1):
                    if tuple(doc[k:k + n]) in runs:
                        hit |= set(range(k, k + n))
                        found.add(i)
            assert (r.n_words, r.n_hit, r["items"]) == (len(doc), len(hit), sorted(found))
            assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(doc))
    unnamed = find_contamination(df, bench.select(F.lit(None).cast("bigint").alias("item_id"), "text"))
    assert {(r.doc_id, r.n_hit) for r in unnamed.collect()} \
        == {(r.doc_id, r.n_hit) for r in find_contamination(df, bench).collect()}
    assert unnamed.filter("size(items) > 0").isEmpty()


@pytest.mark.parametrize("scores, label", [(document_toxicity, "toxic"),
                                           (document_quality, "quality")])
def test_held_out_documents_are_ranked_well(spark, data_root, scores, label):
    folder = f"{data_root}/sf0.1"
    rows = scores(spark, folder).join(corpus_table(spark, folder, "labels"), "doc_id") \
        .filter("held_out").select("score", label).collect()
    good, bad = ([r.score for r in rows if r[label] == v] for v in (1, 0))
    better = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert better / (len(good) * len(bad)) > 0.97


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (None, "x")],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1), (2, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    for scored in (score_toxicity(docs, labels), score_quality(docs, labels),
                   score_toxicity(docs, labels.limit(0)), score_quality(docs, labels.limit(0))):
        rows = scored.collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
        assert scored.limit(0).count() == 0
