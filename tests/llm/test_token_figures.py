"""Periodic runs, text likelihood and token alignment against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerstar.llm import arrays, likelihood, periodic_runs, token_alignment

SPACE = r"[^\x20\x09-\x0D]+"
FOLDER = Path(os.environ["TOKENIZER_DIR"])
#: Made up: null, empty, blank, repeated, mixed-case, non-ASCII, unbroken and periodic texts.
TEXTS = [None, "", " \n", "The cat  sat.\nthe CAT sat", "the cat sat", "the cat sat", "x" * 3000,
         "été 日本語 ▁ <0x41> <|endoftext|> </s>", "a b c " * 40 + "end", " lead and trail ", "na " * 9,
         "ta ta ta ta ta", " no break", "emoji 👩‍👩‍👧 and \x00 null \x01"]


@pytest.fixture(scope="module")
def docs(spark):
    # Names that the operators add or use themselves; an id is repeated and one is missing.
    rows = [(None if i == 3 else min(i, 9), t, i, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score int, `key` string").repartition(3)


def _runs(w):
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((*k, q) for k, q in found.items())


def test_runs_of_random_words():
    draw = random.Random(3)
    for _ in range(150):
        texts = [[x for _ in range(draw.randrange(6)) for x in
                  [draw.randrange(3) for _ in range(draw.randrange(1, 9))] * draw.randrange(1, 7)]
                 for _ in range(draw.randrange(8))]
        first = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        words = arrays.mix(np.array([x for t in texts for x in t], np.uint64) + np.uint64(9))
        assert [tuple(r) for r in periodic_runs.find_runs(words, first).tolist()] \
            == [(i, *r) for i, t in enumerate(texts) for r in _runs(t)]


def test_collapsed_texts(docs):
    got = {r.score: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(TEXTS) and got[10].key == "k"
    for i, text in enumerate(TEXTS):
        w = re.findall(SPACE, text or "")
        gone = {k for s, n, q in _runs(w) for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == _runs(w)
        assert got[i].collapsed == " ".join(x for k, x in enumerate(w) if k not in gone)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs.filter("score in (8, 1)")).collect()}
    assert tuple(digests[8])[1:6] == (1, 0, 120, 3, 40_000)
    assert tuple(digests[1])[1:6] == (0, None, None, None, None)


def _spelled(word, weight):
    text = b" " + word.encode()
    reach = [1.0] + [0.0] * len(text)
    for j in range(1, len(text) + 1):
        reach[j] = sum(reach[i] * weight.get(text[i:j], 0) for i in range(max(0, j - 30), j))
    return reach[-1]


def test_lattice_sums_all_segmentations():
    texts = [b" ", b" a", b"a", b"b", b"ab", b" ab", b"\xc3", b"\xa9", b"", b"b"]
    counts = np.arange(len(texts))
    weight = Counter()
    for t, c in zip(texts, (counts + .5) / (counts + .5).sum()):
        weight[t] += c
    words = ["a", "ab", "abab", "b" * 40, "é", "abé", "z"]
    import pyarrow as pa
    got = likelihood.spelled(pa.array([w.encode() for w in words]), likelihood.Pieces.of(texts, counts))
    assert np.exp(got) == pytest.approx([_spelled(w, weight) for w in words], rel=1e-9)


def test_likelihood(docs):
    learn = F.col("score") % 3 != 0
    got = {r.n: r for r in likelihood.score_texts(docs.withColumn("n", F.col("score")), learn).collect()}
    tokens = {i: re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
              for i, t in enumerate(TEXTS)}
    known = Counter(w for i, x in tokens.items() if i % 3 for w in x)
    total = sum(known.values())
    for i, x in tokens.items():
        base = sum(math.log10((known[w] + 1) / (total + len(known) + 1)) for w in x)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) \
            == (len(x), sum(w in known for w in x), total)
        assert got[i].base_score == pytest.approx(base, abs=1e-9)
        assert -math.inf < got[i].score < 0
    assert got[4].score == got[5].score > got[9].score


def test_likelihood_without_learning_rows_or_texts(docs):
    assert likelihood.score_texts(docs.limit(0), F.lit(True)).collect() == []
    rows = likelihood.score_texts(docs, F.lit(None).cast("boolean"), columns=["doc_id"]).collect()
    assert len(rows) == len(TEXTS)
    assert all(r.n_known == r.train_tokens == 0 and r.base_score == 0 > r.score for r in rows)


def test_token_alignment(docs):
    own = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    sides = (token_alignment.byte_level((FOLDER / "byte_bpe_50k.json").read_bytes()).tokens,
             token_alignment.piece_level((FOLDER / "piece_bpe_32k.model").read_bytes()).tokens)
    want, count = {}, Counter()
    for i, text in enumerate(TEXTS):
        ids = (own.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if not text or any(b"".join(t[x] for x in k) != (" " + text).encode() for t, k in zip(sides, ids)):
            want[i] = None
            continue
        ends = [np.cumsum([len(t[x]) for x in k]).tolist() for t, k in zip(sides, ids)]
        links = [(x, y) for x, e, s in zip(ids[0], ends[0], [0, *ends[0]])
                 for y, f, r in zip(ids[1], ends[1], [0, *ends[1]]) if r < e and s < f]
        groups, begin = [], 0
        for stop in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(k, at) if begin < e <= stop)
                                   for k, at in zip(ids, ends)))
            begin = stop
        want[i] = (*map(len, ids), len(groups), links, ";".join(groups))
        count.update(links)
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    assert want[7] is None and want[6] and want[13]
    for r in token_alignment.align_tokens(docs).collect():
        if want[r.score] is None:
            assert tuple(r)[3:] == (0, 0, 0, 0, 0, 0, "")
            continue
        *sizes, links, groups = want[r.score]
        assert tuple(r)[3:] == (*sizes, len(links), sum(count[k] == most[k[1]] for k in links),
                                sum(count[k] for k in links), hashlib.sha256(groups.encode()).hexdigest())
