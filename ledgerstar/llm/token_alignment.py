"""Aligning the tokens of two tokenizers over the same text.

Both tokenize each text in full.  Where a token of either begins with white space at
the same byte, the text before is complete on both sides: these anchors cut a
document into short windows, given by the two lists of token ids in them.  Most
windows recur, so each distinct one is aligned once and its result used wherever
those ids come again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm import arrays
from ledgerstar.llm.bags import Found, asked_keys, collect_bags, summed
from ledgerstar.llm.likelihood import piece_bytes
from ledgerstar.llm.tables import corpus_table, saved

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SLICE_BYTES = 8 << 20
_ADDED = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
_FOUND = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


@dataclass
class Vocabulary:
    """A tokenizer and the bytes that its tokens stand for."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self):
        self.flat = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.sizes = np.array([len(t) for t in self.tokens])
        self.at = np.cumsum(self.sizes) - self.sizes
        self.spaced = np.array([t[:1] == b" " for t in self.tokens])
        self.digits = np.array([str(i) for i in range(len(self.tokens))], "S")


def byte_level(file: bytes) -> Vocabulary:
    """A byte-level tokenizer's JSON; its merges must be in the order of their ids.

    A space is put before each text, and special tokens' strings are plain text.
    """
    given = json.loads(file)
    special = {t["content"] for t in given["added_tokens"]}
    # Printable Latin-1 characters stand for their bytes, those from U+0100 on for the others.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in given["model"]["vocab"].items()
             if token not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    own = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [own.encode_ordinary(" " + t) for t in texts], tokens)


def piece_level(file: bytes) -> Vocabulary:
    """A sentencepiece model; it puts a space before each text itself."""
    own = sentencepiece.SentencePieceProcessor(model_proto=file)
    return Vocabulary(lambda texts: own.encode(texts, num_threads=1),
                      [piece_bytes(own, i) for i in range(own.get_piece_size())])


@dataclass
class Alignment:
    """The windows of several texts, and what is the same for all windows with the same ids."""

    text: np.ndarray        # each window's text
    kind: np.ndarray        # which distinct window it is
    groups: np.ndarray      # of each distinct window: its groups
    written: np.ndarray     # all distinct windows' groups as text, end to end
    at: np.ndarray          # where each one's text starts, plus the end
    link_kind: np.ndarray   # the distinct window of each link
    link: np.ndarray        # both ids of a link: those of the second tokenizer count high


def align(a: np.ndarray, b: np.ndarray, first_a: np.ndarray, left: Vocabulary,
          right: Vocabulary) -> Alignment:
    """Align the tokens ``a`` and ``b`` of the same bytes; ``first_a`` has each text's first token in ``a``."""
    end_a, end_b = np.cumsum(left.sizes[a]), np.cumsum(right.sizes[b])
    start_a, start_b = end_a - left.sizes[a], end_b - right.sizes[b]
    anchor = np.intersect1d(start_a[left.spaced[a]], start_b[right.spaced[b]], assume_unique=True)
    cut_a, cut_b = np.searchsorted(start_a, anchor), np.searchsorted(start_b, anchor)
    size_a, size_b = np.diff(cut_a, append=len(a)), np.diff(cut_b, append=len(b))
    key = np.zeros(len(anchor), np.uint64)
    for ids, cut, size in ((a, cut_a, size_a), (b, cut_b, size_b)):
        place = np.arange(len(ids)) - np.repeat(cut, size)
        mixed = arrays.mix((ids.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
        key = arrays.mix(key + np.uint64(1)) + np.add.reduceat(mixed, cut)
    _, first, kind = np.unique(key, return_index=True, return_inverse=True)

    # From here on, only the distinct windows' tokens, end to end.
    text = np.searchsorted(first_a, cut_a, side="right") - 1
    a, b = a[arrays.ranges(cut_a[first], size_a[first])], b[arrays.ranges(cut_b[first], size_b[first])]
    size_a, size_b = size_a[first], size_b[first]
    end_a, end_b = np.cumsum(left.sizes[a]), np.cumsum(right.sizes[b])
    start_a, start_b = end_a - left.sizes[a], end_b - right.sizes[b]
    shared = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
    window_a = np.repeat(np.arange(len(first)), size_a)
    last_a = np.cumsum(size_a) - 1
    groups = np.diff(group_a[last_a], prepend=-1)

    from_b = np.searchsorted(end_b, start_a, side="right")
    links = np.searchsorted(start_b, end_a, side="left") - from_b
    link = b[arrays.ranges(from_b, links)].astype(np.int64) << 32 | np.repeat(a, links)

    # Ids with commas between, a bar between the two sides and a semicolon after each group.
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a, side="left")
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    width = max(left.digits.itemsize, right.digits.itemsize) + 1
    signs = np.zeros((len(a) + len(b), width), np.uint8)
    sizes = np.zeros(len(signs), np.int64)
    for ids, place, group, digits, after in ((a, place_a, group_a, left.digits, b"|"),
                                             (b, place_b, group_b, right.digits, b";")):
        shown = digits[ids]
        signs[place, :digits.itemsize] = shown.view(np.uint8).reshape(len(ids), -1)
        sizes[place] = np.char.str_len(shown)
        signs[place, sizes[place]] = np.where(np.diff(group, append=-1) == 0, ord(","), ord(after))
    ends = np.cumsum(sizes + 1)
    at = np.append(0, ends[np.cumsum(size_a + size_b) - 1])
    return Alignment(text, kind, groups, signs[signs > 0], at, np.repeat(window_a, links), link)


def _encoded(texts: list[str], side: Vocabulary) -> tuple[np.ndarray, np.ndarray, list[bool]]:
    """All texts' ids end to end, how many each has, and whether they give back the text."""
    encoded = side.encode(texts)
    counts = np.array([len(x) for x in encoded])
    ids = np.fromiter((i for x in encoded for i in x), np.int64, int(counts.sum()))
    back = arrays.gather(side.flat, side.at[ids], side.sizes[ids]).tobytes()
    ends = np.append(0, np.cumsum(side.sizes[ids]))[np.append(0, np.cumsum(counts))]
    return ids, counts, [back[a:b] == b" " + t.encode() for t, a, b in zip(texts, ends, ends[1:])]


def _links_of_texts(x: Alignment) -> tuple[np.ndarray, ...]:
    """The distinct links, and the text, link and number of times of each that a text has."""
    keys, place = np.unique(x.link, return_inverse=True)
    kinds = len(x.groups)
    both, times = np.unique(x.text * kinds + x.kind, return_counts=True)
    text, kind = np.divmod(both, kinds)
    size = np.bincount(x.link_kind, minlength=kinds)
    which = place[arrays.ranges((np.cumsum(size) - size)[kind], size[kind])]
    code, where = np.unique(np.repeat(text, size[kind]) * len(keys) + which, return_inverse=True)
    total = np.zeros(len(code), np.int64)
    np.add.at(total, where, np.repeat(times, size[kind]))
    return keys, *np.divmod(code, len(keys)), total


def _aligned(rows: pa.RecordBatch, left: Vocabulary, right: Vocabulary) -> Found:
    texts = [t or "" for t in rows.column("text").to_pylist()]
    a, n_a, same_a = _encoded(texts, left)
    b, n_b, same_b = _encoded(texts, right)
    same = np.array(same_a) & same_b & np.array([t != "" for t in texts])
    a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
    n_a, n_b, some = n_a * same, n_b * same, np.flatnonzero(same)
    groups, links = np.zeros((2, len(texts)), np.int64)
    digests = np.full(len(texts), "", object)
    row = which = times = keys = counts = np.zeros(0, np.int64)
    if len(some):
        x = align(a, b, (np.cumsum(n_a) - n_a)[some], left, right)
        first = np.searchsorted(x.text, np.arange(len(some)))
        groups[some] = np.add.reduceat(x.groups[x.kind], first)
        size = np.diff(x.at)[x.kind]
        written = arrays.gather(x.written, x.at[x.kind], size).tobytes()
        ends = np.append(0, np.cumsum(np.add.reduceat(size, first)))
        digests[some] = [hashlib.sha256(written[s:e - 1]).hexdigest() for s, e in zip(ends, ends[1:])]
        keys, row, which, times = _links_of_texts(x)
        row, counts = some[row], np.zeros(len(keys), np.int64)
        np.add.at(counts, which, times)
        np.add.at(links, row, times)
    return Found(keys, counts, row, which, times, None, {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(groups),
        "n_links": pa.array(links), "groups_sha256": pa.array(digests, pa.string())})


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all but text by default) and how two tokenizers' tokens align.

    ``byte_path`` names a byte-level tokenizer file (A), ``piece_path`` a
    sentencepiece model (B).  Tokens are linked where they share a byte; a group ends
    wherever tokens of both end.

    Adds n_a and n_b (tokens), n_groups, n_links, groups_sha256 (digest of all groups'
    ids), count_sum (for each link, how many links of all documents join the same two
    ids; summed) and n_best (links whose ids are joined most often among all those of
    the id of B; ties count).

    Texts that are null or empty, or that a tokenizer does not give back byte for byte,
    have no tokens: zeros, and an empty digest.  Repeated rows and ids are aligned one
    by one.  Columns of ``docs`` with a name given above are replaced.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    # Read here and sent along: the tasks' machines need not have the files.
    files = [Path(p).read_bytes() for p in (byte_path or os.path.join(folder, BYTE_VOCABULARY),
                                            piece_path or os.path.join(folder, PIECE_VOCABULARY))]
    kept = [c for c in columns or docs.columns if c not in (*_ADDED, "text")]
    given = docs.select(*[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(kept)], "text")
    loaded: list[Vocabulary] = []

    def find(rows: pa.RecordBatch) -> Found:
        if not loaded:  # once for each task
            loaded.extend([byte_level(files[0]), piece_level(files[1])])
        return _aligned(rows, *loaded)

    bags = collect_bags(given, find, _FOUND, "token-links", _SLICE_BYTES)
    links = saved(asked_keys(bags).groupBy("key").agg(F.sum("count").alias("count_sum")), "link-counts")
    second = F.shiftright("key", 32)
    best = links.groupBy(second.alias("b")).agg(F.max("count_sum").alias("most"))
    worth = links.join(best, second == F.col("b")).select(
        "key", "count_sum", (F.col("count_sum") == F.col("most")).cast("bigint").alias("n_best"))
    return summed(bags, worth).select(
        *[F.col(f"_{i}").alias(c) for i, c in enumerate(kept)], *_ADDED)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    return align_tokens(corpus_table(spark, tables_dir, "documents"), columns=["doc_id"])
