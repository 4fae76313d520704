"""How the tokens of two tokenizers lie over the same texts.

Byte-level BPE (A) and a piece model with byte fallback (B) cut each text
differently.  Where tokens of both end at the same byte, the text is cut into
groups; within a group every A token is linked with every B token.  How many
documents hold an id pair linked tells which B ids usually stand for an A id.

A text is tokenised once, however many documents repeat it: texts are grouped as
a whole, aligned, and counted with their number of copies.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialcart.llm.bpe import SPLIT_PATTERN
from trialcart.llm.common import materialise
from trialcart.operators.joins import join_small_side

CHUNK_BYTES = 1 << 20
# Groups with more links than this are counted by distinct ids instead of link by link.
WIDE_GROUP = 1 << 12
MOST_BROADCAST_PAIRS = 1_000_000
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_letters() -> dict[str, int]:
    """The byte for each letter of a byte-level vocabulary: printable bytes stand for themselves, others for letters from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Tokenizers:
    """Both tokenizers, with the bytes and their number for every id."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as file:
            described = json.load(file)
        special, letters = {t["id"] for t in described["added_tokens"]}, byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        names = [str(i) for i in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.named = {lead: np.array([lead + n for n in names], dtype=object) for lead in ";|,"}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A and B; none if the tokens of either do not spell a blank and the text."""
        whole = (" " + text).encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            a = b = []
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


@lru_cache(maxsize=1)
def _tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    return Tokenizers(byte_path, piece_path)


def _links(tok: Tokenizers, text: np.ndarray, a: np.ndarray, b: np.ndarray, group: np.ndarray, size_a: np.ndarray,
           size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, pair, times)`` of the distinct linked id pairs of each text, by text.  ``text`` and ``group`` are those of A tokens."""
    start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    wide = size_a * size_b > WIDE_GROUP
    ids_b = len(tok.b_bytes)
    base = text * len(tok.a_bytes) + a
    times = np.where(wide, 0, size_b)[group]
    at = np.repeat(np.arange(len(a)), times)
    step = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
    codes, counts = np.unique(base[at] * ids_b + b[start_b[group[at]] + step], return_counts=True)
    if wide.any():
        parts = [(codes, counts)]
        for g in np.flatnonzero(wide):
            x, nx = np.unique(base[start_a[g]:start_a[g] + size_a[g]], return_counts=True)
            y, ny = np.unique(b[start_b[g]:start_b[g] + size_b[g]], return_counts=True)
            parts.append(((x[:, None] * ids_b + y).ravel(), (nx[:, None] * ny).ravel()))
        codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        counts = np.zeros(len(codes), dtype=np.int64)
        np.add.at(counts, place, np.concatenate([n for _, n in parts]))
    per_text = len(tok.a_bytes) * ids_b
    return codes // per_text, codes % per_text, counts


def align(tok: Tokenizers, texts: list[str]) -> dict[str, list | np.ndarray | tuple]:
    """For each text its ``MEASURES``, ``groups`` as text (``a1,a2|b1;a3|b2,b3``), and ``links``: text, id pair and times.

    All texts are laid end to end; as both tokenizers end at the end of a text, no group crosses it.
    """
    ids = [tok.encode(t) for t in texts]
    n_a, n_b = (np.array([len(pair[side]) for pair in ids], dtype=np.int64) for side in (0, 1))
    a, b = (np.concatenate([pair[side] for pair in ids]) if ids else np.zeros(0, np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(tok.a_sizes[a]), np.cumsum(tok.b_sizes[b])
    marks = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), dtype=bool)
    marks[0, ends_a], marks[1, ends_b] = True, True
    both = marks[0] & marks[1]
    last_a, last_b = both[ends_a], both[ends_b]
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    size_a, size_b = np.bincount(group_a, minlength=int(last_a.sum())), np.bincount(group_b, minlength=int(last_a.sum()))
    text_a = np.repeat(np.arange(len(texts)), n_a)
    text = text_a[last_a]
    start_a, start_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    written = np.empty(len(a) + len(b), dtype=object)
    first_a, first_b = np.arange(len(a)) == start_a[group_a], np.arange(len(b)) == start_b[group_b]
    written[np.arange(len(a)) + start_b[group_a]] = np.where(first_a, tok.named[";"][a], tok.named[","][a])
    written[np.arange(len(b)) + (start_a + size_a)[group_b]] = np.where(first_b, tok.named["|"][b], tok.named[","][b])
    ends = np.cumsum(n_a + n_b)
    n_links = np.zeros(len(texts), dtype=np.int64)
    np.add.at(n_links, text, size_a * size_b)
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text, minlength=len(texts)), "n_links": n_links,
            "groups": ["".join(written[end - n:end].tolist())[1:] for n, end in zip(n_a + n_b, ends)],
            "links": _links(tok, text_a, a, b, group_a, size_a, size_b)}


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES`` letters, so that memory follows the longest text, not the batch."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _align_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``texts(text, copies)`` with a number, the digest of the text and what ``align`` finds, without the text."""
    link = pa.struct([("pair", pa.int64()), ("times", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok, number = _tokenizers(byte_path, piece_path), TaskContext.get().partitionId() << 33
        for batch in batches:
            everything = batch.column("text").to_pylist()
            for start, end in _chunks(everything):
                texts = everything[start:end]
                found = align(tok, texts)
                text, pair, times = found["links"]
                edges = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(number, number + len(texts)), pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary()),
                    batch.column("copies").slice(start, end - start),
                    *(pa.array(found[m], pa.int64()) for m in MEASURES),
                    pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found["groups"]], pa.string()),
                    pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([pa.array(pair, pa.int64()), pa.array(times, pa.int64())],
                                                                               fields=list(link)))],
                    names=["number", "digest", "copies", *MEASURES, "groups_sha256", "links"])
                number += len(texts)

    return texts.mapInArrow(run, "number long, digest binary, copies long, " + ", ".join(f"{m} long" for m in MEASURES)
                            + ", groups_sha256 string, links array<struct<pair:long,times:long>>")


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Alignment measures of each row of ``docs(doc_id, text)``; other columns are left aside.

    ``byte_path`` names the JSON file of the byte-level tokenizer, ``piece_path`` the
    piece model; every executor must be able to read both.  Returns ``doc_id``, the
    numbers of tokens, groups and links, ``n_best`` (links whose pair is in as many
    documents as any pair of the same A id), ``count_sum`` (documents of the pair,
    summed over links) and ``groups_sha256``.  Null and empty texts, and those
    that a tokenizer does not spell as they are, have zeros and an empty digest.  An empty
    table gives an empty one.
    """
    texts = docs.filter("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    aligned = materialise(_align_texts(texts, byte_path, piece_path), "aligned")
    pairs = aligned.select("copies", F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    ids_b = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    # At most one row for each B id in a window.
    of_a = Window.partitionBy(F.expr(f"pair div {ids_b}"))
    counts = materialise(pairs.withColumn("best", F.col("n") == F.max("n").over(of_a)), "pair_counts")
    links = aligned.select("number", F.explode("links").alias("link")).select("number", "link.pair", "link.times")
    sums = join_small_side(links, counts, "pair", max_rows=MOST_BROADCAST_PAIRS).groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    measured = aligned.select("number", "digest", *MEASURES, "groups_sha256").join(sums, "number", "left").drop("number")
    keyed = docs.select("doc_id", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"))
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    return keyed.join(measured, "digest", "left").select("doc_id", *zero, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
