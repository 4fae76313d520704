"""Byte-level BPE encoding and decoding.

The merges are compiled into a finite-state transducer that reads a word byte
by byte.  A tokenisation is right exactly when no merge could cross any of its
token boundaries, so a nondeterministic reader only needs to know its last
whole token and how far it is into the next one.  The reader is determinised
lazily: a state is the set of all partial tokenisations still possible, made
when a text first reaches it.  A token is emitted as soon as all of them
agree on it, which takes at most a few token lengths of lookahead.  The table
of states is bounded; words that leave it are read by following all partial
tokenisations directly.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The split pattern that byte-level vocabularies of this family were trained with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# No match of the split pattern crosses a border of these coarser pieces.
_COARSE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_NEVER = 1 << 60
# Ids decoded at a time.
CHUNK = 1 << 16


class Transducer:
    """Encodes byte strings by merge ranks; ``ranks`` maps token bytes to ids in merge order."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 50_000):
        self.ranks = ranks
        self.max_states = max_states
        self.tokens = {v: k for k, v in ranks.items()}
        self._trie: dict = {}  # from each byte to the next node, from -1 to the token that ends here
        for token, rank in ranks.items():
            node = self._trie
            for byte in token:
                node = node.setdefault(byte, {})
            node[-1] = rank
        self._edges: dict[int, tuple[list[bytes], list[int], list[bytes], list[int]]] = {}
        self._fits: dict[int, bool] = {}
        start = (-1, (((), self._trie),))
        self._ids = {(-1, (((), id(self._trie)),)): 0}
        self._states = [start]
        self._final: list[tuple[int, ...]] = [()]
        self._next: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _parts(self, token: bytes) -> list[bytes]:
        """What merges of lower rank than its own leave of ``token``."""
        own, parts = self.ranks[token], [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank >= own:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int) -> tuple[list[bytes], list[int], list[bytes], list[int]]:
        """The pieces at the right and left edge of ``token`` while it was merged, each with the
        rank of the merge that ended it."""
        if token not in self._edges:
            sides = []
            for side in (-1, 0):
                chain, piece = [self.tokens[token]], self.tokens[token]
                while len(piece) > 1:
                    piece = self._parts(piece)[side]
                    chain.append(piece)
                chain.reverse()
                sides += [chain, [self.ranks[x] for x in chain[1:]] + [_NEVER]]
            self._edges[token] = tuple(sides)
        return self._edges[token]

    def _fit(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two neighbouring tokens."""
        known = self._fits.get(left << 32 | right)
        if known is not None:
            return known
        a, a_end, _, _ = self._edge(left)
        _, _, b, b_end = self._edge(right)
        i = j = 0
        fits = True
        while True:
            merge = self.ranks.get(a[i] + b[j], _NEVER)
            if merge < a_end[i] and merge <= b_end[j]:  # of equal merges the leftmost is made first
                fits = False
                break
            if a_end[i] == b_end[j] == _NEVER:
                break
            if a_end[i] <= b_end[j]:
                i += 1
            else:
                j += 1
        if len(self._fits) > 20 * self.max_states:
            self._fits.clear()
        self._fits[left << 32 | right] = fits
        return fits

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Makes the transition of ``state`` on ``byte``: the next state and what it emits."""
        context, paths = self._states[state]
        grown: list[tuple[tuple[int, ...], dict]] = []
        whole = None
        for pending, node in paths:
            node = node.get(byte)
            if node is None:
                continue
            grown.append((pending, node))
            token = node.get(-1, -1)
            last = pending[-1] if pending else context
            if whole is None and token >= 0 and (last < 0 or self._fit(last, token)):
                whole = (*pending, token)
        if whole is not None:
            grown.append((whole, self._trie))
        shared, first = 0, grown[0][0]
        while len(first) > shared and all(len(p) > shared and p[shared] == first[shared] for p, _ in grown):
            shared += 1
        emitted = first[:shared]
        new = (emitted[-1] if emitted else context, tuple((p[shared:], n) for p, n in grown))
        key = (new[0], tuple((p, id(n)) for p, n in new[1]))
        number = self._ids.get(key)
        if number is None:
            number = self._ids[key] = len(self._states)
            self._states.append(new)
            self._final.append(whole[shared:] if whole is not None else ())
        self._next[state << 8 | byte] = (number, emitted)
        return number, emitted

    def _follow(self, word: bytes) -> list[int]:
        """Reads ``word`` without making states, the longest token that fits first.

        Only one tokenisation fits throughout, and each prefix has one last
        token, so a position that led nowhere is never tried again.
        """
        trie, fits, size = self._trie, self._fits, len(word)
        out: list[int] = []
        ways: list[list[tuple[int, int]]] = []
        seen, at = set(), 0
        while at < size:
            node, found = trie, []
            for end in range(at, size):
                node = node.get(word[end])
                if node is None:
                    break
                token = node.get(-1)
                if token is not None:
                    found.append((end + 1, token))
            while True:
                while not found:  # a dead end: back to the token before
                    found = ways.pop()
                    out.pop()
                end, token = found.pop()
                if end in seen:
                    continue
                if out:
                    fit = fits.get(out[-1] << 32 | token)
                    if not (self._fit(out[-1], token) if fit is None else fit):
                        continue
                break
            seen.add(end)
            out.append(token)
            ways.append(found)
            at = end
        return out

    def encode(self, word: bytes) -> list[int]:
        """The ids of one piece of text."""
        if word in self.ranks:
            return [self.ranks[word]]
        out: list[int] = []
        state, known, full = 0, self._next, len(self._states) >= self.max_states
        for byte in word:
            step = known.get(state << 8 | byte)
            if step is None:
                if full:
                    return self._follow(word)
                step = self._step(state, byte)
            state, emitted = step
            if emitted:
                out += emitted
        return out + list(self._final[state])


class _Pieces(dict):
    """The ids, as bytes, of each distinct piece of text, forgotten when there are too many."""

    def __init__(self, encode, max_pieces: int):
        super().__init__()
        self._encode, self._max = encode, max_pieces

    def __missing__(self, piece: str):
        if len(self) >= self._max:
            self.clear()
        value = self[piece] = self._encode(piece)
        return value


class ByteBpe:
    """Encodes texts and decodes ids by one rank file."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_pieces: int = 400_000):
        self.transducer = Transducer(ranks)
        self._split = regex.compile(pattern).findall
        self._ids = _Pieces(self._encode_piece, max_pieces)
        self._names = [str(i) for i in range(max(ranks.values()) + 1)]
        parts = [self.transducer.tokens.get(i, b"") for i in range(len(self._names))]
        self._sizes = np.array([len(x) for x in parts])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(parts), np.uint8)

    def _encode_piece(self, piece: str) -> bytes:
        return np.array([i for part in self._split(piece) for i in self.transducer.encode(part.encode("utf-8"))],
                        np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for an empty or null text."""
        return np.frombuffer(b"".join(map(self._ids.__getitem__, _COARSE.findall(text or ""))), np.int32)

    def written(self, ids: np.ndarray) -> str:
        """Ids in decimal, joined by blanks."""
        return " ".join(map(self._names.__getitem__, ids.tolist()))

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Text for a stream of id chunks; a character is given out once its last byte has come.

        Ids that do not form valid UTF-8 give replacement characters.
        """
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            sizes = self._sizes[ids]
            ends = np.cumsum(sizes)
            at = np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
            yield reader.decode(self._bytes[at].tobytes())
        yield reader.decode(b"", final=True)


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a rank file: base64 of each token and its rank, one pair a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def tokenizer(path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """One encoder for each Python process."""
    made = ByteBpe(read_ranks(path), pattern)
    gc.freeze()  # the tables live as long as the process, so no collection needs to walk them
    return made


def _replace_text(docs: DataFrame, new: str, make: Callable[[list[np.ndarray], ByteBpe], list[pa.Array]],
                  ranks_path: str, pattern: str) -> DataFrame:
    """``docs`` with ``text`` replaced by columns made from its ids, a thousand texts at a time."""
    fields = T.StructType.fromDDL(new)
    kept = docs.drop("text", *fields.names)
    schema = T.StructType([*kept.schema.fields, *fields.fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(ranks_path, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                made = make([bpe.encode(x.as_py()) for x in part.column(0)], bpe)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], names=schema.names)

    return docs.select("text", *kept.columns).mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``n_tokens`` (long), ``ids_sha256`` and ``decoded_sha256`` in place of ``text``.

    The ids of each whole text are encoded, hashed in decimal joined by blanks,
    decoded again as a stream, and the decoded bytes hashed, so the last column
    equals the hash of the text when the round trip is exact.  Null texts are
    encoded like empty ones: no tokens.  Columns of ``docs`` with these names
    are replaced.  ``ranks_path`` must be readable where tasks run.
    """
    def digest(texts: list[np.ndarray], bpe: ByteBpe) -> list[pa.Array]:
        back = []
        for ids in texts:
            hashed = hashlib.sha256()
            for part in bpe.decode(ids[at:at + CHUNK] for at in range(0, len(ids), CHUNK)):
                hashed.update(part.encode("utf-8"))
            back.append(hashed.hexdigest())
        return [pa.array([len(ids) for ids in texts], pa.int64()),
                pa.array([hashlib.sha256(bpe.written(ids).encode()).hexdigest() for ids in texts], pa.string()),
                pa.array(back, pa.string())]

    return _replace_text(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest, ranks_path, pattern)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) in place of ``text``; null texts have none."""
    def ids(texts: list[np.ndarray], bpe: ByteBpe) -> list[pa.Array]:
        ends = np.cumsum([0, *map(len, texts)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*texts, np.zeros(0, np.int32)])))]

    return _replace_text(docs, "token_ids array<int>", ids, ranks_path, pattern)
