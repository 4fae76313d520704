"""Finding secrets in texts.

Assigned passwords and tokens, access keys and long hexadecimal strings are
found by their form.  Where a text speaks of a credential without that form, the
value after it is judged by how many guesses it would take: the cheapest way to
build it from common words, dates, repeats, keyboard walks and characters tried
one by one.  Values that cost many guesses are secrets too.  The words are those
of the corpus itself and of a public vocabulary, the most common first, so that
an ordinary word after "the key is" costs little.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import chain
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
_ASSIGN = re.compile(r"""(?ia)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# A credential named in other words, such as "my pin code is ...", and the value after it.
_CONTEXT = re.compile(r"""(?ia)(?<![a-z0-9])(?:pass ?(?:code|phrase|word)?|pwd|pin|credentials?|login|secret|token|key)"""
                      r"""(?:\x20(?:code|key))?["'`]?\x20*(?:\x20is|\x20was|[:=]|->)\x20*["'`]?([!-~]{6,})""")
# A text without any of these names no credential.
_MENTIONS = ("pass", "pwd", "pin", "credential", "login", "secret", "token", "key")

# Common words of passwords, the most common first.
COMMON_WORDS = (
    "password", "qwerty", "welcome", "admin", "login", "monkey", "dragon", "master", "letmein", "sunshine", "princess",
    "football", "baseball", "shadow", "superman", "batman", "iloveyou", "trustno", "hello", "freedom", "whatever",
    "secret", "summer", "winter", "spring", "autumn", "flower", "ginger", "cookie", "cheese", "orange", "banana",
    "purple", "silver", "golden", "diamond", "soccer", "hockey", "tigger", "charlie", "michael", "jordan", "jennifer",
    "thomas", "daniel", "andrew", "joshua", "matthew", "jessica", "ashley", "nicole", "london", "berlin", "paris",
    "computer", "internet", "server", "database", "system", "default", "change", "test", "user", "guest", "root", "pass",
    "love", "money", "star", "angel", "horse", "house", "happy", "blue", "green", "black", "white", "correct", "battery",
    "staple", "coffee", "music", "magic", "power", "world", "family", "friend", "monday", "friday", "january", "october",
    "required", "expired", "invalid", "missing", "wrong", "needed", "stored", "important", "changed", "the", "and",
)
_KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_WALKS = " ".join(_KEY_ROWS + tuple(r[::-1] for r in _KEY_ROWS))
_DATE = re.compile(r"(?:19|20)\d\d|\d{1,2}[-/.]\d{1,2}[-/.]\d{2,4}|(?:[0-3]\d[01]\d|[01]\d[0-3]\d)(?:19|20)?\d\d")
_PLAIN = str.maketrans("430157@$!", "aeoistasi")
LEAST_GUESSES = 12.0
_LONGEST_PART = 24
MOST_CORPUS_WORDS = 50_000


@lru_cache(maxsize=4)
def vocabulary(ranks_path: str | None = None) -> tuple[str, ...]:
    """The whole words of a rank file, the most common first; by default of the 50k byte-level file in ``TOKENIZER_DIR``.

    Without a path and that variable there are none.
    """
    if ranks_path is None and "TOKENIZER_DIR" not in os.environ:
        return ()
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        tokens = (base64.b64decode(line.split()[0]) for line in lines)
        return tuple(t[1:].decode() for t in tokens if re.fullmatch(rb" [a-z]{3,}", t))


def rank_words(*lists: Iterable[str]) -> dict[str, int]:
    """The place of each word in the lists, from 1; the best one if it is in several.  Common words of passwords come first."""
    ranks: dict[str, int] = {}
    for place, word in chain.from_iterable(enumerate(words, 1) for words in (COMMON_WORDS, *lists)):
        ranks[word] = min(place, ranks.get(word, place))
    return ranks


@lru_cache(maxsize=1)
def _known_ranks() -> dict[str, int]:
    return rank_words(vocabulary())


def corpus_words(docs: DataFrame, least_documents: int = 3, most: int = MOST_CORPUS_WORDS) -> list[str]:
    """The words in most documents, at most ``most`` of those in ``least_documents`` or more.

    Values that follow the name of a credential do not count, so a secret does not
    become a word by being copied.
    """
    text = F.when(F.lower("text").rlike("|".join(_MENTIONS)), F.regexp_replace(
        "text", _CONTEXT.pattern.replace("(?ia)", "(?i)"), " ")).otherwise(F.col("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(?<![a-z0-9])[a-z]{3,24}(?![a-z0-9])"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.filter(F.col("n") >= least_documents).orderBy(F.desc("n"), "word").limit(most)
    return [r["word"] for r in top.select("word").collect()]  # at most ``most`` words


def guesses(value: str, enough: float = float("inf"), ranks: Mapping[str, int] | None = None) -> float:
    """The logarithm to base 10 of the guesses that ``value`` takes.

    ``cheapest[i]`` is the least cost of the first i characters; each step adds
    one segment of up to ``_LONGEST_PART`` characters, or a repeat of any length, whose
    cost is that of its kind, and a little for each further segment, as a guesser
    must try their order.  ``ranks`` are those of known words.  Once it is certain that the value takes ``enough``, the
    rest is not read and a lower bound is returned.
    """
    ranks = _known_ranks() if ranks is None else ranks
    lower, cheapest, same = value.lower(), [0.0], 0
    plain = lower.translate(_PLAIN)
    for end in range(1, len(value) + 1):
        best = cheapest[end - 1] + (1.0 if value[end - 1].isdigit() else 1.42 if value[end - 1].islower() else 1.8)
        if lower[end - 1] != lower[same]:
            same = end - 1
        if end - same > _LONGEST_PART:
            best = min(best, cheapest[same] + 1.7 + log10(end - same))
        for start in range(max(0, end - _LONGEST_PART), end - 2):
            part, cost = lower[start:end], None
            rank = ranks.get(part) or ranks.get(plain[start:end])
            if rank:
                cost = log10(rank + 1) + (0 if value[start:end] == part else 0.6) + (0 if part in ranks else 0.6)
            elif len(set(part)) == 1:
                cost = 1.4 + log10(len(part))
            elif part in _WALKS:
                cost = 1.8 + log10(len(part))
            elif part[0].isdigit() and _DATE.fullmatch(part):
                cost = 4.2
            if cost is not None:
                best = min(best, cheapest[start] + cost + 0.3)
        cheapest.append(best)
        # Every way to the end stops at one of these places, unless a repeat began before them.
        if best >= enough and end - same < _LONGEST_PART and min(cheapest[-_LONGEST_PART - 1:]) >= enough:
            return min(cheapest[-_LONGEST_PART - 1:])
    return cheapest[-1]


def cost_of(ranks: Mapping[str, int] | None = None, enough: float = LEAST_GUESSES) -> Callable[[str], float]:
    """``guesses`` with these ``ranks``, remembering the costs of short values."""
    short = lru_cache(maxsize=1 << 16)(lambda value: guesses(value, enough, ranks))
    return lambda value: short(value) if len(value) <= 64 else guesses(value, enough, ranks)


def find_secrets(text: str | None, least_guesses: float = LEAST_GUESSES,
                 cost: Callable[[str], float] = cost_of()) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets in order; ``kind`` counts in ``KINDS``.  A null text has none."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(word in lower for word in _MENTIONS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
        taken = [(a, b) for a, _, b in found]
        for m in _CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)\"'`")
            start, end = m.start(1), m.start(1) + len(value)
            if cost(value) >= least_guesses and not any(a < end and start < b for a, b in taken):
                found.append((start, 3, end))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def secrets_column(text: Column, least_guesses: float = LEAST_GUESSES, ranks: Mapping[str, int] | None = None) -> Column:
    """``find_secrets`` as an array of ``(start, kind, end)``; offsets count code points, ends are exclusive."""
    @F.pandas_udf("array<struct<start:int,kind:int,end:int>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cost = cost_of(ranks, least_guesses)
        for texts in batches:
            yield pd.Series([[{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(x, least_guesses, cost)]
                             for x in texts], dtype="object")
    return of(text)


def scan_documents(docs: DataFrame, least_guesses: float = LEAST_GUESSES, words: Iterable[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``, one array for each row; a column of that name is replaced.

    ``words`` are known words, the most common first; by default those of ``vocabulary``.
    The words of ``docs`` are added to them.  An empty table gives an empty one.
    """
    ranks = rank_words(vocabulary() if words is None else words, corpus_words(docs))
    return docs.withColumn("secrets", secrets_column(F.col("text"), least_guesses, ranks))
