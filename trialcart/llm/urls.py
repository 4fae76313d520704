"""URL filter: host and path rules, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that hosts and paths of unwanted and of wanted sites are made of.
UNWANTED = ("casino", "poker", "betting", "free-bets", "slots", "jackpot", "win-cash", "lottery", "cheap-pills",
            "viagra", "pharmacy-deals", "diet-pills", "replica-watches", "payday-loans", "quick-loan", "adult-cams",
            "xxx-video", "porn", "escorts", "ads-track", "adserver", "click-track", "popunder", "banner-ads",
            "free-download-crack", "keygen", "warez", "casino-win", "free-spins", "bets", "adult", "adult-dating")
WANTED = ("news", "library", "museum", "university", "research", "recipes", "gardening", "history", "weather",
          "travel-notes", "docs", "blog", "forum", "science", "school", "journal", "archive", "music", "photos",
          "hiking", "cooking", "theatre", "football", "city-guide", "books", "opendata", "health-service", "wiki",
          "thread", "articles")
BUCKETS = 1 << 14
# Host, path prefix and verdict of each rule.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def labelled_urls() -> pd.DataFrame:
    """The table of labelled URLs (``url``, ``label`` 1 for unwanted) that the words above span."""
    hosts = ("www.{}.com", "{}.example.net", "m.{}.site.com", "{}.org")
    return pd.DataFrame([(f"http://{host.format(word)}/{path}", label)
                         for label, words in ((1, UNWANTED), (0, WANTED)) for word in words
                         for host, path in zip(hosts, ("", "en/12", "de/345.html", "fr/6/"))], columns=["url", "label"])


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_columns(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host/path``, and its verdict; nulls where none fits.

    A rule fits its host and all hosts below it, for paths that start with its own.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for site, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(prefix)
        name, verdict = F.when(fits, F.lit(site + prefix)).otherwise(name), F.when(fits, F.lit(says)).otherwise(verdict)
    return name, verdict


def _buckets(host: str, path: str) -> np.ndarray:
    """Hashed n-grams of 3 to 5 characters; those of host and path are kept apart."""
    grams = {f"{kind}{text[i:i + n]}" for kind, text in (("h", f"^{host}$"), ("p", f"{path}$")) for n in (3, 4, 5)
             for i in range(len(text) - n + 1)}
    return np.unique([zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams]).astype(int)


def train(table: pd.DataFrame, steps: int = 600, ridge: float = 1e-3) -> np.ndarray:
    """Weights of the n-gram buckets, the bias last, from ``table(url, label)``."""
    x = np.zeros((len(table), BUCKETS + 1), np.float32)
    for i, url in enumerate(table["url"]):
        rest = url.partition("://")[2]
        host, _, path = rest.partition("/")
        own = _buckets(host.lower(), "/" + path)
        x[i, own] = 1 / np.sqrt(max(1, len(own)))
    x[:, -1] = 1
    y, w, speed = table["label"].to_numpy(np.float32), np.zeros(BUCKETS + 1, np.float32), 0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-x @ w)) - y
        speed = 0.9 * speed - 2 * (x.T @ error / len(y) + ridge * w)
        w = w + speed
    return w


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, table: pd.DataFrame | None = None,
               threshold: float = 0.65) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    ``verdict`` is the rule's, else ``block`` where ``score`` (how likely the URL
    is unwanted) is above ``threshold``.  A URL that is null or has no ``://``
    has empty host and path, no rule, and is allowed or blocked by the bias
    alone.  Columns of ``pages`` with these names are replaced.
    """
    weights = train(labelled_urls() if table is None else table)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            out = []
            for host, path in zip(hosts, paths):
                own = _buckets(host, path)
                total = weights[own].sum() / np.sqrt(max(1, len(own))) + weights[-1]
                out.append(float(1 / (1 + np.exp(-total))))
            yield pd.Series(out, dtype="float64")

    rule, says = rule_columns(F.col("host"), F.col("path"), rules)
    return (pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
            .withColumns({"rule": rule, "score": score("host", "path")})
            .withColumn("verdict", F.coalesce(says, F.when(F.col("score") > threshold, "block").otherwise("allow"))))
