"""Text matching: trigram similarity and case-insensitive containment.

Trigram similarity follows the usual definition: lower-case the text, split
it into runs of letters and digits, pad each run with two blanks in front
and one behind, take the distinct three-character windows, and divide the
number of shared windows by the number of distinct windows of both texts.
Two texts without any window score 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of letters and digits in any script.
WORD_RUN = r"[\p{L}\p{N}]+"


def trigrams(text: Column) -> Column:
    """Distinct trigrams of a text as ``array<string>`` (empty for null)."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_RUN), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(padded, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.substring(w, i, 3)))
    return F.array_distinct(F.flatten(grams))


def shared_and_total(a: Column, b: Column) -> tuple[Column, Column]:
    """Shared and total distinct trigram counts of two trigram arrays."""
    shared = F.size(F.array_intersect(a, b))
    total = F.size(F.array_union(a, b))
    return shared, total


def similarity(a: Column, b: Column) -> Column:
    """Trigram similarity of two trigram arrays, 0 when both are empty."""
    shared, total = shared_and_total(a, b)
    return F.when(total > 0, shared / total).otherwise(F.lit(0.0))


def similar_enough(a: Column, b: Column) -> Column:
    """Similarity of at least 1/5, tested exactly in integers."""
    shared, total = shared_and_total(a, b)
    return (total > 0) & (shared * 5 >= total)


def like_literal_backslash(text: Column) -> Column:
    """Escapes backslashes so that only ``%`` and ``_`` act as wildcards."""
    return F.replace(text, F.lit("\\"), F.lit("\\\\"))


def contains_pattern(text: Column, needle: Column) -> Column:
    """``text ILIKE '%needle%'`` with ``%``/``_`` as wildcards in the needle."""
    pattern = F.concat(F.lit("%"), like_literal_backslash(needle), F.lit("%"))
    return F.coalesce(F.ilike(text, pattern), F.lit(False))


def js_trim(text: Column) -> Column:
    """Strips leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def split_words(text: Column) -> Column:
    """Splits on runs of white space, dropping empty parts."""
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")
