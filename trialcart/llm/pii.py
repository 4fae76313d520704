"""Finding and generalising personal data in texts.

Emails, IP addresses, payment cards and phone numbers are found by their form.
They are the protected entities.  Other words can give an entity away too, so
the corpus is asked how strongly: a word whose presence makes an entity next to
it nearly certain, measured by pointwise mutual information over all documents,
is removed from every document.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialcart.llm.common import materialise

# A possessive repetition never steps back, so long runs cost one pass, and a run is tried from its start only.
_MAIL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold to be searched at all.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
WINDOW_WORDS = 6
# Not within a label that ``sanitise`` puts in.
_NO_LABEL = r"(?!(?<=\[)(?:" + "|".join(k.upper() for k in PATTERNS) + r")\])"
BROADCAST_TERMS = 1 << 17
_WORDS = r"[\p{L}\p{N}]{3,}"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn sum: every second from the right doubled, digits of that added up."""
    each = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return _luhn(text)
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


SPAN = "array<struct<start:int,kind:int,end:int,value:string,near:array<string>>>"
# A text up to its sixth word: other characters and shorter words are passed over, however many there are.
_HEAD = rf"^(?:(?:[^\p{{L}}\p{{N}}]++|[\p{{L}}\p{{N}}]{{1,2}}+(?![\p{{L}}\p{{N}}]))*+[\p{{L}}\p{{N}}]{{3,}}+){{0,{WINDOW_WORDS}}}+"


def _near(before: Column, after: Column) -> Column:
    """The different words among the ``WINDOW_WORDS`` on each side of an entity."""
    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(_WORDS), F.lit(0))
    return F.array_distinct(F.concat(words(F.reverse(F.regexp_extract(F.reverse(before), _HEAD, 0))),
                                     words(F.regexp_extract(after, _HEAD, 0))))


def _spans(text: Column, kind: str, number: int) -> Column:
    """Valid matches of a kind in code points, with the words around each."""
    pattern = F.lit(PATTERNS[kind])
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("before"),
                     F.slice(between, 2, F.size(found)).alias("after")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["before"]) + F.length(m["value"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(m["before"])).alias("start"), F.lit(number).alias("kind"),
                (a["at"] + F.length(m["before"]) + F.length(m["value"])).alias("end"), m["value"].alias("value"),
                _near(m["before"], m["after"]).alias("near"))).cast(SPAN)).alias("spans")))["spans"]
    has = text.contains(_NEEDS[kind]) & text.rlike(PATTERNS[kind])
    return F.when(has, F.filter(placed, lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(SPAN))


def find(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities``: the spans found by form, by start, then kind."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("entities", F.array_sort(F.concat(*(_spans(text, k, i) for i, k in enumerate(PATTERNS)))))


def _words(docs: DataFrame) -> DataFrame:
    """``(_key, term)``: the different words of each text."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORDS), F.lit(0))
    return docs.select(_key(docs).alias("_key"), F.explode(F.array_distinct(words)).alias("term"))


def revealing_terms(docs: DataFrame, found: DataFrame, least_contexts: int = 3, disclosure: float = 0.8) -> DataFrame:
    """``(kind, value, term)``: words that give an entity away.

    ``found`` holds the ``entities`` of ``docs``.  With probabilities over all
    documents, a term reveals an entity when PMI(term; entity) >= ``disclosure`` *
    IC(entity), IC being the surprise of meeting the entity at all.  They meet
    where the term is one of the ``WINDOW_WORDS`` words on a side of the entity, and
    must do so in ``least_contexts`` different contexts, as copies of a text prove nothing.
    """
    contexts = materialise(found.select(F.explode("entities").alias("e")).select(
        F.col("e.kind").alias("kind"), F.col("e.value").alias("value"), F.col("e.near").alias("terms")).distinct(), "contexts")
    proven = materialise(contexts.select("kind", "value", F.explode("terms").alias("term")).groupBy("kind", "value", "term")
                         .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_contexts).drop("n"), "proven")
    total = float(max(docs.count(), 1))
    named = F.array_distinct(F.transform("entities", lambda e: F.struct(e["kind"].alias("kind"), e["value"].alias("value"))))
    entity = found.select(F.explode(named).alias("e")).groupBy("e.kind", "e.value").agg(F.count(F.lit(1)).alias("n_entity"))
    meeting = F.array_distinct(F.flatten(F.transform("entities", lambda e: F.transform(e["near"], lambda t: F.struct(
        e["kind"].alias("kind"), e["value"].alias("value"), t.alias("term"))))))
    both = (found.select(F.explode(meeting).alias("m")).groupBy("m.kind", "m.value", "m.term").agg(F.count(F.lit(1)).alias("n_both"))
            .join(proven, ["kind", "value", "term"]).join(entity, ["kind", "value"]))
    terms = _words(docs).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    pmi = F.log(F.col("n_both") * total / (F.col("n_term") * F.col("n_entity")))
    surprise = F.log(F.lit(total) / F.col("n_entity"))
    return both.join(terms, "term").filter((surprise > 0) & (pmi >= disclosure * surprise)).select("kind", "value", "term")


def _terms_of_documents(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(_key, pattern)``: for each document that holds revealing terms, whether it names the entity or not, a pattern of these."""
    names = materialise(terms.select("term").distinct(), "names")
    few = names.count() <= BROADCAST_TERMS
    return (_words(docs).join(F.broadcast(names) if few else names, "term").groupBy("_key").agg(F.collect_set("term").alias("terms"))
            .select("_key", F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_sort("terms"), "|"),
                                     F.lit(r")(?![\p{L}\p{N}])")).alias("pattern")))


def _key(docs: DataFrame) -> Column:
    """Names a text under its id, so that repeated ids with other texts stay apart."""
    return F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash"))


def protect(docs: DataFrame, least_contexts: int = 3, disclosure: float = 0.8) -> DataFrame:
    """``(doc_id, entities, terms)``: spans found by form, and those of revealing words as ``(start, end)``.

    One row for each row of ``docs``, none for an empty table.  A null text has no spans.  Offsets count
    code points; ends are exclusive.
    """
    found = materialise(find(docs.select("doc_id", "text")).withColumn("_key", _key(docs)).drop("text"), "entities")
    patterns = materialise(_terms_of_documents(docs, revealing_terms(docs, found, least_contexts, disclosure)), "patterns")
    keyed = docs.select("text", _key(docs).alias("_key")).join(patterns, "_key").dropDuplicates(["_key"])
    hit = F.call_function("regexp_extract_all", F.col("text"), F.col("pattern"), F.lit(0))
    between = F.call_function("split", F.col("text"), F.col("pattern"), F.lit(-1))
    ends = F.aggregate(
        F.arrays_zip(hit.alias("value"), F.slice(between, 1, F.size(hit)).alias("before")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["before"]) + F.length(m["value"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(m["before"])).alias("start"),
                (a["at"] + F.length(m["before"]) + F.length(m["value"])).alias("end")))).alias("spans")))["spans"]
    terms = keyed.select("_key", ends.alias("terms"))
    return (found.join(terms, "_key", "left")
            .select("doc_id", "entities", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int>>")).alias("terms")))


def sanitise(docs: DataFrame, least_contexts: int = 3, disclosure: float = 0.8) -> DataFrame:
    """``docs`` with entities in ``text`` replaced by their kind, such as ``[EMAIL]``, and revealing words by ``[...]``.

    Null texts stay null.  A label stays whole even where its kind is a revealing word.
    """
    keyed = docs.withColumn("_key", _key(docs))
    found = materialise(find(docs.select("doc_id", "text")).withColumn("_key", _key(docs)).drop("text")
                        .filter(F.size("entities") > 0), "entities")
    patterns = materialise(_terms_of_documents(docs, revealing_terms(docs, found, least_contexts, disclosure)), "patterns")

    def without(text: Column, kind: str) -> Column:
        found_here, between = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)), F.split(text, PATTERNS[kind], -1)
        new = F.array_join(F.transform(F.arrays_zip(between.alias("t"), found_here.alias("m")), lambda x: F.concat(
            x["t"], F.when(x["m"].isNull(), "").when(_valid(kind, x["m"]), f"[{kind.upper()}]").otherwise(x["m"]))), "")
        return F.when(text.contains(_NEEDS[kind]) & text.rlike(PATTERNS[kind]), new).otherwise(text)

    # One step a kind, so that no step repeats the expression of the one before.
    clean = reduce(lambda d, kind: d.withColumn("text", without(F.col("text"), kind)), PATTERNS, keyed.join(patterns, "_key", "left"))
    text = F.when(F.col("pattern").isNull(), F.col("text")).otherwise(
        F.call_function("regexp_replace", F.col("text"), F.concat(F.lit(_NO_LABEL), "pattern"), F.lit("[...]")))
    return clean.withColumn("text", text).select(*docs.columns)
