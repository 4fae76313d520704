"""The whole preparation of a small corpus that the test makes up: toxic texts, copies and personal data."""

import random

import tiktoken

from corpus_pipeline import STAGES, run
from trialcart.llm import bpe, queries


def write_corpus(spark, root, rows, labels):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long") \
        .coalesce(1).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{root}/labels.parquet")


def test_stages_leave_one_clean_copy_of_each_harmless_text(spark, tmp_path):
    draw = random.Random(6)
    words = [f"{a}{b}" for a in ("ban", "cor", "del", "fir", "gol", "hum", "jak") for b in ("a", "edo", "ish", "um", "ova", "ent", "ly")]
    text = lambda: " ".join(draw.choices(words, k=60))
    rows = [(i, text() + (" vilething" * 3 if i % 4 == 0 else ""), "ab"[i % 2]) for i in range(400)]
    rows += [(1000 + i, rows[1][1], "a") for i in range(30)] + [(2000, text() + " mail jo@x.org or call +1 (555) 010-9999", "b"), (2001, None, "a")]
    write_corpus(spark, tmp_path, rows, [(i, 1, int(i % 4 == 0)) for i in range(400)])
    mixed = run(spark, str(tmp_path)).collect()
    decoder = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(queries.ranks_path()), special_tokens={})
    assert [name for name, _ in STAGES] == ["toxicity", "near_duplicates", "personal_data", "mix", "encode"]
    kept = {r.doc_id for r in mixed}
    assert not kept & {i for i in range(400) if i % 4 == 0} and len(kept & {1, *range(1000, 1030)}) <= 1
    assert kept <= {i for i, _, _ in rows} and len(kept) > 200
    texts = {i: t for i, t, _ in rows}
    for r in mixed:
        clean = (texts[r.doc_id] or "").replace("jo@x.org", "[EMAIL]").replace("+1 (555) 010-9999", "[PHONE]")
        assert decoder.decode(r.token_ids) == clean


def test_nothing_is_left_of_an_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert run(spark, str(tmp_path)).count() == 0
