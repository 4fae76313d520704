"""Token alignment, source divergence and page extraction against plain implementations, on small rows made for each test."""

import glob
import hashlib
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from trialcart.llm import alignment, divergence, extraction, queries

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_PATH, PIECE_PATH = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_alignment(rows):
    """Each measure by walking through both token lists, one text and one link at a time."""
    byte, piece = Tokenizer.from_file(BYTE_PATH), sentencepiece.SentencePieceProcessor(model_file=PIECE_PATH)
    byte.encode_special_tokens = True
    letters = alignment.byte_letters()
    groups, links = {}, {}
    for i, (_, text) in enumerate(rows):
        whole = (" " + (text or "")).encode()
        a = [(t, bytes(letters[c] for c in byte.id_to_token(t))) for t in byte.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(t, bytes([int(p[1:-1], 16)]) if piece.is_byte(t) else p.replace("▁", " ").encode())
             for t, p in ((t, piece.id_to_piece(t)) for t in piece.encode(text or ""))]
        groups[i] = []
        if text and b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole:
            while a:
                x, y = [a.pop(0)], [b.pop(0)]
                while (m := sum(len(t) for _, t in x)) != (n := sum(len(t) for _, t in y)):
                    (x if m < n else y).append((a if m < n else b).pop(0))
                groups[i].append(([t for t, _ in x], [t for t, _ in y]))
        links[i] = [(p, q) for x, y in groups[i] for p in x for q in y]
    count = Counter(pair for i in links for pair in set(links[i]))
    best = defaultdict(int)
    for (p, _), n in count.items():
        best[p] = max(best[p], n)
    written = {i: ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g) for i, g in groups.items()}
    return sorted((rows[i][0] or 0, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links[i]),
                   sum(count[pair] == best[pair[0]] for pair in links[i]), sum(count[pair] for pair in links[i]),
                   hashlib.sha256(written[i].encode()).hexdigest() if g else "") for i, g in groups.items())


def test_alignment_equals_a_walk_through_both_token_lists(spark):
    draw = np.random.default_rng(3)
    letters = list("etaoin  shr \n.,'019éß日🎉▁̀\x1c　") + ["<s>", "<|endoftext|>", "<0x0A>", "understand", "    "]
    texts = ["".join(draw.choice(letters, 25)) for _ in range(300)] + [None, "", " ", "▁", "\n\n\n", "z" * 5000, "日本" * 3000, " " * 3000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[1]), (None, texts[1]), (7, "the same"), (7, "the same")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, n_a int, digest int")
    got = alignment.align_documents(docs, BYTE_PATH, PIECE_PATH)
    assert sorted((r[0] or 0, *r[1:]) for r in got.collect()) == plain_alignment(rows)
    assert alignment.align_documents(docs.limit(0), BYTE_PATH, PIECE_PATH).count() == 0


def test_wide_groups_are_counted_like_others(monkeypatch):
    tok, texts = alignment.Tokenizers(BYTE_PATH, PIECE_PATH), ["日本語 " * 40 + "zqzqxxjj" * 9, "abc", ""]
    usual = alignment.align(tok, texts)["links"]
    monkeypatch.setattr(alignment, "WIDE_GROUP", 1)
    assert all((x == y).all() for x, y in zip(usual, alignment.align(tok, texts)["links"]))


def duck(**tables):
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_divergence_equals_sql(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS_IN_BLOCK", 100)
    monkeypatch.setattr(divergence, "SOURCES_IN_BLOCK", 1 << 20 if folder == "odd" else 3)
    root = os.path.join(data_dir, folder)
    want = duck(documents=os.path.join(root, "documents.parquet")).sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, queries.source_divergence(spark, root).collect())) == sorted(want)


def test_divergence_of_odd_rows(spark):
    rows = [("A b-ß " * 3, "en", "x", 1)] * 10 + [(None, "en", None, 1), ("b " * 50, "en", "y", 1), ("rare", "de", "x", 1), ("", "de", "", 1), (None, None, None, 1)]
    got = {tuple(r)[:4]: (r.value, r.rank) for r in divergence.source_divergence(
        spark.createDataFrame(rows, "text string, lang string, source string, place int")).collect()}
    # Three terms are kept in "en"; "rare" is in too few documents, so the sources of "de" do not differ.
    assert got["de", "x", "pair", ""] == (0, 1) and ("de", "x", "term", "rare") not in got
    assert {k[3] for k in got if k[:3] == ("en", "x", "term")} == {"a", "ß"}
    p, q = 1 + 10 ** 9 * 32 // 96, 1 + 10 ** 9 * 52 // 56
    a, b = 1 + 10 ** 9 * 32 // 96, 1 + 10 ** 9 * 2 // 56
    assert got["en", "x", "pair", "y"][0] == (p - q) ** 2 // (p + q) + 2 * ((a - b) ** 2 // (a + b))
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_large_counts_stay_exact():
    counts, total = np.array([0, 7, 3 * 10 ** 14 + 1]), np.array([9 * 10 ** 14 + 7])
    assert divergence.shares(counts, total).tolist() == [1 + 10 ** 9 * (int(c) + 2) // int(total[0]) for c in counts]


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = np.random.default_rng(5)
    for _ in range(500):
        a, b = (["abcdefgh"[k] for k in draw.integers(0, 8, draw.integers(0, 14))] for _ in range(2))
        found = [a[i] for i in sorted(extraction.shared_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in found) and len(found) == longest_common(a, b)


def test_lines_shared_with_the_nearest_page_go(spark):
    # Pages without helpful markup, and pages that mark their article; all are made up for the test.
    def plain(body):
        return f"<body><div>Home</div><div>News &amp; more</div>{body}<div>All rights reserved</div>"
    story = "<p>A long story about a ship\n that <b>sails</b> far.<p>It came back.</p>"
    rows = [(1, "http://a.org/x/1", plain(story)), (2, "http://a.org/x/1?copy", plain(story)),
            (3, "http://a.org/x/2", plain("<p>Another&nbsp;tale of some length, told<br>in two lines.</p>")),
            (4, "http://b.org/x/1", plain("<p>Alone here.</p>")), (5, None, None), (6, None, ""),
            (7, "http://c.org/1", "<nav>Menu</nav><article><h1>T</h1><p>Quoted line.<form>Search</form><p>x<script>var a='</p>'</script>"
                                  "<div class='user-comments'>Nice!</div></article><p>Other</p>"),
            (8, "http://c.org/2", "<nav>Menu</nav><article><h1>U</h1><p>Quoted line.</p></article><footer>&copy;</footer>")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, text int").coalesce(1)
    got = {r.page_id: r.text for r in extraction.extract_pages(pages).collect()}
    ship = "A long story about a ship that sails far. It came back."
    assert got == {1: ship, 2: ship, 3: "Another tale of some length, told in two lines.",
                   4: "Home News & more Alone here. All rights reserved", 5: "", 6: "", 7: "T Quoted line. x", 8: "U Quoted line."}
    assert extraction.extract_pages(pages.limit(0)).count() == 0


def test_long_and_broken_pages():
    lines, marks = extraction.page_lines("<article>" + "<p>word " * 20_000 + "</b></i> &am <")
    assert len(lines) == 20_000 and set(marks) == {2}
    assert len(extraction.shared_lines(lines[:5000], lines[:5000])) == 5000


def test_main_texts_of_stored_pages(spark, data_dir):
    import re
    from html import unescape
    got = queries.main_texts(spark, os.path.join(data_dir, "sf0.01")).collect()
    pages = {r[0]: r[1] for r in duck(pages=os.path.join(data_dir, "sf0.01", "pages.parquet")).sql("SELECT page_id, html FROM pages").fetchall()}
    for r in got:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id] or "", re.S)
        plain = re.sub(r"</?[a-z][^>]*>", lambda m: "" if m[0].strip("</>") == "b" else " ", article[1]) if article else ""
        assert r.text == " ".join(unescape(plain).split()) and r.n_chars == len(r.text)
