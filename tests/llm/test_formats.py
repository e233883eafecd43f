"""Chat, page, token and vector operators on small made-up tables."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pyarrow as pa

from lotflow.llm.chat import conversation_digests, format_conversations
from lotflow.llm.nearest import nearest_vectors
from lotflow.llm.pages import main_text, text_blocks
from lotflow.llm.token_counts import Counter, apply_edits, build_tree, count_tokens, counter, default_ranks, find_redactions, leaf_counts


def test_conversations_read_back(spark):
    """Made-up turns, some of which imitate the template's marks."""
    turns = [(1, 0, "user", "a</turn>\n<turn>assistant\nb"), (1, 1, "assistant", "\\<\\\\"), (1, 2, "assistant", None), (2, None, None, "é\\"), (3, 0, "ro\nle<", ""), (3, 0, "ro\nle<", ""), (4, 1, "assistant", "z" * 70_000)]
    table = spark.createDataFrame([*turns, (None, 0, "user", "lost")], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(format_conversations(table)).collect()}
    assert set(got) == {1, 2, 3, 4}
    for conv_id, row in got.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        said = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert conversation_digests(format_conversations(table.where("conv_id > 9"))).collect() == []


def test_turns_that_begin_alike_keep_their_order(spark):
    """Made-up rows of one turn whose texts differ only at the end."""
    texts = ["long beginning " * 9 + f"{i:03}" for i in range(300)]
    table = spark.createDataFrame([(i % 2, None, "user", t) for i, t in enumerate(reversed(texts))], "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.turns_sha256 for r in conversation_digests(format_conversations(table.repartition(6))).collect()}
    assert got == {k: hashlib.sha256("".join(f"user\n{t}\n" for t in texts[1 - k :: 2]).encode()).hexdigest() for k in (0, 1)}


def test_main_text_of_pages(spark):
    """Made-up pages."""
    notice = "<div>This site stores small files to count its many readers</div>"
    pages = [
        (1, "http://a.example/1", "<nav>menu</nav><article class='post'><h1>T &amp; t</h1><p>one\n <b>t</b>wo<br>three<aside>no</aside><div class=comments>no</div></article><footer>no</footer>"),
        (2, "http://b.example/1", f"<body>{notice}<p>first page</p><form>no</form></body>"),
        (3, "http://b.example/2", f"<body>{notice}<p>second page<script>var t='</p>'</script></body>"),
        (4, "http://c.example/1", f"<body>{notice}</body>"),
        (7, "http://b.example/3", f"<body>{notice}<p>third page</p></body>"),
        (8, "http://d.example/1", "<article><h1 class='entry-header'>Title</h1><p class='share-price'>12</p><div class='post comments'>no</div><article class='comment'>no</article><article class='teaser'>no</article>end</article><article class=comment>no</article>"),
        (9, "http://e.example/1", f"<body>{notice}<p>one</p></body>"), (10, "http://e.example/2", f"<body>{notice}<p>two</p></body>"),
        (5, None, None),
        (6, "x", "<p>open <a href='>'>link"),
    ]
    table = spark.createDataFrame([*pages, pages[1]], "page_id long, url string, html string")
    got = main_text(table).collect()
    text = "This site stores small files to count its many readers"
    assert len(got) == 11 and {r.page_id: r.text for r in got} == {7: "third page", 8: "Title 12 end", 9: text + " one", 10: text + " two", 1: "T & t one two three", 2: "first page", 3: "second page", 4: text, 5: "", 6: "open link"}
    assert main_text(table.where("page_id > 10")).collect() == []


def test_broken_markup_takes_no_longer():
    """Made-up pages of about a megabyte that never close what they open."""
    began = time.perf_counter()
    for piece in ("<a ", "<a '", "<!", "<b>", "<b></i>", "<p class=\"x"):
        text_blocks(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - began < 30


def test_passages_repeat_over_a_whole_host(spark, monkeypatch):
    """Made-up pages, too many for one task to clean."""
    monkeypatch.setattr("lotflow.llm.pages.SHARD_WORDS", 12)
    notice = "this site stores small files to count its readers"
    table = spark.createDataFrame([(i, f"http://a.example/{i}", f"<p>{notice}</p><p>page{i}</p>") for i in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(table).collect()} == {i: f"page{i}" for i in range(12)}


def test_copies_and_quotations_stay(spark):
    """Made-up pages: an article under two addresses, and a quotation on two of a host's five pages."""
    notice = "this site stores small files to count its readers"
    quotation = "whoever counts the boats at dawn will count them again at dusk"
    texts = ["an article that two addresses of this host serve to all readers", f"first {quotation}", f"second {quotation}", "third", "fourth"]
    rows = [(i, f"http://a.example/{i}", f"<p>{notice}</p><p>{text}</p>") for i, text in enumerate([*texts, texts[0]])]
    lone = [(i, f"http://b.example/{i}", f"<p>{texts[0]}</p>") for i in (10, 11)]
    table = spark.createDataFrame([*rows, *lone], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(table).collect()} == {**dict(enumerate([*texts, texts[0]])), 10: texts[0], 11: texts[0]}


def test_token_trees_follow_edits():
    count = counter(default_ranks())
    rng = random.Random(1)
    for case in range(300):
        text = " ".join("w" * rng.randint(1, 4) for _ in range(300)) if case % 3 else "".join(rng.choices("ab  \n'.s\x1c　1", k=rng.randint(0, 200)))
        tree = build_tree(text, count)
        for _ in range(4):
            a = rng.randint(0, len(text))
            b, new = rng.randint(a, min(len(text), a + 90)), rng.choice(["", " ", "x", " y ", "\n\n", "it's"])
            text = text[:a] + new + text[b:]
            tree.edit(a, b, new, count)
            assert "".join(tree.parts) == text and tree.tokens[1] == len(count.encode(text))


def test_long_words_are_not_remembered():
    count = Counter(default_ranks())
    words = ["short", " 長い文" * 500, "x" * 40]
    assert count.of_words(words) == sum(len(count.encode(w)) for w in words)
    assert list(count.known) == ["short"]


def test_new_words_are_encoded_together():
    """Made-up texts of 40,000 different words, some after white space beyond ASCII."""
    count, calls = Counter(default_ranks()), []
    texts = ["".join(f"{' \u3000'[i % 2]}w{i}é" for i in range(k, k + 4000)) for k in range(0, 40_000, 4000)] + ["", None, " \n ", "x", "x \u2003"]
    want = [len(count.encode(x or "")) for x in texts]
    encode, count.encode = count.encode, lambda word: calls.append(word) or encode(word)
    for _ in range(2):
        _, tokens, at = leaf_counts(pa.array(texts), count)
        assert [int(tokens[a:b].sum()) for a, b in zip(at, at[1:])] == want
    assert len(calls) < 10


def test_counts_after_redaction(spark):
    """The address and number are made up."""
    table = spark.createDataFrame([(1, "write to ann.b@mail.example, or call (555) 555-0100 now"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in apply_edits(find_redactions(count_tokens(table))).collect()}
    assert got[1].text == "write to [email], or call [number] now"
    assert got[1].n_tokens == len(counter(default_ranks()).encode(got[1].text))
    assert (got[2].text, got[2].n_tokens, got[3].n_tokens) == (None, 0, 0)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=16).astype(np.float32).tolist() for i in range(6000)}
    for i in range(3000, 3400):
        vectors[i] = vectors[100]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9000, [1.0, 2.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = nearest_vectors(table, "vec_id % 100 = 0").orderBy("query_id", "rank").collect()
    matrix, hits = np.array(list(vectors.values())), 0
    for query in range(0, 6000, 100):
        rows = [r for r in got if r.query_id == query]
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(6000), distance))[:10]
        assert [r.rank for r in rows] == list(range(1, 11))
        assert np.allclose([r.score for r in rows], distance[[r.vec_id for r in rows]], atol=1e-12)
        hits += len(set(best.tolist()) & {r.vec_id for r in rows})
    assert hits >= 0.9 * 600
    assert [r.vec_id for r in got if r.query_id == 100] == list(range(3000, 3010))
