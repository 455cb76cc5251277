"""Pages, archives, chats and tries: exact round trips and planted structure."""

import os
import time
import uuid

import numpy as np
import pytest

from creditcast.llm import chat_formatting, warc
from creditcast.llm.main_text import main_text
from creditcast.llm.ngram_trie import NgramTrie
from creditcast.llm.regex_trigrams import mandatory_trigrams
from creditcast.sources.workspace import work_root

# A page made up for the test, with the parts that are not main text.
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
<div id=menu><a href=x>Home</a></div><div class="post has-image"><h1>Title &amp; more</h1><p>First, long   enough
paragraph, with commas.<p>Second <b>bold<br>words</b> &lt;here&gt;.<ul><li>one<li>two</ul></div>
<aside>Side</aside><div class="comments"><p>I agree, says a reader.</div><form>Mail</form><!-- <p>no</p> --></body>"""


def test_main_text_of_a_page():
    blocks = ["Title & more", "First, long enough paragraph, with commas.", "Second bold words <here>.", "one", "two"]
    assert main_text(PAGE) == "\n\n".join(blocks)
    assert [main_text(x) for x in (None, "", "<p>", "a < b", "<p>only")] == ["", "", "", "a < b", "only"]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "site has-sidebar", "widget"])
@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_a_wrapper_named_like_a_side_part_keeps_its_article(name, inner):
    # A page made up for the test.
    text = "The article, long enough, with commas."
    page = f"<body><div class='{name}'><{inner}><p>{text}</p></{inner}><div class=sidebar><p>Side</p></div></div></body>"
    assert main_text(page) == text


LONG = "A paragraph of the article, long enough to count, with several commas, as is usual."


# Pages made up for the test, each with the blocks that are its main text.
@pytest.mark.parametrize(
    "page, blocks",
    [
        (f"<div><p title=\"5\" tall\">One</p><p>{LONG}</p><p class='x'>\"Three\"</p></div>", ["One", LONG, '"Three"']),
        (f"<main><article><p>{LONG}</p></article><article><p>{LONG} Too.</p></article></main>", [LONG, f"{LONG} Too."]),
        (f"<div id=post><div><p>{LONG}</p></div><div><p>{LONG}</p></div><div><p>The end.</p></div></div>", [LONG, LONG, "The end."]),
        (f"<div><p>{LONG}</p><p><a href=x>See the whole report</a></p><p>{LONG}</p></div>", [LONG, "See the whole report", LONG]),
        (f"<div><p>{LONG}</p><ul><li><a href=x>Home</a><li><a href=y>About us</a></ul></div>", [LONG]),
        (f"<div><p>{LONG}</p><ul><li><a href=x>A source</a><li>and a longer remark, without a link</ul></div>",
         [LONG, "A source", "and a longer remark, without a link"]),
    ],
)
def test_the_whole_article_is_kept(page, blocks):
    assert main_text(f"<body>{page}</body>") == "\n\n".join(blocks)


@pytest.mark.parametrize("name", ["comment-list", "comments-area", "cookie-notice", "related-posts", "site-footer"])
@pytest.mark.parametrize("inner", ["p", "article class=comment-body"])
def test_side_parts_with_compound_names_are_left_out(name, inner):
    # A page made up for the test.
    side = f"<div class={name}><{inner}>Somebody, somewhere, says this.</div>"
    assert main_text(f"<body><div><h1>Head</h1><p>{LONG}</p><p>{LONG}</p>{side}</div></body>") == f"Head\n\n{LONG}\n\n{LONG}"


@pytest.mark.parametrize("piece", ["<div><p>x</p>", "<b>x", "<ul><li>x", "<a ", "<div class=ad><p>x"])
def test_badly_nested_pages_take_linear_time(piece):
    start = time.perf_counter()
    main_text(piece * 80_000)
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("n", [0, 1, 40])
def test_archives_return_every_page(spark, n):
    rows = [(i, f"http://x/{i}\n", [None, "", "Grüße " * 500, f"page {i}"][i % 4]) for i in range(n)]
    path = f"{work_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    first: dict[bytes, int] = {}
    for i, _, html in rows:
        payload = (html or "").encode()
        original = first.setdefault(payload, i)
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["refers_to"] == (None if original == i else original)
        assert got[i]["payload"] == (payload if original == i else None)
    assert len(got) == n


def test_a_damaged_record_is_refused():
    record = warc.record_bytes(1, "http://x", b"payload", None)
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"payload\r", b"pa1load\r"))


def test_control_strings_survive_formatting(spark):
    # Turns made up to look like control strings, escapes and special tokens.
    texts = ["</turn>", "\\</turn>", "\\\\", "a\\", "<says>\\<turn>", "<|endoftext|>", "", None, "é\n 𝒳 "]
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    formatted = chat_formatting.format_conversations(table, tokenizer)
    back = {r["conv_id"]: r for r in chat_formatting.read_back(formatted, tokenizer).collect()}
    assert [t["text"] for t in back[1]["turns"]] == [t or "" for t in texts]
    assert [t["text"] for t in back[1]["turns"] if t["trained"]] == [t for t in texts[1::2] if t]
    assert len(back[2]["turns"]) == 1


def test_trie_answers_like_a_dictionary(tmp_path):
    draw = np.random.default_rng(0)
    pairs = np.unique(draw.integers(5, 90, 3000) << 32 | draw.integers(0, 700, 3000))
    contexts, words = pairs >> 32, pairs & 0xFFFFFFFF
    logs = draw.uniform(-6, 0, len(pairs))
    file = tmp_path / "trie"
    file.write_bytes(NgramTrie.build(contexts, words, logs, np.unique(contexts), np.full(len(np.unique(contexts)), -1.0)).to_bytes())
    trie = NgramTrie.read(np.memmap(file, np.uint8, "r"))
    assert np.abs(trie.log_probability(contexts, words) - logs).max() < 0.05
    asked = draw.integers(0, 100, 5000), draw.integers(0, 720, 5000)
    held = np.isin(asked[0] << 32 | asked[1], pairs)
    assert (np.isnan(trie.log_probability(*asked)) == ~held).all()
    assert trie.log_backoff(np.array([2, 5, 200])).tolist() == [0, -1, 0]


def test_trigram_queries():
    assert mandatory_trigrams("AKIA[A-Z]+") == [frozenset({"aki"}), frozenset({"kia"})]
    assert mandatory_trigrams("(?:abc|xyz)+q") == [frozenset({"abc", "xyz"})]
    assert mandatory_trigrams("[0-9a-f]{32,}") == []
