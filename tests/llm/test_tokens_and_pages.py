"""Tokenisers against the public libraries, token files, page text and URL verdicts."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, html_text, token_files, url_trust

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts(n: int) -> list[str]:
    """Random strings of characters that tokenisers treat in special ways."""
    rng = random.Random(1)
    parts = [*"aabbcc  \n\t'sdtréÉ.,!12½²ßΣσİ中　😀_-…“", "\u0301", "\x85", "\x1c", "the", "ING", "'s", "'LL", "\r\n", "<|endoftext|>"]
    return ["", " ", "thndly" * 5000, *("".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(odd_texts(300)), (None, "null id"), (7, "id again"), (1000, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3).cache()


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs):
    ranks = (FOLDER / "byte_bpe_multi_50k.tiktoken").read_bytes()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    rows = bpe.decode_ids(bpe.encode_texts(docs.withColumn("original", F.coalesce("text", F.lit(""))), ranks), ranks).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.original)
        assert bytes(r.decoded) == r.original.encode()
    both = bpe.encode_texts(docs.withColumn("original", F.coalesce("text", F.lit(""))), ranks, decode=True)
    assert all(bytes(r.decoded) == r.original.encode() for r in both.collect())
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0


def test_token_files_hold_what_the_library_gives(docs, spark, scratch):
    definition = (FOLDER / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    want = sorted(((r.doc_id if r.doc_id is not None else -1, [*library.encode(r.text or "", add_special_tokens=False).ids, 1])
                   for r in docs.collect()), key=lambda x: x[0])
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, path, definition)
    listed = token_files.list_documents(spark, path).orderBy("start").collect()
    assert [r.doc_id if r.doc_id is not None else -1 for r in listed] == [i for i, _ in want]
    assert [r.start for r in listed] == np.cumsum([0, *(r.n_tokens for r in listed)])[:-1].tolist()
    assert sum(r.n_tokens for r in listed) == sum(len(ids) for _, ids in want)
    files = [file.read_bytes() for file in sorted(Path(path).glob("part-*"))]
    stored = [(-1 if i is None else i, ids.tolist()) for file in files for i, ids in token_files.read_documents(file)]
    assert sorted(stored) == sorted(want)
    checksum = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in listed) == sorted((i, checksum(ids)) for i, ids in want)
    found = {i: ids.tolist() for file in files for i, ids in token_files.read_documents(file, wanted=[20, 21])}
    assert found == {i: ids for i, ids in want if i in (20, 21)}
    token_files.write_token_files(docs.limit(0), f"{scratch}/none", definition)
    assert token_files.list_documents(spark, f"{scratch}/none").count() == 0


def test_damaged_token_file_is_noticed():
    body = token_files._file([5], [b"damaged"], [(7, 4, 0)]) + token_files._END
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.read_documents(body))


@pytest.mark.parametrize("html, text", [
    ("<nav>menu</nav><article><h1>T</h1><p>a <b>b</b>\n c &amp; d<p>e</article><footer>f</footer>", "T\na b c & d\ne"),
    ("<p>a<script>var t='</p>'</script><div class='side ad'>buy</div><p>b", "a\nb"),
    ("<main>x<form>f</form>y</main><div>terms</div>", "x\ny"),
    ("<article>a<div id=comments><p>c</div>b</article", "a\nb"),
    ("a &lt; b <!-- c -->", "a < b"),
    ("<article><p class=notice>n<p>one</p><p>two</p></article>", "one\ntwo"),
    ("<article><ul><li class=ad>n<ul><li>m</ul><li>one</ul><div><span class=ad>n</div>two</article>", "one\ntwo"),
    ("<article><table><tr class=ad><td>n<tr><td class=ad>n<td>one</table><dl><dt class=ad>n<dd>two</dl></article>", "one\ntwo"),
    ("<div class='content has-sidebar'><article class='post tag-promo'>one</article></div>", "one"),
    ("<div class=sidebar>n<div id=social><p>m<article class=promo>one<p class=ad>n</article></div></div>", "one"),
    ("<main><div class=related><article>one</article></div><div class=related>n</div></main>", "one"),
    ("<a href=/>Home</a> | <a href=/a>About</a><div class=ad>n</div><h1><a href=/t>T</a></h1><p>Lead<div class=ad>n</div>"
     f"<p>{'long ' * 99}text<div class=ad>n</div><p>The end, see <a href=/n>the notes</a>.<div class=ad>n</div><a href=/m>More</a>",
     f"T\nLead\n{'long ' * 99}text\nThe end, see the notes."),
    ("<a href=/a>A</a><hr><a href=/b>B</a>", "A\nB"),
    ("<article><p>one</p><article class=comment-body>c</article><ol class=comment-list><li><article>c</article></ol></article>", "one"),
    ("<article>one</article><article class='comment even'>a much longer comment</article>", "one"),
    ("<form action=/><div class=menu>n</div><article>one<form>f</form></article></form>", "one"),
    ("<p>Terms</p><form action=/><p>A page in a form.</p><p>It goes on.</p></form>", "Terms\nA page in a form.\nIt goes on."),
    ("<p>Find it here.</p><form>Words <input></form>", "Find it here."),
    ("<article><a href=/t>Only a link</a></article>", "Only a link"), ("<article></article>", ""),
    ("", ""), ("<nav>only a menu</nav>", "")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_text_windows_decide_within_and_between_articles(monkeypatch):
    link = "<li><a href=/x>Another story</a>"
    text = f"<p>{'A long story ' * 20}told.</p>"
    page = (f"<article><h1>Title</h1><p>Short.</p><ul>{link * 4}</ul>{text}<p><a href=/n>One link</a></p>{text}</article>"
            "<article><h2>Next</h2><p>Soon here.</p></article>")
    long = text[3:-4]
    assert html_text.main_text(page) == f"Title\nShort.\n{long}\nOne link\n{long}"
    assert html_text.main_text(f"<article>{text}</article><article>{text}</article>") == f"{long}\n{long}"
    monkeypatch.setattr(html_text, "_sums", lambda lengths: [1] * (len(lengths) + html_text.WINDOW))
    assert html_text.main_text(page) == "\n".join(["Title", "Short.", *["Another story"] * 4, long, "One link", long, "Next", "Soon here."])


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>new", None)], "page_id int, html string, text string")
    assert sorted(map(tuple, html_text.extract_text(pages).collect())) == [(1, ""), (2, "new")]


RULES = [("org/", "allow"), ("a.org/x", "block"), ("bad.com/", "block")]


def test_rules_and_links_decide(spark):
    link = lambda *hosts: "".join(f"<a href='https://{h}/p'>l</a>" for h in hosts)
    rows = [(1, "http://A.org/y?q", link("friend.net")), (2, "http://b.a.org/xy#f", None), (3, "http://bad.com/", ""),
            (4, "http://friend.net/1", None), (5, "http://farm.net/1", link("bad.com", "bad.com")), (6, None, None),
            (7, "no host", None), (8, "http://borg/x", None), (9, "http://a.org?x://y/z", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, RULES).collect()}
    assert got == {
        1: ("a.org", "/y", "org/", "allow"), 2: ("b.a.org", "/xy", "a.org/x", "block"), 3: ("bad.com", "/", "bad.com/", "block"),
        4: ("friend.net", "/1", None, "allow"), 5: ("farm.net", "/1", None, "block"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("borg", "/x", None, "allow"), 9: ("a.org", "", None, "allow")}
    assert url_trust.judge_urls(pages.limit(0), RULES).count() == 0
    assert pages.select(url_trust.host(F.col("url"))).count() == 9


def test_distrust_reaches_hosts_many_links_away(spark):
    names = [f"h{i}.net" for i in range(13)]
    rows = [(f"http://{a}/", f"<a href='http://{b}/'>l</a>") for a, b in zip(names, [*names[1:], "bad.com"])]
    pages = spark.createDataFrame([*rows, ("http://bad.com/", None), ("http://other.net/", None)], "url string, html string")
    got = {r.host: r.verdict for r in url_trust.judge_urls(pages, RULES).collect()}
    assert got == dict.fromkeys([*names, "bad.com"], "block") | {"other.net": "allow"}
