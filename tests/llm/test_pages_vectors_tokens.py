"""Operators on pages, vectors and token ids. All pages and texts are made up for the tests."""

import base64
import hashlib
import math
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from giftlens.llm import byte_bpe, html_text, labelled_pages, url_filter, vector_search, warc
from giftlens.llm.staging import tokenizer_file

PAGES = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_archives_give_back_what_was_written(spark, scratch):
    rows = [(1, "http://a.example/x y\r\nBad: 1", "<p>é</p>" * 50), (2, None, "<p>é</p>" * 50), (2, None, "<p>é</p>" * 50), (3, "u", None), (4, "u", ""),
            (None, "u", "alone"), (5, "u", "x\r\n\r\nWARC/1.1\r\n" * 30_000)] + [(i, "u", f"page {i} of many") for i in range(10, 300)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    warc.write_archives(pages, f"{scratch}/archives")
    back = warc.read_archives(spark, f"{scratch}/archives").collect()
    last = {}
    for key, _, html in rows:
        last[digest(html)] = max(last.get(digest(html), -1), key or -1)
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest) for r in back) == sorted(
        (k or 0, len((h or "").encode()), digest(h)) for k, _, h in rows)
    for r in back:
        if r.record_type == "response":
            assert digest(r.payload.decode()) == r.payload_digest and (r.page_id or -1) == last[r.payload_digest] and r.refers_to is None
        else:
            assert r.refers_to == last[r.payload_digest] and r.payload is None
    assert sum(r.record_type == "response" for r in back) == len(last)
    assert {r.url for r in back if r.page_id == 1} == {"http://a.example/x%20y%0D%0ABad:%201"}


def test_short_payloads_are_kept_and_empty_tables_work(spark, scratch):
    pages = spark.createDataFrame([(i, "u", "tiny" if i < 3 else "long enough") for i in range(6)], PAGES)
    warc.write_archives(pages, f"{scratch}/some", least_bytes=5)
    assert {r.page_id for r in warc.read_archives(spark, f"{scratch}/some").filter("record_type = 'response'").collect()} == {0, 1, 2, 5}
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_each_archive_starts_with_its_dictionary():
    records = [warc._record({"name": f"{i}/0", "url": "u", "payload": f"<p>{i} of the same kind</p>" * 9, "digest": "00" * 20, "refers_to": None}, "d")
               for i in range(300)]
    archive = warc.pack_archive(records)
    assert archive[:4] == bytes.fromhex("5d2a4d18") and len(list(warc.unpack_archive(archive))) == 300
    with pytest.raises(ValueError):
        next(warc.unpack_archive(archive[8:]))


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 1 << 63, 500, np.uint64)
    near = codes[:50] ^ np.uint64(1 << 5) ^ np.uint64(1 << 40)
    index = vector_search.CodeIndex(np.concatenate([codes, near]))
    for radius in (0, 1, 2, 7, 20, 31, 64):
        for code in index.codes[:20]:
            assert index.within(code, radius).tolist() == np.flatnonzero(np.bitwise_count(index.codes ^ code) <= radius).tolist()


@pytest.mark.parametrize("width", [3, 48, 100])
def test_neighbours_have_high_recall_and_exact_distances(spark, width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(1500, width)).astype(np.float32)
    vectors[1000:1100] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2100, [0.0] * width), (2200, [math.nan] * width), (2300, [None] * width),
                                                                 (None, [1.0] * width), (2400, [1.0]), (2500, [])]
    got = {}
    for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 100))
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(len(distance)), distance))[:10]
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 11)) and [v for _, v, _ in found] == sorted((v for _, v, _ in found), key=lambda v: (distance[v], v))
        assert np.allclose([s for _, _, s in found], distance[[v for _, v, _ in found]], rtol=1e-12)
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert [v for _, v, _ in got[0]] == list(range(1000, 1010))


def test_small_tables_give_all_candidates(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r["rank"], r.vec_id) for r in vector_search.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert vector_search.nearest(few.limit(1), F.lit(True)).count() == 0
    assert vector_search.nearest(few.limit(0), F.lit(True)).count() == 0


def test_page_text_on_held_out_pages():
    model, right, kept, wanted = html_text.default_model(), 0, 0, 0
    pages = labelled_pages.labelled_pages(150, seed=99)
    for page, text in zip(pages, model.texts(pages)):
        blocks = html_text.Blocks(page)
        truth = sum(len("".join(r).split()) for r, o in zip(blocks.runs, blocks.owners) if blocks.labels[o] == "text")
        found = len(text.split())
        right, kept, wanted = right + min(found, truth), kept + found, wanted + truth
    assert right / kept > 0.97 and right / wanted > 0.97


def test_page_text_of_single_pages(spark):
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
    cases = {
        None: "", "": "", "Only   text": "Only text", menu: "",
        f"<html><head><title>T</title><script>var a = '</p>';</script></head><body>{menu}<div class='ad'>Buy now, it is cheap.</div><article><h1>Head</h1>"
        "<p><b>Bo</b>ld &amp; &#233;<br>new\n line<p>Open paragraph</article><footer>&copy; someone</footer>": "Head Bold & é new line Open paragraph",
        "<div id='story'><p>" + "long text " * 20_000 + "</p></div><div class='comments'><p>I do not agree with this at all, sorry.</p></div>": ("long text " * 20_000).strip(),
        "<div>" * 3000 + "deep down there is one text to read" + "</div>" * 3000: "deep down there is one text to read",
    }
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(cases)], PAGES).withColumn("text", F.lit(1))
    assert [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()] == list(cases.values())
    assert html_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("opened", [
    "<div><button>Menu</div>", "<div><svg><path d='M0'>Icon</div>", "<svg><path d='M0'><text>Icon</text>", "<canvas>", "<div><canvas></div>", "<video src='v'>",
    "<div><select><option>One<option>Two</div>", "<div><button><div>Menu</div></button></div>", "<svg><foreignObject><div>Icon</div></foreignObject></svg>",
    "<video><p>No player</p></video>", "<svg/><canvas/>"])
def test_page_text_after_controls_and_drawings(opened):
    body = "The harbour was quiet that morning, and nobody had yet seen the two boats that lay behind the pier. " * 3
    page = f"<html><body>{opened}<article><h1>Two boats</h1><p>{body}</p><p>They left <svg><title>x</title><g>y</g></svg>at noon.</p></article></body></html>"
    assert html_text.default_model().texts([page]) == [" ".join(f"Two boats {body} They left at noon.".split())]


def test_formulas_are_text():
    body = "Energy and mass are the same thing, as a short formula says that everybody has seen somewhere. " * 3
    formula = "<math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></math>"
    page = f"<article><p>{body}</p><p>It reads {formula} and is known to all who went to school.</p></article>"
    assert "It reads E=mc2 and is known" in html_text.default_model().texts([page])[0]


def test_addresses_by_rule_and_by_terms(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme/casino": ("", "", None, "allow"),
        "http://WWW.Example.NET/en/x?q#f": ("www.example.net", "/en/x", "example.net/en/", "allow"),
        "http://www.example.net/fr": ("www.example.net", "/fr", "net/", "block"), "http://net": ("net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "x://a.org/fr/porn": ("a.org", "/fr/porn", "org/fr/", "allow"),
        "http://a.de/porn": ("a.de", "/porn", None, "block"), "http://a.de/pornographer": ("a.de", "/pornographer", None, "allow"),
        "http://a.de/casino": ("a.de", "/casino", None, "allow"), "http://a.de/casino/casino": ("a.de", "/casino/casino", None, "allow"),
        "http://a.de/casino-bonus": ("a.de", "/casino-bonus", None, "block"), "http://essex.de?a=b": ("essex.de", "", None, "allow"),
    }
    urls = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = url_filter.judge_urls(urls).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_byte_tokens_equal_the_library(spark):
    rng = random.Random(4)
    letters = "abc éß漢字🙂\u0301 \n\t\r 0123'’.,!?\u00a0\x00"
    texts = [None, "", " ", "it's 5 o'clock\n\n  x", "<|endoftext|>", "a" * 60_000, " " * 60_000 + "x", "words and " * 15_000,
             "".join(rng.choice(letters) for _ in range(130_000))] + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(50)]
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in file)}
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    encoded = byte_bpe.encode_texts(documents)
    for r in encoded.withColumn("decoded", byte_bpe.decoded("ids")).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "") and bytes(r.decoded).decode() == (texts[r.doc_id] or ""), r.doc_id
    assert byte_bpe.encode_texts(documents.limit(0)).count() == 0
