"""Operators against versions that try everything, and the results of the stored-table functions. All rows are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from giftlens.llm import byte_bpe, html_text, near_duplicates, quality_rules, sharding, url_filter, vector_search
from giftlens.llm.repeated_passages import find_repeats
from giftlens.llm.staging import tokenizer_file


def test_marginals_equal_the_sum_over_all_labellings():
    page = html_text.Blocks('<div><p>a</p><ul class="x"><li>b</li><li>c</li></ul></div><div id="y"><p>d</p>e</div>')
    forest, rng = html_text.Forest([page]), np.random.default_rng(2)
    score, pair, n = rng.normal(size=len(forest.parent)), rng.normal(size=(2, 2, 2)), len(forest.parent)
    total, marked, pairs = 0.0, np.zeros(n), np.zeros((2, 2, 2))
    for labels in product((0, 1), repeat=n):
        edges = [(forest.bare[i], labels[forest.parent[i]], labels[i]) for i in range(1, n)]
        weight = np.exp(sum(s for s, x in zip(score, labels) if x) + sum(pair[e] for e in edges))
        total, marked = total + weight, marked + weight * np.array(labels)
        for e in edges:
            pairs[e] += weight
    chance, expected = forest.marginals(score, pair)
    assert n > 8 and np.allclose(chance, marked / total) and np.allclose(expected, pairs / total)


SENTENCE = "The harbour was quiet that morning, and nobody had yet seen the two boats that lay behind the pier. "
ARTICLE = f"<h1>Two boats</h1><p>{SENTENCE * 3}</p><p><a href='/x'>Read the report of the harbour office</a></p><p>{SENTENCE}</p>"
LINKS = "<a href='/'>Home</a><br><a href='/n'>News</a>"


@pytest.mark.parametrize("page,more", [
    ("<nav>{links}</nav><article>{article}</article>", ""),
    ("<article>{article}<h2>Sources</h2><ul><li><a href='/a'>Harbour office, yearly report</a></li><li><a href='/b'>Town archive</a></li></ul></article>",
     "Sources Harbour office, yearly report Town archive"),
    ("<div class='cc-window'><p>This site uses cookies to give you the best experience.</p></div><article>{article}</article>", ""),
    ("<table><tr><td><a href='/'>Home</a></td><td><a href='/n'>News</a></td></tr></table><article>{article}</article>", ""),
    ("<table><tr><td>{links}</td><td><article>{article}</article></td></tr></table>", ""),
])
def test_linked_text_stays_and_menus_and_notices_go(page, more):
    text = html_text.default_model().texts([f"<body>{page.format(links=LINKS, article=ARTICLE)}</body>"])[0]
    assert text == " ".join(f"Two boats {SENTENCE * 3} Read the report of the harbour office {SENTENCE} {more}".split())


def plain_verdict(url):
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", url.split("://", 1)[1]).groups() if "://" in (url or "") else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(h + p), h + p, v) for h, p, v in url_filter.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fitting:
        return host, path, *max(fitting)[1:]
    found = {t for t in url_filter.VOCABULARY if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", (url or "").lower())}
    return host, path, None, "block" if sum(url_filter.VOCABULARY[t] for t in found) >= url_filter.REJECT_WEIGHT else "allow"


def test_addresses_equal_a_plain_version(spark, scratch):
    rng = random.Random(8)
    parts = ["http://", "HTTPS://", "a.", "example", ".net", ".com", ".org", ".de", "/", "/en/", "/de/", "/fr/", "?", "#", "-", "_", "9", "é", "://", *url_filter.VOCABULARY]
    urls = [None, ""] + ["".join(rng.choice(["http://", "", "x://"]) + "".join(rng.choices(parts, k=rng.randint(0, 9)))) for _ in range(1500)]
    urls += urls[:50]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3).write.parquet(f"{scratch}/pages.parquet")
    for r in url_filter.url_verdicts(spark, scratch).collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(urls[r.page_id]), urls[r.page_id]
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_host_rates_equal_a_plain_version(spark):
    rng = random.Random(9)
    hosts = {f"h{i}": (rng.randint(1, 60), rng.random()) for i in range(40)}
    rows = [(h, rng.random() < share) for h, (n, share) in hosts.items() for _ in range(n)] + [(None, True)] * 30
    measured = spark.createDataFrame(rows, "source string, failed boolean").select("source", F.struct(F.col("failed").alias("base_failed")).alias("quality"))
    counts = {h: (sum(x == h for x, _ in rows), sum(x == h and f for x, f in rows)) for h in hosts}
    n, failed = (sum(c[i] for c in counts.values()) for i in (0, 1))
    mean, k = failed / n, len(counts)
    # Method of moments: how far rates scatter beyond chance gives the share of the variance that lies between hosts.
    excess = sum(m * (f / m - mean) ** 2 for m, f in counts.values()) / (mean * (1 - mean)) - (k - 1)
    scatter = excess / (n - sum(m * m for m, _ in counts.values()) / n - (k - 1))
    strength = 1 / min(max(scatter, 1e-3), 0.5) - 1
    got = {r.host: r.host_failure for r in quality_rules.host_failure_rates(measured, "source").collect()}
    assert got.keys() == counts.keys() and all(abs(got[h] - (f + mean * strength) / (m + strength)) < 1e-9 for h, (m, f) in counts.items())


def test_each_vector_length_is_searched_by_itself(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3 + 2 * (i % 3 == 0)).tolist()) for i in range(90)]
    got = {}
    for r in vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 6).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    for query in range(6):
        distance = sorted((np.linalg.norm(np.array(v) - rows[query][1]), i) for i, v in rows if i != query and len(v) == len(rows[query][1]))
        assert len(set(got[query].values()) & {i for _, i in distance[:10]}) >= 9


def test_slots_keep_other_columns_and_missing_keys_are_spread(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("key"), F.col("id").alias("part"), F.col("id").alias("row"), F.lit(7).alias("slot"))
    placed = rows.withColumn("shard", sharding.shard_of(F.col("key"), [1.0] * 4, F.col("part").cast("string"))).repartition(5)
    out = sharding.number_slots(placed)
    assert sorted(out.columns) == sorted(placed.columns) and out.where("part != row").isEmpty()
    by_shard = out.groupBy("shard").agg(F.count("*"), F.countDistinct("slot"), F.max("slot") + 1, F.count_if(F.col("key").isNull())).collect()
    assert len(by_shard) == 4 and all(n == distinct == last and 350 < unnamed < 650 for _, n, distinct, last, unnamed in by_shard)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(3)
    texts = [None, "", "one two three four", "One TWO three four", "é\u00a0ß " * 50] + [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, texts


def test_stored_documents_in_shards(spark, corpus):
    folder, texts = corpus
    rows = sharding.sharded_documents(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.law) for r in rows} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key") for i, t in enumerate(texts)}
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_stored_documents_as_tokens_and_fingerprints(spark, corpus):
    folder, texts = corpus
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in file)}
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda b: hashlib.sha256(b).hexdigest()
    for r in byte_bpe.encoded_documents(spark, folder).collect():
        text = texts[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids)).encode()), digest(text.encode()))
    groups = {r.doc_id: r for r in near_duplicates.near_duplicate_documents(spark, folder).collect()}
    assert groups[3].component_id == 2 and groups[1].component_id == 0 and groups[0].fingerprint == "0" * 16 and len(groups) == len(texts)


def test_repeats_equal_plain_search_where_passages_are_cut_and_joined(spark):
    rng = random.Random(8)
    parts = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 40))] for _ in range(12)]
    rows = []
    for key in range(150):
        words = [w for _ in range(rng.randrange(6)) for part in [rng.choice(parts)] for w in part[rng.randrange(3) : len(part) - rng.randrange(3)]]
        rows.append((key // 2 if key < 40 else key, words))
    first = {}
    for key, words in sorted(rows, key=lambda row: row[0]):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), key)
    expected = sorted((key, sorted({k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < key for j in range(13)}))
                      for key, words in rows)
    documents = spark.createDataFrame([(key, " ".join(words)) for key, words in rows], "doc_id long, text string")
    found = sorted((r.doc_id, [s.start + j for s in r.repeats for j in range(s.length)]) for r in find_repeats(documents).collect())
    assert found == expected and sum(len(gone) for _, gone in expected) > 1000


def test_long_rule_lists_and_own_vocabularies(spark):
    rules = [(f"host{i}.test", "/", "block") for i in range(5000)]
    rules += [("test", "/a/long/path/", "allow"), ("host7.test", "/a/", "allow"), ("sub.host7.test", "/", "block")]
    urls = ["http://host7.test/", "http://host7.test/a/b", "http://sub.host7.test/a/b", "http://x.host8.test/a/long/path/b", "http://myhost8.test/",
            "http://other.test/red-blue", "http://other.test/red-red", "http://other.test/red-blue", None, "host7.test/"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, hits string")
    judged = url_filter.judge_urls(pages, rules=rules, vocabulary={"red": 1, "blue": 1}).orderBy("page_id").collect()
    assert [(r.rule, r.verdict, r.weight) for r in judged] == [
        ("host7.test/", "block", 0), ("host7.test/a/", "allow", 0), ("sub.host7.test/", "block", 0), ("test/a/long/path/", "allow", 0), (None, "allow", 0),
        (None, "block", 2), (None, "allow", 1), (None, "block", 2), (None, "allow", 0), (None, "allow", 0)]
    assert {r.hits for r in judged} == {"kept"}
