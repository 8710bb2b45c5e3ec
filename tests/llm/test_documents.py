"""Document operators against plain versions of them. All texts are made up for the tests."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from giftlens.llm import near_duplicates, packing, quality_rules, repeated_passages, sharding
from giftlens.llm.staging import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, of=3000):
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    long = words(rng, 300)
    passage = words(rng, 30)
    out = [long, long, long + " end", long.upper(), None, "", " \n\t", "one", "one two", "a b c\na b c\na b c\n\nx #$ <b>",
           words(rng, 20_000), passage + " " + words(rng, 50), words(rng, 40) + "\n" + passage, passage, "é è\u00a0ê ü\x0bß\x1cx " * 20, "same " * 80,
           "ΟΔΟΣ ΤΗΣ ΠΟΛΗΣ, Σ ΣΑΣ. İSTANBUL"]
    return out + [words(rng, rng.randrange(1, 120)) for _ in range(40)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return (text or "").encode().split()


def plain_fingerprint(text):
    found = [w for w in split("".join(c.lower() if c.isascii() else c for c in text or ""))]
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_plain_search(documents, texts):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            least[i] = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == least
    assert least[3] == 0 and least[6] == 4


@pytest.mark.parametrize("radius", [1, 2])
def test_covering_masks_and_links_miss_no_pair(spark, radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(30)}
    for value in list(values):
        for _ in range(6):
            values.add(value := value ^ (1 << rng.randrange(64)))
    values = sorted(values)
    for a in values[:40]:
        for b in values:
            if (a ^ b).bit_count() <= radius:
                assert any((a ^ b) & m == 0 for m in near_duplicates.covering_masks(radius))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = near_duplicates.near_pairs(spark.createDataFrame(signed, "fp long, rep long"), radius).collect()
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for link in links:
        parent[root(link.a)] = root(link.b)
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                assert root(i) == root(j)


def test_first_of_each_group_stays(spark, documents, nothing):
    kept = near_duplicates.keep_first(documents.withColumn("copy_of", F.lit(1)))
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == [*documents.columns, "copy_of"] and 0 in ids and not ids & {1, 3, 5, 6}
    assert near_duplicates.keep_first(nothing).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c", "en", "s", 0)] * 2 + [(7, "a b c", "en", "s", 0)] * 2, SCHEMA)
    assert [r.doc_id for r in near_duplicates.keep_first(unnamed).collect()] == [7]
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(unnamed).collect()} == {7}


def test_rows_are_told_apart_where_keys_are_not(spark):
    rng = random.Random(8)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(1, a), (2, a.upper()), (2, b), (None, b), (None, c), (None, c), (3, d), (3, d)]
    documents = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA).repartition(3)
    kept = near_duplicates.keep_first(documents).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (2, b), (None, c), (3, d)])


def plain_measures(text):
    found = [w.decode() for w in split(text)]
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered),
            len(found) < 50 or 100 * len(covered) > 50 * len(found))


def test_quality_measures_equal_plain_counts(documents, texts, nothing):
    judged = quality_rules.judge(documents.withColumns({"hashes": F.lit(1), "host": F.lit(2)}))
    rows = {r.doc_id: r.quality for r in judged.collect()}
    for i, text in enumerate(texts):
        q = rows[i]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words, q.base_failed) == plain_measures(text), i
        assert not (q.base_failed and q.kept)
    assert quality_rules.keep_good(nothing).count() == 0


def test_hosts_that_mostly_fail_take_their_documents_along(spark):
    rng = random.Random(1)
    good, bad = (lambda: words(rng, 80)), (lambda: "too short")
    rows = [(text(), host) for host, texts in {"fine": [good] * 30 + [bad] * 2, "poor": [good] * 3 + [bad] * 60, "small": [good, bad, bad]}.items()
            for text in texts for _ in range(2)] + [(good(), None)]
    documents = spark.createDataFrame([(i, t, "en", h, 0) for i, (t, h) in enumerate(rows)], SCHEMA)
    kept = Counter(r.source for r in quality_rules.keep_good(documents).collect())
    assert kept == {"fine": 60, None: 1}
    one_host = documents.filter("source = 'fine'")
    assert quality_rules.keep_good(one_host).count() == 60


def test_repeated_passages_equal_plain_search(documents, texts, nothing):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        found = split(text)
        windows = [tuple(found[k : k + 13]) for k in range(len(found) - 12)]
        gone = {k + j for k, w in enumerate(windows) if seen.get(w, i) < i for j in range(13)}
        for w in windows:
            seen.setdefault(w, i)
        expected[i] = (len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode())
    parsed = repeated_passages.find_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, sum(s.length for s in r.repeats), r.kept_text) for r in parsed} == expected
    assert expected[12][1] == 30 and expected[1][1] == 300
    left = {r.doc_id: r for r in repeated_passages.remove_repeats(documents).collect()}
    assert 1 not in left and left[0].text == texts[0] and left[4].text is None
    assert repeated_passages.remove_repeats(nothing).count() == 0
    with pytest.raises(ValueError):
        repeated_passages.find_repeats(documents.withColumn("Repeats", F.lit(1)))


def test_packing_keeps_every_token_once(documents, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = packing.pack_documents(documents).collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        assert p.length == len(p.ids) <= packing.SEQUENCE_TOKENS
        assert p.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in p.ids))
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        own = sorted(by_document[i], key=lambda p: p.piece)
        assert [t for p in own for t in p.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == [packing.SEQUENCE_TOKENS * p.piece for p in own]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(nothing).count() == 0


def test_exchanges_save_bins_that_best_fit_leaves():
    import numpy as np

    saved = 0
    for seed in range(40):
        lengths = np.random.default_rng(seed).integers(20, 45, 100)
        bins, first = packing.pack(lengths, 100), packing.best_fit(lengths, 100)[0]
        assert np.bincount(bins, lengths).max() <= 100
        saved += len(set(first.tolist())) - len(set(bins.tolist()))
    assert saved > 0


def test_no_exchange_is_left_when_packing_ends():
    import numpy as np

    for seed in range(12):
        lengths = np.random.default_rng(seed).integers(20, 45, 60)
        bins = packing.pack(lengths, 100)
        room = 100 - np.bincount(bins, lengths, bins.max() + 1).astype(int)
        if room[room < 100].sum() < 100:
            continue
        held = {b: lengths[bins == b].tolist() for b in set(bins.tolist())}
        groups = {b: ([0], own, [x + y for x, y in combinations(own, 2)]) for b, own in held.items()}
        for donor in held:
            for taker in held:
                if donor != taker and 0 < room[taker] <= room[donor]:
                    for given, taken in ((1, 0), (1, 1), (2, 1), (1, 2)):
                        assert not any(0 < g - t <= room[taker] for g in groups[donor][given] for t in groups[taker][taken])


def test_a_new_shard_takes_rows_only_into_itself(spark, nothing):
    keys = spark.range(20_000)
    placed = keys.select("id", sharding.shard_of(F.col("id"), [1, 1, 2]).alias("before"), sharding.shard_of(F.col("id"), [1, 1, 2, 1]).alias("after"))
    assert placed.filter("before <> after and after <> 3").count() == 0
    counts = {r.before: r["count"] for r in placed.groupBy("before").count().collect()}
    assert abs(counts[2] - 10_000) < 400 and abs(counts[0] - 5_000) < 400
    slots = sharding.number_slots(placed.select("id", F.col("before").alias("shard")).repartition(5)).groupBy("shard").agg(
        F.count("slot").alias("n"), F.countDistinct("slot").alias("different"), F.max("slot").alias("last")).collect()
    assert all(r.n == r.different == r.last + 1 for r in slots)
    assert sharding.number_slots(nothing.select(sharding.shard_of(F.col("doc_id"), [1]).alias("shard"))).count() == 0


def test_digest_of_left_text_is_that_of_its_words(spark, tmp_path, documents, texts):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in repeated_passages.repeated_passages(spark, str(tmp_path)).collect()}
    assert rows[0].kept_sha256 == hashlib.sha256(b" ".join(split(texts[0]))).hexdigest() and rows[1].n_removed == 300


def test_pipeline_stages_keep_the_columns_of_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(2)
    text = words(rng, 120)
    rows = [(0, text), (1, text + " more"), (2, "short"), (3, None), (4, text[:300] + " " + words(rng, 90)), (5, words(rng, 70))]
    documents = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], SCHEMA)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in documents.collect()} in ({0, 4, 5}, {0, 1, 4, 5})
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in documents.collect()}
