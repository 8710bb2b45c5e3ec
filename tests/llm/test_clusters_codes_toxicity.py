"""Clusters and codes against plain versions, and the toxicity scores of held-out texts. All rows are made up for the tests."""

import hashlib
import math
import random
import zlib

import numpy as np
import pytest

from giftlens.llm import centroid_clusters, toxicity, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, cluster string, key string, vector int, error string"


def table(length, n=400, seed=3):
    """Vectors around a few points, with repeated rows, ties, and rows that can't take part."""
    rng = random.Random(seed)
    middles = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.3))) for x in rng.choice(middles)], rng.choice([0, 1, None])) for i in range(n)]
    rows += rows[:20] + [(n + 1, None, 1), (n + 2, [math.nan] * length, 1), (n + 3, [math.inf] + [0.0] * (length - 1), 2),
                         (n + 4, [None] + [0.0] * (length - 1), 2), (None, [0.25] * length, None)]
    return [(*r, "c", "k", 1, "e") for r in rows]


def usable(rows, length):
    return [r for r in rows if r[1] is not None and len(r[1]) == length and all(x is not None and math.isfinite(x) for x in r[1])]


def nearest(point, centroids):
    distances = [sum((a - b) ** 2 for a, b in zip(point, c)) for c in centroids]
    return distances.index(min(distances)), min(distances)


def averaged(points, centroids, rounds):
    for _ in range(rounds):
        groups = {}
        for p in points:
            groups.setdefault(nearest(p, centroids)[0], []).append(p)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else old for c, old in enumerate(centroids)]
    return centroids


@pytest.mark.parametrize("k,dims,spread", [(16, 64, 30), (16, 3, 4), (5, 1, 3), (1, 8, 9)])
def test_search_equals_measuring_everything(k, dims, spread):
    rng = np.random.default_rng(k + dims)
    points, centroids = rng.integers(-spread, spread, (700, dims)), rng.integers(-spread, spread, (k, dims))
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    for number, distance in (centroid_clusters.nearest_centroids(points, centroids), vector_codes.Codebook(centroids).nearest(points)):
        assert (number == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_equal_a_plain_version(spark, scratch):
    rows = table(64) + [(999, [0.5] * 8, 1, "c", "k", 1, "e"), (998, [], 1, "c", "k", 1, "e")]
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = centroid_clusters.clustered_vectors(spark, scratch).collect()
    kept = [(r[0], [math.floor(64 * x) for x in r[1]]) for r in usable(rows, 64)]
    drawn = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest()))
    centroids = averaged([p for _, p in kept], [p for _, p in drawn[:16]], 3)
    placed = [(key, *nearest(p, centroids)) for key, p in kept]
    within = {c: sum(d for _, x, d in placed if x == c) for c in range(16)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = [(key, c, d, within[c], sum(within.values()), digest[c]) for key, c, d in placed]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_codes_equal_a_plain_version(spark, scratch):
    rows = table(16)
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = vector_codes.coded_vectors(spark, scratch).collect()
    kept = [(r[0], r[2], [math.floor(4096 * x) for x in r[1]]) for r in usable(rows, 16)]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0], r[2]))[:16]
    cut = lambda p, i: p[2 * i : 2 * i + 2]
    books = [averaged([cut(p, i) for *_, p in kept], [cut(p, i) for *_, p in first], 6) for i in range(8)]
    coded = []
    for key, label, p in kept:
        found = [nearest(cut(p, i), books[i]) for i in range(8)]
        coded.append((key, label, "".join(f"{e:02x}" for e, _ in found), sum(d for _, d in found)))
    by_label = {label: sum(r[3] for r in coded if r[1] == label) for label in (0, 1, None)}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert sorted(map(tuple, got), key=str) == sorted(((k, code, e, by_label[label], digest) for k, label, code, e in coded), key=str)


def test_small_and_unfit_tables(spark):
    few = spark.createDataFrame([(i, [float(i)] * 64, 1, "c", "k", 1, "e") for i in range(3)], VECTORS)
    placed, centroids = centroid_clusters.cluster_vectors(few)
    assert len(centroids) == 3 and {r.distance for r in placed.collect()} == {0}
    coded, books = vector_codes.compress_vectors(few)
    assert books.shape == (8, 3, 8) and {r.error for r in coded.collect()} == {0}
    placed, centroids = centroid_clusters.cluster_vectors(few.limit(0))
    coded, books = vector_codes.compress_vectors(few.limit(0))
    assert placed.count() == coded.count() == len(centroids) == books.size == 0
    mixed = few.union(spark.createDataFrame([(9, [1.0] * 8, 1, "c", "k", 1, "e")], VECTORS))
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(mixed)


def corpus(n=900, seed=5):
    """Invented words; toxic texts hold two or more forms of an invented insult."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ba", "ko", "ri", "tu", "ne", "la"]) for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    out = []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(5, 200)), int(rng.random() < 0.25)
        for _ in range(rng.randint(2, 5) if toxic else 0):
            text.insert(rng.randrange(len(text)), rng.choice(["zworg", "zworgs", "Zworgish,", "zworgen"]))
        out.append((i, " ".join(text), toxic))
    return out


def test_toxicity_of_held_out_texts(spark):
    rows = corpus()
    odd = [(5000, None), (5001, ""), (5002, "ba " * 300_000), (5003, "x" * 200_000), (None, "ko la"), (1, rows[1][1])]
    documents = spark.createDataFrame([(i, t, 1, "de") for i, t, _ in rows] + [(*r, 0, None) for r in odd], "doc_id long, text string, toxic int, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(documents, labels).collect()
    truth = {i: y for i, _, y in rows}
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert len({r.score for r in got if r.doc_id == 1}) == 1 and not any(r.predicted for r in got if r.doc_id in (5000, 5001, 5002))
    judged = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]
    assert sum(p == y for p, y in judged) >= 0.95 * len(judged)


def test_toxicity_without_two_kinds_of_labels_or_rows(spark):
    documents = spark.createDataFrame([(i, "ba ko") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int")
    assert {r.score for r in toxicity.score_toxicity(documents, labels).collect()} == {0.0}
    assert toxicity.score_toxicity(documents.limit(0), labels.limit(0)).count() == 0


def test_long_texts_are_pooled_as_if_in_one_block(monkeypatch):
    rows = corpus(200)
    network = toxicity.train([t for _, t, _ in rows], [y for *_, y in rows])
    texts = [t for _, t, _ in rows] + [" ".join(t for _, t, _ in rows)]
    whole = np.concatenate(list(toxicity._scores(network, iter(texts))))
    monkeypatch.setattr(toxicity, "BLOCK_WORDS", 7)
    monkeypatch.setattr(toxicity, "BATCH_CHARS", 500)
    monkeypatch.setattr(toxicity, "KNOWN_WORDS", 50)
    assert np.allclose(whole, np.concatenate(list(toxicity._scores(network, iter(texts)))), atol=1e-5)
