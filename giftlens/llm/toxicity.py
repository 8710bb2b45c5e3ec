"""How toxic a text is, by a convolutional network over hashed word embeddings.

A word's embedding is the sum of the rows that the word itself and its stems (its first
few letters) hash to, so inflected and compounded forms of a known word are known too. Filters of
several widths slide over the words. Each filter's output is pooled by its maximum in
each of eight equal pieces of the text, and its three largest maxima are kept: one odd
word in a long text counts for less than several. A logistic layer turns them into a score.

The network is trained in numpy on a bounded sample of labelled texts. Each row starts with the
log-odds of its word between toxic and other texts, so that a few examples go a long way. Texts of different languages score
differently, so each language has its own threshold, found on labelled texts that the network has
not seen; scores are shifted to put it at one half. The language is guessed from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.staging import read

#: Labelled texts that the network is trained on, at most, and characters in each of them.
SAMPLE_ROWS = 6_000
SAMPLE_CHARS = 20_000
BUCKETS = 1 << 16
DIMS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
STEMS = (4, 5, 6, 7)
PIECES = 8
KEPT = 3
EPOCHS = 4
#: Share of the sample on which thresholds are set.
CALIBRATION = 0.25
#: Words looked at together, and distinct words remembered from one text to the next; both bound a worker's memory.
BLOCK_WORDS = 50_000
KNOWN_WORDS = 200_000
BATCH_CHARS = 2_000_000

#: Frequent short words by which a text's language is guessed.
COMMON_WORDS = {
    "de": "der die und das ist nicht ein eine zu den mit auf für sich als im des dem",
    "en": "the of and to in is that it was for on are as with his they at be this from",
    "es": "el los las que y una por con para no se del lo como más su al",
    "fr": "le les des et est une dans qui que pour pas au du sur avec ce il",
}
LANGUAGES = sorted(COMMON_WORDS)
_LANGUAGE = {w: i for i, lang in enumerate(LANGUAGES) for w in COMMON_WORDS[lang].split()
             if sum(w in words.split() for words in COMMON_WORDS.values()) == 1}
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’…–—¡¿"
_AHEAD = max(WIDTHS) - 1


def word_rows(word: str) -> list[int]:
    """The rows of the embedding table for a word in lower case and its stems; row 0 is empty."""
    word = word.strip(_MARKS)
    if not word:
        return [0] * (len(STEMS) + 1)
    parts = [word, *(word[:n] if len(word) > n else "" for n in STEMS)]
    return [1 + xxhash.xxh32_intdigest(f"{i and STEMS[i - 1]} {part}") % (BUCKETS - 1) if part else 0 for i, part in enumerate(parts)]


class Words:
    """Numbers for distinct words, with the embedding rows and the language of each. Number 0 stands for no word."""

    def __init__(self):
        self.numbers: dict[str, int] = {"": 0}
        self.rows, self.language = [[0] * (len(STEMS) + 1)], [-1]

    def of(self, text: str | None) -> np.ndarray:
        found = (text or "").lower().split()
        for word in [w for w in dict.fromkeys(found) if w not in self.numbers]:
            self.numbers[word] = len(self.rows)
            self.rows.append(word_rows(word))
            self.language.append(_LANGUAGE.get(word.strip(_MARKS), -1))
        return np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found))


def _pieces(texts: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Text, piece and words of each piece, with the words that filters look ahead at. Long pieces come in several blocks."""
    for t, words in enumerate(texts):
        padded = np.concatenate([words if len(words) else np.zeros(1, np.int32), np.zeros(_AHEAD, np.int32)])
        n = max(1, len(words))
        cuts = np.linspace(0, n, min(PIECES, n) + 1).astype(int)
        for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            for first in range(a, b, BLOCK_WORDS):
                yield t, p, padded[first : min(b, first + BLOCK_WORDS) + _AHEAD]


@dataclass
class Network:
    """Embedding rows, filters (all places of all widths side by side), and the logistic layer with each language's shift."""

    words: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    shifts: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    def project(self, rows: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each place."""
        return self.words[rows].sum(1) @ self.filters

    @staticmethod
    def slide(projected: np.ndarray) -> np.ndarray:
        """Output of every filter at every word that has the widest filter's words ahead."""
        n, at, out = len(projected) - _AHEAD, 0, []
        for width in WIDTHS:
            total = projected[:n, at : at + FILTERS].copy()
            for j in range(1, width):
                total += projected[j : j + n, at + j * FILTERS : at + (j + 1) * FILTERS]
            out.append(total)
            at += width * FILTERS
        return np.concatenate(out, axis=1)

    def pool(self, texts: list[np.ndarray], projected: np.ndarray) -> np.ndarray:
        """The largest output of each filter in each piece of each text; 0 where a short text has no such piece."""
        pooled = np.full((len(texts), PIECES, len(self.bias)), -np.inf, np.float32)

        def flush(block: list) -> None:
            sizes = np.cumsum([0] + [len(w) for _, _, w in block])
            out = self.slide(np.concatenate([projected[np.concatenate([w for _, _, w in block])], np.zeros((_AHEAD, projected.shape[1]), np.float32)]))
            edges = np.stack([sizes[:-1], sizes[1:] - _AHEAD], axis=1).ravel()
            most = np.maximum.reduceat(out, edges)[::2]
            for (t, p, _), values in zip(block, most):
                np.maximum(pooled[t, p], values, out=pooled[t, p])

        block, size = [], 0
        for piece in _pieces(texts):
            block.append(piece)
            size += len(piece[2])
            if size >= BLOCK_WORDS:
                flush(block)
                block, size = [], 0
        if block:
            flush(block)
        return np.maximum(pooled + self.bias, 0)

    def features(self, pooled: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The largest pooled values of each filter, the logarithm of the number of words, and 1."""
        top = np.sort(pooled, axis=1)[:, ::-1][:, :KEPT].reshape(len(pooled), -1)
        return np.column_stack([top, np.log1p(lengths) / 10, np.ones(len(pooled))])


def guess_languages(texts: list[np.ndarray], language: np.ndarray) -> np.ndarray:
    """The language most of whose common words each text has, the last number for none."""
    counts = [np.bincount(language[t] + 1, minlength=len(LANGUAGES) + 1)[1:] for t in texts]
    return np.array([int(np.argmax(c)) if c.any() else len(LANGUAGES) for c in counts], int)


def _log_odds(texts: list[np.ndarray], toxic: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of each embedding row, the smoothed log-odds of being in a toxic text, near 0 for rare ones."""
    counts = np.zeros((2, BUCKETS))
    for text, label in zip(texts, toxic):
        counts[int(label)][np.unique(rows[np.unique(text)])] += 1
    share = max(1, toxic.sum()) / max(1, (~toxic).sum())
    odds = np.log((counts[1] + 0.5) / (counts[0] * share + 0.5))
    odds[0] = 0
    return (odds * np.minimum(1, counts.sum(0) / 5)).astype(np.float32)


def train(texts: list[str], toxic: list[int], seed: int = 0) -> Network | None:
    """Fit a network to labelled texts; None if they don't have both labels."""
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        return None
    known = Words()
    numbered = [known.of(t) for t in texts]
    rows, language = np.array(known.rows), np.array(known.language)
    rng = np.random.default_rng(seed)
    apart = rng.random(len(texts)) < CALIBRATION
    if len(set(labels[~apart].tolist())) < 2:
        apart[:] = False
    fit = np.flatnonzero(~apart)

    columns, filters = sum(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS
    network = Network(
        rng.normal(0, 0.05, (BUCKETS, DIMS)).astype(np.float32), rng.normal(0, 0.3, (DIMS, columns)).astype(np.float32),
        np.zeros(filters, np.float32), rng.normal(0, 0.05, KEPT * filters + 2))
    network.words[:, 0] = _log_odds([numbered[i] for i in fit], labels[fit], rows) / len(STEMS)
    network.words[0] = 0
    network.filters[0] = np.abs(network.filters[0])
    _descend(network, [numbered[i] for i in fit], labels[fit], rows, rng)

    judged = np.flatnonzero(apart) if apart.any() else fit
    kept = [numbered[i] for i in judged]
    network.shifts = _thresholds(_logits(network, kept, network.project(rows)), labels[judged], guess_languages(kept, language))
    return network


def _logits(network: Network, texts: list[np.ndarray], projected: np.ndarray) -> np.ndarray:
    return network.features(network.pool(texts, projected), np.array([len(t) for t in texts])) @ network.weights


def _descend(network: Network, texts: list[np.ndarray], labels: np.ndarray, rows: np.ndarray, rng: np.random.Generator, rate: float = 0.05, batch: int = 64) -> None:
    """Adagrad steps on the logistic loss. Gradients flow through the words at which each filter had its kept maxima."""
    filters, outputs = network.filters, len(network.bias)
    past = [np.full_like(p, 1e-2, dtype=np.float64) for p in (network.words, filters, network.bias, network.weights)]
    lengths = np.array([len(t) for t in texts])
    # Columns of the filters' places: first column and width of each filter.
    column = np.concatenate([sum(WIDTHS[:i]) * FILTERS + np.arange(FILTERS) for i in range(len(WIDTHS))])
    width = np.repeat(WIDTHS, FILTERS)
    weight = np.where(labels, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch)):
            used, local = np.unique(np.concatenate([np.zeros(1, np.int32), *[texts[i] for i in chosen]]), return_inverse=True)
            own = np.split(local[1:], np.cumsum(lengths[chosen])[:-1])
            embedded = network.words[rows[used]].sum(1)
            projected = embedded @ filters
            pooled = np.zeros((len(chosen), PIECES, outputs), np.float32)
            places = np.zeros((len(chosen), PIECES, outputs, max(WIDTHS)), np.int64)
            for t, p, words in _pieces(own):
                out = network.slide(projected[words])
                at = out.argmax(0)
                pooled[t, p] = out[at, np.arange(outputs)]
                places[t, p] = words[at[:, None] + np.arange(max(WIDTHS))]
                pooled[t, p] = np.maximum(pooled[t, p] + network.bias, 0)
            order = np.argsort(-pooled, axis=1)[:, :KEPT]
            x = network.features(pooled, lengths[chosen])
            error = (1 / (1 + np.exp(-np.clip(x @ network.weights, -30, 30))) - labels[chosen]) * weight[chosen] / len(chosen)
            back = (error[:, None] * network.weights[: KEPT * outputs]).reshape(len(chosen), KEPT, outputs)
            back = back * (np.take_along_axis(pooled, order, 1) > 0)
            source = np.take_along_axis(places, order[..., None], 1)
            by_place = np.zeros_like(projected, dtype=np.float64)
            for j in range(max(WIDTHS)):
                wide = width > j
                np.add.at(by_place, (source[:, :, wide, j], (column + j * FILTERS)[wide]), back[:, :, wide])
            touched = rows[used]
            by_row = np.zeros((len(used), DIMS)) + by_place @ filters.T
            unique, place = np.unique(touched, return_inverse=True)
            by_word = np.zeros((len(unique), DIMS))
            np.add.at(by_word, place.reshape(touched.shape), by_row[:, None])
            by_word[unique == 0] = 0
            steps = [(unique, by_word), (slice(None), embedded.T.astype(np.float64) @ by_place + 1e-5 * filters),
                     (slice(None), back.sum((0, 1))), (slice(None), error @ x + 1e-4 * network.weights)]
            for values, squares, (where, gradient) in zip((network.words, filters, network.bias, network.weights), past, steps):
                squares[where] += gradient**2
                values[where] -= (rate * gradient / np.sqrt(squares[where])).astype(values.dtype)


def _thresholds(logits: np.ndarray, labels: np.ndarray, languages: np.ndarray, least: int = 8) -> np.ndarray:
    """For each language the logit at which toxic texts are told from others best, by F1.

    A language with fewer than ``least`` toxic or other texts takes the threshold of all texts.
    """

    def best(values: np.ndarray, truth: np.ndarray) -> float:
        order = np.argsort(-values, kind="stable")
        right = np.cumsum(truth[order])
        f1 = 2 * right / (np.arange(1, len(order) + 1) + truth.sum())
        last = np.r_[values[order][1:] < values[order][:-1], True]
        at = int(np.argmax(np.where(last, f1, -1)))
        return float(values[order][at] + (values[order][at + 1] if at + 1 < len(order) else values[order][at] - 1)) / 2

    overall = best(logits, labels) if labels.any() else 0.0
    out = np.full(len(LANGUAGES) + 1, overall)
    for number in range(len(LANGUAGES)):
        own = languages == number
        if min(labels[own].sum(), (~labels[own]).sum()) >= least:
            out[number] = best(logits[own], labels[own])
    return out


def _scores(network: Network, texts: Iterator[str | None]) -> Iterator[np.ndarray]:
    """Scores of the texts in order, some at a time."""
    words, projected = Words(), np.zeros((0, network.filters.shape[1]), np.float32)

    def score(batch: list[str | None]) -> np.ndarray:
        nonlocal words, projected
        if len(words.rows) > KNOWN_WORDS:
            words, projected = Words(), projected[:0]
        numbered = [words.of(t) for t in batch]
        projected = np.concatenate([projected, network.project(np.array(words.rows[len(projected) :], int).reshape(-1, len(STEMS) + 1))])
        logits = _logits(network, numbered, projected) - network.shifts[guess_languages(numbered, np.array(words.language))]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text or "") + 100
        if size >= BATCH_CHARS:
            yield score(batch)
            batch, size = [], 0
    if batch:
        yield score(batch)


def held_out(key: Column) -> Column:
    """True for the fifth of all rows whose labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> tuple[list[str], list[int]]:
    """At most ``SAMPLE_ROWS`` texts with their labels, the same ones each time. Held-out rows are not among them."""
    draw = F.xxhash64(F.col(key), F.lit(7))
    known = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    known = known.select(F.col(key).alias("known"), F.col(label).cast("int").alias("toxic"), draw.alias("draw")).orderBy("draw", "toxic").limit(SAMPLE_ROWS)
    # The sample is bounded, and going to the texts it spares them a shuffle.
    texts = documents.filter(F.length(text) <= SAMPLE_CHARS).select(F.col(key).alias("own"), F.col(text).alias("text"))
    table = texts.join(F.broadcast(known), F.col("own") == F.col("known")).select("draw", "toxic", "text").orderBy("draw", "toxic", "text").limit(SAMPLE_ROWS).toArrow()
    return table["text"].to_pylist(), table["toxic"].to_pylist()


def score_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of one half) for every document.

    ``labels`` has ``label`` 0 or 1 for some keys. Only the text decides a score; a null one counts as empty, and
    empty texts get a score as well. Repeated rows get equal scores. Without labelled texts of both kinds nothing can be
    learned, and every score is 0.
    """
    network = train(*labelled_sample(documents, labels, key, text, label))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            scores = np.concatenate([*_scores(network, texts), np.zeros(0)]) if network else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(scores, pa.float64())], ["key", "score"])

    kind = documents.schema[key].dataType.simpleString()
    scored = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(score, f"key {kind}, score double")
    return scored.select(F.col("key").alias(key), held_out(F.col("key")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document of the corpus, learned from its labelled part."""
    return score_toxicity(read(spark, data_dir, "documents", "doc_id", "text"), read(spark, data_dir, "labels", "doc_id", "toxic"))
