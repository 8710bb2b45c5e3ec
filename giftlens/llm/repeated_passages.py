"""Removal of passages that an earlier document already has.

Documents are parsed in the way of relative Lempel-Ziv coding: from left to right
into factors, stretches of words that a reference text has too. A factor of
``PHRASE_WORDS`` words or more is a repeat.

The corpus is cut into blocks of documents with neighbouring ids. The reference
of a document is all that earlier blocks have, and the earlier documents of its
own block. To keep a block from visiting all others, the phrases of ``PHRASE_WORDS``
words are first looked up by their hashes, and only passages that some later block
has too are sent there. Each block lends a phrase to one other, the next that has it,
so a passage that half of the corpus repeats travels once for each block.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftlens.llm.staging import fresh_name, read

PHRASE_WORDS = 13
#: Text in a block and, at about a phrase per six bytes, behind a slice of the index; both are held in memory by one task.
BLOCK_BYTES = 8_000_000
#: Blocks are cut to equal numbers of pieces of this size, so that a run of long texts is spread over several.
PIECE_BYTES = 1_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def phrase_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for the phrase that starts at each word, as far as whole phrases go."""
    n = len(words) - PHRASE_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    out = np.zeros(n, np.uint64)
    for k in range(PHRASE_WORDS):
        out = out * _FACTOR + hashed[k : k + n]
    out ^= out >> np.uint64(32)
    out *= _FACTOR
    return out ^ (out >> np.uint64(29))


def phrases(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each phrase of the texts, and its first word, counted through all texts."""
    hashes = [phrase_hashes(words) for words in texts]
    starts = np.cumsum([0, *map(len, texts)])
    places = [np.arange(start, start + len(h)) for start, h in zip(starts.tolist(), hashes)]
    return np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, np.int64), *places])


def agreeing(words: list[bytes], a: int, b: int, most: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, up to ``most``."""
    n, step = 0, PHRASE_WORDS
    while step and n < most:
        step = min(step, most - n)
        if words[a + n : a + n + step] == words[b + n : b + n + step]:
            n, step = n + step, 2 * step
        else:
            # Words that differ lie within this step: halve it until it ends before them.
            most, step = n + step - 1, step // 2
    return n


def factors(words: list[bytes], starts: list[int], sources: list[int], room: list[int]) -> list[tuple[int, int]]:
    """Start and end of each stretch that factors cover.

    ``starts`` are the places where a phrase begins that the reference has at
    ``sources``, with ``room`` words left before either text ends. Each factor is as
    long as the words agree. The next one begins at the first phrase that
    reaches over its end, so no repeat at the border of two factors is missed.
    """
    found, i = [], 0
    while i < len(starts):
        start = starts[i]
        end = start + agreeing(words, start, sources[i], room[i])
        if end - start < PHRASE_WORDS:
            i += 1
            continue
        if found and start <= found[-1][1]:
            start = found.pop()[0]
        found.append((start, end))
        i = bisect_left(starts, end - PHRASE_WORDS + 1, i + 1)
    return found


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their differences, byte by byte of equal weight, which compresses well."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _index(slices: int, key: str, text: str, block: str):
    def index(documents: pa.Table) -> pa.Table:
        """The phrases of one block, a row for each slice."""
        own = [phrase_hashes(_words(t.as_py())) for k, t in zip(documents[key], documents[text]) if k.is_valid]
        hashes = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
        bounds = np.array([(s << 64) // slices for s in range(1, slices)], np.uint64)
        pieces = np.split(hashes, np.searchsorted(hashes, bounds))
        rows = [(s, _packed(x)) for s, x in enumerate(pieces) if len(x)]
        number = documents[block][0].as_py()
        return pa.table({"slice": pa.array([s for s, _ in rows], pa.int32()), "from_block": pa.array([number] * len(rows), pa.int32()),
                         "phrases": pa.array([x for _, x in rows], pa.binary())})

    return index


def _loans(index: pa.Table) -> pa.Table:
    """Of one slice, the phrases that each block lends, and the block that takes each: the next that has it."""
    parts = sorted(zip(index["from_block"].to_pylist(), (_unpacked(x.as_py()) for x in index["phrases"])), key=lambda part: part[0])
    hashes = np.concatenate([x for _, x in parts])
    blocks = np.repeat(np.array([b for b, _ in parts], np.int32), [len(x) for _, x in parts])
    order = np.argsort(hashes, kind="stable")
    hashes, blocks = hashes[order], blocks[order]
    again = np.flatnonzero(hashes[1:] == hashes[:-1])
    order = again[np.argsort(blocks[again], kind="stable")]
    lenders, first = np.unique(blocks[order], return_index=True)
    lent = np.split(order, first[1:]) if len(lenders) else []
    return pa.table({"lender": pa.array(lenders, pa.int32()), "phrases": pa.array([_packed(hashes[x]) for x in lent], pa.binary()),
                     "takers": pa.array([blocks[x + 1].tobytes() for x in lent], pa.binary())})


def _lend(key: str, text: str):
    def lend(documents: pa.Table, loans: pa.Table) -> pa.Table:
        """The passages of one block that make up its loans, a row for each passage and taker."""
        texts = [_words(t.as_py()) for k, t in zip(documents[key], documents[text]) if k.is_valid] if len(loans) else []
        words = list(chain.from_iterable(texts))
        hashes, places = phrases(texts)
        known, first = np.unique(hashes, return_index=True)
        asked = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x.as_py()) for x in loans["phrases"])])
        takers = np.concatenate([np.zeros(0, np.int32), *(np.frombuffer(x.as_py(), np.int32) for x in loans["takers"])])
        at = places[first[np.searchsorted(known, asked)]]
        order = np.lexsort((at, takers))
        at, takers = at[order], takers[order]
        # Phrases that share a word are of one text.
        new = np.flatnonzero((np.diff(takers, prepend=-1) != 0) | (np.diff(at, prepend=0) >= PHRASE_WORDS))
        ends = at[np.r_[new[1:], len(at)] - 1] + PHRASE_WORDS if len(at) else at
        passages = [b" ".join(words[a:b]) for a, b in zip(at[new].tolist(), ends.tolist())]
        return pa.table({"taker": pa.array(takers[new], pa.int32()), "passage": pa.array(passages, pa.binary())})

    return lend


def _parse(key: str, text: str, block: str):
    def parse(documents: pa.Table, borrowed: pa.Table) -> pa.Table:
        """Factors and remaining text of each document of one block."""
        keys, own = documents[key].to_pylist(), [_words(t.as_py()) for t in documents[text]]
        ordered = sorted((i for i, k in enumerate(keys) if k is not None), key=keys.__getitem__)
        # The borrowed passages and then the documents by key: what is earlier lies further left.
        texts = [p.as_py().split() for p in borrowed["passage"]]
        lent = len(texts)
        texts += [own[i] for i in ordered]
        words = list(chain.from_iterable(texts))
        bounds = np.cumsum([0, *map(len, texts)])
        # A document's reference ends where the first one with its key begins.
        reference = bounds[:-1].copy()
        for n in range(lent + 1, len(texts)):
            if keys[ordered[n - lent]] == keys[ordered[n - lent - 1]]:
                reference[n] = reference[n - 1]
        reference[:lent] = 0
        hashes, places = phrases(texts)
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        sources = places[first][which]
        again = sources < places
        starts, sources = places[again], sources[again]
        home = np.searchsorted(bounds, starts, side="right") - 1
        hit = sources < reference[home]
        starts, sources, home = starts[hit], sources[hit], home[hit]
        room = np.minimum(bounds[home + 1] - starts, bounds[np.searchsorted(bounds, sources, side="right")] - sources)
        cuts = np.searchsorted(home, np.arange(lent, len(texts) + 1)).tolist()
        spans, left = [[] for _ in own], [b" ".join(w).decode() for w in own]
        for n, i in enumerate(ordered):
            a, b = cuts[n], cuts[n + 1]
            if a == b:
                continue
            begin, kept, at = int(bounds[lent + n]), [], 0
            for start, end in factors(words, starts[a:b].tolist(), sources[a:b].tolist(), room[a:b].tolist()):
                spans[i].append({"start": start - begin, "length": end - start})
                kept += own[i][at : start - begin]
                at = end - begin
            left[i] = b" ".join(kept + own[i][at:]).decode()
        out = documents.drop_columns([block])
        for name, values in (("n_words", pa.array(map(len, own), pa.int64())), ("kept_text", pa.array(left, pa.string())),
                             ("repeats", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))))):
            out = out.append_column(name, values)
        return out

    return parse


def find_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``n_words``, ``kept_text`` and ``repeats``.

    ``repeats`` lists the stretches of words (``start``, ``length``) covered by
    phrases that a document with a smaller key, which is a number, has too;
    ``kept_text`` is the other words, joined by one space. Documents that share a key don't
    count as earlier than each other. One without a key is left whole and takes nothing from others.
    Raises ``ValueError`` where ``documents`` has one of the three names already.
    """
    if taken := {"n_words", "kept_text", "repeats"} & {c.lower() for c in documents.columns}:
        raise ValueError(f"rename {', '.join(sorted(taken))} first")
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    pieces = F.coalesce(F.octet_length(text) / PIECE_BYTES, F.lit(0)).cast("int") + 1
    places = documents.select(F.explode(F.array_repeat(F.col(key).cast("double"), pieces)).alias("place"))
    cuts = places.agg(F.percentile_approx("place", [i / parts for i in range(1, parts)] or [0.5], 20 * parts)).first()[0]
    block, place = fresh_name(documents, "block"), fresh_name(documents, "place")
    splits = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol=place, outputCol=block).transform(
        documents.withColumn(place, F.coalesce(F.col(key).cast("double"), F.lit(splits[1]))))
    spread = F.pmod(F.xxhash64(text), F.lit(len(splits) - 1))
    blocks = bucketed.withColumn(block, F.when(F.col(key).isNull(), spread).otherwise(F.col(block)).cast("int")).drop(place)
    index = blocks.groupBy(block).applyInArrow(_index(parts, key, text, block), "slice int, from_block int, phrases binary")
    loans = index.groupBy("slice").applyInArrow(_loans, "lender int, phrases binary, takers binary")
    lent = blocks.groupBy(block).cogroup(loans.groupBy("lender")).applyInArrow(_lend(key, text), "taker int, passage binary")
    out = T.StructType([*documents.schema.fields, *T._parse_datatype_string(
        "n_words long, kept_text string, repeats array<struct<start: long, length: long>>").fields])
    return blocks.groupBy(block).cogroup(lent.groupBy("taker")).applyInArrow(_parse(key, text, block), out)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without repeated passages, columns unchanged.

    A text without repeats stays as it is, white space included. A document
    that consists of repeats alone is dropped.
    """
    body = documents.select(F.struct(*documents.columns).alias("row"), F.col(key).alias("key"), F.col(text).alias("body"))
    parsed = find_repeats(body, "key", "body").filter((F.size("repeats") == 0) | (F.col("kept_text") != ""))
    kept = F.when(F.size("repeats") == 0, F.col("body")).otherwise(F.col("kept_text"))
    return parsed.select(*[kept.alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones repeat, and a digest of what is left."""
    parsed = find_repeats(read(spark, data_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["length"])
    return parsed.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
