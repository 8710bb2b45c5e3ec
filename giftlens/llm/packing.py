"""Packing of documents into token sequences of a fixed length.

Documents are tokenised and cut only where one is longer than a sequence. The
pieces are spread over blocks of some tens of thousands, each packed on its
own: best fit first, then a local search that exchanges documents between
sequences that still have room, always to make the fuller one fuller, until the emptiest
sequence has given everything away. A block wastes less than a sequence where
the lengths allow it, so the loss stays the same share of a corpus of any size.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from giftlens.llm.staging import parts_for, read, stage, tokenizer_file

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
BLOCK_PIECES = 40_000
#: Words whose ids a worker remembers, about 150 bytes each.
REMEMBERED_WORDS = 200_000
#: Texts whose pieces are held at once.
SLICE = 500

_WORDWISE = ["NFC", "Replace", "Lowercase"]


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and so never join words.

    Words are encoded once and remembered, which is many times faster than
    whole texts and gives the same ids.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != _WORDWISE or spec["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError("this tokenizer does not treat words one by one")
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # Byte-level vocabularies write each byte as a printable character: itself, or the next one from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in printable]
        self.letters = {b: 256 + i for i, b in enumerate(hidden)}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            letters = part.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
            if len(self.parts) < REMEMBERED_WORDS:
                self.parts[part] = ids
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.special.search(text):
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        else:
            # Python lower-cases some letters by their place in a word; the tokenizer never does.
            plain = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
            ids = b"".join(map(self._part, self.pieces.findall(plain)))
        if len(self.words) < REMEMBERED_WORDS:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        known = self.words.get
        return b"".join([known(w) or self._word(w) for w in text.encode().split()])


@cache
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _pieces(definition: str, with_ids: bool):
    ids_field = "ids: array<int>, " if with_ids else ""

    @F.arrow_udf(f"array<struct<{ids_field}piece: int, start: long, length: long, ids_crc32: long>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(definition)
        fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        kind = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), *fields] if with_ids else fields))
        end, step = END_OF_TEXT.to_bytes(4, "little"), 4 * SEQUENCE_TOKENS
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                rows = []
                for text in batch[first : first + SLICE]:
                    ids = encoder.encode(text.as_py() or "") + end
                    cut = [ids[at : at + step] for at in range(0, len(ids), step)]
                    rows.append([{"piece": i, "start": i * SEQUENCE_TOKENS, "length": len(x) // 4, "ids_crc32": zlib.crc32(x)}
                                 | ({"ids": np.frombuffer(x, "<i4")} if with_ids else {}) for i, x in enumerate(cut)])
                yield pa.array(rows, kind)

    return pieces


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin for each length, longest first into the bin with the least room that takes it; and each bin's room."""
    bins, room = np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(r)
        bins[i], room[b] = b, r - n
        if r > n:
            by_room[r - n].append(b)
            open_rooms |= 1 << (r - n)
    return bins, np.array(room, np.int64)


def _match(given: np.ndarray, taken: np.ndarray, room: np.ndarray) -> tuple[int, int] | None:
    """Of sorted lengths ``given`` and of lengths ``taken`` from bins with ``room``, the two whose exchange leaves least room."""
    at = np.searchsorted(given, taken + room, side="right") - 1
    gain = np.where(at >= 0, given[at] - taken, 0)
    good = np.flatnonzero(gain > 0)
    if not len(good):
        return None
    best = good[np.argmin(room[good] - gain[good])]
    return int(at[best]), int(best)


def _swap(lengths: np.ndarray, bins: np.ndarray, room: np.ndarray, donor: int) -> bool:
    """One exchange that takes tokens from ``donor`` and fills a fuller bin further; false if there is none.

    So the sum of squared fills grows each time. In this order: move a document,
    swap one for one, give two for one, give one for two. All pairs are tried;
    of documents of one length in a bin, two stand for all.
    """
    own = np.flatnonzero(bins == donor)
    own = own[np.argsort(lengths[own], kind="stable")]
    space = np.where(room <= room[donor], room, 0)
    space[donor] = 0
    for i in own[::-1]:
        fits = np.flatnonzero(space >= lengths[i])
        if len(fits):
            return _exchange(lengths, bins, room, donor, int(fits[np.argmin(space[fits])]), (int(i),), ())
    others = np.flatnonzero(space[bins] > 0)
    if found := _match(lengths[own], lengths[others], room[bins[others]]):
        taken = int(others[found[1]])
        return _exchange(lengths, bins, room, donor, int(bins[taken]), (int(own[found[0]]),), (taken,))
    few = own[np.r_[[True] * min(2, len(own)), lengths[own[2:]] != lengths[own[:-2]]]]
    first, second = np.triu_indices(len(few), 1)
    together = lengths[few[first]] + lengths[few[second]]
    order = np.argsort(together, kind="stable")
    if len(order) and (found := _match(together[order], lengths[others], room[bins[others]])):
        pair, taken = order[found[0]], int(others[found[1]])
        return _exchange(lengths, bins, room, donor, int(bins[taken]), (int(few[first[pair]]), int(few[second[pair]])), (taken,))
    others = others[np.lexsort((lengths[others], bins[others]))]
    if len(others) > 2:
        same = (lengths[others[2:]] == lengths[others[:-2]]) & (bins[others[2:]] == bins[others[:-2]])
        others = others[np.r_[True, True, ~same]]
    # Pairs by their distance in the order of length, so that only one such row of them is held at a time.
    first = np.arange(len(others))
    for apart in range(1, len(others)):
        first = first[first + apart < len(others)]
        first = first[bins[others[first]] == bins[others[first + apart]]]
        if not len(first):
            break
        one, two = others[first], others[first + apart]
        if found := _match(lengths[own], lengths[one] + lengths[two], room[bins[one]]):
            return _exchange(lengths, bins, room, donor, int(bins[one[found[1]]]), (int(own[found[0]]),), (int(one[found[1]]), int(two[found[1]])))
    return False


def _exchange(lengths, bins, room, donor: int, taker: int, given: tuple[int, ...], taken: tuple[int, ...]) -> bool:
    gain = lengths[list(given)].sum() - lengths[list(taken)].sum() if taken else lengths[list(given)].sum()
    bins[list(given)] = taker
    bins[list(taken)] = donor
    room[taker] -= gain
    room[donor] += gain
    return True


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """A bin number for each length, in as few bins as best fit and exchanges reach.

    Of the bins that can still give something to a fuller one, the emptiest does, until
    none can or the room left in all bins together is less than one bin.
    """
    bins, room = best_fit(lengths, capacity)
    stuck, changed = np.zeros(len(room), bool), False
    while room[room < capacity].sum() >= capacity:
        giving = np.where(stuck | (room == capacity), 0, room)
        donor = int(np.argmax(giving))
        if not giving[donor]:
            if not changed:
                break
            # Bins that had nothing to give may have by now, as others changed.
            stuck[:], changed = False, False
            continue
        stuck[donor] = not _swap(lengths, bins, room, donor)
        changed |= not stuck[donor]
    return bins


def _pack_block(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("row")
    lengths = pieces["length"].to_numpy()
    bins = pack(lengths)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    firsts = np.flatnonzero(np.r_[True, np.diff(bins[order]) > 0])
    base = np.repeat((ends - lengths[order])[firsts], np.diff(np.r_[firsts, len(order)]))
    offsets = np.empty(len(order), np.int64)
    offsets[order] = ends - lengths[order] - base
    return pa.table({"packed": pieces["row"], "sequence_id": (pieces["block"][0].as_py() << 32) + bins, "offset": offsets})


def pack_documents(
    documents: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", with_ids: bool = True
) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Columns: ``key``, ``ids`` (unless left out), ``piece``, ``start`` (tokens of the
    document before the piece), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    A document is its ids and one end-of-text id, so a null or empty text is a piece
    of one token. Keys may be null or repeated. ``tokenizer`` is a file of the ``tokenizers`` library.
    """
    with open(tokenizer or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    cut = documents.select(F.col(key).alias("key"), F.explode(_pieces(definition, with_ids)(F.col(text))).alias("cut"))
    pieces = stage(cut.select("key", "cut.*", F.monotonically_increasing_id().alias("row")), "pieces")
    blocks = parts_for(pieces, BLOCK_PIECES)
    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")
    placed = pieces.select("row", "length", block).groupBy("block").applyInArrow(
        _pack_block, "packed long, sequence_id long, offset long")
    return pieces.join(placed, F.col("row") == F.col("packed")).drop("row", "packed").withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document of the corpus lies in the packed sequences."""
    return pack_documents(read(spark, data_dir, "documents", "doc_id", "text"), with_ids=False)
