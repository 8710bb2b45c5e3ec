"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks that are split into pre-tokens in
parallel. A chunk may start inside a pre-token, so its first pre-tokens can be
wrong; but splitting depends only on what follows, so from the first boundary
that it shares with the chunk before it on, both agree. The chunks are stitched
there, and the pieces are encoded. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from giftlens.llm.staging import read, tokenizer_file

#: How the rank files of this kind of vocabulary expect texts to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
#: A split this close to the end of a chunk may come from the cut: the longest fixed alternative has three characters.
UNSURE_CHARS = 3
#: Pre-tokens whose ids a worker remembers, about 200 bytes each.
REMEMBERED_PIECES = 100_000
#: Texts whose results are held at once.
SLICE = 500

_split = regex.compile(PATTERN)


def _tokens(ranks: str) -> dict[bytes, int]:
    """The id of each token in the text of a rank file."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Encoder:
    """Ids of pre-tokens, by the ranks of a vocabulary."""

    def __init__(self, ranks: str):
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_tokens(ranks), special_tokens={})
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = np.array(self.library.encode_ordinary(piece), "<i4").tobytes()
        if len(self.pieces) < REMEMBERED_PIECES:
            self.pieces[piece] = ids
        return ids

    def encode(self, pieces: list[str]) -> np.ndarray:
        known = self.pieces.get
        return np.frombuffer(b"".join([known(p) or self._piece(p) for p in pieces]), "<i4")


@cache
def _encoder(ranks: str) -> Encoder:
    return Encoder(ranks)


def boundaries(text: str, start: int = 0) -> list[int]:
    """Where the pre-tokens of ``text`` end, from ``start`` on."""
    return [m.end() for m in _split.finditer(text, start)]


def stitch(text: str, chunks: list[tuple[int, int, list[int]]]) -> list[int]:
    """The ends of the pre-tokens of ``text``, from those found in its chunks.

    A chunk is its start, its end and the ends of its pre-tokens. Where two
    neighbours share no boundary, the text is split on from the last sure one until it meets one of the next chunk.
    """
    _, until, ends = chunks[0]
    for start, end, following in chunks[1:]:
        sure = [e for e in ends if e <= until - UNSURE_CHARS]
        joins = {start, *following}
        at = next((i for i in range(np.searchsorted(sure, start), len(sure)) if sure[i] in joins), None)
        if at is None:
            for match in _split.finditer(text, sure[-1] if sure else 0):
                sure.append(match.end())
                if match.end() >= start and match.end() in joins:
                    break
        else:
            sure = sure[: at + 1]
        ends = sure + following[np.searchsorted(following, sure[-1], side="right") :]
        until = end
    return ends


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *rows]))


def _encode_short(ranks: str):
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for texts in batches:
            for at in range(0, len(texts), SLICE):
                yield _lists([encoder.encode(_split.findall(t.as_py() or "")) for t in texts[at : at + SLICE]])

    return encode


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("body", T.StringType())])))
def _chunks(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("body", pa.string())]))
    cut = lambda t: [{"start": s, "body": t[s : s + CHUNK_CHARS + OVERLAP_CHARS]} for s in range(0, len(t), CHUNK_CHARS)]
    return pa.array([cut(t.as_py()) for t in texts], kind)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _boundaries(bodies: pa.Array) -> pa.Array:
    return _lists([np.array(boundaries(b.as_py()), np.int32) for b in bodies])


def _encode_long(ranks: str, text: str, out: pa.Schema):
    def encode(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("start")
        document = parts["document"][0].as_py()
        starts, lengths = parts["start"].to_pylist(), parts["length"].to_pylist()
        chunks = [(s, s + n, (np.array(e, np.int64) + s).tolist()) for s, n, e in zip(starts, lengths, parts["ends"].to_pylist())]
        ends = stitch(document[text], chunks)
        ids = _encoder(ranks).encode([document[text][a:b] for a, b in zip([0, *ends], ends)])
        return pa.Table.from_arrays([*[pa.array([document[f.name]], f.type) for f in list(out)[:-1]], _lists([ids])], schema=out)

    return encode


def _ranks(vocabulary: str | None) -> str:
    with open(vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def encode_texts(documents: DataFrame, vocabulary: str | None = None, text: str = "text", into: str = "ids") -> DataFrame:
    """``documents`` with the token ids of ``text`` in the new column ``into``.

    A null text has no ids, like an empty one. ``vocabulary`` is a rank file of
    the ``tiktoken`` library. Special tokens in a text are ordinary text.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    ranks = _ranks(vocabulary)
    long = F.coalesce(F.length(text) > CHUNK_CHARS, F.lit(False))
    short = documents.filter(~long).withColumn(into, _encode_short(ranks)(F.col(text)))
    schema = T.StructType([*documents.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))])
    cut = documents.filter(long).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("document"), _chunks(F.col(text)).alias("chunks"))
    cut = cut.select("row", "document", F.explode("chunks").alias("chunk"))
    # The document itself travels with its first chunk only.
    cut = cut.select("row", "chunk.*", F.when(F.col("chunk.start") == 0, F.col("document")).alias("document"))
    split = cut.repartition("row", "start").select(
        "row", "start", F.length("body").alias("length"), _boundaries("body").alias("ends"), "document")
    stitched = split.groupBy("row").applyInArrow(_encode_long(ranks, text, to_arrow_schema(schema)), schema)
    return short.unionByName(stitched)


def decoded(ids: str, vocabulary: str | None = None) -> Column:
    """The bytes that the token ids in column ``ids`` stand for; they need not be whole characters."""
    ranks = _ranks(vocabulary)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: token for token, rank in _tokens(ranks).items()}.__getitem__
        for lists in batches:
            for at in range(0, len(lists), SLICE):
                rows = (x.values.to_numpy().tolist() if x.is_valid else () for x in lists[at : at + SLICE])
                yield pa.array([b"".join(map(token, ids)) for ids in rows], pa.binary())

    return decode(F.col(ids))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document of the corpus, with digests of its ids and of what they decode to."""
    encoded = encode_texts(read(spark, data_dir, "documents", "doc_id", "text"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded("ids"), 256).alias("decoded_sha256"))
