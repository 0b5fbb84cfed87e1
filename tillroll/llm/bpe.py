"""Byte-level BPE encoding and decoding of whole texts.

The rank vocabulary (one token's bytes per rank) is serialised into a
sentencepiece BPE model: every byte becomes one visible character, every token
a piece scored by its negative rank, and normalisation is the identity. Merging
the best-scored pair first then gives the ids that merging the lowest rank
first gives. Each match of the split pattern is encoded on its own.

Encoded texts are kept packed: token ids as little-endian unsigned 32-bit
integers in one binary value, the layout training jobs map into memory.
"""

from __future__ import annotations

import base64
import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"

_NORMAL, _UNKNOWN, _BPE = 1, 2, 2
#: Remembered pieces per Python worker, and the longest piece worth remembering.
_CACHE_PIECES, _CACHE_LENGTH = 200_000, 64
#: Texts whose distinct words are gathered at a time.
_TEXTS = 500
#: A space with white space on both sides, or at the end after white space, doesn't start a piece.
_INNER_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\pZ] ([\s\x0B\x1C-\x1F\x{85}\pZ]|$)"


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from a file of ``base64(token) rank`` lines.

    Ranks must run from 0 without gaps, because a piece's place is its id.
    """
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks have gaps or repeats")
    return [token for _, token in ranked]


def byte_characters() -> str:
    """One visible character for each byte value, so that no piece holds white space or NUL."""
    return "".join(chr(0x100 + value) for value in range(256))


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One protocol-buffer field: text and bytes length-prefixed, float 32-bit, integers as varints."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    data = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(data)) + data


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    characters = byte_characters()
    pieces = [
        _field(1, "".join(characters[b] for b in token)) + _field(2, float(-rank)) + _field(3, _NORMAL)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, "<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE)
    # No dummy prefix, no removal or escaping of white space.
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes and decodes texts with one vocabulary; remembers the pieces it has met."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.characters = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        spelled = [piece.encode().decode("latin-1").translate(self.characters) for piece in pieces]
        encoded = self.pieces.encode(spelled, num_threads=1)
        return {piece: np.array(ids, "<u4").tobytes() for piece, ids in zip(pieces, encoded)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts; pieces met for the first time are encoded together."""
        split = list(map(self.split, texts))
        if len(self.known) > _CACHE_PIECES:
            self.known.clear()
        learned = self._learn(list(set().union(*split).difference(self.known)))
        self.known.update((piece, ids) for piece, ids in learned.items() if len(piece) <= _CACHE_LENGTH)
        return [b"".join([self.known.get(piece) or learned[piece] for piece in pieces]) for pieces in split]

    def encode_column(self, texts: pa.Array) -> list[bytes | None]:
        """Packed ids of many texts; every distinct word is encoded once. NULL stays NULL.

        A space belongs to the piece it precedes, so a text can be cut before its
        single spaces. Texts with spaces inside longer white space are encoded as a whole.
        """
        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        coded = self._words(distinct.dictionary.to_pylist())
        flat = np.frombuffer(b"".join(coded), "<u4")
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts = np.cumsum(sizes) - sizes
        picks = distinct.indices.to_numpy()
        ends = np.cumsum(words.value_lengths().fill_null(0).to_numpy())
        begins = np.r_[0, ends[:-1]]
        apart = pc.match_substring_regex(texts, _INNER_SPACE).fill_null(False).to_numpy(zero_copy_only=False)
        whole = iter(self.encode(texts.filter(pa.array(apart)).to_pylist()))
        cut = texts.is_valid().to_numpy(zero_copy_only=False) & ~apart
        first = iter(self.encode(distinct.dictionary.take(pa.array(picks[begins[cut]])).to_pylist()))
        out: list[bytes | None] = []
        for begin, end, in_words, as_one in zip(begins, ends, cut, apart):
            if not in_words:
                out.append(next(whole) if as_one else None)
                continue
            own = picks[begin + 1:end]
            lengths = sizes[own]
            shifts = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
            out.append(next(first) + flat[shifts + np.arange(len(shifts))].tobytes())
        return out

    def _words(self, words: list[str]) -> list[bytes]:
        """Packed ids of words, each with the space before it."""
        if len(self.words) > _CACHE_PIECES:
            self.words.clear()
        new = [word for word in words if word not in self.words]
        learned = dict(zip(new, self.encode([" " + word for word in new])))
        self.words.update((word, ids) for word, ids in learned.items() if len(word) <= _CACHE_LENGTH)
        return [self.words.get(word) or learned[word] for word in words]

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_CODECS: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """One codec per vocabulary and Python worker."""
    if shared.id not in _CODECS:
        _CODECS[shared.id] = Codec(shared.value)
    return _CODECS[shared.id]


class _Shared:
    """A vocabulary (its size is fixed) sent once to each executor."""

    def __init__(self, spark: SparkSession, tokens: list[bytes]):
        self.broadcast = spark.sparkContext.broadcast(tokens)
        self.id = hash(tuple(tokens[:1000])) ^ len(tokens)

    @property
    def value(self) -> list[bytes]:
        return self.broadcast.value


def _encoded(texts: pa.Array, codec: Codec) -> pa.Array:
    parts = (texts.slice(start, _TEXTS) for start in range(0, len(texts), _TEXTS))
    return pa.array([ids for part in parts for ids in codec.encode_column(part)], pa.binary())


def _decoded(packed: pa.Array, codec: Codec) -> pa.Array:
    return pa.array([None if ids is None else codec.decode(ids) for ids in packed.to_pylist()], pa.binary())


def encode_column(text: Column, shared: _Shared) -> Column:
    """Packed token ids of a text column; a NULL text gives NULL."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, _codec(shared))

    return encode(text)


def decode_column(packed: Column, shared: _Shared) -> Column:
    """The bytes that packed token ids decode to; NULL gives NULL."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(ids, _codec(shared))

    return decode(packed)


def round_trip_column(text: Column, shared: _Shared) -> Column:
    """``token_ids`` of a text column and the bytes ``decoded`` from them, as one struct.

    Spark would encode twice if one function returned the ids and a second one decoded them.
    """

    @F.arrow_udf("struct<token_ids binary, decoded binary>")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, _codec(shared))
        return pa.StructArray.from_arrays([ids, _decoded(ids, _codec(shared))], names=["token_ids", "decoded"])

    return round_trip(text)


def vocabulary(spark: SparkSession, folder: str | None = None) -> _Shared:
    """The rank vocabulary in ``folder`` (default: the folder TOKENIZER_DIR names), ready for executors."""
    return _Shared(spark, read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)))


def encode_documents(docs: DataFrame, tokens: _Shared, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens`` (long) to every row.

    A NULL or empty text has no tokens: empty ids, 0. Whole texts are encoded,
    repeated rows each on their own; columns of these names are replaced.
    """
    ids = encode_column(F.coalesce(F.col(text), F.lit("")), tokens)
    coded = docs.withColumn("token_ids", ids)
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(docs: DataFrame, tokens: _Shared) -> DataFrame:
    """Add ``decoded`` (the original bytes) for the packed ids in ``token_ids``."""
    return docs.withColumn("decoded", decode_column(F.col("token_ids"), tokens))


def token_list(packed: bytes) -> list[int]:
    """Packed ids as a list of integers."""
    return np.frombuffer(packed, "<u4").tolist()


def token_digests(docs: DataFrame, tokens: _Shared) -> DataFrame:
    """Encode, decode and fingerprint every document: a check that a token store is complete.

    Returns doc_id, n_tokens, ids_sha256 (packed ids) and decoded_sha256 (bytes
    rebuilt from the ids; equal to the text's own SHA-256).
    """
    both = round_trip_column(F.coalesce("text", F.lit("")), tokens)
    return docs.select("doc_id", both.alias("_both")).select(
        "doc_id", (F.octet_length("_both.token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("_both.token_ids", 256).alias("ids_sha256"),
        F.sha2("_both.decoded", 256).alias("decoded_sha256"),
    )
