"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The model is not trained: every byte sequence of the vocabulary becomes one
piece, its bytes written as one character each and its score the negative
rank, so that sentencepiece merges in rank order.  Texts are first cut by the
split pattern, and each pre-token is encoded by itself.  Decoding looks up the
bytes of each id.

A null or empty text has no ids; decoding no ids gives no bytes.  Special
tokens have no meaning here: their strings are ordinary text.
"""

from __future__ import annotations

import base64
import functools
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dumpscope.functions.text import by_slices

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Pre-tokens whose ids a Python worker remembers before it starts afresh.
MEMORY = 100_000

#: The split pattern for texts up to U+024F, with its classes spelt out: the standard
#: library then does it in a third of the time.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_LATIN = re.compile("[\0-ɏ]*").fullmatch
_SPLIT_LATIN = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
).findall


def read_ranks(path: str) -> list[bytes]:
    """The byte sequences of a rank file (``base64 rank`` lines), by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranked[rank] for rank in range(len(ranked))]


def build_model(vocabulary: list[bytes]) -> bytes:
    """The serialised sentencepiece BPE model whose piece ids are the ranks."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=_stand_in(piece), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    trainer = model.trainer_spec
    trainer.model_type = proto.TrainerSpec.BPE
    trainer.vocab_size = len(model.pieces)
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = len(vocabulary), -1, -1, -1
    normaliser = model.normalizer_spec
    normaliser.name = "identity"
    normaliser.add_dummy_prefix = False
    normaliser.remove_extra_whitespaces = False
    normaliser.escape_whitespaces = False
    return model.SerializeToString()


def _stand_in(piece: bytes) -> str:
    """One character for each byte; a model can't hold NUL."""
    return piece.decode("latin-1").replace("\0", "\u0100")


class Encoder:
    """Texts to ids, as little-endian 32-bit integers; remembers the ids of pre-tokens."""

    def __init__(self, model: bytes):
        import regex
        from sentencepiece import SentencePieceProcessor

        self.split_any = regex.compile(SPLIT_PATTERN).findall
        self.pieces = SentencePieceProcessor()
        self.pieces.LoadFromSerializedProto(model)
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        return _SPLIT_LATIN(text) if _LATIN(text) else self.split_any(text)

    def __call__(self, texts: list[str]) -> list[bytes]:
        tokens = [self.split(text) for text in texts]
        if len(self.known) > MEMORY:
            self.known = {}
        if new := [token for token in set().union(*tokens) if token not in self.known]:
            found = self.pieces.encode([_stand_in(token.encode("utf-8")) for token in new], num_threads=1)
            self.known.update((token, struct.pack(f"<{len(ids)}i", *ids)) for token, ids in zip(new, found))
        return [b"".join(map(self.known.__getitem__, own)) for own in tokens]


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def token_counter(vocabulary: list[bytes]) -> Callable[[list[str]], list[int]]:
    """A function that tells how many ids each text has."""
    model = build_model(vocabulary)
    return lambda texts: [len(ids) // 4 for ids in _encoder(model)(texts)]


def encode(text: Column | str, vocabulary: list[bytes]) -> Column:
    """The ids of each text as an array of integers (empty for null)."""
    model = build_model(vocabulary)

    def ids_of(texts: list[str | None]) -> pa.Array:
        found = _encoder(model)([text or "" for text in texts])
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    # Marked non-deterministic so that Spark encodes once when several columns use the ids.
    return F.arrow_udf(by_slices(ids_of), "array<int>").asNondeterministic()(text)


def decode(ids: Column | str, vocabulary: list[bytes]) -> Column:
    """The bytes that each array of ids stands for (empty for null)."""

    def bytes_of(rows: list[list[int] | None]) -> pa.Array:
        return pa.array([b"".join(map(vocabulary.__getitem__, row or ())) for row in rows], pa.binary())

    return F.arrow_udf(by_slices(bytes_of), "binary").asNondeterministic()(ids)
