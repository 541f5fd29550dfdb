"""Byte-level BPE encoding and decoding of a text column.

The vocabulary comes from a ``tokenizers`` JSON file with a byte-level model;
the ids are those that library gives. Text is first split into pieces by a
fixed pattern and merged within each piece. A piece is nearly always a word,
but a text without breaks, such as a DNA string or a data URI, is one huge
piece. These are cut into blocks that different tasks encode, and the blocks'
tokens are concatenated pairwise up a tree. Around each join a growing window
is encoded again until it begins and ends with tokens that both sides already
have, from where on no merge can differ.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
_SLICE = 256
# The byte-level split pattern that the vocabulary was made with.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """Encoder and decoder over a vocabulary given as the text of a tokenizer JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=PIECES, mergeable_ranks=ranks,
                                     special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of bytes that are one piece."""
        return self.bpe._encode_single_piece(data) if data else []

    def decode(self, ids: list[int]) -> str:
        return self.bpe.decode(ids)

    def concatenate(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring parts of one piece, from the tokens of each."""
        width = 2
        while True:
            a, b = left[-width:], right[:width]
            again = self.encode_piece(self.bpe.decode_bytes(a + b))
            if ((len(a) == len(left) or again[0] == a[0]) and (len(b) == len(right) or again[-1] == b[-1])):
                return left[:len(left) - len(a)] + again + right[len(b):]
            width *= 2

    def concatenate_all(self, parts: list[list[int]]) -> list[int]:
        while len(parts) > 1:
            parts = [self.concatenate(parts[i], parts[i + 1]) if i + 1 < len(parts) else parts[i]
                     for i in range(0, len(parts), 2)]
        return parts[0]

    def split(self, text: str) -> Iterator[tuple[int, bytes]]:
        """(piece number, bytes): short pieces whole, long ones in blocks."""
        stops = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        n = 0
        for part in stops:
            for piece in [part] if part in self.special else regex.findall(PIECES, part):
                data = piece.encode()
                for i in range(0, len(data), BLOCK):
                    yield n, data[i:i + BLOCK]
                n += 1


@lru_cache(2)
def shipped_codec(name: str) -> Codec:
    """The codec of a vocabulary that :func:`ship_vocabulary` sent here."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Codec(f.read())


def ship_vocabulary(df: DataFrame, path: str) -> str:
    """Give every executor the vocabulary file; its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``ids``, the text's token ids (array<int>).

    NULL and empty texts have no tokens. The names of special tokens in a text
    become these tokens. A column of ``docs`` named ``ids`` is replaced.
    """
    name = ship_vocabulary(docs, vocabulary)
    docs = docs.drop("ids").withColumn("ids", F.lit(None).cast("array<int>"))
    unbroken = F.coalesce(
        (F.length(text) > BLOCK) & F.col(text).rlike(rf"\S{{{BLOCK}}}|\s{{{BLOCK}}}"), F.lit(False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped_codec(name)
        for whole in batches:
            for i in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(i, _SLICE)
                ids = [codec.encode(t) if t else np.zeros(0, np.int32) for t in batch[text].to_pylist()]
                yield _with_ids(batch, ids)

    plain = docs.where(~unbroken).mapInArrow(encode, docs.schema)
    return plain.unionByName(_encode_unbroken(docs.where(unbroken), name, text))


def _encode_unbroken(docs: DataFrame, name: str, text: str) -> DataFrame:
    """As :func:`encode_texts`, with the blocks of each text encoded by different tasks."""
    columns = docs.drop("ids").columns
    keyed = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"),
                        F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]).alias("rest"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped_codec(name)
        for batch in batches:
            for i in range(batch.num_rows):
                pieces = list(codec.split(batch["text"][i].as_py()))
                yield pa.record_batch({
                    "row": np.full(len(pieces), batch["row"][i].as_py()), "at": np.arange(len(pieces)),
                    "piece": np.array([p for p, _ in pieces]), "data": pa.array([d for _, d in pieces], pa.binary()),
                    "rest": pa.concat_arrays([batch["rest"].slice(i, 1), pa.nulls(len(pieces) - 1, batch["rest"].type)])})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped_codec(name)
        for batch in batches:
            ids = [[codec.special[t]] if (t := d.decode(errors="replace")) in codec.special else codec.encode_piece(d)
                   for d in batch["data"].to_pylist()]
            yield pa.record_batch([batch["row"], batch["at"], batch["piece"], pa.array(ids, pa.list_(pa.int32())),
                                   batch["rest"]], names=["row", "at", "piece", "ids", "rest"])

    def concatenate(table: pa.Table) -> pa.Table:
        codec, table = shipped_codec(name), table.sort_by("at")
        pieces: dict[int, list[list[int]]] = {}
        for piece, ids in zip(table["piece"].to_pylist(), table["ids"].to_pylist(), strict=True):
            pieces.setdefault(piece, []).append(ids)
        ids = [i for parts in pieces.values() for i in codec.concatenate_all(parts)]
        return pa.table({"rest": table["rest"].slice(0, 1), "ids": pa.array([ids], pa.list_(pa.int32()))})

    rest = keyed.schema["rest"].dataType.simpleString()
    found = (keyed.mapInArrow(blocks, f"row long, at long, piece long, data binary, rest {rest}")
             .repartition("row", "at")
             .mapInArrow(encode, f"row long, at long, piece long, ids array<int>, rest {rest}")
             .groupBy("row").applyInArrow(concatenate, f"rest {rest}, ids array<int>"))
    return found.select(*[F.col("rest")[f"c{i}"].alias(c) for i, c in enumerate(columns)], "ids")


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text of its token ids; NULL ids give an empty text."""
    name = ship_vocabulary(encoded, vocabulary)
    encoded = encoded.drop("decoded").withColumn("decoded", F.lit(None).cast("string"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped_codec(name)
        for whole in batches:
            for i in range(0, whole.num_rows, _SLICE):
                batch = whole.slice(i, _SLICE)
                texts = pa.array([codec.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in batch[ids]],
                                 pa.string())
                yield pa.record_batch([*batch.columns[:-1], texts], names=batch.schema.names)

    return encoded.mapInArrow(decode, encoded.schema)


def _with_ids(batch: pa.RecordBatch, ids: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
    return pa.record_batch([*batch.columns[:-1], column], names=batch.schema.names)
