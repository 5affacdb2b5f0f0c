"""Packing documents into training sequences by reciprocal-capacity classes.

A piece of length n belongs to class ``capacity // n``, and a sequence of
class k takes exactly k pieces. No sequence needs to look for a best fit and
no task needs to know of another, so packing is one pass over the documents
without a shuffle, at any size.

Pieces are cut so that classes waste next to nothing: whole sequences first,
then halves, quarters and so on down to ``smallest_cut``; only the rest below
that fills classes whose lengths are not an exact fraction.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktally.sources.tables import read_table

#: Splits text for byte-level BPE; possessive forms of the published pattern, which match the same pieces faster.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Ends every document.
END = 0
_SEQUENCES_PER_TASK = 1 << 36


def byte_tokenizer(path: str):
    """An encoder for a byte-level BPE ``tokenizer.json``, special strings included.

    Printable bytes stand for themselves in such a vocabulary; the others are
    numbered from code point 256 on.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(length: int, capacity: int, smallest_cut: int) -> list[int]:
    """Piece lengths of a document: full sequences, binary fractions, and a rest."""
    pieces, size = [capacity] * (length // capacity), capacity
    left = length % capacity
    while left and size > smallest_cut:
        size //= 2
        if left >= size:
            pieces.append(size)
            left -= size
    return pieces + [left] * (left > 0)


class HarmonicPacker:
    """Fills the sequences of one task; yields each as a list of its pieces once it is full."""

    def __init__(self, capacity: int):
        self.capacity, self.open = capacity, {}

    def add(self, length: int, piece) -> list | None:
        """The sequence that ``piece`` completes, if any."""
        k = self.capacity // length
        waiting = self.open.setdefault(k, [])
        waiting.append(piece)
        return self.open.pop(k) if len(waiting) == k else None

    def rest(self) -> list:
        """Pieces of unfinished sequences: fewer than the capacity for each class."""
        return [piece for k in sorted(self.open) for piece in self.open[k]]


def lay_out(pieces: list, capacity: int) -> Iterator[list]:
    """Unfinished pieces end to end, cut at the capacity and last at powers of two, so none is padded."""
    total = sum(len(p[2]) for p in pieces)
    sizes = [capacity] * (total // capacity) + [1 << b for b in reversed(range(capacity.bit_length())) if total % capacity >> b & 1]
    queue = pieces[::-1]
    for size in sizes:
        sequence = []
        while size:
            doc, start, ids, doc_tokens = queue.pop()
            if len(ids) > size:
                queue.append((doc, start + size, ids[size:], doc_tokens))
                ids = ids[:size]
            sequence.append((doc, start, ids, doc_tokens))
            size -= len(ids)
        yield sequence


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
         smallest_cut: int = 64) -> DataFrame:
    """Every token of ``docs`` in exactly one piece of one training sequence.

    A document's tokens are those of its text (none for null or empty)
    followed by the end token. Returns one row per piece: ``id_col``,
    ``start`` (tokens of the document before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (tokens of the sequence before it) and
    ``token_ids`` (little-endian unsigned 32-bit integers). Sequences hold at
    most ``capacity`` tokens, a power of two. Rows that share an id are
    packed as documents of their own. ``tokenizer_path`` must be readable on
    every executor.
    """
    if capacity & (capacity - 1) or not 0 < smallest_cut <= capacity:
        raise ValueError("capacity must be a power of two and smallest_cut lie within it")
    long = T.LongType()
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", long), T.StructField("length", long),
        T.StructField("doc_tokens", long), T.StructField("sequence_id", long), T.StructField("offset", long),
        T.StructField("token_ids", T.BinaryType()),
    ])

    def pieces_of(doc, text: str | None, encoding) -> Iterator[tuple]:
        ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END).astype("<u4")
        start = 0
        for n in cut(len(ids), capacity, smallest_cut):
            yield doc, start, ids[start:start + n], len(ids)
            start += n

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, packer = byte_tokenizer(tokenizer_path), HarmonicPacker(capacity)
        sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK

        def rows(sequences) -> pd.DataFrame:
            nonlocal sequence_id
            out = []
            for sequence in sequences:
                offset = 0
                for doc, start, ids, doc_tokens in sequence:
                    out.append((doc, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes()))
                    offset += len(ids)
                sequence_id += 1
            return pd.DataFrame(out, columns=schema.names, dtype="object")

        for batch in batches:
            for lo in range(0, len(batch), 200):
                part = batch.iloc[lo:lo + 200]
                pieces = (p for doc, text in zip(part["id"], part["text"], strict=True) for p in pieces_of(doc, text, encoding))
                yield rows([full for p in pieces if (full := packer.add(len(p[2]), p))])
        yield rows(lay_out(packer.rest(), capacity))

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(fill, schema)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens, with a checksum of its tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack(read_table(spark, tables_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
