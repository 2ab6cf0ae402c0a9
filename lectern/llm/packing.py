"""Packs tokenised documents into training sequences of equal length.

A document's tokens are cut into full sequences; the rest of each document
is packed by Karmarkar-Karp differencing: partial packings are merged, the
fullest windows of one with the emptiest of the other, until one near-equal
packing is left.  If a window then exceeds the sequence length, the number of
windows rises and the packing is made again.

Groups of about a thousand rests are packed where they are read, so nothing is
shuffled and a task holds one batch of documents at a time.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources import read_table

SEQUENCE = 1024
# Longest piece that is packed together with others; shorter ones even out better.
PIECE = 512
GROUP = 1000
END_ID = 0
# How the byte-level vocabulary splits texts, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
LONG_RUN = 100_000
LONG_RUNS = re.compile(rf"(?<!\s)\s{{{LONG_RUN}}}|(?<!\w)\w{{{LONG_RUN}}}|(?<![^\s\w])[^\s\w]{{{LONG_RUN}}}")


def byte_encoder(folder: str | None) -> Callable[[str], list[int]]:
    """Token ids of a text, by the vocabulary files in ``folder`` (default: TOKENIZER_DIR).

    The faster of two encoders can't take a run of a million characters of one
    kind, so texts with long runs go to the other.  Both give the same ids.
    """
    import tiktoken
    import tokenizers

    folder = folder or os.environ["TOKENIZER_DIR"]
    patient = functools.cache(lambda: tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks:
        pairs = (line.split() for line in ranks)
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens=SPECIAL)

    def encode(text: str) -> list[int]:
        if len(text) > LONG_RUN and LONG_RUNS.search(text):
            return patient().encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all")

    return encode


def difference(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Near-equal ``windows`` of items: (total size, item numbers), fullest first.

    Windows that stay empty are left out.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        # The two packings with the greatest imbalance, each fullest window first.
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - windows)
        opposed = [(x + y, i + j) for (x, i), (y, j) in zip(a[len(a) - shared :], b[len(b) - shared :][::-1])]
        merged = sorted(a[: len(a) - shared] + opposed + b[: len(b) - shared], key=lambda w: -w[0])
        emptiest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (emptiest - merged[0][0], made, merged))
        made += 1
    return heap[0][2] if heap else []


def pack(sizes: list[int], capacity: int = SEQUENCE) -> list[list[int]]:
    """Item numbers per window, with as few windows as differencing can fill evenly."""
    windows = -(-sum(sizes) // capacity)
    while True:
        packed = difference(sizes, windows)
        if not packed or packed[0][0] <= capacity:
            return [items for _, items in packed]
        windows += max(1, (packed[0][0] - capacity) * windows // (4 * capacity))


def _packer(folder: str | None, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(folder)
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc, start, length, crc, total, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                tokens = np.array(encode(text) + [END_ID], dtype="<u4")
                full = len(tokens) // SEQUENCE * SEQUENCE
                cuts = [*range(0, full, SEQUENCE), *range(full, len(tokens), PIECE), len(tokens)]
                for a, b in zip(cuts, cuts[1:]):
                    doc.append(row), start.append(a), length.append(b - a), crc.append(zlib.crc32(tokens[a:b].tobytes())), total.append(len(tokens))
                    if with_ids:
                        ids.append(tokens[a:b].astype(np.int32))
            pieces = np.array(length, dtype=np.int64)
            rests = np.flatnonzero(pieces < SEQUENCE)
            windows = [[i] for i in np.flatnonzero(pieces == SEQUENCE)]
            for group in np.array_split(rests, max(1, round(len(rests) / GROUP))):
                windows += [[group[i] for i in items] for items in pack(pieces[group].tolist())]
            sequence_id, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
            for items in windows:
                sequence_id[items] = sequence
                offset[items] = np.cumsum(pieces[items]) - pieces[items]
                sequence += 1
            columns = {"doc_id": batch.column("doc_id").take(pa.array(doc, pa.int64())), "start": start, "length": length, "ids_crc32": crc, "doc_tokens": total, "sequence_id": sequence_id, "offset": offset}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns.values()], list(columns))

    return run


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    NULL texts count as empty; such a document is its end token alone.
    Repeated rows are packed as often as they occur.  Other columns are left
    out.  ``ids`` holds the piece's tokens unless ``with_ids`` is false.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" + ", ids array<int>" * with_ids
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(_packer(tokenizer_dir, with_ids), schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_ids=False)
