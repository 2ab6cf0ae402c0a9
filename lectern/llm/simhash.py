"""Near-duplicate documents by fingerprints that differ in a few bits.

A document's 64-bit fingerprint sums up its four-word shingles, so similar
documents get fingerprints that differ in few bits.  All pairs within the
allowed difference are found with a hierarchical index in Gray order:

* Two fingerprints that differ in at most four bits agree in at least one of
  five parts.  Each distinct fingerprint is rotated once for each part, so that the
  part comes first, and all are sorted by part and Gray rank.  Neighbours in
  this order differ in few bits.
* The sorted fingerprints are cut into blocks.  In a block, runs of
  neighbours form nodes, runs of nodes form upper nodes, and so on.  An
  upper node takes over the bits that all fingerprints below it share.
* A search goes down from the top and adds up the differing bits of each
  node.  As soon as the sum exceeds the allowed difference, all that lies
  below the node is left out.

Where many fingerprints agree in a part, they fill several blocks.  The blocks'
top nodes are compared first, and only the pairs that can hold similar
fingerprints are searched.  Each search hands on no more links than connect its
fingerprints, so large groups of similar documents stay cheap.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.operators.relational import join_counted
from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder

SHINGLE = 4
SEED = 42
BITS = 64
MOST_DIFFERING = 4
# Nodes below one upper node, fingerprints in a block, and (query, fingerprint) pairs looked at together.
FANOUT = 8
BLOCK = 10_000
TOGETHER = 1 << 20

_BLOCK_SCHEMA = "block long, first_key long, last_key long, shared long, pattern long, fingerprints array<long>, ends array<int>"


def fingerprint(text: bytes) -> int:
    """The bits that are set in more than half of the hashes of the text's shingles, as a signed number."""
    words = text.lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(SHINGLE, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    shingles = zip((ends - lengths).tolist(), ends[width - 1 :].tolist())
    count, counts = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, count, TOGETHER):
        some = min(TOGETHER, count - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in itertools.islice(shingles, some)), "<u8", some)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > count, bitorder="little").view("<i8")[0])


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t) for t in texts], dtype="int64")


def gray_rank(bits: Column) -> Column:
    """The place of a 64-bit number in the order where neighbours differ in one bit, from the smallest long on."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(F.lit(-(1 << BITS - 1)))


def part_starts(most_differing: int) -> list[int]:
    """First bits of the parts; fingerprints that are similar enough agree in at least one."""
    return [round(i * BITS / (most_differing + 1)) for i in range(most_differing + 1)]


class GrayIndex:
    """Fingerprints in Gray order below nodes that hold the bits they share.

    ``levels`` go from the fingerprints up; each holds the pattern of every
    node and the bits for which it stands, without those of the nodes above.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.levels = []
        pattern, shared = fingerprints, np.full(len(fingerprints), ~np.uint64(0))
        while True:
            if len(pattern) == 1:
                self.levels.append((pattern, shared))
                return
            first = np.arange(0, len(pattern), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & shared, first)
            zeros = np.bitwise_and.reduceat(~pattern & shared, first)
            above = ones | zeros
            self.levels.append((pattern, shared & ~np.repeat(above, FANOUT)[: len(shared)]))
            pattern, shared = ones, above

    def search(self, queries: np.ndarray, first: np.ndarray, end: np.ndarray, most_differing: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, place) of every fingerprint from ``first`` to ``end`` of a query that is similar to it."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        differing = np.zeros(len(queries), np.int64)
        for height in range(len(self.levels) - 1, -1, -1):
            pattern, bits = self.levels[height]
            if height < len(self.levels) - 1:
                query, differing = np.repeat(query, FANOUT), np.repeat(differing, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            width = FANOUT**height
            inside = (node < len(pattern)) & (node * width < end[query]) & ((node + 1) * width > first[query])
            query, node, differing = query[inside], node[inside], differing[inside]
            differing = differing + np.bitwise_count((queries[query] ^ pattern[node]) & bits[node])
            near = differing <= most_differing
            query, node, differing = query[near], node[near], differing[near]
        return query, node


def _join(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``component`` (the smallest member's place for each place) after linking each ``a`` with its ``b``."""
    while True:
        low, high = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
        apart = low < high
        if not apart.any():
            return component
        a, b = a[apart], b[apart]
        np.minimum.at(component, high[apart], low[apart])
        while (component[component] != component).any():
            component = component[component]


def _links(index: np.ndarray, queries: np.ndarray, places: np.ndarray, first: np.ndarray, end: np.ndarray, most_differing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query's place, place in the index) of similar fingerprints, a bounded number of queries at a time."""
    tree = GrayIndex(index)
    work = np.cumsum(np.maximum(end - first, 0))
    start = 0
    while start < len(queries):
        done = work[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(work, done + TOGETHER, "right")))
        query, place = tree.search(queries[start:stop], first[start:stop], end[start:stop], most_differing)
        yield places[start:stop][query], place
        start = stop


def _spanning(fingerprints: np.ndarray, component: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(component != np.arange(len(component)))
    values = fingerprints.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[component[linked]])], ["a", "b"])


def _blocks(starts: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts sorted rows (part, rank) into blocks, with what a search needs to know of each."""
    sizes = np.diff([*starts, BITS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                part, rank = rows.column("part").to_numpy(), rows.column("rank").to_numpy().view(np.uint64) ^ np.uint64(1 << BITS - 1)
                turned = rank ^ (rank >> np.uint64(1))
                # The part's number and the first bits of the rank, which are equal where the part's bits are.
                key = (part.astype(np.int64) << 32) | (rank >> (BITS - sizes[part]).astype(np.uint64)).astype(np.int64)
                left = np.array(starts, np.uint64)[part]
                bits = (turned >> left) | (turned << (np.uint64(BITS) - left) % np.uint64(BITS))
                ones, zeros = np.bitwise_and.reduce(bits), np.bitwise_and.reduce(~bits)
                ends = np.searchsorted(key, key, "right").astype(np.int32)
                columns = [
                    pa.array([number], pa.int64()),
                    pa.array(key[:1]),
                    pa.array(key[-1:]),
                    pa.array(np.array([ones | zeros]).view(np.int64)),
                    pa.array(np.array([ones]).view(np.int64)),
                    pa.array([bits.view(np.int64)], pa.list_(pa.int64())),
                    pa.array([ends], pa.list_(pa.int32())),
                ]
                number += 1
                yield pa.RecordBatch.from_arrays(columns, ["block", "first_key", "last_key", "shared", "pattern", "fingerprints", "ends"])

    return run


def _lists(batch: pa.RecordBatch, *names: str) -> Iterator[list[np.ndarray]]:
    for row in range(batch.num_rows):
        yield [batch.column(name)[row].values.to_numpy() for name in names]


def _within(most_differing: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between fingerprints of one block that agree in its part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for signed, ends in _lists(batch, "fingerprints", "ends"):
                bits, places = signed.view(np.uint64), np.arange(len(signed))
                component = places.copy()
                for a, b in _links(bits, bits, places, places + 1, ends, most_differing):
                    component = _join(component, a, b)
                yield _spanning(bits, component)

    return run


def _between(most_differing: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the end of one block and the start of another, which agree in a part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, left_ends, right, right_ends in _lists(batch, "fingerprints", "ends", "others", "other_ends"):
                queries = left[left_ends == len(left)].view(np.uint64)
                index = right[: right_ends[0]].view(np.uint64)
                component = np.arange(len(index) + len(queries))
                whole = np.full(len(queries), len(index))
                for a, b in _links(index, queries, len(index) + np.arange(len(queries)), np.zeros_like(whole), whole, most_differing):
                    component = _join(component, a, b)
                yield _spanning(np.concatenate([index, queries]), component)

    return run


def similar_fingerprints(fingerprints: DataFrame, folder: str, most_differing: int = MOST_DIFFERING) -> DataFrame:
    """Links (a, b) that connect all distinct values of the column ``fingerprint`` with similar ones.

    Whoever can be reached over pairs that differ in at most
    ``most_differing`` bits can be reached over these links.
    """
    starts = part_starts(most_differing)
    value = F.col("fingerprint")
    turned = [F.shiftleft(value, s).bitwiseOR(F.shiftrightunsigned(value, BITS - s)) if s else value for s in starts]
    ranked = F.inline(F.array(*[F.struct(F.lit(part).alias("part"), gray_rank(t).alias("rank")) for part, t in enumerate(turned)]))
    ordered = fingerprints.select(ranked).repartitionByRange("part", "rank").sortWithinPartitions("part", "rank")
    blocks = write_and_reload(ordered.mapInArrow(_blocks(starts), _BLOCK_SCHEMA), f"{folder}/blocks")

    tops = blocks.select("block", "first_key", "last_key", "shared", "pattern")
    left, right = tops.alias("l"), tops.alias("r")
    differing = F.bit_count(F.expr("(l.pattern ^ r.pattern) & l.shared & r.shared"))
    near = left.join(right, (F.col("l.last_key") == F.col("r.first_key")) & (F.col("l.block") < F.col("r.block")) & (differing <= most_differing))
    pairs = near.select(F.col("l.block").alias("block"), F.col("r.block").alias("other"))
    others = blocks.select(F.col("block").alias("other"), F.col("fingerprints").alias("others"), F.col("ends").alias("other_ends"))
    both = pairs.join(blocks.select("block", "fingerprints", "ends"), "block").join(others, "other")
    links = "a long, b long"
    return blocks.select("fingerprints", "ends").mapInArrow(_within(most_differing), links).unionByName(both.drop("block", "other").mapInArrow(_between(most_differing), links))


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", most_differing: int = MOST_DIFFERING, folder: str | None = None) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest id that can be reached over fingerprints
    that differ in at most ``most_differing`` bits.  Texts without words, NULL
    ones too, have the fingerprint 0 and are linked like any other.  Rows
    without an id take part; they get the component_id of the rows they are
    linked with, if one of these has an id.
    """
    folder = folder or run_folder(docs.sparkSession, "fingerprint_groups")
    made = F.pandas_udf(_fingerprints, "long")(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    known = write_and_reload(docs.select(F.col(doc_id).alias("doc_id"), made.alias("fingerprint")), f"{folder}/fingerprints")
    distinct = write_and_reload(known.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")), f"{folder}/distinct")
    links = write_and_reload(similar_fingerprints(distinct, folder, most_differing), f"{folder}/links")
    components = connected_components(links, f"{folder}/components").withColumnRenamed("node", "fingerprint")
    placed = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = placed.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    named = write_and_reload(join_counted(placed, groups, "component", "members").select("fingerprint", "component_id", "rows"), f"{folder}/named")
    return join_counted(known, named, "fingerprint", "rows").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal digits, and its group of similar documents."""
    found = fingerprint_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
