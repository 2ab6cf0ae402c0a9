"""Vector compression: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are learned by k-means over all vectors, with metric trees in
place of distances from every part to every entry.  For each block of vectors
and each part position one tree of balls is built from the middle out: about
the square root of the number of points become anchors, each owning the points
nearest to it; anchors are then merged upwards, two at a time, and large ones
are divided further down.  Every ball caches the number and the sum of its
points.  The trees are written once and serve all rounds.

A round walks down each tree with a list of candidate entries.  A ball inherits
the list of the ball above and strikes out entries that can't be nearest to any
of its points.  Once a single entry is left it owns the whole ball, whose cached
sum and count are added to it without looking at a point.  All values are
integers and an entry is struck out only when a nearer one is certain, so the
result equals that of comparing every part with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from lectern.llm.words import free_name
from lectern.operators.relational import join_counted
from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Largest component, which keeps squared distances exact.
LARGEST = 8192.0
BLOCK = 4096
# Balls with no more points than this aren't divided further.
LEAF = 128

_TREES = {name: IntegerType() for name in ("points", "members", "balls", "first", "last", "next")} | {"radius": DoubleType(), "total": LongType()}


def usable(vector: Column) -> Column:
    """True for vectors without missing or non-finite components."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=-1, dtype=np.float64))


def anchor_groups(points: np.ndarray, wanted: int) -> list[np.ndarray]:
    """The points (their numbers) of each of up to ``wanted`` anchors; each point is nearest to its own.

    A new anchor is the point farthest from its owner.  It can only take
    points that are farther from their owner than half the way between the
    two anchors, so the others aren't looked at.
    """
    chosen = points[:1]
    owner, distance = np.zeros(len(points), np.int64), _distances(points, points[0])
    while len(chosen) < wanted and distance.max() > 0:
        new = points[distance.argmax()]
        near = np.flatnonzero(distance * 2 > _distances(chosen, new)[owner])
        to_new = _distances(points[near], new)
        taken = to_new < distance[near]
        owner[near[taken]], distance[near[taken]] = len(chosen), to_new[taken]
        chosen = np.vstack([chosen, new])
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.cumsum(np.bincount(owner, minlength=len(chosen)))[:-1])


def grow(points: np.ndarray, members: np.ndarray):
    """A tree over ``members``: their numbers if they are few or all equal, else a pair of trees."""
    groups = anchor_groups(points[members], round(len(members) ** 0.5)) if len(members) > LEAF else [members]
    if len(groups) == 1:
        return members
    size = 2 * len(groups) - 1
    trees = [grow(points, members[g]) for g in groups]
    counts, centres, radii = np.zeros(size), np.zeros((size, points.shape[1])), np.zeros(size)
    spread = np.full((size, size), np.inf)
    live = np.zeros(size, bool)
    for ball in range(size):
        if ball < len(groups):
            mine = points[members[groups[ball]]]
            counts[ball], centres[ball] = len(mine), mine.mean(axis=0)
            radii[ball] = _distances(mine, centres[ball]).max()
        else:  # join the two balls whose common ball is smallest
            a, b = np.unravel_index(spread[:ball, :ball].argmin(), (ball, ball))
            trees.append((trees[a], trees[b]))
            counts[ball] = counts[a] + counts[b]
            centres[ball] = (centres[a] * counts[a] + centres[b] * counts[b]) / counts[ball]
            radii[ball] = max(_distances(centres[a], centres[ball]) + radii[a], _distances(centres[b], centres[ball]) + radii[b])
            live[[a, b]] = False
            spread[[a, b]] = spread[:, [a, b]] = np.inf
        others = np.flatnonzero(live)
        spread[ball, others] = _distances(centres[others], centres[ball]) + radii[ball] + radii[others]
        live[ball] = True
    return trees[-1]


class Balls:
    """A tree's balls, each before those below it.

    Ball ``i`` holds the points ``members[first[i]:last[i]]``.  The balls below
    it are those before ``next[i]``; the first one is ``i + 1``.
    """

    def __init__(self, points: np.ndarray):
        self.members, self.first, self.last, self.next = [], [], [], []
        self._add(grow(points, np.arange(len(points))), 0)
        self.members = np.concatenate(self.members)
        ordered = points[self.members]
        sums = np.vstack([np.zeros_like(ordered[:1]), np.cumsum(ordered, axis=0)])
        self.total = sums[self.last] - sums[self.first]
        self.radius = [_distances(ordered[a:b], t / (b - a)).max() for a, b, t in zip(self.first, self.last, self.total)]

    def _add(self, tree, start: int) -> int:
        ball = len(self.first)
        self.first.append(start), self.last.append(start), self.next.append(ball)
        if isinstance(tree, tuple):
            self.last[ball] = self._add(tree[1], self._add(tree[0], start))
        else:
            self.members.append(tree)
            self.last[ball] = start + len(tree)
        self.next[ball] = len(self.first)
        return self.last[ball]


def owners(points: np.ndarray, trees: dict[str, np.ndarray], entries: np.ndarray) -> Iterator[tuple[int, int, int | np.ndarray, np.ndarray]]:
    """(first, last, nearest entry, sum) of whole balls, and of the points of leaves that several entries share.

    Ties go to the entry with the lower number.
    """
    # Of equal entries only the first can win.
    candidates = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    largest = max(np.abs(entries).max(), np.abs(points).max())
    waiting = [(0, candidates)]
    while waiting:
        ball, candidates = waiting.pop()
        first, last = trees["first"][ball], trees["last"][ball]
        to_centre = ((trees["total"][ball] / (last - first) - entries[candidates]) ** 2).sum(axis=1)
        best = to_centre.argmin()
        # An entry is out when the best one is nearer to every point of the ball, with room for rounding.
        reach = trees["radius"][ball] * (1 + 1e-9) + largest * 1e-9
        apart = _distances(entries[candidates], entries[candidates[best]])
        candidates = candidates[to_centre * (1 - 1e-9) - to_centre[best] <= 2 * reach * apart]
        if len(candidates) == 1:
            yield first, last, candidates[0], trees["total"][ball]
        elif trees["next"][ball] == ball + 1:
            mine = points[trees["members"][first:last]]
            nearest = candidates[((mine[:, None] - entries[candidates]) ** 2).sum(axis=2).argmin(axis=1)]
            yield first, last, nearest, mine
        else:
            waiting += [(ball + 1, candidates), (trees["next"][ball + 1], candidates)]


def _plant(columns: int, size: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per block of vectors: its other columns as lists, its points and its trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(at, BLOCK)
                values = rows.column(columns).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                if np.abs(values).max() > LARGEST:
                    raise ValueError(f"a vector has a component beyond {LARGEST}")
                points = np.floor(values * SCALE).astype(np.int64).reshape(-1, parts, size // parts)
                trees = [Balls(points[:, part]) for part in range(parts)]
                made = {"points": points.ravel(), "balls": [len(t.first) for t in trees]}
                made |= {name: np.concatenate([np.ravel(getattr(t, name)) for t in trees]) for name in _TREES if name not in made}
                kept = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), pa.concat_arrays([c])) for c in rows.columns[:columns]]
                arrays = kept + [pa.array([np.asarray(made[name])], pa.list_(to_arrow_type(kind))) for name, kind in _TREES.items()]
                yield pa.RecordBatch.from_arrays(arrays, [f"c{i}" for i in range(columns)] + list(_TREES))

    return run


def _blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray, list[dict[str, np.ndarray]]]]:
    """Row number, points by part, and each part's trees."""
    for row in range(batch.num_rows):
        stored = {name: batch.column(name)[row].values.to_numpy() for name in _TREES}
        count = len(stored["members"]) // parts
        points = stored["points"].astype(np.int64).reshape(count, parts, -1)
        ends = np.cumsum(stored["balls"])
        trees = []
        for part, (a, b) in enumerate(zip(ends - stored["balls"], ends)):
            tree = {name: stored[name][a:b] for name in ("first", "last", "next", "radius")}
            tree["members"] = stored["members"][part * count : (part + 1) * count]
            tree["total"] = stored["total"].reshape(-1, points.shape[2])[a:b]
            trees.append(tree)
        yield row, points, trees


def _sum_up(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of the points that each entry owns, over all blocks of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for _, points, trees in _blocks(batch, len(codebooks)):
                for part, tree in enumerate(trees):
                    for first, last, entry, total in owners(points[:, part], tree, codebooks[part]):
                        np.add.at(sums[part], entry, total)
                        np.add.at(counts[part], entry, 1 if np.ndim(entry) else last - first)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return run


def _encode(codebooks: np.ndarray, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, points, trees in _blocks(batch, len(codebooks)):
                codes = np.zeros(points.shape[:2], np.uint8)
                for part, tree in enumerate(trees):
                    for first, last, entry, _ in owners(points[:, part], tree, codebooks[part]):
                        codes[tree["members"][first:last], part] = entry
                errors = ((points - codebooks[np.arange(len(codebooks)), codes]) ** 2).sum(axis=(1, 2))
                kept = [batch.column(f"c{i}")[row].values for i in range(len(columns) - 2)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], columns)

    return run


def compress_vectors(df: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, folder: str | None = None) -> tuple[DataFrame, np.ndarray]:
    """``df`` with ``code`` and ``error`` in place of the vector, and the codebooks (part, entry, position).

    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance between a vector and what its code stands for.  Both columns get
    other names if ``df`` has such columns.  Left out are rows whose vector is
    NULL, holds NULL or non-finite components, or has another length than that
    of the first key.  The codebooks start from the vectors of the smallest
    keys; with fewer than ``entries`` vectors they are shorter.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    folder = folder or run_folder(df.sparkSession, "compress_vectors")
    others = [c for c in df.columns if c != vector]
    good = df.where(usable(F.col(vector)))
    first = good.select(F.col(vector).alias("v"), F.col(key).alias("k")).orderBy(F.col("k").asc_nulls_last(), "v").limit(1).first()
    code, error = free_name(df, "code"), free_name(df, "error")
    if first is None:
        return good.select(*others, F.lit("").alias(code), F.lit(0).cast("long").alias(error)), np.zeros((parts, 0, 0), np.int64)
    size = len(first.v)
    if size == 0 or size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    good = good.where(F.size(vector) == size)
    start = [r.v for r in good.select(F.col(vector).alias("v"), F.col(key).alias("k")).orderBy(F.col("k").asc_nulls_last(), "v").limit(entries).collect()]
    codebooks = np.floor(np.array(start, np.float64) * SCALE).astype(np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)

    kinds = [df.schema[c].dataType for c in others]
    stored = StructType([StructField(f"c{i}", ArrayType(kind)) for i, kind in enumerate(kinds)])
    for name, kind in _TREES.items():
        stored.add(name, ArrayType(kind))
    trees = write_and_reload(good.select(*others, vector).mapInArrow(_plant(len(others), size, parts), stored), f"{folder}/trees")
    for _ in range(rounds):
        owned = trees.select(*_TREES).mapInArrow(_sum_up(codebooks), "part long, entry long, n long, total array<long>")
        sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(size // parts)]
        codebooks = codebooks.copy()
        for row in owned.groupBy("part", "entry").agg(F.sum("n").alias("n"), *sums).collect():
            codebooks[row.part, row.entry] = np.array(row[3:], np.int64) // row.n
    result = StructType([*[StructField(c, kind) for c, kind in zip(others, kinds)], StructField(code, StringType()), StructField(error, LongType())])
    return trees.mapInArrow(_encode(codebooks, result.names), result), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's code and error, the error of all with its label, and a checksum of the codebooks."""
    folder = run_folder(spark, "embedding_codes")
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    made, codebooks = compress_vectors(rows, "vec_id", "embedding", folder=folder)
    coded = write_and_reload(made, f"{folder}/codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_counted(coded, by_label, "label", "rows").select("vec_id", "code", "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))
