"""Near-duplicate documents by fast similarity sketching.

A document is the set of its five-word shingles.  Its sketch has a fixed
number of coordinates: in each round every shingle is thrown into one bin with
a hashed value, and a bin keeps the smallest value of the first round that
reached it.  Later rounds aim at each bin in turn, so every coordinate is
filled, and equal coordinates estimate the sets' similarity with the usual
concentration bounds.

Coordinates are combined into bands; documents that share a band are
candidates, and links are confirmed on the full shingle sets.  To avoid all
pairs of a group, equal sets are first made one class, each class of a band
is compared with the band's first class only, and the confirmed links are
joined into components.  Pairs that are still in different components are
then compared by their sketches, in blocks of bounded size, and the similar
ones are confirmed there, so no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.components import connected_components
from lectern.llm.words import ascii_lower, free_name, spaced_words
from lectern.operators.relational import small_side
from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder

SHINGLE = 5
SIMILAR_PERCENT = 85
COORDINATES = 240
# How many of the pairs that are just similar enough may be missed.
MISSED = 1e-8
# Most classes of one band whose sketches are compared in one task.
BLOCK = 1024

_SKETCH_SCHEMA = "doc_id {id}, text_hash long, n_shingles long, class binary, bands array<long>, sketch binary"


def band_rows(percent: int) -> int:
    """Coordinates per band: the most with which sets that are ``percent`` % alike still share a band."""
    fitting = [n for n in range(1, COORDINATES + 1) if COORDINATES % n == 0 and (1 - (percent / 100) ** n) ** (COORDINATES // n) <= MISSED]
    return max(fitting, default=1)


def least_agreeing(percent: int) -> int:
    """The number of coordinates in which the sketches of sets that are ``percent`` % alike agree at least."""
    p, below = percent / 100, 0.0
    for n in range(COORDINATES):
        below += math.comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if below > MISSED / 10:
            return n
    return COORDINATES


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of hashed words; one for a shorter text."""
    width = min(SHINGLE, len(words))
    if not width:
        return words
    key = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - width + 1 + i])
    return np.unique(key)


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """``size`` coordinates of a set that isn't empty."""
    filled = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    step = max(1, int(size * (np.log(size) + 3)) // len(shingles))
    first = 0
    while first < 2 * size:
        rounds = np.arange(first, min(first + step, 2 * size), dtype=np.uint64)[:, None]
        h = _mix(shingles[None, :] + _mix(rounds + np.uint64(1)))
        bins = ((h >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        bins = np.where(rounds < size, bins, rounds % np.uint64(size)).astype(np.int64)
        np.minimum.at(filled, bins.ravel(), ((rounds << np.uint64(32)) | (h & np.uint64(0xFFFFFFFF))).ravel())
        if filled.max() < np.iinfo(np.uint64).max:
            break
        first += step
    return filled


def _word_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    column = batch.column("words")
    values, ends = column.values.to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
    for start, end in zip(ends[:-1], ends[1:]):
        yield shingle_set(values[start:end])


def _sketch_batches(rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                sizes, classes, bands, sketches = [], [], [], []
                for s in _word_sets(batch):
                    sizes.append(len(s))
                    if not len(s):
                        classes.append(None), bands.append(None), sketches.append(None)
                        continue
                    # Two sums over well-mixed members name the set in 128 bits.
                    classes.append(np.array([_mix(s).sum(), _mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()], dtype=">u8").tobytes())
                    filled = sketch(s)
                    band = np.arange(COORDINATES // rows, dtype=np.uint64)
                    for row in filled.reshape(-1, rows).T:
                        band = _mix(band * np.uint64(0x9E3779B97F4A7C15) + row)
                    bands.append(band.view(np.int64))
                    sketches.append(_mix(filled).astype(np.uint8).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    ["doc_id", "text_hash", "n_shingles", "class", "bands", "sketch"],
                )

    return run


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            sets = pa.array([np.sort(s.view(np.int64)) for s in _word_sets(batch)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("class"), sets], ["class", "shingles"])


def _hashed_words(text):
    return F.transform(spaced_words(ascii_lower(text)), lambda w: F.xxhash64(w))


def sketches(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """Per row its id, text hash, set size, class (equal for equal sets), bands and sketch."""
    words = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), _hashed_words(F.col(text)).alias("words"))
    return words.mapInArrow(_sketch_batches(band_rows(percent)), _SKETCH_SCHEMA.format(id=docs.schema[doc_id].dataType.simpleString()))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full shingle sets are similar."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= (F.size("sa") + F.size("sb") - both) * percent).select("a", "b")


def _links_in_block(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Confirmed links between the components that meet in one block of a band.

    A pair is looked at only in the first band that it shares, if neither is
    that band's first class, and only while its components are apart, so at
    most one link fewer than there are components comes out.
    """
    agreeing = least_agreeing(percent)

    def run(block: pd.DataFrame) -> pd.DataFrame:
        names, sets, home = block["class"].to_numpy(), block.shingles.to_numpy(), block.home.to_numpy()
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        component = pd.factorize(block.component)[0]
        rows = np.frombuffer(b"".join(block.sketch), np.uint8).reshape(-1, COORDINATES)
        bands = np.stack(block.bands.to_numpy())
        bucket, row, col = block.bucket.iloc[0], block.row.iloc[0], block.col.iloc[0]
        lead = names == block.leader.iloc[0]
        found = []
        for i in np.flatnonzero((home == row) & ~lead):
            open_ = (component != component[i]) & ~lead & (home == col)
            if row == col:
                open_[: i + 1] = False
            near = np.flatnonzero(open_ & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent))
            near = near[(rows[near] == rows[i]).sum(axis=1) >= agreeing]
            near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == bucket]
            for j in near:
                if component[j] == component[i]:
                    continue
                few, many = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
                both = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
                if both * 100 >= (sizes[i] + sizes[j] - both) * percent:
                    found.append((names[i], names[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"])

    return run


def _remaining_links(members: DataFrame, components: DataFrame, sketched: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within a band that the comparison with its first class left out."""
    labelled = members.where("n > 2").join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
    placed = labelled.join(mixed, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    placed = placed.withColumn("home", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    # A member goes to each pair of blocks that its own block is part of.
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least("home", k).alias("row"), F.greatest("home", k).alias("col")))
    dealt = placed.select("bucket", "leader", "class", "component", "home", F.inline(cells)).join(sketched, "class").join(sets, "class")
    return dealt.groupBy("bucket", "row", "col").applyInPandas(_links_in_block(percent), "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: doc_id, text_hash, n_shingles, component_id and group.

    ``component_id`` is the smallest id that can be reached over links of
    documents that are ``percent`` % alike or more, ``group`` names the component itself.  NULL and empty
    texts are linked with nothing and have no group.  Rows without an id take
    part; they get a component_id if a linked row has one.
    """
    folder = folder or run_folder(docs.sparkSession, "near_duplicates")
    known = write_and_reload(sketches(docs, doc_id, text, percent), f"{folder}/sketches")
    filled = known.where(F.col("class").isNotNull())
    classes = write_and_reload(
        filled.groupBy("class").agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("sample"), F.count("*").alias("rows")), f"{folder}/classes"
    )
    one_each = filled.join(classes.select("class", "sample"), "class").where(F.struct("doc_id", "text_hash").eqNullSafe(F.col("sample"))).select("class", "bands", "sketch")
    dealt = one_each.select("class", F.explode("bands").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.min("class").alias("leader"), F.max("class").alias("last"), F.count("*").alias("n")).where("leader <> last").drop("last")
    members = write_and_reload(dealt.join(shared, "bucket"), f"{folder}/members")

    needed = members.select("class").distinct().join(classes, "class").select("class", "sample.*")
    sampled = docs.select(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("hash"), F.col(text).alias("content"))
    chosen = sampled.join(small_side(needed), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    words = chosen.select("class", _hashed_words(F.col("content")).alias("words"))
    sets = write_and_reload(words.mapInArrow(_set_batches, "class binary, shingles array<long>").dropDuplicates(["class"]), f"{folder}/sets")

    first = members.where("class <> leader").select(F.col("leader").alias("a"), F.col("class").alias("b")).distinct()
    links = write_and_reload(_confirm(first, sets, percent), f"{folder}/links-first")
    components = connected_components(links, f"{folder}/components-first")
    more = write_and_reload(_remaining_links(members, components, one_each, sets, percent), f"{folder}/links-more")
    if not more.isEmpty():
        joined = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
        components = connected_components(joined.unionByName(more), f"{folder}/components")

    linked = components.withColumnRenamed("node", "class").join(classes.select("class", "first_id"), "class")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("class", "component", "component_id")
    every = classes.select("class", "first_id").join(named, "class", "left")
    every = every.select("class", F.coalesce("component", "class").alias("group"), F.coalesce("component_id", "first_id").alias("component_id"))
    return known.select("doc_id", "text_hash", "n_shingles", "class").join(every, "class", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns stay.

    The document with the smallest id stays; documents without words all
    stay.  Of rows that repeat an id, and of groups without ids, one row stays.
    """
    folder = run_folder(docs.sparkSession, "drop_near_duplicates")
    found = near_duplicates(docs, doc_id, text, folder, percent).where(F.col("group").isNotNull())
    keys = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept"))
    ranked = found.join(keys, "group").withColumn("stays", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash").eqNullSafe(F.col("kept")))
    per_key = ranked.groupBy("doc_id", "text_hash").agg(F.max("stays").alias("stays"), F.count("*").alias("rows"))
    flagged = write_and_reload(per_key.where("not stays or rows > 1"), f"{folder}/flagged")
    key, text_hash = free_name(docs, "found_id"), free_name(docs, "found_hash")
    flagged = flagged.withColumnsRenamed({"doc_id": key, "text_hash": text_hash})
    on = docs[doc_id].eqNullSafe(flagged[key]) & (F.xxhash64(docs[text]) == flagged[text_hash])
    repeated = docs.join(flagged.where("stays"), on, "left_semi").dropDuplicates([doc_id, text])
    return docs.join(flagged, on, "left_anti").unionByName(repeated)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), percent=SIMILAR_PERCENT)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
