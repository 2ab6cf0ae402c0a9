"""Scores texts with an interpolated n-gram model trained on the collection.

The probability of a word mixes its frequency after the word before it, its
frequency anywhere, and an even share for words never seen.  The weights of
the three depend on how often the word before it occurs; they are learned by
expectation-maximisation on documents kept out of the estimates.  The estimates
are then made anew from all training documents.

Every word and every pair of neighbours is counted.  Texts are cut into slices of
words once, and these are kept.  Each slice asks for the counts of its distinct words
and pairs: it sends them, sorted and packed, to the shards of the collection's count
table that hold them, and gets the counts back in the same order.  So no token is
shuffled by itself, and no task holds more than one slice or one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder

# The end of a text counts as a word that no text can hold.  It also stands before each text.
END = "\n"
BUCKETS = 40
ROUNDS = 10
# Text in a slice, and about how many words and pairs slices send to a shard.
SLICE_BYTES, SHARD_KEYS = 3 << 20, 1 << 20
# What documents are for: scored only, learning the weights, making the estimates.
SCORED, WEIGHING, FITTING = 0, 1, 2


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in portions of about ``size`` bytes of text, so that memory stays bounded."""
    for batch in batches:
        portion = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of lower-cased texts, each text followed by END.

    Gives the hashes of the distinct words, the number of each token's word
    among these, and each text's first token, with the number of tokens last.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    coded = words.flatten().dictionary_encode()
    names = np.append(np.array(coded.dictionary.to_pylist(), dtype=object), END)
    tokens, sizes = coded.indices.to_numpy(), pc.list_value_length(words).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    # A text without words is split into one empty word.
    tokens = np.insert(tokens, ends, len(names) - 1)
    starts = np.append(0, ends + np.arange(1, len(ends) + 1))
    real = names[tokens] != "" if "" in names else np.ones(len(tokens), dtype=bool)
    return hash_array(names, categorize=False).view(np.int64), tokens[real], np.append(0, np.cumsum(real))[starts]


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each token's word and the one before it, given the words' hashes."""
    words = words.view(np.uint64)
    return (words * np.uint64(0x9E3779B97F4A7C15) + np.roll(words, 1)).view(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers in little space, if many of them are small."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_buffer()
    count = int.from_bytes(data[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view(np.int64).ravel()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per slice: its documents, the hashes of its words, and its tokens as numbers of these."""
    for batch in _slices(batches, SLICE_BYTES):
        words, tokens, starts = split_words(batch.column("text"))
        part = np.repeat(batch.column("part").to_numpy(), np.diff(starts))
        whole = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in ("doc_id", "part")]
        packed = [pa.array([_pack(np.asarray(x, np.int64))], pa.binary()) for x in (starts, words, tokens)]
        uses = [pa.array([int((part == p).sum())], pa.int64()) for p in (WEIGHING, FITTING)]
        yield pa.RecordBatch.from_arrays([*whole, *packed, *uses], ["doc_id", "part", "starts", "words", "tokens", "held", "fit"])


class Slice:
    """The tokens of some documents, and the keys of their words and pairs in the count table."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.doc_id = row["doc_id"].values
        self.starts, self.words, self.tokens = (_unpack(row[c]) for c in ("starts", "words", "tokens"))
        self.doc = np.repeat(np.arange(len(self.doc_id)), np.diff(self.starts))
        self.part = row["part"].values.to_numpy()[self.doc]
        # Words have even keys, pairs odd ones.
        pairs, self.pair = np.unique(pair_hashes(self.words[self.tokens]) | 1, return_inverse=True)
        keys = np.concatenate([self.words & ~1, pairs]).view(np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def uses(self, part: int) -> np.ndarray:
        """How often documents of this part use each key."""
        chosen, words = self.part == part, len(self.words)
        uses = [np.bincount(self.tokens[chosen], minlength=words), np.bincount(self.pair[chosen], minlength=len(self.keys) - words)]
        return np.concatenate(uses)[self.order]

    def look_up(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each token's context, pair and word, given the counts of the keys."""
        found = np.empty_like(counts)
        found[self.order] = counts
        word = found[self.tokens]
        return np.roll(word, 1), found[len(self.words) + self.pair], word


def _rows(table: pa.RecordBatch | pa.Table) -> Iterator[dict[str, pa.Scalar]]:
    for i in range(table.num_rows):
        yield {name: table.column(name)[i] for name in table.column_names}


def _ask(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each slice's keys and their uses in it, by shard of the count table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in _rows(batch)):
            part = Slice(row)
            held, fit = part.uses(WEIGHING), part.uses(FITTING)
            shard = ((part.keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
            # Steps between sorted keys are smaller than the keys.
            keys = [_pack(np.diff(part.keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])]
            uses = [_pack(np.concatenate([held[a:b], fit[a:b]])) for a, b in zip(cuts, cuts[1:])]
            columns = [pa.array(shard[cuts[:-1]]), pa.array([row["slice"].as_py()] * len(keys), pa.int64()), pa.array(keys, pa.binary()), pa.array(uses, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "slice", "keys", "uses"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """For each slice, the uses of its keys in all slices; the first row also counts the shard's distinct words."""
    keys = [np.cumsum(_unpack(k).view(np.uint64), dtype=np.uint64) for k in asked.column("keys")]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    uses = [_unpack(u).reshape(2, -1) for u in asked.column("uses")]
    held, fit = (np.bincount(place, weights=np.concatenate([u[i] for u in uses]), minlength=len(distinct)).astype(np.int64) for i in (0, 1))
    is_word = distinct & np.uint64(1) == 0
    first = np.arange(asked.num_rows) == 0
    counts = [_pack(np.concatenate([held[at], fit[at]])) for at in np.split(place, ends)]
    words = [pa.array(first * int((is_word & (n > 0)).sum())) for n in (fit, fit + held)]
    return pa.table([asked.column("shard"), asked.column("slice"), pa.array(counts, pa.binary()), *words], ["shard", "slice", "counts", "fit_words", "words"])


def _with_counts(slices: pa.Table, answers: pa.Table) -> tuple[Slice, np.ndarray, np.ndarray]:
    """A slice with the uses of its keys in weighing and in fitting documents."""
    counts = [_unpack(c).reshape(2, -1) for c in answers.sort_by("shard").column("counts")]
    held, fit = np.concatenate(counts, axis=1)
    return Slice(next(_rows(slices))), held, fit


class Mixture:
    """Probabilities of words from the counts of the word before, of both together and of the word."""

    def __init__(self, total: int, distinct: int):
        self.total, self.distinct = max(total, 1), distinct
        self.weights = np.full((BUCKETS, 3), 1 / 3)

    def bucket(self, context_n: np.ndarray) -> np.ndarray:
        return np.minimum(np.floor(np.log2(context_n + 0.5)) + 1, BUCKETS - 1).astype(int)

    def shares(self, context_n: np.ndarray, pair_n: np.ndarray, word_n: np.ndarray) -> np.ndarray:
        """What each estimate adds to the probability: tokens x 3."""
        parts = [pair_n / np.maximum(context_n, 1), word_n / self.total, np.full(len(word_n), 1 / (self.distinct + 1))]
        return np.stack(parts, axis=1) * self.weights[self.bucket(context_n)]

    def score(self, context_n: np.ndarray, pair_n: np.ndarray, word_n: np.ndarray) -> np.ndarray:
        return np.log10(self.shares(context_n, pair_n, word_n).sum(axis=1))

    def base(self, word_n: np.ndarray) -> np.ndarray:
        return np.log10((word_n + 0.5) / (self.total + 0.5 * (self.distinct + 1)))


def _expected(model: Mixture) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """How many held-out tokens each estimate accounts for, per bucket."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BUCKETS, 3))
        for batch in batches:
            context_n = batch.context_n.to_numpy()
            shares = model.shares(context_n, batch.pair_n.to_numpy(), batch.word_n.to_numpy())
            np.add.at(total, model.bucket(context_n), shares * (batch.n.to_numpy() / shares.sum(axis=1))[:, None])
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel()})

    return run


def learn_weights(model: Mixture, tokens: DataFrame) -> np.ndarray:
    """The weights under which tokens with these counts (context_n, pair_n, word_n, n) are likeliest."""
    for _ in range(ROUNDS):
        cells = tokens.mapInPandas(_expected(model), "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toPandas()
        expected = np.full((BUCKETS, 3), 1e-3) + (cells.n.to_numpy().reshape(BUCKETS, 3) if len(cells) else 0)
        model.weights = expected / expected.sum(axis=1, keepdims=True)
    return model.weights


def held_out(doc_id: Column) -> Column:
    """True for a fifth of the ids; NULL ids are training documents."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 1, F.lit(False))


def _weighing_cells(slices: pa.Table, answers: pa.Table) -> pa.Table:
    """How many weighing tokens have the same three counts in fitting documents."""
    part, _, fit = _with_counts(slices, answers)
    counts = pd.DataFrame(dict(zip(("context_n", "pair_n", "word_n"), (n[part.part == WEIGHING] for n in part.look_up(fit)))))
    return pa.Table.from_pandas(counts.groupby(list(counts.columns)).size().reset_index(name="n"), preserve_index=False)


def _scores(model: Mixture) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One row of sums per document."""

    def run(slices: pa.Table, answers: pa.Table) -> pa.Table:
        part, held, fit = _with_counts(slices, answers)
        context_n, pair_n, word_n = part.look_up(held + fit)
        known, base, score = (np.bincount(part.doc, weights=x, minlength=len(part.doc_id)) for x in (word_n > 0, model.base(word_n), model.score(context_n, pair_n, word_n)))
        columns = [part.doc_id, pa.array(np.diff(part.starts)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None, frequent: tuple[int, int] | None = None) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Documents that ``held_out`` chooses are scored only, all others also train
    the model.  NULL and empty texts consist of their end alone.  Repeated
    rows train and are scored as often as they occur.  Words and pairs are
    told apart by 63-bit hashes.  ``frequent`` has no effect and is accepted for
    earlier callers: it bounded a table of frequent words that tasks no longer hold.
    """
    folder = folder or run_folder(docs.sparkSession, "score_texts")
    whole = F.coalesce(F.col(text), F.lit(""))
    # A tenth of the training documents is kept from the estimates to learn the weights.
    weighing = F.pmod(F.xxhash64(F.col(doc_id), F.xxhash64(whole)), F.lit(10)) == 0
    part = F.when(held_out(F.col(doc_id)), SCORED).when(weighing, WEIGHING).otherwise(FITTING)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), part.alias("part"), whole.alias("text"))
    ids = keyed.schema["doc_id"].dataType.simpleString()
    slices = keyed.mapInArrow(_cut, f"doc_id array<{ids}>, part array<int>, starts binary, words binary, tokens binary, held long, fit long")
    slices = write_and_reload(slices.withColumn("slice", F.monotonically_increasing_id()), f"{folder}/slices")
    held, fit = slices.selectExpr("coalesce(sum(held), 0)", "coalesce(sum(fit), 0)").first()

    asked = slices.mapInArrow(_ask(1 + (held + fit) // SHARD_KEYS), "shard long, slice long, keys binary, uses binary")
    answers = asked.groupBy("shard").applyInArrow(_answer, "shard long, slice long, counts binary, fit_words long, words long")
    answers = write_and_reload(answers, f"{folder}/counts")
    fit_words, words = answers.selectExpr("coalesce(sum(fit_words), 0)", "coalesce(sum(words), 0)").first()

    def each_slice(of: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return of.groupBy("slice").cogroup(answers.select("slice", "shard", "counts").groupBy("slice")).applyInArrow(run, schema)

    cells = each_slice(slices, _weighing_cells, "context_n long, pair_n long, word_n long, n long")
    cells = cells.groupBy("context_n", "pair_n", "word_n").agg(F.sum("n").alias("n"))
    model = Mixture(held + fit, words)
    model.weights = learn_weights(Mixture(fit, fit_words), write_and_reload(cells, f"{folder}/held"))
    scored = each_slice(slices, _scores(model), f"doc_id {ids}, n_tokens long, n_known long, base_score double, score double")
    train_tokens = F.lit(held + fit).cast("long").alias("train_tokens")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model trained on four fifths of them."""
    return score_texts(read_table(spark, data_dir, "documents"))
