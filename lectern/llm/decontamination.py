"""Finds benchmark passages in a text collection by a prefix-filtered join.

An item is contained in a document where ``window`` of its words in a row (or
all of them, if it has fewer) stand there consecutively.  The words of each such
window are ordered by how rare they are in the documents; as the whole window has to
occur, its rarest word has to, so a prefix of one word is enough to join on.
Around each joined word the equal words to both sides are counted, which is
the exact check.

Documents are only ever joined by their few words that are some window's
rarest; a fixed-size bitmap holds those words back from the rest before any
row is made of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import alphanumeric_words, free_name, let
from lectern.operators.relational import small_side
from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder

WINDOW = 13
# A document is contaminated when at least this share of its words is hit.
CONTAMINATED_PERCENT = 5
# Size of the word bitmap in 64-bit numbers; more words only let more through.
BITMAP_LONGS = 1 << 14


def _bit(word: Column) -> tuple[Column, Column]:
    h = F.xxhash64(word)
    return F.shiftright(h, 6).bitwiseAND(F.lit(BITMAP_LONGS - 1)).cast("int"), h.bitwiseAND(F.lit(63)).cast("int")


def word_bitmap(words: DataFrame) -> Column:
    """A constant array of bits in which each word of the one-column table is marked."""
    place, bit = _bit(F.col(words.columns[0]))
    marked = words.select(place.alias("place"), F.expr("1L").alias("one"), bit.alias("bit"))
    rows = marked.groupBy("place").agg(F.bit_or(F.call_function("shiftleft", F.col("one"), F.col("bit"))).alias("bits")).collect()
    longs = [0] * BITMAP_LONGS  # at most one row for each of these
    for row in rows:
        longs[row["place"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, longs))), ",").cast("array<bigint>")


def may_hold(bitmap: Column, word: Column) -> Column:
    place, bit = _bit(word)
    return F.getbit(F.get(bitmap, place), bit) == 1


def item_words(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, words) of every item that has words; repeated items count once."""
    words = items.select(F.col(item_id).alias("item"), alphanumeric_words(F.col(text)).alias("words"))
    return words.where(F.size("words") > 0).distinct()


def rarest_words(items: DataFrame, document_words: DataFrame, window: int) -> DataFrame:
    """The join entries: for each window its rarest word, with the words around it.

    ``document_words`` has a column ``words``.  Rows have the columns token,
    item, need (words in a row that count as a hit), left (the words before,
    nearest first) and right.
    """
    vocabulary = items.select(F.explode("words").alias("word")).distinct()
    known = word_bitmap(vocabulary)
    seen = document_words.select(F.explode(F.filter(F.array_distinct("words"), lambda w: may_hold(known, w))).alias("word")).groupBy("word").count()
    ranked = (
        items.select("item", "words", F.posexplode("words").alias("at", "word"))
        .join(seen, "word", "left")
        .groupBy("item", "words")
        .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"), "word"))).alias("ranked"))
    )
    need = F.least(F.size("words"), F.lit(window))
    by_rarity = F.transform("ranked", lambda r: F.struct(r["count"].alias("count"), r["word"].alias("word"), r["at"].alias("at")))
    chosen = let(by_rarity, lambda r: F.transform(F.sequence(F.lit(1), F.size(r) - F.least(F.size(r), F.lit(window)) + 1), lambda s: F.array_min(F.slice(r, s, window))["at"]))
    anchors = ranked.select("item", "words", need.alias("need"), F.explode(F.array_distinct(chosen)).alias("at"))
    left, right = around(F.col("words"), F.col("at"), window)
    return anchors.select(F.get("words", F.col("at")).alias("token"), "item", "need", left.alias("item_left"), right.alias("item_right"))


def around(words: Column, at: Column, window: int) -> tuple[Column, Column]:
    """Up to ``window - 1`` words before position ``at``, nearest first, and after it."""
    before = F.greatest(at - (window - 1), F.lit(0))
    return F.reverse(F.slice(words, before + 1, at - before)), F.slice(words, at + 2, F.lit(window - 1))


def _common_prefix(a: Column, b: Column) -> Column:
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1)


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW, folder: str | None = None) -> DataFrame:
    """One row per document: its words, those inside contained windows, and the items.

    Columns: doc_id, text_hash, n_words, n_hit, items (sorted distinct ids) and
    copies (how many rows had this id and text).  NULL and empty texts have no
    words and no hits; items without words are never contained.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), alphanumeric_words(F.col(text)).alias("words"))
    folder = folder or run_folder(spark, "contained_items")
    entries = write_and_reload(rarest_words(item_words(items, item_id, item_text), keyed, window), f"{folder}/entries")
    chosen = word_bitmap(entries.select("token").distinct())

    def hits(words: Column) -> Column:
        placed = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("token"), i.alias("at"))), lambda h: may_hold(chosen, h["token"]))

        def hit(h: Column) -> Column:
            left, right = around(words, h["at"], window)
            return F.struct(h["token"].alias("token"), h["at"].alias("at"), left.alias("left"), right.alias("right"))

        # One more element without a word stands for the document itself.
        own = F.transform(F.array(F.lit(-1)), lambda i: F.struct(F.lit(None).cast("string").alias("token"), i.alias("at"), F.slice(words, 1, 0).alias("left"), F.slice(words, 1, 0).alias("right")))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.concat(own, F.transform(placed, hit)).alias("hits"))

    scanned = keyed.select("doc_id", "text_hash", let(F.col("words"), hits).alias("s")).select("doc_id", "text_hash", "s.n_words", F.explode("s.hits").alias("hit"))
    joined = scanned.select("doc_id", "text_hash", "n_words", "hit.*").join(small_side(entries), "token", "left")
    before, after = _common_prefix(F.col("left"), F.col("item_left")), _common_prefix(F.col("right"), F.col("item_right"))
    span = joined.select("doc_id", "text_hash", "n_words", "at", "item", "need", before.alias("before"), after.alias("after"))
    found = F.col("before") + F.col("after") + 1 >= F.col("need")
    grouped = span.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(F.col("at") == -1).alias("copies"),
        F.sort_array(F.collect_set(F.when(found, F.struct((F.col("at") - F.col("before")).cast("long").alias("from"), (F.col("at") + F.col("after")).cast("long").alias("to"))))).alias("spans"),
        F.sort_array(F.collect_set(F.when(found, F.col("item")))).alias("items"),
    )
    start = F.struct(F.lit(-1).cast("long").alias("to"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "spans",
        start,
        lambda a, s: F.struct(F.greatest(a["to"], s["to"]).alias("to"), (a["n"] + F.greatest(F.lit(0).cast("long"), s["to"] - F.greatest(s["from"] - 1, a["to"]))).alias("n")),
        lambda a: a["n"],
    )
    return grouped.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), "items", "copies")


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * CONTAMINATED_PERCENT)


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that benchmark items take up too much of; all columns stay."""
    found = contained_items(docs, items, doc_id, text).where(is_contaminated())
    key, text_hash = free_name(docs, "found_id"), free_name(docs, "found_hash")
    found = found.select(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash))
    return docs.join(found, docs[doc_id].eqNullSafe(found[key]) & (F.xxhash64(docs[text]) == found[text_hash]), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them it is."""
    found = contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    each = found.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return each.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
