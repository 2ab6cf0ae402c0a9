"""Full-text search over subtitles, answered from a stored inverted index.

The index holds, for every word, the chapters that use it.  Its entries are
ranged over files by word and chapter: a rare word is in one file, a
frequent one is spread over several.  A search joins the words of all its
queries with these entries and never reads the subtitles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.text import explode_present, lower_words
from lectern.operators.relational import small_side, top_k_per_group
from lectern.plans.subtitles import SQL_WORD_PATTERN
from lectern.sources.tables import read_table, write_and_reload, write_table
from lectern.workspace import run_folder

RESULTS_PER_QUERY = 10
# BM25: how soon further uses of a word stop counting, and how much long documents are discounted.
SATURATION, LENGTH_DISCOUNT = 1.2, 0.75


def build_index(lines: DataFrame, folder: str, document: str = "chapter_id", text: str = "text") -> str:
    """Write the search index of ``lines`` to the new folder ``folder``.

    All lines with one ``document`` id form a document.  ``entries`` has one
    row per word and document with the uses and the document's length,
    ``words`` the number of documents per word, and ``totals`` the number of
    documents and their mean length.  Documents without words aren't indexed.
    """
    words = lines.select(F.col(document).alias("document"), explode_present(lower_words(F.col(text))).alias("word"))
    uses = words.where("word is not null").groupBy("word", "document").agg(F.count("*").alias("uses"))
    uses = write_and_reload(uses, f"{folder}/uses")
    lengths = write_and_reload(uses.groupBy("document").agg(F.sum("uses").alias("length")), f"{folder}/lengths")
    entries = uses.join(lengths, "document").select("word", "document", "uses", "length")
    write_table(entries.repartitionByRange("word", "document").sortWithinPartitions("word", "document"), f"{folder}/entries")
    write_table(uses.groupBy("word").agg(F.count("*").alias("documents")), f"{folder}/words")
    write_table(lengths.agg(F.count("*").alias("documents"), F.avg("length").alias("mean_length")), f"{folder}/totals")
    return folder


def search(queries: DataFrame, folder: str, query: str, text: str, k: int = RESULTS_PER_QUERY) -> DataFrame:
    """The ``k`` best documents for every row of ``queries``, by BM25.

    Returns the ``query`` id, rank, document and score.  A word repeated in a
    query counts once.  Scores are compared to six decimals, ties go to the
    lower document id.  Queries whose words no document holds have no rows.
    """
    spark = queries.sparkSession
    totals = spark.read.parquet(f"{folder}/totals").first()
    asked = queries.select(F.col(query).alias("query"), explode_present(F.array_distinct(lower_words(F.col(text)))).alias("word"))
    asked = asked.where("word is not null").join(spark.read.parquet(f"{folder}/words"), "word")
    rarity = F.log1p((totals.documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    asked = asked.select("query", "word", rarity.alias("rarity"))
    long_for = SATURATION * (1 - LENGTH_DISCOUNT + LENGTH_DISCOUNT * F.col("length") / F.lit(totals.mean_length))
    part = F.col("rarity") * (SATURATION + 1) * F.col("uses") / (F.col("uses") + long_for)
    # The queries' words are the side that may be copied, so the entries of frequent words stay in place.
    scores = spark.read.parquet(f"{folder}/entries").join(small_side(asked), "word").groupBy("query", "document").agg(F.sum(part).alias("score"))
    best = top_k_per_group(scores, ["query"], [F.desc(F.round("score", 6)), F.asc("document")], k)
    return best.select(F.col("query").alias(query), F.col("rank").cast("int"), "document", "score")


def subtitle_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the subtitles by chapter and find the chapters that match each course title."""
    index = build_index(read_table(spark, data_dir, "subtitle_lines"), run_folder(spark, "subtitle_search"))
    return search(read_table(spark, data_dir, "courses"), index, "course_id", "title").withColumnRenamed("document", "chapter_id")


SUBTITLE_SEARCH_SQL = f"""
WITH w AS (SELECT chapter_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '{SQL_WORD_PATTERN}')) AS word FROM subtitle_lines),
f AS (SELECT chapter_id, word, count(*) AS f FROM w GROUP BY ALL),
l AS (SELECT chapter_id, sum(f) AS words FROM f GROUP BY ALL),
d AS (SELECT chapter_id, words / (SELECT avg(words) FROM l) AS l FROM l),
n AS (SELECT word, count(*) AS n, (SELECT count(*) FROM d) AS total FROM f GROUP BY ALL),
q AS (SELECT DISTINCT course_id, unnest(regexp_extract_all(lower(title), '{SQL_WORD_PATTERN}')) AS word FROM courses),
s AS (SELECT course_id, chapter_id, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l)) AS score
      FROM q JOIN n USING (word) JOIN f USING (word) JOIN d USING (chapter_id) GROUP BY ALL)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY round(score, 6) DESC, chapter_id) AS INTEGER) AS rank, chapter_id, score
FROM s QUALIFY rank <= {RESULTS_PER_QUERY}
"""


# --- frequent pairs of words ------------------------------------------------------------------

# A pair is reported from this share of all pairs on.
FREQUENT_SHARE = 1 / 10_000
# Pairs that a sketch follows at a time; it overrates a pair by less than FREQUENT_SHARE / 5 of all pairs.
TRACKED_PAIRS = 190_000
# Groups in which the tasks' sketches are merged first.
SKETCH_GROUPS = 256


def frequent_pairs(lines: DataFrame, text: str = "text") -> DataFrame:
    """Pairs of neighbouring words that make up at least a 10,000th of all pairs, with estimated uses.

    Every task keeps a frequent-items sketch of bounded size, so no pair is
    shuffled and memory doesn't depend on the number of different pairs.  The
    sketches are merged in groups, then into one.  An estimate is never below
    the true count and exceeds it by less than a 50,000th of all pairs.
    """
    words = lines.select(lower_words(F.col(text)).alias("words"))
    following = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("words", 1, F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))
    rows = words.select(explode_present(pairs).alias("pair"), (F.spark_partition_id() % SKETCH_GROUPS).alias("sketch_group")).where("pair is not null")
    grouped = rows.groupBy("sketch_group").agg(F.count("*").alias("n"), F.expr(f"approx_top_k_accumulate(pair, {TRACKED_PAIRS})").alias("sketch"))
    # Grouped by a constant, so that without pairs there is no row and no sketch to merge.
    whole = grouped.groupBy(F.lit("all")).agg(F.sum("n").alias("total_pairs"), F.expr(f"approx_top_k_combine(sketch, {TRACKED_PAIRS})").alias("sketch"))
    most = int(2 / FREQUENT_SHARE)  # more pairs than can be that frequent
    found = whole.select("total_pairs", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")))
    named = F.split("item", " ")
    return found.where(F.col("count") >= F.col("total_pairs") * FREQUENT_SHARE).select(
        named[0].alias("first_word"), named[1].alias("second_word"), F.col("count").alias("occurrences_estimate"), "total_pairs"
    )


def frequent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_pairs(read_table(spark, data_dir, "subtitle_lines"))
