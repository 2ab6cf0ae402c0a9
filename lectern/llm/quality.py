"""Line-first text cleaning.

Each line is judged alone: lines made mostly of marks, menus of separated
items, and short boilerplate lines fail and are removed.  A document that
loses too many of its words this way is rejected, as is one that is very
short or that mostly repeats itself.

The rules are column expressions within a row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import let, spaced_words
from lectern.sources import read_table

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 50
# A line fails when it has this many marks for each ten words.
MARKS_PER_TEN_WORDS = 4
MARKS = r"[#*$%&|<>^~=_\\{}]+|!!+|\?\?+"
MENU_SEPARATORS = r" [|»›•·>] "
MENU_MIN_SEPARATORS = 3
# Phrases that mark a line as page furniture rather than text, if they are half of its words or more.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|cookie policy|uses cookies|privacy policy|terms of (?:use|service)|enable javascript|"
    r"click here|read more|sign (?:in|up)|log in|subscribe (?:now|to our)|share on|follow us|skip to content|back to top)\b"
)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_fails(line: Column) -> Column:
    """True for a line of marks, a menu or boilerplate; empty lines pass."""
    words = F.size(spaced_words(line))
    of_marks = (words >= 3) & (count_matches(line, MARKS) * 10 >= words * MARKS_PER_TEN_WORDS)
    menu = (count_matches(line, MENU_SEPARATORS) >= MENU_MIN_SEPARATORS) & (count_matches(line, MENU_SEPARATORS) * 4 >= words)
    other_words = F.size(spaced_words(F.regexp_replace(line, BOILERPLATE + r"|[^\p{L}\p{N}\s]", " ")))
    return of_marks | menu | (line.rlike(BOILERPLATE) & (other_words * 2 <= words))


def clean_lines(text: Column) -> Column:
    """``text`` without its failing lines; NULL becomes the empty text."""
    return F.array_join(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line_fails(line)), "\n")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words in windows that occur twice or more in the same text.

    Windows are compared by 64-bit hashes of their words.
    """

    def covered(keys: Column) -> Column:
        ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def starts(o: Column) -> Column:
            again = F.transform(o, lambda x, j: F.when((F.get(o, j - 1)["k"] == x["k"]) | (F.get(o, j + 1)["k"] == x["k"]), x["i"]))
            return F.sort_array(F.filter(again, lambda i: i.isNotNull()))

        gaps = let(let(ordered, starts), lambda s: F.transform(s, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(s, j + 1) - x, F.lit(window)))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        keys = F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)), lambda i: F.xxhash64(F.slice(hashes, i, window)))
        repeats = let(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(F.lit(0).cast("long")))
        return F.when(F.size(hashes) > window, repeats).otherwise(F.lit(0).cast("long"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def judge(text: Column) -> Column:
    """The measures and the verdict for one text, as a struct.

    NULL and empty texts have no words and are rejected as too short.
    """
    content = F.coalesce(text, F.lit(""))

    def measures(words: Column) -> Column:
        n = F.size(words).cast("long")
        lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            n.alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(content) - F.length(F.regexp_replace(content, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(spaced_words(clean_lines(text))).cast("long").alias("clean_words"),
        )

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT)
        kept = ~failed & ((m["n_words"] - m["clean_words"]) * 100 <= m["n_words"] * MAX_LOST_PERCENT)
        return F.struct(*[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_words")], failed.alias("base_failed"), kept.alias("kept"))

    return let(let(spaced_words(text), measures), verdict)


def keep_clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """The accepted rows, their texts without failing lines; all columns stay."""
    return docs.where(judge(F.col(text))["kept"]).withColumn(text, clean_lines(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", judge(F.col("text")).alias("q")).select("doc_id", "q.*")
