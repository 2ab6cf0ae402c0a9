"""Exam results: loading raw all-text results, filtering, counting and ranking.

The raw exam table holds every field as text, exactly as read from the
exam centres' files: padded, mistyped and missing values included.  The
jobs here either work on that text as stored (filters, counts, previews)
or on the validated, typed table produced by ``load_exam_results``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.numeric import digits_as, trim_pad
from lectern.operators.cleaning import tag_failures
from lectern.operators.relational import register_view, top_k_per_group
from lectern.sources.tables import read_table, write_and_reload, write_table
from lectern.workspace import run_folder

EXAM_COLUMNS = ["student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade"]

# Parameters of the standard subject filter.
FILTER_SUBJECT = "Modern Art"
FILTER_MIN_YEAR = 2007
FILTER_MIN_SCORE = 80

# Subject of the standard score query.
QUERY_SUBJECT = "French"

# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_results")


# --- queries over the raw text -------------------------------------------------


def scores_for_subject(spark: SparkSession, raw: DataFrame, subject: str, view: str = "exam_results") -> DataFrame:
    """Score and year of every result in ``subject``, asked in SQL over a named view.

    Registering the view again replaces the earlier table; the subject is a
    bound parameter, so it is never spliced into the query text.
    """
    register_view(raw, view)
    return spark.sql(f"SELECT score, year FROM {view} WHERE subject = :subject", args={"subject": subject})


def exam_scores_for_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores_for_subject(spark, exams(spark, data_dir), QUERY_SUBJECT)


EXAM_SCORES_FOR_SUBJECT_SQL = "SELECT score, year FROM exam_results WHERE subject = 'French'"


def count_rows_two_ways(df: DataFrame) -> DataFrame:
    """Row count, directly and as a sum of ones; both 0 on an empty table."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.lit(1)), F.lit(0)).cast("bigint").alias("ones_sum"),
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_rows_two_ways(exams(spark, data_dir))


COUNT_ROWS_SQL = "SELECT count(*) AS rows, CAST(coalesce(sum(1), 0) AS BIGINT) AS ones_sum FROM exam_results"


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Frequency of every non-null value of ``column``, most common first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(column))
    )


def exam_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(exams(spark, data_dir), "subject", "results")


EXAM_SUBJECT_COUNTS_SQL = """
SELECT subject, count(*) AS results FROM exam_results
WHERE subject IS NOT NULL GROUP BY subject ORDER BY results DESC, subject
"""


def preview(df: DataFrame, order_cols: list[str], n: int = 20, field_position: int = 2, field_name: str = "subject") -> DataFrame:
    """The first ``n`` rows under a fixed text order, numbered from 1.

    ``first_<field_name>`` repeats the field of row 1, picked by its
    zero-based position and checked against its name.  The limit sits next
    to the sort, so Spark keeps only ``n`` rows per partition (top-k)
    instead of sorting the table.
    """
    if df.columns[field_position] != field_name:
        raise ValueError(f"field {field_position} is {df.columns[field_position]!r}, not {field_name!r}")
    order = [F.col(c).cast("string").asc_nulls_first() for c in order_cols]
    head = df.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    w = Window.orderBy(*order)
    picked = df.columns[field_position]
    return head.select(
        F.row_number().over(w).cast("int").alias("position"),
        *df.columns,
        F.first(F.col(picked)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(f"first_{field_name}"),
    )


def exam_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = exams(spark, data_dir)
    order = ["student_id", "subject", "year", "quarter", "score", "exam_center_id", "grade"]
    return preview(raw.select(*EXAM_COLUMNS), order).orderBy("position")


EXAM_PREVIEW_SQL = """
WITH ranked AS (
  SELECT CAST(row_number() OVER w AS INTEGER) AS position, student_id, exam_center_id, subject,
         year, quarter, score, grade
  FROM exam_results
  WINDOW w AS (ORDER BY student_id NULLS FIRST, subject NULLS FIRST, year NULLS FIRST,
               quarter NULLS FIRST, score NULLS FIRST, exam_center_id NULLS FIRST, grade NULLS FIRST)
)
SELECT *, (SELECT subject FROM ranked WHERE position = 1) AS first_subject
FROM ranked WHERE position <= 20
"""


# --- the subject filter, three ways --------------------------------------------


def _decimal(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(" \t\n\r\f\x0b"))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def subject_filter_condition(subject: str, min_year: float, min_score: float) -> Column:
    """Subject equal exactly; year and score, read as decimals, at least the minimums."""
    return (
        (F.col("subject") == F.lit(subject))
        & (_decimal(F.col("year")) >= F.lit(float(min_year)))
        & (_decimal(F.col("score")) >= F.lit(float(min_score)))
    )


def _row_condition(subject: str, min_year: float, min_score: float):
    import re

    number = re.compile(DECIMAL_PATTERN.replace("[0-9]", r"\d"))

    def as_decimal(s: pd.Series) -> pd.Series:
        t = s.str.strip(" \t\n\r\f\x0b")
        ok = t.str.fullmatch(number.pattern.strip("^$")).fillna(False).astype(bool)
        return pd.to_numeric(t.where(ok), errors="coerce")

    def keep(subj: pd.Series, year: pd.Series, score: pd.Series) -> pd.Series:
        return ((subj == subject).fillna(False) & (as_decimal(year) >= min_year) & (as_decimal(score) >= min_score)).astype(bool)

    return keep


def subject_filter(
    raw: DataFrame,
    subject: str = FILTER_SUBJECT,
    min_year: float = FILTER_MIN_YEAR,
    min_score: float = FILTER_MIN_SCORE,
    style: str = "columns",
) -> DataFrame:
    """Rows of one subject from a minimum year with a minimum score.

    ``style`` picks how the same condition is written: ``"columns"``
    (column expressions), ``"sql"`` (a predicate string) or ``"rows"``
    (vectorised Python over the three needed columns, after the exact
    subject match has been pushed to the scan).
    """
    if style == "columns":
        return raw.where(subject_filter_condition(subject, min_year, min_score))
    if style == "sql":
        dec = "CASE WHEN trim(BOTH ' \\t\\n\\r\\f\\u000B' FROM {c}) RLIKE '{p}' THEN try_cast(trim(BOTH ' \\t\\n\\r\\f\\u000B' FROM {c}) AS DOUBLE) END"
        cond = (
            f"subject = '{subject.replace(chr(39), chr(39) * 2)}' AND "
            f"{dec.format(c='year', p=DECIMAL_PATTERN)} >= {float(min_year)} AND "
            f"{dec.format(c='score', p=DECIMAL_PATTERN)} >= {float(min_score)}"
        )
        return raw.where(cond)
    if style == "rows":
        keep = F.pandas_udf(_row_condition(subject, min_year, min_score), "boolean")
        return raw.where(F.col("subject") == F.lit(subject)).where(keep("subject", "year", "score"))
    raise ValueError(f"unknown style {style!r}")


def exam_subject_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_filter(exams(spark, data_dir).select(*EXAM_COLUMNS))


_DEC = "CASE WHEN regexp_full_match(trim({c}, ' \t\n\r\f\x0b'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(trim({c}, ' \t\n\r\f\x0b') AS DOUBLE) END"
EXAM_SUBJECT_FILTER_SQL = f"""
SELECT student_id, exam_center_id, subject, year, quarter, score, grade FROM exam_results
WHERE subject = 'Modern Art' AND {_DEC.format(c='year')} >= 2007 AND {_DEC.format(c='score')} >= 80
"""


# --- typed loading ------------------------------------------------------------


def typed_exam_rows(raw: DataFrame) -> DataFrame:
    """Raw text rows with trimmed, typed fields and the first failing field.

    Adds ``failed_field`` (NULL for a valid row) next to the raw columns and
    the typed ``t_*`` columns.
    """
    t = {c: trim_pad(F.col(c)) for c in EXAM_COLUMNS}
    typed = raw.withColumns(
        {
            "t_student_id": digits_as(t["student_id"], "bigint"),
            "t_exam_center_id": digits_as(t["exam_center_id"], "bigint"),
            "t_subject": F.when(F.length(t["subject"]) > 0, t["subject"]),
            "t_year": F.when(t["year"].rlike(r"^[0-9]{4}\z"), t["year"].cast("int")),
            "t_quarter": F.when(t["quarter"].rlike(r"^[1-4]\z"), t["quarter"].cast("int")),
            "t_score": F.when(
                t["score"].rlike(r"^[0-9]+\z") & (t["score"].try_cast("int") <= 100), t["score"].try_cast("int")
            ),
            "t_grade": F.when(F.length(t["grade"]) > 0, t["grade"]),
        }
    )
    rules = [(c, F.col(f"t_{c}").isNotNull()) for c in EXAM_COLUMNS if c != "grade"]
    return tag_failures(typed, rules, "failed_field")


def valid_exams(raw: DataFrame) -> DataFrame:
    """The typed table of valid exam results (repeated rows stay repeated)."""
    return typed_exam_rows(raw).where(F.col("failed_field").isNull()).select(
        *[F.col(f"t_{c}").alias(c) for c in EXAM_COLUMNS]
    )


def quarantined_exams(raw: DataFrame) -> DataFrame:
    """Raw rows that fail validation, with the name of the first failing field."""
    return typed_exam_rows(raw).where(F.col("failed_field").isNotNull()).select(*EXAM_COLUMNS, "failed_field")


def load_exam_results(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the typed table and the quarantine below ``out_dir``.

    Returns the typed table as written.  Every input row lands in exactly
    one of the two outputs.
    """
    write_table(quarantined_exams(raw), f"{out_dir}/quarantine")
    return write_and_reload(valid_exams(raw), f"{out_dir}/typed")


def exam_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_exam_results(exams(spark, data_dir), run_folder(spark, "exam_results_load"))


_T = "trim({c}, ' \t')"
VALID_EXAMS_SQL = f"""
SELECT CAST({_T.format(c='student_id')} AS BIGINT) AS student_id,
       CAST({_T.format(c='exam_center_id')} AS BIGINT) AS exam_center_id,
       {_T.format(c='subject')} AS subject,
       CAST({_T.format(c='year')} AS INTEGER) AS year,
       CAST({_T.format(c='quarter')} AS INTEGER) AS quarter,
       CAST({_T.format(c='score')} AS INTEGER) AS score,
       NULLIF({_T.format(c='grade')}, '') AS grade
FROM exam_results
WHERE regexp_full_match({_T.format(c='student_id')}, '[0-9]+') AND length({_T.format(c='student_id')}) <= 18
  AND regexp_full_match({_T.format(c='exam_center_id')}, '[0-9]+') AND length({_T.format(c='exam_center_id')}) <= 18
  AND length({_T.format(c='subject')}) > 0
  AND regexp_full_match({_T.format(c='year')}, '[0-9]{{4}}')
  AND regexp_full_match({_T.format(c='quarter')}, '[1-4]')
  AND regexp_full_match({_T.format(c='score')}, '[0-9]+') AND length({_T.format(c='score')}) <= 9
  AND CAST({_T.format(c='score')} AS INTEGER) <= 100
"""
EXAM_RESULTS_LOAD_SQL = VALID_EXAMS_SQL


# --- reports over the typed table ---------------------------------------------


def subject_year_summary(valid: DataFrame) -> DataFrame:
    """Per subject and year: results, distinct students, mean, min and max score."""
    return valid.groupBy("subject", "year").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("student_id").alias("students"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def exam_subject_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return subject_year_summary(valid_exams(exams(spark, data_dir)))


EXAM_SUBJECT_YEAR_SUMMARY_SQL = f"""
SELECT subject, year, count(*) AS results, count(DISTINCT student_id) AS students,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM ({VALID_EXAMS_SQL}) v GROUP BY subject, year
"""


def top_scores(valid: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best results per subject, ties by student, year, quarter, centre."""
    order = [F.desc("score"), F.asc("student_id"), F.asc("year"), F.asc("quarter"), F.asc("exam_center_id")]
    ranked = top_k_per_group(valid, ["subject"], order, k)
    return ranked.select("subject", F.col("rank").cast("int"), "student_id", "year", "score")


def top_scores_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_scores(valid_exams(exams(spark, data_dir)))


TOP_SCORES_PER_SUBJECT_SQL = f"""
SELECT subject, CAST(rank AS INTEGER) AS rank, student_id, year, score FROM (
  SELECT *, row_number() OVER (PARTITION BY subject
      ORDER BY score DESC, student_id, year, quarter, exam_center_id) AS rank
  FROM ({VALID_EXAMS_SQL}) v)
WHERE rank <= 5
"""
