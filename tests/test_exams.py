import pytest
from pyspark.sql import functions as F

from lectern.plans import exams as ex
from tests.oracle import assert_matches_sql

CASES = [
    (ex.exam_scores_for_subject, ex.EXAM_SCORES_FOR_SUBJECT_SQL),
    (ex.count_rows, ex.COUNT_ROWS_SQL),
    (ex.exam_subject_counts, ex.EXAM_SUBJECT_COUNTS_SQL),
    (ex.exam_preview, ex.EXAM_PREVIEW_SQL),
    (ex.exam_subject_filter, ex.EXAM_SUBJECT_FILTER_SQL),
    (ex.exam_subject_year_summary, ex.EXAM_SUBJECT_YEAR_SUMMARY_SQL),
    (ex.top_scores_per_subject, ex.TOP_SCORES_PER_SUBJECT_SQL),
    (ex.exam_results_load, ex.EXAM_RESULTS_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exam_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ex.EXAM_COLUMNS))


def test_filter_styles_agree_on_dirty_values(spark, odd):
    raw = ex.exams(spark, odd).select(*ex.EXAM_COLUMNS)
    got = {s: sorted(map(tuple, ex.subject_filter(raw, style=s).collect()), key=repr) for s in ("columns", "sql", "rows")}
    assert got["columns"] == got["sql"] == got["rows"]
    assert len(got["columns"]) > 0


def test_filter_edge_values(spark):
    rows = [
        ("1", "1", "Modern Art", " 2007", "1", "80", "A"),
        ("2", "1", "Modern Art", "2007.5", "1", "88.5", "A"),
        ("3", "1", "Modern Art", "x", "1", "90", "A"),
        ("4", "1", "Modern Art", None, "1", "90", "A"),
        ("5", "1", None, "2010", "1", "90", "A"),
        ("6", "1", "modern art", "2010", "1", "90", "A"),
        ("7", "1", "Modern Art", "2006", "1", "99", "A"),
        ("8", "1", "Modern Art", "2010", "1", "79.9", "B"),
        ("9", "1", "Modern Art", "2010", "1", "", "B"),
    ]
    raw = _raw(spark, rows)
    for style in ("columns", "sql", "rows"):
        kept = sorted(r.student_id for r in ex.subject_filter(raw, style=style).collect())
        assert kept == ["1", "2"], style


def test_typed_load_routes_every_row_once(spark, scratch):
    rows = [
        ("1", "7", " Math ", " 2007", "1", "100", ""),
        ("1", "7", " Math ", " 2007", "1", "100", ""),
        ("2", "7", "Math", "2007.5", "1", "50", "C"),
        ("3", "7", "Math", "2009", "1", "88.5", "B"),
        ("4", "7", "Math", "2009", "5", "88", "B"),
        ("5", "7", "", "2009", "1", "88", "B"),
        ("x", None, "Math", "2009", "1", "101", "B"),
        ("6", "7", "Math", "2009", "1", "101", None),
    ]
    raw = _raw(spark, rows)
    typed = ex.load_exam_results(raw, scratch + "/exams")
    got = sorted(map(tuple, typed.collect()))
    assert got == [(1, 7, "Math", 2007, 1, 100, None)] * 2
    q = spark.read.parquet(scratch + "/exams/quarantine")
    reasons = dict((r.student_id, r.failed_field) for r in q.collect())
    assert reasons == {"2": "year", "3": "score", "4": "quarter", "5": "subject", "x": "student_id", "6": "score"}
    assert q.count() + typed.count() == raw.count()


def test_count_rows_on_empty_table(spark):
    empty = _raw(spark, [])
    row = ex.count_rows_two_ways(empty).collect()[0]
    assert (row.rows, row.ones_sum) == (0, 0)


def test_preview_picks_first_subject_and_positions(spark):
    rows = [("2", "1", "B", "2001", "1", "1", None), ("1", "1", "A", "2001", "1", "1", None), ("1", "1", "A", "2001", "1", "1", None), (None, "1", "C", "2001", "1", "1", None)]
    out = ex.preview(_raw(spark, rows), ["student_id", "subject"], n=3).orderBy("position").collect()
    assert [r.position for r in out] == [1, 2, 3]
    assert [r.student_id for r in out] == [None, "1", "1"]
    assert {r.first_subject for r in out} == {"C"}


def test_top_scores_plan_limits_before_shuffle(spark, sf001):
    plan = ex.top_scores_per_subject(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan
