import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lectern.plans import viewing as vw
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (vw.views_with_courses, vw.VIEWS_WITH_COURSES_SQL),
    (vw.course_engagement_job, vw.COURSE_ENGAGEMENT_SQL),
    (vw.dedup_chapter_views, vw.DEDUP_CHAPTER_VIEWS_SQL),
    (vw.user_course_progress, vw.USER_COURSE_PROGRESS_SQL),
    (vw.top_chapters_per_course, vw.TOP_CHAPTERS_PER_COURSE_SQL),
    (vw.daily_view_counts, vw.DAILY_VIEW_COUNTS_SQL),
    (vw.viewing_catalog_check, vw.VIEWING_CATALOG_CHECK_SQL),
    (vw.course_dropoff_job, vw.COURSE_DROPOFF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_viewing_queries_match_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_engagement_on_small_catalog(spark):
    views = spark.createDataFrame(
        [(14, 96, None), (14, 97, None), (14, 99, None), (13, 96, None), (13, 96, None), (13, 96, None), (13, 100, None), (13, None, None), (13, 555, None)],
        "user_id bigint, chapter_id int, date_and_time timestamp_ntz",
    )
    chapters = spark.createDataFrame(
        [(96, 1), (97, 1), (98, 1), (99, 2)] + [(c, 3) for c in range(100, 110)] + [(200, 4)], "chapter_id int, course_id int"
    )
    courses = spark.createDataFrame([(1, "How to ride a bike's"), (2, "Trailing "), (3, None), (9, "No chapters")], "course_id int, title string")
    got = {r.course_id: tuple(r)[1:] for r in vw.engagement_report(views, chapters, courses).collect()}
    assert got[1] == ("How to ride a bike's", 3, 5, 2, 0.5)
    assert got[2] == ("Trailing ", 1, 1, 1, 1.0)
    assert got[3] == (None, 10, 1, 1, 0.1)
    assert got[4] == (None, 1, 0, 0, None)
    assert 9 not in got


def test_dedup_is_idempotent(spark, odd):
    views = spark.read.parquet(odd + "/chapter_views.parquet")
    once = vw.drop_repeated_rows(views)
    assert vw.drop_repeated_rows(once).count() == once.count()


def test_approx_viewers_within_error(spark, data_root):
    data_dir = data_root + "/sf0.1"
    got = {r.course_id: (r.views, r.viewers_estimate) for r in vw.approx_distinct_viewers_per_course(spark, data_dir).collect()}
    _, exact = duckdb_rows(data_dir, "SELECT c.course_id, count(*), count(DISTINCT v.user_id) FROM chapter_views v JOIN chapters c USING (chapter_id) GROUP BY 1")
    assert len(exact) == len(got)
    within5 = 0
    for course, views, users in exact:
        v, est = got[course]
        assert v == views
        assert abs(est - users) <= max(0.10 * users, 1 if users < 20 else 0)
        within5 += abs(est - users) <= 0.05 * users
    assert within5 >= 0.95 * len(exact)


def test_quantiles_are_actual_counts_within_rank_error(spark, odd):
    out = sorted(vw.views_per_user_quantiles(spark, odd).collect())
    _, per_user = duckdb_rows(odd, "SELECT count(*) FROM chapter_views GROUP BY user_id ORDER BY 1")
    counts = [c for (c,) in per_user]
    users = len(counts)
    prev = -1
    for r in out:
        assert r.users == users
        assert r.views_at_q in counts and r.views_at_q >= prev
        prev = r.views_at_q
        lo = sum(c < r.views_at_q for c in counts)
        hi = sum(c <= r.views_at_q for c in counts)
        target = r.q * users
        assert lo - 0.01 * users <= target <= hi + 0.01 * users


def test_catalog_joins_do_not_shuffle_the_log(spark, sf001):
    plan = vw.views_with_courses(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_recommendations_are_unseen_and_complete(spark, data_root):
    d = data_root + "/sf0.1"
    recs = vw.chapter_recommendations(spark, d)
    rows = recs.collect()
    _, seen_rows = duckdb_rows(d, "SELECT DISTINCT v.user_id, v.chapter_id FROM chapter_views v JOIN chapters USING (chapter_id)")
    seen = {}
    for u, c in seen_rows:
        seen.setdefault(u, set()).add(c)
    _, (n_chapters,) = duckdb_rows(d, "SELECT count(DISTINCT chapter_id) FROM chapter_views JOIN chapters USING (chapter_id)")
    n_chapters = n_chapters[0]
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == {u for u, s in seen.items() if len(s) < n_chapters}
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r.rank)
        assert [r.rank for r in rs] == list(range(1, len(rs) + 1))
        assert len(rs) == min(5, n_chapters - len(seen[u]))
        assert all(r.chapter_id not in seen[u] for r in rs)
        assert all(a.score >= b.score for a, b in zip(rs, rs[1:]))
    _, views = duckdb_rows(d, "SELECT chapter_id, count(*) FROM chapter_views JOIN chapters USING (chapter_id) GROUP BY 1 ORDER BY 2 DESC, 1")
    top = {c for c, _ in views[: max(1, len(views) // 10)]}
    assert sum(r.chapter_id in top for r in rows) > len(rows) / 10


def test_evaluation_against_single_viewers(spark, tiny, scratch):
    """The baseline equals a count by hand, and the model's lists hold to the same rules."""
    views, chapters = (vw.read_table(spark, tiny, t) for t in ("chapter_views", "chapters"))
    (row,) = vw.evaluate_recommendations(views, chapters, scratch).collect()
    catalog = {r.chapter_id for r in chapters.collect()}
    log = [r for r in views.collect() if r.date_and_time is not None and r.chapter_id in catalog]
    count, seen, later = Counter(), defaultdict(set), defaultdict(set)
    for r in log:
        if r.date_and_time < vw.EVALUATION_START:
            count[r.chapter_id] += 1
            seen[r.user_id].add(r.chapter_id)
        else:
            later[r.user_id].add(r.chapter_id)
    order = sorted(catalog, key=lambda c: (-count[c], c))
    recall, ndcg = [], []
    for user in seen:
        if relevant := later[user] - seen[user]:
            listed = [c for c in order if c not in seen[user]][:5]
            gains = [1 / math.log2(i + 2) for i in range(5)]
            recall.append(len(relevant & set(listed)) / len(relevant))
            ndcg.append(sum(g for g, c in zip(gains, listed) if c in relevant) / sum(gains[: len(relevant)]))
    assert row.viewers == len(recall) > 0
    assert row.baseline_recall == pytest.approx(sum(recall) / len(recall)) and row.baseline_ndcg == pytest.approx(sum(ndcg) / len(ndcg))
    assert 0 <= row.model_recall <= 1 and 0 <= row.model_ndcg <= 1


def test_evaluation_without_viewers(spark, scratch):
    views = spark.createDataFrame([], "user_id bigint, chapter_id int, date_and_time timestamp_ntz")
    chapters = spark.createDataFrame([(1, 1)], "chapter_id int, course_id int")
    assert tuple(vw.evaluate_recommendations(views, chapters, scratch).first()) == (0, None, None, None, None)
