"""Viewing-log jobs: joins to the course catalog, engagement and defect reports.

``chapter_views`` is by far the largest table (one row per chapter viewed,
with a staff test account holding about a tenth of all rows), so every job
here reads it once, joins the small catalog tables without shuffling the
log when their size is proven small, and aggregates with partial
(map-side) aggregation before any shuffle.  Per-user grouping keys are
always combined with a second key or pre-aggregated, so the staff account
never forms one oversized group.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.operators.relational import global_index, small_side, top_k_per_group
from lectern.sources.tables import read_table, write_and_reload
from lectern.workspace import run_folder


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "chapter_views"),
        read_table(spark, data_dir, "chapters"),
        read_table(spark, data_dir, "courses"),
    )


def known_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Views of chapters in the catalog, with the chapter's course.

    Rows with a NULL or unknown chapter drop out of the inner join.  The
    catalog is broadcast when its size is proven small, so the log is never
    shuffled for this join.
    """
    return views.join(small_side(chapters.select("chapter_id", "course_id")), "chapter_id", "inner")


def chapters_per_course(chapters: DataFrame) -> DataFrame:
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("chapters"))


# --- views with courses --------------------------------------------------------


def attach_courses(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """Every view of a known chapter with its course and the course title."""
    joined = known_views(views, chapters)
    titled = joined.join(small_side(courses.select("course_id", "title")), "course_id", "left")
    return titled.select("user_id", "chapter_id", "date_and_time", "course_id", "title")


def views_with_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_courses(*_tables(spark, data_dir))


VIEWS_WITH_COURSES_SQL = """
SELECT v.user_id, v.chapter_id, v.date_and_time, c.course_id, t.title
FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
LEFT JOIN courses t ON c.course_id = t.course_id
"""


# --- course engagement ------------------------------------------------------------


def engagement_report(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course: chapters, views, distinct viewers and mean completion.

    Completion of a viewer is the share of the course's chapters they
    viewed.  The log is reduced to one row per (course, user, chapter)
    first, then per (course, user), then per course, each step after a
    partial aggregation, so no single user or course is collected whole.
    """
    per_chapter = known_views(views, chapters).groupBy("course_id", "user_id", "chapter_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    per_user = per_chapter.groupBy("course_id", "user_id").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("chapters_seen")
    )
    per_course = per_user.groupBy("course_id").agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("viewers"),
        F.sum("chapters_seen").alias("chapters_seen_total"),
    )
    report = (
        chapters_per_course(chapters)
        .join(per_course, "course_id", "left")
        .join(small_side(courses.select("course_id", "title")), "course_id", "left")
    )
    return report.select(
        "course_id",
        "title",
        F.col("chapters").cast("bigint").alias("chapters"),
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
        F.try_divide(F.col("chapters_seen_total").cast("double"), F.col("viewers") * F.col("chapters")).alias(
            "mean_completion"
        ),
    )


def course_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    report = engagement_report(*_tables(spark, data_dir))
    return write_and_reload(report, run_folder(spark, "course_engagement") + "/report")


COURSE_ENGAGEMENT_SQL = """
WITH cc AS (SELECT course_id, count(*) AS chapters FROM chapters GROUP BY course_id),
kv AS (SELECT v.user_id, v.chapter_id, c.course_id FROM chapter_views v JOIN chapters c USING (chapter_id)),
pu AS (SELECT course_id, user_id, count(*) AS views, count(DISTINCT chapter_id) AS seen FROM kv GROUP BY 1, 2),
pc AS (SELECT course_id, sum(views) AS views, count(*) AS viewers, sum(seen) AS seen FROM pu GROUP BY 1)
SELECT cc.course_id, t.title, cc.chapters, CAST(coalesce(pc.views, 0) AS BIGINT) AS views,
       CAST(coalesce(pc.viewers, 0) AS BIGINT) AS viewers,
       CAST(pc.seen AS DOUBLE) / (pc.viewers * cc.chapters) AS mean_completion
FROM cc LEFT JOIN pc USING (course_id) LEFT JOIN courses t USING (course_id)
"""


# --- cleaned log ---------------------------------------------------------------


def drop_repeated_rows(views: DataFrame) -> DataFrame:
    """One row per distinct (user_id, chapter_id, date_and_time); NULLs equal."""
    return views.select("user_id", "chapter_id", "date_and_time").dropDuplicates()


def dedup_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    views = read_table(spark, data_dir, "chapter_views")
    return write_and_reload(drop_repeated_rows(views), run_folder(spark, "dedup_chapter_views") + "/views")


DEDUP_CHAPTER_VIEWS_SQL = "SELECT DISTINCT user_id, chapter_id, date_and_time FROM chapter_views"


# --- per user and course -----------------------------------------------------------


def course_progress(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per (user, course): views, distinct chapters seen, completion, first and last view."""
    per_chapter = known_views(views, chapters).groupBy("user_id", "course_id", "chapter_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("date_and_time").alias("first_view"),
        F.max("date_and_time").alias("last_view"),
    )
    per_user = per_chapter.groupBy("user_id", "course_id").agg(
        F.sum("views").cast("bigint").alias("views"),
        F.count(F.lit(1)).alias("chapters_seen"),
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
    )
    out = per_user.join(small_side(chapters_per_course(chapters)), "course_id")
    return out.select(
        "user_id",
        "course_id",
        "views",
        "chapters_seen",
        F.col("chapters").cast("bigint").alias("chapters"),
        (F.col("chapters_seen") / F.col("chapters")).alias("completion"),
        "first_view",
        "last_view",
    )


def user_course_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    views, chapters, _ = _tables(spark, data_dir)
    return course_progress(views, chapters)


USER_COURSE_PROGRESS_SQL = """
WITH cc AS (SELECT course_id, count(*) AS chapters FROM chapters GROUP BY course_id)
SELECT v.user_id, c.course_id, count(*) AS views, count(DISTINCT v.chapter_id) AS chapters_seen,
       any_value(cc.chapters) AS chapters,
       count(DISTINCT v.chapter_id) / any_value(cc.chapters) AS completion,
       min(v.date_and_time) AS first_view, max(v.date_and_time) AS last_view
FROM chapter_views v JOIN chapters c USING (chapter_id) JOIN cc USING (course_id)
GROUP BY v.user_id, c.course_id
"""


# --- most viewed chapters -----------------------------------------------------------


def top_chapters(views: DataFrame, chapters: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most viewed chapters of every course, ties by smaller chapter id."""
    per_chapter = known_views(views, chapters).groupBy("course_id", "chapter_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    ranked = top_k_per_group(per_chapter, ["course_id"], [F.desc("views"), F.asc("chapter_id")], k)
    return ranked.select("course_id", F.col("rank").cast("int"), "chapter_id", "views")


def top_chapters_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    views, chapters, _ = _tables(spark, data_dir)
    return top_chapters(views, chapters)


TOP_CHAPTERS_PER_COURSE_SQL = """
SELECT course_id, CAST(rank AS INTEGER) AS rank, chapter_id, views FROM (
  SELECT course_id, chapter_id, views,
         row_number() OVER (PARTITION BY course_id ORDER BY views DESC, chapter_id) AS rank
  FROM (SELECT c.course_id, v.chapter_id, count(*) AS views
        FROM chapter_views v JOIN chapters c USING (chapter_id) GROUP BY 1, 2))
WHERE rank <= 3
"""


# --- daily counts ------------------------------------------------------------------


def daily_counts(views: DataFrame) -> DataFrame:
    """Per calendar day of the logged time: views, distinct viewers and chapters."""
    return (
        views.where(F.col("date_and_time").isNotNull())
        .groupBy(F.to_date("date_and_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_distinct("chapter_id").alias("chapters"),
        )
    )


def daily_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(read_table(spark, data_dir, "chapter_views"))


DAILY_VIEW_COUNTS_SQL = """
SELECT CAST(date_and_time AS DATE) AS day, count(*) AS views, count(DISTINCT user_id) AS viewers,
       count(DISTINCT chapter_id) AS chapters
FROM chapter_views WHERE date_and_time IS NOT NULL GROUP BY 1
"""


# --- approximate distinct viewers ---------------------------------------------------------

# Relative standard deviation of the distinct-count sketch.  At 0.01 the
# sketch keeps 2^14 registers per course and stays well inside a 5% error.
VIEWER_SKETCH_RSD = 0.01


def approx_viewers(views: DataFrame, chapters: DataFrame, rsd: float = VIEWER_SKETCH_RSD) -> DataFrame:
    """Exact views and a sketch-based estimate of distinct viewers per course.

    One pass: each task merges users into a fixed-size HyperLogLog++ sketch
    per course, and only the sketches are shuffled.
    """
    return (
        known_views(views, chapters)
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.approx_count_distinct("user_id", rsd).cast("bigint").alias("viewers_estimate"),
        )
    )


def approx_distinct_viewers_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    views, chapters, _ = _tables(spark, data_dir)
    return approx_viewers(views, chapters)


# --- views per user quantiles -------------------------------------------------------------

QUANTILES = (0.5, 0.9, 0.99)
# Rank error of the quantile sketch is 1 / accuracy of the number of users.
QUANTILE_ACCURACY = 10_000


def user_view_quantiles(views: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of views per user, with the exact user count."""
    per_user = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views"))
    summary = per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("views", list(quantiles), accuracy).alias("at"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(
        F.posexplode(qs).alias("i", "q"), "users", "at"
    ).select("q", "users", F.col("at")[F.col("i")].cast("bigint").alias("views_at_q"))


def views_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_view_quantiles(read_table(spark, data_dir, "chapter_views"))


# --- catalog check ---------------------------------------------------------------------------

CATALOG_CHECKS = [
    "views",
    "null_chapter",
    "unknown_chapter",
    "null_time",
    "repeated_rows",
    "course_without_title",
    "course_without_chapters",
]


def catalog_check(views: DataFrame, chapters: DataFrame, courses: DataFrame) -> DataFrame:
    """Count each kind of defect of the viewing log against the catalog.

    The log is scanned twice: once for the row-level checks (with the
    catalog broadcast as a lookup) and once, grouped by the full row, for
    the repeated-row count.  Each check is a one-row aggregate; the report
    is their union, one row per check.
    """
    known = small_side(chapters.select("chapter_id").distinct().withColumn("known", F.lit(True)))
    flagged = views.join(known, "chapter_id", "left")
    row_checks = flagged.agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("chapter_id").isNull()).alias("null_chapter"),
        F.count_if(F.col("chapter_id").isNotNull() & F.col("known").isNull()).alias("unknown_chapter"),
        F.count_if(F.col("date_and_time").isNull()).alias("null_time"),
    ).unpivot([], ["views", "null_chapter", "unknown_chapter", "null_time"], "check", "rows")
    repeated = (
        views.groupBy("user_id", "chapter_id", "date_and_time")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("rows"))
        .select(F.lit("repeated_rows").alias("check"), "rows")
    )
    chapter_courses = chapters.select("course_id").distinct()
    course_ids = courses.select("course_id").distinct()
    without_title = chapter_courses.join(course_ids, "course_id", "left_anti").agg(
        F.lit("course_without_title").alias("check"), F.count(F.lit(1)).alias("rows")
    )
    without_chapters = course_ids.join(chapter_courses, "course_id", "left_anti").agg(
        F.lit("course_without_chapters").alias("check"), F.count(F.lit(1)).alias("rows")
    )
    parts = [row_checks, repeated, without_title, without_chapters]
    report = parts[0].select("check", F.col("rows").cast("bigint"))
    for part in parts[1:]:
        report = report.unionByName(part.select("check", F.col("rows").cast("bigint")))
    return report


def viewing_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    report = catalog_check(*_tables(spark, data_dir))
    return write_and_reload(report, run_folder(spark, "viewing_catalog_check") + "/report")


VIEWING_CATALOG_CHECK_SQL = """
SELECT 'views' AS "check", count(*) AS rows FROM chapter_views
UNION ALL SELECT 'null_chapter', count(*) FROM chapter_views WHERE chapter_id IS NULL
UNION ALL SELECT 'unknown_chapter', count(*) FROM chapter_views
  WHERE chapter_id IS NOT NULL AND chapter_id NOT IN (SELECT chapter_id FROM chapters)
UNION ALL SELECT 'null_time', count(*) FROM chapter_views WHERE date_and_time IS NULL
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM chapter_views)
  - (SELECT count(*) FROM (SELECT DISTINCT user_id, chapter_id, date_and_time FROM chapter_views))
UNION ALL SELECT 'course_without_title', count(DISTINCT course_id) FROM chapters
  WHERE course_id NOT IN (SELECT course_id FROM courses)
UNION ALL SELECT 'course_without_chapters', count(DISTINCT course_id) FROM courses
  WHERE course_id NOT IN (SELECT course_id FROM chapters)
"""


# --- recommendations ---------------------------------------------------------------------------

RECOMMENDATIONS = 5
ALS_RANK = 10
ALS_ITERATIONS = 10
ALS_REGULARIZATION = 0.1


# Chapters whose factors a task holds at a time, and scores it works out at a time.
ITEM_BLOCK, SCORES_AT_A_TIME = 1 << 17, 1 << 22


def _best_unseen(items: pd.DataFrame, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``k`` items (chapter_id ascending, features) that suit each user best among those not in ``seen``."""
    ids, factors = items.chapter_id.to_numpy(), np.stack(items.features).astype(float).T

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, SCORES_AT_A_TIME // len(ids))
        for batch in batches:
            for start in range(0, len(batch), step):
                users = batch.iloc[start : start + step]
                scores = np.stack(users.features).astype(float) @ factors
                user, seen = np.repeat(np.arange(len(users)), users.seen.map(len)), np.concatenate(users.seen.to_list())
                at = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
                scores[user[ids[at] == seen], at[ids[at] == seen]] = -np.inf
                best = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                found = pd.DataFrame({"user_index": np.repeat(users.user_index.to_numpy(), best.shape[1]), "chapter_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, axis=1).ravel()})
                yield found[found.score > -np.inf]

    return run


def recommend_chapters(views: DataFrame, chapters: DataFrame, out_dir: str, k: int = RECOMMENDATIONS, seed: int = 42) -> DataFrame:
    """Top ``k`` unseen chapters per viewer from an implicit-feedback factorisation.

    Feedback strength is the number of views of (user, chapter).  Users
    are renumbered densely with a distributed index (the factorisation
    needs integer ids).  Each user is scored against the catalog in blocks of
    bounded size, one for most catalogs, and the chapters they saw drop out
    there, so only ``k`` rows per user and block leave a task.  The model is
    saved.
    """
    from pyspark.ml.recommendation import ALS

    feedback = known_views(views, chapters).groupBy("user_id", "chapter_id").agg(
        F.count(F.lit(1)).cast("float").alias("strength")
    )
    users = global_index(feedback.select("user_id").distinct(), "user_id", "user_index").withColumn(
        "user_index", F.col("user_index").cast("int")
    )
    indexed = write_and_reload(feedback.join(users, "user_id"), f"{out_dir}/strengths")
    als = ALS(
        userCol="user_index", itemCol="chapter_id", ratingCol="strength", implicitPrefs=True, rank=ALS_RANK,
        maxIter=ALS_ITERATIONS, regParam=ALS_REGULARIZATION, seed=seed, coldStartStrategy="drop",
    ).setNumBlocks(max(10, indexed.sparkSession.sparkContext.defaultParallelism))
    model = als.fit(indexed)
    model.write().save(f"{out_dir}/model")

    # Chapters without any view have no factors; their preference is 0, and the first k are enough for anyone.
    factors = model.itemFactors.select(F.col("id").alias("chapter_id"), "features")
    unviewed = chapters.select("chapter_id").distinct().join(factors, "chapter_id", "left_anti").orderBy("chapter_id").limit(k)
    no_preference = F.array_repeat(F.lit(0.0).cast("float"), ALS_RANK)
    items = global_index(factors.unionByName(unviewed.withColumn("features", no_preference)), "chapter_id")
    seen = indexed.groupBy("user_index").agg(F.collect_list("chapter_id").alias("seen"))
    users_seen = model.userFactors.withColumnRenamed("id", "user_index").join(seen, "user_index")
    unseen = None
    for start in range(0, items.count(), ITEM_BLOCK):
        block = items.where(F.col("index").between(start, start + ITEM_BLOCK - 1)).orderBy("index").toPandas()
        best = users_seen.mapInPandas(_best_unseen(block, k), "user_index int, chapter_id int, score double")
        unseen = best if unseen is None else unseen.unionByName(best)
    ranked = top_k_per_group(unseen, ["user_index"], [F.desc("score"), F.asc("chapter_id")], k)
    return ranked.join(users, "user_index").select(
        "user_id", F.col("rank").cast("int"), F.col("chapter_id").cast("int"), "score"
    )


def chapter_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    views, chapters, _ = _tables(spark, data_dir)
    return recommend_chapters(views, chapters, run_folder(spark, "chapter_recommendations"))


# Views before this day train the recommendations under test, later ones judge them.
EVALUATION_START = dt.datetime(2024, 10, 1)


def most_viewed_unseen(feedback: DataFrame, chapters: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """For each user of ``feedback`` (user_id, chapter_id, strength) the ``k`` most viewed chapters they haven't seen.

    Chapters are numbered by falling views, ties by id.  A user's best unseen
    chapters are the lowest numbers missing among those of the chapters they
    saw, so no user meets the whole catalog.
    """
    popularity = chapters.select("chapter_id").distinct().join(feedback.groupBy("chapter_id").agg(F.sum("strength").alias("n")), "chapter_id", "left")
    # One number per catalog entry; struct order is falling views, then id.
    places = popularity.withColumn("order", F.struct(-F.coalesce("n", F.lit(0)), "chapter_id"))
    places = global_index(places, "order", "place").select("chapter_id", (F.col("place") + 1).alias("place"))
    seen = feedback.join(small_side(places), "chapter_id").groupBy("user_id").agg(F.collect_set("place").alias("seen"))
    missing = F.array_except(F.sequence(F.lit(1).cast("bigint"), F.size("seen") + F.lit(k).cast("bigint")), "seen")
    listed = seen.select("user_id", F.posexplode(F.slice(missing, 1, k)).alias("rank", "place"))
    return listed.join(small_side(places), "place").select("user_id", (F.col("rank") + 1).alias("rank"), "chapter_id")


def ranking_quality(listed: DataFrame, relevant: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """Recall and normalised discounted gain of each user with relevant chapters.

    ``listed`` holds user_id, rank and chapter_id, ``relevant`` distinct pairs
    of user_id and chapter_id.  Users without a list score 0.
    """
    gain = 1 / F.log2(F.col("rank") + 1)
    hits = listed.join(relevant, ["user_id", "chapter_id"]).groupBy("user_id").agg(F.count("*").alias("hits"), F.sum(gain).alias("gain"))
    best = F.element_at(F.array(*[F.lit(sum(1 / math.log2(r + 1) for r in range(1, n + 1))) for n in range(1, k + 1)]), F.least(F.col("n"), F.lit(k)).cast("int"))
    wanted = relevant.groupBy("user_id").agg(F.count("*").alias("n")).join(hits, "user_id", "left")
    return wanted.select("user_id", (F.coalesce("hits", F.lit(0)) / F.col("n")).alias("recall"), (F.coalesce("gain", F.lit(0.0)) / best).alias("ndcg"))


def evaluate_recommendations(views: DataFrame, chapters: DataFrame, out_dir: str, start: dt.datetime = EVALUATION_START) -> DataFrame:
    """How well recommendations from views before ``start`` foretell the chapters viewed from then on.

    One row: the viewers who went on to chapters new to them, and mean recall
    and gain over these of the model and of the most viewed chapters.  The
    means are NULL without such viewers.
    """
    known = known_views(views.where("date_and_time is not null"), chapters)
    feedback = known.where(F.col("date_and_time") < F.lit(start)).groupBy("user_id", "chapter_id").agg(F.count("*").alias("strength"))
    feedback = write_and_reload(feedback, f"{out_dir}/feedback")
    later = known.where(F.col("date_and_time") >= F.lit(start)).select("user_id", "chapter_id").distinct()
    trained = feedback.select("user_id").distinct()
    relevant = later.join(feedback, ["user_id", "chapter_id"], "left_anti").join(trained, "user_id", "left_semi")
    relevant = write_and_reload(relevant, f"{out_dir}/relevant")
    quality = None
    if feedback.isEmpty():
        quality = relevant.select("user_id", *[F.lit(0.0).alias(c) for c in ("model_recall", "model_ndcg", "baseline_recall", "baseline_ndcg")])
    else:
        lists = {"model": recommend_chapters(views.where(F.col("date_and_time") < F.lit(start)), chapters, f"{out_dir}/als"), "baseline": most_viewed_unseen(feedback, chapters)}
        for name, listed in lists.items():
            scored = ranking_quality(listed, relevant).withColumnsRenamed({"recall": f"{name}_recall", "ndcg": f"{name}_ndcg"})
            quality = scored if quality is None else quality.join(scored, "user_id")
    return quality.agg(F.count("*").alias("viewers"), *[F.avg(c).alias(c) for c in ("model_recall", "model_ndcg", "baseline_recall", "baseline_ndcg")])


def recommendation_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    views, chapters, _ = _tables(spark, data_dir)
    return evaluate_recommendations(views, chapters, run_folder(spark, "recommendation_evaluation"))


# --- where viewers leave ---------------------------------------------------------------------


def course_dropoff(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Viewers of every chapter, and those who watched nothing of its course afterwards.

    The log is first reduced to each user's latest view of each chapter, in
    every task before the shuffle, so neither repeated rows nor a very busy
    account matter.  Chapters without views have counts of 0.
    """
    latest = known_views(views.where("date_and_time is not null"), chapters).groupBy("user_id", "course_id", "chapter_id").agg(F.max("date_and_time").alias("at"))
    last = latest.groupBy("user_id", "course_id").agg(F.max(F.struct("at", "chapter_id")).alias("last"), F.collect_list("chapter_id").alias("seen"))
    each = last.select(F.explode("seen").alias("chapter_id"), F.col("last.chapter_id").alias("last"))
    counts = each.groupBy("chapter_id").agg(F.count("*").alias("viewers"), F.count_if(F.col("last") == F.col("chapter_id")).alias("stopped"))
    position = F.row_number().over(Window.partitionBy("course_id").orderBy("chapter_id"))
    placed = chapters.select("course_id", "chapter_id", position.alias("position")).join(counts, "chapter_id", "left")
    viewers, stopped = F.coalesce("viewers", F.lit(0)), F.coalesce("stopped", F.lit(0))
    return placed.select("course_id", "chapter_id", "position", viewers.alias("viewers"), stopped.alias("stopped"), F.try_divide(stopped, viewers).alias("stop_share"))


def course_dropoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    views, chapters, _ = _tables(spark, data_dir)
    return course_dropoff(views, chapters)


COURSE_DROPOFF_SQL = """
WITH v AS (SELECT DISTINCT user_id, course_id, chapter_id, date_and_time FROM chapter_views JOIN chapters USING (chapter_id) WHERE date_and_time IS NOT NULL),
l AS (SELECT user_id, course_id, chapter_id FROM v QUALIFY row_number() OVER (PARTITION BY user_id, course_id ORDER BY date_and_time DESC, chapter_id DESC) = 1),
a AS (SELECT chapter_id, count(DISTINCT user_id) AS viewers FROM v GROUP BY 1),
s AS (SELECT chapter_id, count(*) AS stopped FROM l GROUP BY 1)
SELECT course_id, chapter_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER) AS position,
       coalesce(viewers, 0) AS viewers, coalesce(stopped, 0) AS stopped, coalesce(stopped, 0) / viewers AS stop_share
FROM chapters LEFT JOIN a USING (chapter_id) LEFT JOIN s USING (chapter_id)
"""


# --- related courses ------------------------------------------------------------------------

RELATED_COURSES = 5


def related_courses(views: DataFrame, chapters: DataFrame, k: int = RELATED_COURSES) -> DataFrame:
    """For each course the ``k`` others that most of its viewers also watched.

    Users who watched the same set of courses are counted together before any
    pair is made, so pairs grow with the number of different sets, not users.
    """
    sets = known_views(views, chapters).groupBy("user_id").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
    audiences = sets.groupBy("courses").agg(F.count("*").alias("users"))
    firsts = audiences.select("courses", "users", F.explode("courses").alias("course_id"))
    pairs = firsts.select("course_id", F.explode("courses").alias("related_course_id"), "users").groupBy("course_id", "related_course_id").agg(F.sum("users").alias("shared_viewers"))
    # A course paired with itself counts all its viewers.
    itself = F.when(F.col("course_id") == F.col("related_course_id"), F.col("shared_viewers"))
    shares = pairs.withColumn("share", F.col("shared_viewers") / F.max(itself).over(Window.partitionBy("course_id")))
    ranked = top_k_per_group(shares.where("course_id <> related_course_id"), ["course_id"], [F.desc("shared_viewers"), F.asc("related_course_id")], k)
    return ranked.select("course_id", F.col("rank").cast("int"), "related_course_id", "shared_viewers", "share")


def related_courses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    views, chapters, _ = _tables(spark, data_dir)
    return related_courses(views, chapters)


RELATED_COURSES_SQL = f"""
WITH w AS (SELECT DISTINCT v.user_id, c.course_id FROM chapter_views v JOIN chapters c USING (chapter_id)),
n AS (SELECT course_id, count(*) AS viewers FROM w GROUP BY 1),
p AS (SELECT a.course_id, b.course_id AS related_course_id, count(*) AS shared_viewers
      FROM w a JOIN w b ON a.user_id = b.user_id AND a.course_id <> b.course_id GROUP BY 1, 2)
SELECT course_id, CAST(row_number() OVER (PARTITION BY course_id ORDER BY shared_viewers DESC, related_course_id) AS INTEGER) AS rank,
       related_course_id, shared_viewers, shared_viewers / viewers AS share
FROM p JOIN n USING (course_id) QUALIFY rank <= {RELATED_COURSES}
"""
