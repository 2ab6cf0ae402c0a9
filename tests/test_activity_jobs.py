"""Related courses, usage snapshots, topic audit, latest views, groups and message models."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.plans import gym, messages, subscribers, topic, viewing
from lectern.sources.files import load_typed
from lectern.sources.tables import read_table, table_path
from lectern.streaming.latest_views import latest_events, run_latest_views
from lectern.streaming.topic import decode, good_events, topic_stream
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_jobs_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(viewing.related_courses_job(spark, d), d, viewing.RELATED_COURSES_SQL)
    assert_matches_sql(subscribers.usage_snapshot_job(spark, d), d, subscribers.USAGE_SNAPSHOT_SQL)
    assert_matches_sql(messages.sms_feature_check(spark, d), d, messages.SMS_FEATURE_CHECK_SQL)
    audit = topic.delivery_audit(read_table(spark, d, "view_messages"), offsets_per_task=7)
    assert_matches_sql(audit, d, topic.TOPIC_DELIVERY_AUDIT_SQL)


def test_audit_finds_gaps_reversals_and_stray_keys(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in range(5)]
    rows = [("t", 0, 0, at[1], b"a"), ("t", 0, 1, at[0], b"b"), ("t", 0, 9, at[4], None), ("t", 0, 10, at[3], b"b"), ("t", 1, 5, at[0], b"a"), ("u", 0, 0, at[0], b"b")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp_ntz, key binary")
    for size in (1, 3, 100):
        found = {(r.topic, r.partition): tuple(r)[2:] for r in topic.delivery_audit(df, size).collect()}
        assert found == {("t", 0): (4, 1, 0, 10, 7, 2, 1), ("t", 1): (1, 0, 5, 5, 0, 0, 1), ("u", 0): (1, 0, 0, 0, 0, 0, 0)}


def test_latest_views_in_any_order_and_after_a_restart(spark, tiny, scratch):
    messages_ = read_table(spark, tiny, "view_messages")
    expected = sorted(map(tuple, latest_events(good_events(decode(messages_))).collect()))
    late_first = f"{scratch}/messages"
    messages_.where("partition >= 4").orderBy(F.desc("timestamp")).coalesce(1).write.parquet(late_first)
    run_latest_views(topic_stream(spark, late_first, 1), f"{scratch}/out")
    messages_.where("partition < 6").repartition(3).write.mode("append").parquet(late_first)
    again = run_latest_views(topic_stream(spark, late_first, 1), f"{scratch}/out")
    assert sorted(tuple(r) for r in again.select("user_id", "event_id", "chapter_id", "viewed_at", "seconds").collect()) == expected


def test_a_stream_reads_a_single_file(spark, tiny, scratch):
    path = table_path(tiny, "view_messages")
    topic_stream(spark, path).writeStream.option("checkpointLocation", f"{scratch}/c").trigger(availableNow=True).start(f"{scratch}/o", "parquet").awaitTermination()
    assert spark.read.parquet(f"{scratch}/o").count() == spark.read.parquet(path).count()


def test_competitor_groups_are_a_fixed_point(spark, sf001, scratch):
    people = read_table(spark, sf001, "gym_results")
    rows = people.join(gym.competitor_groups(people, scratch), "competitor_id").toPandas()
    complete = rows[["gender", *gym.MEASURES]].notna().all(axis=1)
    assert (rows.cluster.notna() == complete).all() and len(rows) == people.count()
    known = rows[complete]
    numbers = known[gym.MEASURES].astype(float)
    x = np.column_stack([numbers / numbers.std(ddof=0), *[known.gender == g for g in known.gender.unique()]]).astype(float)
    centres = np.stack([x[known.cluster == c].mean(axis=0) for c in range(gym.GROUPS)])
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    own = distance[np.arange(len(x)), known.cluster.astype(int)]
    assert (own <= distance.min(axis=1) * (1 + 1e-6) + 1e-9).all()


def test_feature_check_takes_the_callers_code(spark):
    df = spark.createDataFrame([(1, "a b!", 2, 1), (2, "", 0, 0)], "msg_id long, message string, length int, punct int")
    rows = messages.check_features(df, length=lambda texts: texts.str.split().str.len()).orderBy("msg_id").collect()
    assert [(r.counted_length, r.counted_punct, r.correct) for r in rows] == [(2, 1, True), (0, 0, True)]


def test_word_model_beats_the_larger_class(spark, data_root, scratch):
    held = messages.word_model_predictions(messages.messages(spark, f"{data_root}/sf0.1"), scratch).toPandas()
    right, larger = (held.label == held.prediction).mean(), held.label.value_counts(normalize=True).max()
    assert right >= larger + 0.03
    assert spark.read.parquet(f"{scratch}/confusion").agg(F.sum("messages")).first()[0] == len(held)


def test_chapters_without_views_are_recommended(spark, scratch):
    chapters = spark.createDataFrame([(i, 1) for i in range(8)], "chapter_id int, course_id int")
    views = spark.createDataFrame([(u, c, None) for u in range(6) for c in range(3) if (u + c) % 3], "user_id long, chapter_id int, date_and_time timestamp_ntz")
    found = viewing.recommend_chapters(views, chapters, scratch).toPandas()
    assert (found.groupby("user_id").size() == 5).all() and found.user_id.nunique() == 6
    assert not set(zip(found.user_id, found.chapter_id)) & {(r.user_id, r.chapter_id) for r in views.collect()}


def test_column_types_are_found_from_all_values(spark, scratch):
    rows = [("true", "1", "3000000000", "1", "2024-02-29", "2024-01-01", None, ""), ("FALSE", "-7", "1", "2.5e3", "2023-12-31", "2023-02-30", None, "")]
    raw = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, h string")
    found = load_typed(raw, f"{scratch}/typed").orderBy("position").collect()
    assert [(r.data_type, r.filled_values) for r in found] == [("boolean", 2), ("int", 2), ("bigint", 2), ("double", 2), ("date", 2), ("string", 2), ("string", 0), ("string", 0)]
    assert [t for _, t in spark.read.parquet(f"{scratch}/typed").dtypes] == [r.data_type for r in found]


def test_number_of_groups_by_silhouette(spark, tiny):
    # Made-up competitors in three far-apart groups, and one who is incomplete.
    people = [(i, "F", 20 + 30 * (i % 3) + i // 12, 150 + 20 * (i % 3), 50, 10) for i in range(30)] + [(99, None, 20, 150, 50, 10)]
    rows = gym.group_counts(spark.createDataFrame(people, "competitor_id long, gender string, age int, height int, weight int, no_of_reps int")).collect()
    assert {r.k for r in rows if r.chosen} == {3}
    rows = gym.gym_cluster_count(spark, tiny).collect()
    features = np.stack([r.features.toArray() for r in gym.competitor_features(read_table(spark, tiny, "gym_results")).collect()])
    apart = ((features[:, None] - features) ** 2).sum(axis=2)
    for k in {r.k for r in rows}:
        mine = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        home = ((features[:, None] - np.array([r.centre for r in mine])) ** 2).sum(axis=2).argmin(axis=1)
        assert np.bincount(home, minlength=k).tolist() == [r.members for r in mine]
        scores = []
        for i, c in enumerate(home):
            within, means = (home == c).sum(), [apart[i, home == o].mean() for o in range(k) if o != c]
            a = apart[i, home == c].sum() / max(1, within - 1)
            scores.append((min(means) - a) / max(a, min(means)) if within > 1 else 0.0)
        assert mine[0].silhouette == pytest.approx(np.mean(scores), abs=1e-6)
    assert gym.group_counts(read_table(spark, tiny, "gym_results").limit(0)).isEmpty()
