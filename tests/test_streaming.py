import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.streaming import logs, topic
from lectern.plans import topic as topic_jobs
from tests.oracle import duckdb_rows


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _expected_good(value: bytes):
    """Independent decoding of one payload with the json module, for comparison."""
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    if not all(_is_int(obj.get(k)) for k in ("event_id", "user_id", "chapter_id")):
        return None
    if "seconds" in obj and obj["seconds"] is not None and not _is_int(obj["seconds"]):
        return None
    at = obj.get("viewed_at")
    if not isinstance(at, str) or not at.endswith("Z"):
        return None
    try:
        t = dt.datetime.strptime(at[:-1], "%Y-%m-%dT%H:%M:%S.%f")
    except ValueError:
        try:
            t = dt.datetime.strptime(at[:-1], "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
    t = t.replace(microsecond=t.microsecond // 1000 * 1000)
    return obj["event_id"], obj["user_id"], obj["chapter_id"], t, obj.get("seconds")


def _split_topic(spark, src_dir, dest, parts):
    """Cut the message table into ``parts`` files by offset order, like arriving batches."""
    msgs = spark.read.parquet(src_dir + "/view_messages.parquet")
    ranked = msgs.withColumn("bucket", F.ntile(parts).over(Window.orderBy("timestamp", "partition", "offset")))
    for b in range(1, parts + 1):
        ranked.where(F.col("bucket") == b).drop("bucket").coalesce(1).write.parquet(f"{dest}/staging/{b}")
    return [f"{dest}/staging/{b}" for b in range(1, parts + 1)]


def _arrive(spark, staging, topic_dir, name):
    files = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.FileSystem.getLocal(conf)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(topic_dir))
    fs.rename(jvm.org.apache.hadoop.fs.Path(os.path.join(staging, files[0])), jvm.org.apache.hadoop.fs.Path(f"{topic_dir}/{name}.parquet"))


def test_decode_matches_json_module(spark, odd):
    msgs = spark.read.parquet(odd + "/view_messages.parquet")
    decoded = topic.decode(msgs).collect()
    for r in decoded:
        want = _expected_good(bytes(r.value))
        if want is None:
            assert r.reason is not None, bytes(r.value)
        else:
            assert r.reason is None, (bytes(r.value), r.reason)
            assert (r.event_id, r.user_id, r.chapter_id, r.viewed_at, r.seconds) == want


def test_decode_odd_payloads(spark):
    # Made-up payloads, each broken in one way, for the test.
    values = [
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-02-29T23:59:59.999Z"}',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2023-02-30T00:00:00.000Z"}',
        b'{"event_id":1,"user_id":"2","chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z"}',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z","seconds":1.5}',
        b'[1, 2]',
        b'\xff\xfe{}',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01 00:00:00"}',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z"} more',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z"}]',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z"}{"event_id":2}',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z"},{"event_id":2}',
        b"{'event_id':1,'user_id':2,'chapter_id':3,'viewed_at':'2024-01-01T00:00:00Z'}",
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z","seconds":NaN}',
        b'{"event_id":1,"user_id":2,"chapter_id":3,"viewed_at":"2024-01-01T00:00:00Z\\n"}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    reasons = [r.reason for r in topic.decode(df).collect()]
    assert reasons[0] is None
    assert all(x is not None for x in reasons[1:])


def test_ingestion_survives_restart_and_replay(spark, sf001, scratch):
    staging = _split_topic(spark, sf001, scratch, 4)
    topic_dir = f"{scratch}/topic"
    out = f"{scratch}/ingest"
    for i in (1, 2):
        _arrive(spark, staging[i - 1], topic_dir, f"part-{i}")
    stream = topic.topic_stream(spark, topic_dir, files_per_batch=1)
    topic.run_ingestion(stream, out)
    for i in (3, 4):
        _arrive(spark, staging[i - 1], topic_dir, f"part-{i}")
    stream = topic.topic_stream(spark, topic_dir, files_per_batch=1)
    topic.run_ingestion(stream, out)
    events = sorted(map(tuple, topic.read_events(spark, out + "/events").collect()))
    report = sorted(map(tuple, topic.read_report(spark, out + "/report").collect()))
    quarantine = topic.read_quarantine(spark, out + "/quarantine").count()

    # Replay the last batch: forget its commit and run again.
    commits = out + "/checkpoints/events/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    stream = topic.topic_stream(spark, topic_dir, files_per_batch=1)
    topic.run_ingestion(stream, out)
    assert sorted(map(tuple, topic.read_events(spark, out + "/events").collect())) == events
    assert sorted(map(tuple, topic.read_report(spark, out + "/report").collect())) == report

    msgs = spark.read.parquet(sf001 + "/view_messages.parquet").collect()
    good = {}
    bad = 0
    for m in msgs:
        g = _expected_good(bytes(m.value))
        if g is None:
            bad += 1
        else:
            good.setdefault(g[0], g)
    assert events == sorted(good.values())
    assert quarantine == bad
    day = {}
    for e in good.values():
        key = (e[3].date(), e[2])
        d = day.setdefault(key, [set(), set(), 0])
        d[0].add(e[0]); d[1].add(e[1]); d[2] += e[4] or 0
    assert report == sorted((k[0], k[1], len(v[0]), len(v[1]), v[2]) for k, v in day.items())


def test_publish_round_trip(spark, odd):
    out = topic_jobs.publish_views_to_topic(spark, odd).collect()
    views = spark.read.parquet(odd + "/chapter_views.parquet").collect()
    assert len(out) == len(views)
    got = sorted((bytes(r.key).decode(), json.dumps(json.loads(bytes(r.value)), sort_keys=True)) for r in out)
    want = sorted(
        (str(v.user_id), json.dumps({"user_id": v.user_id, "chapter_id": v.chapter_id,
                                      "date_and_time": v.date_and_time.strftime("%Y-%m-%dT%H:%M:%S.%f") if v.date_and_time else None}, sort_keys=True))
        for v in views
    )
    assert got == want


def _write_lines(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_keyed_line_stream_resumes(spark, scratch):
    folder = scratch + "/logs"
    os.makedirs(folder)
    # Made-up view-log lines, some malformed on purpose.
    _write_lines(folder + "/views-0001.csv", ["1,2,2023-01-01 00:00:00.000000", "7", "", " 8 , 9,x"])
    _write_lines(folder + "/views-0002.csv", ["3,,", "4,5,2023-01-02 00:00:00.000000"])
    _write_lines(folder + "/other.txt", ["9,9,9"])
    out = logs.keyed_line_stream(spark, folder, scratch + "/out", files_per_batch=1)
    first = sorted(map(tuple, logs.read_keyed_lines(spark, out).collect()), key=repr)
    _write_lines(folder + "/views-0003.csv", ["6,7,2023-01-03 00:00:00.000000"])
    logs.keyed_line_stream(spark, folder, scratch + "/out", files_per_batch=1)
    second = sorted(map(tuple, logs.read_keyed_lines(spark, out).collect()), key=repr)
    want = [("1", "2,2023-01-01 00:00:00.000000"), (None, "7"), (None, ""), (" 8 ", " 9,x"), ("3", ","),
            ("4", "5,2023-01-02 00:00:00.000000")]
    assert first == sorted(want, key=repr)
    assert second == sorted(want + [("6", "7,2023-01-03 00:00:00.000000")], key=repr)


def test_view_log_loading_quarantines_malformed_lines(spark, scratch):
    folder = scratch + "/logs"
    os.makedirs(folder)
    # Made-up view-log lines, some malformed on purpose.
    _write_lines(folder + "/views-a.csv", ["1,2,2023-01-01 00:00:00.000000", "1,2,2023-01-01 00:00:00.000000", "7", "", "x1,2,", "3,,"])
    _write_lines(folder + "/views-b.csv", ["4,5", "99999999999,6,"])
    _write_lines(folder + "/skip.txt", ["5,5,5"])
    typed = logs.load_view_logs(spark, folder, scratch + "/out")
    assert sorted(map(tuple, typed.collect())) == [(1, 2), (1, 2), (4, 5), (99999999999, 6)]
    assert spark.read.parquet(scratch + "/out/quarantine").count() == 4


def test_view_log_loading_parses_lines_once_for_both_tables(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/logs")
    # Made-up view-log lines, some malformed on purpose.
    _write_lines(f"{scratch}/logs/views-a.csv", ["1,2,", "1,2,", "", "", "7", ",3,", "3,,", "4,99999999999", "5, 6"])
    plans = []
    for name in ("write_table", "write_and_reload"):
        def write(df, path, original=getattr(logs, name)):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return original(df, path)

        monkeypatch.setattr(logs, name, write)
    typed = logs.load_view_logs(spark, f"{scratch}/logs", f"{scratch}/out")
    assert len(plans) == 2 and all("InMemoryRelation" in plan for plan in plans)
    assert typed.columns == ["user_id", "chapter_id"] and sorted(map(tuple, typed.collect())) == [(1, 2), (1, 2)]
    user, chapter = "user_id not a whole number", "chapter_id not a whole number"
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantine.columns == ["line", "reason"]
    assert sorted(map(tuple, quarantine.collect())) == [("", user), ("", user), (",3,", user), ("3,,", chapter), ("4,99999999999", chapter), ("5, 6", chapter), ("7", chapter)]


def test_late_files_and_bad_batches_lose_nothing(spark, tiny, scratch):
    """One file per partition, newest first, after a first file of bad messages only."""
    source = spark.read.parquet(tiny + "/view_messages.parquet")
    staged = [source.where(topic.F.col("partition") == p).orderBy(F.desc("timestamp")) for p in range(7, -1, -1)]
    bad = source.limit(3).withColumn("value", F.lit("{}").cast("binary"))
    out, folder = f"{scratch}/ingest", f"{scratch}/topic"
    for number, part in enumerate([bad, *staged]):
        part.coalesce(1).write.mode("append").parquet(folder)
        if number in (0, 8):
            topic.run_ingestion(topic.topic_stream(spark, folder, files_per_batch=1), out)
    good = {g[0]: g for m in source.collect() if (g := _expected_good(bytes(m.value)))}
    assert sorted(map(tuple, topic.read_events(spark, f"{out}/events").collect())) == sorted(good.values())
    assert topic.read_report(spark, f"{out}/report").agg(F.sum("views")).first()[0] == len(good)


def test_damaged_output_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/events")
    with open(f"{scratch}/events/part-0.parquet", "w") as damaged:
        damaged.write("not parquet")
    with pytest.raises(Exception):
        topic.read_events(spark, f"{scratch}/events").collect()


def test_whole_table_is_written_now_and_then(spark, scratch, monkeypatch):
    from lectern.streaming import changes

    monkeypatch.setattr(changes, "WHOLE_EVERY", 3)
    schema, merge = "k long, v string", changes.newest(["k"])
    for batch in (0, 1, 2, 2, 3):
        changes.write_changes(spark.createDataFrame([(batch, f"new {batch}"), (9, f"last {batch}")], schema), scratch, batch, schema, merge)
    assert sorted(map(tuple, changes.read_changes(spark, scratch, schema, merge).collect())) == [(0, "new 0"), (1, "new 1"), (2, "new 2"), (3, "new 3"), (9, "last 3")]
    assert spark.read.parquet(f"{scratch}/batch=2").count() == 4 and spark.read.parquet(f"{scratch}/batch=1").count() == 2
    assert changes.read_changes(spark, f"{scratch}/none", schema, merge).count() == 0


def test_sessions_survive_restart_late_events_and_replay(spark, scratch):
    from lectern.streaming.sessions import run_sessions

    start = dt.datetime(2024, 3, 1, 12)
    schema = "topic string, partition int, offset long, timestamp timestamp_ntz, key binary, value binary"

    def arrive(number, events):
        rows = []
        for offset, (event, user, minute, late) in enumerate(events):
            at = start + dt.timedelta(minutes=minute)
            value = {"event_id": event, "user_id": user, "chapter_id": event % 2, "viewed_at": at.isoformat() + "Z", "seconds": 10}
            rows.append(("views", 0, number * 100 + offset, at + dt.timedelta(minutes=late), None, json.dumps(value).encode()))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")

    def table():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/topic")
        return sorted((r.user_id, int((r.session_start - start).total_seconds() // 60), int((r.session_end - start).total_seconds() // 60), r.views, r.chapters, r.watch_seconds) for r in run_sessions(stream, f"{scratch}/out").collect())

    # Made-up events: (event, user, minute, minutes late).
    arrive(1, [(1, 7, 0, 0), (2, 7, 20, 0), (3, 7, 80, 0), (4, 8, 5, 0)])
    assert table() == [(7, 0, 20, 2, 2, 20), (7, 80, 80, 1, 1, 10), (8, 5, 5, 1, 1, 10)]
    # A day on, an event of the day before joins two sessions; another one comes again.
    arrive(2, [(5, 8, 1500, 0), (6, 7, 50, 1450), (2, 7, 20, 1480)])
    joined = [(7, 0, 80, 4, 2, 40), (8, 5, 5, 1, 1, 10), (8, 1500, 1500, 1, 1, 10)]
    assert table() == joined
    commits = f"{scratch}/out/checkpoint/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    assert table() == joined


def test_changed_sessions_need_no_work_per_viewer_in_python(spark):
    from lectern.streaming.sessions import GAP, STORED_SCHEMA, changed_sessions

    known = spark.createDataFrame([(1, 0, 10, 2, 5, [1, 2]), (1, 2 * GAP, 2 * GAP + 5, 1, 5, [2]), (2, 0, 0, 1, 1, [1])], STORED_SCHEMA)
    events = spark.createDataFrame([(1, GAP + 10, GAP + 10, 1, 3, [3]), (2, GAP + 1, GAP + 1, 1, 4, [1])], STORED_SCHEMA)
    changed = changed_sessions(known, events)
    found = sorted((*r[:5], sorted(r.chapters)) for r in changed.collect())
    assert found == [(1, 0, 2 * GAP + 5, 4, 13, [1, 2, 3]), (1, 2 * GAP, 2 * GAP + 5, 0, 0, []), (2, GAP + 1, GAP + 1, 1, 4, [1])]
    assert "Pandas" not in changed._jdf.queryExecution().toString()


def test_decode_xml_payloads(spark):
    # Made-up payloads; all but the first two are broken.
    rest = "<chapter_id>3</chapter_id><viewed_at>2024-01-01T00:00:00Z</viewed_at>"
    whole = f"<view><event_id>1</event_id><user_id>2</user_id>{rest}</view>"
    values = [
        whole,
        f" <view>\n {rest} <seconds> 4 </seconds><user_id>2</user_id><event_id>1</event_id></view>\n",
        whole.removesuffix("</view>"),
        whole + whole,
        whole + "x",
        whole.replace("</user_id>", "</user>"),
        whole.replace(">2<", ">two<"),
        whole.replace("</view>", "<seconds>x</seconds></view>"),
        whole.replace("<user_id>2</user_id>", ""),
        "<view/>",
    ]
    rows = topic.decode(spark.createDataFrame([(v.encode(),) for v in values], "value binary"), xml=True).collect()
    assert [(r.event_id, r.user_id, r.chapter_id, r.seconds, r.format, r.reason) for r in rows[:2]] == [(1, 2, 3, None, "xml", None), (1, 2, 3, 4, "xml", None)]
    assert all(r.reason for r in rows[2:])


def test_filter_on_good_events_parses_each_payload_at_most_twice(spark, tiny, capsys):
    from lectern.streaming.topic import decode, good_events

    good_events(decode(spark.read.parquet(f"{tiny}/view_messages.parquet"), xml=True)).explain()
    assert 1 <= capsys.readouterr().out.count("from_xml(") <= 2


def _messages(spark, folder, numbers):
    """One more file of made-up messages: for each number a good one, its redelivery, a broken one and one without a value."""
    at = dt.datetime(2024, 1, 1)
    rows = []
    for n in numbers:
        good = json.dumps({"event_id": n, "user_id": 1, "chapter_id": n % 2, "viewed_at": f"2024-0{1 + n % 3}-01T00:00:00Z"}).encode()
        rows += [(0, 4 * n + i, at, None if i else b"1", value) for i, value in enumerate([good, good, b"<view>", None])]
    spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp_ntz, key binary, value binary").coalesce(1).write.mode("append").parquet(folder)


def _ingested(spark, out):
    events = sorted(r.event_id for r in topic.read_events(spark, f"{out}/events").collect())
    quarantine = topic.read_quarantine(spark, f"{out}/quarantine")
    assert {(r.key, r.value and bytes(r.value)) for r in quarantine.collect()} == {(None, b"<view>"), (None, None)}
    return events, sorted(r.offset for r in quarantine.collect())


def test_one_query_reads_and_decodes_each_message_once(spark, scratch, capsys):
    _messages(spark, f"{scratch}/topic", [1, 2])
    stream = topic.topic_stream(spark, f"{scratch}/topic", files_per_batch=1)
    topic.run_ingestion(stream, f"{scratch}/out", xml=True)
    assert os.listdir(f"{scratch}/out/checkpoints") == ["events"]
    topic._batch_rows(topic.decode(spark.read.parquet(f"{scratch}/topic"), xml=True), True).explain()
    assert capsys.readouterr().out.count("from_xml(") == 1

    _messages(spark, f"{scratch}/topic", [2, 3])
    wanted = ([1, 2, 3], [6, 7, 10, 11, 10, 11, 14, 15])
    topic.run_ingestion(stream, f"{scratch}/out", xml=True)
    assert _ingested(spark, f"{scratch}/out") == (wanted[0], sorted(wanted[1]))
    # Replay the last batch: forget its commit and run again.
    for name in ("1", ".1.crc"):
        os.remove(f"{scratch}/out/checkpoints/events/commits/{name}")
    topic.run_ingestion(stream, f"{scratch}/out", xml=True)
    assert _ingested(spark, f"{scratch}/out") == (wanted[0], sorted(wanted[1]))


@pytest.mark.parametrize("first", [["events"], ["quarantine"], ["quarantine", "events"]])
def test_tables_begun_apart_go_on_without_loss(spark, scratch, first):
    _messages(spark, f"{scratch}/topic", [1, 2])
    stream = topic.topic_stream(spark, f"{scratch}/topic")
    for output in first:
        topic.run_ingestion(stream, f"{scratch}/out", (output,))
    _messages(spark, f"{scratch}/topic", [3])
    topic.run_ingestion(stream, f"{scratch}/out")
    assert _ingested(spark, f"{scratch}/out") == ([1, 2, 3], [6, 7, 10, 11, 14, 15])
