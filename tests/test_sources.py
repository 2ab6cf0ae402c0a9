import os

import pandas as pd
from pyspark.sql import functions as F

from lectern.operators.python_columns import with_python_column
from lectern.sources.files import read_csv, read_tsv, write_csv
from lectern.streaming.topic import publish_stream, view_messages_from_log


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_text_exactly(spark, odd, scratch):
    raw = spark.read.parquet(odd + "/exam_results.parquet")
    write_csv(raw.repartition(3), scratch + "/exams", null_marker="\\N")
    parts = [os.path.join(scratch, "exams", f) for f in os.listdir(scratch + "/exams") if f.endswith(".csv")]
    assert len(parts) == 3
    back = read_csv(spark, parts, null_marker="\\N")
    assert back.columns == raw.columns
    assert all(t == "string" for _, t in back.dtypes)
    assert _rows(back) == _rows(raw)


def test_csv_inferred_types_and_quoting(spark, scratch):
    path = scratch + "/small.csv"
    with open(path, "w") as f:
        # Made-up rows: a padded header, a quoted comma and a short line.
        f.write("   CompetitorID,Gender,Age,Name\n1,M,23,\"Smith, J\"\n2,F,21,Lee\n3,F\n")
    df = read_csv(spark, path, infer_schema=True)
    assert dict(df.dtypes)["Age"] == "int"
    rows = df.orderBy(df.columns[0]).collect()
    assert rows[0]["Name"] == "Smith, J"
    assert rows[2]["Age"] is None


def test_tsv_with_embedded_newline(spark, scratch):
    path = scratch + "/reviews.tsv"
    with open(path, "w") as f:
        # Made-up reviews for the test.
        f.write('label\treview\npos\t"good\nfun"\nneg\tbad\n')
    rows = read_tsv(spark, path).orderBy("label").collect()
    assert [(r.label, r.review) for r in rows] == [("neg", "bad"), ("pos", "good\nfun")]


def test_python_column(spark):
    df = spark.createDataFrame([("a b",), (None,), ("",)], "text string")
    out = with_python_column(df, "n", lambda s: s.str.split().str.len().astype("float"), ["text"], "double")
    assert sorted((r.text, r.n) for r in out.collect() if r.text is not None) == [("", 0.0), ("a b", 2.0)]


def test_publish_stream_equals_batch(spark, odd, scratch):
    views = spark.read.parquet(odd + "/chapter_views.parquet")
    views.repartition(3).write.parquet(scratch + "/log")
    stream = spark.readStream.schema(views.schema).option("maxFilesPerTrigger", 1).parquet(scratch + "/log")
    publish_stream(stream, scratch + "/topic", scratch + "/ckpt").awaitTermination()
    got = spark.read.parquet(scratch + "/topic")
    want = view_messages_from_log(views)
    assert _rows(got) == _rows(want)
