import pytest
from pyspark.sql import functions as F

from lectern.functions.text import tokens


def _lines(spark, texts):
    rows = [(i, 1 + i % 2, 1, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, course_id int, chapter_id int, line_no int, text string")


def test_long_dotted_runs(spark):
    text = spark.createDataFrame([("ab." * 20000 + "c 1.5 U.S.",)], "t string")
    got = text.select(tokens(F.col("t")).alias("x")).first().x
    assert got == ["ab." * 20000 + "c", "1", ".", "5", "U.S", "."]
