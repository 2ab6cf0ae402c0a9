import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.functions.numeric import digits_as
from lectern.operators.relational import global_index


def _lexicon(spark, rows):
    return spark.createDataFrame(rows, "word string, kind string, valence double")


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.format_string("w%05d", (F.col("id") * 7919) % 5000).alias("word")).repartition(13)
    rows = global_index(df, "word", "i").collect()
    assert sorted(r.i for r in rows) == list(range(5000))
    assert all(r.word == f"w{r.i:05d}" for r in rows)


def test_digits_followed_by_a_line_break_are_no_number(spark):
    assert spark.range(1).select(digits_as(F.lit("85\n"), "int")).first()[0] is None
