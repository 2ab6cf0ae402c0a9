from collections import Counter

import pytest

from lectern.functions.text import WORD_PATTERN
from lectern.plans import search as se
from tests.oracle import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(se.subtitle_search_job(spark, data_dir), data_dir, se.SUBTITLE_SEARCH_SQL)


def test_search_on_small_rows(spark, scratch):
    lines = spark.createDataFrame([(1, "Spark joins, Spark sorts"), (1, None), (2, "sorts"), (3, "..."), (4, "SPARK")], "chapter_id int, text string")
    index = se.build_index(lines, f"{scratch}/index")
    queries = spark.createDataFrame([(7, "spark SPARK!"), (8, "nothing here"), (9, None), (10, "sorts")], "q int, t string")
    found = [(r.q, r["rank"], r.document) for r in se.search(queries, index, "q", "t").orderBy("q", "rank").collect()]
    assert found == [(7, 1, 4), (7, 2, 1), (10, 1, 2), (10, 2, 1)]
    again = se.search(queries.where("q = 10"), index, "q", "t", k=1).collect()
    assert [(r.document, r["rank"]) for r in again] == [(2, 1)]


def test_search_without_documents(spark, scratch):
    index = se.build_index(spark.createDataFrame([], "chapter_id int, text string"), f"{scratch}/index")
    assert se.search(spark.createDataFrame([(1, "a")], "q int, t string"), index, "q", "t").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_pairs_within_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duckdb_rows(data_dir, f"SELECT regexp_extract_all(lower(text), '{WORD_PATTERN}') FROM subtitle_lines WHERE text IS NOT NULL")
    true = Counter(pair for (words,) in rows for pair in zip(words, words[1:]))
    total = sum(true.values())
    found = se.frequent_word_pairs(spark, data_dir).collect()
    estimates = {(r.first_word, r.second_word): r.occurrences_estimate for r in found}
    assert len(estimates) == len(found) and {r.total_pairs for r in found} == {total}
    assert {p for p, n in true.items() if n >= total / 10_000} <= set(estimates)
    assert all(true[p] >= total / 20_000 and abs(n - true[p]) <= total / 20_000 for p, n in estimates.items())


def test_frequent_pairs_among_many_rare_ones(spark):
    """With more different pairs than a sketch follows, the frequent ones are still found."""
    letters = "translate(cast({} as string), '0123456789', 'abcdefghij')"
    rare = spark.range(1_200_000).selectExpr(f"concat('x', {letters.format('id')}, ' y') as text")
    lines = rare.unionByName(spark.range(400).selectExpr("'Often, used' as text")).repartition(16)
    (row,) = se.frequent_pairs(lines).collect()
    assert (row.first_word, row.second_word, row.total_pairs) == ("often", "used", 1_200_400)
    assert 400 <= row.occurrences_estimate <= 400 + 1_200_400 / 50_000


def test_pairs_of_repeated_words(spark):
    lines = spark.createDataFrame([("a a, A",), ("b",), ("",), (None,)], "text string")
    assert [tuple(r) for r in se.frequent_pairs(lines).collect()] == [("a", "a", 2, 2)]
    assert se.frequent_pairs(lines.where("text is null")).isEmpty()
