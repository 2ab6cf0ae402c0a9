"""Dictionary phrases in token arrays."""

from lectern.operators.phrases import phrase_mentions


def test_longest_phrase_from_the_left(spark):
    # Made-up lines and names that overlap.
    names = [(["New", "York"], "PLACE"), (["York"], "PLACE"), (["York", "Minster", "Tower"], "PLACE"), (["Ann"], "PERSON"), (["Ann"], "PLACE"), (["a", "a"], "PERSON"), ([], "PLACE")]
    lines = {1: "New York Minster Tower", 2: "York Minster Tower York", 3: "Ann paid $ 6 million to York Minster", 4: "a a a a a", 5: "$ $ 7 thousands", 6: "", 7: "$", 8: "a " * 3001}
    rows = [(i, t.split()) for i, t in lines.items()] + [(9, None)]
    found = phrase_mentions(spark.createDataFrame(rows, "line_id long, tokens array<string>"), spark.createDataFrame(names, "phrase array<string>, label string")).collect()
    assert sorted(tuple(r) for r in found if r.line_id < 8) == [
        (1, 0, 2, "New York", "PLACE"),
        (2, 0, 3, "York Minster Tower", "PLACE"),
        (2, 3, 1, "York", "PLACE"),
        (3, 0, 1, "Ann", "PERSON"),
        (3, 2, 3, "$6 million", "MONEY"),
        (3, 6, 1, "York", "PLACE"),
        (4, 0, 2, "a a", "PERSON"),
        (4, 2, 2, "a a", "PERSON"),
        (5, 1, 2, "$7", "MONEY"),
    ]
    assert sorted(r.position for r in found if r.line_id == 8) == list(range(0, 3000, 2))
