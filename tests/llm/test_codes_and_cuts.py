"""Fingerprints, vector codes and moved middles against brute-force versions, and on odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash

from lectern.llm import fill_middle, simhash, vector_codes
from lectern.sources import read_table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---- fill in the middle


def expected_middle(doc_id, text):
    units = UNIT.findall(text)
    a, b, chosen, order = (int(sha(f"42:{doc_id}")[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", None, None, sha(text), sha(text)
    first, second = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    suffix_first = order % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if suffix_first else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if suffix_first else "psm", len(prefix), len(middle), sha(output), sha(text)


def test_middles_equal_plain_cuts(spark, folder):
    known = texts(spark, folder)
    rows = fill_middle.document_middles(spark, folder).collect()
    assert len(rows) == read_table(spark, folder, "documents").count()
    for row in rows:
        assert tuple(row)[1:] == expected_middle(row.doc_id, known[row.doc_id])


def test_middles_of_odd_texts(spark):
    # Made-up texts: missing, blank, marked, with wide characters and very long ones.
    odd = [None, "", " ", "a", " a\tb ", "x<S>y", "😀 é  \n z", "word " * 5000, "x" * 50000, "   "]
    rows = [(i, odd[i % len(odd)], "kept") for i in range(40)] + [(None, "one two", "kept"), (7, odd[7], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fim string")
    made, name = fill_middle.fill_in_middle(docs)
    found = made.withColumn("back", fill_middle.restore(made[name]["output"], made[name]["form"])).collect()
    assert len(found) == len(rows) and {r.fim for r in found} == {"kept"}
    for r in found:
        assert r.back == (r.text or "")
        if r.doc_id is not None:
            assert (r[name].n, r[name].form, r[name].prefix_chars, r[name].middle_chars) == expected_middle(r.doc_id, r.text or "")[:4]
    assert fill_middle.fill_in_middle(docs.limit(0))[0].count() == 0


def test_unit_list_finds_every_rank(monkeypatch):
    monkeypatch.setattr(fill_middle, "WINDOW", 7)
    chance = random.Random(5)
    for size in [0, 1, 7, 8, 14, 300]:
        text = "".join(chance.choice("ab é\n\t") for _ in range(size))
        units = UNIT.findall(text)
        listed = fill_middle.UnitList(text)
        assert [listed.code_points(r) for r in range(len(units) + 1)] == [len("".join(units[:r])) for r in range(len(units) + 1)]


# ---- fingerprints


def expected_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    """Smallest id reachable over fingerprints that differ in at most four bits."""
    home = {i: i for i in prints}

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = root(i), root(j)
                home[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_fingerprints_and_groups(spark, folder):
    prints = {i: expected_fingerprint(t) for i, t in texts(spark, folder).items()}
    groups = expected_groups(prints)
    rows = simhash.document_fingerprints(spark, folder).collect()
    assert sorted(tuple(r) for r in rows) == sorted((i, f"{prints[i]:016x}", groups[i]) for i in prints)


def test_similar_fingerprints_over_several_blocks(spark, scratch, monkeypatch):
    chance = random.Random(3)
    # Families of similar fingerprints, one of them large, among random ones.
    values = {chance.getrandbits(64) for _ in range(300)}
    for size in (500, 20, 5):
        middle = chance.getrandbits(64)
        for _ in range(size):
            values.add(middle ^ sum(1 << b for b in chance.sample(range(64), chance.randint(0, 5))))
    monkeypatch.setattr(simhash, "BLOCK", 16)
    monkeypatch.setattr(simhash, "TOGETHER", 64)
    signed = {v - (v >> 63 << 64): v for v in values}
    found = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), scratch).collect()
    home = {v: v for v in signed}
    for a, b in found:
        old, new = max(home[a], home[b]), min(home[a], home[b])
        home = {v: new if h == old else h for v, h in home.items()}
    expected = expected_groups(signed)
    assert home == expected and len(set(expected.values())) > 100


def test_fingerprints_of_odd_rows(spark):
    # Made-up rows: missing texts and ids, repeats, one very long text.
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n", "a"), (4, "one", "a"), (4, "one", "a"), (None, "ONE", "b"), (None, None, "b"), (9, "word " * 90000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.fingerprint_groups(docs).collect()}
    one, many = (expected_fingerprint(t) for t in ("one", "word " * 5))
    assert found == {(i, v - (v >> 63 << 64), c) for i, v, c in [(1, 0, 1), (2, 0, 1), (3, 0, 1), (None, 0, 1), (4, one, 4), (None, one, 4), (9, many, 9)]}
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


# ---- vector codes


def expected_codes(vectors, parts=16, entries=64, rounds=2):
    """Nearest entries and errors by comparing every part with every entry."""
    points = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        distances = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part in range(0 if last else parts):
            for entry in set(codes[:, part]):
                mine = points[codes[:, part] == entry, part]
                books[part, entry] = [math.floor(int(s) / len(mine)) if abs(int(s)) < 2**50 else int(s) // len(mine) for s in mine.sum(axis=0)]
    return codes, distances.min(axis=2).sum(axis=1), books


def test_codes_equal_full_comparison(spark, folder):
    rows = sorted(read_table(spark, folder, "embeddings").collect(), key=lambda r: r.vec_id)
    rows = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    codes, errors, books = expected_codes([r.embedding for r in rows])
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, errors):
        by_label[r.label] = by_label.get(r.label, 0) + int(e)
    expected = {r.vec_id: ("".join(f"{c:02x}" for c in code), int(e), by_label[r.label], checksum) for r, code, e in zip(rows, codes, errors)}
    found = vector_codes.embedding_codes(spark, folder).collect()
    assert len(found) == len(rows) and {r.vec_id: tuple(r)[1:] for r in found} == expected


@pytest.mark.parametrize("kind", ["equal", "grid", "clusters"])
def test_trees_decide_like_a_full_comparison(kind):
    chance = np.random.default_rng(11)
    points = {
        "equal": np.full((700, 4), 3),
        "grid": chance.integers(-3, 3, (3000, 4)),
        "clusters": (chance.integers(-9, 9, (3000, 1)) * 100 + chance.integers(-4, 5, (3000, 4))),
    }[kind].astype(np.int64)
    balls = vector_codes.Balls(points)
    assert sorted(balls.members) == list(range(len(points)))
    trees = {name: np.array(getattr(balls, name)) for name in ("members", "first", "last", "next", "radius", "total")}
    entries = np.concatenate([points[:40], points[:5]])
    nearest, seen = np.full(len(points), -1), 0
    for first, last, entry, total in vector_codes.owners(points, trees, entries):
        nearest[trees["members"][first:last]] = entry
        seen = seen + np.atleast_2d(total).sum(axis=0)
    assert (nearest == ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)).all() and (seen == points.sum(axis=0)).all()


def test_codes_of_odd_rows(spark):
    # Made-up rows: missing and broken vectors, repeats, other lengths, a column named like a result.
    good = [0.5, -0.25] * 16
    rows = [(1, good, "a"), (1, good, "a"), (2, None, "a"), (3, [None] + good[1:], "a"), (4, [float("nan")] + good[1:], "a"), (5, [float("-inf")] + good[1:], "a"), (6, good[:16], "a"), (None, [-x for x in good], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string")
    made, books = vector_codes.compress_vectors(table, "vec_id", "embedding")
    assert made.columns == ["vec_id", "code", "code_", "error"] and books.shape == (16, 3, 2)
    assert sorted(map(tuple, made.collect()), key=repr) == sorted([(1, "a", "00" * 16, 0), (1, "a", "00" * 16, 0), (None, None, "02" * 16, 0)], key=repr)
    assert vector_codes.compress_vectors(table.limit(0), "vec_id", "embedding")[0].count() == 0
