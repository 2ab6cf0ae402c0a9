"""Text operators against brute-force versions on whole small tables and on odd rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import string
import zlib

import pytest

import corpus_pipeline
from lectern.llm import decontamination, language_model, licenses, near_duplicates, packing, pii, quality, sharding
from lectern.sources import read_table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: missing, empty, repeated, very short and very long ones.
ODD_TEXTS = [None, "", " \n ", "word", "Word", "a b c d e f", "a b c d e f", "the " * 3000, "x" * 20000, "é" * 30 + " MIT License", "apache license apache license"]
ODD_ROWS = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, "word"), (None, "no id here"), (None, None)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd rows with extra columns whose names operators might use themselves."""
    rows = [(i, t, "s", 1, "k") for i, t in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, found_id long, class string")


@pytest.fixture(scope="module", params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def test_license_places(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    known = texts(spark, folder)
    for row in licenses.document_licenses(spark, folder).collect():
        words = WORD.findall(known[row.doc_id].translate(LOWER))
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == expected
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_short_bsd_notices(spark):
    notices = ["Released under the BSD License.", "SPDX: BSD-3-Clause", "BSD 2-Clause"]
    docs = spark.createDataFrame([(n,) for n in notices], "text string")
    assert [[m.label for m in r.found.matches] for r in docs.select(licenses.license_matches(docs).alias("found")).collect()] == [["bsd"]] * 3


def test_short_license_names(spark):
    notices = {"SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache", "SPDX-License-Identifier: GPL-3.0-or-later": "gpl", "The MIT team and Apache helicopters": ""}
    docs = spark.createDataFrame([(n,) for n in notices], "text string")
    found = docs.select("text", licenses.license_matches(docs).alias("found")).collect()
    assert {r.text: ",".join(m.label for m in r.found.matches) for r in found} == notices
    assert docs.where("false").select(licenses.license_matches(docs.where("false"))).count() == 0


def test_quality_measures(spark, folder):
    known = texts(spark, folder)
    for row in quality.document_quality(spark, folder).collect():
        text = known[row.doc_id]
        words, windows = SPACED.findall(text), collections.defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i : i + 8])].append(i)
        repeated = {j for found in windows.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (row.n_dup_lines, row.n_repeat_words, row.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row.kept)


def test_sentences_with_a_listed_phrase_stay(spark):
    # Made-up lines.
    stay = ["You should read more books this year.", "She had to sign in at the front desk.", "Follow us through the old town, said the guide."]
    go = ["Read more", "Sign in | Log in", "© 2020 Site. All rights reserved.", "This site uses cookies."]
    row = spark.createDataFrame([("\n".join([*stay, *go]),)], "text string").select(quality.clean_lines(quality.F.col("text")).alias("t")).first()
    assert row.t.split("\n") == stay


def test_failing_lines_go(spark):
    # Made up: a menu, a line of marks and a boilerplate line around two sentences.
    text = "Home | News | Sport | About | Contact\nA first sentence that stays.\n*** ### *** ### ***\nAll rights reserved.\nThe last one stays too."
    row = spark.createDataFrame([(text,)], "text string").select(quality.clean_lines(quality.F.col("text")).alias("t")).first()
    assert row.t == "A first sentence that stays.\nThe last one stays too."


def contained(words, items, window=13):
    """Hit positions and ids of contained items, by trying every window everywhere."""
    hit, found = set(), set()
    for item, text in items:
        own = WORD.findall((text or "").translate(LOWER))
        size = min(window, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_contamination(spark, folder):
    known, items = texts(spark, folder), [(r.item_id, r.text) for r in read_table(spark, folder, "benchmark").collect()]
    for row in list(decontamination.document_contamination(spark, folder).collect())[:150]:
        words = WORD.findall(known[row.doc_id].translate(LOWER))
        hit, found = contained(words, items)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(row) == (row.doc_id, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def test_contamination_by_short_and_common_items(spark, odd_rows):
    items = spark.createDataFrame([(1, "the"), (2, "a b"), (2, "a b"), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.n_words): (r.n_hit, r["items"], r.copies) for r in decontamination.contained_items(odd_rows, items).collect()}
    assert found[7, 3000] == (3000, [1], 1) and found[5, 6] == (2, [2], 1) and found[3, 1] == (0, [], 2) and found[0, 0] == (0, [], 1)
    left = decontamination.drop_contaminated(odd_rows, items)
    assert left.columns == odd_rows.columns and left.count() == len(ODD_ROWS) - 3


def groups(rows):
    """(set size, smallest linked id) per id, comparing all pairs."""
    sets = {}
    for i, text in rows.items():
        words = SPACED.findall(text.translate(LOWER))
        sets[i] = frozenset(tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))) if words else frozenset()
    name, ids = {i: i for i in sets}, sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            both = len(sets[i] & sets[j])
            if both and name[i] != name[j] and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


def test_near_duplicate_groups(spark, folder):
    expected = groups(texts(spark, folder))
    got = near_duplicates.document_groups(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_of_one_text_that_differ_among_themselves(spark):
    # Made up: each copy changes other words, so links lead through few texts.
    base = [f"w{i}" for i in range(150)]
    rows = {n: " ".join(f"n{n}" if (i * 7 + n * 13) % 150 < n % 4 else w for i, w in enumerate(base)) for n in range(60)}
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(rows)


def test_similarity_is_chosen_by_the_caller(spark):
    # Made-up texts that share 82 % of their shingles.
    words = [f"w{i}" for i in range(104)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:94], *"abcdefghij"]))], "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(docs, percent=85).count() == 2
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()] == [1]
    assert (near_duplicates.band_rows(85), near_duplicates.band_rows(80)) == (6, 5)


def test_dropping_near_duplicates_keeps_one_of_each(spark, odd_rows):
    left = near_duplicates.drop_near_duplicates(odd_rows)
    kept = sorted((str(r.doc_id), (r.text or "")[:12]) for r in left.collect())
    assert left.columns == odd_rows.columns
    assert [k for k in kept if k[1] == "word"] == [("3", "word")] and ("5", "a b c d e f") in kept and ("6", "a b c d e f") not in kept
    assert sum(k[1].strip() == "" for k in kept) == 4


def test_packed_pieces_cover_every_document(spark, odd_rows):
    rows = packing.pack_documents(odd_rows).collect()
    encode = packing.byte_encoder(None)
    wanted = collections.Counter((i, len(encode(t or "")) + 1) for i, t in ODD_ROWS)
    covered, sequences = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids)) and len(r.ids) == r.length
        covered[r.doc_id, r.doc_tokens] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {k: k[1] * n for k, n in wanted.items()}
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.SEQUENCE


def test_windows_are_nearly_full():
    sizes = [(i * 37) % 512 + 1 for i in range(1000)]
    packed = packing.pack(sizes)
    assert sorted(i for w in packed for i in w) == list(range(1000))
    assert sum(sizes) > 0.98 * packing.SEQUENCE * len(packed)


def test_shards(spark, odd_rows, scratch):
    name = sharding.write_shards(odd_rows, "doc_id", [1.0, 2.0, 0.0], f"{scratch}/s")
    rows = sharding.read_slots(spark, f"{scratch}/s", odd_rows.schema, name).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r[name]].append(r.slot)
    assert len(rows) == len(ODD_ROWS) and 2 not in slots and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_only_takes(spark, tiny):
    rows, known = sharding.document_shards(spark, tiny).collect(), texts(spark, tiny)
    assert all(r.grown_shard in (r.shard, sharding.SHARDS) for r in rows)
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in known.items()}


def test_shards_of_an_empty_table(spark, odd_rows, scratch):
    none = odd_rows.limit(0)
    none.write.parquet(f"{scratch}/documents.parquet")
    assert sharding.document_shards(spark, scratch).isEmpty()


def test_tokens_equal_those_of_the_reference_encoder(spark, folder):
    import os

    import tokenizers

    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.byte_encoder(None)
    # Made-up texts with long runs of one kind of character.
    runs = [" " * 150_000, "#" * 150_000 + " é", "x" + "\n" * 150_000 + "y"]
    for text in [*texts(spark, folder).values(), *runs]:
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids
    assert len(encode(" " * 1_000_000)) == 1_000_000


def test_the_filter_misses_no_entity(spark, folder):
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    passed = {r.doc_id for r in docs.where(pii.may_hold(docs.text)).collect()}
    assert {r.doc_id for r in docs.collect() if r.text and pii.find_entities(r.text)} <= passed


def test_people_keep_one_surrogate_each(spark):
    # Made-up people: shared given names, shared surnames, a title in one text only.
    people = ["Hugo White", "David Black", "David White", "Jan Smith", "Anna Black"]
    rows = [(i, f"{p} spoke. Then {p.split()[0]} left {q}.", 7) for i, (p, q) in enumerate((p, q) for p in people for q in people)]
    rows.append((99, "Mrs. Jan Smith spoke.", 7))
    docs = spark.createDataFrame(rows, "doc_id long, text string, made long")
    new = {r.doc_id: r.text for r in pii.replace_personal_data(docs, "key").collect()}
    person = dict(zip(people, (new[i * len(people)].split(" spoke")[0] for i in range(len(people)))))
    assert len(set(person.values())) == len(people)
    for i, text, _ in rows[:-1]:
        p, q = people[i // len(people)], people[i % len(people)]
        assert new[i] == f"{person[p]} spoke. Then {person[p].split()[0]} left {person[q]}."
    assert new[99] == f"Mrs. {person['Jan Smith']} spoke." and person["Jan Smith"].split()[0] in pii.GIVEN_NAMES["latin", "female"]


def test_surrogates(spark, odd_rows):
    # Made-up personal data.
    text = "Mail ann@mail.example.com or bob@mail.example.com, call +1 (017) 555-0101. Mrs. Anna Smith: card 4929 3483 8514 6306, token = 'a1b2c3d4e5'. Smith left. ann@mail.example.com"
    new, count = pii.replace_entities(text, b"key", {})
    assert count == 7 and not re.search("ann@|bob@|555-0101|Smith|4929|a1b2c3", new)
    mails = re.findall(r"\S+@example\.org", new)
    assert mails[0] == mails[2] != mails[1] and re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}\. Mrs\. [A-Z]\w+ ([A-Z]\w+): card (\d{4} ){3}\d{4},.*\1 left", new)
    assert len({pii._digits(b"key", "phone", f"{n:03}") for n in range(1000)}) == 1000
    # Made-up secrets with so little variety that every first choice is another secret.
    secrets = [f"-----{n}" for n in range(10)]
    texts = spark.createDataFrame([(f"token={s}",) for s in [*secrets, "******"]], "text string")
    made = {r.text.removeprefix("token=") for r in pii.replace_personal_data(texts, "key").collect()}
    assert len(made) == 11 and not made & set(secrets) and "******" in made
    same = pii.replace_personal_data(odd_rows, "key")
    assert same.columns == odd_rows.columns and sorted(map(str, same.collect())) == sorted(map(str, odd_rows.collect()))


@pytest.mark.parametrize(
    "value",  # made-up personal data
    ["212 555 0147", "020 7946 0958", "01 23 45 67 89", "2001:db8::8a2e:370:7334", "::ffff:192.0.2.7", "fe80:0:0:0:1:2:3:4", "Laura Whitcombe", "John F. Harlow", "Anna van der Berg", "Ольга Петрова"],
)
def test_forms_of_personal_data(spark, value):
    text = f"At 12:30:45 we wrote to {value}, see page 10 200 3000."
    assert [e[3] for e in pii.find_entities(text)] == [value]
    new, count = pii.replace_entities(text, b"key", {})
    assert count == 1 and value not in new and new.startswith("At 12:30:45 we wrote to ") and new.endswith(", see page 10 200 3000.")
    assert spark.createDataFrame([(text,)], "text string").where(pii.may_hold(pii.F.col("text"))).count() == 1


def test_language_model(spark, tiny):
    known = {i: [*SPACED.findall(t.translate(LOWER)), "\n"] for i, t in texts(spark, tiny).items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in known}
    seen = collections.Counter(w for i, words in known.items() if not held[i] for w in words)
    total, better = sum(seen.values()), 0.0
    for r in language_model.document_scores(spark, tiny).collect():
        words = known[r.doc_id]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
        better += (r.score - base) * r.held_out
    assert better > 0


def test_language_model_learns_from_direct_neighbours(spark):
    # Made-up texts: 300 words, each followed by a partner of its own, in changing order.
    rng = random.Random(1)
    rows = [(i, " ".join(f"a{k} b{k}" for k in rng.sample(range(300), 60))) for i in range(200)]
    apart = next(i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 5 == 1)
    rows.append((apart, " ".join(f"a{k} b{(k + 1) % 300}" for k in range(60))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    held = [r.score for r in scores.values() if r.held_out and r.doc_id != apart]
    # A known partner saves about two of the 2.5 decimal digits that a word of 300 costs.
    assert min(held) > scores[apart].score + 60
    few = {r.doc_id: r for r in language_model.score_texts(docs, frequent=(50, 50)).collect()}
    assert all((r.n_tokens, r.n_known) == (few[i].n_tokens, few[i].n_known) and r.score == pytest.approx(few[i].score) for i, r in scores.items())


def test_language_model_joins_no_single_tokens(spark, tiny, capsys):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    language_model.score_texts(docs, frequent=(50, 50)).explain()
    assert "Join" not in capsys.readouterr().out


def test_empty_tables(spark, odd_rows):
    none, items = odd_rows.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.drop_near_duplicates(none).isEmpty() and packing.pack_documents(none).isEmpty()
    assert pii.replace_personal_data(none, "key").isEmpty() and quality.keep_clean(none).isEmpty()
    assert decontamination.drop_contaminated(odd_rows, items).count() == len(ODD_ROWS) and decontamination.drop_contaminated(none, items).isEmpty()
    assert language_model.score_texts(none).isEmpty() and language_model.score_texts(odd_rows).count() == len(ODD_ROWS)
