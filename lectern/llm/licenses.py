"""Licence mentions in texts, found through their rarest words.

Every licence has a key phrase and a usual notice around it.  The phrase's
rarest word in the corpus is its index entry, stored with its position.  A text is
looked up only by such words; each hit proposes a place for the phrase, where
the phrase is then compared word by word.  The notice's other words are
weighed by how rare they are and by whether they stand at their own relative
positions, which tells a full notice from a passing mention.

All of it is column expressions within a row: texts are never shuffled, and
repeated rows, hot sources and common notices need no special care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import alphanumeric_words, let
from lectern.sources import read_table

# Licence label, mandatory key phrase, and the notice it usually stands in.
CORE_NOTICES = [
    ("gpl", "gnu general public license", "this work is licensed under the gnu general public license version 3"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("cc-by", "cc by", "licensed under cc by 4 0"),
    ("mit", "mit license", "released under the mit license"),
]
# Licences as named in the one-line notice "SPDX-License-Identifier: ...", without versions.
SHORT_NAMES = [("agpl", "agpl"), ("apache", "apache"), ("boost", "bsl 1 0"), ("cc0", "cc0"), ("epl", "epl"), ("gpl", "gpl"), ("isc", "isc"), ("lgpl", "lgpl"), ("mit", "mit"), ("mpl", "mpl"), ("unlicense", "unlicense")]
MORE_NOTICES = [
    ("agpl", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version 3"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("epl", "eclipse public license", "made available under the terms of the eclipse public license 2 0"),
    ("isc", "isc license", "released under the isc license"),
    ("boost", "boost software license", "distributed under the boost software license version 1 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nd", "cc by nd", "licensed under cc by nd 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0 1 0 universal", "dedicated to the public domain under cc0 1 0 universal"),
    ("mit", "permission is hereby granted free of charge to any person", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("bsd", "bsd 2 clause", "licensed under the bsd 2 clause license"),
    ("bsd", "bsd 3 clause", "licensed under the bsd 3 clause license"),
    *[(label, f"license identifier {name}", f"spdx license identifier {name}") for label, name in SHORT_NAMES],
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]


def word_rarity(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency over all of ``docs`` of each word of a short list."""
    found = F.array_intersect(alphanumeric_words(F.col(text)), F.array(*map(F.lit, vocabulary)))
    counted = docs.select(F.explode(F.concat(found, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    seen = {r["word"]: r["count"] for r in counted.collect()}  # one row for each listed word at most
    return {w: math.log((seen.get("", 0) + 1) / (seen.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def _index(notices: list[tuple[str, str, str]], core: int, rarity: dict[str, float]) -> Column:
    """The notices as one constant array, each with its index word."""
    entries = []
    for number, (label, phrase, notice) in enumerate(notices):
        key, words = phrase.split(), notice.split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        rarest = max(range(len(key)), key=lambda i: (rarity[key[i]], -i))
        total = sum(rarity[w] for w in words)
        entries.append(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(number < core).alias("core"),
                F.lit(key[rarest]).alias("word"),
                F.lit(rarest).alias("offset"),
                F.array(*map(F.lit, key)).alias("phrase"),
                F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i - at).alias("place"), F.lit(rarity[w] / total).alias("weight")) for i, w in enumerate(words)]).alias("notice"),
            )
        )
    return F.array(*entries)


def license_matches(docs: DataFrame, text: str = "text") -> Column:
    """Column expression: number of words and all licence mentions of a text.

    Gives a struct of ``n_words`` and ``matches``, an array of (label, core,
    start, share): the label, whether it is one of the core phrases, the
    phrase's first word counted from 0, and the share of the notice's weight
    found in place.  NULL and empty texts have no words and no mentions.
    """
    notices = CORE_NOTICES + MORE_NOTICES
    rarity = word_rarity(docs, sorted({w for _, _, notice in notices for w in notice.split()}), text)
    index = _index(notices, len(CORE_NOTICES), rarity)
    index_words = sorted({max(p.split(), key=lambda w, p=p: (rarity[w], -p.split().index(w))) for _, p, _ in notices})

    def scan(words: Column) -> Column:
        placed = F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at")))
        hits = F.filter(placed, lambda h: h["word"].isin(index_words))
        proposed = F.flatten(F.transform(hits, lambda h: F.transform(F.filter(index, lambda n: n["word"] == h["word"]), lambda n: F.struct((h["at"] - n["offset"]).alias("start"), n.alias("n")))))
        verified = F.filter(proposed, lambda c: F.when(c["start"] >= 0, F.slice(words, c["start"] + 1, F.size(c["n"]["phrase"])) == c["n"]["phrase"]).otherwise(False))

        def share(c: Column) -> Column:
            in_place = F.transform(c["n"]["notice"], lambda w: F.when(F.get(words, c["start"] + w["place"]) == w["word"], w["weight"]).otherwise(0.0))
            return F.least(F.lit(1.0), F.aggregate(in_place, F.lit(0.0), lambda a, b: a + b))

        matches = F.transform(verified, lambda c: F.struct(c["n"]["label"].alias("label"), c["n"]["core"].alias("core"), c["start"].cast("long").alias("start"), share(c).alias("share")))
        return F.struct(F.size(words).cast("long").alias("n_words"), matches.alias("matches"))

    return let(alphanumeric_words(F.col(text)), scan)


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions of every document: where they are, their labels and the best notice's share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", license_matches(docs).alias("found")).select("doc_id", "found.n_words", "found.matches", F.filter("found.matches", lambda m: m["core"]).alias("core"))
    starts = F.transform("core", lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("core").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(F.col("core")).alias("base_labels"),
        _labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
