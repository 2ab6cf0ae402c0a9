"""Replaces personal data and secrets in texts by surrogates of the same kind.

A surrogate is made from the found value and a secret key, so one person or
account has the same surrogate wherever it occurs.  Numbers keep their
format and are enciphered digit by digit with a keyed permutation, so different
numbers stay different.  Names keep gender, script and capitals.  Surrogates
of names, addresses, secrets and accounts are checked over the whole collection:
where two values would share one, or a surrogate is itself a value that occurs,
all but the first take their next choice, and this is repeated until none is left.

Not detected are names without a title whose given name isn't listed here, single names,
telephone numbers written as one run of digits, and postal addresses.
"""

from __future__ import annotations

import functools
import hashlib
import hmac
import ipaddress
import itertools
import json
import operator
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.words import free_name
from lectern.operators.relational import join_counted, small_side
from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder

# Given names by which a name without a title is known.
KNOWN_FEMALE = (
    "Abigail Alexandra Alice Alicia Amanda Amy Ana Andrea Angela Anja Ann Anna Anne Annette Antonia Ashley Barbara Beatrice Birgit Brenda Camille Carla Carmen Carol Caroline Catherine Cecilia "
    "Charlotte Chloe Christina Christine Claire Clara Claudia Cynthia Daniela Deborah Denise Diana Donna Dorothy Elena Elisabeth Elizabeth Ella Emily Emma Eva Evelyn Fatima Frances Gabriele Hannah "
    "Heather Heidi Helen Helena Ida Ingrid Irene Isabel Isabella Jacqueline Jane Janet Jennifer Jessica Joan Joanna Johanna Judith Julia Julie Karen Karin Katharina Katherine Kathleen Katrin Kelly "
    "Kimberly Laura Lena Linda Lisa Lucia Lucy Manuela Margaret Maria Marie Martha Martina Mary Megan Melissa Michelle Monica Monika Nancy Natalie Nicole Nina Olga Olivia Pamela Patricia Paula Petra "
    "Priya Rachel Rebecca Renate Rosa Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia Sofia Sophia Sophie Stephanie Susan Susanne Teresa Theresa Ursula Valentina Vera Victoria Yvonne "
    "Анастасия Анна Вера Дарья Екатерина Елена Ирина Людмила Мария Наталья Нина Ольга Светлана Татьяна Юлия"
).split()
KNOWN_MALE = (
    "Aaron Adam Ahmed Alan Albert Alejandro Alexander Ali Andreas Andrew Anthony Anton Antonio Arthur Benjamin Bernd Brandon Brian Bruno Carl Carlos Charles Christian Christopher Daniel David Dennis "
    "Diego Dieter Donald Douglas Edward Emmanuel Eric Erik Ethan Felix Fernando Francisco Frank Franz Gary George Gerald Gregory Günter Hans Harold Heinz Helmut Henri Henry Hugo Ivan Jack Jacob "
    "Jacques James Jan Jason Javier Jean Jeffrey Jerry Joe Johann John Jonathan Jorge Joseph Joshua José Juan Justin Jürgen Karl Kenneth Kevin Klaus Larry Leo Lucas Luis Lukas Manuel Marc Marco Mark "
    "Markus Martin Matthew Michael Michel Miguel Mohammed Nathan Nicholas Nicolas Oliver Oscar Pablo Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralf Raymond Richard Robert Roger Ronald "
    "Ryan Samuel Scott Sebastian Simon Stefan Stephen Steven Thomas Timothy Tobias Victor Walter Werner William Wolfgang Zachary "
    "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей Юрий"
).split()
_GIVEN = "|".join(sorted(KNOWN_FEMALE + KNOWN_MALE))

# Kinds in order of precedence, each with its pattern; group 1, if there is one, is the value.
PATTERNS = {
    "email": r"[\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,}",
    "secret": r"""(?i:\b(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|auth)\b["']?\s*[:=]\s*["']?)([^\s"',;|]{6,})|\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{20,}|xox[baprs]-[\w-]{10,}|eyJ[\w-]{8,}\.[\w-]+\.[\w-]+)\b|\b(?=[0-9a-f]*\d)(?=[0-9a-f]*[a-f])[0-9a-f]{32,}\b""",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ipv6": r"(?<![\w:.])(?:[0-9a-fA-F]{0,4}:){2,7}(?:(?:\d{1,3}\.){3}\d{1,3}|[0-9a-fA-F]{0,4})(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,4}\)[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?![\w-])|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\w-])|(?<![\w.+-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])"
    r"|(?<![\w.+-])(?<!\d )(?:\d{3} \d{3}[ -]\d{4}|0\d{2,4} \d{3,4} \d{3,4}|0\d(?: \d\d){4})(?![\w-]| \d)",
    "name": r"\b(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Г-н|Г-жа|(?:[Mm]y|[Hh]is|[Hh]er) name is)\.?\s+((?:[A-ZÀ-ÞА-Я][\w'’-]+)(?:\s+[A-ZÀ-ÞА-Я][\w'’-]+){0,2})",
}
# Names without a title.  The alternatives begin with letters, which lets the search skip quickly.
_BY_LETTER = "|".join(rf"{first}(?<!\w{first})(?:{'|'.join(n[1:] for n in names)})" for first, names in itertools.groupby(sorted(KNOWN_FEMALE + KNOWN_MALE), key=lambda n: n[0]))
UNTITLED = rf"(?:{_BY_LETTER})(?:[ -](?:{_GIVEN})| [A-ZА-Я]\.)?(?: (?:van|von|de|da|del|der|la|le|di))* [A-ZÀ-ÞА-Я][\w'’-]+"
COMPILED = [(kind, re.compile(pattern)) for kind, pattern in [*PATTERNS.items(), ("name", UNTITLED)]]
IPV6_PART = re.compile(r":[0-9a-fA-F]{0,4}:")
# Every text with personal data or secrets has a digit, an @, one of these, or a listed given name.
SIGNS = ("::", "sk-", "xox", "eyJ", "Mr", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Sr", "Г-", "name is")
SIGNS_IN_ANY_CASE = ("token", "secret", "passw", "pwd", "key", "auth")

FEMALE_TITLES = re.compile(r"(?:Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|[Hh]er name is)\b")
GIVEN_NAMES = {
    ("latin", "female"): "Alice Anna Clara Diana Elena Emma Eva Helen Ida Irene Julia Laura Lena Lucy Maria Martha Nina Olivia Paula Rosa Sarah Sofia Teresa Vera".split(),
    ("latin", "male"): "Adam Albert Anton Bruno Carl Daniel David Felix Frank George Henry Hugo Jacob James John Leo Lucas Martin Oscar Paul Peter Robert Simon Victor".split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Денис Иван Олег Павел Юрий".split(),
}
SYLLABLES = {"latin": "ba be bo da de do fa fe ga ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve".split(), "cyrillic": "ба бе бо да де до га ка ке ко ла ле ло ма ме мо на не но ра ре ро са се со та те то ва ве за зо фа".split()}
FEMALE_NAMES = {n.lower() for (_, gender), names in GIVEN_NAMES.items() if gender == "female" for n in names} | {n.lower() for n in KNOWN_FEMALE}


# Kinds whose surrogates are checked; those of the others are permutations.
CHECKED = {"email", "name", "secret", "iban"}
# From this choice on, a secret's surrogate is longer than the secret.
LENGTHENED = 3


def _stream(key: bytes, *parts: str) -> int:
    return int.from_bytes(hmac.new(key, "\x00".join(parts).encode("utf-8", "surrogatepass"), hashlib.sha256).digest(), "big")


def _digits(key: bytes, kind: str, digits: str) -> str:
    """A keyed permutation of the digit strings of one length (a Feistel network)."""
    if len(digits) < 2:
        return str((int(digits) + _stream(key, kind) % 9 + 1) % 10)
    half = len(digits) // 2
    left, right = digits[:half], digits[half:]
    for step in range(8):
        moved = (int(left) + _stream(key, kind, str(len(digits)), str(step), right)) % 10 ** len(left)
        left, right = right, str(moved).zfill(len(left))
    return left + right


def _word(key: bytes, script: str, value: str, syllables: int) -> str:
    n, word = _stream(key, "word", value), ""
    for _ in range(syllables):
        n, i = divmod(n, len(SYLLABLES[script]))
        word += SYLLABLES[script][i]
    return word


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0, female: bool = False) -> str:
    """The replacement of ``value``; ``attempt`` counts the choices that were taken."""
    salted = f"{value}\x00{attempt}" if attempt else value
    if kind == "email":
        return f"{_word(key, 'latin', salted.lower(), 6)}{_stream(key, 'number', salted.lower()) % 100:02d}@example.org"
    if kind == "ip":  # a keyed permutation of all addresses
        a, b, c, d = map(int, value.split("."))
        left, right = a * 256 + b, c * 256 + d
        for step in range(8):
            left, right = right, left ^ (_stream(key, kind, str(step), str(right)) % 65536)
        return f"{left // 256}.{left % 256}.{right // 256}.{right % 256}"
    if kind == "ipv6":  # likewise; all spellings of an address have one surrogate
        left, right = divmod(int(ipaddress.IPv6Address(value)), 1 << 64)
        for step in range(8):
            left, right = right, left ^ (_stream(key, kind, str(step), str(right)) % (1 << 64))
        return str(ipaddress.IPv6Address((left << 64) + right))
    if kind == "name":
        script = "cyrillic" if re.search(r"[а-яА-Я]", value) else "latin"
        words = value.split()
        female = female or words[0].lower() in FEMALE_NAMES
        given = GIVEN_NAMES[script, "female" if female else "male"]
        made = [given[_stream(key, "given", w.lower(), str(attempt)) % len(given)] for w in words[:-1]]
        made.append(_word(key, script, words[-1].lower() + "\x00" * attempt, 6).capitalize())
        return " ".join(m.upper() if w.isupper() and len(w) > 1 else m for m, w in zip(made, words))
    digits = re.sub(r"\D", "", value)
    if kind in ("card", "ssn", "phone"):
        replaced = iter(_digits(key, kind, digits))
        return re.sub(r"\d", lambda _: next(replaced), value)
    # Secrets and account numbers keep their length and the class of every character,
    # unless these leave too few choices.
    out, n = [], _stream(key, kind, salted)
    for i, c in enumerate(value):
        if i % 32 == 31:
            n = _stream(key, kind, salted, str(i))
        pool = "0123456789" if c.isdigit() else "abcdef" if c in "abcdef" else "abcdefghijklmnopqrstuvwxyz" if c.islower() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else c
        n, j = divmod(n, len(pool))
        out.append(pool[j])
    return "".join(out) + (_word(key, "latin", salted, 6) if attempt >= LENGTHENED else "")


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def find_entities(text: str) -> list[tuple[int, int, str, str, bool]]:
    """(start, end, kind, value, female) of each entity, left to right, none overlapping."""
    found: list[tuple[int, int, str, str, bool]] = []
    for kind, pattern in COMPILED:
        if kind == "ipv6" and not IPV6_PART.search(text):
            continue
        for m in pattern.finditer(text):
            group = 1 if m.re.groups and m[1] is not None else 0
            start, end = m.span(group)
            if not any(map(str.isalnum, m[group])):
                continue  # masked already
            if kind == "ipv6" and not _is_ipv6(m[group]):
                continue  # a time of day, for example
            found.append((start, end, kind, m[group], kind == "name" and bool(FEMALE_TITLES.match(m[0]))))
    order = list(PATTERNS)
    kept: list[tuple[int, int, str, str, bool]] = []
    for entity in sorted(found, key=lambda e: (e[0], order.index(e[2]), -e[1])):
        if not kept or entity[0] >= kept[-1][1]:
            kept.append(entity)
    return kept


def _identity(kind: str, value: str) -> str:
    """What tells values of a kind apart: names and addresses are the same in any case."""
    return value.lower() if kind in ("email", "name") else value


def may_hold(text: Column) -> Column:
    """A cheap test, run before any Python, for texts that can hold personal data or secrets."""
    names = F.array(*[F.lit(n) for n in sorted({*KNOWN_FEMALE, *KNOWN_MALE})])
    signs = [text.contains(sign) for sign in SIGNS] + [F.lower(text).contains(sign) for sign in SIGNS_IN_ANY_CASE]
    return functools.reduce(operator.or_, signs, text.rlike("[0-9@]")) | F.arrays_overlap(F.split(text, r"[^\p{L}]+"), names)


def _entity_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = {(h, kind, _identity(kind, value), female) for h, text in zip(batch.text_hash, batch.text) for _, _, kind, value, female in find_entities(text) if kind in CHECKED}
        yield pd.DataFrame(sorted(rows), columns=["text_hash", "kind", "value", "female"])


def special_choices(mentions: DataFrame, key: bytes, folder: str) -> DataFrame:
    """Values whose surrogate isn't the one that follows from the value alone: (kind, value, rows, attempt, female).

    ``attempt`` is above 0 where earlier choices are taken.  Surrogates of names
    have about 29 bits of variety, the others more, so these are few.
    ``female`` is true for names that have a woman's title somewhere.
    """

    def choose(kind: pd.Series, value: pd.Series, attempt: pd.Series, female: pd.Series) -> pd.Series:
        return pd.Series([_identity(k, surrogate(k, v, key, a, f)) for k, v, a, f in zip(kind, value, attempt, female)], dtype=object)

    choice = F.pandas_udf(choose, "string")
    entities = mentions.groupBy("kind", "value").agg(F.count("*").alias("rows"), F.max("female").alias("female"))
    values = write_and_reload(entities.withColumn("attempt", F.lit(0)), f"{folder}/entities-0")
    for step in itertools.count(1):
        real = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        made = values.withColumn("surrogate", choice("kind", "value", "attempt", "female")).join(real, ["kind", "surrogate"], "left")
        # Who keeps a shared surrogate: the value that has had it for longest.
        first = F.min(F.struct("attempt", "value")).over(Window.partitionBy("kind", "surrogate"))["value"]
        losing = made.withColumn("first", first).where(F.col("real") | (F.col("value") != F.col("first"))).select("kind", "value").distinct()
        losing = write_and_reload(losing.withColumn("more", F.lit(1)), f"{folder}/taken-{step}")
        if losing.isEmpty():
            return values.where("attempt > 0 or female")
        moved = values.join(losing, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0)))
        values = write_and_reload(moved.drop("more"), f"{folder}/entities-{step}")


def replace_entities(text: str, key: bytes, special: dict[tuple[str, str], tuple[int, bool]]) -> tuple[str, int]:
    """``text`` with surrogates, and how many entities it had."""
    entities = find_entities(text)
    titled = {_identity(kind, value) for _, _, kind, value, female in entities if female}
    surrogates, parts = [], {}
    for _, _, kind, value, _ in entities:
        same = _identity(kind, value)
        attempt, female = special.get((kind, same), (0, kind == "name" and same in titled))
        surrogates.append(surrogate(kind, value, key, attempt, female))
        if kind == "name":
            for word, made in zip(value.split(), surrogates[-1].split()):
                if len(word) > 2:
                    parts.setdefault(word, made)
    # Mentions of the same people by one name are only looked for between the entities.
    mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, parts))})\b") if parts else None
    out, at = [], 0
    for (start, end, *_), made in zip([*entities, (len(text), len(text))], [*surrogates, ""]):
        between = text[at:start]
        out += [mention.sub(lambda m: parts[m[0]], between) if mention else between, made]
        at = end
    return "".join(out), len(entities)


def _replacer(key: bytes) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    def run(texts: pd.Series, special: pd.Series) -> pd.DataFrame:
        chosen = ({(c["kind"], c["value"]): (c["attempt"], c["female"]) for c in json.loads(s)} if s else {} for s in special)
        return pd.DataFrame([replace_entities(t, key, c) if t else (t, 0) for t, c in zip(texts, chosen)], columns=["text", "n"])

    return run


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", count: str | None = None, folder: str | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``; all columns and rows stay.

    ``count`` names a column for the number of replaced entities.  NULL and
    empty texts stay as they are.
    """
    secret, folder = key.encode(), folder or run_folder(docs.sparkSession, "replace_personal_data")
    some = docs.where(may_hold(F.col(text))).select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    mentions = write_and_reload(some.mapInPandas(_entity_rows, "text_hash long, kind string, value string, female boolean").distinct(), f"{folder}/mentions")
    special = special_choices(mentions, secret, folder)
    matched = join_counted(mentions.drop("female"), special, ["kind", "value"], "rows").where("attempt is not null")
    listed = matched.groupBy("text_hash").agg(F.to_json(F.collect_list(F.struct("kind", "value", "attempt", "female"))).alias("special"))

    text_hash, chosen, made = (free_name(docs, name) for name in ("text_hash", "special", "made"))
    by_text = write_and_reload(listed.withColumnsRenamed({"text_hash": text_hash, "special": chosen}), f"{folder}/special")
    known = docs.join(small_side(by_text), F.xxhash64(docs[text]) == by_text[text_hash], "left")
    # Texts that cannot hold anything are sent as NULL, which costs nothing.
    replace = F.pandas_udf(_replacer(secret), "text string, n long")
    replaced = known.withColumn(made, replace(F.when(may_hold(F.col(text)), F.col(text)), F.col(chosen)))
    replaced = replaced.withColumn(text, F.coalesce(F.col(made)["text"], F.col(text)))
    return (replaced.withColumn(count, F.coalesce(F.col(made)["n"], F.lit(0))) if count else replaced).drop(text_hash, chosen, made)


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key="document surrogates", count="n_entities")
