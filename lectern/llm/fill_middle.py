"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Both cuts are given as numbers of units (a word with the white space before
it).  An indexable skip list finds the characters they stand for: its lowest
lane links neighbouring units, each express lane above it links every eighth
node of the lane below, and every link carries its width in units and in code
points.  A search goes right as long as the wanted rank isn't passed and then
down a lane, adding up both widths on its way.

Which texts are changed, and where they are cut, follows from a seed and the
row's id alone, so a repeated run gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.words import free_name
from lectern.sources import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
SEED = 42
# Of 100 texts, how many are changed, and of 100 changed ones, how many start with the suffix.
CHANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

STRIDE = 8
# Code points that are looked at together while a text is cut into units.
WINDOW = 1 << 20


def _unit_ends(text: str) -> Iterator[np.ndarray]:
    """Where units end: after each run of characters that aren't white space, and at the end of the text."""
    for start in range(0, len(text), WINDOW):
        codes = np.frombuffer(text[start : start + WINDOW + 1].encode("utf-32-le", "surrogatepass"), "<u4")
        space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        if start + WINDOW >= len(text):
            yield start + np.append(np.flatnonzero(~space[:-1] & space[1:]), len(codes) - 1) + 1
        else:
            yield start + np.flatnonzero(~space[:-1] & space[1:]) + 1


class UnitList:
    """The units of a text as an indexable skip list."""

    def __init__(self, text: str):
        widths = np.diff(np.concatenate([[0], *_unit_ends(text)]).astype(np.int64))
        self.length = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > STRIDE:
            first = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            units, points = self.lanes[-1]
            self.lanes.append((np.add.reduceat(units, first), np.add.reduceat(points, first)))

    def code_points(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        node = units = points = 0
        for unit_widths, point_widths in reversed(self.lanes):
            node *= STRIDE
            while node < len(unit_widths) and units + unit_widths[node] <= rank:
                units += unit_widths[node]
                points += point_widths[node]
                node += 1
        return int(points)


def _cuts(text: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    rows = []
    for content, a, b in zip(text, one, other):
        units = UnitList(content)
        first, second = sorted((a % (units.length + 1), b % (units.length + 1)))
        start = units.code_points(first)
        rows.append((units.length, start, units.code_points(second) - start))
    return pd.DataFrame(rows, columns=["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED, changed_percent: int = CHANGED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> tuple[DataFrame, str]:
    """``docs`` with a struct column more, and that column's name (``fim``, or a free one).

    Its fields are ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (code points) and ``output``:

    * ``plain``: the text itself, for texts that are empty, hold one of the
      marks or aren't chosen; there are no cuts.
    * ``psm``: prefix, suffix, middle, each behind its mark.
    * ``spm``: suffix, prefix, middle.

    NULL texts count as empty.  All rows without an id have the same numbers,
    as have repeated rows.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    one, other, chosen, order = (F.conv(F.substring(digest, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25))
    plain = (content == "") | content.rlike(MARKS) | (chosen % 100 >= changed_percent)
    name = free_name(docs, "fim")
    cut = docs.withColumn(name, F.pandas_udf(_cuts, "n long, prefix_chars long, middle_chars long")(content, one, other))

    before, moved = F.col(name)["prefix_chars"], F.col(name)["middle_chars"]
    prefix = F.substring(content, F.lit(1), before.cast("int"))
    middle = F.substring(content, (before + 1).cast("int"), moved.cast("int"))
    suffix = F.substring(content, (before + moved + 1).cast("int"), F.length(content))
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    output = (
        F.when(form == "plain", content)
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    made = F.struct(
        F.col(name)["n"].alias("n"),
        form.alias("form"),
        F.when(form != "plain", before).alias("prefix_chars"),
        F.when(form != "plain", moved).alias("middle_chars"),
        output.alias("output"),
    )
    return cut.withColumn(name, made), name


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, MARKS, -1)
    first, second, middle = F.get(parts, F.lit(1)), F.get(parts, F.lit(2)), F.get(parts, F.lit(3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and checksums of every document's training text, and of the text restored from it."""
    made, name = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    fim = F.col(name)
    return made.select(
        "doc_id",
        fim["n"].alias("n"),
        fim["form"].alias("form"),
        fim["prefix_chars"].alias("prefix_chars"),
        fim["middle_chars"].alias("middle_chars"),
        F.sha2(F.encode(fim["output"], "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(restore(fim["output"], fim["form"]), "UTF-8"), 256).alias("restored_sha256"),
    )
