"""Finds the phrases of a dictionary, and amounts of money, in tokenised lines.

Every run of tokens as long as some phrase is looked up in the dictionary with a
join, so the dictionary may be of any size.  Where phrases overlap, the text is
read from left to right: the longest phrase that starts at a token is taken and
the reading goes on behind it.  Only phrases that touch each other have to be
read in order, so even a very long line is cut into small pieces of work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.text import bind
from lectern.operators.relational import small_side

CURRENCY = "$"
DIGITS = r"^[0-9]+$"
UNITS = ("thousand", "million", "billion")
MONEY = "MONEY"


def _amount(following: Column) -> Column:
    """The first two tokens if they are an amount, with the third if that is a unit; else NULL."""
    with_unit = F.coalesce(F.get(following, F.lit(2)).isin(*UNITS), F.lit(False))
    starts = (F.get(following, F.lit(0)) == CURRENCY) & F.get(following, F.lit(1)).rlike(DIGITS)
    return F.when(starts, F.slice(following, F.lit(1), F.when(with_unit, 3).otherwise(2)))


def _runs(tokens: Column, lengths: list[int]) -> Column:
    """For each token the runs of these lengths that start there, and the amount, as structs (position, run, money)."""
    longest = max([3, *lengths])

    def at(all_tokens: Column) -> Column:
        return F.transform(all_tokens, lambda _, i: F.struct(i.alias("position"), F.slice(all_tokens, i + 1, longest).alias("following")))

    def options(place: Column) -> Column:
        following = place["following"]
        plain = [F.when(F.size(following) >= n, F.slice(following, 1, n)) for n in lengths]
        made = [F.struct(place["position"].alias("position"), run.alias("run"), F.lit(False).alias("money")) for run in plain]
        made.append(F.struct(place["position"].alias("position"), _amount(following).alias("run"), F.lit(True).alias("money")))
        return F.filter(F.array(*made), lambda x: x["run"].isNotNull())

    return F.flatten(F.transform(bind(tokens, at), options))


def _left_to_right(found: Column) -> Column:
    """Of overlapping mentions, sorted by position, those that a reader from the left takes."""
    start = F.struct(F.lit(0).alias("end"), F.filter(found, lambda _: F.lit(False)).alias("kept"))

    def read(state: Column, mention: Column) -> Column:
        taken = F.struct((mention["position"] + mention["tokens"]).alias("end"), F.concat(state["kept"], F.array(mention)).alias("kept"))
        return F.when(mention["position"] >= state["end"], taken).otherwise(state)

    return F.aggregate(found, start, read, lambda state: state["kept"])


def phrase_mentions(lines: DataFrame, phrases: DataFrame, key: str = "line_id") -> DataFrame:
    """(key, position, tokens, text, label) of each mention in ``lines`` (key, tokens).

    ``phrases`` has ``phrase`` (an array of tokens) and ``label``; a phrase with
    several labels gets the first in alphabetical order.  Tokens are compared with their
    case.  An amount is a dollar sign and digits, with 'thousand', 'million' or
    'billion' if that follows.  ``position`` counts from 0, ``text`` joins
    the tokens by spaces, but none after the dollar sign.  Keys are distinct.
    """
    known = phrases.where(F.size("phrase") > 0).groupBy(F.col("phrase").alias("run")).agg(F.min("label").alias("label"))
    lengths = sorted(r.n for r in known.select(F.size("run").alias("n")).distinct().collect())
    runs = lines.select(key, F.explode_outer(_runs(F.col("tokens"), lengths)).alias("r")).where(F.col("r").isNotNull()).select(key, "r.*")
    matched = runs.join(small_side(known), "run", "left").withColumn("label", F.when(F.col("money"), MONEY).otherwise(F.col("label"))).where(F.col("label").isNotNull())
    mentions = matched.select(key, "position", F.size("run").alias("tokens"), F.regexp_replace(F.array_join("run", " "), r"^\$ ", r"\$").alias("text"), "label")

    reading = Window.partitionBy(key).orderBy("position", F.desc("tokens"), "label")
    longest = mentions.withColumn("before", F.lag("position").over(reading)).where(~F.col("before").eqNullSafe(F.col("position")))
    # A mention that starts behind all earlier ones begins a new piece of work.
    earlier = F.max(F.col("position") + F.col("tokens")).over(reading.rowsBetween(Window.unboundedPreceding, -1))
    apart = longest.withColumn("first", F.when(F.col("position") < earlier, 0).otherwise(1)).withColumn("piece", F.sum("first").over(reading))
    mention = F.struct("position", "tokens", "text", "label")
    pieces = apart.groupBy(key, "piece").agg(F.sort_array(F.collect_list(mention)).alias("found"))
    return pieces.select(key, F.inline(_left_to_right(F.col("found"))))
