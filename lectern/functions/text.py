"""Tokenisation and character-class expressions.

Where a pattern needs look-around, a second one without it gives the same
matches in other regular-expression engines.  They are applied with Spark's built-in
``regexp_extract_all`` and ``rlike``, which run in the JVM inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: ASCII controls tab to carriage return,
# next line (U+0085) and every space and line or paragraph separator (\p{Z}).
WHITE_SPACE_CLASS = r"\t\n\x0B\f\r\x{85}\p{Z}"

# A text made only of white space (one character or more).
BLANK_PATTERN = rf"^[{WHITE_SPACE_CLASS}]+$"

# Tokens, left to right: a maximal run of letters and digits in which a
# single '.' with a letter on both sides joins the run ('U.S', 'K.L.M'),
# or any other single character that is not white space ('$', '.', '!').
# The first branch covers runs with at least one joining dot; the second
# plain runs; the third everything else.
TOKEN_PATTERN = (
    r"(?:[\p{L}\p{N}]*\p{L}\.)(?:\p{L}[\p{L}\p{N}]*\p{L}\.|\p{L}\.)*\p{L}[\p{L}\p{N}]*"
    r"|[\p{L}\p{N}]+"
    rf"|[^{WHITE_SPACE_CLASS}]"
)

# The same tokens, matched without backtracking, so that a run of any length
# takes constant stack space.
SAFE_TOKEN_PATTERN = (
    r"[\p{L}\p{N}](?:[\p{L}\p{N}]|(?<=\p{L})\.(?=\p{L}))*+"
    rf"|[^{WHITE_SPACE_CLASS}]"
)

# Words: maximal runs of Unicode letters.
WORD_PATTERN = r"\p{L}+"

# Tokens that end a sentence.
SENTENCE_END_TOKENS = (".", "!", "?")


def is_blank(text: Column) -> Column:
    """True when ``text`` is one or more white-space characters only.

    Empty strings are not blank; NULL stays NULL.
    """
    return text.rlike(BLANK_PATTERN)


def tokens(text: Column) -> Column:
    """Array of tokens of ``text``; an empty array for NULL text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(SAFE_TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """Array of maximal letter runs of ``text``, case kept; empty for NULL."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def lower_words(text: Column) -> Column:
    """Letter runs of the Unicode lower-cased text."""
    return words(F.lower(text))


def is_alpha(token: Column) -> Column:
    """Every character is a Unicode letter (and there is at least one)."""
    return token.rlike(r"^\p{L}+$")


def is_lower(token: Column) -> Column:
    """At least one cased letter and no upper-case or title-case letter."""
    return token.rlike(r"[\p{Ll}\p{Lu}\p{Lt}]") & ~token.rlike(r"[\p{Lu}\p{Lt}]")


def explode_present(arr: Column) -> Column:
    """Explode an array computed from text, one row per element.

    Written as an outer explode: Spark then infers no extra "array not
    empty" filter, which it would push below the projection and so compute
    the (regular-expression) array twice.  Callers drop the one NULL row an
    empty array yields.
    """
    return F.explode_outer(arr)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once per row.

    A lambda that refers to a computed array works it out again for each
    element, unless the array is itself the argument of a lambda.
    """
    return F.transform(F.array(value), body)[0]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside lambdas there.

    A lambda that refers to a computed array directly evaluates it again for
    each element; bound as a lambda argument it is evaluated once per row.
    """
    return F.transform(F.array(value), body)[0]
