"""Field and word splitting with the rules the log and text jobs rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII white space: space, tab, LF, VT, FF, CR (Java's default \s).
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"

# Characters that end a word: anything but ASCII letters, digits and underscore
# (Java's default \W), so accented letters, other scripts and emoji split words.
NON_WORD = "[^A-Za-z0-9_]+"

# Optionally signed decimal digits.
INT_PATTERN = "^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line: str | Column, separator: str) -> Column:
    """Split at runs of ``separator`` (a regex character class followed by ``+``) with
    Java's ``String.split`` rules: trailing empty fields are dropped, a leading
    separator gives an empty first field, an empty line is one empty field and a
    line of only separators has no field at all.

    Runs are first collapsed to one space (one regex pass with a pattern compiled
    once per task) and trailing spaces cut; the split on a single space then takes
    the JVM's non-regex path instead of compiling a pattern per row.  The separator
    class must match the space character.
    """
    line = _col(line)
    collapsed = F.rtrim(F.regexp_replace(line, separator, " "))
    return (F.when((line != F.lit("")) & (collapsed == F.lit("")),
                   F.array().cast("array<string>"))
            .otherwise(F.split(collapsed, " ", -1)))


def whitespace_fields(line: str | Column) -> Column:
    """Split a line at runs of ASCII white space, as Java's ``split("\\s+")`` does
    (see ``java_split``)."""
    return java_split(line, ASCII_WHITESPACE)


def word_tokens(line: str | Column) -> Column:
    """Words of a line: maximal runs of ASCII letters, digits and underscores, split
    with Java's rules, so a leading separator or an empty line yields one empty
    word; callers that count only real words drop the empty strings."""
    return java_split(line, NON_WORD)


def is_int_text(text: str | Column) -> Column:
    """True when the text is optionally signed decimal digits that fit an int."""
    text = _col(text)
    return text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull()


def int_text(text: str | Column) -> Column:
    """The int value of optionally signed decimal digits ('01' is 1), else null."""
    text = _col(text)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))
