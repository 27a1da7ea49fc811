"""Column expressions for tokenising and parsing text, all JVM-side.

The three tokenizers:

* ``space``: split on the single space character like Java's ``String.split(" ")``:
  leading and inner empty tokens are kept, trailing ones dropped; an empty line
  gives one empty token and an all-space line none.
* ``whitespace``: runs of space, tab, line feed, carriage return and form feed;
  no empty tokens.
* ``word``: lower-case the line, split on runs of characters other than ASCII
  letters, digits and underscore; no empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code 32 or less, which Java's String.trim removes.
# The patterns end in \z: $ would also match before a line terminator at the end.
CONTROL_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"
INT_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Trim leading and trailing characters with code 32 or less."""
    return F.regexp_replace(_col(c), CONTROL_TRIM, "")


def space_trim(c) -> Column:
    """Trim spaces only."""
    return F.btrim(_col(c), F.lit(" "))


def split_keep_inner(c, sep: str) -> Column:
    """Split on a literal one-character separator with Java ``split`` rules:
    trailing empty fields are dropped, an empty string is one empty field and
    a string of only separators gives no field."""
    c = _col(c)
    esc = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(c, rf"(?:{esc})+\z", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def tokens_space(c) -> Column:
    return split_keep_inner(c, " ")


def tokens_whitespace(c) -> Column:
    return F.filter(F.split(_col(c), "[ \t\n\r\f]+", -1), lambda t: t != "")


def tokens_word(c) -> Column:
    return F.filter(F.split(F.lower(_col(c)), "[^A-Za-z0-9_]+", -1), lambda t: t != "")


TOKENIZERS = {"space": tokens_space, "whitespace": tokens_whitespace, "word": tokens_word}


def tokenize(c, tokenizer: str = "space") -> Column:
    try:
        return TOKENIZERS[tokenizer](c)
    except KeyError:
        raise ValueError(f"unknown tokenizer {tokenizer!r}; use one of {sorted(TOKENIZERS)}")



def to_long(c) -> Column:
    """The 64-bit value of integer text, null for anything else."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def to_int32(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def is_number(c) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def first_field(c, sep: str = " ") -> Column:
    """Text before the first separator, or the whole text when it has none."""
    return F.substring_index(_col(c), sep, 1)
