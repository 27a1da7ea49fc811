"""Strict reading of JSON objects that keeps the type and the spelling of every value.

``from_json`` ignores what follows the first value; ``read_object`` does not. It also turns a number into text by writing it
anew (1.50 becomes 1.5), and then a string and a number can't be told apart. ``quote_numbers`` keeps the spelling where the
type does not matter. ``mark_values`` keeps both: a string gets ``"/`` in front, a number or truth value is put into quotes
behind ``/``, and objects and lists keep their brackets. It takes some microseconds for each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tidewater.functions.text import INT_PATTERN

_STRING = r'"(?:[^"\\]++|\\[\s\S])*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# From the last value on: brackets, keys and nulls as they are, then a string's opening quote and the rest of it up to the
# closing one, or a number or truth value.
VALUE = (rf'\G((?:[^"0-9tf-]++|{_STRING}(?=[\x20\t\r\n]*+:))*+)'
         rf'(?:(")((?:[^"\\]++|\\[\s\S])*+)"|({_NUMBER}|true|false))')
# \" in front of a string, \/ (which reads as /) in front of anything else.
MARKED = r'$1"\\$2/$3$4"'
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of text"


# Numbers that would change when written anew: those with an exponent, a zero at the end, very many digits or very few.
RESPELT = r"[0-9](?:\.(?:[0-9]*+(?<=[.0])[\s,\]}]|[0-9]{13}|00)|[0-9]{7}\.|[eE][0-9+-])|-0"
NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})'


def mark_values(text: Column) -> Column:
    return F.regexp_replace(text, VALUE, MARKED)


def quote_numbers(text: Column) -> Column:
    return F.when(text.rlike(RESPELT), F.regexp_replace(text, NUMBER, '$1"$2"')).otherwise(text)


def read_object(text: Column, keys: list[str], kind: DataType = StringType()) -> Column:
    """A struct with the value of each key, null for a text that is not one JSON object with nothing but blanks around.

    Values are read as text, or as ``kind``. Keys match exactly and may contain dots; of a repeated key the last value counts. A missing key and a JSON null give null.
    """
    fields = [*(StructField(k, kind) for k in keys), StructField(_END, StringType())]
    # What follows the object, also "], [", keeps the last element from closing a list of two.
    found = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":0}}]')), ArrayType(StructType(fields)), STRICT)
    # transform binds the result, so each text is parsed once.
    alone = F.transform(F.array(found), lambda f: F.when((F.size(f) == 2) & (F.get(f, 1)[_END] == "0"), F.get(f, 0)))
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.get(alone, 0))


def evaluated(df: DataFrame) -> DataFrame:
    """``df`` with a step that later filters can't pass, so that costly columns are not computed a second time for them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def is_object(value: Column) -> Column:
    return value.startswith("{")


def as_text(value: Column) -> Column:
    """A string unchanged, a number or truth value as written; null for anything else."""
    return F.when(value.startswith('"/'), F.substring(value, 3, 2**31 - 1)).when(value.startswith("/"), F.substring(value, 2, 2**31 - 1))


def as_integer(value: Column, kind: str = "bigint") -> Column:
    """An integer written as number or string; null for anything else and where it does not fit ``kind``."""
    text = as_text(value)
    return F.when(text.rlike(INT_PATTERN), text.try_cast(kind))
