"""Text expressions.

Tokenising is deliberately literal: a text is cut at every single space
(U+0020) and at nothing else, so tabs, newlines, no-break spaces and
ideographic spaces stay inside tokens, leading/trailing/doubled spaces give
empty tokens, an empty text gives one empty token and a null text gives
none. No case folding, trimming or Unicode normalisation is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

# The single separator of the word count: one U+0020 space.
SPACE = " "

# Unicode White_Space characters, matched by Java's (?U)\s: what a
# whitespace strip removes from both ends of a line.
_STRIP_PATTERN = r"(?U)^\s+|\s+$"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text``, split at every single space.

    ``limit=-1`` keeps trailing empty tokens, so ``"a "`` gives ``["a", ""]``.
    """
    return F.split(text, SPACE, -1)


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, each ill-formed subsequence becoming U+FFFD.

    A plain cast keeps invalid bytes inside the string, so two different bad
    sequences would group apart although both print as U+FFFD;
    ``make_valid_utf8`` fixes the text before it is used as a key.
    """
    return F.make_valid_utf8(raw.cast("string"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    return F.regexp_replace(text, _STRIP_PATTERN, "")


def json_field_text(json_text: Column, field: str) -> Column:
    """Text of a top-level JSON field: strings unquoted, numbers as written.

    Invalid JSON, a missing field and a JSON null all give null.
    """
    return F.get_json_object(json_text, f"$.{field}")


def text_column(df: DataFrame, expression: str) -> Column:
    """Resolve a SQL scalar expression over ``df`` as the text to count.

    Strings are used as they are; binary is decoded as UTF-8 with
    replacement; numbers, dates, timestamps and booleans are cast to text.
    Array, map and struct results are refused here, before any stream
    starts.
    """
    col = F.expr(expression)
    data_type = df.select(col.alias("text")).schema["text"].dataType
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        raise ValueError(
            f"text expression {expression!r} gives {data_type.simpleString()}, "
            "not a scalar that can be read as text"
        )
    if isinstance(data_type, StringType):
        return col
    if data_type.typeName() == "binary":
        return utf8_text(col)
    return col.cast("string")
