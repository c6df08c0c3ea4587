"""Parse and format SQL dump literals: NULL, numbers and quoted strings.

Dumps contain arbitrary bytes, which regular expressions would corrupt if they were read as UTF-8.
Matching therefore runs on text decoded as Latin-1, which maps each byte to the same code point.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    decode,
    encode,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from linkdrift.functions.text import utf8_or_null

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on strings with many escapes.
_STRING_PATTERN = r"'(?:[^'\\]++|\\(?s:.)|'')*+'"
_NUMBER_PATTERN = r"-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+"
LITERAL_PATTERN = rf"(?:{_NUMBER_PATTERN}|{_STRING_PATTERN}|NULL)"

_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Escape sequences for control bytes. Any other escaped byte decodes to itself.
CONTROL_ESCAPES = {
    "0": "\x00",
    "b": "\x08",
    "t": "\t",
    "n": "\n",
    "r": "\r",
    "Z": "\x1a",
}

# Characters to escape when writing a dump. The backslash must come first to avoid double-escaping the others.
OUTPUT_ESCAPES = {
    "\\": "\\",
    "'": "'",
    '"': '"',
    "\x00": "0",
    "\n": "n",
    "\r": "r",
    "\x1a": "Z",
}

# Latin-1 ends at U+00FF, so this character is a safe placeholder for an escaped backslash.
_BACKSLASH_PLACEHOLDER = "Ā"


def decode_latin1(raw: Column) -> Column:
    return decode(raw, "ISO-8859-1")


def encode_latin1(text: Column) -> Column:
    return encode(text, "ISO-8859-1")


def string_bytes(literal: Column) -> Column:
    """Return the unescaped bytes of a quoted string, or null for any other literal."""
    body = substring(literal, 2, length(literal) - 2)
    has_escapes = body.contains("\\") | body.contains("'")
    return when(
        literal.startswith("'"),
        encode_latin1(when(has_escapes, _unescape(body)).otherwise(body)),
    )


def parse_literal(
    literal: Column, unescaped_bytes: Column, data_type: DataType
) -> Column:
    """Parse a literal as `data_type`, returning null for NULL or a type mismatch.

    `unescaped_bytes` is the result of `string_bytes(literal)`.
    """
    if isinstance(data_type, NumericType):
        return when(literal != "NULL", literal.try_cast(data_type))
    if isinstance(data_type, BinaryType):
        return unescaped_bytes
    if isinstance(data_type, StringType):
        return utf8_or_null(unescaped_bytes)
    if isinstance(data_type, TimestampNTZType):
        text = unescaped_bytes.cast("string")
        return when(
            text.rlike(_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
            text.try_cast(data_type),
        )
    raise TypeError(f"a dump cannot hold values of type {data_type.simpleString()}")


def to_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a dump literal. String bytes are preserved, and timestamps are truncated to seconds."""
    text = value.cast("string")
    if isinstance(data_type, NumericType):
        return coalesce(lower(text), lit("NULL"))
    if isinstance(data_type, TimestampNTZType):
        text = substring_index(text, ".", 1)
    for char, escape_char in OUTPUT_ESCAPES.items():
        text = replace(text, lit(char), lit("\\" + escape_char))
    return coalesce(concat(lit("'"), text, lit("'")), lit("NULL"))


def _unescape(body: Column) -> Column:
    text = replace(body, lit("\\\\"), lit(_BACKSLASH_PLACEHOLDER))
    for escape_char, control_char in CONTROL_ESCAPES.items():
        text = replace(text, lit("\\" + escape_char), lit(control_char))
    text = regexp_replace(text, r"(?s)\\(.)|'(')", "$1$2")
    return replace(text, lit(_BACKSLASH_PLACEHOLDER), lit("\\"))
