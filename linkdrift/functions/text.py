"""Column expressions for titles and other text. Text is always compared by its UTF-8 bytes."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    left,
    length,
    lit,
    octet_length,
    substring,
    translate,
    try_validate_utf8,
    when,
)

from linkdrift.schema import MAX_TITLE_BYTES


def utf8_or_null(raw: Column) -> Column:
    """Decode bytes as strict UTF-8, returning null if they are invalid."""
    return try_validate_utf8(raw.cast("string"))


def is_too_long(title: Column) -> Column:
    return octet_length(title) > MAX_TITLE_BYTES


def clip_title(title: Column) -> Column:
    """Truncate a title to at most `MAX_TITLE_BYTES` without splitting a multibyte character."""
    # Take one byte past the limit, then drop the character that contains it.
    prefix = substring(title.cast("binary"), 1, MAX_TITLE_BYTES + 1).cast("string")
    return when(is_too_long(title), left(title, length(prefix) - 1)).otherwise(title)


def fold_title(title: Column) -> Column:
    """Normalize a title: lowercase ASCII letters, replace spaces with underscores and trim outer underscores."""
    normalized = translate(
        title, " " + string.ascii_uppercase, "_" + string.ascii_lowercase
    )
    return btrim(normalized, lit("_"))
