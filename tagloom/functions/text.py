"""Text helpers. Whitespace means any character up to U+0020, including control characters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    sha2,
    translate,
    unhex,
    when,
)

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_whitespace(text: Column | str) -> Column:
    return btrim(text, lit(_TRIM_CHARS))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def words(text: Column | str) -> Column:
    """Split text into words on whitespace, lowercasing ASCII letters."""
    return regexp_extract_all(ascii_lower(text), lit(r"[^\x00-\x20]+"), 0)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null so count and set aggregations ignore them."""
    return nullif(text, lit(""))


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest that can be shuffled instead of the full text."""
    return unhex(sha2(text, 256))


def to_safe_folder_name(text: Column) -> Column:
    """Return the text if it is a safe name on any file system, otherwise ``~<digest>``."""
    is_safe = text.rlike(r"^[a-z0-9][a-z0-9._-]{0,99}\z")
    return when(is_safe, text).otherwise(concat(lit("~"), sha2(text, 256)))
