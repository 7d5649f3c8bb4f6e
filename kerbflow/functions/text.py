"""String cleaning and hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING = "".join(map(chr, range(ord(" ") + 1)))


def strip_newlines(text: Column) -> Column:
    """Remove line feeds, preserving carriage returns and spaces."""
    return F.replace(text, F.lit("\n"))


def split_and_trim(line: Column) -> Column:
    """Split on commas and trim spaces and control characters from each field.

    Quotes are treated as ordinary characters.
    """
    return F.transform(
        F.split(line, ","), lambda field: F.btrim(field, F.lit(_PADDING))
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_blank(text: Column) -> Column:
    """Return whether the text is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the UTF-8 encoded text."""
    return F.sha2(text, 256)


def file_suffix(path: Column) -> Column:
    """Return the file extension without the dot, or an empty string if there is none."""
    filename = F.substring_index(path, "/", -1)
    return F.when(
        filename.contains("."), F.substring_index(filename, ".", -1)
    ).otherwise("")
