"""Small helpers shared by the text operators: word rules and row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a maximal run of characters other than ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(BLANK_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, BLANKS)).otherwise(F.array().cast("array<string>"))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only, so that other letters keep their code points."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(doc_id: Column, text: Column) -> Column:
    """Identity of a document row: its ID, then a digest of its text.

    Rows that repeat both count as one document; rows that share only the ID
    stay apart.  Struct equality treats null IDs as equal, so null IDs join.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("digest"))
