"""Free-text helpers: bracketed source sections and key=value pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partylake.operators.decode import dedupe_entries_last_wins

# Whitespace trimming (Spark's trim() removes spaces only).
_TRIM = r"^\s+|\s+$"
# A section heading: '[' + key up to the first ']' + the rest of the piece.
_HEADED = r"(?s)^\[([^\]]*)\](.*)$"
# key=value or key={...}; keys and bare values are runs of word characters.
KEY_VALUE_PATTERN = r"(?U)(\w+)=(\{[^}]*\}|\w+)"


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def bracket_sections(text: Column) -> Column:
    """Sections of a remark: ``array<struct<section_key, section_values>>``.

    The text is cut before every ``[``; blank pieces are dropped.  A piece
    headed ``[key]`` contributes its trimmed rest under the trimmed key; other
    pieces go under the key ``''``.  Repeated keys are grouped, values kept in
    text order; keys appear in order of first occurrence.
    """
    pieces = F.filter(F.split(text, r"(?=\[)"), lambda p: strip_ws(p) != "")
    kv = F.transform(pieces, lambda p: F.struct(
        F.when(p.rlike(_HEADED), strip_ws(F.regexp_extract(p, _HEADED, 1))).otherwise(F.lit("")).alias("k"),
        F.when(p.rlike(_HEADED), strip_ws(F.regexp_extract(p, _HEADED, 2))).otherwise(strip_ws(p)).alias("v"),
    ))
    keys = F.array_distinct(F.transform(kv, lambda e: e.getField("k")))
    return F.transform(keys, lambda k: F.struct(
        k.alias("section_key"),
        F.transform(F.filter(kv, lambda e: e.getField("k") == k), lambda e: e.getField("v")).alias("section_values"),
    ))


def key_value_pairs(text: Column) -> Column:
    """``key=value`` and ``key={...}`` pairs as a map; a later repeat of a key wins.

    Null text or no match gives an empty map.
    """
    keys = F.regexp_extract_all(text, F.lit(KEY_VALUE_PATTERN), 1)
    values = F.regexp_extract_all(text, F.lit(KEY_VALUE_PATTERN), 2)
    pairs = F.arrays_zip(keys.alias("k"), values.alias("v"))
    entries = F.transform(pairs, lambda e: F.struct(
        e.getField("k").alias("k"),
        F.when(e.getField("v").startswith("{"),
               e.getField("v").substr(F.lit(2), F.length(e.getField("v")) - 2))
        .otherwise(e.getField("v")).alias("v"),
    ))
    empty = F.create_map().cast("map<string,string>")
    return F.when(text.isNull(), empty).otherwise(F.coalesce(dedupe_entries_last_wins(entries), empty))
