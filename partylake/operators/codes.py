"""Code dictionary: unpivot the feed's code sets and look codes up.

The feed ships its dictionary as one row per pull holding one ``<Set>Values``
column per code set.  ``code_sets_extract`` turns that wide, nested row into a
long table ``(pulled_at, kind, id, value, attrs)`` with one schema-driven
expression and a single ``inline``; nothing is collected to the driver.

Decoding joins each feed row to its own pull's dictionary on ``pulled_at``.
The per-pull dictionary is one row holding a map per code set, so codes deep
inside nested arrays are decoded with ``try_element_at`` inside higher-order
functions, without exploding and regrouping the feed.  The dictionary has a
fixed size per pull; it is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "Unknown"

ENTRY_ARRAY = "array<struct<kind:string,id:bigint,value:string,attrs:map<string,string>,pos:int>>"

# Rows of the per-pull dictionary that may be broadcast: one row per pull, each a
# few KB to a few hundred KB (a dictionary of a few thousand codes), and jobs keep
# only the code sets they use; 1000 pulls is about twenty years of weekly pulls.
MAX_BROADCAST_PULLS = 1000


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _entry_sql(kind: str, element: str, fields: list[T.StructField], pos: str) -> str:
    """SQL text of one entry struct (kind, id, value, attrs, pos) of a code set."""
    names = [f.name for f in fields]
    if "_ID" in names:
        id_name = "_ID"
    elif "ID" in names:
        id_name = "ID"
    else:
        id_name = names[0]
    attr_fields = [f for f in fields if f.name not in (id_name, "_VALUE")]
    if attr_fields:
        keys = ", ".join("'" + (f.name[1:] if f.name.startswith("_") else f.name) + "'" for f in attr_fields)
        vals = ", ".join(f"cast({element}.{_q(f.name)} as string)" for f in attr_fields)
        attrs = f"map_filter(map_from_arrays(array({keys}), array({vals})), (k, v) -> v is not null)"
    else:
        attrs = "cast(map() as map<string,string>)"
    value = f"cast({element}.`_VALUE` as string)" if "_VALUE" in names else "cast(null as string)"
    return (f"named_struct('kind', '{kind}', 'id', cast({element}.{_q(id_name)} as bigint), "
            f"'value', {value}, 'attrs', {attrs}, 'pos', {pos})")


def _set_entries_sql(df: DataFrame, column: str) -> str | None:
    """SQL text of an array of entry structs for one ``<Set>Values`` column, or None."""
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.StructType) or not dtype.fields:
        return None  # a set stored as an empty string or null gives no rows
    inner = dtype.fields[0]
    holder = f"{_q(column)}.{_q(inner.name)}"
    if isinstance(inner.dataType, T.ArrayType) and isinstance(inner.dataType.elementType, T.StructType):
        body = _entry_sql(inner.name, "e", inner.dataType.elementType.fields, "i")
        return f"coalesce(cast(transform({holder}, (e, i) -> {body}) as {ENTRY_ARRAY}), cast(array() as {ENTRY_ARRAY}))"
    if isinstance(inner.dataType, T.StructType):
        body = _entry_sql(inner.name, holder, inner.dataType.fields, "0")
        return (f"coalesce(cast(if({holder} is null, null, array({body})) as {ENTRY_ARRAY}), "
                f"cast(array() as {ENTRY_ARRAY}))")
    return None


def code_sets_extract(reference_value_sets: DataFrame) -> DataFrame:
    """One row per (pulled_at, kind, id): label and attributes of every code.

    The unpivot is one schema-driven expression and a single ``inline``.
    Entries with a null id are dropped; when an id repeats within a set the
    entry later in list order wins.
    """
    set_columns = [c for c in reference_value_sets.columns
                   if c.endswith("Values") and c not in ("pulled_at", "input_file")]
    arrays = [a for a in (_set_entries_sql(reference_value_sets, c) for c in set_columns) if a is not None]
    entries = f"concat({', '.join(arrays)})" if arrays else f"cast(array() as {ENTRY_ARRAY})"
    long = (reference_value_sets
            .select("pulled_at", F.expr(f"inline({entries})"))
            .where(F.col("id").isNotNull()))
    latest = (long.groupBy("pulled_at", "kind", "id")
              .agg(F.max_by(F.struct("value", "attrs"), "pos").alias("e")))
    return latest.select("pulled_at", "kind", "id", "e.value", "e.attrs")


def pull_dictionary(codes: DataFrame, kinds: list[str]) -> DataFrame:
    """One row per pull with a ``code -> (value, attrs)`` map per requested kind.

    Columns are named ``d_<Kind>``.  A kind absent from a pull gives an empty
    map, so every lookup falls back to ``Unknown``.
    """
    entry = F.struct("value", "attrs")
    aggs = [
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == k, F.struct("id", entry)))).alias(f"d_{k}")
        for k in kinds
    ]
    return codes.where(F.col("kind").isin(kinds)).groupBy("pulled_at").agg(*aggs)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger side is left to a
    shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def code_entry(kind: str, code: Column) -> Column:
    return F.try_element_at(F.col(f"d_{kind}"), code.cast("bigint"))


def label(kind: str, code: Column) -> Column:
    """Label of a code in the row's pull dictionary; 'Unknown' when null or absent."""
    return F.coalesce(code_entry(kind, code).getField("value"), F.lit(UNKNOWN))


def label_or_null(kind: str, code: Column) -> Column:
    """Label of a code, or null when the entry is missing."""
    return code_entry(kind, code).getField("value")


def attribute(kind: str, code: Column, name: str) -> Column:
    """One attribute (text) of a code's entry; null when the entry or attribute is missing."""
    return F.try_element_at(code_entry(kind, code).getField("attrs"), F.lit(name))


def drop_dictionary(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("d_")])
