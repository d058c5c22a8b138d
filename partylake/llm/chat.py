"""Turns prompt, instruction and message records into one chat text with a loss mask.

The nested field paths of a record type are hashed; the hash selects a
declared mapping to canonical turns.  Turns are written between markers, and
control strings inside their texts are escaped so that the text can be read
back exactly.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|start|>", "<|end|>\n"
#: Strings with a meaning for this template or for common chat templates; each starts with < or [.
CONTROLS = ("<|start|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_TURN = "array<struct<role:string,text:string>>"
_PAIR = "array(struct('user' AS role, {0} AS text), struct('assistant' AS role, {1} AS text))"
#: Record layouts: their fields, and SQL that maps a record to turns.
LAYOUTS = {
    "messages array<struct<role string, content string>>":
        "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    "conversations array<struct<from string, value string>>":
        "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' "
        "ELSE m.from END AS role, m.value AS text))",
    "prompt string, response string": _PAIR.format("prompt", "response"),
    "prompt string, completion string": _PAIR.format("prompt", "completion"),
    "instruction string, input string, output string":
        _PAIR.format("concat_ws('\\n\\n', instruction, nullif(input, ''))", "output"),
}
#: The layout with one row per turn, which is gathered by conversation first.
TURN_ROWS = "turn long, role string, text string"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """The paths of all leaf fields, lists marked with []."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, path + "[]")
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}")]
    return [path]


def fingerprint(schema: StructType) -> str:
    """Hash of the nested field paths, whatever their order and scalar types."""
    return hashlib.sha256("\n".join(sorted(field_paths(schema))).encode()).hexdigest()


def canonical_turns(records: DataFrame, id_col: str) -> DataFrame:
    """``id_col`` and ``turns``, a list of (role, text), for records of any known layout.

    Columns outside the layout are ignored.  Null roles and texts become
    empty; a null list gives no turns.  Rows of the one-row-per-turn layout
    are ordered by turn (null first), then role and text; repeated rows stay.
    Raises ValueError if no layout has the fingerprint of the record's fields.
    """
    known = {}
    for fields, mapping in {TURN_ROWS: "", **LAYOUTS}.items():
        schema = StructType.fromDDL(fields)
        known[fingerprint(schema)] = (schema.names, mapping)
    for names, _ in list(known.values()):
        if not set(names) <= set(records.columns) - {id_col}:
            continue
        found = known.get(fingerprint(StructType([records.schema[n] for n in names])))
        if found is None:
            continue
        if found[1]:
            turns = F.coalesce(F.expr(found[1]).cast(_TURN), F.array().cast(_TURN))
            result = records.select(id_col, turns.alias("turns"))
        else:
            result = records.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        clean = F.transform("turns", lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                        F.coalesce(t["text"], F.lit("")).alias("text")))
        return result.select(id_col, clean.alias("turns"))
    raise ValueError(f"no chat layout for the fields {sorted(field_paths(records.schema))}")


def _inside(controls: tuple[str, ...]) -> str:
    return "|".join(re.sub(r"([^\w<>/])", r"\\\1", c[1:]) for c in controls)


def escape(text: Column) -> Column:
    """Puts a backslash after the first character of each control string, escaped ones included."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_inside(CONTROLS)})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Takes away what ``escape`` put in."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_inside(CONTROLS)})", "$1$2")


def format_chat(turns: DataFrame) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` to rows with ``turns``.

    A span (start, length; code points from 0) marks the text of one
    assistant turn, without its markers.  No turns give an empty text.
    """
    head = lambda t: F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n"))
    parts = F.transform("turns", lambda t: F.struct(head(t).alias("head"), escape(t["text"]).alias("body"),
                                                    (t["role"] == "assistant").alias("learn")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin, length = state["at"] + F.length(part["head"]), F.length(part["body"]).cast("long")
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct((begin + length + len(END)).alias("at"),
                        F.when(part["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return (turns.withColumn("parts", parts).withColumn("formatted", text)
            .withColumn("loss_spans", F.aggregate("parts", start, step, lambda s: s["spans"])).drop("parts"))


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before escaping."""
    pieces = F.split(formatted, re.sub(r"([|])", r"\\\1", END), -1)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    body = lambda p: F.substring(p, F.instr(p, "\n") + 1, F.length(p))
    role = lambda p: F.substring(p, F.lit(len(START) + 1), F.instr(p, "\n") - (len(START) + 1))
    return F.transform(pieces, lambda p: F.struct(F.url_decode(role(p)).alias("role"), unescape(body(p)).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """What the loss mask covers, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
