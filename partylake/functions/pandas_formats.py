"""Arrow-batched pandas UDF forms of the customer formatting functions.

The native expressions in ``functions.formatting`` are what the jobs use;
these forms exist for callers that need Python string logic per batch, and
the tests check that both forms agree.  ``expand_rows`` applies a Python
function returning a list of structs and turns the list into rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _address(a) -> str | None:
    if a is None or any(a.get(k) is None for k in ("street", "city", "state", "zip")):
        return None
    return f"{a['street']}, {a['city']}, {a['state']} {a['zip']}"


def _contact(c) -> str | None:
    if c is None or c.get("type") is None or c.get("value") is None or c.get("is_primary") is None:
        return None
    return f"{c['type'].upper()}: {c['value']} (Primary: {c['is_primary']})"


def _join(items) -> str:
    return "; ".join(x for x in items if x is not None)


def _records(frame) -> list:
    if isinstance(frame, pd.DataFrame):
        return [None if row.isna().all() else row.to_dict() for _, row in frame.iterrows()]
    return list(frame)


def _as_list(v) -> list:
    return [] if v is None else list(v)


def _dict(v):
    if v is None:
        return None
    return v if isinstance(v, dict) else dict(v)


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


STRUCT_OUT = _strings("full_name", "formatted_address", "formatted_contact_info")
ARRAY_OUT = _strings("full_name", "formatted_addresses", "formatted_contact_info")
MAP_OUT = _strings("full_name", "addresses", "contact_info")


@F.pandas_udf(STRUCT_OUT)
def format_struct_udf(first: pd.Series, last: pd.Series, address: pd.DataFrame, contacts: pd.Series) -> pd.DataFrame:
    addresses = _records(address)
    return pd.DataFrame({
        "full_name": first + " " + last,
        "formatted_address": [_address(_dict(a)) for a in addresses],
        "formatted_contact_info": [_join(_contact(_dict(c)) for c in _as_list(cs)) for cs in contacts],
    })


@F.pandas_udf(ARRAY_OUT)
def format_array_udf(first: pd.Series, last: pd.Series, addresses: pd.Series, contacts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        "full_name": first + " " + last,
        "formatted_addresses": [_join(_address(_dict(a)) for a in _as_list(xs)) for xs in addresses],
        "formatted_contact_info": [_join(_contact(_dict(c)) for c in _as_list(cs)) for cs in contacts],
    })


@F.pandas_udf(MAP_OUT)
def format_map_udf(first: pd.Series, last: pd.Series, book: pd.Series, contacts: pd.Series) -> pd.DataFrame:
    def entries(m):
        items = m.items() if isinstance(m, dict) else (m or [])
        return _join(None if _address(_dict(a)) is None else f"{k.upper()}: {_address(_dict(a))}" for k, a in items)
    return pd.DataFrame({
        "full_name": first + " " + last,
        "addresses": [entries(m) for m in book],
        "contact_info": [_join(_contact(_dict(c)) for c in _as_list(cs)) for cs in contacts],
    })


def format_wrapped_array_udf(first: Column, last: Column, wrapped: Column, contacts: Column) -> Column:
    """The array form applied one level deeper (``wrapped.addresses``)."""
    return format_array_udf(first, last, wrapped.getField("addresses"), contacts)


RECORDS_OUT = T.MapType(T.StringType(), T.StructType([
    T.StructField("full_name", T.StringType()), T.StructField("addresses", T.ArrayType(T.StringType()))]))


@F.pandas_udf(RECORDS_OUT)
def record_fanout_udf(first: pd.Series, last: pd.Series, addresses: pd.Series) -> pd.Series:
    def one(f, la, xs):
        formatted = [_address(_dict(a)) for a in _as_list(xs)]
        if f is None or la is None or any(x is None for x in formatted):
            return {}
        rec = {"full_name": f"{f} {la}", "addresses": formatted}
        return {f"record_{i}": rec for i in (1, 2, 3)}
    return pd.Series([one(f, la, xs) for f, la, xs in zip(first, last, addresses)])


def expand_rows(df: DataFrame, fn: Callable, element_schema: str, cols: list[str], keep: list[str]) -> DataFrame:
    """Apply ``fn`` to each row's ``cols`` (Arrow-batched) and turn its list of structs into rows."""
    element = df.sparkSession.createDataFrame([], f"x {element_schema}").schema["x"].dataType
    udf = F.udf(fn, T.ArrayType(element), useArrow=True)
    return df.select(*keep, F.inline(udf(*[F.col(c) for c in cols])))
