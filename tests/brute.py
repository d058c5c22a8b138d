"""Plain-Python expected results computed row by row from the Parquet files (small inputs only)."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

UNKNOWN = "Unknown"


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def distinct(items: list[dict], keys: list[str] | None = None) -> list[dict]:
    seen, out = set(), []
    for r in items:
        k = repr([r[c] for c in keys]) if keys else repr(r)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def dictionary(base: str) -> dict:
    """{pulled_at: {kind: {id: (value, attrs)}}}, a later repeated ID winning."""
    out: dict = {}
    for r in rows(base, "reference_value_sets"):
        sets = out.setdefault(r["pulled_at"], {})
        for col, holder in r.items():
            if not col.endswith("Values") or not isinstance(holder, dict):
                continue
            for kind, entries in holder.items():
                if isinstance(entries, dict):
                    entries = [entries]
                for e in entries or []:
                    if e is None or e.get("_ID") is None:
                        continue
                    attrs = {}
                    for k, v in e.items():
                        if k in ("_ID", "_VALUE") or v is None:
                            continue
                        attrs[k.lstrip("_")] = ("true" if v else "false") if isinstance(v, bool) else str(v)
                    sets.setdefault(kind, {})[e["_ID"]] = (e.get("_VALUE"), attrs)
    return out


def label(d: dict, pull, kind: str, code) -> str:
    entry = d.get(pull, {}).get(kind, {}).get(code) if code is not None else None
    return entry[0] if entry and entry[0] is not None else UNKNOWN


def entry(d: dict, pull, kind: str, code):
    return d.get(pull, {}).get(kind, {}).get(code) if code is not None else None


def point(p) -> str | None:
    if p is None:
        return None
    return "-".join(str(p[k]) for k in ("Year", "Month", "Day") if p[k] is not None)


def period(d: dict, pull, p) -> dict:
    names = ["start_fixed", "start_from", "start_to", "end_fixed", "end_from", "end_to", "calendar_type_id",
             "calendar_type_value"]
    if p is None:
        return dict.fromkeys(names)
    out = {}
    for side in ("Start", "End"):
        b = p.get(side) or {}
        f, t = b.get("From"), b.get("To")
        pre = side.lower()
        if f is not None and t is not None and all(f[k] == t[k] for k in ("Year", "Month", "Day")):
            out.update({f"{pre}_fixed": point(f), f"{pre}_from": None, f"{pre}_to": None})
        else:
            out.update({f"{pre}_fixed": None, f"{pre}_from": point(f) or UNKNOWN, f"{pre}_to": point(t) or UNKNOWN})
    out["calendar_type_id"] = p.get("_CalendarTypeID")
    out["calendar_type_value"] = label(d, pull, "CalendarType", p.get("_CalendarTypeID"))
    return out


def sections(text: str) -> list[tuple[str, list[str]]]:
    pieces = [p for p in re.split(r"(?=\[)", text) if p.strip() != ""]
    grouped: dict[str, list[str]] = {}
    for p in pieces:
        m = re.match(r"^\[([^\]]*)\](.*)$", p, re.S)
        if m:
            k, v = m.group(1).strip(), m.group(2).strip()
        else:
            k, v = "", p.strip()
        grouped.setdefault(k, []).append(v)
    return list(grouped.items())


def pairs(text: str | None) -> dict:
    if text is None:
        return {}
    out = {}
    for k, v in re.findall(r"(\w+)=(\{[^}]*\}|\w+)", text):
        out[k] = v[1:-1] if v.startswith("{") else v
    return out


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts
