"""Jobs compared with plain-Python expected results on small inputs (sf0.001 and the odd-rows copy)."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from partylake.plans import explore
from tests import brute as B
from tests.compare import norm

FOLDERS = ["sf0.001", "odd"]


def _norm_rows(items):
    return sorted((tuple(norm(x) for x in r) for r in items), key=repr)


def _plain(v):
    """Spark rows (nested too) as plain tuples in field order."""
    if isinstance(v, Row):
        return tuple(_plain(x) for x in v)
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _latest(base, table="party_pulls"):
    return max(r["pulled_at"] for r in B.rows(base, table))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bracket_sections(spark, root, folder):
    base = f"{root}/{folder}"
    latest = _latest(base)
    profiles = {}
    for r in B.distinct([r for r in B.rows(base, "party_pulls") if r["pulled_at"] == latest], ["_FixedRef"]):
        for p in r["Profile"] or []:
            if p is not None and p["_ID"] is not None:
                profiles.setdefault(p["_ID"], p)
    expected = []
    for pid, p in profiles.items():
        for i, text in enumerate(p["Comment"] or [], start=1):
            if text is None:
                continue
            for k, values in B.sections(text):
                expected.append((pid, i, k, values))
    got = explore.bracket_sections(spark, base).collect()
    assert _norm_rows(got) == _norm_rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_key_value_extract(spark, root, folder):
    base = f"{root}/{folder}"
    latest = _latest(base)
    expected = {}
    for r in B.distinct([r for r in B.rows(base, "party_pulls") if r["pulled_at"] == latest], ["_FixedRef"]):
        for p in r["Profile"] or []:
            for f in (p or {}).get("Feature") or []:
                for v in f["FeatureVersion"] or []:
                    expected.setdefault((p["_ID"], v["_ID"]), B.pairs(v["Comment"]))
    got = explore.key_value_extract(spark, base).collect()
    assert _norm_rows(got) == _norm_rows([(a, b, m) for (a, b), m in expected.items()])


def _int(v):
    return None if v is None else int(v)


def _location_parts(d, pull, r):
    area = [(B.label(d, pull, "AreaCode", a["_AreaCodeID"]),
             (B.entry(d, pull, "AreaCode", a["_AreaCodeID"]) or (None, {}))[1].get("Description"),
             B.label(d, pull, "AreaCodeType",
                     _int((B.entry(d, pull, "AreaCode", a["_AreaCodeID"]) or (None, {}))[1].get("AreaCodeTypeID"))))
            for a in r["LocationAreaCode"] or []]
    country = [(B.label(d, pull, "Country", c["_CountryID"]), B.label(d, pull, "CountryRelevance", c["_CountryRelevanceID"]))
               for c in r["LocationCountry"] or []]
    parts = [(B.label(d, pull, "LocPartType", p["_LocPartTypeID"]),
              [(v["Value"], v["Comment"], B.label(d, pull, "LocPartValueStatus", v["_LocPartValueStatusID"]), v["_Primary"])
               for v in p["LocationPartValue"] or []])
             for p in r["LocationPart"] or []]
    return area, country, parts


def _address(d, pull, r):
    area, country, parts = _location_parts(d, pull, r)
    out = {}
    if r["LocationAreaCode"]:
        code = r["LocationAreaCode"][0]["_AreaCodeID"]
        e = B.entry(d, pull, "AreaCode", code)
        if e is not None:
            desc = e[1].get("Description")
            out["Area"] = desc if desc is not None else e[0]
    if r["LocationCountry"] and B.entry(d, pull, "Country", r["LocationCountry"][0]["_CountryID"]) is not None:
        out["Country"] = country[0][0]
    address = []
    for ptype, values in parts:
        if not values:
            continue
        v = values[0][0]
        if v is None or v == "" or v == "Unknown":
            continue
        if ptype.startswith("ADDRESS"):
            address.append(v)
        else:
            out[ptype[:1].upper() + ptype[1:].lower()] = v
    if address:
        out["Address"] = ", ".join(address)
    return out or None


def _simplify(p):
    s_range = p["start_fixed"] is None and p["start_from"] is not None
    e_range = p["end_fixed"] is None and p["end_from"] is not None
    out = dict.fromkeys(["date", "start_date", "end_date", "start_date_range", "end_date_range", "calendar_type"])
    if (s_range and p["start_from"] == "Unknown" and p["start_to"] == "Unknown") or \
            (e_range and p["end_from"] == "Unknown" and p["end_to"] == "Unknown"):
        return out
    if p["start_fixed"] is not None and p["end_fixed"] is not None:
        if p["start_fixed"] == p["end_fixed"]:
            out["date"] = p["start_fixed"]
        else:
            out["start_date"], out["end_date"] = p["start_fixed"], p["end_fixed"]
    elif s_range and e_range and "Unknown" not in (p["start_from"], p["start_to"], p["end_from"], p["end_to"]):
        out["start_date_range"] = {"from": p["start_from"], "to": p["start_to"]}
        out["end_date_range"] = {"from": p["end_from"], "to": p["end_to"]}
    else:
        return out
    out["calendar_type"] = p["calendar_type_value"]
    return out


def _names(d, pull, identity, alias):
    groups = {}
    for g in ((identity.get("NamePartGroups") or {}).get("MasterNamePartGroup") or []):
        npg = (g or {}).get("NamePartGroup") or {}
        if npg.get("_ID") is not None:
            groups[npg["_ID"]] = npg.get("_NamePartTypeID")
    out = []
    for dn in alias.get("DocumentedName") or []:
        m = {}
        parts = dn.get("DocumentedNamePart") or []
        for part in parts:
            v = part["NamePartValue"]
            gid = v["_NamePartGroupID"]
            key = B.label(d, pull, "NamePartType", groups[gid]) if gid in groups else "Unknown"
            m[key] = v["_VALUE"]
        if parts:
            last = parts[-1]["NamePartValue"]
            m["Script"] = B.label(d, pull, "Script", last["_ScriptID"])
            m["ScriptStatus"] = B.label(d, pull, "ScriptStatus", last["_ScriptStatusID"])
        out.append(m)
    return out


def _display(m):
    if m is None:
        return None
    m = {k: v for k, v in m.items() if k not in ("Script", "ScriptStatus")}
    if "Last Name" in m and "First Name" in m:
        others = [v for k, v in m.items() if k not in ("Last Name", "First Name") and v is not None]
        return f"{m['Last Name']}, {m['First Name']}" + (f" ({' '.join(others)})" if others else "")
    values = [v for v in m.values() if v is not None]
    return " ".join(values) if values else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_alias_refresh(spark, root, folder):
    from partylake.plans import silver
    import hashlib

    base = f"{root}/{folder}"
    d = B.dictionary(base)
    latest = _latest(base)
    expected = set()
    for r in B.distinct([r for r in B.rows(base, "party_pulls") if r["pulled_at"] == latest], ["_FixedRef"]):
        for p in r["Profile"] or []:
            sub = B.entry(d, latest, "PartySubType", p["_PartySubTypeID"])
            ptype = B.label(d, latest, "PartyType", _int(sub[1].get("PartyTypeID")) if sub else None)
            for ident in p["Identity"] or []:
                for a in B.distinct(ident["Alias"] or []):
                    names = _names(d, latest, ident, a)
                    expected.add(repr((p["_ID"], ident["_ID"], B.label(d, latest, "AliasType", a["_AliasTypeID"]),
                                       bool(a["_Primary"]), [sorted(m.items()) for m in names], ptype,
                                       B.label(d, latest, "PartySubType", p["_PartySubTypeID"]),
                                       "APP_" + hashlib.md5(str(p["_ID"]).encode()).hexdigest())))
    got = set()
    for r in silver.silver_alias_refresh(spark, base).collect():
        got.add(repr((r[0], r[1], r[2], r[3], [sorted(m.items()) for m in r[4]], r[5], r[6], r[7])))
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_multi_passport_parties(spark, root, folder):
    base = f"{root}/{folder}"
    d = B.dictionary(base)
    latest = _latest(base)
    counts = {r["profile_id"]: r["documents"] for r in explore.parties_with_document_type(spark, base).collect()}
    names = {}
    for r in B.distinct([r for r in B.rows(base, "party_pulls") if r["pulled_at"] == latest], ["_FixedRef"]):
        for p in r["Profile"] or []:
            ident = (p["Identity"] or [None])[0]
            alias = next((a for a in (ident or {}).get("Alias") or [] if a["_Primary"]), None) if ident else None
            dn = _names(d, latest, ident, alias)[:1] if alias else []
            names.setdefault(p["_ID"], _display(dn[0]) if dn else None)
    expected = [(pid, names.get(pid), n) for pid, n in counts.items() if n > 1]
    assert _norm_rows(explore.multi_passport_parties(spark, base).collect()) == _norm_rows(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_alias_document_coverage(spark, root, folder):
    from partylake.plans import silver

    base = f"{root}/{folder}"
    latest = _latest(base)
    aliases = [r["identity_id"] for r in silver.silver_alias_refresh(spark, base).collect()]
    docs = [r["_IdentityID"] for r in B.distinct([r for r in B.rows(base, "id_reg_documents") if r["pulled_at"] == latest])]
    matched = sum(docs.count(a) for a in aliases if a is not None)
    no_doc = sum(1 for a in aliases if a is None or a not in docs)
    no_alias = sum(1 for d in docs if d is None or d not in aliases)
    got = tuple(silver.alias_document_coverage(spark, base).first())
    assert got == (matched + no_doc + no_alias, matched, no_doc, no_alias)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gold_cdm_from_active_history(spark, root, folder):
    import hashlib

    from partylake.plans import versions

    base = f"{root}/{folder}"
    active = versions.scd1_current(spark, base).collect()
    expected = []
    for r in active:
        ptype, sub = r["party_type"], r["party_sub_type"]
        names = r["documented_names"]
        expected.append((r["profile_id"], "APP_" + hashlib.md5(str(r["profile_id"]).encode()).hexdigest(),
                         _display(names[0]) if names else None, "I" if ptype == "Individual" else "E",
                         "Company" if ptype == "Entity" and sub not in ("Vessel", "Aircraft") else sub,
                         r["updated_at"]))
    got = [(r["OFAC_RISK_ID"], r["UNIQUE_RISK_ID"], r["NAME"], r["RECORD_TYPE"], r["RECORD_SUB_TYPE"],
            r["LAST_UPDATE_DATE"].strftime("%Y-%m-%d %H:%M:%S")) for r in versions.gold_cdm(spark, base).collect()]
    assert _norm_rows(got) == _norm_rows(expected)
