"""Values of nested, simplified and gold profiles and of all update types, over a small feed.

The party, its codes and its papers are made up for the test.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from partylake.functions.keys import row_fingerprint
from partylake.plans import profiles, versions

CODES = {
    "AliasType": ["Name", "A.K.A."], "PartyType": ["Individual"], "PartySubType": [dict(_VALUE="Person", _PartyTypeID=1)],
    "NamePartType": ["Last Name", "First Name"], "Script": ["Latin"], "ScriptStatus": ["Original"], "CalendarType": ["Gregorian"],
    "FeatureTypeGroup": ["Details"], "Reliability": ["Reported"], "DetailType": ["DATE", "TEXT", "LOOKUP"], "DetailReference": ["Male"],
    "FeatureType": [dict(_VALUE=v, _FeatureTypeGroupID=1) for v in ("Birthdate", "Location", "Gender", "Title")],
    "Country": ["Norland"], "CountryRelevance": ["Primary"], "AreaCodeType": ["Region"], "LocPartValueStatus": ["Current"],
    "AreaCode": [dict(_VALUE="NL", _Description="North", _AreaCodeTypeID=1)], "LocPartType": ["ADDRESS1", "ADDRESS2", "POSTAL CODE", "CITY"],
    "IDRegDocType": ["Passport"], "IDRegDocDateType": ["Issue Date"], "Validity": ["Valid"], "List": ["Main List"],
    "EntryEventType": ["Created"], "LegalBasis": [dict(_VALUE="Order 1", _LegalBasisTypeID=1, _SanctionsProgramID=1)],
    "LegalBasisType": ["Order"], "SanctionsProgram": ["PROGRAM"], "SanctionsType": ["Block", "Programme"],
    "RelationType": ["Owned by", "Works for"], "RelationQuality": ["Certain"],
}


def point(text):
    return dict(zip(("Year", "Month", "Day"), map(int, text.split("-"))))


def period(start, end, start_to=None, end_to=None):
    return dict(Start=dict(From=point(start), To=point(start_to or start)), End=dict(From=point(end), To=point(end_to or end)),
                _CalendarTypeID=1)


def simple(**values):
    fields = ("date", "start_date", "end_date", "start_date_range", "end_date_range")
    return {**dict.fromkeys(fields), "calendar_type": "Gregorian", **values}


def name(*parts):
    return dict(DocumentedNamePart=[dict(NamePartValue=dict(_NamePartGroupID=g, _ScriptID=1, _ScriptStatusID=1, _VALUE=v))
                                    for g, v in parts])


def party(profile_id, aliases, features):
    groups = [dict(NamePartGroup=dict(_ID=i, _NamePartTypeID=i)) for i in (1, 2)]
    identity = dict(_ID=profile_id * 10, Alias=aliases, NamePartGroups=dict(MasterNamePartGroup=groups))
    return dict(_FixedRef=str(profile_id), Profile=[dict(_ID=profile_id, _PartySubTypeID=1, Identity=[identity], Feature=features)])


def feature(number, kind, **version):
    return dict(_ID=number, _FeatureTypeID=kind, FeatureVersion=[dict(_ID=number * 10, _ReliabilityID=1, **version)])


def place_part(kind, *values):
    return dict(_LocPartTypeID=kind, LocationPartValue=[dict(Value=v, Comment="", _LocPartValueStatusID=1, _Primary=True) for v in values])


FEED = {
    "party_pulls": [
        party(1, [dict(_AliasTypeID=1, _Primary=True, _LowQuality=False, DocumentedName=[name((1, "DOE"), (2, "Jo"))]),
                  dict(_AliasTypeID=2, _Primary=False, _LowQuality=True, DocumentedName=[name((1, "ROE"))])],
              [feature(1, 1, DatePeriod=[period("1970-1-2", "1970-1-2")], VersionDetail=[dict(_DetailTypeID=1)]),
               feature(2, 2, VersionLocation=[dict(_LocationID=5), dict(_LocationID=99)]),
               feature(3, 3, VersionDetail=[dict(_DetailTypeID=3, _DetailReferenceID="1")]),
               feature(4, 4, DatePeriod=[period("2001-1-1", "2003-1-1", "2002-1-1", "2004-1-1")],
                       VersionDetail=[dict(_DetailTypeID=2, _VALUE="Captain")])]),
        party(2, [dict(_AliasTypeID=1, _Primary=True, _LowQuality=False, DocumentedName=[name((1, "ACME"))])], None)],
    "feed_locations": [dict(
        _ID=5, LocationAreaCode=[dict(_AreaCodeID=1)], LocationCountry=[dict(_CountryID=1, _CountryRelevanceID=1)],
        LocationPart=[place_part(1, "1 Main St", "Main Street 1"), place_part(2, "Flat 2"), place_part(3, "0123"), place_part(4, "")])],
    "id_reg_documents": [dict(
        _ID=7, _IDRegDocTypeID=1, _IdentityID=10, _IssuedByCountryID=1, _IssuedInLocationID=5, _ValidityID=1,
        IDRegistrationNo=dict(_VALUE="X1"), DocumentDate=[dict(_IDRegDocDateTypeID=1, DatePeriod=period("2010-5-6", "2010-5-6"))])],
    "sanctions_entries": [dict(
        _ID=8, _ListID=1, _ProfileID=1,
        EntryEvent=[dict(_ID=81, _EntryEventTypeID=1, _LegalBasisID=1, Date=dict(_CalendarTypeID=1, **point("2011-3-4")))],
        SanctionsMeasure=[dict(_ID=82, _SanctionsTypeID=1, DatePeriod=period("2011-3-4", "2012-3-4")),
                          dict(_ID=83, _SanctionsTypeID=2, Comment=["ONE", "TWO"])])],
    "profile_relationships": [dict(_ID=9, _FromProfileID=1, _ToProfileID=2, _RelationTypeID=1, _RelationQualityID=1, _Former=False)],
    "reference_value_sets": [{f"{kind}Values": {kind: [dict(_ID=i, **(c if isinstance(c, dict) else dict(_VALUE=c)))
                                                       for i, c in enumerate(codes, 1)]} for kind, codes in CODES.items()}],
}
ADDRESS = {"Area": "North", "Country": "Norland", "Postal code": "0123", "Address": "1 Main St, Flat 2"}


def new_document(feed, value):
    feed["id_reg_documents"][0]["IDRegistrationNo"]["_VALUE"] = value


def new_title(feed, value):
    feed["party_pulls"][0]["Profile"][0]["Feature"][3]["FeatureVersion"][0]["VersionDetail"][0]["_VALUE"] = value


def new_measure(feed, value):
    feed["sanctions_entries"][0]["SanctionsMeasure"][1]["Comment"] = [value]


def new_relation(feed, value):
    feed["profile_relationships"][0]["_RelationTypeID"] = value


#: What each later pull changes, and the update type that must name it.
CHANGES = [("DOCUMENTS", [(new_document, "X2")]), ("FEATURES", [(new_title, "Major"), (new_relation, 2)]),
           ("SANCTIONS_ENTRIES", [(new_measure, "THREE")]), ("RELATIONSHIPS", [(new_relation, 1)]),
           ("ALL", [(new_document, "X3"), (new_title, "Colonel"), (new_measure, "FOUR")])]


@pytest.fixture(scope="module")
def feed(tmp_path_factory, small):
    """The feed in six weekly pulls; returns its folder and the times of the pulls."""
    base = tmp_path_factory.mktemp("profiles")
    times = [dt.datetime(2026, 5, 4, 8, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=i) for i in range(len(CHANGES) + 1)]
    state, rows = copy.deepcopy(FEED), {t: [] for t in FEED}
    for at, (_, changes) in zip(times, [("", []), *CHANGES]):
        for change, value in changes:
            change(state, value)
        for table, now in state.items():
            rows[table] += [dict(copy.deepcopy(r), pulled_at=at, input_file=f"{at:%Y%m%d}.xml") for r in now]
    for table, all_rows in rows.items():
        pq.write_table(pa.Table.from_pylist(all_rows, schema=pq.read_schema(f"{small}/{table}.parquet")), str(base / f"{table}.parquet"))
    return str(base), times


def record(df, *columns, profile_id=1):
    """The columns of one profile as plain Python values, nulls included."""
    row = df.where(F.col("profile_id") == profile_id).select(*[F.col(f"`{c}`") for c in columns]).collect()
    assert len(row) == 1
    return row[0].asDict(recursive=True)


def test_decoded_sections(spark, feed):
    base, times = feed
    got = record(profiles.silver_profiles(spark, base, times[0]), "party_type", "party_sub_type", "features", "sanction_entries")
    assert (got["party_type"], got["party_sub_type"]) == ("Individual", "Person")
    birth, place, gender, title = got["features"]
    assert [f["feature_type"] for f in got["features"]] == ["Birthdate", "Location", "Gender", "Title"]
    assert {f["feature_type_group"] for f in got["features"]} == {"Details"}
    assert birth["feature_versions"][0]["date_period"][0]["start_fixed"] == "1970-1-2"
    known, dangling = place["feature_versions"][0]["locations"]
    assert known["location_id"] == 5 and known["location_country"] == [{"country": "Norland", "country_relevance": "Primary"}]
    assert dangling == {"location_id": 99, "location_area": None, "location_country": None, "location_parts": None}
    assert gender["feature_versions"][0]["versions"][0]["detail_reference"] == "Male"
    assert title["feature_versions"][0]["versions"][0]["value"] == "Captain"
    (entry,) = got["sanction_entries"]
    assert entry["list_name"] == "Main List"
    assert [(m["measure_id"], m["sanctions_type"], m["comments"]) for m in entry["sanctions_measures"]] == [
        (82, "Block", None), (83, "Programme", ["ONE", "TWO"])]
    assert entry["sanctions_measures"][0]["date_period"]["end_fixed"] == "2012-3-4"
    assert entry["sanctions_measures"][1]["date_period"] is None


def test_simplified_sections(spark, feed):
    base, times = feed
    got = record(profiles.silver_simplified(spark, base, times[0]), "aliases_enriched", "features_enriched",
                 "sanction_entries_enriched", "id_documents_enriched", "relationships_enriched")
    names = {a["alias_type_value"]: a for a in got["aliases_enriched"]}
    assert names["Name"] == {"is_primary": True, "is_low_quality": False, "alias_type_value": "Name", "documented_names": [
        {"Last Name": "DOE", "First Name": "Jo", "Script": "Latin", "ScriptStatus": "Original"}]}
    value = dict(location_value_script_type=None, is_primary=True)
    location = {"area": [{"description": "North", "value": "NL"}], "country": [{"country": "Norland", "country_relevance": "Primary"}],
                "parts": [{"part_type": kind, "part_value": [dict(value, location_value=v) for v in values]} for kind, values in [
                    ("ADDRESS1", ["1 Main St", "Main Street 1"]), ("ADDRESS2", ["Flat 2"]), ("POSTAL CODE", ["0123"]), ("CITY", [""])]]}
    birth, place, gender, title = got["features_enriched"]
    assert birth == {"type": "Birthdate", "feature_versions": [{
        "reliability": "Reported", "date_period": [simple(date="1970-1-2")], "locations": None,
        "versions": [{"value": None, "detail_type": "DATE", "detail_reference": None}]}]}
    assert place["feature_versions"][0]["locations"] == [location]
    assert title["feature_versions"][0]["date_period"] == [simple(
        start_date_range={"from": "2001-1-1", "to": "2002-1-1"}, end_date_range={"from": "2003-1-1", "to": "2004-1-1"})]
    assert got["sanction_entries_enriched"] == [{
        "list": "Main List",
        "events": [{"event_type": "Created", "date": "2011-3-4", "legal_basis": "Order 1", "sanctions_program": "PROGRAM"}],
        "measures": [
            {"sanctions_type": "Block", "comments": None, "date_period": simple(start_date="2011-3-4", end_date="2012-3-4")},
            {"sanctions_type": "Programme", "comments": ["ONE", "TWO"], "date_period": simple(calendar_type=None)}]}]
    assert got["id_documents_enriched"] == [{
        "type": "Passport", "number": "X1", "country": "North (NL)", "validity": "Valid", "issued_location": location,
        "dates": [{"type": "Issue Date", "date_period": simple(date="2010-5-6")}]}]
    assert got["relationships_enriched"] == [{
        "quality": "Certain", "type": "Owned by", "to_profile_id": "2", "date_period": simple(calendar_type=None),
        "to_profile_names": [{"Last Name": "ACME", "Script": "Latin", "ScriptStatus": "Original"}]}]


def test_gold_sections(spark, feed):
    base, times = feed
    gold = profiles.gold_profiles(spark, base, times[0])
    got = record(gold, "names", "addresses", "sanctions", "identifications", "additional-features", "relations", "relationships_enriched")
    assert sorted(got["names"], key=json.dumps) == sorted([
        {"Last Name": "DOE", "First Name": "Jo", "Script": "Latin", "category": "strong", "primary": "true"},
        {"Last Name": "ROE", "Script": "Latin", "category": "weak", "primary": "false"}], key=json.dumps)
    assert got["addresses"] == [ADDRESS]
    assert got["sanctions"] == [{"List": "Main List", "Measures": [
        {"Sanctions type": "Block", "Values": ""}, {"Sanctions type": "Programme", "Values": "ONE; TWO"}]}]
    assert got["identifications"] == [{"Type": "Passport", "Value": "X1", "Country": "North (NL)", "Issued Location": ADDRESS,
                                       "Dates": [{"type": "Issue Date", "date_period": simple(date="2010-5-6")}]}]
    assert got["additional-features"] == [
        {"Type": "Birthdate", "Date": "1970-1-2", "Value": None, "Location": None},
        {"Type": "Gender", "Date": None, "Value": "Male", "Location": None},
        {"Type": "Title", "Date": None, "Value": "Captain", "Location": None}]
    assert got["relations"] == got["relationships_enriched"] and len(got["relations"]) == 1
    bare = record(gold, "addresses", "sanctions", "identifications", "additional-features", "relations", profile_id=2)
    assert not any(bare.values())


def test_every_update_type_and_the_record_history(spark, feed):
    base, times = feed
    for version, (kind, _) in enumerate(CHANGES, 2):
        rows = versions.changes_by_update_type(spark, base, kind).collect()
        assert [(r["profile_id"], r["is_primary"], r["version"]) for r in rows] == [(1, True, version)], kind
    assert versions.changes_by_update_type(spark, base, "ALL", profile_id=2).count() == 0
    stamps = [f"{t:%Y-%m-%d %H:%M:%S}" for t in times]
    history = versions.record_history(spark, base, 1).where("is_primary").orderBy("version").collect()
    assert [(r["version"], r["updated_at"], r["end_date"], r["active_flag"]) for r in history] == [
        (i, at, end, "N" if end else "Y") for i, (at, end) in enumerate(zip(stamps, [*stamps[1:], None]), 1)]
    assert versions.record_history(spark, base, 12345).count() == 0
    third = versions.as_of_restore(spark, base, times[2] + dt.timedelta(days=1)).where("profile_id = 1 and is_primary")
    assert sorted((r["version"], r["active_flag"]) for r in third.collect()) == [(1, "N"), (2, "N"), (3, "Y")]
    counts = versions.gold_record_type_counts(spark, base).collect()
    assert [tuple(r) for r in counts] == [("I", "Person", 3, 2)]


def test_row_fingerprints(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (1, None, "x"), (1, "a", "y")], "id int, name string, file string")
    digests = [r[0] for r in row_fingerprint(rows, ["id"]).select("row_hash").collect()]
    assert digests[0] == digests[1] and len(set(digests)) == 3
