"""Decoding raw feed records into readable rows with native expressions.

Every function here expects its input to carry the row's pull dictionary
(``plans.common.with_codes``) with at least the kinds listed in the
matching ``*_KINDS`` constant.  Nested lists are decoded in place with
higher-order functions, so no Python runs per row and no regrouping shuffle
is needed.  An absent optional list becomes an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylake.functions.dates import decode_period_at, decode_period_sql
from partylake.functions.keys import app_profile_id
from partylake.operators.codes import UNKNOWN, attribute, label

PARTY_KINDS = ["PartySubType", "PartyType"]
ALIAS_KINDS = PARTY_KINDS + ["AliasType", "NamePartType", "Script", "ScriptStatus"]
FEATURE_KINDS = ["FeatureType", "FeatureTypeGroup", "Reliability", "DetailType", "DetailReference", "CalendarType"]
LOCATION_KINDS = ["AreaCode", "AreaCodeType", "Country", "CountryRelevance", "LocPartType", "LocPartValueStatus"]
DOCUMENT_KINDS = ["IDRegDocType", "AreaCode", "Validity", "IDRegDocDateType", "CalendarType"]
SANCTIONS_KINDS = ["List", "EntryEventType", "LegalBasis", "LegalBasisType", "SanctionsProgram", "SubsidiaryBody",
                   "DecisionMakingBody", "SanctionsType", "CalendarType"]
RELATIONSHIP_KINDS = ["RelationType", "RelationQuality", "CalendarType"]


def _list(c: Column) -> Column:
    return F.coalesce(c, F.array())


# SQL text builders: a decoder written as one SQL expression costs one call to
# build, however many fields and lambdas it has.

def lbl(kind: str, code: str) -> str:
    """SQL: label of a code in the row's pull dictionary, 'Unknown' when null or absent."""
    return f"coalesce(try_element_at(d_{kind}, cast({code} as bigint)).value, '{UNKNOWN}')"


def lbl_or_null(kind: str, code: str) -> str:
    """SQL: label of a code, null when the entry is missing."""
    return f"try_element_at(d_{kind}, cast({code} as bigint)).value"


def attr(kind: str, code: str, name: str) -> str:
    """SQL: one attribute (text) of a code's entry."""
    return f"try_element_at(try_element_at(d_{kind}, cast({code} as bigint)).attrs, '{name}')"


def listed(path: str) -> str:
    """SQL: a nested list, empty when absent."""
    return f"coalesce({path}, array())"


def struct_sql(**fields: str) -> str:
    return "named_struct(" + ", ".join(f"'{k}', {v}" for k, v in fields.items()) + ")"


# --------------------------------------------------------------------------- parties

def explode_profiles(parties: DataFrame) -> DataFrame:
    """One row per profile, keeping the party's reference; parties without profiles drop out."""
    return parties.select(
        "pulled_at", "input_file", F.col("_FixedRef").alias("fixed_ref"),
        F.col("_DeltaAction").alias("party_delta_action"), F.col("Comment").alias("party_comment"),
        F.explode("Profile").alias("profile"),
    )


def party_sub_type(sub_type_id: Column) -> Column:
    return label("PartySubType", sub_type_id)


def party_type(sub_type_id: Column) -> Column:
    """Party type reached through the sub-type entry; 'Unknown' when that entry is missing."""
    return label("PartyType", attribute("PartySubType", sub_type_id, "PartyTypeID").cast("bigint"))


def dedupe_entries_last_wins(entries: Column) -> Column:
    """Map from (key, value) structs; a later entry of the same key wins.

    Keys keep the order of their first appearance.  Building the map this
    way never raises on repeated keys.
    """
    keys = F.array_distinct(F.transform(entries, lambda e: e.getField("k")))
    return F.map_from_entries(F.transform(
        keys,
        lambda k: F.struct(
            k.alias("k"),
            F.element_at(F.filter(entries, lambda e: e.getField("k") == k), -1).getField("v").alias("v"),
        ),
    ))


def last_wins_sql(entries: str) -> str:
    """SQL form of :func:`dedupe_entries_last_wins`; the list of one element binds the entries, so they are computed once."""
    last = "element_at(filter(es, e -> e.k = kk), -1).v"
    one = f"map_from_entries(transform(array_distinct(transform(es, e -> e.k)), kk -> named_struct('k', kk, 'v', {last})))"
    return f"element_at(transform(array({entries}), es -> {one}), 1)"


def name_part_type_sql(groups: str, group_id: str) -> str:
    """SQL: type label of a name part through its identity's name-part groups ('Unknown' if undeclared)."""
    match = f"try_element_at(filter({listed(groups)}, g -> g.NamePartGroup._ID = {group_id}), -1)"
    return f"if({match} is null, '{UNKNOWN}', {lbl('NamePartType', match + '.NamePartGroup._NamePartTypeID')})"


def documented_names_sql(alias: str, groups: str) -> str:
    """SQL: one map per documented name, part type -> text, plus the last part's script labels.

    A later part of the same type wins; map keys keep their first position.
    """
    parts = listed("dn.DocumentedNamePart")
    typed = (f"transform({parts}, pp -> named_struct('k', "
             f"{name_part_type_sql(groups, 'pp.NamePartValue._NamePartGroupID')}, 'v', pp.NamePartValue._VALUE))")
    last = "try_element_at(dn.DocumentedNamePart, -1).NamePartValue"
    script = (f"if(size({parts}) > 0, array(named_struct('k', 'Script', 'v', {lbl('Script', last + '._ScriptID')}), "
              f"named_struct('k', 'ScriptStatus', 'v', {lbl('ScriptStatus', last + '._ScriptStatusID')})), "
              f"cast(array() as array<struct<k:string,v:string>>))")
    entries = f"concat({typed}, {script})"
    return f"transform({listed(alias + '.DocumentedName')}, dn -> {last_wins_sql(entries)})"


def documented_names(alias: str, groups: str) -> Column:
    """One map per documented name of the alias at SQL path ``alias`` (see :func:`documented_names_sql`)."""
    return F.expr(documented_names_sql(alias, groups))


def alias_rows(profiles: DataFrame) -> DataFrame:
    """One row per distinct alias of every identity of every profile.

    ``profiles`` comes from :func:`explode_profiles` joined to the dictionary
    (``ALIAS_KINDS``).  Repeated identical aliases of an identity count once;
    a null ``_Primary`` counts as not primary.
    """
    ids = profiles.select(
        "pulled_at", "fixed_ref", "profile", *[c for c in profiles.columns if c.startswith("d_")],
        F.explode(_list(F.col("profile.Identity"))).alias("identity"),
    )
    rows = ids.select(
        "*", F.explode(F.array_distinct(_list(F.col("identity.Alias")))).alias("alias"),
    )
    sub = F.col("profile._PartySubTypeID")
    return rows.select(
        "pulled_at", "fixed_ref",
        F.col("profile._ID").alias("profile_id"),
        F.col("identity._ID").alias("identity_id"),
        label("AliasType", F.col("alias._AliasTypeID")).alias("alias_type_value"),
        F.coalesce(F.col("alias._Primary"), F.lit(False)).alias("is_primary"),
        F.coalesce(F.col("alias._LowQuality"), F.lit(False)).alias("is_low_quality"),
        documented_names("alias", "identity.NamePartGroups.MasterNamePartGroup").alias("documented_names"),
        party_type(sub).alias("party_type"),
        party_sub_type(sub).alias("party_sub_type"),
        app_profile_id(F.col("profile._ID")).alias("app_profile_id"),
    )


ALIAS_COLUMNS = ["profile_id", "identity_id", "alias_type_value", "is_primary", "documented_names",
                 "party_type", "party_sub_type"]


def distinct_aliases(aliases: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Distinct alias rows; maps cannot be compared, so names compare as JSON text."""
    keys = (extra_keys or []) + [c for c in ALIAS_COLUMNS if c != "documented_names"] + ["_names_json"]
    return (aliases.withColumn("_names_json", F.to_json("documented_names"))
            .dropDuplicates(keys).drop("_names_json"))


# --------------------------------------------------------------------------- features

def decode_features_sql(features: str) -> str:
    """SQL: profile features with type, group, and versions with periods, locations and details."""
    group_id = f"cast({attr('FeatureType', 'f._FeatureTypeID', 'FeatureTypeGroupID')} as bigint)"
    detail = struct_sql(
        value="d._VALUE", detail_type_id="d._DetailTypeID", detail_type=lbl("DetailType", "d._DetailTypeID"),
        detail_reference_id="cast(d._DetailReferenceID as string)",
        detail_reference_code="try_cast(d._DetailReferenceID as bigint)",
        detail_reference=lbl_or_null("DetailReference", "try_cast(d._DetailReferenceID as bigint)"))
    version = struct_sql(
        version_id="v._ID", reliability_id="v._ReliabilityID", reliability_value=lbl("Reliability", "v._ReliabilityID"),
        comment="v.Comment",
        date_period=f"transform({listed('v.DatePeriod')}, dp -> {decode_period_sql('dp')})",
        locations=f"transform({listed('v.VersionLocation')}, loc -> loc._LocationID)",
        versions=f"transform({listed('v.VersionDetail')}, d -> {detail})")
    feature = struct_sql(
        feature_id="f._ID", feature_type_id="f._FeatureTypeID", feature_type=lbl("FeatureType", "f._FeatureTypeID"),
        feature_type_group_id=group_id, feature_type_group=lbl("FeatureTypeGroup", group_id),
        feature_versions=f"transform({listed('f.FeatureVersion')}, v -> {version})")
    return f"transform({listed(features)}, f -> {feature})"


def decode_features(features: str) -> Column:
    """Decoded features of the feature list at SQL path ``features``."""
    return F.expr(decode_features_sql(features))


# --------------------------------------------------------------------------- locations

def decode_location_columns() -> list[Column]:
    """Columns of a decoded location (input: a feed_locations row with its dictionary)."""
    area = struct_sql(value=lbl("AreaCode", "a._AreaCodeID"), description=attr("AreaCode", "a._AreaCodeID", "Description"),
                      area_code_type=lbl("AreaCodeType", f"cast({attr('AreaCode', 'a._AreaCodeID', 'AreaCodeTypeID')} as bigint)"))
    country = struct_sql(country=lbl("Country", "c._CountryID"),
                         country_relevance=lbl("CountryRelevance", "c._CountryRelevanceID"))
    value = struct_sql(value="pv.Value", value_type="pv.Comment",
                       status=lbl("LocPartValueStatus", "pv._LocPartValueStatusID"), is_primary="pv._Primary")
    part = struct_sql(part_type=lbl("LocPartType", "lp._LocPartTypeID"),
                      part_values=f"transform({listed('lp.LocationPartValue')}, pv -> {value})")
    return [
        F.col("_ID").alias("location_id"),
        F.expr(f"transform({listed('FeatureVersionReference')}, r -> r._FeatureVersionID)").alias("feature_version_refs"),
        F.expr(f"transform({listed('IDRegDocumentReference')}, r -> r._IDRegDocumentID)").alias("id_document_refs"),
        F.expr(f"transform({listed('LocationAreaCode')}, a -> {area})").alias("location_area"),
        F.expr(f"transform({listed('LocationCountry')}, c -> {country})").alias("location_country"),
        F.expr(f"transform({listed('LocationPart')}, lp -> {part})").alias("location_parts"),
    ]


def address_map_sql(area: str, country: str, parts: str) -> str:
    """SQL: display address map of a decoded location; null when it has no keys.

    ``Area`` is the first area's description, else its label; ``Country`` the
    first country; each part contributes its first value (skipping null, empty
    and ``Unknown``): ``ADDRESS*`` parts join with ``", "`` into ``Address``,
    other parts are keyed by their type with only the first letter upper case
    (``POSTAL CODE`` -> ``Postal code``), a later part of a key winning.  Codes
    missing from the dictionary are skipped.
    """
    first_area = f"try_element_at({area}, 1)"
    area_text = f"coalesce({first_area}.description, if({first_area}.value != '{UNKNOWN}', {first_area}.value, null))"
    first_country = f"try_element_at({country}, 1).country"
    country_text = f"if({first_country} != '{UNKNOWN}', {first_country}, null)"
    usable = (f"filter(transform({listed(parts)}, lp -> named_struct('t', lp.part_type, "
              f"'v', try_element_at(lp.part_values, 1).value)), "
              f"x -> x.v is not null and x.v != '' and x.v != '{UNKNOWN}')")
    address_parts = f"filter({usable}, x -> startswith(x.t, 'ADDRESS'))"
    address = f"if(size({address_parts}) > 0, array_join(transform({address_parts}, x -> x.v), ', '), null)"
    others = (f"transform(filter({usable}, x -> not startswith(x.t, 'ADDRESS')), "
              f"x -> named_struct('k', concat(upper(substring(x.t, 1, 1)), lower(substring(x.t, 2))), 'v', x.v))")
    entries = (f"filter(concat(array(named_struct('k', 'Area', 'v', {area_text}), "
               f"named_struct('k', 'Country', 'v', {country_text})), {others}, "
               f"array(named_struct('k', 'Address', 'v', {address}))), e -> e.v is not null)")
    return f"element_at(transform(array({entries}), en -> if(size(en) > 0, {last_wins_sql('en')}, null)), 1)"


# --------------------------------------------------------------------------- documents

def issuing_country(country_id: Column) -> Column:
    """``<Description> (<label>)`` of the AreaCode entry; ``Unknown (Unknown)`` when missing."""
    desc = F.coalesce(attribute("AreaCode", country_id, "Description"), F.lit(UNKNOWN))
    return F.format_string("%s (%s)", desc, label("AreaCode", country_id))


def document_dates(dates: str) -> Column:
    """Typed periods of a document's date list at SQL path ``dates``; dates without a period are dropped."""
    one = struct_sql(date_type=lbl("IDRegDocDateType", "dd._IDRegDocDateTypeID"),
                     period=decode_period_sql("dd.DatePeriod"))
    return F.expr(f"transform(filter({listed(dates)}, dd -> dd.DatePeriod is not null), dd -> {one})")


def decode_document_columns() -> list[Column]:
    """Columns of a decoded identity document (input: an id_reg_documents row with its dictionary)."""
    return [
        F.col("_IdentityID").alias("identity_id"),
        F.col("_ID").alias("document_id"),
        label("IDRegDocType", F.col("_IDRegDocTypeID")).alias("document_type"),
        issuing_country(F.col("_IssuedByCountryID")).alias("issuing_country"),
        F.coalesce(F.col("IDRegistrationNo._VALUE"), F.lit(UNKNOWN)).alias("registration_number"),
        label("Validity", F.col("_ValidityID")).alias("validity"),
        F.col("_IssuedInLocationID").alias("issued_in_location_id"),
        document_dates("DocumentDate").alias("document_dates"),
    ]


# --------------------------------------------------------------------------- sanctions entries

def legal_basis_chain_sql(legal_basis_id: str) -> str:
    """SQL: legal basis, its type, and the programme -> body -> organisation chain.

    A missing entry makes its link and all later links null; only the legal
    basis and its type fall back to 'Unknown'.
    """
    lb = legal_basis_id
    program_id = f"cast({attr('LegalBasis', lb, 'SanctionsProgramID')} as bigint)"
    program = lbl_or_null("SanctionsProgram", program_id)
    body_id = f"if({program} is null, null, cast({attr('SanctionsProgram', program_id, 'SubsidiaryBodyID')} as bigint))"
    body = lbl_or_null("SubsidiaryBody", body_id)
    dmb_id = f"if({body} is null, null, cast({attr('SubsidiaryBody', body_id, 'DecisionMakingBodyID')} as bigint))"
    dmb = lbl_or_null("DecisionMakingBody", dmb_id)
    org = f"if({dmb} is null, null, cast({attr('DecisionMakingBody', dmb_id, 'OrganisationID')} as bigint))"
    known = f"{lbl_or_null('LegalBasis', lb)} is not null"
    return struct_sql(
        legal_basis=lbl("LegalBasis", lb),
        legal_basis_type=lbl("LegalBasisType", f"cast({attr('LegalBasis', lb, 'LegalBasisTypeID')} as bigint)"),
        sanctions_program=f"if({known}, {program}, null)",
        subsidiary_body=f"if({known}, {body}, null)",
        decision_making_body=f"if({known}, {dmb}, null)",
        organisation_id=f"if({known}, {org}, null)")


def legal_basis_chain(legal_basis_id: str) -> Column:
    """The legal-basis chain of the code at SQL path ``legal_basis_id``."""
    return F.expr(legal_basis_chain_sql(legal_basis_id))


def _point_sql(p: str) -> str:
    return (f"if({p} is null, null, concat_ws('-', cast({p}.Year as string), cast({p}.Month as string), "
            f"cast({p}.Day as string)))")


def decode_sanctions_entry_columns() -> list[Column]:
    """Columns of a decoded sanctions entry (input: a sanctions_entries row with its dictionary)."""
    event = struct_sql(
        event_id="e._ID", comments="e.Comment", event_type=lbl("EntryEventType", "e._EntryEventTypeID"),
        event_date=_point_sql("e.Date"), calendar_type=lbl("CalendarType", "e.Date._CalendarTypeID"),
        legal_basis=legal_basis_chain_sql("e._LegalBasisID"))
    measure = struct_sql(
        measure_id="m._ID", sanctions_type=lbl("SanctionsType", "m._SanctionsTypeID"), comments="m.Comment",
        date_period=f"if(m.DatePeriod is null, null, {decode_period_sql('m.DatePeriod')})")
    return [
        F.col("_ID").alias("entry_id"),
        F.col("_ProfileID").alias("profile_id"),
        F.expr(lbl("List", "_ListID")).alias("list_name"),
        F.expr(f"transform({listed('EntryEvent')}, e -> {event})").alias("entry_events"),
        F.expr(f"transform({listed('SanctionsMeasure')}, m -> {measure})").alias("sanctions_measures"),
    ]


# --------------------------------------------------------------------------- relationships

def decode_relationship_columns() -> list[Column]:
    """Columns of a decoded relationship (input: a profile_relationships row with its dictionary)."""
    return [
        F.col("_ID").alias("relationship_id"),
        F.col("_FromProfileID").alias("from_profile_id"),
        F.col("_ToProfileID").alias("to_profile_id"),
        label("RelationType", F.col("_RelationTypeID")).alias("relation_type"),
        label("RelationQuality", F.col("_RelationQualityID")).alias("relation_quality"),
        F.col("_Former").alias("former"),
        F.col("Comment").alias("comment"),
        F.col("_SanctionsEntryID").alias("sanctions_entry_id"),
        decode_period_at("DatePeriod").alias("period"),
    ]
