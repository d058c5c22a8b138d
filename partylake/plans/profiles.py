"""One nested record per profile: silver profile, its simplified form and the gold business view.

``silver_profiles`` assembles, for one pull, each profile's decoded party,
aliases, features (with their locations' details in place of location IDs),
identity documents (with issue location), sanctions entries and outgoing
relationships (with each target's primary names), plus section hashes.
Children are nested per profile; they are naturally few per profile (its
own aliases, documents and listings), unlike the skewed incoming links.
``silver_simplified`` adds readable reduced forms and ``gold_profiles`` the
business columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partylake.functions.dates import simplify_period_sql
from partylake.functions.keys import section_hash
from partylake.operators import decode as D
from partylake.operators.codes import bounded_broadcast, drop_dictionary
from partylake.operators.joins import salted_join
from partylake.plans.common import with_codes
from partylake.plans.silver import pull_aliases
from partylake.session import new_work_dir
from partylake.sources.sinks import json_export
from partylake.sources.tables import input_state, read_feed, read_table, resolve_pull, tasks_for


def _sorted(arr: Column, key) -> Column:
    """Sort an array of structs (maps allowed inside) by a text key of each element."""
    return F.array_sort(arr, lambda a, b: F.when(key(a) < key(b), -1).when(key(a) > key(b), 1).otherwise(0))


def _nest(df: DataFrame, key: str, cols: list[str], name: str) -> DataFrame:
    """Children nested per key in a fixed order (by their JSON text)."""
    packed = df.select(key, F.struct(*cols).alias("c")).withColumn("_k", F.to_json("c"))
    return (packed.groupBy(key).agg(F.collect_list(F.struct("_k", "c")).alias("xs"))
            .select(key, F.transform(_sorted(F.col("xs"), lambda x: x.getField("_k")),
                                     lambda x: x.getField("c")).alias(name)))


def _decoded_locations(spark: SparkSession, base_dir: str, pull) -> DataFrame:
    locations = read_feed(spark, base_dir, "feed_locations", pull=pull)
    decoded = with_codes(locations, spark, base_dir, D.LOCATION_KINDS, pull)
    return decoded.select(*D.decode_location_columns()).select(
        "location_id", F.struct("location_id", "location_area", "location_country", "location_parts").alias("loc"))


_LAYERS: dict[tuple, str] = {}
FEED_TABLES = ("party_pulls", "id_reg_documents", "feed_locations", "sanctions_entries", "profile_relationships",
               "reference_value_sets")


def _stored(spark: SparkSession, name: str, key: tuple, build) -> DataFrame:
    """A layer written once per session and input, then read back.

    The next layer starts from a short plan over stored files, and a layer
    already written in this session for the same input and pull is reused.
    """
    state = input_state(spark, key[0], *FEED_TABLES)
    full_key = (spark.sparkContext.applicationId, name, state) + key
    path = _LAYERS.get(full_key)
    if path is None:
        path = new_work_dir(spark, name)
        build().write.mode("overwrite").parquet(path)
        _LAYERS[full_key] = path
    return spark.read.parquet(path)


def _pull(spark: SparkSession, base_dir: str, pull):
    return resolve_pull(read_table(spark, base_dir, "party_pulls").select("pulled_at"), pull)


def silver_profiles(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """One complete nested record per profile of a pull (default: the latest), stored and read back."""
    pull = _pull(spark, base_dir, pull)
    return _stored(spark, "silver_profiles", (base_dir, pull),
                   lambda: build_silver_profiles(spark, base_dir, pull))


def build_silver_profiles(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """The plan of :func:`silver_profiles`."""
    pull = resolve_pull(read_table(spark, base_dir, "party_pulls").select("pulled_at"), pull)
    parties = read_feed(spark, base_dir, "party_pulls", pull=pull)
    profiles = (D.explode_profiles(parties).select("pulled_at", "fixed_ref", F.col("profile._ID").alias("profile_id"),
                                                   "profile")
                .where(F.col("profile_id").isNotNull()).dropDuplicates(["profile_id"]))
    decoded = with_codes(profiles, spark, base_dir, D.PARTY_KINDS + D.FEATURE_KINDS, pull)
    base = drop_dictionary(decoded.select(
        "profile_id", "fixed_ref", "pulled_at",
        D.party_type(F.col("profile._PartySubTypeID")).alias("party_type"),
        D.party_sub_type(F.col("profile._PartySubTypeID")).alias("party_sub_type"),
        D.app_profile_id(F.col("profile_id")).alias("app_profile_id"),
        D.decode_features("profile.Feature").alias("features")))

    locations = _decoded_locations(spark, base_dir, pull)
    refs = (base.select("profile_id", F.explode(F.flatten(F.flatten(F.transform(
        "features", lambda f: F.transform(f.getField("feature_versions"), lambda v: v.getField("locations"))))))
        .alias("location_id")).where(F.col("location_id").isNotNull()).distinct())
    by_profile = (refs.join(locations, "location_id", "left")
                  .groupBy("profile_id")
                  .agg(F.map_from_entries(F.collect_list(F.struct("location_id", "loc"))).alias("_locs")))
    with_locs = base.join(by_profile, "profile_id", "left")
    features = F.transform("features", lambda f: f.withField("feature_versions", F.transform(
        f.getField("feature_versions"), lambda v: v.withField("locations", F.transform(
            v.getField("locations"), lambda i: F.coalesce(
                F.try_element_at(F.col("_locs"), i),
                F.struct(i.alias("location_id"),
                         F.lit(None).cast(locations.schema["loc"].dataType["location_area"].dataType)
                         .alias("location_area"),
                         F.lit(None).cast(locations.schema["loc"].dataType["location_country"].dataType)
                         .alias("location_country"),
                         F.lit(None).cast(locations.schema["loc"].dataType["location_parts"].dataType)
                         .alias("location_parts"))))))))
    with_locs = with_locs.withColumn("features", features).drop("_locs")

    aliases = pull_aliases(spark, base_dir, pull)
    alias_arr = _nest(aliases, "profile_id",
                      ["is_primary", "is_low_quality", "identity_id", "alias_type_value", "documented_names"], "aliases")

    docs = read_feed(spark, base_dir, "id_reg_documents", pull=pull)
    docs = with_codes(docs, spark, base_dir, D.DOCUMENT_KINDS, pull).select(*D.decode_document_columns())
    # Most documents name no place of issue; they would all meet in one task of the join.
    placed = docs.where("issued_in_location_id IS NOT NULL").join(
        locations.toDF("issued_in_location_id", "issued_in_location"), "issued_in_location_id", "left")
    docs = placed.unionByName(docs.where("issued_in_location_id IS NULL"), allowMissingColumns=True)
    owners = profiles.select("profile_id", F.explode("profile.Identity._ID").alias("identity_id")).distinct()
    doc_arr = _nest(docs.join(owners, "identity_id"), "profile_id",
                    [c for c in docs.columns], "id_documents")

    entries = read_feed(spark, base_dir, "sanctions_entries", pull=pull)
    entries = with_codes(entries, spark, base_dir, D.SANCTIONS_KINDS, pull).select(*D.decode_sanctions_entry_columns())
    entry_arr = _nest(entries, "profile_id", entries.columns, "sanction_entries")

    rels = read_feed(spark, base_dir, "profile_relationships", pull=pull)
    rels = with_codes(rels, spark, base_dir, D.RELATIONSHIP_KINDS, pull).select(*D.decode_relationship_columns())
    targets = (aliases.where("is_primary").select(F.col("profile_id").alias("to_profile_id"), "documented_names")
               .withColumnRenamed("documented_names", "to_profile_documented_name"))
    rels = salted_join(rels, targets, "to_profile_id", "left")  # a few hubs are the target of many links
    rel_arr = _nest(rels.withColumnRenamed("from_profile_id", "profile_id"), "profile_id",
                    [c if c != "from_profile_id" else "profile_id" for c in rels.columns
                     if c != "from_profile_id"], "relationships")

    out = (with_locs.join(alias_arr, "profile_id", "left").join(doc_arr, "profile_id", "left")
           .join(entry_arr, "profile_id", "left").join(rel_arr, "profile_id", "left"))
    return out.select(
        "*",
        section_hash(F.col("id_documents")).alias("documents_hash"),
        section_hash(F.col("features")).alias("features_hash"),
        section_hash(F.col("sanction_entries")).alias("sanctions_entries_hash"),
        section_hash(F.col("relationships")).alias("relationships_hash"),
    )


def _location_simple_sql(loc: str) -> str:
    """SQL: a decoded location reduced to area, country and parts; null when all three are empty."""
    area = f"transform({loc}.location_area, a -> named_struct('description', a.description, 'value', a.value))"
    country = (f"transform({loc}.location_country, c -> named_struct('country', c.country, "
               f"'country_relevance', c.country_relevance))")
    value = ("named_struct('location_value_script_type', nullif(pv.value_type, ''), 'location_value', pv.value, "
             "'is_primary', pv.is_primary)")
    parts = (f"transform({loc}.location_parts, lp -> named_struct('part_type', lp.part_type, "
             f"'part_value', transform(lp.part_values, pv -> {value})))")
    empty = (f"(coalesce(size({loc}.location_area), 0) <= 0 and coalesce(size({loc}.location_country), 0) <= 0 "
             f"and coalesce(size({loc}.location_parts), 0) <= 0)")
    return (f"if({loc} is not null and not {empty}, "
            f"named_struct('area', {area}, 'country', {country}, 'parts', {parts}), null)")


def _non_empty(arr: str) -> str:
    return f"if(size({arr}) > 0, {arr}, null)"


def silver_simplified(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Profile records with readable simplified aliases, features, sanctions, documents and relationships."""
    pull = _pull(spark, base_dir, pull)
    return _stored(spark, "silver_simplified", (base_dir, pull), lambda: _simplify(silver_profiles(spark, base_dir, pull)))


def _simplify(p: DataFrame) -> DataFrame:
    """The plan of :func:`silver_simplified` over a stored profile layer (one SQL expression per column)."""
    locations = f"filter(transform(v.locations, lc -> {_location_simple_sql('lc')}), x -> x is not null)"
    version = (f"named_struct('reliability', v.reliability_value, "
               f"'date_period', transform(v.date_period, dp -> {simplify_period_sql('dp')}), "
               f"'versions', transform(v.versions, d -> named_struct('value', d.value, 'detail_type', d.detail_type, "
               f"'detail_reference', d.detail_reference)), "
               f"'locations', {_non_empty(locations)})")
    features = f"transform(features, f -> named_struct('type', f.feature_type, 'feature_versions', transform(f.feature_versions, v -> {version})))"
    events = (f"transform(e.entry_events, ev -> named_struct('event_type', ev.event_type, 'date', ev.event_date, "
              f"'legal_basis', ev.legal_basis.legal_basis, 'sanctions_program', ev.legal_basis.sanctions_program))")
    measures = (f"transform(e.sanctions_measures, m -> named_struct('sanctions_type', m.sanctions_type, "
                f"'comments', m.comments, 'date_period', {simplify_period_sql('m.date_period')}))")
    sanctions = (f"transform(sanction_entries, e -> named_struct('list', e.list_name, 'events', {_non_empty(events)}, "
                 f"'measures', {_non_empty(measures)}))")
    dates = (f"transform(d.document_dates, x -> named_struct('type', x.date_type, "
             f"'date_period', {simplify_period_sql('x.period')}))")
    documents = (f"transform(id_documents, d -> named_struct('type', d.document_type, "
                 f"'number', nullif(d.registration_number, ''), 'country', d.issuing_country, 'validity', d.validity, "
                 f"'dates', {_non_empty(dates)}, 'issued_location', {_location_simple_sql('d.issued_in_location')}))")
    relationships = (f"transform(relationships, r -> named_struct('quality', r.relation_quality, "
                     f"'type', r.relation_type, 'to_profile_id', cast(r.to_profile_id as string), "
                     f"'date_period', {simplify_period_sql('r.period')}, "
                     f"'to_profile_names', r.to_profile_documented_name))")
    return p.select(
        "*",
        F.transform("aliases", lambda a: a.dropFields("identity_id")).alias("aliases_enriched"),
        F.expr(features).alias("features_enriched"),
        F.expr(sanctions).alias("sanction_entries_enriched"),
        F.expr(documents).alias("id_documents_enriched"),
        F.expr(relationships).alias("relationships_enriched"))


def _address_sql(loc: str) -> str:
    """SQL: display address of a simplified location (see ``operators.decode.address_map_sql``)."""
    area = f"transform({loc}.area, a -> named_struct('value', coalesce(a.value, 'Unknown'), 'description', a.description))"
    parts = (f"transform({loc}.parts, lp2 -> named_struct('part_type', lp2.part_type, "
             f"'part_values', transform(lp2.part_value, pv2 -> named_struct('value', pv2.location_value))))")
    return f"if({loc} is null, null, {D.address_map_sql(area, loc + '.country', parts)})"


def gold_profiles(spark: SparkSession, base_dir: str, pull=None) -> DataFrame:
    """Simplified profiles with business columns: names, addresses, sanctions, identifications, features, relations."""
    pull = _pull(spark, base_dir, pull)
    return _stored(spark, "gold_profiles", (base_dir, pull), lambda: _gold(silver_simplified(spark, base_dir, pull)))


def _gold(s: DataFrame) -> DataFrame:
    """The plan of :func:`gold_profiles` over a stored simplified layer (one SQL expression per column)."""
    names = ("flatten(transform(aliases_enriched, a -> transform(a.documented_names, nm -> map_concat("
             "map_filter(nm, (k, v) -> k != 'ScriptStatus'), "
             "map('category', if(a.is_low_quality, 'weak', 'strong'), 'primary', cast(a.is_primary as string))))))")
    feats = "coalesce(features_enriched, array())"
    first = "try_element_at(f.feature_versions, 1)"
    addresses = (f"flatten(transform(filter({feats}, f -> f.type = 'Location'), "
                 f"f -> filter(transform(coalesce({first}.locations, array()), lc -> {_address_sql('lc')}), "
                 f"x -> x is not null)))")
    sanctions = ("transform(coalesce(sanction_entries_enriched, array()), e -> named_struct('List', e.list, "
                 "'Measures', transform(coalesce(e.measures, array()), m -> named_struct('Sanctions type', "
                 "m.sanctions_type, 'Values', array_join(coalesce(m.comments, array()), '; ')))))")
    identifications = (f"transform(coalesce(id_documents_enriched, array()), d -> named_struct('Type', d.type, "
                       f"'Value', d.number, 'Country', d.country, 'Dates', d.dates, "
                       f"'Issued Location', {_address_sql('d.issued_location')}))")
    detail = f"try_element_at({first}.versions, 1)"
    # One date, two dates, or two dates each known to lie within a range; all periods, one after the other.
    within = ("concat(dp.start_date_range['from'], ' to ', dp.start_date_range['to'], ' - ', "
              "dp.end_date_range['from'], ' to ', dp.end_date_range['to'])")
    one_period = f"coalesce(dp.date, concat(dp.start_date, ' - ', dp.end_date), {within})"
    period_text = (f"nullif(array_join(transform(coalesce({first}.date_period, array()), dp -> {one_period}), '; '), '')")
    is_date = f"{detail}.detail_type = 'DATE'"
    value = (f"case when {is_date} then null when {detail}.detail_reference is not null "
             f"then {detail}.detail_reference else {detail}.value end")
    loc = f"try_element_at({first}.locations, 1)"
    feature = (f"named_struct('Type', f.type, 'Date', if(coalesce({is_date}, false) or {detail} is null, "
               f"{period_text}, null), 'Value', {value}, 'Location', {_address_sql(loc)})")
    features = f"transform(filter({feats}, f -> f.type != 'Location'), f -> {feature})"
    return s.select("*", F.expr(names).alias("names"), F.expr(addresses).alias("addresses"),
                    F.expr(sanctions).alias("sanctions"), F.expr(identifications).alias("identifications"),
                    F.expr(features).alias("additional-features"),
                    F.col("relationships_enriched").alias("relations"))


# Requested profile lists up to this size are broadcast to the export join.
MAX_REQUEST_BROADCAST = 1_000_000
# Folders that one task of an export writes.
PROFILES_PER_TASK = 250


def profile_json_export(spark: SparkSession, base_dir: str, profile_ids: list[int] | None = None,
                        pull=None) -> DataFrame:
    """Gold records of requested profiles exported as JSON, one folder per profile, in one job.

    Without a request every profile of the pull is exported.  A request is
    applied as a semi-join with the (small) list of requested IDs, so the
    export stays one distributed job however many profiles are asked for.
    """
    gold = gold_profiles(spark, base_dir, pull)
    if profile_ids is not None:
        wanted = spark.createDataFrame([(int(i),) for i in profile_ids], "profile_id bigint")
        gold = gold.join(bounded_broadcast(wanted, MAX_REQUEST_BROADCAST), "profile_id", "left_semi")
    rows = gold.select("profile_id", "app_profile_id", "party_type", "party_sub_type", "names", "addresses", "sanctions",
                       "identifications", "additional-features", "relations")
    path = new_work_dir(spark, "profile_json_export")
    json_export(rows.repartition(tasks_for(rows, PROFILES_PER_TASK), "profile_id"), path, ["profile_id"])
    # The same lines in a few files tell their schema without opening every profile's file.
    lines = new_work_dir(spark, "profile_json_lines")
    json_export(rows.drop("profile_id"), lines)
    return spark.read.schema(spark.read.json(lines).schema).json(path)
