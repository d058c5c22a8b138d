"""Alias history (SCD-2), change log and write-audit-publish of each load.

Each pull is one load, applied in ``pulled_at`` order.  An alias is matched
on profile, identity, type, primary flag, names and party types
(``alias_hash``):

* new in the pull: ``insert`` at version 1;
* gone from the pull: ``delete`` (closed with ``end_date`` = pull time);
* primary with any section fingerprint changed: ``delete`` of the old row and
  ``update`` re-adding it at version + 1;
* otherwise nothing.  A returning alias starts again at version 1.

After a pull is applied the active aliases are exactly that pull's aliases,
so the changes of every pending pull follow from consecutive snapshots.
:func:`stage_pending` computes them for all pending pulls in one pass
(``lag``/``lead`` over each alias's pulls) and writes each pull's run: its
change-log partition and its active set.  Then, in pull order, each run is
*audited* (no duplicate active alias, every active profile present in the
pull, optional feed-audit limits) and *published* by a publish-log row, only
as a fast-forward of the currently published run.

Readers resolve the published run through the publish log, so a staged run
is invisible until published.  An entry of the log is a file that must not
exist yet, so of two publishers on the same run exactly one succeeds.  Every
attempt at staging has folders of its own and ends with a record: after a
stop, in whichever session, the runs that were staged but not published are
audited and published from there.  A restore is an entry that points to an
older run; the runs after it are taken back until a newer pull arrives.

:func:`snapshot_changes` is the decision about one pull applied
to one snapshot against an active history (the single-load form).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partylake.functions.keys import extraction_timestamp, run_id, updated_at_text
from partylake.operators import decode as D
from partylake.plans.silver import SECTION_HASHES, pull_aliases, pull_snapshots
from partylake.session import table_dir
from partylake.sources.sinks import create_once, path_exists
from partylake.sources.tables import input_state, read_table

TABLE_NAME = "silver_alias_history"
HISTORY_COLUMNS = D.ALIAS_COLUMNS + ["version", "active_flag", "updated_at", "end_date"]
FEED_TABLES = ["party_pulls", "id_reg_documents", "feed_locations", "sanctions_entries", "profile_relationships", "reference_value_sets"]
KEY_COLUMNS = ["alias_id", "alias_hash", "app_profile_id"]
STORED_COLUMNS = HISTORY_COLUMNS + KEY_COLUMNS + SECTION_HASHES

LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("base_run_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])
ENTRY = "entry int, base int, run_id string, attempt string, published_at string"
STAGED = "attempt string, base_run string, runs array<string>, input string"


def update_type(old: str, new: str) -> Column:
    """Which section triggered an update.

    ``ALL`` when documents, features and sanctions all changed; otherwise the
    first changed of documents, features, sanctions entries, relationships.
    """
    def changed(name: str) -> Column:
        return ~F.col(f"{old}.{name}").eqNullSafe(F.col(f"{new}.{name}"))

    return (F.when(changed("documents_hash") & changed("features_hash") & changed("sanctions_hash"), "ALL")
            .when(changed("documents_hash"), "DOCUMENTS")
            .when(changed("features_hash"), "FEATURES")
            .when(changed("sanctions_hash"), "SANCTIONS_ENTRIES")
            .when(changed("relationships_hash"), "RELATIONSHIPS"))


def snapshot_changes(snapshot: DataFrame, active: DataFrame, pull_time: str, stamp: str) -> DataFrame:
    """The change rows one snapshot makes against the active history.

    ``snapshot`` has the alias columns, keys and section fingerprints;
    ``active`` the stored history columns.  Rows of ``action`` insert and
    update are the new active rows; ``delete`` rows are the closed rows.
    """
    n = snapshot.select(*[F.col(c) for c in D.ALIAS_COLUMNS + KEY_COLUMNS + SECTION_HASHES]).alias("n")
    o = active.alias("o")
    j = n.join(o, F.col("n.alias_hash") == F.col("o.alias_hash"), "full")
    in_new = F.col("n.alias_hash").isNotNull()
    in_old = F.col("o.alias_hash").isNotNull()
    kind = update_type("o", "n")
    changed = in_new & in_old & F.col("n.is_primary") & kind.isNotNull()

    def row(side: str, action: str, utype: Column, version: Column, flag: str, updated: Column, end: Column):
        cols = {c: F.col(f"{side}.{c}") for c in D.ALIAS_COLUMNS + KEY_COLUMNS + SECTION_HASHES}
        cols.update(version=version.cast("int"), active_flag=F.lit(flag), updated_at=updated.cast("string"),
                    end_date=end.cast("string"))
        return F.struct(F.lit(action).alias("action"), utype.cast("string").alias("update_type"),
                        F.lit(stamp).alias("extraction_timestamp"), *[cols[c].alias(c) for c in STORED_COLUMNS])

    now = F.lit(pull_time)
    no_date = F.lit(None).cast("string")
    insert = row("n", "insert", F.lit(None), F.lit(1), "Y", now, no_date)
    update = row("n", "update", kind, F.col("o.version") + 1, "Y", now, no_date)
    # Closing keeps every column but the flag and end date (updated_at included).
    close = F.struct(F.lit("delete").alias("action"), F.lit(None).cast("string").alias("update_type"),
                     F.lit(stamp).alias("extraction_timestamp"),
                     *[(F.lit("N") if c == "active_flag" else now if c == "end_date" else F.col(f"o.{c}")).alias(c)
                       for c in STORED_COLUMNS])
    actions = F.filter(F.array(
        F.when(in_new & ~in_old, insert),
        F.when((~in_new & in_old) | changed, close),
        F.when(changed, update),
    ), lambda c: c.isNotNull())
    return j.select(F.explode(actions).alias("c")).select("c.*")


@dataclass
class HistoryStore:
    """Folders of one alias-history table; changes, active sets and snapshots lie by attempt and run."""

    root: str

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def active(self) -> str:
        return f"{self.root}/active"

    @property
    def aliases(self) -> str:
        return f"{self.root}/aliases"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def log(self) -> str:
        return f"{self.root}/publish_log"

    @property
    def tombstones(self) -> str:
        return f"{self.root}/discarded"


def _records(spark: SparkSession, path: str, schema: str) -> list:
    """Small JSON records, a few for each pull."""
    return spark.read.schema(schema).json(path).collect() if path_exists(spark, path) else []


def _entries(spark: SparkSession, store: HistoryStore) -> dict[int, object]:
    return {e["entry"]: e for e in _records(spark, store.log, ENTRY)}


def _line(entries: dict[int, object], last: int | None = None) -> list:
    """The runs that lead to an entry (default: the newest), oldest first."""
    at, line = max(entries, default=0) if last is None else last, []
    while at:
        line.append(entries[at])
        at = entries[at]["base"]
    return line[::-1]


def published_line(spark: SparkSession, store: HistoryStore) -> list:
    """The published runs that the current table consists of, in order."""
    return _line(_entries(spark, store))


def publish_log(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """One row per published run of the current table, in order of publication."""
    line = published_line(spark, store)
    bases = [None, *(e["run_id"] for e in line)]
    rows = [(TABLE_NAME, i, e["run_id"], base, _dt.datetime.fromisoformat(e["published_at"]))
            for i, (e, base) in enumerate(zip(line, bases), 1)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def current_run(spark: SparkSession, store: HistoryStore) -> tuple[str | None, int]:
    """(run_id, how many runs lead to it) of the published run, or (None, 0)."""
    line = published_line(spark, store)
    return (line[-1]["run_id"], len(line)) if line else (None, 0)


def _of_runs(spark: SparkSession, path: str, runs: list[tuple[str, str]]) -> DataFrame:
    """The rows of some (attempt, run_id); a literal filter on the folders."""
    wanted = [F.struct(F.lit(a).alias("attempt"), F.lit(r).alias("run_id")) for a, r in sorted(set(runs))]
    return spark.read.parquet(path).where(F.struct("attempt", "run_id").isin(wanted) if wanted else F.lit(False)).drop("attempt")


def published_changes(spark: SparkSession, store: HistoryStore, line: list | None = None) -> DataFrame:
    """The change log of the published runs."""
    line = published_line(spark, store) if line is None else line
    return _of_runs(spark, store.changes, [(e["attempt"], e["run_id"]) for e in line])


def active_rows(spark: SparkSession, store: HistoryStore, run: object) -> DataFrame:
    """The active aliases as a published run left them."""
    return spark.read.parquet(f"{store.active}/attempt={run['attempt']}/run_id={run['run_id']}")


def run_view(spark: SparkSession, store: HistoryStore, line: list) -> DataFrame:
    """The full history table after the runs of ``line``: the last one's active set plus every row they closed."""
    if not line:
        return _empty_history(spark)
    closed = published_changes(spark, store, line).where("action = 'delete'")
    return active_rows(spark, store, line[-1]).select(*STORED_COLUMNS).unionByName(closed.select(*STORED_COLUMNS))


def _empty_history(spark: SparkSession) -> DataFrame:
    schema = T.StructType([
        T.StructField("profile_id", T.LongType()), T.StructField("identity_id", T.LongType()),
        T.StructField("alias_type_value", T.StringType()), T.StructField("is_primary", T.BooleanType()),
        T.StructField("documented_names", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("party_type", T.StringType()), T.StructField("party_sub_type", T.StringType()),
        T.StructField("version", T.IntegerType()), T.StructField("active_flag", T.StringType()),
        T.StructField("updated_at", T.StringType()), T.StructField("end_date", T.StringType()),
        T.StructField("alias_id", T.StringType()), T.StructField("alias_hash", T.StringType()),
        T.StructField("app_profile_id", T.StringType()),
        *[T.StructField(h, T.StringType()) for h in SECTION_HASHES],
    ])
    return spark.createDataFrame([], schema)


def load_stamps(spark: SparkSession, base_dir: str, after=None) -> list:
    """(pulled_at, run_id, pull time text, extraction stamp) of every pull, in order (small)."""
    pulls = read_table(spark, base_dir, "party_pulls").select("pulled_at").distinct()
    if after is not None:
        pulls = pulls.where(F.col("pulled_at") > F.lit(after))
    ts = F.col("pulled_at")
    return pulls.select("pulled_at", run_id(ts).alias("run_id"), updated_at_text(ts).alias("pull_time"),
                        extraction_timestamp(ts).alias("stamp")).orderBy("pulled_at").collect()


def stage_snapshots(spark: SparkSession, base_dir: str, store: HistoryStore, attempt: str, after=None) -> None:
    """Decode and fingerprint every pull newer than ``after`` in one pass, stored per run.

    The decoded aliases are stored first and read back, so the section step
    (which needs the primary names of relationship targets) does not decode
    them a second time.
    """
    scope = dict(after=after) if after is not None else dict(all_pulls=True)
    aliases = f"{store.aliases}/attempt={attempt}"
    (pull_aliases(spark, base_dir, **scope).withColumn("run_id", run_id(F.col("pulled_at")))
     .write.partitionBy("run_id").parquet(aliases))
    (pull_snapshots(spark, base_dir, aliases=spark.read.parquet(aliases).drop("run_id"), **scope)
     .withColumn("run_id", run_id(F.col("pulled_at")))
     .write.partitionBy("run_id").parquet(f"{store.snapshots}/attempt={attempt}"))


def publish(spark: SparkSession, store: HistoryStore, run: str, base_run: str | None, attempt: str) -> bool:
    """Make a staged run current if it was built on the current run (fast-forward) and nobody else was faster."""
    entries = _entries(spark, store)
    line = _line(entries)
    if (line[-1]["run_id"] if line else None) != base_run:
        return False
    now = _dt.datetime.now(_dt.timezone.utc).isoformat()
    return _log(spark, store, max(entries, default=0), max(entries, default=0), run, attempt, now)


def _log(spark: SparkSession, store: HistoryStore, newest: int, base: int, run: str, attempt: str, published_at: str) -> bool:
    row = dict(entry=newest + 1, base=base, run_id=run, attempt=attempt, published_at=published_at)
    return create_once(spark, f"{store.log}/{newest + 1:08d}.json", json.dumps(row))


def line_as_of(spark: SparkSession, store: HistoryStore, run: str | None = None) -> list:
    """The published runs up to the newest one named ``run`` or earlier, whether or not a restore took it back.

    Without ``run``: those of the current table.
    """
    entries = _entries(spark, store)
    known = [(e["run_id"], n) for n, e in entries.items() if run is None or e["run_id"] <= run]
    return _line(entries, None if run is None else max(known)[1] if known else 0)


def restore(spark: SparkSession, store: HistoryStore, run: str) -> bool:
    """Makes an older published run current again; the runs after it are taken back."""
    entries = _entries(spark, store)
    if _line(entries)[-1]["run_id"] == run:
        return True
    old = entries[max(n for n, e in entries.items() if e["run_id"] == run)]
    return _log(spark, store, max(entries), old["base"], run, old["attempt"], old["published_at"])


def stage_pending(spark: SparkSession, store: HistoryStore, stamps: list, first: int, base: object | None, attempt: str) -> None:
    """Stage the runs of ``stamps[first:]`` in one pass: change log and active set per run.

    After a pull is applied the active aliases are exactly that pull's
    aliases, so each pull's changes follow from consecutive snapshots.  The
    staged snapshots (plus the active set of the published run ``base``, carrying its
    versions) form one presence table; ``lag``/``lead`` over each alias's
    pulls give inserts, updates (with the closed previous row) and deletes,
    and running sums inside each unbroken stretch of presence give versions.
    Every alias key has at most one row per pull, so no window group grows
    with the data.
    """
    idx_of = {r["run_id"]: i for i, r in enumerate(stamps)}
    pending = stamps[first:]
    last_idx = len(stamps) - 1
    run_map = F.create_map(*[x for i, r in enumerate(stamps) for x in (F.lit(i), F.lit(r["run_id"]))])
    time_map = F.create_map(*[x for i, r in enumerate(stamps) for x in (F.lit(i), F.lit(r["pull_time"]))])
    stamp_map = F.create_map(*[x for i, r in enumerate(stamps) for x in (F.lit(i), F.lit(r["stamp"]))])
    runs = [r["run_id"] for r in pending]
    snaps = (spark.read.parquet(f"{store.snapshots}/attempt={attempt}").where(F.col("run_id").isin(runs))
             .select(*D.ALIAS_COLUMNS, *KEY_COLUMNS, *SECTION_HASHES, "run_id"))
    idx_map = F.create_map(*[x for r in runs for x in (F.lit(r), F.lit(idx_of[r]))])
    idx_col = idx_map[F.col("run_id")]
    present = snaps.select(*D.ALIAS_COLUMNS, *KEY_COLUMNS, *SECTION_HASHES, idx_col.alias("idx"),
                           F.lit(False).alias("is_base"), F.lit(None).cast("int").alias("base_version"),
                           F.lit(None).cast("string").alias("base_updated_at"))
    if base is not None:
        before = active_rows(spark, store, base).select(
            *D.ALIAS_COLUMNS, *KEY_COLUMNS, *SECTION_HASHES, F.lit(idx_of[base["run_id"]]).alias("idx"),
            F.lit(True).alias("is_base"), F.col("version").alias("base_version"),
            F.col("updated_at").alias("base_updated_at"))
        present = before.unionByName(present)

    w = Window.partitionBy("alias_hash").orderBy("idx")
    hashes = F.struct(*SECTION_HASHES)
    prev_hashes = F.lag(hashes).over(w)
    step1 = present.select(
        "*",
        (F.lag("idx").over(w).isNull() | (F.lag("idx").over(w) != F.col("idx") - 1)).alias("start"),
        prev_hashes.alias("prev_hashes"),
        F.lead("idx").over(w).alias("next_idx"),
    )
    step1 = step1.withColumn("upd", ~F.col("start") & ~F.col("is_base") & F.col("is_primary") &
                             F.coalesce(changed_expr(F.col("prev_hashes")), F.lit(False)))
    step1 = step1.withColumn("island", F.sum(F.col("start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wi = Window.partitionBy("alias_hash", "island").orderBy("idx").rowsBetween(Window.unboundedPreceding,
                                                                                Window.currentRow)
    now = time_map[F.col("idx")]
    state = step1.select(
        "*",
        (F.max(F.when(F.col("is_base"), F.col("base_version")).when(F.col("start"), F.lit(1))).over(wi)
         + F.sum(F.col("upd").cast("int")).over(wi)).cast("int").alias("version"),
        F.max(F.when(F.col("is_base"), F.col("base_updated_at"))
              .when(F.col("start") | F.col("upd"), now)).over(wi).alias("updated_at"),
    )
    state = state.withColumn("prev_state", F.lag(F.struct("version", "updated_at")).over(w))

    def stored(flag: Column, version: Column, updated: Column, end: Column, section: Column) -> list[Column]:
        cols = {c: F.col(c) for c in D.ALIAS_COLUMNS + KEY_COLUMNS}
        cols.update({h: section.getField(h) for h in SECTION_HASHES})
        cols.update(version=version.cast("int"), active_flag=flag, updated_at=updated.cast("string"),
                    end_date=end.cast("string"))
        return [cols[c].alias(c) for c in STORED_COLUMNS]

    def change(action: str, utype: Column, at: Column, body: list[Column]) -> Column:
        return F.struct(F.lit(action).alias("action"), utype.cast("string").alias("update_type"),
                        stamp_map[at].alias("extraction_timestamp"), *body, run_map[at].alias("run_id"))

    cur = hashes
    no_date = F.lit(None).cast("string")
    insert = change("insert", F.lit(None), F.col("idx"),
                    stored(F.lit("Y"), F.col("version"), F.col("updated_at"), no_date, cur))
    update = change("update", update_type_of(F.col("prev_hashes")), F.col("idx"),
                    stored(F.lit("Y"), F.col("version"), F.col("updated_at"), no_date, cur))
    close_old = change("delete", F.lit(None), F.col("idx"),
                       stored(F.lit("N"), F.col("prev_state.version"), F.col("prev_state.updated_at"), now,
                              F.col("prev_hashes")))
    gone_at = F.col("idx") + 1
    vanish = change("delete", F.lit(None), gone_at,
                    stored(F.lit("N"), F.col("version"), F.col("updated_at"), time_map[gone_at], cur))
    vanishes = (F.col("next_idx").isNull() | (F.col("next_idx") != gone_at)) & (gone_at <= F.lit(last_idx))
    actions = F.filter(F.array(
        F.when(F.col("start") & ~F.col("is_base"), insert),
        F.when(F.col("upd"), close_old),
        F.when(F.col("upd"), update),
        F.when(vanishes, vanish),
    ), lambda c: c.isNotNull())
    state_path = f"{store.root}/states/attempt={attempt}"
    state.write.parquet(state_path)
    staged = spark.read.parquet(state_path)
    (staged.select(F.explode(actions).alias("c")).select("c.*")
     .write.partitionBy("run_id").parquet(f"{store.changes}/attempt={attempt}"))
    active = staged.where(~F.col("is_base")).select(
        *stored(F.lit("Y"), F.col("version"), F.col("updated_at"), no_date, cur), run_map[F.col("idx")].alias("run_id"))
    active.write.partitionBy("run_id").parquet(f"{store.active}/attempt={attempt}")


def changed_expr(prev: Column) -> Column:
    """True when any section fingerprint differs from ``prev`` (null equals null)."""
    return reduce(lambda a, b: a | b, [~F.col(h).eqNullSafe(prev.getField(h)) for h in SECTION_HASHES])


def update_type_of(prev: Column) -> Column:
    """Update type of a changed primary alias against the previous fingerprints ``prev``."""
    def changed(name: str) -> Column:
        return ~F.col(name).eqNullSafe(prev.getField(name))

    return (F.when(changed("documents_hash") & changed("features_hash") & changed("sanctions_hash"), "ALL")
            .when(changed("documents_hash"), "DOCUMENTS")
            .when(changed("features_hash"), "FEATURES")
            .when(changed("sanctions_hash"), "SANCTIONS_ENTRIES")
            .when(changed("relationships_hash"), "RELATIONSHIPS"))


def audit_runs(spark: SparkSession, base_dir: str, store: HistoryStore, attempt: str, stamps: list) -> dict[str, dict]:
    """Violation counts of staged runs (one pass over their active sets and the parties of their pulls)."""
    runs = [r["run_id"] for r in stamps]
    active = spark.read.parquet(f"{store.active}/attempt={attempt}").where(F.col("run_id").isin(runs))
    dupes = (active.groupBy("run_id", "alias_hash").count().where(F.col("count") > 1)
             .groupBy("run_id").agg(F.count("*").alias("n")))
    pulls = F.col("pulled_at").isin([r["pulled_at"] for r in stamps])
    listed = read_table(spark, base_dir, "party_pulls").where(pulls).select(
        run_id(F.col("pulled_at")).alias("run_id"), F.explode("Profile._ID").alias("profile_id")).distinct()
    absent = (active.select("run_id", "profile_id").distinct().join(listed, ["run_id", "profile_id"], "left_anti")
              .groupBy("run_id").agg(F.count("*").alias("n")))
    out = {r: {"duplicate_active_alias": 0, "profile_not_in_pull": 0} for r in runs}
    for row in dupes.collect():
        out[row["run_id"]]["duplicate_active_alias"] = row["n"]
    for row in absent.collect():
        out[row["run_id"]]["profile_not_in_pull"] = row["n"]
    return out


def _discarded(spark: SparkSession, store: HistoryStore) -> set[tuple[str, str]]:
    return {(r["attempt"], r["run_id"]) for r in _records(spark, store.tombstones, "attempt string, run_id string")}


def _staged_attempt(spark: SparkSession, store: HistoryStore, base: object | None, runs: list[str], state: str) -> str | None:
    """An earlier attempt that staged exactly these runs on top of ``base``, from the same input."""
    gone = _discarded(spark, store)
    for done in _records(spark, store.staged, STAGED):
        begun = len(done["runs"]) - len(runs)
        builds_on = begun > 0 and base is not None and (done["attempt"], done["runs"][begun - 1]) == (base["attempt"], base["run_id"]) \
            or begun == 0 and done["base_run"] == (base["run_id"] if base else None)
        if builds_on and done["runs"][begun:] == runs and done["input"] == state and not any((done["attempt"], r) in gone for r in runs):
            return done["attempt"]
    return None


def run_loads(spark: SparkSession, base_dir: str, store: HistoryStore, audit_limits: dict[str, int] | None = None,
              feed_audit=None) -> list[dict]:
    """Apply every pull not yet published, in order: stage, audit, publish.

    All pending pulls are staged in one pass (see :func:`stage_pending`),
    unless an earlier attempt has staged them; then each run is audited and
    published in pull order as a fast-forward of the run before it.  A run
    failing its audit stays unpublished and stops the sequence, since later
    runs build on it.
    """
    limits = {"duplicate_active_alias": 0, "profile_not_in_pull": 0, **(audit_limits or {})}
    stamps = load_stamps(spark, base_dir)
    entries = _entries(spark, store)
    if not stamps or max((e["run_id"] for e in entries.values()), default="") >= stamps[-1]["run_id"]:
        return []  # nothing new; what a restore took back stays so
    line = _line(entries)
    base = line[-1] if line else None
    published_run = base["run_id"] if line else None
    first = next(i for i, r in enumerate(stamps) if published_run is None or r["run_id"] > published_run)
    state = hashlib.sha256(repr(input_state(spark, base_dir, *FEED_TABLES)).encode()).hexdigest()
    runs = [r["run_id"] for r in stamps[first:]]
    attempt = _staged_attempt(spark, store, base, runs, state)
    if attempt is None:
        attempt = f"a{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        stage_snapshots(spark, base_dir, store, attempt, after=stamps[first - 1]["pulled_at"] if first else None)
        stage_pending(spark, store, stamps, first, base, attempt)
        create_once(spark, f"{store.staged}/{attempt}.json",
                    json.dumps(dict(attempt=attempt, base_run=published_run, runs=runs, input=state)))
    violations = audit_runs(spark, base_dir, store, attempt, stamps[first:])
    report = []
    base_run = published_run
    for stamp in stamps[first:]:
        run = stamp["run_id"]
        found = dict(violations[run])
        if feed_audit is not None:
            found.update(feed_audit(stamp["pulled_at"]))
        ok = all(found.get(k, 0) <= v for k, v in limits.items())
        published = ok and publish(spark, store, run, base_run, attempt)
        report.append({"run_id": run, "violations": found, "published": published})
        if not published:
            break
        base_run = run
    return report


#: The state of the input that this session has brought each store up to.
_SEEN: dict[tuple, tuple] = {}


def built_history(spark: SparkSession, base_dir: str, feed_limits: dict[str, int] | None = None) -> HistoryStore:
    """The alias history of all pulls; pulls that arrived since the last call are applied first.

    ``feed_limits`` (``{"entity.check": max violations}``, see
    ``plans.audit.feed_integrity_audit``) blocks publishing a pull whose
    feed audit exceeds them; by default no feed limit applies.  Each set of
    limits has a store of its own, in a fixed place below
    ``spark.checkpoint.dir``, so later sessions go on with it.
    """
    limits = "".join(f"-{k}-{v}" for k, v in sorted((feed_limits or {}).items()))
    store = HistoryStore(table_dir(spark, f"alias_history{limits}", base_dir))
    key = (spark.sparkContext.applicationId, store.root)
    state = input_state(spark, base_dir, *FEED_TABLES)
    if _SEEN.get(key) != state:
        gate = None
        if feed_limits:
            from partylake.plans.audit import feed_audit_gate

            gate = feed_audit_gate(spark, base_dir)
        run_loads(spark, base_dir, store, audit_limits=feed_limits, feed_audit=gate)
        _SEEN[key] = state
    return store


def published_history(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """What readers of the published table see: the history as of the current run."""
    return run_view(spark, store, published_line(spark, store))


def discard_run(spark: SparkSession, store: HistoryStore, run: str) -> None:
    """Discard an unpublished run: it is tombstoned and no longer listed; published runs are refused."""
    if run in {e["run_id"] for e in published_line(spark, store)}:
        raise ValueError(f"run {run} is published and cannot be discarded")
    for done in _records(spark, store.staged, STAGED):
        if run in done["runs"]:
            create_once(spark, f"{store.tombstones}/{done['attempt']}-{run}.json", json.dumps(dict(attempt=done["attempt"], run_id=run)))


def list_runs(spark: SparkSession, store: HistoryStore) -> DataFrame:
    """Stored runs with their full-copy row counts, active rows and publish state.

    A run that a restore took back counts as unpublished until it is
    published again.
    """
    published = {e["run_id"]: e["attempt"] for e in published_line(spark, store)}
    gone = _discarded(spark, store)
    newest = {r: done["attempt"] for done in sorted(_records(spark, store.staged, STAGED), key=lambda d: d["attempt"])
              for r in done["runs"] if (done["attempt"], r) not in gone}
    runs = [(attempt, run) for run, attempt in (newest | published).items()]
    schema = "run_id string, published boolean"
    listed = spark.createDataFrame([(run, run in published) for _, run in runs], schema)
    if not runs:
        return listed.select("run_id", *[F.lit(0).cast("bigint").alias(c) for c in ("rows", "active_rows")], "published")
    active = _of_runs(spark, store.active, runs).groupBy("run_id").agg(F.count("*").alias("active_rows"))
    closed = _of_runs(spark, store.changes, runs).where("action = 'delete'").groupBy("run_id").agg(F.count("*").alias("closed_now"))
    # Closed rows accumulate over the runs before and including each run.
    # One row per run: a single ordered window over this tiny frame is fine.
    cumulative = F.sum(F.coalesce("closed_now", F.lit(0))).over(
        Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    active_rows_ = F.coalesce("active_rows", F.lit(0)).cast("bigint")
    return (listed.join(active, "run_id", "left").join(closed, "run_id", "left")
            .select("run_id", (active_rows_ + cumulative).cast("bigint").alias("rows"), active_rows_.alias("active_rows"), "published"))
