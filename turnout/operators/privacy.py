"""Privacy operations: surrogate keys, keyed pseudonyms, erasure, retention and
precision reduction.

All of them are joins, filters and projections over whole tables. Erasure
and retention only decide which rows survive; the jobs in
:mod:`turnout.plans.privacy_jobs` rewrite the stored tables and retire the old
files, so erased rows leave storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.functions.time import MICROS_PER_DAY, instant_from_ntz, utc_wall_time
from turnout.operators.ranking import bucketed_rank, hash64

# Entity name -> (table, natural id column).
ENTITIES = {
    "team": ("teams", "team_id"),
    "member": ("memberships", "membership_id"),
    "event": ("team_events", "event_id"),
    "rsvp": ("event_rsvps", "event_rsvp_id"),
}
MAPPING_COLUMNS = ("entity", "natural_id", "surrogate_id")
# Salt of the hash that orders new ids before they are numbered, so surrogates
# do not follow the order of the natural ids.
SURROGATE_ORDER_SALT = "surrogate-order"

PRECISION_UNITS = ("minute", "hour", "day", "month", "year")
HMAC_BLOCK_BYTES = 64


# Surrogate keys ---------------------------------------------------------------

def natural_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """``entity, natural_id``: every distinct natural id of the four entities."""
    parts = [tables[table].select(F.lit(entity).alias("entity"), F.col(col).alias("natural_id"))
             for entity, (table, col) in ENTITIES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("natural_id").isNotNull()).distinct()


def assign_surrogates(ids: DataFrame, previous: DataFrame | None = None,
                      previous_high: DataFrame | None = None) -> DataFrame:
    """Extend a mapping of natural ids to surrogate ids.

    Ids already mapped keep their surrogate. New ids of an entity are
    numbered above the entity's high-water mark (the largest surrogate ever
    issued, kept even when mapped ids are later erased), in the order of a
    salted hash of the id, with an exact rank that stays balanced when one
    entity holds most ids.
    """
    spark = ids.sparkSession
    if previous is None:
        previous = spark.createDataFrame([], "entity string, natural_id string, surrogate_id bigint")
    highs = previous.groupBy("entity").agg(F.max("surrogate_id").alias("high"))
    if previous_high is not None:
        highs = highs.unionByName(previous_high.select("entity", "high")).groupBy("entity").agg(
            F.max("high").alias("high"))
    new = ids.join(previous.select("entity", "natural_id"), ["entity", "natural_id"], "left_anti")
    ranked = bucketed_rank(new.withColumn("h", hash64("natural_id", seed=SURROGATE_ORDER_SALT)),
                           ["entity"], "h", "natural_id")
    numbered = ranked.join(F.broadcast(highs), "entity", "left").select(
        "entity", "natural_id", (F.coalesce("high", F.lit(0)) + F.col("rank")).cast("long").alias("surrogate_id"))
    return previous.select(*MAPPING_COLUMNS).unionByName(numbered)


def surrogate_facts(event_rsvps: DataFrame, mapping: DataFrame) -> DataFrame:
    """RSVP rows with surrogate ids in place of natural ones; an id that the mapping lacks gives NULL."""
    facts = event_rsvps
    for entity, column, key in (("rsvp", "event_rsvp_id", "rsvp_sk"), ("event", "event_id", "event_sk"),
                                ("member", "member_id", "member_sk")):
        ids = mapping.where(F.col("entity") == entity).select(F.col("natural_id").alias(column), F.col("surrogate_id").alias(key))
        facts = facts.join(ids, column, "left")
    return facts.select("rsvp_sk", "event_sk", "member_sk", "rsvp_status", "responded_at")


def high_water_marks(mapping: DataFrame, previous_high: DataFrame | None = None) -> DataFrame:
    """Largest surrogate issued per entity, never lowered."""
    highs = mapping.groupBy("entity").agg(F.max("surrogate_id").alias("high"))
    if previous_high is not None:
        highs = highs.unionByName(previous_high.select("entity", "high")).groupBy("entity").agg(
            F.max("high").alias("high"))
    return highs


# Keyed pseudonyms -------------------------------------------------------------

def _hmac_pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HMAC_BLOCK_BYTES, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def keyed_token(value, secret: str) -> Column:
    """HMAC-SHA256 of a text column under ``secret``, as 64 hex digits.

    Built from Spark's ``sha2`` on binary values, so it runs in generated
    code. Equal values give equal tokens; without the secret a token cannot
    be linked back to its value.
    """
    value = F.col(value) if isinstance(value, str) else value
    inner_pad, outer_pad = _hmac_pads(secret)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def pseudonymise_rsvps(event_rsvps: DataFrame, secret: str) -> DataFrame:
    """RSVP facts with ``member_id`` replaced by its keyed token."""
    return event_rsvps.select("event_rsvp_id", "event_id", keyed_token("member_id", secret).alias("member_token"),
                              "rsvp_status", "responded_at")


def member_identities(memberships: DataFrame, secret: str) -> DataFrame:
    """The identity table: token, member id, team and join time of every membership."""
    return memberships.select(keyed_token("membership_id", secret).alias("member_token"),
                              F.col("membership_id").alias("member_id"),
                              F.col("group_id").alias("team_id"), "joined_at")


# Erasure ----------------------------------------------------------------------

def normalised_subjects(requests: DataFrame, kind: str) -> DataFrame:
    """Distinct subject ids of one kind, trimmed and lower-cased."""
    return (requests.where(F.col("subject_kind") == kind)
            .select(F.lower(F.trim("subject_id")).alias("subject")).distinct())


def erasure_plan(requests: DataFrame, tables: dict[str, DataFrame], hold: Callable[[DataFrame], DataFrame] = lambda ids: ids,
                 before: dict[str, Observation] | None = None) -> dict[str, DataFrame]:
    """The rows that survive erasure, per table.

    Member requests erase memberships; team requests erase the team, its
    memberships and its events; RSVPs naming an erased membership or event
    go too. Rows are looked up in the (small) sets of erased keys, which the
    planner broadcasts when their size allows.

    ``hold`` may compute such a set at once and hold it: several tables need it, and the planner then knows its true size
    instead of taking it for as large as the table it comes from. ``before`` names an observation per table that gets ``n``,
    the rows before erasure, while the surviving ones are written. For this, erased rows stay until all joins are done.
    """
    def marked(name: str, erased: dict[str, DataFrame]) -> DataFrame:
        rows, hits = tables[name], [f"erased_{column}" for column in erased]
        for (column, ids), hit in zip(erased.items(), hits, strict=True):
            rows = rows.join(ids.toDF(hit), F.col(column) == F.col(hit), "left")
        return rows.select(*tables[name].columns, F.coalesce(*hits).isNotNull().alias("erased"))

    def survivors(name: str, erased: dict[str, DataFrame]) -> DataFrame:
        if before:
            rows = marked(name, erased).observe(before[name], F.count(F.lit(1)).alias("n"))
            return rows.where("NOT erased").drop("erased")
        rows = tables[name]
        for column, ids in erased.items():
            rows = rows.join(ids.toDF("erased"), F.col(column) == F.col("erased"), "left_anti")
        return rows

    def erased_keys(name: str, key: str) -> DataFrame:
        keys = marked(name, subjects[name]).where("erased").select(key)
        # Few keys are left, so they lose repeats after a shuffle, not in the memory of the tasks that hold the joins.
        return hold(keys.repartition(key).distinct() if before else keys)

    members, teams = (hold(normalised_subjects(requests, kind)) for kind in ("member", "team"))
    subjects = {"teams": {"team_id": teams}, "memberships": {"membership_id": members, "group_id": teams},
                "team_events": {"team_id": teams}}
    erased = subjects | {"event_rsvps": {"member_id": erased_keys("memberships", "membership_id"),
                                         "event_id": erased_keys("team_events", "event_id")}}
    return {name: survivors(name, ids) for name, ids in erased.items()}


# Retention --------------------------------------------------------------------

def retention_cutoff(as_of: dt.datetime, days: int) -> Column:
    return F.timestamp_micros(F.unix_micros(F.lit(as_of)) - F.lit(days * MICROS_PER_DAY))


def retain(event_rsvps: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """RSVP rows answered on or after ``as_of`` minus ``days`` days; a filter the scan can push down."""
    return event_rsvps.where(F.col("responded_at") >= retention_cutoff(as_of, days))


# Precision reduction ----------------------------------------------------------

def truncate_timestamp(c: Column, dtype: T.DataType, unit: str) -> Column:
    """Truncate down to the start of ``unit`` in UTC wall time, keeping the column type."""
    if unit not in PRECISION_UNITS:
        raise ValueError(f"unit must be one of {PRECISION_UNITS}, not {unit!r}")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_trunc(unit, c).cast(T.TimestampNTZType())
    if isinstance(dtype, T.TimestampType):
        wall = F.date_trunc(unit, utc_wall_time(c)).cast(T.TimestampNTZType())
        return instant_from_ntz(wall)
    raise TypeError(f"not a timestamp column: {dtype}")


def reduce_precision(df: DataFrame, units: dict[str, str]) -> DataFrame:
    """Coarsen the named timestamp columns; all other columns and all rows unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = set(units) - set(types)
    if missing:
        raise KeyError(f"no such columns: {sorted(missing)}")
    return df.select(*[
        truncate_timestamp(F.col(name), types[name], units[name]).alias(name) if name in units else F.col(name)
        for name in df.columns
    ])


# Brute-force statements for tests ---------------------------------------------

RETENTION_SQL_TEMPLATE = """
SELECT * FROM event_rsvps WHERE responded_at >= TIMESTAMPTZ '{as_of}' - INTERVAL {days} DAY
"""

PRECISION_REDUCTION_SQL_TEMPLATE = """
SELECT event_rsvp_id, event_id, member_id, rsvp_status,
       timezone('UTC', date_trunc('{unit}', timezone('UTC', responded_at))) AS responded_at
FROM event_rsvps
"""

ERASE_SUBJECTS_SQL = """
WITH mem AS (SELECT DISTINCT lower(trim(subject_id)) AS s FROM erasure_requests WHERE subject_kind = 'member'),
tm AS (SELECT DISTINCT lower(trim(subject_id)) AS s FROM erasure_requests WHERE subject_kind = 'team'),
em AS (SELECT membership_id FROM memberships WHERE membership_id IN (SELECT s FROM mem) OR group_id IN (SELECT s FROM tm)),
ee AS (SELECT event_id FROM team_events WHERE team_id IN (SELECT s FROM tm)),
c AS (
  SELECT 'teams' AS table_name, (SELECT COUNT(*) FROM teams) AS n_before,
         (SELECT COUNT(*) FROM teams WHERE team_id IN (SELECT s FROM tm)) AS n_erased
  UNION ALL SELECT 'memberships', (SELECT COUNT(*) FROM memberships),
         (SELECT COUNT(*) FROM memberships WHERE membership_id IN (SELECT membership_id FROM em))
  UNION ALL SELECT 'team_events', (SELECT COUNT(*) FROM team_events),
         (SELECT COUNT(*) FROM team_events WHERE event_id IN (SELECT event_id FROM ee))
  UNION ALL SELECT 'event_rsvps', (SELECT COUNT(*) FROM event_rsvps),
         (SELECT COUNT(*) FROM event_rsvps WHERE member_id IN (SELECT membership_id FROM em)
                                         OR event_id IN (SELECT event_id FROM ee)))
SELECT table_name, n_before, n_erased, n_before - n_erased AS n_after FROM c
"""
