"""Bronze, silver and gold builds, and the full refresh that chains them.

Each stored object is written as a new committed version (see
:mod:`turnout.plans.storage`), so a rerun replaces stale outputs and a run
stopped midway leaves the previous versions current. Row counts are taken
with ``DataFrame.observe`` while writing, so no table is scanned twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.functions.calendar import calendar_dates
from turnout.operators import gold
from turnout.operators.silver import (
    silver_event_rsvps,
    silver_events,
    silver_memberships,
    silver_teams,
)
from turnout.plans.head_count_files import write_head_counts
from turnout.plans.storage import TableStore
from turnout.session import use_utc
from turnout.sources.tables import SOURCE_TABLES

SILVER_BUILDERS = {
    "teams": ("teams", silver_teams),
    "memberships": ("memberships", silver_memberships),
    "events": ("team_events", silver_events),
    "event_rsvps": ("event_rsvps", silver_event_rsvps),
}

# Gold dataset -> (silver inputs, builder).
GOLD_BUILDERS: dict[str, tuple[tuple[str, ...], Callable[..., DataFrame]]] = {
    "membership_stats": (("memberships",), gold.membership_stats),
    "event_stats": (("events",), gold.event_stats),
    "team_composition_stats": (("memberships",), gold.team_composition_stats),
    "daily_rsvp_stats": (("event_rsvps",), gold.daily_rsvp_stats),
    "weekly_activity_stats": (("event_rsvps", "memberships"), gold.weekly_activity_stats),
}

# Gold datasets whose builders can leave the days to :func:`write_head_counts`.
HEAD_COUNTS = ("membership_stats", "team_composition_stats")

OUTCOME_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("succeeded", T.BooleanType()),
    T.StructField("n_rows", T.LongType()),
])


@dataclass
class Outcome:
    layer: str
    object_name: str
    succeeded: bool
    n_rows: int | None
    error: str | None = None


def write_counted(store: TableStore, name: str, df: DataFrame, **kw) -> int:
    """Write ``df`` into ``store`` and return the number of rows written."""
    obs = Observation(f"rows_{name}")
    store.write(name, df.observe(obs, F.count(F.lit(1)).alias("n")), **kw)
    return int(obs.get["n"])


def bronze_snapshot(sources: dict[str, DataFrame], bronze: TableStore) -> list[Outcome]:
    """Copy each source table unchanged into bronze; a failure affects only its table."""
    out = []
    for name in SOURCE_TABLES:
        try:
            out.append(Outcome("bronze", name, True, write_counted(bronze, name, sources[name])))
        except Exception as exc:
            out.append(Outcome("bronze", name, False, None, repr(exc)))
    return out


def build_silver(bronze: TableStore, silver: TableStore, spark: SparkSession,
                 failed_bronze: set[str] = frozenset()) -> list[Outcome]:
    """Build the four silver tables and the calendar from bronze."""
    use_utc(spark)
    out = []
    for name, (source, builder) in SILVER_BUILDERS.items():
        if source in failed_bronze:
            out.append(Outcome("silver", name, False, None, f"skipped: bronze {source} failed"))
            continue
        try:
            out.append(Outcome("silver", name, True, write_counted(silver, name, builder(bronze.read(source)))))
        except Exception as exc:
            out.append(Outcome("silver", name, False, None, repr(exc)))
    try:
        out.append(Outcome("silver", "event_dates", True,
                           write_counted(silver, "event_dates", calendar_dates(spark))))
    except Exception as exc:
        out.append(Outcome("silver", "event_dates", False, None, repr(exc)))
    return out


def build_gold(silver: TableStore, gold_store: TableStore, failed_silver: set[str] = frozenset()) -> list[Outcome]:
    """Persist the five gold datasets from silver; dependants of failed inputs are skipped."""
    out = []
    for name, (inputs, builder) in GOLD_BUILDERS.items():
        missing = [i for i in (*inputs, "event_dates") if i in failed_silver]
        if missing:
            out.append(Outcome("gold", name, False, None, f"skipped: silver {', '.join(missing)} failed"))
            continue
        try:
            tables = [silver.read(i) for i in inputs]
            if name in HEAD_COUNTS:
                current, path = gold_store.current_path(name), gold_store.start_version(name)
                n_rows = write_head_counts(builder(*tables, as_spans=True), path)
                gold_store.publish(name, path, replaces=current)
            else:
                n_rows = write_counted(gold_store, name, builder(*tables))
            out.append(Outcome("gold", name, True, n_rows))
        except Exception as exc:
            out.append(Outcome("gold", name, False, None, repr(exc)))
    return out


def full_refresh(spark: SparkSession, sources: dict[str, DataFrame], warehouse: str) -> list[Outcome]:
    """Rebuild bronze, silver (with the calendar) and gold under ``warehouse``."""
    use_utc(spark)
    bronze = TableStore(spark, f"{warehouse}/bronze")
    silver = TableStore(spark, f"{warehouse}/silver")
    gold_store = TableStore(spark, f"{warehouse}/gold")
    outcomes = bronze_snapshot(sources, bronze)
    failed = {o.object_name for o in outcomes if not o.succeeded}
    s = build_silver(bronze, silver, spark, failed)
    outcomes += s
    outcomes += build_gold(silver, gold_store, {o.object_name for o in s if not o.succeeded})
    return outcomes


def store_outcomes(spark: SparkSession, outcomes: list[Outcome], store: TableStore) -> None:
    """Keep a run's outcomes with their error texts."""
    store.write("outcomes", spark.createDataFrame(
        [(o.layer, o.object_name, o.succeeded, o.n_rows, o.error) for o in outcomes],
        T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("error", T.StringType())])))


def outcomes_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    return spark.createDataFrame(
        [(o.layer, o.object_name, o.succeeded, o.n_rows) for o in outcomes], OUTCOME_SCHEMA)
