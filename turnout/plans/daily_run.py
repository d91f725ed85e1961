"""One daily run over all stored tables: landed files, change feed, erasure, then silver and gold.

A run writes everything it makes into one new folder: the four tables, what it must remember (files and changes it has
seen, erased ids), quarantined lines, silver, gold and the report. One commit marker then makes that folder current, so
readers always see tables that belong together. A run that stops earlier leaves nothing that anyone reads; the next
one starts again from the last committed folder, and what was applied before isn't applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.calendar import calendar_dates
from turnout.operators import changes, landing, log_erasure, privacy
from turnout.plans.head_count_files import write_head_counts
from turnout.plans.layers import GOLD_BUILDERS, HEAD_COUNTS, SILVER_BUILDERS
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import SOURCE_TABLES, read_table, read_tables

WAREHOUSE = "warehouse"
#: Columns of each table that hold ids of teams, members or events.
ID_COLUMNS = {"teams": ("team_id",), "memberships": ("membership_id", "group_id"), "team_events": ("event_id", "team_id"),
              "event_rsvps": ("event_id", "member_id")}
#: What a run remembers for the next one.
SEEN_FILES, SEEN_CHANGES, ERASED_IDS, QUARANTINE = "seen_files", "seen_changes", "erased_ids", "quarantine"
MEMORY = {SEEN_FILES: "file_name string, loaded boolean", SEEN_CHANGES: "lsn long, event_rsvp_id string", ERASED_IDS: "id string",
          QUARANTINE: "file_name string, line_number long, entity string, line string, reason string"}

Keep = Callable[[str, DataFrame], DataFrame]


def add_landed_files(tables: dict[str, DataFrame], lines: DataFrame, seen: DataFrame, keep: Keep) -> tuple[dict, DataFrame, DataFrame]:
    """``(tables, seen files, rejected lines)`` after loading each new file whose data lines are all valid."""
    new = lines.join(seen, "file_name", "left_anti")
    checked = keep("checked_lines", landing.checked_lines(new, tables))
    outcomes = keep("file_outcomes", landing.file_outcomes(checked, new))
    accepted = checked.join(outcomes.where("loaded").select("file_name"), "file_name", "left_semi")
    after = dict(tables)
    for entity, name in landing.TARGET_TABLES.items():
        rows = landing.entity_rows(accepted, entity)
        after[name] = tables[name].unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in tables[name].schema]))
    rejected = new.dropDuplicates(["file_name", "line_number"]).join(
        outcomes.where("NOT loaded").select("file_name", "entity"), "file_name").join(
        checked.select("file_name", "line_number", "reason"), ["file_name", "line_number"], "left").select(
        "file_name", "line_number", "entity", "line", F.coalesce("reason", F.lit("file rejected")).alias("reason"))
    return after, seen.unionByName(outcomes.select("file_name", "loaded")), rejected


def apply_new_changes(rsvps: DataFrame, feed: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rsvps, seen changes)`` after the changes of ``feed`` that no earlier run has seen.

    A late change loses against a later one of the same key, also if an earlier run applied that one.
    """
    new = changes.first_deliveries(feed).join(seen, "lsn", "left_anti")
    latest = changes.latest_change_per_key(new)
    applied = seen.join(latest.select("event_rsvp_id"), "event_rsvp_id", "left_semi").groupBy("event_rsvp_id").agg(
        F.max("lsn").alias("applied_lsn"))
    latest = latest.join(applied, "event_rsvp_id", "left").where("applied_lsn IS NULL OR lsn > applied_lsn").drop("applied_lsn")
    return changes.apply_latest(rsvps, latest), seen.unionByName(new.select("lsn", "event_rsvp_id"))


def erase_for_good(tables: dict[str, DataFrame], requests: DataFrame, erased: DataFrame, keep: Keep) -> tuple[dict, DataFrame]:
    """``(tables, erased ids)`` without the requested subjects, and without rows that name anyone erased by an earlier run."""
    after = {}
    for name, columns in ID_COLUMNS.items():
        after[name] = tables[name]
        for column in columns:
            after[name] = after[name].join(erased.select(F.col("id").alias("erased")),
                                           log_erasure.normalised(column) == F.col("erased"), "left_anti")
    kept = privacy.erasure_plan(requests, after)
    gone = [after[n].select(F.col(c[0]).alias("id")).join(kept[n].select(F.col(c[0]).alias("id")), "id", "left_anti")
            for n, c in ID_COLUMNS.items() if n != "event_rsvps"]
    ids = reduce(DataFrame.unionByName, gone).select(log_erasure.normalised("id").alias("id"))
    return kept, keep(ERASED_IDS, erased.unionByName(ids).distinct())


def key_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``table_name, n_before, n_inserted, n_updated, n_deleted, n_after``: keys (first column) of a table, compared.

    Rows of both sides meet in one aggregate by key, which combines repeated keys before it shuffles.
    """
    key, *others = before.columns

    def side(df: DataFrame, is_after: bool) -> DataFrame:
        row = F.struct(*others)
        return df.select(F.col(key).alias("key"), F.when(~F.lit(is_after), row).alias("old"), F.when(F.lit(is_after), row).alias("new"))

    keys = side(before, False).unionByName(side(after, True)).groupBy("key").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    old, new = F.col("old").isNotNull(), F.col("new").isNotNull()
    return keys.agg(F.count_if(old).alias("n_before"), F.count_if(new & ~old).alias("n_inserted"),
                    F.count_if(old & new & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_updated"),
                    F.count_if(old & ~new).alias("n_deleted"), F.count_if(new).alias("n_after")).select(
        F.lit(name).alias("table_name"), "*")


def run_day(store: TableStore, tables: dict[str, DataFrame], lines: DataFrame, feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Bring the warehouse in ``store`` up to date and return the changes per table.

    ``tables`` are the four tables before the first run; later runs go on from what the last one stored. ``lines``, ``feed``
    and ``requests`` may repeat what earlier runs have had. One run at a time: a run whose start was overtaken fails.
    """
    spark, current = store.spark, store.current_path(WAREHOUSE)
    use_utc(spark)
    folder = store.start_version(WAREHOUSE)

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    if current:
        tables = {n: spark.read.parquet(f"{current}/{n}") for n in SOURCE_TABLES}
        memory = {n: spark.read.schema(s).parquet(f"{current}/{n}") for n, s in MEMORY.items()}
    else:
        memory = {n: spark.createDataFrame([], s) for n, s in MEMORY.items()}

    after, files, rejected = add_landed_files(tables, lines, memory[SEEN_FILES], keep)
    after["event_rsvps"], applied = apply_new_changes(after["event_rsvps"], feed, memory[SEEN_CHANGES])
    after["event_rsvps"] = keep("changed_rsvps", after["event_rsvps"])
    after, erased = erase_for_good(after, requests, memory[ERASED_IDS], keep)
    after = {name: keep(name, df.select(tables[name].columns)) for name, df in after.items()}
    keep(SEEN_FILES, files)
    keep(SEEN_CHANGES, applied)
    keep(QUARANTINE, log_erasure.lines_without(memory[QUARANTINE].unionByName(rejected), erased))

    silver = {name: keep(f"silver/{name}", build(after[source])) for name, (source, build) in SILVER_BUILDERS.items()}
    keep("silver/event_dates", calendar_dates(spark))
    for name, (inputs, build) in GOLD_BUILDERS.items():
        if name in HEAD_COUNTS:
            write_head_counts(build(*[silver[i] for i in inputs], as_spans=True), f"{folder}/gold/{name}")
        else:
            keep(f"gold/{name}", build(*[silver[i] for i in inputs]))
    report = keep("report", reduce(DataFrame.unionByName, [key_changes(n, tables[n], after[n]) for n in SOURCE_TABLES]))
    store.publish(WAREHOUSE, folder, replaces=current)
    older = store.remove_superseded(WAREHOUSE)[1]
    if older:  # written by earlier sessions, and left to the operator, like all folders that hold rows erased since
        store.write("older_versions", spark.createDataFrame([(path,) for path in older], "path string"))
    return report


def daily_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Run one day over the tables, landed files, changes and requests under ``root``; the rows changed per table."""
    store = TableStore(spark, new_run_dir(spark, "daily-run"))
    return run_day(store, read_tables(spark, root, SOURCE_TABLES), *[
        read_table(spark, root, n) for n in ("export_lines", "rsvp_changes", "erasure_requests")])
