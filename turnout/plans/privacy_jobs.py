"""Privacy jobs: surrogate keys, pseudonymised facts, erasure, retention and
precision reduction over a folder of source tables.

Jobs that change what is stored write new committed versions into a
:class:`~turnout.plans.storage.TableStore` and then delete the superseded
versions they wrote, so removed rows do not linger in older files.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, Observation, SparkSession

from turnout.operators import anonymity, landing, log_erasure, privacy, subject_access
from turnout.plans.layers import SILVER_BUILDERS, write_counted
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import SOURCE_TABLES, read_table, read_tables

#: Session setting that holds the secret of the pseudonyms.
SECRET_SETTING = "spark.turnout.pseudonym.secret"
DEFAULT_RETENTION_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_RETENTION_DAYS = 730
DEFAULT_PRECISION = {"responded_at": "day"}
#: Fewest members whose figures may be released together.
DEFAULT_GROUP_SIZE = 10

MAPPING = "surrogate_keys"
HIGH_WATER = "surrogate_high_water"
OLDER_VERSIONS = "older_versions"
ERASED_IDS = "erased_ids"
SUBJECT_EXPORTS = "subject_exports"
#: Stored logs that tables can be rebuilt from, and how each loses erased ids.
LOG_TABLES = {"rsvp_changes": log_erasure.changes_without, "export_lines": log_erasure.lines_without,
              "quarantine": log_erasure.lines_without}


def update_surrogate_keys(spark: SparkSession, tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Extend the stored mapping with the ids in ``tables`` and store it before it is used.

    A rerun over the same tables adds nothing, so the mapping stays unchanged.
    """
    previous = store.read(MAPPING) if store.exists(MAPPING) else None
    previous_high = store.read(HIGH_WATER) if store.exists(HIGH_WATER) else None
    mapping = privacy.assign_surrogates(privacy.natural_ids(tables), previous, previous_high)
    store.write(MAPPING, mapping)
    stored = store.read(MAPPING)
    store.write(HIGH_WATER, privacy.high_water_marks(stored, previous_high))
    store.remove_superseded(MAPPING)
    store.remove_superseded(HIGH_WATER)
    return store.read(MAPPING)


def surrogate_key_assignment(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    store = TableStore(spark, new_run_dir(spark, "keys"))
    return update_surrogate_keys(spark, read_tables(spark, root, SOURCE_TABLES), store)


def surrogate_rsvp_facts(spark: SparkSession, root: str) -> DataFrame:
    """Store the key mapping, then RSVP facts that carry its surrogate ids and no natural ones."""
    use_utc(spark)
    tables = read_tables(spark, root, SOURCE_TABLES)
    store = TableStore(spark, new_run_dir(spark, "surrogate-facts"))
    mapping = update_surrogate_keys(spark, tables, store)
    store.write("rsvp_facts", privacy.surrogate_facts(tables["event_rsvps"], mapping))
    return store.read("rsvp_facts")


def pseudonymised_rsvps(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write tokenised RSVP facts and the separate identity table; return the facts.

    ``secret`` defaults to the session's ``spark.turnout.pseudonym.secret``. Without either, the run draws a secret of its
    own and forgets it, so its tokens match those of no other run.
    """
    use_utc(spark)
    secret = secret or spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    store = TableStore(spark, new_run_dir(spark, "pseudonymised"))
    store.write("member_identities", privacy.member_identities(read_table(spark, root, "memberships"), secret))
    store.write("rsvp_facts", privacy.pseudonymise_rsvps(read_table(spark, root, "event_rsvps"), secret))
    return store.read("rsvp_facts")


def erase(spark: SparkSession, requests: DataFrame, bronze: TableStore, silver: TableStore) -> list[tuple]:
    """Rewrite bronze and silver without erased rows and delete their older versions.

    Returns ``(table_name, n_before, n_erased, n_after)`` per source table.
    Versions written by earlier runs still hold erased rows; their paths go to
    the bronze table ``older_versions``, for the operator to delete.
    Running the same requests again erases nothing more.
    """
    report, held, before = [], [], {name: Observation(f"{name}_before") for name in SOURCE_TABLES}

    def hold(ids: DataFrame) -> DataFrame:
        held.append(ids.persist())
        ids.count()
        return ids

    try:
        kept = privacy.erasure_plan(requests, {n: bronze.read(n) for n in SOURCE_TABLES}, hold, before)
        for name in SOURCE_TABLES:
            n_after = write_counted(bronze, name, kept[name])
            n_before = int(before[name].get["n"])
            report.append((name, n_before, n_before - n_after, n_after))
    finally:
        for ids in held:
            ids.unpersist()
    older = [path for name in SOURCE_TABLES for path in bronze.remove_superseded(name)[1]]
    for name, (source, build) in SILVER_BUILDERS.items():
        if silver.exists(name):
            silver.write(name, build(bronze.read(source)))
            older += silver.remove_superseded(name)[1]
    if older:
        bronze.write(OLDER_VERSIONS, spark.createDataFrame([(path,) for path in older], "path string"))
    return report


def erase_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Load bronze and silver, apply the erasure requests, report rows removed per table."""
    use_utc(spark)
    run = new_run_dir(spark, "erasure")
    bronze, silver = TableStore(spark, f"{run}/bronze"), TableStore(spark, f"{run}/silver")
    for name in SOURCE_TABLES:
        bronze.write(name, read_table(spark, root, name))
    for name, (source, build) in SILVER_BUILDERS.items():
        silver.write(name, build(bronze.read(source)))
    report = erase(spark, read_table(spark, root, "erasure_requests"), bronze, silver)
    return spark.createDataFrame(report, "table_name string, n_before bigint, n_erased bigint, n_after bigint")


def purge(store: TableStore, name: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Rewrite stored ``name`` keeping answers inside the retention period; delete the old version."""
    store.write(name, privacy.retain(store.read(name), as_of, days))
    older = store.remove_superseded(name)[1]
    if older:  # written by earlier runs, and left to the operator
        store.write(OLDER_VERSIONS, store.spark.createDataFrame([(path,) for path in older], "path string"))
    return store.read(name)


def retention_purge(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_RETENTION_AS_OF,
                    days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    use_utc(spark)
    store = TableStore(spark, new_run_dir(spark, "retention"))
    store.write("event_rsvps", read_table(spark, root, "event_rsvps"))
    return purge(store, "event_rsvps", as_of, days)


def precision_reduction(spark: SparkSession, root: str, table: str = "event_rsvps",
                        units: dict[str, str] | None = None) -> DataFrame:
    use_utc(spark)
    return privacy.reduce_precision(read_table(spark, root, table), units or DEFAULT_PRECISION)


def erase_from_logs(requests: DataFrame, tables: dict[str, DataFrame], store: TableStore) -> list[tuple]:
    """Rewrite the stored change feed and landed lines without erased subjects; ``(table_name, n_before, n_erased, n_after)``.

    Call it before the subjects' rows leave ``tables``, since these tell which events, members and answers belong to them. The
    erased ids are stored too: a later run erases them again, should they return after their tables' rows have gone. Versions
    that this store wrote are deleted, older ones are listed for the operator.
    """
    ids = log_erasure.erased_ids(requests, tables)
    if store.exists(ERASED_IDS):
        ids = ids.unionByName(store.read(ERASED_IDS)).distinct()
    store.write(ERASED_IDS, ids)
    ids, report, older = store.read(ERASED_IDS), [], store.remove_superseded(ERASED_IDS)[1]
    for name, clean in LOG_TABLES.items():
        if not store.exists(name):
            continue
        before = store.read(name)
        n_before = before.count()
        n_after = write_counted(store, name, clean(before, ids))
        older += store.remove_superseded(name)[1]
        report.append((name, n_before, n_before - n_after, n_after))
    if older:
        store.write(OLDER_VERSIONS, store.spark.createDataFrame([(path,) for path in older], "path string"))
    return report


def erase_subjects_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Copy the logs with their quarantined lines into a store, erase the requested subjects there and report both logs."""
    use_utc(spark)
    tables = read_tables(spark, root, SOURCE_TABLES)
    store = TableStore(spark, new_run_dir(spark, "log-erasure"))
    for name in ("rsvp_changes", "export_lines"):
        store.write(name, read_table(spark, root, name))
    store.write("quarantine", landing.value_errors(store.read("export_lines")))
    report = erase_from_logs(read_table(spark, root, "erasure_requests"), tables, store)
    return spark.createDataFrame(report, "table_name string, n_before bigint, n_erased bigint, n_after bigint").where(
        "table_name <> 'quarantine'")


def anonymised_attendance_release(spark: SparkSession, root: str, k: int = DEFAULT_GROUP_SIZE) -> DataFrame:
    use_utc(spark)
    return anonymity.anonymised_attendance(*[read_table(spark, root, t) for t in ("memberships", "teams", "event_rsvps")], k)


def export_subjects(store: TableStore, rows: DataFrame) -> DataFrame:
    """Store each subject's rows in a folder of its own, which can be handed over as it is, and return all of them."""
    store.write(SUBJECT_EXPORTS, rows, partition_by=["subject_id"], prepare=lambda df: df.hint("rebalance", "subject_id"))
    return store.read(SUBJECT_EXPORTS, subject_access.EXPORT_SCHEMA).select(rows.columns)


def subject_access_export(spark: SparkSession, root: str) -> DataFrame:
    """Everything stored about the members named in requests, from tables, change feed and landed files."""
    use_utc(spark)
    tables = [read_table(spark, root, t) for t in (
        "erasure_requests", "memberships", "event_rsvps", "rsvp_changes", "export_lines")]
    return export_subjects(TableStore(spark, new_run_dir(spark, "subject-access")), subject_access.rows_about(*tables))
