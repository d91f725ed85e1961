"""Landing jobs: validate landed CSV exports, report schema drift and key
conflicts, and load the files that pass into the entity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import landing
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import SOURCE_TABLES, read_table, read_tables

LEDGER = "loaded_files"
QUARANTINE = "quarantine"
#: What a load has decided, stored before it appends anything, and the version of it that has been carried out.
CHECKED, REJECTED, OUTCOMES, DONE = "landing_checked", "landing_rejected", "landing_outcomes", "landing_done"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "export_lines")


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    return landing.schema_conformance(_lines(spark, root))


def landing_value_errors(spark: SparkSession, root: str) -> DataFrame:
    """Lines failing a field rule; their raw text is kept in a quarantine table."""
    store = TableStore(spark, new_run_dir(spark, "landing-errors"))
    store.write(QUARANTINE, landing.value_errors(_lines(spark, root)))
    return store.read(QUARANTINE).select("file_name", "line_number", "entity", "column_name")


def conform_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows on their entity's expected columns, whatever the files' column order; other lines are quarantined."""
    store = TableStore(spark, new_run_dir(spark, "conformed"))
    store.write("checked_lines", landing.conformed_lines(_lines(spark, root)))
    checked = store.read("checked_lines")
    store.write(QUARANTINE, checked.where("reason IS NOT NULL").select(
        "file_name", "line_number", "entity", "line", "reason"))
    return checked.where("reason IS NULL").select(
        "file_name", "line_number", "entity", "field_values", "failed_columns")


def landing_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return landing.key_conflicts(_lines(spark, root), read_tables(spark, root, SOURCE_TABLES))


def _store_load(tables: TableStore, again: bool) -> DataFrame:
    """Append what the stored outcomes and checked lines say, record it, and return the outcomes.

    With ``again`` a stopped run may have appended some of it, so rows that are there are skipped. Quarantined lines always
    are, since rejected files are checked again by each run.
    """
    outcomes, checked = tables.read(OUTCOMES), tables.read(CHECKED)

    def append(name: str, rows: DataFrame, keys: list[str]) -> None:
        if (again or name == QUARANTINE) and tables.exists(name):
            rows = rows.join(tables.read(name).select(*keys), keys, "left_anti").select(rows.columns)
        tables.append(name, rows)

    accepted = checked.join(outcomes.where("loaded").select("file_name"), "file_name", "left_semi")
    for entity, table in landing.TARGET_TABLES.items():
        rows = landing.entity_rows(accepted, entity)
        fields = tables.read(table).schema.fields
        append(table, rows.select(*[F.col(f.name).cast(f.dataType) for f in fields]), [landing.ENTITY_COLUMNS[entity][0][0]])
    append(QUARANTINE, tables.read(REJECTED), ["file_name", "line_number"])
    append(LEDGER, outcomes.where("loaded").select("file_name"), ["file_name"])
    tables.write(DONE, tables.spark.createDataFrame([(tables.current_version(OUTCOMES),)], "version string"))
    return outcomes


def load_landed(spark: SparkSession, export_lines: DataFrame, tables: TableStore) -> DataFrame:
    """Load every not yet loaded file whose data lines are all valid; report each file.

    Checked lines, rejected lines and outcomes are stored before anything is appended. If a run stops after that, the next
    one first finishes what they say, and reports these files with its own. Files named in the ledger are skipped, so a
    file is never loaded twice.
    """
    finished = None
    if tables.exists(OUTCOMES) and not (tables.exists(DONE) and tables.read(DONE).first()[0] == tables.current_version(OUTCOMES)):
        finished = _store_load(tables, again=True)
        export_lines = export_lines.join(finished.select("file_name"), "file_name", "left_anti")
    if tables.exists(LEDGER):
        export_lines = export_lines.join(tables.read(LEDGER), "file_name", "left_anti")
    by_table = {t: tables.read(t) for t in landing.TARGET_TABLES.values()}
    tables.write(CHECKED, landing.checked_lines(export_lines, by_table))
    checked = tables.read(CHECKED)
    outcomes = landing.file_outcomes(checked, export_lines)
    tables.write(REJECTED, export_lines.dropDuplicates(["file_name", "line_number"]).join(
        outcomes.where(~F.col("loaded")).select("file_name", "entity"), "file_name").join(
        checked.select("file_name", "line_number", "reason"), ["file_name", "line_number"], "left").select(
        "file_name", "line_number", "entity", "line", F.coalesce("reason", F.lit("file rejected")).alias("reason")))
    tables.write(OUTCOMES, outcomes)
    outcomes = _store_load(tables, again=False)
    return outcomes if finished is None else outcomes.unionByName(finished)


def landing_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Copy the source tables into a fresh store and load the landed files into it."""
    use_utc(spark)
    store = TableStore(spark, new_run_dir(spark, "landing"))
    for name in SOURCE_TABLES:
        store.write(name, read_table(spark, root, name))
    return load_landed(spark, _lines(spark, root), store)
