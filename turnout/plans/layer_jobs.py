"""Layer builds as jobs over a folder of source tables.

Stored outputs go to a fresh folder under the session's checkpoint root, so
repeated runs never collide and the shared storage the cluster names holds
every written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.plans import layers
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import SOURCE_TABLES, read_table, read_tables


def bronze_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Copy the four source tables into bronze; one row per table with the rows copied. Fails if any copy fails."""
    use_utc(spark)
    bronze = TableStore(spark, new_run_dir(spark, "bronze"))
    outcomes = layers.bronze_snapshot(read_tables(spark, root), bronze)
    errors = [f"{o.object_name}: {o.error}" for o in outcomes if not o.succeeded]
    if errors:
        raise RuntimeError("tables not copied: " + "; ".join(errors))
    return layers.outcomes_frame(spark, outcomes).select(
        layers.F.col("object_name").alias("table_name"), "n_rows")


def _silver_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    source, builder = layers.SILVER_BUILDERS[name]
    store = TableStore(spark, new_run_dir(spark, "silver"))
    store.write(name, builder(read_table(spark, root, source)))
    return store.read(name)


def silver_teams(spark: SparkSession, root: str) -> DataFrame:
    return _silver_job(spark, root, "teams")


def silver_memberships(spark: SparkSession, root: str) -> DataFrame:
    return _silver_job(spark, root, "memberships")


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    return _silver_job(spark, root, "events")


def silver_event_rsvps(spark: SparkSession, root: str) -> DataFrame:
    return _silver_job(spark, root, "event_rsvps")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer and report each object's outcome (14 rows). Error texts are stored beside the layers."""
    use_utc(spark)
    warehouse = new_run_dir(spark, "warehouse")
    outcomes = layers.full_refresh(spark, read_tables(spark, root, SOURCE_TABLES), warehouse)
    layers.store_outcomes(spark, outcomes, TableStore(spark, f"{warehouse}/runs"))
    return layers.outcomes_frame(spark, outcomes)
