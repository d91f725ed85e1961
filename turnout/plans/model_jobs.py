"""Graph and learning jobs: team communities, acceptance model, member
segments and weekly event forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from turnout.operators import attendance, graph, lapses, models
from turnout.plans import gold_jobs
from turnout.plans.storage import TableStore
from turnout.session import new_run_dir, use_utc
from turnout.sources.tables import SOURCE_TABLES, read_tables


def stored(store: TableStore):
    """A ``persist(name, df)`` that writes ``df`` into ``store`` and reads it back."""
    def persist(name: str, df: DataFrame) -> DataFrame:
        store.write(name, df)
        return store.read(name)
    return persist


def saved(run: str):
    """A ``reload(model, name)`` that saves ``model`` under ``run`` and loads it from there."""
    def reload(model: PipelineModel, name: str = "model") -> PipelineModel:
        model.write().save(f"{run}/{name}")
        return PipelineModel.load(f"{run}/{name}")
    return reload


def team_link_components(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    t = read_tables(spark, root, SOURCE_TABLES)
    persist = stored(TableStore(spark, new_run_dir(spark, "components")))

    links = graph.team_links(t["teams"], t["memberships"], t["team_events"], t["event_rsvps"])
    components = persist("components", graph.connected_components(links, persist))
    return graph.team_components(t["teams"], components)


# Answers before this instant train the acceptance model; later pairs are scored.
DEFAULT_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
DEFAULT_FORECAST_AS_OF = dt.date(2026, 4, 1)


def member_acceptance_model(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fit, store the model and its validation loss, and return the scored pairs."""
    use_utc(spark)
    t = read_tables(spark, root, SOURCE_TABLES)
    run = new_run_dir(spark, "acceptance-model")
    store = TableStore(spark, f"{run}/tables")

    _, validation_loss, scored = models.fit_acceptance_model(
        t["event_rsvps"], t["memberships"], t["team_events"], cutoff, persist=stored(store), reload=saved(run))
    store.write("validation", spark.createDataFrame([(cutoff, validation_loss)],
                                                    "cutoff timestamp, validation_log_loss double"))
    store.write("scores", scored)
    return store.read("scores")


def member_activity_segments(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "segments"))
    return models.member_segments(gold_jobs.weekly_activity_stats(spark, root), persist=stored(store))


def weekly_event_forecast(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_FORECAST_AS_OF) -> DataFrame:
    use_utc(spark)
    t = read_tables(spark, root, ("teams", "team_events"))
    return models.weekly_event_forecast(t["teams"], t["team_events"], as_of)


def event_attendance_forecast(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fit and store the response curve with its error, and return the expected acceptances of the coming events."""
    use_utc(spark)
    t = read_tables(spark, root, ("team_events", "event_rsvps"))
    run = new_run_dir(spark, "attendance-forecast")
    store = TableStore(spark, f"{run}/tables")

    forecast = attendance.forecast_attendance(t["team_events"], t["event_rsvps"], cutoff, stored(store), saved(run))
    store.write("validation", spark.createDataFrame([(cutoff, forecast.validation_error, forecast.constant_error)],
                                                    "cutoff timestamp, rms_error double, constant_rms_error double"))
    store.write("forecast", forecast.events)
    return store.read("forecast")


def member_lapse_forecast(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fit and store the lapse model with its loss, and return the active members' chances to lapse."""
    use_utc(spark)
    t = read_tables(spark, root, ("memberships", "team_events", "event_rsvps"))
    run = new_run_dir(spark, "lapse-forecast")
    store = TableStore(spark, f"{run}/tables")
    forecast = lapses.forecast_lapses(t["memberships"], t["team_events"], t["event_rsvps"], cutoff, stored(store), saved(run))
    store.write("validation", spark.createDataFrame([(cutoff, forecast.validation_loss, forecast.constant_loss)],
                                                    "cutoff timestamp, log_loss double, constant_log_loss double"))
    store.write("forecast", forecast.members)
    return store.read("forecast")
