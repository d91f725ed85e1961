"""Forecast of how many members accept an event, from the answers received up to a week before it starts.

Answers go on coming in after the forecast. A response curve says how many acceptances they add: a linear model of how
much of the answering time is still ahead, how fast members have answered and accepted so far, and how many owe an answer.
It is fitted on past events, and checked on the latest of them before it is fitted on all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.time import micros_between
from turnout.operators.gold import STATUS_ACCEPTED

EARLY_DAYS = 7
DAY = 86_400_000_000
LONGEST_LEAD_DAYS = 120
#: Days that the answering time so far counts at least, so that single early answers don't make a high rate.
LEAST_DAYS = 5.0
#: Past events with more late acceptances than this share of all are too unusual to learn from.
USUAL_SHARE = 0.999
VALIDATION_SHARE = 0.2
FEATURES = ("time_ahead", "answers_a_day", "accepted_a_day", "n_open", "root_days_open", "was_open")


class Forecast(NamedTuple):
    """``events`` has a row per coming event; the errors are root mean squares over the latest past events."""

    events: DataFrame
    validation_error: float | None
    constant_error: float | None


def early_answers(team_events: DataFrame, event_rsvps: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per event its start, features, ``n_so_far`` and ``n_late``: acceptances that came after the early answers, by ``cutoff``.

    A member's latest answer counts; of equally late ones that with the greatest id. Answers are first reduced to one row per
    event and member, so an event with very many answers is spread over the tasks.
    """
    starts = team_events.select("event_id", "event_start")
    answer = F.struct("responded_at", "event_rsvp_id", "rsvp_status")
    early = micros_between("event_start", "responded_at") > EARLY_DAYS * DAY
    members = event_rsvps.join(starts, "event_id").groupBy("event_id", "member_id").agg(
        F.max(F.when(early, answer)).alias("early"),
        F.max(F.when(F.col("responded_at") < F.lit(cutoff), answer)).alias("known"))
    accepted = {c: F.coalesce(F.col(f"{c}.rsvp_status") == STATUS_ACCEPTED, F.lit(False)) for c in ("early", "known")}
    is_open = F.coalesce(F.col("early.rsvp_status"), F.lit(0)) == 0
    counts = members.groupBy("event_id").agg(
        F.count("early").alias("n_early"), F.count_if(accepted["early"]).alias("n_so_far"),
        F.count_if(F.col("early").isNotNull() & is_open).alias("n_open"), F.count_if(accepted["known"]).alias("n_known"))
    lead = F.least(F.greatest(micros_between("event_start", "created_at") / DAY, F.lit(0.0)), F.lit(float(LONGEST_LEAD_DAYS)))
    days = F.greatest(F.col("lead") - EARLY_DAYS, F.lit(0.0))
    return team_events.select("event_id", "event_start", lead.alias("lead")).join(counts, "event_id", "left").fillna(
        0, ["n_early", "n_so_far", "n_open", "n_known"]).select(
        "event_id", "event_start", "n_so_far", (F.col("n_known") - F.col("n_so_far")).cast("double").alias("n_late"),
        (F.least("lead", F.lit(float(EARLY_DAYS))) / F.greatest("lead", F.lit(1.0))).alias("time_ahead"),
        (F.col("n_early") / (days + LEAST_DAYS)).alias("answers_a_day"),
        (F.col("n_so_far") / (days + LEAST_DAYS)).alias("accepted_a_day"),
        F.col("n_open").cast("double").alias("n_open"), F.sqrt(days).alias("root_days_open"),
        (days > 0).cast("double").alias("was_open"))


def fit_response_curve(past: DataFrame) -> PipelineModel:
    """The linear model of ``n_late``, fitted without the most unusual events."""
    most = past.agg(F.percentile_approx("n_late", USUAL_SHARE, 100_000)).first()[0]
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="n_late", predictionCol="more", regParam=1e-4),
    ]).fit(past.where(F.col("n_late") <= most))


def expected(model: PipelineModel, events: DataFrame) -> DataFrame:
    """``events`` with ``n_expected``, their acceptances in the end; never negative."""
    return model.transform(events).withColumn("n_expected", F.greatest(F.col("n_so_far") + F.col("more"), F.lit(0.0))).drop(
        "features", "more")


def forecast_attendance(team_events: DataFrame, event_rsvps: DataFrame, cutoff: dt.datetime,
                        persist: Callable[[str, DataFrame], DataFrame],
                        reload: Callable[[PipelineModel], PipelineModel]) -> Forecast:
    """``event_id, n_so_far, n_expected`` of the events that start at ``cutoff`` or later.

    Learns from events before ``cutoff`` and answers received before it. Without past events the acceptances so far are
    the forecast. ``persist`` and ``reload`` store a table or the model and read it back.
    """
    events = persist("early_answers", early_answers(team_events, event_rsvps, cutoff))
    coming, past = events.where(F.col("event_start") >= F.lit(cutoff)), events.where(F.col("event_start") < F.lit(cutoff))
    split = past.agg(F.percentile_approx(F.unix_micros("event_start"), 1 - VALIDATION_SHARE, 10_000)).first()[0]
    if split is None:
        return Forecast(coming.select("event_id", "n_so_far", F.col("n_so_far").cast("double").alias("n_expected")), None, None)
    older, latest = (past.where(c) for c in (F.unix_micros("event_start") <= split, F.unix_micros("event_start") > split))
    usual = older.agg(F.avg("n_late")).first()[0]
    final = F.col("n_so_far") + F.col("n_late")
    errors = expected(fit_response_curve(older), latest).agg(
        F.sqrt(F.avg((F.col("n_expected") - final) ** 2)), F.sqrt(F.avg((F.col("n_late") - usual) ** 2))).first()
    model = reload(fit_response_curve(past))
    return Forecast(expected(model, coming).select("event_id", "n_so_far", "n_expected"), *errors)
