"""Forecast of which active members stop answering in the next 90 days.

A member is active at a moment if it answered in the 90 days before, and lapses if it doesn't answer in the 90 days from then
on. The model learns from moments 90 days apart over the last year, so that every season weighs in and all outcomes are known
by the cut-off. It is checked on the latest of these moments before it is fitted on all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.time import MICROS_PER_DAY, micros_between
from turnout.operators.gold import STATUS_ACCEPTED, STATUS_DECLINED
from turnout.operators.models import log_loss

PERIOD = dt.timedelta(days=90)
PAST_MOMENTS = 4
#: All are counts or days, of which the model sees the logarithm.
FEATURES = ("n_answers", "n_last_30", "n_last_90", "n_last_365", "days_since_answer", "answers_a_period", "days_joined",
            "n_coming_events", "n_new_events", "n_team_members")


class Lapses(NamedTuple):
    """``members`` has a row per active member; the losses are mean log losses at the latest known moment."""

    members: DataFrame
    validation_loss: float | None
    constant_loss: float | None


def active_members(memberships: DataFrame, team_events: DataFrame, event_rsvps: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``member_id, at``, features and ``lapsed`` of the members active at the cut-off and at the moments before it.

    Only what was known at ``at`` makes the features. ``lapsed`` means nothing at the cut-off itself. Each table is read and
    aggregated once for all moments, with partial sums before the shuffle.
    """
    moments = F.explode(F.array(*[F.lit(cutoff - i * PERIOD) for i in range(PAST_MOMENTS + 1)])).alias("at")
    answered = F.col("rsvp_status").isin(STATUS_ACCEPTED, STATUS_DECLINED) & (F.col("responded_at") < F.lit(cutoff))
    ago = micros_between("at", "responded_at") / MICROS_PER_DAY
    answers = event_rsvps.where(answered).select("member_id", "responded_at", moments).groupBy("member_id", "at").agg(
        F.count_if(ago > 0).alias("n_answers"),
        *[F.count_if((ago > 0) & (ago <= days)).alias(f"n_last_{days}") for days in (30, 90, 365)],
        F.min(F.when(ago > 0, ago)).alias("days_since_answer"), F.max(ago).alias("days_since_first"),
        (F.count_if((ago <= 0) & (ago > -PERIOD.days)) == 0).cast("double").alias("lapsed")).where("n_last_90 > 0")

    until_start = micros_between("event_start", "at") / MICROS_PER_DAY
    events = team_events.select("team_id", "event_start", "created_at", moments).where("created_at < at").groupBy("team_id", "at").agg(
        F.count_if((until_start >= 0) & (until_start < PERIOD.days)).alias("n_coming_events"),
        F.count_if(micros_between("at", "created_at") <= PERIOD.days * MICROS_PER_DAY).alias("n_new_events"))
    joined = memberships.select(F.col("membership_id").alias("member_id"), F.col("group_id").alias("team_id"), "joined_at", moments).where(
        "joined_at < at")
    sizes = joined.groupBy("team_id", "at").agg(F.count(F.lit(1)).alias("n_team_members"))
    return joined.join(answers, ["member_id", "at"]).join(sizes, ["team_id", "at"]).join(events, ["team_id", "at"], "left").fillna(
        0, ["n_coming_events", "n_new_events"]).withColumns({
            "days_joined": micros_between("at", "joined_at") / MICROS_PER_DAY,
            "answers_a_period": F.col("n_answers") * PERIOD.days / F.greatest("days_since_first", F.lit(float(PERIOD.days)))}).select(
        "member_id", "at", "lapsed", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES])


def fit_lapse_model(past: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="lapsed", regParam=1e-3, maxIter=50)]).fit(past)


def lapse_chance(model: PipelineModel, members: DataFrame) -> DataFrame:
    """``members`` with ``p_lapse``."""
    return model.transform(members).withColumn("p_lapse", vector_to_array("probability")[1])


def forecast_lapses(memberships: DataFrame, team_events: DataFrame, event_rsvps: DataFrame, cutoff: dt.datetime,
                    persist: Callable[[str, DataFrame], DataFrame], reload: Callable[..., PipelineModel]) -> Lapses:
    """``member_id, p_lapse`` of the members active at ``cutoff``.

    Where past members all lapsed or all stayed, or there are none, nothing can be learned and each chance is the past share
    (a half without past members). ``persist`` and ``reload`` store a table or a model and read it back; a model that has just
    been fitted would take its training summary, and with it the session, into every scoring task.
    """
    rows = persist("active_members", active_members(memberships, team_events, event_rsvps, cutoff))
    now, past = rows.where(F.col("at") == F.lit(cutoff)), rows.where(F.col("at") < F.lit(cutoff))
    latest = F.col("at") == F.lit(cutoff - PERIOD)
    share, older_share = past.agg(F.avg("lapsed"), F.avg(F.when(~latest, F.col("lapsed")))).first()
    if share in (None, 0.0, 1.0):
        return Lapses(now.select("member_id", F.lit(0.5 if share is None else share).alias("p_lapse")), None, None)
    losses = (None, None)
    if older_share not in (None, 0.0, 1.0):
        model = reload(fit_lapse_model(past.where(~latest)), "checked_model")
        checked = lapse_chance(model, past.where(latest)).withColumn("constant", F.lit(older_share))
        losses = checked.agg(log_loss("lapsed", "p_lapse"), log_loss("lapsed", "constant")).first()
    return Lapses(lapse_chance(reload(fit_lapse_model(past)), now).select("member_id", "p_lapse"), *losses)
