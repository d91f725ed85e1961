"""Learning on the RSVP history: acceptance model, member segments and weekly
event forecasts.

Features are grouped aggregates computed on the executors; models are Spark
MLlib estimators, which fit by distributed passes over the feature rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.calendar import iso_week, iso_year, week_monday
from turnout.functions.time import utc_date
from turnout.operators.gold import STATUS_ACCEPTED
from turnout.operators.ranking import hash64

# Pseudo-count of the prior in smoothed acceptance rates.
PRIOR_WEIGHT = 5.0
PROB_CLIP = (0.001, 0.999)
VALIDATION_SHARE = 0.2
MODEL_FEATURES = ("member_logit", "event_team_logit", "event_logit", "member_log_n", "event_log_n", "same_team")

SEGMENTS = 4
SEGMENT_SEED = 7
SEGMENT_FEATURES = ("active_weeks_log", "answers_per_week_log", "accept_share", "decline_share",
                    "unanswered_share")

FORECAST_WEEKS = 4
HALF_LIFE_WEEKS = 4.0


# Acceptance model -----------------------------------------------------------------

def pair_outcomes(event_rsvps: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per (event, member): whether it answered before ``cutoff`` (``is_past``) and whether its latest answer then accepted.

    One aggregate tells both the pairs to learn from and those to score.
    """
    known = F.when(F.col("responded_at") < F.lit(cutoff), F.struct("responded_at", "event_rsvp_id"))
    return event_rsvps.groupBy("event_id", "member_id").agg(
        F.min("responded_at").alias("first_at"), F.max_by("rsvp_status", known).alias("status")).where("first_at IS NOT NULL").select(
        "event_id", "member_id", (F.col("first_at") < F.lit(cutoff)).alias("is_past"),
        F.coalesce(F.col("status") == STATUS_ACCEPTED, F.lit(False)).cast("double").alias("label"))


def _smoothed_logit(acc: Column, n: Column, prior: float) -> Column:
    rate = (acc + F.lit(PRIOR_WEIGHT * prior)) / (n + F.lit(PRIOR_WEIGHT))
    return F.log(rate / (F.lit(1.0) - rate))


def past_acceptance(history: DataFrame, members: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Acceptance counts of labelled ``history`` pairs: a row per event with those of the event and its team, and one per member.

    Team counts are sums over events, so only the counts by member need the pairs themselves again.
    """
    per_event = history.groupBy("event_id").agg(F.sum("label").alias("acc"), F.count(F.lit(1)).alias("n")).join(events, "event_id", "left")
    by_event = per_event.groupBy("event_id").agg(F.sum("acc").alias("e_acc"), F.sum("n").alias("e_n"))
    by_team = per_event.groupBy("event_team").agg(F.sum("acc").alias("t_acc"), F.sum("n").alias("t_n"))
    by_member = history.join(events.select("event_id"), "event_id", "left").groupBy("member_id").agg(
        F.sum("label").alias("m_acc"), F.count(F.lit(1)).alias("m_n"))
    return (events.join(by_event, "event_id", "full_outer").join(by_team, "event_team", "left"),
            members.join(by_member, "member_id", "full_outer"))


def pair_features(pairs: DataFrame, of_events: DataFrame, of_members: DataFrame, prior: float, leave_one_out: bool) -> DataFrame:
    """Features of ``pairs`` from the counts of :func:`past_acceptance`.

    The pairs move twice, to their events and to their members. With
    ``leave_one_out`` the pair's own label is taken out of its counts, so
    training rows do not see their own answer.
    """
    rows = pairs.join(of_events, "event_id", "left").join(of_members, "member_id", "left")
    own = F.col("label") if leave_one_out else F.lit(0.0)
    one = F.lit(1.0) if leave_one_out else F.lit(0.0)

    def counts(acc: str, n: str):
        a = F.coalesce(F.col(acc), F.lit(0.0)) - own
        k = F.coalesce(F.col(n), F.lit(0)).cast("double") - one
        return a, k

    m_acc, m_n = counts("m_acc", "m_n")
    e_acc, e_n = counts("e_acc", "e_n")
    t_acc, t_n = counts("t_acc", "t_n")
    return rows.select(
        "event_id", "member_id", *(["label"] if "label" in pairs.columns else []),
        _smoothed_logit(m_acc, m_n, prior).alias("member_logit"),
        _smoothed_logit(t_acc, t_n, prior).alias("event_team_logit"),
        _smoothed_logit(e_acc, e_n, prior).alias("event_logit"),
        F.log1p(m_n).alias("member_log_n"), F.log1p(e_n).alias("event_log_n"),
        (F.col("member_team") == F.col("event_team")).cast("double").alias("same_team"),
    ).fillna(0.0, subset=["same_team"])


def acceptance_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def log_loss(label: str = "label", p: str = "p_accept") -> Column:
    """Mean log loss with probabilities clipped to ``PROB_CLIP``."""
    q = F.least(F.greatest(F.col(p), F.lit(PROB_CLIP[0])), F.lit(PROB_CLIP[1]))
    return F.avg(-(F.col(label) * F.log(q) + (F.lit(1.0) - F.col(label)) * F.log(F.lit(1.0) - q)))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    out = model.transform(features)
    return out.withColumn("p_accept", vector_to_array("probability")[1].cast("double"))


def fit_acceptance_model(event_rsvps: DataFrame, memberships: DataFrame, team_events: DataFrame,
                         cutoff: dt.datetime, persist: Callable[[str, DataFrame], DataFrame] | None = None,
                         reload: Callable[[PipelineModel], PipelineModel] | None = None,
                         ) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on answers before ``cutoff``; return (model, validation log loss, scored later pairs).

    Training pairs are those with an answer before the cutoff, labelled by
    their latest answer before it. A seeded hash of the pair holds out a
    validation share. Pairs whose first answer is on or after the cutoff are
    scored with features from all answers before it. ``persist(name, df)``
    stores a table and returns it read back; the pairs, their counts and the
    training features go through it, so that answers are grouped once and the
    optimiser's passes read stored rows instead of recomputing the joins. ``reload(model)`` saves the
    fitted model and returns it loaded: a fitted one drags its training
    summary, and with it the session, into every scoring task.
    """
    persist = persist or (lambda name, df: df)
    pairs = persist("pairs", pair_outcomes(event_rsvps, cutoff))
    past, later = pairs.where("is_past").drop("is_past"), pairs.where("NOT is_past").select("event_id", "member_id")
    prior = past.agg(F.avg("label")).first()[0] or 0.5
    members = memberships.select(F.col("membership_id").alias("member_id"), F.col("group_id").alias("member_team"))
    events = team_events.select("event_id", F.col("team_id").alias("event_team"))
    of_events, of_members = past_acceptance(past, members, events)
    counts = persist("event_counts", of_events), persist("member_counts", of_members)
    feats = pair_features(past, *counts, prior, leave_one_out=True)
    held_out = F.pmod(hash64("event_id", "member_id", seed="validation"), F.lit(1000)) < int(VALIDATION_SHARE * 1000)
    feats = persist("training_features", feats.withColumn("held_out", held_out))
    model = acceptance_pipeline().fit(feats.where(~F.col("held_out")))
    if reload:
        model = reload(model)
    validation = score(model, feats.where(F.col("held_out"))).agg(log_loss()).first()[0]
    scored = score(model, pair_features(later, *counts, prior, leave_one_out=False))
    return model, float(validation), scored.select("event_id", "member_id", "p_accept")


# Member segments --------------------------------------------------------------------

def member_behaviour(weekly_activity_stats: DataFrame) -> DataFrame:
    """Per member: weeks active, answers per active week and shares of each status."""
    agg = weekly_activity_stats.groupBy("member_id", "team_id").agg(
        F.count(F.lit(1)).alias("active_weeks"), F.sum("n_sent").alias("answers"),
        F.sum("n_accepted").alias("accepted"), F.sum("n_declined").alias("declined"),
        F.sum("n_unanswered").alias("unanswered"))
    n = F.greatest(F.col("answers"), F.lit(1)).cast("double")
    return agg.select(
        "member_id", "team_id", "active_weeks", "answers",
        F.log1p("active_weeks").alias("active_weeks_log"),
        F.log1p(F.col("answers") / F.col("active_weeks")).alias("answers_per_week_log"),
        (F.col("accepted") / n).alias("accept_share"), (F.col("declined") / n).alias("decline_share"),
        (F.col("unanswered") / n).alias("unanswered_share"))


def member_segments(weekly_activity_stats: DataFrame, k: int = SEGMENTS, seed: int = SEGMENT_SEED,
                    persist: Callable[[str, DataFrame], DataFrame] | None = None) -> DataFrame:
    """K-means segments of members over standardised behaviour features.

    ``persist(name, df)`` stores the feature rows before the fit, so the
    k-means passes read them instead of recomputing the weekly aggregates.
    """
    persist = persist or (lambda name, df: df)
    behaviour = persist("member_behaviour", member_behaviour(weekly_activity_stats))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(behaviour)
    return model.transform(behaviour).select(
        "member_id", "team_id", F.col("segment").cast("int"), F.col("active_weeks").cast("long"),
        F.col("answers").cast("long"), "accept_share", "decline_share", "unanswered_share")


# Weekly event forecast ----------------------------------------------------------------

def first_forecast_monday(as_of: dt.date) -> dt.date:
    return as_of + dt.timedelta(days=(7 - as_of.weekday()) % 7)


def weekly_event_forecast(teams: DataFrame, team_events: DataFrame, as_of: dt.date,
                          weeks: int = FORECAST_WEEKS, half_life: float = HALF_LIFE_WEEKS) -> DataFrame:
    """Events each team is expected to start in each of the next ``weeks`` ISO weeks.

    The forecast is an exponentially weighted mean of the team's weekly
    event counts since the first week with an event of any team (weeks without
    events count as zero): one grouped sum of per-event weights, divided by the
    sum of the weights of all these weeks.
    """
    start = first_forecast_monday(as_of)
    day = utc_date("event_start")
    past = team_events.where(day < F.lit(start))
    age = (F.datediff(F.lit(start), week_monday(day)) / 7).cast("int")  # 1 = last week
    weight = F.pow(F.lit(0.5 ** (1.0 / half_life)), age - F.lit(1))
    norm = ewma_norm(past.agg(F.max(age)).first()[0] or 1, half_life)
    per_team = past.groupBy("team_id").agg((F.sum(weight) / F.lit(norm)).alias("rate"))
    horizons = F.sequence(F.lit(1), F.lit(weeks))
    out = teams.select("team_id").join(per_team, "team_id", "left").select(
        "team_id", F.coalesce("rate", F.lit(0.0)).alias("rate"), F.explode(horizons).alias("horizon"))
    week_start = F.date_add(F.lit(start), ((F.col("horizon") - 1) * 7).cast("int"))
    return out.select("team_id", F.col("horizon").cast("int"), week_start.alias("week_start"),
                      iso_year(week_start).alias("event_year"), iso_week(week_start).alias("event_week"),
                      F.round("rate", 6).alias("n_events_forecast"))


def ewma_norm(history: int, half_life: float = HALF_LIFE_WEEKS) -> float:
    decay = 0.5 ** (1.0 / half_life)
    return math.fsum(decay ** a for a in range(history))

