"""Erasing people from the logs that tables are loaded from: the change feed and landed files.

A table can be rebuilt from these logs, so rows erased from the tables alone would come back with the next replay. Erased
ids are looked up in every place where a log can hold one: keys and row images of changes, and all fields of landed lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.landing import field_value
from turnout.operators.privacy import erasure_plan

#: One CSV field after its comma, as for loading; a quote that isn't closed runs to the end of the line.
LENIENT_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|$)|[^,]*+)'
KEYS = {"teams": "team_id", "memberships": "membership_id", "team_events": "event_id", "event_rsvps": "event_rsvp_id"}


def normalised(value) -> Column:
    """An id as it compares: without surrounding blanks, in lower case."""
    return F.lower(F.trim(value))


def erased_ids(requests: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``id``: all requested subjects, and the keys of the rows that erasing them removes from ``tables``."""
    kept = erasure_plan(requests, tables)
    removed = [tables[t].select(F.col(key).alias("id")).join(kept[t].select(F.col(key).alias("id")), "id", "left_anti")
               for t, key in KEYS.items()]
    ids = reduce(DataFrame.unionByName, removed, requests.select(F.col("subject_id").alias("id")))
    return ids.select(normalised("id").alias("id")).where("id <> ''").distinct()


def erased_change_keys(changes: DataFrame, ids: DataFrame) -> DataFrame:
    """``event_rsvp_id`` in lower case of the answers whose changes all go.

    Deletes carry a key only. So an answer is erased if any of its changes names an erased id, whichever delivery that is.
    """
    named = changes.select(normalised("event_rsvp_id").alias("key"), F.explode(F.array_distinct(F.array(
        *[normalised(c) for c in ("event_rsvp_id", "event_id", "member_id")]))).alias("id"))
    return named.join(ids, "id", "left_semi").select("key").distinct()


def changes_without(changes: DataFrame, ids: DataFrame) -> DataFrame:
    """The changes that concern no erased id."""
    keys = erased_change_keys(changes, ids)
    return changes.join(keys, normalised(changes["event_rsvp_id"]) == keys["key"], "left_anti")


def line_fields(line) -> Column:
    """The distinct fields of a raw CSV line as they compare: quotes undone, trimmed, in lower case."""
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(LENIENT_FIELD_PATTERN), 1)

    def value(field: Column) -> Column:
        open_quote = F.regexp_replace(F.substring(field, F.lit(2), F.length(field)), '""', '"')
        closed = field_value(field)
        return normalised(F.when(field.startswith('"') & (closed == field), open_quote).otherwise(closed))

    return F.array_distinct(F.transform(raw, value))


def lines_without(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Landed lines (``file_name, line_number, line``) without the data lines that hold an erased id in any field.

    Header lines stay.
    """
    fields = lines.where("line_number > 1").select("file_name", "line_number", F.explode(line_fields("line")).alias("id"))
    hit = fields.join(ids, "id", "left_semi").select("file_name", "line_number").distinct()
    return lines.join(hit, ["file_name", "line_number"], "left_anti").select(lines.columns)


ERASED_IDS_SQL = """
WITH subject AS (SELECT DISTINCT subject_kind AS kind, lower(trim(subject_id)) AS id FROM erasure_requests),
gone_team AS (SELECT team_id AS id FROM teams WHERE team_id IN (SELECT id FROM subject WHERE kind = 'team')),
gone_member AS (SELECT membership_id AS id FROM memberships WHERE membership_id IN (SELECT id FROM subject WHERE kind = 'member')
                OR group_id IN (SELECT id FROM subject WHERE kind = 'team')),
gone_event AS (SELECT event_id AS id FROM team_events WHERE team_id IN (SELECT id FROM subject WHERE kind = 'team')),
gone_answer AS (SELECT event_rsvp_id AS id FROM event_rsvps
                WHERE member_id IN (SELECT id FROM gone_member) OR event_id IN (SELECT id FROM gone_event))
SELECT DISTINCT lower(id) AS id FROM (SELECT id FROM subject WHERE id <> '' UNION ALL FROM gone_team UNION ALL FROM gone_member
  UNION ALL FROM gone_event UNION ALL FROM gone_answer) x
"""

ERASED_CHANGES_SQL = f"""
WITH erased AS ({ERASED_IDS_SQL}),
answer AS (SELECT DISTINCT lower(event_rsvp_id) AS id FROM rsvp_changes WHERE lower(event_rsvp_id) IN (FROM erased)
           OR lower(event_id) IN (FROM erased) OR lower(member_id) IN (FROM erased))
SELECT COUNT(*) AS n_before, COUNT(*) FILTER (WHERE lower(event_rsvp_id) IN (FROM answer)) AS n_erased FROM rsvp_changes
"""
