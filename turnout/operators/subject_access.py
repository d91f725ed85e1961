"""Everything that is stored about a person, for handing over on request.

Rows are found wherever a person's id can stand: in tables, in row images of changes, and in any field of landed lines.
Deletes in the change feed carry a key only; they belong to whoever other rows with that key name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.log_erasure import line_fields, normalised

#: Keeps microseconds, which the default format drops.
CONTENT_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
EXPORT_SCHEMA = "table_name string, row_id string, content string, subject_id string"


def requested_members(requests: DataFrame) -> DataFrame:
    """``subject_id`` of each member with a request, once however often requested."""
    ids = requests.where("subject_kind = 'member'").select(normalised("subject_id").alias("subject_id"))
    return ids.where("subject_id <> ''").distinct()


def rows_about(requests: DataFrame, memberships: DataFrame, event_rsvps: DataFrame, rsvp_changes: DataFrame,
               export_lines: DataFrame) -> DataFrame:
    """``subject_id, table_name, row_id, content``: a row per requested member and stored row about it; content is JSON."""
    subjects = requested_members(requests)

    def packed(rows: DataFrame, row_id: Column) -> DataFrame:
        return rows.select(row_id.alias("row_id"), F.struct(*rows.columns).alias("row"))

    def owned(table: DataFrame, row_id: Column, owner: str) -> DataFrame:
        return packed(table, row_id).withColumn("subject_id", normalised(f"row.{owner}")).join(subjects, "subject_id")

    lsn = F.col("lsn").cast("string")
    answers = owned(event_rsvps, F.col("event_rsvp_id"), "member_id")
    changes = owned(rsvp_changes, lsn, "member_id")
    keys = answers.select("subject_id", normalised("row.event_rsvp_id").alias("key")).unionByName(
        changes.select("subject_id", normalised("row.event_rsvp_id").alias("key"))).distinct()
    deletes = packed(rsvp_changes.where("member_id IS NULL"), lsn).withColumn(
        "key", normalised("row.event_rsvp_id")).join(keys, "key")
    lines = packed(export_lines.where("line_number > 1"), F.concat_ws(":", "file_name", "line_number")).withColumn(
        "subject_id", F.explode(line_fields("row.line"))).join(subjects, "subject_id")
    found = (("memberships", owned(memberships, F.col("membership_id"), "membership_id")), ("event_rsvps", answers),
             ("rsvp_changes", changes), ("rsvp_changes", deletes), ("export_lines", lines))
    return reduce(DataFrame.unionByName, [rows.select(
        "subject_id", F.lit(name).alias("table_name"), "row_id", F.to_json("row", CONTENT_OPTIONS).alias("content"))
        for name, rows in found])
