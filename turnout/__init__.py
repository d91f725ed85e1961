"""turnout: team, membership, event and RSVP analytics on Spark.

The package turns four operational tables (teams, memberships, team events and
event RSVPs) plus their change feed and landed CSV exports into bronze, silver
and gold layers, reports, data-quality checks, history, privacy operations and
incremental loads. Every job is a DataFrame transformation, so Catalyst plans
it and the work runs on the executors.
"""

from turnout.session import use_utc

__all__ = ["use_utc"]
