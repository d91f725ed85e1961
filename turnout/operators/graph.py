"""Connected communities of teams linked by members answering other teams' events.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a grouped minimum and a join over the edge list, and the number
of rounds grows with the logarithm of the component size, not its diameter.
Every round's edges are written to storage, which cuts the lineage and lets a
lost executor recompute one round instead of the whole history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_links(teams: DataFrame, memberships: DataFrame, team_events: DataFrame,
               event_rsvps: DataFrame) -> DataFrame:
    """Distinct undirected links ``(u, v)`` with ``u < v`` between two known teams.

    A member of team ``u`` answering an event of team ``v`` links them.
    Answers are reduced to distinct (member, event) before the joins, and
    links are deduplicated, so the hot event adds one link per team.
    """
    pairs = event_rsvps.select("member_id", "event_id").distinct()
    member_team = memberships.select(F.col("membership_id").alias("member_id"), F.col("group_id").alias("a"))
    event_team = team_events.select("event_id", F.col("team_id").alias("b"))
    links = pairs.join(member_team, "member_id").join(event_team, "event_id").select("a", "b").distinct()
    known = teams.select("team_id")
    links = (links.join(known.withColumnRenamed("team_id", "a"), "a", "left_semi")
             .join(known.withColumnRenamed("team_id", "b"), "b", "left_semi"))
    return links.where(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    nbrs = _both_directions(edges)
    mins = nbrs.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
    out = nbrs.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).select(
        F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))  # v < u
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(mins, "u").select(F.col("v").alias("x"), "m").unionByName(
        mins.select(F.col("u").alias("x"), "m"))
    return linked.where(F.col("x") != F.col("m")).select(
        F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")).distinct()


def connected_components(edges: DataFrame, persist: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """``node, root``: each node that has an edge, with the smallest node of its component.

    ``edges`` has ``u < v``. ``persist(name, df)`` must store ``df`` and return it read back. Rounds stop when a
    large-star plus small-star round leaves the edge set unchanged (then every edge joins a node to its component's
    root); each round brings nodes closer to their root, so this always happens. Edge sets are compared by their size
    and the sums of two hashes, which takes one scan and no shuffle.
    """
    def checksum(df: DataFrame):
        sums = [F.sum(F.xxhash64("u", "v", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
        return df.agg(F.count(F.lit(1)), *sums).first()

    current = persist("edges_0", edges.select("u", "v"))
    before, i = checksum(current), 0
    while before[0]:
        i += 1
        current = persist(f"edges_{i}", small_star(large_star(current)))
        after = checksum(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node"), F.col("u").alias("root"))
    root_self = current.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
    return roots.unionByName(root_self)


def team_components(teams: DataFrame, components: DataFrame) -> DataFrame:
    """Every team with its component id (smallest team id) and component size."""
    labelled = teams.select("team_id").join(
        components.withColumnRenamed("node", "team_id"), "team_id", "left").select(
        "team_id", F.coalesce("root", "team_id").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("team_id", "component_id",
                                                       F.col("component_size").cast("long"))


TEAM_LINK_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT m.group_id AS a, e.team_id AS b
  FROM event_rsvps r JOIN memberships m ON r.member_id = m.membership_id JOIN team_events e ON r.event_id = e.event_id
  WHERE m.group_id IN (SELECT team_id FROM teams) AND e.team_id IN (SELECT team_id FROM teams)
),
und AS (SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT team_id, team_id FROM teams),
reach(src, dst) AS (SELECT a, b FROM und UNION SELECT r.src, u.b FROM reach r JOIN und u ON r.dst = u.a),
comp AS (SELECT src AS team_id, MIN(dst) AS component_id FROM reach GROUP BY src)
SELECT team_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
