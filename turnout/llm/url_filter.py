"""URL filter: explicit rules first, then a naive Bayes judgement of the words in host and path.

Hosts often join words without a break. The most likely split under word frequencies is found by the Viterbi
algorithm. The judgement is a multinomial naive Bayes model over the words of host and path, learned from the URLs that
the rules decide, so it extends the rules to places that they do not name.

Word counts and weights stay tables and are joined to the distinct hosts and paths, so their size has no bound. A URL's
score is the sum of the scores of its host and its path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.batches import small_enough, storing

BROADCAST_WORDS = 200_000
LONGEST_WORD = 24
_TOKENS = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z in lower case and the path of a URL; both are empty for null or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(rules: list[Rule], part: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits the columns ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        found = F.when(host & F.startswith("path", F.lit(rule.path)), F.lit(getattr(rule, part))).otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in the visible text of all pages."""
    text = F.lower(F.regexp_replace("html", "<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(f"[a-z]{{2,{LONGEST_WORD}}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def split_words(name: str, frequencies: dict[str, float], rarest: float | None = None) -> list[str]:
    """The most likely words that make up ``name``. Unknown letters cost more than any word; equals: the longest last word.

    ``rarest`` is the lowest log frequency of all words, if ``frequencies`` has only those that ``name`` can hold.
    """
    unknown = (min(frequencies.values(), default=0.0) if rarest is None else rarest) - 5
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + unknown, end - 1)]
        for start in range(max(0, end - LONGEST_WORD), end):
            if (found := frequencies.get(name[start:end])) is not None:
                options.append((best[start][0] + found, start))
        best.append(max(options, key=lambda x: (x[0], -x[1])))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``id, words`` for each of ``hosts`` (``id, name``), split by the full ``counts`` of words."""
    total, least = counts.agg(F.sum("n"), F.min("n")).first()
    rarest = float(np.log(least / total)) if total else 0.0

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, host in zip(batch["id"].to_pylist(), batch["name"].to_pylist(), strict=True):
                found = {run[i:j] for run in _LETTERS.findall(host) for i in range(len(run))
                         for j in range(i + 2, min(i + LONGEST_WORD, len(run)) + 1)}
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(found), pa.int64()), pa.array(sorted(found), pa.string())],
                                                 names=["id", "word"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for host, known in zip(batch["name"].to_pylist(), batch["known"].to_pylist(), strict=True):
                frequencies = {k["word"]: float(np.log(k["n"] / total)) for k in known or ()}
                words.append([f"host:{w}" for label in _TOKENS.findall(host) for w in split_words(label, frequencies, rarest)])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words, pa.list_(pa.string()))], names=["id", "words"])

    hosts = hosts.select("id", "name")
    known = hosts.mapInArrow(parts, "id long, word string").join(counts, "word").groupBy("id").agg(
        F.collect_list(F.struct("word", "n")).alias("known"))
    return hosts.join(known, "id", "left").mapInArrow(split, "id long, words array<string>")


def path_words(paths: DataFrame) -> DataFrame:
    """``id, words`` for each of ``paths`` (``id, name``); numbers count as one word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [["path:" + ("0" if t.isdigit() else t) for t in _TOKENS.findall(p.lower())] for p in batch["name"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words, pa.list_(pa.string()))], names=["id", "words"])

    return paths.select("id", "name").mapInArrow(run, "id long, words array<string>")


def word_weights(places: DataFrame, words: DataFrame) -> tuple[float, float, DataFrame]:
    """``(prior, unseen, weights)`` of the naive Bayes model: positive weights speak for blocking.

    ``places`` has each distinct host and path and how many URLs with it the rules allow (``a``) and block (``b``), and ``words``
    has their words by ``id``. Without examples of both verdicts the judge allows everything.
    """
    allowed, blocked = places.where("kind = 'host'").agg(F.sum("a"), F.sum("b")).first()
    known = places.where("a + b > 0").select("id", "a", "b").join(words, "id")
    counts = known.select(F.explode("words").alias("word"), "a", "b").groupBy("word").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    if not allowed or not blocked:
        return -1.0, 0.0, counts.select("word", F.lit(0.0).alias("weight")).limit(0)
    totals = counts.agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.count(F.lit(1)).alias("n")).first()
    unseen = float(np.log(((totals["a"] or 0) + totals["n"]) / ((totals["b"] or 0) + totals["n"]))) if totals["n"] else 0.0
    weight = F.log((F.col("b") + 1) / (F.col("a") + 1)) + unseen
    return float(np.log(blocked / allowed)), unseen, counts.select("word", weight.alias("weight"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for each row of ``pages`` (``page_id, url, html``).

    ``rule`` names the longest rule that fits, and ``verdict`` is its verdict; without one, ``rule`` is null and the verdict
    is ``block`` if the log odds in ``score`` are positive, else ``allow``. A null URL, or one without ``://``, has no words
    and is judged by the share of blocked pages alone.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(rules, "name")).withColumn("verdict", matching_rule(rules, "verdict"))
    store = storing(pages.sparkSession, "judged-urls")

    def distinct(kind: str) -> DataFrame:
        return urls.groupBy(F.col(kind).alias("name")).agg(
            F.count_if(F.col("verdict") == "allow").alias("a"), F.count_if(F.col("verdict") == "block").alias("b"),
        ).withColumn("kind", F.lit(kind))

    # Long names stay here; their words carry the id alone.
    places = store("places", distinct("host").unionByName(distinct("path")).withColumn("id", F.monotonically_increasing_id()))
    hosts = host_words(places.where("kind = 'host'"), store("counts", word_counts(pages)))
    found = store("words", hosts.unionByName(path_words(places.where("kind = 'path'"))))
    prior, unseen, weights = word_weights(places, found)
    weights = small_enough(store("weights", weights), BROADCAST_WORDS)
    words = found.select("id", F.explode_outer("words").alias("word")).join(weights, "word", "left")
    weight = F.coalesce("weight", F.when(F.col("word").isNotNull(), F.lit(unseen)))
    # Sums in a fixed order are the same in each run.
    scores = words.groupBy("id").agg(F.aggregate(
        F.array_sort(F.collect_list(weight)), F.lit(0.0), lambda total, x: total + x).alias("score"))
    scores = store("scores", places.select("id", "kind", "name").join(scores, "id").drop("id"))
    host_scores, path_scores = (scores.where(F.col("kind") == kind).select(F.col("name").alias(kind), F.col("score").alias(f"{kind}_score"))
                                for kind in ("host", "path"))
    judged = urls.join(small_enough(host_scores, BROADCAST_WORDS), "host").join(path_scores, "path")
    score = F.lit(prior) + F.col("host_score") + F.col("path_score")
    verdict = F.coalesce("verdict", F.when(score > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), score.alias("score"))
