"""Jobs over the stored tables ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.

Each job takes the session and the folder that holds the tables, applies one operator to a whole table with its usual
settings, and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import (
    byte_pairs,
    decontamination,
    embedding_join,
    jaccard_join,
    licenses,
    quality,
    sentencepiece_fst,
    token_counts,
    token_files,
    url_filter,
    warc,
)
from turnout.llm.batches import bound_batches, storing, tokenizer_file
from turnout.session import new_run_dir
from turnout.sources.tables import read_table

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [
    url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, root, name)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences found in each document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def sentencepiece_ids(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens`` of each document, with the text ``decoded`` from the ids."""
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    encoded = sentencepiece_fst.encode_documents(_table(spark, root, "documents").select("doc_id", "text"), path)
    return sentencepiece_fst.decode_documents(encoded.drop("text"), path)


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal vectors that have the same label."""
    return embedding_join.near_vectors(_table(spark, root, "embeddings"), storing(spark, "embedding-join"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in documents; documents without any have no row."""
    return decontamination.find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after all documents are added as one batch."""
    totals = token_counts.TokenTotals(spark, new_run_dir(spark, "token-totals"))
    counts = token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file(BYTE_LEVEL_TOKENIZER))
    totals.commit("documents", token_counts.inserted(counts))
    return totals.totals()


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document, by a model fitted on labels that aren't held out."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, root, "labels"))
    return quality.score_documents(documents, model, keep=["doc_id"]).select("doc_id", quality.held_out().alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_shingles, component_id``: groups of documents that share nine tenths of their word triples."""
    return jaccard_join.similar_documents(_table(spark, root, "documents"), storing(spark, "jaccard-join"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for each page's URL."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token id files and return each document's place, length and checksum read from them."""
    folder = new_run_dir(spark, "token-files")
    manifest = token_files.write_token_files(_table(spark, root, "documents"), folder, tokenizer_file(BYTE_LEVEL_TOKENIZER))
    return token_files.read_token_files(manifest, folder)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and return each record's size, digest and type read from them."""
    folder = new_run_dir(spark, "archives")
    return warc.read_archives(warc.write_archives(_table(spark, root, "pages"), folder), folder)


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of each document's token ids and of the text decoded from them."""
    path = tokenizer_file(BYTE_LEVEL_TOKENIZER)
    encoded = byte_pairs.encode_documents(_table(spark, root, "documents").select("doc_id", "text"), path, keep=["doc_id"])
    return byte_pairs.decode_documents(encoded, path).select(
        "doc_id", "n_tokens", F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
