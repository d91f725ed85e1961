"""Tokens, files, vectors and URLs: exact round trips and brute force. All rows are made up."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from turnout.llm import embedding_join, sentencepiece_fst, token_counts, token_files, url_filter, warc
from turnout.llm.batches import storing
from turnout.session import new_run_dir

TEXTS = ["", " ", "  Two  spaces\n\n\tand tabs ", "It's 12½ °C; naïve 世界 🙂", "▁low line", "x" * 5000, None, "the end ", "a\u3000b"]


def test_transducer_equals_the_library(table, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choice("aaabeelnoost  .'1é世\n") for _ in range(30)) for _ in range(300)]
    docs = table([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = sentencepiece_fst.decode_documents(sentencepiece_fst.encode_documents(docs, path), path).collect()
    for r in rows:
        assert r.token_ids == model.encode(r.text or ""), r.text
        assert r.decoded == (r.text or "").replace("▁", " "), r.text


def test_packed_blocks_are_exact():
    rng = np.random.default_rng(2)
    for n in (0, 1, 4096, 9000):
        ids = rng.integers(0, 300, n).astype("<u4")
        ids[rng.random(n) < 0.02] = 2**32 - 1
        blocks = token_files.pack(ids)
        assert np.array_equal(np.concatenate([*map(token_files.unpack, blocks), np.zeros(0, "<u4")]), ids)


def test_token_files_keep_every_document(spark, table, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    tokenizer, folder = Tokenizer.from_file(path), new_run_dir(spark, "test-files")
    quoted = "A made-up text that quotes <|endoftext|> twice:<|endoftext|>"
    docs = table([(50 - i, t) for i, t in enumerate([*TEXTS * 3, quoted])], "doc_id long, text string")
    manifest = token_files.write_token_files(docs, folder, path, file_tokens=2000)
    got = {r.doc_id: r for r in token_files.read_token_files(manifest, folder).collect()}
    start = 0
    for r in sorted(docs.collect()):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(got[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_totals_count_each_batch_once(spark, table, tokenizers):
    docs = table([(1, "a b", "s", "en"), (2, None, "s", None), (3, "c", "t", "en")], "doc_id long, text string, source string, lang string")
    counts = token_counts.count_tokens(docs, f"{tokenizers}/byte_bpe_50k.json").cache()
    totals = token_counts.TokenTotals(spark, new_run_dir(spark, "test-totals"))
    assert totals.totals().count() == 0
    assert totals.commit("one", token_counts.inserted(counts)) and not totals.commit("one", token_counts.inserted(counts))
    assert {(r.source, r.lang, r.documents, r.tokens) for r in totals.totals().collect()} == {
        ("s", "en", 1, 2), ("s", None, 1, 0), ("t", "en", 1, 1)}
    longer = counts.where("doc_id = 1").selectExpr("doc_id", "source", "lang", "tokenizer", "n_tokens + 5 AS n_tokens")
    totals.commit("two", token_counts.revised(counts.where("doc_id = 1"), longer))
    totals.commit("three", token_counts.deleted(counts.where("doc_id = 3")))
    assert {(r.source, r.lang, r.documents, r.tokens) for r in totals.totals().collect()} == {("s", "en", 1, 7), ("s", None, 1, 0)}


def test_stopped_commits_can_be_run_again(spark, table, monkeypatch):
    counts = table([("s", "en", "t", 1, 5)], "source string, lang string, tokenizer string, documents long, tokens long")
    totals = token_counts.TokenTotals(spark, new_run_dir(spark, "test-stopped-totals"))

    class Stopped:
        """Shared storage whose job is stopped as it makes the marker."""

        def __init__(self, files):
            self.files = files

        def __getattr__(self, name):
            return (lambda *_: 1 / 0) if name == "create" else getattr(self.files, name)

    with monkeypatch.context() as stop:
        stop.setattr(totals, "_files", Stopped(totals._files))
        with pytest.raises(ZeroDivisionError):
            totals.commit("one", counts)
    assert totals.totals().count() == 0
    assert totals.commit("one", counts) and not totals.commit("one", counts)
    # Another run that started before the first had committed, and commits the same batch after it.
    counts.write.parquet(f"{totals.folder}/changes/one.zzz")
    totals._files.create(totals._path(f"{totals.folder}/commits/one.zzz"), False).close()
    assert [r.tokens for r in totals.totals().collect()] == [5]


def test_archives_hold_every_page(spark, table):
    pages = [(i, f"http://a.example/{i}", f"<p>é{i % 4}</p>") for i in range(20)] + [(30, None, None), (31, "x", ""), (3, "again", "<p>é3</p>")]
    df, folder = table(pages, "page_id long, url string, html string"), new_run_dir(spark, "test-archives")
    manifest = warc.write_archives(df, folder, file_bytes=900)
    got = sorted(tuple(r)[:5] for r in warc.read_archives(manifest, folder).collect())
    first, want = {}, []
    for page_id, _, html in sorted(pages, key=lambda p: (p[0], p[2] or "")):
        payload = (html or "").encode()
        kind = ("revisit", first[payload]) if payload in first else ("response", None)
        first.setdefault(payload, page_id)
        want.append((page_id, len(payload), warc.payload_digest(payload), *kind))
    assert [g[:4] for g in got] == [w[:4] for w in sorted(want, key=lambda w: w[:4])]
    assert sorted(map(str, got)) == sorted(map(str, want)) and manifest.count() > 1


def test_near_vectors_equal_brute_force(spark, table):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + rng.normal(size=8) * 0.15).tolist(), [0, 1, None][i % 7 % 3]) for i in range(150)]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] * 8, 0), (203, [None] + [1.0] * 7, 0)]
    df = table(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = {i: {j for j, _, m in rows if i != j and label is not None and label == m and unit[i] @ unit[j] >= 0.93}
             for i, _, label in rows} | {i: set() for i, _, _ in odd}
    for cell, block in ((16_384, 4_096), (10, 7)):
        got = {r.vec_id: r for r in embedding_join.near_vectors(df, storing(spark, "test"), cell=cell, block=block).collect()}
        for i in links:
            seen, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - seen
                seen |= new
                todo.extend(new)
            assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links[i]), min(seen), i == min(seen))


def test_urls_follow_rules_then_words(table):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("a.net", "/en/", "allow")]
    urls = ["HTTP://Sub.A.net/en/x?y", "http://b.net/en/", "http://b.net", "no scheme", None, "x://o.org/p#f://q/"]
    pages = table([(i, u, "<p>sub way subway</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("sub.a.net", "/en/x", "a.net/en/", "allow") and got[1] == ("b.net", "/en/", "net/", "block")
    assert got[2][:3] == ("b.net", "", None) and got[3][:3] == got[4][:3] == ("", "", None) and got[5][:2] == ("o.org", "/p")
    assert {v[3] for v in got.values()} <= {"allow", "block"}
    assert url_filter.split_words("redcar", {"red": -1.0, "car": -1.0, "redc": -3.0}) == ["red", "car"]


def test_hosts_are_split_with_every_word(table):
    letters = "abcdefghijklmnopqrstuvwxyz"
    common = " ".join(a + b + c + d for a in letters for b in letters for c in letters for d in "bcdf")  # 70,304 made-up words
    pages = table([(1, f"<p>{common}</p> {common} redcar pet")], "page_id long, html string")
    hosts = table([(1, "redcarpet.org"), (2, ""), (3, "7.x")], "id long, name string")
    got = {r.id: r.words for r in url_filter.host_words(hosts, url_filter.word_counts(pages)).collect()}
    assert got[1][:2] == ["host:redcar", "host:pet"] and got[2] == [] and got[3] == ["host:7", "host:x"]


def test_rare_url_words_count(table):
    frequent = "/".join(f"w{i}" for i in range(200_001))  # a made-up path with more words than a small model would hold
    urls = [f"http://a.net/{frequent}/{frequent}/seldom", "http://a.com/x", "http://b.org/seldom", "http://b.org/never"]
    pages = table([(i, u, "<p>words</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("com", "/", "allow")]
    scores = {r.page_id: r.score for r in url_filter.judge_urls(pages, rules).collect()}
    assert np.isclose(scores[2] - scores[3], np.log(2))


def test_malformed_vectors_affect_only_themselves(spark, table):
    rows = [(i, [0.0] * 4, 0) for i in range(60)] + [(100 + i, [1.0] * (2 + i % 2), 0) for i in range(8)] + [(200, [], 0)]
    df = table(rows, "vec_id long, embedding array<double>, label int")
    for cell in (16_384, 3):
        got = {r.vec_id: r for r in embedding_join.near_vectors(df, storing(spark, "test"), cell=cell).collect()}
        assert all((got[100 + i].n_links, got[100 + i].component_id) == (3, 100 + i % 2) for i in range(8))
        assert all(got[i].n_links == 0 for i in (*range(60), 200))
