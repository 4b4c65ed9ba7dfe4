"""Encoding by pieces equals encoding whole texts; files and sequences give every id back."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from habitlake.llm import token_files
from habitlake.llm.packing import pack, packed_pieces
from habitlake.llm.storage import stored
from habitlake.llm.token_files import token_file_digests
from habitlake.llm.tokenizing import PieceEncoder

FILES = {True: "byte_bpe_50k.json", False: "word_bpe_49k.json"}
ODD_TEXTS = ["", " ", "  two  leading", "a\nb", "a \n b", "a\n  b\t\tc ", "don't we'll 12 345", "über Straße İstanbul ΣΑΣ",
             "x y  z\u0085w", "nul\x00 in text  twice", "<|endoftext|> spelled out", "a<|endoftext|>b  <|endoftext|>\n<|startoftext|> <|endoftext|>", "é ́x", "end  ", "\n\n\n",
             "long " * 3000, None]


def path(keeps_space: bool) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILES[keeps_space])


def whole(keeps_space: bool):
    tokenizer = Tokenizer.from_file(path(keeps_space))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


ENCODERS = {k: (PieceEncoder(path(k), k, max_bytes=2000), whole(k)) for k in FILES}


def check(keeps_space: bool, texts: list[str | None]) -> None:
    encoder, expected = ENCODERS[keeps_space]
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [expected(t) for t in texts]


@pytest.mark.parametrize("keeps_space", [True, False])
def test_odd_texts(keeps_space):
    check(keeps_space, ODD_TEXTS)


@pytest.mark.parametrize("keeps_space", [True, False])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab.,'s1é \n\t\x00 　\x85\x1c"), max_size=12), min_size=1, max_size=5))
def test_random_texts(keeps_space, texts):
    check(keeps_space, texts)


def docs_frame(spark):
    """Made-up documents: odd texts, a hot source, a missing source and repeated rows."""
    rows = [(i, t, "hot" if i % 3 else None, 7) for i, t in enumerate(ODD_TEXTS * 4)] + [(3, "twice", "x", 7)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, source string, part int").repartition(3), rows


def test_special_tokens_can_be_plain_text():
    text = "<|endoftext|> spelled out"
    ids, _ = PieceEncoder(path(True), True, plain_specials=True).encode(pa.array([text]))
    assert len(ids) > len(whole(True)(text)) and 50256 not in ids


@pytest.mark.parametrize("file_ids", [token_files.FILE_IDS, 100])
def test_files_give_every_id_back(spark, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    monkeypatch.setattr(token_files, "stored", lambda df, job: manifests.append(stored(df, job)) or manifests[-1])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5 if file_ids == 100 else 10_000)
    manifests: list = []
    docs, rows = docs_frame(spark)
    encode = whole(True)
    got = token_file_digests(docs, path(True), end_id=2).collect()
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == sorted(expected)
    assert (manifests[0].select("file").distinct().count() > 3) == (file_ids == 100)


def test_pieces_give_every_document_back(spark):
    docs, rows = docs_frame(spark)
    encode = whole(False)
    pieces = pack(docs, path(False), end_id=1, sequence_tokens=64, window_sequences=2).collect()
    by_doc: dict = {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
    for doc_id, text, *_ in rows:
        ids = [*encode(text), 1]
        if doc_id != 3:  # repeated
            mine = sorted(by_doc[doc_id], key=lambda p: p.start)
            assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == ids
            assert {p.doc_tokens for p in mine} == {len(ids)}
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + len(p.ids) // 4
    assert sorted(filled) == list(range(len(filled)))
    assert [n for s, n in sorted(filled.items())][:-1] == [64] * (len(filled) - 1)


def test_given_weights_replace_the_natural_shares(spark):
    """Made-up sources of equal size, one wanted three times as much as the other."""
    docs = spark.createDataFrame([(i, "the of and to " * 10, "ab"[i % 2]) for i in range(4000)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0)], "source string, weight double")
    pieces = pack(docs, path(False), 1, sequence_tokens=64, window_sequences=50, weights=weights).join(docs.drop("text"), "doc_id").collect()
    early = [(p.source, len(p.ids)) for p in pieces if p.sequence_id < 1000]
    assert abs(sum(n for s, n in early if s == "a") / sum(n for _, n in early) - 0.75) < 0.02


def test_windows_hold_the_target_mixture(spark):
    """Made-up sources of three sizes; each window of 64 sequences is close to their shares."""
    rows = [(i, "the of and to " * 40, "abbcccc"[i % 7]) for i in range(3500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = packed_pieces(docs, os.environ["TOKENIZER_DIR"]).join(docs.drop("text"), "doc_id").collect()
    windows: dict = {}
    for p in pieces:
        key = (p.sequence_id // 64, p.source)
        windows[key] = windows.get(key, 0) + p.length
    for window in range(max(w for w, _ in windows)):
        assert abs(windows[window, "c"] / (64 * 2048) - 4 / 7) < 0.01
        assert abs(windows[window, "a"] / (64 * 2048) - 1 / 7) < 0.01


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packed_pieces(empty, os.environ["TOKENIZER_DIR"]).collect() == []
    assert token_file_digests(empty, path(True), 2).collect() == []


@pytest.mark.parametrize("keeps_space", [True, False])
def test_words_share_calls_of_the_tokenizer(keeps_space):
    """Made-up words; one that holds a special token is still encoded like any other text."""
    encoder, expected, given = PieceEncoder(path(keeps_space), keeps_space), whole(keeps_space), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder.tokenizer = encoder.tokenizer, Counting()
    texts = [" ".join(f"word{i * 50 + k}" for k in range(50)) for i in range(100)] + ["a<|endoftext|>b"]
    ids, starts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [expected(t) for t in texts]
    assert len(given) < 500
