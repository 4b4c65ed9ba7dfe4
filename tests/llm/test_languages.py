"""Language identification: the sums are right, texts nobody has seen are named, odd texts are defined."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from habitlake.llm.languages import LanguageModel, Pieces, document_languages, learn_languages, predict_languages, vocabulary

COLUMNS = "doc_id long, text string, lang string, word string, n int"


def every_cut(word: bytes, chances: dict[bytes, float]) -> float:
    """The summed probability of all cuts of ``word``, one by one."""
    return 1.0 if not word else sum(p * every_cut(word[len(piece):], chances) for piece, p in chances.items() if word.startswith(piece))


def test_word_scores_sum_over_all_cuts():
    chances = {b"a": 0.1, b"b": 0.2, b"ab": 0.3, b"ba": 0.05, b"aba": 0.15, b"\xc3": 0.01, b"\xa9": 0.02}
    pieces = Pieces.of(list(chances))
    probabilities = np.zeros((len(chances) + 1, 1))
    for piece, p in chances.items():
        probabilities[pieces.spans(np.frombuffer(piece, np.uint8)[None])[0, len(piece)][0]] = p
    words = ["a", "abab", "babaab", "é", "abababab" * 4]
    scores = LanguageModel(pieces, ["x"], probabilities).word_scores(pa.array(words))
    assert np.allclose(np.exp(scores[:, 0]), [every_cut(w.encode(), chances) for w in words])


def test_documents_held_out_are_named(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] and right[2] <= 1


def test_odd_texts(spark):
    pieces = vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = [(1, "the house and the garden with the dog", "en", "", 0), (2, "das Haus und der Garten mit dem Hund", "de", "", 0), (3, None, "xx", "", 0),
             (4, "no language", None, "", 0), (5, "", "fr", "", 0)]
    model = learn_languages(spark.createDataFrame(known, COLUMNS), pieces)
    assert model.languages == ["de", "en"]
    texts = ["THE DOG and THE garden", "Der Hund und das Haus", None, "", " 12 ½ _ ²! \n", "и" * 100_000, "the " * 200_000, "the", "the"]
    docs = spark.createDataFrame([(i % 8, t, "de", None, None) for i, t in enumerate(texts)], COLUMNS)
    got = sorted(predict_languages(docs, model).collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in got if r.doc_id not in (0, 5)] == ["de", "und", "und", "und", "en", "en"]
    assert [r.lang_pred for r in got if r.doc_id == 0] == ["en", "en"] and all(r.score == 0 for r in got if r.lang_pred == "und")
    assert all(0 <= r.score <= 1 and math.isfinite(r.score) for r in got)


def test_nothing_to_learn_from(spark):
    pieces = Pieces.of([bytes([b]) for b in range(256)])
    empty = spark.createDataFrame([], COLUMNS)
    model = learn_languages(empty, pieces)
    assert predict_languages(empty, model).collect() == []
    assert [tuple(r) for r in predict_languages(spark.createDataFrame([(1, "text", "en", "", 0)], COLUMNS), model).collect()] == [(1, "und", 0.0)]
