"""Naming the language of a text by the pieces its words may be made of.

The pieces are those of a fixed public vocabulary. Every language has a probability for each
piece, and the probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over its bytes adds up. A text has the language under which its words are most
probable together. The probabilities are learned from texts whose language is known: each
turn cuts all words in all ways, weighs the ways by the probabilities so far, and counts the
pieces by these weights.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlake.llm.storage import stored
from habitlake.llm.tokenizing import slices
from habitlake.sources.tables import read_table

LONGEST = 16   # bytes of a piece
STRETCH = 32   # bytes of a word that are summed over at once
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def _span_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the first 0, 1, ... bytes of each row; see ``_span_hash``."""
    hashes = [np.zeros(len(codes), np.uint64)]
    for column in codes.T:
        hashes.append(hashes[-1] * BASE + column.astype(np.uint64) + np.uint64(1))
    return hashes


POWERS = [np.uint64(pow(int(BASE), k, 1 << 64)) for k in range(STRETCH + 1)]


def _span_hash(hashes: list[np.ndarray], start: int, end: int) -> np.ndarray:
    return hashes[end] - hashes[start] * POWERS[end - start]


def rows_by_length(values: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of texts in stretches of equal length: which text each is of, and a row for each."""
    values = pa.concat_arrays([values.cast(pa.large_binary())])
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data, sizes = np.frombuffer(values.buffers()[2] or b"", np.uint8), np.diff(offsets)
    parts = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), parts)
    begin = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * STRETCH
    length = np.minimum(sizes[text] - begin, STRETCH)
    for n in np.unique(length):
        at = np.flatnonzero(length == n)
        for some in np.array_split(at, -(-len(at) // 50_000)):
            yield text[some], data[(offsets[text[some]] + begin[some])[:, None] + np.arange(n)]


@dataclass(frozen=True)
class Pieces:
    """A vocabulary of byte strings, found by their hashes."""

    hashes: np.ndarray

    @staticmethod
    def of(pieces: list[bytes]) -> Pieces:
        kept = pa.array([p for p in pieces if 0 < len(p) <= LONGEST], pa.large_binary())
        return Pieces(np.unique(np.concatenate([_span_hashes(rows)[-1] for _, rows in rows_by_length(kept)])))

    def spans(self, rows: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For each start and end the number of the piece there in every row; the vocabulary's size where there is none."""
        hashes, found = _span_hashes(rows), {}
        for end in range(1, rows.shape[1] + 1):
            for start in range(max(0, end - LONGEST), end):
                span = _span_hash(hashes, start, end)
                at = np.minimum(np.searchsorted(self.hashes, span), len(self.hashes) - 1)
                known = self.hashes[at] == span
                if known.any():
                    found[start, end] = np.where(known, at, len(self.hashes))
        return found


def vocabulary(path: str) -> Pieces:
    """The pieces of a file of base64 tokens and their ranks; it must hold every single byte."""
    with open(path, "rb") as file:
        return Pieces.of([base64.b64decode(line.split()[0]) for line in file if line.strip()])


def summed(spans: dict[tuple[int, int], np.ndarray], size: int, weight: Callable[[np.ndarray], np.ndarray], backward: bool = False) -> list:
    """The summed probability of all ways to cut each row up to every place, or from there on if ``backward``."""
    totals: list = [0.0] * (size + 1)
    totals[size if backward else 0] = 1.0
    for start, end in sorted(spans, key=lambda s: (-s[0], s[1]) if backward else (s[1], s[0])):
        here, there = (start, end) if backward else (end, start)
        totals[here] = totals[here] + totals[there] * weight(spans[start, end])
    return totals


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, one column per language; the last row is for spans that are no piece."""

    pieces: Pieces
    languages: list[str]
    probabilities: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """The logarithm of each word's probability in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        for word, rows in rows_by_length(words):
            total = summed(self.pieces.spans(rows), rows.shape[1], lambda ids: self.probabilities[ids])[-1]
            np.add.at(scores, word, np.log(np.maximum(total, np.finfo(float).tiny)))
        return scores


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All runs of letters in lower case, each with a blank before it, and where those of each text begin (one more than texts)."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    runs = pc.split_pattern_regex(lower, r"\PL+")
    full = pc.not_equal(runs.flatten(), "")
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(runs).to_numpy(zero_copy_only=False))])
    words = runs.flatten().filter(full).dictionary_encode()
    blank = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), words.dictionary, pa.scalar("", pa.large_string()))
    return pa.DictionaryArray.from_arrays(words.indices, blank), before[ends]


def language_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``: how often each word occurs in the texts of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                words, starts = words_of(batch["text"])
                langs = batch["lang"].dictionary_encode()
                lang = np.repeat(langs.indices.to_numpy(), np.diff(starts)).astype(np.int64)
                pair, n = np.unique(lang * len(words.dictionary) + words.indices.to_numpy(), return_counts=True)
                lang, word = np.divmod(pair, max(1, len(words.dictionary)))
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)).cast(pa.string()), words.dictionary.take(pa.array(word)).cast(pa.string()),
                                                  pa.array(n.astype(np.int64))], ["lang", "word", "n"])

    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    return known.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _piece_counts(model: LanguageModel) -> Callable:
    """Expected numbers of each piece in each language, one sum per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.languages)
        expected = np.zeros(model.probabilities.size)
        flat = model.probabilities.ravel()
        for batch in batches:
            lang = pc.index_in(batch["lang"], value_set=pa.array(model.languages)).to_numpy()
            n = batch["n"].to_numpy()
            for word, rows in rows_by_length(batch["word"]):
                own, spans = lang[word], model.pieces.spans(rows)
                weight = lambda ids: flat[ids * width + own]
                before, after = (summed(spans, rows.shape[1], weight, backward) for backward in (False, True))
                share = n[word] / np.maximum(before[-1], np.finfo(float).tiny)
                for (start, end), ids in spans.items():
                    expected += np.bincount(ids * width + own, before[start] * weight(ids) * after[end] * share, len(expected))
        at = np.flatnonzero(expected)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(expected[at])], ["at", "n"])

    return count


def learn_languages(docs: DataFrame, pieces: Pieces, turns: int = 2, spare: float = 0.1) -> LanguageModel:
    """Learn the piece probabilities of every ``lang`` from the ``text`` of all rows that have both.

    Every piece is counted ``spare`` times more than seen, so that none is impossible. What comes
    to the driver are the languages and one number per piece and language.
    """
    words = stored(language_words(docs), "language-words")
    languages = sorted(r[0] for r in words.select("lang").distinct().collect())
    size = len(pieces.hashes)
    model = LanguageModel(pieces, languages, np.vstack([np.full((size, len(languages)), 1 / size), np.zeros((1, len(languages)))]))
    for _ in range(turns if languages else 0):
        counts = words.mapInArrow(_piece_counts(model), "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        expected = np.zeros(model.probabilities.size)
        expected[counts["at"]] = counts["n"]
        seen = expected.reshape(model.probabilities.shape)[:-1] + spare
        model = LanguageModel(pieces, languages, np.vstack([seen / seen.sum(axis=0), np.zeros((1, len(languages)))]))
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, from its ``text`` alone.

    ``score`` is the probability of the language among those of the model. A NULL text, one
    without letters, and every text if the model has no language, are ``und`` with score 0.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for whole in batches:
            for batch in slices(whole, "text"):
                words, starts = words_of(batch["text"])
                scores = model.word_scores(words.dictionary)
                sums = np.zeros((len(batch), len(model.languages) + 1))
                for k in range(len(model.languages)):
                    running = np.concatenate([[0.0], np.cumsum(scores[words.indices.to_numpy(), k])])
                    sums[:, k] = running[starts[1:]] - running[starts[:-1]]
                sums[:, -1] = np.where(np.diff(starts) > 0, -np.inf, np.inf) if model.languages else np.inf
                best = sums.argmax(axis=1)
                unknown = best == len(model.languages)
                sums[unknown] = 0
                share = np.exp(sums - sums.max(axis=1, keepdims=True))
                score = np.where(unknown, 0, 1 / share.sum(axis=1))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is ``held_out`` to judge the result."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out), vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
