"""Finding personal data: known forms by pattern, others by the words around them.

The forms that patterns recognise are seeds. The words before a seed are a context; the
same context often stands before identifiers no pattern knows. Contexts and identifiers
form a graph that Spark scores in turns: a context is as good as what it introduces, a
rare word as good as the best context before it. Words believed in one turn bring in
new contexts in the next. Good contexts name what they introduce after the kind of their seeds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from habitlake.llm.spans import SPAN, listing, of_kind
from habitlake.llm.storage import stored
from habitlake.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails fails from each of its digits, so only its first is tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
# What separates words, and what a word may end with without it being part of it.
SEPARATORS = bytes(b in b"\t\n\x0b\x0c\r ,;()\"'<>[]{}" for b in range(256))
STOPS = np.isin(np.arange(256), list(b".!?"))
MARKS = np.isin(np.arange(256), list(b":=#"))
OTHERS = bytes(b not in b"abcdefghijklmnopqrstuvwxyz-" and b < 128 for b in range(256))  # no letters
CODES, PLACES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), dtype=np.uint64) | np.uint64(1)
HASHES = np.outer(PLACES, CODES).ravel()  # of each byte at each place of a word, place by place
# The rest of an identifier from its first word on: more groups of digits may follow.
IDENTIFIER = re.compile(r"(?:[^\s,;()\"'<>\[\]{}]*[0-9][^\s,;()\"'<>\[\]{}]*(?:[ -][0-9]+)*|[^\s,;()\"'<>\[\]{}]+)(?<![.:!?])")
FILTER_BITS = 1 << 22
BLANK, CHUNK = re.compile(r"\s"), 1 << 20
REACH = 60  # bytes from a word back to the last that can be its context
PAIR = "context long, item long"
LEARNED = f"array<struct<{PAIR}, kind string>>"


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with what may stand before it and a dotted name after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the e-mail addresses, IP addresses, card and phone numbers in ``text``."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    if DIGIT.search(text):
        spans += [(m.start(), m.end(), "ip") for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), m.end(), "card"))
        if "+" in text:
            spans += [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


@dataclass(frozen=True)
class Words:
    """The words of some texts: where they lie, their hashes, and the context before each.

    A context is a word of letters right before a place and the last such word before that,
    no more than 60 bytes away. ``context`` is 0 where there is none.
    """

    data: bytes
    texts: np.ndarray
    text: np.ndarray
    start: np.ndarray
    item: np.ndarray
    context: np.ndarray


def _lower(text: str) -> str:
    """Lower case with every character in its place; only one capital becomes two characters."""
    return text.replace("İ", "I").lower()


def words_of(texts: list[str]) -> Words:
    """Split and hash all words of ``texts`` at once."""
    encoded = [_lower(t).encode() for t in texts]
    data = b" " + b" ".join(encoded) + b" "
    begins = np.cumsum([1, *(len(e) + 1 for e in encoded)])[:-1]
    codes = np.frombuffer(data, np.uint8)
    apart = np.frombuffer(data.translate(SEPARATORS), np.uint8)
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    start, end = edges[::2], edges[1::2].copy()
    for _ in range(3):
        end -= STOPS[codes[end - 1]] & (end > start)
    start, end = start[end > start], end[end > start]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(data, begins, none, none, none, none)
    # A word's hash is the difference of two running totals. Places count modulo 256.
    place = np.arange(len(codes)).astype(np.uint8) - np.repeat(np.append(0, start).astype(np.uint8), np.diff(start, prepend=0, append=len(codes)))
    totals = np.cumsum(HASHES[place * np.uint16(256) + codes])
    item = totals[end - 1] - totals[start - 1]
    text = np.searchsorted(begins, start, "right") - 1
    others = np.cumsum(np.frombuffer(data.translate(OTHERS), np.uint8), dtype=np.int64)
    plain = others[end - 1 - MARKS[codes[end - 1]]] == others[start - 1]
    last = np.maximum.accumulate(np.where(plain, np.arange(len(start)), -1))
    # Where the word before is the first part of a context, and the last such word before that.
    at = np.flatnonzero(plain[:-1] & (text[1:] == text[:-1]) & (np.diff(start) <= REACH)) + 1
    two = np.where(at > 1, last[at - 2], -1)
    near = (two >= 0) & (text[two] == text[at]) & (start[at] - start[two] <= REACH)
    context = np.zeros(len(start), np.uint64)
    context[at] = item[at - 1] * PLACES[0] + np.where(near, item[two] * PLACES[1], np.uint64(0))
    return Words(data, begins, text, start, item.view(np.int64), context.view(np.int64))


def _stretches(text: str) -> Iterator[tuple[int, int, int]]:
    """A text in stretches of about a million characters: begin, end, and where the words begin that count.

    Stretches end at white space. What may be context of the next one's first words is read again.
    """
    start = 0
    while start < len(text):
        blank = BLANK.search(text, start + CHUNK)
        end = blank.end() if blank else len(text)
        yield max(0, start - REACH - 4), end, start
        start = end


def _read(texts: list[str]) -> Iterator[tuple[Words, list[tuple[int, int]]]]:
    """All words of ``texts``, about a million characters at a time, with the number and begin of each stretch read."""
    parts: list[tuple[int, int, str, str]] = []
    size = 0
    for i, text in enumerate(texts):
        for begin, end, first in _stretches(text):
            parts.append((i, begin, text[begin:end], text[begin:first]))
            size += end - begin
            if size >= CHUNK:
                yield _counting(parts)
                parts, size = [], 0
    if parts:
        yield _counting(parts)


def _counting(parts: list[tuple[int, int, str, str]]) -> tuple[Words, list[tuple[int, int]]]:
    words = words_of([text for _, _, text, _ in parts])
    places = [(i, begin) for i, begin, *_ in parts]
    if not any(repeated for *_, repeated in parts):
        return words, places
    again = np.array([len(_lower(repeated).encode()) for *_, repeated in parts])
    counts = words.start - words.texts[words.text] >= again[words.text]
    return replace(words, **{name: getattr(words, name)[counts] for name in ("text", "start", "item", "context")}), places


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each remainder of the column ``h``: its size is fixed, and what it lets through by chance is joined away."""
    bit = F.pmod("h", F.lit(FILTER_BITS))
    rows = (hashes.select(F.shiftright(bit, 3).cast("int").alias("byte"), F.expr(f"shiftleft(1, int(pmod(h, {FILTER_BITS}) % 8))").alias("bits"))
            .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & (FILTER_BITS - 1)
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _seeds(kinds: list[str]) -> Callable:
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The context, first word and kind of every known form that starts a word."""
        for batch in batches:
            rows: list[tuple[int, int, str]] = []
            found = [(t, s) for v in batch["text"] if (t := v.as_py()) and (s := [x for x in known_spans(t) if x[2] in kinds])]
            for words, parts in _read([t for t, _ in found]):
                for part, (i, begin) in enumerate(parts):
                    text, spans = found[i]
                    end = int(words.texts[part + 1]) if part + 1 < len(parts) else len(words.data)
                    for a, _, kind in spans:
                        at = words.texts[part] + len(_lower(text[begin:a]).encode()) if a >= begin else end
                        j = np.searchsorted(words.start, at)
                        if at < end and j < len(words.start) and words.start[j] == at and words.context[j]:
                            rows.append((words.context[j], words.item[j], kind))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
                                             ["context", "item", "kind"])

    return seeds


def _occurrences(docs: DataFrame, by: str, keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A function that counts each value of ``keys`` (``context``, ``item``) where the column ``by`` has a value in a given table.

    Counts are kept from call to call: the texts are read only for values that no table before had.
    """
    known = docs.select(*(F.lit(0).cast("long").alias(k) for k in [*keys, "n"])).limit(0)

    def count(new: DataFrame, bits: np.ndarray) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [pa.table({k: pa.array([], pa.int64()) for k in keys})]
                for words, _ in _read([t for v in batch["text"] if (t := v.as_py())]):
                    at = np.flatnonzero(_passes(bits, getattr(words, by)))
                    found.append(pa.table({k: getattr(words, k)[at] for k in keys}))
                yield from pa.concat_tables(found).group_by(keys).aggregate([([], "count_all")]).select([*keys, "count_all"]).rename_columns([*keys, "n"]).to_batches()

        columns = ", ".join(f"{k} long" for k in keys)
        return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(find, f"{columns}, n long")
                .groupBy(*keys).agg(F.sum("n").alias("n")).join(new, by).select(*keys, "n"))

    def occurrences(wanted: DataFrame) -> DataFrame:
        nonlocal known
        values = wanted.select(by).distinct()
        new = values.join(known, by, "left_anti")
        bits = _filter(new.select(F.col(by).alias("h")))
        if bits.any():
            known = known.unionByName(stored(count(new, bits), "personal-data-occurrences"))
        return known.join(values, by)

    return occurrences


def _strongest(evidence: DataFrame) -> DataFrame:
    """The weight of what each context introduces, and the kind that most of it has."""
    return (evidence.groupBy("context", "kind").agg(F.sum("weight").alias("weight")).groupBy("context")
            .agg(F.sum("weight").alias("weight"), F.max(F.struct("weight", "kind"))["kind"].alias("kind")))


def learn_contexts(docs: DataFrame, min_score: float = 0.6, min_share: float = 0.25, seeds: list[str] = KINDS) -> DataFrame:
    """Every ``context`` and ``item`` (hashes, see ``words_of``) that stand for personal data, with its ``kind``.

    The known forms of the kinds in ``seeds`` are the beginning. A context scores the share of
    all its occurrences that introduce personal data, counting one more that does not, so that
    a single sighting proves nothing. A word is believed as much as the best context before it
    if ``min_share`` of all its occurrences follow good contexts; common words stand elsewhere
    too. What is believed counts for the contexts before it in the next turn, until a turn
    finds nothing new.
    """
    first = stored(docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_seeds(seeds), f"{PAIR}, kind string")
                   .groupBy("context", "item", "kind").agg(F.count(F.lit(1)).cast("double").alias("weight")), "personal-data-seeds")
    known = first.groupBy("context", "item").agg(F.sum("weight").alias("known"))
    introduced = first.select("context", "item", "kind").limit(0)
    evidence, found = first, 0
    of_contexts, after_contexts = _occurrences(docs, "context", ["context"]), _occurrences(docs, "context", ["context", "item"])
    of_words, before_words = _occurrences(docs, "item", ["item"]), _occurrences(docs, "item", ["context", "item"])
    while True:
        # A context with less weight misses the score even if it introduces nothing else.
        possible = stored(_strongest(evidence).where(F.col("weight") >= min_score / (1 - min_score)), "personal-data-contexts")
        score = F.least(F.lit(1.0), F.col("weight") / (F.col("n") + 1))
        good = stored(possible.join(of_contexts(possible), "context")
                      .select("context", "kind", score.alias("score")).where(F.col("score") >= min_score), "personal-data-good-contexts")
        # Words that are known forms wherever the context introduces them need no learning.
        led = stored(after_contexts(good).join(known, ["context", "item"], "left").join(good, "context")
                     .withColumn("new", F.col("n") > F.coalesce("known", F.lit(0.0))), "personal-data-candidates")
        words = stored(led.groupBy("item").agg(F.sum("n").alias("led"), F.max(F.struct("score", "kind")).alias("best"), F.max("new").alias("new"))
                       .where("new"), "personal-data-words")
        beliefs = stored(words.join(of_words(words), "item").where(F.col("led") >= min_share * F.col("n"))
                         .select("item", "best.kind", F.col("best.score").alias("belief")), "personal-data-beliefs")
        now = stored(led.where("new").join(beliefs.select("item"), "item").select("context", "item", "kind"), "personal-data-introduced")
        if (count := now.count()) <= found:
            return introduced
        introduced, found = now, count
        believed = (before_words(beliefs).join(beliefs, "item")
                    .select("context", "item", "kind", (F.col("n") * F.col("belief")).alias("weight")))
        evidence = stored(first.unionByName(believed).groupBy("context", "item", "kind").agg(F.max("weight").alias("weight")), "personal-data-evidence")


def _with_learned(docs: DataFrame, introduced: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType | str) -> DataFrame:
    """``work`` on all of ``docs`` with ``__learned``: the rows of ``introduced`` that occur in the text, or NULL.

    Only texts in which a pair may occur move to meet the pairs. All others are worked on where they
    lie, by the Python process that looked for pairs: no task needs the memory of two.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(work, batches)

    unlearned = docs.withColumn("__learned", F.lit(None).cast(LEARNED))
    if introduced.isEmpty():
        return unlearned.mapInArrow(each, schema)
    bits = _filter(introduced.select(F.col("context").bitwiseXOR(F.col("item")).alias("h")))
    pairs = pa.list_(pa.struct([("context", pa.int64()), ("item", pa.int64())]))

    def hits(batch: pa.RecordBatch) -> pa.Array:
        found: list[set[tuple[int, int]]] = [set() for _ in range(batch.num_rows)]
        for words, parts in _read([t.as_py() or "" for t in batch["text"]]):
            for i in np.flatnonzero(_passes(bits, words.context ^ words.item)):
                found[parts[words.text[i]][0]].add((int(words.context[i]), int(words.item[i])))
        return pa.array([[{"context": c, "item": i} for c, i in f] if f else None for f in found], pairs)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hits(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "__hits"]).filter(found.is_valid())

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield work(batch.filter(hits(batch).is_null()))

    marked = StructType([*docs.schema.fields, StructField("__hits", ArrayType(StructType.fromDDL(PAIR)))])
    moved = stored(docs.mapInArrow(move, marked).withColumn("__key", F.xxhash64("text")), "personal-data-texts")
    learned = (moved.select("__key", F.inline("__hits")).distinct().join(introduced, ["context", "item"])
               .groupBy("__key").agg(F.collect_list(F.struct("context", "item", "kind")).alias("__learned")))
    met = moved.join(learned, "__key", "left").select(*docs.columns, "__learned")
    return unlearned.mapInArrow(settle, schema).unionByName(met.mapInArrow(each, schema))


def _introduced(text: str, spans: list[tuple[int, int, str]], learned: list[dict]) -> Iterator[tuple[int, int, str]]:
    """Identifiers outside the known ``spans`` that a learned context introduces."""
    kinds = {(p["context"], p["item"]): p["kind"] for p in learned}
    known = iter([*spans, (len(text) + 1, len(text) + 1, "")])
    span = next(known)
    for words, parts in _read([text]):
        at, read = parts[0][1], int(words.texts[0])
        for start, pair in zip(words.start.tolist(), zip(words.context.tolist(), words.item.tolist(), strict=True), strict=True):
            if pair in kinds:
                at, read = at + len(words.data[read:start].decode()), start
                while span[1] <= at:
                    span = next(known)
                if (m := IDENTIFIER.match(text, at)) and m.end() <= span[0]:
                    yield at, m.end(), kinds[pair]


def personal_spans(text: str, learned: list[dict] | None) -> list[tuple[int, int, str]]:
    """Known forms, and identifiers that a learned context introduces."""
    spans = known_spans(text)
    return [*spans, *_introduced(text, spans, learned)] if learned else spans


def find_personal_data(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``doc_id``, ``known`` and all ``spans`` of every row; a NULL or empty text has none."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string())]))

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: tuple[list, list] = ([], [])
        for value, learned in zip(batch["text"], batch["__learned"], strict=True):
            text = value.as_py() or ""
            known = known_spans(text)
            pairs = learned.as_py()
            for column, spans in zip(columns, (known, [*known, *_introduced(text, known, pairs)] if pairs else known), strict=True):
                column.append([{"start": a, "end": b, "kind": k, "value": text[a:b]} for a, b, k in spans])
        return pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, kind) for c in columns)], ["doc_id", "known", "spans"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_learned(narrow, contexts, find, f"doc_id long, known array<{SPAN}>, spans array<{SPAN}>")


def redact(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced as one, named after the first. Other columns stay as they are.
    """
    def replaced(text: str | None, learned: list[dict] | None) -> str | None:
        pieces, free = [], 0
        for a, b, kind in sorted(personal_spans(text, learned)) if text else ():
            if a >= free:
                pieces += [text[free:a], f"[{kind.upper()}]"]
            free = max(free, b)
        return "".join([*pieces, text[free:]]) if pieces else text

    def rewrite(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = pa.array([replaced(t.as_py(), p.as_py()) for t, p in zip(batch["text"], batch["__learned"], strict=True)], pa.string())
        return batch.set_column(batch.schema.get_field_index("text"), "text", text).drop_columns(["__learned"])

    return _with_learned(docs, contexts, rewrite, docs.schema)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the counts of known personal data and the places of all that was found."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn_contexts(docs))
    return found.select("doc_id", *(of_kind(F.col("known"), k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listing(F.col("known"), KINDS), 256).alias("base_sha256"),
                        listing(F.col("spans"), KINDS).alias("spans"))
