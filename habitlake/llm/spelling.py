"""Grouping spelling variants: words that differ by one character, led by the most frequent.

Two words within one edit agree in their first half or in their second, so only words that
share a half meet. There they are sorted, read backwards if it is the second half, and a
word is compared with all that follow by one scan of the list. The scan keeps the rows of
the edit matrix, three cells wide, of the word before: for a prefix that adjacent words
share they still hold. A prefix already more than one edit away rules out every word that
begins with it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlake.llm.storage import stored
from habitlake.llm.tokenizing import slices

LETTERS = "A-Za-zÀ-ÿ"
BLOCK, AT_ONCE = 1024, 30_000


def count_words(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, A-Z in lower case.

    Only words of ``min_length`` characters that occur ``min_count`` times are returned. A
    NULL text has no words.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                counts: Counter[str] = Counter()
                for text in pc.ascii_lower(batch["text"]):
                    if len(value := text.as_py() or "") < 1 << 20:
                        counts.update(run.findall(value))
                    else:
                        counts.update(m[0] for m in run.finditer(value))
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def shared_prefixes(words: list[str]) -> list[int]:
    """How many characters each word shares with the one before it in the list."""
    shared, last = [], ""
    for word in words:
        length = min(len(word), len(last))
        if word[:length] == last[:length]:
            shared.append(length)
        else:
            shared.append(next(i for i in range(length) if word[i] != last[i]))
        last = word
    return shared


def one_edit_away(query: str, words: list[str], shared: list[int], start: int, ends: dict[tuple[int, int], int]) -> Iterator[int]:
    """Where in the sorted list ``words``, from ``start`` on, those lie that are one edit from ``query``.

    A row of the edit matrix after ``d`` characters of a word has the costs of turning them
    into the first ``d - 1``, ``d`` and ``d + 1`` characters of ``query``. ``ends`` remembers for
    all queries of a list where the words end that share a prefix with an earlier one.
    """
    rows, i, size = [(2, 0, 1)], start, len(query)
    padded = query + "\0\0"
    while i < len(words):
        keep = shared[i] if i > start else 0
        del rows[keep + 1:]
        word, (low, same, high) = words[i], rows[-1]
        for d in range(keep, len(word)):
            character = word[d]
            # The cheapest of replacing or keeping, leaving out and putting in a character; written out, as this is the inner loop.
            low += padded[d - 1] != character
            if low > same + 1:
                low = same + 1
            same += padded[d] != character
            if same > high + 1:
                same = high + 1
            if same > low + 1:
                same = low + 1
            high += padded[d + 1] != character
            if high > same + 1:
                high = same + 1
            if low > 1 and same > 1 and high > 1 or d > size:
                if (end := ends.get((i, d), 0)) == 0:
                    end = i + 1
                    while end < len(words) and shared[end] > d:
                        end += 1
                    ends[i, d] = end
                i = end
                break
            rows.append((low, same, high))
        else:
            apart = size - len(word)
            if -1 <= apart <= 1 and (low, same, high)[apart + 1] == 1:
                yield i
            i += 1


def _compare(tiles: pa.Table) -> pa.Table:
    """Per word of some tiles: how many near words it meets there, and the most frequent of them."""
    near: dict[str, list] = {}
    tiles = tiles.sort_by([("half", "ascending"), ("row", "ascending"), ("column", "ascending"), ("text", "ascending")])
    columns = [tiles[c].to_pylist() for c in ("half", "row", "column", "own", "text", "n", "length", "backwards")]
    begins = [i for i in range(len(tiles)) if i == 0 or any(c[i] != c[i - 1] for c in columns[:3])]
    for begin, end in zip(begins, [*begins[1:], len(tiles)], strict=True):
        _, row, column, _, _, _, length, backwards = (c[begin] for c in columns)
        own, texts, counts = (c[begin:end] for c in columns[3:6])
        lying = [i for i in range(end - begin) if own[i] == column]
        words = [texts[i] for i in lying]
        shared, half, ends = shared_prefixes(words), length // 2, {}
        for place, i in enumerate(i for i in range(end - begin) if own[i] == row):
            query = texts[i]
            for at in one_edit_away(query, words, shared, place + 1 if row == column else 0, ends):
                word = words[at]
                # Longer pairs meet elsewhere, and those that share the first half too were found there.
                if min(len(query), len(word)) == length and not (backwards and query[len(query) - half:] == word[len(word) - half:]):
                    pair = [(w[::-1] if backwards else w, n) for w, n in ((query, counts[i]), (word, counts[lying[at]]))]
                    for (one, _), (other, n) in (pair, pair[::-1]):
                        found = near.setdefault(one, [0, 0, ""])
                        found[0] += 1
                        found[1:] = min((-n, other), (found[1], found[2])) if found[2] else (-n, other)
    rows = [(word, n, down, best) for word, (n, down, best) in near.items()]
    names, kinds = ("word", "n_near", "down", "best"), (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(zip(names, kinds, strict=True))})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best``, a struct of ``down`` (minus its count) and ``best``, for words with a near one.

    ``words`` has ``word`` and ``n``, each word once. Words that share a half are compared in
    blocks, so one frequent half is spread over tasks.
    """
    # The shorter word of a pair has ``length`` characters; each word may be either.
    length, half = F.col("length"), F.floor(F.col("length") / 2)
    halves = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")).where("length > 0")
    sides = halves.select("n", "length", F.inline(F.array(
        F.struct(F.col("word").alias("text"), F.substring("word", F.lit(1), half).alias("part"), F.lit(False).alias("backwards")),
        F.struct(F.reverse("word").alias("text"), F.substring(F.reverse("word"), F.lit(1), length - half).alias("part"), F.lit(True).alias("backwards")))))
    keyed = stored(sides.select("n", "length", "text", "backwards", F.xxhash64("length", "part", "backwards").alias("half")), "word-halves")
    blocks = keyed.groupBy("half").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(
        (F.col("half") + 0).alias("half"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int")
    tiles = (keyed.join(blocks, "half").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("half", "own", "text", "n", "length", "backwards", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column")))
    tasks = max(1, math.ceil(keyed.count() / AT_ONCE))
    found = (tiles.groupBy(F.pmod(F.xxhash64("half", "row", "column"), F.lit(tasks)))
             .applyInArrow(_compare, "word string, n_near long, down long, best string"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("down", "best")).alias("best"))


def followed(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: from each word along ``form`` to the last. Links must not form a ring.

    Every turn doubles the steps taken, so the longest chain needs its logarithm in turns.
    """
    reached = stored(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word with the ``form`` it is a variant of, and the ``root`` at the end of its forms.

    ``words`` has ``word`` and ``n`` (see ``count_words``). Words are near if they differ by one
    inserted, deleted or replaced character. A word's form is the most frequent near word, of
    equally frequent ones the first in code-point order, if it occurs at least ``times`` as
    often; otherwise the word has none and is its own root. ``n_near`` counts all near words and
    ``form_n`` is the form's count. No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    leads = -F.col("best.down") >= times * F.col("n")
    named = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(leads, F.col("best.best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.down")).alias("form_n")), "word-forms")
    roots = followed(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
