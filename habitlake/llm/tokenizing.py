"""Token ids of whole texts, each distinct word encoded once.

Byte-pair encoders work word by word, and words repeat. A batch of texts is cut into
pieces at places no token can span, equal pieces are encoded once per process, and the
ids of every text are put together from those of its pieces. The result equals encoding
each text whole.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = r"\x09-\x0d\x{85}\pZ"
MARK = "\x00"
BATCH_BYTES = 4 << 20
JOINED = 200  # pieces encoded as one text


class PieceEncoder:
    """Encodes texts with the tokenizer file ``path``.

    ``keeps_space``: whether tokens may hold white space (byte-level vocabularies, which
    join a space to the next word) or the tokenizer drops it. ``plain_specials``: whether
    special tokens written out in a text count as ordinary text. ``max_bytes`` bounds what is
    remembered between batches; beyond it the memory starts anew, which costs time and
    changes no result.
    """

    def __init__(self, path: str, keeps_space: bool, plain_specials: bool = False, max_bytes: int = 48 << 20):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.separator = None if plain_specials else self._separator()
        self.separator_id = self.tokenizer.token_to_id(self.separator) if self.separator else None
        self.keeps_space = keeps_space
        self.max_bytes = max_bytes
        self.known = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def _separator(self) -> str | None:
        """A special token that always splits a text, whatever stands beside it."""
        added = self.tokenizer.get_added_tokens_decoder().values()
        for token in added:
            text = token.content
            plain = not (token.normalized or token.single_word or token.lstrip or token.rstrip)
            if token.special and plain and all(text[0] not in t.content[1:] and text[-1] not in t.content[:-1] for t in added):
                return text
        return None

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece. Many pieces are encoded as one text: a call costs more than a short word."""
        encode = functools.partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        values, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for start in range(0, len(pieces), JOINED):
            batch = pieces.slice(start, JOINED).to_pylist()
            if self.separator:
                ids = np.array(encode([self.separator.join(batch)])[0].ids, np.uint32)
                between = ids == self.separator_id
                if between.sum() == len(batch) - 1:  # else a piece holds the separator itself
                    values.append(ids[~between])
                    lengths.append(np.diff(np.flatnonzero(between), prepend=-1, append=len(ids)) - 1)
                    continue
            single = [np.array(e.ids, np.uint32) for e in encode(batch)]
            values.extend(single)
            lengths.append(np.array([len(ids) for ids in single]))
        return pa.LargeListArray.from_arrays(pa.array(np.cumsum(np.concatenate(lengths))), pa.array(np.concatenate(values)))

    def _pieces(self, texts: pa.Array) -> pa.Array:
        """Texts as lists of pieces; a byte-level piece starts with the white space before its word."""
        if not self.keeps_space:
            return pc.ascii_split_whitespace(texts)
        # White space after a non-space always starts a token. Where it never repeats, every
        # blank and line break does so, and the plain replacement is much cheaper.
        runs = pc.match_substring_regex(texts, f"[{SPACE}]{{2}}")
        plain = pc.replace_substring(pc.replace_substring(texts, " ", MARK + " "), "\n", MARK + "\n")
        if pc.any(runs).as_py():
            careful = pc.replace_substring_regex(texts, f"([^{SPACE}])([{SPACE}])", "\\1" + MARK + "\\2")
            plain = pc.if_else(runs, careful, plain)
        pieces = pc.split_pattern(plain, MARK)
        marked = pc.match_substring(texts, MARK)
        if pc.any(marked).as_py():  # such a text stays one piece
            whole = pa.LargeListArray.from_arrays(pa.array(np.arange(len(texts) + 1), pa.int64()), texts)
            both = pa.concat_arrays([pieces.cast(whole.type), whole])
            at = np.arange(len(texts)) + np.where(marked.to_numpy(zero_copy_only=False), len(texts), 0)
            pieces = both.take(pa.array(at))
        return pieces

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another (uint32), and where each text's ids start (one more than texts)."""
        pieces = self._pieces(pc.fill_null(texts.cast(pa.large_string()), ""))
        words = pieces.flatten().dictionary_encode()
        per_text = pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        at = pc.index_in(words.dictionary, value_set=self.known)
        if at.null_count:
            if self.known.nbytes + self.ids.nbytes > self.max_bytes:
                self.known, self.ids, at = self.known[:0], self.ids[:0], pa.nulls(len(at), at.type)
            missing = pc.is_null(at)
            new = words.dictionary.filter(missing)
            at = pc.replace_with_mask(at, missing, pa.array(np.arange(len(new)) + len(self.known), at.type))
            self.ids = pa.concat_arrays([self.ids, self._encoded(new)])
            self.known = pa.concat_arrays([self.known, new])
        used = self.ids.take(at).take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(used).to_numpy(zero_copy_only=False))])
        starts = ends[np.concatenate([[0], np.cumsum(per_text)]).astype(np.int64)]
        return used.flatten().to_numpy(zero_copy_only=False), starts.astype(np.int64)


def id_type(path: str) -> str:
    """The unsigned little-endian type that holds every id of a tokenizer file."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4"


@functools.lru_cache(maxsize=1)
def encoder(path: str, keeps_space: bool) -> PieceEncoder:
    """The process's encoder for a tokenizer file; tasks of one Python worker share it."""
    return PieceEncoder(path, keeps_space)


def slices(batch: pa.RecordBatch, column: str, size: int | None = None):
    """``batch`` in slices of about ``size`` bytes of text (``BATCH_BYTES``), however long single texts are.

    The slices are copies: ``ascii_lower`` misreads arrays that start within a buffer.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // (size or BATCH_BYTES)
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.take(pa.array(np.arange(start, end)))
