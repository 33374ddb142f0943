"""Token ids of many texts by the ``tokenizers`` library, encoding each distinct word once.

Pre-tokenisers of byte-level and word BPE models never join text across a
space that follows a non-space character.  Such a space is therefore a safe
place to cut: the ids of a text are the ids of its parts in order.  Parts
repeat far more often than texts, so a table of encoded parts saves most of
the work.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from zonecast.llm.texts import BYTE_CODES, Piece, range_hashes

#: Encoded parts kept by a worker before it starts a new table.
MOST_PARTS = 1_500_000
#: A word with one id of its own, put between new parts that are encoded together.
_MARK = "~"


class WordEncoder:
    """Encodes texts to the ids that the tokenizer gives for each whole text, without special tokens."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.mark = self.tokenizer.encode(f" {_MARK}", add_special_tokens=False).ids[0]
        self._clear()

    def _clear(self) -> None:
        self.known = np.array([2**64 - 1], np.uint64)  # hashes of parts, in order; the last is a guard
        self.slot = np.zeros(1, np.int32)
        self.ids = np.zeros(0, self.dtype)
        self.first = np.zeros(1, np.int64)  # slot i has ids[first[i]:first[i + 1]]
        self.open = np.zeros(0, bool)  # ends in white space, so the next space is no place to cut

    def _add(self, hashes: np.ndarray, parts: list[str]) -> None:
        alone = [i for i, p in enumerate(parts) if p[0] != " " or _MARK in p or p[-1].isspace()]
        apart = set(alone)
        together = [i for i in range(len(parts)) if i not in apart]
        groups = [together[i : i + 200] for i in range(0, len(together), 200)]
        texts = [parts[i] for i in alone] + ["".join(f"{parts[i]} {_MARK}" for i in g) for g in groups]
        flat, lengths = [self.ids], [np.zeros(0, np.int64)]
        for i, found in enumerate(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, self.dtype)
            if i < len(alone):
                lengths.append(np.array([len(ids)]))
            else:
                at = np.flatnonzero(ids == self.mark)
                lengths.append(np.diff(np.r_[-1, at]) - 1)
                ids = np.delete(ids, at)
            flat.append(ids)
        order = np.array(alone + together)
        hashes, slots = hashes[order], len(self.open) + np.arange(len(order), dtype=np.int32)
        self.ids = np.concatenate(flat)
        self.first = np.r_[self.first, self.first[-1] + np.cumsum(np.concatenate(lengths))]
        self.open = np.r_[self.open, [parts[i][-1].isspace() for i in order.tolist()]]
        by_hash = np.argsort(hashes)
        place = np.searchsorted(self.known, hashes[by_hash])
        self.known = np.insert(self.known, place, hashes[by_hash])
        self.slot = np.insert(self.slot, place, slots[by_hash])

    def encode(self, piece: Piece) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the piece in order, and where each text's ids begin (one bound more than texts)."""
        data, bounds = piece.data, piece.bounds
        if len(self.open) > MOST_PARTS:
            self._clear()
        cut = data == 32
        cut[1:] &= ~cut[:-1]
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        start = np.flatnonzero(cut)
        end = np.r_[start[1:], len(data)][: len(start)]
        hashes = range_hashes(BYTE_CODES[data], start, end)
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(self.known[at] != hashes)
        if len(new):
            fresh, one = np.unique(hashes[new], return_index=True)
            one = new[one]
            self._add(fresh, [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start[one].tolist(), end[one].tolist())])
            at = np.searchsorted(self.known, hashes)
        slot = self.slot[at]
        first = np.searchsorted(start, bounds)
        joined = self.open[slot]
        joined[first[1:][first[1:] > first[:-1]] - 1] = False  # nothing follows a text's last part
        odd = np.unique(np.searchsorted(first, np.flatnonzero(joined), side="right") - 1).tolist()
        length = self.first[slot + 1] - self.first[slot]
        stop = np.cumsum(length)
        ids = self.ids[np.repeat(self.first[slot] - stop + length, length) + np.arange(stop[-1] if len(stop) else 0)]
        per_text = np.r_[0, stop][first]
        if not odd:
            return ids, per_text
        out = [ids[a:b] for a, b in zip(per_text[:-1], per_text[1:])]
        for row in odd:
            text = data[bounds[row] : bounds[row + 1]].tobytes().decode("utf-8", "replace")
            out[row] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        return np.concatenate(out), np.r_[0, np.cumsum([len(x) for x in out])]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, with what it has encoded so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)
