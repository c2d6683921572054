"""Token ids of whole texts with a public tokenizer file, fast and in a fixed amount of memory.

The tokenizer drops white space and never joins characters across it, so the
ids of a text are the ids of its words in order.  A table of fixed size keeps
the ids of words met before; only other words go through the library.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from docweave.llm.buffers import text_slices
from docweave.llm.words import word_hashes

END_ID = 2
#: Words that the table of one Python worker has room for: 48 bytes each, 75 MB in all.
MEMORY_WORDS = 3 << 19
#: Words of more ids are not kept.
_MEMORY_IDS = 12
_BATCH_WORDS = 1 << 15
# Python's split() also cuts at these separators, which are no white space to the tokenizer.
_EXTRA_SPACES = re.compile("[\x1c-\x1f]")
_WORD = re.compile("[^\t-\r \x85\xa0  -     　]+")
# Places where the tokenizer cuts in any case: white space, and a plain sign after a letter or digit.
_CUT = re.compile("[ \n]|(?<=[A-Za-z0-9])[.,;:!?/-]")
# What special tokens of the library begin with; their case counts.
_SPECIAL = "<|"
# The tokenizer's cuts inside words of printable ASCII in lower case.  Normalising, the slow part, changes nothing there.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_PLAIN_LETTERS = 64


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer's file in ``folder`` (by default the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts to little-endian unsigned 16-bit ids."""

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str, memory_words: int = MEMORY_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary needs more than 16 bits an id")
        # A slot holds a word's two hashes (128 bits that tell it from all others), its number of ids and the ids.
        self.table = np.zeros((memory_words, 3 + _MEMORY_IDS // 4), np.uint64)

    @classmethod
    def at(cls, path: str) -> WordEncoder:
        """The encoder of ``path``, shared by the tasks of one Python worker."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of one whole text; null has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        words: list[str] = []
        pieces: list[tuple[int, int]] = []

        def flush() -> None:
            ids, ends = self._encode(words)
            first = 0
            for row, last in pieces:
                found[row].append(ids[ends[first]: ends[last]])
                first = last
            words.clear()
            pieces.clear()

        for row, text in enumerate(texts):
            for part in text_slices(text or "", 1 << 18, _CUT):
                # Lower case is the same to the tokenizer, and there are fewer different words in it.
                plain = part.lower() if part.isascii() and _SPECIAL not in part else part
                words += _WORD.findall(plain) if _EXTRA_SPACES.search(plain) else plain.split()
                pieces.append((row, len(words)))
                if len(words) >= _BATCH_WORDS:
                    flush()
        flush()
        return [own[0] if len(own) == 1 else np.concatenate(own) for own in found]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot that each word may have by either hash."""
        return ((keys >> np.uint64(20)) % np.uint64(len(self.table))).astype(np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and where each word's begin and end."""
        keys = word_hashes(" ".join(words).encode("utf-8", "replace"), 2)
        slots = self._slots(keys)
        rows = self.table[slots[0]]
        known = (rows[:, 0] == keys[0]) & (rows[:, 1] == keys[1]) & (rows[:, 2] > 0)
        other = np.flatnonzero(~known)
        rows[other] = self.table[slots[1, other]]
        known[other] = (rows[other, 0] == keys[0, other]) & (rows[other, 1] == keys[1, other]) & (rows[other, 2] > 0)
        new = other[~known[other]]
        lengths = rows[:, 2].astype(np.int64)
        if len(new):
            _, one, same = np.unique(keys[0, new], return_index=True, return_inverse=True)
            fresh, starts = self._learn([words[i] for i in new[one]])
            counts = np.diff(starts)
            lengths[new] = counts[same]
            self._keep(keys[:, new[one]], fresh, starts[:-1], counts)
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.empty(ends[-1], np.uint16)
        short = np.where(known, lengths, 0)
        stored = rows[:, 3:].copy().view(np.uint16)[np.arange(_MEMORY_IDS) < short[:, None]]
        if not len(new):
            return stored, ends
        ids[np.repeat(known, lengths)] = stored
        begins = np.cumsum(lengths[new]) - lengths[new]
        ids[np.repeat(~known, lengths)] = fresh[np.repeat(starts[:-1][same] - begins, lengths[new]) + np.arange(lengths[new].sum())]
        return ids, ends

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words from the library, and where each word's begin and end."""
        tokenize = self.tokenizer.model.tokenize
        found: list = [None] * len(words)
        others = []
        for i, word in enumerate(words):
            if len(word) <= _PLAIN_LETTERS and word.isascii() and word.isprintable() and _SPECIAL not in word:
                found[i] = [token.id for part in _PARTS.findall(word.lower()) for token in tokenize(part)]
            else:
                others.append(i)
        if others:
            own = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
            for i, encoding in zip(others, own):
                found[i] = encoding.ids
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        return np.fromiter(chain.from_iterable(found), np.uint16, starts[-1]), starts

    def _keep(self, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
        """Put words into their free slot, or in place of an older word."""
        short = np.flatnonzero((counts > 0) & (counts <= _MEMORY_IDS))
        first, second = self._slots(keys[:, short])
        slot = np.where(self.table[first, 2] == 0, first, second)
        slot, one = np.unique(slot, return_index=True)
        short = short[one]
        own = ids[np.minimum(starts[short][:, None] + np.arange(_MEMORY_IDS), len(ids) - 1)]
        self.table[slot] = np.column_stack([keys[0, short], keys[1, short], counts[short].astype(np.uint64), own.view(np.uint64)])
