"""64-bit hashes of the words of a text, remembered per worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

from tessera.llm.workers import kept_by_worker

#: Words remembered per worker, about 20 MB; the memory starts anew when full.
REMEMBERED_WORDS = 1 << 17
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def exact(word: bytes) -> bytes:
    """The word as it is, in lower case (A-Z only)."""
    return word.lower()


def plain(word: bytes) -> bytes:
    """The word's letters and digits in lower case; empty for punctuation."""
    return "".join(filter(str.isalnum, word.decode().lower())).encode()


class WordHashes(dict):
    def __init__(self, form: Callable[[bytes], bytes]):
        super().__init__()
        self.form = form

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        form = self.form(word)
        value = self[word] = xxhash.xxh64_intdigest(form) if form else 0
        return value

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words, runs of characters other than ASCII white
        space, in order; words without a form are left out."""
        words = text.encode().split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        return hashes[hashes != 0]


def word_hashes(form: Callable[[bytes], bytes]) -> WordHashes:
    """The worker's hashes for a form of words, kept from task to task."""
    return kept_by_worker(WordHashes, form)


def window_hashes(words: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """One hash per window of words, over the words at ``offsets`` in it."""
    n = max(0, len(words) - offsets[-1])
    found = np.full(n, len(offsets), np.uint64)
    for offset in offsets:
        found = (found ^ (found >> np.uint64(29))) * _FACTOR + words[offset : offset + n]
    return (found ^ (found >> np.uint64(32))) * _FACTOR
