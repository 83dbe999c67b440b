"""Token ids of whole texts, with the ids of each word remembered.

Texts are cut before single spaces. The supported tokenizer files (byte-level
BPE and BPE with word ends) never join characters across such a cut, so the ids
of a text are the ids of its pieces one after another, and a frequent word is
encoded once per worker instead of once per occurrence. Texts that hold the string
of an added token, such as ``<|endoftext|>``, are left to the library as a whole.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

from tessera.llm.workers import kept_by_worker

#: Words remembered per worker, about 100 MB.
REMEMBERED_WORDS = 1 << 19
#: Marks that often end a word. Tokenizers cut before them if a letter precedes.
END_MARKS = ".,:;!?#*$%&|"

_SPACE_AFTER_BLANK = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
#: Letters that normalisation changes one by one, if at all.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_LETTERS_ONLY = re.compile(f"[{_LETTERS}]+").fullmatch


class _WordIds(dict):
    """The ids of words that follow ``before``, as little-endian unsigned
    32-bit bytes. When half the memory is full, it becomes the older half, from
    which words still in use move on; the rest is forgotten."""

    def __init__(self, encoder: TextEncoder, before: str):
        super().__init__()
        self.encoder, self.before, self.older = encoder, before, {}

    def __missing__(self, word: str) -> bytes:
        first, line_end, rest = word.partition("\n")
        if line_end and first and rest and not rest[0].isspace():  # seldom seen again as a whole
            return self[first] + self.encoder.marks("\n") + self.encoder.at_start[rest]
        ids = self.older.get(word)
        if ids is None:
            ids = self._find(word)
        if len(self) >= REMEMBERED_WORDS // 2:
            self.older = self.copy()
            self.clear()
        self[word] = ids
        return ids

    def _find(self, word: str) -> bytes:
        bare = word.rstrip(END_MARKS)
        if bare != word and bare[-1:].isalpha() and len(bare[-1].lower()) == 1:  # mostly known without its marks
            return self[bare] + self.encoder.marks(word[len(bare) :])
        if _LETTERS_ONLY(word):
            return self.encoder.letter_ids(self.before, word)
        return self.encoder.ids(self.before + word)


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, as
    ``Tokenizer.encode`` does without adding special tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
        self.added_token = re.compile("|".join(added) or "(?!)", re.IGNORECASE).search  # normalisation may change case
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.after_space, self.at_start = _WordIds(self, " "), _WordIds(self, "")
        self.marks = functools.lru_cache(1000)(self.ids)
        self.letters = {ord(letter): self._shown(letter) for letter in _LETTERS}
        self.spaces = {"": "", " ": self._shown(" a").removesuffix(self._shown("a"))}

    def _shown(self, piece: str) -> str:
        """A piece as the model sees it."""
        piece = self.normalizer.normalize_str(piece) if self.normalizer else piece
        return "".join(part for part, _ in self.splitter.pre_tokenize_str(piece))

    def letter_ids(self, before: str, letters: str) -> bytes:
        """As ``ids`` of a word that has nothing but common letters: it is never
        split, so its letters can be looked up."""
        found = self.model.tokenize(self.spaces[before] + letters.translate(self.letters))
        return array("I", [token.id for token in found]).tobytes()

    def ids(self, piece: str) -> bytes:
        """The steps of ``Tokenizer.encode`` on text without added tokens, and
        without the offsets it also finds."""
        if self.normalizer:
            piece = self.normalizer.normalize_str(piece)
        found = [token.id for part, _ in self.splitter.pre_tokenize_str(piece) for token in self.model.tokenize(part)]
        return array("I", found).tobytes()

    def encode(self, text: str) -> bytes:
        if self.added_token(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if _SPACE_AFTER_BLANK.search(text):  # runs of blanks are tokens of their own
            return b"".join(map(self.ids, _BEFORE_SPACE.split(text)))
        first, *words = text.split(" ")
        return self.at_start[first] + b"".join(map(self.after_space.__getitem__, words))


def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker's encoder for a file, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
    return kept_by_worker(TextEncoder, tokenizer_file)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
