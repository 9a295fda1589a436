"""Token ids of whole texts through a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Distinct words in each of a worker's two generations, and the longest word that is remembered.
KNOWN_WORDS, KNOWN_CHARS = 400_000, 64

#: Punctuation that is looked up apart from the word before it.
MARKS = ".,;:!?*#$%&"


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _Known(dict):
    """Ids by word.  When it is full, words that were used since the last time survive."""

    def __init__(self, encode: Callable[[str], bytes], added: Iterable[str]):
        super().__init__()
        self._encode, self._older = encode, {}
        # The vocabulary looks for its added tokens before it folds case.
        self._holds_added = re.compile("|".join(re.escape(t.lower()) for t in added) or "(?!)").search
        self._folds_case = encode("ABC") == encode("abc")

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem and stem != word and stem[-1].isalnum():
            return self[stem] + self[word[len(stem):]]
        if self._folds_case and word.isascii() and word != (folded := word.lower()) \
                and not self._holds_added(folded):
            return self[folded]
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self._older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    The vocabulary must drop white space, and never merge across it or from a letter or digit to
    punctuation.  A text's ids are then the ids of its words one after another, and a word's those
    of its stem and the marks that follow, so a frequent stem goes through the tokenizer once
    instead of at each occurrence.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self._known = _Known(self._word_ids, (t.content for t in self._tokenizer.get_added_tokens_decoder().values()))

    def _word_ids(self, word: str) -> bytes:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, without special tokens, as little-endian integers of ``dtype``."""
        return b"".join(map(self._known.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    return WordEncoder(path)
