"""Token ids of whole texts, encoded word by word with a bounded cache.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its white-space-separated words in order. Words repeat, so
each is encoded once per worker. Plain lower-case words go straight to the
tokenizer's model; all others (digits, contractions, special tokens, combining
marks, other scripts) go through the whole tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"

#: Words kept in a worker's cache before it starts afresh.
CACHE_WORDS = 1_000_000

_PLAIN = re.compile(r"([a-zß-öø-ž]*)([!-/:-@\[-`{-~]*)")
#: These controls count as white space in Python but are token characters for the tokenizer.
_SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Word -> its token ids as little-endian unsigned 32-bit bytes; unseen words are encoded on first use."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        plain = _PLAIN.fullmatch(lower) if len(lower) == len(word) else None
        if plain:
            ids = b"".join([self._model_ids(part) for part in plain.groups() if part])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _model_ids(self, part: str) -> bytes:
        known = self.get(part)
        if known is None:
            shown = part.encode("utf-8").decode("latin-1").translate(self.letters)
            known = self[part] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return known

    def words(self, text: str | None) -> list[str]:
        """The pieces of ``text`` whose ids, joined, are those of the text; starts the cache afresh when it is full."""
        if len(self) > CACHE_WORDS:
            self.clear()
        if not text:
            return []
        if _SEPARATOR_CONTROLS.search(text):
            return [text]
        return text.split()

    def ids(self, text: str | None) -> bytes:
        """Token ids of the whole text, 4 bytes each."""
        return b"".join(map(self.__getitem__, self.words(text)))
