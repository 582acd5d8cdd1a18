"""Fast tokenization of many texts with a tokenizer that drops white space."""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer, pre_tokenizers

CACHED_WORDS = 80_000  # more cost memory and save no time
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def split_words(text: str) -> list[str]:
    """The stretches between white space as tokenizers see it: they count U+001C to U+001F as signs."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return re.findall(r"(?:\S|[\x1c-\x1f])+", text)
    return text.split()


class WordTokenizer(dict):
    """Token ids of texts as little-endian integers, with a bounded cache of words.

    Such a tokenizer never joins what white space separates, so the ids of a text
    are those of its words in a row. A byte-level vocabulary that folds case also
    gives a Western European word the ids of its lower-cased bytes, and a closing
    sign ids of its own. Where samples confirm that, such words go straight to the
    vocabulary model, which is several times faster.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype, self.code = ("<u2", "H") if small else ("<u4", "I")
        self.older: dict[str, bytes] = {}
        self.letters = _byte_letters()
        samples = ["word", "été", "straße", "señor", "œuvre"[1:]]
        self.plain = all(self._ids(w.title() + ",") == self._plain_ids(w) + self._ids(",") for w in samples)

    def _ids(self, word: str) -> bytes:
        return array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _plain_ids(self, word: str) -> bytes:
        as_bytes = word.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.model.tokenize(as_bytes)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is not None:
            self[word] = ids
            return ids
        plain = _PLAIN.fullmatch(word) if self.plain else None
        if plain and (plain[2] or not word.islower()):
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = self._plain_ids(word) if plain else self._ids(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:  # words of the last generation stay if they are used again
            self.older = dict(self)
            self.clear()
        if self.plain:
            try:
                text.encode("latin-1")
                text = text.lower()  # has no special cases within this range
            except UnicodeEncodeError:
                pass
        return b"".join(map(self.__getitem__, split_words(text)))


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte of a two-byte character."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    letters = {}
    for code in range(0x80, 0x800):
        for byte, letter in zip(chr(code).encode(), split(chr(code))[0][0]):
            letters[byte] = letter
    return letters
