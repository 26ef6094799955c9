"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
import re
import struct
from pathlib import Path

from tokenizers import Tokenizer

REMEMBERED_WORDS = 1 << 20

# Punctuation that is tokenized separately from the preceding word. The apostrophe is not.
_TRAILING_PUNCTUATION = b'.,;:!?)"#$%&*'

# Latin letters whose normalization is context-independent. This excludes the dotted capital I.
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ž]+")
_PROBE_TEXT = "The  CAFÉ's 12 tables,\n\tAll Laid!! (Well) état: done.\r\n".encode()


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a vocabulary file's JSON from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The JSON is serialized with the tasks, so executors need no copy of the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class TokenEncoder(dict):
    """Encodes UTF-8 texts as token ids, packed little-endian with the ``struct`` format ``code``.

    A tokenizer that ignores case and whitespace gives a word the same ids in any context. If a
    probe text confirms this, the encoder caches ids per word, which is many times faster.
    Otherwise each text is passed to the tokenizer in full.
    """

    def __init__(self, vocabulary: str, code: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.code = code
        self.split_word = self.tokenizer.model.tokenize
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters = filter(_LATIN_WORD.fullmatch, map(chr, range(0x180)))
        self.spelling = {ord(letter): self._spelled(letter) for letter in letters}
        self.by_word = self._word_by_word(_PROBE_TEXT) == self._at_once(_PROBE_TEXT)

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of ``text``, without adding special tokens."""
        return self._word_by_word(text) if self.by_word else self._at_once(text)

    def __missing__(self, word: bytes) -> bytes:
        base_word = word.rstrip(_TRAILING_PUNCTUATION).lower()
        decoded = base_word.decode(errors="replace")
        if not _LATIN_WORD.fullmatch(decoded):
            ids = self._at_once(word)
        elif word != base_word:
            ids = self[base_word] + self[word[len(base_word) :]]
        else:
            # Call the model directly; the normalizer and pre-tokenizer would cost far more.
            ids = self._packed(
                [t.id for t in self.split_word(decoded.translate(self.spelling))]
            )
        if len(self) >= REMEMBERED_WORDS:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            for _ in range(REMEMBERED_WORDS // 8):
                self.popitem()
        self[word] = ids
        return ids

    def _spelled(self, letter: str) -> str:
        """Return ``letter`` after normalization and pre-tokenization."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _at_once(self, text: bytes) -> bytes:
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self._packed(encoding.ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)
