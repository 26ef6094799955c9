"""Word splitting and normalization for UTF-8 text."""

from __future__ import annotations

import re

# UTF-8 encodings of Latin-1 symbols (U+00A0 to U+00BF) and general punctuation (U+2000 to U+207F).
_LATIN1_SYMBOLS = re.compile(rb"\xc2[\xa0-\xbf]")
_PUNCTUATION = re.compile(rb"\xe2[\x80\x81][\x80-\xbf]")
_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def normalize_text(text: bytes) -> bytes:
    """Case-fold ``text``, replace punctuation with spaces and collapse whitespace."""
    normalized = text.decode(errors="replace").casefold().encode()
    normalized = _PUNCTUATION.sub(b" ", _LATIN1_SYMBOLS.sub(b" ", normalized))
    return b" ".join(normalized.translate(_ASCII_SYMBOLS_TO_SPACES).split())
