"""Slow Python fallback for the rare responses that exceed the limits of Spark's JSON parser.

Spark rejects an entire document at 1,000 digits or 1,000 levels of nesting, and rounds long
numbers. This module splits such a document manually and replaces each element with a flat
placeholder containing its date, its value as a string, and its original JSON under a sentinel key.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal
from itertools import pairwise

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{},:]', re.DOTALL)

# Numbers with more than four exponent digits are not expanded to plain notation.
_FORMATTABLE_NUMBER_PATTERN = re.compile(r"-?[0-9.]+(?:[eE][-+]?0*[0-9]{1,4})?")


def build_placeholders(text: str, sentinel_key: str) -> list[str] | None:
    """Return a JSON placeholder for each element, or None if ``text`` is not a valid JSON array."""
    if not text.lstrip().startswith("[") or not _is_valid_json(text):
        return None
    return [
        json.dumps(_build_placeholder(element, sentinel_key))
        for element in _split_container(text)
    ]


def _build_placeholder(element: str, sentinel_key: str) -> dict:
    original = {"element": element}
    placeholder = {sentinel_key: original}
    if element.startswith("{"):
        parts = _split_container(element)
        members = dict(zip(map(json.loads, parts[::2]), parts[1::2]))
        if date := members.get("data"):
            placeholder["data"] = json.loads(date) if date[0] in '"n' else False
        if value := members.get("valor"):
            original["valor"] = _minify_json(value)
            placeholder["valor"] = (
                json.loads(value) if value[0] == '"' else original["valor"]
            )
    return placeholder


def _minify_json(value: str) -> str:
    """Strip insignificant whitespace from JSON, or format a number in shortest plain notation."""
    if not _FORMATTABLE_NUMBER_PATTERN.fullmatch(value):
        return re.sub(r'("(?:[^"\\]++|\\.)*+")|\s+', r"\1", value)
    formatted = f"{Decimal(value) or Decimal(0):f}"
    return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted


def _split_container(container: str) -> list[str]:
    """Split a valid JSON array into raw elements, or an object into alternating keys and values."""
    depth, boundaries = 0, []
    for token in _TOKEN_PATTERN.finditer(container):
        depth -= token[0] in "]}"
        if depth == 0 or (depth == 1 and token[0] in ",:"):
            boundaries.append(token.start())
        depth += token[0] in "[{"
    return [
        part for a, b in pairwise(boundaries) if (part := container[a + 1 : b].strip())
    ]


def _is_valid_json(text: str) -> bool:
    """Validate each array or object separately as it closes, so nesting depth is unlimited."""
    decode = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int).decode
    stack, offset = [[]], 0
    try:
        for token in _TOKEN_PATTERN.finditer(text):
            if token[0] in "[{":
                stack[-1].append(text[offset : token.start()] + " null ")
                stack.append([])
                offset = token.start()
            elif token[0] in "]}":
                decode("".join(stack.pop()) + text[offset : token.end()])
                offset = token.end()
        decode("".join(stack.pop()) + text[offset:])
    except ValueError:
        return False
    return not stack
