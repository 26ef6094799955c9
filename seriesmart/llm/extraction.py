"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). Labelled pages are used to estimate the probability that each token type is
part of the main text. A word scores that probability, and a tag is penalized in proportion to its
complement. A linear scan then finds the contiguous region with the highest total score, and its
blocks are returned with any boilerplate removed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from seriesmart.llm.batches import Batches, map_batches, map_texts, store, to_utf8_bytes
from seriesmart.llm.labels import bounded_sample
from seriesmart.llm.markup import (
    BLOCK,
    FURNITURE,
    FURNITURE_WORDS,
    INLINE,
    INSIDE,
    LINK_WORDS,
    OUTSIDE,
    UNMARKED,
    WORDS,
    WRAPPER,
    Token,
    tokenize,
)

MAX_LABELLED_PAGES, MAX_WEIGHTS = 2000, 10_000

# Penalty, in words, for a tag that never occurs in main text. Wrappers are layout containers.
TAG_COSTS = {INLINE: 0.5, BLOCK: 1, FURNITURE: 4, WRAPPER: 40}

# Prior main-text probability by token kind and zone, and the prior's weight in tokens.
PRIOR_PROBABILITIES = {
    WORDS: {INSIDE: 0.99, OUTSIDE: 0.01, UNMARKED: 0.9},
    LINK_WORDS: {INSIDE: 0.05, OUTSIDE: 0.001, UNMARKED: 0.05},
    FURNITURE_WORDS: {INSIDE: 0.0001, OUTSIDE: 0.0001, UNMARKED: 0.0001},
    INLINE: {INSIDE: 0.95, OUTSIDE: 0.1, UNMARKED: 0.85},
    BLOCK: {INSIDE: 0.98, OUTSIDE: 0.1, UNMARKED: 0.95},
    FURNITURE: {INSIDE: 0.95, OUTSIDE: 0.1, UNMARKED: 0.3},
    WRAPPER: {INSIDE: 0.995, OUTSIDE: 0.1, UNMARKED: 0.3},
}
PRIOR_PSEUDOCOUNT = 20


@dataclass(frozen=True)
class ExtractionModel:
    """Learned main-text probabilities keyed by (zone, kind, tag); missing keys use the prior."""

    shares: dict[tuple[str, str, str], float] = field(default_factory=dict)

    def main_text(self, html: Column | str) -> Column:
        """Extract the main text of each page, or an empty string if the page is null or has none.

        Character references are decoded, whitespace within a block is collapsed, and blocks are
        joined with newlines. If regions tie on score, the first is used.
        """

        def extract_batch(pages: list[bytes]) -> list[str]:
            return [self.extract(page.decode(errors="replace")) for page in pages]

        return map_texts(html, lambda: extract_batch, "string")

    def extract(self, html: str) -> str:
        """Extract the main text of one page, expanding the best region to block boundaries."""
        tokens = tokenize(html)
        start, stop = max_sum_subarray(map(self.score, tokens))
        while 0 < start and not tokens[start - 1].breaks:
            start -= 1
        while stop < len(tokens) and not tokens[stop].breaks:
            stop += 1
        return _render_text(tokens[start:stop])

    def score(self, token: Token) -> float:
        """Return the token's score: positive for words and negative for tags."""
        probability = (
            self.shares.get(token[:3]) or PRIOR_PROBABILITIES[token.kind][token.zone]
        )
        return (
            (probability - 1) * TAG_COSTS[token.kind]
            if token.tag
            else probability * token.words
        )


def max_sum_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray; empty if no score is positive."""
    best_sum = 0.0
    best_range = (0, 0)
    current_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, stop
        elif current_sum > best_sum:
            best_sum, best_range = current_sum, (start, stop)
    return best_range


def fit_extraction_model(labelled_df: DataFrame) -> ExtractionModel:
    """Fit a model on all pages of ``labelled_df`` (``html``, ``main_text``).

    Rows with a null in either column are dropped. If none remain, the model uses only the priors.
    Pages can contain arbitrary custom tags, so only the ``MAX_WEIGHTS`` most frequent token types
    get a learned weight.
    """
    pages = labelled_df.select("html", "main_text").dropna()
    pages = pages.select(
        to_utf8_bytes("html").alias("html"),
        to_utf8_bytes("main_text").alias("main_text"),
    )
    counts_df = map_batches(
        pages, _count_tokens, "sort array<string>, main long, seen long"
    )
    totals_df = counts_df.groupBy("sort").agg(
        F.sum("main"), F.sum("seen").alias("seen")
    )
    probabilities = {}
    for (zone, kind, tag), main_count, total_count in totals_df.orderBy(
        desc("seen"), "sort"
    ).take(MAX_WEIGHTS):
        prior_count = PRIOR_PSEUDOCOUNT * PRIOR_PROBABILITIES[kind][zone]
        probabilities[zone, kind, tag] = (main_count + prior_count) / (
            total_count + PRIOR_PSEUDOCOUNT
        )
    return ExtractionModel(probabilities)


def label_by_markup(pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Derive training labels for an unlabelled crawl from pages with explicit article markup.

    At most ``max_pages`` ids are sampled by hash from ``pages`` (``page_id``, ``html``).
    """
    sampled_ids_df = bounded_sample(
        pages.select("page_id").dropna(), "page_id", max_pages
    )
    sample_df = pages.select("page_id", "html").join(
        broadcast(sampled_ids_df), "page_id", "left_semi"
    )
    marked_text = map_texts("html", lambda: _extract_marked_texts, "string")
    return store(sample_df.select("html", marked_text.alias("main_text"))).filter(
        "main_text != ''"
    )


def _extract_marked_texts(pages: list[bytes]) -> list[str]:
    tokenized = (tokenize(page.decode(errors="replace")) for page in pages)
    return [
        _render_text([token for token in tokens if token.zone == INSIDE])
        for tokens in tokenized
    ]


def _render_text(tokens: Sequence[Token]) -> str:
    content_tokens = (token for token in tokens if token.kind != FURNITURE_WORDS)
    groups = groupby(content_tokens, lambda token: token.breaks)
    blocks = ("".join(token.text for token in group).split() for _, group in groups)
    return "\n".join(" ".join(words) for words in blocks if words)


def _count_tokens(batches: Batches) -> Batches:
    """Count tokens by type, with and without article markup so the model covers unmarked pages."""
    for batch in batches:
        main_counts, total_counts = Counter(), Counter()
        for html, text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            page, main_text = html.decode(errors="replace"), text.decode(
                errors="replace"
            )
            for tokens in {
                tuple(tokenize(page, use_markup)) for use_markup in (True, False)
            }:
                for token, is_main in zip(tokens, _label_tokens(tokens, main_text)):
                    weight = 1 if token.tag else token.words
                    total_counts[token[:3]] += weight
                    main_counts[token[:3]] += weight * is_main
        if total_counts:
            counts = {
                "main": [main_counts[key] for key in total_counts],
                "seen": list(total_counts.values()),
            }
            yield pa.record_batch({"sort": list(total_counts), **counts})


def _label_tokens(tokens: Sequence[Token], main_text: str) -> list[bool]:
    """Flag main-text tokens: matching words, the tags between them and the two enclosing tags."""
    normalized = " ".join(main_text.split())
    matches = [
        t.kind != FURNITURE_WORDS and " ".join(t.text.split()) in normalized
        for t in tokens
    ]
    start, stop = max_sum_subarray(
        t.words * (1 if is_match else -0.1) for t, is_match in zip(tokens, matches)
    )
    return [
        is_match and start < stop and start - 1 <= i <= stop
        for i, is_match in enumerate(matches)
    ]
