"""Exact corpus word counts and an add-one smoothed unigram score, the baseline for other models.

A text is tokenized by ``split_words`` plus one end token; a null text has only the end token.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from seriesmart.llm.batches import (
    Batches,
    TextBatchFn,
    iter_chunks,
    map_batches,
    map_texts,
    store,
    to_utf8_bytes,
)
from seriesmart.llm.words import split_words

END = b"\n"

# Maximum number of frequent words whose counts are sent to tasks. The rest are looked up by a join.
MAX_COMMON_WORDS = 1 << 18
COUNTER_FLUSH_THRESHOLD = 1 << 20


@dataclass(frozen=True)
class WordCounts:
    """A frequency ``table`` (``word``, ``uses``) with the total and distinct token counts."""

    table: DataFrame
    tokens: int
    distinct: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count the tokens in the ``text`` column, without deduplicating rows."""
    partial_counts = map_batches(
        docs.select(to_utf8_bytes("text").alias("text")),
        _count_partition_words,
        "word binary, uses long",
    )
    counts_df = store(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    num_tokens, num_distinct = counts_df.agg(F.sum("uses"), count("*")).first()
    return WordCounts(counts_df, num_tokens or 0, num_distinct)


def compute_unigram_scores(
    docs: DataFrame,
    counts: WordCounts,
    passthrough_cols: tuple[Column | str, ...] = ("doc_id",),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Return ``passthrough_cols``, ``n_tokens``, ``n_known`` and ``unigram_score`` for each row.

    The score sums log10((uses + 1) / (total tokens + distinct tokens + 1)) over the text's tokens.
    Only rare words are shuffled, which avoids join skew from frequent ones.
    """
    summary = map_texts(
        "text",
        partial(_make_text_summarizer, _collect_top_words(counts.table, common_words)),
        "struct<tokens: long, known: long, logs: double, rare: array<binary>>",
    )
    summary_df = docs.select(
        struct(*passthrough_cols).alias("carried"), summary.alias("summary")
    )
    summary_df = store(
        summary_df.select(
            "carried", "summary.*", monotonically_increasing_id().alias("row")
        )
    )
    rare_words = summary_df.select("row", explode("rare").alias("word")).join(
        counts.table, "word"
    )
    rare_totals = rare_words.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(F.log10(col("uses") + 1)).alias("rare_logs"),
    )
    log_denominator = col("tokens") * log10(counts.tokens + counts.distinct + 1)
    return summary_df.join(rare_totals, "row", "left").select(
        "carried.*",
        col("tokens").alias("n_tokens"),
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        (col("logs") + zeroifnull("rare_logs") - log_denominator).alias(
            "unigram_score"
        ),
    )


def find_count_threshold(counts_df: DataFrame, limit: int) -> int | None:
    """Return the lowest ``uses`` value that at most ``limit`` rows meet or exceed, or None.

    A histogram avoids sorting all rows in a single task: N tokens yield fewer than sqrt(2N)
    distinct counts.
    """
    by_count_desc = Window.orderBy(desc("uses"))
    histogram = (
        counts_df.groupBy("uses")
        .count()
        .withColumn("words", F.sum("count").over(by_count_desc))
    )
    (threshold,) = histogram.filter(col("words") <= limit).agg(F.min("uses")).first()
    return threshold


def _collect_top_words(counts_df: DataFrame, limit: int) -> pa.Table:
    return counts_df.filter(
        col("uses") >= find_count_threshold(counts_df, limit)
    ).toArrow()


def _count_partition_words(batches: Batches) -> Batches:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for chunk in iter_chunks(batch, "text"):
            counts.update(split_words(b" ".join(chunk["text"].to_pylist())))
            counts[END] += len(chunk)
            if len(counts) > COUNTER_FLUSH_THRESHOLD:
                yield _flush_counts(counts)
    if counts:
        yield _flush_counts(counts)


def _flush_counts(counts: Counter[bytes]) -> pa.RecordBatch:
    batch = pa.record_batch({"word": list(counts), "uses": list(counts.values())})
    counts.clear()
    return batch


def _make_text_summarizer(common: pa.Table) -> TextBatchFn:
    unique_logs, inverse_idx = np.unique(
        np.log10(common["uses"].to_numpy() + 1), return_inverse=True
    )
    log_count_by_word = dict(
        zip(common["word"].to_pylist(), unique_logs.astype(object)[inverse_idx])
    )

    def summarize(text: bytes) -> tuple:
        tokens = [*split_words(text), END]
        log_counts = np.fromiter(
            map(log_count_by_word.get, tokens, repeat(0.0)), float, len(tokens)
        )
        rare_words = [tokens[i] for i in np.flatnonzero(log_counts == 0).tolist()]
        return len(tokens), len(tokens) - len(rare_words), log_counts.sum(), rare_words

    return lambda texts: list(map(summarize, texts))
