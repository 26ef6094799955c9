import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from seriesmart.llm.context_mixing import (
    ORDERS,
    Mixer,
    count_contexts,
    extract_ngrams,
    predict_bits,
    build_context_table,
)
from seriesmart.llm.language_model import fit_language_model
from seriesmart.llm.unigrams import count_words, compute_unigram_scores
from tests.llm.corpus import documents, sort_rows, generate_text
from tests.support import collect_rows

HELD_OUT_TEXT = generate_text(10**6, 2000)
TRAINING_DOCS = [
    *((n, generate_text(n, 400)) for n in range(200)),
    (None, None),
    (0, ""),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_DOCS), table_bits=17)


@pytest.fixture(scope="module")
def contexts():
    """A single reference table of all training contexts, built without Spark."""
    return build_context_table(*count_contexts(*count_training_ngrams(), ORDERS))


def count_training_ngrams():
    ngrams, _ = extract_ngrams([(text or "").encode() for _, text in TRAINING_DOCS])
    return np.unique(ngrams, return_counts=True)


def compute_code_lengths(spark, model, texts):
    df = documents(spark, enumerate(texts)).withColumn("code", model.read("text"))
    return (
        model.code_lengths(df, "code").toArrow().sort_by("doc_id")["code"].to_pylist()
    )


def bits_per_byte(spark, model, *texts):
    return [
        code_length["bits_per_byte"]
        for code_length in compute_code_lengths(spark, model, texts)
    ]


def test_retains_all_contexts_regardless_of_broadcast_table_size(spark, model):
    small_model = fit_language_model(documents(spark, TRAINING_DOCS), table_bits=4)
    expected_contexts = set()
    texts = [HELD_OUT_TEXT, TRAINING_DOCS[0][1]]
    expected = bits_per_byte(spark, model, *texts)
    assert bits_per_byte(spark, small_model, *texts) == pytest.approx(expected)

    for ngram in count_training_ngrams()[0].tolist():
        data = ngram.to_bytes(8, "little")
        expected_contexts.update(
            (data[7 - n : 7], nibble) for n in ORDERS for nibble in (None, data[7] >> 4)
        )
    num_sharded = sum(len(shard.hashes) // 8 for shard in small_model.shards.collect())
    assert len(small_model.short.value.hashes) + num_sharded == len(expected_contexts)


def test_next_byte_probabilities_sum_to_one(model, contexts):
    for ngram in extract_ngrams([b"bade kilo unheard-of"])[0]:
        continuations = ngram << 8 >> 8 | np.arange(256, dtype=np.uint64) << 56
        costs = model.mixer.costs(predict_bits(contexts, contexts, continuations))
        assert (2.0**-costs).sum() == pytest.approx(1, abs=1e-3)


def test_bits_per_byte_is_low_for_held_out_text_and_high_for_reversed_text(
    spark, model
):
    data = HELD_OUT_TEXT.encode()
    entropy = -sum(n * math.log2(n / len(data)) for n in Counter(data).values()) / len(
        data
    )
    held_out_bpb, reversed_bpb = bits_per_byte(
        spark, model, HELD_OUT_TEXT, HELD_OUT_TEXT[::-1]
    )
    assert held_out_bpb < 0.5 * entropy and reversed_bpb > 2 * held_out_bpb


def test_online_training_outperforms_context_averaging(spark, model):
    untrained_model = replace(model, mixer=Mixer())
    assert bits_per_byte(spark, model, HELD_OUT_TEXT) < bits_per_byte(
        spark, untrained_model, HELD_OUT_TEXT
    )


def test_code_length_covers_full_text_and_is_independent_of_other_rows(
    spark, model, contexts
):
    texts = [
        None,
        "",
        " \n",
        "Ba  DE",
        "ba de",
        "\0" * 20,
        generate_text(3, 250_000),
        HELD_OUT_TEXT,
        HELD_OUT_TEXT,
    ]
    for text, code_length in zip(texts, compute_code_lengths(spark, model, texts)):
        ngrams, counts = np.unique(
            extract_ngrams([(text or "").encode()])[0], return_counts=True
        )
        bits = model.mixer.costs(predict_bits(contexts, contexts, ngrams)) @ counts
        num_bytes = sum(len(word.encode()) + 1 for word in (text or "").split()) + 1
        assert code_length == pytest.approx(
            {"bits": bits, "bytes": num_bytes, "bits_per_byte": bits / num_bytes}
        )


@pytest.mark.parametrize("common_words", [0, 10, 10**5])
def test_unigram_scores_match_reference_implementation(spark, common_words):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    training_rows = [
        *((n, generate_text(n, 100)) for n in range(20)),
        (0, generate_text(0, 100)),
        (21, None),
        (22, "É"),
    ]
    rows = [
        *training_rows,
        (23, "é unseen BA"),
        (None, ""),
        (24, generate_text(3, 250_000)),
    ]
    token_counts = Counter(
        token for _, text in training_rows for token in tokenize(text)
    )
    expected = []
    for doc_id, text in rows:
        counts = [token_counts[token] for token in tokenize(text)]
        score = np.log10(
            (np.array(counts) + 1) / (token_counts.total() + len(token_counts) + 1)
        ).sum()
        expected.append((doc_id, len(counts), np.count_nonzero(counts), score))
    word_counts = count_words(documents(spark, training_rows))
    scores_df = compute_unigram_scores(
        documents(spark, rows), word_counts, common_words=common_words
    )
    assert collect_rows(scores_df) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    (bpb,) = bits_per_byte(
        spark, fit_language_model(empty_df, table_bits=8), "some text"
    )
    assert bpb == pytest.approx(8, abs=0.2)
    scores_df = compute_unigram_scores(
        documents(spark, [(1, "a b")]), count_words(empty_df)
    )
    assert collect_rows(scores_df) == [(1, 3, 0, 0)]
