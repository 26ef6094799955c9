from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesmart.llm import tokens
from seriesmart.llm.packing import (
    PACKET_COST,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from seriesmart.llm.tokens import TokenEncoder, read_vocabulary
from tests.llm.corpus import make_df, generate_text

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TokenEncoder(vocabulary, "I")


def reference_round_robin(totals, weights, window, packet):
    """Return each queue's packet start offsets by simulating the rounds sequentially."""
    remaining = totals.copy()
    deficits = np.zeros_like(totals)
    offset = 0
    starts = defaultdict(list)
    while remaining.any():
        shares = (
            weights * (remaining > 0)
            if (weights * (remaining > 0)).any()
            else totals * (remaining > 0)
        )
        deficits += np.ceil(
            shares / shares.sum() * window / packet * PACKET_COST
        ).astype(int)
        for queue in range(len(totals)):
            while remaining[queue] and deficits[queue] >= PACKET_COST:
                starts[queue].append(offset)
                size = min(packet, remaining[queue])
                deficits[queue] -= PACKET_COST
                remaining[queue] -= size
                offset += size
    return starts


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 400), st.integers(0, 50)), min_size=1),
    st.integers(1, 9),
)
def test_round_robin_positions_match_sequential_simulation(queues, packet):
    totals, weights = map(np.array, zip(*queues))
    scheduler = DeficitRoundRobin(totals, weights, 32, packet)
    for queue, starts in reference_round_robin(totals, weights, 32, packet).items():
        assert scheduler.positions(queue, np.arange(len(starts))).tolist() == starts


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*" \n\x1c .,!'sA1éÉİΣ́", "<|endoftext|>", "<|ENDOFTEXT|>"])
        | st.text(max_size=3)
    ).map("".join)
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, text):
    assert encoder.by_word
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert decode_token_ids(encoder.encode(text.encode())) == expected


def test_encoding_matches_tokenizer_for_all_latin_characters(encoder):
    text = " ".join(
        f"{letter}a{letter}{letter}, I{letter}" for letter in map(chr, range(0x250))
    )
    assert (
        decode_token_ids(encoder.encode(text.encode()))
        == encoder.tokenizer.encode(text).ids
    )


def test_word_cache_size_is_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 64)
    encoder = TokenEncoder(vocabulary, "I")
    text = generate_text(0, 3000)
    assert (
        decode_token_ids(encoder.encode(text.encode()))
        == encoder.tokenizer.encode(text).ids
    )
    assert len(encoder) <= 64


def test_whitespace_preserving_tokenizer_encodes_full_text():
    encoder = TokenEncoder(read_vocabulary("byte_bpe_50k.json"), "I")
    text = "Two  Words\n"
    assert (
        decode_token_ids(encoder.encode(text.encode()))
        == encoder.tokenizer.encode(text).ids
    )


def test_packing_fills_windows_and_preserves_all_tokens(spark, vocabulary):
    rows = [(n, generate_text(n, 20 + 9 * n), f"source {n % 7 % 4}") for n in range(60)]
    rows += [
        (60, None, None),
        (61, "", "rare"),
        (62, generate_text(1, 250_000), None),
        (None, "x", "rare"),
    ]
    segments_df = pack_documents(
        make_df(spark, DOCS_SCHEMA, [*rows, rows[0]]), vocabulary, 2, window=512
    )
    windows = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(segments_df).collect()
    }
    assert sorted(windows) == list(range(len(windows)))
    assert {len(windows[sequence_id]) for sequence_id in range(len(windows) - 1)} == {
        512
    }

    actual, spans = Counter(), defaultdict(list)
    for segment in segments_df.collect():
        ids = windows[segment.sequence_id][
            segment.offset : segment.offset + segment.length
        ]
        actual.update(
            (segment.doc_id, segment.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, segment.start)
        )
        spans[segment.sequence_id].append((segment.offset, segment.length))
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = Counter()
    for doc_id, text, _ in [*rows, rows[0]]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    for offsets, lengths in (
        zip(*sorted(window_spans)) for window_spans in spans.values()
    ):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))


def test_windows_match_target_mixture_until_sources_are_exhausted(spark, vocabulary):
    rows = [(n, generate_text(n, 300), "abcd"[n % 4]) for n in range(200)]
    weights = {"a": 6, "b": 3, "c": 1, "absent": 5}
    windows = defaultdict(Counter)
    segments_df = pack_documents(
        make_df(spark, DOCS_SCHEMA, rows), vocabulary, 2, weights, window=1000, packet=4
    )
    for segment in segments_df.collect():
        windows[segment.sequence_id][segment.source] += segment.length
    last_window = {
        source: max(n for n, counts in windows.items() if counts[source])
        for source in "abc"
    }
    assert 20 < last_window["a"] < last_window["b"] - 5
    for sequence_id in range(last_window["a"] - 1):
        assert windows[sequence_id] == pytest.approx(
            {"a": 600, "b": 300, "c": 100}, abs=8
        )
    for sequence_id in range(last_window["a"] + 2, last_window["b"] - 1):
        assert windows[sequence_id] == pytest.approx({"b": 750, "c": 250}, abs=8)
    assert not any(windows[sequence_id]["d"] for sequence_id in range(last_window["c"]))


def test_preserves_source_proportions_with_many_sources(spark, vocabulary):
    rows = [
        (n, generate_text(n, 60), f"site {n // 2}" if n > 1 else None)
        for n in range(800)
    ]
    rows.append((800, generate_text(800, 16_000), "one long book"))
    segments = pack_documents(
        make_df(spark, DOCS_SCHEMA, rows), vocabulary, 2
    ).collect()
    total_tokens = sum(segment.length for segment in segments)
    position = 0
    quarter_counts = defaultdict(lambda: np.zeros(4))
    ids_by_doc = defaultdict(list)
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 4096)
        assert segment.start == len(ids_by_doc[segment.doc_id])
        ids_by_doc[segment.doc_id] += decode_token_ids(segment.ids)
        quarter_counts[segment.source][4 * position // total_tokens] += segment.length
        position += segment.length
    tokenizer = Tokenizer.from_str(vocabulary)
    assert ids_by_doc == {n: [*tokenizer.encode(text).ids, 2] for n, text, _ in rows}

    book_counts = quarter_counts.pop("one long book")
    assert book_counts == pytest.approx(book_counts.mean(), rel=0.1)
    assert (
        max(abs(counts - counts.mean()).max() for counts in quarter_counts.values())
        <= 2 * 16
    )


def test_empty_input(spark, vocabulary):
    assert pack_documents(make_df(spark, DOCS_SCHEMA, []), vocabulary, 2).count() == 0
