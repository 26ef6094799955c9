import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesmart.llm.repeats import remove_repeats, find_repeat_groups
from seriesmart.llm.segments import split_into_segments
from seriesmart.llm.suffix_array import (
    LEFT_DIVERSE,
    find_maximal_intervals,
    build_suffix_array,
)
from tests.llm.corpus import documents, sort_rows, generate_text
from tests.support import collect_rows

BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 1, 200]), max_size=30).map(bytes), min_size=1
)


def reference_remove_repeats(rows, window):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        first_doc_by_window |= {
            text[pos : pos + window]: doc_id for pos in range(len(text) - window + 1)
        }
    for doc_id, text in rows:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[pos : pos + window]] < doc_id
            ):
                removal_mask[pos : pos + window] = b"\1" * window
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            b for b, drop in zip(text, removal_mask) if not drop
        )


def reference_maximal_repeats(texts, min_length):
    occurrences_by_substring = defaultdict(set)
    for doc, text in enumerate(texts):
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                occurrences_by_substring[text[start:stop]].add((doc, start))

    def is_diverse(occurrences, offset):
        neighbors = {
            texts[doc][max(pos + offset, 0) : pos + offset + 1]
            for doc, pos in occurrences
        }
        return b"" in neighbors or len(neighbors) > 1

    return {
        (len(substring), frozenset(occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len(occurrences) > 1
        and is_diverse(occurrences, -1)
        and is_diverse(occurrences, len(substring))
    }


def make_edge_case_corpus():
    rng = random.Random(0)
    passage = generate_text(100, 80)
    line = generate_text(101, 14)
    texts = [
        generate_text(n, 60) + rng.choice([line, passage, ""]) + generate_text(-n, 9)
        for n in range(60)
    ]
    texts += [passage[: rng.randrange(200)] + "#" + passage[200:] for _ in range(20)]
    texts += [None, "", "é" * 400, "é" * 24, "é" * 25]
    texts += ["ab " * 300, "ab " * 17, "\0" * 70, "\0" * 51]
    texts += [
        generate_text(7, 250_000),
        passage[:25],
        passage[25:60],
        generate_text(102, 30) * 3,
    ]
    ids = rng.sample(range(-50, 10**12, 10**9), len(texts))
    return [*zip(ids, texts), (ids[3], texts[3]), (ids[4], passage), (None, passage)]


@pytest.mark.parametrize("window, cell_suffixes", [(50, 2048), (50, 3), (13, 8)])
def test_remove_repeats_matches_brute_force(spark, window, cell_suffixes):
    rows = make_edge_case_corpus()
    result = remove_repeats(documents(spark, rows), window, cell_suffixes).collect()
    actual = [
        (i, size, list(map(tuple, spans)), bytes(cleaned))
        for i, size, spans, cleaned in result
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, window))


def test_repeat_group_contains_all_occurrences(spark):
    line = generate_text(101, 14)
    texts = [
        (generate_text(n, 20) + line * (1 + n % 2) + generate_text(-n, 5)).encode()
        for n in range(30)
    ]
    docs_df = documents(spark, ((doc, text.decode()) for doc, text in enumerate(texts)))
    groups = defaultdict(list)
    for row in find_repeat_groups(docs_df, cell_suffixes=4).collect():
        groups[row.repeat_id].append(row)
    assert groups
    for members in groups.values():
        (substring,) = {
            texts[row.doc_id][row.start : row.start + row.length] for row in members
        }
        pattern = re.compile(b"(?=%s)" % re.escape(substring))
        occurrences = [
            (d, match.start())
            for d in range(30)
            for match in pattern.finditer(texts[d])
        ]
        assert sorted((row.doc_id, row.start) for row in members) == occurrences
        assert {row.occurrences for row in members} == {len(occurrences)}
        assert {row.first_doc for row in members} == {occurrences[0][0]}


def test_long_passage_forms_single_maximal_group(spark):
    passage = generate_text(5, 400)
    docs_df = documents(
        spark, [(7, f"1{passage}2"), (3, f"345{passage}"), (9, f"{passage}6")]
    )
    groups_df = find_repeat_groups(docs_df)
    passage_length = len(passage.encode())
    assert collect_rows(groups_df, "doc_id start") == [(3, 3), (7, 1), (9, 0)]
    assert set(collect_rows(groups_df, "length occurrences first_doc")) == {
        (passage_length, 3, 3)
    }


@given(BYTE_STRINGS_STRATEGY.filter(any), st.integers(1, 4))
def test_maximal_intervals_match_brute_force(texts, min_length):
    suffixes = [
        (doc, start) for doc, text in enumerate(texts) for start in range(len(text))
    ]
    lengths = np.array([len(texts[doc]) - start for doc, start in suffixes])
    prev_bytes = np.array(
        [texts[doc][start - 1] if start else LEFT_DIVERSE for doc, start in suffixes]
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    suffix_array, lcp = build_suffix_array(data, np.arange(len(data)), lengths)
    actual = {
        (
            length,
            frozenset(
                suffixes[suffix] for suffix in suffix_array[first : first + count]
            ),
        )
        for length, first, count in find_maximal_intervals(
            lcp, prev_bytes[suffix_array], min_length
        ).T
    }
    assert actual == reference_maximal_repeats(texts, min_length)


@given(BYTE_STRINGS_STRATEGY, st.integers(1, 20))
def test_identical_windows_share_segment_anchor(texts, window):
    anchor_by_window, covered_positions = {}, []
    for doc, start, length, _, anchor in zip(*split_into_segments(texts, window)):
        for pos in range(start, start + length - window + 1):
            covered_positions.append((doc, pos))
            assert (
                anchor_by_window.setdefault(texts[doc][pos : pos + window], anchor)
                == anchor
            )
    window_counts = (len(text) - window + 1 for text in texts)
    assert covered_positions == [
        (doc, pos) for doc, count in enumerate(window_counts) for pos in range(count)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    result_df = remove_repeats(documents(spark, rows))
    assert [row.removed for row in result_df.collect()] == [[]] * len(rows)
