import random

from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_leaks,
)
from seriesmart.llm.words import normalize_text
from tests.llm.corpus import documents, make_df, generate_text
from tests.support import collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def reference_leaks(items, text, error_rate):
    scored = (
        (
            i,
            normalize_text(item),
            reference_edit_distance(normalize_text(item), normalize_text(text)),
        )
        for i, item in items
    )
    return [
        (i, distance)
        for i, item, distance in scored
        if item and distance <= int(len(item) * error_rate)
    ]


def apply_random_edits(text, num_edits, rng):
    """Apply random insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab ", max_size=25).map(str.encode), max_size=4),
    st.lists(st.text("ab ", max_size=60).map(str.encode), min_size=1, max_size=4),
    st.sampled_from([0, 0.1, 0.3, 0.5]),
)
def test_candidate_filter_has_no_false_negatives(items, texts, error_rate):
    items = list(enumerate(items))
    assert BenchmarkMatcher(items, error_rate, 1)(texts) == [
        reference_leaks(items, text, error_rate) for text in texts
    ]


def test_long_items_near_edit_distance_threshold():
    rng, item = random.Random(0), generate_text(1, 40)
    texts = [
        f"{generate_text(n, 9)} {apply_random_edits(item, n % 30, rng)} end".encode()
        for n in range(60)
    ]
    for error_rate in (0.02, 0.1):
        matches = BenchmarkMatcher([(1, item.encode())], error_rate, 20)(texts)
        assert matches == [
            reference_leaks([(1, item.encode())], text, error_rate) for text in texts
        ]
        assert any(matches) and not all(matches)


def test_edge_case_rows_and_multi_block_benchmark(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 30)
    items = [(1, first), (1, first), (2, second), (None, generate_text(3, 30))]
    items += [(3, None), (4, ""), (5, "ba")]
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    rows = [
        (1, generate_text(9, 250_000) + first.upper()),
        (2, f"{second} {first[:50]}x{first[50:]}"),
    ]
    rows += [
        (3, None),
        (4, ""),
        (5, first[:90]),
        (5, first[:90]),
        (None, generate_text(3, 30)),
    ]
    docs = documents(spark, rows)
    expected = [(None, [None], [0]), (1, [1], [0]), (2, [1, 2], [1, 0])]
    expected += [(doc_id, [], []) for doc_id in (3, 4, 5, 5)]
    for block_bytes in (10**6, 250):
        leaks_df = find_leaks(docs, benchmark, block_bytes=block_bytes)
        assert collect_rows(leaks_df, "doc_id leaks.item_id leaks.distance") == expected
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df, "doc_id") == [(3,), (4,), (5,), (5,)]


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []),
            make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 30))]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
