import random
import re
from functools import reduce
from itertools import combinations
from operator import xor

import pytest
import xxhash

from seriesmart.llm.components import connected_components
from seriesmart.llm.simhash import (
    anchor_flips,
    drop_near_duplicates,
    near_duplicates,
    with_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    make_df,
    sort_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import collect_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    fingerprint = sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(fingerprint)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def reference_groups(fingerprints, max_distance):
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in groups[a]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


def to_group_sets(pairs):
    members_by_group = {}
    for member, group in pairs:
        members_by_group.setdefault(group, set()).add(member)
    return set(map(frozenset, members_by_group.values()))


def test_fingerprints_and_components_match_brute_force(spark):
    long_text = generate_text(1, 3000)
    texts = [
        long_text,
        long_text + " one more",
        "An edit " + long_text,
        generate_text(2, 40_000),
    ]
    texts += ["a b", "A\tB\n", "É", "é"]
    texts += [
        None,
        "",
        " \n",
        "x y z w",
        *(generate_text(seed % 20, 60) for seed in range(30)),
    ]
    rows = [*enumerate(texts), (4, "a b"), (None, long_text), (None, "alone")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = reference_groups(fingerprints, 3)

    def get_component_id(value):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in groups[value] and i is not None
        ]
        return min(ids, default=None)

    expected = [
        (doc_id, value, get_component_id(value))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert collect_rows(near_duplicates(documents(spark, rows))) == sort_rows(expected)
    assert get_component_id(fingerprints[1]) == 0


@pytest.mark.parametrize(
    "distance, slice_rows", [(3, 2048), (3, 16), (0, 2048), (6, 64)]
)
def test_duplicate_groups_match_brute_force_with_skewed_anchors(
    spark, distance, slice_rows
):
    rng, fingerprints = random.Random(distance), []

    def flip_random_bits(value, num_bits):
        return to_signed_int64(
            value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
        )

    for pair_index in range(300):
        fingerprints.append(to_signed_int64(rng.getrandbits(64)))
        fingerprints.append(
            flip_random_bits(fingerprints[-1], distance + pair_index % 2)
        )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 4)) for _ in range(300)
    ]
    for _ in range(40):
        fingerprints.append(flip_random_bits(fingerprints[-1], distance))
    df = make_df(spark, "fingerprint long", zip(fingerprints)).select("fingerprint")
    actual = to_group_sets(
        collect_rows(with_duplicate_groups(df, distance, slice_rows))
    )
    assert actual == set(reference_groups(fingerprints, distance).values())


def test_anchors_cover_all_bit_strings_with_radius_one():
    flips_by_syndrome = anchor_flips(8, 2)

    def compute_syndrome(value):
        return reduce(xor, (bit for bit in range(8) if value >> bit & 1), 0)

    anchors = [value for value in range(256) if compute_syndrome(value) == 0]
    for value in range(256):
        flips = flips_by_syndrome[compute_syndrome(value)]
        assert flips[0].bit_count() <= 1
        nearby_anchors = {
            anchor for anchor in anchors if (anchor ^ value).bit_count() <= 2
        }
        assert {value ^ flip for flip in flips} == nearby_anchors


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(1000, 2000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200)),
        (7, 500),
        (900, 900),
    ]
    actual = to_group_sets(
        collect_rows(connected_components(make_df(spark, "a long, b long", edges)))
    )
    assert actual == {frozenset(chain), frozenset([500, *range(200)])}


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    a, b, c, d = (generate_text(seed, 2000) for seed in range(4))
    rows = [(5, a), (3, a + " end"), (None, a), (7, b), (7, b), (7, c), (None, d)]
    rows += [(8, None), (9, "")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, a + " end"), (7, b), (7, c), (None, d), (8, None)]
    assert collect_rows(deduplicated_df, "doc_id text") == sort_rows(expected)


def test_deduplication_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = session.range(3).selectExpr(
        "nullif(id, 1) AS doc_id", "string(id) AS text"
    )
    plan_above_scan, _, _ = get_physical_plan(drop_near_duplicates(docs_df)).partition(
        "Range ("
    )
    assert plan_above_scan.count("Exchange") == 1


def test_near_duplicates_handles_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
