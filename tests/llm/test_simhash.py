import random
import re
import string
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.llm import simhash
from coursecast.llm.components import EDGE_SCHEMA, connected_components
from coursecast.llm.simhash import SimHashConfig
from coursecast.operators.tables import create_local_df
from tests.llm.made_up import (
    make_df_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tests.support import sort_records, rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, radius):
    groups = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) & ALL_BITS).bit_count() <= radius and groups[a] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def corpus():
    docs = [(n, prose(n, 200), "a") for n in range(30)]
    docs += [(100 + n, prose(7, 200).upper(), "b") for n in range(30)]
    docs += [
        (200 + n, f"{prose('near', 900)} {prose(n, n % 4)}", "a") for n in range(30)
    ]
    return docs + make_edge_case_documents()


@given(st.text("aB É\t\n\x0b\x1c\x85\xa0漢", max_size=40))
@settings(deadline=None)
def test_fingerprint_matches_reference(text):
    assert SimHashConfig().fingerprint(
        text.encode()
    ) & ALL_BITS == reference_fingerprint(text)


def test_any_four_bits_are_excluded_by_at_least_one_mask():
    masks = simhash.covering_masks(4)
    masks_by_bit = [
        sum(1 << n for n, mask in enumerate(masks) if mask >> bit & 1)
        for bit in range(64)
    ]
    assert len(masks) == 31
    assert min((mask & ALL_BITS).bit_count() for mask in masks) >= 32
    assert all(
        a | b | c | d != 2**31 - 1 for a, b, c, d in combinations(masks_by_bit, 4)
    )


@given(st.integers(0, 5), st.data())
@settings(deadline=None)
def test_refined_masks_extend_parent_and_preserve_coverage(radius, data):
    flipped = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=radius))
    )
    mask = 0
    while (~mask & ALL_BITS).bit_count() > radius:
        refined_masks = simhash.covering_masks(radius, mask)
        assert all(refined & mask == mask != refined for refined in refined_masks)
        mask = data.draw(
            st.sampled_from(
                [refined for refined in refined_masks if not refined & flipped]
            )
        )


def test_oversized_buckets_preserve_connectivity(spark):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    for base in (fingerprints.pop(), fingerprints.pop()):
        fingerprints += [
            base ^ sum(1 << bit for bit in rng.sample(range(63), 4)) for _ in range(150)
        ]
    df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges_df = simhash.link_fingerprints(df, SimHashConfig(bucket_size=16))
    roots = {
        fp: min(group) for fp, group in brute_force_groups(fingerprints, 4).items()
    }
    assert 62 < len(set(roots.values())) < 250
    assert dict(rows(connected_components(edges_df))) == {
        fp: root for fp, root in roots.items() if fp != root
    }


@pytest.mark.usefixtures("large_scale")
def test_connected_components_span_partitions(spark):
    path = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 200)],
        (700, 700),
    ]
    components_df = connected_components(create_local_df(spark, edges, EDGE_SCHEMA))
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert dict(rows(components_df)) == expected


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, _ in corpus()
    ]
    groups = brute_force_groups([fp for _, fp in fingerprints], 4)

    def get_component_id(fp):
        return min(
            (n for n, v in fingerprints if v in groups[fp] and n is not None),
            default=None,
        )

    docs_df = make_df_with_conflicting_columns(spark, corpus())
    expected = [
        (doc_id, f"{fp:016x}", get_component_id(fp)) for doc_id, fp in fingerprints
    ]
    assert max(map(len, groups.values())) > 3
    assert rows(simhash.find_near_duplicate_groups(docs_df)) == sort_records(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected_ids = [
        (get_component_id(root),) for root in {min(group) for group in groups.values()}
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == sort_records(expected_ids)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(
        make_df_with_conflicting_columns(spark, [])
    ).isEmpty()


def test_plan_has_no_sort_without_duplicate_rows(spark, sample_dir, capsys):
    simhash.drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    assert "Sort" not in capsys.readouterr().out
