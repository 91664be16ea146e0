"""Tests for SimHash fingerprinting and near-duplicate grouping against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from salesloom.llm import hamming_join, queries
from salesloom.llm.gray_index import near_pairs, spanning_edges
from salesloom.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_colliding_columns_preserved,
    make_df,
    groups_of,
    edge_case_documents,
    prose,
    with_colliding_columns,
    split_words,
)
from tests.support import collect_tuples


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def near_groups(fingerprints: set[int], distance: int = 3) -> dict:
    edges = (
        p
        for p in combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= distance
    )
    return groups_of(fingerprints, edges)


def group_by_brute_force(documents: list[tuple]) -> list[tuple]:
    hashed_docs = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in documents]
    groups = near_groups({fingerprint for _, fingerprint in hashed_docs})
    docs_with_id = sorted(
        (row for row in hashed_docs if row[0] is not None), reverse=True
    )
    min_doc_ids = {groups[fingerprint]: doc_id for doc_id, fingerprint in docs_with_id}
    return [
        (doc_id, simhash, min_doc_ids.get(groups[simhash]))
        for doc_id, simhash in hashed_docs
    ]


def make_clustered_fingerprints(seed: int, size: int) -> set[int]:
    """Generate clustered fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(8))]
    while len(fingerprints) < size:
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return set(fingerprints)


@settings(deadline=None, database=None, max_examples=40)
@given(seed=st.integers(), cut=st.integers(1, 60), distance=st.integers(0, 6))
def test_near_pairs_matches_brute_force(seed, cut, distance):
    left, right = np.split(
        np.array(sorted(make_clustered_fingerprints(seed, 90)), np.uint64), [cut]
    )
    cross_mask = np.bitwise_count(left[:, None] ^ right) <= distance
    self_mask = np.triu(np.bitwise_count(left[:, None] ^ left) <= distance, 1)
    for other, mask in ((right, cross_mask), (None, self_mask)):
        actual = [
            pair
            for indices in near_pairs(left, other, distance)
            for pair in zip(*indices)
        ]
        assert sorted(actual) == list(zip(*mask.nonzero()))


def test_dense_component_yields_one_edge_per_non_root_member():
    members, roots = spanning_edges(np.arange(4096, dtype=np.uint64), None, 3)
    assert len(members) == 4095 and set(roots) == {0}


@pytest.mark.parametrize(("distance", "page_size"), [(3, 5), (4, 1000), (0, 50)])
def test_hamming_join_components_match_brute_force(
    spark, store, as_if_large, monkeypatch, distance, page_size
):
    monkeypatch.setattr(hamming_join, "FAN_BITS", 3)
    fingerprints = make_clustered_fingerprints(distance, 700)
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    df = make_df(spark, zip(signed), "fingerprint long")
    edges = hamming_join.build_hamming_edges(df, distance, store, page_size).collect()
    actual = groups_of(fingerprints, ((src % 2**64, dst % 2**64) for src, dst in edges))
    assert actual == near_groups(fingerprints, distance)


def test_edge_case_grouping_matches_brute_force(spark, either_size):
    variants = [(20 + n, prose(5, 400) + " more" * n, "a") for n in range(30)]
    documents_df = with_colliding_columns(
        make_df(spark, edge_case_documents() + variants, DOCUMENT_SCHEMA), "fingerprint"
    )
    rows = group_near_duplicates(documents_df).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )
    assert actual == Counter(group_by_brute_force(edge_case_documents() + variants))


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(5, 2000)
    duplicates = [
        (None, text, "a"),
        (21, text.replace("ka", "KA"), "a"),
        *[(20, f"{text} x", "a")] * 3,
    ]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(
            make_df(spark, edge_case_documents() + duplicates, DOCUMENT_SCHEMA)
        )
    )
    rows = deduplicated_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [-9, 1, 4, 5, 6, 7, 8, 20, None]
    )
    assert {row.text for row in rows if row.doc_id in (8, 20)} == {
        prose(3, 70),
        f"{text} x",
    }
    assert_colliding_columns_preserved(rows)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_df(spark, [], DOCUMENT_SCHEMA)).count() == 0


def test_corpus_grouping_matches_brute_force(spark, medium_tables):
    documents_df = queries.read_corpus_table(spark, medium_tables, "documents")
    grouped = group_by_brute_force(collect_tuples(documents_df, "doc_id", "text"))
    expected = [
        (doc_id, f"{simhash:016x}", min_doc_id)
        for doc_id, simhash, min_doc_id in grouped
    ]
    assert (
        collect_tuples(queries.near_copy_components(spark, medium_tables)) == expected
    )
