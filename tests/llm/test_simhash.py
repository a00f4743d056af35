from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    min_reachable_nodes,
    random_text,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, settings
from tillhouse.llm import jobs, simhash
from tillhouse.llm.corpus import read_table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_duplicates(texts: list, max_distance: int = 3) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (left, right)
        for left, right in pairs
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= max_distance
    ]
    component_ids = min_reachable_nodes(range(len(texts)), edges)
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in range(len(texts))
    ]


def make_near_duplicates(
    rng: random.Random, count: int, num_words: int = 150
) -> list[str]:
    words = [str(rng.random()) for _ in range(num_words)]
    return [
        " ".join(word for word in words if rng.random() > 1 / num_words)
        for _ in range(count)
    ]


@pytest.mark.parametrize("fingerprints", [10, 10**6, 10**9, 10**12, 10**15])
def test_fingerprints_differing_in_any_three_bytes_share_an_index_key(fingerprints):
    masks = simhash.index_masks(fingerprints, 3, 4096)
    for differing_bytes in combinations(range(8), 3):
        assert any(
            mask & sum(0xFF << 8 * position for position in differing_bytes) == 0
            for mask in masks
        )


def test_edge_case_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "two\twords",
        "äöü STRAßE",
        "a b c d",
        "a b c a b c",
        *make_near_duplicates(random.Random(0), 30),
    ]
    result_df = jobs.simhash_duplicates(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(result_df) == brute_force_duplicates(texts)


@pytest.mark.parametrize(("max_distance", "block_rows"), [(3, 8), (2, 2)])
def test_tiled_and_intersected_posting_lists_find_all_near_duplicates(
    spark, tmp_path, max_distance, block_rows
):
    rng = random.Random(1)
    texts = (
        [random_text(rng, 40) for _ in range(60)]
        + make_near_duplicates(rng, 80)
        + ["the same text"] * 100
    )
    texts += [text for _ in range(30) for text in make_near_duplicates(rng, 3)]
    rng.shuffle(texts)
    docs_df = read_table(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts))), "documents"
    )
    with settings(spark, LARGE_DATA_CONF):
        groups_df = simhash.near_duplicate_texts(
            docs_df, max_distance=max_distance, block_rows=block_rows
        )
        assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
            row[::2] for row in brute_force_duplicates(texts, max_distance)
        ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, tmp_path
):
    expected_rows = [
        (None, "alone"),
        (1, "first text"),
        (3, "other"),
        (4, None),
        (6, "twice"),
    ]
    duplicate_rows = [
        (None, "first text"),
        (2, "First  Text"),
        (3, "first text"),
        (5, " "),
        (6, "twice"),
        (7, "twice"),
    ]
    docs_df = read_table(
        spark,
        write_corpus(tmp_path, documents=duplicate_rows + expected_rows),
        "documents",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected_rows
    )
