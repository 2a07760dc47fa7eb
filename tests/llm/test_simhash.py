"""Compare SimHash groups with brute-force fingerprints and connected components."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from templatelens.llm import frames, simhash
from templatelens.operators import joins
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents, make_edge_case_rows, generate_prose


def compute_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return rows with a hot key and a near-duplicate chain, plus their fingerprints and groups."""
    words, rows = generate_prose("chain", 700).split(), make_edge_case_rows()
    for step in range(40):
        words[17 * step] = "changed"
        rows.append((500 - step, " ".join(words)))
    rows += [(n, generate_prose(n)) for n in range(20)] + [
        (n, generate_prose(3).upper()) for n in range(20, 60)
    ]
    rows += [
        (None, generate_prose(4)),
        (None, "no id"),
        (0, generate_prose(0)),
        (70, generate_prose(70, 30_000)),
    ]
    fingerprints = [to_signed_int64(compute_simhash(text)) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 3)
    )
    assert max(map(len, components.values())) > 5
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    doc_ids = {
        members: [doc_id for doc_id, fp in docs_with_ids if fp in members]
        for members in components.values()
    }
    return (
        rows,
        fingerprints,
        [
            (components[fp], min(doc_ids[components[fp]], default=None))
            for fp in fingerprints
        ],
    )


def test_groups_match_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    rows, fingerprints, groups = corpus
    expected = [
        (row[0], fp, canonical_id)
        for row, fp, (_, canonical_id) in zip(rows, fingerprints, groups)
    ]
    assert_same_rows(
        simhash.group_near_duplicates(make_documents(spark, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, _, groups = corpus
    docs_df = make_documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(docs_df))
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(canonical_id,) for _, canonical_id in set(groups)],
    )


@pytest.mark.parametrize(
    "distance, broadcast_limit", [(3, joins.BROADCAST_LIMIT_BYTES), (1, 0)]
)
def test_splitting_skewed_buckets_preserves_components(
    spark, monkeypatch, distance, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [63, *rng.sample(range(63), 10 * distance + 3)]
    bit_flips = (rng.sample(variable_bits, rng.randrange(8)) for _ in range(500))
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = spark.createDataFrame(
        [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        simhash.find_spanning_edges(fingerprints_df, distance, bucket_limit=48)
    )
    expected = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert (
        find_connected_components(fingerprints, edges) == expected
        and len(set(expected.values())) > 20
    )


def test_empty_table(spark):
    assert simhash.group_near_duplicates(make_documents(spark, [])).collect() == []
