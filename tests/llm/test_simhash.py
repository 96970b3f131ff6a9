import re
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    generate_text,
    create_docs_df,
)
from wherewhen.llm.queries import simhash_groups
from wherewhen.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    with_group_representative,
)
from wherewhen.runtime import create_local_dataframe, checkpoint_and_count


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hash_bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            str(int(2 * hash_bits[bit::64].count("1") > len(shingles)))
            for bit in range(64)
        ),
        2,
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def brute_force_groups(ids, fingerprints, max_distance=3):
    components = {bits: {bits} for bits in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (doc_id, bits) for doc_id, bits in zip(ids, fingerprints) if doc_id is not None
    ]
    return [
        min(
            (doc_id for doc_id, other in docs_with_id if other in components[bits]),
            default=None,
        )
        for bits in fingerprints
    ]


def make_random_walk_fingerprints(seed):
    """Generate random walks with up to five bit flips per step, plus a dense cluster sharing its upper 32 bits."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return fingerprints + [0xABCD1234 << 32 | rng.getrandbits(17) for _ in range(150)]


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(block_size=4),
        SimHash(segments=4, max_distance=5),
        SimHash(max_distance=0),
    ],
)
def test_indexed_grouping_matches_brute_force(spark, settings):
    fingerprints = make_random_walk_fingerprints(settings.max_distance)
    ids = Random(1).sample(range(10**6), len(fingerprints))
    checkpointed = checkpoint_and_count(
        create_local_dataframe(
            spark,
            zip(ids, map(signed, fingerprints)),
            "doc_id bigint, fingerprint bigint",
        )
    )
    actual = (
        with_group_representative(checkpointed, "doc_id", settings)
        .select("doc_id", "first")
        .collect()
    )
    assert sorted(actual) == sorted(
        zip(ids, brute_force_groups(ids, fingerprints, settings.max_distance))
    )


def test_edge_case_rows_match_reference_fingerprints_and_groups(odd_docs):
    ids = [row[0] for row in EDGE_CASE_ROWS]
    fingerprints = [plain_fingerprint(row[1]) for row in EDGE_CASE_ROWS]
    expected = zip(
        ids, map(signed, fingerprints), brute_force_groups(ids, fingerprints)
    )
    assert normalize_rows(near_duplicate_groups(odd_docs).collect()) == normalize_rows(
        expected
    )


def test_deduplicates_edge_case_rows_to_one_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        row for row in EDGE_CASE_ROWS if row[0] not in (-13, -6, 101) and any(row)
    }
    assert normalize_rows(
        row[:4] for row in deduplicated_df.collect()
    ) == normalize_rows(expected)


def test_keeps_lowest_id_in_large_group_of_exact_and_near_duplicates(spark):
    text = generate_text("hot", 3_000)
    rows = [
        (1, generate_text(1, 99)),
        (2, generate_text(2, 99)),
        *((n, text + " again" * (n % 3)) for n in range(5, 200)),
    ]
    assert sorted(
        row.doc_id
        for row in drop_near_duplicates(create_docs_df(spark, rows)).collect()
    ) == [1, 2, 5]


def test_empty_input_returns_no_groups(no_docs):
    assert (
        near_duplicate_groups(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_sample_documents_match_brute_force_groups(spark, medium_dir):
    ids, texts = (
        pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        [f"{bits:016x}" for bits in fingerprints],
        brute_force_groups(ids, fingerprints),
    )
    assert sorted(simhash_groups(spark, medium_dir).collect()) == sorted(expected)
