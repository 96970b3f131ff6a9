import hashlib
import re
from collections import Counter

import pytest
import xxhash

from tests.comparing import get_executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows
from wherewhen.llm.queries import sharded_documents
from wherewhen.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


def reference_lookup_table(weights, size):
    """Build a Maglev lookup table: each shard in turn takes the first free slot in its own permutation."""
    digests = {shard: hashlib.sha256(b"%d" % shard).hexdigest() for shard in weights}
    next_slot = {
        shard: int(digest[:16], 16) % size for shard, digest in digests.items()
    }
    shard_by_slot = {}
    fill_order = sorted(Counter(weights).elements())
    while len(shard_by_slot) < size:
        shard = fill_order[len(shard_by_slot) % len(fill_order)]
        while next_slot[shard] in shard_by_slot:
            next_slot[shard] = (
                next_slot[shard] + int(digests[shard][16:32], 16) % (size - 1) + 1
            ) % size
        shard_by_slot[next_slot[shard]] = shard
    return [shard_by_slot[slot] for slot in range(size)]


@pytest.mark.parametrize(("turns", "size"), [({0: 1}, 2), ({9: 1, 4: 3, 70: 2}, 101)])
def test_lookup_table_matches_reference(turns, size):
    assert build_lookup_table(turns, size) == reference_lookup_table(turns, size)


def test_slot_counts_are_proportional_to_shard_weights():
    assert set(Counter(build_lookup_table(64)).values()) == {1_024, 1_025}
    assert Counter(build_lookup_table({9: 1, 4: 3}, size=101)) == {4: 76, 9: 25}
    assert build_lookup_table({9: 1, 4: 3}, size=101) == build_lookup_table(
        {4: 3, 9: 1}, size=101
    )


def test_removing_a_shard_remaps_few_slots_of_other_shards():
    before = build_lookup_table(50)
    after = build_lookup_table({shard: 1 for shard in range(50) if shard != 17})
    assert (
        17 not in after
        and sum(old not in (new, 17) for old, new in zip(before, after))
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"),
    [(4, 100), (4, 1), (4, 2**31 - 1), (0, 101), (102, 101), ({1: 0}, 101)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assignment_is_balanced_and_avoids_shuffles_and_python_udfs(spark):
    sharded_df = assign_shards(spark.range(100_000), 10, key="id")
    assert "BroadcastHashJoin" in get_executed_plan(sharded_df) and not re.search(
        r"\bExchange|Python|Arrow", get_executed_plan(sharded_df)
    )
    assert all(
        9_600 < count < 10_400
        for _, count in sharded_df.groupBy("shard").count().collect()
    )


def test_writes_edge_case_rows_once_and_colocates_equal_keys(
    odd_docs, no_docs, tmp_path
):
    written_df = write_shards(
        assign_shards(odd_docs, 5, key="source"), f"{tmp_path}/odd"
    )
    assert normalize_rows(written_df.drop("shard").collect()) == normalize_rows(
        odd_docs.drop("shard").collect()
    )
    assert written_df.select("source", "shard").distinct().count() == len(
        {row[3] for row in EDGE_CASE_ROWS}
    )
    assert write_shards(assign_shards(no_docs, 5), f"{tmp_path}/none").collect() == []


def test_sample_document_shards_match_reference_lookup_table(
    spark, medium_dir, tmp_path
):
    shard_by_slot = reference_lookup_table(dict.fromkeys(range(64), 1), TABLE_SIZE)
    rows = sharded_documents(spark, medium_dir, f"{tmp_path}/shards").collect()
    assert len(rows) == 1_000 and len(list(tmp_path.glob("shards/shard=*"))) == 64
    for row in rows:
        key_hash = int.from_bytes(
            xxhash.xxh64_digest(row.doc_id.to_bytes(8, "little"), 42), signed=True
        )
        assert row.shard == shard_by_slot[key_hash % TABLE_SIZE]
