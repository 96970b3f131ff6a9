import re
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import get_executed_plan
from tests.llm.corpus import generate_text, create_docs_df
from wherewhen.llm.queries import sequence_vocabulary
from wherewhen.llm.token_files import (
    IDS_PER_READ,
    read_manifest,
    read_token_ranges,
    write_token_files,
)
from wherewhen.llm.tokens import ID_TYPE
from wherewhen.runtime import create_local_dataframe

RANGES_SCHEMA = (
    "row int, start bigint, length bigint, ids string, stop string, `a.b` string"
)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Write a multi-file corpus with small blocks and return its directory and concatenated token IDs."""
    corpus_dir = f"{tmp_path_factory.mktemp('ranges')}/ids"
    texts = [generate_text(seed, seed % 9) for seed in range(3_500)]
    write_token_files(
        create_docs_df(spark, enumerate(texts)),
        sequence_vocabulary(),
        corpus_dir,
        block_ids=100,
    )
    encodings = Tokenizer.from_file(sequence_vocabulary().path).encode_batch(
        texts, add_special_tokens=False
    )
    return corpus_dir, np.array(
        [token for encoding in encodings for token in (*encoding.ids, 0)], ID_TYPE
    )


def collect_token_ranges(spark, corpus_dir, ranges):
    ranges_df = create_local_dataframe(
        spark,
        [
            (i, *token_range, "old", "kept", "too")
            for i, token_range in enumerate(ranges)
        ],
        RANGES_SCHEMA,
    )
    rows = sorted(
        read_token_ranges(ranges_df.coalesce(2), corpus_dir).collect(),
        key=lambda row: row.row,
    )
    assert [row[:-1] for row in rows] == [
        tuple(row) for row in ranges_df.drop("ids").collect()
    ]
    return [bytes(row.ids) for row in rows]


def test_ranges_match_slices_of_concatenated_ids(spark, stored):
    corpus_dir, ids = stored
    rng = Random(1)
    file_boundaries = [
        row.start
        for row in read_manifest(spark, corpus_dir).filter("start > 0").collect()
    ]
    ranges = [(rng.randrange(len(ids)), rng.randrange(400)) for _ in range(300)]
    ranges += [
        (boundary + offset, length)
        for boundary in file_boundaries
        for offset in (-1, 0, 1)
        for length in (0, 1, 2)
    ]
    ranges += [(0, len(ids))] * (3 * IDS_PER_READ // len(ids))
    assert len(file_boundaries) > 1
    assert collect_token_ranges(spark, corpus_dir, ranges) == [
        ids[start : start + length].tobytes() for start, length in ranges
    ]


def test_clips_ranges_to_corpus_and_returns_empty_for_invalid_ranges(spark, stored):
    corpus_dir, ids = stored
    clipped = collect_token_ranges(
        spark, corpus_dir, [(-2, 5), (len(ids) - 2, 9), (len(ids) - 1, 2**63 - 1)]
    )
    assert clipped == [ids[:3].tobytes(), ids[-2:].tobytes(), ids[-1:].tobytes()]
    invalid_ranges = [
        (None, 4),
        (4, None),
        (None, None),
        (9, -3),
        (-9, 3),
        (len(ids), 1),
        (2**63 - 1, 2**63 - 1),
    ]
    assert collect_token_ranges(spark, corpus_dir, invalid_ranges) == [b""] * len(
        invalid_ranges
    )


def test_handles_empty_range_list_and_empty_corpus(spark, stored, no_docs, tmp_path):
    write_token_files(no_docs, sequence_vocabulary(), f"{tmp_path}/none")
    assert collect_token_ranges(spark, stored[0], []) == [] and collect_token_ranges(
        spark, f"{tmp_path}/none", [(0, 5)]
    ) == [b""]


def test_ranges_are_not_shuffled(spark, stored):
    ranges_df = spark.range(100).selectExpr("id * 7 AS start", "7 AS length")
    assert not re.search(
        r"\bExchange", get_executed_plan(read_token_ranges(ranges_df, stored[0]))
    )
