"""Test that each block receives exact global counts for its hashes, for any number of blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import hash_counts
from shelfwise.llm.hash_counts import (
    _partition_by_bucket,
    _Tally,
    _merge_counts,
    apply_with_counts,
)
from shelfwise.session import create_local_frame
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("n_blocks", [2, 37, 5_000])
def test_computes_exact_counts_in_three_shuffles(spark, monkeypatch, n_blocks):
    monkeypatch.setattr(hash_counts, "MAX_TASKS", 8)
    rng = np.random.default_rng(0)
    hash_pool = rng.integers(-(2**63), 2**63, 3_000)
    hashes = [*rng.choice(hash_pool, 4_000).tolist(), *[0] * 2_000, -1, -1, 1 << 40]
    rows = list(
        zip(rng.integers(1, n_blocks, len(hashes)).tolist(), hashes, strict=True)
    )

    def get_hashes(block):
        return block["hash"].to_numpy().view(np.uint64)

    def append_counts(block, lookup_counts):
        return block.append_column(
            "n", pa.array(lookup_counts(get_hashes(block)), pa.int64())
        )

    blocks = create_local_frame(spark, rows, "block int, hash long")
    output_schema = "block int, hash long, n long"
    counts_df = apply_with_counts(
        blocks, n_blocks, get_hashes, append_counts, output_schema
    )
    totals = Counter(hashes)
    assert_same_rows(counts_df.collect(), [(*row, totals[row[1]]) for row in rows])
    plan = (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("- Exchange") == 3


def test_key_packing_is_lossless_in_highest_buckets():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers((1 << 56) - (1 << 44), 1 << 56, 1_000_000, np.uint64))
    packed = _partition_by_bucket(
        12_345_678, _Tally(keys, np.ones(len(keys), np.uint64))
    )
    assert packed.num_rows == 4_096 and packed.nbytes < 5.1 * len(keys)
    assert set(packed["sender"].to_numpy()) == {12_345_678}
    assert np.array_equal(_merge_counts(packed).keys, keys)
