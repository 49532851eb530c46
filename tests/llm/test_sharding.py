"""Test shard assignment against a reference that walks the hash ring one key at a time."""

import bisect
import zlib
from collections import Counter, defaultdict

import pytest

from quayside.llm import queries
from quayside.llm.sharding import (
    HashRing,
    assign_shards,
    shard_capacities,
    write_shards,
)
from tests.helpers import assert_same_rows, read_stored_rows
from tests.llm.samples import make_documents_df, read_sample_rows


def assign_shards_on_hash_ring(keys, n_shards, slack, n_virtual):
    ring = HashRing(n_shards, n_virtual)
    shards = defaultdict(list)
    points = ring.points.tolist()
    owners = ring.owners.tolist() * 2
    capacities = shard_capacities(keys.count(), n_shards, slack)
    pending = sorted(
        keys.selectExpr("xxhash64(xxhash64(doc_id))", "xxhash64(doc_id)", "*").collect()
    )
    while pending:
        available = {
            shard
            for shard, capacity in enumerate(capacities)
            if len(shards[shard]) < capacity
        }
        batch, pending = pending, []
        for key in batch:
            shard = next(
                s
                for s in owners[bisect.bisect_left(points, key[1]) :]
                if s in available
            )
            (
                shards[shard] if len(shards[shard]) < capacities[shard] else pending
            ).append(key)
    return [
        (key[2], shard, slot)
        for shard in shards
        for slot, key in enumerate(shards[shard])
    ]


@pytest.mark.parametrize("n_keys, slack", [(5003, 0.0), (500, 0.1), (3, 0.0), (0, 0.0)])
def test_assigns_keys_to_next_shard_on_ring_with_capacity(spark, n_keys, slack):
    keys = spark.range(n_keys).toDF("doc_id")
    assert_same_rows(
        assign_shards(keys, 5, slack, n_virtual=4),
        assign_shards_on_hash_ring(keys, 5, slack, 4),
    )


def test_adding_a_shard_reassigns_few_keys(spark):
    keys = spark.range(20_000).toDF("doc_id")
    before, after = (assign_shards(keys, n, slack=0.05).drop("slot") for n in (8, 9))
    assert before.exceptAll(after).count() < 1.4 * 20_000 / 9


def test_shards_are_written_in_slot_order(spark, tmp_path):
    ids = [*range(10), 9, None]
    docs = make_documents_df(
        spark, [None, "", *["same"] * 10], ids, shard=["mine"] * 12
    )
    write_shards(docs, f"{tmp_path}/shards", n_shards=2)
    for shard in (0, 1):
        assert read_stored_rows(tmp_path / f"shards/shard={shard}", "slot") == [
            (n,) for n in range(5)
        ]


def test_shard_sizes_differ_by_at_most_one_row_on_sample_data(spark, sample_tables):
    encoded_texts = {
        r["doc_id"]: (r["text"] or "").encode()
        for r in read_sample_rows(sample_tables, "documents")
    }
    rows = queries.document_shards(spark, sample_tables).collect()
    expected = [
        (n, len(data) + 1, zlib.crc32(data), "rows")
        for n, data in encoded_texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        set(shard_sizes) == set(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert {(r.shard, r.slot) for r in rows} == {
        (s, n) for s in shard_sizes for n in range(shard_sizes[s])
    }
