"""Tests for jump consistent hashing against the published reference algorithm."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit, when

from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, make_dataframe
from tidegauge.llm import queries
from tidegauge.llm.sharding import (
    LCG_MULTIPLIER,
    assign_shards,
    jump_hash,
    shard_moves,
    shard_for_key,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    sizes = Counter(row.shard for row in rows)
    expected = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    assert_same_rows([(row.shard, row.slot) for row in rows], expected)


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = (1, 2, 8, 1000, 2**31 - 1)
    result_df = make_dataframe(spark, zip([*seeds, None]), "seed long").select(
        "seed", *(jump_hash(col("seed"), count) for count in shard_counts)
    )
    expected = [
        (seed, *(reference_jump_hash(seed, count) for count in shard_counts))
        for seed in seeds
    ]
    assert_same_rows(result_df, [*expected, (None,) * 6])


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_keys(spark):
    keys = spark.range(18_000).toDF("doc_id")
    sizes = dict(keys.groupBy(shard_for_key(col("doc_id"), 8)).count().collect())
    assert sizes == pytest.approx(dict.fromkeys(range(8), 2250), rel=0.08)
    moves = dict(shard_moves(keys, 8, 9).groupBy("to_shard").count().collect())
    assert moves == pytest.approx({8: 2000}, rel=0.08)


def test_sample_documents_are_sharded_without_python_udfs(spark, sample, sample_texts):
    result_df = queries.document_shards(spark, sample(0.01))
    rows = result_df.collect()
    texts = sample_texts(0.01)
    assert_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "key")
        for i, t in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_edge_case_shard_assignment_is_independent_of_partitioning(corpus):
    docs = corpus(EDGE_CASE_ROWS).withColumns(
        {"Shard": lit("old"), "odd.name": create_map()}
    )
    result_df = assign_shards(docs, 3)
    assert result_df.columns == [*docs.drop("shard").columns, "shard", "slot"]
    assert_contiguous_slots(result_df.collect())
    assert_same_rows(result_df.select("doc_id", "text"), EDGE_CASE_ROWS)
    assert_same_rows(result_df, assign_shards(docs.coalesce(1), 3))


def test_hot_key_maps_to_single_shard(spark):
    df = spark.range(900).withColumn("source", when(col("id") % 3 > 0, col("id")))
    actual = assign_shards(df, 4, key="source", identity=["id"]).collect()
    assert_contiguous_slots(actual)
    assert len({row.shard for row in actual if row.source is None}) == 1


def test_accepts_empty_input_and_rejects_zero_shards(corpus):
    assert assign_shards(corpus([]), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(corpus([]), 0)
