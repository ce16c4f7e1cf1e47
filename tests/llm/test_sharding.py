import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)
from tripstrata.llm import queries, sharding


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_shard(key: int | None, weights: dict[int, float]) -> int:
    """Return the shard for a key using weighted rendezvous hashing.

    Mirrors Spark's xxhash64, which seeds each value with the previous hash, starting from 42 and skipping nulls.
    """
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)
    hashes = {
        shard: (xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12) + 0.5
        for shard in weights
    }
    return min(
        weights, key=lambda shard: -math.log(hashes[shard] / 2**52) / weights[shard]
    )


def test_shards_sizes_and_checksums_match_reference(spark, tmp_path):
    rows = [*edge_case_rows(), *((n, "é" * n) for n in range(300))]
    weights = {3: 1.0, 7: 2.0, 11: 5.0}
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = queries.shard_documents(spark, str(tmp_path)).withColumn(
        "weighted", sharding.shard_for_key("doc_id", weights)
    )
    configs = (dict.fromkeys(range(16), 1), dict.fromkeys(range(17), 1), weights)
    expected = (
        (
            doc_id,
            len(data := (text or "").encode()) + 1,
            zlib.crc32(data),
            *(reference_shard(doc_id, c) for c in configs),
        )
        for doc_id, text, *_ in rows
    )
    assert sort_rows(sharded_df.drop("law", "slot").collect()) == sort_rows(expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1.0, 7: 2.0, 11: 5.0}
    counts = dict(
        spark.range(80_000)
        .groupBy(sharding.shard_for_key("id", weights))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {shard: weight * 10_000 for shard, weight in weights.items()}, rel=0.04
    )


def test_resharding_minimises_data_movement(spark):
    keys_df = spark.range(34_000)

    def count_moves(before, after) -> Counter:
        return Counter(
            map(
                tuple,
                sharding.find_reassigned_rows(keys_df, before, after, "id")
                .drop("id")
                .collect(),
            )
        )

    scale_out_moves = count_moves(16, 17)
    assert {new for _, new in scale_out_moves} == {
        16
    } and scale_out_moves.total() == pytest.approx(2000, rel=0.1)
    assert {old for old, _ in count_moves(4, {0: 1, 2: 1, 3: 1})} == {1}
    assert {new for _, new in count_moves(3, {0: 1, 1: 1, 2: 2})} == {2}


def test_slots_do_not_depend_on_partitioning(spark, configure, either_scale):
    rows = [(n if n % 3 else 0, f"text {n}") for n in range(900)]
    baseline = sharding.assign_shards(
        documents(spark, rows), 5, identity=["text"]
    ).collect()
    configure("spark.sql.shuffle.partitions", 37)
    assert_contiguous_slots(baseline)
    assert set(baseline) == set(
        sharding.assign_shards(
            documents(spark, rows, 7), 5, identity=["text"]
        ).collect()
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, either_scale):
    actual = sharding.assign_shards(
        with_conflicting_columns(documents(spark, edge_case_rows()), "shard", "slot"), 2
    ).collect()
    assert (
        len(actual) == len(edge_case_rows())
        and len({row.shard for row in actual if row.doc_id == 9007}) == 1
    )
    assert_contiguous_slots(actual)
    assert sharding.assign_shards(documents(spark, []), 2).count() == 0


@pytest.mark.parametrize("shards", [0, {}, {1: 0.0}, {1: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError):
        sharding.shard_for_key("id", shards)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = sharding.assign_shards(
        documents(spark, [(n, "text") for n in range(100)]), 3
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert set(written_df.collect()) == set(sharded_df.collect())


def test_query_moves_rows_only_to_new_shard_and_uses_no_python_udfs(spark, data_dir):
    sharded_df = queries.shard_documents(spark, data_dir)
    rows = sharded_df.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16)) and all(
        row.grown_shard in (row.shard, 16) for row in rows
    )
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
