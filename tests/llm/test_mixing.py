import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)
from tripstrata.llm import mixing, queries


def corpus(spark, sizes: dict, num_partitions: int = 3):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(n, "text", None, source) for n, source in enumerate(sources)],
        num_partitions,
    )


def earliest_deadline_first(
    weights: dict[str, int], block_counts: dict[str, int]
) -> list[str]:
    """Return the source for each slot, scheduling serially until the selected source has no blocks left."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in sorted(weights.items())
    }
    scheduled, order = Counter(), []
    while True:
        released = [
            source
            for source, share in shares.items()
            if math.floor(scheduled[source] / share) <= len(order)
        ]
        source = min(
            released,
            key=lambda source: math.ceil((scheduled[source] + 1) / shares[source]),
        )
        if scheduled[source] == block_counts[source]:
            return order
        scheduled[source] += 1
        order.append(source)


@pytest.mark.parametrize(
    "weights",
    [{"a": 5, "b": 3, "c": 1}, {"a": 89, "b": 3, "c": 3, "d": 3, "e": 2}, {"a": 1}],
)
def test_schedule_matches_serial_scheduler(spark, weights):
    sizes = {source: 500 if source == "a" else 201 for source in weights}
    rows = mixing.schedule_sources(
        corpus(spark, sizes), weights, block_rows=2
    ).collect()
    assert len({row.position for row in rows}) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    order = earliest_deadline_first(
        weights, {source: -(-size // 2) for source, size in sizes.items()}
    )
    assert {row.slot: row.source for row in rows if row.in_mix} == dict(
        enumerate(order)
    )
    for num_slots in range(len(order) + 1):
        slot_counts, total_weight = Counter(order[:num_slots]), sum(weights.values())
        assert all(
            abs(slot_counts[source] - num_slots * weight / total_weight) < 1
            for source, weight in weights.items()
        )


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 9001, "b": 2003, "c": 2003, "d": 997, "e": 61, "f": 7, "g": 7, "h": 3},
        {"a": 1 / 3, "b": 0.002, "c": math.pi / 7, "d": 0.1},
    ],
)
def test_schedule_is_exact_for_arbitrary_precision_weights(spark, weights):
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items()
    }
    shares = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    sizes = {source: math.ceil(6000 * share) for source, share in shares.items()}
    rows = mixing.schedule_sources(
        corpus(spark, sizes), weights, block_rows=1
    ).collect()
    assert len({row.slot for row in rows}) == len(rows) == sum(sizes.values())
    for row in rows:
        share = shares[row.source]
        assert math.floor(row.block / share) == row.release <= row.slot < row.deadline
        assert row.deadline == math.ceil((row.block + 1) / share)
    order = earliest_deadline_first(exact_weights, sizes)
    assert {row.slot: row.source for row in rows if row.in_mix} == dict(
        enumerate(order)
    )


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 1, "b": 1e-7},
        {
            "a": 1,
            "b": 0.3,
            "c": 0.004,
            "d": 0.004,
            "e": 0.0041,
            "f": 1e-5,
            "g": 1e-9,
            "h": 1e-9,
        },
    ],
)
def test_straggler_sources_are_scheduled_between_release_and_deadline(spark, weights):
    sizes = dict.fromkeys(weights, 40)
    rows = mixing.schedule_sources(
        corpus(spark, sizes), weights, block_rows=1
    ).collect()
    assert len({row.slot for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row.release <= row.slot < row.deadline for row in rows)
    order = earliest_deadline_first(
        {source: Fraction(str(weight)) for source, weight in weights.items()}, sizes
    )
    assert {row.slot: row.source for row in rows if row.in_mix} == dict(
        enumerate(order)
    )


@given(
    st.lists(
        st.tuples(st.integers(1, 3000), st.integers(1, 4), st.integers(1, 60)),
        min_size=1,
        max_size=5,
    )
)
def test_windows_beyond_scheduling_horizon_fit_all_straggler_sources(tier_specs):
    tier_specs = [(100_000, 1, 50), *tier_specs]
    period = sum(weight * num_sources for weight, num_sources, _ in tier_specs)
    total_blocks = sum(
        num_sources * max_blocks for _, num_sources, max_blocks in tier_specs
    )
    deadlines = [
        [-(-block * period // weight) for block in range(max_blocks + 1)]
        for weight, _, max_blocks in tier_specs
    ]
    tiers = [
        {"parts": weight, "members": num_sources}
        for weight, num_sources, _ in tier_specs
    ]
    straggler_tiers, horizon = mixing._find_straggler_tiers(
        tiers,
        [tier_deadlines[-1] for tier_deadlines in deadlines],
        period,
        total_blocks,
    )
    assume(straggler_tiers)
    num_stragglers = sum(tiers[i]["members"] for i in straggler_tiers)
    assert horizon > total_blocks and all(
        tier_deadlines[-1] <= horizon
        for i, tier_deadlines in enumerate(deadlines)
        if i not in straggler_tiers
    )
    windows = (window for i in straggler_tiers for window in pairwise(deadlines[i]))
    assert all(
        deadline <= horizon or deadline - num_stragglers >= max(prev_deadline, horizon)
        for prev_deadline, deadline in windows
    )


def test_small_sources_are_fully_retained_in_large_corpus(spark):
    small_sources = {"web": 12_000, "news": 159, "notes": 5, "letters": 3, None: 1}
    docs = corpus(spark, {"hot": 47_832} | small_sources)
    mixed_df = mixing.mix_sources(docs, mixing.capped_weights(docs))
    # The hot source gets three slots beyond its cap before an exhausted source is scheduled.
    assert (
        dict(mixed_df.groupBy("source").count().collect())
        == {"hot": 35_832 + 3 * 4} | small_sources
    )


def test_order_depends_on_seed_but_not_partitioning(spark, configure, either_scale):
    def get_mix_order(num_partitions: int, seed: int) -> list[int]:
        mixed_df = mixing.mix_sources(
            corpus(spark, {"a": 90, "b": 40}, num_partitions),
            {"a": 0.7, "b": 0.3},
            seed=seed,
        )
        return [row.doc_id for row in mixed_df.collect()]

    baseline = get_mix_order(2, 0)
    configure("spark.sql.shuffle.partitions", 29)
    assert baseline == get_mix_order(5, 0) != get_mix_order(5, 1)


def test_handles_missing_zero_weight_and_pooled_sources(spark):
    docs = corpus(spark, {"a": 8, "off": 3, "unlisted": 4, None: 4})
    rows = mixing.schedule_sources(
        docs, {"a": 1, "absent": 5, "off": 0, mixing.OTHER_SOURCES: 1}, 1
    ).collect()
    assert (
        {row.source for row in rows if row.slot is None}
        == {row.source for row in rows if not row.in_mix}
        == {"off"}
    )
    assert sorted(row.slot for row in rows if row.source == "a") == list(
        range(0, 16, 2)
    )


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows()), "slot", "position", "in_mix", "block"
    )
    assert sort_rows(
        mixing.mix_sources(docs, mixing.capped_weights(docs)).collect()
    ) == sort_rows(docs.collect())
    assert mixing.schedule_sources(docs, {None: 1}).filter(
        "in_mix AND period = 'extra'"
    ).count() == len(edge_case_rows())
    empty_df = documents(spark, [])
    assert mixing.mix_sources(empty_df, mixing.capped_weights(empty_df)).count() == 0


def test_capped_weights_reduce_only_largest_sources(spark):
    docs = corpus(spark, {"big": 70, "b": 20, "c": 6, "d": 3, None: 1})
    assert dict(mixing.capped_weights(docs, keep=0.6).collect()) == {
        "big": 30,
        "b": 20,
        "c": 6,
        "d": 3,
        None: 1,
    }


def test_retains_long_tail_and_downsamples_hot_source(spark, either_scale):
    tail_sources = {f"site{i}": 10 + i % 2 * 4 for i in range(1000)}
    docs = corpus(spark, {"hot": 6000} | tail_sources)
    rows = mixing.schedule_sources(docs, mixing.capped_weights(docs)).collect()
    # The hot source gets one slot beyond its cap before an exhausted source is scheduled.
    assert (
        Counter(row.source for row in rows if row.in_mix)
        == {"hot": 2400 + 4} | tail_sources
    )
    assert len({row.position for row in rows}) == 18_000
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_query_schedules_every_document_without_python_udfs(spark, data_dir):
    result = queries.schedule_sources(spark, data_dir)
    assert (
        len({row.position for row in result.collect()})
        == queries.read_table(spark, data_dir, "documents").count()
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
