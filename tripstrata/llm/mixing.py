"""Weighted interleaving of sources with Pfair scheduling (Baruah et al., 1996), in pure Spark SQL.

Each source is randomly ordered and split into blocks, and the mix has one slot per block. Block ``j``
(zero-based) of a source with share ``w`` has release time ``floor(j / w)`` and deadline
``ceil((j + 1) / w)``. Each slot goes to the released block with the earliest deadline. No block is
early or late, so after any ``t`` slots every source is less than one block away from ``w * t``.

Assigning slots one at a time would be serial. With integer weights, however, every source has received
exactly its share at the end of a period, and the schedule repeats. Only one period is computed, however
long, and each block's slot is derived by arithmetic and a join with that table. The period is split
into segments that are computed in parallel, since the blocks pending at the start of a segment can be
derived from release times alone. Sources of equal weight form a tier and share its turns round-robin,
so the cost per slot scales with the number of distinct weights rather than the number of sources.

Sources with very low weights (stragglers) can finish millions of empty slots after all the others.
These slots fall after the end of the mix and are not computed. Instead, each straggler is assigned a
lane (every n-th slot), and each block takes the last slot in its lane before its deadline.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstrata.llm.frames import (
    join_broadcast_or_salted,
    number_in_groups,
    shields_columns,
)
from tripstrata.settings import get_parallelism
from tripstrata.sources.workspace import checkpoint_df

# The weight under this key is shared by all unlisted sources, including null.
OTHER_SOURCES = None

_SEGMENT_SLOTS = 256
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"
# Stream keys are source names prefixed with "0", so this key cannot collide with them and sorts last.
_OTHER_STREAM = "1"

Weights = Mapping[str | None, float] | DataFrame


def capped_weights(docs: DataFrame, keep: float = 0.8) -> DataFrame:
    """Compute the most uniform weights that retain a fraction ``keep`` of the documents without repeats.

    Small sources are used in full and large ones are capped at the same size (UniMax, Chung et al.,
    2023). Returns one row per ``source``, including null, with its target number of ``documents``.
    """
    counts_df = checkpoint_df(
        docs.groupBy(F.col("source").cast("string").alias("source")).agg(
            F.count("*").alias("size")
        )
    )
    # Safe to collect: N documents have fewer than sqrt(2 N) distinct source sizes.
    histogram = sorted(counts_df.groupBy("size").count().collect())
    budget = keep * sum(size * count for size, count in histogram)
    remaining_sources = sum(count for _, count in histogram)
    for size, count in histogram:
        if size * remaining_sources > budget:
            break
        budget = budget - size * count
        remaining_sources = remaining_sources - count
    cap = budget / remaining_sources if remaining_sources else math.inf
    return counts_df.select(
        "source", F.least(F.col("size").cast("double"), F.lit(cap)).alias("documents")
    )


def to_integer_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Convert weights to the smallest integers in exactly the same ratio, using their values as written."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    divisor = math.gcd(*(int(weight * scale) for weight in exact_weights.values())) or 1
    int_weights = {
        name: int(weight * scale) // divisor for name, weight in exact_weights.items()
    }
    if sum(int_weights.values()) >= 10**38:
        raise ValueError("The ratio of the weights needs more than 38 digits.")
    return int_weights


def _struct_array_literal(rows: list[dict], fields: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def _source_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit(_OTHER_STREAM)
    )


def _build_stream_weights(
    spark: SparkSession, weights: Weights, block_rows: int
) -> DataFrame:
    """Return the integer weight (``_llm_parts``) of each ``_llm_stream`` listed in ``weights``."""
    if isinstance(weights, DataFrame):
        weights_df = weights.groupBy("source").agg(
            F.ceil(F.sum("documents") / block_rows)
            .cast(_WIDE_DECIMAL_TYPE)
            .alias("parts")
        )
    else:
        rows = [
            {"source": name, "parts": weight}
            for name, weight in to_integer_weights(weights).items()
        ]
        weights_df = spark.range(0, 1, 1, 1).select(
            F.inline(
                _struct_array_literal(
                    rows, f"source: string, parts: {_WIDE_DECIMAL_TYPE}"
                )
            )
        )
    return weights_df.select(
        _source_key().alias("_llm_stream"), F.col("parts").alias("_llm_parts")
    )


def _with_member_index(streams_df: DataFrame) -> DataFrame:
    """Add ``_llm_member``, each stream's index by name within its tier, avoiding a single-partition sort."""
    partitioned_df = checkpoint_df(
        streams_df.orderBy("_llm_parts", "_llm_stream").withColumn(
            "piece", F.spark_partition_id()
        )
    )
    keys = ["_llm_parts", "piece"]
    offset = F.sum("count").over(
        Window.partitionBy("_llm_parts").orderBy("piece")
    ) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy(*keys).count().select(*keys, offset.alias("first"))
    )
    member_idx = (
        F.col("first")
        + F.row_number().over(Window.partitionBy(*keys).orderBy("_llm_stream"))
        - 1
    )
    return partitioned_df.join(F.broadcast(offsets_df), keys).select(
        *streams_df.columns, member_idx.alias("_llm_member")
    )


def _release_time_sql(block: str, weight: str, period: str) -> str:
    return f"(({block}) * {period} DIV {weight})"


def _deadline_sql(block: str, weight: str, period: str) -> str:
    return f"((({block} + 1) * {period} + {weight} - 1) DIV {weight})"


def _compute_segment_starts(
    spark: SparkSession, tiers: Column, period: str, num_slots: int, segment_size: int
) -> DataFrame:
    """Return each segment's ``start`` slot and the turns each tier has completed before it (``done``).

    No slot is idle, so the backlog at any time is released blocks minus elapsed slots. Only a source's
    latest block can be pending. The pending blocks are those with the latest deadlines, provided the
    backlog has been large enough to include them at all times since their release.
    """
    num_partitions = min(num_slots // segment_size + 1, get_parallelism(spark))
    released_count_sql = f"(({{}} * tier.parts + {period} - 1) DIV {period})".format
    backlogs_sql = f"""
        transform(sequence(start - {segment_size - 1}, start), at ->
            aggregate(tiers, -at, (backlog, tier) -> backlog + tier.members * {released_count_sql("at")}))
    """
    latest_blocks_sql = f"""
        transform(tiers, (tier, i) -> transform(array({released_count_sql("start")} - 1), block -> named_struct(
            'i', i, 'members', tier.members, 'block', block,
            'release', {_release_time_sql("block", "tier.parts", period)},
            'deadline', {_deadline_sql("block", "tier.parts", period)}))[0])
    """
    min_backlog_sql = f"""
        transform({latest_blocks_sql}, last -> named_struct('last', last, 'lowest', array_min(
            slice(backlogs, int(greatest(last.release - start, -{segment_size})), {segment_size}))))
    """
    completed_turns_sql = """
        aggregate(
            lasts,
            named_struct('rooms', lasts.room, 'done', transform(lasts, last -> 0L)),
            (state, last) -> transform(
                array(least(last.members, array_min(
                    zip_with(lasts, state.rooms, (other, room) -> IF(other.release >= last.release, room, NULL))))),
                waits -> named_struct(
                    'rooms', zip_with(
                        lasts, state.rooms, (other, room) -> room - IF(other.release >= last.release, waits, 0)),
                    'done', transform(
                        state.done, (turns, i) -> IF(i = last.i, (last.block + 1) * last.members - waits, turns))))[0],
            state -> state.done)
    """
    later_segments_df = (
        spark.range(
            segment_size, max(num_slots, segment_size), segment_size, num_partitions
        )
        .select(F.col("id").alias("start"), tiers.alias("tiers"))
        .selectExpr("*", f"explode(array({backlogs_sql})) AS backlogs")
        .selectExpr("start", f"inline({min_backlog_sql})")
        .selectExpr(
            "start",
            "last.*",
            "min(lowest) OVER (PARTITION BY last.i, last.block ORDER BY start) AS room",
        )
        .repartition(num_partitions, "start")
        .groupBy("start")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(deadline, i, members, block, release, room)), false) AS lasts"
            )
        )
        .selectExpr("start", f"{completed_turns_sql} AS done")
    )
    first_segment_df = spark.range(0, min(num_slots, 1), 1, 1).select(
        "id", F.array_repeat(F.lit(0).cast("long"), F.size(tiers))
    )
    return later_segments_df.union(first_segment_df)


def _schedule_period(
    spark: SparkSession, tiers: list[dict], int_type: str, period: str, num_slots: int
) -> DataFrame:
    """Map each tier's ``_llm_turn`` to its slot in the period (``_llm_phase``) for the first ``num_slots`` slots.

    ``done[i]`` is the index of tier ``i``'s next turn. Deadline ties go to the tier listed first.
    """
    tiers_col = _struct_array_literal(tiers, f"parts: {int_type}, members: bigint")
    segment_size = max(_SEGMENT_SLOTS, len(tiers))
    block_sql = "state.done[i] DIV tier.members"
    next_tier_sql = f"""
        array_min(transform(tiers, (tier, i) -> IF(
            {_release_time_sql(block_sql, "tier.parts", period)} <= slot,
            named_struct('deadline', {_deadline_sql(block_sql, "tier.parts", period)}, 'i', i),
            NULL))).i
    """
    assignments_sql = f"""
        aggregate(
            sequence(start, least(start + {segment_size}, {num_slots}) - 1),
            named_struct('done', done, 'winners', array_repeat(named_struct('i', 0, 'turn', 0L), 0)),
            (state, slot) -> transform(array({next_tier_sql}), winner -> named_struct(
                'done', transform(state.done, (turns, i) -> turns + int(i = winner)),
                'winners', concat(state.winners, array(named_struct('i', winner, 'turn', state.done[winner])))))[0],
            state -> state.winners)
    """
    segments_df = _compute_segment_starts(
        spark, tiers_col, period, num_slots, segment_size
    ).withColumn("tiers", tiers_col)
    return segments_df.selectExpr(
        "start", f"posexplode({assignments_sql}) AS (step, winner)"
    ).selectExpr(
        "winner.i AS _llm_tier",
        "winner.turn AS _llm_turn",
        "start + step AS _llm_phase",
    )


def _find_straggler_tiers(
    tiers: list[dict], last_deadlines: list[int], period: int, num_blocks: int
) -> tuple[list[int], int]:
    """Return the tiers that can finish in lanes, and the number of slots to compute before lanes apply.

    A tier qualifies if its deadlines are far enough apart for every lane to have a free slot before
    each one. The mix itself, of up to ``num_blocks`` blocks, is always computed in full.
    """
    max_slots, stragglers, num_lanes, max_weight, num_slots = (
        min(period, max(last_deadlines, default=0)),
        [],
        0,
        0,
        num_blocks + 1,
    )
    for i in sorted(
        (i for i, end in enumerate(last_deadlines) if end > num_blocks),
        key=last_deadlines.__getitem__,
        reverse=True,
    ):
        max_weight = max(max_weight, tiers[i]["parts"])
        if period // max_weight < (num_lanes + tiers[i]["members"]) * (
            len(stragglers) + 2
        ):
            num_slots = last_deadlines[i]
            break
        stragglers.append(i)
        num_lanes += tiers[i]["members"]
    shares = [Fraction(tiers[i]["parts"], period) for i in stragglers]
    while (
        stragglers
        and (
            deadline := min(
                math.ceil((int(num_slots * share) + 1) / share) for share in shares
            )
        )
        < num_slots + num_lanes
    ):
        num_slots = deadline
    return (
        (stragglers, num_slots)
        if stragglers and num_slots < max_slots
        else ([], max_slots)
    )


@shields_columns
def schedule_sources(
    docs: DataFrame, weights: Weights, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Add scheduling columns that interleave documents by ``source`` at the target ``weights``.

    - ``block``: the document's block index within its source. The last block may be partial.
    - ``release``, ``deadline``, ``slot``: the block's window and assigned slot; release <= slot < deadline.
    - ``position``: a unique sort key for the document, starting at ``slot * block_rows``.
    - ``in_mix``: whether the document precedes the first slot whose source is exhausted. Until then,
      slots are contiguous and the weights hold; afterwards the remaining sources keep their ratios.

    ``weights`` is either a mapping, whose ratios are followed exactly, or a DataFrame of target
    ``documents`` per ``source``, as returned by ``capped_weights``. Targets are rounded up to whole
    blocks so that a source's partial last block is due before the mix ends. Deadline ties are broken
    by source name, with sources of equal weight grouped under the first name in their tier.

    Weights of sources with no documents are ignored. Documents from a source with no weight get nulls
    and are excluded from the mix. Null and unlisted sources count as ``OTHER_SOURCES``. Text is not
    used, and rows with duplicate or null ids each get their own position. Empty input returns an
    empty DataFrame.
    """
    if block_rows < 1:
        raise ValueError("A block holds at least one row.")
    spark = docs.sparkSession
    keyed_df = docs.withColumn("_llm_source", _source_key())
    weights_df = _build_stream_weights(spark, weights, block_rows)
    counts_df = keyed_df.groupBy("_llm_source").count()
    sources_df = checkpoint_df(
        counts_df.join(
            weights_df, F.col("_llm_source") == F.col("_llm_stream"), "left"
        ).select(
            "_llm_source",
            "count",
            F.coalesce("_llm_stream", F.lit(_OTHER_STREAM)).alias("_llm_stream"),
        )
    )
    block_count = F.expr(
        f"(sum(count) + {block_rows - 1:d}) DIV {block_rows:d} AS _llm_blocks"
    )
    streams_df = checkpoint_df(
        sources_df.groupBy("_llm_stream")
        .agg(block_count)
        .join(weights_df.filter("_llm_parts > 0"), "_llm_stream")
    )

    # Collect one row per distinct weight. The period only needs computing up to the last deadline.
    tier_stats_df = streams_df.groupBy(F.col("_llm_parts").alias("parts")).agg(
        F.count("*").alias("members"),
        F.max("_llm_blocks").alias("most"),
        F.sum("_llm_blocks").alias("blocks"),
        F.min("_llm_stream").alias("name"),
    )
    tier_stats = sorted(tier_stats_df.collect(), key=lambda row: row.name)
    divisor = math.gcd(*(int(row.parts) for row in tier_stats))
    tiers = [
        {"parts": int(row.parts) // divisor, "members": row.members}
        for row in tier_stats
    ]
    total_weight = sum(tier["parts"] * tier["members"] for tier in tiers)
    last_deadlines = [
        -(-row.most * total_weight // tier["parts"])
        for row, tier in zip(tier_stats, tiers)
    ]
    horizon = max(last_deadlines, default=0)
    max_intermediate = 4 * total_weight * (horizon + 1)
    if max_intermediate >= 10**38 or 4 * horizon * block_rows >= 2**63:
        raise ValueError("The weights are too far apart for the slots to be numbered.")
    int_type = "bigint" if max_intermediate < 2**63 else _WIDE_DECIMAL_TYPE
    period = f"CAST({total_weight} AS {int_type})"
    stragglers, num_slots = _find_straggler_tiers(
        tiers, last_deadlines, total_weight, sum(row.blocks for row in tier_stats)
    )
    phases_df = checkpoint_df(
        _schedule_period(spark, tiers, int_type, period, num_slots)
    )

    tier_lookup = [
        {"_llm_parts": int(tier_stats[i].parts), "_llm_tier": i} | tier
        for i, tier in enumerate(tiers)
    ]
    *lane_offsets, num_lanes = accumulate(
        (tiers[i]["members"] for i in stragglers), initial=0
    )
    for i, lane in zip(stragglers, lane_offsets):
        tier_lookup[i]["_llm_lane"] = lane
    fields = f"_llm_parts: {_WIDE_DECIMAL_TYPE}, _llm_tier: int, _llm_lane: bigint, parts: {int_type}, members: bigint"
    tier_lookup = spark.range(0, 1, 1, 1).select(
        F.inline(_struct_array_literal(tier_lookup, fields))
    )
    streams_df = checkpoint_df(
        _with_member_index(streams_df)
        .join(F.broadcast(tier_lookup), "_llm_parts")
        .withColumns({"_llm_parts": F.col("parts"), "_llm_members": F.col("members")})
        .drop("parts", "members")
    )

    def with_slot(blocks_df: DataFrame) -> DataFrame:
        turn = F.expr("bigint(_llm_block % _llm_parts) * _llm_members + _llm_member")
        joined_df = join_broadcast_or_salted(
            blocks_df.withColumn("_llm_turn", turn),
            phases_df,
            ["_llm_tier", "_llm_turn"],
            "left",
            num_slots,
        )
        if not stragglers:
            return joined_df.withColumn(
                "slot",
                F.expr(f"bigint(_llm_block DIV _llm_parts * {period} + _llm_phase)"),
            )
        latest_slot = F.expr(_deadline_sql("_llm_block", "_llm_parts", period)) - 1
        lane_slot = latest_slot - F.pmod(
            latest_slot - F.col("_llm_lane") - F.col("_llm_member"), F.lit(num_lanes)
        )
        return joined_df.withColumn(
            "slot",
            F.coalesce(
                F.expr("IF(_llm_block < _llm_parts, _llm_phase, NULL)"), lane_slot
            ),
        )

    first_empty_slot = (
        with_slot(streams_df.withColumnRenamed("_llm_blocks", "_llm_block"))
        .agg(F.min("slot"))
        .first()[0]
    )
    lookup_df = (
        sources_df.drop("count").join(streams_df, "_llm_stream").drop("_llm_blocks")
    )
    num_sources = sources_df.count()
    keyed_df = join_broadcast_or_salted(
        keyed_df, lookup_df, ["_llm_source"], "left", num_sources
    )
    # Give each unweighted source its own group, since a null group key would not match any group count.
    keyed_df = keyed_df.withColumn(
        "_llm_stream", F.coalesce("_llm_stream", "_llm_source")
    )
    random_key = F.xxhash64(F.lit(seed), "doc_id", "source")
    blocks_df = number_in_groups(
        keyed_df, "_llm_stream", num_sources, random_key, [F.col("doc_id")], "_llm_row"
    ).withColumn(
        "_llm_block", F.expr(f"IF(_llm_parts > 0, _llm_row DIV {block_rows:d}, NULL)")
    )
    schedule_columns = {
        "block": F.col("_llm_block"),
        "release": F.expr(_release_time_sql("_llm_block", "_llm_parts", period)),
        "deadline": F.expr(_deadline_sql("_llm_block", "_llm_parts", period)),
        "slot": F.col("slot"),
        "position": F.col("slot") * block_rows + F.col("_llm_row") % block_rows,
        "in_mix": F.coalesce(
            F.col("slot") < (horizon if first_empty_slot is None else first_empty_slot),
            F.lit(False),
        ),
    }
    scheduled_df = with_slot(blocks_df).withColumns(schedule_columns)
    output_columns = dict.fromkeys([*docs.columns, *schedule_columns])
    return scheduled_df.select(
        *("`{}`".format(name.replace("`", "``")) for name in output_columns)
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Return the documents that ``schedule_sources`` includes in the mix, in order and with the input schema.

    Only ids and sources are scheduled, and the positions are joined back. If any id is duplicated or
    null, ``doc_id`` cannot serve as the join key, so full rows are scheduled instead.
    """
    packed_df = docs.select("doc_id", "source", F.struct("*").alias("_llm_document"))
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        scheduled_df = schedule_sources(
            packed_df.drop("_llm_document"), weights, block_rows, seed
        )
        positions_df = checkpoint_df(
            scheduled_df.filter("in_mix").select("doc_id", "position")
        )
        mixed_df = join_broadcast_or_salted(
            packed_df, positions_df, ["doc_id"], "inner", positions_df.count()
        )
    else:
        mixed_df = schedule_sources(packed_df, weights, block_rows, seed).filter(
            "in_mix"
        )
    return mixed_df.orderBy("position").select("_llm_document.*")


def left_out(docs: DataFrame, mixed_df: DataFrame) -> DataFrame:
    """Count the total ``documents`` per ``source`` and how many were excluded from the mix (``left_out``)."""
    signed_df = docs.selectExpr("source", "1 AS sign").union(
        mixed_df.selectExpr("source", "-1")
    )
    return signed_df.groupBy("source").agg(
        F.count_if(F.col("sign") > 0).alias("documents"),
        F.sum("sign").alias("left_out"),
    )
