"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), using only DataFrame functions.

Keys and the shards' virtual nodes are hashed onto one ring. Rows are assigned in ring order, each to the
next node clockwise whose shard has remaining capacity. A shard's node positions do not depend on the number
of shards, so adding a shard reassigns little more than that shard's share of the rows.

Because rows are assigned in order, each node receives a contiguous range of ranks. These ranges depend only
on the cumulative row count at each node, so the ring traversal does not read individual rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.llm.frames import materialize_with_row_ids, unwrap_row, wrap_row
from rainlane.operators.frames import union_by_name
from rainlane.operators.ranking import with_running_totals
from rainlane.sources.parquet_files import write_parquet

VIRTUAL_NODES = 512


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    A shard's capacity is the average shard size times ``1 + slack``. With no slack, shard sizes differ by at
    most one row; with more slack, fewer rows are reassigned when rows or shards are added.

    Null keys are hashed like any other key. Rows with equal keys share a ring position, are ordered by a hash
    of their contents, and overflow like any other row, so a hot key cannot violate the load bound. Duplicate
    rows each get their own slot. Existing ``shard`` and ``slot`` columns are overwritten.

    A single task traverses the ring in ``O(virtual_nodes * shards ** 2)`` time, regardless of the row count.
    For thousands of shards, use fewer virtual nodes; the load bound holds for any number of them.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be at least 1, and slack at least 0"
        )
    ring_size = shards * virtual_nodes
    hashed_df = materialize_with_row_ids(
        df.select(wrap_row(df), F.xxhash64(F.col(key).cast("string")).alias("position"))
    )
    keys_df = hashed_df.selectExpr(
        "position", "xxhash64(string(row)) AS content", "row_no", "1 AS load"
    )
    nodes_df = df.sparkSession.range(ring_size).selectExpr(
        f"xxhash64(id div {virtual_nodes}, id % {virtual_nodes}) AS position",
        f"int(id div {virtual_nodes}) AS shard",
        "0 AS load",
    )
    sort_cols = ["position", "shard", "content", "row_no"]
    ring_df = with_running_totals(
        union_by_name([keys_df, nodes_df]), sort_cols, ["load"]
    )

    # Range-join ranks to their ranges using equal-width bins. There are at most three range-bin pairs per virtual node.
    width = f"(load_total div {ring_size} + 1)"
    ranges_df = _assign_rank_ranges(
        ring_df.filter("load = 0"), shards, slack
    ).selectExpr(
        "* EXCEPT (load_total)",
        f"explode(sequence(run_start div {width}, (run_end - 1) div {width})) AS cell",
    )
    ranks_df = ring_df.filter("load = 1").selectExpr(
        "row_no", "load_before AS rank", f"load_before div {width} AS cell"
    )
    assigned_df = ranks_df.join(F.broadcast(ranges_df), "cell").filter(
        "run_start <= rank AND rank < run_end"
    )
    slots_df = assigned_df.selectExpr(
        "row_no", "shard", "first_slot + rank - run_start AS slot"
    )
    return unwrap_row(
        hashed_df.join(slots_df, "row_no"), shard=F.col("shard"), slot=F.col("slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a partition's files in name order yields rows in slot order."""
    write_parquet(
        df.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot"),
        path,
        "shard",
    )


def _assign_rank_ranges(nodes_df: DataFrame, shards: int, slack: float) -> DataFrame:
    """Return the rank ranges ``[run_start, run_end)`` assigned to the nodes, with the ``first_slot`` of each.

    The ring is traversed twice because rows at its end wrap around. This processes only two rows per virtual node.
    """
    passes_df = nodes_df.selectExpr(
        "*", "posexplode(array(load_before, load_total)) AS (lap, arrived)"
    )
    traversal_df = passes_df.groupBy("load_total").agg(
        F.sort_array(
            F.collect_list(F.struct("lap", "position", "shard", "arrived"))
        ).alias("stops")
    )
    # Exploding a single-element array prevents the optimizer from re-evaluating the traversal for every node.
    bounds_df = traversal_df.select(
        "*",
        F.explode(F.array(_walk_ring(F.col("stops"), shards, slack))).alias("reach"),
    )
    node_bounds = F.transform(
        "stops",
        lambda node: node.withField(
            "reached", F.least(node.arrived, F.col("reach")[node.shard])
        ),
    )
    steps_df = bounds_df.select(
        "load_total", F.posexplode(node_bounds).alias("step", "stop")
    ).select("*", "stop.*")
    preceding_window = (
        Window.partitionBy("load_total")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges_df = steps_df.withColumns(
        {
            "run_start": F.coalesce(F.max("reached").over(preceding_window), F.lit(0)),
            "run_end": F.col("reached"),
        }
    ).filter("run_start < run_end")
    range_size = F.col("run_end") - F.col("run_start")
    first_slot = (
        F.sum(range_size).over(
            Window.partitionBy("load_total", "shard").orderBy("step")
        )
        - range_size
    )
    return ranges_df.select(
        "load_total", "shard", "run_start", "run_end", first_slot.alias("first_slot")
    )


def _walk_ring(nodes: Column, shards: int, slack: float) -> Column:
    """Return each shard's exclusive end rank, assigning pending rows to each node up to its shard's capacity."""
    capacity = f"load_total div {shards} + int(shard < load_total % {shards}) + ceil(load_total * {float(slack)}D / {shards})"
    empty_shards = F.expr(
        f"transform(sequence(0, {shards - 1}), shard -> struct({capacity} AS room, 0L AS reach))"
    )

    def visit_node(acc: Column, node: Column) -> Column:
        remaining_capacity = acc.shards[node.shard].room
        num_assigned = F.least(node.arrived - acc.placed, remaining_capacity)
        end_rank = acc.placed + num_assigned
        shard_state = F.array(
            F.struct(
                (remaining_capacity - num_assigned).alias("room"),
                end_rank.alias("reach"),
            )
        )
        updated = F.concat(
            F.slice(acc.shards, 1, node.shard),
            shard_state,
            F.slice(acc.shards, node.shard + 2, shards),
        )
        return F.when(
            num_assigned > 0,
            F.struct(end_rank.alias("placed"), updated.alias("shards")),
        ).otherwise(acc)

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("placed"), empty_shards.alias("shards")
    )
    return F.aggregate(nodes, initial_state, visit_node, lambda acc: acc.shards.reach)
