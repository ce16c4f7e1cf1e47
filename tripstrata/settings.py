"""Size thresholds for selecting execution strategies. They never affect results.

Each is a regular Spark config property and can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables above this row count use a salted shuffle join instead of a broadcast join.
MAX_BROADCAST_ROWS = IntSetting("spark.tripstrata.broadcastRows", 1_000_000)

# Groups below this row count are never split across tasks.
MIN_SLICE_ROWS = IntSetting("spark.tripstrata.minSliceRows", 20_000)

# Graphs above this edge count are processed with iterative joins instead of locally within tasks.
MAX_GRAPH_EDGES_PER_TASK = IntSetting("spark.tripstrata.taskGraphEdges", 1_000_000)

# Maximum files per micro-batch when a stream processes a backlog from a table or directory.
MAX_FILES_PER_BATCH = IntSetting("spark.tripstrata.filesPerBatch", 10_000)


def get_parallelism(spark: SparkSession) -> int:
    """Return the target shuffle task count: the larger of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
