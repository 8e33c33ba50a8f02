"""Repartition messages for writing by row count rather than by size in bytes.

A task that writes a partitioned table first sorts all its rows. Spark sizes tasks by compressed
bytes, which underestimates the memory that a message, or its wide rows, needs in that sort.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# A body, a full message or one message's wide rows take 15 to 30 KB in a sort.
MESSAGES_PER_TASK = 10_000
# Add partitions to use idle cores only if each would hold roughly this many messages.
_MIN_MESSAGES_PER_TASK = 500


def range_partition_messages(
    messages: DataFrame, order_by: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Range partition messages, with up to about `MESSAGES_PER_TASK` in each partition.

    If `order_by` starts with a table's partition columns, each task writes to few directories. Rows
    with equal `order_by` values share a partition. The input is sampled, and also counted unless
    the upper bound `at_most` is given, so cache it if it is expensive to compute.
    """
    message_count = messages.count() if at_most is None else at_most
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(message_count / MESSAGES_PER_TASK),
        min(message_count // _MIN_MESSAGES_PER_TASK + 1, parallelism),
    )
    return messages.repartitionByRange(num_partitions, *order_by)
