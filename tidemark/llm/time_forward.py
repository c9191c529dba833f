"""Time-forward processing of a graph whose nodes are labelled in topological order (Chiang et al., 1995).

Nodes are visited in label order. Each reads its inputs from a priority queue and sends its result to the labels
of its downstream nodes, which avoids random lookups. The queue uses external memory: Spark's shuffle sorts most
messages on disk, and a task only keeps in memory the messages it has sent but not yet delivered.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import batched, count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Label = tuple[int, ...]

# Rows per output batch.
BATCH_ROWS = 2_000


class MessageQueue:
    """Priority queue that lazily merges a sorted `run` of labelled messages with messages sent during iteration."""

    def __init__(self, run: Iterable[tuple[Label, Any]]):
        self._run = iter(run)
        self._heap = []
        self._arrivals = count()
        self._read_on()

    def send(self, label: Label, message: Any) -> None:
        """Enqueue `message` for `label`, which must be greater than the current node's label."""
        heappush(self._heap, (label, True, next(self._arrivals), message))

    def __iter__(self) -> Iterator[tuple[Label, list]]:
        """Yield each label with its messages: those from the sorted run first, then sent messages in FIFO order."""
        while self._heap:
            label, messages = self._heap[0][0], []
            while self._heap and self._heap[0][0] == label:
                _, was_sent, _, message = heappop(self._heap)
                messages.append(message)
                if not was_sent:
                    self._read_on()
            yield label, messages

    def __len__(self) -> int:
        """Return the number of messages in memory."""
        return len(self._heap)

    def _read_on(self) -> None:
        if next_entry := next(self._run, None):
            heappush(
                self._heap, (next_entry[0], False, next(self._arrivals), next_entry[1])
            )


def sweep(
    messages: DataFrame,
    label_cols: Sequence[Column],
    partition_cols: Sequence[Column],
    visit: Callable[[MessageQueue], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Run `visit` on a queue of each partition's `messages`, as named tuples, and return the rows it yields.

    Partitions are processed in parallel, so a node may only send to nodes with the same `partition_cols` values.
    Messages for other nodes must be yielded and passed to a later sweep.
    """
    fields = messages.columns
    num_label_cols = len(label_cols)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        message_type = namedtuple("Message", fields)
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        queue = MessageQueue(
            (row[:num_label_cols], message_type(*row[num_label_cols:])) for row in rows
        )
        for results in batched(visit(queue), BATCH_ROWS):
            yield pa.record_batch(list(zip(*results)), arrow_schema)

    labelled_df = messages.select(
        *(column.alias(f"label_{index}") for index, column in enumerate(label_cols)),
        *fields,
    )
    return (
        labelled_df.repartition(*partition_cols)
        .sortWithinPartitions(*labelled_df.columns[:num_label_cols])
        .mapInArrow(process_partition, schema)
    )
