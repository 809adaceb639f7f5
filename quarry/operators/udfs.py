"""Python hooks for per-partition work, Arrow-batched.

``map_partitions_with_index`` runs a user function once per Spark partition
with that partition's index, after a one-time setup in the same task. The
function receives an iterator of pandas DataFrames (Arrow record batches) and
yields pandas DataFrames, so rows cross the JVM boundary in columnar batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's functions with the task (by value) instead of by name,
# so Python workers run them even where the quarry package is not importable
# (workers started from another directory or on hosts without the package).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_partitions_with_index(
    df: DataFrame,
    fn: Callable[[int, Any, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
    setup: Callable[[int], Any] | None = None,
) -> DataFrame:
    """Apply ``fn(partition_index, state, batches)`` to each partition of ``df``.

    ``setup(partition_index)`` runs once per partition before the first batch
    and its result is passed to ``fn`` as ``state`` (a connection, a model,
    a lookup table). The functions are shipped with the task; ``fn`` and
    ``setup`` must only import modules the executors have (pandas, numpy,
    pyarrow) or be defined in a module registered for by-value pickling.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        index = TaskContext.get().partitionId()
        state = setup(index) if setup is not None else None
        yield from fn(index, state, batches)

    return df.mapInPandas(run, schema)


def tag_partition_rows(index: int, state: Any, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example user function: number rows within the partition and label them.

    ``state`` is the setup result (here a label prefix made once per partition).
    """
    seen = 0
    for batch in batches:
        out = pd.DataFrame(
            {
                "product_id": batch["product_id"],
                "partition_index": index,
                "row_in_partition": range(seen, seen + len(batch)),
                "label": [f"{state}-{pid}" for pid in batch["product_id"]],
            }
        )
        seen += len(batch)
        yield out


def partition_label(index: int) -> str:
    """Example one-time setup: the label prefix for one partition."""
    return f"p{index}"
