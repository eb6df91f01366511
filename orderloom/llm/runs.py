"""Apply a run-length encoded plan, computed from aggregate counts, to the underlying rows.

Packing, mixing and sharding build their plans from a histogram of bounded size. A plan holds one
assignment per run of consecutive positions, and each row's run is looked up by binary search.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from orderloom.llm.workers import share


def locate_in_runs(
    spark: SparkSession, runs: Sequence[Sequence[int]], position: Column
) -> Column:
    """Map a zero-based position to a struct of ``label`` and ``number``.

    Runs are contiguous and given as ``(length, label, first number)``. Positions within a run share its
    label and are numbered consecutively. Both fields are null for positions past the last run.
    """
    lengths, labels, first_numbers = np.array(runs, np.int64).reshape(-1, 3).T
    ends = np.cumsum(lengths)
    shared_runs = share(
        spark,
        (ends, np.append(labels, 0), np.append(first_numbers - (ends - lengths), 0)),
    )

    @arrow_udf("label long, number long")
    def lookup_run(positions: pa.Array) -> pa.Array:
        run_ends, run_labels, offsets = shared_runs.value
        run_indices = np.searchsorted(run_ends, positions.to_numpy(), side="right")
        field_values = [
            run_labels[run_indices],
            positions.to_numpy() + offsets[run_indices],
        ]
        columns = [
            pa.array(values, mask=run_indices == len(run_ends))
            for values in field_values
        ]
        return pa.StructArray.from_arrays(columns, ["label", "number"])

    return lookup_run(position)


def unpack_row_struct(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, overwriting fields with the same name.

    Operators wrap their input in this struct to avoid name collisions with their internal columns.
    """
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
