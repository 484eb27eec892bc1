"""Run a forward filter over each machine's chains of consecutive scored days.

Each belief depends on the previous one, a recurrence that window functions cannot express. Spark
identifies and sorts the chains; NumPy then advances all chains in an Arrow batch one day at a time.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_date, when

from hallscope.schemas import SEAT_KEY, UNIT_DAY_KEY

# Pickle this module's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MACHINE_KEY = [*SEAT_KEY, "model_id"]


def _run_forward_filter(
    keep_chance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the single-day posteriors in the last column with filtered beliefs. Chains may span batches."""
    previous_belief = 0.0
    for batch in batches:
        posterior_column = batch.column("belief")
        posteriors = posterior_column.flatten().to_numpy().reshape(batch.num_rows, -1)
        beliefs = np.insert(posteriors, 0, previous_belief, axis=0)
        continues_chain = np.concatenate(
            [[False], batch.column("chain_day").to_numpy() > 1, [False]]
        )
        active_rows = np.flatnonzero(continues_chain[1:] & ~continues_chain[:-1]) + 1
        while active_rows.size:
            unnormalised = beliefs[active_rows] * (
                keep_chance * beliefs[active_rows - 1]
                + (1 - keep_chance) / posteriors.shape[1]
            )
            beliefs[active_rows] = unnormalised / unnormalised.sum(
                axis=1, keepdims=True
            )
            active_rows = active_rows[continues_chain[active_rows + 1]] + 1
        previous_belief = beliefs[-1]
        belief_column = pa.FixedSizeListArray.from_arrays(
            beliefs[1:].ravel(), posteriors.shape[1]
        ).cast(posterior_column.type)
        yield batch.set_column(batch.num_columns - 1, "belief", belief_column)


def track_beliefs(scored: DataFrame, keep_chance: float) -> DataFrame:
    """Compute each scored machine-day's ``chain_day`` and its ``belief`` distribution over the settings.

    A chain ends at a missing day or a change of model.
    """
    epoch_day = unix_date("play_date")
    machine_window = Window.partitionBy(*_MACHINE_KEY).orderBy("play_date")
    chains = (
        scored.withColumn(
            "follows", epoch_day - lag(epoch_day).over(machine_window) == 1
        )
        .withColumn(
            "chain_start",
            F.max(when(col("follows"), None).otherwise(epoch_day)).over(machine_window),
        )
        .sortWithinPartitions(*_MACHINE_KEY, "play_date")
        .select(
            *UNIT_DAY_KEY,
            (epoch_day - col("chain_start") + 1).alias("chain_day"),
            col("posterior").alias("belief")
        )
    )
    return chains.mapInArrow(partial(_run_forward_filter, keep_chance), chains.schema)
