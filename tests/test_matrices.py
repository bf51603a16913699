"""Test matrix block staging on synthetic data."""

import numpy as np
from pyspark.sql import functions as F

from flightlens.models.matrices import iter_matrices, stage_blocks
from flightlens.session import overridden


def test_single_partition_blocks_are_split_across_read_tasks_losslessly(spark):
    df = spark.range(120_000, numPartitions=1).select(
        *(F.rand(n).alias(f"feature_{n}") for n in range(20))
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        blocks = stage_blocks(df).withColumn("task", F.spark_partition_id()).toArrow()
    assert np.bincount(blocks["task"].to_numpy()).max() <= len(blocks) / 2
    actual = np.hstack(list(iter_matrices(blocks.to_batches())))
    expected = df.toArrow().to_pandas().to_numpy().T
    assert np.array_equal(
        actual[:, actual[0].argsort()], expected[:, expected[0].argsort()]
    )
