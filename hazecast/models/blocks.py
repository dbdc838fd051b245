"""Training data as NumPy blocks, with several blocks packed into each task.

A block is one partition of the training data, and its ID seeds the random sampling. Training makes
hundreds of passes, and with one task per block the scheduling overhead would exceed the compute time.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col

from hazecast.executors import Batches, map_batches
from hazecast.models.settings import LABEL_COL, FEATURES_COL


def build_packed_blocks(
    df: DataFrame, fold_col: Column, make_block: Callable, n_packs: int
) -> RDD:
    """Return ``(partition_id, make_block(folds, labels, features))`` for each non-empty partition.

    Blocks are distributed round-robin over at most ``n_packs`` partitions and stay ordered in each.
    """

    def serialize_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            folds, labels, vectors = batch.columns
            yield [
                [values.to_numpy().tobytes()]
                for values in (folds, labels, vectors.flatten())
            ]

    def build_block(partition_id: int, chunks: Iterator[Row]) -> Iterator[tuple]:
        if columns := [b"".join(column) for column in zip(*chunks)]:
            folds, labels, features = map(
                np.frombuffer, columns, (np.int32, np.float64, np.float32)
            )
            yield partition_id, make_block(
                folds, labels, features.reshape(len(labels), -1)
            )

    typed_df = df.select(
        fold_col.cast("int"),
        col(LABEL_COL).cast("double"),
        col(FEATURES_COL).cast("array<float>"),
    )
    serialized_df = map_batches(
        typed_df, serialize_batches, "folds binary, labels binary, inputs binary"
    )
    blocks = serialized_df.rdd.mapPartitionsWithIndex(build_block)
    if blocks.getNumPartitions() <= n_packs:
        return blocks
    return blocks.repartitionAndSortWithinPartitions(n_packs)
