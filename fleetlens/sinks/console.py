"""Showing each batch's rows, as the consumer jobs do for operators watching them."""

from __future__ import annotations

from pyspark.sql import DataFrame


def show_batch(df: DataFrame, batch_id: int) -> None:
    """Print all rows of a batch, one line each (call it on a persisted batch so it is not recomputed).

    Rows come to the driver in blocks, never all at once.
    """
    print(f"-- batch {batch_id}: {', '.join(df.columns)}")
    for row in df.coalesce(1).toLocalIterator():
        print("\t".join(str(value) for value in row))
