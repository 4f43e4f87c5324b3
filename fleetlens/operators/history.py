"""One history of readings from several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.schema import READING_FIELDS


def reading_history(sent: DataFrame, exported: DataFrame) -> DataFrame:
    """Each distinct reading once, whichever source holds it.

    ``sent`` are decoded topic records, ``exported`` typed CSV lines.  Readings are the same if all ten
    fields are equal, nulls and NaNs included.  ``messages`` and ``lines`` count where it came from,
    ``first_ingest_ts`` is its earliest record time.  Records without any field are left out.  Grouping
    the union merges both sources without a join, and repeats are added up before the shuffle.
    """
    fields = [F.col(name) for name in READING_FIELDS]
    readable = F.coalesce(*[f.cast("string") for f in fields]).isNotNull()
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = sent.where(readable).select(*fields, one.alias("messages"), none.alias("lines"), F.col("ingest_ts").alias("at")).unionAll(
        exported.select(*fields, none, one, F.lit(None).cast("timestamp"))
    )
    return both.groupBy(*READING_FIELDS).agg(
        F.sum("messages").alias("messages"), F.sum("lines").alias("lines"), F.min("at").alias("first_ingest_ts")
    )
