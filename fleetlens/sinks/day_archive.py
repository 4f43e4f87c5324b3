"""An archive of topic records, divided by day and kept in few files.

Each write lands in ``batches/batch=N/day=D`` and replaces any earlier attempt at that batch.  When a
record of a new day arrives, everything written since the last time is combined into a few large files for
each day below ``combined``; later reads take those instead.  So a finished day holds its large files, and a small
one for each later day that brought late records.  Nothing is deleted or written more than twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schema import TOPIC_ENVELOPE

DAY = T.StructField("day", T.DateType())
#: After so many batches small files are combined in any case.
MOST_BATCHES = 1000


@dataclass
class DayArchive:
    """Topic records below ``path``, each with the UTC ``day`` of its record time."""

    spark: SparkSession
    path: str

    def _found(self, pattern: str) -> list[str]:
        """Folders below the archive that match ``pattern``, as paths relative to it."""
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        whole = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        depth = pattern.count("/") + 1
        return sorted("/".join(str(status.getPath()).split("/")[-depth:]) for status in fs.globStatus(whole) or [])

    def _combined(self) -> dict[int, tuple[str, str]]:
        """For each batch combined up to, the newest day known then and the folder of the finished files."""
        folders = [path.rsplit("/", 1)[0] for path in self._found("combined/upto=*/_SUCCESS")]
        parts = {folder: folder.split("=", 1)[1].split("_") for folder in folders}
        return {int(upto): (day, folder) for folder, (upto, day, _) in parts.items()}

    def _since(self, batch: int) -> list[str]:
        """Folders of the batches after ``batch``."""
        return [path for path in self._found("batches/batch=*") if int(path.split("=")[1]) > batch]

    def _rows(self, folders: list[str]) -> DataFrame:
        """The records in ``folders``, which lie side by side."""
        schema = T.StructType([*TOPIC_ENVELOPE.fields, DAY])
        if not folders:
            return self.spark.createDataFrame([], schema)
        beside = f"{self.path}/{folders[0].split('/')[0]}"
        rows = self.spark.read.schema(schema).option("basePath", beside).parquet(*[f"{self.path}/{folder}" for folder in folders])
        return rows.select(*schema.fieldNames())

    def write(self, records: DataFrame, batch: int) -> None:
        """Write ``records``, which no other batch holds, and combine small files if a new day has begun."""
        day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
        records.select(*TOPIC_ENVELOPE.fieldNames(), day.alias("day")).write.mode("overwrite").partitionBy("day").parquet(
            f"{self.path}/batches/batch={batch}"
        )
        days = [path.split("=")[-1] for path in self._found(f"batches/batch={batch}/day=*-*-*")]
        combined = self._combined()
        last = max(combined, default=-1)
        newest = combined[last][0] if combined else ""
        if batch > last and (max(days, default="") > newest or batch - last >= MOST_BATCHES):
            self.combine(batch, max([*days, newest]))

    def combine(self, upto: int, newest: str) -> None:
        """Write the batches since the last combining, up to ``upto``, as a few files for each day."""
        rows = self._rows(self._since(max(self._combined(), default=-1)))
        # Rebalancing merges small partitions of a day and splits large ones.
        rows.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(f"{self.path}/combined/upto={upto}_{newest}_{uuid.uuid4().hex[:12]}")

    def read(self) -> DataFrame:
        """Every archived record, with its ``day``."""
        combined = self._combined()
        return self._rows([folder for _, folder in combined.values()]).unionByName(self._rows(self._since(max(combined, default=-1))))
