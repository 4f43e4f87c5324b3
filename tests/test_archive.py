"""The topic archive by day; all records are made up for the tests."""

import pytest

from fleetlens.sinks.day_archive import DayArchive
from fleetlens.sources.topic import topic_file_stream
from fleetlens.streaming.archive import topic_archive_stream
from fleetlens.streaming.common import StreamSettings
from tests.messages import frame, record

DAY = 86400
#: (second, offset) of each batch: repeated records, a late one for a finished day, and one before 1970.
BATCHES = [[(5, 0), (6, 1), (6, 1)], [(7, 2), (5, 0)], [(DAY + 1, 3), (8, 4)], [(9, 5), (DAY, 6), (6, 1)], [(2 * DAY, 7), (-20000 * DAY - 1, 8)]]


class FailsOnceAfterWriting(DayArchive):
    failed = False

    def write(self, records, batch):
        super().write(records, batch)
        if batch == 2 and not FailsOnceAfterWriting.failed:
            FailsOnceAfterWriting.failed = True
            raise RuntimeError("made to fail before the batch is committed")


def test_each_record_is_archived_once_under_its_own_day(spark, scratch):
    archive = FailsOnceAfterWriting(spark, f"{scratch}/archive")
    for batch in BATCHES:
        frame(spark, [record("", s, o, raw=bytes([0xFF, o])) for s, o in batch]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        for attempt in range(2):
            query = topic_archive_stream(topic_file_stream(spark, f"{scratch}/in"), archive, StreamSettings(f"{scratch}/ckpt", {"availableNow": True}))
            try:
                query.awaitTermination()
                break
            except Exception:
                assert not attempt
    assert FailsOnceAfterWriting.failed
    rows = archive.read().collect()
    assert sorted(r["offset"] for r in rows) == list(range(9))
    assert all(bytes(r["value"]) == bytes([0xFF, r["offset"]]) and r["key"] is None and r["day"] == r["timestamp"].date() for r in rows)


@pytest.mark.parametrize("batches", [1, 6])
def test_finished_days_have_few_files(spark, scratch, batches):
    archive = DayArchive(spark, f"{scratch}/archive")
    for n in range(batches):
        archive.write(frame(spark, [record("", n, n)]).repartition(4), n)
    archive.write(frame(spark, [record("", DAY, 99)]), batches)
    first_day = archive.read().where("day = '2024-01-01'")
    assert first_day.count() == batches and len(first_day.inputFiles()) <= 4
