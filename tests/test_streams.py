"""Streams over a small landing folder built here (made-up people and times)."""

import datetime as dt
import os

import pytest

from ferry.functions.schema import PERSON_SCHEMA
from ferry.sources.avro import write_avro
from ferry.workspace import run_folder

D = dt.datetime
# (file_id, landed_at, rows of (id, first_name, country, updated_at)).
LANDED = [
    (1, D(2026, 1, 11), [(1, "a", "Indonesia", D(2026, 1, 10, 12)), (2, "b", "Peru", D(2026, 1, 9)),
                         (None, "c", "Indonesia", D(2026, 1, 10, 1))]),
    # id 1 at Jan 7 23:00 is more than two days behind Jan 10 12:00: late.
    (2, D(2026, 1, 12), [(1, "old", "Peru", D(2026, 1, 7, 23)), (3, "d", "Indonesia", D(2026, 1, 8, 13)),
                         (4, "e", "Indonesia", None)]),
    # Jan 8 12:30 is within two days of the newest time before this file.
    (3, D(2026, 1, 13), [(5, "f", " Indonesia", D(2026, 1, 8, 12, 30)), (2, "b2", "Peru", D(2026, 1, 9))]),
]
EXPECTED_DAYS = {D(2026, 1, 8): (2, 2), D(2026, 1, 9): (2, 1), D(2026, 1, 10): (2, 1)}
READER = (
    '{"type":"record","name":"person","fields":['
    '{"name":"id","type":["null","long"],"default":null},'
    '{"name":"first_name","type":["null","string"],"default":null},'
    '{"name":"country","type":["null","string"],"default":null},'
    '{"name":"updated_at","type":["null",{"type":"long","logicalType":"timestamp-micros"}],"default":null},'
    '{"name":"record_pos","type":["null","long"],"default":null}]}'
)


@pytest.fixture(scope="module")
def landing(spark):
    root = run_folder(spark, "landing")
    log = []
    for file_id, landed_at, rows in LANDED:
        df = spark.createDataFrame(
            [(i, n, c, t, pos) for pos, (i, n, c, t) in enumerate(rows)],
            "id bigint, first_name string, country string, updated_at timestamp, record_pos bigint",
        )
        folder = f"{root}/file_id={file_id}"
        write_avro(df.coalesce(1), folder, avro_schema_json=READER)
        stamp = landed_at.replace(tzinfo=dt.timezone.utc).timestamp()
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (stamp, stamp))
        log.append((file_id, landed_at))
    return root, spark.createDataFrame(log, "file_id bigint, landed_at timestamp")


def test_person_schema_has_lineage_last():
    assert [f.name for f in PERSON_SCHEMA.fields][-2:] == ["file_id", "record_pos"]


def _stop_after_first_batch(query, timeout=120):
    import time

    start = time.time()
    while time.time() - start < timeout:
        if any(p["numInputRows"] > 0 for p in query.recentProgress):
            break
        time.sleep(0.2)
    query.stop()
