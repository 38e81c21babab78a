"""The landing stream loads every landed file exactly once across restarts."""

from __future__ import annotations

import os
import tempfile

from revcycle.sources.schemas import CLAIMS
from revcycle.streaming import landing

HEADER = ",".join(f.name for f in CLAIMS.fields)


def _claim_line(claim_id: str, status: str = "PAID") -> str:
    # Made-up claim rows for the test.
    return (f"{claim_id},MBR-1,PRV-1,Professional,2025-07-01,2025-07-05,120.5,100.0,"
            f"90.0,10.0,{status},,MA,TX,")


def _land(folder: str, name: str, ids: list[str]) -> None:
    with open(os.path.join(folder, name), "w") as out:
        out.write("\n".join([HEADER] + [_claim_line(i) for i in ids]) + "\n")


def test_files_of_all_folders_load(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for folder, claim in (("", "A1"), ("east", "B1"), ("west/late+new files", "C1")):
        os.makedirs(f"{run}/inbox/{folder}", exist_ok=True)
        _land(f"{run}/inbox/{folder}", "batch.csv", [claim])
    landing.ingest_available(spark, f"{run}/inbox", f"{run}/table", f"{run}/checkpoint")
    rows = landing.read_landing_table(spark, f"{run}/table").collect()
    assert {(r.claim_id, r.file_name) for r in rows} == {
        ("A1", "batch.csv"), ("B1", "east/batch.csv"), ("C1", "west/late+new files/batch.csv")}
    assert len(rows) == 3


def test_each_file_loads_once_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox, table, checkpoint = f"{run}/inbox", f"{run}/table", f"{run}/checkpoint"
    os.makedirs(inbox)
    _land(inbox, "batch_a.csv", ["A1", "A2"])
    _land(inbox, "batch_b.csv", ["B1"])
    landing.ingest_available(spark, inbox, table, checkpoint, "inbox/")
    first = landing.read_landing_table(spark, table)
    assert sorted(r.claim_id for r in first.collect()) == ["A1", "A2", "B1"]

    _land(inbox, "batch_c.csv", ["C1", "C1"])
    landing.ingest_available(spark, inbox, table, checkpoint, "inbox/")
    landing.ingest_available(spark, inbox, table, checkpoint, "inbox/")
    rows = landing.read_landing_table(spark, table).collect()
    assert sorted(r.claim_id for r in rows) == ["A1", "A2", "B1", "C1", "C1"]
    assert {r.file_name for r in rows} == {"inbox/batch_a.csv", "inbox/batch_b.csv",
                                          "inbox/batch_c.csv"}
    one = [r for r in rows if r.claim_id == "A1"][0]
    assert one.billed_amount == 120.5 and one.service_date == "2025-07-01"
    assert one.load_timestamp is None
