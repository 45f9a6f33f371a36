"""Streaming ingest and the incremental ticket store on small inputs built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketlake.config import Policy
from ticketlake.plans.tables import CleanTables
from ticketlake.sources.exports import RawExports

POLICY = Policy(as_of=dt.date(2026, 6, 1))


@pytest.fixture(scope="module")
def setup(spark):
    raw = RawExports.from_dir(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    t = CleanTables(raw, POLICY)
    work = tempfile.mkdtemp(prefix="ticketlake-stream-")
    t.users.write.parquet(os.path.join(work, "users"))
    t.assets.write.parquet(os.path.join(work, "assets"))
    users = spark.read.parquet(os.path.join(work, "users"))
    assets = spark.read.parquet(os.path.join(work, "assets"))
    return raw, t, users, assets


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _chunks(tickets, n):
    lo, hi = tickets.agg(F.min("src_line"), F.max("src_line")).first()
    width = (hi - lo) // n + 1
    return [
        tickets.filter((F.col("src_line") >= lo + i * width) & (F.col("src_line") < lo + (i + 1) * width))
        for i in range(n)
    ]


def test_only_a_missing_folder_counts_as_no_data(spark, tmp_path):
    from ticketlake.plans import storage

    assert storage.read_if_written(lambda: spark.read.parquet(str(tmp_path / "missing"))) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")  # deliberately corrupted
    with pytest.raises(Exception, match="CANNOT_READ_FILE_FOOTER"):
        storage.read_if_written(lambda: spark.read.parquet(str(tmp_path / "broken")))
