"""Tables stored between the steps of a job."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

from pyspark.sql import functions as F

from cohortmatch.session import stored


def shuffle_files(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.local.dir", tempfile.gettempdir())).glob("blockmgr-*/*/shuffle_*"))


def test_no_shuffle_files_are_left_once_a_table_is_stored(spark):
    before = shuffle_files(spark)
    kept = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    ends = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < ends:
        time.sleep(0.2)
    assert not left
    assert kept.count() == 7
