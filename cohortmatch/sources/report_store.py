"""The reporting table: Parquet files by month, and versions that name them.

Parquet has no ``UPDATE``, and a reader must never see half a write.  So every
write puts its rows into a folder of its own, and then publishes a new version: one
small file that names the folders of each month, moved into place in one step.  A
reader takes the newest version and sees the table before or after a write, never a
mix.  A write that fails publishes nothing.  Older versions stay readable, since no
file is ever changed.

One job writes to a report at a time; where the storage refuses to move a file onto
another, the later of two fails.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmatch.functions.dates import as_date
from cohortmatch.operators.cohort import REPORT_COLUMNS, REPORT_DDL, conform_report
from cohortmatch.operators.outcomes import CHANGED

ROWS, VERSIONS = "rows", "versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath)) if fs.exists(jpath) else []


def report_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the published versions, oldest first."""
    return [int(name[:-len(".json")]) for name in _names(spark, f"{path.rstrip('/')}/{VERSIONS}") if name.endswith(".json") and name[0] != "."]


def _version_file(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSIONS}/{version:08}.json"


def _months(spark: SparkSession, path: str, version: int | None = None) -> dict[str, list[str]]:
    """The folders that hold each month's rows, by month."""
    known = report_versions(spark, path)
    if not known:
        return {}
    return json.loads(spark.read.text(_version_file(path, known[-1] if version is None else version), wholetext=True).first()[0])


def _publish(spark: SparkSession, path: str, months: dict[str, list[str]]) -> int:
    """Make ``months`` the newest version, in one step."""
    version = (report_versions(spark, path) or [0])[-1] + 1
    fs, draft = _fs(spark, f"{path.rstrip('/')}/{VERSIONS}/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(months, sort_keys=True).encode()))
    out.close()
    if not fs.rename(draft, _fs(spark, _version_file(path, version))[1]):
        raise RuntimeError(f"version {version} of {path} was published by another job")
    return version


def stored_periods(spark: SparkSession, path: str) -> list[dt.date]:
    """Months in the report, also those stored without rows."""
    return sorted(as_date(m) for m in _months(spark, path))


def read_report(spark: SparkSession, path: str, first=None, last=None, version: int | None = None) -> DataFrame:
    """The report in its 31 columns, as it is or as it was in a ``version`` (empty when nothing is stored yet).

    With ``first`` or ``last`` only the files of those months are read.
    """
    folders = [f for month, held in _months(spark, path, version).items() for f in held
               if (first is None or as_date(month) >= as_date(first)) and (last is None or as_date(month) <= as_date(last))]
    if not folders:
        return spark.createDataFrame([], REPORT_DDL)
    return spark.read.schema(REPORT_DDL).parquet(*[f"{path.rstrip('/')}/{ROWS}/{f}" for f in folders]).select(*REPORT_COLUMNS)


def store_months(spark: SparkSession, rows: DataFrame, path: str, mode: str = "replace",
                 months: Iterable[dt.date] | None = None) -> None:
    """Write report rows and publish them as a new version.

    ``replace`` swaps out the given ``months`` (by default those present in
    ``rows``); a month without rows is stored as an empty one.  ``append`` adds
    rows, so a second store duplicates them.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode {mode!r}; use 'replace' or 'append'")
    folder = uuid.uuid4().hex
    target = f"{path.rstrip('/')}/{ROWS}/{folder}"
    conform_report(rows).withColumn("month", F.col("period")).write.partitionBy("month").parquet(target)
    written = {name.split("=", 1)[1]: [f"{folder}/{name}"] for name in _names(spark, target) if name.startswith("month=")}
    table = _months(spark, path)
    if mode == "append":
        table |= {month: table.get(month, []) + held for month, held in written.items()}
    else:
        table |= {str(as_date(m)): [] for m in months or ()} | written
    _publish(spark, path, table)


def rewrite_changed(spark: SparkSession, updated: DataFrame, path: str,
                    always: Iterable[dt.date] = ()) -> list[dt.date]:
    """Store an updated report, writing only months with a changed row.

    ``updated`` is the whole new report with a boolean ``_changed`` column;
    months in ``always`` are rewritten regardless, also when they have no row.
    Returns the months written.
    """
    conform_report(updated)  # fail early, before any write, if a report column is missing
    changed = {r["period"] for r in updated.where(F.col(CHANGED)).select("period").distinct().collect()}
    months = sorted(changed | set(always))
    if months:
        store_months(spark, updated.where(F.col("period").isin(months)).drop(CHANGED), path, months=months)
    return months
