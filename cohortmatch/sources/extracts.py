"""Comma-separated extracts of a cohort: written with a header, read back typed.

The extract has a header line, no row numbers and ``NA`` for null; dates are
ISO text.  Reading uses the declared report schema, never inference, so the
round trip returns the same values and types, white space included.  Only the
text ``NA`` itself cannot be told from a null and comes back as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortmatch.operators.cohort import REPORT_COLUMNS, REPORT_DDL

NULL_TEXT = "NA"
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header into ``folder``."""
    (df.write.mode(mode).option("header", True).option("nullValue", NULL_TEXT)
     .option("dateFormat", "yyyy-MM-dd").options(**KEEP_SPACES).csv(folder))


def read_csv(spark: SparkSession, folder: str, schema: str = REPORT_DDL) -> DataFrame:
    """Read a CSV extract with a declared schema (default: the 31 report columns)."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", NULL_TEXT)
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").options(**KEEP_SPACES).csv(folder))


def report_round_trip(spark: SparkSession, cohort: DataFrame, folder: str) -> DataFrame:
    """Write a cohort extract and read it back with the report schema."""
    write_csv(cohort.select(*REPORT_COLUMNS), folder)
    return read_csv(spark, folder)
