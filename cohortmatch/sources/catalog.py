"""Input tables of a cohort study: their expected columns, types and keys.

Every job reads its inputs through :class:`Sources`, which checks each table's
schema against the catalogue before any data is read (a schema check touches
only Parquet footers), so a renamed or retyped column fails fast instead of
surfacing as a wrong join or a silent null deep inside a plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expected columns per table, in the order jobs project them.
TABLE_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "member_months": {
        "period": T.DateType(),
        "member_id": T.LongType(),
        "total_volume": T.DoubleType(),
        "is_new": T.IntegerType(),
        "title_code": T.IntegerType(),
        "intent": T.IntegerType(),
        "country_code": T.IntegerType(),
        "is_active": T.IntegerType(),
    },
    "titles": {
        "title_code": T.IntegerType(),
        "title_rank": T.IntegerType(),
    },
    "periods": {
        "period_start": T.DateType(),
    },
    "program_snapshots": {
        "account_id": T.LongType(),
        "member_id": T.LongType(),
        "account_created": T.DateType(),
        "last_login": T.DateType(),
        "tasks_started": T.LongType(),
        "tasks_completed": T.LongType(),
        "badges_received": T.LongType(),
        "snapshot_date": T.DateType(),
    },
    "countries": {
        "country_code": T.IntegerType(),
        "country_name": T.StringType(),
        "region_name": T.StringType(),
    },
    "badge_awards": {
        "account_id": T.StringType(),
        "badge_id": T.LongType(),
        "awarded_on": T.DateType(),
    },
    "badges": {
        "badge_id": T.LongType(),
        "badge_title": T.StringType(),
    },
    "order_lines": {
        "order_id": T.LongType(),
        "buyer_id": T.LongType(),
        "period": T.DateType(),
        "unit_volume": T.DoubleType(),
        "quantity": T.LongType(),
        "on_order": T.IntegerType(),
        "loaded_at": T.TimestampType(),
    },
    "members": {
        "member_id": T.LongType(),
        "sponsor_id": T.LongType(),
        "signup_date": T.DateType(),
    },
    "lifetime": {
        "member_id": T.LongType(),
        "lifetime_value": T.DoubleType(),
        "lifetime_recruits": T.LongType(),
        "lifetime_intents": T.LongType(),
    },
}

# Natural keys: the columns that identify one row of each table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "member_months": ("period", "member_id"),
    "program_snapshots": ("account_id", "snapshot_date"),
    "lifetime": ("member_id",),
    "members": ("member_id",),
    "titles": ("title_code",),
    "countries": ("country_code",),
    "badges": ("badge_id",),
    "periods": ("period_start",),
}

# Dimensions of fixed size.  Joins name no broadcast hint for them: Spark's
# planner broadcasts a side only while its estimated size is under
# spark.sql.autoBroadcastJoinThreshold, so a dimension that outgrew its promise
# is joined by shuffle instead.


class SchemaMismatch(ValueError):
    """A source table lacks an expected column or has it with another type."""


def schema_problems(df: DataFrame, table: str) -> list[str]:
    """Expected columns of ``table`` that ``df`` lacks or holds with another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in TABLE_COLUMNS[table].items():
        if name not in actual:
            problems.append(f"{table}.{name}: missing")
        elif actual[name] != dtype:
            problems.append(
                f"{table}.{name}: {actual[name].simpleString()}, expected {dtype.simpleString()}"
            )
    return problems


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`SchemaMismatch` listing every problem."""
    problems = schema_problems(df, table)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df


@dataclass
class Sources:
    """The input tables of a study, read lazily from one folder of Parquet tables.

    ``Sources.at(spark, path)`` expects ``<path>/<table>.parquet`` for each table.
    Tables can also be supplied directly (``Sources(spark, tables={...})``), which
    is how tests and callers with a metastore plug in their own DataFrames.
    """

    spark: SparkSession
    path: str | None = None
    tables: dict[str, DataFrame] = field(default_factory=dict)
    checked: set[str] = field(default_factory=set)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Sources":
        return cls(spark, path.rstrip("/"))

    def table_path(self, name: str) -> str:
        if self.path is None:
            raise KeyError(f"no table {name!r} supplied and no source folder set")
        return f"{self.path}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The named table, schema-checked when it belongs to the catalogue."""
        if name not in self.tables:
            self.tables[name] = self.spark.read.parquet(self.table_path(name))
        if name in TABLE_COLUMNS and name not in self.checked:
            check_schema(self.tables[name], name)
            self.checked.add(name)
        return self.tables[name]

    def with_tables(self, **replacements: DataFrame) -> "Sources":
        """A copy with some tables replaced, e.g. to rerun a month after a restatement."""
        merged = dict(self.tables)
        merged.update(replacements)
        return Sources(self.spark, self.path, merged, self.checked - set(replacements))

    def check(self, *names: str) -> "Sources":
        """Schema-check the named tables (all catalogue tables if none are given)."""
        for name in names or tuple(TABLE_COLUMNS):
            self.table(name)
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS and "tables" in self.__dict__:
            return self.table(name)
        raise AttributeError(name)
