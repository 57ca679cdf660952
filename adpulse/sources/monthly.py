"""Stored tables in parts by month, of which a commit replaces only some.

Each commit lists the folder of every month's part. Months that a load leaves alone keep theirs, so a small load
writes little, and readers still see all changes of a commit at once.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.sources.store import TableStore, new_version

#: The month of rows without a date; it sorts before all others.
UNDATED = "0000-00"


def month_name(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))


def in_months(date: Column, months: Iterable[str]) -> Column:
    """Whether a date lies in one of the months, as plain ranges, which reach the scan."""
    within = F.lit(False)
    for name in sorted(months):
        if name == UNDATED:
            within |= date.isNull()
        else:
            first = dt.date.fromisoformat(f"{name}-01")
            within |= date.between(F.lit(first), F.last_day(F.lit(first)))
    return within


class MonthlyTable:
    """One table of a store, kept in parts by month."""

    def __init__(self, store: TableStore, name: str, schema: StructType):
        self.store, self.name, self.schema = store, name, schema
        self._parts: dict[str, dict[str, str]] = {}

    def parts(self, version: str | None) -> dict[str, str]:
        """The folder of each month's part in a version; no version has none."""
        if version and version not in self._parts:
            self._parts[version] = {r["month"]: r["folder"] for r in self.store.read(self.name, version).collect()}
        return self._parts[version] if version else {}

    def read(self, version: str | None, months: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, by default of all its months."""
        parts = self.parts(version)
        paths = [folder for name, folder in sorted(parts.items()) if months is None or name in months]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, version: str | None, rows: DataFrame, month: Column, months: set[str], tag: str | None = None) -> str:
        """Commit ``rows`` as all that the given months hold; other months stay as they are in ``version``."""
        folder = posixpath.join(self.store.root, self.name, f"parts={new_version()}")
        parted = rows.select(*self.schema.names, month.alias("part")).hint("rebalance", "part")
        parted.write.partitionBy("part").parquet(folder)
        written = self.store.spark.read.schema("part string").parquet(folder).distinct().collect()
        parts = {name: at for name, at in self.parts(version).items() if name not in months}
        parts |= {r["part"]: posixpath.join(folder, f"part={r['part']}") for r in written}
        listed = self.store.spark.createDataFrame(sorted(parts.items()), "month string, folder string")
        new = self.store.write(listed.coalesce(1), self.name, tag)
        self._parts[new] = parts
        return new
