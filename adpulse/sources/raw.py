"""Readers for the raw feeds stored as Parquet, one folder or file per table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table by name with its declared schema (projection and filters push down)."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(source_dir, name))


def read_checked(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table, failing unless the stored schema equals the declared one."""
    path = table_path(source_dir, name)
    declared = RAW_TABLES[name]
    stored = spark.read.parquet(path).schema
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored columns {got} differ from declared {want}")
    return spark.read.schema(declared).parquet(path)


class RawTables:
    """The raw feeds of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_raw(self.spark, self.source_dir, name)
        raise AttributeError(name)

    @property
    def perf(self) -> DataFrame:
        return self.marketing_perf_raw

    @property
    def conv(self) -> DataFrame:
        return self.conversion_raw

    @property
    def crm(self) -> DataFrame:
        return self.crm_events_raw

    @property
    def budgets(self) -> DataFrame:
        return self.campaign_budgets_dim

    @property
    def plan(self) -> DataFrame:
        return self.spend_plan
