"""Tables kept current by micro-batches, exactly once per epoch.

A table holds all that is known of each key, so it is also the state of its stream: a micro-batch is reduced to
what it adds, merged with the table (keys match NULL to NULL) and committed as a new version, tagged with the epoch
id. A restart replays at most the last uncommitted epoch; an epoch already committed is skipped, so nothing is
counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.schemas import RAW_TABLES
from adpulse.sources.store import TableStore


def read_feed(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw feed folder read as a stream with the table's declared schema.

    By default each micro-batch takes all files that are waiting, so a backlog costs one merge, however many files it has.
    """
    reader = spark.readStream.schema(RAW_TABLES[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def same_key(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def epoch_tag(epoch_id: int) -> str:
    return f"epoch={epoch_id}"


def merge_batch(store: TableStore, name: str, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], epoch_id: int) -> bool:
    """Apply one micro-batch unless its epoch is already committed; returns whether it ran.

    ``merge`` reduces rows to one per key. It gets those of the table together with the new ones, and must give the same
    result however the rows are divided into batches.
    """
    if store.latest(name, tag=epoch_tag(epoch_id)) is not None:
        return False
    known = store.read(name).select(*rows.columns).unionByName(rows) if store.exists(name) else rows
    store.write(merge(known), name, tag=epoch_tag(epoch_id))
    return True


def run_available(df: DataFrame, handler, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
