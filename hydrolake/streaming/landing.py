"""Continuous landing: snapshots of the landing area arrive as a stream.

Per file key the stream keeps one piece of state, the size at its last
landing. Each snapshot row lands the file when the key was never landed
('new') or its size differs from that state ('changed'); files missing from a
snapshot produce nothing. State lives in the streaming checkpoint, so after a
stop the query resumes without landing a file twice at the same size.
Landing events are written per micro-batch (a replayed batch overwrites its
own folder) and appended to the ledger.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hydrolake.session import run_dir
from hydrolake.sources.landing import copy_batch, is_placeholder
from hydrolake.streaming.observations import stream_table

EVENT_SCHEMA = "listing_id bigint, file_key string, size_bytes bigint, action string"
STATE_SCHEMA = "landed_size bigint"


def _land(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last = state.get[0] if state.exists else None
    rows = pd.concat(list(frames)).sort_values("listing_id")
    events = []
    for listing_id, size in zip(rows["listing_id"], rows["size_bytes"]):
        if last is None or size != last:
            events.append((int(listing_id), key[0], int(size), "new" if last is None else "changed"))
            last = int(size)
    state.update((last,))
    yield pd.DataFrame(events, columns=["listing_id", "file_key", "size_bytes", "action"])


def landing_events(listing_stream: DataFrame) -> DataFrame:
    """Landing events from a stream of listing rows, per key in listing order."""
    rows = (listing_stream.where(~is_placeholder("file_key"))
            .select("listing_id", "file_key", "size_bytes"))
    return rows.groupBy("file_key").applyInPandasWithState(
        _land, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def landing_stream_ingest(spark: SparkSession, root: str, out: str | None = None,
                          max_files: int | None = None, source_root: str | None = None,
                          bronze_root: str | None = None, files_per_task: int = 16) -> DataFrame:
    """Land files as snapshots arrive; return every landing event.

    With `source_root` and `bronze_root`, each micro-batch first copies its
    landed files into the Bronze area (executor tasks); a batch in which a copy
    fails raises, so its state is not committed and a restart replays it.
    """
    out = out or run_dir(spark, "stream-landing")
    events = landing_events(stream_table(spark, root, "landing_listing", max_files))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if source_root and bronze_root:
            tasks = max(1, batch.count() // files_per_task)
            copied = (batch.select("file_key", "size_bytes").repartition(tasks, "file_key")
                           .mapInPandas(copy_batch(source_root, bronze_root),
                                        "file_key string, size_bytes bigint, landed boolean"))
            failed = copied.where(~F.col("landed")).count()
            if failed:
                batch.unpersist()
                raise RuntimeError(f"{failed} files failed to land in batch {batch_id}")
        batch.write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")
        (batch.select("file_key", "size_bytes", F.col("listing_id").alias("landed_listing_id"),
                      F.lit(batch_id).cast("bigint").alias("batch_id"))
              .write.mode("overwrite").parquet(f"{out}/ledger/batch_id={batch_id}"))
        batch.unpersist()

    q = (events.writeStream.foreachBatch(handle).outputMode("append")
               .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{out}/events").select("listing_id", "file_key", "size_bytes", "action")
