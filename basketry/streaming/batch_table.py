"""A table folded from streaming micro-batches, exactly once, with periodic snapshots.

Layout under ``path``::

    deltas/batch=<id>/       one folder per micro-batch, overwritten on replay
    snapshots/upto=<id>/     everything of batches below <id>, combined

A replayed micro-batch (same id, same input, by the checkpointed offsets)
overwrites its own delta folder, so nothing is counted twice. Every
``snapshot_every`` batches the table combines the newest snapshot with the
deltas after it into a new snapshot. Readers take the newest snapshot whose
write was finished, never a partial one. Reads cost one snapshot plus at most
``snapshot_every`` deltas however long the stream has run. Deltas and
snapshots that a newer snapshot covers are left in place for the operator's
retention policy; nothing reads them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.files import complete_folders


class BatchTable:
    """Per-batch contributions combined by key: summed counts or a distinct set."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], total: str | None = None, snapshot_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.total = total
        self.snapshot_every = snapshot_every

    @property
    def columns(self) -> list[str]:
        return self.keys + ([self.total] if self.total else [])

    def _combine(self, df: DataFrame) -> DataFrame:
        if self.total is None:
            return df.select(*self.keys).distinct()
        return df.groupBy(*self.keys).agg(F.sum(self.total).cast("bigint").alias(self.total))

    def latest_snapshot(self) -> int | None:
        return max(complete_folders(self.spark, f"{self.path}/snapshots", "upto="), default=None)

    def _state(self, before: int | None = None) -> DataFrame | None:
        upto = self.latest_snapshot()
        folders = [] if upto is None else [f"{self.path}/snapshots/upto={upto}"]
        for batch_id, folder in sorted(complete_folders(self.spark, f"{self.path}/deltas", "batch=").items()):
            if (upto is None or batch_id >= upto) and (before is None or batch_id < before):
                folders.append(folder)
        if not folders:
            return None
        return self._combine(self.spark.read.parquet(*folders).select(*self.columns))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's contribution; snapshot every ``snapshot_every`` batches."""
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._snapshot(batch_id)
        self._combine(batch).write.mode("overwrite").parquet(f"{self.path}/deltas/batch={batch_id}")

    def _snapshot(self, upto: int) -> None:
        current = self.latest_snapshot()
        if current is not None and current >= upto:
            return
        state = self._state(before=upto)
        if state is None:
            return
        state.write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={upto}")

    def read(self) -> DataFrame:
        """The combined table over every batch taken in so far."""
        state = self._state()
        if state is None:
            raise FileNotFoundError(f"no batches recorded under {self.path}")
        return state
