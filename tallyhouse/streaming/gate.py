"""Buffer future-dated rows until the analysis date reaches them."""

from dataclasses import dataclass, field, replace
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.config import AnalysisConfig
from tallyhouse.functions import literal
from tallyhouse.sources import files
from tallyhouse.sources.tables import Table
from tallyhouse.staging.settings import filter_to_cutoff


@dataclass(frozen=True)
class FutureRowBuffer:
    """Buffers future-dated rows in `waiting` and writes them to the `released` directory when due.

    The stream reads that directory alongside the export. A restart can release a row twice, which
    is safe for streams that deduplicate their input. Each write to `waiting` is tagged with the
    latest batch's id and analysis date.
    """

    waiting: Table
    released: str
    _lock: Lock = field(default_factory=Lock)

    def admit(
        self, batch: DataFrame, batch_id: int, config: AnalysisConfig
    ) -> AnalysisConfig:
        """Buffer a batch's future-dated rows and return the config for processing the rest.

        A replayed batch reuses its original analysis date, since it may be partially written.
        """
        with self._lock:
            last_batch_id, last_as_of = self._position(config)
            if batch_id <= last_batch_id:
                return replace(config, as_of=last_as_of)
            self.waiting.append(
                _filter_after_cutoff(batch, config), f"{batch_id} {config.as_of}"
            )
            return config

    def release(self, config: AnalysisConfig) -> None:
        """Release buffered rows dated on or before the cutoff back into the stream."""
        with self._lock:
            if self._position(config)[0] < 0:
                return
            buffered_rows = self.waiting.read()
            if not (due_rows := filter_to_cutoff(buffered_rows, config)).isEmpty():
                due_rows.write.parquet(
                    files.join(self.released, files.generate_unique_name())
                )
                self.waiting.replace(
                    _filter_after_cutoff(buffered_rows, config),
                    self.waiting.latest().tag,
                )

    def _position(self, config: AnalysisConfig) -> tuple[int, date]:
        if (latest_commit := self.waiting.latest()) is None:
            return -1, config.as_of
        batch_id, last_as_of = latest_commit.tag.split()
        if config.as_of < date.fromisoformat(last_as_of):
            raise ValueError(
                f"This stream has reached {last_as_of} and cannot go back to {config.as_of}"
            )
        return int(batch_id), date.fromisoformat(last_as_of)


def _filter_after_cutoff(df: DataFrame, config: AnalysisConfig) -> DataFrame:
    return df.filter(f"created_at > {literal(config.cutoff)}")
