"""Refresh outputs, and the completion markers that track which belong to the current run."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelbook import files, schemas
from panelbook.sources.panel_table import PanelTable
from panelbook.sources.star_store import StarStore
from panelbook.sources.tables import read_parquet

INGEST_STEP = "ingest"
STEPS = (INGEST_STEP, "checks", "processed_snapshot", "star", "reports")
_CURRENT_RUN_MARKER = "run"


@dataclass(frozen=True)
class Edition:
    """A directory of published outputs.

    Every run has an id, which each step writes to a marker file once its outputs are complete. A
    step whose marker is different, partially written or missing has stale or partial data and must
    be rerun.
    """

    spark: SparkSession
    root: str

    def path(self, output_name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{output_name}"

    @property
    def processed_snapshot(self) -> str:
        """The path of the CSV files that the dashboard reads."""
        return self.path("processed_snapshot")

    @property
    def panel(self) -> PanelTable:
        """The processed panel, typed and ordered, from which all downstream outputs are built."""
        return PanelTable(self.spark, self.path("panel"))

    @property
    def star(self) -> StarStore:
        """The star schema store."""
        return StarStore(self.spark, self.path("star"))

    def catalog(self) -> DataFrame:
        """Read the country catalog."""
        return read_parquet(self.spark, self.path("catalog"), schemas.CATALOG)

    def run_id(self) -> str:
        """Return the current run id, which changes whenever the panel does."""
        return self._recall(_CURRENT_RUN_MARKER).rpartition("/")[2]

    def start_run(self, input_fingerprint: str | None = None) -> None:
        """Start a new run, unless an unfinished run has the same ``input_fingerprint``."""
        same_inputs = input_fingerprint is not None and self._recall(
            _CURRENT_RUN_MARKER
        ).startswith(f"{input_fingerprint}/")
        if not (same_inputs and self.pending_steps()):
            self._record(_CURRENT_RUN_MARKER, f"{input_fingerprint}/{uuid4().hex}")

    def finish(self, step: str) -> None:
        """Mark the outputs of ``step`` as complete for the current run."""
        self._record(step, self._recall(_CURRENT_RUN_MARKER))

    def pending_steps(self) -> list[str]:
        """Return the current run's unfinished steps. An empty list means all outputs are consistent."""
        current_run = self._recall(_CURRENT_RUN_MARKER)
        return [
            step
            for step in STEPS
            if not current_run or self._recall(step) != current_run
        ]

    def _recall(self, marker_name: str) -> str:
        path = self.path(f"progress/{marker_name}")
        return (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )

    def _record(self, marker_name: str, run_token: str) -> None:
        files.write_text(self.spark, self.path(f"progress/{marker_name}"), run_token)
