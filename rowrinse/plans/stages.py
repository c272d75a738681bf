"""Run pipeline stages in order, checkpointing progress so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import SparkSession

from rowrinse import storage

log = logging.getLogger(__name__)

# Backoff in seconds before each retry of a failed stage, for a maximum of three retries.
RETRY_PAUSES = (1, 5, 25)

# Argument, schema and UDF errors, which a retry wouldn't fix.
_NON_RETRYABLE_ERRORS = (ValueError, TypeError, AnalysisException, PythonException)


@dataclass(frozen=True)
class RunProgress:
    """A run's progress, persisted as a JSON file in its staging directory.

    ``recipe`` identifies the run's transform. Stages from a different transform are never reused.
    """

    spark: SparkSession
    folder: str
    recipe: str = ""

    def completed(self) -> list[str]:
        return self._read()["completed"] if self.as_recorded() == self else []

    def begun(self) -> str | None:
        """Return the stage that the last attempt left incomplete, regardless of its ``recipe``."""
        return self._read().get("begun")

    def as_recorded(self) -> RunProgress:
        """Return a copy with the ``recipe`` recorded by the last attempt."""
        return replace(self, recipe=self._read().get("recipe"))

    def record(self, completed: Sequence[str], begun: str | None = None) -> None:
        state = {"recipe": self.recipe, "completed": completed, "begun": begun}
        if state != self._read():
            storage.write_text(self.spark, self._path, json.dumps(state))

    def _read(self) -> dict:
        if not storage.exists(self.spark, self._path):
            return {}
        # The file is empty if a run was interrupted while creating it.
        return json.loads(storage.read_text(self.spark, self._path) or "{}")

    @property
    def _path(self) -> str:
        return storage.join(self.folder, "progress.json")


def run_stages(
    progress: RunProgress,
    stages: Mapping[str, Callable[[], object]],
    resume: bool,
    until: str | None = None,
) -> None:
    """Run stages in order, up to and including ``until``. A failed stage aborts the run.

    With ``resume``, stages completed by an unfinished attempt are skipped, while a finished run
    restarts from the first stage. Each stage must overwrite its own output.
    """
    if until is not None and until not in stages:
        raise ValueError(f"Unknown stage {until!r}: the stages are {', '.join(stages)}")
    completed = progress.completed() if resume else []
    if completed == list(stages):
        completed = []
    for name, stage_fn in stages.items():
        if name in completed:
            log.info("Reusing the finished %s stage in %s", name, progress.folder)
        else:
            progress.record(completed, begun=name)
            _run_with_retries(name, stage_fn)
            completed.append(name)
            progress.record(completed)
        if name == until:
            return


def _run_with_retries(name: str, stage_fn: Callable[[], object]) -> None:
    log.info("Starting the %s stage", name)
    for delay in RETRY_PAUSES:
        try:
            stage_fn()
            return
        except _NON_RETRYABLE_ERRORS:
            raise
        except Exception as error:
            log.warning(
                "The %s stage failed and is retried in %s s: %s", name, delay, error
            )
            time.sleep(delay)
    stage_fn()
