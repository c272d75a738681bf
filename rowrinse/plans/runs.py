"""End-to-end pipeline runs from raw source to published destination, in one Spark application.

A staged run writes the extracted and transformed data as Parquet, so that it can be inspected and
resumed. An unstaged run is a single query plan that parses the source once and writes once.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from rowrinse import storage
from rowrinse.operators.cleanse import cleanse
from rowrinse.plans import jobs
from rowrinse.plans.spec import Dataset, Spec
from rowrinse.plans.stages import RunProgress, run_stages
from rowrinse.sinks.snapshots import snapshot_path
from rowrinse.sinks.writers import write_and_swap_table
from rowrinse.sources.readers import read_source
from rowrinse.tables import REQUIRED_COLUMNS
from rowrinse.workspace import get_shared_root

log = logging.getLogger(__name__)

# Marker file that distinguishes a destination nested in its source from the surrounding raw files.
OUTPUT_MARKER = "_PUBLISHED"

# File systems limit names to 255 bytes, and callers may add a suffix.
_MAX_NAME_LENGTH = 200


@dataclass(frozen=True)
class PipelineRun:
    """A run that reads a source, applies a transform and overwrites a destination.

    A source missing a ``required`` column is rejected before staging. ``recipe`` identifies the
    transform, to distinguish the stages of runs that share the same source and destination.
    """

    spark: SparkSession
    source: Dataset
    change: jobs.Transform
    destination: Dataset
    required: Sequence[str] = ()
    recipe: str = ""

    def stage_folder(self, root: str) -> str:
        """Return a staging directory under ``root``, stable and unique per source and destination."""
        path_key = "\n".join(
            storage.qualify_path(self.spark, dataset.location)
            for dataset in (self.source, self.destination)
        )
        return storage.join(root, hashlib.sha256(path_key.encode()).hexdigest()[:16])

    def is_in_place(self) -> bool:
        """Return whether the destination equals, contains or is nested in the source."""
        return storage.overlaps(
            self.spark, self.source.location, self.destination.location
        )

    def run_unstaged(self) -> None:
        """Read, transform and write in one query plan, replacing the destination only on success."""
        spark = self.spark
        source = self.source
        target = self.destination
        jobs.require_disjoint_paths(spark, source.location, target.location)
        source_df = read_source(
            spark, source.location, source.format, self.required, **source.options
        )
        write_and_swap_table(
            self.change(source_df), target.location, target.format, **target.options
        )

    def run_staged(
        self, root: str, resume: bool = False, until: str | None = None
    ) -> None:
        """Extract, transform and load, staging Parquet in the run's directory under ``root``.

        An in-place run ignores ``resume`` and rereads its source, because stale staged data would
        overwrite rows added since. However, once a load starts overwriting the source, the staged
        data is the only complete copy. An interrupted load is therefore finished first, and a
        changed ``recipe`` is applied afterwards.
        """
        spark = self.spark
        staging_dir = self.stage_folder(root)
        for dataset in (self.source, self.destination):
            jobs.require_disjoint_paths(spark, dataset.location, staging_dir)
        extracted_path = storage.join(staging_dir, "extracted")
        transformed_path = storage.join(staging_dir, "transformed")
        stages = {
            "extract": lambda: self._extract(extracted_path),
            "transform": lambda: jobs.transform_stage(
                spark, extracted_path, self.change, transformed_path
            ),
            "load": lambda: self._load(transformed_path),
        }
        progress = RunProgress(spark, staging_dir, self.recipe)
        if self.is_in_place() and progress.begun() == "load":
            log.warning(
                "Finishing the interrupted load of %s", self.destination.location
            )
            interrupted_progress = progress.as_recorded()
            run_stages(interrupted_progress, stages, resume=True)
            if interrupted_progress == progress:
                return
        run_stages(progress, stages, resume and not self.is_in_place(), until)

    def _extract(self, stage_path: str) -> None:
        jobs.extract_dataset(
            self.spark, self.source, stage_path, self.required, self._earlier_output()
        )

    def _earlier_output(self) -> str | None:
        """Return any earlier output path inside the source, to exclude it and avoid duplicate rows."""
        output_path = self.destination.location
        if not (
            self._publishes_inside_source() and storage.exists(self.spark, output_path)
        ):
            return None
        if not storage.exists(self.spark, storage.join(output_path, OUTPUT_MARKER)):
            raise ValueError(
                f"{output_path} is part of the source, and no earlier run's output"
            )
        return output_path

    def _load(self, stage_path: str) -> None:
        jobs.load_dataset(self.spark, stage_path, self.destination)
        if self._publishes_inside_source():
            marker_path = storage.join(self.destination.location, OUTPUT_MARKER)
            storage.write_text(self.spark, marker_path, "")

    def _publishes_inside_source(self) -> bool:
        spark = self.spark
        source_path = self.source.location
        output_path = self.destination.location
        is_within_source = storage.contains(spark, source_path, output_path)
        return is_within_source and not storage.contains(
            spark, output_path, source_path
        )


def run_standard(
    spark: SparkSession,
    source_path: str,
    output_root: str,
    run_time: datetime | None = None,
    *,
    stage_root: str | None = None,
    staged: bool = True,
    until: str | None = None,
) -> str:
    """Cleanse a directory tree of CSV files into the snapshot for ``run_time`` and return its path.

    Rerunning with the same ``run_time`` and ``stage_root`` resumes an incomplete run, or overwrites
    the snapshot of a completed one. Staged data is written to the shared directory by default.
    """
    _validate_stop_stage(staged, until)
    snapshot_dir = snapshot_path(output_root, run_time or datetime.now(timezone.utc))
    source = Dataset(source_path, "csv")
    destination = Dataset(snapshot_dir, "parquet")
    run = PipelineRun(spark, source, cleanse, destination, REQUIRED_COLUMNS)
    jobs.require_disjoint_paths(spark, source_path, snapshot_dir)
    if staged:
        root = storage.join(
            stage_root or _get_shared_staging_root(spark),
            storage.base_name(snapshot_dir),
        )
        run.run_staged(root, resume=True, until=until)
    else:
        run.run_unstaged()
    return snapshot_dir


def run_configured(
    spark: SparkSession,
    config_path: str,
    user_prefix: str,
    *,
    stage_root: str | None = None,
    staged: bool = True,
    cleanse_first: bool = False,
    resume: bool = False,
    until: str | None = None,
) -> Dataset:
    """Run the pipeline defined by a spec, staging data under the user's prefix.

    The spec is validated and its functions are resolved before any data is read. ``cleanse_first``
    applies the standard cleanse before the spec's transforms. Returns the destination dataset.
    """
    _validate_stop_stage(staged, until)
    spec = Spec.load(spark, config_path)
    spec_transform = jobs.build_spec_transform(spec)

    def transform(df: DataFrame) -> DataFrame:
        return spec_transform(cleanse(df) if cleanse_first else df)

    required_cols = REQUIRED_COLUMNS if cleanse_first else ()
    transform_id = f"cleanse, then {spec.digest}" if cleanse_first else spec.digest
    run = PipelineRun(
        spark, spec.source, transform, spec.destination, required_cols, transform_id
    )
    if not staged:
        run.run_unstaged()
    elif stage_root is None and run.is_in_place():
        raise ValueError(
            "A spec that replaces its own source needs a stage_root that outlasts it"
        )
    else:
        root = storage.join(
            stage_root or _get_shared_staging_root(spark), folder_name(user_prefix)
        )
        run.run_staged(root, resume, until)
    return spec.destination


def folder_name(text: str) -> str:
    """Encode user input as a single directory name with no special meaning in a path."""
    name = quote(text, safe="=")
    if len(name) > _MAX_NAME_LENGTH:
        return hashlib.sha256(name.encode()).hexdigest()
    return name if name.strip(".") else name.replace(".", "%2E") or "%"


def _get_shared_staging_root(spark: SparkSession) -> str:
    return storage.join(get_shared_root(spark), "rowrinse-stages")


def _validate_stop_stage(staged: bool, until: str | None) -> None:
    if until and not staged:
        raise ValueError(f"An unstaged run can't stop after {until}")
