"""Stage output caching, so a restarted job reruns only missing or stale stages."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from acuity.sources import files

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class StageOutput:
    """Output of a stage. The data at `path` is immutable, so downstream stages can use the path as a cache key."""

    stage: str
    path: str
    summary: dict[str, Any]
    reused: bool


@dataclass(frozen=True)
class StageStore:
    """Persistent cache of stage outputs. `force` disables reuse."""

    spark: SparkSession
    folder: str
    force: bool = False

    def run(
        self,
        stage: str,
        inputs: Mapping[str, Any],
        run_stage: Callable[[str], dict[str, Any]],
    ) -> StageOutput:
        """Return the latest committed output with matching `inputs`, or run the stage on a cache miss.

        `run_stage` takes a new output folder and returns a summary. The summary and `inputs` must be JSON-serializable.
        """
        stage_dir = f"{self.folder}/{stage}"
        inputs = json.loads(json.dumps(inputs))
        for name in (
            ()
            if self.force
            else reversed(files.list_committed_folders(self.spark, stage_dir))
        ):
            manifest = files.read_json(self.spark, f"{stage_dir}/{name}/{MANIFEST}")
            if manifest["inputs"] == inputs:
                return StageOutput(
                    stage, f"{stage_dir}/{name}", manifest["summary"], reused=True
                )

        path = f"{stage_dir}/{files.next_numbered_folder(self.spark, stage_dir)}"
        summary = run_stage(path)
        files.write_json(
            self.spark, f"{path}/{MANIFEST}", {"inputs": inputs, "summary": summary}
        )
        files.commit(self.spark, path)
        return StageOutput(stage, path, summary, reused=False)
