"""Model release registry. Releases are append-only, so earlier ones remain available for rollback.

A release becomes active in two steps: publish, then confirm. Readers skip unconfirmed releases, so a crash between
the steps leaves the previous release active. Readers also hash the stored files and skip any release that fails
checksum verification.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import SparkSession

from acuity.errors import DataError
from acuity.sources import files

log = logging.getLogger(__name__)

MODEL_FILE = "model.npz"
CHECKSUMS_FILE = "checksums.json"
WITHDRAWN_MARKER = "_WITHDRAWN"


def checksum(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@dataclass(frozen=True)
class ReleaseRegistry:
    """A registry backed by a folder of numbered releases."""

    spark: SparkSession
    folder: str

    def history(self) -> list[str]:
        """Return the paths of all confirmed releases that have not been withdrawn, oldest first."""
        paths = (
            f"{self.folder}/{name}"
            for name in files.list_committed_folders(self.spark, self.folder)
        )
        return [
            path
            for path in paths
            if not files.exists(self.spark, f"{path}/{WITHDRAWN_MARKER}")
        ]

    def current(self) -> str | None:
        """Return the active release: the latest one in the history that passes checksum verification."""
        for release_path in reversed(self.history()):
            if not (integrity_error := self.damage(release_path)):
                return release_path
            log.warning("a release is passed over: %s", integrity_error)
        return None

    def damage(self, release_path: str) -> str | None:
        """Verify a release's checksums and return an error message, or None if they all match."""
        checksums = self._checksums(release_path)
        if MODEL_FILE not in checksums:
            return f"{release_path} has no readable checksums"
        for name, expected in checksums.items():
            content = files.read_bytes_if_valid(self.spark, f"{release_path}/{name}")
            if content is None or checksum(content) != expected:
                return f"{release_path}/{name} does not match its checksum"
        return None

    def holding(self, model_path: str) -> str | None:
        """Return the latest release, active or superseded, that matches this model's checksum."""
        model_checksum = checksum(files.read_bytes(self.spark, model_path))
        current_path = self.current() or ""
        release_paths = (
            path for path in reversed(self.history()) if path <= current_path
        )
        return next(
            (
                path
                for path in release_paths
                if self.recorded_model(path) == model_checksum
            ),
            None,
        )

    def recorded_model(self, release_path: str) -> str | None:
        """Return the release's recorded model checksum, or None if publishing did not complete."""
        return self._checksums(release_path).get(MODEL_FILE)

    def next_path(self) -> str:
        """Return the path for the next release."""
        return f"{self.folder}/{files.next_numbered_folder(self.spark, self.folder)}"

    def publish(self, model_path: str, report_paths: Iterable[str] = ()) -> str:
        """Copy a model and its reports into a new release, unless the active release is identical."""
        paths = {MODEL_FILE: model_path} | {
            basename(path): path for path in report_paths
        }
        contents = {
            name: files.read_bytes(self.spark, path) for name, path in paths.items()
        }
        checksums = {name: checksum(content) for name, content in contents.items()}
        current_path = self.current()
        if current_path and self._checksums(current_path) == checksums:
            return current_path

        release_path = self.next_path()
        for name, content in contents.items():
            files.write_bytes(self.spark, f"{release_path}/{name}", content)
        files.write_json(self.spark, f"{release_path}/{CHECKSUMS_FILE}", checksums)
        return release_path

    def confirm(self, release_path: str) -> None:
        """Verify and activate a published release."""
        self._require_undamaged(release_path)
        if not files.is_committed(self.spark, release_path):
            files.commit(self.spark, release_path)

    def withdraw(self, release_path: str) -> None:
        """Permanently deactivate a release, so readers fall back to the previous one. Its files are retained."""
        files.write_bytes(self.spark, f"{release_path}/{WITHDRAWN_MARKER}", b"")

    def restore(self, release_no: int) -> str:
        """Roll back to an earlier release by republishing it."""
        source_path = next(
            (path for path in self.history() if int(basename(path)) == release_no), None
        )
        if source_path is None:
            raise FileNotFoundError(
                f"there is no release {release_no} in {self.folder}"
            )
        self._require_undamaged(source_path)
        release_path = self.publish(
            f"{source_path}/{MODEL_FILE}",
            (f"{source_path}/{name}" for name in self._checksums(source_path)),
        )
        self.confirm(release_path)
        return release_path

    def _require_undamaged(self, release_path: str) -> None:
        if integrity_error := self.damage(release_path):
            raise DataError(integrity_error)

    def _checksums(self, release_path: str) -> dict[str, str]:
        return files.read_json_or_empty(self.spark, f"{release_path}/{CHECKSUMS_FILE}")
