"""Atomic, versioned writes to a folder.

Each write goes to a new subfolder and is committed by publishing a small manifest that references it::

    employees/
        _manifests/00000002.json     {"parts": ["v1-3fa85f64", "v2-9c1d07be"], "batches": {"march": 0}}
        v1-3fa85f64/
        v2-9c1d07be/

An interrupted write leaves an unreferenced subfolder, so readers see either the old or the new version, never a mix.
Nothing is deleted or modified in place; :meth:`VersionedFolder.unused` lists the subfolders that can be cleaned up.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from crewlens.errors import ConcurrentWrite
from crewlens.sources import files

CURRENT = "current"


class Batch(NamedTuple):
    """An idempotency key that ensures a batch is applied only once. Batch numbers must increase within each source.

    File loads use each file's fingerprint as a source, so that files are tracked individually.
    """

    source: str | tuple[str, ...]
    number: int = 0

    def entries(self) -> dict[str, int]:
        """Return this batch's manifest entries, mapping each source to the batch number."""
        return dict.fromkeys(
            [self.source] if isinstance(self.source, str) else self.source, self.number
        )


class _Manifest(NamedTuple):
    version: int
    parts: list[str]
    batches: dict[str, int]


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with versioned contents. Until the first commit, it falls back to ``path + plain_suffix`` if present."""

    spark: SparkSession
    path: str
    plain_suffix: str | None = None

    def parts(self) -> list[str]:
        """Return the data paths in the current version."""
        return [self._resolve(part) for part in self._manifest().parts]

    def version(self) -> int:
        """Return the latest committed version. Versions are contiguous, so exponential search needs few lookups."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def version_behind(self, df: DataFrame) -> int | None:
        """Return the version of this folder that ``df`` reads, or None if it reads none of its files.

        Every write adds a part, so the newest part among the input files identifies the version.
        """
        base_path = (
            files.get_fs_and_path(
                self.spark, files.qualify_path(self.spark, self.path)
            )[1]
            .toUri()
            .getPath()
        )
        pattern = re.compile(
            rf"{re.escape(base_path)}(?:/v(\d+)-\w+|{re.escape(self.plain_suffix or '/')})(?:/|$)"
        )
        matches = (
            pattern.match(unquote(urlparse(uri).path)) for uri in df.inputFiles()
        )
        return max((int(match[1] or 0) for match in matches if match), default=None)

    def applied(self) -> dict[str, int]:
        """Return the last committed batch number for each source."""
        return self._manifest().batches

    def has_applied(self, batch: Batch) -> bool:
        """Return whether the batch has been committed for all of its sources."""
        applied_batches = self.applied()
        return all(
            applied_batches.get(source, -1) >= number
            for source, number in batch.entries().items()
        )

    def unused(self) -> list[str]:
        """List the subfolders of superseded or uncommitted writes. Delete them only while no job is running."""
        in_use = {"_manifests", CURRENT, *self._manifest().parts}
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name not in in_use
        ]

    @contextmanager
    def writing(
        self,
        append: bool = False,
        batch: Batch | None = None,
        based_on: int | None = None,
        instead_of: Collection[str] = (),
    ) -> Iterator[str]:
        """Yield a new output path and commit it on success, replacing the current contents unless ``append`` is set.

        An append replaces only the parts listed in ``instead_of``. ``ConcurrentWrite`` is raised if another write has
        committed since version ``based_on``, which defaults to the current version when this write starts.
        """
        previous = self._manifest()
        if based_on not in (None, previous.version):
            raise ConcurrentWrite(
                f"{self.path} was changed after it was read; this write was not applied"
            )
        version = previous.version + 1
        part = f"v{version}-{uuid.uuid4().hex[:8]}"
        yield self._resolve(part)
        retained_parts = [
            p for p in previous.parts if append and self._resolve(p) not in instead_of
        ]
        manifest = {
            "parts": [*retained_parts, part],
            "batches": previous.batches | (batch.entries() if batch else {}),
        }
        temp_path = f"{self._resolve(part)}/_manifest"
        if not files.publish_text(
            self.spark, self._manifest_path(version), json.dumps(manifest), temp_path
        ):
            raise ConcurrentWrite(
                f"{self.path} was changed by another run; this write was not applied"
            )

    def _resolve(self, part: str) -> str:
        return self.path + part if part == self.plain_suffix else f"{self.path}/{part}"

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"

    def _manifest(self) -> _Manifest:
        version = self.version()
        if version:
            return _Manifest(
                version,
                **json.loads(files.read_text(self.spark, self._manifest_path(version))),
            )
        has_unversioned_file = self.plain_suffix and files.exists(
            self.spark, self.path + self.plain_suffix
        )
        return _Manifest(0, [self.plain_suffix] if has_unversioned_file else [], {})
