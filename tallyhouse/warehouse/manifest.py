"""The manifest file that lists the Parquet folders of each table.

Plain Parquet cannot atomically update several tables, or even several partitions of one. Jobs
therefore stage data in new folders that are invisible to readers, then publish the next manifest
version. A job that stops before publishing leaves the tables unchanged.
"""

import json
import random
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from tallyhouse.filesystem import SharedPath
from tallyhouse.warehouse.tables import Table

# Folder kinds.
ATTACHED = "attached"  # An external dataset.
APPENDED = "appended"  # Rows as originally appended.
MERGED = "merged"  # Merged appends to a keyed table; not yet deduplicated against older rows.
COMPACTED = "compacted"  # Rewritten rows with no duplicate keys.

PUBLISH_ATTEMPTS = 30


class ConcurrentModificationError(RuntimeError):
    """This run conflicts with a concurrent commit. Nothing was committed; retry the run."""


class Folder(NamedTuple):
    """A data folder of a table. Its path is relative to the table directory unless it is attached.

    ``deletions`` holds the paths of delete files, which list the keys deleted from this folder.
    """

    path: str
    kind: str
    deletions: tuple[str, ...] = ()


@dataclass(frozen=True)
class Manifest:
    """The definition and folders of every table, and the latest checkpoint of each job."""

    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    folders: dict[str, list[Folder]] = field(default_factory=dict)
    jobs: dict[str, dict[str, Any]] = field(default_factory=dict)

    def was_made_by(self, job: str) -> bool:
        return self.jobs.get(job, {}).get("version") == self.version

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        data = json.loads(text)
        tables = {
            name: Table(
                **{k: tuple(v) if isinstance(v, list) else v for k, v in table.items()}
            )
            for name, table in data["tables"].items()
        }
        folders = {
            name: [
                Folder(path, kind, *map(tuple, rest)) for path, kind, *rest in entries
            ]
            for name, entries in data["folders"].items()
        }
        return cls(data["version"], tables, folders, data["jobs"])


class ManifestFolder:
    """The versioned manifests of one warehouse. The highest version is the current one."""

    def __init__(self, path: SharedPath):
        self._path = path
        self._seen = Manifest()

    def latest(self) -> Manifest:
        """Return the latest manifest. Once one is cached, probe for newer ones without listing."""
        cached = self._seen
        version = cached.version
        if not self._file(version).exists():
            names = [
                name for name in self._path.child_names() if name.endswith(".json")
            ]
            version = int(max(names, default="0").removesuffix(".json"))
        while self._file(version + 1).exists():
            version += 1
        if version != cached.version:
            cached = self._seen = self.read(version)
        return cached

    def read(self, version: int) -> Manifest | None:
        """Return the manifest for ``version``, or None if it has been removed."""
        file = self._file(version)
        if file.exists():
            return Manifest.from_json(file.read_text())
        return None if version else Manifest()

    def advance(self, build_next: Callable[[Manifest], Manifest]) -> Manifest:
        """Apply ``build_next`` to the latest manifest and publish it, retrying on version conflicts."""
        for attempt in range(PUBLISH_ATTEMPTS):
            time.sleep(random.uniform(0, 0.02 * attempt))
            manifest = build_next(self.latest())
            if self.publish(manifest):
                return manifest
        raise ConcurrentModificationError(
            f"Other writers keep claiming {self._file(manifest.version)}"
        )

    def publish(self, manifest: Manifest) -> bool:
        """Publish ``manifest``. Return False if another job published the same version first."""
        temp_file = self._path / f"{uuid4().hex}.draft"
        temp_file.write_text(manifest.to_json())
        if temp_file.rename_if_free(self._file(manifest.version)):
            self._seen = manifest
            return True
        temp_file.remove()
        return False

    def _file(self, version: int) -> SharedPath:
        return self._path / f"{version:012d}.json"
