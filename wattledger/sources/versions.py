"""Small JSON manifest files that list the folders in each version of a table."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date, datetime
from typing import Any

from wattledger.functions.periods import UTC_DAYS, Calendar
from wattledger.sources.folders import Folder
from wattledger.sources.layout import Layout

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table that does not exist yet.

    `batches` holds each writer's last committed batch, and `derived` the SQL for columns computed
    on read. `notes` holds metadata that jobs save for their next run; entries persist until updated.
    """

    number: int
    layout: Layout
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    derived: dict[str, str] = field(default_factory=dict)

    def partitions(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> set[str]:
        """Return the non-empty partitions. Time partitions can be limited to a time range."""
        names = set(map(_parse_partition_value, self.folders))
        if since:
            names = {
                n
                for n in names
                if n >= str(Calendar(self.layout.grain).period_at(since))
            }
        if until:
            names = {
                n
                for n in names
                if n <= str(Calendar(self.layout.grain).period_at(until))
            }
        return names

    def folders_of(self, partitions: Iterable) -> list[str]:
        """Return the folders that belong to the given partitions."""
        requested = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in requested
        ]

    def changed_since(self, previous: "Version") -> set[str]:
        """Return the partitions whose folders have changed since a previous version."""
        return {
            _parse_partition_value(folder)
            for folder in set(self.folders) ^ set(previous.folders)
        }

    def first_change(self, previous: "Version") -> datetime | None:
        """Return the start of the earliest time partition changed since `previous`, if any."""
        periods = self.changed_since(previous) - {NULL_PARTITION}
        if not (self.layout.grain and periods):
            return None
        return UTC_DAYS.start(date.fromisoformat(min(periods)))


def get_latest_version_number(table_dir: Folder) -> int:
    """Binary search for the latest version number. Versions are consecutive, so no listing is needed."""
    low, high = 0, 1
    while table_dir.has(_file(high)):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if table_dir.has(_file(mid)) else (low, mid)
    return low


def load_version(table_dir: Folder, number: int) -> Version:
    """Load a version from its manifest file."""
    manifest = json.loads(table_dir.read_text(_file(number)))
    layout = Layout(
        **manifest["layout"] | {"order": tuple(manifest["layout"]["order"])}
    )
    return Version(**manifest | {"layout": layout})


def save_version(table_dir: Folder, version: Version) -> None:
    """Publish `version` as the latest. Fails if another writer has committed the same number."""
    table_dir.publish_text(_file(version.number), json.dumps(asdict(version)))


def _file(number: int) -> str:
    return f"_versions/{number}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
