"""Version manifests that list the Parquet folders in a table snapshot.

Plain Parquet has no atomic updates, so each write goes to a new folder and then commits a small,
numbered manifest of the active folders. A job that fails midway commits nothing, and readers
continue to see the version they opened.
"""

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace

DAY_PARTITION_COLUMN = "utc_day"
IMPORT_SUFFIX = ".parquet"


def day_in(folder: str) -> str:
    """Extract the day from a partition folder name of the form ``<day>`` or ``<day>.<subpartition>``."""
    return folder.partition(".")[0]


def matches_partitions(folder: str, partitions: Collection[str]) -> bool:
    """Return whether ``partitions`` contains the folder's full name or its day."""
    return folder in partitions or day_in(folder) in partitions


@dataclass(frozen=True)
class Segment:
    """The output of one write, or an imported Parquet table.

    ``days`` lists the active day partitions, or is ``None`` if the segment is not partitioned by day.
    In that case ``hidden_days`` lists the days that later writes have overwritten.
    """

    path: str
    days: list[str] | None = None
    hidden_days: list[str] = field(default_factory=list)

    @property
    def is_imported(self) -> bool:
        """Whether the files were written externally, and so may have any layout."""
        return self.path.endswith(IMPORT_SUFFIX)

    def paths(self, days: Collection[str] | None = None) -> list[str]:
        """Return the paths that may contain rows for ``days``, or all paths if it is ``None``."""
        if self.days is None:
            return [self.path]
        selected_days = (
            day for day in self.days if days is None or matches_partitions(day, days)
        )
        return [f"{self.path}/{DAY_PARTITION_COLUMN}={day}" for day in selected_days]

    def without(self, days: Collection[str]) -> "Segment":
        """Return a copy of the segment that excludes the overwritten ``days``."""
        if self.days is None:
            return replace(self, hidden_days=sorted({*self.hidden_days, *days}))
        return replace(
            self, days=[day for day in self.days if not matches_partitions(day, days)]
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot: the active segments, plus each stream's last committed batch ID and its segment."""

    number: int = 0
    segments: list[Segment] = field(default_factory=list)
    batches: dict[str, tuple[int, Segment]] = field(default_factory=dict)

    def paths(self, days: Collection[str] | None = None) -> list[str]:
        """Return the paths that may contain rows for ``days``, or all paths if it is ``None``."""
        return [path for segment in self.segments for path in segment.paths(days)]

    def to_json(self, root: str) -> str:
        """Serialize the version to JSON. Paths under ``root`` are made relative so the lake can be moved."""

        def encode_segment(segment: Segment) -> dict:
            is_under_root = segment.path.startswith(f"{root}/")
            return {
                **asdict(segment),
                "path": (
                    f".{segment.path[len(root):]}" if is_under_root else segment.path
                ),
            }

        return json.dumps(vars(self), default=encode_segment)

    @staticmethod
    def from_json(text: str, root: str) -> "Version":
        """Deserialize the output of ``to_json``, resolving relative paths against ``root``."""

        def decode_segment(segment: dict) -> Segment:
            path = segment["path"]
            return Segment(
                **{
                    **segment,
                    "path": root + path[1:] if path.startswith("./") else path,
                }
            )

        manifest = json.loads(text)
        return Version(
            manifest["number"],
            [decode_segment(segment) for segment in manifest["segments"]],
            {
                stream: (batch_id, decode_segment(segment))
                for stream, (batch_id, segment) in manifest["batches"].items()
            },
        )
