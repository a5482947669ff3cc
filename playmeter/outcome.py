"""Job result and exception types."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


class JobError(RuntimeError):
    """A job failed because of a data problem rather than a bug."""


class ChecksFailed(JobError):
    """One or more checks failed. The message lists their names."""

    def __init__(self, names: Sequence[str]):
        super().__init__(", ".join(names))
        self.names = tuple(names)


@dataclass(frozen=True)
class Outcome:
    """The result of a completed job.

    ``rows`` is available even if checks fail. Failed checks are listed in ``failures`` for the
    caller to handle. The CLI turns them into a non-zero exit status.
    """

    rows: DataFrame
    counts: Mapping[str, float | None] = field(default_factory=dict)
    failures: Sequence[str] = ()

    def require_success(self) -> None:
        """Raise ``ChecksFailed`` if any check failed."""
        if self.failures:
            raise ChecksFailed(self.failures)
