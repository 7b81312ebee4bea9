"""Job run results: SUCCESS, or FAILURE with a reason that is logged and returned to the caller."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from broadsheet.arguments import JobRejectedError

log = logging.getLogger(__name__)

SUCCESS, FAILURE = "SUCCESS", "FAILURE"


@dataclass(frozen=True)
class RunResult:
    """A run's ``outcome``, with output ``lines`` on success or a ``reason`` and ``error`` on failure."""

    outcome: str
    lines: DataFrame | None = None
    reason: str | None = None
    error: Exception | None = None

    def lines_or_raise(self) -> DataFrame:
        """Return the output of a successful run, or re-raise the error of a failed run."""
        if self.error is not None:
            raise self.error
        return self.lines


def run_job(job: Callable[[], DataFrame | None]) -> RunResult:
    """Run ``job``. A rejection or Spark error returns FAILURE; any other exception is a bug and propagates."""
    try:
        return RunResult(SUCCESS, job())
    except JobRejectedError as error:
        log.error("run refused: %s", error)
        return RunResult(FAILURE, reason=error.reason, error=error)
    except (PySparkException, Py4JError) as error:
        log.exception("run failed")
        return RunResult(FAILURE, reason="job_failed", error=error)
