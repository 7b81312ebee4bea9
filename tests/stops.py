"""Fault injection: simulate a crash after any step that modifies files or the catalog."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from types import SimpleNamespace
from unittest.mock import patch

from pyspark.sql import SparkSession

from broadsheet.sources import files
from broadsheet.sources.state import JsonStateStore


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass the jobs' exception handlers."""


@contextmanager
def stop_at_step(spark: SparkSession, step: int) -> Iterator[SimpleNamespace]:
    """Crash the block after ``step`` write operations. The yielded ``happened`` flag records whether it crashed."""
    crash = SimpleNamespace(happened=False, steps=0)

    def inject_crash(operation):
        def wrapper(*args, **kwargs):
            result = operation(*args, **kwargs)
            crash.steps += not str(args[0]).startswith(("SHOW", "DESCRIBE"))
            if crash.steps == step:
                crash.happened = True
                raise SimulatedCrash
            return result

        return wrapper

    with ExitStack() as patches, suppress(SimulatedCrash):
        for target, name in (
            (files, "_write"),
            (files, "make_folder"),
            (JsonStateStore, "update"),
            (spark, "sql"),
        ):
            patches.enter_context(
                patch.object(target, name, inject_crash(getattr(target, name)))
            )
        yield crash
