"""The catalog of runnable jobs: every public function of the job modules, by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "plans.members",
    "plans.orders",
    "plans.events",
    "plans.responses",
    "plans.answer_sheets",
    "plans.identity",
    "plans.audience",
    "plans.access",
    "plans.ingest",
    "plans.groups",
    "plans.network",
    "plans.predictions",
    "streaming.members",
    "streaming.orders",
    "streaming.responses",
)


def load_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Each job takes a session and the input folder, then options that all have defaults."""
    modules = [import_module(f"tablemates.{name}") for name in JOB_MODULES]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }
