"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from aliquot.jobs import (
    bus,
    documents,
    feed,
    history,
    lab,
    models,
    monitors,
    stages,
    tables,
)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (bus, tables, documents, history, feed, lab, monitors, models, stages)
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
