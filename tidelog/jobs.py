"""The catalogue of batch jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidelog.plans import activity, logs, lookup, replays, tagged, written

_MODULES = (tagged, activity, lookup, logs, replays, written)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of ``tidelog.plans``'s job modules by its name."""
    own = {name: fn for m in _MODULES for name, fn in inspect.getmembers(m, inspect.isfunction)
           if fn.__module__ == m.__name__ and not name.startswith("_")}
    return dict(sorted(own.items()))
