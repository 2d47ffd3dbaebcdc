"""Every plan by name, for the command line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import flights, jobs, legs, quality, reports, sketches, telemetry
from contrail.streaming import jobs as streams

Plan = Callable[[SparkSession, str], DataFrame]


def plans() -> dict[str, Plan]:
    """Plan name -> function of (session, folder of landed tables)."""
    found: dict[str, Plan] = {}
    for module in (flights, reports, telemetry, quality, sketches, legs, jobs, streams):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                    found[name] = fn
    return found
