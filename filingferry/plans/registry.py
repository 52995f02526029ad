"""Registry of predefined query plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from filingferry.plans import (
    forecasts,
    index,
    lookups,
    mirror,
    names,
    tickets,
    transfer_logs,
    transfers,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (lookups, names, tickets, transfers, transfer_logs, index, mirror, forecasts)
_SIGNATURE = {"spark": SparkSession, "lake": str, "return": DataFrame}


def all_plans() -> dict[str, Plan]:
    """Discover all public ``(spark, lake) -> DataFrame`` functions in the plan modules."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and inspect.get_annotations(function) == _SIGNATURE
    }
