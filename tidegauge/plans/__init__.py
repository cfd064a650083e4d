"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan passes the tables in ``data_dir`` to an operator, job or stream. Plans that write output use
a new directory under ``spark.checkpoint.dir`` and return the data read back from it.

If a plan can be expressed in SQL, an adjacent ``<PLAN_NAME>_SQL`` constant holds a DuckDB reference
query. These queries favor readability over speed, and the tests compare the plans against them.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Discover all plans in this package and return them keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                plans[name] = function
    return dict(sorted(plans.items()))
