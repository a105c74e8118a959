"""Let Python code that runs on executors travel with the task.

Functions used inside pandas UDFs are pickled by reference to their module by default, which
requires the package to be installed on every executor. Registering a module here makes its
functions travel by value, so jobs also run where the package is only on the driver.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[module_name])
    except (ImportError, AttributeError, KeyError, ValueError):
        pass
