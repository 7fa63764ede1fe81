"""Ship worker-side functions by value.

Functions that run in Python workers (mapInArrow, applyInPandasWithState)
are pickled with their module's code, so executors need not have this
package installed; a cluster may still install it with --py-files.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
