"""Make executor-side Python of this package available without installing it on workers.

Functions run inside ``applyInPandas`` or ``mapInPandas`` are pickled by
cloudpickle.  Pickling them by value ships their code with the task, so a
cluster whose workers do not have the package installed (no ``--py-files``)
still runs them.  Installing the package on the workers works as well.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle functions of ``module_name`` by value when they are sent to executors."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
