"""Helpers that reduce per-task Python overhead in jobs with thousands of short tasks."""

import gc
import pickle
from collections.abc import Callable

from pyspark import Broadcast, SparkContext, cloudpickle

# Well above the object count of a task's code and data, and well below that of imported libraries.
_GC_FREEZE_THRESHOLD = 20_000


def freeze_imports() -> None:
    """Exclude this worker's imported modules from the garbage collection that follows each task.

    Otherwise the collector traverses all pandas and Arrow objects, delaying the next task.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


class _PickledByValue:
    """Wrapper that unpickles to the wrapped function, even where this package is not installed."""

    def __init__(self, func: Callable):
        self._pickled = cloudpickle.dumps(func)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_function(sc: SparkContext, func: Callable) -> Broadcast:
    """Broadcast a function so it is sent to each worker once instead of with every job."""
    return sc.broadcast(_PickledByValue(func))
