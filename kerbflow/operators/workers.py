"""Serialization support for Python helpers that run on executors."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
