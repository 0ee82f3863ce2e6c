"""Look up a report's job by name across the job modules."""

from __future__ import annotations

from tillroll.jobs import couriers, loyalty, orders, tables

_MODULES = (loyalty, orders, couriers, tables)


def job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
