"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledger_marts.queries import (
    accounts,
    controls,
    form101,
    marts,
    models,
    network,
    storage,
    turnover,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        storage,
        marts,
        form101,
        controls,
        accounts,
        turnover,
        network,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
