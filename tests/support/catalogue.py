"""Registry of all built-in queries and their reference SQL, keyed by query name."""

import importlib
import inspect
import pkgutil

from sparkrefine import queries

_MODULES = [
    importlib.import_module(f"{queries.__name__}.{module.name}")
    for module in pkgutil.iter_modules(queries.__path__)
    if module.name not in ("inputs", "sql_parts")
]

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL = {
    name: statement
    for name, function in QUERIES.items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
