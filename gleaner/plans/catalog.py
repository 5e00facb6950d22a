"""Query discovery across all plan packages, for lookup by name from the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from gleaner import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``queries`` and ``stages`` functions by name, in definition order."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith((".queries", ".stages")):
            queries |= {
                name: member
                for name, member in vars(
                    importlib.import_module(module_info.name)
                ).items()
                if inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
            }
    return queries
