import importlib
import pkgutil

import lakeshore


def test_library_imports_without_entry_points():
    for mod in pkgutil.walk_packages(lakeshore.__path__, "lakeshore."):
        importlib.import_module(mod.name)
