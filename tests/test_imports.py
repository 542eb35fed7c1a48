import importlib
import pkgutil

import pytest

import tidemill

MODULES = [module.name for module in pkgutil.walk_packages(tidemill.__path__, "tidemill.")
           if not module.name.endswith("__main__")]


@pytest.mark.parametrize("name", MODULES)
def test_module_imports(name):
    importlib.import_module(name)
