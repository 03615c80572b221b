"""Autouse serialization check for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_copy_of_the_library(monkeypatch):
    """Fail if tillhouse code is pickled by reference.

    Local workers can import the library, which would mask import errors on cluster executors.
    """
    should_pickle_by_reference = cloudpickle._should_pickle_by_reference

    def check_pickle_by_reference(obj, name=None):
        by_reference = should_pickle_by_reference(obj, name)
        assert not (
            by_reference and getattr(obj, "__module__", "").startswith("tillhouse")
        ), obj
        return by_reference

    monkeypatch.setattr(
        cloudpickle, "_should_pickle_by_reference", check_pickle_by_reference
    )
