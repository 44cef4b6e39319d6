from __future__ import annotations

import io
from types import FunctionType

import pytest
from hypothesis import settings
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

# Disable Hypothesis deadlines: examples share the machine with a Spark session, so timings are unreliable.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


class PackageRejectingPickler(cloudpickle.CloudPickler):
    """Rejects ``stakewatch`` classes and functions that would be pickled by reference."""

    def reducer_override(self, obj: object) -> object:
        reduced = super().reducer_override(obj)
        if reduced is NotImplemented and isinstance(obj, (type, FunctionType)):
            assert not obj.__module__.startswith(
                "stakewatch"
            ), f"a task would have to import {obj}"
        return reduced


@pytest.fixture(autouse=True)
def executors_without_the_package(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail if a task needs the package. Local workers would mask this by importing it from the working directory."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, task: object) -> bytes:
        PackageRejectingPickler(io.BytesIO()).dump(task)
        return original_dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
