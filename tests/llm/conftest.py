"""Closure serialization check applied to all corpus operator tests."""

import pickle
import subprocess
import sys
from collections.abc import Iterator

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

_ISOLATED_EXECUTOR_SCRIPT = """
import pickle, sys
sys.modules["ebbline"] = None
for code in pickle.load(sys.stdin.buffer):
    pickle.loads(code)
"""


@pytest.fixture(autouse=True, scope="module")
def tasks_need_no_copy_of_the_package() -> Iterator[None]:
    """Verify that every task closure deserializes in a process that cannot import ebbline."""
    original_dumps = CloudPickleSerializer.dumps
    pickled_closures = []

    def dumps_and_record(serializer, obj) -> bytes:
        pickled = original_dumps(serializer, obj)
        if not isinstance(obj, Broadcast):
            pickled_closures.append(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps_and_record)
        yield
    subprocess.run(
        [sys.executable, "-c", _ISOLATED_EXECUTOR_SCRIPT],
        input=pickle.dumps(pickled_closures),
        check=True,
    )
