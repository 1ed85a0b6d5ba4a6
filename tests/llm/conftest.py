import os

import pytest

#: Workers import the library from here.
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])


@pytest.fixture
def documents(spark):
    """Rows (doc_id, text) as a frame."""
    return lambda rows, more="": spark.createDataFrame(rows, "doc_id long, text string" + more)
