import os
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture
def texts(spark):
    """Builds documents whose other columns clash with names that the operators use."""

    def build(*rows):
        rows = [(i, text, source, "en", 1, "x") for i, (text, source) in enumerate(rows)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, source string, lang string, size long, id string"
        )

    return build


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
