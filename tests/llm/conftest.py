import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session", autouse=True)
def importable_in_workers():
    """Python workers import the package from this checkout."""
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts; ids count from 0 unless given."""

    def build(texts, ids=None, source="s", lang="en"):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, lang, source, len(t or "")) for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return build
