"""One local session, configured like a plain one, for the document operators."""

from __future__ import annotations

import pytest

from ludex.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=4, app="ludex-llm-tests")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names an operator might use itself."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", None) for i, t in rows], "doc_id long, text string, content string, kept string")
    return build
