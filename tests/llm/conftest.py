from pathlib import Path

import pytest

from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
