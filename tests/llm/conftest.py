import os
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, with_conflicting_columns
from wherewhen.runtime import pin


@pytest.fixture(scope="session")
def odd_docs(spark):
    return pin(with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS)))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(create_docs_df(spark, []))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
