import os
import tempfile

import pytest

from cohortlab.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        master="local[4]", shuffle_partitions=4, checkpoint_dir=tempfile.mkdtemp(prefix="cohortlab-test-")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def rows_of(df, cols=None):
    """Rows as sorted tuples, for order-free comparison."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
