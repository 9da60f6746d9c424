import os
import tempfile

import pytest

from pawgrid.session import local_session


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables; the parent comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pawgrid-test-")
    s = local_session("pawgrid-tests", cores=4, shuffle_partitions=8,
                      checkpoint_dir=os.path.join(scratch, "checkpoints"),
                      warehouse_dir=os.path.join(scratch, "warehouse"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root_small():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def root_mid():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def root_odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
