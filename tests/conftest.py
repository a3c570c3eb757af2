import os
import tempfile

import pytest

from salesmart import session


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="salesmart-test-warehouse-")
    s = (session.builder("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("salesmart.warehouse.dir", warehouse)
         .config("spark.sql.warehouse.dir", f"{warehouse}/catalog")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    session.checkpoint_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def tables_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(tables_root):
    return os.path.join(tables_root, "sf0.001")
