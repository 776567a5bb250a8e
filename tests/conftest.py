import datetime as dt
import os
import tempfile

import pytest

from dimkit.schemas import schema
from dimkit.session import local_session
from dimkit.sources.catalog import SOURCE_SCHEMAS, Sources


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="dimkit-test-")


def ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def write_sources(spark, root: str, **tables) -> Sources:
    """Write small source tables (lists of dicts, missing columns NULL) and open them."""
    for name, ddl in SOURCE_SCHEMAS.items():
        st = schema(ddl)
        rows = [tuple(r.get(f.name) for f in st.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, st).write.parquet(f"{root}/{name}.parquet")
    return Sources(spark, root)


@pytest.fixture()
def make_sources(spark, workdir):
    counter = iter(range(1000))

    def make(**tables):
        return write_sources(spark, f"{workdir}/src{next(counter)}", **tables)

    return make
