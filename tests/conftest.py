import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    from offerlog.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="offerlog-tests-")
    session = build_session(
        master="local[8]",
        extra={"spark.checkpoint.dir": checkpoints, "spark.ui.showConsoleProgress": "false"},
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
