"""Shared fixture: a local Spark session."""

from __future__ import annotations

import tempfile

import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tessera-ckpt-", dir="/tmp")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        extra_conf={
            "spark.checkpoint.dir": ckpt,
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    yield session
