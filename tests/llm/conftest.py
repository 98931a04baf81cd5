"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def large_dir(mid_dir: str) -> str:
    return os.path.join(os.path.dirname(mid_dir), "sf0.1")
