"""Corpus tables for the operators' tests: small frames built by each test, and the shared session."""

import os

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
