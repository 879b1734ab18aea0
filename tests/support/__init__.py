"""Helpers that build test input and compare results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.clusters")
