"""Tests for the tillhouse library."""

import pytest

pytest.register_assert_rewrite("tests.support")
