"""Test suite for martlet."""

import pytest

pytest.register_assert_rewrite("tests.support")
