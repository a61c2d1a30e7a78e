"""Tests for lotledger. TEST_DATA_DIR points to the folder containing the sample extracts."""

import pytest

pytest.register_assert_rewrite("tests.support")
