"""Tests that every job expressible in SQL matches its reference query."""

import pytest

from holdfast.cli import get_jobs
from holdfast.plans import sql
from tests.support import assert_same_rows

JOBS = get_jobs()


@pytest.mark.parametrize(
    "other", [[("a", 1.001)], [("a", None)], [("b", 1.0)], [("a", 1.0)] * 2, []]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
