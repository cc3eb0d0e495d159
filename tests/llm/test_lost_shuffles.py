"""Test that results are unchanged when shuffle output is lost, as on executor failure."""

import os

import pytest

from cleanmart.llm import queries
from tests.helpers import assert_same_rows, rows
from tests.jobs.test_lost_shuffles import losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.sharding, queries.near_dedup, queries.packing]
)
def test_row_numbering_operators_tolerate_shuffle_loss(spark, shared_data, query):
    data_dir = os.path.join(shared_data, "sf0.001")
    expected = rows(query(spark, data_dir))
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, data_dir), expected)
