"""Test that queries with shuffles return the same rows after repeated loss of shuffle output."""

import pytest

from tests.comparison import assert_same_rows
from tests.failures import losing_machines
from tunelift.llm import queries

SHUFFLE_QUERIES = [
    queries.curriculum_mix,
    queries.embedding_near_duplicates,
    queries.document_perplexity,
    queries.document_languages,
    queries.token_file_digests,
    queries.document_near_duplicates,
    queries.document_quality,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, as_if_large, query
):
    expected = query(spark, sample_dir).toArrow()
    with losing_machines(spark):
        assert_same_rows(query(spark, sample_dir), expected)
