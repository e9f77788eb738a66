"""Test that corpus job results are unchanged when shuffle output is lost mid-job."""

import pytest

from rainlane.llm import jobs
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "job", [jobs.archived_pages, jobs.document_shards, jobs.document_likelihoods]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, run_with_losses, odd_corpus, job
):
    assert_same_table(
        run_with_losses(job, odd_corpus), job(spark, odd_corpus).toArrow()
    )
