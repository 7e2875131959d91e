"""Tests that the corpus jobs return the same rows after repeated executor loss."""

import pytest

import corpus_pipeline
from askmill.llm import jobs
from tests.support import assert_survives_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_counts,
        jobs.language_model_scores,
        jobs.nearest_embeddings,
        jobs.source_mix,
        jobs.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_executor_loss_does_not_change_results(spark, samples, job):
    assert_survives_executor_loss(spark, job, str(samples / "sf0.001"))
