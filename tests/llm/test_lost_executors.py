"""Tests that every corpus job returns the same rows after executor loss."""

import pytest

import corpus_pipeline
from tests.losses import losing_executors
from tests.support import assert_same_rows, run_concurrently
from uptake.llm import jobs
from uptake.sources.storage import truncate_lineage

JOBS = [
    jobs.deduplicated_lines,
    jobs.quality_verdicts,
    jobs.pseudonymised_documents,
    jobs.document_languages,
    jobs.language_model_scores,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.near_copy_groups,
    jobs.token_checksums,
    jobs.nearest_embeddings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def results(spark, tiny_dir):
    job_calls = [lambda job=job: truncate_lineage(job(spark, tiny_dir)) for job in JOBS]
    baseline_results = run_concurrently(*job_calls)
    with losing_executors(spark):
        recovered_results = run_concurrently(*job_calls)
    return dict(
        zip(JOBS, zip(recovered_results, baseline_results, strict=True), strict=True)
    )


@pytest.mark.parametrize("job", JOBS)
def test_executor_loss_does_not_change_results(results, job):
    recovered_df, baseline_df = results[job]
    assert not baseline_df.isEmpty()
    assert_same_rows(recovered_df, baseline_df.toArrow())
