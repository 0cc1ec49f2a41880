"""Run a corpus job: ``python -m uptake.llm JOB --data FOLDER [--result FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from uptake.llm import jobs
from uptake.session import build_session
from uptake.sources.exports import export_table

_JOBS = (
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
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in _JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m uptake.llm",
        epilog="\n".join(
            f"{name}: {job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and the other tables",
    )
    parser.add_argument("--result", help="a folder to write the result to, as Parquet")
    options = parser.parse_args(argv)
    result_df = jobs_by_name[options.job](build_session(), options.data)
    (export_table(result_df, options.result) if options.result else result_df).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
