"""Run a corpus job on a data directory and write the result to a new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from aliquot.llm import jobs
from aliquot.workspace import scratch, write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_contamination,
        jobs.document_licenses,
        jobs.document_shards,
        jobs.exact_copies,
        jobs.languages,
        jobs.near_copies,
        jobs.piece_ids,
        jobs.pseudonymous_texts,
        jobs.text_likelihoods,
        jobs.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="aliquot.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("result")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("aliquot").config(
        "spark.ui.enabled", "false"
    )
    with scratch(spark := builder.getOrCreate()):
        write_table(JOBS[args.job](spark, args.data_dir), args.result)


if __name__ == "__main__":
    main()
