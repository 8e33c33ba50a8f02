"""Runs a corpus job from a shell or from spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flatseat.llm.jobs import JOBS
from flatseat.session import session_builder
from flatseat.sources.parquet import parquet_sink


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job on a data directory, then write the result or show its first rows."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="flatseat.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", help="folder to write; it must not exist yet")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result = jobs[args.job](spark, args.data)
    if args.output:
        parquet_sink(result, args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
