"""Run a corpus job by name: `python -m chartlake.llm near_duplicates <data_dir> --output <folder>`."""

import argparse
from collections.abc import Mapping, Sequence

from chartlake.cli import Job
from chartlake.session import build_session


def main(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser()
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    args = parser.parse_args(argv)
    result_df = jobs[args.job](build_session(args.master), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
