"""Run any job by name: `python -m chartlake daily_run_end_to_end <data_dir> --root <folder>`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from types import ModuleType

from pyspark.sql import DataFrame

from chartlake.session import build_session
from chartlake.settings import Settings, parse_run_time

JOB_PACKAGES = ("plans", "streaming", "audits", "analytics", "matching", "models")

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a public function taking `spark` and `data_dir`, plus `settings` if it publishes."""
    jobs = {}
    for package in (
        importlib.import_module(f"chartlake.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= jobs_in(importlib.import_module(module.name))
    return jobs


def jobs_in(module: ModuleType) -> dict[str, Job]:
    return dict(inspect.getmembers(module, _is_job))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 if it finished but logged an error, such as a crawl that failed to land."""
    jobs = find_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("chartlake")
    error_counter = _ErrorCounter()
    logger.setLevel(logging.INFO)
    logger.addHandler(error_counter)
    try:
        _run(jobs[args.job], args)
    finally:
        logger.removeHandler(error_counter)
    return 1 if error_counter.count else 0


class _ErrorCounter(logging.Handler):
    def __init__(self):
        super().__init__(logging.ERROR)
        self.count = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.count += 1


def _run(job: Job, args: argparse.Namespace) -> None:
    """Options on the command line take precedence over the session's `spark.chartlake.*` settings."""
    spark = build_session(args.master, dict(args.conf))
    overrides = {
        setting.name: getattr(args, setting.name, None) for setting in fields(Settings)
    }
    settings = replace(
        Settings.from_session(spark),
        **{name: value for name, value in overrides.items() if value},
    )
    publishes = "settings" in inspect.signature(job).parameters
    result = (
        job(spark, args.data_dir, settings) if publishes else job(spark, args.data_dir)
    )
    if args.output:
        result.write.parquet(args.output)
    elif not (publishes and settings.root):
        result.show()


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:3] in (
        ["spark", "data_dir"],
        ["spark", "data_dir", "settings"],
    )


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "chartlake",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--output",
        help="new folder for the result; without it, reports and trial runs show it",
    )
    parser.add_argument("--root", help="folder of the snapshot store")
    parser.add_argument(
        "--serving-url", help="JDBC URL or folder of the serving tables"
    )
    parser.add_argument(
        "--serving-database",
        help="database in Spark's catalogue for views of Parquet serving tables",
    )
    parser.add_argument(
        "--run-time",
        type=parse_run_time,
        help="time of the run in ISO format, by default in UTC",
    )
    parser.add_argument(
        "--site-url", help="base address of the ranking site, for live crawls"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files in one batch of a stream"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="partitions of a new stream's state"
    )
    parser.add_argument(
        "--trim-tokens", action="store_true", help="strip each chart entry in silver"
    )
    parser.add_argument(
        "--match-year", action="store_true", help="link facts to albums by year too"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--conf",
        type=_assignment,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    return parser


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"Expected NAME=VALUE, not '{text}'.")
    return name, value
