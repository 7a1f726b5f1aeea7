"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from tillbook.plans.catalog import Job, all_jobs
from tillbook.session import build_session
from tillbook.sources.folders import publish_tables


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder that holds the inputs")
        subparser.add_argument(
            "--save", metavar="DIR", help="store the result in DIR/JOB as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        for param in _get_job_parameters(job):
            option = "--" + param.name.replace("_", "-")
            default = param.default
            if isinstance(default, bool):
                subparser.add_argument(option, action="store_true")
            elif default is None:
                subparser.add_argument(option, metavar="DIR", required=True)
            else:
                subparser.add_argument(
                    option,
                    type=type(default),
                    default=default,
                    help="default: %(default)s",
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    jobs = jobs or all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    spark = build_session()
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_job_parameters(job)
    }
    result = job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result = publish_tables(spark, {args.job: result}, args.save)[args.job]
    if args.show:
        result.show(args.show, truncate=40)
