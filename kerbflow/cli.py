"""Run a job from the command line. Each parameter of the job is an option."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from kerbflow.catalog import Job, discover_jobs, get_job_description
from kerbflow.places import Box
from kerbflow.session import build_session
from kerbflow.sinks.output import OutputFolder
from kerbflow.streaming.runtime import Pace


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered`` (default: all catalog jobs)."""
    parser = argparse.ArgumentParser(prog="kerbflow", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        summary = get_job_description(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save-in", metavar="DIR", help=f"save the rows as DIR/{name}"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="default: 20"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    args = build_parser(offered).parse_args(argv)
    job, spark = args.job, build_session()
    result_df = job(
        spark,
        **{p.name: _get_argument_value(p, args) for p in _get_job_parameters(job)},
    )
    if args.save_in:
        result_df = OutputFolder(spark, args.save_in).stored(job.__name__, result_df)
    if args.show:
        result_df.show(args.show, truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_kwargs = {"default": default, "help": f"default: {default}"}
    if default is parameter.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag, help="default: a new folder in spark.checkpoint.dir")
    elif isinstance(default, Pace):
        _add_trigger_options(parser, default)
    elif isinstance(default, Box):
        parser.add_argument(
            flag, type=float, nargs=4, metavar=Box._fields, **default_kwargs
        )
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", **default_kwargs)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(flag, type=type(default), **default_kwargs)


def _add_trigger_options(parser: argparse.ArgumentParser, pace: Pace) -> None:
    parser.add_argument(
        "--batches", type=int, default=pace.batches, help="batches per table"
    )
    parser.add_argument(
        "--max-bytes", type=int, default=pace.max_bytes, help="bytes per batch"
    )
    parser.add_argument(
        "--max-files", type=int, default=pace.max_files, help="files per batch"
    )
    parser.add_argument("--every", help="keep running, such as every '1 minute'")


def _get_argument_value(
    parameter: inspect.Parameter, args: argparse.Namespace
) -> object:
    if isinstance(parameter.default, Pace):
        return Pace(args.batches, args.max_files, args.every, args.max_bytes)
    value = getattr(args, parameter.name)
    return Box(*value) if isinstance(parameter.default, Box) else value
