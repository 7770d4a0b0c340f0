"""Command-line interface: `python -m stargauge JOB --data FOLDER --output FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from stargauge.registry import Job, get_all_jobs
from stargauge.runtime.session import build_session
from stargauge.sources.inputs import InputError, Inputs
from stargauge.sources.outputs import Outputs

PREVIEW_ROWS = 40
PREVIEW_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result under `results/` if an output directory is set, and print a preview."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(levelname)s %(name)s: %(message)s"
    )
    try:
        _run(args)
    except InputError as error:
        parser.error(str(error))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each keyword-only job parameter."""
    parser = argparse.ArgumentParser(
        prog="stargauge", description="Review text features and rating models on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_common_options(subparser)
        _add_job_options(subparser, job)
    return parser


def _run(args: argparse.Namespace) -> None:
    inputs = Inputs(args.data, dict(args.table), dict(args.json), args.output)
    spark = build_session(args.master, dict(args.conf))
    job = get_all_jobs()[args.job]
    _, _, *option_names = inspect.signature(job).parameters
    result = job(spark, inputs, **{name: getattr(args, name) for name in option_names})
    if args.output:
        result = Outputs(spark, args.output).write(f"results/{args.job}", result)
    result.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}
    parser.add_argument(
        "--data", metavar="FOLDER", help="folder of the inputs, as NAME.parquet"
    )
    parser.add_argument(
        "--table",
        metavar="NAME=PATH",
        help="a Parquet input that lies elsewhere",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--json",
        metavar="NAME=PATH",
        help="an input given as JSON Lines files",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="folder for the stored tables and the result"
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            is_list = isinstance(parameter.default, tuple)
            sample_value = parameter.default[0] if is_list else parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=str if sample_value is None else type(sample_value),
                nargs="+" if is_list else None,
                default=parameter.default,
                help="default: %(default)s",
            )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
