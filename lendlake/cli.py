"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from types import UnionType

from lendlake.jobs import all_jobs
from lendlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then show the first rows of its result or write the full result as Parquet."""
    options = vars(build_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    num_rows = options.pop("show")
    path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendlake").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if path:
        result_df.write.parquet(path)
    else:
        result_df.show(num_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="lendlake", description="Run a lending job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or a warehouse"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                required=required,
                help=(
                    None
                    if required
                    else f"default: {parameter.default}".replace("%", "%%")
                ),
                **_argparse_options(parameter.annotation),
            )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
    return parser


def _argparse_options(annotation: object) -> dict:
    """Map a parameter's type annotation to `add_argument` keyword arguments."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if annotation is bool:
        return {"action": "store_true"}
    if origin is Mapping:
        return {"action": _KeyValueAction, "nargs": "+", "metavar": "COLUMN=VALUE"}
    if origin is Sequence:
        return {"nargs": "+", **_argparse_options(type_args[0])}
    if origin is UnionType:
        return _argparse_options(type_args[0])
    converters: dict[object, Callable] = {
        date: date.fromisoformat,
        Decimal: _parse_decimal,
    }
    return {"type": converters.get(annotation, annotation)}


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not an amount: {text!r}") from None


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes COLUMN=VALUE")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))
