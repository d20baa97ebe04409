"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from lendlake.cli import build_parser, main
from lendlake.jobs import all_jobs
from tests.support import write_dataset, rows_of


def parse_args(line: str) -> dict:
    return vars(build_parser().parse_args(line.split()))


def test_options_are_parsed_as_job_parameter_types():
    args = parse_args(
        "overdue_aging data --as-of 2025-01-31 --rate 0.25 --later-bands 60 90"
    )
    assert (args["as_of"], args["rate"]) == (date(2025, 1, 31), Decimal("0.25"))
    assert args["later_bands"] == [60, 90] and "loan_days" not in args
    assert parse_args("update_where data --assign a=b=1")["assign"] == {"a": "b=1"}
    assert parse_args("check_foreign_keys data --strict")["strict"] is True


@pytest.mark.parametrize(
    "line",
    [
        "member_fines data --rate much",
        "update_where data --assign a",
        "no_such_job data",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit):
        parse_args(line)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_job_result_can_be_printed_or_saved(spark, tmp_path, output, capsys):
    books = [("K1", "Odes", "Poetry"), ("K2", "Maps", "Travel")]
    source = write_dataset(tmp_path / "source", books=books)
    main(["books_in_category", source, "--category", "Poetry"])
    assert "Odes" in capsys.readouterr().out
    main(["books_in_category", source, "--category", "Travel", "--save", output])
    assert rows_of(spark.read.parquet(output), "isbn") == [("K2",)]
