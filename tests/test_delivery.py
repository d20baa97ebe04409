"""Tests for CSV ingestion. All records, including the malformed ones, are synthetic."""

import random
from datetime import date
from decimal import Decimal
from itertools import batched, product
from pathlib import Path

import pytest

from lendlake.functions.csv import build_header
from lendlake.plans.loading import (
    import_csv_delivery,
    ingest_loans_csv,
    merge_member_delivery,
)
from lendlake.quality.keys import check_primary_keys
from lendlake.schema import BASE_TABLES, DAY, MONEY, SCHEMAS, TEXT, columns
from lendlake.session import literal_rows
from lendlake.sources import Warehouse, delivery
from lendlake.streaming.intake import stream_csv_intake
from tests.support import assert_rows, rows_of


def write_landing_file(
    landing: Path, table_name: str, file_name: str, *lines: str
) -> str:
    folder = Path(delivery.table_folder(str(landing), table_name))
    folder.mkdir(parents=True, exist_ok=True)
    text = "".join(
        f"{line}\r\n" for line in (build_header(BASE_TABLES[table_name]), *lines)
    )
    (folder / file_name).write_bytes(text.encode())
    return str(landing)


def parse_valid_records(spark, lines, schema):
    df = literal_rows(
        spark, [("f", line) for line in lines], "file_name string, line string"
    )
    return (
        delivery.parse_records(df, schema)
        .filter("NOT malformed")
        .select("line", *schema.names)
    )


def split_csv_strict(line: str) -> list[str | None] | None:
    """Split a CSV line into fields character by character. Return None if quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare" if state == "start" else state
    return None if state == "quoted" else [field or None for field in fields]


def test_parser_matches_strict_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for size in range(1, 8)
        for chars in product('a", \\', repeat=size)
    ]
    fields_by_line = {line: split_csv_strict(line) or [] for line in lines}
    expected = [
        (line, *fields) for line, fields in fields_by_line.items() if len(fields) == 2
    ]
    assert_rows(parse_valid_records(spark, lines, columns(a=TEXT, b=TEXT)), expected)


def test_dates_and_amounts_are_parsed_strictly(spark):
    days = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09T1",
        "0000-01-01",
    ]
    amounts = [
        "-4.5",
        "4.500",
        "4.505",
        "99999999.99",
        "100000000",
        " 4",
        "1e2",
        "NaN",
        '"NULL"',
    ]
    assert_rows(
        parse_valid_records(spark, days, columns(day=DAY)),
        [(days[0], date(2024, 2, 29))],
    )
    valid = [(text, Decimal(text)) for text in ("-4.5", "4.500", "99999999.99")]
    assert_rows(
        parse_valid_records(spark, amounts, columns(amount=MONEY)),
        [*valid, ('"NULL"', None)],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "e\u0301",
        "📚",
        "ж",
        "+0",
        "null",
    ]
    texts = ("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2000))
    rows = [*batched(texts, 4), ("long", '"' * 50_000, "x" * 50_000, "+1")]
    lines = (
        ",".join('"' + text.replace('"', '""') + '"' for text in row) for row in rows
    )
    folder = delivery.table_folder(
        write_landing_file(tmp_path, "branch", "a.csv", *lines), "branch"
    )
    assert_rows(delivery.ingest_csv(spark, folder, BASE_TABLES["branch"]), rows)


def test_strict_reader_error_identifies_malformed_record(spark, tmp_path):
    folder = delivery.table_folder(
        write_landing_file(tmp_path, "branch", "a.csv", 'B1,E1,x,"+4'), "branch"
    )
    with pytest.raises(Exception, match='malformed record in a.csv: B1,E1,x,"\\+4'):
        delivery.ingest_csv(spark, folder, BASE_TABLES["branch"]).collect()


def test_large_file_is_restored_in_chunks_with_same_file_name(spark):
    lines = [("big +é.csv", n, "branch", f"B{n},,,") for n in range(1, 11)]
    lines_df = literal_rows(spark, lines, SCHEMAS["import_lines"].toDDL())
    landing = delivery.restore_files(lines_df, ["branch"], piece_lines=4)
    records = delivery.read_landing_records(spark, landing, "branch")
    assert sum("table_name=branch" in file for file in records.inputFiles()) == 3
    expected = [("big +é.csv", f"B{n}") for n in range(2, 11)]
    assert_rows(records.select("file_name", "branch_id"), expected)


def test_import_quarantines_invalid_records_and_publishes_atomically(
    spark, empty_source, tmp_path, output, stop_before_release
):
    dirty_lines = [
        "B1,,,+44",
        '"B1",,NULL,+44',
        "B2,,a,",
        "B2,,b,",
        ",,,",
        '"B3,,,',
        "",
    ]
    write_landing_file(tmp_path, "branch", "a.csv", *dirty_lines)
    landing = write_landing_file(tmp_path, "employees", "b.csv", "E1,Ari,,1.5,B2")

    def run_import():
        return import_csv_delivery(
            spark, empty_source, output, landing=landing, namespace="imported"
        )

    stop_before_release(1)
    with pytest.raises(InterruptedError):
        run_import()
    assert not spark.catalog.databaseExists("imported")
    run_import()
    assert ("branch", 6, 1, 1, 2, 1, 1) in rows_of(run_import())
    with pytest.raises(ValueError, match="holds a run with delivery"):
        import_csv_delivery(spark, empty_source, output)
    warehouse = Warehouse(spark, output)
    assert warehouse.version == 1
    assert rows_of(spark.table("imported.branch")) == [("B1", None, None, "+44")]
    assert spark.table("imported.books").schema == BASE_TABLES["books"]
    assert rows_of(warehouse.read("foreign_key_violations")) == [
        ("fk_branch_id", "E1", "B2")
    ]
    assert rows_of(
        warehouse.read("branch_quarantine"), "verdict", "branch_id", "line"
    ) == [
        ("bad_value", None, None),
        ("conflicting", "B2", None),
        ("conflicting", "B2", None),
        ("malformed", None, '"B3,,,'),
        ("repeated", "B1", None),
    ]


def test_flat_landing_directory_matches_files_by_table_name(
    spark, empty_source, tmp_path
):
    for name in ("branch.csv", "branch_2.csv", "branches.csv"):
        (tmp_path / name).write_text(build_header(BASE_TABLES["branch"]) + "\nB1,,,\n")
    duplicate_keys = check_primary_keys(spark, empty_source, landing=str(tmp_path))
    assert rows_of(duplicate_keys) == [("branch", "B1", 2)]
    with pytest.raises(FileNotFoundError):
        check_primary_keys(spark, empty_source, landing=str(tmp_path / "mistyped"))


def test_malformed_loans_are_quarantined_once_as_text(
    spark, empty_source, tmp_path, output
):
    landing = write_landing_file(
        tmp_path, "issued_status", "a+ é.csv", "L1,,,,,", "L2,,,never,,"
    )
    for _ in range(2):
        loans = ingest_loans_csv(spark, empty_source, output, landing=landing)
    assert rows_of(loans, "issued_id") == [("L1",)]
    quarantine = Warehouse(spark, output).read("delivered_loans_quarantine")
    assert rows_of(quarantine) == [("a+ é.csv", "L2,,,never,,")]


def test_member_merge_is_idempotent(spark, odd_source, output):
    first, rerun = (merge_member_delivery(spark, odd_source, output) for _ in range(2))
    assert rows_of(rerun.drop("action")) == rows_of(first.drop("action"))
    assert set(rows_of(rerun, "action")) == {("confirmed",), ("untouched",)}


def test_stream_ingests_each_file_exactly_once(spark, empty_source, tmp_path, output):
    landing = write_landing_file(
        tmp_path, "return_status", "a.csv", "R1,L1,,2024-01-02,", "R2,L2"
    )
    stream_csv_intake(spark, empty_source, output, landing=landing)
    write_landing_file(tmp_path, "return_status", "b.csv", "R1,L1,,,")
    write_landing_file(tmp_path, "return_status", "only_a_header.csv")
    summary = stream_csv_intake(spark, empty_source, output, landing=landing)
    day = date(2024, 1, 2)
    assert rows_of(summary) == [("a.csv", 1, 1, day, day), ("b.csv", 1, 0, None, None)]


def test_header_must_match_column_order_but_may_be_unquoted(spark, tmp_path):
    bad_header = "member_id,member_address,member_name,reg_date"
    (tmp_path / "members_a.csv").write_text(f"{bad_header}\r\nM1,1 Oak St,Ann,\r\n")
    unquoted_header = ",".join(BASE_TABLES["members"].names)
    (tmp_path / "members_b.csv").write_text(
        f"{unquoted_header}\nM2,Bo,,", encoding="utf-8-sig"
    )
    records = delivery.read_landing_records(spark, str(tmp_path), "members")
    assert rows_of(records.filter("malformed"), "line") == [
        ("M1,1 Oak St,Ann,",),
        (bad_header,),
    ]
    assert rows_of(records.filter("NOT malformed"), "member_name") == [("Bo",)]
    with pytest.raises(Exception, match="malformed record in members_a.csv"):
        delivery.ingest_csv(spark, str(tmp_path), BASE_TABLES["members"]).collect()


@pytest.mark.parametrize("restored", [False, True])
def test_preserves_whitespace_lines_quoted_cr_and_long_file_names(
    spark, tmp_path, restored
):
    name = "выдача" * 20 + ".csv"
    lines = ["  ", 'B1,,"a\rb",', "\t"]
    if restored:
        rows = [
            (name, line_no, "branch", line)
            for line_no, line in enumerate(lines, start=2)
        ]
        lines_df = literal_rows(spark, rows, SCHEMAS["import_lines"].toDDL())
        landing = delivery.restore_files(lines_df, ["branch"])
    else:
        landing = write_landing_file(tmp_path, "branch", name, *lines)
    records = delivery.read_landing_records(spark, landing, "branch")
    expected = [(name, line, line.isspace()) for line in lines]
    assert_rows(records.select("file_name", "line", "malformed"), expected)
    assert rows_of(records.filter("NOT malformed"), "branch_address") == [("a\rb",)]
