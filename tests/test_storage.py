"""Test warehouse releases, catalog tables and scratch storage."""

from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from lendlake.plans.admission import store_with_rules
from lendlake.plans.loading import publish_tables
from lendlake.reports.catalogue import expensive_books
from lendlake.reports.ledger import loan_ledger
from lendlake.schema import BASE_TABLES
from lendlake.sources import Tables, Warehouse, catalog, files, load, scratch
from lendlake.sources.rules import ConstraintViolation, new_violations
from tests.support import add_file, write_dataset, rows_of


def test_release_is_atomic_and_old_versions_stay_readable(spark, output):
    warehouse = Warehouse(spark, output)
    with warehouse.release() as draft:
        draft.replace_all(a=spark.range(1), b=spark.range(1))
    with warehouse.release() as draft:
        draft.replace("a", draft.tables["a"].union(spark.range(2)))
        draft.append("b", spark.range(4))
        snapshot = load(spark, output)
        assert [snapshot[name].count() for name in "ab"] == [1, 1]
    assert [load(spark, output)[name].count() for name in "ab"] == [3, 5]
    assert [warehouse.tables_at(1)[name].count() for name in "ab"] == [1, 1]


def test_copied_rows_are_not_checked_for_new_violations(
    spark, odd_source, output, monkeypatch
):
    checked_row_counts = []

    def new_violations_spy(rules, changes, after):
        change_dfs = (
            df for change in changes.values() for df in change if df is not None
        )
        checked_row_counts.append(sum(df.count() for df in change_dfs))
        return new_violations(rules, changes, after)

    monkeypatch.setattr("lendlake.sources.warehouse.new_violations", new_violations_spy)
    with Warehouse(spark, output, odd_source).release() as draft:
        store_with_rules(draft)
    assert checked_row_counts == [0]
    assert rows_of(load(spark, output).loans) == rows_of(load(spark, odd_source).loans)


@pytest.mark.parametrize("copy_first", [True, False])
def test_copy_does_not_mask_violations_in_same_release(
    spark, odd_source, output, copy_first
):
    def append_duplicate_branches(draft):
        draft.append("branch", draft.tables.branch)
        draft.settle()

    steps = [store_with_rules, append_duplicate_branches]
    warehouse = Warehouse(spark, output, odd_source)
    with pytest.raises(
        ConstraintViolation, match="primary key"
    ), warehouse.release() as draft:
        for step in steps if copy_first else reversed(steps):
            step(draft)
    assert Warehouse(spark, output).version == 0


def test_failed_release_commits_no_changes(spark, output):
    with pytest.raises(RuntimeError), Warehouse(spark, output).release() as draft:
        draft.replace("a", spark.range(3))
        draft.marks["done"] = True
        raise RuntimeError
    warehouse = Warehouse(spark, output)
    assert not warehouse.has("a") and not warehouse.marks


def test_release_from_stale_writer_is_rejected(spark, output):
    writer = Warehouse(spark, output)
    stale_writer = Warehouse(spark, output)
    with writer.release() as draft:
        draft.replace("a", spark.range(1))
    with pytest.raises(FileExistsError), stale_writer.release() as draft:
        draft.replace("a", spark.range(2))
    assert Warehouse(spark, output).read("a").count() == 1


def test_append_allows_new_columns_and_rejects_missing_columns(spark, output):
    warehouse = Warehouse(spark, output)
    for df in (spark.range(1), spark.range(1, 2).withColumn("note", lit("new"))):
        with warehouse.release() as draft:
            draft.append("a", df)
    assert rows_of(warehouse.read("a")) == [(0, None), (1, "new")]
    with pytest.raises(ValueError, match="lack note"), warehouse.release() as draft:
        draft.append("a", spark.range(1))


def test_warehouse_can_use_another_warehouse_as_source(
    spark, odd_source, output, tmp_path
):
    with Warehouse(spark, output, odd_source).release() as draft:
        draft.replace("books", draft.tables.books.filter("isbn = 'K0'"))
    tables = Warehouse(spark, str(tmp_path / "next"), output).tables
    assert (tables.books.count(), tables.loans.count()) == (1, 400)


def test_warehouse_used_as_its_own_source_keeps_version_history(
    spark, odd_source, output
):
    for source in (odd_source, output):
        warehouse = Warehouse(spark, output, source)
        with warehouse.release() as draft:
            draft.append("branch", draft.tables.branch)
    assert [warehouse.tables_at(version).branch.count() for version in range(3)] == [
        9,
        18,
        36,
    ]


def test_remark_values_do_not_leak_into_later_column_with_same_name(spark, output):
    warehouse = Warehouse(spark, output)
    df = spark.range(1).withColumn("note", lit("old"))
    with warehouse.release() as draft:
        assert rows_of(draft.replace("a", df, remarks=["note"]), "note") == [("old",)]
    with warehouse.release() as draft:
        draft.append("a", df.limit(0))
    assert rows_of(warehouse.read("a")) == [(0, None)]


def test_published_tables_match_inputs(spark, odd_source, tmp_path):
    original_database = spark.catalog.currentDatabase()
    publish_tables(
        spark, odd_source, str(tmp_path / "it's here"), namespace="published"
    )
    assert spark.catalog.currentDatabase() == original_database
    stored = Tables.in_namespace(spark, "published")
    inputs = load(spark, odd_source)
    for name, schema in BASE_TABLES.items():
        assert stored[name].schema == schema
        assert rows_of(stored[name]) == rows_of(inputs[name])
        assert (tmp_path / "it's here" / name).is_dir()


def test_stored_report_is_a_snapshot_and_cannot_be_overwritten(spark, tmp_path):
    source = write_dataset(tmp_path, books=[("K1", None, None, Decimal("9.00"))])
    namespace = catalog.create_namespace(spark)
    expensive_books(spark, source, namespace=namespace)
    add_file(source, "books", [("K2", None, None, Decimal("9.00"))])
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        expensive_books(spark, source, namespace=namespace)
    assert catalog.scan_table(spark, f"{namespace}.expensive_books").count() == 1


def test_register_tables_does_not_overwrite_unrelated_table(spark, output):
    warehouse = Warehouse(spark, output)
    for _ in range(2):
        with warehouse.release() as draft:
            draft.append("a", spark.range(2))
    namespace = catalog.register_tables(warehouse, ["a"])
    catalog.register_tables(warehouse, ["a"], namespace)
    assert spark.table(f"{namespace}.a").count() == 4
    conflicting_namespace = catalog.create_namespace(spark)
    catalog.create_table_as(spark.range(9), f"{conflicting_namespace}.a")
    with pytest.raises(ValueError, match="holds other data"):
        catalog.register_tables(warehouse, ["a"], conflicting_namespace)


def test_overwriting_one_ledger_month_preserves_other_partitions(
    spark, tmp_path, output
):
    days = {"May": date(2024, 5, 31), "June": date(2024, 6, 1), "undated": None}
    loans = [{"issued_id": name, "issued_date": day} for name, day in days.items()]
    source = write_dataset(tmp_path / "source", issued_status=loans)
    loan_ledger(spark, source, output)
    original_folders = set(Warehouse(spark, output).folders("loan_ledger"))
    add_file(source, "return_status", [(f"R{name}", name) for name in days])
    ledger_df = loan_ledger(spark, source, output, month=date(2024, 6, 20))
    replaced_folders = original_folders - set(
        Warehouse(spark, output).folders("loan_ledger")
    )
    assert [folder.rsplit("/", 1)[1] for folder in replaced_folders] == [
        "issue_month=2024-06"
    ]
    expected = [("June", "returned"), ("May", "overdue"), ("undated", "open")]
    assert rows_of(ledger_df, "issued_id", "state") == expected


def test_reading_partitions_of_unpartitioned_table_raises(spark, output):
    warehouse = Warehouse(spark, output)
    with warehouse.release() as draft:
        draft.replace("a", spark.range(1))
    with pytest.raises(ValueError, match="not written in parts"):
        warehouse.read_parts("a", bool)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    folder = scratch.shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialized_df.inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_cleanup_removes_only_intermediate_tables(spark, odd_source):
    def exists(df) -> bool:
        return files.exists(spark, df.inputFiles()[0])

    books = load(spark, odd_source).books
    dropped, retained = scratch.materialize_all(spark.range(1), spark.range(1))
    with scratch.scratch_scope(spark):
        scoped = scratch.materialize_all(spark.range(1))
    scratch.drop_materialized(books, dropped)
    assert list(map(exists, (books, dropped, retained, *scoped))) == [
        True,
        False,
        True,
        False,
    ]
    with pytest.raises(ValueError, match="not made by this process"):
        files.remove_temporary(spark, odd_source)
