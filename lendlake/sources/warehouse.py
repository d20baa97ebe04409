"""Versioned, copy-on-write table storage with atomic commits.

Parquet tables cannot be updated in place, and overwriting a directory that the same job reads
destroys its data. Jobs therefore write to new directories and then publish a *release*: a small
JSON manifest that lists each table's paths, along with progress markers such as completed steps.
Readers see the latest release, so multi-table changes are atomic, an append writes only the new
rows, and a failed job exposes no partial output. A release also lists the table constraints, and
is rejected if it introduces a new violation.

A warehouse supports one writer at a time and never deletes a directory.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache, partial
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.schema import ForeignKey, Limit, Rule, UniqueKey
from lendlake.session import in_parallel
from lendlake.sources import files
from lendlake.sources.rules import Change, enforce, new_violations
from lendlake.sources.scratch import new_folder
from lendlake.sources.tables import Tables, table_paths, whole_schema

_RELEASES = "_releases"
_RULE_KINDS = {kind.__name__: kind for kind in (Limit, UniqueKey, ForeignKey)}

# A predicate that selects table partitions by partition value, such as a month.
type PartFilter = Callable[[str], bool]
type Transform = Callable[[DataFrame], DataFrame]


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Return whether a release has been published at the path."""
    return _count_releases(spark, path) > 0


def _count_releases(spark: SparkSession, path: str) -> int:
    return len(files.list_names(spark, f"{path}/{_RELEASES}"))


def _filter_partitions(folders: Sequence[str], predicate: PartFilter) -> list[str]:
    if unpartitioned := [
        folder for folder in folders if "=" not in folder.rpartition("/")[2]
    ]:
        raise ValueError(f"{unpartitioned[0]} was not written in parts")
    return [folder for folder in folders if predicate(folder.rpartition("=")[2])]


def _input_files(df: DataFrame) -> set[str]:
    return set(map(files.from_uri, df.inputFiles()))


def _deserialize_rules(serialized: Mapping[str, Sequence]) -> list[Rule]:
    return [
        _RULE_KINDS[name.split()[0]](*fields) for name, fields in serialized.items()
    ]


class Warehouse:
    """Versioned tables stored at `location`, or in a new scratch directory if none is given.

    An empty warehouse is initialized from `source`, either a directory of Parquet tables or
    another warehouse. Source tables are read in place until a job replaces them.
    """

    def __init__(
        self, spark: SparkSession, location: str | None, source: str | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or new_folder(spark, "warehouse")
        )
        self._release = self._load(_count_releases(spark, self.location))
        self._whole_schema = cache(partial(whole_schema, spark))
        if source and not (
            self.version and files.qualify_path(spark, source) == self.location
        ):
            self._start_from(source)

    @classmethod
    def reopen(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing warehouse. Raise `FileNotFoundError` if it has no published release."""
        if not is_warehouse(spark, location):
            raise FileNotFoundError(f"nothing has been published at {location}")
        return cls(spark, location)

    @property
    def version(self) -> int:
        """The number of releases published so far."""
        return self._release["version"]

    @property
    def marks(self) -> Mapping[str, Any]:
        """The progress markers recorded by jobs."""
        return self._release["marks"]

    @property
    def rules(self) -> list[Rule]:
        """The unique key, foreign key and column constraints enforced for every writer."""
        return _deserialize_rules(self._release["rules"])

    @property
    def tables(self) -> Tables:
        """A snapshot of the current tables, unaffected by later releases."""
        return self.tables_at(self.version)

    def tables_at(self, version: int) -> Tables:
        """Return a snapshot of the tables as of the given version."""
        return self._tables_in(self._at(version))

    def marks_at(self, version: int) -> Mapping[str, Any]:
        """Return the progress markers as of the given version."""
        return self._at(version)["marks"]

    def has(self, name: str) -> bool:
        """Return whether a job has written the table to this warehouse."""
        return name in self._release["stored"]

    def folders(self, name: str) -> list[str]:
        """Return a table's data paths."""
        return list(self._entry(self._release, name)["folders"])

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self._scan(**self._entry(self._release, name))

    def read_parts(self, name: str, predicate: PartFilter) -> DataFrame:
        """Read the partitions matching `predicate`, pruning the others before file listing."""
        entry = self._entry(self._release, name)
        return self._scan(
            entry["schema"], _filter_partitions(entry["folders"], predicate)
        )

    def pin(self, **arguments: str | int) -> None:
        """Record job arguments in the next release, or fail if they differ from recorded ones."""
        for name, value in arguments.items():
            pinned = self._release["marks"].setdefault(f"argument {name}", value)
            if pinned != value:
                raise ValueError(
                    f"{self.location} holds a run with {name} {pinned}, not {value}"
                )

    @contextmanager
    def release(self) -> Iterator["Draft"]:
        """Stage writes and publish them atomically if the block succeeds."""
        draft = Draft(self)
        yield draft
        draft.check(_deserialize_rules(draft.rules))
        release = {
            **self._release,
            "version": self.version + 1,
            "stored": draft.stored,
            "marks": draft.marks,
            "rules": draft.rules,
        }
        files.create_text(
            self.spark, self._path_of(release["version"]), json.dumps(release)
        )
        self._release = release

    def _start_from(self, source: str) -> None:
        if is_warehouse(self.spark, source):
            release = Warehouse(self.spark, source)._release
            self._release["source"] = release["source"] | release["stored"]
            self._release["rules"] = release["rules"] | self._release["rules"]
        else:
            # Source table schemas are resolved lazily on first use.
            paths = table_paths(self.spark, source).items()
            self._release["source"] = {
                name: {"folders": [path]} for name, path in paths
            }

    def _tables_in(self, release: dict) -> Tables:
        return Tables(lambda name: self._scan(**self._entry(release, name)))

    def _path_of(self, version: int) -> str:
        return f"{self.location}/{_RELEASES}/{version:010d}.json"

    def _at(self, version: int) -> dict:
        if version == self.version:
            return self._release
        release = self._load(version)
        return {**release, "source": release["source"] or self._release["source"]}

    def _load(self, version: int) -> dict:
        defaults = {"version": 0, "source": {}, "stored": {}, "marks": {}, "rules": {}}
        if version == 0:
            return defaults
        return defaults | json.loads(
            files.read_text(self.spark, self._path_of(version))
        )

    def _entry(self, release: dict, name: str) -> dict:
        entry = release["stored"].get(name) or release["source"].get(name)
        if entry is None:
            raise KeyError(f"no table {name} in {self.location}")
        if "schema" in entry:
            return entry
        return entry | {
            "schema": self._whole_schema(name, *entry["folders"]).jsonValue()
        }

    def _scan(self, schema: dict, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(*folders)


class Draft:
    """Staged changes for the next release. `tables` is the draft's base snapshot."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.marks = dict(warehouse.marks)
        self.rules = dict(warehouse._release["rules"])
        # Location of each table's published rows: the original paths or an unmodified copy.
        self._published = dict(warehouse._release["stored"])
        self.start_from(warehouse._release["stored"])

    def start_from(self, savepoint: Mapping[str, dict]) -> None:
        """Roll back to a savepoint returned by `settle`, discarding all later writes."""
        self._inherited, self.stored = dict(savepoint), dict(savepoint)
        self.tables = self.warehouse._tables_in(self._as_release())

    def settle(self) -> dict[str, dict]:
        """Make staged writes visible to subsequent steps and return a savepoint."""
        self.start_from(self.stored)
        return self._inherited

    def require(self, *rules: Rule) -> None:
        """Enforce rules from this release on, replacing any with the same type and column."""
        self.rules |= {
            f"{type(rule).__name__} {rule.table}.{rule.column}": rule for rule in rules
        }

    def check(self, rules: Sequence[Rule]) -> None:
        """Raise `ConstraintViolation` if the staged writes introduce a new violation."""
        names = {rule.table for rule in rules}
        names |= {rule.parent for rule in rules if isinstance(rule, ForeignKey)}
        changed = [
            name for name in names if self.stored.get(name) != self._published.get(name)
        ]
        staged = self.warehouse._tables_in(self._as_release())
        checks = new_violations(
            rules, {name: self._change(name) for name in changed}, staged
        )
        in_parallel(
            self.spark, [partial(enforce, *check_args) for check_args in checks]
        )

    def existing(self, name: str) -> DataFrame | None:
        """Return a previously stored table from the base snapshot, or None if there is none."""
        return self.tables[name] if name in self._inherited else None

    def replace(
        self, name: str, rows: DataFrame, remarks: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new version of a table and return the written rows.

        `remarks` names audit columns that describe what this job did to each row. They are
        written and returned with the rows, but hidden from readers of the table.
        """
        # Prefix audit columns so they cannot collide with columns added to the table later.
        entry = self._write(
            name, rows.withColumnsRenamed({c: f"_remark_{c}" for c in remarks})
        )
        self.stored[name] = {**entry, "schema": rows.drop(*remarks).schema.jsonValue()}
        return self.warehouse._scan(**entry).toDF(*rows.columns)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Replace independent tables in parallel."""
        return in_parallel(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def copy(self, *names: str) -> None:
        """Rewrite the named tables unchanged from `tables`. This adds no rows for `check`."""
        self.replace_all(**{name: self.tables[name] for name in names})
        for name in names:
            if self._inherited.get(name) == self._published.get(name):
                self._published[name] = self.stored[name]

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to a table and return the written rows. New columns are null in existing rows."""
        entry = self._write(name, rows)
        self._extend(name, **entry)
        return self.warehouse._scan(**entry)

    def edit(self, name: str, filter_rows: Transform, transform: Transform) -> None:
        """Apply `transform` to only the files that contain a row selected by `filter_rows`."""
        schema, folders = self._current(name)
        df = self.warehouse._scan(schema, folders)
        df_with_path = df.withColumn(
            "_file", df.metadataColumn("_metadata")["file_path"]
        )
        # Safe to collect: at most one row per file, and the driver has already listed them all.
        file_rows = filter_rows(df_with_path).select("_file").distinct().collect()
        matched = {files.from_uri(uri) for (uri,) in file_rows}
        if not matched:
            return
        affected = {
            *matched,
            *(file.rpartition("/")[0] for file in matched),
        }.intersection(folders)
        unchanged = [folder for folder in folders if folder not in affected]
        unchanged += sorted(
            _input_files(self.warehouse._scan(schema, sorted(affected))) - matched
        )
        entry = self._write(
            name, transform(self.warehouse._scan(schema, sorted(matched)))
        )
        self.stored[name] = {"schema": schema, "folders": unchanged + entry["folders"]}

    def append_parts(
        self, name: str, rows: DataFrame, partition_by: Mapping[str, Column]
    ) -> None:
        """Append partitioned rows. Partition filters apply to the last `partition_by` column."""
        self._extend(name, **self._write_parts(name, rows, partition_by, gather=True))

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Mapping[str, Column],
        predicate: PartFilter,
    ) -> None:
        """Replace the partitions matching `predicate` with `rows`, leaving the others unchanged."""
        folders = self.stored[name]["folders"] if name in self.stored else []
        unchanged = sorted(set(folders) - set(_filter_partitions(folders, predicate)))
        entry = self._write_parts(name, rows, partition_by, gather=True)
        self.stored[name] = {**entry, "folders": unchanged + entry["folders"]}

    def discard(self, *names: str) -> None:
        """Truncate the named tables in this release, before appending their new rows."""
        for name in names:
            self.stored[name] = {"schema": StructType().jsonValue(), "folders": []}

    def distribute(
        self, rows: DataFrame, target: Column, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named by `target`, in a single pass.

        `tables` maps each target table to its columns.
        """
        entry = self._write_parts(
            "+".join(tables), rows, {"table": target}, gather=False
        )
        for name, columns in tables.items():
            schema = StructType([rows.schema[column] for column in columns])
            paths = [
                folder
                for folder in entry["folders"]
                if folder.endswith(f"/table={name}")
            ]
            self._extend(name, schema.jsonValue(), paths)

    def new_folder(self, name: str) -> str:
        """Return a unique path for an artifact of this release, such as a fitted model."""
        warehouse = self.warehouse
        return f"{warehouse.location}/{name}/{warehouse.version + 1:06d}-{uuid4().hex[:12]}"

    def _write(self, name: str, rows: DataFrame) -> dict:
        folder = self.new_folder(name)
        rows.write.parquet(folder)
        return {"schema": rows.schema.jsonValue(), "folders": [folder]}

    def _write_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Mapping[str, Column],
        gather: bool,
    ) -> dict:
        folders = [self.new_folder(name)]
        output_df = rows.select(
            "*", *(expr.alias(column) for column, expr in partition_by.items())
        )
        if gather:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            output_df = output_df.hint("rebalance", *partition_by)
        output_df.write.partitionBy(*partition_by).parquet(folders[0])
        for _ in partition_by:
            folders = [
                f"{folder}/{partition}"
                for folder in folders
                for partition in files.list_names(self.spark, folder)
            ]
        return {"schema": rows.schema.jsonValue(), "folders": folders}

    def _extend(self, name: str, schema: dict, folders: list[str]) -> None:
        if name in self.stored or name in self.warehouse._release["source"]:
            old_schema, old_folders = self._current(name)
            types = {field["name"]: field["type"] for field in schema["fields"]}
            for field in old_schema["fields"]:
                if types.get(field["name"]) != field["type"]:
                    raise ValueError(
                        f"rows for {name} lack {field['name']} {field['type']}"
                    )
            folders = old_folders + folders
        self.stored[name] = {"schema": schema, "folders": folders}

    def _as_release(self) -> dict:
        return {**self.warehouse._release, "stored": dict(self.stored)}

    def _current(self, name: str) -> tuple[dict, list[str]]:
        entry = self.warehouse._entry(self._as_release(), name)
        return entry["schema"], entry["folders"]

    def _change(self, name: str) -> Change:
        warehouse, (schema, folders) = self.warehouse, self._current(name)
        staged = warehouse._scan(schema, folders)
        if not (warehouse.has(name) or name in warehouse._release["source"]):
            return Change(staged, None)
        published = warehouse._tables_in(
            {**warehouse._release, "stored": self._published}
        )[name]
        new = _input_files(staged)
        old = _input_files(published)
        removed = warehouse._scan(published.schema.jsonValue(), sorted(old - new))
        return Change(
            warehouse._scan(schema, sorted(new - old)), removed if old - new else None
        )
