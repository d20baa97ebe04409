"""Sequential reference model of the lending desk, used to verify the batch and streaming jobs."""

from collections.abc import Sequence

from lendlake.schema import BASE_TABLES
from lendlake.sources import Warehouse
from tests.support import assert_rows, read_rows

_MAX_LENGTHS = {"issued_book_name": 100, "book_quality": 15}


class DeskModel:
    """Expected state of the source tables after applying all logged requests of the given kinds."""

    def __init__(self, source: str, kinds: Sequence[str]):
        def index_by_key(table: str) -> dict:
            return {
                row[BASE_TABLES[table].names[0]]: row
                for row in read_rows(source, table)
            }

        self.books, self.members, self.staff = map(
            index_by_key, ("books", "members", "employees")
        )
        self.loans, self.returns = map(index_by_key, ("issued_status", "return_status"))
        self.used = {"issue": {None, *self.loans}, "return": {None, *self.returns}}
        requests = {
            (row["seq"], kind == "issue", kind): row
            for kind in kinds
            for row in read_rows(source, f"{kind}_requests")
        }
        self.outcomes = [
            (kind, seq, self._issue(request) if is_issue else self._take_back(request))
            for (seq, is_issue, kind), request in sorted(requests.items())
        ]

    def _faulty(self, kind: str, new_id: str | None, request: dict) -> bool:
        is_id_used = new_id in self.used[kind]
        self.used[kind].add(new_id)
        string_fields = (
            (name, value) for name, value in request.items() if isinstance(value, str)
        )
        return is_id_used or any(
            len(value) > _MAX_LENGTHS.get(name, 50) for name, value in string_fields
        )

    def _issue(self, request: dict) -> str:
        is_invalid = self._faulty("issue", request["issued_id"], request)
        book = self.books.get(request["issued_book_isbn"], {})
        if book.get("status") != "yes":
            return "unavailable"
        foreign_keys = (
            (request["issued_member_id"], self.members),
            (request["issued_emp_id"], self.staff),
        )
        if is_invalid or any(
            key is not None and key not in parent_table
            for key, parent_table in foreign_keys
        ):
            return "invalid"
        self.loans[request["issued_id"]] = {
            **request,
            "issued_date": request["requested_at"].date(),
        }
        book["status"] = "no"
        return "issued"

    def _take_back(self, request: dict) -> str:
        if self._faulty("return", request["return_id"], request):
            return "invalid"
        if request["issued_id"] not in self.loans:
            return "unknown_loan"
        self.returns[request["return_id"]] = {
            **request,
            "return_date": request["requested_at"].date(),
        }
        self.books.get(self.loans[request["issued_id"]]["issued_book_isbn"], {})[
            "status"
        ] = "yes"
        return "returned"

    def assert_stored_in(self, warehouse: Warehouse) -> None:
        """Assert that the warehouse's outcomes, books, loans and returns match the model."""
        assert_rows(
            warehouse.read("call_outcomes").select("kind", "seq", "outcome"),
            self.outcomes,
        )
        expected_tables = {
            "books": self.books,
            "issued_status": self.loans,
            "return_status": self.returns,
        }
        for name, rows in expected_tables.items():
            actual = warehouse.read(name)
            assert_rows(
                actual, [list(map(row.get, actual.columns)) for row in rows.values()]
            )
