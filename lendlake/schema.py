"""Schemas, keys and length constraints for the lending tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DAY = DateType()
MOMENT = TimestampNTZType()
NUMBER = LongType()
MONEY = DecimalType(10, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_BOOK = {
    "isbn": TEXT,
    "book_title": TEXT,
    "category": TEXT,
    "rental_price": MONEY,
    "status": TEXT,
    "author": TEXT,
    "publisher": TEXT,
}

# The six base tables. The first column of each is its primary key.
BASE_TABLES = {
    "branch": columns(
        branch_id=TEXT, manager_id=TEXT, branch_address=TEXT, contact_no=TEXT
    ),
    "employees": columns(
        emp_id=TEXT, emp_name=TEXT, position=TEXT, salary=MONEY, branch_id=TEXT
    ),
    "members": columns(
        member_id=TEXT, member_name=TEXT, member_address=TEXT, reg_date=DAY
    ),
    "books": columns(**_BOOK),
    "issued_status": columns(
        issued_id=TEXT,
        issued_member_id=TEXT,
        issued_book_name=TEXT,
        issued_date=DAY,
        issued_book_isbn=TEXT,
        issued_emp_id=TEXT,
    ),
    "return_status": columns(
        return_id=TEXT,
        issued_id=TEXT,
        return_book_name=TEXT,
        return_date=DAY,
        return_book_isbn=TEXT,
    ),
}

# Event logs and CSV deliveries. `seq` is a log's sequence number; rows sharing it are redeliveries.
FEEDS = {
    "issue_requests": columns(
        seq=NUMBER,
        requested_at=MOMENT,
        issued_id=TEXT,
        issued_member_id=TEXT,
        issued_book_name=TEXT,
        issued_book_isbn=TEXT,
        issued_emp_id=TEXT,
    ),
    "return_requests": columns(
        seq=NUMBER,
        requested_at=MOMENT,
        return_id=TEXT,
        issued_id=TEXT,
        book_quality=TEXT,
    ),
    "book_changes": columns(seq=NUMBER, changed_at=MOMENT, op=TEXT, **_BOOK),
    "address_changes": columns(
        seq=NUMBER, changed_at=MOMENT, member_id=TEXT, member_address=TEXT
    ),
    "damage_reports": columns(issued_id=TEXT, reported_date=DAY, note=TEXT),
    "import_lines": columns(file_name=TEXT, line_no=NUMBER, table_name=TEXT, line=TEXT),
}

SCHEMAS = BASE_TABLES | FEEDS
PRIMARY_KEYS = {table: schema.names[0] for table, schema in BASE_TABLES.items()}


class ForeignKey(NamedTuple):
    """A constraint that a column of `child` references the primary key of `parent`."""

    name: str
    child: str
    column: str
    parent: str

    @property
    def table(self) -> str:
        """The table that contains the foreign key column."""
        return self.child


# The five foreign keys between the base tables. Their names appear in reports.
FOREIGN_KEYS = (
    ForeignKey("fk_branch_id", "employees", "branch_id", "branch"),
    ForeignKey("fk_issued_member_id", "issued_status", "issued_member_id", "members"),
    ForeignKey("fk_issued_emp_id", "issued_status", "issued_emp_id", "employees"),
    ForeignKey("fk_issued_book_isbn", "issued_status", "issued_book_isbn", "books"),
    ForeignKey("fk_issued_status", "return_status", "issued_id", "issued_status"),
)

# Maximum lengths in code points for IDs and ISBNs, manually entered titles, quality grades,
# and the optional book details of a return.
MAX_ID_LENGTH = 50
MAX_TITLE_LENGTH = 100
MAX_QUALITY_LENGTH = 15
MAX_DETAIL_LENGTH = 50

# Maps each optional book detail column of a return to the loan column it duplicates.
RETURN_DETAILS = {
    "return_book_name": "issued_book_name",
    "return_book_isbn": "issued_book_isbn",
}


class Limit(NamedTuple):
    """A maximum length constraint on a string column. `required` also disallows nulls."""

    table: str
    column: str
    max_length: int
    required: bool = False


class UniqueKey(NamedTuple):
    """A uniqueness constraint on a column."""

    table: str
    column: str


type Rule = Limit | UniqueKey | ForeignKey

# Constraints on the base tables, and on returns once they have a quality column.
BASE_RULES: tuple[Rule, ...] = (
    *(UniqueKey(table, key) for table, key in PRIMARY_KEYS.items()),
    *(
        Limit(table, key, MAX_ID_LENGTH, required=True)
        for table, key in PRIMARY_KEYS.items()
    ),
    *(Limit("return_status", column, MAX_DETAIL_LENGTH) for column in RETURN_DETAILS),
    *FOREIGN_KEYS,
)
QUALITY_LIMIT = Limit("return_status", "book_quality", MAX_QUALITY_LENGTH)

# Valid values of `book_changes.op`.
CATALOGUE_OPS = ("insert", "update", "delete")
