"""Generate small, random synthetic tables with a high rate of edge cases.

Values are drawn from short lists, so ties, duplicates, nulls, orphaned foreign keys and boundary
dates are frequent, and the first value of a list is a hot key. Only primary keys and log sequence
numbers are guaranteed to be valid.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from lendlake.functions.csv import build_header
from lendlake.schema import BASE_TABLES, DAY, MONEY

LIMIT, OVER_LIMIT = "📚" * 50, "x" * 51

TITLES = [
    *(
        "Salt, Sand",
        "salt,  sand ",
        "Salt Sands",
        "Twin",
        "Twins",
        "Tw📚n",
        "Café",
        "Cafe\u0301",
    ),
    *(
        'The "Q"',
        "back\\slash",
        "～",
        "📚",
        "",
        " ",
        LIMIT,
        OVER_LIMIT,
        "y" * 100,
        "y" * 101,
        None,
    ),
]
NAMES = [
    "Ari Bo",
    "ari  bo",
    "Ari Bob",
    "Ari Bobs",
    "Ar📚 Bo",
    "Cy",
    "Di",
    "Éli",
    " ",
    None,
]
ADDRESSES = [
    "1 Elm St",
    " 1 ELM  St",
    "",
    None,
    *(f"{number} Oak Rd" for number in range(30)),
]
CATEGORIES = ["Classic", "classic", "Classic ", "Poetry", "Law, Civics", None]
PRICES = [*map(Decimal, ("7.00", "7.01", "0.00", "2.50", "10.00", "99999999.99")), None]
STATUSES = ["yes", "yes", "no", "Yes", "yes ", "lost", None]

# Cutoff dates for business rules, plus a few dates far from any cutoff.
_BOUNDARY_DATES = (
    *(
        "2024-10-16",
        "2024-11-15",
        "2024-10-15",
        "2024-09-15",
        "2024-07-01",
        "2024-05-19",
    ),
    *(
        "2024-04-01",
        "2024-01-01",
        "2023-11-15",
        "2023-10-15",
        "2022-11-15",
        "2022-01-01",
    ),
    *("2021-12-01", "2024-08-17", "2023-05-01", "1970-01-02", "2025-06-01"),
)
DAYS = [
    date.fromisoformat(day) + timedelta(offset)
    for day in _BOUNDARY_DATES
    for offset in (0, -1, 1)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all twelve tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)

    def pick_skewed(values: Sequence):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def pick_foreign_key(keys: Sequence[str]):
        return (
            pick_skewed(keys)
            if rng.random() < 0.9
            else rng.choice([None, "", keys[0].lower(), "?"])
        )

    def pick_date():
        return pick_skewed([*DAYS, None, None])

    def pick_timestamp() -> datetime:
        minutes = pick_skewed([0, 1, 2, 9, 30]) * 1440 + rng.randrange(12) * 15
        return datetime(2024, 11, 17, 22, 30) + timedelta(
            0, minutes * 60, rng.choice([0, 0, 1])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def make_book_fields() -> tuple:
        author = pick_skewed(["Ann", "Bea", "ann", None])
        publisher = pick_skewed(["Pen", "", None])
        return (
            pick_skewed(TITLES),
            pick_skewed(CATEGORIES),
            pick_skewed(PRICES),
            pick_skewed(STATUSES),
            author,
            publisher,
        )

    branches = [f"B{n}" for n in range(9)]
    employees = [f"E{n}" for n in (101, *range(14))]
    members = [*(f"C{n}" for n in range(30)), LIMIT, OVER_LIMIT]
    isbns = [*(f"K{n}" for n in range(22)), LIMIT, OVER_LIMIT]
    loans = [
        (
            f"IS{n}",
            pick_foreign_key(members),
            pick_skewed(TITLES),
            pick_date(),
            pick_foreign_key(isbns[:-3]),
            pick_foreign_key(employees[:-2]),
        )
        for n in range(400)
    ]
    loan_ids = [loan[0] for loan in loans]

    def make_return(number: int) -> tuple:
        loan = pick_skewed(loans)
        return_date = (loan[3] or DAYS[0]) + timedelta(
            rng.choice([-1, 0, 1, 29, 30, 31, 32, 90])
        )
        loan_id = loan[0] if rng.random() < 0.9 else rng.choice([None, "?"])
        name, isbn = (rng.choice([None, None, None, "", "kept"]) for _ in range(2))
        return (
            f"RS{number}",
            loan_id,
            name,
            rng.choice([return_date] * 6 + [pick_date(), None]),
            isbn,
        )

    def make_id(prefix: str, seq: int, existing_id: str):
        edge_case_ids = [
            None,
            existing_id,
            f"{prefix}{seq - 1}",
            f"{prefix}{seq + 1}",
            OVER_LIMIT,
            LIMIT,
        ]
        return f"{prefix}{seq}" if rng.random() < 0.85 else rng.choice(edge_case_ids)

    def make_issue_request(seq: int) -> tuple:
        loan_fields = (
            pick_foreign_key(members),
            pick_skewed(TITLES),
            pick_foreign_key(isbns),
            pick_foreign_key(employees),
        )
        return seq, pick_timestamp(), make_id("N", seq, "IS1"), *loan_fields

    def make_return_request(seq: int) -> tuple:
        loan_id = (
            f"N{seq - rng.randrange(-1, 12)}"
            if rng.random() < 0.8
            else pick_foreign_key(loan_ids)
        )
        quality = rng.choice(["Good"] * 8 + ["Damaged", None, "q" * 15, "q" * 16])
        return seq, pick_timestamp(), make_id("R", seq, "RS1"), loan_id, quality

    operations = ["insert", "update", "delete", "delete", "Insert"]
    changed_isbns = [*isbns, *(f"new{n}" for n in range(8))]
    return {
        "branch": [
            (
                key,
                pick_foreign_key(employees),
                pick_skewed(ADDRESSES),
                pick_skewed(["+4401", None]),
            )
            for key in branches
        ],
        "employees": [
            (
                key,
                pick_skewed(NAMES),
                None,
                pick_skewed(PRICES),
                pick_foreign_key(branches),
            )
            for key in employees
        ],
        "members": [
            (key, pick_skewed(NAMES), pick_skewed(ADDRESSES), pick_date())
            for key in members
        ],
        "books": [(key, *make_book_fields()) for key in isbns],
        "issued_status": loans,
        "return_status": [make_return(number) for number in range(450)],
        "issue_requests": add_duplicates(
            [make_issue_request(seq) for seq in range(-5, 300)]
        ),
        "return_requests": add_duplicates(
            [make_return_request(seq) for seq in range(-5, 300)]
        ),
        "book_changes": add_duplicates(
            [
                (
                    seq,
                    pick_timestamp(),
                    pick_skewed(operations),
                    pick_foreign_key(changed_isbns),
                    *make_book_fields(),
                )
                for seq in range(70)
            ]
        ),
        "address_changes": add_duplicates(
            [
                (
                    seq,
                    pick_timestamp(),
                    pick_foreign_key(members),
                    pick_skewed(ADDRESSES),
                )
                for seq in range(70)
            ]
        ),
        "damage_reports": add_duplicates(
            [(pick_foreign_key(loan_ids), pick_date(), None) for _ in range(80)]
        ),
        "import_lines": _generate_csv_delivery(rng),
    }


def _generate_csv_delivery(rng: random.Random) -> list[tuple]:
    """Generate CSV file lines, mixing valid records with deliberately malformed ones."""
    nulls = ['""', "", "NULL", '"NULL"']
    texts = ['"a"'] * 12 + ['"a, ""b"""', '"c\\"', " pad ", "#x", *nulls, '""""']
    invalid_dates = ['"2023-02-29"', "2024-1-5", " 2024-01-05"]
    values_by_type = {
        DAY: ['"2024-02-29"'] * 9 + ["2021-01-05", "NULL", *invalid_dates],
        MONEY: ['"4.50"'] * 9
        + ["4.5", "-3", "NULL", "4.567", "123456789.00", '"1,5"', "1e2", "."],
    }
    keys = [
        *(f'"C{n}"' for n in range(40)),
        "C1",
        "NULL",
        '""',
        f'"{LIMIT}"',
        OVER_LIMIT,
    ]
    lines = [("notes.csv", 2, "notes", "ignored")]
    for table, schema in BASE_TABLES.items():
        for file_name in (f"{table}_1.csv", f"{table} é+%/2.csv"):
            lines.append((file_name, 1, table, build_header(schema)))
            for line_number in range(2, 40):
                non_key_values = [
                    values_by_type.get(f.dataType, [*texts, OVER_LIMIT])
                    for f in schema.fields[1:]
                ]
                line = ",".join(map(rng.choice, [keys, *non_key_values]))
                malformed = [
                    line[:-1],
                    line + ",",
                    line + '"',
                    "x" + line,
                    "",
                    "  ",
                    build_header(schema),
                ]
                line = rng.choice([line] * 30 + [lines[-1][3]] * 4 + malformed)
                lines.append((file_name, line_number, table, line))
    rng.shuffle(lines)
    return lines
