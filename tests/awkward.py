"""Edge-case tables sampled from small value pools to produce ties, duplicate keys, nulls and a skewed member ID.

All people, contact details and malformed files here are synthetic test data.
"""

import csv
import random
from datetime import datetime

from rosterpost.functions.csv_text import BYTE_ORDER_MARK
from rosterpost.sources import layouts
from tests.support import to_csv_text

_FLAGS = ["TRUE"] * 5 + ["true", " True\t", "FALSE", "false\n", "Y", "N", "0"]
_DATES = [
    "9/1/2020",
    "10/1/2024",
    "2024-10-01",
    "2024-10-1 0:00",
    "10/1/2024 1:07 PM",
    "10/1/2024 12:00:01 am",
    "2024-10-01T23:59:59",
    "3/10/2024 2:30",
    " 13/5/2021 ",
    "3/5/68",
    "5-mar-1968",
    "March 5, 1968",
    "19680305",
    "1/1/1900",
    "1/1/2026",
    "12/31/9999",
    "2/30/2024",
    "45123",
    " 7 ",
    "123456",
    "soon",
]
_EMAILS = [
    f"{user}{number}@example.org"
    for user in ("pat", "PAT", "Émile")
    for number in range(30)
] + [
    " pat1@example.org",
    "pat2@exampel.org",
    "pat3@exämple.org",
    "pat4@example.org\t",
    "pat@example",
    "@example.org",
    "a@b@example.org",
    "no email",
    "p at@example.org",
    "pat@example..org",
    "pat@",
    " ",
    "x" * 250 + "@example.org",
    *["none@example.com"] * 20,
]
_NAMES = [
    "MARY ANN",
    "mary ann ",
    "Marianne",
    "o'BRIEN",
    "obrien",
    "éLAN",
    "Elan",
    " jo",
    "Жанна",
    " ",
    'A "B", C',
]
_VALUE_POOLS = {
    "member_id": [*range(-2, 70), *[9999] * 36],
    "job_id": [*range(90), *[78674] * 3],
    "local_code": [1, 2, 3],
    "agency_code": [-1, 10, 20],
    "policy_group": [1, 1, 2],
    "first_name": _NAMES,
    "last_name": _NAMES,
    "home_email": _EMAILS,
    "external_email": _EMAILS + [None] * 200,
    "work_email": _EMAILS + [None] * 50,
    "cell_phone": [f"(200) 100-01{n:02} Ext. 4" for n in range(25)]
    + ["2001000101", "02001000100", "fax 2001000100"],
    "employee_no": [
        "007",
        " 12.0 ",
        "12.",
        "1e3",
        "-1.5E+1",
        "12.5",
        "T-1",
        "9" * 19,
        "9007199254740993",
    ],
    "member_type": ["Full", "Full", "Fee", "Retired", "full ", "Other"],
    "unit_code": ["7", "07", "7C", " 7c", "ZZ"],
    "contract_name": ["Roads, Rails & Ferries", "CARE", "care", "Unknown"],
    "position_name": [
        "Steward",
        "steward",
        "Stéward ",
        "Local President",
        "Local Treasurer",
        "Trustee",
    ],
    "street": ["1 Main St", " 1  MAIN\r\nst", '2 "Old" Mill, Rear', "#3\\Dock\n", "  "],
    "zip": ["00501", "501", " 501 -1234", "-1", "123456"],
    "state": ["QV", " qv", "XR"],
    **dict.fromkeys(["birth_date", "type_date", "updated_on"], _DATES),
    **dict.fromkeys(["email_allowed", "phone_allowed", "mail_allowed"], _FLAGS),
    **dict.fromkeys(["job_active", "position_active", "program_active"], _FLAGS),
    "bad_address": ["FALSE"] * 6 + [" true", "1"],
}
_CODE_MAPS = [
    ("unit", "7", "K1"),
    ("unit", "07", "K2"),
    ("unit", "7C", "K1"),
    ("member_type", "Full", "F"),
    ("member_type", "Fee", "NA"),
    ("member_type", "Retired", "R"),
    ("contract", "Roads, Rails & Ferries", "K1"),
    ("contract", "CARE", "K3"),
]
_HEADER_MAP = [
    ("member_id", "Roll No.", "member_id", "Roll No."),
    ("email", "Office, Mail", "email", "Private Mail"),
    ("city", "home_city", "city", "home_city"),
    ("work_city", "city", "work_city", "city"),
]


def _generate_rows(
    rng: random.Random, layout: layouts.Layout, n_rows: int
) -> list[dict]:
    def sample_value(field: layouts.Field):
        if rng.random() < 0.08:
            return (
                None
                if field.kind == "bigint"
                else rng.choice([None, "", "N/A", "null"])
            )
        return rng.choice(_VALUE_POOLS.get(field.name, ["a", "a", "a", "B, b"]))

    row_numbers = rng.sample(range(-50, 5 * n_rows), n_rows)
    return [
        {"row_no": row_no}
        | {field.name: sample_value(field) for field in layout.fields}
        for row_no in row_numbers
    ]


def _generate_file_content(rng: random.Random, layout: layouts.Layout) -> str:
    fields = rng.sample(layout.fields, len(layout.fields) - (rng.random() < 0.1))
    header = [
        rng.choice(["", " ", "\t"]) + field.header.removesuffix(".1")
        for field in fields
    ]
    records = [
        [row[field.name] for field in fields]
        for row in _generate_rows(rng, layout, rng.randrange(12))
    ]
    for extra_column in rng.sample(
        ["Note", "Note", "", "City", 'Say "hi",\nthen'], rng.randrange(3)
    ):
        header.append(extra_column)
        records = [[*record, "x"] for record in records]
    for record in records:
        random_value = rng.random()
        if random_value < 0.08:
            record.append("")
        elif random_value < 0.16:
            record.pop()
        elif random_value < 0.4:
            record[rng.randrange(len(record))] = rng.choice(
                ["12.0", " +12 ", "9" * 19, "-0", "NULL"]
            )
    newline = rng.choice(["\n", "\r\n", "\r\n\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    prefix = rng.choice(["", BYTE_ORDER_MARK]) + rng.choice(["", "", "\n"])
    text = prefix + to_csv_text([header, *records], newline, quoting)
    return rng.choice(
        [text] * 12
        + [text.removesuffix(newline)] * 6
        + [text + '1,"cut', "", BYTE_ORDER_MARK + "\r\n"]
    )


def _files(rng: random.Random) -> list[tuple]:
    files = [
        (layout.name, _generate_file_content(rng, layout))
        for layout in layouts.EXPORTS
        for _ in range(9)
    ]
    files += [("Member_Contacts", files[0][1]), ("other", '"'), *rng.sample(files, 8)]
    rng.shuffle(files)
    delivery_times = [
        datetime(2026, 3, day, hour, 30) for day in (7, 8, 9) for hour in (2, 23)
    ]
    return [
        (i * 30_000 - 90_000, name, rng.choice(delivery_times), text)
        for i, (name, text) in enumerate(files)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    row_counts = {layouts.POSITIONS: 60, layouts.ENROLMENTS: 30, layouts.SITES: 110}
    tables = {
        layout.name: _generate_rows(rng, layout, row_counts.get(layout, 200))
        for layout in layouts.EXPORTS
    }
    replacements = _generate_rows(rng, layouts.CONTACTS, 180)
    tables["prior_contacts"] = [
        row
        | {
            column: replacement[column]
            for column in rng.sample(layouts.CONTACTS.columns, rng.randrange(3))
        }
        for row, replacement in zip(tables["member_contacts"], replacements)
    ]
    decisions = [True, False, None]
    reviews = [
        (number, rng.randrange(80), rng.randrange(80), rng.choice(decisions))
        for number in range(-5, 40)
    ]
    return tables | {
        "export_files": _files(rng),
        "match_reviews": reviews,
        "code_maps": _CODE_MAPS,
        "header_map": _HEADER_MAP,
    }
