"""Synthetic low-cardinality tables with many ties, duplicates, nulls and boundary values."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from churnline.model.record import CUSTOMER_KEY, FIELD_TYPES, LEAF_FIELDS
from churnline.model.tables import (
    CUSTOMERS,
    ERRORS,
    FEATURES,
    LANDING_FILES,
    PAYMENTS,
    PROJECTS,
    REQUESTS,
    SUBSCRIPTIONS,
    SUPPORT,
    USAGE,
    USERS,
    Table,
)
from tests.support import make_message, record

_STRING_VALUES = ["A", "A", "A", "a", "", "Yes", "é \"'\\\n😀", "A" + " " * 60, None]
_STORED_VALUES_BY_TYPE = {
    "string": [*_STRING_VALUES, "x" * 60],
    "int": [0, 1, 1, 2, 19, -1, 2**31 - 1, None],
    "bigint": [1, 1, 2, 3, 404, None],
    "boolean": [True, False, False, None],
    "decimal(10,2)": [0, 1, 2, 4, -1, 2.5, 99999999.99, -99999999.99, None],
    "decimal(3,1)": [1, 1.1, 1.2, 99.9, -99.9, None],
    "date": [
        *(date(2023, 1, 1) + timedelta(days) for days in (0, 1, 1, 90, 91, 92, 400)),
        None,
    ],
    # The third timestamp falls in a DST gap in the tests' session time zone.
    "timestamp_ntz": [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2023, 1, 31, 23, 30),
        datetime(2023, 3, 12, 2, 30),
        None,
    ],
}
_MESSAGE_VALUES_BY_TYPE = {
    "string": _STRING_VALUES * 20 + ["x" * 60, True, 5],
    "int": [0, 0, 1, 1, 2, None] * 10 + ["7", 2**31, 1.0],
    "double": [0, 1.005, 2.5, -4.9, 99.94, None] * 20
    + [99.95, 1e300, float("nan"), "x"],
}


def generate_edge_case_tables(rng: Random) -> dict[str, list[dict]]:
    pick = rng.choice
    customer_ids = [*range(-3, 60), 2**62, None]

    def make_rows(table: Table, count: int, **choices: list) -> list[dict]:
        return [
            {
                f.name: pick(choices.get(f.name, _STORED_VALUES_BY_TYPE[f.type]))
                for f in table.fields[1:]
            }
            for _ in range(count)
        ]

    def make_payload(customer_id: int | None) -> str:
        return record(
            customer_id,
            **{
                field: pick(_MESSAGE_VALUES_BY_TYPE[FIELD_TYPES[field]])
                for field in LEAF_FIELDS[1:]
            },
        )

    def make_skewed_keys(hot_key: int) -> dict[str, list]:
        return {CUSTOMER_KEY: [hot_key] * 40 + customer_ids}

    file_records = [make_payload(pick(customer_ids)) for _ in range(60)]
    invalid_record = record(1, gender="x" * 11)
    payloads = [
        *file_records[:40],
        *(make_payload(pick([1, 1, 2])) for _ in range(120)),
        *[invalid_record] * 30,
    ]
    payloads += [None, " ", "oops", "[]"] * 3
    # Minute 99,510 is 02:30 on the day the session time zone skips that hour for DST.
    minute_offsets = [0, 0, 0, 10, 10.5, 30, 99_510, -(10**8) - 0.01]
    file_contents = [
        *file_records[:20],
        f"[{','.join(file_records[20:40])}]",
        ",\r".join(file_records[40:]) + "\noops",
        "",
    ]
    file_contents += [invalid_record] * 70
    new_rows = [
        json.dumps(
            {
                "nombre": pick(_STRING_VALUES),
                "email": pick(_STRING_VALUES),
                "nombre_proyecto": pick(_STRING_VALUES),
            }
        )
        for _ in range(20)
    ]
    request_types = [
        "insert_user",
        "insert_project",
        "delete_user",
        "delete_customer",
        "other",
        None,
    ]
    return {
        "topic_messages": [
            make_message(
                message_id,
                pick(payloads),
                pick(minute_offsets),
                partition=pick([0, 0, 1]),
            )
            | {"topic_offset": pick(range(-130, 260))}
            for message_id in rng.sample(range(-900, 900), 600)
        ],
        "landing_files": [
            row | {"file_path": f"{index}.json", "content": file_contents[index]}
            for index, row in enumerate(make_rows(LANDING_FILES, len(file_contents)))
        ],
        "customers": make_rows(CUSTOMERS, 50)[:-1] + [{CUSTOMER_KEY: 2**62}],
        "subscriptions": make_rows(SUBSCRIPTIONS, 250, **make_skewed_keys(1)),
        "usage_data": make_rows(USAGE, 400, **make_skewed_keys(2)),
        "customer_support": make_rows(SUPPORT, 120, **make_skewed_keys(404)),
        "payments": make_rows(PAYMENTS, 120, **make_skewed_keys(None)),
        "additional_features": make_rows(FEATURES, 200, **make_skewed_keys(3)),
        "data_quality_errors": make_rows(ERRORS, 150, raw_data=payloads),
        "registry_users": make_rows(USERS, 3, email=["A", "B"]),
        "registry_projects": make_rows(PROJECTS, 60, usuario_id=[1, 1, 404, None]),
        "change_requests": make_rows(
            REQUESTS, 300, request_type=request_types, new_row=[*new_rows, None]
        ),
    }
