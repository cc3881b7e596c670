"""Input tables generated from edge-case values that are likely to break a query.

All data is synthetic, including the malformed cells and the page texts.
"""

from random import Random

from ledgerflow.queries.runs import BULK_ORDER_ID
from tests import builders
from tests.builders import ORDER_ID, UNLISTED_ORDER_ID

TIMES = [
    None,
    "2023-10-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-01-31 23:59:59.999999",
    "2024-03-10 02:30:00",
    "2024-04-01 00:00:00",
    "2024-11-03 01:30:00",
    "2024-12-31 12:00:00",
]
AMOUNTS = [
    None,
    0,
    -0.01,
    -750,
    0.01,
    12.34,
    100,
    100,
    100,
    250,
    900,
    900,
    5000,
    123456789.99,
]
CHANNELS = [
    None,
    "",
    "IMPS",
    "IMPS",
    "IMPS",
    "IMPS",
    "IMPS ",
    "imps",
    "UPI",
    "NEFT",
    "IFT",
]
TYPES = [None, "", "DEBIT", "DEBIT", "DEBIT", "debit", "CREDIT", "CREDIT", "HOLD"]

VALID_NUMBER_CELLS = [
    None,
    "",
    "0",
    "7",
    "+2.5",
    "-0.005",
    " 12.345\u00a0",
    "0.004999999999999999999",
]
NUMBER_CELLS = [
    *VALID_NUMBER_CELLS * 4,
    " ",
    "1e3",
    "1,000",
    ".5",
    "5.",
    "₹5",
    "१२",
    "1234567890123456",
]
TIME_CELLS = [
    None,
    "",
    "2024-02-29",
    "2024-03-10T02:30:00",
    "\u2003 2024-01-01 10:00:00\n",
] * 4
TIME_CELLS += [
    "2023-02-29",
    "0000-01-01",
    "2024-01-01 24:00:00",
    "2024-1-1",
    "05/01/2024",
]
USER_CELLS = [None, " ", "7", "7.00", "999999999999999999"] * 4 + [
    "7.5",
    "-7",
    "guest",
    "1" * 19,
]

FILES = ["Z.xlsx", "a.xlsx", "é.xlsx", "\uff5e.xlsx", "\U0001f4e6.xlsx"]
STATUSES = ["Pending"] * 6 + [
    "\tPENDING\u00a0",
    "Done",
    "done ",
    "Needs Review",
    "Pend",
    "",
    None,
]
PLATFORM_NAMES = ["ShopA"] * 9 + [
    " shopa\u3000",
    "CAFÉ",
    "ShopB",
    "ShopC",
    "Shop A",
    " ",
    None,
]
ORDER_IDS = [ORDER_ID] * 12 + [
    UNLISTED_ORDER_ID,
    BULK_ORDER_ID,
    ORDER_ID.lower(),
    ORDER_ID[:-1],
    "",
    None,
]
PRIOR_OUTCOMES = [None] * 6 + [
    "",
    "canceled",
    "Order CANCELLED",
    "NOT YET DELIVERED",
    "Ask support",
]
DELIVERY_DATES = [
    None,
    "2024-12-22",
    " 2024-12-21 09:00",
    "2025-01-01",
    "2025-01-02",
    "2024-13-01",
]
RETURN_WINDOWS = [None, "10 Days", "10\u00a0DAY", "0", "2 weeks", "10000 days"]
PAGE_TEXTS = [
    None,
    "",
    "Return initiated. Return ID: RT42 Refund: ₹2,499.75",
    "RETURN PLACED\nrefund\u00a0number:\nkx-41 Amount: 12.5 Amount: 99",
    "Pickup scheduled. Refund: 0.00",
    "Return placed. Your refund, if any, follows. Amount: 5",
    "Ended unsuccessfully. Refund: ,.50",
    "Return placed. Amount: 10000000000000000",
    "Return\u00a0placed. Refund #Q7 Amount: 7",
    "x" * 20_000 + " return request",
]


def tables() -> dict[str, list[dict]]:
    rng = Random(7)
    choice = rng.choice

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 30
        return rng.sample(rows, len(rows))

    def random_txn_id() -> str:
        return f"t{rng.randrange(500)}"

    def random_task_key() -> tuple[int, dict]:
        return rng.randrange(2, 90), {"source_file": choice(FILES)}

    def random_ledger_cells() -> list:
        cells = [
            choice(TIME_CELLS),
            choice(USER_CELLS),
            choice(NUMBER_CELLS),
            choice(CHANNELS),
            choice(TYPES),
        ]
        return [*cells, choice([random_txn_id()] * 9 + [""])]

    user_ids = [None, *range(-2, 150), *[1] * 60]
    transactions = [
        builders.make_transaction(
            random_txn_id(), *map(choice, (TIMES, user_ids, AMOUNTS, CHANNELS, TYPES))
        )
        for _ in range(700)
    ]
    transactions += [builders.make_transaction("only-null", TIMES[2], 900, None)]
    transactions += [
        builders.make_transaction("same", "2024-02-29", None, 7, "UPI", None)
    ]

    export_rows = [random_ledger_cells() for _ in range(200)]
    export_rows += [
        [],
        [None] * 6,
        [""] * 6,
        [" ", *[None] * 5],
        random_ledger_cells()[:5],
        [None] * 7,
    ]
    export_rows += [["2024-02-29", "", "7", "UPI", "", "same"]]

    values_by_column = {
        "amount": NUMBER_CELLS,
        "num_products": NUMBER_CELLS,
        "refund_amount": NUMBER_CELLS,
        "order_id": ORDER_IDS,
        "product_link": [None, "", "p/1", "p/2"],
        "delivery_date": DELIVERY_DATES,
        "return_window": RETURN_WINDOWS,
        "status": STATUSES,
        "platform": PLATFORM_NAMES,
        "refund_id": [None, "", "RF1"],
        "return_status": PRIOR_OUTCOMES,
        "log_text": [None, "", " call after six\n"],
        "n_cols": [16] * 8 + [10, 11, 12, 13, 14, 15, 18],
    }
    tasks = [
        builders.task(
            row,
            source_file=file,
            **{name: choice(values) for name, values in values_by_column.items()},
        )
        for file in FILES
        for row in range(2, 82)
    ]

    observations, desk_results = [], []
    for record_id in range(900):
        row, file = random_task_key()
        observation_fields = {"return_offered": choice([True] * 5 + [False, None])}
        observation_fields["error_text"] = choice([None, None, None, "", "timed out"])
        observations.append(
            builders.make_observation(
                record_id, row, choice(PAGE_TEXTS), **file, **observation_fields
            )
        )
    for record_id in range(400):
        row, file = random_task_key()
        result = (
            rng.random() < 0.3,
            choice(["", "Needs HUMAN review", "Failed"]),
            choice(AMOUNTS),
        )
        result_fields = {
            "return_id": choice([None, "DK1"]),
            "log_message": choice(["", f"note {record_id}"]),
        }
        desk_results.append(
            builders.make_desk_result(record_id, row, *result, **file, **result_fields)
        )

    header = {1: list("abcdef")}
    ledger_sheet = {
        **header,
        **{2 * row: random_ledger_cells() for row in range(1, 150)},
    }
    wide_ledger_sheet = {**ledger_sheet, 999: list("abcdefg")}
    task_sheet = builders.make_task_sheet(tasks[:80])
    return {
        "ledger_txns": shuffle_with_duplicates(transactions),
        "ledger_sheet_rows": [
            {"source_file": choice(FILES), "sheet_row": row, "cells": cells}
            for row, cells in enumerate(export_rows, start=2)
        ],
        "ledger_workbooks": builders.make_file_rows(
            {
                "shared.xlsx": builders.make_workbook(
                    {"Notes": header, "Table 1": ledger_sheet}
                ),
                "inline.xlsx": builders.make_workbook(
                    {"Table 1": ledger_sheet}, shared=False
                ),
                "header-only.xlsx": builders.make_workbook({"Table 1": header}),
                "no-sheet.xlsx": builders.make_workbook({"Table 2": ledger_sheet}),
                "wide.xlsx": builders.make_workbook({"Table 1": wide_ledger_sheet}),
                "cut.xlsx": builders.make_workbook({"Table 1": ledger_sheet})[:-40],
            }
        ),
        "task_workbooks": builders.make_file_rows(
            {
                "a.xlsx": builders.make_workbook(
                    {"Stale": ledger_sheet, "Now": task_sheet}, active=1
                ),
                "Z.xlsx": builders.make_workbook(
                    {"Now": builders.make_task_sheet(tasks[80:160], 11)}
                ),
                "narrow.xlsx": builders.make_workbook(
                    {"Now": builders.make_task_sheet(tasks[:9], 10)}
                ),
                "blank.xlsx": builders.make_workbook({"Now": {}}),
                "empty.xlsx": b"",
            }
        ),
        "return_tasks": tasks,
        "platforms": builders.PLATFORMS,
        "order_pages": [
            builders.make_order_page(1, f"ref{ORDER_ID}99 and {BULK_ORDER_ID}"),
            builders.make_order_page(1, f"ref{ORDER_ID}99 and {BULK_ORDER_ID}"),
            builders.make_order_page(
                2, f"{UNLISTED_ORDER_ID.lower()} {UNLISTED_ORDER_ID[:-1]}"
            ),
            builders.make_order_page(3, None),
        ],
        "observations": shuffle_with_duplicates(observations),
        "page_verdicts": [
            {"obs_id": obs_id, "confirmed": choice([True, False])}
            for obs_id in range(0, 1000, 3)
        ],
        "desk_results": shuffle_with_duplicates(desk_results),
    }
