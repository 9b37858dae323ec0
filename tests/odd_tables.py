"""Small tables covering the edge cases the library accepts. All values are synthetic, many deliberately malformed.

Values are sampled from small pools to produce duplicate keys, totals that tie or cancel out, and frequent nulls.
A third of the staged rows are versions of a single order line, to simulate key skew.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from itertools import product

from orderloom.schema import FEED_COLUMNS, LINE_KEY
from tests.builders import HEADER, make_feed_line

# Force small inputs to use the same query plans as large ones, in a time zone with daylight saving.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = ["", " ", "a", "A", "a ", "é", "e\u0301", "～", "\U0001f33f"]
PRODUCT_NAMES = [
    '12" desk',
    "tab\tdesk",
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    '"',
    "#1",
    "x" * 200,
    *TEXTS[:3],
]
# Midnight of 20 October 2013 did not exist in São Paulo (DST gap), and 2 January 2011 is in ISO week 52 of 2010.
DATES = [
    datetime(2011, 1, 2),
    datetime(2013, 10, 20),
    datetime(2013, 12, 31, 23, 59, 59, 999999),
    datetime(2014, 1, 1),
    datetime(2014, 7, 1),
    datetime(2014, 7, 1, 0, 0, 0, 1),
    datetime(2014, 12, 29),
]
AMOUNTS = [0.0, -0.0, 0.1, 0.2, -0.3, 10.0, -10.0, 1e-7, 12345678.25]

VALUES = {
    **dict.fromkeys(
        ["category", "subcategory", "city", "state", "region", "segment", "market2"],
        TEXTS[:4],
    ),
    **dict.fromkeys(["order_id", "customer_id", "product_id"], TEXTS),
    **dict.fromkeys(["sales", "sale_amt", "profit"], AMOUNTS),
    **dict.fromkeys(["order_date", "ship_date", "insert_date", "load_date"], DATES),
    "customer_name": ["Ann", "ann", ""],
    "product_name": PRODUCT_NAMES,
    "country": ["United States", "United States", "United States ", ""],
    "market": ["US", "US", "us", ""],
    "priority": ["Low", "Low", "High"],
    "ship_mode": ["Air", ""],
    "ship_cost": AMOUNTS[:3],
    "discount": [Decimal(0), Decimal("0.333333"), Decimal("-1.5")],
    "quantity": [1, -2, 2**31 - 1],
    "row_id": [-1, 1, 2, 2**40],
    "record_count": [1, 1, 2],
    "year": [2013, 2014],
    "weeknum": [1, 27, 52],
    "file_id": [1, 2, 3],
    "record_id": [7, 2**50],
}

INVALID_FIELDS = [
    *(
        {"sales": text}
        for text in ("1e5", "12,50", ".5", "5.", " 1", "NaN", '""', "9" * 400, "\u0661")
    ),
    {"quantity": "2147483648"},
    {"quantity": "2.0"},
    {"row_id": "9223372036854775808"},
    {"discount": "999.9999995"},
    {"order_date": "2013-02-29 00:00:00"},
    {"order_date": "2013-01-05"},
    {"ship_date": "2013-01-05 24:00:00"},
    {"ship_date": "2013-01-05 00:00:00.1234567"},
    {"city": 'a"b'},
    {"city": '"a"b'},
    {"city": '"open'},
    {"city": "a\tb"},
    {"city": "x" * 76, "state": " " + "y" * 100},
    {"category": "x" * 51, "weeknum": "first"},
    {"product_name": '"' + 'x""' * 20_000 + '"'},
]
VALID_FIELDS = [
    {"quantity": "+007", "sales": '"-3"', "discount": "0.1234565"},
    {"city": "\U0001f33f" * 75 + "   ", "row_id": "-9223372036854775808"},
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)

    def make_row(**overrides) -> dict:
        sampled = {
            name: None if rng.random() < 0.08 else rng.choice(pool)
            for name, pool in VALUES.items()
        }
        return sampled | overrides

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(50, 50 + 2 * count), count)

    hot_key = {name: VALUES[name][2] for name in LINE_KEY}
    product_chain = [
        make_row(
            product_id=f"link {step // 2:02}", product_name=f"link {(step + 1) // 2:02}"
        )
        for step in range(24)
    ]
    feed_rows = (
        [make_row() for _ in range(240)]
        + [make_row(**hot_key) for _ in range(140)]
        + product_chain
    )
    feed_rows += rng.sample(feed_rows, 20)
    ids = rng.sample(range(-(2**20), 2**40), len(feed_rows))
    staged_rows = [
        {name: row[name] for name in FEED_COLUMNS}
        | {"id": id, "file_id": 2 + id % 3, "insert_date": DATES[-1]}
        for id, row in zip(ids, feed_rows)
    ]

    order_keys = rng.sample(list(product(TEXTS[:4], TEXTS, DATES)), 70)
    orders = [
        make_row(
            der_order_id=key,
            order_id=order_id,
            customer_id=customer_id,
            order_date=order_date,
        )
        for key, (order_id, customer_id, order_date) in zip(sample_ids(70), order_keys)
    ]
    product_keys = rng.sample(list(product(TEXTS, PRODUCT_NAMES)), 25)
    products = [
        make_row(der_product_id=key, product_id=product_id, product_name=name)
        for key, (product_id, name) in enumerate(product_keys, start=45)
    ]
    # Add orphaned foreign keys just above the largest surrogate key, which a naive merge would assign to new rows.
    order_fks = [order["der_order_id"] for order in orders]
    order_fks += range(max(order_fks) + 1, max(order_fks) + 9)
    line_keys = rng.sample(list(product(order_fks, range(45, 74))), 700)
    order_lines = [
        make_row(
            id=id,
            der_order_id=order_fk,
            der_product_id=product_fk,
            discount=rng.choice([0.0, -0.0, 0.25, 1.5, None]),
        )
        for id, (order_fk, product_fk) in zip(sample_ids(700), line_keys)
    ]
    delete_requests = [
        (1, "a", None, None),
        (1, "a", None, None),
        (2, TEXTS[-1], order_fks[-1], None),
        (3, None, order_fks[0], 46),
        (4, None, None, None),
        (
            5,
            None,
            next(
                order["der_order_id"] for order in orders if order["customer_id"] == "a"
            ),
            73,
        ),
    ]

    def make_valid_lines(count: int) -> list[str]:
        return [make_feed_line(make_row()) for _ in range(count)]

    invalid_lines = [
        "",
        HEADER,
        *(make_feed_line(**fields) for fields in INVALID_FIELDS),
    ]
    files = {
        "b 100%+[1]:=.tsv": enumerate(
            [
                HEADER,
                *make_valid_lines(40),
                *(make_feed_line(**fields) for fields in VALID_FIELDS),
            ],
            1,
        ),
        "B.tsv": zip(
            range(1, 10**9, 70_001),
            [HEADER.upper().replace("YEAR", "Ship-Cost"), *make_valid_lines(40)],
        ),
        "bad.tsv": enumerate([HEADER, *invalid_lines, *make_valid_lines(10)], 1),
        "_headless.tsv": enumerate(make_valid_lines(5), 3),
        "header only.tsv": [(1, HEADER)],
        "known.tsv": enumerate([HEADER, "", *make_valid_lines(5)], 1),
        "narrow.tsv": enumerate(
            ['\t"É b-C"\tn', '\t""\t1', "\tx\t9223372036854775808", "x"], 1
        ),
        "unsplit header.tsv": enumerate(['a"b', *make_valid_lines(3)], 1),
    }
    feed_lines = [
        (name, *line)
        for name, numbered_lines in files.items()
        for line in numbered_lines
    ]
    return {
        "stg_orders": staged_rows,
        "feed_lines": rng.sample(feed_lines, len(feed_lines)),
        "load_files": [
            make_row(file_id=file_id, file_name=name)
            for file_id, name in (
                (1, "known.tsv"),
                (2, "known.tsv"),
                (-3, "b.TSV"),
                (0, None),
            )
        ],
        "dw_customers": [
            make_row(customer_id=customer_id) for customer_id in [*TEXTS[:-1], "idle"]
        ],
        "dw_orders": orders,
        "dw_products": products,
        "dw_order_lines": order_lines,
        "delete_requests": delete_requests,
    }
