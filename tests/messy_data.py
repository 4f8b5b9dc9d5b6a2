"""Synthetic marketplace test data with frequent data quality issues of every kind.

Includes duplicate and null keys, orphaned foreign keys, and skew toward one customer, product,
seller and order. Amounts and timestamps have low cardinality to produce ties and boundary cases.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tallyhouse import model

ORDER_COUNT = 420
LONG_ID = "x" * 41

_INVALID_IDS = [None, LONG_ID, "stray"]
_STATES = ["QA", "QA", " qa\n", "VE", "\u00a0ve", "KD", "QAX", " ", "NA", None]
_CITIES = [
    "Vila Ré",
    "\t VILA RÉ\u2003",
    'a,"b"',
    "line\r\nbreak",
    "\x1fport ",
    "",
    None,
]
_CATEGORIES = ["livros", " LIVROS\t", "jogos", "sons", "raro", " ", None]
_STATUSES = ["delivered"] * 12 + [" Delivered\n", "shipped", "CANCELED", " ", None]
_INVALID_TIMESTAMPS = [
    "2017-02-30 10:00:00",
    "2018-05-17",
    "soon",
    " 2017-03-01 10:00:00",
    "",
    None,
]
_AMOUNTS = [
    "10.00",
    "10.00",
    "19.99",
    "0.01",
    "0",
    "250.50",
    "33.33",
    "7.25",
    "-1.00",
    None,
]
_COMMENTS = [
    None,
    "",
    " ok ",
    "NA",
    'said "no",\r\nthen \\',
    "la " * 60,
    "la " * 60 + "!",
    "🙂",
]
_CELLS = {
    model.TEXT: [
        "a1",
        "a1",
        "QA",
        '"b,""2"""',
        '"x\r\ny"',
        "",
        "NA",
        '"None"',
        LONG_ID,
        "\\",
    ],
    model.INTEGER: [
        "5",
        "40.0",
        "01037",
        '"3"',
        "-2",
        "nan",
        "4.5",
        " 1",
        "2147483648",
        "7",
    ],
    model.DECIMAL: [
        "1.50",
        "3",
        "0.005",
        "-2.0",
        "",
        '"1,5"',
        "1e3",
        "1" + "0" * 15,
        "9.99",
        "8",
    ],
    model.TIMESTAMP: ["2018-10-01 10:00:00"] * 5
    + ["2018-02-30 00:00:00", "2018-10-01", "NULL"],
}


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(prefix: str, count: int, hot_key_rate: float = 0.0) -> str | None:
        if rng.random() < hot_key_rate:
            return f"{prefix}0"
        return (
            choice(_INVALID_IDS)
            if rng.random() < 0.04
            else f"{prefix}{rng.randrange(count)}"
        )

    def make_ids(prefix: str, count: int) -> list[str | None]:
        duplicates = [f"{prefix}{rng.randrange(count)}" for _ in range(40)]
        return [
            *(f"{prefix}{n}" for n in range(count)),
            None,
            None,
            LONG_ID,
            *duplicates,
        ]

    def to_raw_timestamp(timestamp: datetime) -> str | None:
        return choice(_INVALID_TIMESTAMPS) if rng.random() < 0.04 else str(timestamp)

    def random_timeline() -> list[datetime]:
        boundaries = [datetime(2017, 1, 1), datetime(2018, 5, 1), datetime(2018, 9, 1)]
        random_time = datetime(2016, 12, 1) + timedelta(hours=6 * rng.randrange(2650))
        purchased_at = choice(boundaries) if rng.random() < 0.04 else random_time
        estimated_at = purchased_at.replace(hour=0) + timedelta(
            days=choice([-1, 5, 10, 20])
        )
        delivered_at = purchased_at + timedelta(hours=6 * rng.randrange(-2, 70))
        return [
            purchased_at,
            purchased_at,
            purchased_at + timedelta(days=1),
            delivered_at,
            estimated_at,
        ]

    def make_table(table: model.Table, rows) -> list[dict]:
        return [dict(zip(table.columns, row, strict=True)) for row in rows]

    def random_location() -> list:
        return [choice([*range(1, 12), None, 2**40]), choice(_CITIES), choice(_STATES)]

    def make_csv_record(table: model.Table) -> dict:
        fields = [
            choice(_CELLS.get(dtype, _CELLS[model.INTEGER]))
            for dtype in table.types.values()
        ]
        invalid_rows = [
            table.columns,
            fields[1:],
            [*fields, ""],
            ['"open', *fields[1:]],
            [""],
        ]
        line = ",".join(choice(invalid_rows) if rng.random() < 0.2 else fields)
        return {"table_name": choice([table.name] * 9 + ["Sellers"]), "csv_text": line}

    timelines = {
        order_id: random_timeline()
        for order_id in make_ids("o", ORDER_COUNT) + _INVALID_IDS
    }

    def make_review() -> list:
        order_id = random_id("o", ORDER_COUNT, 0.02)
        sent_at = timelines[order_id][3]
        answered_at = sent_at + timedelta(
            hours=choice([-1, 0, 30, 14 * 24, 14 * 24 + 1])
        )
        score = choice([1, 2, 3, 4, 5, 5, 5, 0, 6, None])
        comments = [choice(_COMMENTS), choice(_COMMENTS)]
        return [
            random_id("r", 400),
            order_id,
            score,
            *comments,
            to_raw_timestamp(sent_at),
            to_raw_timestamp(answered_at),
        ]

    def make_update(update_id: int) -> dict:
        order_id = random_id("o", ORDER_COUNT + 60, 0.3) or "o1"
        changed_at = datetime(2018, 9, 1) + timedelta(hours=12 * rng.randrange(20))
        received_at = changed_at + timedelta(hours=choice([0, 1, 24, 25, 700]))
        timestamps = timelines.get(order_id) if rng.random() < 0.8 else None
        timestamps = [
            None if rng.random() < 0.1 else ts for ts in timestamps or random_timeline()
        ]
        order = [
            order_id,
            random_id("c", ORDER_COUNT + 60),
            choice(_STATUSES[8:]),
            *timestamps,
        ]
        return dict(
            zip(
                model.UPDATES_SCHEMA.names, [update_id, changed_at, received_at, *order]
            )
        )

    reviews = make_table(model.REVIEWS, (make_review() for _ in range(450)))
    updates = [make_update(update_id) for update_id in range(260)]
    coordinates = [
        -20.5,
        -20.25,
        -3.0,
        0.0,
        12.125,
        -45.0,
        95.0,
        200.0,
        float("nan"),
        None,
    ]
    return {
        "raw_customers": make_table(
            model.CUSTOMERS,
            (
                [c, random_id("u", 330, 0.15), *random_location()]
                for c in make_ids("c", ORDER_COUNT)
            ),
        ),
        "raw_sellers": make_table(
            model.SELLERS, ([s, *random_location()] for s in make_ids("s", 45))
        ),
        "raw_products": make_table(
            model.PRODUCTS,
            (
                [p, choice(_CATEGORIES), 40, None, 1, choice(_AMOUNTS), 1, 2, None]
                for p in make_ids("p", 30)
            ),
        ),
        "raw_category_translation": make_table(
            model.TRANSLATION,
            [
                [" Livros", "books"],
                ["livros", "ignored"],
                ["jogos", " games"],
                ["sons", " games"],
                ["raro", None],
                [None, "nameless"],
            ],
        ),
        "raw_geolocation": make_table(
            model.GEOLOCATION,
            (
                [
                    choice([1, 1, 1, *range(2, 10), None]),
                    choice(coordinates),
                    choice(coordinates),
                    *random_location()[1:],
                ]
                for _ in range(250)
            ),
        ),
        "raw_orders": make_table(
            model.ORDERS,
            (
                [
                    o,
                    random_id("c", ORDER_COUNT, 0.05),
                    choice(_STATUSES),
                    *map(to_raw_timestamp, timelines[o]),
                ]
                for o in make_ids("o", ORDER_COUNT)
            ),
        ),
        "raw_order_items": make_table(
            model.ITEMS,
            (
                [
                    random_id("o", ORDER_COUNT, 0.1),
                    choice([1, 1, 2, 3, None, rng.randrange(50)]),
                    random_id("p", 33, 0.3),
                    random_id("s", 48, 0.3),
                    to_raw_timestamp(datetime(2018, 1, 1)),
                    choice(_AMOUNTS),
                    choice(_AMOUNTS),
                ]
                for _ in range(1500)
            ),
        ),
        "raw_order_payments": make_table(
            model.PAYMENTS,
            (
                [
                    random_id("o", ORDER_COUNT),
                    choice([1, 1, 2, None]),
                    choice(["card ", None]),
                    1,
                    amount,
                ]
                for amount in _AMOUNTS * 50
            ),
        ),
        "raw_order_reviews": reviews
        + reviews[:30]
        + [{**row, "review_comment_title": choice([None, ""])} for row in reviews[:60]],
        "order_updates": updates + updates[::9],
        "csv_records": [
            make_csv_record(table)
            for table in (model.REVIEWS, model.ITEMS, model.PRODUCTS, model.SELLERS)
            for _ in range(120)
        ],
    }
