"""Generate a small synthetic marketplace dataset made up mostly of dirty data and edge cases.

IDs are drawn from small ranges, so duplicates and conflicting records are common. One buyer places a third
of the orders. Timestamps fall on, or within a microsecond of, the time boundaries that the jobs use.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from martlet.config import DEFAULT_CONFIG

DELIVERED = DEFAULT_CONFIG.delivered
CANCELED = DEFAULT_CONFIG.canceled
TRANSFER = DEFAULT_CONFIG.money_transfer
PROMO = DEFAULT_CONFIG.promo_code

_REGIONS = ["Ёлкино", "O'Hara \\ East", "South", ""] * 4 + [
    "south ",
    "Е\u0308лкино",
    "South\u00a0",
    None,
    None,
]
_STATUSES = (
    [DELIVERED] * 12
    + [CANCELED] * 5
    + ["Отправлено", f"{DELIVERED} ", CANCELED.upper(), None]
)
_PAYMENT_TYPES = [TRANSFER, PROMO, "карта", "карта", f" {PROMO}", "", None]
_SCORES = [1, 2, 3, 4, 5, 5, 4, 10, 35, 45, 50, 0, -1, 6, 9, 100, None]
_BOUNDARY_IDS = [-(2**63), -5, 0, 2**63 - 1]

# Year and quarter starts, a leap day, and local times skipped or repeated by DST transitions in New York.
_BOUNDARY_TIMESTAMPS = [
    *(datetime(year, month, 1) for year in (2023, 2024) for month in (1, 4, 7, 10)),
    datetime(2025, 1, 1),
    datetime(2024, 2, 29),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
]
_ORDER_GAPS = [
    timedelta(minutes=n)
    for n in (0, 10, 30, 30, 24 * 60, 168 * 60, 180 * 24 * 60, 365 * 24 * 60)
]
_DELAYS = [timedelta(hours=n) for n in (-3, -1, 0, 1, 5, 24, 30, 168, 14 * 24, 2400)]

# Synthetic CSV lines, deliberately corrupted for the tests.
_EXPORT_LINES = [
    "order_id,buyer_id,order_status,order_purchase_ts",
    "",
    " ",
    "1,2,new,2023-03-12 02:30:00",
    '"-3","","a ""b"", c","2024-02-29 23:59:59"',
    "007,,,",
    ",1,new,",
    "1,2,new",
    "1,2,new,,",
    '1,2,ne"w,',
    '1,2,"new"x,',
    '1,2,"new,',
    "1;2;new;",
    "9223372036854775807,-9223372036854775808,edge,",
    "9223372036854775808,1,new,",
    "+1,2,new,",
    "1, 2,new,",
    "1,2.0,new,bad",
    "1,２,new,",
    "1,2,new,2023-02-29 00:00:00",
    "1,2,new,2023-01-01 24:00:00",
    "1,2,new,2023-1-1 00:00:00",
    "1,2,new,2023-01-01T00:00:00",
    "1,2,new,2023-01-01 00:00:00\n",
]


class _RandomValueGenerator(random.Random):
    def maybe(self, value, null_rate=0.04):
        return None if self.random() < null_rate else value

    def key(self, max_id):
        return (
            self.choice(_BOUNDARY_IDS)
            if self.random() < 0.03
            else self.randint(1, max_id)
        )

    def near(self, timestamp):
        return timestamp + timedelta(microseconds=self.choice([-1, 0, 0, 1]))

    def moment(self):
        if self.random() < 0.2:
            return self.near(self.choice(_BOUNDARY_TIMESTAMPS))
        return datetime(2021, 11, 1) + timedelta(seconds=self.uniform(0, 1200 * 86_400))

    def amount(self):
        return (
            Decimal(
                self.choice(
                    [
                        0,
                        1,
                        -250,
                        201,
                        10**13 + 1,
                        *(self.randint(1, 900_000) for _ in range(40)),
                    ]
                )
            )
            / 100
        )


def generate_messy_tables(seed, order_count=600):
    """Generate rows for every source table, keyed by table role."""
    rng = _RandomValueGenerator(seed)
    max_buyer_id = order_count // 5
    max_order_id = order_count
    users = [
        (
            rng.maybe(rng.key(max_buyer_id)),
            rng.maybe(rng.key(max_buyer_id)),
            rng.choice(_REGIONS),
        )
        for _ in range(order_count // 4)
    ]
    users += [(1, 1, "South")] * 9 + rng.sample(users, len(users) // 10)

    orders, buyer_id, purchase_ts = [], 1, rng.moment()
    for _ in range(order_count):
        if rng.random() < 0.4:
            purchase_ts = rng.near(purchase_ts + rng.choice(_ORDER_GAPS))
        else:
            buyer_id = 1 if rng.random() < 0.33 else rng.key(max_buyer_id)
            purchase_ts = rng.moment()
        order_id = 1 if rng.random() < 0.05 else rng.key(max_order_id)
        load_ts = rng.near(purchase_ts + rng.choice(_DELAYS))
        orders.append(
            (
                rng.maybe(order_id),
                rng.maybe(buyer_id),
                rng.choice(_STATUSES),
                rng.maybe(purchase_ts),
                load_ts,
            )
        )
    orders += [
        (*row[:4], rng.choice([row[4], rng.moment()]))
        for row in rng.choices(orders, k=order_count // 8)
    ]

    def generate_events(count):
        for order_id, _, _, order_ts, _ in rng.choices(orders, k=count):
            event_ts = rng.near((order_ts or rng.moment()) + rng.choice(_DELAYS))
            yield (
                rng.key(2 * max_order_id) if rng.random() < 0.1 else order_id
            ), rng.maybe(event_ts)

    def make_payment(order_id, payment_ts):
        sequence_number = rng.choice([1, 1, 1, 2, 3, 0, None])
        installments = rng.choice([1, 1, 1, 6, 0, None])
        return (
            order_id,
            sequence_number,
            rng.choice(_PAYMENT_TYPES),
            installments,
            payment_ts,
        )

    def make_update(update_id):
        state = (
            rng.maybe(rng.key(max_buyer_id)),
            rng.choice(_STATUSES),
            rng.maybe(rng.moment()),
        )
        return (
            update_id,
            rng.key(max_order_id // 4),
            *state,
            rng.random() < 0.25,
            datetime(2025, 1, rng.randint(2, 4)),
        )

    updates = [
        make_update(update_id)
        for update_id in rng.sample(range(order_count), order_count // 3)
    ]
    return {
        "users": users,
        "orders": orders,
        "items": [
            (order_id, rng.maybe(rng.amount()), rng.maybe(rng.amount()))
            for order_id, _ in generate_events(2 * order_count)
        ],
        "payments": [make_payment(*event) for event in generate_events(order_count)],
        "reviews": [
            (
                order_id,
                rng.choice(_SCORES),
                review_ts,
                rng.choice([None, "", 'ok\n"🙂"']),
            )
            for order_id, review_ts in generate_events(order_count)
        ],
        "updates": updates + rng.choices(updates, k=order_count // 20),
        "export_lines": [
            (i, f"file_{i % 2}.csv", line) for i, line in enumerate(_EXPORT_LINES * 2)
        ],
    }
