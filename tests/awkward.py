"""Generate a small, fully synthetic export covering the edge cases that the schema allows.

Nulls, duplicates and orphaned foreign keys appear throughout. Prices and times come from short
lists, so ties and boundary values are common. The data is skewed: one customer, product and session
each account for a third of their table, and three overlapping orders are too large to expand into
item pairs.
"""

import random
from datetime import datetime, timedelta

USERS = 260
PRODUCTS = 320
UNITS = 1500
ORDERS = 900
SESSIONS = 400

BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2018-11-30 23:59:59",
        "2018-12-31 12:00:00",
        "2019-01-01 00:00:00",
        "2024-02-29 23:30:00",
        "2025-08-31 23:59:59",
        "2025-09-01 00:00:00",
        "2025-09-17 23:59:59",
        "2025-09-18 00:00:00",
        "2026-03-29 23:59:59",
        "2026-03-30 00:00:00",
        "2026-06-19 23:59:59",
        "2026-06-20 00:00:00",
        "2026-06-22 00:00:00",
        "2026-06-30 23:59:59.5",
        "2026-07-01 00:00:00",
        "2026-08-31 23:59:59.999999",
        "2026-09-01 00:00:00",
        "2026-09-13 23:59:59",
        "2026-09-14 00:00:00",
        "2026-09-17 23:59:59",
        "2026-09-17 23:59:59.000001",
        "2026-09-20 08:00:00",
    )
]
HOUR_OFFSETS = [
    -400,
    -168,
    -30,
    -24,
    -1.5,
    -1,
    -0.5,
    0,
    0.99,
    1,
    23.99,
    24,
    50,
    50,
    70,
    96,
    200,
]
EVENT_GAP_SECONDS = [-40, 0, 0.4, 5, 60, 1799, 1800, 1800.000001, 1801, 28800, 90000]
PRICES = [
    "-5",
    "0",
    "0.50",
    "1",
    "10",
    "10",
    "24.99",
    "25",
    "50",
    "99.99",
    "100",
    "250",
    "999.50",
]
STATUSES = ["Complete"] * 5 + ["Cancelled", "Returned"] * 2 + ["Shipped", "cancelled"]
COUNTRIES = (
    ["China"] * 7 + ["United States"] * 6 + ["Brasil", "Brazil", " Brasil\t"] * 2
)
COUNTRIES += ["España", "Espan\N{COMBINING TILDE}a", "\N{EM SPACE}Japan", "china", ""]
CATEGORIES = [
    "Denim",
    "denim",
    "\N{NO-BREAK SPACE}Denim ",
    "Piqué",
    "Robes, Wraps",
    "Zips",
    " ",
]
TRAFFIC_SOURCES = [
    "Search",
    "Adwords",
    "Organic",
    "Facebook",
    "Email",
    "Display",
    "YouTube",
    "email",
    "",
]
EVENT_TYPES = ["home", "department", "cancel", "Purchase"] + [
    "product",
    "cart",
    "purchase",
] * 2
URI_TEMPLATES = ["/product/{}"] * 4 + ["/product/{}?a=?"]
URI_TEMPLATES += ["/product/0{}", "/product/{}\n", "/Product/{}"]
DISTRIBUTION_CENTERS = [
    "Aston OH",
    "Old Mill  NC",
    "Depot",
    " NV",
    "Trailing ",
    "",
    None,
    "Two\nLines\tTX",
]


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        if rng.random() < 0.25:
            return choice(BOUNDARY_TIMESTAMPS)
        return datetime(2026, 9, 18) - timedelta(hours=int(68_000 * rng.random() ** 2))

    def add_random_offset(start):
        return start + timedelta(hours=choice(HOUR_OFFSETS))

    def random_skewed_key(count):
        return 1 if rng.random() < 1 / 3 else rng.randint(1, count + 5)

    def add_nulls_and_duplicates(rows):
        """Null out random non-key values, then duplicate some rows and repeat one many times."""
        for row in rows:
            row.update(
                {column: None for column in list(row)[1:] if rng.random() < 0.04}
            )
        rows = rows + rng.choices(rows, k=len(rows) // 10) + [choice(rows)] * 30
        rng.shuffle(rows)
        return rows

    def make_order_item(order_id, user_id, ordered_at, product_id, status):
        shipped_at = add_random_offset(ordered_at)
        delivered_at = add_random_offset(shipped_at)
        return {
            "order_id": order_id,
            "user_id": user_id if rng.random() < 0.95 else random_skewed_key(USERS),
            "product_id": product_id,
            "inventory_item_id": random_skewed_key(UNITS),
            "status": status,
            "created_at": (
                ordered_at if rng.random() < 0.8 else add_random_offset(ordered_at)
            ),
            "shipped_at": shipped_at,
            "delivered_at": delivered_at,
            "returned_at": (
                add_random_offset(delivered_at) if rng.random() < 0.3 else None
            ),
            "sale_price": choice(PRICES),
        }

    users = [
        {
            "id": key,
            "email": f"made-up-{key}@example.invalid",
            "age": choice([-1, 18, 35, 70, 400]),
            "gender": choice(["F", "M", " F", "f", ""]),
            "city": choice(["Aston", "Line\nBreak"]),
            "country": choice(COUNTRIES),
            "latitude": 95 * rng.random(),
            "longitude": float("nan") if key % 40 == 0 else key * 1.37 - 178,
            "traffic_source": choice(TRAFFIC_SOURCES),
            "created_at": random_timestamp(),
        }
        for key in range(1, USERS + 1)
    ]
    products = [
        {
            "id": key,
            "cost": choice(PRICES),
            "category": choice(CATEGORIES),
            "name": choice(['The "Best", Ever', " Plain ", ""]),
            "brand": choice([f"Brand {key % 60}", "Brand's Own", "\t"]),
            "retail_price": choice(PRICES),
            "department": choice(["Men", "Women"]),
            "distribution_center_id": rng.randint(1, len(DISTRIBUTION_CENTERS) + 1),
        }
        for key in range(1, PRODUCTS + 1)
    ]
    inventory_items = [
        {
            "id": key,
            "product_id": random_skewed_key(PRODUCTS),
            "created_at": random_timestamp(),
            "sold_at": choice([None, random_timestamp()]),
            "cost": choice(PRICES),
            "product_category": choice(CATEGORIES),
            "product_distribution_center_id": rng.randint(
                1, len(DISTRIBUTION_CENTERS) + 1
            ),
        }
        for key in range(1, UNITS + 1)
    ]

    centers = [
        {
            "id": key,
            "name": name,
            "latitude": 9.5 * key if name else None,
            "longitude": -21.0 * key,
        }
        for key, name in enumerate(DISTRIBUTION_CENTERS, 1)
    ]

    order_headers, order_items = [], []
    for order_id in rng.sample(range(-50, ORDERS), ORDERS):
        user_id, ordered_at, status = (
            random_skewed_key(USERS),
            random_timestamp(),
            choice(STATUSES),
        )
        item_count = choice([0, 1, 1, 2, 2, 3, 5])
        base_product_id = rng.randint(1, PRODUCTS // 2)
        for _ in range(choice([0, 1, 1, 1, 2])):
            header = {
                "order_id": order_id,
                "user_id": user_id,
                "status": choice([status, "Shipped"]),
            }
            order_headers.append(
                {
                    **header,
                    "created_at": ordered_at,
                    "num_of_item": choice([item_count, item_count, 1]),
                }
            )
        for _ in range(item_count):
            product_id = choice(
                [1, base_product_id, base_product_id + 1, base_product_id + 2]
            )
            item_status = choice([status, choice(STATUSES)])
            order_items.append(
                make_order_item(order_id, user_id, ordered_at, product_id, item_status)
            )
    order_items = add_nulls_and_duplicates(
        [{"id": key - 20, **row} for key, row in enumerate(order_items)]
    )
    for order_id in range(ORDERS, ORDERS + 3):
        for product_id in rng.sample(range(1, PRODUCTS + 1), 265):
            bulk_item = make_order_item(
                order_id, 1, datetime(2025, 3, 30), product_id, "Complete"
            )
            order_items.append({"id": order_id * 1000 + product_id, **bulk_item})

    events = []
    for session in range(SESSIONS):
        user_id = choice([None, random_skewed_key(USERS), random_skewed_key(USERS)])
        session_id = f"s{session}" if session else ""
        event_ts = random_timestamp()
        source = choice(TRAFFIC_SOURCES)
        for _ in range(rng.randint(1, 12)):
            event_ts += timedelta(seconds=choice(EVENT_GAP_SECONDS))
            events.append(
                {
                    "user_id": user_id,
                    "sequence_number": choice([*range(-1, 9), 2**32, 2**63 - 1]),
                    "session_id": choice(["crawler", session_id, session_id]),
                    "created_at": event_ts,
                    "ip_address": "192.0.2.1",
                    "city": choice(["Aston", "Mill"]),
                    "browser": choice(["Lynx", "lynx", ""]),
                    "traffic_source": choice([source, source, choice(TRAFFIC_SOURCES)]),
                    "event_type": choice(EVENT_TYPES),
                }
            )

    tables = {
        "shop_users": add_nulls_and_duplicates(users),
        "order_headers": add_nulls_and_duplicates(order_headers),
        "order_items": order_items,
        "products": add_nulls_and_duplicates(products),
        "inventory_items": add_nulls_and_duplicates(inventory_items),
        "distribution_centers": centers,
        "web_events": add_nulls_and_duplicates(
            [{"id": key - 200, **row} for key, row in enumerate(events)]
        ),
    }
    uris = [choice(URI_TEMPLATES).format(random_skewed_key(PRODUCTS)) for _ in events]
    for event in tables["web_events"]:
        event["uri"] = uris[event["id"]] if event["id"] % 25 else None
    charges = [
        {
            "id": key,
            "charged_at": random_timestamp(),
            "traffic_source": choice(TRAFFIC_SOURCES),
            "amount": choice(PRICES),
        }
        for key in range(400)
    ]
    return tables | {"marketing_spend": add_nulls_and_duplicates(charges)}
