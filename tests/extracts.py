"""Helpers for building test extracts. All names, addresses and malformed strings are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.sources.extract import ADDRESSES, CUSTOMERS, ITEMS, ORDER_DETAILS, ORDERS

SCHEMAS = {
    "raw_customers": CUSTOMERS.schema,
    "raw_addresses": ADDRESSES.schema,
    "raw_items": ITEMS.schema,
    "raw_orders": ORDERS.schema,
    "raw_order_details": ORDER_DETAILS.schema,
    "raw_zips": "zip string, city string, state_name string, county_name string, population string",
    "customer_updates": f"{CUSTOMERS.schema}, channel string, load_no int",
    "address_updates": ADDRESSES.load_schema,
    "item_updates": ITEMS.load_schema,
    "order_updates": ORDERS.load_schema,
    "supplier_offers": "ItemId bigint, supplierId bigint, leadTimeDays int",
    "stock_levels": "warehouseId bigint, ItemId bigint, onHand int, onOrder int",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
_DELIVERY_NOTE = " please leave the parcel behind the green shed" * 3
_ADDRESS_LINES = [
    "12 oak  STREET",
    "12 Oak Street.",
    "12 oak stret",
    "12 oka street",
    "12 oak streeet x",
    "No. 007, elm ave.",
    "7 elm ave",
    "221B north-west lane",
    "canal street 9",
    "5\tmill\nroad ",
    f"3 fir way{_DELIVERY_NOTE}",
    f"3 fur way{_DELIVERY_NOTE}",
]
_INVALID_ADDRESS_LINES = [
    "old mill road",
    "8 O'Hara St",
    "99999999999999999999 Oak St",
    "１２ oak",
    "4 rue été",
    "",
    None,
]
_PLACES = [
    (" BOSTON ", "massachusetts"),
    ("Boston", "Massachusetts"),
    ("Bostn", "Massachusetts"),
    ("st. paul", "MINNESOTA"),
    ("Saint Paul", "Minnesota"),
    ("den4ver", "Colorado#"),
    ("Denver", "CO"),
    ("San José", "California"),
    ("", "Colorado"),
    ("Salem", None),
    ("Salem", "??"),
    (None, "Colorado"),
]
_ZIPS = [
    ("02109", "Boston", "Massachusetts", 'Suffolk, "old"', "900"),
    ("02108", "BOSTON ", "Massachusetts", "two\nlines", "1200"),
    ("02108", "Boston", "Massachusetts", "back\\slash\\", "n/a"),
    ("55101", "Saint Paul", "Minnesota", " carriage\r\nreturn ", "12\n"),
    ("80202", "Denver", "Colorado", "", "1234567890"),
    ("80203", "Denver", "Colorado", '"', "40"),
    ("", "San Jos", "California", "#hash", "77"),
    ("95110", "San Jose", "California", "Cañón", None),
    ("97301", "Salem", None, None, "5"),
    ("80001", "12", "Colorado", "lone\rreturn", "3"),
    ("zip", "city", "state_name", "county_name", "population"),
    (None, None, None, None, None),
]


def write_extract(folder: Path, **tables: list[tuple]) -> str:
    """Write an extract to `folder`. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    """Write or overwrite one table of an extract."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with nulls, duplicates, hot and boundary keys, rejected loads and gaps in load numbers."""
    rng = random.Random(seed)

    def generate_key(max_id: int, hot_key_fraction: float = 0.0) -> int | None:
        draw = rng.random()
        if draw < 0.08:
            return rng.choice([None, None, *_EXTREME_IDS])
        return 1 if draw < 0.08 + hot_key_fraction else rng.randint(1, max_id)

    def generate_date() -> date | None:
        return rng.choice(
            [None, date(2019, 12, 31), date(2020, 1, 1), date(2024, 2, 29)]
        )

    def generate_customer() -> tuple:
        customer_kinds = [
            "individual",
            "farm",
            "farm",
            "affiliate",
            "Affiliate Reseller",
            "non-affiliate",
            " ",
            None,
        ]
        return (
            rng.choice(customer_kinds),
            rng.choice(["VIP", "vip", "VIP ", "regular", "", None]),
            generate_date(),
        )

    def generate_address() -> tuple:
        address_line = rng.choice(
            _ADDRESS_LINES if rng.random() < 0.8 else _INVALID_ADDRESS_LINES
        )
        city_state = rng.choice(_PLACES if rng.random() < 0.7 else _PLACES[:2])
        return (
            address_line,
            *city_state,
            rng.choice([" usa", "united\t states", "", None]),
            generate_date(),
        )

    def generate_item() -> tuple:
        edge_case_prices = [
            None,
            0.0,
            -2.5,
            1.005,
            99999999.995,
            999999999.0,
            float("nan"),
            float("inf"),
            45000.0,
        ]
        price = (
            rng.choice(edge_case_prices)
            if rng.random() < 0.3
            else round(rng.uniform(1, 900), 3)
        )
        return (
            rng.choice(["Aster", "aster", "Élan", "  ", None]),
            rng.choice(["A-1", "", None]),
            price,
        )

    def generate_order() -> tuple:
        created_at = datetime(2021, 6, 1) + timedelta(
            minutes=rng.randrange(1300 * 1440), microseconds=rng.randrange(3)
        )
        # DST edge cases in New York: the first timestamp is nonexistent and the second is ambiguous.
        created_at = rng.choice(
            [created_at] * 18
            + [datetime(2024, 3, 10, 2, 30), datetime(2023, 11, 5, 1, 30)]
        )
        dispatched_at = created_at + timedelta(
            minutes=rng.choice([0, 40, 900, 3000, 3000, 5000, -1])
        )
        delivered_at = dispatched_at + timedelta(
            minutes=rng.choice([0, 2, 2000, 6000, 6000, 20000, -60])
        )
        timestamps = [
            None if rng.random() < 0.04 else ts
            for ts in (created_at, dispatched_at, delivered_at)
        ]
        return (
            generate_key(45, hot_key_fraction=0.33),
            generate_key(130, hot_key_fraction=0.33),
            *timestamps,
        )

    def generate_initial_load(row_factory, count: int) -> list[tuple]:
        rows = [
            (generate_key(count) if rng.random() < 0.15 else row_id, *row_factory())
            for row_id in range(1, count + 1)
        ]
        return rows + rng.sample(rows, count // 10)

    def generate_incremental_loads(
        row_factory, count: int, rejected_load: int, extra: tuple = ()
    ) -> list[tuple]:
        rows = []
        for load_no in (1, 2, 5):
            ids = [
                *rng.sample(range(1, count + 10), count // 4),
                None,
                None,
                *[10_000 + load_no] * 2,
            ]
            if load_no == rejected_load:
                ids += [*ids[:5], 20_000]
            elif load_no == 5:
                ids += [20_000, 20_000]
            rows += [(row_id, *row_factory(), *extra, load_no) for row_id in ids]
        return rows

    quantities = [1, 1, 2, 3, 5, 40, 0, -1, None]
    lines = [
        (
            generate_key(420, hot_key_fraction=0.1),
            generate_key(12, hot_key_fraction=0.2),
            rng.choice(quantities),
        )
        for _ in range(2000)
    ]
    lines += [
        (generate_key(420), generate_key(95), rng.choice(quantities))
        for _ in range(300)
    ] + [(2, 3, 2**31 - 1)] * 2
    return {
        "raw_customers": generate_initial_load(generate_customer, 40),
        "raw_addresses": generate_initial_load(generate_address, 120),
        "raw_items": generate_initial_load(generate_item, 90),
        "raw_orders": generate_initial_load(generate_order, 400),
        "raw_order_details": lines,
        "raw_zips": _ZIPS + _ZIPS[:1],
        "customer_updates": generate_incremental_loads(
            generate_customer, 40, rejected_load=5, extra=("web",)
        ),
        "address_updates": generate_incremental_loads(
            generate_address, 120, rejected_load=1
        ),
        "item_updates": [
            row
            for row in generate_incremental_loads(generate_item, 90, rejected_load=0)
            if row[-1] != 2
        ],
        "order_updates": generate_incremental_loads(
            generate_order, 400, rejected_load=2
        ),
        "supplier_offers": [
            (
                generate_key(30),
                generate_key(3),
                rng.choice([None, -1, 0, 7, 7, 60, 2**31 - 1]),
            )
            for _ in range(70)
        ],
        "stock_levels": [
            (
                generate_key(2),
                generate_key(25),
                rng.choice([None, -3, 0, 9, 80]),
                rng.choice([None, 4]),
            )
            for _ in range(60)
        ],
    }
