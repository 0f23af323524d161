"""Raw table builders for tests. All names, phone numbers and malformed payloads are synthetic."""

import json
from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.sources.schemas import SCHEMAS_BY_TABLE

BASE_TIME = datetime(2022, 12, 1, 12)


def write_landing(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all ten raw tables as Parquet. Omitted tables are empty and omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS_BY_TABLE:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS_BY_TABLE[table_name]))
    parquet.write_table(pa.Table.from_pylist(rows, schema), path)


def minutes_after_base(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def version(
    change_id: int, key: str, update_ts: datetime | None = BASE_TIME, **fields
) -> dict:
    return {"change_id": change_id, "_id": key, "update_ts": update_ts, **fields}


def make_menu_item(key: str | None, price: str | None, name: str = "Dish") -> dict:
    return {"_id": key, "name": name, "price": price and Decimal(price)}


def order(change_id, key, status, date, restaurant="r1", user="u1", **fields) -> dict:
    parent_refs = {"restaurant": {"id": restaurant}, "user": {"id": user}}
    return version(
        change_id, key, final_status=status, date=date, **parent_refs, **fields
    )


def make_payment_item(
    product_id: str, price: float, quantity: int = 1, **bonuses: float
) -> dict:
    return {"product_id": product_id, "price": price, "quantity": quantity, **bonuses}


def event(event_id, value, event_ts=BASE_TIME, event_type="bonus_transaction") -> dict:
    return {
        "id": event_id,
        "event_ts": event_ts,
        "event_type": event_type,
        "event_value": value,
    }


def make_payment_event(
    event_id: int, order_key: str, *items: dict, account: int = 1, **columns
) -> dict:
    payload = {"user_id": account, "order_id": order_key, "product_payments": items}
    return event(event_id, json.dumps(payload), **columns)


def delivery(
    key, order_key, courier_id="c1", rate=5, bill=100, tip=0, **fields
) -> dict:
    numeric_fields = {"rate": rate, "sum": bill, "tip_sum": tip}
    return {
        "delivery_id": key,
        "order_id": order_key,
        "courier_id": courier_id,
        **numeric_fields,
        **fields,
    }


def make_api_page(
    page_id: int, body, sweep_id: int | None = None, offset: int = 0, **columns
) -> dict:
    """Build an API response row for any feed, defaulting to HTTP 200 and its own sweep ID."""
    return {
        "page_id": page_id,
        "sweep_id": page_id if sweep_id is None else sweep_id,
        "restaurant_id": "r1",
        "window_from": datetime(2022, 1, 1),
        "window_to": datetime(2025, 1, 1),
        "page_offset": offset,
        "fetched_at": minutes_after_base(page_id),
        "http_status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_small_dataset() -> dict[str, list[dict]]:
    """Build a nine-order dataset, small enough to verify by hand, with one order per reject reason."""
    morning = "2022-10-01 10:00:00"
    couriers = [
        {"_id": "c1", "name": "Kim"},
        {"_id": "c2", "name": "Lee"},
        {"_id": "c3"},
    ]
    deliveries = [
        delivery("d1", "o1", "c1", rate=5, bill=450, tip=20),
        delivery("d2", "o2", "c1", rate=4, bill=100),
        delivery("d3", "o3", "c2", rate=3, bill=250),
        delivery("d4", "o4", "c1", rate=5, bill=2999.94, tip=100.10),
    ]
    return {
        "user_docs": [
            version(1, "u1", name="Анна", login="anna"),
            version(2, "u2", name="Sam"),
        ],
        "restaurant_docs": [
            version(
                1,
                "r1",
                name="Pasta",
                menu=[make_menu_item("p1", "100"), make_menu_item("p2", "250.9")],
            ),
            version(2, "r2", name="Sushi", menu=[make_menu_item("p3", "999.98")]),
            version(3, "r3", name="Empty", menu=[]),
        ],
        "order_docs": [
            order(1, "o1", "CLOSED", morning),
            order(2, "o2", "closed", "2022-10-01T18:30:00Z", user="u2"),
            order(3, "o3", "CANCELLED", "2022-10-02 09:00:00.5"),
            order(4, "o4", "CLOSED", "2022-11-05 12:00:00", restaurant="r2", user="u2"),
            order(5, "o5", "OPEN", "2022-11-06 12:00:00"),
            order(6, "o6", "CLOSED", morning, restaurant="rX", user="uX"),
            order(7, "o7", "CLOSED", None),
            order(8, "o8", "CLOSED", morning, user="uX"),
            order(9, "o9", "CLOSED", "2022-11-07 08:00:00", restaurant="r2"),
        ],
        "courier_pages": [make_api_page(1, couriers)],
        "delivery_pages": [make_api_page(1, deliveries)],
        "bonus_outbox": [
            make_payment_event(
                1,
                "o1",
                make_payment_item("p1", 100, 2, bonus_payment=20, bonus_grant=10),
                make_payment_item("p2", 250, bonus_grant=12.5),
            ),
            make_payment_event(
                2, "o2", make_payment_item("p1", 100, 3, bonus_grant=15)
            ),
            make_payment_event(3, "o2", make_payment_item("p1", 100, bonus_grant=5)),
            make_payment_event(4, "o3", make_payment_item("p2", 250)),
            make_payment_event(
                5,
                "o4",
                make_payment_item("p3", 999.98, 3, bonus_payment=100),
                make_payment_item("pX", 1),
            ),
            make_payment_event(6, "o5", make_payment_item("p1", 100)),
            make_payment_event(7, "o1"),
            make_payment_event(
                8, "o1", make_payment_item("p1", 1, 9), event_type="other"
            ),
        ],
    }


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random raw tables.

    Key cardinality is low so that ties, duplicates, nulls and empty keys often occur together.
    """
    generator = _DirtyDataGenerator(seed)
    return {
        "bonus_ranks": [generator.rank(rank_id) for rank_id in range(-1, 9)],
        "bonus_users": [
            {"id": n, "order_user_id": generator.key("u", 16)} for n in range(-2, 25)
        ],
        "bonus_outbox": [generator.event(event_id) for event_id in range(-2, 500)],
        "user_docs": generator.versions("u", 15, 50, generator.user),
        "restaurant_docs": generator.versions("r", 5, 40, generator.restaurant),
        "order_docs": generator.versions("o", 90, 260, generator.order),
        "restaurant_pages": generator.pages(8, lambda: generator.entry("r", 7)),
        "courier_pages": generator.pages(8, lambda: generator.entry("c", 5)),
        "delivery_pages": generator.pages(14, generator.delivery),
        "load_cursors": [
            {"id": cursor_id, "workflow_key": key, "workflow_settings": settings}
            for cursor_id, (key, settings) in enumerate(_DIRTY_DATA_CURSORS.items())
        ],
    }


_DIRTY_DATA_CURSORS = {
    "bonus_users": '{"last_loaded_id": 1000}',
    "bonus_outbox": '{"last_loaded_id": 0}',
    "user_docs": '{"last_loaded_ts": "soon"}',
    "order_docs": '{"last_loaded_ts": "2024-02-15T00:00:00"}',
}

# Timestamps that at least one query uses as a boundary.
_BOUNDARY_TIMES = [
    datetime(2024, month, day)
    for month, day in (
        (1, 1),
        (1, 15),
        (2, 1),
        (2, 15),
        (2, 24),
        (3, 1),
        (3, 2),
        (3, 15),
        (3, 25),
    )
]


class _DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def one_of(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases):
        return (
            self.one_of(*edge_cases or [None])
            if self.random.random() < 0.07
            else default
        )

    def key(self, prefix: str, num_keys: int) -> str | None:
        return self.mostly(f"{prefix}{self.random.randrange(num_keys)}", None, "", "Я")

    def moment(self) -> datetime:
        seconds = self.one_of(
            0, 0, -0.25, 1.5, 3600, -3600, self.random.randrange(600_000)
        )
        return self.one_of(*_BOUNDARY_TIMES) + timedelta(seconds=seconds)

    def time_text(self) -> str | None:
        text = self.moment().isoformat(self.one_of(" ", "T")) + self.one_of(
            "", "", "Z", "+03:00"
        )
        edge_cases = (
            "2024-02-30 10:00:00",
            "2024-03-01",
            "1969-12-31 23:00:00",
            "2024-03-10 02:30:00",
        )
        return self.mostly(
            text, None, "", "0001-01-01 00:00:00", "9999-12-31 23:59:59.9", *edge_cases
        )

    def amount(self) -> Decimal | None:
        return self.mostly(
            Decimal(self.one_of("0", "10", "250.9", "-3.505", "2999.995", "4000"))
        )

    def number(self) -> float | str | None:
        amount = self.amount()
        return self.one_of(None, "n/a", True) if amount is None else float(amount)

    def name(self) -> str | None:
        return self.mostly(
            self.one_of("Café", " café ", "", 'Ёж, "🦔"', "a\\b\nc", "1.0")
        )

    def several(self, factory, max_size: int) -> list | None:
        return self.mostly(
            [self.mostly(factory()) for _ in range(self.random.randint(0, max_size))]
        )

    def fields(self, **fields) -> dict:
        return {
            name: value for name, value in fields.items() if self.random.random() > 0.02
        }

    def text_of(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.one_of(True, False), indent=self.one_of(None, 1)
        )
        return self.mostly(
            text, None, text[: len(text) // 2], f" {text} ", f"{text}]", "7", "null"
        )

    def versions(
        self, prefix: str, num_keys: int, num_versions: int, make_fields
    ) -> list[dict]:
        rows = [
            version(
                change_id,
                self.key(prefix, num_keys) or "",
                self.mostly(self.moment(), None, datetime(2022, 1, 1)),
                **make_fields(),
            )
            for change_id in range(num_versions)
        ]
        return rows + self.random.sample(rows, num_versions // 10)

    def rank(self, number: int) -> dict:
        numeric_fields = {
            "bonus_percent": self.amount(),
            "min_payment_threshold": self.amount(),
        }
        return {"id": number, "name": self.name(), **numeric_fields}

    def user(self) -> dict:
        login_id = self.random.randrange(20)
        login = self.one_of(f"l{login_id}", f" L{login_id}", str(login_id), "", None)
        phone = self.one_of(
            f"+{self.random.randrange(12)}", f"({login_id})", "none", None
        )
        return {"name": self.name(), "login": login, "phone": phone}

    def restaurant(self) -> dict:
        def generate_menu_item() -> dict:
            return {
                "_id": self.key("p", 12),
                "name": self.name(),
                "price": self.amount(),
            }

        return {"name": self.name(), "menu": self.several(generate_menu_item, 8)}

    def status(self) -> str | None:
        return self.mostly(
            self.one_of("CLOSED", "CLOSED", "closed", "Cancelled"), None, "CLOSED "
        )

    def order(self) -> dict:
        def generate_order_item() -> dict:
            quantity = self.mostly(self.random.randint(-1, 4))
            return {
                "id": self.key("p", 12),
                "price": self.amount(),
                "quantity": quantity,
            }

        def generate_status_change() -> dict:
            return {"status": self.status(), "dttm": self.mostly(self.moment())}

        return {
            "final_status": self.status(),
            "date": self.time_text(),
            "restaurant": self.mostly({"id": self.key("r", 6)}),
            "user": self.mostly({"id": self.key("u", 16)}),
            "cost": self.amount(),
            "order_items": self.several(generate_order_item, 3),
            "statuses": self.several(generate_status_change, 4),
        }

    def event(self, number: int) -> dict:
        def generate_payment_item() -> dict | int:
            fields = self.fields(
                product_id=self.key("p", 13),
                price=self.number(),
                quantity=self.mostly(self.random.randint(0, 4), -1, 1.5, None),
                bonus_payment=self.number(),
                bonus_grant=self.number(),
            )
            return self.mostly(fields, 5)

        payload = self.fields(
            user_id=self.mostly(self.random.randrange(9)),
            order_id=self.mostly(self.key("o", 95), {"id": "o1"}),
            product_payments=self.several(generate_payment_item, 5),
            promo=self.one_of(None, "x", False, {"b": 1.0, "A": [2.50]}),
        )
        event_type = self.mostly(
            "bonus_transaction", None, "Bonus_Transaction", "user_rank"
        )
        event_ts = self.moment() if number < 400 else self.moment() + timedelta(days=62)
        return event(number, self.text_of(payload), self.mostly(event_ts), event_type)

    def entry(self, prefix: str, num_keys: int) -> dict:
        return self.fields(
            _id=self.mostly(self.key(prefix, num_keys), "k" * 256), name=self.name()
        )

    def delivery(self) -> dict:
        return self.fields(
            delivery_id=self.mostly(self.key("d", 300), "🛵" * 255, "k" * 256),
            order_id=self.key("o", 95),
            courier_id=self.key("c", 5),
            order_ts=self.time_text(),
            delivery_ts=self.time_text(),
            rate=self.mostly(self.one_of(0, 4, 4.5, 5, 5, 5, 5, 5)),
            sum=self.number(),
            tip_sum=self.number(),
        )

    def pages(self, num_sweeps: int, make_record) -> list[dict]:
        """Generate API pages whose sweeps span the boundary timestamps and finish out of order."""
        rows = []
        for page_id, fetched_at in enumerate(
            sorted(self.moment() for _ in range(4 * num_sweeps))
        ):
            records = [
                self.mostly(make_record(), None, 3)
                for _ in range(self.one_of(0, 9, 49, 50, 50))
            ]
            body = self.mostly(
                self.one_of(
                    records, {"data": records}, {"data": None, "result": records}
                ),
                {},
                {"data": [], "result": records},
            )
            rows.append(
                make_api_page(
                    page_id,
                    self.text_of(body),
                    sweep_id=self.random.randrange(num_sweeps),
                    offset=self.mostly(self.one_of(0, 0, 50, 100), 25, 300),
                    restaurant_id=f"r{self.random.randrange(8)}",
                    fetched_at=fetched_at,
                    http_status=self.mostly(200, None, 500),
                )
            )
        return rows
