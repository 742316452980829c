"""Builders for small source datasets. All rows are synthetic, and many are intentionally invalid."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shopwright.functions.times import MICROSECOND, utc
from shopwright.sources.shop import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", tz="UTC"),
}

HEADER = "id,name,latitude,longitude"

_URIS = (
    "/",
    "",
    "/cart",
    "/cart?step=2",
    "/product/1",
    "/product/2?from=/brand/mail",
    "/brand/oak",
    "/d/brand/oak",
    "/d/brand/oak?page=2",
    "/d/brand/ElmTree/sale",
    "/d/brand/oak/brand/",
    "/d/brand/?",
    "/d\n/e/brand/ash\r\n/f",
)
_CSV_FILES = {
    "centers_new.csv": f'{HEADER}\r\n1,"Quay, ""North""",1.5,-2\r\n\r\n90, 007 ,,\r\n',
    "Mixed Ends.csv": f'{HEADER}\n1,a,1,\r\n\r\n,,,\n1,"",2,3\r\n2,"雲 back\\",1,1\n3,#,1e1,"2"',
    "empty.csv": "",
    "header_only.csv": HEADER,
    "late_header.csv": f"\n{HEADER}\n1,a,1,1\n",
    "upper_header.csv": f"{HEADER.upper()}\n1,a,1,1\n",
    "short.csv": f"{HEADER}\n1,a,1,1\n2,b,1\n",
    "long.csv": f"{HEADER}\n1,a,1,1,\n",
    "suffix.csv": f"{HEADER}\n1,a,1.5d,1\n",
    "float_suffix.csv": f"{HEADER}\n1,a,1,2f\n",
    "hexadecimal.csv": f"{HEADER}\n1,a,0x1p3,1\n",
    "fraction.csv": f"{HEADER}\n1.5,a,1,1\n",
}


def make_arrow_table(source_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given source's schema, filling missing columns with null."""
    columns = map(str.split, SCHEMAS[source_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def write_shop(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every source table to `source_dir` as Parquet. Tables that are not provided are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def make_valid_tables() -> dict[str, list[dict]]:
    """Return a two-order dataset that passes every check, with events that are fresh as of 2025-04-01."""
    order_time = utc("2025-03-31 20:00")
    return {
        "products": [
            {
                "id": 1,
                "cost": 10.0,
                "retail_price": 20.0,
                "department": "Men",
                "brand": "Oak",
            },
            {
                "id": 2,
                "cost": 30.0,
                "retail_price": 50.0,
                "department": "Women",
                "brand": "Elm",
            },
        ],
        "shop_orders": [
            {
                "order_id": n,
                "user_id": 7,
                "created_at": order_time,
                "status": "Processing",
                "num_of_item": 1,
            }
            for n in (1, 2)
        ],
        "order_items": [
            {
                "id": n,
                "order_id": n,
                "user_id": 7,
                "product_id": n,
                "sale_price": 18.0 * n,
            }
            for n in (1, 2)
        ],
        "web_events": [
            {
                "id": 1,
                "created_at": order_time,
                "uri": "/d/brand/oak",
                "loaded_at": order_time,
                "delivery_id": 1,
            }
        ],
        "center_extracts": [{"id": 1, "name": "Quay", "extracted_at": order_time}],
        "center_csv_files": [
            {
                "file_name": "centers_new.csv",
                "csv_text": f"{HEADER}\n8,Mill,1,2\n9,Yard,3,4\n",
            }
        ],
    }


class EdgeCaseShopGenerator:
    """Generate random rows from small domains, so nulls, duplicates, key collisions, ties and boundary values are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for every source table."""
        return {
            "web_events": self._with_copies(
                self._event(delivery_id) for delivery_id in range(700)
            ),
            "shop_orders": self._with_copies(self._order() for _ in range(150)),
            "order_items": self._with_copies(self._item() for _ in range(300)),
            "products": self._with_copies(self._product() for _ in range(25)),
            "order_backfill": [self._order() for _ in range(15)],
            "order_item_backfill": [self._item() for _ in range(25)],
            "product_backfill": [
                self._product() | {"department": "K.i`ds "} for _ in range(3)
            ],
            "center_extracts": self._with_copies(self._center() for _ in range(60)),
            "product_extracts": self._with_copies(
                self._product_extract() for _ in range(90)
            ),
            "center_csv_files": [
                {"file_name": name, "csv_text": text}
                for name, text in _CSV_FILES.items()
            ],
            "center_history_archive": self._with_copies(
                self._center_version() for _ in range(70)
            ),
        }

    def _pick(self, values: Sequence) -> object:
        return self._or_null(self.random.choice(values))

    def _or_null(self, value: object) -> object:
        return None if self.random.random() < 0.07 else value

    def _with_copies(self, rows: Iterable[dict]) -> list[dict]:
        return [
            copy for row in rows for copy in [row] * self.random.choice([1] * 9 + [3])
        ]

    def _nudged(self, timestamp: datetime) -> datetime:
        return timestamp + MICROSECOND * self.random.choice([0, 0, 0, 0, -1, 1])

    def _march_moment(self) -> datetime:
        day = self.random.choice([12, 18, 19, 20, 22, 23, 24, 25, 26, 28, 29, 31])
        minutes = self.random.choice([0, 0, 10, 30, 60, 70, 130, 1430])
        return self._nudged(utc(f"2025-03-{day}") + timedelta(minutes=minutes))

    def _event(self, delivery_id: int) -> dict:
        created_at = self._march_moment()
        return {
            "id": self._pick(range(450)),
            "user_id": self._pick([1, 1, 1, 2, 3, 4]),
            "sequence_number": self._pick(range(-1, 9)),
            "session_id": self._or_null(f"{self.random.choice('aBé')}{created_at.day}"),
            "created_at": self._or_null(created_at),
            "ip_address": self._pick(["192.0.2.1", "192.0.2.2"]),
            "city": self._pick(["Alder", "Birch"]),
            "postal_code": self._pick(["001", "002", "003"]),
            "traffic_source": self._pick(["Search", "Search ", "Email", ""]),
            "uri": self._pick(_URIS),
            "event_type": self._pick(
                ["home", "product", "product", "cart", "purchase", "Purchase"]
            ),
            "loaded_at": self._nudged(
                created_at
                + timedelta(hours=self.random.choice([-2, 0, 0, 0, 1, 24, 72, 150]))
            ),
            "delivery_id": delivery_id,
        }

    def _order_moment(self) -> datetime:
        return self._march_moment() - timedelta(
            days=self.random.choice([0, 0, 30, 60, 90])
        )

    def _order(self) -> dict:
        created_at = self._order_moment()
        stage_timestamps = {
            stage: self._pick(
                [
                    None,
                    *(
                        created_at + timedelta(hours=hours)
                        for hours in (-30, 0, 5, 50, 300)
                    ),
                ]
            )
            for stage in ("shipped_at", "delivered_at", "returned_at")
        }
        return {
            "order_id": self._pick(range(140)),
            "user_id": self._pick([1, 1, 1, 2, 3, *range(20)]),
            "created_at": self._or_null(created_at),
            "status": self._pick(
                [
                    "Processing",
                    "Cancelled",
                    "Shipped",
                    "Complete",
                    "Returned",
                    "complete",
                    "",
                ]
            ),
            "num_of_item": self._pick(range(-1, 4)),
            "loaded_at": created_at
            + timedelta(days=self.random.choice([0, 0, 3, 4, 45])),
            **stage_timestamps,
        }

    def _item(self) -> dict:
        return {
            "id": self._pick(range(900)),
            "order_id": self._pick(range(150)),
            "user_id": self._pick(range(20)),
            "product_id": self._pick([1, 1, 2, 2, *range(22)]),
            "sale_price": self._pick([0.0, -0.0, -3.5, 9.99, 20.0, 20.01, 55.1]),
            "loaded_at": self._order_moment(),
        }

    def _product(self) -> dict:
        return {
            "id": self._pick(range(20)),
            "cost": self._pick([-1.0, 0.0, 4.125, 20.0]),
            "retail_price": self._pick([-2.0, 20.0, 60.0]),
            "department": self._pick(["Men", "Women"]),
            "brand": self._pick(["Oak", "OAK ", "Elm Tree", " ", ""]),
            "category": self._pick(["Hats", "Socks"]),
            "name": self._pick(["Plain hats", "Warm socks 🧦", ""]),
        }

    def _center(self) -> dict:
        return {
            "id": self._pick(range(12)),
            "name": self._pick(["Quay"] * 6 + ["quay", "Quay "]),
            "latitude": self._pick([1.5]),
            "longitude": self._pick([2.0] * 5 + [3.0]),
            "extracted_at": utc(f"2025-03-{self.random.choice([20, 23, 26, 29])}"),
        }

    def _center_version(self) -> dict:
        days = [
            utc(day)
            for day in (
                "2024-01-01",
                "2024-04-01",
                "2024-05-05",
                "2024-10-01",
                "2025-03-20",
            )
        ]
        start = self.random.randrange(len(days))
        end = self._nudged(
            days[(start + self.random.choice([0, 1, 1, 1, 2])) % len(days)]
        )
        return self._center() | {
            "valid_from": self._or_null(days[start]),
            "valid_to": self._pick([None, *[end] * 9]),
        }

    def _product_extract(self) -> dict:
        return self._product() | {
            "updated_at": self._pick(
                [utc(f"2024-0{month}-01") for month in range(1, 5)]
            ),
            "extracted_at": utc(
                self.random.choice(
                    ["2025-01-01", "2025-02-18", "2025-02-20", "2025-03-23"]
                )
            ),
        }
