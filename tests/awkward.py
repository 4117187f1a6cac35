"""Generate a small synthetic test dataset with many edge cases, ties and corrupt records.

Values are sampled from small pools to produce key collisions, ties and exact boundary values.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from doorstep import schemas
from doorstep.lake.export import EXPORT_COLUMNS
from doorstep.rules import LIFECYCLE
from doorstep.sources.datasets import TABLES
from tests.building import INFINITY, NAN, at, make_payload

LONG_CITY = "Zone/" * 70
CITIES = [
    "Port Velmora",
    "port velmora",
    "Tân Quillô",
    "A/B: 100%",
    "007",
    "Bay ",
    "Z" * 50,
]
EDGE_CASE_CITIES = [None, "", "Z" * 51, LONG_CITY, "__HIVE_DEFAULT_PARTITION__"]
EDGE_CASE_IDS = [None, "", "nan", "O1 ", "o1", "～", "\U0001f600", "I" * 51]
EDGE_CASE_LATITUDES = [None, NAN, -10.125, 90.0, 90.1, -0.001, 0.0]
# The first of these days loses an hour to daylight saving in the tests' session time zone.
ORDER_DAYS = [datetime(2025, 3, 9), datetime(2025, 3, 15), datetime(2025, 3, 28)]
STREAM_START = datetime(2025, 3, 27, 6)

NUMBER_TEXTS = [
    " 4 ",
    "+4.",
    ".5",
    "4e0",
    "29.0",
    "27.5",
    "-0.001",
    "NaN",
    "NaN ",
    "nan",
    "4,5",
]
NUMBER_TEXTS += [
    "Infinity",
    "1e999",
    "4d",
    "0x4",
    "3000000000",
    " ",
    "",
    "\t4",
    "1_0",
    "٤",
    None,
]
TIME_TEXTS = [
    "2025-03-10T12:00:00.5",
    " 2025-03-09 02:30:00 ",
    "2025-02-30 12:00:00",
    "2025-03-10",
]
TIME_TEXTS += [
    "2025-03-10 24:00:00",
    "2025-03-10 12:00:00Z",
    "2025-3-10 12:00:00",
    "",
    None,
]
DATE_TEXTS = [
    " 2025-03-09 ",
    "2025-02-30",
    "10/03/2025",
    "2025-3-9",
    "2025-03-10 12:00:00",
]
DATE_TEXTS += ["", None]


class EdgeCaseData:
    def __init__(self, seed: int):
        self._random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "raw_orders": self._with_copies([self._order() for _ in range(500)]),
            "raw_orders_next": self._with_copies([self._order() for _ in range(30)]),
            "raw_orders_text": [self._text_order() for _ in range(250)],
            "source_csv_lines": self._export_lines(),
            "dispatch_log": self._with_copies([self._order() for _ in range(400)]),
            "order_messages": self._messages(),
            "fact_order": self._with_copies([self._fact() for _ in range(600)]),
            **self._dimensions(),
        }

    def _pick(
        self, typical_values: list, edge_cases: list = (None,), edge_rate: float = 0.06
    ):
        return self._random.choice(
            edge_cases if self._random.random() < edge_rate else typical_values
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.choices(rows, k=len(rows) // 10)

    def _order_id(self) -> str | None:
        return self._pick([f"O{number}" for number in range(300)], EDGE_CASE_IDS, 0.1)

    def _order(self) -> dict:
        pick = self._pick
        day = pick(ORDER_DAYS, edge_rate=0)
        ordered_at = at(pick([0, 150, 165, 179.9999, 1430], edge_rate=0), day)
        picked_at = at(pick([15, 15, 30, 0.0166], [0, -5]), ordered_at)
        delivered_at = at(pick([20, 45, 45.01, 45.02, 70], [-3]), picked_at)
        return {
            "order_id": self._order_id(),
            "driver_id": pick(["D1", "D1", "D2", "D3", "D9"], EDGE_CASE_IDS),
            "driver_age": pick([30, 30, 30, 31], [None, 2**31, -1]),
            "driver_rating": pick([4.5], [None, NAN, 0.0, 5.0, 5.1, -1.0], 0.2),
            "restaurant_lat": pick([10.125, 10.13], EDGE_CASE_LATITUDES, 0.2),
            "restaurant_lon": pick(
                [2.675], [None, NAN, -2.675, -180.0, 180.5, INFINITY], 0.15
            ),
            "delivery_lat": pick([10.15, 10.2], [None, NAN, -10.125, -91.0]),
            "delivery_lon": pick([2.7], [None, -177.325]),
            "order_type": pick(
                ["Meal", "Snack"], [None, "", 'a "b", c\\', "two\nlines"], 0.2
            ),
            "vehicle_type": pick(
                ["scooter"], [None, "", "bicycle", "Scooter", "V" * 51], 0.2
            ),
            "restaurant_id": pick(
                ["R1", "R1", "R2", "R9", "REST_10p12_2p67"], EDGE_CASE_IDS
            ),
            "city": pick(CITIES[:1] * 5 + CITIES, EDGE_CASE_CITIES, 0.15),
            "order_date": pick([day.date()], [None, date(2025, 3, 16)]),
            "time_ordered": pick([ordered_at], edge_rate=0.02),
            "time_picked": pick([picked_at], edge_rate=0.02),
            "time_delivered": pick([delivered_at], edge_rate=0.02),
            "order_amount": pick([100.0, 100.0, 50.0], [None, NAN, -1.0], 0.3),
        }

    def _text_order(self) -> dict:
        edge_cases_by_type = {schemas.DATE: DATE_TEXTS, schemas.TIMESTAMP: TIME_TEXTS}
        order = self._order()
        cells = {
            name: None if value is None else str(value) for name, value in order.items()
        }
        for field in schemas.RAW_ORDER:
            if field.dataType != schemas.TEXT:
                edge_cases = edge_cases_by_type.get(field.dataType, NUMBER_TEXTS)
                cells[field.name] = self._pick([cells[field.name]], edge_cases, 0.1)
        return cells

    def _export_lines(self) -> list[dict]:
        standard_header = list(EXPORT_COLUMNS)
        headers = {
            "usual.csv": standard_header,
            "reordered.csv": ["note", *reversed(standard_header), "ID", ""],
            "short.csv": standard_header[:4] + standard_header[6:],
            "wrong_case.csv": ["id", f" {standard_header[1]}", *standard_header[2:]],
            "blank_header.csv": [],
        }
        malformed_lines = [
            "",
            " ",
            ",",
            "O1,D1",
            '"O2,D1,30',
            'O3,"D"1,"3""0",4"5',
            '"",D1' + ",1" * 20,
        ]
        files = {"no_data.csv": [",".join(f'"{name}"' for name in standard_header)]}
        for file_name, header in headers.items():
            orders = [self._text_order() for _ in range(120)]
            columns = [EXPORT_COLUMNS.get(name) for name in header]
            rows = [
                [order.get(column, "x,y") for column in columns] for order in orders
            ]
            files[file_name] = [
                ",".join(header),
                *map(_to_csv_line, rows),
                *malformed_lines,
            ]
        return [
            {"file_name": file_name, "line_no": 2 * index + 3, "line_text": text}
            for file_name, lines in files.items()
            for index, text in reversed(list(enumerate(lines)))
        ]

    def _messages(self) -> list[dict]:
        pick, arrivals = self._pick, []
        for _ in range(220):
            order_id = self._order_id()
            time = at(30 * self._random.randrange(130), STREAM_START)
            for status in LIFECYCLE:
                for _copy in range(pick([1], [0, 2, 3], 0.2)):
                    event_time = at(pick([0], [-1, 1, 100]), time)
                    delay = pick([0], [45, 120, 120.01, -120, -121, 1800], 0.15)
                    arrivals.append(
                        (at(delay, time), self._value(order_id, status, event_time))
                    )
                time = at(pick([15, 30, 45], [0, -15, 46, 90, 120, 121], 0.3), time)
        # Simulate broker timestamps that don't always increase with the offset.
        arrivals.sort(key=lambda arrival: at(pick([0], [-900, 900], 0.02), arrival[0]))
        return [
            {
                "msg_offset": 2**40 + 7 * index,
                "received_at": received_at,
                "value": value,
            }
            for index, (received_at, value) in enumerate(arrivals)
        ]

    def _value(
        self, order_id: str | None, status: str, event_time: datetime
    ) -> str | None:
        pick = self._pick
        payload_status = pick([status], [None, "cancelled", "PLACED"], 0.02)
        event = json.loads(make_payload(order_id, payload_status, event_time))
        event["driver_id"] = pick(["D1", "D1", "D2", "D9"], [*EDGE_CASE_IDS, 17, True])
        event["restaurant_id"] = pick(["R1", "R2", "R9"], [*EDGE_CASE_IDS, {"a": [1]}])
        event["city"] = pick(CITIES[:3], CITIES + EDGE_CASE_CITIES, 0.2)
        event["restaurant_lat"] = pick(
            [4.0, 4], [None, "4.5", "NaN", [4.0], {"x": 1}, False, -4.0]
        )
        event["timestamp"] = pick([event["timestamp"]], [*TIME_TEXTS, 5], 0.02)
        event.pop(pick(["nothing"], list(event), 0.03), None)
        text = json.dumps(event, ensure_ascii=pick([True], [False], 0.5))
        reordered = {"extra": {"status": "}"}} | dict(reversed(event.items()))
        valid_variants = [f" {text}\n", json.dumps(reordered)]
        corrupt = [
            None,
            "",
            "null",
            "{}",
            "7",
            f"[{text}]",
            text[:-1],
            text[:40],
            f"{text}x",
        ]
        corrupt += [
            text + text,
            f"{text},{text}",
            f"{text}]",
            text.replace('"', "'"),
            f"{text}}}",
        ]
        corrupt += [
            text.replace('"city"', '"a": "\\x", "city"'),
            text.replace(': "D', ': "\\qD'),
        ]
        return pick([text] * 20 + valid_variants, corrupt)

    def _fact(self) -> dict:
        pick = self._pick
        return {
            "order_id": self._order_id(),
            "restaurant_key": pick([1, 1, 2, 3, 4, 2**33], [None, 2**33 + 1]),
            "driver_key": pick([1, 1, 2, 3, 4, 5], [None, 8]),
            "zone_key": pick([1, 1, 2], [None, 3, 6]),
            "date_key": pick(list(range(1, 12)), [None, 12]),
            "distance_km": pick(
                [1.5, 5.0, 10.0, 20.0], [None, NAN, 20.5, 500.0, 9e3, -1.0], 0.2
            ),
            "prep_time_min": pick([15.0], [None, NAN]),
            "delivery_time_min": pick(
                [20.0, 20.1, 50.25], [None, NAN, 0.0, -20.05], 0.2
            ),
            "order_amount": pick([100.0], [None, NAN, -5.0], 0.2),
            "is_late": pick([True, False]),
        }

    def _dimensions(self) -> dict[str, list[dict]]:
        days = [
            date(2025, 2, 20) + timedelta(offset)
            for offset in (0, 1, 6, 7, 8, 13, 14, 40)
        ]
        rows_by_table = {
            "dim_restaurant": [
                (1, "R1", 10.0, 2.0, "Port Velmora"),
                (2, "R2", 10.01, 2.0, None),
                (3, "R2", 10.01, 2.0, None),
                (4, "r1", NAN, 2.0, "port velmora"),
                (2**33, "R4", 95.0, 2.0, "Elsewhere"),
            ],
            "dim_driver": [
                (1, "D1", 30, 4.5, "scooter"),
                (2, "D2", 40, 4.0, "Scooter"),
                (3, "D3", None, NAN, None),
                (4, "D1 ", 25, 5.0, ""),
                (5, "D5", 25, 3.0, "scooter"),
                (7, "idle", 50, 4.0, "scooter"),
            ],
            "dim_zone": [
                (1, "Port Velmora"),
                (2, "port velmora"),
                (3, "Tân Quillô"),
                (5, "Idle"),
            ],
            "dim_date": [
                *[(key, day, key % 2, f"{day:%A}") for key, day in enumerate(days, 1)],
                (9, date(2025, 3, 9), 2, "Sunday"),
                (10, date(2025, 3, 9), 2, "Sunday or so"),
                (11, date(2025, 3, 15), None, None),
            ],
        }
        return {
            name: [dict(zip(TABLES[name].names, row, strict=True)) for row in rows]
            for name, rows in rows_by_table.items()
        }


def _to_csv_line(cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return " ".join(buffer.getvalue().splitlines())
