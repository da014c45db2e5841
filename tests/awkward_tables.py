"""Small synthetic input tables with frequent ties, nulls and key collisions, for edge case tests.

Values are sampled from short lists. Both providers use the same accounts and services, so their keys collide,
and the names differ only by case, spaces or characters that are special in paths. Some payloads are
deliberately corrupted.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from billfold.sources import tables
from tests.building import make_arrow_table

ACCOUNTS = ["gcloud", "aws_second", "GCloud ", "", "a/b=c%41+é*", "007"]
SERVICES = ["Compute", "compute", 'It\'s "big", ok', "\U0001f600" * 41, "～", ""]
REGIONS = ["north", "region", "", "a-region-with-a-long-name"]
PROJECTS = ["p1", "p2", "P1", ""]
AMOUNTS = [
    "0",
    "1",
    "1",
    "40",
    "80",
    "-40",
    "0.1",
    "0.2",
    "-0.3",
    "0.0000000001",
    "12345.6789012345",
]
BAD_AMOUNTS = ["", "NaN", "12,50", "1e18", " 1"]
START = datetime(2024, 2, 28, tzinfo=UTC)


class _RowGenerator(random.Random):
    def pick(self, choices: list) -> object:
        """Return a random choice, skewed towards the first value to create a hot key."""
        return choices[0] if self.random() < 0.4 else self.choice(choices)

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def money(self) -> Decimal | None:
        return self.maybe(Decimal(self.choice(AMOUNTS)))

    def usage_start(self) -> datetime:
        return START + timedelta(
            days=self.randrange(4), hours=self.choice([0, 1, 2, 5.5, 22, 23])
        )

    def delivered_at(self) -> datetime:
        return START + timedelta(
            days=self.choice([2, 4, 5, 6, 13, 27]), microseconds=self.choice([0, 1])
        )

    def amount_text(self) -> str | None:
        return self.maybe(
            self.choice([*AMOUNTS, "1.5E+1", "0.00000000005", self.choice(BAD_AMOUNTS)])
        )

    def corrupted(self, payload: str) -> str:
        corrupt_payloads = [
            "",
            " \t",
            payload[:-1],
            payload + "}",
            payload * 2,
            "null",
            f"[{payload}]",
            "{}",
        ]
        return self.choice(corrupt_payloads) if self.random() < 0.1 else payload

    def aws_response(self) -> dict:
        swap_keys = self.random() < 0.2
        daily_results = []
        for _ in range(self.randrange(4)):
            day = self.usage_start().date()
            end_dates = [str(day + timedelta(1)), str(day), None, "2024-02-30"]
            groups = []
            for _ in range(self.randrange(5)):
                keys = [self.maybe(self.pick(SERVICES)), self.maybe(self.pick(REGIONS))]
                metrics = self.maybe({"BlendedCost": {"Amount": self.amount_text()}})
                groups.append(
                    self.maybe(
                        {"Keys": keys[::-1] if swap_keys else keys, "Metrics": metrics}
                    )
                )
            daily_results.append(
                {
                    "TimePeriod": {
                        "Start": self.maybe(str(day)),
                        "End": self.pick(end_dates),
                    },
                    "Groups": groups,
                }
            )
        return {
            "GroupDefinitions": [{"Key": "REGION"}] if swap_keys else None,
            "ResultsByTime": daily_results,
        }

    def gcp_line(self) -> dict:
        start = self.usage_start().astimezone(
            self.pick([UTC, timezone(timedelta(hours=-3.5))])
        )
        return {
            "usage_start_time": self.maybe(start.isoformat()),
            "usage_end_time": self.maybe((start + timedelta(hours=1)).isoformat()),
            "service": self.maybe({"description": self.pick(SERVICES)}),
            "sku": self.choice([{"id": "a"}, {"id": "b"}, None, "not an object"]),
            "project": self.maybe({"id": self.pick(PROJECTS)}),
            "location": self.maybe({"region": self.pick(REGIONS)}),
            "cost": self.choice([self.amount_text(), 2.5, 3]),
        }

    def aws_cost_reports(self) -> list[dict]:
        return [
            {
                "report_id": report_id,
                "source_system": self.pick(ACCOUNTS),
                "run_date": date(2024, 3, self.choice([3, 4, 5, 6])),
                "delivered_at": self.delivered_at(),
                "payload": self.corrupted(
                    json.dumps(self.aws_response(), indent=self.choice([None, 1]))
                ),
            }
            for report_id in range(150)
        ]

    def gcp_export_lines(self) -> list[dict]:
        file_names = [
            f"2024030{day}00000000000{shard}.json"
            for day, shard in product("345", "07")
        ]
        return [
            {
                "line_id": line_id,
                "source_system": self.pick(ACCOUNTS),
                "file_name": self.choice(
                    [*file_names, "20240304 copy+1.json.gz", "_hidden", "../up%2F"]
                ),
                "delivered_at": self.delivered_at(),
                "payload": self.corrupted(
                    json.dumps(self.gcp_line(), ensure_ascii=self.random() < 0.5)
                ),
            }
            for line_id in range(900)
        ]

    def raw_data(self) -> list[dict]:
        rows = []
        for row_id in range(80):
            lines = [
                self.choice([self.gcp_line()] * 9 + [7, None])
                for _ in range(self.randrange(12))
            ]
            rows.append(
                {
                    "id": row_id,
                    "created_at": START,
                    "updated_at": self.delivered_at(),
                    "payload": self.maybe(
                        json.dumps(self.choice([self.aws_response(), lines]))
                    ),
                    "source_system": self.maybe(self.pick(ACCOUNTS)),
                }
            )
        return rows

    def spending(self, row_id: int, day: date | None, key: tuple) -> dict:
        return {
            "id": row_id,
            "created_at": START,
            "updated_at": self.delivered_at(),
            "start_date": day,
            "end_date": self.maybe(day and day + timedelta(self.pick([1, 0]))),
            "amount": self.money(),
            "tags": self.pick([None, "p1", "P1"]),
            **dict(
                zip(("source_system", "resource_group", "region"), key, strict=True)
            ),
        }

    def conform_spendings(self) -> list[dict]:
        rows = []
        for row_id in self.sample(range(-400, 400), 800):
            key = tuple(
                self.maybe(self.pick(names))
                for names in (ACCOUNTS[:3], SERVICES[:3], REGIONS[:3])
            )
            rows.append(
                self.spending(row_id, self.maybe(self.usage_start().date()), key)
            )
        return rows

    def clean_spendings(self) -> list[dict]:
        rows = []
        for key in product(ACCOUNTS[:4], [*SERVICES, "Tax"], REGIONS[:2]):
            for offset in self.sample(range(-75, 22), self.choice([0, 1, 3, 10, 70])):
                rows.append(
                    self.spending(len(rows), START.date() + timedelta(offset), key)
                )
        return rows

    def aws_line_items(self) -> list[dict]:
        rows = []
        for item_id in range(500):
            start = self.usage_start()
            item = {
                "usage_start": start,
                "usage_end": start
                + timedelta(hours=self.choice([1] * 20 + [0, -1, 3.5, 24, 55])),
                "service": self.pick(SERVICES),
                "region": self.pick(REGIONS),
                "usage_type": self.pick(["Hours", "Calls"]),
                "resource_id": self.pick(["vm-1", "VM-1", "", "vm-2"]),
                "line_type": self.pick(["Usage", "Usage", "usage", "Fee"]),
                "usage_quantity": self.pick(
                    [2.0, 0.0, -1.0, float("nan"), float("inf")]
                ),
                "blended_cost": self.money(),
            }
            row = {name: self.maybe(value) for name, value in item.items()}
            rows += [
                {"line_item_id": item_id, "source_system": self.pick(ACCOUNTS), **row}
            ] * self.pick([1, 3])
        return self.sample(rows, len(rows))

    def gcp_line_items(self) -> list[dict]:
        def make_structs(**choices: list) -> list[dict | None]:
            return [
                self.maybe(make_struct(**choices)) for _ in range(self.randrange(4))
            ]

        def make_struct(**choices: list) -> dict:
            return {
                name: self.maybe(self.pick(options))
                for name, options in choices.items()
            }

        rows = []
        for _ in range(600):
            start = self.usage_start()
            account = self.pick(ACCOUNTS)
            ancestors = make_structs(
                resource_name=["org/1", "folder/1", "folder/2"],
                display_name=["b", "B", "a"],
            )
            project_ids = ["", f"p{ACCOUNTS.index(account) // 2}", f"own {account}"]
            charge = {
                "service": make_struct(description=SERVICES),
                "sku": make_struct(id=["a", "b"]),
                "usage_start_time": start,
                "usage_end_time": start + timedelta(hours=1),
                "project": make_struct(id=project_ids, ancestors=[ancestors]),
                "labels": make_structs(
                    key=["team", "Team", "env"], value=["data", "Data", ""]
                ),
                "location": make_struct(region=REGIONS),
                "export_time": start + timedelta(hours=self.choice([-1, 5, 24, 24.5])),
                "cost": self.money(),
                "currency": self.pick(["EUR", "eur", "USD"]),
                "currency_conversion_rate": self.choice(
                    [0.5, 1.0, 4.0, 0.0, -1.0, float("nan"), float("inf")]
                ),
                "usage": make_struct(
                    amount_in_pricing_units=[2.0, 0.5, 0.0, float("nan")],
                    pricing_unit=["hour"],
                ),
                "credits": make_structs(
                    type=["PROMOTION", "DISCOUNT"],
                    amount=[Decimal("-0.5"), Decimal("1E-10")],
                ),
                "invoice": make_struct(month=["202402", "202403"]),
                "cost_type": self.pick(["regular", "tax"]),
            }
            row = {name: self.maybe(value) for name, value in charge.items()}
            rows += [{"source_system": account, **row}] * self.pick([1, 2])
        return rows


def write_edge_case_tables(folder: Path, seed: int, *, empty: bool = False) -> None:
    """Write all seven input tables to `folder`."""
    generator = _RowGenerator(seed)
    row_factories = {
        tables.AWS_COST_REPORTS: generator.aws_cost_reports,
        tables.GCP_EXPORT_LINES: generator.gcp_export_lines,
        tables.RAW_DATA: generator.raw_data,
        tables.CONFORM_SPENDINGS: generator.conform_spendings,
        tables.CLEAN_SPENDINGS: generator.clean_spendings,
        tables.AWS_LINE_ITEMS: generator.aws_line_items,
        tables.GCP_LINE_ITEMS: generator.gcp_line_items,
    }
    for table, make_rows in row_factories.items():
        pq.write_table(
            make_arrow_table(table.schema, [] if empty else make_rows()),
            folder / f"{table.name}.parquet",
        )
