"""Generate a small synthetic test extract that consists mostly of edge cases.

Low-cardinality accounts, amounts and timestamps make ties, duplicates, cycles and nested reversals
common. Duplicates of one posting make up a third of the journal, and the raw feeds include
deliberately malformed records.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from ledger_marts.sources import feeds, tables
from tests.helpers import arrow_table

HEADER = "posting_date,debit_account_id,credit_account_id,amount,narrative"
TEXTS = [
    None,
    "",
    " ",
    "  padded  ",
    "\\N",
    "NULL",
    '""',
    '"',
    'see "notes", page 2',
    "a;b,c\td",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends in a break\n",
    "ends in \\",
    '\\"',
    "#7",
    "счёт 🙂",
    "café",
    "café",
    "long " * 8000,
]
_IDS = list(range(1, 15))
_LEDGERS = ["01101", "01102", "40101", "40102", "77777"]
_AMOUNTS = "10.00 10.00 -10.00 0.00 0.01 250000.00 -250000.00 499.99 1000.00".split()
_BAD_FIELDS = [
    None,
    "",
    " ",
    "n/a",
    "4.1E+09",
    "1,5",
    "1.005",
    "-",
    "12\n",
    "\t12",
    "١٢",
    "1" * 27,
]
_BAD_DATES = ["2024-02-31", "2024-3-25", "0000-01-01", "25.03.2024", "2024-03-25 00:00"]
_BAD_LINES = [
    "",
    " ",
    HEADER,
    "2024-03-26,1,2,3.00",
    "2024-03-26,1,2,3.00,x,y",
    '2024-03-26,1,2,3.00,"unclosed',
    '2024-03-26,1,2,3.00,stray"quote',
    '2024-03-26,1,2,3.00,"closed" early',
    '2024-03-26,1,2,3.00, "late"',
    "2024-03-26;1;2;3.00;x",
    ",,,,",
]


class _ExtractGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def day(self, start_date: str, end_date: str) -> date:
        start = date.fromisoformat(start_date)
        end = date.fromisoformat(end_date)
        return start + timedelta(self.random.randint(0, (end - start).days))

    def field(
        self, value: object, invalid_values: list[str | None] = _BAD_FIELDS
    ) -> str | None:
        return self.random.choices(
            [str(value), f" {value}  ", self.pick(invalid_values)], [40, 4, 1]
        )[0]

    def postings(self) -> list[tuple]:
        boundary_dates = [
            "2023-12-31",
            "2024-01-01",
            "2024-02-29",
            "2024-03-01",
            "2024-03-31",
            "2024-04-01",
        ]
        rows, account_ids = [], [*_IDS, 98, 99, None]
        for _ in range(700):
            random_day = self.day("2023-12-01", "2024-04-09")
            day = self.pick([random_day, date.fromisoformat(self.pick(boundary_dates))])
            entered_at = datetime.combine(day, datetime.min.time()) + timedelta(
                days=self.pick([0, 0, 0, 0, 1, -1, 20, 45]),
                seconds=self.pick([-900, -1, 0, 600, 1200, 1800, 3600]),
                microseconds=self.pick([0, 0, 1]),
            )
            debit_id, credit_id = (
                self.pick([1, 2, 1, 2, self.pick(account_ids)]) for _ in "dc"
            )
            if self.random.random() < 0.3:
                debit_id = self.pick(_IDS)
                credit_id = self.pick(_IDS)
            amount = self.pick([*_AMOUNTS, *_AMOUNTS, None])
            narrative = self.pick(TEXTS[:-1])
            category = self.pick([None, "", "fee", "loan"])
            rows.append(
                (day, debit_id, credit_id, amount, entered_at, narrative, category)
            )
        rows.append(
            (
                "2024-01-10",
                3,
                4,
                "9999999999999999.99",
                "2024-03-31 02:30:00",
                TEXTS[-1],
            )
        )
        rows.append(("2024-01-20", 15, 16, "7.00", "2024-01-20 09:00:00"))
        return (
            rows
            + [("2024-02-05", 1, 2, "10.00", "2024-02-05 12:00:00", "copy", "fee")]
            * 350
        )

    def accounts(self) -> list[tuple]:
        sides = {1: "A", 3: "A", 5: "A", 12: None, 13: "l", 14: "А"}
        ledgers = [*_LEDGERS, None, ""]
        currencies = [1, 1, 2, 3, 4, 9, None]
        return [
            (
                i,
                self.pick(TEXTS),
                self.pick(ledgers),
                sides.get(i, "L"),
                self.pick(currencies),
            )
            for i in [*_IDS, 15, 16, 17]
        ]

    def snapshots(self) -> list[tuple]:
        keys = {(date(2023, 12, 31), account_id) for account_id in [*_IDS[1:], 17, 99]}
        keys |= {
            (self.day("2023-12-20", "2024-04-05"), self.pick([*_IDS, 17]))
            for _ in range(90)
        }
        return [(*key, self.pick([*_AMOUNTS, None])) for key in sorted(keys)]

    def currency_legs(self) -> list[tuple]:
        legs = ["D", "D", "C", "C", "d", None]
        amounts = [*_AMOUNTS, None]
        return [
            (
                self.day("2023-12-25", "2024-04-05"),
                *map(self.pick, ([*_IDS, 99], legs, amounts, amounts)),
            )
            for _ in range(400)
        ] + [
            ("2024-03-31", account_id, "D", "0.01", "9999999999999.99")
            for account_id in _IDS
        ]

    def log(self) -> list[tuple]:
        midnight = datetime(2024, 3, 1)
        return [
            (
                self.pick(["a", "a", "A", "b "]),
                self.pick(["load", "load", "fill"]),
                self.pick([None, "ds.ft_posting_f"]),
                self.pick(["STARTED", "STARTED", "FAILED", "SUCCEEDED", "started"]),
                midnight
                + timedelta(
                    0, 300 * self.random.randint(-40, 40), self.pick([0, 0, 1, 999])
                ),
                self.pick([None, 0, 5, 7]),
                self.pick(TEXTS[:-1]),
            )
            for _ in range(300)
        ]

    def posting_lines(self) -> list[tuple]:
        def make_line(valid_only: bool) -> str:
            day = self.day("2024-03-24", "2024-04-08")
            amount = self.pick(_AMOUNTS)
            fields = [str(day), f"00{self.pick(_IDS)}", f'"{self.pick(_IDS)}"', amount]
            if not valid_only:
                if self.random.random() < 0.2:
                    return self.pick(_BAD_LINES)
                field_index = self.random.randrange(12)
                if field_index < 4:
                    fields[field_index] = self.pick(
                        ["", "n/a", '"1,5"', "1.005", "+1", *_BAD_DATES]
                    )
            narrative = self.pick(["", '""', " a ", '"a, ""b"""', "\\N", "#", '""""'])
            return ",".join([*fields, narrative])

        files = {
            "empty.csv": [],
            "clean.csv": [make_line(True) for _ in range(20)] * 2,
            "dirty one.csv": [make_line(False) for _ in range(150)] + _BAD_LINES,
        }
        return [
            (file_name, line_no, text)
            for file_name, lines in files.items()
            for line_no, text in enumerate([HEADER, *lines], start=1)
            if not text.startswith("2024-03-31")
        ]

    def enveloped(
        self, records: list[tuple], last_day: str = "2024-04-08"
    ) -> list[tuple]:
        rows = [
            (seq, self.day("2023-12-29", last_day), *r) for seq, r in enumerate(records)
        ]
        return rows + self.random.sample(rows, len(rows) // 10)

    def account_records(self) -> list[tuple]:
        return self.enveloped(
            [
                (
                    self.field(self.pick([1, 1, 1, "002", 4, 6, 12, 98])),
                    self.pick(TEXTS),
                    self.field(self.pick(_LEDGERS[:2])),
                    self.field(self.pick("AAAALa")),
                    self.field(self.pick([1, 1, 2])),
                )
                for _ in range(80)
            ]
            + [(str(100 + i), text, "40101", "L", "1") for i, text in enumerate(TEXTS)]
            * 2
        )

    def balance_records(self) -> list[tuple]:
        days = ["2023-12-31", "2024-02-29", "2024-04-02"]
        return self.enveloped(
            [
                (
                    self.field(self.pick(days), _BAD_DATES),
                    self.field(self.pick(_IDS)),
                    self.field(self.pick([*_AMOUNTS, "10", "010.0", "-0"])),
                )
                for _ in range(120)
            ]
        )

    def currency_records(self) -> list[tuple]:
        choices = (
            [1, 2, 3, 9],
            ["001", "840", "36"],
            ["true", "FALSE", "True", "yes", "falſe"],
        )
        return self.enveloped(
            [tuple(self.field(self.pick(c)) for c in choices) for _ in range(25)]
        )

    def rate_records(self) -> list[tuple]:
        rates = [
            "2",
            "2,000001",
            "0,000003",
            "80",
            "1,6",
            "0",
            "-1",
            "1.5",
            "999999999999,999999",
        ]
        return self.enveloped(
            [
                (
                    self.field(self.pick([2, 3, 9])),
                    self.field(
                        f"{self.day('2023-12-25', '2024-04-05'):%d.%m.%Y}",
                        ["31.02.2024"],
                    ),
                    self.field(self.pick(rates)),
                )
                for _ in range(90)
            ]
        )

    def form101_records(self) -> list[tuple]:
        periods = [
            ("2023-01-01", "2023-01-31"),
            ("2023-01-15", "2023-01-31"),
            ("2023-02-01", "2023-02-28"),
            ("2023-04-30", "2023-04-01"),
        ]
        amounts = ["0", "1.00", "1", "2.0", "-1", "9" * 26 + ".99"]
        return self.enveloped(
            [
                (
                    *(self.field(day, _BAD_DATES) for day in self.pick(periods)),
                    self.field(self.pick(_LEDGERS[:3])),
                    self.field(self.pick("AL")),
                    *(self.field(self.pick(amounts)) for _ in tables.FORM101_AMOUNTS),
                )
                for _ in range(140)
            ],
            last_day="2023-12-31",
        )


def write_extract(output_dir: Path, seed: int = 7, empty: bool = False) -> str:
    """Write every extract table as Parquet. If ``empty`` is set, write only the schemas."""
    generator = _ExtractGenerator(seed)
    currencies = [
        (1, "001", True),
        (2, "840", False),
        (3, None, None),
        (4, "002", True),
    ]
    chart = [
        ("0", None, "top"),
        ("01", "0", None),
        ("01101", "01", "has accounts and a child"),
        ("01102", "01101", "deep"),
        ("4", "40101", "in a cycle"),
        ("401", "4", "in a cycle"),
        ("40101", "401", "in a cycle"),
        ("40102", "missing", "lost its parent"),
        ("9", "9", "its own parent"),
    ]
    rows_by_table = {
        tables.POSTINGS: generator.postings(),
        tables.ACCOUNTS: generator.accounts(),
        tables.SNAPSHOTS: generator.snapshots(),
        tables.ETL_LOG: generator.log(),
        tables.CURRENCIES: currencies,
        tables.CHART: chart,
    }
    raw_feeds = {
        "account_csv": (feeds.ACCOUNT_FEED, generator.account_records()),
        "balance_csv": (feeds.BALANCE_FEED, generator.balance_records()),
        "currency_csv": (feeds.CURRENCY_FEED, generator.currency_records()),
        "rate_csv": (feeds.RATE_FEED, generator.rate_records()),
        "f101_csv": (feeds.FORM101_FEED, generator.form101_records()),
    }
    rows_by_table[tables.CURRENCY_LEGS] = generator.currency_legs()
    rows_by_table[tables.CURRENCY_SNAPSHOTS] = generator.snapshots()
    rows_by_table[tables.FILING_RULES] = [
        ("01101", "K2", "A", False, "0", "9"),
        ("40101", "K1"),
        ("40102",),
    ]
    datasets = {
        table.table_name: (table.columns, rows) for table, rows in rows_by_table.items()
    }
    for name, (feed, rows) in raw_feeds.items():
        datasets[name] = (
            dict.fromkeys(feed.columns, "string") | feeds.ENVELOPE_COLUMNS,
            rows,
        )
    line_columns = {"file_name": "string", "line_no": "bigint", "line_text": "string"}
    datasets["posting_csv"] = (line_columns, generator.posting_lines())
    for name, (columns, rows) in datasets.items():
        table = arrow_table(columns, [] if empty else rows)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)
