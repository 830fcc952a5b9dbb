"""Warehouse table definitions: ``ds`` holds detail data, ``dm`` marts and ``logs`` the audit trail."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from ledger_marts.functions.money import AMOUNT_TYPE, TOTAL_TYPE


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: ``schema.name``, columns with Spark types, primary key and partitioning.

    Rows are sorted by ``cluster_by`` within each partition to enable data skipping.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown_cols = {*self.keys, *self.partition_by, *self.cluster_by} - set(
            self.columns
        )
        if unknown_cols:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_cols))}"
            )

    @property
    def schema_name(self) -> str:
        return self.name.rpartition(".")[0]

    @property
    def table_name(self) -> str:
        return self.name.rpartition(".")[2]

    @property
    def day_column(self) -> str:
        """The table's only partition column, which must be a date."""
        if [self.columns[name] for name in self.partition_by] != ["date"]:
            raise ValueError(f"{self.name} is not partitioned by day")
        return self.partition_by[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


ACCOUNTS = Table(
    "ds.md_account_d",
    {
        "account_id": "bigint",
        "account_name": "string",
        "ledger_account": "string",
        "side": "string",
        "currency_id": "bigint",
    },
    keys=("account_id",),
)
CURRENCIES = Table(
    "ds.md_currency_d",
    {"currency_id": "bigint", "currency_code": "string", "is_local": "boolean"},
    keys=("currency_id",),
)
RATES = Table(
    "ds.md_rate_d",
    {"currency_id": "bigint", "rate_date": "date", "rate": "decimal(18,6)"},
    keys=("currency_id", "rate_date"),
)
CHART = Table(
    "ds.md_ledger_d",
    {"ledger_account": "string", "parent_account": "string", "title": "string"},
    keys=("ledger_account",),
)
SNAPSHOTS = Table(
    "ds.ft_balance_f",
    {"on_date": "date", "account_id": "bigint", "balance": AMOUNT_TYPE},
    keys=("on_date", "account_id"),
    partition_by=("on_date",),
)
POSTINGS = Table(
    "ds.ft_posting_f",
    {
        "posting_date": "date",
        "debit_account_id": "bigint",
        "credit_account_id": "bigint",
        "amount": AMOUNT_TYPE,
        "entered_at": "timestamp_ntz",
        "narrative": "string",
        "category": "string",
    },
    partition_by=("posting_date",),
)
CURRENCY_LEGS = Table(
    "ds.ft_currency_leg_f",
    {
        "posting_date": "date",
        "account_id": "bigint",
        "leg": "string",
        "amount": AMOUNT_TYPE,
        "amount_in_currency": AMOUNT_TYPE,
    },
    partition_by=("posting_date",),
)
CURRENCY_SNAPSHOTS = Table(
    "ds.ft_currency_balance_f",
    {"on_date": "date", "account_id": "bigint", "balance_in_currency": AMOUNT_TYPE},
    keys=("on_date", "account_id"),
    partition_by=("on_date",),
)
FILING_RULES = Table(
    "ds.md_filing_rule_d",
    {
        "ledger_account": "string",
        "chapter": "string",
        "required_side": "string",
        "allow_foreign": "boolean",
        "min_closing": AMOUNT_TYPE,
        "max_closing": AMOUNT_TYPE,
    },
    keys=("ledger_account",),
)
ACCOUNT_HISTORY = Table(
    "ds.md_account_history_d",
    {**ACCOUNTS.columns, "valid_from": "date", "valid_to": "date"},
    keys=("account_id", "valid_from"),
)

ETL_LOG = Table(
    "logs.etl_log",
    {
        "run_id": "string",
        "step": "string",
        "target_table": "string",
        "status": "string",
        "logged_at": "timestamp_ntz",
        "rows_written": "bigint",
        "error_text": "string",
    },
)
QUARANTINE = Table(
    "logs.quarantine",
    {
        "target_table": "string",
        "delivery": "string",
        "file_name": "string",
        "line_no": "bigint",
        "record": "string",
        "reject_reason": "string",
    },
    partition_by=("target_table", "delivery"),
)

TURNOVER_MART = Table(
    "dm.dm_account_turnover_f",
    {
        "on_date": "date",
        "account_id": "bigint",
        "debit": TOTAL_TYPE,
        "credit": TOTAL_TYPE,
    },
    keys=("on_date", "account_id"),
    partition_by=("on_date",),
)
BALANCE_MART = Table(
    "dm.dm_account_balance_f",
    {"on_date": "date", "account_id": "bigint", "balance": TOTAL_TYPE},
    keys=("on_date", "account_id"),
    partition_by=("on_date",),
)
BALANCE_INTERVALS = Table(
    "dm.dm_balance_interval_f",
    {
        "account_id": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "balance": TOTAL_TYPE,
    },
    keys=("account_id", "valid_from"),
)

FORM101_PERIOD = ("period_start", "period_end")
FORM101_MEASURES = ("opening", "debit", "credit", "closing")
FORM101_PARTS = ("local", "foreign", "total")
FORM101_AMOUNTS = tuple(
    f"{name}_{part}" for name in FORM101_MEASURES for part in FORM101_PARTS
)
FORM101 = Table(
    "dm.dm_f101_round_f",
    {
        "period_start": "date",
        "period_end": "date",
        "ledger_account": "string",
        "side": "string",
        **dict.fromkeys(FORM101_AMOUNTS, TOTAL_TYPE),
    },
    keys=(*FORM101_PERIOD, "ledger_account", "side"),
    partition_by=FORM101_PERIOD,
)
FORM101_IMPORTED = replace(FORM101, name="dm.dm_f101_round_f_v2")

STORED_TABLES = (ACCOUNTS, CURRENCIES, SNAPSHOTS, POSTINGS, ETL_LOG)
MART_TABLES = (TURNOVER_MART, BALANCE_MART, FORM101, FORM101_IMPORTED)
