"""Month-end close pipeline: load source files, build marts, then export and verify Form 101."""

from collections.abc import Mapping
from datetime import date

from ledger_marts.ledger.books import Books
from ledger_marts.period import Period
from ledger_marts.plans.exchange import export_form101, reimport_form101
from ledger_marts.plans.load import load_sources
from ledger_marts.plans.marts import (
    reopen_books_from_mart,
    refresh_balance_mart,
    refresh_form101_mart,
    refresh_turnover_mart,
    require_opening_snapshot,
)
from ledger_marts.plans.run_log import RunLog
from ledger_marts.sources.feeds import Feed
from ledger_marts.sources.tables import (
    BALANCE_MART,
    FORM101,
    FORM101_IMPORTED,
    TURNOVER_MART,
)
from ledger_marts.sources.warehouse import Warehouse


def build_marts(
    warehouse: Warehouse,
    opening_date: date,
    period: Period,
    log: RunLog,
    from_mart: bool = False,
    from_zero: bool = False,
) -> None:
    """Refresh the turnover mart from the detail tables, then derive the balance and Form 101 marts.

    Balances are rolled forward from ``opening_date``, which picks up all backdated postings. With
    ``from_mart``, they start from the stored balances of the day before the period, which reads far
    less data. A snapshot for the opening date is required unless ``from_zero`` is set.
    """
    if not from_zero:
        require_opening_snapshot(warehouse, opening_date)
    books = Books(warehouse.read, opening_date)
    if from_mart:
        books = reopen_books_from_mart(warehouse, books, period.eve)
    postings = books.postings
    log.run(
        "fill_turnover",
        TURNOVER_MART,
        lambda: refresh_turnover_mart(warehouse, postings, period),
    )
    turnover = warehouse.read(TURNOVER_MART)
    log.run(
        "fill_balance",
        BALANCE_MART,
        lambda: refresh_balance_mart(warehouse, books, period, turnover),
    )
    log.run(
        "fill_form101",
        FORM101,
        lambda: refresh_form101_mart(warehouse, books, period, turnover),
    )


def close_period(
    warehouse: Warehouse,
    sources: Mapping[Feed, str],
    delivered: Period | None,
    opening_date: date,
    period: Period,
    export_folder: str,
    log: RunLog | None = None,
    from_mart: bool = False,
    from_zero: bool = False,
) -> None:
    """Load the sources, rebuild the marts for ``period``, then export and reimport Form 101.

    ``delivered`` is the date range covered by the posting files. Every step is logged, the run
    stops at the first failure, and a resumed run restarts from the incomplete step.
    """
    log = log or RunLog(warehouse)
    load_sources(warehouse, sources, delivered, log)
    build_marts(warehouse, opening_date, period, log, from_mart, from_zero)
    log.run("export_form101", None, lambda: export_form101(warehouse, export_folder))
    log.run(
        "import_form101",
        FORM101_IMPORTED,
        lambda: reimport_form101(warehouse, export_folder),
    )
