"""Refresh, incrementally update and repair the turnover, balance and Form 101 marts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ledger_marts.ledger.accounts import filter_balance_accounts
from ledger_marts.ledger.balances import (
    carry_forward,
    compute_daily_balances,
    compute_opening_balances,
)
from ledger_marts.ledger.books import Books
from ledger_marts.ledger.form101 import build_form101
from ledger_marts.ledger.turnover import compute_daily_turnover, explode_posting_legs
from ledger_marts.period import Period, on_days
from ledger_marts.sources.folders import materialize, materialize_with_metrics
from ledger_marts.sources.tables import (
    ACCOUNTS,
    BALANCE_MART,
    FORM101,
    SNAPSHOTS,
    TURNOVER_MART,
)
from ledger_marts.sources.warehouse import Warehouse, WarehouseError


def require_opening_snapshot(warehouse: Warehouse, opening_date: date) -> None:
    """Raise if the date has no snapshot, since every account would silently open at 0."""
    if warehouse.read_days(SNAPSHOTS, [opening_date]).isEmpty():
        raise WarehouseError(
            f"{SNAPSHOTS.name} has no snapshot of the opening date {opening_date}"
        )


def refresh_turnover_mart(
    warehouse: Warehouse, postings: DataFrame, period: Period
) -> int:
    """Overwrite the period's days in the turnover mart and return the number of rows written."""
    return warehouse.replace_days(
        TURNOVER_MART, compute_daily_turnover(postings, period), period.days()
    )


def refresh_balance_mart(
    warehouse: Warehouse,
    books: Books,
    period: Period,
    turnover: DataFrame | None = None,
) -> int:
    """Overwrite the period's days in the balance mart and return the number of rows written.

    If the turnover mart is up to date, pass it as ``turnover`` to avoid rescanning the postings.
    """
    turnover = (
        explode_posting_legs(books.postings, period) if turnover is None else turnover
    )
    balances = compute_daily_balances(
        compute_opening_balances(books, period.start), turnover, period
    )
    return warehouse.replace_days(BALANCE_MART, balances, period.days())


def refresh_form101_mart(
    warehouse: Warehouse,
    books: Books,
    period: Period,
    turnover: DataFrame | None = None,
) -> int:
    """Overwrite the report for each month in the period.

    See :func:`refresh_balance_mart` for ``turnover``.
    """
    return warehouse.overwrite(FORM101, build_form101(books, period, turnover))


def reopen_books_from_mart(
    warehouse: Warehouse, books: Books, opening_date: date
) -> Books:
    """Reopen the books from the mart's balances for ``opening_date`` to avoid scanning history.

    Earlier postings are read only if accounts have been added since then, because a late-arriving
    account may already have postings.
    """
    if opening_date == books.opening_date:
        return books
    _require_balances(warehouse, books, [opening_date])
    balances = warehouse.read_days(BALANCE_MART, [opening_date])
    new_accounts = filter_balance_accounts(books.accounts).join(
        balances, "account_id", "left_anti"
    )
    if not new_accounts.isEmpty():
        backfilled_balances = compute_opening_balances(
            books.with_table(ACCOUNTS, new_accounts), opening_date + timedelta(1)
        )
        balances = balances.unionByName(
            materialize(_opening_to_balances(backfilled_balances, opening_date))
        )
    return Books(books.with_table(SNAPSHOTS, balances).read, opening_date=opening_date)


def extend_marts(warehouse: Warehouse, books: Books, day: date) -> int:
    """Incrementally add or overwrite one day in the turnover and balance marts.

    Applies the day's postings to the previous day's stored balances. Later days are not updated.
    Returns the number of balance rows written.
    """
    period = Period(day, day)
    opening_balances = compute_opening_balances(
        reopen_books_from_mart(warehouse, books, period.eve), day
    )
    refresh_turnover_mart(warehouse, books.postings, period)
    closing_balances = carry_forward(
        opening_balances, warehouse.read_days(TURNOVER_MART, [day])
    )
    return warehouse.replace_days(
        BALANCE_MART, _opening_to_balances(closing_balances, day), [day]
    )


def _opening_to_balances(opening_balances: DataFrame, balance_date: date) -> DataFrame:
    return opening_balances.selectExpr(
        f"DATE '{balance_date}' AS on_date", "account_id", "opening AS balance"
    )


def _require_balances(warehouse: Warehouse, books: Books, days: list[date]) -> None:
    warehouse.create(TURNOVER_MART, BALANCE_MART)
    missing_days = set(days) - warehouse.days(BALANCE_MART)
    if missing_days and not filter_balance_accounts(books.accounts).isEmpty():
        raise WarehouseError(
            f"cannot go on before the balances of {min(missing_days)} are computed"
        )


def repair_marts(
    warehouse: Warehouse, books: Books, late_postings: DataFrame, period: Period
) -> DataFrame:
    """Apply late-arriving postings to the turnover and balance marts and return changed balances.

    ``books`` must already include ``late_postings``, and ``period`` is the range the marts cover.
    Only accounts referenced by the late postings are recomputed, from the first affected day.
    Values are recomputed rather than incremented, so the repair is idempotent and safe to retry.
    A stored Form 101 stays as filed; use :func:`refresh_form101_mart` to restate it.
    """
    _require_balances(warehouse, books, period.days())
    late_keys = explode_posting_legs(
        late_postings, books.since_opening(period.end)
    ).select(*TURNOVER_MART.keys)
    affected_keys, metrics = materialize_with_metrics(
        late_keys.distinct(), days="collect_set(on_date)"
    )
    affected_days = sorted(metrics["days"])

    days_in_period = [day for day in affected_days if day >= period.start]
    turnover = compute_daily_turnover(
        books.postings.filter(on_days("posting_date", days_in_period))
    )
    warehouse.upsert(
        TURNOVER_MART,
        turnover.join(affected_keys, list(TURNOVER_MART.keys), "left_semi"),
    )

    repair_period = Period(
        max(min(affected_days, default=period.end), period.start), period.end
    )
    account_ids = affected_keys.select("account_id").distinct()
    affected_books = books.with_table(
        ACCOUNTS, books.accounts.join(account_ids, "account_id", "left_semi")
    )
    affected_turnover = warehouse.read(TURNOVER_MART).join(
        account_ids, "account_id", "left_semi"
    )
    new_balances = compute_daily_balances(
        compute_opening_balances(affected_books, period.start),
        affected_turnover,
        period,
    )
    old_balances = warehouse.read_days(BALANCE_MART, repair_period.days()).join(
        account_ids, "account_id", "left_semi"
    )
    changed_balances = materialize(
        new_balances.filter(repair_period.covers("on_date"))
        .withColumnRenamed("balance", "new_balance")
        .join(
            old_balances.withColumnRenamed("balance", "old_balance"),
            list(BALANCE_MART.keys),
            "left",
        )
        .filter("old_balance IS DISTINCT FROM new_balance")
        .select("on_date", "account_id", "old_balance", "new_balance")
    )
    warehouse.upsert(
        BALANCE_MART, changed_balances.withColumnRenamed("new_balance", "balance")
    )
    return changed_balances
