"""Exact money arithmetic. Arguments are SQL expressions; amounts are never cast to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def cast_to_total(amount: str) -> Column:
    """Cast an amount to the decimal type used by marts and reports, replacing null with 0."""
    return F.expr(f"CAST(coalesce({amount}, 0) AS {TOTAL_TYPE})")


def total(amount: str, condition: str | None = None) -> Column:
    """Sum a group's amounts, optionally filtered by ``condition``; return 0 if there are none."""
    return cast_to_total(
        f"sum({amount}) FILTER (WHERE {condition})" if condition else f"sum({amount})"
    )


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and alias the result to the original column name."""
    # Filtering out nulls avoids re-encoding a high-precision decimal when the sum is unchanged.
    return [total(name, f"{name} IS NOT NULL").alias(name) for name in columns]


def sign_by_side(net_debit: str) -> Column:
    """Convert a net debit (debits minus credits) to a balance change using the row's ``side``.

    Debits increase an asset (A) and decrease a liability (L). Any other side returns null.
    """
    return F.expr(
        f"CASE side WHEN 'A' THEN {net_debit} WHEN 'L' THEN -({net_debit}) END"
    )


def divide_to_cents(amount: str, divisor: str) -> Column:
    """Divide ``amount`` by a positive ``divisor``, rounding once to cents, half away from zero.

    Spark rounds high-precision decimal division to six places, so rounding again would turn
    0.0049996 into 0.01. Multiplying by the divisor is exact and detects a result one cent too high.
    """
    abs_amount = f"abs(CAST({amount} AS {TOTAL_TYPE}))"
    estimate = f"CAST({abs_amount} / ({divisor}) AS {TOTAL_TYPE})"
    min_half_cents = f"CAST({estimate} * 200 - 1 AS decimal(30,0))"
    quotient = (
        f"{estimate} - IF({min_half_cents} * ({divisor}) > {abs_amount} * 200, 0.01, 0)"
    )
    return F.expr(f"CAST(({quotient}) * IF({amount} < 0, -1, 1) AS {TOTAL_TYPE})")
