"""Form 101 regulatory filing: grouped by chapter, in thousands, with validation checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_marts.reports.form101 import round_to_thousands
from ledger_marts.sources.folders import materialize
from ledger_marts.sources.tables import (
    FORM101_AMOUNTS,
    FORM101_MEASURES,
    FORM101_PERIOD,
)

_HAS_FOREIGN_AMOUNTS = " OR ".join(
    f"{measure}_foreign <> 0" for measure in FORM101_MEASURES
)
# Failure conditions for each ledger account line, by check name. Evaluated before rounding.
LINE_CHECKS = {
    "not_in_chart": "in_chart IS NULL",
    "no_chapter": "in_chart AND chapter IS NULL",
    "negative_balance": "least(opening_local, opening_foreign, closing_local, closing_foreign) < 0",
    "negative_turnover": "least(debit_local, debit_foreign, credit_local, credit_foreign) < 0",
    "wrong_side": "side <> required_side",
    "foreign_not_allowed": f"NOT allow_foreign AND ({_HAS_FOREIGN_AMOUNTS})",
    "below_minimum": "closing_total < min_closing",
    "above_maximum": "closing_total > max_closing",
}
# Checks on the balance totals. Each fails if its expression does not sum to 0 for a period.
BALANCE_CHECKS = {
    "opening_unbalanced": "IF(side = 'A', opening_total, -opening_total)",
    "turnover_unbalanced": "debit_total - credit_total",
    "closing_unbalanced": "IF(side = 'A', closing_total, -closing_total)",
}


def prepare_filing(report: DataFrame, chart: DataFrame, rules: DataFrame) -> DataFrame:
    """Format each period's report as numbered lines and validate it for filing.

    The regulator's ``rules`` map each ledger account to a chapter and may require a side, prohibit
    foreign currency or bound the closing balance; null means no constraint. Titles come from the
    bank's ``chart`` of accounts.

    Each chapter lists assets and then liabilities, each followed by a 'chapter_total'. The period
    ends with a 'balance_total' per side. Totals sum the rounded lines, so both rows and columns
    reconcile. ``findings`` lists a line's failed checks, and a period is ``accepted`` if it has
    none. The line numbering window is partitioned by period, so it only spans a single form.
    """
    titles = chart.selectExpr("ledger_account", "title", "true AS in_chart")
    checked_lines = (
        report.join(titles, "ledger_account", "left")
        .join(rules, "ledger_account", "left")
        .withColumn("findings", _list_failed_checks(LINE_CHECKS))
        .withColumns(
            {name: F.expr(expression) for name, expression in BALANCE_CHECKS.items()}
        )
    )
    lines = materialize(round_to_thousands(checked_lines))
    check_results = lines.groupBy(*FORM101_PERIOD).agg(
        _list_failed_checks(
            {name: f"sum({name}) <> 0" for name in BALANCE_CHECKS}
        ).alias("imbalances"),
        F.count("findings").alias("faulty_lines"),
    )
    sums = [F.expr(f"sum({name}) AS {name}") for name in FORM101_AMOUNTS]
    side_keys = [*FORM101_PERIOD, "side"]
    subtotals = lines.groupingSets(
        [[*side_keys, "chapter"], side_keys], *side_keys, "chapter"
    ).agg(
        F.expr(
            "IF(grouping(chapter) = 0, 'chapter_total', 'balance_total') AS line_type"
        ),
        *sums,
    )
    account_lines = lines.withColumn("line_type", F.lit("account"))
    form = account_lines.unionByName(subtotals, allowMissingColumns=True)
    line_order_window = Window.partitionBy(*FORM101_PERIOD).orderBy(
        F.expr("line_type = 'balance_total'"),
        F.asc_nulls_last("chapter"),
        "side",
        "line_type",
        F.asc_nulls_last("ledger_account"),
    )
    return (
        form.join(check_results, list(FORM101_PERIOD))
        .withColumn("line_no", F.row_number().over(line_order_window))
        .selectExpr(
            *FORM101_PERIOD,
            "line_no",
            "line_type",
            "chapter",
            "side",
            "ledger_account",
            "title",
            *FORM101_AMOUNTS,
            "IF(line_type = 'balance_total', imbalances, findings) AS findings",
            "imbalances IS NULL AND faulty_lines = 0 AS accepted",
        )
    )


def _list_failed_checks(checks: dict[str, str]) -> Column:
    failures_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return F.expr(f"nullif(concat_ws(',', {failures_sql}), '')")
