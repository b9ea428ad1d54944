"""Named quality rules, written as SQL conditions. A rule fails unless it is true, so null fails."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    try_divide,
    when,
)

Rules = Mapping[str, str]

VALUE_RULES: Rules = {
    "price_positive": "close > 0",
    "volume_present": "volume IS NOT NULL",
    "symbol_present": "symbol IS NOT NULL",
}
BAR_RULES: Rules = {**VALUE_RULES, "time_present": "trade_date IS NOT NULL"}
TRADE_RULES: Rules = {
    **VALUE_RULES,
    "price_positive": "price > 0",
    "time_present": "event_ts IS NOT NULL",
}
EVENT_RULES: Rules = {**TRADE_RULES, "seq_present": "seq IS NOT NULL"}

ACTIONS = ("quarantine", "warn", "fail")


def passes(rules: Rules) -> Column:
    """A filter for the rows that pass every rule, in a form that reaches the file scan."""
    return reduce(Column.__and__, map(expr, rules.values()), lit(True))


def fails(condition: str | Column) -> Column:
    return ~(expr(condition) if isinstance(condition, str) else condition).eqNullSafe(
        True
    )


def failed_rules(rules: Rules) -> Column:
    """The names of the rules that a row fails, alphabetically."""
    names = [
        when(fails(rules[name]), array(lit(name))).otherwise(array())
        for name in sorted(rules)
    ]
    return concat(array().cast("array<string>"), *names)


def apply_expectations(
    rows: DataFrame, rules: Rules, action: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """The rows to keep, and the failing rows with their ``failed_rules``.

    ``quarantine`` keeps the rows that pass. ``warn`` keeps all rows and tags them. ``fail`` makes
    any action on the kept rows raise at the first failing one.
    """
    if action not in ACTIONS:
        raise ValueError(f"The action must be one of {ACTIONS}, not {action!r}.")
    tagged = rows.withColumn("failed_rules", failed_rules(rules))
    rejected = tagged.filter(fails(passes(rules)))
    if action == "warn":
        return tagged, rejected
    if action == "fail":
        complaint = concat(
            lit("A row fails the quality rules "), array_join(failed_rules(rules), ", ")
        )
        return (
            rows.filter(when(passes(rules), True).otherwise(raise_error(complaint))),
            rejected,
        )
    return rows.filter(passes(rules)), rejected


def quality_report(rows: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Passes and failures of each rule in each group ``by``, from one pass over ``rows``.

    Without groups there is a row per rule even without input.
    """
    failures = [
        struct(lit(name).alias("rule"), count_if(fails(rules[name])).alias("n_failed"))
        for name in rules
    ]
    totals = rows.groupBy(*by).agg(
        count("*").alias("n_rows"), array(*failures).alias("failures")
    )
    return totals.select(*by, "n_rows", inline("failures")).select(
        *by,
        "rule",
        (col("n_rows") - col("n_failed")).alias("n_passed"),
        "n_failed",
        try_divide("n_failed", "n_rows").alias("fail_rate"),
    )


def validate_deliveries(
    rows: DataFrame,
    delivery: Sequence[str],
    rules: Rules,
    counters: Mapping[str, str],
    max_fail_rate: float,
) -> DataFrame:
    """Per delivery: its failures, and whether at most ``max_fail_rate`` of its rows fail any rule.

    ``counters`` names the column that counts each rule's failures. The limit is taken as the
    decimal it is written as and compared exactly; 0 refuses a delivery on any failure.
    """
    limit = Fraction(str(max_fail_rate))
    if not 0 <= limit <= 1:
        raise ValueError(f"The limit must lie between 0 and 1, not {max_fail_rate}.")
    counts = rows.groupBy(*delivery).agg(
        count("*").alias("n_rows"),
        *[
            count_if(fails(rules[name])).alias(column)
            for name, column in counters.items()
        ],
        count_if(fails(passes(rules))).alias("n_failed"),
    )
    n_failed, n_rows = (
        col(name).cast("decimal(19,0)") for name in ("n_failed", "n_rows")
    )
    return counts.withColumns(
        {
            "accepted": n_failed * limit.denominator <= n_rows * limit.numerator,
            "failed_rules": failed_rules(
                {name: f"{column} = 0" for name, column in counters.items()}
            ),
        }
    )
