"""Data quality rules, the pre-scoring quality gate, and quarantine of invalid rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    length,
    lit,
    struct,
    when,
)

from cardsift.functions.hashing import fingerprint
from cardsift.functions.metrics import sum_or_zero
from cardsift.operators.lookup import lookup
from cardsift.operators.staging import filter_not_null


class Rule(NamedTuple):
    """A check on one column. ``broken_by`` is a SQL predicate matching invalid rows, or None for uniqueness."""

    name: str
    column: str
    broken_by: str | None = None


def unique(column: str) -> Rule:
    return Rule("unique", column)


def not_null(column: str) -> Rule:
    return Rule("not_null", column, f"{column} IS NULL")


def accepted_values(column: str, values: Sequence[int]) -> Rule:
    return Rule(
        "accepted_values", column, f"{column} NOT IN ({', '.join(map(str, values))})"
    )


def no_negative_amounts(column: str) -> Rule:
    return Rule("no_negative_amounts", column, f"{column} < 0")


# Data quality rules for each layer.
DATA_TESTS = {
    "staged": (
        unique("transaction_id"),
        not_null("transaction_id"),
        not_null("customer_id"),
        not_null("transaction_amount"),
        not_null("transaction_timestamp"),
    ),
    "features": (
        unique("transaction_id"),
        not_null("transaction_id"),
        not_null("customer_id"),
        not_null("transaction_amount"),
        not_null("is_fraud"),
        accepted_values("is_fraud", (0, 1)),
        no_negative_amounts("transaction_amount"),
    ),
    "predictions": (unique("transaction_id"), not_null("transaction_id")),
}

# Quarantine rules for raw rows, keyed by reason, in reporting order.
QUARANTINE_REASONS = {
    "null_id": not_null("trans_num"),
    "duplicate_id": unique("trans_num"),
    "null_customer": not_null("cc_num"),
    "null_timestamp": not_null("trans_date_trans_time"),
    "null_amount": not_null("amt"),
    "negative_amount": no_negative_amounts("amt"),
    "null_label": not_null("is_fraud"),
    "bad_label": accepted_values("is_fraud", (0, 1)),
}

# Rules on feature rows that block scoring, and the equivalent quarantine rules for raw rows.
GATE_RULES = {
    "null_customer": not_null("customer_id"),
    "negative_amount": no_negative_amounts("transaction_amount"),
}
GATE_REASONS = {reason: QUARANTINE_REASONS[reason] for reason in GATE_RULES}


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their ``count``."""
    return filter_not_null(rows, column).groupBy(column).count().filter("count > 1")


def rule_report(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations per rule: duplicated values for uniqueness rules, invalid rows for the others.

    All row-level rules share one scan and need no shuffle.
    """

    def count_violations(rule: Rule) -> Column:
        if rule.broken_by:
            return count_if(expr(rule.broken_by))
        return find_duplicate_values(rows, rule.column).agg(F.count("*")).scalar()

    results = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            count_violations(rule).alias("violations"),
        )
        for rule in rules
    ]
    report = rows.agg(array(results).alias("results")).select(inline("results"))
    return report.withColumn("passed", F.col("violations") == 0)


def with_broken_rules(rows: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Add ``broken_rules``, the comma-separated names of the rules each row violates (empty if none)."""
    flagged_df, violation_cols = rows, []
    for name, rule in rules.items():
        if rule.broken_by:
            violation_cols.append(when(expr(rule.broken_by), name))
        else:
            flag_col = f"_repeated_{rule.column}"
            duplicates = find_duplicate_values(rows, rule.column).select(
                rule.column, lit(name).alias(flag_col)
            )
            flagged_df = lookup(flagged_df, duplicates, [rule.column], keys_like=rows)
            violation_cols.append(F.col(flag_col))
    return flagged_df.select(
        *rows.columns, concat_ws(",", *violation_cols).alias("broken_rules")
    )


def quarantine(
    rows: DataFrame, rules: Mapping[str, Rule]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and quarantined rows. Quarantined rows include ``broken_rules``."""
    checked_df = with_broken_rules(rows, rules)
    is_valid = F.col("broken_rules") == ""
    return checked_df.filter(is_valid).drop("broken_rules"), checked_df.filter(
        ~is_valid
    )


class ValidationResult(NamedTuple):
    """Counts from a single validation pass over a table.

    ``violations`` is counted as in ``rule_report``. A row is failing if it violates any rule or has a duplicate
    id, and blocking if it violates one of ``GATE_RULES``. ``duplicate_rows`` is total rows minus distinct ids.
    """

    violations: dict[Rule, int]
    failing_rows: int
    blocking_rows: int
    duplicate_rows: int


def validate_rows(rows: DataFrame, rules: Sequence[Rule]) -> ValidationResult:
    """Validate staged or feature rows against ``rules`` and ``GATE_RULES`` in a single aggregation by id."""
    conditions = sorted({rule.broken_by for rule in rules if rule.broken_by})
    counts_by_id = rows.groupBy("transaction_id").agg(
        F.count("*").alias("rows"),
        count_if(expr(" OR ".join(conditions))).alias("failing"),
        count_if(
            expr(" OR ".join(rule.broken_by for rule in GATE_RULES.values()))
        ).alias("blocking"),
        array([count_if(expr(condition)) for condition in conditions]).alias("broken"),
    )
    is_duplicate = expr("transaction_id IS NOT NULL AND rows > 1")
    failing, blocking, duplicates, duplicate_id_count, *violation_counts = (
        counts_by_id.agg(
            sum_or_zero(when(is_duplicate, F.col("rows")).otherwise(F.col("failing"))),
            sum_or_zero("blocking"),
            sum_or_zero("rows") - F.count("transaction_id"),
            count_if(is_duplicate),
            *(sum_or_zero(F.col("broken")[i]) for i in range(len(conditions))),
        ).first()
    )
    counts = {None: duplicate_id_count, **dict(zip(conditions, violation_counts))}
    return ValidationResult(
        {rule: counts[rule.broken_by] for rule in rules}, failing, blocking, duplicates
    )


def gate(features: DataFrame) -> DataFrame:
    """Return a one-row report of whether the features pass the quality gate. Duplicate ids are only a warning."""
    totals = features.agg(
        F.count("*").alias("total_rows"),
        count_distinct("transaction_id").alias("unique_transactions"),
        (F.count("*") - count_distinct("transaction_id")).alias("duplicate_rows"),
        count_if(expr(GATE_RULES["negative_amount"].broken_by)).alias(
            "negative_amounts"
        ),
        count_if(expr(GATE_RULES["null_customer"].broken_by)).alias("null_customers"),
    )
    return totals.selectExpr(
        "*",
        "negative_amounts = 0 AND null_customers = 0 AS passed",
        "duplicate_rows > 0 AS duplicate_warning",
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Report, for each duplicate id, whether its rows are exact duplicates or conflicting records.

    Only ids are shuffled to find the duplicates; the few matching rows are then compared in full.
    """
    duplicates = lookup(
        raw, find_duplicate_values(raw, "trans_num"), ["trans_num"], "semi"
    )
    version_count = count_distinct("_version")
    return (
        duplicates.withColumn("_version", fingerprint(raw.schema))
        .groupBy(F.col("trans_num").alias("transaction_id"))
        .agg(
            F.count("*").alias("row_count"),
            version_count.alias("version_count"),
            (version_count > 1).alias("conflicting"),
            F.min("trans_date_trans_time").alias("first_time"),
            F.max("trans_date_trans_time").alias("last_time"),
            F.min("amt").alias("min_amount"),
            F.max("amt").alias("max_amount"),
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Profile each column: null count, exact cardinality, top value frequency and string lengths.

    The table is unpivoted in one scan, and equal values are aggregated before the shuffle. Each data
    type has its own value column, which avoids a lossy cast to string.
    """
    dtypes = sorted({dtype for _, dtype in rows.dtypes} | {"string"})
    value_cols = {dtype: f"value_{position}" for position, dtype in enumerate(dtypes)}

    def to_struct(position: int, name: str, dtype: str) -> str:
        values = [
            f"{f'`{name}`' if t == dtype else f'CAST(NULL AS {t})'} AS {value_cols[t]}"
            for t in dtypes
        ]
        return f"struct({position} AS position, `{name}` IS NULL AS is_null, {', '.join(values)})"

    long_df = rows.selectExpr(
        f"inline(array({', '.join(to_struct(i, *col) for i, col in enumerate(rows.dtypes))}))"
    )
    # Add a zero-count placeholder per column so that an empty table still reports every column.
    placeholders = rows.sparkSession.range(
        len(rows.columns), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS position", "true AS is_null", "0L AS count")
    value_counts = (
        long_df.groupBy(long_df.columns)
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
    )

    count = F.col("count")
    is_null = F.col("is_null")
    string_value = F.col(value_cols["string"])
    is_string = get(lit([dtype == "string" for _, dtype in rows.dtypes]), "position")
    return (
        value_counts.groupBy("position")
        .agg(
            get(lit(rows.columns), "position").alias("column_name"),
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(is_null, 0).otherwise(count)).alias("top_value_rows"),
            when(is_string, sum_or_zero(when(string_value == "", count))).alias(
                "empty_count"
            ),
            F.max(length(string_value)).alias("max_length"),
        )
        .drop("position")
    )
