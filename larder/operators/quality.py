"""Declarative data checks: unique, not-null and accepted-values.

Checks only report; they never remove rows.  A report evaluates every rule of a
model in one scan and one shuffle: each row emits one token per rule, tokens
are counted per (rule, value) with map-side combining, and the counts are
folded into one failure count per rule.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Rule:
    """One declared check on one column of one model."""

    rule_id: int
    model: str
    column_name: str
    rule: str
    severity: str
    accepted_values: tuple[str, ...] | None = None


def duplicated_values(df: DataFrame, column: str, count_as: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` on two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_as))
        .where(F.col(count_as) > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL ('' passes)."""
    return df.where(F.col(column).isNull())


def rejected_values(df: DataFrame, column: str, allowed: DataFrame, count_as: str = "n_records") -> DataFrame:
    """Distinct non-NULL values not exactly equal to an allowed value, with row counts.

    ``allowed`` holds one ``value`` column.  Values are counted first (map-side
    combined), so the anti-join only sees one row per distinct value.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias(count_as)
    )
    return counts.join(allowed.select("value").distinct(), "value", "left_anti")


def load_rules(rules_df: DataFrame) -> list[Rule]:
    """Read the declared rules (a small configuration table) onto the driver."""
    rows = rules_df.select(
        "rule_id", "model", "column_name", "rule", "severity", "accepted_values"
    ).collect()
    return [
        Rule(
            int(r.rule_id),
            r.model,
            r.column_name,
            r.rule,
            r.severity,
            tuple(r.accepted_values) if r.accepted_values is not None else None,
        )
        for r in rows
    ]


def _token(rule: Rule) -> Column:
    col = F.col(rule.column_name)
    if rule.rule == UNIQUE:
        return col.cast("string")
    if rule.rule == NOT_NULL:
        return F.when(col.isNull(), F.lit(""))
    if rule.rule == ACCEPTED_VALUES:
        values = list(rule.accepted_values or ())
        return F.when(col.isNotNull() & ~col.isin(values), col.cast("string"))
    raise ValueError(f"unknown rule {rule.rule!r}")


def _spec(rule: Rule) -> tuple:
    return (rule.column_name, rule.rule, rule.accepted_values)


def _failures(tokens: DataFrame, kinds: Mapping[int, str]) -> DataFrame:
    counted = tokens.groupBy("check", "token").agg(F.count(F.lit(1)).alias("n"))
    unique_ids = [k for k, v in kinds.items() if v == UNIQUE]
    null_ids = [k for k, v in kinds.items() if v == NOT_NULL]
    contribution = (
        F.when(F.col("check").isin(unique_ids), (F.col("n") > 1).cast("long"))
        .when(F.col("check").isin(null_ids), F.col("n"))
        .otherwise(F.lit(1).cast("long"))
    )
    return counted.groupBy("check").agg(F.sum(contribution).alias("failures"))


def quality_report(spark: SparkSession, models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Evaluate every rule on its model and grade it pass, warn or fail.

    failures: for unique, distinct non-NULL values on more than one row; for
    not_null, NULL rows; for accepted_values, distinct non-NULL values outside
    the list.  status is 'pass' for no failures, else 'warn' for warn severity,
    else 'fail'.
    """
    specs: dict[tuple, int] = {}
    for r in rules:
        specs.setdefault(_spec(r), len(specs))
    kinds = {i: spec[1] for spec, i in specs.items()}

    parts = []
    for model_name, model in models.items():
        model_rules = [r for r in rules if r.model == model_name]
        if not model_rules:
            continue
        checks = sorted({specs[_spec(r)] for r in model_rules})
        by_check = {specs[_spec(r)]: r for r in model_rules}
        tokens = model.select(
            F.inline(
                F.array(*[F.struct(F.lit(c).alias("check"), _token(by_check[c]).alias("token")) for c in checks])
            )
        ).where(F.col("token").isNotNull())
        parts.append(_failures(tokens, kinds).withColumn("model", F.lit(model_name)))

    missing = {r.model for r in rules} - set(models)
    if missing:
        raise ValueError(f"rules refer to unknown models: {sorted(missing)}")

    rules_df = spark.createDataFrame(
        [(r.rule_id, r.model, r.column_name, r.rule, r.severity, specs[_spec(r)]) for r in rules],
        T.StructType(
            [
                T.StructField("rule_id", T.LongType()),
                T.StructField("model", T.StringType()),
                T.StructField("column_name", T.StringType()),
                T.StructField("rule", T.StringType()),
                T.StructField("severity", T.StringType()),
                T.StructField("check", T.IntegerType()),
            ]
        ),
    )
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    graded = rules_df.join(failures, ["model", "check"], "left").withColumn(
        "failures", F.coalesce(F.col("failures"), F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return graded.select(
        "model", "column_name", "rule", "severity", "failures", status.alias("status")
    )
