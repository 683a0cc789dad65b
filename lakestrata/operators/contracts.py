"""Schema contracts: declared nullability, formats and rules, and a count of
their violations.

A contract is a ``StructType`` whose fields carry their checks in
``metadata``: ``format`` (a Spark datetime pattern the text must match
exactly) and ``rule`` (a SQL predicate written with the column's own name;
for a formatted column it sees the parsed date).  ``nullable=False`` asks for
a NULL check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The intake contract of landed transactions.
TRANSACTION_INTAKE_CONTRACT = T.StructType(
    [
        T.StructField(
            "created_date",
            T.StringType(),
            nullable=False,
            metadata={"format": "yyyy-MM-dd", "rule": "created_date > DATE'2025-01-01'"},
        ),
        T.StructField("transaction_id", T.StringType(), nullable=True),
    ]
)


def well_formed_date(column: Column, pattern: str) -> tuple[Column, Column]:
    """The parsed date and whether the text is exactly that date in ``pattern``.

    Parsing alone accepts some unpadded or over-long fields; re-rendering the
    parsed date and comparing with the text demands the exact form.
    """
    parsed = F.try_to_date(column, pattern)
    exact = parsed.isNotNull() & (F.date_format(parsed, pattern) == column)
    return parsed, exact


def validate_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """One row per declared check: ``(column_name, check_name, violations)``.

    A first projection parses formatted columns (keeping the name, so rules
    see the parsed value); one aggregation then counts every check in a
    single pass.  Repeated rows count each time.
    """
    projected: list[Column] = []
    checks: list[tuple[str, str, Column]] = []
    for i, field in enumerate(contract.fields):
        name, raw = field.name, F.col(field.name)
        is_null = f"_null_{i}"
        projected.append(raw.isNull().alias(is_null))
        pattern, rule = field.metadata.get("format"), field.metadata.get("rule")
        if not field.nullable:
            checks.append((name, "nullability", F.col(is_null)))
        if pattern:
            parsed, exact = well_formed_date(raw, pattern)
            projected += [parsed.alias(name), exact.alias(f"_exact_{i}")]
            well_formed = F.col(f"_exact_{i}")
            checks.append((name, "format", ~F.col(is_null) & ~well_formed))
        else:
            projected.append(raw.alias(name))
            well_formed = ~F.col(is_null)
        if rule:
            holds = F.coalesce(F.expr(rule), F.lit(False))
            checks.append((name, "rule", well_formed & ~holds))
    counts = df.select(*projected).agg(
        *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(check).alias("check_name"),
                F.col(f"c{i}").alias("violations"),
            )
            for i, (col, check, _) in enumerate(checks)
        ]
    )
    return counts.select(F.inline(rows))
