"""Flag expressions: category indicators, labels and update messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.schema import FLAG_CATEGORIES


def category_flags(c: str = "category") -> list[Column]:
    """Six exact, case-sensitive indicators; any other category (or null) gives zeros."""
    return [F.col(c).eqNullSafe(v).cast("int").alias(f"category_{v}") for v in FLAG_CATEGORIES]


def label(c: str = "monthly") -> Column:
    """1 when the label is true, else 0."""
    return F.col(c).eqNullSafe(True).cast("int")


def update_message(correlation_id: Column, expense_id: Column, monthly: Column) -> Column:
    """Compact JSON ``{"correlationId":C,"id":ID,"monthly":M}`` with the fields in that order.

    ``to_json`` would drop a null field, so the text is assembled from JSON-escaped parts.
    """
    def text(c: Column) -> Column:
        return F.coalesce(F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2),
                          F.lit("null"))
    return F.concat(
        F.lit('{"correlationId":'), text(correlation_id),
        F.lit(',"id":'), text(expense_id),
        F.lit(',"monthly":'), F.when(monthly, F.lit("true")).otherwise(F.lit("false")),
        F.lit("}"),
    )
