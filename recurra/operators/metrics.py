"""Classification metrics from labels and predictions, each a single aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADLINE = ["Precision Class 1", "Recall Class 1", "F1 score"]


def _ratio(a: Column, b: Column) -> Column:
    """a / b, or 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_columns(label: str = "label", pred: str = "occurs_monthly") -> list[Column]:
    y, p = F.col(label), F.col(pred)
    return [F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y == 0)).alias("fp"),
            F.count_if((p == 0) & (y == 1)).alias("fn"), F.count_if((p == 0) & (y == 0)).alias("tn")]


def confusion(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn, tn (optionally per group), with partial aggregation before any shuffle."""
    if by:
        return scored.groupBy(*by).agg(*confusion_columns())
    return scored.agg(*confusion_columns())


def headline(scored: DataFrame) -> DataFrame:
    """The three class-1 metrics as (name, value) rows; a zero denominator gives 0."""
    c = confusion(scored)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    wide = c.select(_ratio(tp, tp + fp).alias("p"), _ratio(tp, tp + fn).alias("r"),
                    _ratio(2 * tp, 2 * tp + fp + fn).alias("f"))
    return wide.selectExpr(
        f"stack(3, '{HEADLINE[0]}', p, '{HEADLINE[1]}', r, '{HEADLINE[2]}', f) AS (name, value)")


def class_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, both always present."""
    c = confusion(scored)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")

    def row(cls: int, hit: Column, pred_n: Column, true_n: Column) -> Column:
        p = _ratio(hit, pred_n)
        r = _ratio(hit, true_n)
        f = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        return F.struct(F.lit(cls).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), true_n.cast("bigint").alias("support"))

    return c.select(F.explode(F.array(row(0, tn, tn + fn, tn + fp), row(1, tp, tp + fp, tp + fn))).alias("r")
                    ).select("r.*")


def per_group_precision_recall(scored: DataFrame, by: str) -> DataFrame:
    c = scored.groupBy(by).agg(F.count(F.lit(1)).alias("labelled"), *confusion_columns()[:3])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(by, "labelled", "tp", "fp", "fn", _ratio(tp, tp + fp).alias("precision"),
                    _ratio(tp, tp + fn).alias("recall"))
