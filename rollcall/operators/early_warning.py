"""Predict from the first weeks of a semester how much of the rest an enrollment will attend.

The model is learned from one finished semester, stored, and applied to a running one, of which it
sees the early weeks only. It is a linear regression on two shares: how much of the early weeks was
attended, and how much of the last of them. Both are drawn towards the common mean, the more the
fewer rows an enrollment has.

Learning reads a histogram: enrollments with the same counts are one weighted row. The fit is
therefore small whatever the input, and the same input gives the same model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.core import contract_columns, distinct_rows, presence_rule
from rollcall.session import reliable_checkpoint

EARLY_WEEKS = (1, 8)
LATE_WEEKS = (9, 16)
RECENT_WEEKS = 4
# An enrollment's shares count as if it had so many further rows at the common mean.
PRIOR_ROWS = 3.0
_COUNTS = ("early_rows", "early_present", "recent_rows", "recent_present", "late_rows", "late_present")


def half_semester_counts(attendance: DataFrame, semester: int, early: tuple[int, int] = EARLY_WEEKS,
                         late: tuple[int, int] = LATE_WEEKS) -> DataFrame:
    """Rows and present rows of each enrollment in the early, the last early and the late weeks.

    Counts distinct rows with an enrollment id; rows without a week or outside both spans are left
    out. A hot enrollment is summed up in every task before the shuffle.
    """
    rows = distinct_rows(attendance.where((F.col("semester_id") == semester) & F.col("enrollment_id").isNotNull()
                                          & F.col("week_id").between(early[0], late[1])))
    rows = contract_columns(rows, "attendance")
    present, _ = presence_rule(rows)
    week = F.col("week_id")
    spans = {"early": week.between(*early), "recent": week.between(early[1] - RECENT_WEEKS + 1, early[1]),
             "late": week.between(*late)}
    return rows.groupBy("enrollment_id").agg(*(
        F.count_if(inside & rule).alias(f"{name}_{what}")
        for name, inside in spans.items() for what, rule in (("rows", F.lit(True)), ("present", present))))


def fit_early_warning(counts: DataFrame) -> PipelineModel:
    """Learn from :func:`half_semester_counts` of a finished semester; every enrollment weighs the same.

    Two invented enrollments, one that always attends and one that never does, make the model
    defined even for an empty semester. The histogram is stored, because fitting reads it several times.
    """
    usual = reliable_checkpoint(counts.where("early_rows > 0 AND late_rows > 0").groupBy(*_COUNTS).agg(
        F.count("*").cast("double").alias("weight")))
    ends = counts.sparkSession.createDataFrame([(8, n, 4, n // 2, 8, n, 1.0) for n in (0, 8)], usual.schema)
    histogram = usual.union(ends).withColumn("late_share", F.col("late_present") / F.col("late_rows"))
    histogram = histogram.coalesce(1).sortWithinPartitions(*_COUNTS)
    mean = histogram.agg(F.sum(F.col("weight") * F.col("early_present") / F.col("early_rows")) / F.sum("weight")).first()[0]
    shares = SQLTransformer(statement=f"""
        SELECT *, (early_present + {PRIOR_ROWS * mean!r}) / (early_rows + {PRIOR_ROWS}) AS early_share,
                  (recent_present + {PRIOR_ROWS * mean!r}) / (recent_rows + {PRIOR_ROWS}) AS recent_share FROM __THIS__""")
    features = VectorAssembler(inputCols=["early_share", "recent_share"], outputCol="features")
    line = LinearRegression(labelCol="late_share", weightCol="weight", predictionCol="predicted")
    return PipelineModel([shares, features, line.fit(features.transform(shares.transform(histogram)))])


def early_warning_scores(counts: DataFrame, model: PipelineModel) -> DataFrame:
    """Expected share of late rows present, 0 to 1, for each enrollment with an early row."""
    early = counts.where("early_rows > 0").select("enrollment_id", *_COUNTS[:4])
    return model.transform(early).select(
        "enrollment_id", "early_rows", "early_present",
        F.least(F.greatest("predicted", F.lit(0.0)), F.lit(1.0)).alias("predicted_share"))
