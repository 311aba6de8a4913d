"""Writers for published outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUBMISSION_HEADER = ("ID", "Target_RMSE", "Target_MAE")


def write_submission_csv(submission: DataFrame, path: str) -> str:
    """Write ``id, target_rmse, target_mae`` as one CSV with header ID,Target_RMSE,Target_MAE.

    A submission has one row per template id (a few per county), so it is
    written as a single file. An existing file at ``path`` is an error.
    """
    out = submission.select(
        F.col("id").alias(SUBMISSION_HEADER[0]),
        F.col("target_rmse").alias(SUBMISSION_HEADER[1]),
        F.col("target_mae").alias(SUBMISSION_HEADER[2]),
    )
    out.repartition(1).write.option("header", True).csv(path)
    return path
