"""Published yearly figures over successive report workbooks: newest values and revisions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.migration.tidy import CAPITAL_SHEET, NATIONAL_SHEET, tidy_record_rows
from tessera.session import freeze
from tessera.sources.workbooks import workbook_table_cells

LOG = logging.getLogger(__name__)

#: Sheets of yearly figures, with their number of value columns.
YEARLY_SHEETS = {NATIONAL_SHEET: 15, CAPITAL_SHEET: 9}


def incomplete_workbooks(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Workbooks that are unreadable or lack a yearly sheet, with the problem."""
    required = F.array(*[F.lit(s) for s in YEARLY_SHEETS])
    seen = cells.groupBy("source_file").agg(F.max(F.col("kind") == "unreadable").alias("unreadable"), F.collect_set("source_sheet").alias("sheets"))
    lacking = F.array_except(required, F.coalesce("sheets", F.array().cast("array<string>")))
    problem = F.when(F.col("unreadable"), "unreadable").when(F.size(lacking) > 0, F.concat(F.lit("lacks "), F.array_join(lacking, ", ")))
    return files.select("source_file").join(seen, "source_file", "left").select("source_file", problem.alias("problem")).where("problem IS NOT NULL")


def published_series(files: DataFrame) -> DataFrame:
    """Each figure of the yearly sheets with its newest and first value and its number of revisions.

    Workbooks count in the order of ``modified_at``, then name; those without a value for a
    figure are passed over.  Each incomplete workbook is logged as a warning.
    """
    cells = workbook_table_cells(files)
    cells = freeze(cells.where(F.col("source_sheet").isin(*YEARLY_SHEETS) | (F.col("kind") == "unreadable")))
    for r in incomplete_workbooks(files, cells).toLocalIterator():
        LOG.warning("%s: %s", r["source_file"], r["problem"])
    sheets = [tidy_record_rows(cells, columns, sheet).withColumn("source_sheet", F.lit(sheet)) for sheet, columns in YEARLY_SHEETS.items()]
    values = sheets[0].unionByName(sheets[1]).where("value IS NOT NULL").join(files.select("source_file", "modified_at"), "source_file")
    figure, order = ["source_sheet", "year", "col"], ["modified_at", "source_file"]
    # A figure has one value per workbook.
    before = F.lag("value").over(Window.partitionBy(*figure).orderBy(*order))
    return values.withColumn("revised", F.col("value") != before).groupBy(*figure).agg(
        F.max_by("value", F.struct(*order)).alias("value"),
        F.max_by("source_file", F.struct(*order)).alias("source_file"),
        F.min_by("value", F.struct(*order)).alias("first_value"),
        F.count("*").alias("workbooks"),
        F.count_if("revised").alias("revisions"),
    )
