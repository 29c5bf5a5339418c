"""Regions, age bands and the region dimension of the migration analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import attach_row

#: The seventeen provinces (sido), in the statistical office's order.
SIDOS = (
    "서울",
    "부산",
    "대구",
    "인천",
    "광주",
    "대전",
    "울산",
    "세종",
    "경기",
    "강원",
    "충북",
    "충남",
    "전북",
    "전남",
    "경북",
    "경남",
    "제주",
)

#: Label of the national total row or column.
NATIONAL = "전국"

#: The capital area: Seoul, Incheon and Gyeonggi.
CAPITAL_SIDOS = ("서울", "인천", "경기")

#: Seoul, whose youth net is reported on its own.
CAPITAL_CITY = "서울"

#: Gender labels of the report sheets and their canonical names.
GENDER_LABELS = {"남녀전체": "all", "남자": "male", "여자": "female"}
GENDERS = ("all", "male", "female")

#: Seventeen five-year age bands (0-4 .. 75-79 and 80+) and the total label.
AGE_BANDS = tuple(f"{a}-{a + 4}" for a in range(0, 80, 5)) + ("80+",)
TOTAL_AGE = "total"

#: Youth is ages 20-39; its sub-definitions.
YOUTH_BANDS = ("20-24", "25-29", "30-34", "35-39")
YOUTH_20S = ("20-24", "25-29")
YOUTH_30S = ("30-34", "35-39")
YOUTH_20_34 = ("20-24", "25-29", "30-34")

#: Bands whose published mobility rates are tracked over time.
RATE_BANDS = ("15-19", "20-24", "25-29", "30-34", "35-39", "40-44")


def is_region(col: Column) -> Column:
    return col.isin(*SIDOS)


def is_capital(col: Column) -> Column:
    return col.isin(*CAPITAL_SIDOS)


def fail_unless(df: DataFrame, ok: Column, message: str) -> DataFrame:
    """Keep ``df`` unchanged, but make the job fail on any row where ``ok`` is not true."""
    guard = F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(F.raise_error(F.lit(message)))
    return df.where(guard.cast("boolean"))


def conform_region_dimension(regions: DataFrame) -> DataFrame:
    """Two-digit codes and a check that exactly the seventeen expected regions are present.

    ``code2`` pads short codes with a leading zero but never cuts a longer
    code.  ``set_ok`` (the same on every row) says every expected name appears
    exactly once, no other name appears and the codes are distinct.
    """
    code = F.col("code")
    code2 = F.when(F.length(code) < 2, F.lpad(code, 2, "0")).otherwise(code)
    rows = regions.select(
        code2.alias("code2"), "sido", "name_eng", "geometry", is_region(F.col("sido")).alias("in_expected")
    )
    # The dimension is a fixed, small table (one row per region).
    summary = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("sido").alias("_names"),
        F.count_if(F.col("in_expected")).alias("_expected_rows"),
        F.size(F.array_distinct(F.collect_list(F.when(F.col("in_expected"), F.col("sido"))))).alias("_expected_names"),
        F.countDistinct("code2").alias("_codes"),
    )
    n = len(SIDOS)
    set_ok = (
        (F.col("_rows") == n)
        & (F.col("_names") == n)
        & (F.col("_expected_rows") == n)
        & (F.col("_expected_names") == n)
        & (F.col("_codes") == n)
    )
    return attach_row(rows, summary.select(set_ok.alias("set_ok"))).select(
        "code2", "sido", "name_eng", "geometry", "in_expected", "set_ok"
    )


def validated_region_join(regions: DataFrame, measures: DataFrame) -> DataFrame:
    """Left-join regional measures onto the conformed dimension, failing on bad keys.

    The job fails when a region name appears twice on either side or a
    dimension region has no measure; measures for names outside the
    dimension are dropped.  Both sides are one row per region.
    """
    dim = conform_region_dimension(regions).select("code2", "sido", "name_eng")
    dim_dups = dim.groupBy("sido").agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("_dim_dups"))
    m_dups = measures.groupBy("sido").agg(F.count(F.lit(1)).alias("_n")).agg(F.count_if(F.col("_n") > 1).alias("_m_dups"))
    joined = dim.join(measures.select("sido", "type", "youth_net").withColumn("_has", F.lit(True)), "sido", "left")
    missing = joined.agg(F.count_if(F.col("_has").isNull()).alias("_missing"))
    checks = attach_row(attach_row(dim_dups, m_dups), missing)
    guarded = attach_row(joined, checks)
    guarded = fail_unless(guarded, F.col("_dim_dups") == 0, "region dimension has a duplicate region")
    guarded = fail_unless(guarded, F.col("_m_dups") == 0, "regional measures have a duplicate region")
    guarded = fail_unless(guarded, F.col("_missing") == 0, "a region of the dimension has no measure")
    return guarded.select("code2", "sido", "name_eng", "type", "youth_net")
