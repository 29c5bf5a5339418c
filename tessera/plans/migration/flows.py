"""Regional net migration by age, youth typology and origin-destination flows.

The tidy tables store totals as rows (``all`` gender, ``total`` age,
``전국`` region), so every job filters margins explicitly before summing.
Per-region profiles are one ``groupBy`` of conditional sums instead of a chain
of pivots and merges.  Regions, blocks and years are small fixed dimensions,
so windows that order them run over bounded inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import rank_tests as rt
from tessera.operators.ranking import attach_row
from tessera.plans.migration.regions import (
    CAPITAL_CITY,
    CAPITAL_SIDOS,
    NATIONAL,
    RATE_BANDS,
    TOTAL_AGE,
    YOUTH_20_34,
    YOUTH_20S,
    YOUTH_30S,
    YOUTH_BANDS,
    fail_unless,
    is_capital,
    is_region,
)

#: Year of the regional snapshot.
SNAPSHOT_YEAR = 2025

#: Regional types by the signs of 20s and 30s net migration, in report order.
TYPE_ORDER = {
    "Early Career Magnet": 1,
    "Dual Magnet": 2,
    "Family Settle": 3,
    "Youth Outflow": 4,
}

#: Capital and non-capital flow blocks.
BLOCKS = (
    "capital_to_capital",
    "capital_to_noncapital",
    "noncapital_to_capital",
    "noncapital_to_noncapital",
)

#: Periods compared for the capital area's yearly net migration (inclusive).
EARLY_PERIOD = (1990, 2010)
LATE_PERIOD = (2011, 2025)

SIDO_AGE_KEY = ["year", "gender", "sido", "age_group"]
OD_KEY = ["year", "gender", "destination", "origin"]
AGE_KEY = ["year", "gender", "age_group"]


def _band_sum(bands: tuple[str, ...]) -> Column:
    return F.sum(F.when(F.col("age_group").isin(*bands), F.coalesce(F.col("net"), F.lit(0))).otherwise(0))


def region_age_profile(sido_age_net: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Per (gender, region): total, youth, 20-34, 20s, 30s and band nets, capital flag, youth ratio.

    Null nets count as 0.  A region without a total row, or without any youth
    row, is dropped.
    """
    rows = (
        sido_age_net.where((F.col("year") == year) & is_region(F.col("sido")))
        .dropDuplicates(SIDO_AGE_KEY)
        .select("gender", "sido", "age_group", "net")
    )
    agg = rows.groupBy("gender", "sido").agg(
        F.count_if(F.col("age_group") == TOTAL_AGE).alias("_has_total"),
        F.count_if(F.col("age_group").isin(*YOUTH_BANDS)).alias("_youth_rows"),
        F.sum(F.when(F.col("age_group") == TOTAL_AGE, F.coalesce(F.col("net"), F.lit(0))).otherwise(0)).alias("total_net"),
        _band_sum(YOUTH_BANDS).alias("youth_net"),
        _band_sum(YOUTH_20_34).alias("net_20_34"),
        _band_sum(YOUTH_20S).alias("net_20s"),
        _band_sum(YOUTH_30S).alias("net_30s"),
        *[_band_sum((b,)).alias(f"net_{b.replace('-', '_')}") for b in YOUTH_BANDS],
    )
    kept = agg.where((F.col("_has_total") > 0) & (F.col("_youth_rows") > 0))
    return kept.select(
        "gender",
        "sido",
        is_capital(F.col("sido")).alias("is_capital"),
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "total_net",
                "youth_net",
                "net_20_34",
                "net_20s",
                "net_30s",
                "net_20_24",
                "net_25_29",
                "net_30_34",
                "net_35_39",
            )
        ],
        F.when(F.col("total_net") != 0, F.abs(F.col("youth_net")) / F.abs(F.col("total_net"))).alias("youth_ratio"),
    )


#: Age bands of a cohort, and how many years after its first one.
COHORT_BANDS = {"20-24": 0, "25-29": 5, "30-34": 10, "35-39": 15}


def youth_cohorts(sido_age_net: DataFrame) -> DataFrame:
    """Net migration of each region's youth as it ages, by the year in which it was 20-24.

    Each band's net is that of a single year; one that is unknown stays null, and so do the sums
    with it.  ``lost_share`` is the part of an early gain that was lost again.
    """
    shift = F.create_map(*[F.lit(x) for pair in COHORT_BANDS.items() for x in pair])
    names = [f"net_{band.replace('-', '_')}" for band in COHORT_BANDS]
    rows = sido_age_net.where(F.col("age_group").isin(*COHORT_BANDS) & (F.col("sido") != NATIONAL))
    cohorts = rows.groupBy("gender", "sido", (F.col("year") - shift[F.col("age_group")]).cast("int").alias("year")).agg(
        F.max(F.col("age_group") == "20-24").alias("begun"),
        *[F.max(F.when(F.col("age_group") == band, F.col("net"))).cast("long").alias(name) for band, name in zip(COHORT_BANDS, names)],
    )
    first, *later = (F.col(name) for name in names)
    later_net = sum(later[1:], later[0])
    return cohorts.where("begun").select(
        "gender", "sido", "year", *names, later_net.alias("later_net"), (first + later_net).alias("balance"), F.when(first > 0, -later_net / first).alias("lost_share")
    )


def typology_expr(net_20s: Column, net_30s: Column) -> Column:
    """Type from the strict signs of 20s and 30s net migration (zero is not positive)."""
    return (
        F.when((net_20s > 0) & (net_30s > 0), F.lit("Dual Magnet"))
        .when(net_20s > 0, F.lit("Early Career Magnet"))
        .when(net_30s > 0, F.lit("Family Settle"))
        .otherwise(F.lit("Youth Outflow"))
    )


def type_order_expr(t: Column) -> Column:
    pairs = [x for k, v in TYPE_ORDER.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[t]


def region_typology(sido_age_net: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    profile = region_age_profile(sido_age_net, year).where(F.col("gender") == "all")
    return profile.select(
        "sido", "net_20s", "net_30s", "youth_net", "total_net", typology_expr(F.col("net_20s"), F.col("net_30s")).alias("type")
    )


def typology_summary(typology: DataFrame) -> DataFrame:
    """Per type: regions, summed youth and total net, names by descending youth net."""
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("youth_net")).alias("k"), F.col("sido").alias("sido"))))
    return typology.groupBy("type").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum("youth_net").cast("long").alias("youth_net"),
        F.sum("total_net").cast("long").alias("total_net"),
        F.array_join(F.transform(ordered, lambda s: s["sido"]), ", ").alias("names"),
    ).select("type", type_order_expr(F.col("type")).cast("int").alias("type_order"), "regions", "youth_net", "total_net", "names")


def region_priority(typology: DataFrame) -> DataFrame:
    """Regions to watch: every early-career magnet, the top three dual magnets,
    every family settler and the five weakest outflow regions."""
    t = F.col("type")
    key = (
        F.when(t == "Early Career Magnet", -F.col("net_20s"))
        .when(t == "Youth Outflow", F.col("youth_net"))
        .otherwise(-F.col("youth_net"))
    )
    within = Window.partitionBy("type").orderBy(key, F.col("sido"))
    ranked = typology.withColumn("_k", F.row_number().over(within))
    keep = (
        t.isin("Early Career Magnet", "Family Settle")
        | ((t == "Dual Magnet") & (F.col("_k") <= 3))
        | ((t == "Youth Outflow") & (F.col("_k") <= 5))
    )
    # Seventeen regions at most: a global window over them is bounded.
    overall = Window.orderBy(type_order_expr(t), F.col("_k"))
    return ranked.where(keep).select(
        F.row_number().over(overall).cast("int").alias("position"), "sido", "type", "youth_net", "net_20s"
    )


def inflow_concentration(typology: DataFrame) -> DataFrame:
    """Among regions gaining youth: count, gain, top three and their share."""
    gaining = typology.where(F.col("youth_net") > 0)
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("youth_net")).alias("k"), F.col("sido"), F.col("youth_net")))), 1, 3)
    agg = gaining.agg(
        F.count(F.lit(1)).alias("regions"),
        F.coalesce(F.sum("youth_net"), F.lit(0)).cast("long").alias("youth_gain"),
        top.alias("_top"),
    )
    top_sum = F.aggregate(F.col("_top"), F.lit(0).cast("long"), lambda acc, s: acc + s["youth_net"])
    return agg.select(
        "regions",
        "youth_gain",
        F.transform("_top", lambda s: s["sido"]).alias("top3_names"),
        F.transform("_top", lambda s: s["youth_net"].cast("long")).alias("top3_values"),
        F.when(F.col("youth_gain") > 0, top_sum / F.col("youth_gain")).alias("top3_share"),
    )


def definition_sensitivity(profile_all: DataFrame) -> DataFrame:
    """Whether the 20-39 and 20-34 youth definitions give opposite strict signs."""
    a, b = F.col("youth_net"), F.col("net_20_34")
    return profile_all.select("sido", "youth_net", "net_20_34", (((a > 0) & (b < 0)) | ((a < 0) & (b > 0))).alias("flips"))


# Origin-destination flows ------------------------------------------------------


def distinct_od(od_movers: DataFrame) -> DataFrame:
    """Origin-destination cells with exact repeated rows counted once."""
    return od_movers.select(*OD_KEY, "movers").distinct()


def inter_region_edges(od_movers: DataFrame, year: int = SNAPSHOT_YEAR, gender: str = "all") -> DataFrame:
    """Directed flows between two different regions, classed by capital membership.

    Two different values for one cell fail the job.
    """
    cells = distinct_od(od_movers).where(
        (F.col("year") == year)
        & (F.col("gender") == gender)
        & is_region(F.col("origin"))
        & is_region(F.col("destination"))
        & (F.col("origin") != F.col("destination"))
    )
    per_cell = cells.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("_versions"), F.max(F.coalesce(F.col("movers"), F.lit(0))).alias("movers")
    )
    per_cell = fail_unless(per_cell, F.col("_versions") == 1, "an origin-destination cell has two different values")
    oc = is_capital(F.col("origin"))
    dc = is_capital(F.col("destination"))
    block = F.concat(
        F.when(oc, F.lit("capital")).otherwise(F.lit("noncapital")),
        F.lit("_to_"),
        F.when(dc, F.lit("capital")).otherwise(F.lit("noncapital")),
    )
    return per_cell.select(
        "origin", "destination", F.col("movers").cast("long").alias("movers"), oc.alias("origin_capital"), dc.alias("destination_capital"), block.alias("block")
    )


#: Column names of the capital regions.
CAPITAL_NAMES = {"서울": "seoul", "인천": "incheon", "경기": "gyeonggi"}


def capital_yearly(od_movers: DataFrame) -> DataFrame:
    """Per year, movers between each capital region and the rest of the country, and their balance.

    Moves inside either part count nowhere.  Two different values for one cell fail the job.
    """
    cells = distinct_od(od_movers).where(F.col("gender") == "all").groupBy("year", "destination", "origin")
    cells = cells.agg(F.count("*").alias("versions"), F.max(F.coalesce("movers", F.lit(0))).alias("movers"))
    cells = fail_unless(cells, F.col("versions") == 1, "an origin-destination cell has two different values")
    to, since = F.col("destination"), F.col("origin")
    between = is_region(to) & is_region(since) & (is_capital(to) != is_capital(since))
    movers = lambda region, name: F.coalesce(F.sum(F.when(between & (region == name), F.col("movers"))), F.lit(0)).cast("long")
    sums = [movers(region, name).alias(f"{way}_{column}") for way, region in (("in", to), ("out", since)) for name, column in CAPITAL_NAMES.items()]
    total = lambda way: sum((F.col(f"{way}_{c}") for c in CAPITAL_NAMES.values()), F.lit(0).cast("long"))
    columns = lambda way: [f"{way}_{c}" for c in CAPITAL_NAMES.values()]
    return cells.groupBy("year").agg(*sums).select(
        "year", (total("in") - total("out")).alias("net"), total("in").alias("in_from_noncapital"), *columns("in"), total("out").alias("out_to_noncapital"), *columns("out")
    )


def flow_blocks(edges: DataFrame) -> DataFrame:
    """Movers and share per capital/non-capital block, ranked by movers."""
    per_block = edges.groupBy("block").agg(F.sum("movers").cast("long").alias("movers"))
    # Four blocks: bounded windows.
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("movers").desc(), F.col("block"))
    return per_block.select(
        "block",
        "movers",
        F.when(F.sum("movers").over(everything) != 0, F.col("movers") / F.sum("movers").over(everything)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def top_routes(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest directed flows (ties by origin, then destination)."""
    top = edges.orderBy(F.col("movers").desc(), F.col("origin"), F.col("destination")).limit(k)
    ranked = Window.orderBy(F.col("movers").desc(), F.col("origin"), F.col("destination"))
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "origin", "destination", "movers", "block")


# Mobility by age ---------------------------------------------------------------


def mobility_series(age_movers: DataFrame, gender: str = "all") -> DataFrame:
    """Per year: total and youth movers, youth share and published rates of six bands."""
    rows = age_movers.where(F.col("gender") == gender).dropDuplicates(AGE_KEY)
    age = F.col("age_group")
    agg = rows.groupBy("year").agg(
        F.count_if(age == TOTAL_AGE).alias("_has_total"),
        F.max(F.when(age == TOTAL_AGE, F.col("movers"))).alias("total_movers"),
        F.sum(F.when(age.isin(*YOUTH_BANDS), F.coalesce(F.col("movers"), F.lit(0))).otherwise(0)).alias("youth_movers"),
        F.max(F.when(age == TOTAL_AGE, F.col("mobility_rate"))).alias("total_rate"),
        *[F.max(F.when(age == b, F.col("mobility_rate"))).alias(f"rate_{b.replace('-', '_')}") for b in RATE_BANDS],
    )
    return agg.where(F.col("_has_total") > 0).select(
        F.col("year").cast("int").alias("year"),
        F.col("total_movers").cast("long").alias("total_movers"),
        F.col("youth_movers").cast("long").alias("youth_movers"),
        F.when(F.col("total_movers") != 0, F.col("youth_movers") / F.col("total_movers")).alias("youth_share"),
        "total_rate",
        *[f"rate_{b.replace('-', '_')}" for b in RATE_BANDS],
    )


# Tests -------------------------------------------------------------------------


def spearman_total_vs_youth(typology: DataFrame) -> DataFrame:
    """Rank correlation between regions' total and youth net migration."""
    return rt.spearman(typology, "total_net", "youth_net")


def capital_yearly_net(sido_age_net: DataFrame, gender: str = "all") -> DataFrame:
    """Yearly total net migration of the capital area (sum over its three regions)."""
    rows = sido_age_net.where(
        (F.col("gender") == gender) & (F.col("age_group") == TOTAL_AGE) & F.col("sido").isin(*CAPITAL_SIDOS)
    ).dropDuplicates(SIDO_AGE_KEY)
    return rows.groupBy("year").agg(F.sum(F.coalesce(F.col("net"), F.lit(0))).cast("long").alias("capital_net"))


def flow_hypotheses(age_movers: DataFrame, sido_age_net: DataFrame, year: int = SNAPSHOT_YEAR, alpha: float = 0.05) -> DataFrame:
    """Four rows: H1 young vs middle-age mobility, H2 youth share trend,
    H3 total vs youth net across regions, H4 capital net in two periods."""
    series = mobility_series(age_movers)
    paired = series.where(F.col("rate_20_24").isNotNull() & F.col("rate_40_44").isNotNull()).select(
        (F.col("rate_20_24") - F.col("rate_40_44")).alias("d")
    )
    h1 = rt.wilcoxon_signed_rank(paired, "d").select(
        F.lit("H1").alias("hypothesis"), "n", F.col("w").alias("statistic"), "p_value", F.col("sign_effect").alias("effect")
    )
    h2 = rt.spearman(series.where(F.col("youth_share").isNotNull()), "year", "youth_share").select(
        F.lit("H2").alias("hypothesis"), "n", F.col("rho").alias("statistic"), "p_value", F.col("rho").alias("effect")
    )
    h3 = spearman_total_vs_youth(region_typology(sido_age_net, year)).select(
        F.lit("H3").alias("hypothesis"), "n", F.col("rho").alias("statistic"), "p_value", F.col("rho").alias("effect")
    )
    capital = capital_yearly_net(sido_age_net)
    in_early = F.col("year").between(*EARLY_PERIOD)
    in_late = F.col("year").between(*LATE_PERIOD)
    periods = capital.where(in_early | in_late).withColumn("_early", in_early)
    h4 = rt.mann_whitney(periods, "capital_net", F.col("_early")).select(
        F.lit("H4").alias("hypothesis"), (F.col("n_x") + F.col("n_y")).alias("n"), F.col("u").alias("statistic"), "p_value", F.col("delta").alias("effect")
    )
    rows = h1.unionByName(h2).unionByName(h3).unionByName(h4)
    return rows.select(
        "hypothesis",
        F.col("n").cast("long").alias("n"),
        F.col("statistic").cast("double").alias("statistic"),
        F.col("p_value").cast("double").alias("p_value"),
        F.col("effect").cast("double").alias("effect"),
        F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"),
    )


def flow_kpis(
    age_movers: DataFrame, sido_age_net: DataFrame, od_movers: DataFrame, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    """Nine snapshot-year KPIs as (kpi, value, value_text, unit, definition) rows.

    The yearly change is derived from the published totals of the two years.
    """
    series = mobility_series(age_movers)
    this = series.where(F.col("year") == year).select("total_movers", "youth_movers", "youth_share")
    prev = series.where(F.col("year") == year - 1).select(F.col("total_movers").alias("_prev"))
    one = this.groupBy().agg(
        F.first("total_movers").alias("total_movers"),
        F.first("youth_movers").alias("youth_movers"),
        F.first("youth_share").alias("youth_share"),
    )
    one = attach_row(one, prev.groupBy().agg(F.first("_prev").alias("_prev")))
    inter = inter_region_edges(od_movers, year).agg(F.sum("movers").cast("long").alias("inter_movers"))
    typ = region_typology(sido_age_net, year)
    cap = typ.agg(
        F.sum(F.when(is_capital(F.col("sido")), F.col("total_net"))).cast("long").alias("capital_net"),
        F.min_by(F.col("sido"), F.struct((-F.col("youth_net")).alias("k"), F.col("sido"))).alias("top_sido"),
        F.max("youth_net").alias("top_youth"),
        F.max(F.when(F.col("sido") == CAPITAL_CITY, F.col("youth_net"))).alias("seoul_youth"),
    )
    all_ = attach_row(attach_row(one, inter), cap)
    rows = [
        ("total_movers", F.col("total_movers"), None, "persons", "Movers of all ages in the snapshot year"),
        ("movers_change", F.col("total_movers") - F.col("_prev"), None, "persons", "Total movers minus the previous year's"),
        ("youth_movers", F.col("youth_movers"), None, "persons", "Movers aged 20-39"),
        ("youth_share", F.col("youth_share"), None, "ratio", "Youth movers divided by total movers"),
        ("inter_region_movers", F.col("inter_movers"), None, "persons", "Movers between two different regions"),
        ("capital_net", F.col("capital_net"), None, "persons", "Net migration of Seoul, Incheon and Gyeonggi"),
        ("top_region_youth_net", F.col("top_youth"), F.col("top_sido"), "persons", "Largest regional youth net migration"),
        ("capital_city_youth_net", F.col("seoul_youth"), F.lit(CAPITAL_CITY), "persons", "Youth net migration of Seoul"),
        ("youth_definition", F.lit(None).cast("double"), F.lit("20-39: " + ", ".join(YOUTH_BANDS)), "bands", "Age bands counted as youth"),
    ]
    structs = [
        F.struct(
            F.lit(k).alias("kpi"),
            v.cast("double").alias("value"),
            (t if t is not None else F.lit(None).cast("string")).alias("value_text"),
            F.lit(u).alias("unit"),
            F.lit(d).alias("definition"),
        )
        for k, v, t, u, d in rows
    ]
    return all_.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

