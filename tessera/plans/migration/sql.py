"""Reference SQL for the migration queries, written for DuckDB.

Each constant states over the tidy tables what the Spark job of the same name
returns; the test suite compares the two.
"""

from __future__ import annotations

_REGIONS = "('서울','부산','대구','인천','광주','대전','울산','세종','경기','강원','충북','충남','전북','전남','경북','경남','제주')"
_CAPITAL = "('서울','인천','경기')"
_BANDS = (
    "('0-4','5-9','10-14','15-19','20-24','25-29','30-34','35-39','40-44','45-49','50-54','55-59',"
    "'60-64','65-69','70-74','75-79','80+')"
)

_PROFILE_CTE = f"""
san AS (SELECT DISTINCT ON (year, gender, sido, age_group) year, gender, sido, age_group, net FROM sido_age_net),
rows25 AS (SELECT gender, sido, age_group, coalesce(net, 0) AS net FROM san
           WHERE year = 2025 AND sido IN {_REGIONS}),
prof AS (
  SELECT gender, sido, sido IN {_CAPITAL} AS is_capital,
         sum(net) FILTER (WHERE age_group = 'total') AS total_net,
         sum(net) FILTER (WHERE age_group IN ('20-24','25-29','30-34','35-39')) AS youth_net,
         sum(net) FILTER (WHERE age_group IN ('20-24','25-29','30-34')) AS net_20_34,
         sum(net) FILTER (WHERE age_group IN ('20-24','25-29')) AS net_20s,
         sum(net) FILTER (WHERE age_group IN ('30-34','35-39')) AS net_30s,
         sum(net) FILTER (WHERE age_group = '20-24') AS net_20_24,
         sum(net) FILTER (WHERE age_group = '25-29') AS net_25_29,
         sum(net) FILTER (WHERE age_group = '30-34') AS net_30_34,
         sum(net) FILTER (WHERE age_group = '35-39') AS net_35_39,
         count(*) FILTER (WHERE age_group = 'total') AS has_total,
         count(*) FILTER (WHERE age_group IN ('20-24','25-29','30-34','35-39')) AS youth_rows
  FROM rows25 GROUP BY gender, sido),
profile AS (
  SELECT gender, sido, is_capital, total_net, coalesce(youth_net, 0) AS youth_net,
         coalesce(net_20_34, 0) AS net_20_34, coalesce(net_20s, 0) AS net_20s, coalesce(net_30s, 0) AS net_30s,
         coalesce(net_20_24, 0) AS net_20_24, coalesce(net_25_29, 0) AS net_25_29,
         coalesce(net_30_34, 0) AS net_30_34, coalesce(net_35_39, 0) AS net_35_39,
         CASE WHEN total_net <> 0 THEN abs(coalesce(youth_net, 0)) / abs(total_net) END AS youth_ratio
  FROM prof WHERE has_total > 0 AND youth_rows > 0),
typ AS (
  SELECT sido, net_20s, net_30s, youth_net, total_net,
         CASE WHEN net_20s > 0 AND net_30s > 0 THEN 'Dual Magnet'
              WHEN net_20s > 0 THEN 'Early Career Magnet'
              WHEN net_30s > 0 THEN 'Family Settle' ELSE 'Youth Outflow' END AS type
  FROM profile WHERE gender = 'all')
"""

REGION_AGE_PROFILE_SQL = f"""
WITH {_PROFILE_CTE}
SELECT gender, sido, is_capital, total_net, youth_net, net_20_34, net_20s, net_30s,
       net_20_24, net_25_29, net_30_34, net_35_39, youth_ratio FROM profile
"""

REGION_TYPOLOGY_SQL = f"""
WITH {_PROFILE_CTE}
SELECT sido, net_20s, net_30s, youth_net, total_net, type FROM typ
"""

TYPOLOGY_SUMMARY_SQL = f"""
WITH {_PROFILE_CTE}
SELECT type,
       CASE type WHEN 'Early Career Magnet' THEN 1 WHEN 'Dual Magnet' THEN 2 WHEN 'Family Settle' THEN 3 ELSE 4 END
         AS type_order,
       count(*) AS regions, sum(youth_net) AS youth_net, sum(total_net) AS total_net,
       string_agg(sido, ', ' ORDER BY youth_net DESC, sido) AS names
FROM typ GROUP BY type
"""

REGION_PRIORITY_SQL = f"""
WITH {_PROFILE_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY
           CASE WHEN type = 'Early Career Magnet' THEN -net_20s
                WHEN type = 'Youth Outflow' THEN youth_net ELSE -youth_net END, sido) AS k,
         CASE type WHEN 'Early Career Magnet' THEN 1 WHEN 'Dual Magnet' THEN 2 WHEN 'Family Settle' THEN 3 ELSE 4 END AS o
  FROM typ),
kept AS (
  SELECT * FROM r WHERE type IN ('Early Career Magnet', 'Family Settle')
     OR (type = 'Dual Magnet' AND k <= 3) OR (type = 'Youth Outflow' AND k <= 5))
SELECT CAST(row_number() OVER (ORDER BY o, k) AS INTEGER) AS position, sido, type, youth_net, net_20s FROM kept
"""

INFLOW_CONCENTRATION_SQL = f"""
WITH {_PROFILE_CTE},
g AS (SELECT * FROM typ WHERE youth_net > 0),
t AS (SELECT sido, youth_net FROM g ORDER BY youth_net DESC, sido LIMIT 3)
SELECT (SELECT count(*) FROM g) AS regions,
       (SELECT coalesce(sum(youth_net), 0) FROM g) AS youth_gain,
       (SELECT list(sido ORDER BY youth_net DESC, sido) FROM t) AS top3_names,
       (SELECT list(youth_net ORDER BY youth_net DESC, sido) FROM t) AS top3_values,
       CASE WHEN (SELECT sum(youth_net) FROM g) > 0 THEN
         (SELECT sum(youth_net) FROM t) / (SELECT sum(youth_net) FROM g) END AS top3_share
"""

DEFINITION_SENSITIVITY_SQL = f"""
WITH {_PROFILE_CTE}
SELECT sido, youth_net, net_20_34,
       (youth_net > 0 AND net_20_34 < 0) OR (youth_net < 0 AND net_20_34 > 0) AS flips
FROM profile WHERE gender = 'all'
"""

CONFORM_REGION_DIMENSION_SQL = f"""
WITH d AS (
  SELECT CASE WHEN length(code) < 2 THEN lpad(code, 2, '0') ELSE code END AS code2, sido, name_eng, geometry,
         sido IN {_REGIONS} AS in_expected FROM region_dim),
s AS (SELECT count(*) = 17 AND count(DISTINCT sido) = 17 AND count(*) FILTER (WHERE in_expected) = 17
             AND count(DISTINCT sido) FILTER (WHERE in_expected) = 17 AND count(DISTINCT code2) = 17 AS set_ok FROM d)
SELECT code2, sido, name_eng, geometry, in_expected, set_ok FROM d CROSS JOIN s
"""

VALIDATED_REGION_JOIN_SQL = f"""
WITH {_PROFILE_CTE},
d AS (SELECT CASE WHEN length(code) < 2 THEN lpad(code, 2, '0') ELSE code END AS code2, sido, name_eng FROM region_dim)
SELECT d.code2, d.sido, d.name_eng, t.type, t.youth_net FROM d LEFT JOIN typ t USING (sido)
"""

_EDGES_CTE = f"""
od AS (SELECT DISTINCT year, gender, destination, origin, movers FROM od_movers),
edges AS (
  SELECT origin, destination, coalesce(max(movers), 0) AS movers,
         origin IN {_CAPITAL} AS origin_capital, destination IN {_CAPITAL} AS destination_capital,
         CASE WHEN origin IN {_CAPITAL} THEN 'capital' ELSE 'noncapital' END || '_to_' ||
         CASE WHEN destination IN {_CAPITAL} THEN 'capital' ELSE 'noncapital' END AS block
  FROM od
  WHERE year = 2025 AND gender = 'all' AND origin IN {_REGIONS} AND destination IN {_REGIONS}
    AND origin <> destination
  GROUP BY origin, destination)
"""

INTER_REGION_EDGES_SQL = f"""
WITH {_EDGES_CTE}
SELECT origin, destination, movers, origin_capital, destination_capital, block FROM edges
"""

FLOW_BLOCKS_SQL = f"""
WITH {_EDGES_CTE},
b AS (SELECT block, sum(movers) AS movers FROM edges GROUP BY block)
SELECT block, movers, movers / sum(movers) OVER () AS share,
       CAST(row_number() OVER (ORDER BY movers DESC, block) AS INTEGER) AS rank FROM b
"""

TOP_ROUTES_SQL = f"""
WITH {_EDGES_CTE}
SELECT CAST(row_number() OVER (ORDER BY movers DESC, origin, destination) AS INTEGER) AS rank,
       origin, destination, movers, block
FROM edges ORDER BY movers DESC, origin, destination LIMIT 10
"""

MOBILITY_SERIES_SQL = """
WITH a AS (SELECT DISTINCT ON (year, gender, age_group) * FROM age_movers_yearly WHERE gender = 'all'),
y AS (
  SELECT year,
         count(*) FILTER (WHERE age_group = 'total') AS has_total,
         max(movers) FILTER (WHERE age_group = 'total') AS total_movers,
         coalesce(sum(movers) FILTER (WHERE age_group IN ('20-24','25-29','30-34','35-39')), 0) AS youth_movers,
         max(mobility_rate) FILTER (WHERE age_group = 'total') AS total_rate,
         max(mobility_rate) FILTER (WHERE age_group = '15-19') AS rate_15_19,
         max(mobility_rate) FILTER (WHERE age_group = '20-24') AS rate_20_24,
         max(mobility_rate) FILTER (WHERE age_group = '25-29') AS rate_25_29,
         max(mobility_rate) FILTER (WHERE age_group = '30-34') AS rate_30_34,
         max(mobility_rate) FILTER (WHERE age_group = '35-39') AS rate_35_39,
         max(mobility_rate) FILTER (WHERE age_group = '40-44') AS rate_40_44
  FROM a GROUP BY year)
SELECT CAST(year AS INTEGER) AS year, total_movers, youth_movers,
       CASE WHEN total_movers <> 0 THEN youth_movers / total_movers END AS youth_share, total_rate,
       rate_15_19, rate_20_24, rate_25_29, rate_30_34, rate_35_39, rate_40_44
FROM y WHERE has_total > 0
"""

ADDITIVITY_CHECKS_SQL = f"""
WITH san AS (SELECT DISTINCT ON (year, gender, sido, age_group) year, gender, sido, age_group,
                    coalesce(net, 0) AS net FROM sido_age_net),
sx AS (SELECT year, sum(abs(m + f - a)) AS d FROM (
        SELECT year, sido, age_group,
               coalesce(sum(net) FILTER (WHERE gender = 'male'), 0) AS m,
               coalesce(sum(net) FILTER (WHERE gender = 'female'), 0) AS f,
               coalesce(sum(net) FILTER (WHERE gender = 'all'), 0) AS a
        FROM san GROUP BY ALL) GROUP BY year),
bd AS (SELECT year, sum(abs(b - t)) AS d FROM (
        SELECT year, gender, sido,
               coalesce(sum(net) FILTER (WHERE age_group IN {_BANDS}), 0) AS b,
               coalesce(sum(net) FILTER (WHERE age_group = 'total'), 0) AS t
        FROM san GROUP BY ALL) GROUP BY year),
nz AS (SELECT year, sum(abs(nat) + abs(r - nat)) AS d FROM (
        SELECT year, gender, age_group,
               coalesce(sum(net) FILTER (WHERE sido IN {_REGIONS}), 0) AS r,
               coalesce(sum(net) FILTER (WHERE sido = '전국'), 0) AS nat
        FROM san GROUP BY ALL) GROUP BY year)
SELECT 'sex_sum' AS "check", CAST(year AS INTEGER) AS year, CAST(d AS BIGINT) AS abs_diff, d = 0 AS passed FROM sx
UNION ALL SELECT 'band_sum', CAST(year AS INTEGER), CAST(d AS BIGINT), d = 0 FROM bd
UNION ALL SELECT 'national_zero', CAST(year AS INTEGER), CAST(d AS BIGINT), d = 0 FROM nz
"""

CROSS_TABLE_CHECKS_SQL = f"""
WITH od AS (SELECT year, gender, max(movers) AS od_total
            FROM (SELECT DISTINCT year, gender, destination, origin, movers FROM od_movers)
            WHERE destination = '전국' AND origin = '전국' GROUP BY ALL),
ag AS (SELECT year, gender, max(movers) FILTER (WHERE age_group = 'total') AS age_total,
              sum(movers) FILTER (WHERE age_group IN {_BANDS}) AS band_total
       FROM (SELECT DISTINCT ON (year, gender, age_group) * FROM age_movers_yearly) GROUP BY ALL)
SELECT CAST(coalesce(od.year, ag.year) AS INTEGER) AS year, coalesce(od.gender, ag.gender) AS gender,
       od.od_total, ag.age_total, CAST(ag.band_total AS BIGINT) AS band_total,
       coalesce(od.od_total = ag.age_total AND ag.age_total = ag.band_total, false) AS passed
FROM od FULL JOIN ag ON od.year = ag.year AND od.gender = ag.gender
"""

OD_CHECKS_SQL = f"""
WITH od AS (SELECT DISTINCT year, gender, destination, origin, coalesce(movers, 0) AS m FROM od_movers),
s AS (
  SELECT year, gender, 'destination' AS side, destination AS region, origin AS other, m FROM od
  UNION ALL SELECT year, gender, 'origin', origin, destination, m FROM od),
a AS (
  SELECT year, gender, side, region,
         max(m) FILTER (WHERE other = '전국') AS margin,
         coalesce(sum(m) FILTER (WHERE other IN {_REGIONS}), 0) AS parts,
         coalesce(sum(m) FILTER (WHERE other = region), 0) AS diag
  FROM s WHERE region IN {_REGIONS} GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, gender, side, region, margin, CAST(parts AS BIGINT) AS parts,
       CAST(parts - diag AS BIGINT) AS inter, coalesce(margin = parts, false) AS passed
FROM a
"""

# Unicode White_Space characters, as a regular-expression class.
_WS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_TYPED_CTE = f"""
cells AS (SELECT DISTINCT ON (source_file, sheet_index, row, col) * FROM report_cells),
s1 AS (SELECT *, {_strip('text')} AS stripped FROM cells),
s2 AS (SELECT *, regexp_replace(stripped, '[,\\x{{0020}}\\x{{00A0}}]', '', 'g') AS compact FROM s1),
typed AS (
  SELECT source_file, sheet_index, source_sheet, row, col, kind, text, stripped,
         CASE WHEN stripped IN ('', '-', '－', '*') OR compact IN ('', '-', '－', '*') THEN 'null'
              WHEN regexp_matches(compact, '{_NUMBER}') THEN 'number' ELSE 'text' END AS status,
         CASE WHEN NOT (stripped IN ('', '-', '－', '*') OR compact IN ('', '-', '－', '*'))
                   AND regexp_matches(compact, '{_NUMBER}') THEN CAST(compact AS DOUBLE) END AS value
  FROM s2),
typed_y AS (
  SELECT *, CASE WHEN kind = 'number' THEN CAST(trunc(value) AS INTEGER)
                 ELSE CAST(nullif(regexp_extract(text, '(19|20)[0-9]{{2}}', 0), '') AS INTEGER) END AS year
  FROM typed)
"""

CLEAN_NUMERIC_CELLS_SQL = f"""
WITH {_TYPED_CTE}
SELECT source_file, sheet_index, row, col, status, value,
       CASE WHEN status = 'number' THEN abs(value - round(value)) <= 1e-6 END AS is_whole, year
FROM typed_y
"""

_AGE_EXPR = """
CASE WHEN a IN ('total','0-4','5-9','10-14','15-19','20-24','25-29','30-34','35-39','40-44','45-49','50-54',
                '55-59','60-64','65-69','70-74','75-79','80+') THEN a END
"""



def _conform_age(c: str) -> str:
    cleaned = f"replace(replace(regexp_replace(translate({c}, '~－–—', '----'), '{_WS}+', '', 'g'), '세이상', '+'), '세', '')"
    return (
        f"(SELECT {_AGE_EXPR} FROM (SELECT CASE WHEN t = '계' THEN 'total' ELSE t END AS a FROM (SELECT {cleaned} AS t)))"
    )


def _gender(c: str) -> str:
    return f"CASE {c} WHEN '남녀전체' THEN 'all' WHEN '남자' THEN 'male' WHEN '여자' THEN 'female' END"


CONFORM_LABELS_SQL = f"""
WITH cells AS (SELECT DISTINCT ON (source_file, sheet_index, row, col) * FROM report_cells),
l AS (SELECT CASE WHEN col = 0 THEN 'gender' ELSE 'age' END AS field, text AS raw FROM cells
      WHERE source_sheet = '2.연령별 이동자수' AND row >= 5 AND kind = 'text' AND col IN (0, 1)),
c AS (SELECT field, raw, count(*) AS occurrences FROM l GROUP BY ALL),
m AS (SELECT field, raw, occurrences,
             CASE WHEN field = 'gender' THEN {_gender(_strip('raw'))}
                  ELSE {_conform_age('raw')} END AS conformed FROM c)
SELECT field, raw, conformed, conformed IS NOT NULL AS known, occurrences FROM m
"""

_ROWS_CTE = f"""
cells AS (SELECT DISTINCT ON (source_file, sheet_index, row, col) * FROM report_cells),
lab AS (
  SELECT source_file, sheet_index, source_sheet, row,
         max(CASE WHEN col = 0 THEN nullif({_strip('text')}, '') END) AS label0,
         max(CASE WHEN col = 1 THEN nullif({_strip('text')}, '') END) AS label1
  FROM cells
  WHERE (source_sheet = '2.연령별 이동자수' AND row >= 5) OR (source_sheet = '6.전입출지별(이동자)' AND row >= 4)
  GROUP BY ALL),
filled AS (
  SELECT *, last_value(label0 IGNORE NULLS) OVER (PARTITION BY source_file, sheet_index ORDER BY row
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gender_raw
  FROM lab)
"""

FILL_DOWN_LABELS_SQL = f"""
WITH {_ROWS_CTE}
SELECT source_file, sheet_index, row, gender_raw, label1 AS label FROM filled WHERE label1 IS NOT NULL
"""

TIDY_RECORD_ROWS_SQL = f"""
WITH {_TYPED_CTE},
t AS (SELECT * FROM typed_y WHERE source_sheet = '1.이동자수' AND row >= 6),
k AS (SELECT source_file, sheet_index, row, year AS row_year, stripped AS label0 FROM t WHERE col = 0),
v1 AS (SELECT source_file, sheet_index, row FROM t WHERE col = 1 AND value IS NOT NULL),
kept AS (SELECT k.* FROM k JOIN v1 USING (source_file, sheet_index, row)
         WHERE NOT coalesce(starts_with(label0, '*'), false) AND row_year IS NOT NULL),
cols AS (SELECT range AS col FROM range(1, 16))
SELECT kept.source_file, kept.row_year AS year, CAST(cols.col AS INTEGER) AS col, t.value,
       CAST(kept.row + 1 AS INTEGER) AS source_row_number
FROM kept CROSS JOIN cols
LEFT JOIN t ON t.source_file = kept.source_file AND t.sheet_index = kept.sheet_index AND t.row = kept.row
           AND t.col = cols.col
"""

TIDY_PAIRED_COLUMNS_SQL = f"""
WITH {_TYPED_CTE}, {_ROWS_CTE.replace('cells AS (SELECT DISTINCT ON (source_file, sheet_index, row, col) * FROM report_cells),', '')},
h AS (SELECT source_file, sheet_index, col AS hcol, year FROM typed_y
      WHERE source_sheet = '2.연령별 이동자수' AND row = 2 AND col >= 2 AND year IS NOT NULL),
r AS (SELECT source_file, sheet_index, row, {_gender('gender_raw')} AS gender,
             {_conform_age('label1')} AS age_group
      FROM filled WHERE source_sheet = '2.연령별 이동자수' AND label1 IS NOT NULL),
t AS (SELECT * FROM typed_y WHERE source_sheet = '2.연령별 이동자수' AND row >= 5)
SELECT r.source_file, CAST(h.year AS INTEGER) AS year, r.gender, r.age_group,
       CAST(round(m.value) AS BIGINT) AS movers, rt.value AS mobility_rate
FROM r JOIN h ON h.source_file = r.source_file AND h.sheet_index = r.sheet_index
LEFT JOIN t m ON m.source_file = r.source_file AND m.sheet_index = r.sheet_index AND m.row = r.row AND m.col = h.hcol
LEFT JOIN t rt ON rt.source_file = r.source_file AND rt.sheet_index = r.sheet_index AND rt.row = r.row
              AND rt.col = h.hcol + 1
"""

_KNOWN = "('전국','서울','부산','대구','인천','광주','대전','울산','세종','경기','강원','충북','충남','전북','전남','경북','경남','제주')"

TIDY_MATRIX_SQL = f"""
WITH {_TYPED_CTE}, {_ROWS_CTE.replace('cells AS (SELECT DISTINCT ON (source_file, sheet_index, row, col) * FROM report_cells),', '')},
o AS (SELECT source_file, sheet_index, col AS ocol, stripped AS origin FROM typed_y
      WHERE source_sheet = '6.전입출지별(이동자)' AND row = 2 AND col >= 2 AND stripped IN {_KNOWN}),
r AS (SELECT source_file, sheet_index, row, {_gender('gender_raw')} AS gender, label1 AS destination
      FROM filled WHERE source_sheet = '6.전입출지별(이동자)' AND label1 IN {_KNOWN}),
t AS (SELECT * FROM typed_y WHERE source_sheet = '6.전입출지별(이동자)' AND row >= 4)
SELECT r.source_file, r.gender, r.destination, o.origin, CAST(round(t.value) AS BIGINT) AS movers,
       r.destination = o.origin AND r.destination <> '전국' AS is_intra
FROM r JOIN o ON o.source_file = r.source_file AND o.sheet_index = r.sheet_index
LEFT JOIN t ON t.source_file = r.source_file AND t.sheet_index = r.sheet_index AND t.row = r.row AND t.col = o.ocol
"""

TIDY_PERIOD_ROWS_SQL = f"""
WITH {_TYPED_CTE},
t AS (SELECT * FROM typed_y WHERE source_sheet = '9.월별' AND row >= 6),
l AS (SELECT source_file, sheet_index, row, stripped AS label FROM t
      WHERE col = 0 AND stripped <> '' AND NOT starts_with(stripped, '*')),
m AS (SELECT *, CAST(nullif(regexp_extract(label, '(19|20)[0-9]{{2}}', 0), '') AS INTEGER) AS y,
             contains(label, '년') AND NOT contains(label, '월') AS annual,
             nullif(regexp_extract(label, '([0-9]{{1,2}})월', 1), '') AS mtext FROM l),
e AS (SELECT *, NOT annual AND mtext IS NOT NULL AS monthly,
             annual OR (NOT annual AND mtext IS NOT NULL AND y IS NOT NULL AND contains(label, '.')) AS sets FROM m),
c AS (SELECT *, last_value(CASE WHEN sets THEN {{'y': y}} END IGNORE NULLS)
                  OVER (PARTITION BY source_file, sheet_index ORDER BY row
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).y AS year
      FROM e WHERE annual OR monthly)
SELECT c.source_file, c.year, CASE WHEN c.monthly THEN CAST(c.mtext AS INTEGER) END AS month,
       CASE WHEN c.annual THEN 'annual' ELSE 'monthly' END AS period_type,
       CAST(round(v1.value) AS BIGINT) AS movers_total, CAST(round(v2.value) AS BIGINT) AS intra_sido_movers,
       CAST(round(v3.value) AS BIGINT) AS inter_sido_movers
FROM c
LEFT JOIN t v1 ON v1.source_file = c.source_file AND v1.sheet_index = c.sheet_index AND v1.row = c.row AND v1.col = 1
LEFT JOIN t v2 ON v2.source_file = c.source_file AND v2.sheet_index = c.sheet_index AND v2.row = c.row AND v2.col = 2
LEFT JOIN t v3 ON v3.source_file = c.source_file AND v3.sheet_index = c.sheet_index AND v3.row = c.row AND v3.col = 3
WHERE c.year IS NOT NULL
"""

SOURCE_CONTRACT_SQL = """
WITH s AS (SELECT source_file, list(DISTINCT source_sheet) AS sheets FROM report_cells GROUP BY source_file),
req AS (SELECT ['1.이동자수', '2.연령별 이동자수', '6.전입출지별(이동자)', '9.월별'] AS r)
SELECT source_file, CAST(len(sheets) AS INTEGER) AS sheet_count,
       list_sort(list_filter(r, lambda x: NOT list_contains(sheets, x))) AS missing_sheets,
       list_sort(list_filter(sheets, lambda x: NOT list_contains(r, x) AND x <> '8.월별')) AS extra_sheets,
       list_contains(sheets, '8.월별') AS stale_present,
       len(list_filter(r, lambda x: NOT list_contains(sheets, x))) = 0 AS passed
FROM s CROSS JOIN req
"""

CAPITAL_YEARLY_SQL = """
WITH cells AS (SELECT DISTINCT year, destination AS d, origin AS o, coalesce(movers, 0) AS m,
                      destination IN ('서울', '인천', '경기') AS dc, origin IN ('서울', '인천', '경기') AS oc
               FROM od_movers WHERE gender = 'all'),
moves AS (SELECT year, d, o, CASE WHEN dc <> oc AND d <> '전국' AND o <> '전국' THEN m ELSE 0 END AS m, dc, oc FROM cells)
SELECT year, sum(CASE WHEN dc THEN m ELSE -m END)::BIGINT AS net, sum(CASE WHEN dc THEN m ELSE 0 END)::BIGINT AS in_from_noncapital,
       sum(CASE WHEN d = '서울' THEN m ELSE 0 END)::BIGINT AS in_seoul, sum(CASE WHEN d = '인천' THEN m ELSE 0 END)::BIGINT AS in_incheon,
       sum(CASE WHEN d = '경기' THEN m ELSE 0 END)::BIGINT AS in_gyeonggi, sum(CASE WHEN oc THEN m ELSE 0 END)::BIGINT AS out_to_noncapital,
       sum(CASE WHEN o = '서울' THEN m ELSE 0 END)::BIGINT AS out_seoul, sum(CASE WHEN o = '인천' THEN m ELSE 0 END)::BIGINT AS out_incheon,
       sum(CASE WHEN o = '경기' THEN m ELSE 0 END)::BIGINT AS out_gyeonggi
FROM moves GROUP BY year
"""

REASON_PIVOT_SQL = """
SELECT year, sido, max(value) FILTER (WHERE reason = 'job') AS job, max(value) FILTER (WHERE reason = 'family') AS family,
       max(value) FILTER (WHERE reason = 'housing') AS housing, max(value) FILTER (WHERE reason = 'education') AS education,
       max(value) FILTER (WHERE reason = 'residential_environment') AS residential_environment,
       max(value) FILTER (WHERE reason = 'natural_environment') AS natural_environment, max(value) FILTER (WHERE reason = 'other') AS other
FROM reason_flows WHERE flow = 'net' AND sido <> '전국' AND year = (SELECT max(year) FROM reason_flows) GROUP BY year, sido
"""

YOUTH_COHORTS_SQL = """
WITH n AS (SELECT DISTINCT gender, sido, year, age_group, net FROM sido_age_net WHERE sido <> '전국'),
c AS (SELECT a.gender, a.sido, a.year, a.net AS n1, b.net AS n2, c.net AS n3, d.net AS n4 FROM n a
      LEFT JOIN n b ON b.gender = a.gender AND b.sido = a.sido AND b.year = a.year + 5 AND b.age_group = '25-29'
      LEFT JOIN n c ON c.gender = a.gender AND c.sido = a.sido AND c.year = a.year + 10 AND c.age_group = '30-34'
      LEFT JOIN n d ON d.gender = a.gender AND d.sido = a.sido AND d.year = a.year + 15 AND d.age_group = '35-39'
      WHERE a.age_group = '20-24')
SELECT gender, sido, year, n1 AS net_20_24, n2 AS net_25_29, n3 AS net_30_34, n4 AS net_35_39,
       n2 + n3 + n4 AS later_net, n1 + n2 + n3 + n4 AS balance, CASE WHEN n1 > 0 THEN -(n2 + n3 + n4) / n1 END AS lost_share
FROM c
"""

REGION_BRIEFS_SQL = f"""
WITH {_PROFILE_CTE},
m AS (SELECT DISTINCT destination AS d, origin AS o, movers FROM od_movers
      WHERE year = 2025 AND gender = 'all' AND destination <> '전국' AND origin <> '전국' AND destination <> origin),
v AS (SELECT 'reason' AS kind, sido, reason AS name, value FROM reason_flows WHERE year = 2025 AND flow = 'net' AND reason <> 'total'
      UNION ALL SELECT 'partner', a.d, a.o, a.movers - b.movers FROM m a JOIN m b ON a.d = b.o AND a.o = b.d),
r AS (SELECT *, row_number() OVER (PARTITION BY kind, sido, value > 0 ORDER BY abs(value) DESC, name) AS k FROM v WHERE value <> 0),
b AS (SELECT * FROM r WHERE k = 1)
SELECT t.sido, t.type, t.youth_net, t.total_net, g.name AS gain_reason, g.value AS gain_reason_value, l.name AS loss_reason, l.value AS loss_reason_value,
       f.name AS gains_from, f.value AS gains_from_value, o.name AS loses_to, o.value AS loses_to_value
FROM typ t
LEFT JOIN b g ON g.sido = t.sido AND g.kind = 'reason' AND g.value > 0
LEFT JOIN b l ON l.sido = t.sido AND l.kind = 'reason' AND l.value < 0
LEFT JOIN b f ON f.sido = t.sido AND f.kind = 'partner' AND f.value > 0
LEFT JOIN b o ON o.sido = t.sido AND o.kind = 'partner' AND o.value < 0
"""
