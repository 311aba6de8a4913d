"""What each job returns, stated as plain SQL for DuckDB.

These statements run over the input tables registered as views under their
own names (market_prices, trader_prices, weekly_releases, county_centroids,
forecast_template). They share no code with the Spark jobs, so agreement
between the two is an independent check of the jobs' semantics. Jobs whose
result depends on a fitted model have no statement here.
"""

from __future__ import annotations

# Unicode White_Space characters as an RE2 class (same set as the Spark jobs).
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DATE = r"\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)"


def _norm(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def _day(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_DATE}') THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END)"


def _price(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{_NUM}') THEN CAST({c} AS DOUBLE) END)"


def _monday(d: str) -> str:
    return f"CAST(date_trunc('week', {d}) AS DATE)"


TARGETS = """targets AS (
  SELECT DISTINCT substr(id, 1, strpos(id, '_Week_') - 1) AS county_norm
  FROM forecast_template WHERE strpos(id, '_Week_') > 1)"""

COV = f"""cov AS (
  SELECT county_norm, week_start, avg(price) AS kamis_price FROM (
    SELECT {_norm('county')} AS county_norm, {_monday(_day('obs_date'))} AS week_start,
           {_price('wholesale')} AS price
    FROM market_prices WHERE contains(commodity_classification, 'White_Maize'))
  WHERE week_start IS NOT NULL AND county_norm IN (SELECT county_norm FROM targets)
  GROUP BY county_norm, week_start)"""

TGT = f"""tgt AS (
  SELECT county_norm, week_start, avg(price) AS agri_price FROM (
    SELECT DISTINCT txn_id, {_norm('county')} AS county_norm, {_monday(_day('obs_date'))} AS week_start,
           {_price('wholesale')} AS price
    FROM trader_prices WHERE contains(commodity_classification, 'White_Maize'))
  WHERE week_start IS NOT NULL AND county_norm IN (SELECT county_norm FROM targets)
  GROUP BY county_norm, week_start)"""

GRID = """bounds AS (SELECT min(week_start) AS lo, max(week_start) AS hi FROM cov),
grid AS (
  SELECT t.county_norm, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM targets t, bounds b WHERE b.lo IS NOT NULL)"""

DENSE = """dense AS (
  SELECT g.county_norm, g.week_start, c.kamis_price, c.county_norm IS NOT NULL AS observed
  FROM grid g LEFT JOIN cov c ON g.county_norm = c.county_norm AND g.week_start = c.week_start)"""

_W = "PARTITION BY county_norm ORDER BY week_start"
_UP = f"({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ALL = f"({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _fill(c: str) -> str:
    return f"coalesce(last_value({c} IGNORE NULLS) OVER {_UP}, first_value({c} IGNORE NULLS) OVER {_ALL})"


FILLED = f"""filled AS (
  SELECT county_norm, week_start, kamis_price,
         last_value(kamis_price IGNORE NULLS) OVER {_UP} AS ffill_price,
         {_fill('kamis_price')} AS filled_price
  FROM dense)"""

PANEL = f"""sm AS (
  SELECT county_norm, week_start, filled_price AS kamis_price,
         avg(filled_price) OVER ({_W} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS kamis_smooth
  FROM filled),
joined AS (
  SELECT coalesce(s.county_norm, a.county_norm) AS county_norm,
         coalesce(s.week_start, a.week_start) AS week_start,
         s.kamis_price, s.kamis_smooth, a.agri_price
  FROM sm s FULL JOIN tgt a ON s.county_norm = a.county_norm AND s.week_start = a.week_start),
panel AS (
  SELECT county_norm, week_start, kamis_price, {_fill('kamis_smooth')} AS kamis_smooth, agri_price
  FROM joined)"""

_BASE = f"WITH {TARGETS},\n{COV},\n{TGT}"
_PANEL_BASE = f"{_BASE},\n{GRID},\n{DENSE},\n{FILLED},\n{PANEL}"

WEEKLY_COVARIATE_PRICE = f"{_BASE}\nSELECT * FROM cov"
WEEKLY_TARGET_PRICE = f"{_BASE}\nSELECT * FROM tgt"
GLOBAL_WEEK_GRID = f"{_BASE},\n{GRID}\nSELECT * FROM grid"
DENSIFY_WEEKLY_SERIES = f"{_BASE},\n{GRID},\n{DENSE}\nSELECT * FROM dense"
FILL_SERIES_GAPS = f"{_BASE},\n{GRID},\n{DENSE},\n{FILLED}\nSELECT * FROM filled"
CENTRED_SMOOTHING = f"""{_BASE},\n{GRID},\n{DENSE},\n{FILLED}
SELECT county_norm, week_start, filled_price,
       avg(filled_price) OVER ({_W} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS smooth
FROM filled"""
TRAILING_SMOOTHING = f"""{_BASE},\n{GRID},\n{DENSE},\n{FILLED}
SELECT county_norm, week_start, filled_price,
       avg(filled_price) OVER ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smooth
FROM filled"""
BUILD_PRICE_PANEL = f"{_PANEL_BASE}\nSELECT * FROM panel"
SORTED_PANEL_HEAD = f"{_PANEL_BASE}\nSELECT * FROM panel ORDER BY county_norm, week_start LIMIT 10"

COUNTY_WEEK_GRID = f"""{_BASE}
SELECT county_norm, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start
FROM (SELECT county_norm, min(week_start) AS lo, max(week_start) AS hi FROM cov GROUP BY county_norm)"""

BUILD_TRAILING_PANEL = f"""{_BASE},
kgrid AS (
  SELECT county_norm, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM (SELECT county_norm, min(week_start) AS lo, max(week_start) AS hi FROM cov GROUP BY county_norm)),
kd AS (SELECT g.county_norm, g.week_start, c.kamis_price AS raw
       FROM kgrid g LEFT JOIN cov c ON g.county_norm = c.county_norm AND g.week_start = c.week_start),
kf AS (SELECT county_norm, week_start, {_fill('raw')} AS kamis_price FROM kd)
SELECT f.county_norm, f.week_start, f.kamis_price,
       avg(f.kamis_price) OVER (PARTITION BY f.county_norm ORDER BY f.week_start ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS kamis_smooth,
       a.agri_price
FROM kf f LEFT JOIN tgt a ON f.county_norm = a.county_norm AND f.week_start = a.week_start"""

_LAGS = ",\n".join(
    [f"lag(kamis_smooth, {k}) OVER ({_W}) AS kamis_smooth_lag{k}" for k in range(1, 5)]
    + [f"lag(agri_price, {k}) OVER ({_W}) AS agri_price_lag{k}" for k in range(1, 5)]
    + [
        f"avg(agri_price) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS agri_price_roll_mean_{n},\n"
        f"stddev_samp(agri_price) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS agri_price_roll_std_{n}"
        for n in (4, 8, 12)
    ]
)
FEATURES = f"""features AS (
  SELECT county_norm, week_start, kamis_price, kamis_smooth, agri_price,
  {_LAGS},
  CAST(weekofyear(week_start) AS INTEGER) AS week_of_year, CAST(month(week_start) AS INTEGER) AS month
  FROM panel)"""
BUILD_FEATURE_TABLE = f"{_PANEL_BASE},\n{FEATURES}\nSELECT * FROM features"
TRAINING_ROWS = f"""{_PANEL_BASE},\n{FEATURES}
SELECT county_norm, week_start, kamis_smooth, kamis_smooth_lag1, kamis_smooth_lag2, kamis_smooth_lag3, agri_price
FROM features
WHERE kamis_smooth_lag1 IS NOT NULL AND kamis_smooth_lag2 IS NOT NULL
  AND kamis_smooth_lag3 IS NOT NULL AND agri_price IS NOT NULL"""

SEED_FORECAST_STATE = f"""{_PANEL_BASE},
ranked AS (SELECT county_norm, week_start, kamis_smooth,
                  row_number() OVER (PARTITION BY county_norm ORDER BY week_start DESC) AS rn,
                  count(*) OVER (PARTITION BY county_norm) AS n
           FROM panel)
SELECT county_norm, max(week_start) AS last_week,
       max(CASE WHEN rn = 1 THEN kamis_smooth END) AS lag1,
       max(CASE WHEN rn = least(2, n) THEN kamis_smooth END) AS lag2,
       max(CASE WHEN rn = least(3, n) THEN kamis_smooth END) AS lag3
FROM ranked GROUP BY county_norm"""

STACKED_WEEKLY_SERIES = f"""{_BASE}
SELECT 'covariate' AS dataset, county_norm, week_start, kamis_price AS price FROM cov
UNION ALL
SELECT 'target' AS dataset, county_norm, week_start, agri_price AS price FROM tgt"""

FEED_COVERAGE = f"""{_BASE}
SELECT county_norm AS county, min(week_start) AS min_date, max(week_start) AS max_date,
       count(DISTINCT week_start) AS weeks, 'covariate' AS dataset FROM cov GROUP BY county_norm
UNION ALL
SELECT county_norm, min(week_start), max(week_start), count(DISTINCT week_start), 'target' FROM tgt GROUP BY county_norm"""

FEED_COVERAGE_PIVOT = f"""{_BASE}
SELECT county, CAST(coalesce(max(c), 0) AS DOUBLE) AS covariate_weeks, CAST(coalesce(max(t), 0) AS DOUBLE) AS target_weeks
FROM (SELECT county_norm AS county, count(*) AS c, NULL AS t FROM cov GROUP BY county_norm
      UNION ALL SELECT county_norm, NULL, count(*) FROM tgt GROUP BY county_norm)
GROUP BY county"""

_OVERLAP = """ov AS (
  SELECT a.county_norm, a.week_start, a.agri_price, c.kamis_price,
         a.agri_price - c.kamis_price AS diff, abs(a.agri_price - c.kamis_price) AS abs_diff
  FROM tgt a JOIN cov c ON a.county_norm = c.county_norm AND a.week_start = c.week_start)"""
FEED_OVERLAP = f"{_BASE},\n{_OVERLAP}\nSELECT * FROM ov"
FEED_AGREEMENT = f"""{_BASE},\n{_OVERLAP}
SELECT county_norm AS county, count(*) AS n,
       round_even(CASE WHEN count(*) > 2 AND count(diff) = count(*)
                        AND stddev_samp(agri_price) > 0 AND stddev_samp(kamis_price) > 0
                       THEN covar_samp(agri_price, kamis_price) / (stddev_samp(agri_price) * stddev_samp(kamis_price)) END, 3) AS corr,
       round_even(avg(diff), 3) AS mean_bias, round_even(avg(abs_diff), 3) AS mae
FROM ov GROUP BY county_norm"""

FEED_WEEK_BOUNDS = f"""{_BASE}
SELECT c.cov_first, c.cov_last, t.tgt_first, t.tgt_last,
       CASE WHEN c.cov_first IS NULL THEN t.tgt_first WHEN t.tgt_first IS NULL THEN c.cov_first ELSE least(c.cov_first, t.tgt_first) END AS span_first,
       CASE WHEN c.cov_last IS NULL THEN t.tgt_last WHEN t.tgt_last IS NULL THEN c.cov_last ELSE greatest(c.cov_last, t.tgt_last) END AS span_last
FROM (SELECT min(week_start) AS cov_first, max(week_start) AS cov_last FROM cov) c,
     (SELECT min(week_start) AS tgt_first, max(week_start) AS tgt_last FROM tgt) t"""

LONGEST_COVARIATE_GAP = f"""{_BASE},
obs AS (SELECT county_norm, week_start,
               CAST(datediff('day', lag(week_start) OVER ({_W}), week_start) / 7 - 1 AS BIGINT) AS gap
        FROM cov WHERE kamis_price IS NOT NULL),
per AS (SELECT county_norm, min(week_start) AS first_week, max(week_start) AS last_week,
               count(*) AS n, coalesce(sum(gap), 0) AS missing, coalesce(max(gap), 0) AS longest
        FROM obs GROUP BY county_norm)
SELECT t.county_norm AS county, p.first_week, p.last_week,
       CAST(coalesce(p.n + p.missing, 0) AS BIGINT) AS span_weeks,
       CAST(coalesce(p.missing, 0) AS BIGINT) AS missing_weeks,
       CAST(coalesce(p.longest, 0) AS BIGINT) AS longest_gap
FROM targets t LEFT JOIN per p ON t.county_norm = p.county_norm"""

SINGLE_SERIES = f"""{_BASE},
pick AS (SELECT county_norm FROM cov GROUP BY county_norm ORDER BY count(*) DESC, county_norm LIMIT 1)
SELECT (SELECT county_norm FROM pick) AS county_norm, coalesce(c.week_start, a.week_start) AS week_start,
       c.kamis_price, a.agri_price
FROM (SELECT * FROM cov WHERE county_norm = (SELECT county_norm FROM pick)) c
FULL JOIN (SELECT * FROM tgt WHERE county_norm = (SELECT county_norm FROM pick)) a
  ON c.week_start = a.week_start"""

FORECAST_ID_CALENDAR = f"""WITH {TARGETS},
cal AS (SELECT county_norm AS county, CAST(unnest(generate_series(DATE '2025-11-24', DATE '2026-01-05', INTERVAL 7 DAY)) AS DATE) AS week_start
        FROM targets)
SELECT county, week_start, county || '_Week_' || CAST(weekofyear(week_start) AS VARCHAR) AS id,
       (county || '_Week_' || CAST(weekofyear(week_start) AS VARCHAR)) IN (SELECT id FROM forecast_template) AS in_template
FROM cal"""

WHITE_MAIZE_ROWS = "SELECT * FROM market_prices WHERE contains(commodity_classification, 'White_Maize')"

WEEKLY_PRICE_ALL_SERIES = f"""SELECT county_norm, commodity_classification, week_start,
       count(*) AS n_rows, count(price) AS n_prices, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT {_norm('county')} AS county_norm, commodity_classification,
             {_monday(_day('obs_date'))} AS week_start, {_price('wholesale')} AS price
      FROM market_prices)
WHERE county_norm IS NOT NULL AND week_start IS NOT NULL
GROUP BY county_norm, commodity_classification, week_start"""

DENSE_WEEKLY_ALL_SERIES = f"""WITH s AS ({WEEKLY_PRICE_ALL_SERIES}),
o AS (SELECT * FROM s WHERE mean_price IS NOT NULL),
g AS (SELECT county_norm, commodity_classification,
             CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM (SELECT county_norm, commodity_classification, min(week_start) AS lo, max(week_start) AS hi
            FROM o GROUP BY county_norm, commodity_classification)),
j AS (SELECT g.*, o.mean_price FROM g LEFT JOIN o
        ON g.county_norm = o.county_norm AND g.commodity_classification IS NOT DISTINCT FROM o.commodity_classification
       AND g.week_start = o.week_start)
SELECT county_norm, commodity_classification, week_start,
       last_value(mean_price IGNORE NULLS) OVER (PARTITION BY county_norm, commodity_classification ORDER BY week_start
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       mean_price IS NOT NULL AS observed
FROM j"""

NORMALIZE_COUNTIES = f"""SELECT raw_county, {_norm('raw_county')} AS county_norm,
       {_norm('raw_county')} IS DISTINCT FROM raw_county AS changed
FROM (SELECT county AS raw_county FROM market_prices UNION SELECT county FROM trader_prices
      UNION SELECT county FROM weekly_releases)
WHERE raw_county IS NOT NULL"""

PARSE_DATE_TEXTS = f"""SELECT obs_date, {_day('obs_date')} IS NOT NULL AS valid, {_day('obs_date')} AS obs_day,
       {_monday(_day('obs_date'))} AS week_start,
       CAST(weekofyear({_monday(_day('obs_date'))}) AS INTEGER) AS week_of_year,
       CAST(month({_monday(_day('obs_date'))}) AS INTEGER) AS month
FROM (SELECT obs_date FROM market_prices UNION SELECT obs_date FROM trader_prices)
WHERE obs_date IS NOT NULL"""

PARSE_PRICE_TEXTS = f"""SELECT price_text, {_price('price_text')} AS value
FROM (SELECT wholesale AS price_text FROM market_prices UNION SELECT retail FROM market_prices
      UNION SELECT wholesale FROM trader_prices)
WHERE price_text IS NOT NULL"""

DISTINCT_FEED_COUNTIES = f"""SELECT DISTINCT feed, county_norm FROM (
  SELECT 'market_prices' AS feed, {_norm('county')} AS county_norm FROM market_prices
  UNION ALL SELECT 'trader_prices', {_norm('county')} FROM trader_prices
  UNION ALL SELECT 'weekly_releases', {_norm('county')} FROM weekly_releases)
WHERE county_norm IS NOT NULL"""

TABLE_SHAPES = """SELECT 'market_prices' AS table_name, count(*) AS n_rows, 8 AS n_columns, count(*) = 0 AS is_empty FROM market_prices
UNION ALL SELECT 'trader_prices', count(*), 6, count(*) = 0 FROM trader_prices
UNION ALL SELECT 'weekly_releases', count(*), 6, count(*) = 0 FROM weekly_releases
UNION ALL SELECT 'county_centroids', count(*), 3, count(*) = 0 FROM county_centroids
UNION ALL SELECT 'forecast_template', count(*), 3, count(*) = 0 FROM forecast_template"""

TARGET_COUNTY_ROW_COUNTS = f"""WITH {TARGETS},
m AS (SELECT {_norm('county')} AS county_norm, count(*) AS n FROM market_prices GROUP BY 1),
t AS (SELECT {_norm('county')} AS county_norm, count(*) AS n, count(DISTINCT txn_id) AS x FROM trader_prices GROUP BY 1)
SELECT g.county_norm AS county, coalesce(m.n, 0) AS market_rows, coalesce(t.n, 0) AS trader_rows,
       coalesce(t.x, 0) AS trader_txns
FROM targets g LEFT JOIN m ON g.county_norm = m.county_norm LEFT JOIN t ON g.county_norm = t.county_norm"""


def _feed_quality(table: str) -> str:
    return f"""SELECT '{table}' AS feed, check_name, n FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE {_norm('county')} IS NULL) AS null_county,
         count(*) FILTER (WHERE {_day('obs_date')} IS NULL) AS bad_date,
         count(*) FILTER (WHERE wholesale IS NULL) AS null_price,
         count(*) FILTER (WHERE wholesale IS NOT NULL AND NOT regexp_full_match(wholesale, '{_NUM}')) AS bad_price,
         count(*) FILTER (WHERE NOT coalesce(contains(commodity_classification, 'White_Maize'), FALSE)) AS other_commodity,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated
  FROM {table}) UNPIVOT (n FOR check_name IN (rows, null_county, bad_date, null_price, bad_price, other_commodity, repeated))"""


FEED_QUALITY_REPORT = _feed_quality("market_prices") + "\nUNION ALL\n" + _feed_quality("trader_prices")

TEMPLATE_CHECK = r"""WITH p AS (
  SELECT id, target_rmse, target_mae,
         CASE WHEN strpos(id, '_Week_') > 1 THEN substr(id, 1, strpos(id, '_Week_') - 1) END AS c,
         CASE WHEN strpos(id, '_Week_') > 1 THEN substr(id, strpos(id, '_Week_') + 6) END AS w
  FROM forecast_template),
q AS (SELECT *, regexp_full_match(coalesce(w, ''), '[1-9][0-9]?') AND TRY_CAST(w AS INTEGER) <= 53 AS good FROM p)
SELECT c AS county, count(*) AS n_ids, count(*) - count(DISTINCT id) AS duplicate_ids,
       list_sort(list_distinct(list(CAST(w AS INTEGER)))) AS weeks,
       bool_and(target_rmse = 0 AND target_mae = 0) AS all_zero
FROM q WHERE good GROUP BY c
UNION ALL
SELECT NULL, count(*), count(*) - count(DISTINCT id), CAST([] AS INTEGER[]),
       coalesce(bool_and(target_rmse = 0 AND target_mae = 0), TRUE)
FROM q WHERE NOT good"""


def _late(table: str) -> str:
    return f"""SELECT '{table}' AS feed, county_norm, week_start,
       count(*) FILTER (WHERE landed > week_start + 13) AS late_rows, count(*) AS total_rows,
       CAST(max(datediff('day', obs_day, landed)) AS INTEGER) AS max_delay_days
FROM (SELECT {_norm('county')} AS county_norm, {_day('obs_date')} AS obs_day,
             {_monday(_day('obs_date'))} AS week_start,
             CAST(timezone('UTC', loaded_at) AS DATE) AS landed FROM {table})
WHERE county_norm IS NOT NULL AND obs_day IS NOT NULL
GROUP BY county_norm, week_start HAVING count(*) FILTER (WHERE landed > week_start + 13) > 0"""


LATE_ARRIVAL_REPORT = _late("market_prices") + "\nUNION ALL\n" + _late("trader_prices")

PRESENT_CENTROIDS = f"""SELECT * FROM county_centroids WHERE county_norm IN (
  SELECT {_norm('county')} FROM market_prices
  WHERE contains(commodity_classification, 'White_Maize') AND {_day('obs_date')} IS NOT NULL)"""

NEAREST_COUNTIES = f"""WITH p AS ({PRESENT_CENTROIDS}),
d AS (SELECT a.county_norm AS src, b.county_norm AS dst,
             2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
      FROM p a, p b WHERE a.county_norm <> b.county_norm),
r AS (SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY km, dst) AS rn FROM d)
SELECT p.county_norm AS county,
       max(CASE WHEN rn = 1 THEN dst END) AS nearest_1,
       max(CASE WHEN rn = 2 THEN dst END) AS nearest_2,
       max(CASE WHEN rn = 3 THEN dst END) AS nearest_3
FROM p LEFT JOIN r ON p.county_norm = r.src GROUP BY p.county_norm"""

_RELEASES = f"""conf AS (
  SELECT {_norm('county')} AS county,
         CASE WHEN regexp_full_match(week, '\\d{{4}}-\\d{{1,2}}')
               AND CAST(split_part(week, '-', 2) AS INTEGER) BETWEEN 1
                   AND weekofyear(make_date(CAST(split_part(week, '-', 1) AS INTEGER), 12, 28))
              THEN CAST(date_trunc('week', make_date(CAST(split_part(week, '-', 1) AS INTEGER), 1, 4)) AS DATE)
                   + 7 * (CAST(split_part(week, '-', 2) AS INTEGER) - 1) END AS week_start,
         avg_price_per_kg AS price, published_at
  FROM weekly_releases)"""
APPEND_WEEKLY_RELEASE = f"""WITH {_RELEASES}
SELECT county, week_start, 'White_Maize' AS commodity_classification,
       arg_max(price, published_at) AS price, max(published_at) AS published_at
FROM conf WHERE county IS NOT NULL AND week_start IS NOT NULL
GROUP BY county, week_start"""

INGEST_TRADER_FEED = f"""SELECT DISTINCT txn_id, {_norm('county')} AS county, commodity_classification,
       {_day('obs_date')} AS obs_date, {_price('wholesale')} AS wholesale, loaded_at
FROM trader_prices WHERE {_norm('county')} IS NOT NULL AND {_day('obs_date')} IS NOT NULL"""

INGEST_MARKET_FEED = f"""SELECT market_id, market, {_norm('county')} AS county, commodity_classification,
       {_day('obs_date')} AS obs_date, {_price('wholesale')} AS wholesale, {_price('retail')} AS retail, loaded_at
FROM market_prices WHERE {_norm('county')} IS NOT NULL AND {_day('obs_date')} IS NOT NULL"""

RELEASE_QUALITY_CHECK = f"""WITH r AS (
  SELECT *, {_norm('county')} AS cn,
         CASE WHEN regexp_full_match(week, '\\d{{4}}-\\d{{1,2}}')
               AND CAST(split_part(week, '-', 2) AS INTEGER) BETWEEN 1
                   AND weekofyear(make_date(CAST(split_part(week, '-', 1) AS INTEGER), 12, 28))
              THEN CAST(CAST(date_trunc('week', make_date(CAST(split_part(week, '-', 1) AS INTEGER), 1, 4)) AS DATE)
                   + 7 * (CAST(split_part(week, '-', 2) AS INTEGER) - 1) AS VARCHAR) END AS ws
  FROM weekly_releases),
s AS (SELECT *, max(published_at) OVER (PARTITION BY cn, coalesce(ws, week)) AS latest FROM r)
SELECT check_name, n FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE ws IS NULL) AS bad_week,
         count(*) FILTER (WHERE cn IS NULL) AS null_county,
         count(*) FILTER (WHERE avg_price_per_kg IS NULL) AS null_price,
         count(*) FILTER (WHERE avg_price_per_bag IS NOT NULL AND bag_size_kg IS NOT NULL AND avg_price_per_kg IS NOT NULL
                          AND bag_size_kg <> 0
                          AND abs(avg_price_per_kg - avg_price_per_bag / bag_size_kg) > 1e-9 * abs(avg_price_per_bag / bag_size_kg)) AS price_mismatch,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_releases)) AS repeated,
         count(*) FILTER (WHERE published_at < latest) AS superseded
  FROM s) UNPIVOT (n FOR check_name IN (rows, bad_week, null_county, null_price, price_mismatch, repeated, superseded))"""

BORROW_NEAREST_COVARIATE = f"""{_BASE},
{GRID},
w AS (SELECT county_norm, week_start, avg(price) AS v FROM (
        SELECT {_norm('county')} AS county_norm, {_monday(_day('obs_date'))} AS week_start, {_price('wholesale')} AS price
        FROM market_prices WHERE contains(commodity_classification, 'White_Maize'))
      WHERE county_norm IS NOT NULL AND week_start IS NOT NULL GROUP BY county_norm, week_start),
own AS (SELECT g.county_norm, g.week_start, w.v FROM grid g LEFT JOIN w
          ON g.county_norm = w.county_norm AND g.week_start = w.week_start),
cand AS (SELECT o.county_norm, o.week_start, w.county_norm AS src,
                2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km,
                w.v
         FROM own o JOIN county_centroids a ON a.county_norm = o.county_norm
         JOIN w ON w.week_start = o.week_start AND w.county_norm <> o.county_norm AND w.v IS NOT NULL
         JOIN county_centroids b ON b.county_norm = w.county_norm
         WHERE o.v IS NULL),
best AS (SELECT county_norm, week_start, arg_min(src, (km, src)) AS src, min(km) AS km, arg_min(v, (km, src)) AS v
         FROM cand GROUP BY county_norm, week_start)
SELECT o.county_norm, o.week_start,
       CASE WHEN o.v IS NOT NULL THEN o.v ELSE b.v END AS kamis_price,
       CASE WHEN o.v IS NOT NULL THEN o.county_norm ELSE b.src END AS source_county,
       CASE WHEN o.v IS NOT NULL THEN 0.0 ELSE b.km END AS distance_km
FROM own o LEFT JOIN best b ON o.county_norm = b.county_norm AND o.week_start = b.week_start"""

BAG_PRICE_SUSPECTS = f"""WITH o AS (
  SELECT * FROM (
    SELECT {_norm('county')} AS county_norm, {_monday(_day('obs_date'))} AS week_start, market_id,
           {_day('obs_date')} AS obs_day, {_price('wholesale')} AS price
    FROM market_prices WHERE contains(commodity_classification, 'White_Maize'))
  WHERE county_norm IS NOT NULL AND obs_day IS NOT NULL AND price IS NOT NULL),
m AS (SELECT county_norm, week_start, quantile_disc(price, 0.5) AS week_median FROM o GROUP BY county_norm, week_start)
SELECT o.county_norm, o.week_start, o.market_id, o.obs_day, o.price, m.week_median, o.price / m.week_median AS ratio
FROM o JOIN m ON o.county_norm = m.county_norm AND o.week_start = m.week_start
WHERE m.week_median > 0 AND o.price >= 20 * m.week_median"""

WIDENED_FEED_UNION = "SELECT * FROM trader_prices UNION ALL BY NAME SELECT * FROM weekly_releases"

_TEXT = f"regexp_replace(regexp_replace(wholesale, '^{_WS}+|{_WS}+$', '', 'g'), '/=$', '')"
_READ = f"(CASE WHEN regexp_full_match({_TEXT}, '[+-]?\\d{{1,3}}(,\\d{{3}})+(\\.\\d*)?') THEN replace({_TEXT}, ',', '') ELSE {_TEXT} END)"

REPAIRED = f"""read AS (
  SELECT * FROM (
    SELECT 'market_prices' AS feed, market_id AS source_id, {_norm('county')} AS county, commodity_classification,
           {_day('obs_date')} AS obs_date, wholesale AS price_text, {_price(_READ)} AS number FROM market_prices
    UNION ALL
    SELECT 'trader_prices', txn_id, {_norm('county')}, commodity_classification, {_day('obs_date')}, wholesale, {_price(_READ)}
    FROM (SELECT DISTINCT * FROM trader_prices))
  WHERE county IS NOT NULL AND obs_date IS NOT NULL),
usual AS (SELECT feed, county, quantile_cont(number, 0.5) AS m FROM read GROUP BY feed, county),
repaired AS (
  SELECT feed, source_id, county, commodity_classification, obs_date, price_text,
         CASE WHEN m > 0 AND number >= 20 * m THEN number / 90 ELSE number END AS price,
         CASE WHEN number IS NULL THEN NULL WHEN m > 0 AND number >= 20 * m THEN 'bag'
              WHEN {_price('price_text')} IS NULL THEN 'text' ELSE 'none' END AS repair
  FROM read JOIN usual USING (feed, county))"""

REPAIR_FEED_PRICES = f"WITH {REPAIRED} SELECT * FROM repaired"

SEASONAL_PRICE_DEVIATION = f"""WITH {REPAIRED},
w AS (
  SELECT county, commodity_classification, {_monday('obs_date')} AS week_start, avg(price) AS price
  FROM repaired WHERE feed = 'market_prices' AND price IS NOT NULL GROUP BY ALL),
n AS (
  SELECT a.county, a.commodity_classification, a.week_start, a.price, count(b.price) AS n_weeks, avg(b.price) AS normal_price
  FROM w a LEFT JOIN w b ON a.county = b.county AND a.commodity_classification IS NOT DISTINCT FROM b.commodity_classification
    AND a.week_start - b.week_start >= 350 AND (a.week_start - b.week_start + 14) % 364 <= 28
  GROUP BY ALL)
SELECT *, CASE WHEN normal_price <> 0 THEN price / normal_price - 1 END AS deviation FROM n"""

BEST_SELLING_COUNTY = f"""WITH {REPAIRED},
w AS (
  SELECT county, {_monday('obs_date')} AS week_start, avg(price) AS price, any_value(latitude) AS lat, any_value(longitude) AS lon
  FROM repaired JOIN county_centroids ON county = county_norm
  WHERE feed = 'market_prices' AND price IS NOT NULL AND contains(commodity_classification, 'White_Maize')
  GROUP BY ALL),
p AS (
  SELECT a.county, a.week_start, a.price, b.county AS sell_county, b.price AS sell_price,
         CASE WHEN a.county = b.county THEN 0.0 ELSE 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) END AS km
  FROM w a JOIN w b ON a.week_start = b.week_start)
SELECT county, week_start, price, sell_county, km, sell_price, sell_price - 0.01 * km - price AS gain
FROM p WHERE km <= 150
QUALIFY row_number() OVER (PARTITION BY county, week_start ORDER BY sell_price - 0.01 * km DESC, sell_county) = 1"""

LEADING_MARKET_COUNTIES = f"""WITH {TARGETS}, {TGT},
src AS (
  SELECT {_norm('county')} AS s, {_monday(_day('obs_date'))} AS week, avg({_price('wholesale')}) AS price
  FROM market_prices WHERE contains(commodity_classification, 'White_Maize') GROUP BY ALL),
own AS (SELECT county_norm AS c, week_start AS week, agri_price AS price, count(*) OVER (PARTITION BY county_norm) AS weeks
        FROM tgt WHERE agri_price IS NOT NULL),
pairs AS (
  SELECT c, s, lag, any_value(weeks) AS weeks, count(*) AS n, corr(own.price, src.price) AS corr,
         max(own.price) - min(own.price) > 1e-9 * max(abs(own.price)) AND max(src.price) - min(src.price) > 1e-9 * max(abs(src.price)) AS varies
  FROM own, range(5) r(lag), src
  WHERE src.week = own.week - CAST(7 * lag AS INTEGER) AND src.price IS NOT NULL AND s IS NOT NULL GROUP BY c, s, lag),
best AS (SELECT * FROM pairs WHERE n > 2 AND 2 * n >= weeks AND varies
         QUALIFY row_number() OVER (PARTITION BY c, s ORDER BY round(corr, 12) DESC, lag) = 1)
SELECT c AS county_norm, CAST(row_number() OVER (PARTITION BY c ORDER BY round(corr, 12) DESC, s) AS INTEGER) AS rank,
       s AS source_county, CAST(lag AS INTEGER) AS lag_weeks, n, corr
FROM best QUALIFY rank <= 3"""

STATEMENTS = {
    "repair_feed_prices": REPAIR_FEED_PRICES,
    "seasonal_price_deviation": SEASONAL_PRICE_DEVIATION,
    "best_selling_county": BEST_SELLING_COUNTY,
    "leading_market_counties": LEADING_MARKET_COUNTIES,
    "weekly_covariate_price": WEEKLY_COVARIATE_PRICE,
    "weekly_target_price": WEEKLY_TARGET_PRICE,
    "global_week_grid": GLOBAL_WEEK_GRID,
    "county_week_grid": COUNTY_WEEK_GRID,
    "densify_weekly_series": DENSIFY_WEEKLY_SERIES,
    "fill_series_gaps": FILL_SERIES_GAPS,
    "centred_smoothing": CENTRED_SMOOTHING,
    "trailing_smoothing": TRAILING_SMOOTHING,
    "build_price_panel": BUILD_PRICE_PANEL,
    "build_trailing_panel": BUILD_TRAILING_PANEL,
    "sorted_panel_head": SORTED_PANEL_HEAD,
    "build_feature_table": BUILD_FEATURE_TABLE,
    "training_rows": TRAINING_ROWS,
    "seed_forecast_state": SEED_FORECAST_STATE,
    "stacked_weekly_series": STACKED_WEEKLY_SERIES,
    "feed_coverage": FEED_COVERAGE,
    "feed_coverage_pivot": FEED_COVERAGE_PIVOT,
    "feed_overlap": FEED_OVERLAP,
    "feed_agreement": FEED_AGREEMENT,
    "feed_week_bounds": FEED_WEEK_BOUNDS,
    "longest_covariate_gap": LONGEST_COVARIATE_GAP,
    "single_series": SINGLE_SERIES,
    "forecast_id_calendar": FORECAST_ID_CALENDAR,
    "white_maize_rows": WHITE_MAIZE_ROWS,
    "weekly_price_all_series": WEEKLY_PRICE_ALL_SERIES,
    "dense_weekly_all_series": DENSE_WEEKLY_ALL_SERIES,
    "normalize_counties": NORMALIZE_COUNTIES,
    "parse_date_texts": PARSE_DATE_TEXTS,
    "parse_price_texts": PARSE_PRICE_TEXTS,
    "distinct_feed_counties": DISTINCT_FEED_COUNTIES,
    "table_shapes": TABLE_SHAPES,
    "target_county_row_counts": TARGET_COUNTY_ROW_COUNTS,
    "feed_quality_report": FEED_QUALITY_REPORT,
    "template_check": TEMPLATE_CHECK,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "present_centroids": PRESENT_CENTROIDS,
    "nearest_counties": NEAREST_COUNTIES,
    "append_weekly_release": APPEND_WEEKLY_RELEASE,
    "ingest_trader_feed": INGEST_TRADER_FEED,
    "ingest_market_feed": INGEST_MARKET_FEED,
    "widened_feed_union": WIDENED_FEED_UNION,
    "release_quality_check": RELEASE_QUALITY_CHECK,
    "borrow_nearest_covariate": BORROW_NEAREST_COVARIATE,
    "bag_price_suspects": BAG_PRICE_SUSPECTS,
}
