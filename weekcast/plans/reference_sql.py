"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same table as the job of the same name, over the
tables registered as views under their own names. The SQL is written from
the definitions, independently of the Spark code, and tests compare the two.
Queries that return arrays or maps, depend on an iterative fit, or are
approximate have no entry.
"""

from __future__ import annotations

TRAIN = (201627, 201826)
HOLDOUT = (201827, 201848)

FACTS = """facts AS (
  SELECT s.date_key, s.item_key, s.store, s.units, s.loaded_at,
         p.sku, p.class_code, p.dept_code,
         d.calendar_date, d.week_begin, d.fiscal_week, d.fiscal_year
  FROM store_sales s
  JOIN products p ON s.item_key = p.item_key
  JOIN fiscal_days d ON s.date_key = d.date_key)"""


def _series(key: str, lo: int, hi: int, name: str = "series") -> str:
    """Gap-filled weekly units per store of every key over fiscal weeks lo..hi."""
    return f"""{name}_weeks AS (
  SELECT DISTINCT week_begin AS ds, fiscal_week FROM fiscal_days WHERE fiscal_week BETWEEN {lo} AND {hi}),
{name}_totals AS (
  SELECT {key} AS key, week_begin, sum(units) AS units, count(DISTINCT store) AS stores
  FROM facts WHERE fiscal_week BETWEEN {lo} AND {hi} GROUP BY ALL),
{name}_keys AS (SELECT DISTINCT {key} AS key FROM products WHERE {key} IS NOT NULL),
{name} AS (
  SELECT k.key, w.ds, w.fiscal_week,
         coalesce(t.units, 0.0) AS units, coalesce(t.stores, 0) AS stores,
         coalesce(t.units / nullif(t.stores, 0), 0.0) AS y
  FROM {name}_keys k CROSS JOIN {name}_weeks w
  LEFT JOIN {name}_totals t ON t.key = k.key AND t.week_begin = w.ds)"""


def _cleaned(source: str = "series", min_weeks: int = 26) -> str:
    """Zero weeks masked, eligible keys kept, weeks i and i + 52 reconciled."""
    return f"""masked AS (SELECT key, ds, fiscal_week, nullif(y, 0.0) AS y FROM {source}),
eligible AS (SELECT key FROM masked GROUP BY key HAVING count(*) FILTER (WHERE y > 0) >= {min_weeks}),
numbered AS (
  SELECT m.*, row_number() OVER (PARTITION BY key ORDER BY ds) AS rn
  FROM masked m WHERE key IN (SELECT key FROM eligible)),
paired AS (
  SELECT *, CASE WHEN rn <= 52 THEN lead(y, 52) OVER w WHEN rn <= 104 THEN lag(y, 52) OVER w END AS p
  FROM numbered WINDOW w AS (PARTITION BY key ORDER BY ds)),
cleaned AS (
  SELECT key, ds, fiscal_week,
         CASE WHEN y IS NULL OR p IS NULL THEN y
              WHEN y + p = 0 THEN greatest(y, p)
              WHEN (p - y) / (0.5 * (y + p)) > 0.2 THEN p
              ELSE y END AS y
  FROM paired)"""


REQUESTS = """parsed AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(regexp_replace(sku_raw, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.0*)?')
              THEN TRY_CAST(regexp_extract(regexp_replace(sku_raw, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT)
         END AS sku,
         row_number() OVER (PARTITION BY batch_name ORDER BY line_no, request_id) AS line_rank
  FROM forecast_requests r),
typed AS (
  SELECT parsed.*,
         CASE WHEN sku IS NULL THEN 'invalid'
              WHEN sku IN (SELECT sku FROM products) THEN 'ok' ELSE 'unknown' END AS status,
         line_rank <= 500 AS in_batch_limit
  FROM parsed),
requested AS (SELECT DISTINCT sku AS key FROM typed WHERE in_batch_limit AND status = 'ok')"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


TRAIN_SERIES = _series("sku", *TRAIN)
HOLDOUT_SERIES = _series("sku", *HOLDOUT, name="holdout")

WEEKLY_UNITS_PER_STORE = _with(FACTS, TRAIN_SERIES) + """
SELECT key AS sku, ds, fiscal_week, units, stores, y FROM series"""

WEEKLY_UNITS_TRUNCATED = _with(FACTS, TRAIN_SERIES) + """
SELECT key AS sku, ds, fiscal_week, units, stores,
       coalesce(7.0 * trunc(units / nullif(7.0 * stores, 0)), 0.0) AS y
FROM series"""

STORE_RATE_WEEKLY = _with(FACTS) + """
SELECT sku, week_begin, sum(units) AS units, count(DISTINCT store) AS stores,
       sum(units) / nullif(7.0 * count(DISTINCT store), 0) AS rate
FROM facts GROUP BY sku, week_begin"""

HOLDOUT_ACTUALS = _with(FACTS, HOLDOUT_SERIES) + """
SELECT key AS sku, ds, CAST(dense_rank() OVER (ORDER BY ds) AS INTEGER) AS week_no, units, stores, y
FROM holdout"""


def _level_series(key: str, name: str) -> str:
    return _with(FACTS, _series(key, *TRAIN)) + f"""
SELECT s.key AS {key}, l.label, s.ds, s.units, s.stores, s.y
FROM series s LEFT JOIN (SELECT {key} AS key, min({name}) AS label FROM products GROUP BY 1) l ON l.key = s.key"""


CLASS_LEVEL_SERIES = _level_series("class_code", "class_name")
DEPT_LEVEL_SERIES = _level_series("dept_code", "dept_name")

HISTORY_SUFFICIENCY = _with(FACTS, TRAIN_SERIES) + """
SELECT key AS sku,
       CAST(count(*) FILTER (WHERE y > 0) AS INTEGER) AS n_positive,
       CAST(count(*) FILTER (WHERE y < 0) AS INTEGER) AS n_negative,
       CAST(count(*) FILTER (WHERE y = 0) AS INTEGER) AS n_zero,
       count(*) FILTER (WHERE y > 0) >= 26 AS eligible,
       min(ds) FILTER (WHERE y > 0) AS first_sale,
       max(ds) FILTER (WHERE y > 0) AS last_sale
FROM series GROUP BY key"""

ELIGIBILITY_BY_THRESHOLD = _with(
    FACTS, TRAIN_SERIES,
    "pos AS (SELECT key, count(*) FILTER (WHERE y > 0) AS n FROM series GROUP BY key)",
    "th AS (SELECT unnest([13, 26, 52, 78, 98, 104]) AS min_weeks)",
) + """
SELECT CAST(th.min_weeks AS INTEGER) AS min_weeks,
       CAST((SELECT count(*) FROM pos WHERE n >= th.min_weeks) AS BIGINT) AS skus,
       (SELECT count(*) FROM pos WHERE n >= th.min_weeks) / (SELECT count(*) FROM pos)::DOUBLE AS share
FROM th"""

RECONCILE_YEARS = _with(
    FACTS, TRAIN_SERIES,
    """masked AS (SELECT key, ds, nullif(y, 0.0) AS y FROM series),
paired AS (
  SELECT *, CASE WHEN rn <= 52 THEN lead(y, 52) OVER w WHEN rn <= 104 THEN lag(y, 52) OVER w END AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ds) AS rn FROM masked)
  WINDOW w AS (PARTITION BY key ORDER BY ds))""",
) + """
SELECT key AS sku, ds, y AS y_before,
       CASE WHEN y IS NULL OR p IS NULL THEN y WHEN y + p = 0 THEN greatest(y, p)
            WHEN (p - y) / (0.5 * (y + p)) > 0.2 THEN p ELSE y END AS y
FROM paired"""

TREND_BOUNDS = _with(FACTS, TRAIN_SERIES, _cleaned()) + """
SELECT key AS sku, min(y) AS y_min, max(y) AS y_max,
       CASE WHEN min(y) < 0 THEN 0.0 ELSE 0.8 * min(y) END AS fit_floor, 1.1 * max(y) AS fit_cap,
       CASE WHEN min(y) < 0 THEN 0.0 ELSE 0.8 * min(y) END AS backtest_floor, 1.2 * max(y) AS backtest_cap,
       0.8 * min(y) AS forecast_floor, 1.1 * max(y) AS forecast_cap
FROM cleaned GROUP BY key"""

TRAINING_SERIES_BUILD = _with(
    FACTS, TRAIN_SERIES, REQUESTS,
    "req_series AS (SELECT * FROM series WHERE key IN (SELECT key FROM requested))",
    _cleaned("req_series"),
) + """
SELECT key AS sku, ds, fiscal_week, y FROM cleaned"""

LEVEL_KEYS = """
SELECT item_key, 'sku' AS level, sku AS key, sku_description AS label FROM products
UNION ALL SELECT item_key, 'class', CAST(class_code AS BIGINT), class_name FROM products
UNION ALL SELECT item_key, 'dept', CAST(dept_code AS BIGINT), dept_name FROM products"""

SKU_LABELS = """
SELECT sku, count(DISTINCT sku_description) AS n_names,
       regexp_replace(min(sku_description), '[^a-zA-Z0-9]+', ' ', 'g') AS label
FROM products GROUP BY sku"""

FORECAST_CALENDAR = """
WITH weeks AS (
  SELECT week_begin, min(fiscal_week) AS fiscal_week, CAST(count(*) AS INTEGER) AS days
  FROM fiscal_days GROUP BY week_begin),
labelled AS (
  SELECT *, CASE WHEN fiscal_week BETWEEN 201627 AND 201826 THEN 'train'
                 WHEN fiscal_week BETWEEN 201827 AND 201848 THEN 'holdout'
                 WHEN fiscal_week BETWEEN 201901 AND 201952 THEN 'report' END AS "window"
  FROM weeks)
SELECT week_begin, fiscal_week, days, "window",
       CASE WHEN "window" IS NOT NULL
            THEN CAST(row_number() OVER (PARTITION BY "window" ORDER BY week_begin) AS INTEGER) END AS position
FROM labelled"""

FUTURE_DATES = _with(FACTS, TRAIN_SERIES, _cleaned()) + """
SELECT c.key AS sku, CAST(s.step AS INTEGER) AS step,
       CAST((SELECT max(ds) FROM series_weeks) + INTERVAL (7 * s.step) DAY AS DATE) AS ds,
       CASE WHEN s.step <= 22 THEN 'holdout' WHEN s.step <= 26 THEN 'unused' ELSE 'report' END AS role,
       CASE WHEN s.step >= 27 THEN CAST(s.step - 26 AS INTEGER) END AS report_week
FROM (SELECT DISTINCT key FROM cleaned) c CROSS JOIN range(1, 79) s(step)"""

LOAD_REQUEST_LIST = _with(REQUESTS) + """
SELECT request_id, batch_name, line_no, sku, status,
       sku IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY batch_name, sku) AS repeat,
       in_batch_limit
FROM typed"""

_POSITIVE = """pos AS (SELECT key, CAST(count(*) FILTER (WHERE y > 0) AS INTEGER) AS n_positive
  FROM series GROUP BY key)"""

BACKLOG_REASONS = _with(FACTS, TRAIN_SERIES, REQUESTS, _POSITIVE) + """
SELECT t.request_id, t.batch_name, t.line_no, t.sku,
       CASE WHEN NOT t.in_batch_limit THEN 'beyond_limit'
            WHEN t.status = 'invalid' THEN 'invalid'
            WHEN t.status = 'unknown' THEN 'unknown_sku'
            WHEN coalesce(p.n_positive, 0) < 26 THEN 'sparse_history'
            ELSE 'forecast' END AS reason,
       CASE WHEN t.status = 'ok' THEN coalesce(p.n_positive, 0) END AS n_positive
FROM typed t LEFT JOIN pos p ON p.key = t.sku"""

REQUEST_BATCH_SUMMARY = _with(FACTS, TRAIN_SERIES, REQUESTS, _POSITIVE) + """,
flagged AS (
  SELECT t.*, sku IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY batch_name, sku) AS repeat
  FROM typed t)
SELECT batch_name, count(*) AS lines,
       count(*) FILTER (WHERE status = 'invalid') AS invalid,
       count(*) FILTER (WHERE status = 'unknown') AS unknown,
       count(*) FILTER (WHERE repeat) AS repeats,
       count(DISTINCT CASE WHEN in_batch_limit AND status = 'ok'
                            AND sku IN (SELECT key FROM pos WHERE n_positive >= 26) THEN sku END) AS forecastable,
       min(submitted_at) AS first_submitted
FROM flagged GROUP BY batch_name"""

FORECAST_BACKLOG = _with(FACTS, TRAIN_SERIES, REQUESTS, _POSITIVE) + """
SELECT request_id, batch_name, line_no, sku, sku_raw FROM typed
WHERE NOT (in_batch_limit AND status = 'ok' AND sku IN (SELECT key FROM pos WHERE n_positive >= 26))"""

RESUME_AFTER_STOP = _with(REQUESTS) + """
SELECT request_id, batch_name, line_no, sku,
       CAST(row_number() OVER (PARTITION BY batch_name ORDER BY line_no, request_id) AS INTEGER) AS position
FROM typed WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM previous_report)"""

HOLIDAY_TABLE_CHECK = """
WITH counted AS (
  SELECT holiday, ds, count(*) AS copies,
         lower(regexp_replace(regexp_replace(holiday, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS norm_name
  FROM holiday_dates GROUP BY holiday, ds)
SELECT holiday, ds, copies,
       ds IN (SELECT calendar_date FROM fiscal_days) AS in_calendar,
       norm_name,
       count(DISTINCT holiday) OVER (PARTITION BY norm_name) AS name_variants,
       ds IN (SELECT week_begin FROM fiscal_days) AS on_week_start
FROM counted"""

HIERARCHY_ROLLUP_UNITS = _with(FACTS) + """
SELECT fiscal_year, dept_code, class_code, sku,
       CASE grouping(fiscal_year, dept_code, class_code, sku)
            WHEN 0 THEN 'sku' WHEN 1 THEN 'class' WHEN 3 THEN 'dept' WHEN 7 THEN 'year' END AS level,
       sum(units) AS units, count(*) AS rows, count(DISTINCT store) AS stores
FROM facts
GROUP BY GROUPING SETS ((fiscal_year, dept_code, class_code, sku), (fiscal_year, dept_code, class_code),
                        (fiscal_year, dept_code), (fiscal_year))"""

TOP_SKUS_BY_CLASS = _with(
    FACTS,
    """ranked AS (
  SELECT class_code, fiscal_year, sku, sum(units) AS net_units,
         row_number() OVER (PARTITION BY class_code, fiscal_year ORDER BY sum(units) DESC NULLS LAST, sku) AS rank
  FROM facts GROUP BY class_code, fiscal_year, sku)""",
) + """
SELECT class_code, fiscal_year, CAST(rank AS INTEGER) AS rank, sku, net_units FROM ranked WHERE rank <= 10"""

YOY_UNITS_CHANGE = _with(
    FACTS, "yearly AS (SELECT sku, fiscal_year, sum(units) AS units FROM facts GROUP BY ALL)"
) + """
SELECT a.sku, a.fiscal_year, a.units, b.units AS prior_units, a.units - b.units AS change,
       100.0 * (a.units - b.units) / nullif(abs(b.units), 0) AS change_pct
FROM yearly a LEFT JOIN yearly b ON b.sku = a.sku AND b.fiscal_year = a.fiscal_year - 1"""

SEASONALITY_INDEX_BY_CLASS = _with(
    FACTS,
    """cw AS (SELECT class_code, fiscal_week % 100 AS w, sum(units) AS units FROM facts GROUP BY ALL),
classes AS (SELECT DISTINCT class_code FROM facts),
filled AS (
  SELECT c.class_code, g.w, coalesce(cw.units, 0.0) AS units
  FROM classes c CROSS JOIN range(1, 53) g(w) LEFT JOIN cw ON cw.class_code = c.class_code AND cw.w = g.w)""",
) + """
SELECT class_code, CAST(w AS INTEGER) AS week_of_year, units,
       units / nullif(sum(units) OVER (PARTITION BY class_code) / 52.0, 0) AS "index"
FROM filled"""

EVENT_WEEK_LIFT = _with(
    FACTS,
    """weeks AS (SELECT DISTINCT week_begin FROM fiscal_days WHERE fiscal_week BETWEEN 201501 AND 201852),
depts AS (SELECT DISTINCT dept_code FROM facts),
dw AS (
  SELECT d.dept_code, w.week_begin, coalesce(sum(f.units), 0.0) AS units
  FROM depts d CROSS JOIN weeks w
  LEFT JOIN facts f ON f.dept_code = d.dept_code AND f.week_begin = w.week_begin
  GROUP BY ALL),
nw AS (
  SELECT DISTINCT h.holiday, f.week_begin FROM holiday_dates h
  JOIN fiscal_days f ON f.calendar_date = h.ds WHERE f.fiscal_week BETWEEN 201501 AND 201852),
tot AS (SELECT dept_code, sum(units) AS total, count(*) AS n FROM dw GROUP BY ALL),
ev AS (SELECT dw.dept_code, nw.holiday, sum(dw.units) AS eu, count(*) AS en FROM dw JOIN nw USING (week_begin) GROUP BY ALL)""",
) + """
SELECT ev.dept_code, ev.holiday, CAST(ev.en AS INTEGER) AS event_weeks,
       CASE WHEN (tot.total - ev.eu) / nullif(tot.n - ev.en, 0) <> 0
            THEN (ev.eu / ev.en) / ((tot.total - ev.eu) / nullif(tot.n - ev.en, 0)) END AS lift
FROM ev JOIN tot USING (dept_code)"""

RETURNS_BY_SKU = _with(FACTS) + """
SELECT sku, coalesce(sum(units) FILTER (WHERE units > 0), 0.0) AS sold_units,
       coalesce(-sum(units) FILTER (WHERE units < 0), 0.0) AS returned_units,
       count(*) FILTER (WHERE units < 0) AS return_rows,
       coalesce(-sum(units) FILTER (WHERE units < 0), 0.0) / nullif(coalesce(sum(units) FILTER (WHERE units > 0), 0.0), 0) AS return_rate
FROM facts GROUP BY sku"""

STORE_COVERAGE_BY_SKU = _with(FACTS) + """
SELECT sku, fiscal_year, count(DISTINCT store) AS stores, min(calendar_date) AS first_sale, max(calendar_date) AS last_sale
FROM facts GROUP BY ALL"""

SALES_FEED_QUALITY_REPORT = """
WITH feed AS (SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day FROM store_sales),
rep AS (
  SELECT load_day, sum(c) - count(*) AS repeats FROM (
    SELECT load_day, date_key, item_key, store, units, loaded_at, count(*) AS c FROM feed GROUP BY ALL)
  GROUP BY load_day)
SELECT f.load_day, count(*) AS rows, any_value(rep.repeats) AS repeats,
       count(*) FILTER (WHERE f.units IS NULL) AS null_units,
       count(*) FILTER (WHERE f.store IS NULL) AS null_store,
       count(*) FILTER (WHERE f.item_key NOT IN (SELECT item_key FROM products)) AS unknown_item,
       count(*) FILTER (WHERE d.date_key IS NULL) AS unknown_date,
       count(*) FILTER (WHERE d.date_key IS NOT NULL AND f.load_day - d.calendar_date > 7) AS late
FROM feed f LEFT JOIN fiscal_days d ON d.date_key = f.date_key JOIN rep ON rep.load_day = f.load_day
GROUP BY f.load_day"""

LATE_ARRIVAL_PROFILE = """
WITH r AS (
  SELECT d.fiscal_week, s.units, CAST(timezone('UTC', s.loaded_at) AS DATE) - d.calendar_date AS lag
  FROM store_sales s JOIN fiscal_days d ON d.date_key = s.date_key)
SELECT fiscal_week,
       count(*) FILTER (WHERE lag <= 2) AS on_time,
       count(*) FILTER (WHERE lag BETWEEN 3 AND 7) AS days_late,
       count(*) FILTER (WHERE lag BETWEEN 8 AND 35) AS weeks_late,
       count(*) FILTER (WHERE lag > 35) AS months_late,
       coalesce(sum(units) FILTER (WHERE lag > 7), 0.0) AS late_units
FROM r GROUP BY fiscal_week"""

DUPLICATE_FEED_ROWS = """
SELECT date_key, item_key, store, units, loaded_at, count(*) AS copies
FROM store_sales GROUP BY ALL HAVING count(*) >= 2"""

LATE_ROW_RESTATEMENT = _with(
    FACTS,
    """flagged AS (SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) <= week_begin + 20 AS on_time FROM facts),
w AS (
  SELECT sku, week_begin,
         coalesce(sum(units) FILTER (WHERE on_time) / nullif(count(DISTINCT store) FILTER (WHERE on_time), 0), 0.0) AS y_on_time,
         coalesce(sum(units) / nullif(count(DISTINCT store), 0), 0.0) AS y_final,
         count(*) FILTER (WHERE NOT on_time) AS late_rows
  FROM flagged GROUP BY ALL)""",
) + """
SELECT * FROM w WHERE y_on_time <> y_final"""

SEASONAL_NAIVE_BACKTEST = _with(
    FACTS, TRAIN_SERIES, HOLDOUT_SERIES, _cleaned(),
    """pairs AS (
  SELECT h.key, h.y, c.y AS yhat
  FROM holdout h JOIN (SELECT DISTINCT key FROM cleaned) k ON k.key = h.key
  LEFT JOIN cleaned c ON c.key = h.key AND c.fiscal_week = h.fiscal_week - 100)""",
) + """
SELECT key AS sku,
       CAST(round_even(100 * avg(abs((yhat - y) / nullif(yhat, 0))), 0) AS BIGINT) AS percent_error,
       CAST(round_even(100 * avg(abs((yhat - y) / nullif(y, 0))), 0) AS BIGINT) AS percent_error_actual,
       CAST(count(abs((yhat - y) / nullif(yhat, 0))) AS INTEGER) AS n_weeks
FROM pairs GROUP BY key"""

WEEKLY_UNITS_FULL = _with(FACTS) + """
SELECT sku, week_begin, sum(units) AS units, count(DISTINCT store) AS stores,
       sum(units) / nullif(count(DISTINCT store), 0) AS y
FROM facts GROUP BY ALL"""

INCREMENTAL_WEEKLY_UPSERT = _with(FACTS) + """
SELECT sku, week_begin, sum(units) AS units, count(DISTINCT store) AS stores, count(*) AS rows,
       sum(units) / nullif(count(DISTINCT store), 0) AS y
FROM facts GROUP BY ALL"""

STREAMING_ON_TIME_WEEKLY_UNITS = _with(
    FACTS,
    "flagged AS (SELECT *, CAST(timezone('UTC', loaded_at) AS DATE) <= week_begin + 20 AS on_time FROM facts)",
) + """
SELECT sku, week_begin, sum(units) FILTER (WHERE on_time) AS units,
       count(DISTINCT store) FILTER (WHERE on_time) AS stores,
       sum(units) FILTER (WHERE on_time) / nullif(count(DISTINCT store) FILTER (WHERE on_time), 0) AS y,
       count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM flagged GROUP BY ALL"""

STREAMING_FEED_DEDUP = "SELECT DISTINCT date_key, item_key, store, units, loaded_at FROM store_sales"

LOAD_SALES_FEED = """
SELECT s.date_key, s.item_key, s.store, s.units, s.loaded_at, p.sku, d.fiscal_week, d.week_begin
FROM store_sales s JOIN products p ON p.item_key = s.item_key JOIN fiscal_days d ON d.date_key = s.date_key
WHERE s.units IS NOT NULL AND s.store IS NOT NULL"""

WEEKLY_UNITS_WIDE = _with(FACTS, _series("sku", 201801, 201852)) + "\nSELECT key AS sku, " + ", ".join(
    f'coalesce(max(y) FILTER (WHERE fiscal_week = {201800 + w}), 0.0) AS "{w}"' for w in range(1, 53)
) + "\nFROM series GROUP BY key"


# ---------------------------------------------------------------- closed-form model


def _angle(n: int) -> str:
    """``2 pi n / 365.25`` as an exact double literal."""
    import math

    return f"CAST('{2.0 * math.pi * n / 365.25!r}' AS DOUBLE)"


def _fourier_fit() -> str:
    cols = []
    for n in range(1, 11):
        for fn, tag in (("cos", "a"), ("sin", "b")):
            x = f"{fn}(CAST(ds - DATE '1970-01-01' AS DOUBLE) * {_angle(n)})"
            cols.append(f"sum(r * {x}) / nullif(sum({x} * {x}), 0) AS {tag}{n}")
    return ",\n         ".join(cols)


def _yearly(prefix: str = "") -> str:
    terms = []
    for n in range(1, 11):
        d = f"CAST({prefix}ds - DATE '1970-01-01' AS DOUBLE) * {_angle(n)}"
        terms.append(f"a{n} * cos({d}) + b{n} * sin({d})")
    return " + ".join(terms)


def _closed_form(keys_sql: str | None = None) -> str:
    """CTEs fitting the closed-form model of every cleaned series (optionally restricted)."""
    source = "cleaned" if keys_sql is None else f"(SELECT * FROM cleaned WHERE key IN ({keys_sql}))"
    return f"""obs AS (SELECT key, ds, y FROM {source} WHERE y IS NOT NULL),
hol AS (SELECT DISTINCT holiday, ds FROM holiday_dates),
fit_base AS (
  SELECT key, min(ds) AS t0, CAST(max(ds) - min(ds) AS DOUBLE) AS span, min(y) AS y_min, max(y) AS y_max
  FROM obs GROUP BY key),
fit_bounds AS (
  SELECT *, CASE WHEN y_min < 0 THEN 0.0 ELSE y_min * 0.8 END AS fit_floor, y_max * 1.1 AS fit_cap,
         CASE WHEN y_min < 0 THEN 0.0 ELSE y_min * 0.8 END AS bt_floor, y_max * 1.2 AS bt_cap,
         y_min * 0.8 AS fc_floor, y_max * 1.1 AS fc_cap
  FROM fit_base),
o1 AS (
  SELECT o.key, o.ds, o.y, CAST(o.ds - b.t0 AS DOUBLE) / b.span AS t,
         least(greatest((o.y - b.fit_floor) / nullif(b.fit_cap - b.fit_floor, 0), 0.01), 0.99) AS q
  FROM obs o JOIN fit_bounds b USING (key)),
reg AS (SELECT key, regr_slope(ln(q / (1.0 - q)), t) AS kraw, regr_intercept(ln(q / (1.0 - q)), t) AS b
        FROM o1 GROUP BY key),
km AS (
  SELECT key, k, -b / k AS m FROM (
    SELECT key, b, CASE WHEN abs(kraw) >= 1e-6 THEN kraw WHEN kraw < 0 THEN -1e-6 ELSE 1e-6 END AS k FROM reg)),
resid AS (
  SELECT o1.key, o1.ds,
         o1.y - (f.fit_floor + (f.fit_cap - f.fit_floor) / (1.0 + exp(-(km.k * (o1.t - km.m))))) AS r
  FROM o1 JOIN km USING (key) JOIN fit_bounds f USING (key)),
fourier AS (
  SELECT key,
         {_fourier_fit()}
  FROM resid GROUP BY key),
rem AS (SELECT resid.key, resid.ds, r - ({_yearly('resid.')}) AS e FROM resid JOIN fourier USING (key)),
effects AS (SELECT rem.key, hol.holiday, avg(rem.e) AS effect FROM rem JOIN hol USING (ds) GROUP BY ALL),
models AS (SELECT * FROM fit_bounds JOIN km USING (key) JOIN fourier USING (key))"""


def _predict(bound: str, steps_sql: str) -> str:
    """``pred(key, ds, step, trend, yearly, holiday, yhat)`` for ``steps_sql`` with ``bound`` bounds."""
    return f"""dates AS ({steps_sql}),
parts AS (
  SELECT d.key, d.ds, d.step,
         m.{bound}_floor + (m.{bound}_cap - m.{bound}_floor)
           / (1.0 + exp(-(m.k * (CAST(d.ds - m.t0 AS DOUBLE) / m.span - m.m)))) AS trend,
         ({_yearly('d.')}) AS yearly,
         coalesce((SELECT sum(e.effect) FROM effects e JOIN hol h ON h.holiday = e.holiday
                   WHERE e.key = d.key AND h.ds = d.ds), 0.0) AS holiday
  FROM dates d JOIN models m USING (key)),
pred AS (SELECT *, trend + yearly + holiday AS yhat FROM parts)"""


_LAST_WEEK = "(SELECT max(ds) FROM series_weeks)"
_HISTORY_AND_FUTURE = f"""
  SELECT key, ds, CAST((ds - {_LAST_WEEK}) / 7 AS INTEGER) AS step FROM cleaned
  UNION ALL
  SELECT k.key, CAST({_LAST_WEEK} + INTERVAL (7 * s.step) DAY AS DATE), CAST(s.step AS INTEGER)
  FROM (SELECT DISTINCT key FROM models) k CROSS JOIN range(1, 79) s(step)"""
_HOLDOUT_STEPS = f"""
  SELECT k.key, CAST({_LAST_WEEK} + INTERVAL (7 * s.step) DAY AS DATE) AS ds, CAST(s.step AS INTEGER) AS step
  FROM (SELECT DISTINCT key FROM models) k CROSS JOIN range(1, 23) s(step)"""

PREDICT_CLOSED_FORM = _with(FACTS, TRAIN_SERIES, _cleaned(), _closed_form(),
                            _predict("fc", _HISTORY_AND_FUTURE)) + """
SELECT key AS sku, ds, step, yhat FROM pred"""

_SCORE = """scored AS (
  SELECT p.key,
         CAST(round_even(100 * avg(abs((p.yhat - h.y) / nullif(p.yhat, 0))), 0) AS BIGINT) AS percent_error,
         CAST(round_even(100 * avg(abs((p.yhat - h.y) / nullif(h.y, 0))), 0) AS BIGINT) AS percent_error_actual
  FROM pred p JOIN (SELECT key, y, CAST(row_number() OVER (PARTITION BY key ORDER BY ds) AS INTEGER) AS week_no
                    FROM holdout) h ON h.key = p.key AND h.week_no = p.step
  GROUP BY p.key)"""

BACKTEST_CLOSED_FORM = _with(FACTS, TRAIN_SERIES, HOLDOUT_SERIES, _cleaned(), _closed_form(),
                             _predict("bt", _HOLDOUT_STEPS), _SCORE) + """
SELECT m.key AS sku, s.percent_error, s.percent_error_actual
FROM (SELECT DISTINCT key FROM models) m LEFT JOIN scored s USING (key)"""

def _report_closed_form() -> str:
    cols = ", ".join(f'max(f.yhat) FILTER (WHERE f.step = {26 + w}) AS "{w}"' for w in range(1, 53))
    return _with(
        FACTS, TRAIN_SERIES, HOLDOUT_SERIES, REQUESTS, _cleaned(), _closed_form("SELECT key FROM requested"),
        _predict("bt", _HOLDOUT_STEPS), _SCORE,
        _predict("fc", _HISTORY_AND_FUTURE).replace("dates AS (", "fc_dates AS (", 1)
        .replace("parts AS (", "fc_parts AS (", 1).replace("FROM dates d", "FROM fc_dates d")
        .replace("pred AS (", "fc_pred AS (", 1).replace("FROM parts)", "FROM fc_parts)"),
        """labels AS (SELECT sku AS key, regexp_replace(min(sku_description), '[^a-zA-Z0-9]+', ' ', 'g') AS label
  FROM products GROUP BY sku)""",
    ) + f"""
SELECT m.key AS sku, l.label AS sku_description, s.percent_error, {cols}
FROM (SELECT DISTINCT key FROM models) m
JOIN fc_pred f ON f.key = m.key
LEFT JOIN scored s ON s.key = m.key
LEFT JOIN labels l ON l.key = m.key
GROUP BY m.key, l.label, s.percent_error"""


REPORT_CLOSED_FORM = _report_closed_form()


_SIGMA = """sigmas AS (
  SELECT rem.key, sqrt(avg(power(rem.e - coalesce(
           (SELECT sum(ef.effect) FROM effects ef JOIN hol h ON h.holiday = ef.holiday
            WHERE ef.key = rem.key AND h.ds = rem.ds), 0.0), 2))) AS sigma
  FROM rem GROUP BY rem.key)"""

FIT_MODELS_CLOSED_FORM_SCALARS = _with(FACTS, TRAIN_SERIES, _cleaned(), _closed_form(), _SIGMA) + """
SELECT m.key AS sku, CAST(o.n AS INTEGER) AS n_obs, m.t0, CAST(m.span AS INTEGER) AS t_span_days,
       m.fit_floor AS floor, m.fit_cap AS cap, m.k, m.m, s.sigma
FROM models m JOIN (SELECT key, count(*) AS n FROM obs GROUP BY key) o USING (key) JOIN sigmas s USING (key)"""

FORECAST_COMPONENTS = _with(FACTS, TRAIN_SERIES, _cleaned(), _closed_form(),
                            _predict("fc", _HISTORY_AND_FUTURE)) + """
SELECT key AS sku, ds, step, trend, yearly, holiday, yhat FROM pred"""

FORECAST_BAND = _with(FACTS, TRAIN_SERIES, HOLDOUT_SERIES, _cleaned(), _closed_form(), _SIGMA,
                      _predict("fc", _HISTORY_AND_FUTURE)) + """,
actual AS (
  SELECT key, CAST((ds - (SELECT max(ds) FROM series_weeks)) / 7 AS INTEGER) AS step, y FROM cleaned
  UNION ALL
  SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY ds) AS INTEGER), y FROM holdout
  WHERE key IN (SELECT key FROM models))
SELECT p.key AS sku, p.ds, p.step, a.y, p.yhat,
       p.yhat - 1.2816 * s.sigma AS yhat_lower, p.yhat + 1.2816 * s.sigma AS yhat_upper
FROM pred p JOIN sigmas s USING (key) LEFT JOIN actual a ON a.key = p.key AND a.step = p.step"""


STORE_LEVEL_SERIES = _with(
    FACTS,
    """weeks AS (SELECT DISTINCT week_begin AS ds, fiscal_week FROM fiscal_days WHERE fiscal_week BETWEEN 201627 AND 201826),
cells AS (
  SELECT sku, store, week_begin, sum(units) AS units FROM facts
  WHERE store IS NOT NULL AND fiscal_week BETWEEN 201627 AND 201826 GROUP BY ALL),
pairs AS (SELECT DISTINCT sku, store FROM cells)""",
) + """
SELECT p.sku, p.store, w.ds, w.fiscal_week, coalesce(c.units, 0.0) AS units
FROM pairs p CROSS JOIN weeks w
LEFT JOIN cells c ON c.sku = p.sku AND c.store = p.store AND c.week_begin = w.ds"""

_REPORT_WEEKS = [f"w{i:02d}" for i in range(1, 53)]

REPORT_VS_ACTUALS = _with(
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY "
    + "coalesce(" + ", ".join(_REPORT_WEEKS) + ") IS NULL, "
    + " + ".join(f"coalesce({w}, 0)" for w in _REPORT_WEEKS) + " DESC, "
    + ", ".join(f"{w} DESC NULLS LAST" for w in _REPORT_WEEKS) + ") AS rn FROM previous_report)",
    """best AS (
  SELECT sku, unnest(range(201901, 201953)) AS fiscal_week, unnest([""" + ", ".join(_REPORT_WEEKS) + """]) AS forecast
  FROM ranked WHERE rn = 1)""",
    """weeks AS (SELECT DISTINCT week_begin AS ds, fiscal_week FROM fiscal_days WHERE fiscal_week BETWEEN 201901 AND 201952)""",
    """sold AS (
  SELECT p.sku, d.week_begin AS ds, sum(s.units) AS units, count(DISTINCT s.store) AS stores
  FROM next_year_sales s JOIN products p ON s.item_key = p.item_key JOIN fiscal_days d ON s.date_key = d.date_key
  WHERE d.fiscal_week BETWEEN 201901 AND 201952 GROUP BY ALL)""",
    """joined AS (
  SELECT b.sku, b.fiscal_week, w.ds, b.forecast,
         CASE WHEN w.ds <= (SELECT max(ds) FROM sold) THEN coalesce(s.units / nullif(s.stores, 0), 0.0) END AS actual
  FROM best b JOIN weeks w USING (fiscal_week) LEFT JOIN sold s ON s.sku = b.sku AND s.ds = w.ds)""",
) + """
SELECT CAST(sku AS BIGINT) AS sku, CAST(fiscal_week AS INTEGER) AS fiscal_week, ds, forecast, actual,
       100 * abs((forecast - actual) / nullif(forecast, 0)) AS percent_error
FROM joined"""

STORE_COVERAGE_CHANGE = _with(
    *(
        f"""{name} AS (
  SELECT DISTINCT p.sku, s.store FROM {feed} s
  JOIN products p ON s.item_key = p.item_key JOIN fiscal_days d ON s.date_key = d.date_key
  WHERE d.fiscal_year = {year} AND s.store IS NOT NULL)"""
        for name, feed, year in (("was", "store_sales", 2018), ("now", "next_year_sales", 2019))
    ),
    "year AS (SELECT min(calendar_date) AS first_day, max(calendar_date) AS last_day FROM fiscal_days WHERE fiscal_year = 2019)",
    """pairs AS (
  SELECT coalesce(was.sku, now.sku) AS sku, was.sku IS NOT NULL AS w, now.sku IS NOT NULL AS n,
         coalesce(t.closed_on <= last_day, false) AS shut, coalesce(t.opened_on >= first_day, false) AS fresh
  FROM was FULL JOIN now ON was.sku = now.sku AND was.store = now.store
  LEFT JOIN stores t ON t.store = coalesce(was.store, now.store) CROSS JOIN year)""",
) + """
SELECT sku, count(*) FILTER (WHERE w) AS stores_before, count(*) FILTER (WHERE n) AS stores_after,
       count(*) FILTER (WHERE w AND n) AS kept, count(*) FILTER (WHERE NOT n AND shut) AS closed,
       count(*) FILTER (WHERE NOT n AND NOT shut) AS dropped, count(*) FILTER (WHERE NOT w AND fresh) AS opened,
       count(*) FILTER (WHERE NOT w AND NOT fresh) AS added
FROM pairs GROUP BY sku"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL computing the same table."""
    return {
        "weekly_units_per_store": WEEKLY_UNITS_PER_STORE,
        "weekly_units_truncated": WEEKLY_UNITS_TRUNCATED,
        "store_rate_weekly": STORE_RATE_WEEKLY,
        "holdout_actuals": HOLDOUT_ACTUALS,
        "class_level_series": CLASS_LEVEL_SERIES,
        "dept_level_series": DEPT_LEVEL_SERIES,
        "history_sufficiency": HISTORY_SUFFICIENCY,
        "eligibility_by_threshold": ELIGIBILITY_BY_THRESHOLD,
        "reconcile_years": RECONCILE_YEARS,
        "trend_bounds": TREND_BOUNDS,
        "training_series_build": TRAINING_SERIES_BUILD,
        "level_keys": LEVEL_KEYS,
        "sku_labels": SKU_LABELS,
        "weekly_units_wide": WEEKLY_UNITS_WIDE,
        "forecast_calendar": FORECAST_CALENDAR,
        "future_dates": FUTURE_DATES,
        "load_request_list": LOAD_REQUEST_LIST,
        "backlog_reasons": BACKLOG_REASONS,
        "request_batch_summary": REQUEST_BATCH_SUMMARY,
        "forecast_backlog": FORECAST_BACKLOG,
        "resume_after_stop": RESUME_AFTER_STOP,
        "holiday_table_check": HOLIDAY_TABLE_CHECK,
        "hierarchy_rollup_units": HIERARCHY_ROLLUP_UNITS,
        "top_skus_by_class": TOP_SKUS_BY_CLASS,
        "yoy_units_change": YOY_UNITS_CHANGE,
        "seasonality_index_by_class": SEASONALITY_INDEX_BY_CLASS,
        "event_week_lift": EVENT_WEEK_LIFT,
        "returns_by_sku": RETURNS_BY_SKU,
        "store_coverage_by_sku": STORE_COVERAGE_BY_SKU,
        "sales_feed_quality_report": SALES_FEED_QUALITY_REPORT,
        "late_arrival_profile": LATE_ARRIVAL_PROFILE,
        "duplicate_feed_rows": DUPLICATE_FEED_ROWS,
        "late_row_restatement": LATE_ROW_RESTATEMENT,
        "seasonal_naive_backtest": SEASONAL_NAIVE_BACKTEST,
        "incremental_weekly_upsert": INCREMENTAL_WEEKLY_UPSERT,
        "streaming_weekly_units": WEEKLY_UNITS_FULL,
        "streaming_on_time_weekly_units": STREAMING_ON_TIME_WEEKLY_UNITS,
        "streaming_feed_dedup": STREAMING_FEED_DEDUP,
        "load_sales_feed": LOAD_SALES_FEED,
        "predict_closed_form": PREDICT_CLOSED_FORM,
        "backtest_closed_form": BACKTEST_CLOSED_FORM,
        "report_closed_form": REPORT_CLOSED_FORM,
        "forecast_components": FORECAST_COMPONENTS,
        "forecast_band": FORECAST_BAND,
        "store_level_series": STORE_LEVEL_SERIES,
        "report_vs_actuals": REPORT_VS_ACTUALS,
        "store_coverage_change": STORE_COVERAGE_CHANGE,
    }
