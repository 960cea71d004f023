"""Reference SQL for the packaged jobs, written independently of the Spark plans.

Each constant is a DuckDB query over the tables registered as views under
their own names (``state_log``, ``worklist``, ``periods``,
``category_samples``, ``trend_points``) and states what the job of the same
name returns under the standard run settings.  The queries compute the
statistics a different way from the Spark plans: sums of squares from
row-level deviations, positions from ``row_number``, calendar days by
converting timestamps, and p-values from a power series of the incomplete
beta function.  They serve as test oracles; the wall-clock ``computed_at``
column cannot agree between two engines and is left out of comparisons.
"""

LOG_COLS = ("flow_id, state_id, user_code, action_id, instance_run_id, state_duration, "
            "working_duration, pool_duration, inbox_duration, state_start_ms, state_end_ms, "
            "instance_start_ms, instance_end_ms")


def _prefixed(alias: str) -> str:
    return ", ".join(f"{alias}.{c.strip()}" for c in LOG_COLS.split(","))


COMPLETE_ANOVA = "instance_run_id IS NOT NULL AND working_duration IS NOT NULL AND state_duration IS NOT NULL"
COMPLETE_FULL = (COMPLETE_ANOVA + " AND pool_duration IS NOT NULL AND inbox_duration IS NOT NULL"
                 " AND state_start_ms IS NOT NULL AND state_end_ms IS NOT NULL")
START_DAY = "CAST(make_timestamp(state_start_ms * 1000) AS DATE)"
ANOVA_WINDOW = f"{START_DAY} BETWEEN DATE '2025-07-30' AND DATE '2025-10-30'"
TREND_WINDOW = f"{START_DAY} BETWEEN DATE '2025-09-30' AND DATE '2025-10-30'"
LISTED = "EXISTS (SELECT 1 FROM worklist w WHERE w.flow_id = s.flow_id AND w.state_id = s.state_id)"
NOW = "strftime(now()::TIMESTAMP, '%Y-%m-%d %H:%M:%S')"
SAME_STEP = "a.flow_id IS NOT DISTINCT FROM b.flow_id AND a.state_id IS NOT DISTINCT FROM b.state_id"


def _fences(source: str, keys: str, value: str = "v") -> str:
    """CTEs r, q, f: exact quartiles (smallest value with >= 25% / 75% at or below) and fences."""
    return f"""r AS (
  SELECT {keys}, {value} AS v,
         count(*) OVER (PARTITION BY {keys} ORDER BY {value} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM {source} WHERE {value} IS NOT NULL
), q AS (
  SELECT {keys}, min(v) FILTER (WHERE cum * 4 >= n) AS q1, min(v) FILTER (WHERE cum * 4 >= 3 * n) AS q3, max(n) AS n
  FROM r GROUP BY {keys}
), f AS (
  SELECT {keys}, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, n FROM q
)"""


def _same(keys: str, left: str = "a", right: str = "b") -> str:
    return " AND ".join(f"{left}.{k.strip()} IS NOT DISTINCT FROM {right}.{k.strip()}" for k in keys.split(","))


def _p_series(tests: str) -> str:
    """CTE fp(id, p_value): upper tail of F(d1, d2) at f for rows of ``tests(id, f, d1, d2)``.

    The tail is I(x; a, b) with x = d2 / (d2 + d1 f), a = d2 / 2, b = d1 / 2,
    summed as its power series.  Where that converges slowly
    (x > (a + 1) / (a + b + 2)) the complement 1 - I(1 - x; b, a) is summed
    instead; there the tail is not small, so the subtraction loses nothing
    that matters.  50,000 terms suffice for a up to about ten thousand.
    """
    return f"""fz AS (
  SELECT id, CAST(d2 AS DOUBLE) / (d2 + d1 * f) AS x0, CAST(d2 AS DOUBLE) / 2 AS a0, CAST(d1 AS DOUBLE) / 2 AS b0
  FROM {tests} WHERE f IS NOT NULL AND d1 > 0 AND d2 > 0
), fw AS (
  SELECT *, x0 > (a0 + 1) / (a0 + b0 + 2) AS flip FROM fz
), fu AS (
  SELECT id, flip, CASE WHEN flip THEN 1 - x0 ELSE x0 END AS x,
         CASE WHEN flip THEN b0 ELSE a0 END AS a, CASE WHEN flip THEN a0 ELSE b0 END AS b
  FROM fw
), fv AS (
  SELECT id, flip, sum(CASE WHEN x = 0 THEN 0
                            ELSE exp(lgamma(a + b + j) - lgamma(a + 1 + j) - lgamma(b)
                                     + (a + j) * ln(x) + b * ln(1 - x)) END) AS i
  FROM fu, range(50000) t(j) GROUP BY id, flip
), fp AS (
  SELECT id, least(1.0, greatest(0.0, CASE WHEN flip THEN 1 - i ELSE i END)) AS p_value FROM fv
)"""


READ_STATE_LOG = f"SELECT {LOG_COLS} FROM state_log"
COMPLETE_ROWS_ANOVA = f"SELECT {LOG_COLS} FROM state_log WHERE {COMPLETE_ANOVA}"
COMPLETE_ROWS_FULL = f"SELECT {LOG_COLS} FROM state_log WHERE {COMPLETE_FULL}"
POSITIVE_DURATION = f"SELECT {LOG_COLS} FROM state_log WHERE working_duration > 0"
SELECT_STEP = f"SELECT {LOG_COLS} FROM state_log WHERE flow_id = 556 AND state_id = 22"
IN_DATE_WINDOW = f"SELECT {LOG_COLS} FROM state_log WHERE {ANOVA_WINDOW}"
SELECT_STEPS = f"SELECT {_prefixed('s')} FROM state_log s WHERE {LISTED}"
CATEGORY_VALUES = ("SELECT flow_id, state_id, user_code AS category, CAST(working_duration AS DOUBLE) AS value "
                   "FROM state_log")
ORDER_BY_INSTANCE = f"SELECT {LOG_COLS} FROM state_log ORDER BY instance_run_id NULLS FIRST"
WITH_CALENDAR_COLUMNS = """
SELECT flow_id, state_id, user_code, instance_run_id, state_start_ms, state_end_ms,
       CAST(make_timestamp(state_start_ms * 1000) AS DATE) AS start_date,
       CAST(make_timestamp(state_end_ms * 1000) AS DATE) AS end_date,
       CAST(hour(make_timestamp(state_start_ms * 1000)) AS INTEGER) AS start_hour,
       CAST(hour(make_timestamp(state_end_ms * 1000)) AS INTEGER) AS end_hour
FROM state_log"""

# Rows the user test starts from, and their exact per-step fences.
_ANOVA_CLEAN = f"""c AS (
  SELECT {LOG_COLS}, CAST(working_duration AS DOUBLE) AS wd FROM state_log
  WHERE {COMPLETE_ANOVA} AND working_duration > 0
), {_fences('c', 'flow_id, state_id', 'wd')}, kept AS (
  SELECT a.* FROM c a JOIN f b ON {SAME_STEP} WHERE a.wd BETWEEN b.lower AND b.upper
)"""

IQR_FENCES = f"WITH {_ANOVA_CLEAN} SELECT flow_id, state_id, q1, q3, iqr, lower, upper FROM f"
REMOVE_OUTLIERS = f"WITH {_ANOVA_CLEAN} SELECT {LOG_COLS} FROM kept"
OUTLIER_ROWS = f"""WITH {_ANOVA_CLEAN}
SELECT a.flow_id, a.state_id, a.user_code, a.instance_run_id, a.state_start_ms, a.working_duration,
       b.lower, b.upper, CASE WHEN a.wd < b.lower THEN 'low' ELSE 'high' END AS side
FROM c a JOIN f b ON {SAME_STEP} WHERE a.wd < b.lower OR a.wd > b.upper"""
STEP_OUTLIER_SUMMARY = f"""WITH {_ANOVA_CLEAN}
SELECT b.flow_id, b.state_id, count(*) AS n_input, any_value(b.q1) AS q1, any_value(b.q3) AS q3,
       any_value(b.lower) AS lower, any_value(b.upper) AS upper,
       count(*) FILTER (WHERE a.wd BETWEEN b.lower AND b.upper) AS n_kept,
       count(*) FILTER (WHERE a.wd < b.lower) AS n_low, count(*) FILTER (WHERE a.wd > b.upper) AS n_high
FROM c a JOIN f b ON {SAME_STEP} GROUP BY b.flow_id, b.state_id"""
_ELIGIBLE = f"""e AS (
  SELECT flow_id, state_id, user_code, count(*) FILTER (WHERE {ANOVA_WINDOW}) AS n_in_window
  FROM kept WHERE user_code IS NOT NULL GROUP BY flow_id, state_id, user_code
  HAVING count(*) FILTER (WHERE {ANOVA_WINDOW}) > 30
)"""
ELIGIBLE_USERS = f"WITH {_ANOVA_CLEAN}, {_ELIGIBLE} SELECT * FROM e"
KEEP_ELIGIBLE_USERS = f"""WITH {_ANOVA_CLEAN}, {_ELIGIBLE}
SELECT {_prefixed('k')} FROM kept k JOIN e ON k.flow_id = e.flow_id AND k.state_id = e.state_id
  AND k.user_code = e.user_code"""
USER_STEP_PROFILE = f"""WITH {_ANOVA_CLEAN}
SELECT flow_id, state_id, user_code, count(*) AS n_kept, count(*) FILTER (WHERE {ANOVA_WINDOW}) AS n_in_window,
       avg(wd) AS mean, var_pop(wd) AS var_pop,
       CAST(user_code IS NOT NULL AND count(*) FILTER (WHERE {ANOVA_WINDOW}) > 30 AS INTEGER) AS eligible
FROM kept GROUP BY flow_id, state_id, user_code"""

# Rows the one-month trend starts from, their fences on state duration and the gate.
_TREND_CLEAN = f"""c AS (
  SELECT {LOG_COLS}, CAST(state_duration AS DOUBLE) AS sd FROM state_log
  WHERE {COMPLETE_FULL} AND state_duration > 0 AND {TREND_WINDOW}
), {_fences('c', 'flow_id, state_id', 'sd')}, kept AS (
  SELECT a.* FROM c a JOIN f b ON {SAME_STEP} WHERE a.sd BETWEEN b.lower AND b.upper
), e AS (
  SELECT flow_id, state_id, count(*) AS n FROM kept WHERE flow_id IS NOT NULL AND state_id IS NOT NULL
  GROUP BY flow_id, state_id HAVING count(*) >= 30
)"""
ELIGIBLE_STEPS = f"WITH {_TREND_CLEAN} SELECT flow_id, state_id, n FROM e"
KEEP_ELIGIBLE_STEPS = f"""WITH {_TREND_CLEAN}
SELECT {_prefixed('k')} FROM kept k JOIN e ON k.flow_id = e.flow_id AND k.state_id = e.state_id"""
SEQUENCE_INDEX = f"""
SELECT flow_id, state_id, instance_run_id, state_start_ms,
       CAST(row_number() OVER (PARTITION BY flow_id, state_id
                               ORDER BY instance_run_id, state_start_ms, state_duration) AS INTEGER) AS x,
       CAST(state_duration AS DOUBLE) AS y
FROM state_log WHERE {COMPLETE_FULL} AND state_duration > 0 AND {TREND_WINDOW}"""

# Generic grouped samples.
_SAMPLES = """u AS (
  SELECT test_id, category, value FROM category_samples
  WHERE category IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
), cs AS (
  SELECT test_id, category, count(*) AS n, avg(value) AS mean, var_pop(value) AS var_pop FROM u GROUP BY test_id, category
), g AS (
  SELECT test_id, count(*) AS n, avg(value) AS grand FROM u GROUP BY test_id
), kk AS (
  SELECT test_id, count(*) AS k FROM cs GROUP BY test_id
), sb AS (
  SELECT cs.test_id, sum(cs.n * (cs.mean - g.grand) * (cs.mean - g.grand)) AS ssb
  FROM cs JOIN g USING (test_id) GROUP BY cs.test_id
), sw AS (
  SELECT u.test_id, sum((u.value - cs.mean) * (u.value - cs.mean)) AS ssw
  FROM u JOIN cs ON u.test_id = cs.test_id AND u.category = cs.category GROUP BY u.test_id
), ft AS (
  SELECT g.test_id, g.n, kk.k, sb.ssb, sw.ssw, CAST(kk.k - 1 AS DOUBLE) AS df_between,
         CAST(g.n - kk.k AS DOUBLE) AS df_within,
         CASE WHEN kk.k > 1 AND g.n > kk.k AND sw.ssw > 0
              THEN (sb.ssb / (kk.k - 1)) / (sw.ssw / (g.n - kk.k)) END AS f_value
  FROM g JOIN kk USING (test_id) JOIN sb USING (test_id) JOIN sw USING (test_id)
), tests AS (
  SELECT test_id AS id, f_value AS f, df_between AS d1, df_within AS d2 FROM ft
)"""
CATEGORY_STATS = f"WITH {_SAMPLES} SELECT test_id, category, n, mean, var_pop FROM cs"
ANOVA_TOTALS = f"""WITH {_SAMPLES}
SELECT g.test_id, g.n AS n_total, g.grand AS grand_mean, kk.k, kk.k - 1 AS df_between, g.n - kk.k AS df_within
FROM g JOIN kk USING (test_id)"""
BETWEEN_GROUP_VARIANCE = f"""WITH {_SAMPLES}
SELECT sb.test_id, sb.ssb, CASE WHEN kk.k > 1 THEN sb.ssb / (kk.k - 1) END AS msb FROM sb JOIN kk USING (test_id)"""
WITHIN_GROUP_VARIANCE = f"""WITH {_SAMPLES}
SELECT sw.test_id, sw.ssw, CASE WHEN g.n > kk.k THEN sw.ssw / (g.n - kk.k) END AS msw
FROM sw JOIN g USING (test_id) JOIN kk USING (test_id)"""
ONE_WAY_ANOVA = f"""WITH {_SAMPLES}, {_p_series('tests')}
SELECT ft.test_id, ft.n, ft.k, ft.ssb, ft.ssw, ft.df_between, ft.df_within, ft.f_value, fp.p_value,
       CAST(coalesce(fp.p_value < 0.05, false) AS INTEGER) AS significant
FROM ft LEFT JOIN fp ON fp.id = ft.test_id"""
WITH_F_SIGNIFICANCE = f"""WITH {_SAMPLES}, {_p_series('tests')}
SELECT ft.test_id, ft.f_value, ft.df_between AS df1, ft.df_within AS df2, fp.p_value,
       CAST(coalesce(fp.p_value < 0.05, false) AS INTEGER) AS significant
FROM ft LEFT JOIN fp ON fp.id = ft.test_id"""

# Generic series.  A fit whose residual sum of squares is at most 1e-10 of the
# total sum of squares is treated as an exact line.
_POINTS = """pt AS (
  SELECT series_id, x, y FROM trend_points WHERE y IS NOT NULL AND NOT isnan(y) AND x IS NOT NULL
), m AS (
  SELECT series_id, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y FROM pt GROUP BY series_id
), s AS (
  SELECT m.series_id, any_value(m.n) AS n, any_value(m.mean_x) AS mean_x, any_value(m.mean_y) AS mean_y,
         sum((pt.x - m.mean_x) * (pt.x - m.mean_x)) AS sxx, sum((pt.x - m.mean_x) * (pt.y - m.mean_y)) AS sxy,
         sum((pt.y - m.mean_y) * (pt.y - m.mean_y)) AS syy
  FROM pt JOIN m USING (series_id) GROUP BY m.series_id
), fit AS (
  SELECT *, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope FROM s
), line AS (
  SELECT *, mean_y - slope * mean_x AS intercept FROM fit
), res AS (
  SELECT pt.series_id, pt.x, pt.y, l.intercept + l.slope * pt.x AS fitted, pt.y - (l.intercept + l.slope * pt.x) AS residual
  FROM pt JOIN line l USING (series_id) WHERE l.slope IS NOT NULL
), sse AS (
  SELECT series_id, sum(residual * residual) AS sse FROM res GROUP BY series_id
), tt AS (
  SELECT l.series_id, l.n, l.n - 2 AS dof, l.slope, l.syy,
         CASE WHEN l.n - 2 >= 1 AND l.sxx > 0 AND l.slope IS NOT NULL
              THEN CASE WHEN e.sse <= 1e-28 * (l.syy + l.n * l.mean_y * l.mean_y) THEN 0.0 ELSE e.sse END END AS sse, l.sxx
  FROM line l LEFT JOIN sse e USING (series_id)
), tv AS (
  SELECT series_id, n, dof, slope, sqrt(sse / dof / sxx) AS se,
         CASE WHEN sse IS NULL THEN NULL
              WHEN sse > 0 THEN slope / sqrt(sse / dof / sxx)
              WHEN slope > 0 THEN 'inf'::DOUBLE WHEN slope < 0 THEN '-inf'::DOUBLE END AS t_value
  FROM tt
), ttests AS (
  SELECT series_id AS id, t_value * t_value AS f, 1 AS d1, dof AS d2 FROM tv WHERE t_value IS NOT NULL AND dof >= 1
)"""
OLS_FIT = f"WITH {_POINTS} SELECT series_id, n, mean_x, mean_y, sxx, sxy, syy, slope, intercept FROM line"
OLS_RESIDUALS = f"WITH {_POINTS} SELECT series_id, x, y, fitted, residual FROM res"
SLOPE_T_STATISTIC = f"WITH {_POINTS} SELECT series_id, n, dof, slope, se, t_value FROM tv"
WITH_T_SIGNIFICANCE = f"""WITH {_POINTS}, {_p_series('ttests')}
SELECT tv.series_id, tv.t_value, tv.dof, fp.p_value, 0.05 AS alpha,
       CAST(coalesce(fp.p_value <= 0.05, false) AS INTEGER) AS significant,
       1 - CAST(coalesce(fp.p_value <= 0.05, false) AS INTEGER) AS stable
FROM tv LEFT JOIN fp ON fp.id = tv.series_id"""


def _anova_by_step(measure: str = "working_duration", steps: str = LISTED, scope_rows: bool = False,
                   label_measure: bool = False) -> str:
    """User-ANOVA records per step: fences over the step's cleaned rows, users with > 30
    kept in-window rows, all their kept rows tested."""
    window = f" AND {ANOVA_WINDOW}" if scope_rows else ""
    return f"""c AS (
  SELECT s.flow_id, s.state_id, s.user_code, s.state_start_ms, CAST(s.{measure} AS DOUBLE) AS mv FROM state_log s
  WHERE {COMPLETE_ANOVA} AND s.working_duration > 0 AND s.flow_id IS NOT NULL AND s.state_id IS NOT NULL
    AND {steps}{window}
), {_fences('c', 'flow_id, state_id', 'mv')}, kept AS (
  SELECT a.* FROM c a JOIN f b ON {SAME_STEP} WHERE a.mv BETWEEN b.lower AND b.upper
), elig AS (
  SELECT flow_id, state_id, user_code FROM kept WHERE user_code IS NOT NULL
  GROUP BY flow_id, state_id, user_code HAVING count(*) FILTER (WHERE {ANOVA_WINDOW}) > 30
), smp AS (
  SELECT k.flow_id, k.state_id, k.user_code AS cat, k.mv AS v FROM kept k
  JOIN elig e ON k.flow_id = e.flow_id AND k.state_id = e.state_id AND k.user_code = e.user_code
), {_anova_tail('smp', 'flow_id, state_id', f"'{measure}'")}"""


def _anova_tail(sample: str, keys: str, measure_expr: str) -> str:
    """CTEs from a sample (keys, cat, v) to ``rep``, the ANOVA results records."""
    return f"""cm AS (
  SELECT {keys}, cat, count(*) AS ni, avg(v) AS mi FROM {sample} GROUP BY {keys}, cat
), gm AS (
  SELECT {keys}, count(*) AS nn, avg(v) AS grand FROM {sample} GROUP BY {keys}
), kc AS (
  SELECT {keys}, count(*) AS k FROM cm GROUP BY {keys}
), ssb AS (
  SELECT {keys}, sum(ni * (mi - grand) * (mi - grand)) AS ssb FROM cm JOIN gm USING ({keys}) GROUP BY {keys}
), ssw AS (
  SELECT {keys}, sum((v - mi) * (v - mi)) AS ssw FROM {sample} JOIN cm USING ({keys}, cat) GROUP BY {keys}
), st AS (
  SELECT {keys}, nn, k, ssb, ssw, row_number() OVER () AS id
  FROM gm JOIN kc USING ({keys}) JOIN ssb USING ({keys}) JOIN ssw USING ({keys})
), ft AS (
  SELECT *, CASE WHEN k > 1 AND nn > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nn - k)) END AS f FROM st
), tests AS (
  SELECT id, f, k - 1 AS d1, nn - k AS d2 FROM ft
), {_p_series('tests')}, rep AS (
  SELECT CAST(ft.flow_id AS INTEGER) AS flow_id, CAST(ft.state_id AS INTEGER) AS state_id,
         CAST(NULL AS VARCHAR) AS user_code, {measure_expr} AS dependent_variable, 'UserCode' AS independent_variable,
         CAST(ft.k - 1 AS DOUBLE) AS df_between, CAST(ft.nn - ft.k AS DOUBLE) AS df_within,
         CASE WHEN ft.k > 1 AND ft.nn > ft.k THEN ft.f END AS f_value,
         CASE WHEN ft.k > 1 AND ft.nn > ft.k THEN fp.p_value END AS p_value,
         CASE WHEN ft.k <= 1 OR ft.nn <= ft.k THEN 'Anova calculation failed!'
              WHEN ft.ssw <= 0 OR fp.p_value IS NULL THEN '0'
              WHEN fp.p_value < 0.05 THEN '1' ELSE '0' END AS result,
         '2025-07-30~2025-10-30' AS date_interval, {NOW} AS computed_at,
         CASE WHEN ft.k <= 1 THEN 'only one category qualifies'
              WHEN ft.nn <= ft.k THEN 'every category has a single row'
              WHEN ft.ssw <= 0 THEN 'no variation within categories' END AS note
  FROM ft LEFT JOIN fp ON fp.id = ft.id
)"""


def _union(*queries: str) -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({q})" for q in queries)


_REPORT_COLS = ("flow_id, state_id, user_code, dependent_variable, independent_variable, df_between, df_within, "
                "f_value, p_value, result, date_interval, computed_at, note")

ANOVA_SWEEP = f"WITH {_anova_by_step()} SELECT {_REPORT_COLS} FROM rep"
USER_ANOVA = f"WITH {_anova_by_step(steps='s.flow_id = 556 AND s.state_id = 22')} SELECT {_REPORT_COLS} FROM rep"
ANOVA_SWEEP_ALL_STEPS = f"WITH {_anova_by_step(steps='true')} SELECT {_REPORT_COLS} FROM rep"
ANOVA_SWEEP_ROWS_SCOPE = f"WITH {_anova_by_step(scope_rows=True)} SELECT {_REPORT_COLS} FROM rep"
ANOVA_SWEEP_BY_MEASURE = _union(f"WITH {_anova_by_step('working_duration')} SELECT {_REPORT_COLS} FROM rep",
                                f"WITH {_anova_by_step('state_duration')} SELECT {_REPORT_COLS} FROM rep")


USER_EFFECTS = f"""WITH {_anova_by_step()},
u AS (
  SELECT flow_id, state_id, cat AS user_code, count(*) AS n, avg(v) AS mean FROM smp GROUP BY flow_id, state_id, cat
), ot AS (
  SELECT u.flow_id, u.state_id, u.user_code, u.n, u.mean,
         (SELECT avg(x.v) FROM smp x WHERE x.flow_id = u.flow_id AND x.state_id = u.state_id
            AND x.cat <> u.user_code) AS others_mean
  FROM u
), sd AS (
  SELECT flow_id, state_id, CASE WHEN nn > k THEN sqrt(ssw / (nn - k)) END AS pooled_sd FROM st
)
SELECT CAST(ot.flow_id AS INTEGER) AS flow_id, CAST(ot.state_id AS INTEGER) AS state_id, ot.user_code, ot.n, ot.mean,
       ot.others_mean, sd.pooled_sd,
       CASE WHEN sd.pooled_sd > 0 AND ot.others_mean IS NOT NULL THEN (ot.mean - ot.others_mean) / sd.pooled_sd END
         AS effect,
       CAST(row_number() OVER (PARTITION BY ot.flow_id, ot.state_id ORDER BY ot.mean DESC, ot.user_code) AS INTEGER)
         AS slowness_rank
FROM ot JOIN sd USING (flow_id, state_id)"""


def _pooled(measure: str) -> str:
    return f"""c AS (
  SELECT flow_id, state_id, user_code, state_start_ms, CAST({measure} AS DOUBLE) AS mv, 0 AS g FROM state_log
  WHERE {COMPLETE_ANOVA}
), {_fences('c', 'g', 'mv')}, kept AS (
  SELECT a.* FROM c a JOIN f b ON a.g = b.g WHERE a.mv BETWEEN b.lower AND b.upper
), elig AS (
  SELECT flow_id, state_id, user_code FROM kept
  WHERE user_code IS NOT NULL AND flow_id IS NOT NULL AND state_id IS NOT NULL
  GROUP BY flow_id, state_id, user_code HAVING count(*) FILTER (WHERE {ANOVA_WINDOW}) > 30
), smp AS (
  SELECT 0 AS flow_id, 0 AS state_id, k.user_code AS cat, k.mv AS v FROM kept k
  JOIN elig e ON k.flow_id = e.flow_id AND k.state_id = e.state_id AND k.user_code = e.user_code
), {_anova_tail('smp', 'flow_id, state_id', f"'{measure}'")}"""


POOLED_USER_ANOVA = f"WITH {_pooled('working_duration')} SELECT {_REPORT_COLS} FROM rep"
POOLED_ANOVA_BY_MEASURE = _union(f"WITH {_pooled('working_duration')} SELECT {_REPORT_COLS} FROM rep",
                                 f"WITH {_pooled('state_duration')} SELECT {_REPORT_COLS} FROM rep")


def _trend(measure: str = "state_duration", steps: str = LISTED, periods: str = "true") -> str:
    """Trend records per (step, period): window, fences within it, >= 30 kept rows,
    x = row_number by instance, start and value, least squares and a two-sided t-test."""
    return f"""c AS (
  SELECT s.flow_id, s.state_id, p.period,
         strftime(p.begin_date, '%Y-%m-%d') || '~' || strftime(p.end_date, '%Y-%m-%d') AS date_interval,
         s.instance_run_id, s.state_start_ms, CAST(s.{measure} AS DOUBLE) AS mv
  FROM state_log s JOIN periods p ON CAST(make_timestamp(s.state_start_ms * 1000) AS DATE) BETWEEN p.begin_date AND p.end_date
  WHERE {COMPLETE_FULL.replace('instance_run_id', 's.instance_run_id')} AND s.state_duration > 0
    AND s.flow_id IS NOT NULL AND s.state_id IS NOT NULL AND {steps} AND {periods}
), {_fences('c', 'flow_id, state_id, period, date_interval', 'mv')}, kept AS (
  SELECT a.* FROM c a JOIN f b ON {_same('flow_id, state_id, period')} WHERE a.mv BETWEEN b.lower AND b.upper
), num AS (
  SELECT *, row_number() OVER (PARTITION BY flow_id, state_id, period ORDER BY instance_run_id, state_start_ms, mv) AS x,
         count(*) OVER (PARTITION BY flow_id, state_id, period) AS n
  FROM kept
), g AS (
  SELECT * FROM num WHERE n >= 30
), m AS (
  SELECT flow_id, state_id, period, any_value(date_interval) AS date_interval, count(*) AS n,
         avg(x) AS mx, avg(mv) AS my FROM g GROUP BY flow_id, state_id, period
), s2 AS (
  SELECT m.flow_id, m.state_id, m.period, any_value(m.date_interval) AS date_interval, any_value(m.n) AS n,
         any_value(m.mx) AS mx, any_value(m.my) AS my,
         sum((g.x - m.mx) * (g.x - m.mx)) AS sxx, sum((g.x - m.mx) * (g.mv - m.my)) AS sxy,
         sum((g.mv - m.my) * (g.mv - m.my)) AS syy
  FROM g JOIN m USING (flow_id, state_id, period) GROUP BY m.flow_id, m.state_id, m.period
), ln AS (
  SELECT *, sxy / sxx AS slope, my - (sxy / sxx) * mx AS intercept FROM s2
), rs AS (
  SELECT g.flow_id, g.state_id, g.period, sum(power(g.mv - (l.intercept + l.slope * g.x), 2)) AS sse
  FROM g JOIN ln l USING (flow_id, state_id, period) GROUP BY g.flow_id, g.state_id, g.period
), tv AS (
  SELECT l.*, row_number() OVER () AS id,
         CASE WHEN r.sse <= 1e-28 * (l.syy + l.n * l.my * l.my) THEN CASE WHEN l.slope > 0 THEN 'inf'::DOUBLE
                                                     WHEN l.slope < 0 THEN '-inf'::DOUBLE END
              ELSE l.slope / sqrt(r.sse / (l.n - 2) / l.sxx) END AS t_value
  FROM ln l JOIN rs r USING (flow_id, state_id, period)
), ttests AS (
  SELECT id, t_value * t_value AS f, 1 AS d1, n - 2 AS d2 FROM tv WHERE t_value IS NOT NULL
), {_p_series('ttests')}, rep AS (
  SELECT CAST(tv.flow_id AS INTEGER) AS flow_id, CAST(tv.state_id AS INTEGER) AS state_id, tv.period, tv.date_interval,
         '{measure}' AS measure, tv.intercept, tv.slope, tv.t_value, fp.p_value, 0.05 AS alpha,
         CAST(coalesce(fp.p_value <= 0.05, false) AS INTEGER) AS significant,
         1 - CAST(coalesce(fp.p_value <= 0.05, false) AS INTEGER) AS stable, {NOW} AS computed_at
  FROM tv LEFT JOIN fp ON fp.id = tv.id
)"""


_TREND_COLS = ("flow_id, state_id, period, date_interval, measure, intercept, slope, t_value, p_value, alpha, "
               "significant, stable, computed_at")
ACTIVE = "p.period IN ('Last1Month', 'Last3Months')"

TREND_SWEEP = f"WITH {_trend()} SELECT {_TREND_COLS} FROM rep"
TREND_SWEEP_ACTIVE = f"WITH {_trend(periods=ACTIVE)} SELECT {_TREND_COLS} FROM rep"
ONE_STEP = "s.flow_id = 556 AND s.state_id = 22"
ONE_PERIOD = "p.period = 'Last1Month'"
DURATION_TREND = f"WITH {_trend(steps=ONE_STEP, periods=ONE_PERIOD)} SELECT {_TREND_COLS} FROM rep"
TREND_BY_PERIOD = f"WITH {_trend(steps=ONE_STEP)} SELECT {_TREND_COLS} FROM rep"
TREND_SWEEP_ALL_STEPS = f"WITH {_trend(steps='true', periods=ACTIVE)} SELECT {_TREND_COLS} FROM rep"
TREND_SWEEP_ALL_MEASURES = _union(*[
    f"WITH {_trend(m, periods=ACTIVE)} SELECT {_TREND_COLS} FROM rep"
    for m in ("state_duration", "working_duration", "pool_duration", "inbox_duration")])

FLAGGED_STEPS = f"""WITH a AS ({ANOVA_SWEEP}), t AS ({TREND_SWEEP_ACTIVE}),
steps AS (SELECT flow_id, state_id FROM a UNION SELECT flow_id, state_id FROM t)
SELECT s.flow_id, s.state_id, a.result AS anova_result, a.p_value AS anova_p_value,
       t1.slope AS slope_1m, t1.significant AS significant_1m, t3.slope AS slope_3m, t3.significant AS significant_3m,
       CAST(coalesce(a.result = '1', false) OR coalesce(t1.significant = 1, false) OR coalesce(t3.significant = 1, false)
            AS INTEGER) AS any_flag
FROM steps s
LEFT JOIN a ON a.flow_id = s.flow_id AND a.state_id = s.state_id
LEFT JOIN t t1 ON t1.flow_id = s.flow_id AND t1.state_id = s.state_id AND t1.period = 'Last1Month'
LEFT JOIN t t3 ON t3.flow_id = s.flow_id AND t3.state_id = s.state_id AND t3.period = 'Last3Months'"""

BASE_EXPORT = f"SELECT {LOG_COLS} FROM state_log WHERE {COMPLETE_FULL} ORDER BY instance_run_id"
CURATED_LOG = f"""SELECT {LOG_COLS}, CAST(min(loaded_at) AS TIMESTAMP) AS loaded_at FROM state_log
WHERE flow_id IS NOT NULL AND state_id IS NOT NULL AND instance_run_id IS NOT NULL AND state_start_ms IS NOT NULL
  AND coalesce(state_duration >= 0, true) AND coalesce(working_duration >= 0, true)
  AND coalesce(pool_duration >= 0, true) AND coalesce(inbox_duration >= 0, true)
  AND coalesce(state_end_ms >= state_start_ms, true)
GROUP BY ALL"""
STEP_USER_MOMENTS = f"""SELECT flow_id, state_id, user_code, count(*) AS n, sum(working_duration) AS total,
       avg(CAST(working_duration AS DOUBLE)) AS mean, var_pop(CAST(working_duration AS DOUBLE)) AS var_pop
FROM state_log WHERE {COMPLETE_ANOVA} AND working_duration > 0 GROUP BY flow_id, state_id, user_code"""
DAILY_STEP_VOLUME = f"""SELECT flow_id, state_id, {START_DAY} AS day, count(*) AS n,
       sum(working_duration) AS total_working, sum(state_duration) AS total_state,
       count(*) FILTER (WHERE working_duration = 0) AS n_zero_working
FROM state_log WHERE state_start_ms IS NOT NULL GROUP BY flow_id, state_id, {START_DAY}"""

BY_INSTANCE = "PARTITION BY flow_id, instance_run_id"
VISIT_ORDER = "ORDER BY state_start_ms, state_end_ms NULLS LAST, state_id"
PROCESS_MAP = f"""WITH v AS ({CURATED_LOG}), o AS (
  SELECT *, row_number() OVER ({BY_INSTANCE} {VISIT_ORDER}) AS k, count(*) OVER ({BY_INSTANCE}) AS last_k,
         max(instance_end_ms) OVER ({BY_INSTANCE}) AS finished FROM v
), t AS (
  SELECT b.flow_id, b.instance_run_id, a.state_id AS from_state, b.state_id AS to_state,
         b.state_start_ms - a.state_start_ms AS gap
  FROM o b LEFT JOIN o a ON a.flow_id = b.flow_id AND a.instance_run_id = b.instance_run_id AND a.k = b.k - 1
  UNION ALL
  SELECT flow_id, instance_run_id, state_id, NULL, NULL FROM o WHERE k = last_k AND finished IS NOT NULL
)
SELECT flow_id, from_state, to_state, count(*) AS n, count(DISTINCT instance_run_id) AS n_instances,
       CAST(quantile_disc(gap, 0.5) AS DOUBLE) AS median_ms
FROM t GROUP BY flow_id, from_state, to_state"""
FLOW_VARIANTS = f"""WITH v AS ({CURATED_LOG}), i AS (
  SELECT flow_id, instance_run_id, string_agg(CAST(state_id AS VARCHAR), '>' {VISIT_ORDER}) AS path,
         count(*) AS n_visits, max(instance_end_ms) - min(instance_start_ms) AS took
  FROM v GROUP BY flow_id, instance_run_id HAVING max(instance_end_ms) IS NOT NULL
)
SELECT flow_id, path, n_visits, count(*) AS n_instances,
       count(*) / (SELECT count(*) FROM i AS j WHERE j.flow_id = i.flow_id) AS share,
       CAST(quantile_disc(took, 0.5) AS DOUBLE) AS median_ms
FROM i GROUP BY flow_id, path, n_visits"""
BOTTLENECKS = f"""WITH v AS ({CURATED_LOG}), s AS (
  SELECT flow_id, state_id, count(*) AS n_visits, sum(state_duration) AS total_state, sum(working_duration) AS w,
         sum(pool_duration) AS p, sum(inbox_duration) AS i, CAST(quantile_disc(state_duration, 0.5) AS DOUBLE) AS median_state,
         CAST(quantile_disc(state_duration, 0.9) AS DOUBLE) AS p90_state
  FROM v WHERE state_duration IS NOT NULL AND working_duration IS NOT NULL AND pool_duration IS NOT NULL
    AND inbox_duration IS NOT NULL GROUP BY flow_id, state_id
)
SELECT flow_id, state_id, n_visits, total_state,
       total_state / nullif((SELECT sum(total_state) FROM s AS f WHERE f.flow_id = s.flow_id), 0) AS share_of_flow,
       w / nullif(w + p + i, 0) AS working_share, p / nullif(w + p + i, 0) AS pool_share, i / nullif(w + p + i, 0) AS inbox_share,
       median_state, p90_state,
       1 + (SELECT count(*) FROM s AS f WHERE f.flow_id = s.flow_id AND f.total_state > s.total_state) AS rank_in_flow
FROM s"""
STEP_BACKLOG = f"""WITH v AS (
  SELECT flow_id, state_id, {START_DAY} AS began, CAST(make_timestamp(state_end_ms * 1000) AS DATE) AS ended
  FROM ({CURATED_LOG}) WHERE state_end_ms IS NOT NULL
), d AS (SELECT flow_id, state_id, began AS day FROM v UNION SELECT flow_id, state_id, ended FROM v)
SELECT flow_id, state_id, day, count(*) FILTER (WHERE began = day) AS n_started, count(*) FILTER (WHERE ended = day) AS n_ended,
       count(*) FILTER (WHERE began <= day AND ended > day) AS n_open
FROM d JOIN v USING (flow_id, state_id) GROUP BY flow_id, state_id, day"""
STEP_TREND_BY_WEEK = f"""SELECT flow_id, state_id, CAST(date_trunc('week', {START_DAY}) AS DATE) AS week_start, count(*) AS n_visits,
       CAST(quantile_disc(state_duration, 0.5) AS DOUBLE) AS median_state_duration
FROM state_log WHERE {COMPLETE_FULL} AND state_duration > 0 AND flow_id IS NOT NULL AND state_id IS NOT NULL
GROUP BY ALL"""
REMOVE_USER_OUTLIERS = f"""WITH {_fences("state_log", "flow_id, state_id, user_code", "working_duration")}
SELECT {_prefixed("a")} FROM state_log a LEFT JOIN f b ON {_same("flow_id, state_id, user_code")}
WHERE b.n IS NULL OR a.working_duration BETWEEN b.lower AND b.upper"""
CORRECTED_FLAGS = f"""WITH a AS ({ANOVA_SWEEP}), t AS ({TREND_SWEEP_ACTIVE}), tests AS (
  SELECT flow_id, state_id, 'anova' AS test, p_value, CAST(coalesce(result = '1', false) AS INTEGER) AS significant FROM a
  UNION ALL SELECT flow_id, state_id, period, p_value, significant FROM t),
scaled AS (SELECT x.test, x.p_value AS p, (SELECT count(p_value) FROM tests y WHERE y.test = x.test) * x.p_value
    / (SELECT count(*) FROM tests y WHERE y.test = x.test AND y.p_value <= x.p_value) AS q
  FROM tests x WHERE x.p_value IS NOT NULL),
corrected AS (SELECT *, (SELECT min(q) FROM scaled s WHERE s.test = tests.test AND s.p >= tests.p_value) AS q_value FROM tests)
SELECT *, CAST(coalesce(q_value <= 0.05, false) AS INTEGER) AS flagged FROM corrected"""
INSTANCE_STATUS = f"""WITH v AS ({CURATED_LOG}), o AS (
  SELECT *, row_number() OVER ({BY_INSTANCE} ORDER BY state_start_ms DESC, state_end_ms DESC NULLS FIRST, state_id DESC) AS back,
         min(state_start_ms) OVER ({BY_INSTANCE}) AS first_ms, count(*) OVER ({BY_INSTANCE}) AS n_visits,
         max(CAST(instance_end_ms IS NOT NULL AS INTEGER)) OVER ({BY_INSTANCE}) AS finished FROM v)
SELECT flow_id, instance_run_id, state_id, state_start_ms AS since_ms, first_ms, n_visits, finished FROM o WHERE back = 1"""
_MOVES = f"""v AS ({CURATED_LOG}), o AS (
  SELECT *, row_number() OVER ({BY_INSTANCE} {VISIT_ORDER}) AS k, count(*) OVER ({BY_INSTANCE}) AS last_k,
         CAST(max(instance_end_ms) OVER ({BY_INSTANCE}) IS NOT NULL AS INTEGER) AS finished FROM v
), t AS (
  SELECT b.flow_id, b.instance_run_id, b.finished, b.k, a.state_id AS from_state, b.state_id AS to_state, a.state_start_ms
  FROM o b LEFT JOIN o a ON a.flow_id = b.flow_id AND a.instance_run_id = b.instance_run_id AND a.k = b.k - 1
  UNION ALL
  SELECT flow_id, instance_run_id, finished, k + 1, state_id, NULL, state_start_ms FROM o WHERE k = last_k AND finished = 1
)"""
PATH_CONFORMANCE = f"""WITH {_MOVES}, c AS (
  SELECT flow_id, from_state, to_state, count(*) AS n FROM t GROUP BY flow_id, from_state, to_state
), s AS (
  SELECT *, n / sum(n) OVER (PARTITION BY flow_id, from_state) AS share FROM c
), j AS (
  SELECT t.*, s.share, row_number() OVER (PARTITION BY t.flow_id, t.instance_run_id ORDER BY s.share, t.k) AS place
  FROM t JOIN s ON t.flow_id = s.flow_id AND t.from_state IS NOT DISTINCT FROM s.from_state AND t.to_state IS NOT DISTINCT FROM s.to_state
)
SELECT flow_id, instance_run_id, max(finished) AS finished, count(*) AS n_transitions, avg(-ln(share)) AS deviation,
       min(share) AS rarest_share, max(CASE WHEN place = 1 THEN from_state END) AS rarest_from,
       max(CASE WHEN place = 1 THEN to_state END) AS rarest_to
FROM j GROUP BY flow_id, instance_run_id"""
ROUTING_CHANGE = f"""WITH {_MOVES}, d AS (
  SELECT *, {START_DAY} AS day FROM t WHERE from_state IS NOT NULL
), c AS (
  SELECT flow_id, from_state, to_state, count(*) FILTER (WHERE day >= r.begin_date) AS n_recent,
         count(*) FILTER (WHERE day < r.begin_date) AS n_earlier
  FROM d JOIN periods r ON r.period = 'Last1Month' JOIN periods e ON e.period = 'Last3Months' AND day BETWEEN e.begin_date AND e.end_date
  GROUP BY flow_id, from_state, to_state
), a AS (
  SELECT flow_id, from_state, count(*) AS ways, sum(n_earlier) AS e, sum(n_recent) AS r FROM c GROUP BY flow_id, from_state
), x AS (
  SELECT a.flow_id, a.from_state, any_value(ways) AS ways,
         sum(power(n_earlier - (n_earlier + n_recent) * e / (e + r), 2) / ((n_earlier + n_recent) * e / (e + r))
             + power(n_recent - (n_earlier + n_recent) * r / (e + r), 2) / ((n_earlier + n_recent) * r / (e + r))) AS chi2
  FROM c JOIN a USING (flow_id, from_state) WHERE ways > 1 AND e > 0 AND r > 0 GROUP BY a.flow_id, a.from_state
), p AS (
  SELECT flow_id, from_state, chi2, greatest(0, 1 - sum(CASE WHEN chi2 = 0 THEN 0 ELSE
           exp(((ways - 1) / 2 + i) * ln(chi2 / 2) - chi2 / 2 - lgamma((ways - 1) / 2 + i + 1)) END)) AS p_value
  FROM x, range(3000) k(i) GROUP BY flow_id, from_state, chi2
), scaled AS (
  SELECT p_value AS pv, (SELECT count(*) FROM p) * p_value / (SELECT count(*) FROM p AS y WHERE y.p_value <= z.p_value) AS q FROM p AS z
), q AS (SELECT *, (SELECT min(q) FROM scaled WHERE pv >= p.p_value) AS q_value FROM p)
SELECT c.flow_id, c.from_state, c.to_state, n_earlier, n_recent, n_earlier / nullif(e, 0) AS share_earlier,
       n_recent / nullif(r, 0) AS share_recent, chi2, p_value, q_value, CAST(coalesce(q_value <= 0.05, false) AS INTEGER) AS changed
FROM c JOIN a ON a.flow_id = c.flow_id AND a.from_state = c.from_state
LEFT JOIN q ON q.flow_id = c.flow_id AND q.from_state = c.from_state"""
DURATION_SHIFT = f"""WITH r AS (
  SELECT flow_id, state_id, {START_DAY} AS day, ln(state_duration) AS y FROM state_log s
  WHERE {COMPLETE_FULL} AND state_duration > 0 AND {LISTED}
), d AS (SELECT DISTINCT flow_id, state_id, day AS shift_day FROM r), parts AS (
  SELECT r.flow_id, r.state_id, shift_day, count(*) FILTER (WHERE day < shift_day) AS n_before,
         count(*) FILTER (WHERE day >= shift_day) AS n_after,
         avg(CASE WHEN day < shift_day THEN y END) AS m1, avg(CASE WHEN day >= shift_day THEN y END) AS m2,
         var_pop(CASE WHEN day < shift_day THEN y END) AS v1, var_pop(CASE WHEN day >= shift_day THEN y END) AS v2,
         var_pop(y) * count(*) AS squares, min(y) = max(y) AS same
  FROM r JOIN d ON d.flow_id = r.flow_id AND d.state_id = r.state_id GROUP BY r.flow_id, r.state_id, shift_day
), e AS (
  SELECT *, CASE WHEN NOT same THEN 1 - (n_before * v1 + n_after * v2) / squares END AS explained
  FROM parts WHERE n_before >= 30 AND n_after >= 30
), b AS (SELECT *, row_number() OVER (PARTITION BY flow_id, state_id ORDER BY round(explained, 10) DESC, shift_day) AS place FROM e)
SELECT flow_id, state_id, shift_day, n_before, n_after, exp(m2 - m1) AS factor, explained FROM b WHERE place = 1"""

DURATION_DRIVERS = f"""WITH v AS (SELECT *, row_number() OVER () AS id FROM ({CURATED_LOG})), b AS (
  SELECT v.id, max({{'t': e.state_start_ms, 's': e.state_id}}).s AS before
  FROM v JOIN v e ON e.flow_id = v.flow_id AND e.instance_run_id = v.instance_run_id AND e.state_start_ms < v.state_start_ms GROUP BY v.id
), c AS (
  SELECT s.*, b.before, CAST(working_duration AS DOUBLE) AS mv FROM v s LEFT JOIN b USING (id)
  WHERE user_code IS NOT NULL AND action_id IS NOT NULL AND working_duration > 0 AND {LISTED}
), {_fences('c', 'flow_id, state_id', 'mv')}, kept AS (
  SELECT c.* FROM c JOIN f USING (flow_id, state_id) WHERE mv BETWEEN lower AND upper
), x AS (
  SELECT flow_id, state_id, mv, 'user_code' AS factor, user_code AS category FROM kept
  UNION ALL SELECT flow_id, state_id, mv, 'action_id', CAST(action_id AS VARCHAR) FROM kept
  UNION ALL SELECT flow_id, state_id, mv, 'weekday', CAST(dayofweek({START_DAY}) AS VARCHAR) FROM kept
  UNION ALL SELECT flow_id, state_id, mv, 'hour', CAST(hour(make_timestamp(state_start_ms * 1000)) AS VARCHAR) FROM kept
  UNION ALL SELECT flow_id, state_id, mv, 'previous_state', coalesce(CAST(before AS VARCHAR), '-') FROM kept
), m AS (
  SELECT *, avg(mv) OVER (PARTITION BY flow_id, state_id, factor, category) AS own,
         avg(mv) OVER (PARTITION BY flow_id, state_id, factor) AS grand FROM x
), t AS (
  SELECT flow_id, state_id, factor, count(*) AS n, count(DISTINCT category) AS k, sum((mv - own) * (mv - own)) AS ssw,
         sum((own - grand) * (own - grand)) AS ssb, sum((mv - grand) * (mv - grand)) AS sst, min(mv) = max(mv) AS same
  FROM m GROUP BY flow_id, state_id, factor
), a AS (
  SELECT *, concat_ws('/', flow_id, state_id, factor) AS id,
         CASE WHEN k > 1 AND n > k AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (n - k)) END AS f_value FROM t
), tests AS (SELECT id, f_value AS f, k - 1 AS d1, n - k AS d2 FROM a WHERE f_value IS NOT NULL), {_p_series('tests')}
SELECT flow_id, state_id, factor, n AS n_visits, k AS n_categories, f_value, p_value,
       CASE WHEN n = k OR same THEN NULL WHEN k = 1 THEN 0.0 ELSE 1 - (ssw / (n - k)) / (sst / (n - 1)) END AS explained
FROM a LEFT JOIN fp USING (id)"""
WORKLOAD_EFFECT = f"""WITH v AS (
  SELECT *, row_number() OVER () AS id FROM ({CURATED_LOG}) WHERE user_code IS NOT NULL AND state_end_ms IS NOT NULL
), c AS (
  SELECT s.id, s.flow_id, s.state_id, CAST(s.working_duration AS DOUBLE) AS mv, count(o.id) AS load
  FROM v s LEFT JOIN v o ON o.user_code = s.user_code AND o.id <> s.id AND o.state_start_ms <= s.state_start_ms AND o.state_end_ms > s.state_start_ms
  WHERE s.working_duration > 0 AND {LISTED} GROUP BY ALL
), {_fences('c', 'flow_id, state_id', 'mv')}, kept AS (
  SELECT c.*, avg(load) OVER w AS mx, avg(mv) OVER w AS my FROM c JOIN f USING (flow_id, state_id)
  WHERE mv BETWEEN lower AND upper WINDOW w AS (PARTITION BY flow_id, state_id)
), l AS (
  SELECT flow_id, state_id, count(*) AS n, any_value(mx) AS mx, any_value(my) AS my, sum((load - mx) * (load - mx)) AS sxx,
         sum((load - mx) * (mv - my)) AS sxy FROM kept GROUP BY flow_id, state_id HAVING count(*) >= 30
), e AS (
  SELECT l.flow_id, l.state_id, any_value(l.n) AS n, any_value(l.mx) AS mx, any_value(l.my) AS my, any_value(sxx) AS sxx,
         any_value(CASE WHEN sxx > 0 THEN sxy / sxx END) AS slope,
         sum(CASE WHEN sxx > 0 THEN (mv - l.my - sxy / sxx * (load - l.mx)) ** 2 END) AS sse
  FROM l JOIN kept USING (flow_id, state_id) GROUP BY l.flow_id, l.state_id
), a AS (SELECT *, concat_ws('/', flow_id, state_id) AS id, CASE WHEN sse > 0 THEN slope / sqrt(sse / (n - 2) / sxx) END AS t_value FROM e),
tests AS (SELECT id, t_value * t_value AS f, 1 AS d1, n - 2 AS d2 FROM a WHERE t_value IS NOT NULL), {_p_series('tests')}
SELECT flow_id, state_id, n AS n_visits, mx AS mean_load, slope, my - slope * mx AS intercept, t_value, p_value,
       CAST(coalesce(p_value <= 0.05, false) AS INTEGER) AS significant
FROM a LEFT JOIN fp USING (id)"""
