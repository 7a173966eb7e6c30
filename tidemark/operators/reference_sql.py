"""Reference SQL (DuckDB dialect) stating what the operators compute.

These statements run over views named after the landed tables
(``observations``, ``series_registry``, ``api_responses``, ``fingerprints``)
and are used by the test suite to check the Spark operators on real data.
Each CTE is written the plain way: row_number for the latest vintage,
generate_series for calendars, anti joins for gaps, the four pivots joined.
"""

# Typed landed rows, whole-series rejection and the catalog join.
PARSED_CTE = r"""
typed AS (
    SELECT series_id,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(date, '%Y-%m-%d')::DATE END AS date,
        CASE WHEN isfinite(num) THEN num END AS value,
        CASE WHEN regexp_full_match(realtime_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(realtime_start, '%Y-%m-%d')::DATE END AS realtime_start,
        CASE WHEN realtime_end <> '9999-12-31'
              AND regexp_full_match(realtime_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(realtime_end, '%Y-%m-%d')::DATE END AS realtime_end,
        fetched_at
    FROM (
        SELECT *,
            CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                        '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
            END AS num
        FROM observations)
),
faulty AS (
    SELECT DISTINCT series_id FROM typed WHERE date IS NULL OR realtime_start IS NULL
),
parsed AS (
    SELECT t.series_id, t.date, t.value, t.realtime_start, t.realtime_end,
           r.category, r.frequency, t.fetched_at
    FROM typed t JOIN series_registry r ON t.series_id = r.series_id
    WHERE NOT EXISTS (SELECT 1 FROM faulty f WHERE f.series_id = t.series_id)
)"""

# One row per series and date: the latest vintage, then latest fetch, then larger value.
LATEST_CTE = PARSED_CTE + r""",
latest AS (
    SELECT series_id, date, value, realtime_start, realtime_end, category, frequency, fetched_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, date
            ORDER BY realtime_start DESC, fetched_at DESC, value DESC NULLS LAST,
                     realtime_end DESC NULLS LAST) AS rn
        FROM parsed)
    WHERE rn = 1
)"""

# Outlier scores, expected calendar, gap rows and growth columns.
CLEANED_CTE = LATEST_CTE + r""",
scored AS (
    SELECT *,
        CASE WHEN count(value) OVER s >= 10 AND stddev_samp(value) OVER s > 0
             THEN abs(value - avg(value) OVER s) / stddev_samp(value) OVER s END AS anomaly_zscore
    FROM latest
    WINDOW s AS (PARTITION BY series_id)
),
bounds AS (
    SELECT series_id, min(date) AS first_date, max(date) AS last_date,
           arg_min(frequency, date) AS frequency, arg_min(category, date) AS category,
           arg_min(fetched_at, date) AS fetched_at
    FROM latest GROUP BY series_id
),
grid AS (
    SELECT series_id, frequency, last_date,
        CASE frequency
            WHEN 'd' THEN first_date
            WHEN 'm' THEN CASE WHEN date_trunc('month', first_date) < first_date
                               THEN date_trunc('month', first_date) + INTERVAL 1 MONTH
                               ELSE date_trunc('month', first_date) END
            WHEN 'q' THEN CASE WHEN date_trunc('quarter', first_date) < first_date
                               THEN date_trunc('quarter', first_date) + INTERVAL 3 MONTH
                               ELSE date_trunc('quarter', first_date) END
            WHEN 'a' THEN CASE WHEN date_trunc('year', first_date) < first_date
                               THEN date_trunc('year', first_date) + INTERVAL 12 MONTH
                               ELSE date_trunc('year', first_date) END
        END::TIMESTAMP AS grid_start,
        CASE frequency WHEN 'd' THEN INTERVAL 1 DAY WHEN 'm' THEN INTERVAL 1 MONTH
                       WHEN 'q' THEN INTERVAL 3 MONTH WHEN 'a' THEN INTERVAL 12 MONTH END AS step
    FROM bounds WHERE frequency IN ('d', 'm', 'q', 'a')
),
calendar AS (
    SELECT series_id, date FROM (
        SELECT series_id, frequency,
               unnest(generate_series(grid_start, last_date::TIMESTAMP, step))::DATE AS date
        FROM grid)
    WHERE frequency <> 'd' OR isodow(date) <= 5
),
missing AS (
    SELECT c.series_id, c.date FROM calendar c
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.series_id = c.series_id AND l.date = c.date)
),
filled AS (
    SELECT series_id, date, value, realtime_start, realtime_end, category, frequency, fetched_at,
           coalesce(anomaly_zscore > 4.0, false) AS is_anomaly, anomaly_zscore, false AS is_gap
    FROM scored
    UNION ALL
    SELECT m.series_id, m.date, NULL, NULL, NULL, b.category, b.frequency, b.fetched_at, NULL, NULL, true
    FROM missing m JOIN bounds b ON m.series_id = b.series_id
),
lagged AS (
    SELECT *,
        lag(value, 1) OVER w AS prev_value,
        CASE first_value(frequency) OVER w
            WHEN 'd' THEN lag(value, 252) OVER w WHEN 'm' THEN lag(value, 12) OVER w
            WHEN 'q' THEN lag(value, 4) OVER w WHEN 'a' THEN lag(value, 1) OVER w
            ELSE lag(value, 12) OVER w END AS year_ago_value,
        first_value(frequency) OVER w AS series_frequency,
        count(value) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS n252,
        avg(value) OVER (w ROWS BETWEEN 251 PRECEDING AND CURRENT ROW) AS mean252,
        count(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS n12,
        avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS mean12,
        count(value) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n4,
        avg(value) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS mean4
    FROM filled
    WINDOW w AS (PARTITION BY series_id ORDER BY date)
),
cleaned AS (
    SELECT series_id, date, value, realtime_start, realtime_end, category, frequency, fetched_at,
           is_anomaly, anomaly_zscore, is_gap,
           value / nullif(prev_value, 0) - 1 AS value_mom_change,
           value / nullif(year_ago_value, 0) - 1 AS value_yoy_change,
           CASE series_frequency
               WHEN 'd' THEN CASE WHEN n252 >= 3 THEN mean252 END
               WHEN 'q' THEN CASE WHEN n4 >= 3 THEN mean4 END
               WHEN 'a' THEN NULL
               ELSE CASE WHEN n12 >= 3 THEN mean12 END
           END AS value_rolling_12m
    FROM lagged
)"""

# The staging layer, stamped with the time of the latest landed fetch.
STAGED_CTE = CLEANED_CTE + r""",
staged AS (
    SELECT series_id, date AS observation_date, value,
           coalesce(is_anomaly, false) AS is_anomaly, coalesce(is_gap, false) AS is_gap,
           anomaly_zscore, value_mom_change AS value_mom_pct_change,
           value_yoy_change AS value_yoy_pct_change, value_rolling_12m AS value_rolling_12m_avg,
           category, frequency, realtime_start, realtime_end, fetched_at,
           (SELECT max(fetched_at) FROM observations) AS loaded_at
    FROM cleaned
),
kept AS (
    SELECT * FROM staged WHERE NOT is_gap AND NOT is_anomaly
)"""


def _with(cte: str, select: str) -> str:
    return f"WITH {cte.strip()}\n{select}"


PARSE_OBSERVATIONS_SQL = _with(PARSED_CTE, "SELECT * FROM parsed")
STANDARDIZE_TYPES_SQL = _with(PARSED_CTE, """
SELECT series_id, date, value, realtime_start, realtime_end, fetched_at FROM typed t
WHERE NOT EXISTS (SELECT 1 FROM faulty f WHERE f.series_id = t.series_id)""")
DEDUP_LATEST_SQL = _with(LATEST_CTE, "SELECT * FROM latest")
SERIES_STATS_SQL = _with(LATEST_CTE, """
SELECT series_id, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
FROM latest GROUP BY series_id""")
SERIES_BOUNDS_SQL = _with(CLEANED_CTE, "SELECT * FROM bounds")
FLAG_ANOMALIES_SQL = _with(CLEANED_CTE, """
SELECT series_id, date, value, anomaly_zscore, coalesce(anomaly_zscore > 4.0, false) AS is_anomaly
FROM scored""")
EXPECTED_CALENDAR_SQL = _with(CLEANED_CTE, "SELECT * FROM calendar")
MISSING_DATES_SQL = _with(CLEANED_CTE, "SELECT * FROM missing")
FILL_GAPS_SQL = _with(CLEANED_CTE, """
SELECT series_id, date, value, realtime_start, realtime_end, category, frequency, fetched_at, is_gap
FROM filled""")
PERIOD_CHANGE_SQL = _with(CLEANED_CTE, "SELECT series_id, date, value_mom_change FROM cleaned")
YOY_CHANGE_SQL = _with(CLEANED_CTE, "SELECT series_id, date, value_yoy_change FROM cleaned")
ROLLING_YEAR_MEAN_SQL = _with(CLEANED_CTE, "SELECT series_id, date, value_rolling_12m FROM cleaned")
CLEAN_ALL_SERIES_SQL = _with(CLEANED_CTE, "SELECT * FROM cleaned")
QUALITY_REPORT_SQL = _with(CLEANED_CTE, """
SELECT c.series_id,
       p.input_rows,
       p.input_rows - count(*) FILTER (WHERE NOT c.is_gap) AS duplicates_dropped,
       count(*) FILTER (WHERE c.is_anomaly) AS anomalies,
       count(*) FILTER (WHERE c.is_gap) AS gaps,
       count(*) FILTER (WHERE NOT c.is_gap AND c.value IS NULL) AS null_values,
       count(*) AS clean_rows
FROM cleaned c JOIN (SELECT series_id, count(*) AS input_rows FROM parsed GROUP BY 1) p
  ON c.series_id = p.series_id
GROUP BY c.series_id, p.input_rows""")
STAGE_CLEANED_SQL = _with(STAGED_CTE, "SELECT * FROM staged")
QUALITY_FILTER_SQL = _with(STAGED_CTE, """
SELECT series_id, observation_date, value, category, value_yoy_pct_change FROM kept""")
SERIES_FINGERPRINT_SQL = _with(LATEST_CTE, """
SELECT series_id,
       sha256('date,value' || chr(10) || string_agg(line, '' ORDER BY line)) AS hash,
       count(*) AS row_count
FROM (SELECT series_id,
             strftime(date, '%Y-%m-%d') || ',' || coalesce(printf('%.14e', value), '') || chr(10) AS line
      FROM latest)
GROUP BY series_id""")
DETECT_REVISIONS_SQL = _with(LATEST_CTE + r""",
current_hash AS (
    SELECT series_id, sha256('date,value' || chr(10) || string_agg(line, '' ORDER BY line)) AS hash
    FROM (SELECT series_id,
                 strftime(date, '%Y-%m-%d') || ',' || coalesce(printf('%.14e', value), '') || chr(10) AS line
          FROM latest)
    GROUP BY series_id
)""", """
SELECT c.series_id, c.hash, f.hash AS prior_hash, coalesce(f.hash IS NOT NULL AND f.hash <> c.hash, false) AS revised
FROM current_hash c LEFT JOIN fingerprints f ON c.series_id = f.series_id""")
QUARANTINE_SERIES_SQL = r"""
SELECT series_id, reason, rows FROM (
    SELECT o.series_id,
        CASE WHEN NOT EXISTS (SELECT 1 FROM series_registry r WHERE r.series_id = o.series_id) THEN 'not_in_registry'
             WHEN count(*) FILTER (WHERE NOT coalesce(regexp_full_match(o.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_strptime(o.date, '%Y-%m-%d') IS NOT NULL, false)) > 0 THEN 'bad_date'
             WHEN count(*) FILTER (WHERE NOT coalesce(regexp_full_match(o.realtime_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   AND try_strptime(o.realtime_start, '%Y-%m-%d') IS NOT NULL, false)) > 0
                  THEN 'bad_realtime_start'
        END AS reason,
        count(*) AS rows
    FROM observations o GROUP BY o.series_id)
WHERE reason IS NOT NULL"""
VALIDATE_OBSERVATIONS_SQL = r"""
SELECT series_id, null_dates, bad_vintage_starts, []::VARCHAR[] AS missing_columns,
       null_dates = 0 AND bad_vintage_starts = 0 AS passed
FROM (
    SELECT series_id,
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false)) AS null_dates,
        count(*) FILTER (WHERE NOT coalesce(regexp_full_match(realtime_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND try_strptime(realtime_start, '%Y-%m-%d') IS NOT NULL, false)) AS bad_vintage_starts
    FROM observations GROUP BY series_id)"""
LANDING_DUPLICATES_SQL = r"""
SELECT series_id, count(*) AS rows, count(DISTINCT (date, value, realtime_start, realtime_end, fetched_at)) AS distinct_rows,
       count(*) - count(DISTINCT (date, value, realtime_start, realtime_end, fetched_at)) AS repeated_rows,
       count(DISTINCT fetched_at) AS fetches, count(DISTINCT date) AS dates
FROM observations GROUP BY series_id"""
VINTAGE_HISTORY_SQL = _with(PARSED_CTE, """
SELECT series_id, date,
       count(DISTINCT realtime_start) AS vintages,
       arg_min_null(value, (realtime_start, fetched_at, value IS NULL, value)) AS first_value,
       arg_max_null(value, (realtime_start, fetched_at, value IS NOT NULL, value, realtime_end IS NOT NULL, realtime_end)) AS latest_value,
       arg_max_null(value, (realtime_start, fetched_at, value IS NOT NULL, value, realtime_end IS NOT NULL, realtime_end))
         - arg_min_null(value, (realtime_start, fetched_at, value IS NULL, value)) AS total_revision,
       min(realtime_start) AS first_published, max(realtime_start) AS last_published
FROM parsed GROUP BY series_id, date""")
ASOF_SNAPSHOT_SQL = _with(PARSED_CTE, """
SELECT series_id, date, value, realtime_start, realtime_end, category, frequency, fetched_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY series_id, date
        ORDER BY realtime_start DESC, fetched_at DESC, value DESC NULLS LAST, realtime_end DESC NULLS LAST) AS rn
    FROM parsed WHERE realtime_start <= DATE '2020-01-01')
WHERE rn = 1""")
REVISION_PAIRS_CTE = PARSED_CTE + r""",
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
        ORDER BY realtime_start DESC, fetched_at DESC, value DESC NULLS LAST, realtime_end DESC NULLS LAST) AS rn
        FROM parsed) WHERE rn = 1
),
prior AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
        ORDER BY realtime_start DESC, fetched_at DESC, value DESC NULLS LAST, realtime_end DESC NULLS LAST) AS rn
        FROM parsed WHERE fetched_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1
),
revisions AS (
    SELECT c.series_id, c.date, p.value AS value_prior, c.value AS value_current,
           abs(c.value - p.value) AS absolute_change
    FROM cur c JOIN prior p ON c.series_id = p.series_id AND c.date = p.date
    WHERE c.value IS NOT NULL AND p.value IS NOT NULL AND c.value <> p.value
)"""
REVISED_VALUES_SQL = _with(REVISION_PAIRS_CTE, "SELECT * FROM revisions")
STALE_SERIES_SQL = _with(LATEST_CTE, """
SELECT series_id, frequency, last_date, days_stale FROM (
    SELECT series_id, arg_min(frequency, date) AS frequency, max(date) AS last_date,
           ((SELECT max(fetched_at) FROM observations)::DATE - max(date))::BIGINT AS days_stale
    FROM latest GROUP BY series_id)
WHERE days_stale > CASE frequency WHEN 'd' THEN 7 WHEN 'w' THEN 14 WHEN 'm' THEN 62 WHEN 'q' THEN 190
                                  WHEN 'a' THEN 550 ELSE 62 END""")
MONTHLY_DOWNSAMPLE_ALL_SQL = _with(STAGED_CTE, """
SELECT series_id, date_trunc('month', observation_date)::DATE AS month, avg(value) AS mean,
       min(value) AS min_value, max(value) AS max_value, count(value) AS obs, count(*) AS rows
FROM kept WHERE frequency IN ('d', 'w') GROUP BY 1, 2""")
CATEGORY_MONTH_SUMMARY_SQL = _with(CLEANED_CTE, """
SELECT category, date_trunc('month', date)::DATE AS month,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN series_id END) AS series,
       median(value_yoy_change) AS median_yoy
FROM cleaned WHERE NOT is_gap AND NOT coalesce(is_anomaly, false) GROUP BY 1, 2""")
SCAN_PAYLOADS_SQL = r"""
SELECT response_id, series_id, requested_at,
       e ->> 'date' AS date, e ->> 'value' AS value,
       e ->> 'realtime_start' AS realtime_start, e ->> 'realtime_end' AS realtime_end
FROM (
    SELECT response_id, series_id, requested_at,
           unnest(CAST(json_extract(TRY_CAST(body AS JSON), '$.observations') AS JSON[])) AS e
    FROM api_responses
    WHERE endpoint = 'series/observations' AND http_status = 200 AND json_valid(body))"""

SELECT_SERIES_SQL = _with(PARSED_CTE, """
SELECT * FROM parsed
WHERE series_id IN (SELECT series_id FROM series_registry) AND date >= DATE '2000-01-01'""")
WRITE_RAW_BY_SERIES_SQL = PARSE_OBSERVATIONS_SQL
LOAD_WAREHOUSE_SQL = CLEAN_ALL_SERIES_SQL
STREAM_LATEST_VALUES_SQL = DEDUP_LATEST_SQL
SUMMARIZE_REVISIONS_SQL = _with(REVISION_PAIRS_CTE, """
SELECT s.series_id,
       count(r.date) AS revision_count,
       coalesce(max(r.absolute_change), 0.0) AS max_absolute_change,
       coalesce(list(struct_pack(date := r.date, value_prior := r.value_prior,
                                 value_current := r.value_current, absolute_change := r.absolute_change)
                     ORDER BY r.date) FILTER (WHERE r.rn <= 10), []) AS details
FROM (SELECT DISTINCT series_id FROM cur) s
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS rn FROM revisions) r
  ON s.series_id = r.series_id
GROUP BY s.series_id""")

UPDATE_FINGERPRINTS_SQL = _with(LATEST_CTE + r""",
current_hash AS (
    SELECT series_id, sha256('date,value' || chr(10) || string_agg(line, '' ORDER BY line)) AS hash
    FROM (SELECT series_id,
                 strftime(date, '%Y-%m-%d') || ',' || coalesce(printf('%.14e', value), '') || chr(10) AS line
          FROM latest)
    GROUP BY series_id
)""", """
SELECT coalesce(c.series_id, f.series_id) AS series_id,
       coalesce(nullif(c.hash, ''), f.hash) AS hash,
       f.hash IS NULL OR coalesce(nullif(c.hash, ''), f.hash) IS DISTINCT FROM f.hash AS changed
FROM current_hash c FULL OUTER JOIN fingerprints f ON c.series_id = f.series_id""")

SCAN_METADATA_SQL = r"""
SELECT response_id, series_id, requested_at,
       coalesce(CASE WHEN json_valid(body)
                     THEN CAST(json_extract(body, '$.seriess[0]') AS MAP(VARCHAR, VARCHAR)) END,
                MAP {}::MAP(VARCHAR, VARCHAR)) AS metadata
FROM api_responses
WHERE endpoint = 'series' AND http_status = 200"""

# The manifest of one ingest run from the landed responses and stored hashes.
INGEST_CTE = r"""
requests AS (
    SELECT * FROM api_responses
    WHERE endpoint = 'series/observations' AND series_id IN (SELECT series_id FROM series_registry)
),
chosen AS (
    SELECT s.series_id, c.response_id, r.body, coalesce(json_valid(r.body), false) AS valid
    FROM (SELECT DISTINCT series_id FROM requests) s
    LEFT JOIN (SELECT series_id, arg_max(response_id, (requested_at, response_id)) AS response_id
               FROM requests WHERE http_status = 200 GROUP BY series_id) c ON s.series_id = c.series_id
    LEFT JOIN api_responses r ON r.response_id = c.response_id
),
elements AS (
    SELECT series_id, e ->> 'date' AS date_text, e ->> 'realtime_start' AS start_text, e ->> 'value' AS value_text
    FROM (SELECT series_id,
                 unnest(CAST(json_extract(body, '$.observations') AS JSON[])) AS e
          FROM chosen WHERE valid)
),
element_rows AS (
    SELECT series_id,
        coalesce(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL, false)
        AND coalesce(regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND try_strptime(start_text, '%Y-%m-%d') IS NOT NULL, false) AS good,
        strftime(CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(date_text, '%Y-%m-%d')::DATE END, '%Y-%m-%d') || ','
          || coalesce(printf('%.14e', CASE WHEN isfinite(num) THEN num END), '') || chr(10) AS line
    FROM (SELECT *,
            CASE WHEN regexp_full_match(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                        '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
            END AS num
          FROM elements)
),
per_series AS (
    SELECT series_id, count(*) AS n, count(*) FILTER (WHERE NOT good) AS bad,
           sha256('date,value' || chr(10) || string_agg(line, '' ORDER BY line)) AS hash
    FROM element_rows GROUP BY series_id
),
manifest AS (
    SELECT c.series_id,
        CASE WHEN c.response_id IS NULL OR NOT c.valid THEN 'failed'
             WHEN p.n IS NULL OR p.n = 0 THEN 'empty'
             WHEN p.bad > 0 THEN 'rejected'
             ELSE 'ok' END AS status,
        p.n, p.hash
    FROM chosen c LEFT JOIN per_series p ON c.series_id = p.series_id
)"""
INGEST_OBSERVATIONS_SQL = _with(INGEST_CTE, """
SELECT m.series_id, m.status,
       CASE WHEN m.status = 'ok' THEN m.n ELSE 0 END::BIGINT AS observation_count,
       CASE WHEN m.status = 'ok' THEN m.hash WHEN m.status = 'empty' THEN '' END AS current_hash,
       f.hash AS prior_hash,
       coalesce(f.hash IS NOT NULL
                AND (CASE WHEN m.status = 'ok' THEN m.hash WHEN m.status = 'empty' THEN '' END) IS NOT NULL
                AND f.hash <> (CASE WHEN m.status = 'ok' THEN m.hash WHEN m.status = 'empty' THEN '' END),
                false) AS revision_detected
FROM manifest m LEFT JOIN fingerprints f ON m.series_id = f.series_id""")
STREAM_INGEST_RESPONSES_SQL = INGEST_OBSERVATIONS_SQL

GAP_EPISODES_SQL = _with(CLEANED_CTE, """
SELECT series_id, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_count
FROM (
    SELECT series_id, date, pos - row_number() OVER (PARTITION BY series_id ORDER BY date) AS run
    FROM (SELECT c.series_id, c.date,
                 row_number() OVER (PARTITION BY c.series_id ORDER BY c.date) AS pos,
                 NOT EXISTS (SELECT 1 FROM latest l WHERE l.series_id = c.series_id AND l.date = c.date) AS absent
          FROM calendar c)
    WHERE absent)
GROUP BY series_id, run""")

SERIES_HEALTH_SQL = _with(CLEANED_CTE, """
SELECT r.series_id,
       CASE WHEN o.rows IS NULL THEN 'missing'
            WHEN r.series_id IN (SELECT series_id FROM faulty) THEN 'rejected' ELSE 'ok' END AS status,
       b.first_date, b.last_date, s.n, s.mean, s.stddev, q.gaps, q.anomalies,
       o.rows - q.kept AS duplicates_dropped
FROM series_registry r
LEFT JOIN (SELECT series_id, count(*) AS rows FROM observations GROUP BY 1) o ON r.series_id = o.series_id
LEFT JOIN bounds b ON r.series_id = b.series_id
LEFT JOIN (SELECT series_id, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
           FROM latest GROUP BY 1) s ON r.series_id = s.series_id
LEFT JOIN (SELECT series_id, count(*) FILTER (WHERE is_gap) AS gaps,
                  count(*) FILTER (WHERE is_anomaly) AS anomalies,
                  count(*) FILTER (WHERE NOT is_gap) AS kept
           FROM cleaned GROUP BY 1) q ON r.series_id = q.series_id""")

REPLAY_INGEST_RUNS_SQL = _with(PARSED_CTE + r""",
run_rows AS (
    SELECT series_id, fetched_at, date, value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY series_id, fetched_at, date
            ORDER BY realtime_start DESC, value DESC NULLS LAST, realtime_end DESC NULLS LAST) AS rn
        FROM parsed)
    WHERE rn = 1
),
run_hashes AS (
    SELECT series_id, fetched_at,
           sha256('date,value' || chr(10) || string_agg(
               strftime(date, '%Y-%m-%d') || ',' || coalesce(printf('%.14e', value), '') || chr(10), ''
               ORDER BY strftime(date, '%Y-%m-%d') || ',' || coalesce(printf('%.14e', value), '') || chr(10)))
               AS hash
    FROM run_rows GROUP BY series_id, fetched_at
)""", """
SELECT series_id, count(*) AS runs,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> hash) AS revisions,
       arg_max(hash, fetched_at) AS final_hash
FROM (SELECT *, lag(hash) OVER (PARTITION BY series_id ORDER BY fetched_at) AS prev FROM run_hashes)
GROUP BY series_id""")

STREAM_REVISION_ALERTS_SQL = _with(LATEST_CTE, """
SELECT p.series_id, p.date, count(DISTINCT p.value) AS values_seen, any_value(l.value) AS latest_value
FROM parsed p JOIN latest l ON p.series_id = l.series_id AND p.date = l.date
GROUP BY p.series_id, p.date
HAVING count(DISTINCT p.value) >= 2""")

REVISION_LAG_SQL = _with(PARSED_CTE + r""",
history AS (
    SELECT series_id, date, count(DISTINCT realtime_start) AS vintages,
           min(realtime_start) AS first_published, max(realtime_start) AS last_published
    FROM parsed GROUP BY series_id, date
)""", """
SELECT series_id, count(*) AS dates,
       avg(first_published - date) AS avg_days_to_first, max(first_published - date) AS max_days_to_first,
       avg(last_published - date) AS avg_days_to_latest, max(last_published - date) AS max_days_to_latest,
       count(*) FILTER (WHERE vintages > 1) AS revised_dates
FROM history GROUP BY series_id""")

VERSIONS_CTE = PARSED_CTE + r""",
vintages AS (
    SELECT series_id, date, realtime_start, value FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, date, realtime_start
                                     ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn
        FROM parsed)
    WHERE rn = 1
),
changes AS (
    SELECT * FROM (
        SELECT *, row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w AS changed
        FROM vintages WINDOW w AS (PARTITION BY series_id, date ORDER BY realtime_start))
    WHERE changed
),
versions AS (
    SELECT series_id, date, row_number() OVER w AS version, value, realtime_start AS valid_from,
           lead(realtime_start) OVER w - 1 AS valid_to
    FROM changes WINDOW w AS (PARTITION BY series_id, date ORDER BY realtime_start)
)"""
BUILD_VINTAGE_TABLE_SQL = _with(VERSIONS_CTE, "SELECT * FROM versions")
REALTIME_PANEL_SQL = _with(VERSIONS_CTE + r""",
month_ends AS (
    SELECT series_id, last_day(m::DATE) AS month_end
    FROM (SELECT series_id, max(fetched_at)::DATE AS stop,
                 unnest(generate_series(date_trunc('month', min(realtime_start)), max(fetched_at)::DATE, INTERVAL 1 MONTH)) AS m
          FROM parsed GROUP BY series_id)
    WHERE last_day(m::DATE) <= stop
),
newest AS (
    SELECT m.series_id, m.month_end, max(v.date) AS last_date, arg_max(v.value, v.date) AS value
    FROM month_ends m JOIN versions v ON v.series_id = m.series_id AND v.valid_from <= m.month_end
         AND (v.valid_to IS NULL OR v.valid_to >= m.month_end) AND v.value IS NOT NULL
    GROUP BY ALL
)""", """
SELECT n.series_id, n.month_end, n.last_date, n.value, n.month_end - n.last_date AS age_days, v.value AS latest_value
FROM newest n JOIN versions v ON v.series_id = n.series_id AND v.date = n.last_date AND v.valid_to IS NULL""")

RELEASE_MONITOR_SQL = _with(PARSED_CTE + r""",
dates AS (
    SELECT series_id, any_value(frequency) AS frequency, date, min(realtime_start) - date AS lag_days
    FROM parsed GROUP BY series_id, date
),
steps AS (SELECT series_id, date - lag(date) OVER (PARTITION BY series_id ORDER BY date) AS step FROM dates),
usual AS (
    SELECT series_id, step FROM (
        SELECT series_id, step, row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, step) AS rn
        FROM steps WHERE step IS NOT NULL GROUP BY series_id, step)
    WHERE rn = 1
),
lags AS (
    SELECT series_id, lag_days FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY lag_days) AS rn, count(*) OVER (PARTITION BY series_id) AS n
        FROM dates)
    WHERE rn = (n + 1) // 2
),
lasts AS (SELECT series_id, any_value(frequency) AS frequency, max(date) AS last_date, max(fetched_at)::DATE AS last_fetch FROM parsed GROUP BY series_id),
coming AS (
    SELECT l.*, g.lag_days,
        (CASE frequency
            WHEN 'd' THEN (SELECT min(last_date + i::INT) FROM range(1, 4) t(i) WHERE isodow(last_date + i::INT) < 6)
            WHEN 'm' THEN (date_trunc('month', last_date) + INTERVAL 1 MONTH)::DATE
            WHEN 'q' THEN (date_trunc('quarter', last_date) + INTERVAL 3 MONTH)::DATE
            WHEN 'a' THEN (date_trunc('year', last_date) + INTERVAL 1 YEAR)::DATE
            ELSE last_date + u.step::INT END)::DATE AS next_date
    FROM lasts l JOIN lags g USING (series_id) LEFT JOIN usual u USING (series_id)
)""", """
SELECT series_id, last_date, next_date, lag_days AS usual_lag_days, next_date + lag_days::INT AS due_date, last_fetch,
    CASE WHEN next_date IS NULL THEN 'unknown'
         WHEN next_date + lag_days::INT >= (SELECT max(fetched_at)::DATE FROM observations) THEN 'scheduled'
         WHEN last_fetch > next_date + lag_days::INT THEN 'late' ELSE 'unfetched' END AS status
FROM coming""")

SERIES_REVISION_RATE_SQL = _with(PARSED_CTE + r""",
fetched AS (
    SELECT series_id, fetched_at, date, value FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, fetched_at, date
                                     ORDER BY realtime_start DESC, value DESC NULLS LAST) AS rn
        FROM parsed)
    WHERE rn = 1
),
pairs AS (
    SELECT series_id, fetched_at, lag(fetched_at) OVER (PARTITION BY series_id ORDER BY fetched_at) AS before
    FROM (SELECT DISTINCT series_id, fetched_at FROM fetched)
),
compared AS (
    SELECT p.series_id, date_trunc('month', p.fetched_at)::DATE AS fetch_month, a.date,
           coalesce(bool_or(a.value <> b.value), false) AS changed
    FROM pairs p JOIN fetched a ON a.series_id = p.series_id AND a.fetched_at = p.fetched_at
         JOIN fetched b ON b.series_id = p.series_id AND b.fetched_at = p.before AND b.date = a.date
    GROUP BY ALL
),
rates AS (
    SELECT series_id, fetch_month, count(*) AS dates, count(*) FILTER (WHERE changed) AS changed_dates,
           count(*) FILTER (WHERE changed) / count(*) AS revision_rate
    FROM compared GROUP BY series_id, fetch_month
)""", """
SELECT *, rank() OVER (PARTITION BY fetch_month ORDER BY revision_rate DESC) AS instability_rank FROM rates""")

DRIFT_MONITOR_SQL = _with(CLEANED_CTE + r""",
growth AS (
    SELECT series_id, year(date)::INT AS year, value_mom_change AS g FROM cleaned
    WHERE NOT is_gap AND NOT is_anomaly AND value_mom_change IS NOT NULL
),
samples AS (
    SELECT y.series_id, y.year, o.g, o.year = y.year AS own
    FROM (SELECT DISTINCT series_id, year FROM growth) y JOIN growth o ON o.series_id = y.series_id AND o.year <= y.year
),
shares AS (
    SELECT series_id, year, own, count(*) FILTER (WHERE own) OVER t AS n, count(*) FILTER (WHERE NOT own) OVER t AS m,
           count(*) FILTER (WHERE own) OVER u AS own_upto, count(*) FILTER (WHERE NOT own) OVER u AS earlier_upto
    FROM samples WINDOW t AS (PARTITION BY series_id, year), u AS (PARTITION BY series_id, year ORDER BY g)
)""", """
SELECT series_id, year, any_value(n) AS growths, any_value(m) AS earlier_growths, max(abs(own_upto / n - earlier_upto / m)) AS distance,
       max(abs(own_upto / n - earlier_upto / m)) > 1.358 * sqrt((any_value(n) + any_value(m)) / (any_value(n) * any_value(m))) AS drifted
FROM shares WHERE m > 0 GROUP BY series_id, year""")

QUARTERLY_DASHBOARD_SQL = _with(STAGED_CTE, """
SELECT date_trunc('quarter', observation_date)::DATE AS quarter,
       avg(value) FILTER (WHERE series_id = 'GDP') AS gdp,
       avg(value) FILTER (WHERE series_id = 'GDPC1') AS real_gdp,
       avg(value_yoy_pct_change) FILTER (WHERE series_id = 'GDPC1') AS real_gdp_yoy,
       avg(value) FILTER (WHERE series_id = 'UNRATE') AS unemployment_rate,
       avg(value) FILTER (WHERE series_id = 'MOURN') AS regional_unemployment_rate,
       avg(value) FILTER (WHERE series_id = 'MOSTHPI') AS house_price_index,
       avg(value_yoy_pct_change) FILTER (WHERE series_id = 'MOSTHPI') AS house_price_yoy,
       avg(value) FILTER (WHERE series_id = 'CPIAUCSL') AS cpi,
       avg(value_yoy_pct_change) FILTER (WHERE series_id = 'CPIAUCSL') AS cpi_yoy,
       avg(value) FILTER (WHERE series_id = 'FEDFUNDS') AS fed_funds_rate,
       avg(value) FILTER (WHERE series_id = 'T10Y2Y') AS yield_spread_10y2y
FROM kept WHERE series_id IN ('GDP', 'GDPC1', 'UNRATE', 'MOURN', 'MOSTHPI', 'CPIAUCSL', 'FEDFUNDS', 'T10Y2Y')
GROUP BY 1""")

RECONCILE_LANDING_SQL = _with(LATEST_CTE + "," + INGEST_CTE + r""",
sent AS (
    SELECT series_id, date, realtime_start, value FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, date ORDER BY realtime_start DESC, value DESC NULLS LAST) AS rn
        FROM (SELECT e.series_id, date_text::DATE AS date, start_text::DATE AS realtime_start,
                     CASE WHEN regexp_full_match(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                                 '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(trim(value_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS value
              FROM elements e JOIN manifest m ON m.series_id = e.series_id AND m.status = 'ok'))
    WHERE rn = 1
),
held AS (
    SELECT l.* FROM latest l JOIN (SELECT series_id, min(date) AS first_sent FROM sent GROUP BY series_id) f
        ON l.series_id = f.series_id AND l.date >= f.first_sent
)""", """
SELECT * FROM (
    SELECT coalesce(s.series_id, h.series_id) AS series_id, coalesce(s.date, h.date) AS date,
           CASE WHEN h.series_id IS NULL THEN 'not_landed' WHEN s.series_id IS NULL THEN 'not_sent'
                WHEN s.value IS NOT DISTINCT FROM h.value THEN NULL
                WHEN s.realtime_start <> h.realtime_start THEN 'other_vintage' ELSE 'conflict' END AS issue,
           s.value AS sent_value, h.value AS landed_value
    FROM sent s FULL JOIN held h ON s.series_id = h.series_id AND s.date = h.date)
WHERE issue IS NOT NULL""")

LEADING_INDICATORS_SQL = _with(CLEANED_CTE + r""",
growth AS (
    SELECT series_id, date_trunc('month', date)::DATE AS month, avg(value_yoy_change) AS g FROM cleaned
    WHERE NOT is_gap AND NOT is_anomaly AND value_yoy_change IS NOT NULL GROUP BY ALL
),
leads AS (
    SELECT a.series_id, k AS lead_months, count(*) AS pairs, corr(a.g, b.g) AS correlation
    FROM growth a CROSS JOIN range(1, 25) t(k) JOIN growth b ON b.series_id = 'UNRATE' AND b.month = a.month + to_months(k::INT)
    WHERE a.series_id <> 'UNRATE' GROUP BY ALL
    HAVING count(*) >= 36 AND round(min(a.g), 9) <> round(max(a.g), 9) AND round(min(b.g), 9) <> round(max(b.g), 9)
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY round(abs(correlation), 9) DESC, lead_months) AS rn FROM leads
)""", """
SELECT series_id, lead_months, pairs, correlation, rank() OVER (ORDER BY round(abs(correlation), 9) DESC) AS rank
FROM best WHERE rn = 1""")
