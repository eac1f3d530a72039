"""Reference SQL (DuckDB dialect) for the sensor jobs.

Each constant states one result of :mod:`eventlens.plans.sensors` directly over
the raw table ``sensor_lines``, with plain unsplit window functions, so the
tests can check the distributed plans against an independent statement of the
same rules.
"""

# Sensor lines split at commas (trailing empty fields dropped) and typed.
# Numbers ignore surrounding spaces, tabs and carriage returns.
_TYPED = r"""
split AS (
  SELECT seq, line,
         CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM sensor_lines
), trimmed AS (
  SELECT seq, line, len(f) AS n, f[1] AS id,
         trim(f[2], chr(32) || chr(9) || chr(13)) AS ts_text,
         trim(f[3], chr(32) || chr(9) || chr(13)) AS tp_text
  FROM split
), typed AS (
  SELECT seq, line, n, id,
         CASE WHEN regexp_full_match(ts_text, '[+-]?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(tp_text, '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN TRY_CAST(tp_text AS DOUBLE) END AS tp
  FROM trimmed
), readings AS (
  SELECT seq, id, ts, tp FROM typed WHERE n = 3 AND ts IS NOT NULL AND tp IS NOT NULL
), sentinel_readings AS (
  SELECT seq,
         CASE WHEN n = 3 THEN id ELSE 'error' END AS id,
         CASE WHEN n = 3 THEN ts ELSE 0 END AS ts,
         CASE WHEN n = 3 THEN tp ELSE 0.0 END AS tp
  FROM typed WHERE NOT (n = 3 AND (ts IS NULL OR tp IS NULL))
)
"""

# End of the 10-second tumbling window holding ts (floor division).
_WINDOW_END_10 = "(ts - ((ts % 10) + 10) % 10 + 10)"

# A double as plain decimal text, infinities as words.
_PLAIN = "CASE WHEN isinf({x}) THEN CASE WHEN {x} > 0 THEN 'Infinity' ELSE '-Infinity' END ELSE CAST({x} AS VARCHAR) END"

READINGS = f"WITH {_TYPED} SELECT seq, id, ts, tp FROM readings"

READINGS_WITH_SENTINEL = f"WITH {_TYPED} SELECT seq, id, ts, tp FROM sentinel_readings"

REJECTED_LINES = f"""WITH {_TYPED}
SELECT seq, line, CASE WHEN n <> 3 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM typed WHERE n <> 3 OR ts IS NULL OR tp IS NULL"""

ROUTED_READINGS = f"""WITH {_TYPED}
SELECT seq, id, ts, tp, CASE WHEN NOT isnan(tp) AND tp > 50.0 THEN 'high' ELSE 'low' END AS route
FROM readings"""

JUMP_ALERTS = f"""WITH {_TYPED}, lagged AS (
  SELECT *, lag(tp) OVER (PARTITION BY id ORDER BY seq) AS prev_tp FROM readings
)
SELECT seq, id, prev_tp, tp, id || ':' || {_PLAIN.format(x='prev_tp')} || '/' || {_PLAIN.format(x='tp')} AS message
FROM lagged
WHERE prev_tp IS NOT NULL AND NOT isnan(prev_tp) AND NOT isnan(tp)
  AND NOT isnan(abs(tp - prev_tp)) AND abs(tp - prev_tp) > 10.0"""

WINDOW_MINIMUM = f"""WITH {_TYPED}
SELECT id, {_WINDOW_END_10} AS window_end, arg_max(ts, seq) AS ts,
       CASE WHEN bool_or(isnan(tp)) THEN 'NaN'::DOUBLE ELSE min(tp) END AS tp
FROM readings GROUP BY 1, 2"""

_WATERMARKED = """watermarked AS (
  SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM {src}
)"""

WATERMARKED_READINGS = f"""WITH {_TYPED}, {_WATERMARKED.format(src='readings')}
SELECT seq, id, ts, tp, to_timestamp(ts) AS event_time, watermark FROM watermarked"""

ON_TIME_READINGS = f"""WITH {_TYPED}, {_WATERMARKED.format(src='readings')}
SELECT seq, id, ts, tp FROM watermarked WHERE watermark IS NULL OR {_WINDOW_END_10} > watermark"""

READINGS_BY_LATENESS = f"""WITH {_TYPED}, {_WATERMARKED.format(src='sentinel_readings')}
SELECT seq, id, ts, tp,
       CASE WHEN watermark IS NOT NULL AND {_WINDOW_END_10} + 60 <= watermark THEN 'late' ELSE 'main' END AS route
FROM watermarked"""

_FIRED_WINDOWS = f"""WITH {_TYPED}, {_WATERMARKED.format(src='sentinel_readings')}, fired AS (
  SELECT id, {_WINDOW_END_10} AS window_end, arg_max(ts, seq) AS ts,
         CASE WHEN bool_or(isnan(tp)) THEN 'NaN'::DOUBLE ELSE min(tp) END AS tp
  FROM watermarked
  WHERE watermark IS NULL OR {_WINDOW_END_10} + {{lateness}} > watermark
  GROUP BY 1, 2
)
SELECT * FROM fired WHERE window_end <= (SELECT max(ts) FROM sentinel_readings)"""

WINDOW_MINIMUM_WITH_LATENESS = _FIRED_WINDOWS.format(lateness=60)
WINDOW_MINIMUM_ON_TIME = _FIRED_WINDOWS.format(lateness=0)

# Runs of readings between falls; within a run each rise after the running
# timer's deadline arms the next one. A timer fires when it is earlier than the
# next fall or the end of time (the largest ts of all readings).
_RISE_ALERTS = """, lagged AS (
  SELECT *, lag(tp) OVER w AS prev, coalesce(lead(ts) OVER w, (SELECT max(ts) FROM readings)) AS next_ts
  FROM {src} WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
), flagged AS (
  SELECT *, (prev IS NOT NULL AND NOT isnan(prev) AND NOT isnan(tp) AND tp < prev) AS fall,
            (prev IS NOT NULL AND NOT isnan(prev) AND NOT isnan(tp) AND tp > prev) AS rise
  FROM lagged
), runs AS (
  SELECT *, sum(CASE WHEN fall THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
), stops AS (
  SELECT *, max(next_ts) OVER (PARTITION BY id, run) AS stop FROM runs
), rises AS (
  SELECT id, run, ts, stop FROM stops WHERE rise
), timers AS (
  SELECT id, run, stop, min(ts) + 10 AS alert_ts FROM rises GROUP BY 1, 2, 3
  UNION ALL
  SELECT r.id, r.run, r.stop, min(r.ts) + 10
  FROM timers t JOIN rises r ON r.id = t.id AND r.run = t.run AND r.ts > t.alert_ts GROUP BY 1, 2, 3
)
SELECT id, alert_ts - 10 AS armed_ts, alert_ts, '传感器:' || id || '连续10秒上升' AS message
FROM timers WHERE alert_ts < stop"""

RISE_ALERTS = f"WITH RECURSIVE {_TYPED}" + _RISE_ALERTS.format(src="readings")

# The rise alert of the streaming job: a reading is used only if its ts is at
# least the largest ts of the readings that arrived before it.
STREAMED_RISE_ALERTS = (
    f"""WITH RECURSIVE {_TYPED}, {_WATERMARKED.format(src='readings')}, used AS (
  SELECT seq, id, ts, tp FROM watermarked WHERE watermark IS NULL OR ts >= watermark
)"""
    + _RISE_ALERTS.format(src="used")
)

SENSOR_OUTAGES = f"""WITH {_TYPED}, followed AS (
  SELECT id, ts AS last_ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS resumed_ts
  FROM (SELECT DISTINCT id, ts FROM readings)
), measured AS (
  SELECT *, coalesce(resumed_ts, (SELECT max(ts) FROM readings))::HUGEINT - last_ts AS silent_s FROM followed
)
SELECT id, last_ts, resumed_ts, TRY_CAST(silent_s AS BIGINT) AS silent_s FROM measured WHERE measured.silent_s > 10"""

READINGS_BESIDE_REFERENCE = f"""WITH {_TYPED}, reference AS (
  SELECT ts AS ref_ts, arg_max(tp, seq) AS ref_tp FROM readings WHERE id = 'sensor_1' GROUP BY 1
)
SELECT seq, id, ts, tp, ref_ts, ref_tp, tp - ref_tp AS diff
FROM (SELECT * FROM readings WHERE id <> 'sensor_1') r ASOF LEFT JOIN reference ON r.ts >= reference.ref_ts"""
