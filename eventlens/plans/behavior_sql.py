"""Reference SQL (DuckDB dialect) for the behaviour-topic jobs.

Each constant states one result of :mod:`eventlens.plans.behavior` (or of the
streaming hot-items job) directly over the raw table ``behavior_log`` with plain
unsplit window functions, for the tests to compare against.

DuckDB cannot decode invalid UTF-8 with replacement characters, so values that
are not valid UTF-8 have each byte from 0x80 up replaced by ``?`` before
splitting. Like U+FFFD, ``?`` is neither a digit nor a comma, so field counts,
numbers and the ``pv`` test come out the same; the results below therefore
never return that text.
"""

_PARSED = r"""
decoded AS (
  SELECT "partition", "offset", "timestamp",
         coalesce(try(decode(value)),
                  decode(from_hex(replace(regexp_replace(regexp_replace(hex(value), '(..)', '\1 ', 'g'),
                                                         '[89A-F][0-9A-F] ', '3F ', 'g'), ' ', '')))) AS v
  FROM behavior_log WHERE value IS NOT NULL
), split AS (
  SELECT *, CASE WHEN v <> '' AND regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
  FROM decoded
), trimmed AS (
  SELECT "partition", "offset", "timestamp", len(f) AS n, f[4] AS behavior,
         trim(f[1], chr(32) || chr(9) || chr(13)) AS u, trim(f[2], chr(32) || chr(9) || chr(13)) AS i,
         trim(f[3], chr(32) || chr(9) || chr(13)) AS c, trim(f[5], chr(32) || chr(9) || chr(13)) AS t
  FROM split
), typed AS (
  SELECT "partition", "offset", "timestamp", n, behavior,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(i, '[+-]?[0-9]+') THEN TRY_CAST(i AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS INTEGER) END AS category_id,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts
  FROM trimmed
), parsed AS (
  SELECT * FROM typed
  WHERE n = 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
), views AS (
  SELECT * FROM parsed WHERE behavior = 'pv'
)
"""

# Index of the 5-minute pane holding ts (floor division).
_PANE = "((ts - ((ts % 300) + 300) % 300) // 300)"

# Report of one window from rows (window_end, item_id, cnt, rnk).
_REPORT = """SELECT window_end,
       '[窗口结束时间：' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || ']'
       || string_agg(chr(10) || '==>id:' || item_id || chr(9) || 'count:' || cnt, '' ORDER BY rnk) AS report
FROM {src} GROUP BY window_end"""

ITEM_WINDOW_COUNTS = f"""WITH {_PARSED}
SELECT item_id, ({_PANE} + w) * 300000 AS window_end, count(*) AS cnt
FROM views, range(1, 13) r(w) GROUP BY 1, 2"""

ITEM_WINDOW_TOP3 = f"""WITH {_PARSED}, counts AS (
  SELECT item_id, ({_PANE} + w) * 300000 AS window_end, count(*) AS cnt
  FROM views, range(1, 13) r(w) GROUP BY 1, 2
)
SELECT window_end, item_id, cnt, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3"""

ITEM_WINDOW_REPORTS = f"""WITH {_PARSED}, counts AS (
  SELECT item_id, ({_PANE} + w) * 300000 AS window_end, count(*) AS cnt
  FROM views, range(1, 13) r(w) GROUP BY 1, 2
), ranked AS (
  SELECT window_end, item_id, cnt, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk
  FROM counts QUALIFY rnk <= 3
)
{_REPORT.format(src='ranked')}"""

CATEGORY_ITEM_TOP3 = f"""WITH {_PARSED}, counts AS (
  SELECT category_id, item_id, ({_PANE} + w) * 300000 AS window_end, count(*) AS cnt
  FROM views, range(1, 13) r(w) GROUP BY 1, 2, 3
)
SELECT window_end, category_id, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3"""

CATEGORY_TOP3 = f"""WITH {_PARSED}, counts AS (
  SELECT category_id, ({_PANE} + w) * 300000 AS window_end, count(*) AS cnt
  FROM views, range(1, 13) r(w) GROUP BY 1, 2
)
SELECT window_end, category_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS INTEGER) AS rnk
FROM counts QUALIFY rnk <= 3"""

# Records in arrival order with the largest ts of the parsed records before each.
_WATERMARKED = """, watermarked AS (
  SELECT *, max(ts) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM parsed
), accepted AS (
  SELECT item_id, ({pane} + w) * 300000 AS window_end, count(*) AS cnt
  FROM watermarked, range(1, 13) r(w)
  WHERE behavior = 'pv' AND (watermark IS NULL OR ({pane} + w) * 300 > watermark)
  GROUP BY 1, 2
)""".format(pane=_PANE)

STREAMED_ITEM_REPORTS = f"""WITH {_PARSED}{_WATERMARKED}, closed AS (
  SELECT * FROM accepted WHERE window_end < (SELECT max(ts) FROM parsed) * 1000
), ranked AS (
  SELECT window_end, item_id, cnt, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk
  FROM closed QUALIFY rnk <= 3
)
{_REPORT.format(src='ranked')}"""

# The same without records dated more than a minute after they were sent.
REPORTS_DESPITE_WRONG_CLOCKS = STREAMED_ITEM_REPORTS.replace(
    "ts IS NOT NULL\n)", 'ts IS NOT NULL AND ts <= floor(epoch("timestamp")) + 60\n)')

LATE_VIEWS = f"""WITH {_PARSED}{_WATERMARKED}, marked AS (
  SELECT "partition", "offset", item_id, ts, watermark,
         CAST(CASE WHEN watermark IS NULL THEN 0
                   ELSE least(greatest((watermark - ((watermark % 300) + 300) % 300) // 300 - {_PANE}, 0), 12) END
              AS INTEGER) AS late_windows
  FROM watermarked WHERE behavior = 'pv'
)
SELECT * FROM marked WHERE late_windows >= 1"""

# Row counts of the three labelled outputs of the hot-items job.
LABELLED_OUTPUT_ROWS = f"""WITH {_PARSED}{_WATERMARKED}, closed AS (
  SELECT * FROM accepted WHERE window_end < (SELECT max(ts) FROM parsed) * 1000
)
SELECT 'data' AS label, (SELECT count(*) FROM parsed) AS rows
UNION ALL SELECT 'agg', (SELECT count(*) FROM accepted WHERE window_end <= (SELECT max(ts) FROM parsed) * 1000)
UNION ALL SELECT 'result', (SELECT count(DISTINCT window_end) FROM closed)"""

HOURLY_TRAFFIC = f"""WITH {_PARSED}
SELECT ts - (ts % 3600 + 3600) % 3600 AS hour_start, count(*) FILTER (behavior = 'pv') AS page_views,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM parsed GROUP BY 1"""

PURCHASE_ATTRIBUTION = f"""WITH {_PARSED}
SELECT b."partition", b."offset", b.user_id, b.item_id, b.ts, count(v.ts) AS views, max(v.ts) AS last_view_ts
FROM parsed b LEFT JOIN views v ON v.user_id = b.user_id AND v.item_id = b.item_id AND v.ts <= b.ts
WHERE b.behavior = 'buy' GROUP BY ALL"""

USER_SESSIONS = f"""WITH {_PARSED}, marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS starts
  FROM parsed
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events, count(*) FILTER (behavior = 'pv') AS views,
       count(*) FILTER (behavior = 'buy') AS purchases, count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, session"""

# Each partition has its own watermark; the slowest one decides what is reported.
REPORTS_BY_PARTITION = f"""WITH {_PARSED}, watermarked AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM parsed
), counts AS (
  SELECT item_id, ({_PANE} + w) * 300000 AS window_end, count(*) AS cnt
  FROM watermarked, range(1, 13) r(w)
  WHERE behavior = 'pv' AND (watermark IS NULL OR ({_PANE} + w) * 300 > watermark)
  GROUP BY 1, 2
), ranked AS (
  SELECT window_end, item_id, cnt, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rnk
  FROM counts
  WHERE window_end < (SELECT min(m) FROM (SELECT max(ts) AS m FROM parsed GROUP BY "partition")) * 1000
  QUALIFY rnk <= 3
)
{_REPORT.format(src='ranked')}"""

REPORT_CORRECTIONS = f"""WITH {_PARSED}
SELECT window_end, p.report AS published_report, f.report AS corrected_report
FROM ({ITEM_WINDOW_REPORTS}) f LEFT JOIN ({STREAMED_ITEM_REPORTS}) p USING (window_end)
WHERE window_end < (SELECT max(ts) FROM parsed) * 1000 AND f.report IS DISTINCT FROM p.report"""

CONVERSION_FUNNEL = f"""WITH {_PARSED}, viewed AS (
  SELECT user_id, min(ts) AS reached FROM parsed WHERE behavior = 'pv' GROUP BY 1
), carted AS (
  SELECT p.user_id, min(p.ts) AS reached FROM parsed p JOIN viewed USING (user_id) WHERE behavior = 'cart' AND p.ts >= reached GROUP BY 1
), bought AS (
  SELECT p.user_id, min(p.ts) AS reached FROM parsed p JOIN carted USING (user_id) WHERE behavior = 'buy' AND p.ts >= reached GROUP BY 1
)
SELECT user_id, CAST(1 + (c.reached IS NOT NULL)::INT + (b.reached IS NOT NULL)::INT AS INTEGER) AS steps, coalesce(b.reached, c.reached, v.reached) AS reached_ts
FROM viewed v LEFT JOIN carted c USING (user_id) LEFT JOIN bought b USING (user_id)"""

# Exact numbers, from which the approximate ones may differ a little.
UNIQUE_VISITORS = f"""WITH {_PARSED}
SELECT ({_PANE} + w) * 300000 AS window_end, count(DISTINCT user_id) AS visitors FROM views, range(1, 13) r(w) GROUP BY 1"""

# Records that aren't late, with half an hour of delay.
_IN_TIME = f"""{_WATERMARKED}, in_time AS (
  SELECT * FROM watermarked WHERE watermark IS NULL OR ts >= watermark - 1800
), final AS (
  SELECT max(ts) - 1800 AS mark FROM parsed
)"""

PURCHASES_WITH_RECENT_VIEWS = f"""WITH {_PARSED}{_IN_TIME}
SELECT b."partition", b."offset", b.user_id, b.item_id, b.ts, count(v.ts) AS views, max(v.ts) AS last_view_ts
FROM in_time b LEFT JOIN in_time v
  ON v.behavior = 'pv' AND v.user_id = b.user_id AND v.item_id = b.item_id AND v.ts <= b.ts AND v.ts >= b.ts - 86400
WHERE b.behavior = 'buy' AND b.ts < (SELECT mark FROM final) GROUP BY ALL"""

ABANDONED_CARTS = f"""WITH {_PARSED}{_IN_TIME}
SELECT DISTINCT user_id, item_id, ts AS cart_ts FROM in_time c
WHERE behavior = 'cart' AND ts + 86400 < (SELECT mark FROM final) AND NOT EXISTS (
  SELECT 1 FROM in_time b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
  AND b.ts >= c.ts AND b.ts <= c.ts + 86400)"""

VISITOR_RETENTION = f"""WITH {_PARSED}, days AS (
  SELECT DISTINCT user_id, (ts - (ts % 86400 + 86400) % 86400) // 86400 AS day FROM parsed
), firsts AS (
  SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM days
)
SELECT first_day, day - first_day AS days_later, count(*) AS users,
       count(*) / (SELECT count(DISTINCT user_id) FROM firsts g WHERE g.first_day = f.first_day) AS share
FROM firsts f GROUP BY first_day, days_later"""
