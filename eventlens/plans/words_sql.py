"""Reference SQL (DuckDB dialect) for the word jobs, stated directly over the
raw table ``word_lines`` with plain unsplit window functions."""

# Tokens: split at each of space, tab, line feed, vertical tab, form feed and
# carriage return, trailing empty tokens dropped.
_TOKENS = r"""
stripped AS (
  SELECT seq, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM word_lines
), arrays AS (
  SELECT seq, CASE WHEN line <> '' AND s = '' THEN []::VARCHAR[]
                   ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END AS toks
  FROM stripped
), tokens AS (
  SELECT seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word, CAST(1 AS BIGINT) AS cnt
  FROM arrays
)
"""

TOKENS = f"WITH {_TOKENS} SELECT seq, pos, word, cnt FROM tokens"

WORD_TOTALS = f"WITH {_TOKENS} SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

WORD_RUNNING_TOTALS = f"""WITH {_TOKENS}
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS cnt
FROM tokens"""

FREQUENT_WORDS = f"""WITH {_TOKENS}, totals AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT word, cnt, CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rnk
FROM totals QUALIFY rnk <= 10"""

LINES = "SELECT seq, line AS value FROM word_lines"
