"""Independent SQL for the compact-model jobs, for DuckDB over the tables as views.

Sessions here are found with ``lag`` and a running sum over each key's events,
independently of the slice-based operator, so the two check each other.
"""

# Compact sessions written with lag and a running sum instead of slices, used to
# check game_sessions. Runs on DuckDB over the tables registered as views.
GAME_SESSIONS_SQL = """
WITH tx AS (
  SELECT TransactionKey.session_id AS sid, TransactionKey.userId AS userId,
         TransactionKey.gameId AS gameId, amount, epoch_us(ts) // 1000 AS t
  FROM game_transactions
  WHERE TransactionKey.session_id IS NOT NULL AND TransactionKey.userId IS NOT NULL
    AND TransactionKey.gameId IS NOT NULL AND ts IS NOT NULL
    AND isfinite(amount) AND amount > 0
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= 70000000 THEN 0 ELSE 1 END AS is_new
  FROM tx WINDOW w AS (PARTITION BY sid, userId, gameId ORDER BY t)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY sid, userId, gameId ORDER BY t
                              ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
)
SELECT sid, userId, gameId, make_timestamp(min(t) * 1000) AS window_start,
       make_timestamp(max(t) * 1000) AS window_end,
       sid || '-' || userId || '-' || gameId AS session_id,
       CAST(sum(CAST(amount AS DECIMAL(38, 18))) AS DOUBLE) AS total_win_amount,
       count(*) AS total_wins
FROM numbered GROUP BY sid, userId, gameId, n
"""

_WINS = """
SELECT tx_id, TransactionKey.session_id AS sid, TransactionKey.userId AS userId,
       TransactionKey.gameId AS gameId, amount, ts, arrived_at, epoch_us(ts) // 1000 AS t
FROM game_transactions
WHERE TransactionKey.session_id IS NOT NULL AND TransactionKey.userId IS NOT NULL
  AND TransactionKey.gameId IS NOT NULL AND ts IS NOT NULL AND isfinite(amount) AND amount > 0
"""


def _sessions_of(rows_sql: str, gap_ms: int = 70_000_000, distinct_tx: bool = False) -> str:
    """Compact sessions of a query giving sid, userId, gameId, amount, t (and tx_id)."""
    extra = ", count(DISTINCT tx_id) AS distinct_tx" if distinct_tx else ""
    return f"""
    WITH tx AS ({rows_sql}),
    marked AS (
      SELECT *, CASE WHEN t - lag(t) OVER w <= {gap_ms} THEN 0 ELSE 1 END AS is_new
      FROM tx WINDOW w AS (PARTITION BY sid, userId, gameId ORDER BY t)
    ), numbered AS (
      SELECT *, sum(is_new) OVER (PARTITION BY sid, userId, gameId ORDER BY t
                                  ROWS UNBOUNDED PRECEDING) AS n
      FROM marked
    )
    SELECT sid, userId, gameId, make_timestamp(min(t) * 1000) AS window_start,
           make_timestamp(max(t) * 1000) AS window_end,
           sid || '-' || userId || '-' || gameId AS session_id,
           CAST(sum(CAST(amount AS DECIMAL(38, 18))) AS DOUBLE) AS total_win_amount,
           count(*) AS total_wins{extra}
    FROM numbered GROUP BY sid, userId, gameId, n
    """


# Sessions over finite amounts of any sign: magnitudes summed, wins minus the rest.
SESSION_SIGNED_TOTALS_SQL = """
WITH tx AS (
  SELECT TransactionKey.session_id AS sid, TransactionKey.userId AS userId,
         TransactionKey.gameId AS gameId, amount, epoch_us(ts) // 1000 AS t
  FROM game_transactions
  WHERE TransactionKey.session_id IS NOT NULL AND TransactionKey.userId IS NOT NULL
    AND TransactionKey.gameId IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= 70000000 THEN 0 ELSE 1 END AS is_new
  FROM tx WINDOW w AS (PARTITION BY sid, userId, gameId ORDER BY t)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY sid, userId, gameId ORDER BY t
                              ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
)
SELECT sid, userId, gameId, make_timestamp(min(t) * 1000) AS window_start,
       make_timestamp(max(t) * 1000) AS window_end,
       sid || '-' || userId || '-' || gameId AS session_id,
       CAST(sum(abs(CAST(amount AS DECIMAL(38, 18)))) AS DOUBLE) AS total_amount,
       sum(CASE WHEN amount > 0 THEN 1 ELSE -1 END) AS net_wins
FROM numbered GROUP BY sid, userId, gameId, n
"""

# Compact sessions after keeping the first-arrived delivery of each tx_id.
DEDUPLICATED_GAME_SESSIONS_SQL = """
WITH first AS (
  SELECT * FROM game_transactions
  QUALIFY row_number() OVER (
    PARTITION BY tx_id ORDER BY arrived_at, ts IS NULL, amount IS NULL,
      TransactionKey.session_id IS NULL OR TransactionKey.userId IS NULL OR TransactionKey.gameId IS NULL,
      ts, amount, TransactionKey.session_id, TransactionKey.userId, TransactionKey.gameId) = 1
), s AS (""" + _sessions_of(_WINS.replace("FROM game_transactions", "FROM first"), distinct_tx=True) + """)
SELECT sid, userId, gameId, window_start, window_end, session_id, total_win_amount,
       distinct_tx AS total_wins
FROM s
"""

# Transactions failing a check, with the first failed check.
TRANSACTION_VALIDATION_SQL = """
SELECT tx_id, arrived_at, TransactionKey.session_id AS sid, TransactionKey.userId AS userId,
       TransactionKey.gameId AS gameId,
       CASE WHEN TransactionKey.session_id IS NULL OR TransactionKey.userId IS NULL
                 OR TransactionKey.gameId IS NULL THEN 'missing_key'
            WHEN ts IS NULL THEN 'missing_time'
            WHEN amount IS NULL THEN 'missing_amount'
            WHEN NOT isfinite(amount) THEN 'non_finite_amount' END AS reason
FROM game_transactions
WHERE reason IS NOT NULL
"""

_GAME_SESSIONS = "(" + _sessions_of(_WINS) + ")"

# Printed session ids shared by several keys.
SESSION_IDENTITY_COLLISIONS_SQL = f"""
SELECT session_id, count(DISTINCT (sid, userId, gameId)) AS keys, count(*) AS sessions
FROM {_GAME_SESSIONS} GROUP BY session_id HAVING count(DISTINCT (sid, userId, gameId)) >= 2
"""

# Ten keys with the most rows and their share of all rows.
HOT_TRANSACTION_KEYS_SQL = """
WITH k AS (
  SELECT TransactionKey.session_id AS sid, TransactionKey.userId AS userId,
         TransactionKey.gameId AS gameId, count(*) AS rows
  FROM game_transactions
  WHERE TransactionKey.session_id IS NOT NULL AND TransactionKey.userId IS NOT NULL
    AND TransactionKey.gameId IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, sid, userId, gameId) AS INTEGER) AS rank,
       sid, userId, gameId, rows,
       rows / (SELECT count(*) FROM game_transactions) AS share
FROM k ORDER BY rows DESC, sid, userId, gameId LIMIT 10
"""

# Per game and UTC start day.
GAME_DAILY_SESSION_SUMMARY_SQL = f"""
SELECT gameId, CAST(window_start AS DATE) AS day, count(*) AS sessions,
       count(DISTINCT userId) AS players,
       CAST(sum(CAST(total_win_amount AS DECIMAL(38, 18))) AS DOUBLE) AS total_win_amount,
       sum(total_wins) AS total_wins
FROM {_GAME_SESSIONS} GROUP BY ALL
"""

# Per player.
PLAYER_SESSION_SUMMARY_SQL = f"""
SELECT userId, count(*) AS sessions, count(DISTINCT gameId) AS games,
       CAST(sum(CAST(total_win_amount AS DECIMAL(38, 18))) AS DOUBLE) AS total_win_amount,
       sum(total_wins) AS total_wins, min(window_start) AS first_start,
       max(window_end) AS last_end,
       max(epoch_ms(window_end) - epoch_ms(window_start)) AS longest_session_ms
FROM {_GAME_SESSIONS} GROUP BY userId
"""

# Players by week of first session, and those active again in later weeks.
PLAYER_RETENTION_COHORTS_SQL = f"""
WITH active AS (
    SELECT DISTINCT userId, CAST(date_trunc('week', window_start AT TIME ZONE 'UTC') AS DATE) AS week FROM {_GAME_SESSIONS}
), first AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId),
sizes AS (SELECT cohort_week, count(*) AS cohort_players FROM first GROUP BY cohort_week)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_after, cohort_players,
       count(*) AS active_players, active_players / cohort_players AS retention
FROM active JOIN first USING (userId) JOIN sizes USING (cohort_week) GROUP BY cohort_week, weeks_after, cohort_players
"""

# Session counts per gap, each gap sessionized on its own.
SESSION_GAP_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT CAST({g} AS BIGINT) AS gap_ms, count(*) AS sessions,
       count(*) FILTER (WHERE total_wins = 1) AS single_event_sessions,
       sum(total_wins) AS events
    FROM ({_sessions_of(_WINS, g)})"""
    for g in (60_000, 600_000, 3_600_000, 70_000_000, 700_000_000)
)

# Wins that arrived more than the retention after their event time.
LATE_TRANSACTIONS_SQL = """
SELECT tx_id, TransactionKey.session_id AS sid, TransactionKey.userId AS userId,
       TransactionKey.gameId AS gameId, amount, ts, arrived_at,
       (epoch_us(arrived_at) - epoch_us(ts)) // 1000 AS lateness_ms
FROM game_transactions
WHERE TransactionKey.session_id IS NOT NULL AND TransactionKey.userId IS NOT NULL
  AND TransactionKey.gameId IS NOT NULL AND ts IS NOT NULL AND isfinite(amount) AND amount > 0
  AND epoch_us(arrived_at) - epoch_us(ts) > 700000000000
"""

# Sessions a retention-limited stream ends with: wins arriving more than the
# retention after their event time never take part.
GAME_SESSIONS_STREAM_SQL = _sessions_of(_WINS + "  AND epoch_us(arrived_at) - epoch_us(ts) <= 700000000000\n")

# Sessions on one side only: batch (every counted row) against the retention-
# limited stream, matching on all columns with amounts within 1e-9 relative.
_SAME = """x.sid = y.sid AND x.userId = y.userId AND x.gameId = y.gameId
      AND x.window_start = y.window_start AND x.window_end = y.window_end
      AND x.session_id = y.session_id AND x.total_wins = y.total_wins
      AND abs(x.total_win_amount - y.total_win_amount)
          <= 1e-9 * greatest(abs(x.total_win_amount), abs(y.total_win_amount))"""

STREAM_BATCH_RECONCILIATION_SQL = f"""
WITH b AS ({GAME_SESSIONS_SQL}), s AS ({GAME_SESSIONS_STREAM_SQL})
SELECT 'batch_only' AS side, x.sid, x.userId, x.gameId, x.window_start, x.window_end, x.session_id,
       x.total_win_amount, x.total_wins
FROM b x WHERE NOT EXISTS (SELECT 1 FROM s y WHERE {_SAME})
UNION ALL
SELECT 'stream_only' AS side, x.sid, x.userId, x.gameId, x.window_start, x.window_end, x.session_id,
       x.total_win_amount, x.total_wins
FROM s x WHERE NOT EXISTS (SELECT 1 FROM b y WHERE {_SAME})
"""

# Runs of wins and of other events per session, numbered event by event.
SESSION_WIN_STREAKS_SQL = """
WITH tx AS (
  SELECT tx_id, TransactionKey.session_id AS sid, TransactionKey.userId AS userId,
         TransactionKey.gameId AS gameId, amount, ts, epoch_us(ts) // 1000 AS t, amount > 0 AS won
  FROM game_transactions
  WHERE TransactionKey.session_id IS NOT NULL AND TransactionKey.userId IS NOT NULL
    AND TransactionKey.gameId IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY sid, userId, gameId ORDER BY ts, tx_id, amount) AS place FROM tx
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= 70000000 THEN 0 ELSE 1 END AS is_new
  FROM ordered WINDOW w AS (PARTITION BY sid, userId, gameId ORDER BY place)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY sid, userId, gameId ORDER BY place ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
), placed AS (
  SELECT *, place - row_number() OVER (PARTITION BY sid, userId, gameId, n, won ORDER BY place) AS run
  FROM numbered
), runs AS (
  SELECT sid, userId, gameId, n, won, count(*) AS length, min(t) AS first_t, max(t) AS last_t
  FROM placed GROUP BY sid, userId, gameId, n, won, run
)
SELECT sid, userId, gameId, make_timestamp(min(first_t) * 1000) AS window_start,
       make_timestamp(max(last_t) * 1000) AS window_end, sid || '-' || userId || '-' || gameId AS session_id,
       coalesce(max(length) FILTER (WHERE won), 0) AS longest_win_streak,
       coalesce(max(length) FILTER (WHERE NOT won), 0) AS longest_winless_streak
FROM runs GROUP BY sid, userId, gameId, n
"""

# Players in play at every moment at which someone starts, or a day does.
PEAK_CONCURRENT_PLAYERS_SQL = f"""
WITH parts AS (
  SELECT userId, CAST(d AS DATE) AS day, greatest(window_start, d) AS s, window_end AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', window_start), window_end, INTERVAL 1 DAY)) AS d
        FROM ({GAME_SESSIONS_SQL}))
), levels AS (
  SELECT a.day, a.s, count(DISTINCT b.userId) AS n
  FROM (SELECT DISTINCT day, s FROM parts) a JOIN parts b ON a.day = b.day AND b.s <= a.s AND a.s <= b.e
  GROUP BY a.day, a.s
), peaks AS (
  SELECT day, s, n FROM levels QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, s) = 1
)
SELECT day, (SELECT count(DISTINCT userId) FROM parts p WHERE p.day = peaks.day) AS players,
       n AS peak_players, s AS peak_time
FROM peaks
"""
