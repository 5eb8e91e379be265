"""Independent SQL for the ledger, partial-session and changelog jobs, for DuckDB."""

# A zoneless local date-time: yyyy-MM-ddTHH:mm, optional :ss, optional 1 to 9 digits.
_DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


def _nanos(col: str) -> str:
    """DuckDB expression: epoch ns of a valid local date-time text, else null."""
    return f"""(CASE WHEN regexp_full_match({col}, '{_DATE_FORM}')
         AND try_strptime(substr({col}, 1, 16), '%Y-%m-%dT%H:%M') IS NOT NULL
         AND (length({col}) = 16 OR CAST(substr({col}, 18, 2) AS INTEGER) <= 59)
    THEN (epoch(CAST(try_strptime(substr({col}, 1, 16), '%Y-%m-%dT%H:%M') AS TIMESTAMP)) :: BIGINT
          + CASE WHEN length({col}) >= 19 THEN CAST(substr({col}, 18, 2) AS BIGINT) ELSE 0 END)
         * 1000000000
         + CASE WHEN length({col}) > 20 THEN CAST(rpad(substr({col}, 21), 9, '0') AS BIGINT) ELSE 0 END
    END)"""


def _print(ns: str) -> str:
    """DuckDB expression: canonical text of epoch ns."""
    return f"""(strftime(make_timestamp(({ns} // 1000000000) * 1000000), '%Y-%m-%dT%H:%M')
      || CASE WHEN {ns} % 1000000000 = 0 AND ({ns} // 1000000000) % 60 = 0 THEN ''
              WHEN {ns} % 1000000000 = 0 THEN strftime(make_timestamp(({ns} // 1000000000) * 1000000), ':%S')
              WHEN {ns} % 1000000 = 0 THEN strftime(make_timestamp(({ns} // 1000000000) * 1000000), ':%S')
                   || '.' || lpad(CAST(({ns} % 1000000000) // 1000000 AS VARCHAR), 3, '0')
              WHEN {ns} % 1000 = 0 THEN strftime(make_timestamp(({ns} // 1000000000) * 1000000), ':%S')
                   || '.' || lpad(CAST(({ns} % 1000000000) // 1000 AS VARCHAR), 6, '0')
              ELSE strftime(make_timestamp(({ns} // 1000000000) * 1000000), ':%S')
                   || '.' || lpad(CAST({ns} % 1000000000 AS VARCHAR), 9, '0') END)"""


# Ledger rows that cannot be used, with the first failed check.
LEDGER_VALIDATION_SQL = f"""
SELECT tx_id, date, CASE
    WHEN session IS NULL OR userId IS NULL OR gameId IS NULL THEN 'missing_key'
    WHEN date IS NULL THEN 'missing_date'
    WHEN {_nanos('date')} IS NULL THEN 'bad_date'
    WHEN balanceBefore IS NULL OR balanceAfter IS NULL
         OR NOT isfinite(balanceBefore) OR NOT isfinite(balanceAfter) THEN 'missing_balance' END AS reason
FROM ledger_transactions WHERE reason IS NOT NULL
"""

# Valid ledger dates as instants and canonical text.
LEDGER_DATE_NORMALIZATION_SQL = f"""
WITH d AS (SELECT tx_id, date, {_nanos('date')} AS event_ns FROM ledger_transactions)
SELECT tx_id, date, event_ns, make_timestamp(event_ns // 1000) AS event_time,
       {_print('event_ns')} AS date_iso
FROM d WHERE event_ns IS NOT NULL
"""

# Full sessions of usable ledger rows, found with lag and a running sum.
GAME_SESSIONS_FULL_SQL = f"""
WITH rows AS (
  SELECT session AS sid, CAST(userId AS VARCHAR) AS userId, CAST(gameId AS VARCHAR) AS gameId,
         {_nanos('date')} AS t,
         CAST(balanceAfter AS DECIMAL(38, 18)) - CAST(balanceBefore AS DECIMAL(38, 18)) AS delta
  FROM ledger_transactions
  WHERE session IS NOT NULL AND userId IS NOT NULL AND gameId IS NOT NULL
    AND isfinite(balanceBefore) AND isfinite(balanceAfter)
), ok AS (SELECT * FROM rows WHERE t IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= 70000000000000 THEN 0 ELSE 1 END AS is_new
  FROM ok WINDOW w AS (PARTITION BY sid, userId, gameId ORDER BY t)
), numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY sid, userId, gameId ORDER BY t ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
), s AS (
  SELECT sid, userId, gameId, min(t) AS a, max(t) AS b,
         sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) AS win,
         sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) AS wager,
         count(*) FILTER (WHERE delta > 0) AS wins, count(*) FILTER (WHERE delta < 0) AS wagers
  FROM numbered GROUP BY sid, userId, gameId, n
)
SELECT sid, userId, gameId, sid || '-' || userId || '-' || gameId AS session_id,
       {_print('a')} AS started, {_print('b')} AS ended, (b - a) / 1e9 AS total_duration_in_seconds,
       CAST(win AS DOUBLE) AS total_winning_amount, CAST(wager AS DOUBLE) AS total_wagering_amount,
       wins AS total_wins, wagers AS total_wagers
FROM s
"""

_PIECES = f"""
  SELECT * FROM (
    SELECT *, {_nanos('started')} AS a, {_nanos('ended')} AS b FROM partial_sessions
    WHERE sid IS NOT NULL AND userId IS NOT NULL AND gameId IS NOT NULL
  ) WHERE a IS NOT NULL AND b IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY partial_id) = 1
"""

_GROUPS = f"""
WITH p AS ({_PIECES}),
marked AS (
  SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY sid, userId, gameId ORDER BY a, partial_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 70000000000000
                 THEN 0 ELSE 1 END AS is_new
  FROM p
), g AS (
  SELECT *, sum(is_new) OVER (PARTITION BY sid, userId, gameId ORDER BY a, partial_id
                              ROWS UNBOUNDED PRECEDING) AS n
  FROM marked
)
"""

# Pieces merged into compact sessions.
MERGE_PARTIAL_SESSIONS_SQL = _GROUPS + """
SELECT sid, userId, gameId, make_timestamp(min(a) // 1000) AS window_start,
       make_timestamp(max(b) // 1000) AS window_end, sid || '-' || userId || '-' || gameId AS session_id,
       CAST(sum(CAST(coalesce(total_winning_amount, 0) AS DECIMAL(38, 18))) AS DOUBLE) AS total_win_amount,
       sum(total_wins) AS total_wins
FROM g GROUP BY sid, userId, gameId, n
"""

# Pieces merged into full sessions, duration the largest reported.
MERGE_FULL_SESSIONS_SQL = _GROUPS + f""", s AS (
  SELECT sid, userId, gameId, min(a) AS a, max(b) AS b, max(total_duration_in_seconds) AS d,
         sum(CAST(coalesce(total_winning_amount, 0) AS DECIMAL(38, 18))) AS win,
         sum(CAST(total_wagering_amount AS DECIMAL(38, 18))) AS wager,
         sum(total_wins) AS wins, sum(total_wagers) AS wagers
  FROM g GROUP BY sid, userId, gameId, n
)
SELECT sid, userId, gameId, sid || '-' || userId || '-' || gameId AS session_id,
       {_print('a')} AS started, {_print('b')} AS ended, d AS total_duration_in_seconds,
       CAST(win AS DOUBLE) AS total_winning_amount, CAST(wager AS DOUBLE) AS total_wagering_amount,
       wins AS total_wins, wagers AS total_wagers
FROM s
"""

# The stored table after folding every batch: the same groups, duration the span.
INCREMENTAL_SESSION_UPSERT_SQL = MERGE_FULL_SESSIONS_SQL.replace(
    "d AS total_duration_in_seconds", "(b - a) / 1e9 AS total_duration_in_seconds"
)

# Latest change per identity, deletes left out.
CURRENT_SESSIONS_SQL = """
SELECT sid, userId, gameId, window_start, window_end, session_id, total_win_amount, total_wins, seq
FROM (SELECT * FROM session_updates
      QUALIFY row_number() OVER (PARTITION BY sid, userId, gameId, window_start ORDER BY seq DESC) = 1)
WHERE op <> 'delete'
"""

# Money wagered, won and kept per game and day.
GAME_REVENUE_DAILY_SQL = f"""
WITH changes AS (
    SELECT gameId, userId, CAST(substr(date, 1, 10) AS DATE) AS day,
           CAST(balanceAfter AS DECIMAL(28, 4)) - CAST(balanceBefore AS DECIMAL(28, 4)) AS d
    FROM ledger_transactions
    WHERE session IS NOT NULL AND userId IS NOT NULL AND gameId IS NOT NULL AND {_nanos('date')} IS NOT NULL
      AND isfinite(balanceBefore) AND isfinite(balanceAfter)
)
SELECT CAST(gameId AS VARCHAR) AS gameId, day, count(DISTINCT userId) AS players,
       CAST(coalesce(sum(-d) FILTER (WHERE d < 0), 0) AS DOUBLE) AS total_wagering_amount,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS DOUBLE) AS total_winning_amount,
       count(*) FILTER (WHERE d < 0) AS total_wagers, count(*) FILTER (WHERE d > 0) AS total_wins,
       CAST(sum(-d) AS DOUBLE) AS revenue,
       CASE WHEN total_wagering_amount > 0 THEN total_winning_amount / total_wagering_amount END AS payout_ratio
FROM changes GROUP BY ALL
"""

# Versions of every session, each ended by the next change of the same identity.
SESSION_VERSION_HISTORY_SQL = """
SELECT sid, userId, gameId, window_start, window_end, session_id, total_win_amount, total_wins,
       seq AS valid_from,
       (SELECT min(n.seq) FROM session_updates n
        WHERE n.sid = u.sid AND n.userId = u.userId AND n.gameId = u.gameId
          AND n.window_start = u.window_start AND n.seq > u.seq) AS valid_to
FROM (SELECT DISTINCT * FROM session_updates) u WHERE op <> 'delete'
"""
