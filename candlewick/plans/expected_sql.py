"""DuckDB SQL stating what each named query returns, used to check the Spark results.

The SQL runs over the tables registered as views under their own names
(``bar_feed``, ``request_log``, ``stock_store``).  Two details make the
doubles agree exactly with Spark's:

* Spark's trailing-frame ``avg`` adds the frame's non-null values from the
  oldest row to the newest, starting from 0.0, then divides by their count;
  ``spark_mean`` does the same with ``list_reduce`` over the frame's list.
* Spark's ``round`` on a double is half-up on the value's shortest decimal
  form; ``spark_round`` rounds the shortest decimal text of the value.
"""

from __future__ import annotations

_SPACE = r"[ \t\n\r\f\v]"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_decimal(col: str) -> str:
    text = f"regexp_replace({col}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') AND isfinite({value}) "
            f"THEN {value} END")


def spark_round(expr: str, digits: int) -> str:
    return (f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 18)), {digits}) "
            f"AS DOUBLE)")


def spark_mean(values: str) -> str:
    kept = f"list_filter({values}, lambda v: v IS NOT NULL)"
    return (f"CASE WHEN len({kept}) > 0 THEN "
            f"list_reduce({kept}, lambda a, b: a + b, 0.0::DOUBLE) / len({kept}) END")


_VALID = ("(ticker IS NOT NULL AND length(ticker) > 0 "
          "AND regexp_full_match(coalesce(date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
          "AND TRY_CAST(date AS DATE) IS NOT NULL)")

# Every feed line with validity, reason and parsed values.
TYPED_LINES_SQL = f"""
SELECT ticker, date AS date_text,
       CASE WHEN {_VALID} THEN TRY_CAST(date AS DATE) END AS date,
       {_parse_decimal('open')} AS open, {_parse_decimal('high')} AS high,
       {_parse_decimal('low')} AS low, {_parse_decimal('close')} AS close,
       {_parse_decimal('volume')} AS volume,
       source_file, CAST(_c0 AS BIGINT) AS line, ingested_at,
       {_VALID} AS valid,
       CASE WHEN ticker IS NULL OR length(ticker) = 0 THEN 'missing_ticker'
            WHEN NOT {_VALID} THEN 'bad_date' END AS reason
FROM bar_feed
"""

# One bar per ticker and day: the latest loaded valid line.
CLEAN_BARS_SQL = f"""
SELECT ticker, date, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY ingested_at DESC, source_file DESC, line DESC) AS rn
  FROM ({TYPED_LINES_SQL}) WHERE valid)
WHERE rn = 1
"""

_W = "PARTITION BY ticker ORDER BY date"


def _frame(span: int) -> str:
    return f"({_W} ROWS BETWEEN {span} PRECEDING AND CURRENT ROW)"


# Per-day inputs of the indicators: previous close, true range, change, term.
_STEP1 = f"""
SELECT *, lag(close) OVER ({_W}) AS p FROM ({CLEAN_BARS_SQL})
"""
_STEP2 = f"""
SELECT *,
  greatest(high - low, abs(high - p), abs(low - p), 0.0::DOUBLE) AS true_range,
  coalesce(close - p, 0.0::DOUBLE) + 0.0::DOUBLE AS change,
  coalesce(volume * (close - p) / nullif(p, 0.0::DOUBLE), 0.0::DOUBLE) + 0.0::DOUBLE AS vpt_term
FROM ({_STEP1})
"""
_STEP3 = f"""
SELECT *, greatest(change, 0.0::DOUBLE) AS gain, least(change, 0.0::DOUBLE) AS loss
FROM ({_STEP2})
"""
INDICATOR_INPUTS_SQL = f"""
SELECT *,
  {spark_mean(f"list(close) OVER {_frame(10)}")} AS sma_10,
  {spark_mean(f"list(close) OVER {_frame(50)}")} AS sma_50,
  {spark_mean(f"list(close) OVER {_frame(100)}")} AS sma_100,
  coalesce({spark_round("abs((close - p) / nullif(p, 0.0::DOUBLE)) * 100", 3)}, 0.0::DOUBLE)
    + 0.0::DOUBLE AS daily_percentage,
  {spark_mean(f"list(true_range) OVER {_frame(14)}")} AS atr,
  {spark_mean(f"list(gain) OVER {_frame(14)}")} AS avg_gain,
  {spark_mean(f"list(loss) OVER {_frame(14)}")} AS avg_loss,
  {spark_mean(f"list(volume) OVER {_frame(20)}")} AS volume_avg_20,
  CASE WHEN lag(vpt_term) OVER ({_W}) IS NULL THEN vpt_term
       ELSE vpt_term + lag(vpt_term) OVER ({_W}) END AS vpt
FROM ({_STEP3})
"""
INDICATOR_DAYS_SQL = f"""
SELECT *,
  coalesce({spark_round("100.0::DOUBLE * avg_gain / nullif(avg_gain + abs(avg_loss), 0.0::DOUBLE)", 4)},
           0.0::DOUBLE) + 0.0::DOUBLE AS rsi
FROM ({INDICATOR_INPUTS_SQL})
"""

INDICATOR_TABLE_SQL = f"""
SELECT ticker, date, sma_10, sma_50, sma_100, daily_percentage, atr, vpt, rsi,
       open, close, low, high
FROM ({INDICATOR_DAYS_SQL})
"""

TICKER_YEAR_INDICATORS_SQL = f"""
SELECT * FROM ({INDICATOR_TABLE_SQL})
WHERE ticker = 'XQZA' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

FILTER_YEAR_SQL = f"""
SELECT * FROM ({INDICATOR_TABLE_SQL})
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
"""

LATEST_INDICATORS_SQL = f"""
SELECT * FROM ({INDICATOR_TABLE_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

PREV_CLOSE_SQL = f"SELECT ticker, date, close, p AS prev_close FROM ({_STEP1})"
MOVING_AVERAGE_SQL = f"SELECT ticker, date, volume_avg_20 AS moving_avg FROM ({INDICATOR_INPUTS_SQL})"
SMA_SET_SQL = f"SELECT ticker, date, sma_10, sma_50, sma_100 FROM ({INDICATOR_INPUTS_SQL})"
DAILY_PERCENTAGE_SQL = (f"SELECT ticker, date, close, p AS prev_close, daily_percentage "
                        f"FROM ({INDICATOR_INPUTS_SQL})")
TRUE_RANGE_SQL = f"SELECT ticker, date, high, low, p AS prev_close, true_range FROM ({_STEP2})"
ATR_SQL = f"SELECT ticker, date, atr FROM ({INDICATOR_INPUTS_SQL})"
GAIN_LOSS_SQL = f"SELECT ticker, date, change, gain, loss FROM ({_STEP3})"
AVG_GAIN_LOSS_SQL = f"SELECT ticker, date, avg_gain, avg_loss FROM ({INDICATOR_INPUTS_SQL})"
RSI_SQL = f"SELECT ticker, date, rsi FROM ({INDICATOR_DAYS_SQL})"
VPT_TERM_SQL = f"SELECT ticker, date, vpt_term FROM ({_STEP2})"
VPT_SQL = f"SELECT ticker, date, vpt FROM ({INDICATOR_INPUTS_SQL})"

CSV_SCAN_SQL = """
SELECT _c0, ticker, date, open, high, low, close, volume, source_file, ingested_at FROM bar_feed
"""
DROP_INDEX_COLUMN_SQL = """
SELECT ticker, date, open, high, low, close, volume, source_file, ingested_at FROM bar_feed
"""
CAST_BARS_SQL = f"""
SELECT ticker, date, open, high, low, close, volume, source_file, line
FROM ({TYPED_LINES_SQL}) WHERE valid
"""
BARS_QUARANTINE_SQL = f"""
SELECT DISTINCT source_file, line, ticker, date_text AS date, reason
FROM ({TYPED_LINES_SQL}) WHERE NOT valid
"""
BAR_VERSIONS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT ticker, date, source_file, line, ingested_at, close
  FROM ({TYPED_LINES_SQL}) WHERE valid),
groups AS (
  SELECT ticker, date, CAST(count(*) AS INTEGER) AS versions,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
         count(DISTINCT coalesce(CAST(close AS VARCHAR), 'null')) > 1 AS close_changed,
         arg_max(source_file, (ingested_at, source_file, line)) AS kept_file,
         arg_max(line, (ingested_at, source_file, line)) AS kept_line
  FROM lines GROUP BY ticker, date HAVING count(*) > 1)
SELECT ticker, date, versions, kept_file, kept_line, first_ingested, last_ingested, close_changed
FROM groups
"""
LOAD_AUDIT_SQL = f"""
WITH lines AS (SELECT * FROM ({TYPED_LINES_SQL})),
distinct_lines AS (
  SELECT source_file, line, bool_or(valid) AS valid,
         max(CASE WHEN valid THEN date END) AS date,
         max(CASE WHEN valid THEN ticker END) AS ticker
  FROM lines GROUP BY source_file, line)
SELECT f.source_file, f.ingested_at, f.lines, d.distinct_lines, d.valid_lines,
       d.distinct_lines - d.valid_lines AS rejected_lines,
       f.lines - d.distinct_lines AS repeated_lines,
       d.tickers, d.min_date, d.max_date
FROM (SELECT source_file, max(ingested_at) AS ingested_at, count(*) AS lines
      FROM lines GROUP BY source_file) f
JOIN (SELECT source_file, count(*) AS distinct_lines,
             CAST(sum(CASE WHEN valid THEN 1 ELSE 0 END) AS BIGINT) AS valid_lines,
             count(DISTINCT ticker) AS tickers, min(date) AS min_date, max(date) AS max_date
      FROM distinct_lines GROUP BY source_file) d USING (source_file)
"""
BARS_INGEST_SQL = CLEAN_BARS_SQL
DISTINCT_TICKERS_SQL = f"""
SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
FROM ({CLEAN_BARS_SQL}) GROUP BY ticker
"""
FILTER_TICKER_SQL = f"SELECT * FROM ({CLEAN_BARS_SQL}) WHERE ticker = 'XQZA'"
_DIRECTION = ("CASE WHEN close > open THEN 'up' WHEN open > close THEN 'down' "
              "WHEN open = close THEN 'flat' END")
CANDLE_DIRECTION_SQL = f"""
SELECT ticker, date, open, high, low, close, {_DIRECTION} AS direction FROM ({CLEAN_BARS_SQL})
"""
DIRECTION_COUNTS_SQL = f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE direction = 'up') AS up,
       count(*) FILTER (WHERE direction = 'down') AS down,
       count(*) FILTER (WHERE direction = 'flat') AS flat,
       count(*) FILTER (WHERE direction IS NULL) AS unknown
FROM ({CANDLE_DIRECTION_SQL}) GROUP BY ticker, year(date)
"""
COLUMN_SERIES_SQL = f"""
SELECT ticker, list(date ORDER BY date) AS dates, list(close ORDER BY date) AS close
FROM ({CLEAN_BARS_SQL}) GROUP BY ticker
"""
HISTORY_BUILD_SQL = f"""
SELECT ticker, list(date ORDER BY date) AS dates,
       list(sma_10 ORDER BY date) AS sma_10, list(sma_50 ORDER BY date) AS sma_50,
       list(sma_100 ORDER BY date) AS sma_100,
       list(daily_percentage ORDER BY date) AS daily_percentage,
       list(atr ORDER BY date) AS atr, list(vpt ORDER BY date) AS vpt,
       list(rsi ORDER BY date) AS rsi, list(open ORDER BY date) AS open,
       list(close ORDER BY date) AS close, list(low ORDER BY date) AS low,
       list(high ORDER BY date) AS high
FROM ({INDICATOR_TABLE_SQL}) GROUP BY ticker
"""
HISTORY_REFRESH_SQL = f"""
SELECT * FROM ({HISTORY_BUILD_SQL})
UNION ALL
SELECT ticker, dates, sma_10, sma_50, sma_100, daily_percentage, atr, vpt, rsi,
       open, close, low, high
FROM stock_store WHERE ticker NOT IN (SELECT ticker FROM ({CLEAN_BARS_SQL}))
"""

_LISTS = ["dates", "sma_10", "sma_50", "sma_100", "daily_percentage", "atr", "vpt", "rsi",
          "open", "close", "low", "high"]
_WELL_FORMED = " AND ".join([f"{c} IS NOT NULL" for c in _LISTS]
                            + [f"len({c}) = len(dates)" for c in _LISTS[1:]])


def _unpack(store: str) -> str:
    values = ", ".join(f"{c}[i] AS {c}" for c in _LISTS[1:])
    return f"""
SELECT ticker, CAST(i - 1 AS INTEGER) AS pos, dates[i] AS date, {values}
FROM (SELECT *, unnest(range(1, len(dates) + 1)) AS i FROM ({store}) WHERE {_WELL_FORMED})
"""


UNPACK_HISTORY_SQL = _unpack("SELECT * FROM stock_store")
STORE_LOOKUP_SQL = "SELECT * FROM stock_store WHERE ticker = 'XQZA'"
STORE_AUDIT_SQL = f"""
SELECT ticker, CAST(len(dates) AS INTEGER) AS n_dates,
       CAST({' + '.join(f'({c} IS NULL)::INTEGER' for c in _LISTS)} AS INTEGER) AS null_lists,
       coalesce({_WELL_FORMED}, false) AS lengths_equal,
       coalesce(dates IS NOT NULL AND NOT list_contains(list_transform(dates, lambda d: d IS NULL), true)
                AND list_bool_and(list_transform(range(1, len(dates)), lambda i: dates[i + 1] > dates[i])),
                false) AS dates_ascending,
       coalesce({_WELL_FORMED}, false)
         AND coalesce(dates IS NOT NULL AND NOT list_contains(list_transform(dates, lambda d: d IS NULL), true)
                AND list_bool_and(list_transform(range(1, len(dates)), lambda i: dates[i + 1] > dates[i])),
                false) AS ok
FROM stock_store
"""
RETIRED_TICKERS_SQL = f"""
SELECT ticker, CAST(len(dates) AS INTEGER) AS n_dates, list_max(dates) AS last_date
FROM stock_store WHERE ticker NOT IN (SELECT ticker FROM ({CLEAN_BARS_SQL}))
"""
REFRESH_PLAN_SQL = f"""
WITH fresh AS (SELECT ticker, count(*) AS fresh_days FROM ({CLEAN_BARS_SQL}) GROUP BY ticker)
SELECT coalesce(s.ticker, f.ticker) AS ticker,
       CASE WHEN s.ticker IS NULL THEN 'insert' WHEN f.ticker IS NULL THEN 'keep'
            ELSE 'replace' END AS action,
       CAST(len(s.dates) AS INTEGER) AS stored_days,
       coalesce(f.fresh_days, 0) AS fresh_days
FROM stock_store s FULL OUTER JOIN fresh f ON s.ticker = f.ticker
"""

_XQZA_2023 = (f"SELECT * FROM ({_unpack('SELECT * FROM stock_store WHERE ticker = ' + chr(39) + 'XQZA' + chr(39))}) "
              "WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'")
METRIC_SERIES_SQL = f"SELECT pos, date, 'rsi' AS metric, rsi AS value FROM ({_XQZA_2023})"
CANDLESTICK_SERIES_SQL = (f"SELECT pos, date, open, high, low, close, {_DIRECTION} AS direction "
                          f"FROM ({_XQZA_2023})")
SMA_OVERLAY_SQL = (f"SELECT pos, date, open, high, low, close, {_DIRECTION} AS direction, "
                   f"sma_10, sma_50, sma_100 FROM ({_XQZA_2023})")

_METRICS = [("sma", "sma_10"), ("sma", "sma_50"), ("sma", "sma_100"), ("sma", "open"),
            ("sma", "close"), ("sma", "low"), ("sma", "high"), ("vpt", "vpt"), ("rsi", "rsi"),
            ("atr", "atr"), ("daily_percentage", "daily_percentage")]


def _long(days: str, keep: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keep}, '{panel}' AS panel, '{metric}' AS metric, {metric} AS value FROM ({days})"
        for panel, metric in _METRICS)


DASHBOARD_SQL = _long(_XQZA_2023, "pos, date")

REQUEST_PARSE_SQL = r"""
SELECT DISTINCT request_id, received_at, status,
       CASE WHEN status <> 'other' THEN string_split(body, ',')[1] END AS ticker,
       CASE WHEN status = 'dashboard' THEN year END AS year
FROM (
  SELECT *, CASE WHEN NOT coalesce(method = 'POST' AND path = '/visualize', false) THEN 'other'
                 WHEN body IS NULL OR year IS NULL THEN 'malformed' ELSE 'dashboard' END AS status
  FROM (
    SELECT *, CASE WHEN regexp_full_match(y, '[0-9]{1,9}') THEN CAST(y AS INTEGER) END AS year
    FROM (SELECT *, regexp_replace(string_split(body, ',')[2], '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS y
          FROM request_log)))
"""
REQUESTED_TICKER_COUNTS_SQL = f"""
SELECT ticker, count(*) AS requests, count(DISTINCT year) AS years,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM ({REQUEST_PARSE_SQL}) WHERE status = 'dashboard' GROUP BY ticker
"""
TOP_REQUESTED_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ticker, year) AS INTEGER) AS rank,
       ticker, year, requests
FROM (SELECT ticker, year, count(*) AS requests FROM ({REQUEST_PARSE_SQL})
      WHERE status = 'dashboard' GROUP BY ticker, year)
ORDER BY rank LIMIT 10
"""

_ALL_DAYS = _unpack("SELECT * FROM stock_store")


def _answers(store_days: str) -> str:
    days = f"SELECT *, CAST(year(date) AS INTEGER) AS year FROM ({store_days})"
    joined = (f"SELECT r.request_id, r.ticker, r.year, d.* EXCLUDE (ticker, year) "
              f"FROM ({REQUEST_PARSE_SQL}) r JOIN ({days}) d "
              f"ON r.ticker = d.ticker AND r.year = d.year WHERE r.status = 'dashboard'")
    return _long(joined, "request_id, ticker, year, pos, date")


DASHBOARD_BATCH_SQL = _answers(_ALL_DAYS)
DASHBOARD_REQUESTS_SQL = _answers(_unpack(HISTORY_REFRESH_SQL))

UNANSWERED_REQUESTS_SQL = f"""
WITH r AS (SELECT request_id, ticker, year FROM ({REQUEST_PARSE_SQL}) WHERE status = 'dashboard'),
s AS (SELECT ticker, coalesce({_WELL_FORMED}, false) AS ok FROM stock_store),
y AS (SELECT DISTINCT ticker, CAST(year(date) AS INTEGER) AS year FROM ({_ALL_DAYS}))
SELECT r.request_id, r.ticker, r.year,
       CASE WHEN s.ticker IS NULL THEN 'unknown_ticker' WHEN NOT s.ok THEN 'corrupt_history'
            ELSE 'no_days' END AS reason
FROM r LEFT JOIN s ON r.ticker = s.ticker
LEFT JOIN y ON r.ticker = y.ticker AND r.year = y.year
WHERE s.ticker IS NULL OR NOT s.ok OR y.ticker IS NULL
"""

REQUEST_RATES_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour, status, count(*) AS requests
FROM ({REQUEST_PARSE_SQL}) GROUP BY 1, 2
"""

BAD_PRINTS_SQL = f"""
SELECT * FROM (
  SELECT ticker, date, open, high, low, close, volume,
         list_sort(list_filter([
           CASE WHEN close = 0 THEN 'zero_close' END,
           CASE WHEN close IS NULL THEN 'missing_close' END,
           CASE WHEN high < low THEN 'high_below_low' END,
           CASE WHEN volume = 0 THEN 'zero_volume' END,
           CASE WHEN open IS NULL OR high IS NULL OR low IS NULL THEN 'missing_price' END],
           lambda i: i IS NOT NULL)) AS issues
  FROM ({CLEAN_BARS_SQL}))
WHERE len(issues) > 0
"""
RSI_SIGNALS_SQL = f"""
SELECT ticker, date, close, rsi,
       CASE WHEN rsi >= 70 THEN 'overbought' WHEN rsi <= 30 THEN 'oversold' END AS signal
FROM (SELECT *, max(abs(change)) OVER (PARTITION BY ticker ORDER BY date ROWS 14 PRECEDING) AS moved
      FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
                   row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS back,
                   close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS change
            FROM ({INDICATOR_TABLE_SQL})))
WHERE back = 1 AND n > 14 AND moved > 0 AND (rsi >= 70 OR rsi <= 30)
"""

_WEEKLY_BARS_SQL = f"""
SELECT ticker, CAST(date_trunc('week', date) AS DATE) AS date, CAST(count(*) AS INTEGER) AS days,
       first(open ORDER BY date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) FILTER (WHERE close IS NOT NULL) AS close, sum(volume) AS volume
FROM ({CLEAN_BARS_SQL}) GROUP BY 1, 2
"""
# The indicators' statement with weekly bars in place of daily ones.
WEEKLY_INDICATORS_SQL = f"""
SELECT ticker, date AS week, days, open, high, low, close, volume,
       sma_10, sma_50, sma_100, daily_percentage, atr, vpt, rsi
FROM ({INDICATOR_DAYS_SQL.replace(CLEAN_BARS_SQL, _WEEKLY_BARS_SQL)})
"""
CROSSOVER_TRADES_SQL = f"""
WITH sides AS (
  SELECT ticker, date, open, row_number() OVER ({_W}) AS n,
         CASE WHEN abs(sma_10 - sma_50) > abs(sma_50) * 1e-9::DOUBLE THEN sma_10 > sma_50 END AS side
  FROM ({INDICATOR_TABLE_SQL})),
turns AS (
  SELECT ticker, n, side FROM (
    SELECT *, lag(side) OVER (PARTITION BY ticker ORDER BY n) AS earlier FROM sides WHERE side IS NOT NULL)
  WHERE side <> earlier),
orders AS (SELECT t.ticker, t.side, s.n, s.date, s.open FROM turns t JOIN sides s ON s.ticker = t.ticker AND s.n = t.n + 1)
SELECT b.ticker, b.date AS entry_date, b.open AS entry_open, s.date AS exit_date, s.open AS exit_open,
       s.open / nullif(b.open, 0.0::DOUBLE) - 1 AS trade_return
FROM orders b LEFT JOIN orders s
  ON s.ticker = b.ticker AND NOT s.side
  AND s.n = (SELECT min(o.n) FROM orders o WHERE o.ticker = b.ticker AND o.n > b.n)
WHERE b.side
"""

_REQUESTED_DAYS = f"""
SELECT d.* FROM (SELECT *, CAST(year(date) AS INTEGER) AS year FROM ({_unpack(HISTORY_REFRESH_SQL)})) d
SEMI JOIN (SELECT * FROM ({REQUEST_PARSE_SQL}) WHERE status = 'dashboard') r ON r.ticker = d.ticker AND r.year = d.year
"""
DASHBOARD_PAIRS_SQL = _long(_REQUESTED_DAYS, "ticker, year, pos, date")

# Every version of a day that a later load replaced with other values, with the time it was shown.
_OUTDATED_BARS = f"""
SELECT ticker, CAST(year(date) AS INTEGER) AS year, date, ingested_at AS since, until, final_at FROM (
  SELECT *, lead(ingested_at) OVER w AS until, last_value(ingested_at) OVER w AS final_at,
         last_value({{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}}) OVER w AS final
  FROM (SELECT * FROM ({TYPED_LINES_SQL}) WHERE valid
        QUALIFY row_number() OVER (PARTITION BY ticker, date, ingested_at ORDER BY source_file DESC, line DESC) = 1)
  WINDOW w AS (PARTITION BY ticker, date ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
WHERE open IS DISTINCT FROM final.o OR high IS DISTINCT FROM final.h OR low IS DISTINCT FROM final.l
   OR close IS DISTINCT FROM final.c OR volume IS DISTINCT FROM final.v
"""
OUTDATED_DASHBOARDS_SQL = f"""
SELECT request_id, received_at, r.ticker, r.year, CAST(count(DISTINCT date) AS INTEGER) AS corrected_days,
       max(final_at) AS corrected_at
FROM ({REQUEST_PARSE_SQL}) r JOIN ({_OUTDATED_BARS}) b
  ON b.ticker = r.ticker AND b.year = r.year AND b.since <= r.received_at AND r.received_at < b.until
WHERE status = 'dashboard' GROUP BY ALL
"""

# The stored rows that can be repaired, their prices as bars, and the indicators of those bars.
_PRICES = ["open", "close", "low", "high"]
_AUDITED = f"""
SELECT s.*, CASE WHEN ok THEN 'intact'
                 WHEN {' AND '.join(f'coalesce(len(s.{c}) = len(s.dates), false)' for c in _PRICES)}
                  AND NOT list_contains(list_transform(s.dates, lambda d: d IS NULL), true)
                  AND len(list_distinct(s.dates)) = len(s.dates) THEN 'repaired' ELSE 'broken' END AS state
FROM stock_store s JOIN ({STORE_AUDIT_SQL}) USING (ticker)
"""
_STORED_BARS = f"""
SELECT ticker, dates[i] AS date, open[i] AS open, high[i] AS high, low[i] AS low, close[i] AS close, NULL::DOUBLE AS volume
FROM (SELECT *, unnest(range(1, len(dates) + 1)) AS i FROM ({_AUDITED}) WHERE state = 'repaired')
"""
_REPAIRS = f"""
SELECT ticker, {', '.join(f'list({c} ORDER BY date) AS {c}' for c in ['date', *_LISTS[1:]])}
FROM ({INDICATOR_TABLE_SQL.replace(CLEAN_BARS_SQL, _STORED_BARS)}) GROUP BY ticker
"""


def _repaired(column: str) -> str:
    new = f"coalesce(n.{'date' if column == 'dates' else column}, [])"
    if column == "vpt":
        new = "list_transform(s.dates, lambda d: NULL::DOUBLE)"
    if column in ("dates", *_PRICES):
        return f"CASE WHEN state = 'repaired' THEN {new} ELSE s.{column} END AS {column}"
    return (f"CASE WHEN state = 'repaired' AND coalesce(len(s.{column}) <> len(s.dates), true) THEN {new} "
            f"ELSE s.{column} END AS {column}")


STORE_REPAIR_SQL = f"""
SELECT s.ticker, state, {', '.join(map(_repaired, _LISTS))} FROM ({_AUDITED}) s LEFT JOIN ({_REPAIRS}) n USING (ticker)
"""

# What streams keep current: bars with their indicators, and answers by hour.
BARS_AND_INDICATORS_SQL = f"""
SELECT i.* EXCLUDE (open, high, low, close), b.open, b.high, b.low, b.close, b.volume
FROM ({INDICATOR_TABLE_SQL}) i JOIN ({CLEAN_BARS_SQL}) b USING (ticker, date)
"""
HOURLY_SERVICE_SQL = f"""
WITH days AS (SELECT ticker, CAST(year(date) AS INTEGER) AS year, 11 * count(*) AS rows FROM ({_ALL_DAYS}) GROUP BY 1, 2)
SELECT date_trunc('hour', received_at) AS hour, status, count(*) AS requests,
       count(*) FILTER (WHERE status = 'dashboard' AND rows > 0) AS answered,
       CAST(coalesce(sum(rows) FILTER (WHERE status = 'dashboard'), 0) AS BIGINT) AS answer_rows
FROM ({REQUEST_PARSE_SQL}) r LEFT JOIN days USING (ticker, year) GROUP BY 1, 2
"""

# The change feed: for every load day, each ticker's bars as they stood then.
_LOADED = f"""
SELECT *, CAST(ingested_at AS DATE) AS load_day FROM ({TYPED_LINES_SQL}) WHERE valid
QUALIFY row_number() OVER (PARTITION BY ticker, date, load_day ORDER BY ingested_at DESC, source_file DESC, line DESC) = 1
"""
_VALUES = "{'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}"
_LOADED_CHANGES = f"""
SELECT *, lead(load_day) OVER w AS until, dense_rank() OVER (PARTITION BY ticker ORDER BY date) AS place,
       CASE WHEN lag(load_day) OVER w IS NULL THEN 'insert' WHEN lag({_VALUES}) OVER w IS DISTINCT FROM {_VALUES} THEN 'replace' END AS change
FROM ({_LOADED}) WINDOW w AS (PARTITION BY ticker, date ORDER BY load_day)
"""
# No more days than the feed has load days can come between two bars later on.
_BARS_BY_LOAD_DAY = f"""
SELECT {{'t': c.ticker, 'd': d.load_day}} AS ticker, date, open, high, low, close, volume,
       CASE WHEN c.load_day = d.load_day THEN change END AS change
FROM changes c JOIN (SELECT ticker, load_day, min(place) AS first,
                            (SELECT count(*) FROM changes l WHERE l.ticker = k.ticker AND l.load_day > k.load_day AND l.change = 'insert') AS later
                     FROM changes k WHERE change IS NOT NULL GROUP BY ALL) d
  ON c.ticker = d.ticker AND c.load_day <= d.load_day AND coalesce(d.load_day < c.until, true) AND place >= first - 100 - later
"""
INDICATOR_CHANGES_SQL = f"""
WITH changes AS MATERIALIZED ({_LOADED_CHANGES}), loaded AS MATERIALIZED ({_BARS_BY_LOAD_DAY}),
reached AS (SELECT ticker, date, change, count(change) OVER (PARTITION BY ticker ORDER BY date ROWS 100 PRECEDING) AS hits FROM loaded)
SELECT ticker.d AS load_day, ticker.t AS ticker, date, coalesce(change, 'follow') AS change,
       sma_10, sma_50, sma_100, daily_percentage, atr, vpt, rsi, open, close, low, high
FROM ({INDICATOR_TABLE_SQL.replace(CLEAN_BARS_SQL, "SELECT * EXCLUDE (change) FROM loaded")}) JOIN reached USING (ticker, date)
WHERE hits > 0
"""

MARKET_SUMMARY_SQL = f"""
WITH moves AS (
  SELECT date, close, sma_100,
         CASE WHEN date - lag(date) OVER w <= 7 AND close <> 0 AND lag(close) OVER w <> 0
              THEN (close - lag(close) OVER w) / lag(close) OVER w END AS move
  FROM ({CLEAN_BARS_SQL}) JOIN ({SMA_SET_SQL}) USING (ticker, date) WINDOW w AS (PARTITION BY ticker ORDER BY date)),
days AS (
  SELECT date, count(*) AS bars, count(*) FILTER (WHERE move > 0) AS rising, count(*) FILTER (WHERE move < 0) AS falling,
         count(*) FILTER (WHERE move = 0) AS unchanged,
         count(*) FILTER (WHERE close - sma_100 > abs(sma_100) * 1e-9::DOUBLE) AS above_sma_100, avg(move) AS mean_return
  FROM moves GROUP BY date)
SELECT *, 100 * product(1 + coalesce(mean_return, 0)) OVER (ORDER BY date) AS index_level FROM days
"""

# Every trading day that each ticker should have, and the runs of those it lacks.
MISSING_BARS_SQL = f"""
WITH bars AS MATERIALIZED (SELECT ticker, date FROM ({CLEAN_BARS_SQL})),
listed AS (SELECT ticker, min(date) AS first, max(date) AS last FROM bars GROUP BY ticker),
days AS (SELECT date, count(*) AS n FROM bars GROUP BY date),
trading AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day
  FROM (SELECT date, n FROM days JOIN listed ON date BETWEEN first AND last GROUP BY date, n HAVING 2 * n > count(*))),
expected AS (
  SELECT l.ticker, t.date, day, b.date IS NULL AS missing, avg(CAST(b.date IS NULL AS INTEGER)) OVER (PARTITION BY l.ticker) AS share
  FROM listed l JOIN trading t ON t.date BETWEEN first AND last LEFT JOIN bars b ON b.ticker = l.ticker AND b.date = t.date)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, CAST(count(*) AS INTEGER) AS missing_days
FROM (SELECT *, day - row_number() OVER (PARTITION BY ticker ORDER BY day) AS run FROM expected WHERE missing AND share < 0.5)
GROUP BY ticker, run
"""

# The others between two requests for one dashboard, each at its first request between them.
CACHE_HIT_CURVE_SQL = f"""
WITH numbered AS (
  SELECT ticker, year, row_number() OVER (ORDER BY received_at, request_id) AS n FROM ({REQUEST_PARSE_SQL}) WHERE status = 'dashboard'),
asked AS MATERIALIZED (SELECT n, coalesce(lag(n) OVER (PARTITION BY ticker, year ORDER BY n), 0) AS last FROM numbered),
others AS MATERIALIZED (
  SELECT a.n, count(b.n) AS others FROM asked a LEFT JOIN asked b ON b.n > a.last AND b.n < a.n AND b.last < a.last
  WHERE a.last > 0 GROUP BY a.n),
sizes AS (SELECT CAST(1 AS BIGINT) << k AS capacity FROM range(40) t(k)
          WHERE k = 0 OR CAST(1 AS BIGINT) << (k - 1) < (SELECT count(*) FROM asked WHERE last = 0))
SELECT *, hits / requests AS hit_rate FROM (
  SELECT capacity, (SELECT count(*) FROM others WHERE others.others < capacity) AS hits, (SELECT count(*) FROM asked) AS requests FROM sizes)
WHERE requests > 0
"""

PRICE_PEERS_SQL = f"""
WITH moves AS MATERIALIZED (
  SELECT ticker, date, (close - p) / p AS move FROM ({_STEP1}) WHERE year(date) = 2025 AND close <> 0 AND p <> 0),
pairs AS (
  SELECT a.ticker, b.ticker AS peer, corr(a.move, b.move) AS correlation, CAST(count(*) AS INTEGER) AS common_days
  FROM moves a JOIN moves b ON a.date = b.date AND a.ticker <> b.ticker GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 60 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS INTEGER) AS rank,
  peer, correlation, common_days
FROM pairs QUALIFY rank <= 10
"""
