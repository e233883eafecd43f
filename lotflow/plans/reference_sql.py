"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a complete query over the landed tables registered as views
under their own names.  The tests run them in DuckDB and compare the rows with
the Spark jobs; the SQL is written independently of the DataFrame code (for
example, windows are range joins here rather than a fan-out).
"""

# Common table expressions: usable bars, the cleaned trade archive and broker nets.
BASE_CTES = r"""
bars AS (
  SELECT symbol, trade_date, min(open) AS open, min(high) AS high, min(low) AS low,
         min(close) AS close, min(volume) AS volume
  FROM daily_bars
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  GROUP BY symbol, trade_date
),
roots AS (
  SELECT trade_date, CASE WHEN bool_or(archive_root = 'local') THEN 'local' ELSE 'drive' END AS root
  FROM broker_trades GROUP BY trade_date
),
archive AS (
  SELECT DISTINCT ON (t.symbol, t.trade_date, t.seq)
         t.symbol, t.trade_date, t.seq,
         regexp_extract(t.broker_label, '[A-Za-z0-9]{4}') AS broker_id,
         regexp_replace(regexp_extract(t.broker_label, '^.*?[A-Za-z0-9]{4}(.*)$', 1),
                        '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS broker_name,
         t.price, t.buy_shares, t.sell_shares, t.landed_at
  FROM broker_trades t JOIN roots r ON t.trade_date = r.trade_date AND t.archive_root = r.root
  WHERE t.price IS NOT NULL AND t.buy_shares IS NOT NULL AND t.sell_shares IS NOT NULL
    AND regexp_extract(t.broker_label, '[A-Za-z0-9]{4}') <> ''
),
sums AS (
  SELECT symbol, trade_date, broker_id,
         sum(buy_shares)::HUGEINT AS b, sum(sell_shares)::HUGEINT AS s,
         sum(buy_shares * CAST(price * 100 AS BIGINT))::HUGEINT AS bc,
         sum(sell_shares * CAST(price * 100 AS BIGINT))::HUGEINT AS sc
  FROM archive GROUP BY ALL
),
broker_daily AS (
  SELECT symbol, trade_date, broker_id,
         CAST((bc - sc) AS DECIMAL(38,0)) / 100 AS net_amount,
         CAST(b - s AS BIGINT) AS net_shares,
         CASE WHEN b = 0 THEN 0.0 ELSE
           ((bc // b) + CASE WHEN 2 * (bc % b) > b OR (2 * (bc % b) = b AND (bc // b) % 2 = 1) THEN 1 ELSE 0 END) / 100.0
         END AS buy_avg,
         CASE WHEN s = 0 THEN 0.0 ELSE
           ((sc // s) + CASE WHEN 2 * (sc % s) > s OR (2 * (sc % s) = s AND (sc // s) % 2 = 1) THEN 1 ELSE 0 END) / 100.0
         END AS sell_avg
  FROM sums
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip().rstrip(",") for c in (BASE_CTES, *ctes) if c.strip())


CLEAN_DAILY_BARS = _with() + "\nSELECT * FROM bars"

LOAD_BROKER_ARCHIVE = _with() + "\nSELECT * FROM archive"

BROKER_DAILY_NET = _with() + "\nSELECT * FROM broker_daily"


def rolling_concentration_sql(period: int = 20, k: int = 15, lookahead: bool = False, daily: str = "broker_daily",
                              extra: str = "") -> str:
    """Concentration per full trailing window, as a range join over session numbers."""
    vol = "w.wvol + CASE WHEN w.idx < w.n THEN w.next_vol ELSE 0 END" if lookahead else "w.wvol"
    return _with(
        extra,
        f"""
sess AS (
  SELECT d.symbol, d.trade_date, b.volume,
         row_number() OVER (PARTITION BY d.symbol ORDER BY d.trade_date) AS idx,
         count(*) OVER (PARTITION BY d.symbol) AS n,
         lead(b.volume) OVER (PARTITION BY d.symbol ORDER BY d.trade_date) AS next_vol
  FROM (SELECT DISTINCT symbol, trade_date FROM {daily}) d JOIN bars b USING (symbol, trade_date)
)""",
        f"""
win AS (
  SELECT *, sum(volume) OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW) AS wvol
  FROM sess
)""",
        f"""
pairs AS (
  SELECT w.symbol, w.trade_date, {vol} AS vol, bd.broker_id, sum(bd.net_shares) AS net
  FROM win w
  JOIN sess s ON s.symbol = w.symbol AND s.idx BETWEEN w.idx - {period - 1} AND w.idx
  JOIN {daily} bd ON bd.symbol = s.symbol AND bd.trade_date = s.trade_date
  WHERE w.idx >= {period}
  GROUP BY ALL
)""",
        """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY net DESC, broker_id) AS rd,
            row_number() OVER (PARTITION BY symbol, trade_date ORDER BY net ASC, broker_id) AS ru
  FROM pairs
)""",
    ) + f"""
SELECT symbol, trade_date, {period} AS period, {k} AS top_k,
       CASE WHEN max(vol) = 0 THEN NULL ELSE
         (sum(net) FILTER (WHERE rd <= {k}) - abs(sum(net) FILTER (WHERE ru <= {k})))::DOUBLE / max(vol) END AS conc
FROM ranked GROUP BY symbol, trade_date"""


ROLLING_CONCENTRATION = rolling_concentration_sql(20, 15)

CONCENTRATION_LOOKAHEAD_BACKFILL = (
    "SELECT symbol, trade_date, conc FROM (" + rolling_concentration_sql(20, 15, lookahead=True) + ")"
)


# Margin rows of the first fetch of each report date, with the four figures parsed.
MARGIN_CTES = r"""
first_fetch AS (
  SELECT report_date, min(fetched_at) AS fetched_at FROM margin_reports GROUP BY report_date
),
margin_fields AS (
  SELECT regexp_replace(r.fields[1], '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS symbol,
         r.report_date AS trade_date,
         replace(trim(r.fields[3]), ',', '') AS b, replace(trim(r.fields[4]), ',', '') AS s,
         replace(trim(r.fields[6]), ',', '') AS p, replace(trim(r.fields[7]), ',', '') AS c
  FROM margin_reports r JOIN first_fetch f USING (report_date, fetched_at)
),
margin_daily AS (
  SELECT symbol, trade_date, CAST(b AS BIGINT) AS buy, CAST(s AS BIGINT) AS sell,
         CAST(p AS BIGINT) AS prev_balance, CAST(c AS BIGINT) AS balance
  FROM margin_fields
  WHERE symbol <> '' AND regexp_full_match(b, '[+-]?[0-9]+') AND regexp_full_match(s, '[+-]?[0-9]+')
    AND regexp_full_match(p, '[+-]?[0-9]+') AND regexp_full_match(c, '[+-]?[0-9]+')
)
"""

READ_MARGIN_REPORTS = _with(MARGIN_CTES) + "\nSELECT * FROM margin_daily"

# The cost recurrence as a recursive query, one level per session of a symbol.
MARGIN_COST = _with(
    MARGIN_CTES,
    """
seq AS (
  SELECT m.*, CAST(b.close AS DOUBLE) AS close_d, b.close,
         row_number() OVER (PARTITION BY m.symbol ORDER BY m.trade_date) AS rn
  FROM margin_daily m JOIN bars b USING (symbol, trade_date)
)""",
).replace("WITH ", "WITH RECURSIVE ", 1) + """,
fold AS (
  SELECT symbol, rn, close_d AS cost FROM seq WHERE rn = 1
  UNION ALL
  SELECT s.symbol, s.rn,
         CASE WHEN f.cost IS NULL THEN s.close_d
              WHEN s.buy + s.prev_balance = 0 THEN NULL
              ELSE round_even((s.buy * s.close_d + f.cost * s.prev_balance) / (s.buy + s.prev_balance) * 10000, 0) / 10000
         END
  FROM fold f JOIN seq s ON s.symbol = f.symbol AND s.rn = f.rn + 1
)
SELECT s.symbol, s.trade_date, s.buy, s.sell, s.prev_balance, s.balance, s.close, f.cost,
       CASE WHEN f.cost IS NULL OR f.cost * 0.6 = 0 THEN NULL
            ELSE round_even(s.close_d / (f.cost * 0.6) * 100 * 10000, 0) / 10000 END AS ratio
FROM seq s JOIN fold f USING (symbol, rn)
WHERE s.rn > 120"""


def _mean(col: str, n: int) -> str:
    frame = f"OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({col}) {frame} = {n} THEN CAST(sum({col}) {frame} AS DOUBLE) / {n} END"


MOVING_AVERAGES = _with() + f"""
SELECT symbol, trade_date, close, {_mean('close', 5)} AS ma5, {_mean('close', 10)} AS ma10,
       {_mean('close', 20)} AS ma20, {_mean('close', 60)} AS ma60
FROM bars"""

BOLLINGER_BANDS = _with(
    f"""
b20 AS (
  SELECT symbol, trade_date, close, {_mean('close', 20)} AS ma20,
         CASE WHEN count(close) OVER w = 20 THEN stddev_samp(CAST(close AS DOUBLE)) OVER w END AS sd20
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)"""
) + """
SELECT symbol, trade_date, close, ma20, sd20, ma20 + 2 * sd20 AS upper, ma20 - 2 * sd20 AS lower,
       CASE WHEN ma20 = 0 THEN NULL ELSE 4 * sd20 / ma20 END AS bw,
       round_even(4 * sd20 / nullif(ma20, 0) * 100, 0) / 100 AS bw2
FROM b20"""

VOLUME_RATIO = _with(
    """
prev AS (
  SELECT symbol, trade_date, volume,
         CASE WHEN count(volume) OVER w = 5 THEN avg(volume) OVER w END AS m
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)"""
) + """
SELECT symbol, trade_date, volume, CASE WHEN m = 0 THEN NULL ELSE volume / m END AS vol_ratio,
       CASE WHEN m <> 0 AND volume / m >= 3 THEN volume / m END AS vol_surge
FROM prev"""

READ_WATCHLIST = r"""
SELECT DISTINCT regexp_replace(entry, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS symbol
FROM watchlist
WHERE regexp_replace(entry, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') <> ''"""

MISSING_MARGIN_DAYS = _with(MARGIN_CTES) + """
SELECT b.symbol, b.trade_date FROM bars b
WHERE b.symbol IN (SELECT symbol FROM margin_daily)
  AND NOT EXISTS (SELECT 1 FROM margin_daily m WHERE m.symbol = b.symbol AND m.trade_date = b.trade_date)"""

PENDING_BROKER_DAYS = _with() + """
SELECT b.symbol, b.trade_date FROM bars b
LEFT JOIN (SELECT symbol, max(trade_date) AS last FROM archive GROUP BY symbol) a USING (symbol)
WHERE a.last IS NULL OR b.trade_date > a.last"""

RETENTION_CLEANUP = """
SELECT 'raw_trades' AS dataset, kept_date FROM (
  SELECT DISTINCT trade_date AS kept_date FROM broker_trades ORDER BY kept_date DESC LIMIT 100)
UNION ALL
SELECT 'raw_margin', kept_date FROM (
  SELECT DISTINCT report_date AS kept_date FROM margin_reports ORDER BY kept_date DESC LIMIT 240)"""


def _over(sql: str, name: str) -> str:
    """Use a complete query as a named derived table."""
    return f"{name} AS ({sql})"


SIGN_PERSISTENCE = "WITH " + _over(ROLLING_CONCENTRATION, "rc") + """,
signs AS (
  SELECT symbol, trade_date, conc, CASE WHEN conc > 0 THEN 1 WHEN conc < 0 THEN -1 END AS s FROM rc
)
SELECT symbol, trade_date, conc,
       CASE WHEN count(s) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
            THEN sum(s) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END
         AS sign_sum5,
       CASE WHEN count(s) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) = 10
            THEN sum(s) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END
         AS sign_sum10
FROM signs"""

CONCENTRATION_SLOPE = "WITH " + _over(ROLLING_CONCENTRATION, "rc") + """
SELECT symbol, trade_date, conc,
       (conc - lag(conc, 5) OVER (PARTITION BY symbol ORDER BY trade_date)) / 5 AS slope5,
       (conc - lag(conc, 10) OVER (PARTITION BY symbol ORDER BY trade_date)) / 10 AS slope10
FROM rc"""

BROKER_LEADERS = _with(
    """
netted AS (
  SELECT symbol, broker_id, sum(net_shares) AS net_shares FROM broker_daily
  WHERE trade_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31' GROUP BY ALL
)"""
) + """
SELECT * FROM (
  SELECT symbol, 'buy' AS side, CAST(row_number() OVER (PARTITION BY symbol ORDER BY net_shares DESC, broker_id) AS INT) AS rank,
         broker_id, net_shares FROM netted
  UNION ALL
  SELECT symbol, 'sell', CAST(row_number() OVER (PARTITION BY symbol ORDER BY net_shares ASC, broker_id) AS INT),
         broker_id, net_shares FROM netted
) WHERE rank <= 15"""

INTERVAL_CONCENTRATION = _with(
    """
netted AS (
  SELECT symbol, broker_id, sum(net_shares) AS net FROM broker_daily
  WHERE trade_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31' GROUP BY ALL
)""",
    """
ends AS (
  SELECT symbol,
         sum(net) FILTER (WHERE rd <= 15) AS top, sum(net) FILTER (WHERE ru <= 15) AS bottom
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY net DESC) AS rd,
               row_number() OVER (PARTITION BY symbol ORDER BY net ASC) AS ru FROM netted)
  GROUP BY symbol
)""",
    """
vol AS (
  SELECT symbol, sum(volume) AS volume FROM bars
  WHERE trade_date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31' GROUP BY symbol
)""",
) + """
SELECT e.symbol, CAST(e.top AS BIGINT) AS top, CAST(e.bottom AS BIGINT) AS bottom, CAST(v.volume AS BIGINT) AS volume,
       CASE WHEN v.volume IS NULL OR v.volume = 0 THEN NULL ELSE (e.top - abs(e.bottom)) / v.volume END AS conc
FROM ends e LEFT JOIN vol v USING (symbol)"""

DAILY_TOP_FLOW = _with() + """
SELECT symbol, trade_date,
       CAST(sum(net_shares) FILTER (WHERE rd <= 15) AS BIGINT) AS top_buy,
       CAST(sum(net_shares) FILTER (WHERE ru <= 15) AS BIGINT) AS top_sell
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY net_shares DESC) AS rd,
             row_number() OVER (PARTITION BY symbol, trade_date ORDER BY net_shares ASC) AS ru FROM broker_daily)
GROUP BY symbol, trade_date"""

NEWEST_SESSIONS = _with() + """
SELECT symbol, trade_date, age, close, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) - 1 AS INT) AS age
  FROM bars WHERE trade_date <= DATE '2024-12-31'
) WHERE age < 120"""

# Sessions on or before 2024-12-31 numbered back from each symbol's newest, with volume ratios.
AGED_CTES = """
aged AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) - 1 AS age,
         CASE WHEN count(volume) OVER prev5 = 5 AND avg(volume) OVER prev5 <> 0
              THEN volume / avg(volume) OVER prev5 END AS vol_ratio
  FROM bars WHERE trade_date <= DATE '2024-12-31'
  WINDOW prev5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
"""

MOMENTUM_SCREEN = _with(AGED_CTES) + """
SELECT a.symbol, a.trade_date, a.close, b.close AS base_close, a.close::DOUBLE / b.close::DOUBLE - 1 AS change
FROM aged a JOIN aged b ON a.symbol = b.symbol AND a.age = 0 AND b.age = 20
WHERE a.close > b.close * 1.1"""

VOLUME_SURGE_SCREEN = _with(AGED_CTES) + """
SELECT symbol, CAST(count(*) AS INT) AS surges, max(trade_date) AS last_surge_date, max(vol_ratio) AS max_ratio
FROM aged WHERE age < 10 AND vol_ratio >= 3 GROUP BY symbol"""

SUSTAINED_VOLUME_SCREEN = _with(AGED_CTES) + """
SELECT symbol, min(volume) AS min_volume FROM aged WHERE age < 5
GROUP BY symbol HAVING count(*) = 5 AND count(*) FILTER (WHERE volume > 200000) = 5"""

READ_EXCHANGE_BARS = r"""
WITH rows AS (
  SELECT regexp_extract(path, 'exchange/([^/]+)/[^/]+$', 1) AS symbol, fetched_at,
         unnest(CAST(json_extract(body, '$.data') AS VARCHAR[][])) AS r
  FROM landed_files WHERE kind = 'exchange_month'
),
parts AS (
  SELECT *, string_split(trim(r[1]), '/') AS ymd, replace(trim(r[2]), ',', '') AS shares FROM rows
)
SELECT symbol,
       make_date(CAST(ymd[1] AS INT) + 1911, CAST(ymd[2] AS INT), CAST(ymd[3] AS INT)) AS trade_date,
       TRY_CAST(replace(trim(r[4]), ',', '') AS DECIMAL(12,2)) AS open,
       TRY_CAST(replace(trim(r[5]), ',', '') AS DECIMAL(12,2)) AS high,
       TRY_CAST(replace(trim(r[6]), ',', '') AS DECIMAL(12,2)) AS low,
       TRY_CAST(replace(trim(r[7]), ',', '') AS DECIMAL(12,2)) AS close,
       CAST(round_even(CAST(shares AS DOUBLE) / 1000, 0) * 1000 AS BIGINT) AS volume,
       fetched_at
FROM parts"""

MARGIN_STATE = "WITH " + _over(MARGIN_COST, "mc") + ", state AS (SELECT * FROM mc WHERE ratio IS NOT NULL)"

MARKET_RECORD_LOWS = MARGIN_STATE + """
SELECT symbol, trade_date, ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ratio, trade_date) AS rk FROM state
) WHERE rk = 1 AND trade_date > DATE '2024-10-01'"""

RATIO_EXTREMES_SINCE = MARGIN_STATE + """
SELECT symbol, CAST(rk AS INT) AS rank, trade_date, ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ratio, trade_date) AS rk
  FROM state WHERE trade_date > DATE '2024-07-01'
) WHERE rk <= 2"""

RECORD_EXTREMES = MARGIN_STATE + """
SELECT symbol, CAST(rk AS INT) AS rank, trade_date, ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ratio, trade_date) AS rk FROM state
) WHERE rk <= 2 AND trade_date > DATE '2024-10-01'"""

RATIO_THRESHOLD_HITS = MARGIN_STATE + """
SELECT symbol, trade_date, ratio FROM state
WHERE trade_date > DATE '2024-09-02' AND trade_date <= DATE '2024-09-02' + INTERVAL 30 DAY AND ratio <= 120"""

MARGIN_DIPS = "WITH " + _over(MARGIN_COST, "mc") + """,
means AS (
  SELECT *, CASE WHEN count(ratio) OVER w = 10 AND count(cost) OVER w = 10 THEN avg(ratio) OVER w END AS ratio_mean,
            CASE WHEN count(ratio) OVER w = 10 AND count(cost) OVER w = 10 THEN avg(cost) OVER w END AS cost_mean
  FROM mc WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, ratio, cost, ratio_mean, cost_mean, (ratio_mean - ratio) / ratio AS dip
FROM means WHERE ratio <> 0 AND (ratio_mean - ratio) / ratio > 0.06"""


def _cut_sequence(lookback: int) -> str:
    """The concentration rows on or before 2024-12-31, cut to each symbol's newest ``lookback`` rows."""
    return "WITH " + _over(ROLLING_CONCENTRATION, "rc") + f""",
aged AS (
  SELECT symbol, trade_date, conc,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS age,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM rc WHERE trade_date <= DATE '2024-12-31'
),
seq AS (
  SELECT symbol, trade_date, conc, least(n, {lookback}) - age + 1 AS idx FROM aged WHERE age <= {lookback}
),
sloped AS (
  SELECT *, (conc - lag(conc, 5) OVER (PARTITION BY symbol ORDER BY idx)) / 5 AS slope5 FROM seq
),
flagged AS (
  SELECT *, sum(CASE WHEN slope5 > 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS pos
  FROM sloped
),
cands AS (
  SELECT symbol, trade_date, conc, slope5, idx FROM flagged
  WHERE conc >= -0.1 AND conc < 0 AND pos = 10 AND trade_date > DATE '2024-12-31' - INTERVAL {lookback} DAY
),
debounced AS (
  SELECT * FROM (SELECT *, lag(idx) OVER (PARTITION BY symbol ORDER BY idx) AS prev FROM cands)
  WHERE prev IS NULL OR idx - prev >= 5
),
runs AS (
  SELECT *, lead(conc) OVER (PARTITION BY symbol ORDER BY idx) AS next_conc,
         sum(CASE WHEN conc > 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY symbol ORDER BY idx ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS positives
  FROM seq
),
crosses AS (
  SELECT symbol, idx AS j, trade_date AS cross_date FROM runs WHERE conc > 0 AND next_conc < 0 AND positives = 20
),
matched AS (
  SELECT d.symbol, d.trade_date AS anchor_date, d.idx AS t,
         max(c.j) AS j
  FROM debounced d JOIN crosses c ON c.symbol = d.symbol AND c.j <= d.idx - 2 AND c.j - 19 >= d.idx - 87
  WHERE d.idx >= 90
  GROUP BY d.symbol, d.trade_date, d.idx
),
intervals AS (
  SELECT m.symbol, c.cross_date AS start_date, m.anchor_date AS end_date, CAST(m.t - m.j AS INT) AS duration
  FROM matched m JOIN crosses c ON c.symbol = m.symbol AND c.j = m.j
)"""


RECOVERY_CANDIDATES = _cut_sequence(300) + "\nSELECT symbol, trade_date, conc, slope5 FROM cands"

DEBOUNCED_CANDIDATES = _cut_sequence(600) + "\nSELECT symbol, trade_date, conc FROM debounced"

RECOVERY_INTERVALS = _cut_sequence(600) + "\nSELECT * FROM intervals"

LAST_REGIME_CROSS = _cut_sequence(600) + """
SELECT symbol, end_date AS anchor_date, start_date AS cross_date, duration FROM intervals"""

FORWARD_OUTCOME = _cut_sequence(600) + """,
""" + BASE_CTES.strip().rstrip(",") + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bidx FROM bars),
sig AS (
  SELECT i.symbol, i.end_date AS signal_date, n.bidx, n.close AS signal_close
  FROM (SELECT DISTINCT symbol, end_date FROM intervals) i JOIN numbered n ON n.symbol = i.symbol AND n.trade_date = i.end_date
),
ahead AS (
  SELECT s.symbol, s.signal_date, s.signal_close,
         max(n.close) AS hi, min(n.close) AS lo,
         first(n.trade_date ORDER BY n.close DESC, n.trade_date) AS hi_date,
         first(n.trade_date ORDER BY n.close ASC, n.trade_date) AS lo_date
  FROM sig s JOIN numbered n ON n.symbol = s.symbol AND n.bidx BETWEEN s.bidx AND s.bidx + 59
  GROUP BY ALL
)
SELECT symbol, signal_date, signal_close,
       CASE WHEN abs(lo::DOUBLE / signal_close::DOUBLE - 1) < 0.11 AND hi::DOUBLE / signal_close::DOUBLE - 1 > 0.2
            THEN hi::DOUBLE / signal_close::DOUBLE - 1 ELSE lo::DOUBLE / signal_close::DOUBLE - 1 END AS outcome,
       CASE WHEN abs(lo::DOUBLE / signal_close::DOUBLE - 1) < 0.11 AND hi::DOUBLE / signal_close::DOUBLE - 1 > 0.2
            THEN hi_date ELSE lo_date END AS outcome_date
FROM ahead"""

LOWER_BAND_BREACHES = _cut_sequence(600) + """,
""" + BASE_CTES.strip().rstrip(",") + """,
b20 AS (
  SELECT symbol, trade_date, close, """ + _mean("close", 20) + """ AS ma20,
         CASE WHEN count(close) OVER w = 20 THEN stddev_samp(CAST(close AS DOUBLE)) OVER w END AS sd20
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
bands AS (SELECT *, ma20 - 2 * sd20 AS lower, CASE WHEN ma20 = 0 THEN NULL ELSE 4 * sd20 / ma20 END AS bw FROM b20),
rows AS (
  SELECT i.symbol, i.start_date, i.end_date, b.trade_date, b.ma20, b.bw,
         coalesce(b.close < b.lower, false) AS breach
  FROM intervals i JOIN bands b ON b.symbol = i.symbol AND b.trade_date BETWEEN i.start_date AND i.end_date
)
SELECT symbol, start_date, end_date, CAST(count(*) AS INT) AS sessions,
       CAST(count(*) FILTER (WHERE breach) AS INT) AS breaches,
       count(*) FILTER (WHERE breach) / count(*) AS breach_share,
       CAST(CASE WHEN count(*) FILTER (WHERE breach) = 0 THEN 0
            WHEN first(ma20 ORDER BY trade_date) FILTER (WHERE breach) > first(ma20 ORDER BY trade_date DESC) FILTER (WHERE breach)
            THEN 1 ELSE -1 END AS INT) AS direction,
       max(bw) FILTER (WHERE trade_date = end_date) AS bw_end
FROM rows GROUP BY symbol, start_date, end_date"""

SIGN_FLIP_SIGNALS = "WITH " + _over(SIGN_PERSISTENCE, "sp") + """
SELECT symbol, trade_date, conc, CAST(sign_sum5 AS INT) AS sign_sum5, CAST(sign_sum10 AS INT) AS sign_sum10
FROM sp WHERE sign_sum5 = 5 AND sign_sum10 >= 0 AND sign_sum10 < 3"""

LONG_REGIMES = "WITH " + _over(ROLLING_CONCENTRATION, "rc") + """,
""" + _over(MOVING_AVERAGES, "ma") + """,
seq AS (
  SELECT r.symbol, r.trade_date, r.conc, m.close, m.ma20,
         row_number() OVER (PARTITION BY r.symbol ORDER BY r.trade_date) AS idx,
         count(*) OVER (PARTITION BY r.symbol) AS n
  FROM rc r JOIN ma m USING (symbol, trade_date)
),
neg AS (
  SELECT symbol, idx, idx - row_number() OVER (PARTITION BY symbol ORDER BY idx) AS g FROM seq WHERE conc < 0
),
runs AS (SELECT symbol, min(idx) AS a, max(idx) AS b FROM neg GROUP BY symbol, g)
SELECT r.symbol, s.trade_date AS start_date, e.trade_date AS end_date, CAST(r.b - r.a + 1 AS INT) AS length,
       s.close AS start_close, e.close AS end_close, s.ma20 AS start_ma20, e.ma20 AS end_ma20, l.ma20 AS ma20_later
FROM runs r
JOIN seq s ON s.symbol = r.symbol AND s.idx = r.a - 1
JOIN seq e ON e.symbol = r.symbol AND e.idx = least(r.b + 1, e.n)
JOIN seq l ON l.symbol = r.symbol AND l.idx = least(e.idx + 30, l.n)
WHERE s.conc > 0 AND r.b - r.a + 1 > 20 AND (e.ma20 - s.ma20) / e.ma20 < 0"""


# The cross date is looked up among the runs themselves, not in a frame of rows.
REGIME_HISTORY = "WITH " + _over(ROLLING_CONCENTRATION, "rc") + """,
""" + _over(MOVING_AVERAGES, "ma") + """,
seq AS (
  SELECT r.symbol, r.trade_date, sign(r.conc) AS s, m.close, m.ma20,
         row_number() OVER (PARTITION BY r.symbol ORDER BY r.trade_date) AS idx,
         count(*) OVER (PARTITION BY r.symbol) AS n
  FROM rc r JOIN ma m USING (symbol, trade_date)
),
signed AS (
  SELECT symbol, s, idx, idx - row_number() OVER (PARTITION BY symbol, s ORDER BY idx) AS g FROM seq WHERE s <> 0
),
runs AS (SELECT symbol, s, min(idx) AS a, max(idx) AS b FROM signed GROUP BY symbol, s, g),
turned AS (
  SELECT o.symbol, o.s, o.b, x.trade_date
  FROM runs o JOIN seq x ON x.symbol = o.symbol AND x.idx = o.b JOIN seq y ON y.symbol = o.symbol AND y.idx = o.b + 1
  WHERE o.b - o.a + 1 >= 20 AND y.s = -o.s
),
crosses AS (
  SELECT r.symbol, r.a, max(t.trade_date) AS cross_date
  FROM runs r JOIN turned t ON t.symbol = r.symbol AND t.s = -r.s AND t.b <= r.a - 1 AND t.b - 19 >= r.a + 1 - 87
  WHERE r.a + 1 >= 90 GROUP BY ALL
)
SELECT r.symbol, s.trade_date AS start_date, e.trade_date AS end_date,
       CASE WHEN r.s < 0 THEN 'negative' ELSE 'positive' END AS regime, CAST(r.b - r.a + 1 AS INT) AS length,
       s.close AS start_close, e.close AS end_close, s.ma20 AS start_ma20, e.ma20 AS end_ma20, l.ma20 AS ma20_later,
       (e.ma20 - s.ma20) / nullif(e.ma20, 0) < 0 AS ma20_fell, c.cross_date
FROM runs r
JOIN seq s ON s.symbol = r.symbol AND s.idx = r.a - 1
JOIN seq e ON e.symbol = r.symbol AND e.idx = least(r.b + 1, e.n)
JOIN seq l ON l.symbol = r.symbol AND l.idx = least(e.idx + 30, l.n)
LEFT JOIN crosses c ON c.symbol = r.symbol AND c.a = r.a
WHERE s.s = -r.s AND r.b - r.a + 1 > 20"""

BROKER_TRACK_RECORD = _with("""
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS idx FROM bars)""", """
ahead AS (
  SELECT b.symbol, b.trade_date, b.close, max(n.close) AS hi, min(n.close) AS lo
  FROM numbered b JOIN numbered n ON n.symbol = b.symbol AND n.idx BETWEEN b.idx AND b.idx + 59
  WHERE b.close > 0 GROUP BY ALL
)""", """
picks AS (
  SELECT symbol, trade_date, broker_id FROM broker_daily WHERE net_shares > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY net_shares DESC, broker_id) <= 15
)""", """
scored AS (
  SELECT p.broker_id, p.symbol, a.close, a.hi, a.lo, 100 * a.lo > 89 * a.close AND 10 * a.hi > 12 * a.close AS win
  FROM picks p JOIN ahead a USING (symbol, trade_date)
)""") + """
SELECT broker_id, count(*) AS picks, count(DISTINCT symbol) AS symbols, count(*) FILTER (win) AS wins,
       avg(CASE WHEN win THEN hi ELSE lo END::DOUBLE / close::DOUBLE - 1) AS mean_outcome
FROM scored GROUP BY broker_id"""


# Indicators of every session on or before 2024-12-31, as the screens read them.
FEATURE_CTES = _with(
    f"""
f1 AS (
  SELECT symbol, trade_date, open, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) - 1 AS age,
         {_mean('close', 5)} AS ma5, {_mean('close', 10)} AS ma10, {_mean('close', 20)} AS ma20,
         {_mean('close', 60)} AS ma60,
         CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(CAST(close AS DOUBLE)) OVER w20 END AS sd20,
         CASE WHEN count(volume) OVER prev5 = 5 AND avg(volume) OVER prev5 <> 0
              THEN volume / avg(volume) OVER prev5 END AS vol_ratio,
         CASE WHEN count(volume) OVER w5 = 5 THEN avg(volume) OVER w5 END AS vol5
  FROM bars WHERE trade_date <= DATE '2024-12-31'
  WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         prev5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)""",
    """
f2 AS (
  SELECT *,
         (close - ma10) / nullif(ma10, 0) AS bias10, (close - ma20) / nullif(ma20, 0) AS bias20,
         (close - ma60) / nullif(ma60, 0) AS bias60, (ma20 - ma5) / nullif(ma5, 0) AS gap20,
         (ma60 - close) / nullif(close, 0) AS dist60,
         (ma60 - lag(ma60) OVER w) / nullif(ma60, 0) AS slope60,
         ma20 + 2 * sd20 AS upper, ma20 - 2 * sd20 AS lower,
         ma20 + 1.2 * sd20 AS upper12, ma20 - 1.2 * sd20 AS lower12,
         round_even(4 * sd20 / nullif(ma20, 0) * 100, 0) / 100 AS bw2,
         CAST(round_even(round_even(2.4 * sd20 / nullif(ma20, 0) * 100, 0) / 100 * 100, 0) AS BIGINT) AS bw2h12
  FROM f1 WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)""",
    """
feat AS (
  SELECT *,
         (close - lower) / nullif(upper - lower, 0) AS pctb_close,
         (close - lower12) / nullif(upper12 - lower12, 0) AS pctb_close12,
         (open - lower12) / nullif(upper12 - lower12, 0) AS pctb_open12,
         CASE WHEN count(bw2h12) OVER w10 = 10 THEN sum(bw2h12) OVER w10 END AS bw2_sum10
  FROM f2 WINDOW w10 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)""",
)

SQUEEZE_BREAKOUTS = FEATURE_CTES + """
SELECT symbol, trade_date, close, pctb_close12 AS pctb_close, vol_ratio, bw2_sum10 / 1000.0 AS bw2_ma10
FROM feat
WHERE age < 119 AND pctb_open12 < 1 AND pctb_close12 > 0.8 AND pctb_close12 <= 1.1
  AND vol_ratio > 1 AND vol_ratio < 5 AND bw2_sum10 <= 70"""

SQUEEZE_LENGTH = FEATURE_CTES + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS i FROM feat),
latest AS (
  SELECT symbol, max(trade_date) AS breakout_date FROM numbered
  WHERE age < 119 AND pctb_open12 < 1 AND pctb_close12 > 0.8 AND pctb_close12 <= 1.1
    AND vol_ratio > 1 AND vol_ratio < 5 AND bw2_sum10 <= 70
  GROUP BY symbol
),
at_break AS (SELECT n.symbol, n.trade_date AS breakout_date, n.i FROM numbered n JOIN latest l
             ON l.symbol = n.symbol AND l.breakout_date = n.trade_date),
last_fail AS (
  SELECT a.symbol, a.breakout_date, a.i, max(n.i) AS f
  FROM at_break a LEFT JOIN numbered n
    ON n.symbol = a.symbol AND n.i < a.i AND NOT coalesce(n.bw2_sum10 <= 100, false)
  GROUP BY ALL
)
SELECT symbol, breakout_date, CAST(least(i - 1 - coalesce(f, 0), 89) AS INT) AS squeeze_sessions FROM last_fail"""

FALLING_MA_TOUCH_SCREEN = FEATURE_CTES + """,
marked AS (
  SELECT *, sum(CASE WHEN slope60 <= -0.001 THEN 1 ELSE 0 END)
              OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS falling
  FROM feat
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rk
                 FROM marked WHERE dist60 > -0.01 AND dist60 <= 0.01)
  WHERE rk = 1
)
SELECT symbol, trade_date, close, dist60 FROM latest
WHERE falling = 5 AND vol5 > 200000 AND close > 10 AND age < 9"""

SQUEEZE_SCREEN = FEATURE_CTES + """
SELECT symbol, max(bw2) AS max_bw2 FROM feat WHERE age < 5
GROUP BY symbol HAVING count(*) = 5 AND count(*) FILTER (WHERE bw2 < 0.05) = 5"""

PRICE_RANGE_SCREEN = FEATURE_CTES + """
SELECT a.symbol, a.trade_date, a.ma20, b.ma20 AS ma20_base
FROM feat a JOIN feat b ON a.symbol = b.symbol AND a.age = 0 AND b.age = 18
WHERE a.ma20 BETWEEN 20 AND 50 AND a.ma20 <= 1.02 * b.ma20"""

VOLUME_BREAKOUTS = FEATURE_CTES + """
SELECT symbol, trade_date, close, pctb_close, vol_ratio FROM feat
WHERE age <= 120 AND pctb_close > 1 AND vol_ratio > 1.5 AND pctb_close * vol_ratio > 1"""

SIGNAL_TRAILING_EXTREMES = "WITH " + _over(SIGN_FLIP_SIGNALS, "sig") + ", " + _over(ROLLING_CONCENTRATION, "rc") + """,
""" + BASE_CTES.strip().rstrip(",") + """,
cseq AS (SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS ci FROM rc),
starts AS (
  SELECT * FROM (
    SELECT s.symbol, s.trade_date, c.ci, lag(c.ci) OVER (PARTITION BY s.symbol ORDER BY c.ci) AS prev
    FROM sig s JOIN cseq c USING (symbol, trade_date))
  WHERE prev IS NULL OR ci - prev <> 1
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bi FROM bars),
back AS (
  SELECT st.symbol, st.trade_date AS anchor, n.trade_date, n.close
  FROM starts st JOIN numbered a ON a.symbol = st.symbol AND a.trade_date = st.trade_date
  JOIN numbered n ON n.symbol = st.symbol AND n.bi BETWEEN a.bi - 19 AND a.bi
)
SELECT symbol, anchor AS trade_date, max(close) AS max_close,
       first(trade_date ORDER BY close DESC, trade_date DESC) AS max_date,
       min(close) AS min_close, first(trade_date ORDER BY close ASC, trade_date DESC) AS min_date,
       (max(close) - min(close))::DOUBLE / min(close)::DOUBLE AS rise
FROM back GROUP BY symbol, anchor"""

MARGIN_DIP_ENDS = "WITH " + _over(MARGIN_COST, "mc") + """,
means AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos,
         CASE WHEN count(ratio) OVER w = 10 AND count(cost) OVER w = 10 THEN avg(ratio) OVER w END AS ratio_mean
  FROM mc WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
dips AS (SELECT *, (ratio_mean - ratio) / ratio AS dip FROM means WHERE ratio <> 0 AND (ratio_mean - ratio) / ratio > 0.06)
SELECT d.symbol, d.trade_date, d.ratio, d.cost, d.dip FROM dips d
WHERE NOT EXISTS (SELECT 1 FROM dips e WHERE e.symbol = d.symbol AND e.pos = d.pos + 1)"""


PRICE_INDICATORS = "WITH " + _over(MOVING_AVERAGES, "ma") + """,
lagged AS (
  SELECT *, lag(ma60) OVER w AS ma60_prev, lag(close) OVER w AS close_prev,
         lag(ma20, 1) OVER w AS m, lag(ma20, 6) OVER w AS m5
  FROM ma WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)"""

PRICE_SLOPES = PRICE_INDICATORS + """
SELECT symbol, trade_date,
       (ma60 - ma60_prev) / nullif(ma60, 0) AS slope60,
       (close - close_prev)::DOUBLE / nullif(close, 0)::DOUBLE AS close_change,
       round_even((m - m5) / nullif(m5, 0) * 10000, 0) / 10000 AS ma20_slope5
FROM lagged"""

MA_DEVIATION = PRICE_INDICATORS + """
SELECT symbol, trade_date,
       (close - ma5) / nullif(ma5, 0) AS bias5, (close - ma10) / nullif(ma10, 0) AS bias10,
       (close - ma20) / nullif(ma20, 0) AS bias20, (close - ma60) / nullif(ma60, 0) AS bias60,
       (ma10 - ma5) / nullif(ma5, 0) AS gap10, (ma20 - ma5) / nullif(ma5, 0) AS gap20,
       (ma60 - ma5) / nullif(ma5, 0) AS gap60, (ma60 - close) / nullif(close, 0) AS dist60
FROM lagged"""

BAND_POSITION = "WITH " + _over(BOLLINGER_BANDS, "bb") + """,
""" + BASE_CTES.strip().rstrip(",") + """
SELECT bb.symbol, bb.trade_date,
       (bb.close - bb.lower) / nullif(bb.upper - bb.lower, 0) AS pctb_close,
       (b.open - bb.lower) / nullif(bb.upper - bb.lower, 0) AS pctb_open,
       (bb.upper - lag(bb.upper) OVER (PARTITION BY bb.symbol ORDER BY bb.trade_date)) / nullif(bb.upper, 0) AS upper_slope
FROM bb JOIN bars b USING (symbol, trade_date)"""

BANDWIDTH_STATS = "WITH " + _over(BOLLINGER_BANDS, "bb") + """
SELECT symbol, trade_date,
       CASE WHEN count(bw) OVER w5 = 5 THEN avg(bw) OVER w5 END AS bw_ma5,
       CASE WHEN count(bw) OVER w10 = 10 THEN avg(bw) OVER w10 END AS bw_ma10,
       CASE WHEN count(bw) OVER w10 = 10 THEN round_even(stddev_samp(bw) OVER w10 * 100, 0) / 100 END AS bw_sd10
FROM bb
WINDOW w5 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w10 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

TOP_FLOW_RATIO = "WITH " + _over(DAILY_TOP_FLOW, "tf") + """,
means AS (
  SELECT *, CASE WHEN count(top_buy) OVER w = 5 THEN avg(top_buy) OVER w END AS buy_prev_mean,
            CASE WHEN count(top_sell) OVER w = 5 THEN avg(top_sell) OVER w END AS sell_prev_mean
  FROM tf WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, trade_date, top_buy, top_sell, buy_prev_mean, sell_prev_mean,
       top_buy / nullif(buy_prev_mean, 0) AS buy_ratio, top_sell / nullif(sell_prev_mean, 0) AS sell_ratio
FROM means"""

ACCUMULATION_SIGNALS = "WITH " + _over(CONCENTRATION_SLOPE, "cs") + ", " + _over(BANDWIDTH_STATS, "bs") + """
SELECT symbol, trade_date, conc, slope5, bw_ma10 FROM cs JOIN bs USING (symbol, trade_date)
WHERE conc >= 0 AND conc < 0.05 AND slope5 >= 0.01 AND bw_ma10 <= 0.2"""

SIGNAL_EPISODES = "WITH " + _over(ACCUMULATION_SIGNALS, "acc") + ", " + _over(ROLLING_CONCENTRATION, "rc") + """,
cseq AS (SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS ci FROM rc),
placed AS (
  SELECT a.symbol, a.trade_date, c.ci - row_number() OVER (PARTITION BY a.symbol ORDER BY c.ci) AS g
  FROM acc a JOIN cseq c USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS episode_start, max(trade_date) AS episode_end, CAST(count(*) AS INT) AS signals
FROM placed GROUP BY symbol, g"""

TREND_SEGMENTS = "WITH " + _over(RECOVERY_INTERVALS, "iv") + ", " + _over(PRICE_SLOPES, "ps") + """,
rows AS (
  SELECT iv.symbol, iv.start_date, iv.end_date, ps.trade_date, ps.ma20_slope5,
         row_number() OVER (PARTITION BY iv.symbol, iv.end_date ORDER BY ps.trade_date) AS s,
         count(*) OVER (PARTITION BY iv.symbol, iv.end_date) AS n
  FROM iv JOIN ps ON ps.symbol = iv.symbol AND ps.trade_date >= iv.start_date AND ps.trade_date < iv.end_date
),
cands AS (
  SELECT *, lag(s) OVER (PARTITION BY symbol, end_date ORDER BY s) AS prev
  FROM rows WHERE s = 1 OR s = n OR abs(ma20_slope5) <= 0.002
),
pivots AS (
  SELECT *, lead(s) OVER (PARTITION BY symbol, end_date ORDER BY s) AS next_s,
         lead(trade_date) OVER (PARTITION BY symbol, end_date ORDER BY s) AS segment_end
  FROM cands WHERE prev IS NULL OR s - prev >= 3
)
SELECT p.symbol, p.start_date, p.end_date, p.trade_date AS segment_start, p.segment_end,
       CAST(count(*) FILTER (WHERE r.ma20_slope5 > 0) AS INT) AS rising,
       CAST(count(*) FILTER (WHERE NOT coalesce(r.ma20_slope5 > 0, false)) AS INT) AS other
FROM pivots p JOIN rows r ON r.symbol = p.symbol AND r.end_date = p.end_date AND r.s BETWEEN p.s AND p.next_s
WHERE p.next_s IS NOT NULL
GROUP BY p.symbol, p.start_date, p.end_date, p.trade_date, p.segment_end"""

READ_WATCH_RULES = r"""
WITH t AS (
  SELECT rule_id,
         regexp_replace(symbol, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS sym,
         regexp_replace(start_date, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS sd,
         regexp_replace(range_days, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS rd,
         regexp_replace(threshold, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS th,
         regexp_replace(action, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS action
  FROM watch_rules
)
SELECT rule_id, nullif(sym, '') AS symbol,
       CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR regexp_full_match(sd, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
            THEN TRY_CAST(replace(sd, '/', '-') AS DATE) END AS start_date,
       CASE WHEN rd IS NULL OR rd = '' THEN 10 WHEN regexp_full_match(rd, '[+-]?[0-9]+') THEN TRY_CAST(rd AS INT) END AS range_days,
       CASE WHEN th IS NULL OR th = '' THEN 10.0
            WHEN regexp_full_match(th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(th AS DOUBLE) END AS threshold,
       action
FROM t"""


def _dip_ends(window: int, gap: str, source: str = "mc") -> str:
    """Dip-run ends of margin cost rows ``source`` for one window and gap, with their close."""
    return f"""
SELECT d.symbol, d.trade_date, d.ratio, d.cost, d.close, d.dip FROM (
  SELECT *, (ratio_mean - ratio) / ratio AS dip FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos,
           CASE WHEN count(ratio) OVER w = {window} AND count(cost) OVER w = {window} THEN avg(ratio) OVER w END AS ratio_mean
    FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW))
  WHERE ratio <> 0 AND (ratio_mean - ratio) / ratio > {gap}) d
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos,
           CASE WHEN count(ratio) OVER w = {window} AND count(cost) OVER w = {window} THEN avg(ratio) OVER w END AS ratio_mean,
           ratio
    FROM {source} WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)) e
  WHERE e.symbol = d.symbol AND e.pos = d.pos + 1 AND e.ratio <> 0 AND (e.ratio_mean - e.ratio) / e.ratio > {gap})"""


def _adaptive(window: int, days: int, target: int = 100) -> str:
    steps = "\nUNION ALL\n".join(
        f"SELECT *, {s} AS step FROM ({_dip_ends(window, f'{10 - s}/100.0')}) "
        f"WHERE trade_date BETWEEN DATE '2024-12-31' - INTERVAL {days} DAY AND DATE '2024-12-31' AND ratio BETWEEN 80 AND 130"
        for s in range(10)
    )
    return f"""
SELECT symbol, trade_date, cost, ratio, close, (10 - first_step) / 100.0 AS first_gap FROM (
  SELECT symbol, trade_date, min(step) AS first_step, min(cost) AS cost, min(ratio) AS ratio, min(close) AS close
  FROM ({steps}) GROUP BY symbol, trade_date)
WHERE first_step <= (
  SELECT coalesce(min(step), 9) FROM (
    SELECT s.step, (SELECT count(DISTINCT (symbol, trade_date)) FROM ({steps}) u WHERE u.step <= s.step) AS n
    FROM range(10) s(step)) WHERE n >= {target})"""


ADAPTIVE_STRESS_SCREEN = "WITH " + _over(MARGIN_COST, "mc") + "\n" + _adaptive(10, 10)

MARGIN_STRESS_SCREEN = "WITH " + _over(MARGIN_COST, "mc") + """
SELECT symbol, trade_date, cost, ratio, close FROM (""" + _dip_ends(10, "0.06") + """)
WHERE trade_date BETWEEN DATE '2024-12-31' - INTERVAL 10 DAY AND DATE '2024-12-31' AND ratio BETWEEN 80 AND 130"""

MARGIN_DIP_ENDS_LEGACY = "WITH " + _over(MARGIN_COST, "mc") + """,
dips AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos,
           CASE WHEN count(ratio) OVER w = 10 AND count(cost) OVER w = 10 THEN avg(ratio) OVER w END AS ratio_mean
    FROM mc WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
  WHERE ratio <> 0 AND (ratio_mean - ratio) / ratio > 0.06
),
marked AS (
  SELECT *, (ratio_mean - ratio) / ratio AS dip,
         NOT EXISTS (SELECT 1 FROM dips e WHERE e.symbol = d.symbol AND e.pos = d.pos + 1) AS is_end,
         row_number() OVER (PARTITION BY symbol ORDER BY pos) AS n
  FROM dips d
),
per_symbol AS (
  SELECT symbol, count(*) FILTER (WHERE is_end) AS runs, bool_or(is_end) FILTER (WHERE n = 2) AS second_ends
  FROM marked GROUP BY symbol
)
SELECT m.symbol, m.trade_date, m.ratio, m.cost, m.dip FROM marked m JOIN per_symbol p USING (symbol)
WHERE p.runs > 1 AND (m.is_end OR (m.n = 1 AND coalesce(p.second_ends, false)))"""

WATCH_RULE_CHECK = "WITH " + _over(READ_WATCH_RULES, "rules") + ", " + _over(MARGIN_COST, "mc") + """,
state AS (SELECT symbol, trade_date, ratio FROM mc WHERE ratio IS NOT NULL),
extreme AS (
  SELECT rule_id, symbol, trade_date, ratio FROM (
    SELECT r.rule_id, s.symbol, s.trade_date, s.ratio,
           row_number() OVER (PARTITION BY r.rule_id ORDER BY CASE WHEN r.action = 'lowest' THEN s.ratio ELSE -s.ratio END,
                              s.trade_date) AS rk
    FROM rules r JOIN state s ON s.symbol = r.symbol AND s.trade_date > r.start_date
    WHERE r.action IN ('lowest', 'highest'))
  WHERE rk <= 2
),
level AS (
  SELECT r.rule_id, s.symbol, s.trade_date, s.ratio
  FROM rules r JOIN state s ON s.symbol = r.symbol AND s.trade_date > r.start_date
       AND s.trade_date <= r.start_date + r.range_days
  WHERE (r.action = 'low' AND s.ratio <= r.threshold) OR (r.action = 'high' AND s.ratio >= r.threshold)
),
lows AS (
  SELECT symbol, trade_date, ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ratio, trade_date) AS rk FROM state) WHERE rk = 1
),
market AS (
  SELECT r.rule_id, l.symbol, l.trade_date, l.ratio
  FROM rules r JOIN lows l ON l.trade_date > r.start_date WHERE r.action = 'find_all_lowest'
),
hits AS (SELECT * FROM extreme UNION ALL SELECT * FROM level UNION ALL SELECT * FROM market)
SELECT r.rule_id, r.action, h.symbol, h.trade_date, h.ratio FROM rules r LEFT JOIN hits h USING (rule_id)"""

CONCENTRATION_WIDE = _with(
    """
bars_w AS (SELECT symbol, trade_date, close, volume FROM bars)"""
) + """,
c15 AS (""" + rolling_concentration_sql(20, 15) + """),
c30 AS (""" + rolling_concentration_sql(20, 30) + """),
c60 AS (""" + rolling_concentration_sql(20, 60) + """)
SELECT b.symbol, b.trade_date, b.close, b.volume, c15.conc AS conc15, c30.conc AS conc30, c60.conc AS conc60
FROM bars_w b JOIN c15 USING (symbol, trade_date) JOIN c30 USING (symbol, trade_date) JOIN c60 USING (symbol, trade_date)
WHERE c15.conc IS NOT NULL AND c30.conc IS NOT NULL AND c60.conc IS NOT NULL"""

REBUILD_CONCENTRATION_VARIANT = rolling_concentration_sql(20, 60)

UPDATE_MARGIN_STATE = "WITH " + _over(MARGIN_COST, "mc") + """
SELECT symbol, trade_date, buy, sell, prev_balance, balance, cost, ratio FROM mc"""

STALE_SYMBOLS = "WITH " + _over(ROLLING_CONCENTRATION, "rc") + ", " + BASE_CTES.strip().rstrip(",") + """
SELECT b.symbol, b.last_bar_date, c.last_derived_date
FROM (SELECT symbol, max(trade_date) AS last_bar_date FROM bars GROUP BY symbol) b
LEFT JOIN (SELECT symbol, max(trade_date) AS last_derived_date FROM rc GROUP BY symbol) c USING (symbol)
WHERE c.last_derived_date IS NULL OR c.last_derived_date <> b.last_bar_date"""

UPDATE_BROKER_DAILY = _with(
    """
cutoff AS (
  SELECT symbol, min(trade_date) AS cutoff FROM (
    SELECT symbol, trade_date, row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS rk FROM bars)
  WHERE rk <= 120 GROUP BY symbol
)"""
) + """
SELECT d.* FROM broker_daily d JOIN bars b USING (symbol, trade_date) JOIN cutoff c USING (symbol)
WHERE d.trade_date >= c.cutoff"""

INGEST_BROKER_REPORTS = r"""
WITH once AS (
  SELECT DISTINCT file_path, line_no, regexp_replace(line, '[\s\x{3000}\x{00A0}]+$', '') AS line FROM report_lines
),
headed AS (
  SELECT *, min(CASE WHEN starts_with(line, '序號') THEN line_no END) OVER (PARTITION BY file_path) AS header FROM once
),
data AS (SELECT file_path, string_split(line, ',') AS f FROM headed WHERE line_no > header),
halves AS (
  SELECT file_path, f[1] AS seq, f[2] AS label, f[3] AS price, f[4] AS buy, f[5] AS sell FROM data
  UNION ALL
  SELECT file_path, f[7], f[8], f[9], f[10], f[11] FROM data
)
SELECT regexp_extract(file_path, '([^/]+)\.[^/.]+$', 1) AS symbol,
       CAST(regexp_extract(file_path, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$', 1) AS DATE) AS trade_date,
       CAST(trim(seq) AS BIGINT) AS seq,
       regexp_replace(label, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS broker_label,
       TRY_CAST(nullif(trim(price), '') AS DECIMAL(12,2)) AS price,
       TRY_CAST(nullif(trim(buy), '') AS BIGINT) AS buy_shares,
       TRY_CAST(nullif(trim(sell), '') AS BIGINT) AS sell_shares
FROM halves WHERE regexp_full_match(trim(coalesce(seq, '')), '[+-]?[0-9]+')"""


def _scored(lookback: int) -> str:
    """Recovery intervals with the given look-back, scored with end close, outcome and breaches."""
    base = _cut_sequence(lookback) + """,
""" + BASE_CTES.strip().rstrip(",") + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS bidx FROM bars),
ahead AS (
  SELECT i.symbol, i.end_date, e.close AS end_close, max(n.close) AS hi, min(n.close) AS lo,
         first(n.trade_date ORDER BY n.close DESC, n.trade_date) AS hi_date,
         first(n.trade_date ORDER BY n.close ASC, n.trade_date) AS lo_date
  FROM intervals i JOIN numbered e ON e.symbol = i.symbol AND e.trade_date = i.end_date
  JOIN numbered n ON n.symbol = i.symbol AND n.bidx BETWEEN e.bidx AND e.bidx + 59
  GROUP BY ALL
),
b20 AS (
  SELECT symbol, trade_date, close, """ + _mean("close", 20) + """ AS ma20,
         CASE WHEN count(close) OVER w = 20 THEN stddev_samp(CAST(close AS DOUBLE)) OVER w END AS sd20
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
bands AS (SELECT *, ma20 - 2 * sd20 AS lower, CASE WHEN ma20 = 0 THEN NULL ELSE 4 * sd20 / ma20 END AS bw FROM b20),
breach AS (
  SELECT i.symbol, i.start_date, i.end_date, CAST(count(*) AS INT) AS sessions,
         CAST(count(*) FILTER (WHERE coalesce(b.close < b.lower, false)) AS INT) AS breaches,
         first(b.ma20 ORDER BY b.trade_date) FILTER (WHERE coalesce(b.close < b.lower, false)) AS first_ma,
         first(b.ma20 ORDER BY b.trade_date DESC) FILTER (WHERE coalesce(b.close < b.lower, false)) AS last_ma,
         max(b.bw) FILTER (WHERE b.trade_date = i.end_date) AS bw_end
  FROM intervals i JOIN bands b ON b.symbol = i.symbol AND b.trade_date BETWEEN i.start_date AND i.end_date
  GROUP BY ALL
)"""
    return base + """,
scored AS (
  SELECT i.symbol, i.start_date, i.end_date, i.duration, a.end_close,
         CASE WHEN abs(a.lo::DOUBLE / a.end_close::DOUBLE - 1) < 0.11 AND a.hi::DOUBLE / a.end_close::DOUBLE - 1 > 0.2
              THEN a.hi::DOUBLE / a.end_close::DOUBLE - 1 ELSE a.lo::DOUBLE / a.end_close::DOUBLE - 1 END AS outcome,
         CASE WHEN abs(a.lo::DOUBLE / a.end_close::DOUBLE - 1) < 0.11 AND a.hi::DOUBLE / a.end_close::DOUBLE - 1 > 0.2
              THEN a.hi_date ELSE a.lo_date END AS outcome_date,
         b.sessions, b.breaches, b.breaches / b.sessions AS breach_share,
         CAST(CASE WHEN b.breaches = 0 THEN 0 WHEN b.first_ma > b.last_ma THEN 1 ELSE -1 END AS INT) AS direction,
         b.bw_end
  FROM intervals i JOIN ahead a USING (symbol, end_date) JOIN breach b USING (symbol, start_date, end_date)
)"""


RECOVERY_EVENT_STUDY = _scored(100) + "\nSELECT * FROM scored"

RECOVERY_SCREEN = _scored(100) + "\nSELECT symbol, end_date, end_close FROM scored WHERE bw_end < 2 AND end_close > 30"

RECOVERY_ALERT = "WITH " + _over(RECOVERY_SCREEN, "screen") + """,
runs AS (SELECT * FROM published_signals WHERE report = 'recovery'),
old AS (
  SELECT symbol, signal_date AS end_date, min(close) AS old_close FROM runs
  WHERE published_at = (SELECT max(published_at) FROM runs) GROUP BY ALL
)
SELECT coalesce(s.symbol, o.symbol) AS symbol, coalesce(s.end_date, o.end_date) AS end_date,
       coalesce(s.end_close, o.old_close) AS end_close,
       CASE WHEN o.symbol IS NULL THEN 'added' ELSE 'removed' END AS change
FROM screen s FULL OUTER JOIN old o ON s.symbol = o.symbol AND s.end_date = o.end_date
WHERE (s.symbol IS NULL OR o.symbol IS NULL) AND (SELECT count(*) FROM screen) > 0"""

BREAKOUT_PULLBACK_SCREEN = "WITH " + _over(SQUEEZE_BREAKOUTS, "sb") + """,
""" + FEATURE_CTES.removeprefix("WITH ") + """,
latest AS (
  SELECT symbol, max(trade_date) AS breakout_date, first(close ORDER BY trade_date DESC) AS breakout_close
  FROM sb GROUP BY symbol
)
SELECT l.symbol, l.breakout_date, l.breakout_close, f.close, f.bias20
FROM latest l JOIN feat f ON f.symbol = l.symbol AND f.age = 0
WHERE f.bias20 < 0.01 AND f.close > l.breakout_close"""

MA_PULLBACK_SCREEN = FEATURE_CTES + """
SELECT symbol, trade_date, close, bias10, bias60 FROM feat
WHERE age < 4 AND bias10 > -0.02 AND bias10 < -0.001 AND bias60 > -0.009 AND bias60 <= 0
  AND close > 10 AND close < 30 AND ma20 < ma60"""

MA_CONVERGENCE_SCREEN = FEATURE_CTES + """,
hits AS (
  SELECT * FROM (SELECT *, lag(bias60) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_bias60 FROM feat)
  WHERE age < 19 AND abs(gap20) < 0.01 AND bias60 > 0.001 AND bias60 < 0.02 AND slope60 > 0.0005
    AND close > 12 AND close < 35 AND bias60 < prev_bias60
)
SELECT symbol, trade_date, close, bias60, CAST(count(*) OVER (PARTITION BY symbol) AS INT) AS matches FROM hits
QUALIFY count(*) OVER (PARTITION BY symbol) > 5"""

RECENT_EPISODES = "WITH " + _over(SIGNAL_EPISODES, "ep") + ", " + BASE_CTES.strip().rstrip(",") + """
SELECT e.symbol, e.episode_start, b.close AS start_close FROM ep e JOIN bars b ON b.symbol = e.symbol AND b.trade_date = e.episode_start
WHERE e.episode_start > DATE '2024-12-31' - INTERVAL 120 DAY AND e.episode_start <= DATE '2024-12-31'"""

READ_BROKER_NET_JSON = r"""
WITH files AS (
  SELECT regexp_extract(path, 'net/[^/]+/([^/]+)\.json$', 1) AS symbol,
         CAST(regexp_extract(path, 'net/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS trade_date,
         CAST(json_extract(body, '$.rows') AS BIGINT) AS n,
         CAST(json_extract(body, '$.data') AS JSON[]) AS data
  FROM landed_files WHERE kind = 'broker_net_json'
),
rows AS (
  SELECT symbol, trade_date, unnest(range(1, len(data) + 1)) AS row_no, unnest(data) AS r FROM files
  WHERE NOT coalesce(n = 0 OR n > 3000, false)
)
SELECT symbol, trade_date, CAST(row_no AS INT) AS row_no, trim(r->>0) AS broker_id,
       CAST(r->>1 AS DECIMAL(24,2)) AS net_amount, CAST(CAST(r->>2 AS DECIMAL(38,6)) AS BIGINT) AS net_shares,
       CAST(r->>3 AS DOUBLE) AS buy_avg, CAST(r->>4 AS DOUBLE) AS sell_avg
FROM rows"""

# Symbols of the listing pages between the stock and warrant section rows.
LISTING_CTES = r"""
rows AS (
  SELECT path, unnest(range(1, len(trs) + 1)) AS row_no, unnest(trs) AS tr FROM (
    SELECT path, regexp_extract_all(body, '(?is)<tr[^>]*>(.*?)</tr>', 1) AS trs FROM landed_files WHERE kind = 'listing_html')
),
cells AS (
  SELECT path, row_no,
         list_transform(regexp_extract_all(tr, '(?is)<td[^>]*>(.*?)</td>', 1),
                        lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'),
                                            '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g')) AS cells
  FROM rows
),
marks AS (
  SELECT path, min(row_no) FILTER (WHERE cells[1] = '股票') AS head FROM cells GROUP BY path
),
tails AS (
  SELECT c.path, m.head, min(c.row_no) FILTER (WHERE c.cells[1] = '上市認購(售)權證' AND c.row_no > m.head) AS tail
  FROM cells c JOIN marks m USING (path) GROUP BY c.path, m.head
),
listed AS (
  SELECT c.path, c.row_no, c.cells[1] AS first FROM cells c JOIN tails t USING (path)
  WHERE c.row_no > t.head AND (t.tail IS NULL OR c.row_no < t.tail) AND len(c.cells) > 1
)
"""

READ_SECURITY_LISTING = "WITH " + LISTING_CTES.strip() + r"""
SELECT regexp_extract(first, '^([^\s\x{3000}\x{00A0}]+)', 1) AS symbol,
       regexp_replace(regexp_extract(first, '^[^\s\x{3000}\x{00A0}]+(.*)$', 1),
                      '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS name,
       CAST(row_number() OVER (PARTITION BY path ORDER BY row_no) AS INT) AS position, path
FROM listed"""

REFRESH_UNIVERSE = _with(
    r"""
listed AS (
  SELECT DISTINCT regexp_extract(first, '^([^\s\x{3000}\x{00A0}]+)', 1) AS symbol FROM (
    """ + ("WITH " + LISTING_CTES.strip() + " SELECT first FROM listed") + r"""
  )
)""",
    r"""
watched AS (
  SELECT DISTINCT regexp_replace(entry, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS symbol
  FROM watchlist
)""",
    """
stored AS (SELECT symbol, max(trade_date) AS last_date FROM bars GROUP BY symbol)""",
) + """
SELECT u.symbol, s.last_date, s.last_date IS NULL AS is_new,
       CAST(row_number() OVER (ORDER BY s.last_date IS NULL, s.last_date NULLS LAST, u.symbol) AS INT) AS position
FROM (SELECT symbol FROM stored UNION SELECT symbol FROM watched WHERE symbol <> '') u
JOIN listed l USING (symbol) LEFT JOIN stored s USING (symbol)"""

MISSING_BAR_MONTHS = "WITH " + _over(REFRESH_UNIVERSE, "uni") + ", " + BASE_CTES.strip().rstrip(",") + """,
due AS (
  SELECT u.symbol, max(b.trade_date) + INTERVAL 1 DAY AS f FROM uni u LEFT JOIN bars b USING (symbol) GROUP BY u.symbol
),
typed AS (
  SELECT symbol, CAST(f AS DATE) AS f,
         f IS NULL OR (2024 * 12 + 12) - (year(f) * 12 + month(f)) >= 15 AS bulk
  FROM due WHERE f IS NULL OR f <= DATE '2024-12-31'
)
SELECT symbol, CAST(NULL AS DATE) AS month, true AS bulk FROM typed WHERE bulk
UNION ALL
SELECT symbol, CAST(unnest(generate_series(date_trunc('month', f), DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE), false
FROM typed WHERE NOT bulk"""

READ_VENDOR_BARS = r"""
WITH rows AS (
  SELECT path, unnest(CAST(json_extract(body, '$.datatable.data') AS JSON[])) AS r
  FROM landed_files WHERE kind = 'vendor_json'
)
SELECT path, r->>0 AS ticker, TRY_CAST(r->>1 AS DATE) AS trade_date, TRY_CAST(r->>2 AS DOUBLE) AS open,
       TRY_CAST(r->>3 AS DOUBLE) AS high, TRY_CAST(r->>4 AS DOUBLE) AS low, TRY_CAST(r->>5 AS DOUBLE) AS close,
       CAST(TRY_CAST(r->>6 AS DECIMAL(38,6)) AS BIGINT) AS volume, TRY_CAST(r->>7 AS DOUBLE) AS dividends,
       TRY_CAST(r->>8 AS DOUBLE) AS close_unadj, TRY_CAST(r->>9 AS DATE) AS last_updated
FROM rows"""

READ_BROKER_TRADE_JSON = r"""
WITH files AS (
  SELECT regexp_extract(path, 'json/[^/]+/([^/]+)\.json$', 1) AS symbol,
         CAST(regexp_extract(path, 'json/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS trade_date,
         CAST(json_extract(body, '$.headers') AS VARCHAR[]) AS headers,
         CAST(json_extract(body, '$.data') AS JSON[]) AS data
  FROM landed_files WHERE kind = 'broker_json'
),
rows AS (
  SELECT symbol, trade_date, headers, unnest(range(1, len(data) + 1)) AS seq, unnest(data) AS r FROM files
)
SELECT symbol, trade_date, CAST(seq AS BIGINT) AS seq,
       trim(r->>(list_position(headers, 'Brk') - 1)) AS broker_id,
       TRY_CAST(r->>(list_position(headers, 'Price') - 1) AS DECIMAL(12,2)) AS price,
       CAST(TRY_CAST(r->>(list_position(headers, 'BuyVol') - 1) AS DECIMAL(38,6)) AS BIGINT) AS buy_shares,
       CAST(TRY_CAST(r->>(list_position(headers, 'SellVol') - 1) AS DECIMAL(38,6)) AS BIGINT) AS sell_shares
FROM rows"""


def _rolling_over(daily_filter: str, period: int, k: int) -> str:
    """Rolling concentration over the broker days that pass ``daily_filter`` (a condition on broker_daily d)."""
    kept = f"""
kept_daily AS (
  SELECT d.* FROM broker_daily d JOIN bars b USING (symbol, trade_date)
  WHERE {daily_filter}
)"""
    return rolling_concentration_sql(period, k, daily="kept_daily", extra=kept)


# Broker days kept by the daily job: each symbol's newest 120 bar sessions.
_KEPT = """d.trade_date >= (SELECT min(trade_date) FROM (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date DESC) AS rk FROM bars x WHERE x.symbol = d.symbol)
  WHERE rk <= 120)"""

UPDATE_CONCENTRATION = (
    "SELECT * FROM (" + _rolling_over(_KEPT, 20, 15) + ") UNION ALL SELECT * FROM (" + _rolling_over(_KEPT, 10, 15) + ")"
)

SYMBOL_FEATURE_PANEL = "WITH " + _over(
    FEATURE_CTES.replace("WHERE trade_date <= DATE '2024-12-31'", "") + "\nSELECT * FROM feat", "pf"
) + """,
""" + _over(CONCENTRATION_SLOPE, "cs") + ", " + _over(SIGN_PERSISTENCE, "sp") + ", " + _over(BANDWIDTH_STATS, "bs") + """
SELECT pf.symbol, pf.trade_date, pf.close, pf.volume, pf.ma5, pf.ma20, pf.ma60,
       CASE WHEN pf.ma20 = 0 THEN NULL ELSE 4 * pf.sd20 / pf.ma20 END AS bw, pf.bw2, bs.bw_ma10, pf.vol_ratio,
       cs.conc, cs.slope5, CAST(sp.sign_sum5 AS INT) AS sign_sum5, CAST(sp.sign_sum10 AS INT) AS sign_sum10
FROM pf JOIN bs USING (symbol, trade_date)
LEFT JOIN cs USING (symbol, trade_date) LEFT JOIN sp USING (symbol, trade_date)"""


def _script_list(name: str) -> str:
    return (
        f"string_split(regexp_replace(regexp_extract(body, '{name}\\s*:\\s*\\[([^\\]]*)\\]', 1), "
        "'[\"''\\s]', '', 'g'), ',')"
    )


READ_CHART_BARS = f"""
WITH scripts AS (
  SELECT regexp_extract(path, 'chart/([^/]+)\\.[^/.]+$', 1) AS symbol, fetched_at,
         {_script_list('RPT_TIME')} AS d, {_script_list('開盤價')} AS o, {_script_list('最高價')} AS h,
         {_script_list('最低價')} AS l, {_script_list('收盤價')} AS c, {_script_list('成交量')} AS v
  FROM landed_files WHERE kind = 'chart_script'
),
rows AS (
  SELECT symbol, fetched_at, unnest(d) AS d, unnest(o) AS o, unnest(h) AS h, unnest(l) AS l, unnest(c) AS c,
         unnest(v) AS v
  FROM scripts
)
SELECT symbol, TRY_STRPTIME(d, '%Y/%m/%d')::DATE AS trade_date,
       TRY_CAST(o AS DECIMAL(12,2)) AS open, TRY_CAST(h AS DECIMAL(12,2)) AS high,
       TRY_CAST(l AS DECIMAL(12,2)) AS low, TRY_CAST(c AS DECIMAL(12,2)) AS close,
       CAST(round_even(TRY_CAST(v AS DECIMAL(24,4)), 0) AS BIGINT) * 1000 AS volume, fetched_at
FROM rows WHERE d IS NOT NULL AND d <> ''"""

# Every session d looks back at the sessions up to 120 before it, "back" sessions earlier.
SCREEN_BACKTEST = FEATURE_CTES + """,
n AS (
  SELECT *, row_number() OVER w AS i, lag(bias60) OVER w AS prev_bias60,
         sum(CASE WHEN slope60 <= -0.001 THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS falling
  FROM feat WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
),
pairs AS (
  SELECT d.symbol, d.i, d.close AS close_d, d.bias20 AS bias20_d, d.ma20 AS ma20_d, d.i - s.i AS back, s.* EXCLUDE (symbol, i),
         coalesce(s.pctb_open12 < 1 AND s.pctb_close12 > 0.8 AND s.pctb_close12 <= 1.1 AND s.vol_ratio > 1
                  AND s.vol_ratio < 5 AND s.bw2_sum10 <= 70, false) AS breakout
  FROM n d JOIN n s ON s.symbol = d.symbol AND s.i BETWEEN d.i - 120 AND d.i
),
m AS (
  SELECT symbol, i, {
    'momentum_screen': bool_or(back = 20 AND close_d > close * 1.1),
    'volume_surge_screen': bool_or(back < 10 AND vol_ratio >= 3),
    'ma_pullback_screen': bool_or(back < 4 AND bias10 > -0.02 AND bias10 < -0.001 AND bias60 > -0.009 AND bias60 <= 0
                                  AND close > 10 AND close < 30 AND ma20 < ma60),
    'ma_convergence_screen': count(*) FILTER (back < 19 AND abs(gap20) < 0.01 AND bias60 > 0.001 AND bias60 < 0.02
                                              AND slope60 > 0.0005 AND close > 12 AND close < 35 AND bias60 < prev_bias60) > 5,
    'falling_ma_touch_screen': coalesce(min_by(falling = 5 AND vol5 > 200000 AND close > 10 AND back < 9, back)
                                        FILTER (dist60 > -0.01 AND dist60 <= 0.01), false),
    'price_range_screen': bool_or(back = 18 AND ma20_d BETWEEN 20 AND 50 AND ma20_d <= 1.02 * ma20),
    'sustained_volume_screen': count(*) FILTER (back < 5 AND volume > 200000) = 5,
    'squeeze_screen': count(*) FILTER (back < 5 AND bw2 < 0.05) = 5,
    'squeeze_breakouts': bool_or(back < 119 AND breakout),
    'breakout_pullback_screen': coalesce(any_value(bias20_d) < 0.01 AND any_value(close_d) > min_by(close, back) FILTER (back < 119 AND breakout), false),
    'squeeze_length': bool_or(back < 119 AND breakout),
    'volume_breakouts': bool_or(pctb_close > 1 AND vol_ratio > 1.5)
  } AS screens
  FROM pairs GROUP BY symbol, i
),
inside AS (
  SELECT symbol, i, unnest(map_keys(x)) AS screen, unnest(map_values(x)) AS is_in
  FROM (SELECT symbol, i, map_from_entries([(k, coalesce(json_extract_string(to_json(screens), k) = 'true', false))
                                            FOR k IN json_keys(to_json(screens))]) AS x FROM m)
),
entries AS (
  SELECT symbol, i, screen FROM inside
  QUALIFY is_in AND NOT coalesce(lag(is_in) OVER (PARTITION BY symbol, screen ORDER BY i), false)
),
ahead AS (
  SELECT e.screen, e.symbol, e.i, max(a.close) AS hi, min(a.close) AS lo,
         arg_max(a.trade_date, (a.close, -a.i)) AS hi_date, arg_min(a.trade_date, (a.close, a.i)) AS lo_date
  FROM entries e JOIN n a ON a.symbol = e.symbol AND a.i BETWEEN e.i AND e.i + 59
  GROUP BY ALL
)
SELECT a.screen, a.symbol, n.trade_date AS entry_date, n.close AS entry_close,
       CASE WHEN n.close = 0 THEN NULL WHEN won THEN hi::DOUBLE / n.close::DOUBLE - 1 ELSE lo::DOUBLE / n.close::DOUBLE - 1 END AS outcome,
       CASE WHEN n.close = 0 THEN NULL WHEN won THEN hi_date ELSE lo_date END AS outcome_date
FROM (SELECT ahead.*, hi > n.close * 1.2 AND lo > n.close * 0.89 AS won FROM ahead JOIN n USING (symbol, i)) a JOIN n USING (symbol, i)"""
