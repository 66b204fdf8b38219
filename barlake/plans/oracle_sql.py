"""Shared DuckDB SQL pieces for the reference queries of the plan modules.

Each plan module states what a query returns as one DuckDB statement over the lake's
tables (registered as views under their names); tests run both engines and compare.
These common table expressions parse requests and classify answer rows the same way
the Spark operators do.

NaN tests are written ``isnan([x][1])``: DuckDB folds a bare ``isnan(x)`` to false from
Parquet column statistics, which do not record NaN.
"""

# Requests with parsed date and clean symbol list (order of first appearance kept).
PARSED_REQUESTS_CTE = r"""
req_items AS (
  SELECT request_id,
         upper(regexp_replace(item, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS symbol,
         pos
  FROM (SELECT request_id,
               unnest(string_split(coalesce(tickers, ''), ',')) AS item,
               generate_subscripts(string_split(coalesce(tickers, ''), ','), 1) AS pos
        FROM quote_requests)
),
req_syms AS (
  SELECT request_id, symbol, min(pos) AS pos FROM req_items WHERE symbol <> '' GROUP BY request_id, symbol
),
req_lists AS (
  SELECT request_id, list(symbol ORDER BY pos) AS symbols FROM req_syms GROUP BY request_id
),
parsed AS (
  SELECT r.request_id, r.requested_at, r.trade_date AS trade_date_text, r.tickers, r.ref,
         CASE WHEN regexp_full_match(r.trade_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(r.trade_date, '%Y-%m-%d') AS DATE) END AS date,
         coalesce(l.symbols, CAST([] AS VARCHAR[])) AS symbols
  FROM quote_requests r LEFT JOIN req_lists l USING (request_id)
),
valid AS (
  SELECT * FROM parsed WHERE date IS NOT NULL AND len(symbols) > 0
)"""

# Answer rows of the requests in ``{requests}``: labelled, located, classified, typed.
# ``reason`` is null for a conforming row.
CLASSIFIED_CTE = r"""
ans AS (
  SELECT a.*, p.requested_at, p.date, p.ref, p.symbols,
         coalesce(a.ticker, CASE WHEN len(p.symbols) = 1 THEN p.symbols[1] END) AS symbol
  FROM quote_responses a JOIN {requests} p USING (request_id)
  WHERE NOT ((a.open_price IS NULL OR isnan([a.open_price][1])) AND (a.high_price IS NULL OR isnan([a.high_price][1]))
         AND (a.low_price IS NULL OR isnan([a.low_price][1])) AND (a.close_price IS NULL OR isnan([a.close_price][1]))
         AND (a.adj_close_price IS NULL OR isnan([a.adj_close_price][1]))
         AND (a.traded_volume IS NULL OR isnan([a.traded_volume][1])))
),
cls AS (
  SELECT ans.*, l.tz, CAST(timezone(l.tz, ans.bar_time) AS DATE) AS trade_date,
         CASE WHEN ans.symbol IS NULL THEN 'missing_symbol'
              WHEN l.tz IS NULL THEN 'unlisted_symbol'
              WHEN ans.traded_volume IS NOT NULL AND NOT isnan([ans.traded_volume][1])
                   AND ans.traded_volume <> round(ans.traded_volume) THEN 'fractional_volume' END AS reason
  FROM ans LEFT JOIN listings l ON l.symbol = ans.symbol
),
ok AS (
  SELECT request_id, requested_at, date, ref, fetched_at, bar_time, trade_date,
         CASE WHEN isnan([open_price][1]) THEN NULL ELSE open_price END AS open,
         CASE WHEN isnan([high_price][1]) THEN NULL ELSE high_price END AS high,
         CASE WHEN isnan([low_price][1]) THEN NULL ELSE low_price END AS low,
         CASE WHEN isnan([close_price][1]) THEN NULL ELSE close_price END AS close,
         CASE WHEN isnan([adj_close_price][1]) THEN NULL ELSE adj_close_price END AS adj_close,
         CASE WHEN isnan([traded_volume][1]) THEN NULL ELSE TRY_CAST(traded_volume AS BIGINT) END AS volume,
         symbol
  FROM cls WHERE reason IS NULL
)"""


def with_ctes(*parts: str) -> str:
    """Join CTE bodies into one WITH clause."""
    return "WITH " + ",\n".join(p.strip() for p in parts)


def classified(requests: str = "valid") -> str:
    return CLASSIFIED_CTE.replace("{requests}", requests)
