"""Independent statements of what the exact queries return, in DuckDB SQL.

Each constant is a complete query over views named like the landing tables
(``text_lines``, ``stop_lists``, ``point_lines``, ``sales_records``, ``estate_records``).
They restate the rules (tokens, stop entries, number cells, great-circle distance) from
scratch and compute pairs by brute force, so they are a check on the Spark jobs rather
than a copy of them. The tests run them with DuckDB on small tables and compare results.
"""

# ---- text --------------------------------------------------------------------------------

_STOP = """stop AS (
  SELECT DISTINCT e AS entry
  FROM (SELECT unnest(string_split(body, ',')) AS e FROM stop_lists WHERE list_id = 1)
  WHERE regexp_full_match(e, '[a-z0-9]+')
)"""

_TOKENS = """toks AS (
  SELECT line_id, work_id, loaded_at, toks[pos] AS word, pos
  FROM (
    SELECT *, generate_subscripts(toks, 1) AS pos
    FROM (SELECT line_id, work_id, loaded_at,
                 list_filter(string_split(lower(regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g')), ' '),
                             lambda x: x <> '') AS toks
          FROM text_lines)
  )
)"""

_KEPT = f"""WITH {_STOP}, {_TOKENS},
kept AS (SELECT * FROM toks WHERE word NOT IN (SELECT entry FROM stop))"""

WORD_COUNT = f"""{_KEPT}
SELECT word, count(*) AS count FROM kept GROUP BY word ORDER BY count, word"""

WORD_COUNT_TEXT_OUTPUT = f"""{_KEPT}
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS value
FROM kept GROUP BY word ORDER BY count(*), word"""

LINE_TOKENS = f"""{_KEPT}
SELECT line_id, CAST(pos AS INTEGER) AS position, word FROM kept"""

STOP_WORD_SET = """SELECT list_id, entry, regexp_full_match(entry, '[a-z0-9]+') AS matchable,
       count(*) AS occurrences
FROM (SELECT list_id, unnest(string_split(body, ',')) AS entry FROM stop_lists)
WHERE entry <> ''
GROUP BY list_id, entry"""

TOP_WORDS = f"""{_KEPT}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS count
FROM kept GROUP BY word ORDER BY count DESC, word LIMIT 100"""

WORD_COUNT_BY_WORK = f"""{_KEPT}
SELECT work_id, word, count(*) AS count FROM kept GROUP BY work_id, word"""

WORD_LINE_FREQUENCY = f"""{_KEPT}
SELECT word, count(DISTINCT line_id) AS lines, count(*) AS occurrences FROM kept GROUP BY word"""

VOCABULARY_SIZE = f"""{_KEPT}
SELECT (SELECT count(*) FROM text_lines) AS lines,
       (SELECT count(*) FROM toks) AS tokens,
       (SELECT count(*) FROM kept) AS kept_tokens,
       (SELECT count(DISTINCT word) FROM kept) AS distinct_words"""

WORD_COUNT_BY_LOAD_DAY = f"""{_KEPT}
SELECT CAST(loaded_at AS DATE) AS day, word, count(*) AS count FROM kept GROUP BY 1, 2"""

STOP_WORD_COUNTS = f"""WITH {_STOP}, {_TOKENS}
SELECT entry, count(word) AS removed
FROM stop LEFT JOIN toks ON toks.word = stop.entry
GROUP BY entry"""

TEXT_STATS_BY_WORK = f"""{_KEPT},
per_line AS (
  SELECT work_id, count(*) AS lines,
         sum(CASE WHEN n = 0 THEN 1 ELSE 0 END) AS empty_lines, sum(n) AS tokens
  FROM (SELECT work_id,
               coalesce(len(list_filter(string_split(lower(regexp_replace(line, '[^a-zA-Z0-9]', ' ', 'g')), ' '),
                                        lambda x: x <> '')), 0) AS n
        FROM text_lines)
  GROUP BY work_id
),
per_word AS (SELECT work_id, count(*) AS kept_tokens, count(DISTINCT word) AS distinct_words FROM kept GROUP BY work_id)
SELECT p.work_id, p.lines, CAST(p.empty_lines AS BIGINT) AS empty_lines, CAST(p.tokens AS BIGINT) AS tokens,
       coalesce(w.kept_tokens, 0) AS kept_tokens, coalesce(w.distinct_words, 0) AS distinct_words
FROM per_line p LEFT JOIN per_word w USING (work_id)"""

# ---- points ------------------------------------------------------------------------------

_INT_OK = """(regexp_full_match({c}, '[+-]?[0-9]+')
   AND length(regexp_extract({c}, '^[+-]?0*([0-9]+)$', 1)) <= 10
   AND TRY_CAST({c} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"""


def _int_ok(c: str) -> str:
    return "coalesce(" + _INT_OK.format(c=c) + ", false)"


_FIELDS = """fields AS (
  SELECT line_id, file_name, line, f[1] AS fx, f[2] AS fy, len(f) AS nf
  FROM (SELECT *, list_filter(string_split(line, ' '), lambda x: x <> '') AS f FROM point_lines)
)"""

PARSED_POINTS = f"""WITH {_FIELDS}
SELECT line_id, CAST(fx AS INTEGER) AS x, CAST(fy AS INTEGER) AS y,
       CAST(CAST(fx AS BIGINT) + CAST(fy AS BIGINT) AS BIGINT) AS point_sum
FROM fields WHERE nf >= 2 AND {_int_ok('fx')} AND {_int_ok('fy')}"""

POINT_LINE_REJECTS = f"""WITH {_FIELDS}
SELECT line_id, file_name, line, CASE WHEN nf < 2 THEN 'fields' ELSE 'number' END AS reason
FROM fields WHERE NOT (nf >= 2 AND {_int_ok('fx')} AND {_int_ok('fy')})"""

POINT_SUM_HISTOGRAM_VALID = f"""SELECT point_sum, count(*) AS count FROM ({PARSED_POINTS})
GROUP BY point_sum ORDER BY count, point_sum"""

POINT_SUM_TEXT_OUTPUT = f"""SELECT '(' || CAST(point_sum AS VARCHAR) || ',' || CAST(count AS VARCHAR) || ')' AS value
FROM ({POINT_SUM_HISTOGRAM_VALID}) ORDER BY count, point_sum"""

FREQUENT_POINT_SUMS = f"""SELECT CAST(row_number() OVER (ORDER BY count DESC, point_sum) AS INTEGER) AS rank, point_sum, count
FROM ({POINT_SUM_HISTOGRAM_VALID}) ORDER BY count DESC, point_sum LIMIT 10"""

# ---- sales -------------------------------------------------------------------------------

_DEC_OK = """coalesce(regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),
   '[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)'), false)"""


def _dec_ok(c: str) -> str:
    return _DEC_OK.format(c=c)


def _dec(c: str) -> str:
    return f"CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"


_SALES_INTS = ("order_id", "units_sold")
_SALES_DECS = ("unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit")
_SALES_ALL_OK = " AND ".join([_int_ok(c) for c in _SALES_INTS] + [_dec_ok(c) for c in _SALES_DECS])

SALES_TYPED = f"""SELECT record_id, file_name, loaded_at, region, country, item_type, sales_channel, order_priority,
       order_date, ship_date, CAST(order_id AS INTEGER) AS order_id, CAST(units_sold AS INTEGER) AS units_sold,
       {_dec('unit_price')} AS unit_price, {_dec('unit_cost')} AS unit_cost,
       {_dec('total_revenue')} AS total_revenue, {_dec('total_cost')} AS total_cost,
       TRY_CAST({_dec('total_profit')} AS DECIMAL(15,4)) AS total_profit
FROM sales_records WHERE {_SALES_ALL_OK}"""

_SALES_ORDER = _SALES_INTS + _SALES_DECS


def _first_bad(order, ints) -> str:
    cases = " ".join(
        f"WHEN NOT {_int_ok(c) if c in ints else _dec_ok(c)} THEN '{c}'" for c in order
    )
    return f"CASE {cases} END"


def _bad_value(order) -> str:
    cases = " ".join(f"WHEN '{c}' THEN {c}" for c in order)
    return f"CASE bad_column {cases} END"


SALES_REJECTS = f"""SELECT record_id, file_name, bad_column, {_bad_value(_SALES_ORDER)} AS bad_value
FROM (SELECT *, {_first_bad(_SALES_ORDER, _SALES_INTS)} AS bad_column FROM sales_records)
WHERE bad_column IS NOT NULL"""


def _summary(order, ints, table) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS empty_cells, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {_int_ok(c) if c in ints else _dec_ok(c)}) AS invalid_cells "
        f"FROM {table}"
        for c in order
    ]
    return "\nUNION ALL\n".join(parts)


SALES_VALIDATION_SUMMARY = _summary(_SALES_ORDER, _SALES_INTS, "sales_records")

SALES_PREVIEW = f"SELECT * FROM ({SALES_TYPED}) ORDER BY record_id LIMIT 20"

SALES_IN_REGION = f"SELECT * FROM ({SALES_TYPED}) WHERE region = 'Europe'"

PROFIT_BY_REGION = f"""SELECT region, CAST(sum(total_profit) AS DECIMAL(25,4)) AS total_profit
FROM ({SALES_TYPED}) GROUP BY region"""


def _avg(p: str) -> str:
    """Mean of a decimal(15,4) column rounded half away from zero to 8 places, exactly."""
    u = f"CAST(sum({p}) * 10000 AS HUGEINT)"
    n = f"count({p})"
    return (f"CAST(CAST(sign({u}) * ((2 * abs({u}) * 10000 + {n}) // (2 * {n})) AS DECIMAL(28,0))"
            f" * 0.00000001 AS DECIMAL(19,8))")


SALES_STATS_BY_COUNTRY = f"""SELECT country, count(total_profit) AS sales_count, {_avg('total_profit')} AS average_profit
FROM ({SALES_TYPED}) GROUP BY country"""

SALES_STATS_BY_COUNTRY_SQL = f"""SELECT country, count(order_id) AS sales_count, {_avg('total_profit')} AS average_profit
FROM ({SALES_TYPED}) GROUP BY country"""

PRIORITY_SALES_BY_COUNTRY = f"""SELECT country, count(*) AS sales_count, CAST(sum(total_profit) AS DECIMAL(25,4)) AS total_profit
FROM ({SALES_TYPED}) WHERE order_priority = 'H' GROUP BY country ORDER BY country NULLS FIRST"""

PROFIT_BY_REGION_COUNTRY_ROLLUP = f"""SELECT CASE grouping(region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region' ELSE 'all' END AS level,
       region, country, count(*) AS sales_count, CAST(sum(total_profit) AS DECIMAL(25,4)) AS total_profit
FROM ({SALES_TYPED}) GROUP BY ROLLUP (region, country)"""

SALES_STATS_BY_COUNTRY_PRIORITY = f"""SELECT country, order_priority, count(total_profit) AS sales_count,
       {_avg('total_profit')} AS average_profit, CAST(sum(total_profit) AS DECIMAL(25,4)) AS total_profit
FROM ({SALES_TYPED}) GROUP BY country, order_priority"""

COUNTRY_PROFIT_RANK = f"""SELECT region, country, total_profit,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_profit DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT region, country, CAST(sum(total_profit) AS DECIMAL(25,4)) AS total_profit
      FROM ({SALES_TYPED}) GROUP BY region, country)"""

TOP_COUNTRIES_BY_PROFIT = f"""SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, country) AS INTEGER) AS rank, country, total_profit
FROM (SELECT country, CAST(sum(total_profit) AS DECIMAL(25,4)) AS total_profit
      FROM ({SALES_TYPED}) WHERE country IS NOT NULL GROUP BY country)
WHERE total_profit IS NOT NULL ORDER BY total_profit DESC, country LIMIT 10"""

# ---- estate ------------------------------------------------------------------------------

_ESTATE_INTS = ("zip", "beds", "baths", "sq__ft", "price")
_ESTATE_DECS = ("latitude", "longitude")
_ESTATE_ORDER = _ESTATE_INTS + _ESTATE_DECS
_ESTATE_ALL_OK = " AND ".join([_int_ok(c) for c in _ESTATE_INTS] + [_dec_ok(c) for c in _ESTATE_DECS])

ESTATE_TYPED = f"""SELECT record_id, file_name, loaded_at, street, city, CAST(zip AS INTEGER) AS zip, state,
       CAST(beds AS INTEGER) AS beds, CAST(baths AS INTEGER) AS baths, CAST(sq__ft AS INTEGER) AS sq__ft,
       type, sale_date, CAST(price AS INTEGER) AS price,
       {_dec('latitude')} AS latitude, {_dec('longitude')} AS longitude
FROM estate_records WHERE {_ESTATE_ALL_OK}"""

ESTATE_REJECTS = f"""SELECT record_id, file_name, bad_column, {_bad_value(_ESTATE_ORDER)} AS bad_value
FROM (SELECT *, {_first_bad(_ESTATE_ORDER, _ESTATE_INTS)} AS bad_column FROM estate_records)
WHERE bad_column IS NOT NULL"""

ESTATE_VALIDATION_SUMMARY = _summary(_ESTATE_ORDER, _ESTATE_INTS, "estate_records")

ESTATE_PREVIEW = f"SELECT * FROM ({ESTATE_TYPED}) ORDER BY record_id LIMIT 20"


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"(2 * 6373.0 * atan2(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)),"
            f" sqrt(greatest(1 - (pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)), 0))))")


HAVERSINE_DISTANCE = f"""SELECT record_id, {_haversine('latitude', 'longitude', '40.0', '-100.0')} AS distance_km
FROM ({ESTATE_TYPED})"""

_PROPS = ("record_id", "street", "city", "zip", "state", "beds", "baths", "sq__ft", "type", "sale_date",
          "price", "latitude", "longitude")

# brute force over every ordered pair
_ALL_PAIRS = f"""pairs AS (
  SELECT {', '.join('l.' + c for c in _PROPS)}, {', '.join('r.' + c + ' AS ' + c + '_2' for c in _PROPS)},
         {_haversine('l.latitude', 'l.longitude', 'r.latitude', 'r.longitude')} AS distance_km
  FROM ({ESTATE_TYPED}) l, ({ESTATE_TYPED}) r
  WHERE l.street IS NOT NULL AND r.street IS NOT NULL AND l.street <> r.street
)"""

NEARBY_PROPERTIES = f"""WITH {_ALL_PAIRS}
SELECT * FROM pairs WHERE distance_km < 5"""

NEARBY_PROPERTIES_PREVIEW = f"""{NEARBY_PROPERTIES} ORDER BY record_id, record_id_2 LIMIT 20"""

PROPERTY_PAIR_COUNTS = f"""WITH {_ALL_PAIRS}
SELECT (SELECT count(*) FROM ({ESTATE_TYPED})) AS row_count,
       (SELECT count(*) FROM pairs) AS pair_count,
       (SELECT count(*) FROM pairs WHERE distance_km < 5) AS nearby_pair_count"""

NEARBY_PROPERTY_SUMMARY = f"""WITH {_ALL_PAIRS},
near AS (SELECT record_id, count(*) AS n, avg(CAST(price_2 AS DOUBLE)) AS p, min(distance_km) AS d
         FROM pairs WHERE distance_km < 5 GROUP BY record_id)
SELECT t.record_id, coalesce(near.n, 0) AS nearby_count, near.p AS avg_price_nearby, near.d AS min_distance_km
FROM ({ESTATE_TYPED}) t LEFT JOIN near USING (record_id)"""

NEAREST_PROPERTY = f"""WITH {_ALL_PAIRS},
best AS (SELECT record_id, arg_min(record_id_2, (distance_km, record_id_2)) AS record_id_2,
                min(distance_km) AS distance_km
         FROM pairs WHERE distance_km IS NOT NULL AND NOT isnan(distance_km) GROUP BY record_id)
SELECT t.record_id, best.record_id_2, best.distance_km
FROM ({ESTATE_TYPED}) t LEFT JOIN best USING (record_id) WHERE t.street IS NOT NULL"""

NEARBY_PAIR_COUNTS_BY_CITY = f"""WITH {_ALL_PAIRS}
SELECT city, count(*) AS pairs, count(DISTINCT record_id) AS records FROM pairs WHERE distance_km < 5 GROUP BY city"""

NEARBY_PAIR_COUNTS_BY_RADIUS = f"""WITH {_ALL_PAIRS}
SELECT CAST(r.radius_km AS DOUBLE) AS radius_km, (SELECT count(*) FROM pairs WHERE distance_km < r.radius_km) AS pairs
FROM (VALUES (0.5), (1.0), (2.0), (5.0), (10.0)) r(radius_km)"""

# the named queries with an exact answer, by query name
BY_QUERY = {
    "word_count": WORD_COUNT,
    "word_count_text_output": WORD_COUNT_TEXT_OUTPUT,
    "line_tokens": LINE_TOKENS,
    "stop_word_set": STOP_WORD_SET,
    "top_words": TOP_WORDS,
    "word_count_by_work": WORD_COUNT_BY_WORK,
    "word_line_frequency": WORD_LINE_FREQUENCY,
    "vocabulary_size": VOCABULARY_SIZE,
    "word_count_by_load_day": WORD_COUNT_BY_LOAD_DAY,
    "stop_word_counts": STOP_WORD_COUNTS,
    "text_stats_by_work": TEXT_STATS_BY_WORK,
    "sales_typed": SALES_TYPED,
    "sales_rejects": SALES_REJECTS,
    "sales_validation_summary": SALES_VALIDATION_SUMMARY,
    "sales_preview": SALES_PREVIEW,
    "sales_in_region": SALES_IN_REGION,
    "profit_by_region": PROFIT_BY_REGION,
    "sales_stats_by_country": SALES_STATS_BY_COUNTRY,
    "priority_sales_by_country": PRIORITY_SALES_BY_COUNTRY,
    "profit_by_region_country_rollup": PROFIT_BY_REGION_COUNTRY_ROLLUP,
    "sales_stats_by_country_priority": SALES_STATS_BY_COUNTRY_PRIORITY,
    "country_profit_rank": COUNTRY_PROFIT_RANK,
    "top_countries_by_profit": TOP_COUNTRIES_BY_PROFIT,
    "estate_typed": ESTATE_TYPED,
    "estate_rejects": ESTATE_REJECTS,
    "estate_validation_summary": ESTATE_VALIDATION_SUMMARY,
    "estate_preview": ESTATE_PREVIEW,
    "haversine_distance": HAVERSINE_DISTANCE,
    "nearby_properties": NEARBY_PROPERTIES,
    "nearby_properties_preview": NEARBY_PROPERTIES_PREVIEW,
    "property_pair_counts": PROPERTY_PAIR_COUNTS,
    "nearby_property_summary": NEARBY_PROPERTY_SUMMARY,
    "nearest_property": NEAREST_PROPERTY,
    "nearby_pair_counts_by_city": NEARBY_PAIR_COUNTS_BY_CITY,
    "nearby_pair_counts_by_radius": NEARBY_PAIR_COUNTS_BY_RADIUS,
}

_SALES_CELLS = ("region", "country", "item_type", "sales_channel", "order_priority", "order_date", "order_id",
                "ship_date", "units_sold", "unit_price", "unit_cost", "total_revenue", "total_cost", "total_profit")

DUPLICATE_SALES_RECORDS = f"""WITH g AS (
  SELECT {', '.join(_SALES_CELLS)}, min(record_id) AS first_record_id, count(*) AS copies
  FROM sales_records GROUP BY ALL HAVING count(*) > 1
)
SELECT s.record_id, g.first_record_id, g.copies
FROM sales_records s JOIN g ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM g.{c}' for c in _SALES_CELLS)}
WHERE s.record_id <> g.first_record_id"""

MONTHLY_PROFIT_BY_REGION = f"""SELECT region,
       CAST(date_trunc('month', try_strptime(order_date, '%m/%d/%Y')) AS DATE) AS month,
       count(*) AS sales_count, CAST(sum(total_profit) AS DECIMAL(25,4)) AS total_profit
FROM ({SALES_TYPED}) GROUP BY 1, 2"""

BY_QUERY["duplicate_sales_records"] = DUPLICATE_SALES_RECORDS
BY_QUERY["monthly_profit_by_region"] = MONTHLY_PROFIT_BY_REGION

_ESTATE_CELLS = ("street", "city", "zip", "state", "beds", "baths", "sq__ft", "type", "sale_date", "price",
                 "latitude", "longitude")

DUPLICATE_ESTATE_RECORDS = f"""WITH g AS (
  SELECT {', '.join(_ESTATE_CELLS)}, min(record_id) AS first_record_id, count(*) AS copies
  FROM estate_records GROUP BY ALL HAVING count(*) > 1
)
SELECT s.record_id, g.first_record_id, g.copies
FROM estate_records s JOIN g ON {' AND '.join(f's.{c} IS NOT DISTINCT FROM g.{c}' for c in _ESTATE_CELLS)}
WHERE s.record_id <> g.first_record_id"""

BY_QUERY["duplicate_estate_records"] = DUPLICATE_ESTATE_RECORDS

LATE_SALES_RECORDS = f"""SELECT record_id, region, country, order_date, loaded_on,
       CAST(date_diff('day', order_date, loaded_on) AS INTEGER) AS days_late
FROM (SELECT record_id, region, country, CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) AS order_date,
             CAST(loaded_at AS DATE) AS loaded_on
      FROM ({SALES_TYPED}))
WHERE date_diff('day', order_date, loaded_on) > 30"""

BY_QUERY["late_sales_records"] = LATE_SALES_RECORDS
