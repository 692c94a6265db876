"""DuckDB SQL stating what the jobs return, over the input tables registered as views.

Tests run each statement in DuckDB and compare it with the Spark job.  The
date-text rule (valid ISO-8601 date text naming a real date and time) is one
shared fragment, formatted into the statements that need it.
"""

_DATE_SHAPE = (r"'([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
               r"(?:\.([0-9]+))?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?'")


def _valid(x: str) -> str:
    return (f"(coalesce(regexp_full_match({x}, {_DATE_SHAPE}), false)"
            f" AND TRY_CAST(substr({x}, 1, 10) AS DATE) IS NOT NULL"
            f" AND (length({x}) < 19 OR substr({x}, 11, 1) NOT IN ('T', ' ') OR"
            f" (TRY_CAST(substr({x}, 12, 2) AS INT) < 24 AND TRY_CAST(substr({x}, 15, 2) AS INT) < 60"
            f" AND TRY_CAST(substr({x}, 18, 2) AS INT) < 60)))")


def _ts(x: str) -> str:
    time = rf"regexp_extract({x}, '^.{{10}}[T ]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?)', 1)"
    return (f"CAST(substr({x}, 1, 10) || ' ' || CASE WHEN {time} = '' THEN '00:00:00' ELSE {time} END"
            f" AS TIMESTAMP)")


def _lines(extra: str = "") -> str:
    """flight_text lines with a valid date and their written year and month."""
    return (f"SELECT {extra} CAST(substr(flight_date, 1, 4) AS INT) AS year,"
            f" CAST(substr(flight_date, 6, 2) AS INT) AS month"
            f" FROM flight_text WHERE {_valid('flight_date')}")


_S = "'No information available'"
_CARD = ("'Дата: ' || coalesce(flight_date, '') || chr(10) || 'Корабль: ' || coalesce(ship_name, '')"
         " || chr(10) || 'Успешность: ' || coalesce(flight_success_rate, '') || chr(10)"
         " || 'Ссылка на YouTube: ' || coalesce(link_to_youtube, '') || chr(10)")

LAUNCH_CARDS = f"SELECT {_CARD} AS card FROM flight_text"

PERIOD_KEY = """
SELECT request_id,
       CASE WHEN year IS NOT NULL THEN CAST(year AS VARCHAR) || '-' ||
            coalesce(lpad(CAST(month AS VARCHAR), CAST(greatest(length(CAST(month AS VARCHAR)), 2) AS INT), '0'), '')
       END AS period_key
FROM period_requests
"""

_WS = ("' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760)"
       " || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)"
       " || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)"
       " || chr(8287) || chr(12288)")

_DIGITS = (f"CASE WHEN regexp_full_match(trim(text, {_WS}), '[0-9]+')"
           f" THEN TRY_CAST(trim(text, {_WS}) AS INT) END")

_UNIQUE_MESSAGES = "SELECT * FROM chat_messages QUALIFY row_number() OVER (PARTITION BY update_id) = 1"

UNIQUE_MESSAGES = _UNIQUE_MESSAGES

PARSE_MESSAGE_NUMBERS = f"""
WITH m AS ({_UNIQUE_MESSAGES}), v AS (SELECT update_id, {_DIGITS} AS n FROM m)
SELECT update_id,
       CASE WHEN n BETWEEN 2006 AND 2022 THEN n END AS year_value,
       CASE WHEN n BETWEEN 1 AND 12 THEN n END AS month_value
FROM v
"""

_FLIGHT_COLS = "flight_date, ship_name, flight_success_rate, link_to_youtube"

DEDUPE_FLIGHT_LOG = f"SELECT {_FLIGHT_COLS}, count(*) AS copies FROM flight_log GROUP BY ALL"

_OUTCOME = ("CASE WHEN flight_success_rate THEN 'success' WHEN NOT flight_success_rate THEN 'failure'"
            " ELSE 'unknown' END")

OUTCOME_SHARE = f"""
SELECT outcome, count(*) AS launches, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {_OUTCOME} AS outcome FROM flight_log) GROUP BY outcome
"""

LAUNCHES_PER_YEAR = "SELECT CAST(year(flight_date) AS INT) AS year, count(*) AS launches FROM flight_log GROUP BY 1"

OUTCOME_SHARE_BY_YEAR = f"""
SELECT year, outcome, count(*) AS launches,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM (SELECT CAST(year(flight_date) AS INT) AS year, {_OUTCOME} AS outcome FROM flight_log)
GROUP BY year, outcome
"""

LAUNCHES_PER_MONTH = """
SELECT CAST(year(flight_date) AS INT) AS year, CAST(month(flight_date) AS INT) AS month, count(*) AS launches
FROM flight_log WHERE flight_date IS NOT NULL GROUP BY 1, 2
"""

LAUNCHES_IN_YEAR = (f"SELECT {_FLIGHT_COLS} FROM flight_log WHERE flight_date >= TIMESTAMP '2020-01-01'"
                    " AND flight_date < TIMESTAMP '2021-01-01'")

LAUNCHES_IN_MONTH = (f"SELECT {_FLIGHT_COLS} FROM flight_log WHERE flight_date >= TIMESTAMP '2022-11-01'"
                     " AND flight_date < TIMESTAMP '2022-12-01'")

FLIGHT_LOG_ROWS = f"SELECT {_FLIGHT_COLS} FROM flight_log"

FLIGHT_LOG_TWICE = f"SELECT {_FLIGHT_COLS} FROM flight_log UNION ALL SELECT {_FLIGHT_COLS} FROM flight_log"

_AVAILABILITY = f"""
SELECT g.year, g.month, coalesce(c.launches, 0) AS launches,
       sum(coalesce(c.launches, 0)) OVER (PARTITION BY g.year) AS year_launches
FROM (SELECT CAST(y AS INT) AS year, CAST(m AS INT) AS month
      FROM range(2006, 2023) t(y), range(1, 13) s(m)) g
LEFT JOIN (SELECT year, month, count(*) AS launches FROM ({_lines()}) GROUP BY ALL) c
  ON c.year = g.year AND c.month = g.month
"""

PERIOD_AVAILABILITY = f"SELECT year, month, CAST(launches AS BIGINT) AS launches, " \
                      f"CAST(year_launches AS BIGINT) AS year_launches FROM ({_AVAILABILITY})"

_VALID_REQUESTS = ("SELECT * FROM period_requests WHERE year BETWEEN 2006 AND 2022"
                   " AND (month IS NULL OR month BETWEEN 1 AND 12)")

_HAS_LAUNCH = f"""EXISTS (SELECT 1 FROM ({_AVAILABILITY}) a WHERE a.year = r.year
      AND ((r.month IS NULL AND a.year_launches > 0) OR (a.month = r.month AND a.launches > 0)))"""

REQUEST_PERIODS_AVAILABLE = f"SELECT request_id, year, month FROM ({_VALID_REQUESTS}) r WHERE {_HAS_LAUNCH}"

REQUEST_PERIODS_MISSING = f"SELECT request_id, year, month FROM ({_VALID_REQUESTS}) r WHERE NOT {_HAS_LAUNCH}"

REQUEST_LAUNCHES = f"""
SELECT r.request_id, l.flight_date, l.ship_name, l.flight_success_rate, l.link_to_youtube
FROM ({_VALID_REQUESTS}) r
JOIN ({_lines(_FLIGHT_COLS + ',')}) l
  ON l.year = r.year AND (r.month IS NULL OR l.month = r.month)
"""

LATEST_LAUNCHES = """
SELECT id, fetched_at, flight_number, name, date_utc, success, upcoming, links.webcast AS webcast
FROM launch_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
"""

VALIDATE_LAUNCH_DOCS = f"""
SELECT DISTINCT id, fetched_at, 'bad_date' AS reason FROM launch_docs
 WHERE date_utc IS NOT NULL AND NOT {_valid('date_utc')}
UNION
SELECT DISTINCT id, fetched_at, 'name_too_long' FROM launch_docs WHERE length(rtrim(name, ' ')) > 255
"""

LAUNCH_TEXT = f"""
SELECT coalesce(date_utc, {_S}) AS flight_date, coalesce(name, {_S}) AS ship_name,
       coalesce(CAST(success AS VARCHAR), {_S}) AS flight_success_rate,
       coalesce(links.webcast, {_S}) AS link_to_youtube
FROM launch_docs
"""

FLIGHT_TEXT_READ_BACK = """
SELECT nullif(flight_date, '') AS flight_date, nullif(ship_name, '') AS ship_name,
       nullif(flight_success_rate, '') AS flight_success_rate, nullif(link_to_youtube, '') AS link_to_youtube
FROM flight_text
"""

_STORED_NAME = ("CASE WHEN length(ship_name) > 255 AND regexp_full_match(substr(ship_name, 256), ' +')"
                " THEN substr(ship_name, 1, 255) ELSE ship_name END")

_REASON = (f"CASE WHEN flight_date IS NOT NULL AND flight_date <> {_S} AND NOT {_valid('flight_date')}"
           f" THEN 'bad_date' WHEN length({_STORED_NAME}) > 255 THEN 'name_too_long' END")

LOAD_VALIDATED = f"""
WITH r AS (SELECT *, {_REASON} AS reject_reason FROM flight_text)
SELECT CASE WHEN reject_reason IS NULL AND {_valid('flight_date')} THEN {_ts('flight_date')} END AS flight_date,
       CASE WHEN reject_reason IS NULL THEN {_STORED_NAME} ELSE ship_name END AS ship_name,
       CASE WHEN reject_reason IS NULL THEN
            CASE flight_success_rate WHEN 'true' THEN true WHEN 'false' THEN false END END
            AS flight_success_rate,
       link_to_youtube, reject_reason
FROM r
"""

LOAD_ALL_OR_NOTHING = f"""
SELECT flight_date, ship_name, flight_success_rate, link_to_youtube FROM ({LOAD_VALIDATED}) v
WHERE NOT EXISTS (SELECT 1 FROM ({LOAD_VALIDATED}) b WHERE b.reject_reason IS NOT NULL)
"""

DIALOG_REPLAY = f"""
WITH RECURSIVE
avail AS ({_AVAILABILITY}),
m AS (
    SELECT chat_id, msg_id, update_id, text,
           row_number() OVER (PARTITION BY chat_id ORDER BY update_id) AS k,
           {_DIGITS} AS v,
           coalesce(regexp_matches(text, '^/start(@\\S*)?(\\s|$)'), false) AS is_start
    FROM ({_UNIQUE_MESSAGES})),
walk(chat_id, k, update_id, msg_id, reply, step, y, mo) AS (
    SELECT DISTINCT chat_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::VARCHAR, 'idle', NULL::INT, NULL::INT
    FROM m
    UNION ALL
    SELECT chat_id, k, update_id, msg_id, r,
           CASE r WHEN 'ask_year' THEN 'await_year' WHEN 'ask_month' THEN 'await_month'
                  WHEN 'results' THEN 'idle' ELSE step END,
           CASE WHEN r IN ('ask_month', 'empty_year') THEN v WHEN step = 'await_month' THEN y END,
           CASE WHEN r IN ('results', 'empty_month') THEN v END
    FROM (SELECT m.*, w.step, w.y,
                 CASE WHEN w.step = 'idle' THEN
                           CASE WHEN m.text IS NULL THEN NULL
                                WHEN m.is_start THEN 'ask_year' ELSE 'help' END
                      WHEN w.step = 'await_year' THEN
                           CASE WHEN m.v IS NULL OR m.v NOT BETWEEN 2006 AND 2022 THEN 'bad_year'
                                WHEN EXISTS (SELECT 1 FROM avail a WHERE a.year = m.v AND a.year_launches > 0)
                                THEN 'ask_month' ELSE 'empty_year' END
                      WHEN m.v IS NULL OR m.v NOT BETWEEN 1 AND 12 THEN 'bad_month'
                      WHEN EXISTS (SELECT 1 FROM avail a WHERE a.year = w.y AND a.month = m.v AND a.launches > 0)
                      THEN 'results' ELSE 'empty_month' END AS r
          FROM walk w JOIN m ON m.chat_id = w.chat_id AND m.k = w.k + 1))
SELECT update_id, chat_id, msg_id, reply, step, y AS year, mo AS month FROM walk WHERE k > 0
"""

DIALOG_REPLY_COUNTS = f"""
SELECT reply, count(*) AS messages, count(DISTINCT chat_id) AS chats FROM ({DIALOG_REPLAY}) GROUP BY reply
"""

DIALOG_FINAL_STATE = f"""
SELECT chat_id, step, CASE WHEN step = 'await_month' THEN year END AS year, update_id AS last_update_id
FROM ({DIALOG_REPLAY}) QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY update_id DESC) = 1
   AND step <> 'idle'
"""

DIALOG_CARDS = f"""
SELECT d.update_id, d.chat_id, {_CARD.replace('flight_date', 'l.flight_date').replace('ship_name', 'l.ship_name')
    .replace('flight_success_rate', 'l.flight_success_rate').replace('link_to_youtube', 'l.link_to_youtube')} AS card
FROM ({DIALOG_REPLAY}) d JOIN ({_lines(_FLIGHT_COLS + ',')}) l ON l.year = d.year AND l.month = d.month
WHERE d.reply = 'results'
"""

DIALOG_STREAM = f"""
SELECT d.*, CAST(CASE WHEN d.reply = 'results' THEN coalesce(a.launches, 0) ELSE 0 END AS BIGINT) AS cards
FROM ({DIALOG_REPLAY}) d LEFT JOIN ({_AVAILABILITY}) a ON a.year = d.year AND a.month = d.month
"""

_CURRENT = "SELECT * FROM launch_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1"

LAUNCH_RELATIONS = f"""
WITH d AS ({_CURRENT})
SELECT id, 'payload' AS relation, CAST(generate_subscripts(payloads, 1) - 1 AS INT) AS position, unnest(payloads) AS member,
  CAST(NULL AS INT) AS time, CAST(NULL AS INT) AS altitude, CAST(NULL AS VARCHAR) AS reason FROM d
UNION ALL SELECT id, 'crew', CAST(generate_subscripts(crew, 1) - 1 AS INT), unnest(crew), NULL, NULL, NULL FROM d
UNION ALL SELECT id, 'failure', position, NULL, f.time, f.altitude, f.reason FROM
  (SELECT id, CAST(generate_subscripts(failures, 1) - 1 AS INT) AS position, unnest(failures) AS f FROM d)"""

RESTORED_IDS = f"""
WITH fits AS (
  SELECT CASE WHEN date_utc IS NULL THEN NULL ELSE {_ts('date_utc')} END AS d, substr(nullif(coalesce(name, {_S}), ''), 1, 255) AS n,
    success AS s, nullif(coalesce(links.webcast, {_S}), '') AS w, id, min(fetched_at) AS first_seen
  FROM launch_docs WHERE date_utc IS NULL OR {_valid('date_utc')} GROUP BY ALL)
SELECT r.*, id, first_seen FROM (SELECT DISTINCT {_FLIGHT_COLS} FROM flight_log) r LEFT JOIN fits
  ON flight_date IS NOT DISTINCT FROM d AND ship_name IS NOT DISTINCT FROM n
  AND flight_success_rate IS NOT DISTINCT FROM s AND link_to_youtube IS NOT DISTINCT FROM w"""

REPAIRED_LINES = f"""
WITH source AS (
  SELECT links.webcast AS link, first(date_utc) AS date_utc, first(success) AS success FROM ({_CURRENT})
  WHERE links.webcast <> {_S} GROUP BY 1 HAVING count(*) = 1),
filled AS (
  SELECT l.*, CASE WHEN NOT {_valid('l.flight_date')} AND {_valid('s.date_utc')} THEN s.date_utc END AS d,
    CASE WHEN coalesce(l.flight_success_rate NOT IN ('true', 'false'), true) THEN CAST(s.success AS VARCHAR) END AS o
  FROM flight_text l JOIN source s ON l.link_to_youtube = s.link)
SELECT coalesce(d, flight_date) AS flight_date, ship_name, coalesce(o, flight_success_rate) AS flight_success_rate, link_to_youtube,
  list_filter([CASE WHEN d IS NOT NULL THEN 'date' END, CASE WHEN o IS NOT NULL THEN 'outcome' END], lambda x: x IS NOT NULL) AS repaired
FROM filled WHERE d IS NOT NULL OR o IS NOT NULL"""

VIDEO_ALERTS = f"""
WITH seen AS (SELECT id, min(fetched_at) AS first, min(fetched_at) FILTER (links.webcast IS NOT NULL) AS video_at FROM launch_docs GROUP BY 1),
videos AS (
  SELECT DISTINCT id, video_at, d.links.webcast AS webcast, CAST(substr(date_utc, 1, 4) AS INT) AS y, CAST(substr(date_utc, 6, 2) AS INT) AS m
  FROM seen JOIN launch_docs d USING (id) WHERE video_at > first AND fetched_at = video_at AND {_valid('date_utc')})
SELECT chat_id, id, video_at, webcast, max(requested_at) AS asked_at FROM ({_VALID_REQUESTS}) r
JOIN videos ON year = y AND (month IS NULL OR month = m) AND requested_at < video_at GROUP BY ALL"""

_WORDS = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{Nd}}]+')"

FOUND_LAUNCHES = f"""
WITH l AS (SELECT id, list_concat(coalesce({_WORDS.format('name')}, []), coalesce({_WORDS.format('details')}, [])) AS w FROM ({_CURRENT})),
size AS (SELECT count(*) AS total, avg(len(w)) AS mean FROM l),
f AS (SELECT id, word, len, count(*) AS f FROM (SELECT id, len(w) AS len, unnest(w) AS word FROM l) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY 1),
q AS (SELECT text, unnest(list_distinct({_WORDS.format('text')})) AS word FROM (SELECT DISTINCT text FROM chat_messages WHERE text IS NOT NULL)),
s AS (SELECT text, id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean))), 6) AS score
  FROM q JOIN f USING (word) JOIN n USING (word), size GROUP BY ALL)
SELECT text, CAST(row_number() OVER (PARTITION BY text ORDER BY score DESC, id) AS INT) AS rank, id, score FROM s QUALIFY rank <= 10"""

NEXT_LAUNCHES = f"""
WITH v AS (
  SELECT id, fetched_at, name, CASE WHEN {_valid('date_utc')} THEN {_ts('date_utc')} END AS d,
    lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) AS until
  FROM (SELECT * FROM launch_docs QUALIFY row_number() OVER (PARTITION BY id, fetched_at) = 1))
SELECT request_id, id AS launch_id, d AS launch_date, name FROM period_requests r
LEFT JOIN v ON fetched_at <= requested_at AND (until IS NULL OR requested_at < until) AND d > requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY d, id) = 1"""
