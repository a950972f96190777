"""Reference SQL (DuckDB dialect) for the per-export queries, over views named after the tables
(``export_rows``, ``export_files``). Each constant states what its query returns in plain SQL,
written independently of the Spark plans (separate counts and joins where the plans use one
aggregate, ``UNION ALL`` where they use grouping sets), so tests can compare the two."""

from __future__ import annotations

from slaboard import config

_NA = ", ".join("'" + v.replace("'", "''") + "'" for v in config.NULL_SPELLINGS)
_WS = r"'^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$'"
_DMY = r"'^(\d{1,2})([./-])(\d{1,2})([./-])(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$'"
_ISO = r"'^(\d{4})-(\d{2})-(\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$'"


def _na(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({_NA}) THEN NULL ELSE {expr} END"


def _num(expr: str) -> str:
    return f"COALESCE(TRY_CAST(NULLIF({expr}, '') AS INTEGER), 0)"


def _stamp(y: str, m: str, d: str, hh: str, mi: str, ss: str) -> str:
    return (
        f"CASE WHEN {_num(hh)} <= 23 AND {_num(mi)} <= 59 AND {_num(ss)} <= 59 "
        f"THEN try(make_timestamp(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT), "
        f"{_num(hh)}, {_num(mi)}, CAST({_num(ss)} AS DOUBLE))) END"
    )


def parse_dayfirst_sql(text: str) -> str:
    """DuckDB expression reading ``text`` as a day-first or ISO local timestamp."""
    t = f"regexp_replace({text}, {_WS}, '', 'g')"
    dmy = f"regexp_extract({t}, {_DMY}, ['d', 's1', 'm', 's2', 'y', 'hh', 'mi', 'ss'])"
    iso = f"regexp_extract({t}, {_ISO}, ['y', 'm', 'd', 'hh', 'mi', 'ss'])"
    return (
        f"CASE WHEN regexp_full_match({t}, {_DMY}) AND ({dmy}).s1 = ({dmy}).s2 THEN "
        + _stamp(f"({dmy}).y", f"({dmy}).m", f"({dmy}).d", f"({dmy}).hh", f"({dmy}).mi", f"({dmy}).ss")
        + f" WHEN regexp_full_match({t}, {_ISO}) THEN "
        + _stamp(f"({iso}).y", f"({iso}).m", f"({iso}).d", f"({iso}).hh", f"({iso}).mi", f"({iso}).ss")
        + " END"
    )


_POSITIONS = {name: pos for name, pos, _ in config.POSITIONAL_COLUMNS}
_TEXT_COLUMNS = [n for n in _POSITIONS if n != "deadline_text"]

# Typed tickets of every landed export, once per (file_id, row_no), against the file's clock.
TICKETS_CTE = f"""
files AS (
  SELECT file_id, mailbox, exported_at AS as_of,
         CAST(CAST(exported_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 16 HOUR AS cutoff,
         list_position(list_transform(header, lambda h: regexp_replace(h, {_WS}, '', 'g')), '{config.CLASSIFICATION_HEADER}') AS class_pos
  FROM export_files
),
raw AS (
  SELECT file_id, row_no, any_value(cells) AS cells FROM export_rows GROUP BY file_id, row_no
),
typed AS (
  SELECT r.file_id, r.row_no, f.mailbox, f.as_of, f.cutoff,
         {", ".join(_na(f"r.cells[{_POSITIONS[n] + 1}]") + f" AS {n}" for n in _TEXT_COLUMNS)},
         {_na("CASE WHEN f.class_pos > 0 THEN r.cells[f.class_pos] END")} AS classification,
         {_na("r.cells[22]")} AS deadline_cell,
         len(r.cells) AS width
  FROM raw r JOIN files f USING (file_id)
),
parsed AS (
  SELECT *, {parse_dayfirst_sql("deadline_cell")} AS deadline FROM typed
),
tickets AS (
  SELECT *,
    CASE WHEN deadline IS NULL THEN '{config.STATUS_UNKNOWN}'
         WHEN deadline <= as_of THEN '{config.STATUS_OVERDUE}'
         WHEN CAST(deadline AS DATE) = CAST(cutoff AS DATE) AND deadline <= cutoff THEN '{config.STATUS_DUE_TOMORROW}'
         ELSE '{config.STATUS_NOT_OVERDUE}' END AS status
  FROM parsed
),
landed AS (SELECT DISTINCT file_id FROM tickets)
"""

ACTIVE_SSOD = f"queue = '{config.SSOD_QUEUE}' AND order_status IS DISTINCT FROM '{config.CANCELLED}'"
ACTIVE_CSOD = f"queue = '{config.CSOD_QUEUE}' AND order_status IS DISTINCT FROM '{config.CANCELLED}'"
TICKET_COLUMNS_SQL = (
    "file_id, row_no, ticket_id, line_id, ticket_status, reported_at, category, outage_id, outage_class, "
    "classification, region, last_remark, technician, order_status, queue, deadline, status"
)


def _with(body: str) -> str:
    return f"WITH {TICKETS_CTE}{body}"


CLASSIFIED_TICKETS_SQL = _with(f"SELECT {TICKET_COLUMNS_SQL} FROM tickets")

ACTIVE_TICKETS_SQL = _with(f"SELECT {TICKET_COLUMNS_SQL} FROM tickets WHERE {ACTIVE_SSOD}")


def _subtotalled(detail: str, inner: str, measures: list[str], order_measure: str) -> str:
    """Detail, region subtotal and grand total rows with their report position."""
    sums = ", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in measures)
    zero_sums = ", ".join(f"CAST(COALESCE(SUM(d.{m}), 0) AS BIGINT) AS {m}" for m in measures)
    cols = ", ".join(measures)
    return f""",
detail AS ({detail}),
sub AS (SELECT file_id, region, {sums} FROM detail GROUP BY file_id, region),
grand AS (SELECT l.file_id, {zero_sums} FROM landed l LEFT JOIN detail d USING (file_id) GROUP BY l.file_id),
all_rows AS (
  SELECT file_id, 0 AS level, region AS rkey, region, {inner}, {cols} FROM detail
  UNION ALL
  SELECT file_id, 1, region, region || '{config.SUBTOTAL_SUFFIX}', '', {cols} FROM sub
  UNION ALL
  SELECT file_id, 2, NULL, '{config.GRAND_TOTAL}', '', {cols} FROM grand
)
SELECT file_id,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY level = 2, rkey, level, {order_measure} DESC, {inner}) AS INTEGER) AS pos,
       CAST(level AS INTEGER) AS level, region, {inner}, {cols}
FROM all_rows"""


TECHNICIAN_BACKLOG_SQL = _with(f""",
base AS (
  SELECT * FROM tickets
  WHERE {ACTIVE_SSOD} AND outage_id IS NULL AND deadline IS NOT NULL AND region IS NOT NULL AND technician IS NOT NULL
),
br AS (SELECT file_id, region, technician, COUNT(*) AS n FROM base WHERE deadline < as_of GROUP BY ALL),
du AS (SELECT file_id, region, technician, COUNT(*) AS n FROM base WHERE deadline > as_of AND deadline <= cutoff GROUP BY ALL),
ot AS (SELECT file_id, region, technician, COUNT(*) AS n FROM base WHERE deadline > cutoff GROUP BY ALL),
keys AS (
  SELECT file_id, region, technician FROM br UNION SELECT file_id, region, technician FROM du
  UNION SELECT file_id, region, technician FROM ot
)""" + _subtotalled(
    """SELECT k.file_id, k.region, k.technician,
         CAST(COALESCE(br.n, 0) AS BIGINT) AS breached, CAST(COALESCE(du.n, 0) AS BIGINT) AS due_by_cutoff,
         CAST(COALESCE(ot.n, 0) AS BIGINT) AS on_track,
         CAST(COALESCE(br.n, 0) + COALESCE(du.n, 0) + COALESCE(ot.n, 0) AS BIGINT) AS total
       FROM keys k
       LEFT JOIN br USING (file_id, region, technician)
       LEFT JOIN du USING (file_id, region, technician)
       LEFT JOIN ot USING (file_id, region, technician)""",
    "technician", ["breached", "due_by_cutoff", "on_track", "total"], "total",
))

DUE_TODAY_SQL = _with(_subtotalled(
    f"""SELECT file_id, region, technician, CAST(COUNT(*) AS BIGINT) AS total FROM tickets
       WHERE {ACTIVE_SSOD} AND deadline IS NOT NULL AND CAST(deadline AS DATE) <= CAST(as_of AS DATE)
         AND region IS NOT NULL AND technician IS NOT NULL
       GROUP BY file_id, region, technician""",
    "technician", ["total"], "total",
))

OUTAGE_BACKLOG_SQL = _with(_subtotalled(
    """SELECT file_id, region, outage_class, CAST(COUNT(*) AS BIGINT) AS total FROM tickets
       WHERE outage_id IS NOT NULL AND deadline IS NOT NULL AND deadline <= cutoff
         AND region IS NOT NULL AND outage_class IS NOT NULL
       GROUP BY file_id, region, outage_class""",
    "outage_class", ["total"], "total",
))


def _grand_totalled(detail: str, key: str, measure: str) -> str:
    return f""",
detail AS ({detail}),
grand AS (SELECT l.file_id, CAST(COALESCE(SUM(d.{measure}), 0) AS BIGINT) AS {measure} FROM landed l LEFT JOIN detail d USING (file_id) GROUP BY l.file_id),
all_rows AS (
  SELECT file_id, 0 AS level, {key}, {measure} FROM detail
  UNION ALL
  SELECT file_id, 1, '{config.GRAND_TOTAL}', {measure} FROM grand
)
SELECT file_id,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY level, {measure} DESC, {key}) AS INTEGER) AS pos,
       {key}, {measure}
FROM all_rows"""


CLASSIFICATION_COUNTS_SQL = _with(_grand_totalled(
    f"""SELECT file_id, classification, CAST(COUNT(*) AS BIGINT) AS total FROM tickets
       WHERE {ACTIVE_CSOD} AND outage_id IS NULL AND classification IS NOT NULL
       GROUP BY file_id, classification""",
    "classification", "total",
))

WITH_GRAND_TOTAL_SQL = _with(_grand_totalled(
    """SELECT file_id, outage_class, CAST(COUNT(*) AS BIGINT) AS n FROM tickets
       WHERE outage_id IS NOT NULL AND outage_class IS NOT NULL GROUP BY file_id, outage_class""",
    "outage_class", "n",
))

WITH_SUBTOTALS_SQL = _with(_subtotalled(
    """SELECT file_id, region, category, CAST(COUNT(*) AS BIGINT) AS n FROM tickets
       WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY file_id, region, category""",
    "category", ["n"], "n",
))

_INDIVIDUAL_DUE = (
    f"{ACTIVE_SSOD} AND outage_id IS NULL AND region IS NOT NULL AND technician IS NOT NULL "
    "AND deadline > as_of AND deadline <= cutoff"
)
_OUTAGE_DUE = "outage_id IS NOT NULL AND deadline <= cutoff AND region IS NOT NULL AND outage_class IS NOT NULL"

KPI_SUMMARY_SQL = _with(f""",
k AS (
  SELECT file_id,
    CAST(COUNT(*) FILTER (WHERE {ACTIVE_SSOD}) AS BIGINT) AS open_total,
    CAST(COUNT(*) FILTER (WHERE {ACTIVE_SSOD} AND CAST(deadline AS DATE) <= CAST(as_of AS DATE)) AS BIGINT) AS due_today,
    CAST(COUNT(*) FILTER (WHERE {_INDIVIDUAL_DUE}) AS BIGINT) AS individual_due,
    CAST(COUNT(*) FILTER (WHERE {_OUTAGE_DUE}) AS BIGINT) AS outage_due
  FROM tickets GROUP BY file_id
),
s AS (
  SELECT *, CASE WHEN individual_due + outage_due > 0
    THEN round_even(CAST(individual_due AS DOUBLE) / (individual_due + outage_due) * 100 * 100, 0) / 100 END AS individual_share
  FROM k
)
SELECT file_id, open_total, due_today, individual_due, outage_due, individual_share,
  CASE WHEN individual_share IS NULL THEN NULL
       ELSE regexp_replace(printf('%.2f', individual_share), '(\\.\\d)0$', '\\1') || '%' END AS share_text
FROM s""")

HEADLINE_COUNTS_SQL = _with(f"""
SELECT file_id,
  '{config.TITLE_PREFIX}' || strftime(MAX(as_of), '%d-%m-%Y') AS title,
  CAST(COUNT(*) FILTER (WHERE {ACTIVE_SSOD}) AS BIGINT) AS open_total,
  CAST(COUNT(*) FILTER (WHERE {_OUTAGE_DUE}) AS BIGINT) AS outage_due,
  CAST(COUNT(*) FILTER (WHERE {ACTIVE_CSOD} AND outage_id IS NULL AND classification IS NOT NULL) AS BIGINT) AS csod_total
FROM tickets GROUP BY file_id""")

COUNT_BY_SQL = _with("""
SELECT file_id, region, queue, CAST(COUNT(*) AS BIGINT) AS n FROM tickets
WHERE region IS NOT NULL AND queue IS NOT NULL GROUP BY file_id, region, queue""")

DEADLINE_BUCKETS_SQL = _with("""
SELECT * FROM (
  SELECT file_id, region, technician,
    CAST(COUNT(*) FILTER (WHERE deadline < as_of) AS BIGINT) AS breached,
    CAST(COUNT(*) FILTER (WHERE deadline > as_of AND deadline <= cutoff) AS BIGINT) AS due_by_cutoff,
    CAST(COUNT(*) FILTER (WHERE deadline > cutoff) AS BIGINT) AS on_track,
    CAST(COUNT(*) FILTER (WHERE deadline <> as_of) AS BIGINT) AS total
  FROM tickets WHERE region IS NOT NULL AND technician IS NOT NULL GROUP BY file_id, region, technician
) WHERE total > 0""")

VALUE_COUNTS_SQL = _with("""
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY n DESC, category) AS INTEGER) AS rank, category, n
FROM (SELECT file_id, category, CAST(COUNT(*) AS BIGINT) AS n FROM tickets WHERE category IS NOT NULL GROUP BY ALL)""")

GLOBAL_TOTALS_SQL = _with(f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT file_id) AS BIGINT) AS files,
  CAST(COUNT(*) FILTER (WHERE {ACTIVE_SSOD}) AS BIGINT) AS active_ssod,
  CAST(COUNT(*) FILTER (WHERE outage_id IS NOT NULL) AS BIGINT) AS linked,
  CAST(COUNT(*) FILTER (WHERE deadline < as_of) AS BIGINT) AS breached
FROM tickets""")

_MERGE = f"""
SELECT * FROM (
  SELECT file_id, region, technician,
    CAST(COUNT(*) FILTER (WHERE {ACTIVE_SSOD}) AS BIGINT) AS ssod,
    CAST(COUNT(*) FILTER (WHERE {ACTIVE_CSOD}) AS BIGINT) AS csod,
    CAST(COUNT(*) FILTER (WHERE outage_id IS NOT NULL) AS BIGINT) AS linked
  FROM tickets WHERE region IS NOT NULL AND technician IS NOT NULL GROUP BY file_id, region, technician
) WHERE ssod + csod + linked > 0"""

MERGE_COUNTS_SQL = _with(_MERGE)

ROW_TOTAL_SQL = _with(f"SELECT file_id, region, technician, CAST(ssod + csod + linked AS BIGINT) AS total FROM ({_MERGE})")

SORT_WITHIN_GROUPS_SQL = _with(f"""
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY region, n DESC, technician) AS INTEGER) AS pos,
  region, technician, n
FROM (SELECT file_id, region, technician, CAST(COUNT(*) AS BIGINT) AS n FROM tickets
      WHERE {ACTIVE_SSOD} AND region IS NOT NULL AND technician IS NOT NULL GROUP BY ALL)""")

DEADLINE_BETWEEN_SQL = _with("""
SELECT file_id, row_no,
  COALESCE(deadline <= cutoff, false) AS by_cutoff,
  COALESCE(deadline > as_of AND deadline <= cutoff, false) AS in_window,
  COALESCE(deadline > cutoff, false) AS after_cutoff,
  COALESCE(deadline < as_of, false) AS before_as_of
FROM tickets""")

DUE_BY_DAY_SQL = _with("""
SELECT file_id, row_no, deadline FROM tickets
WHERE deadline IS NOT NULL AND CAST(deadline AS DATE) <= CAST(as_of AS DATE)""")

OUTAGE_LINKED_SQL = _with("SELECT file_id, row_no, outage_id, outage_id IS NOT NULL AS linked FROM tickets")

ACTIVE_IN_QUEUE_SQL = _with(f"SELECT file_id, row_no, queue, order_status FROM tickets WHERE {ACTIVE_CSOD}")

NEXT_CUTOFF_SQL = """
SELECT file_id, exported_at AS as_of,
  CAST(CAST(exported_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 16 HOUR AS cutoff
FROM export_files"""

REPORT_LABEL_SQL = f"SELECT file_id, '{config.TITLE_PREFIX}' || strftime(exported_at, '%d-%m-%Y') AS title FROM export_files"

PARSE_DAYFIRST_SQL = f"""
SELECT text, {parse_dayfirst_sql("text")} AS deadline
FROM (SELECT DISTINCT cells[22] AS text FROM export_rows WHERE cells[22] IS NOT NULL)"""

PROJECT_BY_POSITION_SQL = (
    "SELECT file_id, row_no, "
    + ", ".join(f"cells[{pos + 1}] AS {name}" for name, pos, _ in config.POSITIONAL_COLUMNS)
    + " FROM export_rows"
)

RELANDED_FILES_SQL = """
SELECT c.file_id, f.mailbox, CAST(MAX(n) AS BIGINT) AS copies, CAST(SUM(n) - COUNT(*) AS BIGINT) AS extra_rows
FROM (SELECT file_id, row_no, COUNT(*) AS n FROM export_rows GROUP BY ALL) c
LEFT JOIN export_files f USING (file_id)
GROUP BY c.file_id, f.mailbox HAVING MAX(n) > 1"""

REPEATED_SHEET_ROWS_SQL = """
WITH r AS (SELECT file_id, row_no, any_value(cells) AS cells FROM export_rows GROUP BY file_id, row_no)
SELECT a.file_id, a.row_no, CAST(MIN(b.row_no) AS INTEGER) AS first_row_no
FROM r a JOIN r b ON a.file_id = b.file_id AND b.row_no < a.row_no
  AND len(a.cells) = len(b.cells)
  AND list_transform(a.cells, lambda x: coalesce(x, chr(0))) = list_transform(b.cells, lambda x: coalesce(x, chr(0)))
GROUP BY a.file_id, a.row_no"""

TECHNICIAN_BREACH_RANKING_SQL = _with(f"""
SELECT * FROM (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY breached DESC, technician) AS INTEGER) AS rank,
    technician, breached
  FROM (SELECT file_id, technician, CAST(COUNT(*) AS BIGINT) AS breached FROM tickets
        WHERE {ACTIVE_SSOD} AND outage_id IS NULL AND region IS NOT NULL AND technician IS NOT NULL
          AND deadline IS NOT NULL AND deadline < as_of GROUP BY ALL)
) WHERE rank <= 5""")

BACKLOG_TREND_SQL = _with(f"""
SELECT * FROM (
  SELECT mailbox, file_id, as_of AS exported_at, region,
    CAST(COUNT(*) FILTER (WHERE deadline < as_of) AS BIGINT) AS breached,
    CAST(COUNT(*) FILTER (WHERE deadline > as_of AND deadline <= cutoff) AS BIGINT) AS due_by_cutoff,
    CAST(COUNT(*) FILTER (WHERE deadline > cutoff) AS BIGINT) AS on_track,
    CAST(COUNT(*) FILTER (WHERE deadline <> as_of) AS BIGINT) AS total
  FROM tickets
  WHERE {ACTIVE_SSOD} AND outage_id IS NULL AND deadline IS NOT NULL AND region IS NOT NULL AND technician IS NOT NULL
  GROUP BY mailbox, file_id, as_of, region
) WHERE total > 0""")

ENSURE_COLUMNS_SQL = (
    "SELECT file_id, name, CAST(list_position(list_transform(header, lambda h: regexp_replace(h, "
    + _WS
    + ", '', 'g')), name) - 1 AS INTEGER) AS position, "
    "list_position(list_transform(header, lambda h: regexp_replace(h, " + _WS + ", '', 'g')), name) IS NOT NULL AS present "
    "FROM export_files, (SELECT unnest(["
    + ", ".join(f"'{n}'" for n in config.EXPECTED_HEADERS)
    + "]) AS name) WHERE header IS NOT NULL"
)

# Per ticket and export: the ticket's lowest-numbered row, in export-time order.
_APPEAR = """,
appear AS (
  SELECT * FROM tickets WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY mailbox, ticket_id, file_id ORDER BY row_no) = 1
),
seq AS (
  SELECT *, lag(deadline) OVER w AS prev_deadline, lag(technician) OVER w AS prev_technician,
    row_number() OVER w = 1 AS is_first,
    technician IS NOT DISTINCT FROM lag(technician) OVER w AND order_status IS NOT DISTINCT FROM lag(order_status) OVER w
      AND queue IS NOT DISTINCT FROM lag(queue) OVER w AND deadline IS NOT DISTINCT FROM lag(deadline) OVER w AS same
  FROM appear WINDOW w AS (PARTITION BY mailbox, ticket_id ORDER BY as_of, file_id)
),
landed_files AS (SELECT DISTINCT mailbox, file_id, as_of FROM tickets)"""

TICKET_LIFECYCLE_SQL = _with(_APPEAR + f""",
life AS (
  SELECT mailbox, ticket_id, MIN(as_of) AS first_seen, MAX(as_of) AS last_seen, CAST(COUNT(*) AS BIGINT) AS files_seen,
    first(reported_at ORDER BY as_of, file_id) AS reported_text
  FROM appear GROUP BY mailbox, ticket_id
),
parsed_life AS (SELECT *, {parse_dayfirst_sql("reported_text")} AS reported FROM life)
SELECT mailbox, ticket_id, reported, first_seen, last_seen, files_seen,
  (epoch(last_seen) - epoch(reported)) / 86400.0 AS age_days
FROM parsed_life""")

DEADLINE_EXTENSIONS_SQL = _with(_APPEAR + """
SELECT mailbox, ticket_id, file_id, prev_deadline AS previous_deadline, deadline,
  (epoch(deadline) - epoch(prev_deadline)) / 3600.0 AS shift_hours
FROM seq WHERE deadline IS NOT NULL AND prev_deadline IS NOT NULL AND deadline <> prev_deadline""")

TECHNICIAN_REASSIGNMENTS_SQL = _with(_APPEAR + """
SELECT mailbox, ticket_id, file_id, prev_technician AS from_technician, technician AS to_technician
FROM seq WHERE technician IS NOT NULL AND prev_technician IS NOT NULL AND technician <> prev_technician""")

TICKET_HISTORY_SCD_SQL = _with(_APPEAR + """,
versions AS (SELECT * FROM seq WHERE is_first OR NOT same)
SELECT mailbox, ticket_id, as_of AS valid_from,
  lead(as_of) OVER (PARTITION BY mailbox, ticket_id ORDER BY as_of, file_id) AS valid_to,
  technician, order_status, queue, deadline,
  lead(as_of) OVER (PARTITION BY mailbox, ticket_id ORDER BY as_of, file_id) IS NULL AS is_current
FROM versions""")

_CURRENT = _APPEAR + """,
latest_file AS (SELECT mailbox, first(file_id ORDER BY as_of DESC, file_id DESC) AS latest FROM landed_files GROUP BY mailbox),
cur AS (
  SELECT mailbox, ticket_id, MIN(as_of) AS first_seen, MAX(as_of) AS last_seen,
    first(file_id ORDER BY as_of DESC, file_id DESC) AS last_file_id,
    first(technician ORDER BY as_of DESC, file_id DESC) AS technician,
    first(order_status ORDER BY as_of DESC, file_id DESC) AS order_status,
    first(queue ORDER BY as_of DESC, file_id DESC) AS queue,
    first(region ORDER BY as_of DESC, file_id DESC) AS region,
    first(deadline ORDER BY as_of DESC, file_id DESC) AS deadline
  FROM appear GROUP BY mailbox, ticket_id
),
state AS (SELECT c.*, c.last_file_id <> l.latest AS closed FROM cur c JOIN latest_file l USING (mailbox))"""

TICKET_CURRENT_UPSERT_SQL = _with(_CURRENT + """
SELECT mailbox, ticket_id, first_seen, last_seen, technician, order_status, queue, region, deadline, closed FROM state""")

CLOSURE_DEADLINE_CHECK_SQL = _with(_CURRENT + """
SELECT s.mailbox, s.ticket_id, s.last_seen,
  (SELECT MIN(f.as_of) FROM landed_files f WHERE f.mailbox = s.mailbox AND f.as_of > s.last_seen) AS gone_by,
  s.deadline,
  CASE WHEN s.deadline IS NULL THEN 'unknown'
       WHEN (SELECT MIN(f.as_of) FROM landed_files f WHERE f.mailbox = s.mailbox AND f.as_of > s.last_seen) <= s.deadline THEN 'met'
       WHEN s.deadline < s.last_seen THEN 'missed'
       ELSE 'unknown' END AS outcome
FROM state s WHERE s.closed""")

EXPORT_DIFF_SQL = _with(_APPEAR + """,
prev AS (
  SELECT a.mailbox, a.file_id,
    (SELECT b.file_id FROM landed_files b WHERE b.mailbox = a.mailbox AND b.as_of < a.as_of
     ORDER BY b.as_of DESC, b.file_id DESC LIMIT 1) AS prev_file_id
  FROM landed_files a
),
sets AS (SELECT DISTINCT file_id, ticket_id FROM tickets WHERE ticket_id IS NOT NULL)
SELECT p.mailbox, p.file_id, p.prev_file_id,
  CAST((SELECT COUNT(*) FROM sets s WHERE s.file_id = p.file_id
        AND NOT EXISTS (SELECT 1 FROM sets t WHERE t.file_id = p.prev_file_id AND t.ticket_id = s.ticket_id)) AS BIGINT) AS new_tickets,
  CAST((SELECT COUNT(*) FROM sets s WHERE s.file_id = p.prev_file_id
        AND NOT EXISTS (SELECT 1 FROM sets t WHERE t.file_id = p.file_id AND t.ticket_id = s.ticket_id)) AS BIGINT) AS gone_tickets,
  CAST((SELECT COUNT(*) FROM sets s WHERE s.file_id = p.file_id
        AND EXISTS (SELECT 1 FROM sets t WHERE t.file_id = p.prev_file_id AND t.ticket_id = s.ticket_id)) AS BIGINT) AS kept_tickets
FROM prev p WHERE p.prev_file_id IS NOT NULL""")

NEW_BREACHES_SQL = _with(_APPEAR + f""",
prev AS (
  SELECT a.file_id, (SELECT MAX(b.as_of) FROM landed_files b WHERE b.mailbox = a.mailbox AND b.as_of < a.as_of) AS prev_as_of
  FROM landed_files a
)
SELECT t.mailbox, t.file_id, t.region, CAST(COUNT(*) AS BIGINT) AS newly_breached
FROM tickets t JOIN prev p USING (file_id)
WHERE p.prev_as_of IS NOT NULL AND {ACTIVE_SSOD} AND t.outage_id IS NULL AND t.region IS NOT NULL
  AND t.deadline >= p.prev_as_of AND t.deadline < t.as_of
GROUP BY t.mailbox, t.file_id, t.region""")

OUTAGE_IMPACT_SQL = _with(""",
linked AS (SELECT * FROM tickets WHERE outage_id IS NOT NULL),
per_file AS (SELECT mailbox, outage_id, file_id, COUNT(*) AS n FROM linked GROUP BY ALL),
classes AS (SELECT mailbox, outage_id, outage_class, COUNT(*) AS n FROM linked WHERE outage_class IS NOT NULL GROUP BY ALL),
mode AS (SELECT mailbox, outage_id, first(outage_class ORDER BY n DESC, outage_class) AS outage_class FROM classes GROUP BY ALL)
SELECT l.mailbox, l.outage_id, MIN(l.as_of) AS first_seen, MAX(l.as_of) AS last_seen,
  CAST(COUNT(DISTINCT l.ticket_id) AS BIGINT) AS tickets,
  CAST((SELECT MAX(n) FROM per_file p WHERE p.mailbox = l.mailbox AND p.outage_id = l.outage_id) AS BIGINT) AS peak,
  (SELECT m.outage_class FROM mode m WHERE m.mailbox = l.mailbox AND m.outage_id = l.outage_id) AS outage_class
FROM linked l GROUP BY l.mailbox, l.outage_id""")

BREACH_RATE_BY_CATEGORY_SQL = _with(""",
per_ticket AS (
  SELECT mailbox, ticket_id, first(category ORDER BY as_of, file_id, row_no) AS category,
    bool_or(COALESCE(deadline < as_of, false)) AS breached
  FROM tickets WHERE ticket_id IS NOT NULL GROUP BY mailbox, ticket_id
)
SELECT mailbox, category, CAST(COUNT(*) AS BIGINT) AS tickets,
  CAST(COUNT(*) FILTER (WHERE breached) AS BIGINT) AS breached_tickets,
  COUNT(*) FILTER (WHERE breached) / COUNT(*) AS rate
FROM per_ticket WHERE category IS NOT NULL GROUP BY mailbox, category""")

NORMALIZE_LABEL_SQL = f"""
SELECT field, raw, upper(regexp_replace(raw, {_WS}, '', 'g')) AS normalized FROM (
  SELECT DISTINCT 'region' AS field, cells[17] AS raw FROM export_rows WHERE cells[17] IS NOT NULL
  UNION SELECT DISTINCT 'technician', cells[19] FROM export_rows WHERE cells[19] IS NOT NULL
)"""

REGION_LABEL_VARIANTS_SQL = f"""
SELECT normalized, list_sort(list(DISTINCT raw)) AS variants, CAST(COUNT(*) AS BIGINT) AS rows FROM (
  SELECT cells[17] AS raw, upper(regexp_replace(cells[17], {_WS}, '', 'g')) AS normalized
  FROM export_rows WHERE cells[17] IS NOT NULL
) GROUP BY normalized HAVING COUNT(DISTINCT raw) >= 2"""

HEADER_DRIFT_SQL = """
WITH h AS (SELECT file_id, header FROM export_files WHERE header IS NOT NULL),
cells AS (SELECT file_id, CAST(i - 1 AS INTEGER) AS position, header[i] AS found
          FROM h, range(1, len(header) + 1) t(i) WHERE i <= 22),
counts AS (SELECT position, found, COUNT(*) AS n FROM cells GROUP BY ALL),
expected AS (SELECT position, first(found ORDER BY n DESC, found) AS expected FROM counts GROUP BY position),
grid AS (SELECT file_id, CAST(len(header) AS INTEGER) AS width, CAST(p AS INTEGER) AS position FROM h, range(0, 22) t(p))
SELECT g.file_id, g.position, e.expected, c.found, g.width
FROM grid g JOIN expected e USING (position) LEFT JOIN cells c ON c.file_id = g.file_id AND c.position = g.position
WHERE c.found IS DISTINCT FROM e.expected"""

SHARE_PERCENT_SQL = _with(f""",
r AS (
  SELECT file_id, region,
    CAST(COUNT(*) FILTER (WHERE {_INDIVIDUAL_DUE}) AS BIGINT) AS part,
    COUNT(*) FILTER (WHERE {ACTIVE_SSOD} AND outage_id IS NULL AND technician IS NOT NULL AND deadline IS NOT NULL
                       AND deadline <> as_of) AS individual,
    CAST(COUNT(*) FILTER (WHERE {_OUTAGE_DUE}) AS BIGINT) AS other
  FROM tickets WHERE region IS NOT NULL GROUP BY file_id, region
),
s AS (
  SELECT file_id, region, part, other, CASE WHEN part + other > 0
    THEN round_even(CAST(part AS DOUBLE) / (part + other) * 100 * 100, 0) / 100 END AS share
  FROM r WHERE individual > 0 OR other > 0
)
SELECT *, CASE WHEN share IS NULL THEN NULL
  ELSE regexp_replace(printf('%.2f', share), '(\\.\\d)0$', '\\1') || '%' END AS share_text FROM s""")

_KPI_ROWS = "WITH kpi AS (" + KPI_SUMMARY_SQL + ")"

METRICS_TO_ROWS_SQL = _KPI_ROWS + """
SELECT file_id, 1 AS ordinal, 'open_total' AS metric, CAST(open_total AS VARCHAR) AS value FROM kpi
UNION ALL SELECT file_id, 2, 'due_today', CAST(due_today AS VARCHAR) FROM kpi
UNION ALL SELECT file_id, 3, 'individual_due', CAST(individual_due AS VARCHAR) FROM kpi
UNION ALL SELECT file_id, 4, 'outage_due', CAST(outage_due AS VARCHAR) FROM kpi
UNION ALL SELECT file_id, 5, 'individual_share', share_text FROM kpi"""

LOOKUP_METRIC_SQL = _KPI_ROWS + """
SELECT file_id, CAST(open_total AS BIGINT) AS open_total, CAST(outage_due AS BIGINT) AS outage_due,
  CAST(0 AS BIGINT) AS share_number FROM kpi"""

DAILY_KPI_TREND_SQL = _KPI_ROWS + """
SELECT f.mailbox, CAST(f.exported_at AS DATE) AS export_date, k.file_id, k.open_total, k.due_today,
  k.individual_due, k.outage_due, k.individual_share
FROM kpi k JOIN export_files f USING (file_id)
QUALIFY row_number() OVER (PARTITION BY f.mailbox, CAST(f.exported_at AS DATE) ORDER BY f.exported_at DESC, k.file_id DESC) = 1"""

_PAGE_SHAPE = (
    '{"value":[{"id":"VARCHAR","receivedDateTime":"VARCHAR","hasAttachments":"BOOLEAN","subject":"VARCHAR",'
    '"from":{"emailAddress":{"name":"VARCHAR","address":"VARCHAR"}},'
    '"attachments":[{"@odata.type":"VARCHAR","id":"VARCHAR","name":"VARCHAR","contentBytes":"VARCHAR"}]}]}'
)

# Listed messages once per id, from the JSON bodies of the listing pages.
MESSAGES_CTE = f"""
listed AS (SELECT page_id, mailbox, unnest(from_json(body, '{_PAGE_SHAPE}').value) AS m FROM mail_pages),
msgs AS (
  SELECT mailbox, m.id AS message_id, CAST(m.receivedDateTime AS TIMESTAMPTZ) AS received_at,
    m.hasAttachments AS has_attachments, m.subject AS subject, m."from".emailAddress.address AS sender,
    COALESCE(m.attachments, []) AS attachments
  FROM listed QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY page_id) = 1
),
export_mail AS (
  SELECT * FROM msgs
  WHERE lower(COALESCE(subject, '')) LIKE '%{config.EXPORT_KEYWORD}%' AND lower(COALESCE(sender, '')) = '{config.EXPORT_SENDER}'
)"""

_SHEET = (
    f"a['@odata.type'] = '{config.FILE_ATTACHMENT}' AND "
    "(lower(a['name']) LIKE '%.xlsx' OR lower(a['name']) LIKE '%.xls')"
)

MATCHING_MESSAGES_SQL = "WITH " + MESSAGES_CTE + """
SELECT message_id, mailbox, received_at, COALESCE(subject, '') AS subject, COALESCE(sender, '') AS sender FROM export_mail"""

NEWEST_MESSAGES_SQL = "WITH " + MESSAGES_CTE + f"""
SELECT * FROM (
  SELECT mailbox, CAST(row_number() OVER (PARTITION BY mailbox ORDER BY received_at DESC, message_id) AS INTEGER) AS rank,
    message_id, received_at FROM msgs
) WHERE rank <= {config.NEWEST_MESSAGES}"""

RECENT_MESSAGES_SQL = "WITH " + MESSAGES_CTE + """
SELECT message_id, mailbox, received_at FROM msgs
WHERE has_attachments AND received_at >= TIMESTAMPTZ '2024-02-15 06:30:00+00' - INTERVAL 1 DAY"""

SPREADSHEET_ATTACHMENTS_SQL = "WITH " + MESSAGES_CTE + f""",
atts AS (SELECT message_id, CAST(i AS INTEGER) AS ordinal, attachments[i + 1] AS a FROM msgs, range(len(attachments)) t(i))
SELECT message_id, ordinal, a['id'] AS attachment_id, a['name'] AS name, COALESCE(length(a['contentBytes']) > 0, false) AS has_body
FROM atts WHERE {_SHEET}"""

FIRST_MATCH_SQL = "WITH " + MESSAGES_CTE + f""",
ranked AS (
  SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS received_date,
    list_filter(attachments, lambda a: {_SHEET})[1] AS sheet
  FROM export_mail
  QUALIFY row_number() OVER (PARTITION BY mailbox, CAST(timezone('UTC', received_at) AS DATE) ORDER BY received_at DESC, message_id) = 1
)
SELECT mailbox, received_date, message_id, sheet['id'] AS attachment_id, sheet['name'] AS attachment_name FROM ranked"""

EXPORT_DELIVERY_LATENCY_SQL = "WITH " + MESSAGES_CTE + f"""
SELECT f.file_id, f.mailbox, timezone('UTC', f.exported_at - INTERVAL {config.LOCAL_UTC_OFFSET_HOURS} HOUR) AS exported_utc,
  m.received_at,
  CAST(trunc(epoch(m.received_at) - epoch(timezone('UTC', f.exported_at - INTERVAL {config.LOCAL_UTC_OFFSET_HOURS} HOUR))) AS BIGINT) AS delay_seconds
FROM export_files f JOIN msgs m ON m.message_id = f.message_id"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "classified_tickets": CLASSIFIED_TICKETS_SQL,
    "active_tickets": ACTIVE_TICKETS_SQL,
    "technician_backlog": TECHNICIAN_BACKLOG_SQL,
    "due_today": DUE_TODAY_SQL,
    "outage_backlog": OUTAGE_BACKLOG_SQL,
    "classification_counts": CLASSIFICATION_COUNTS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "headline_counts": HEADLINE_COUNTS_SQL,
    "count_by": COUNT_BY_SQL,
    "deadline_buckets": DEADLINE_BUCKETS_SQL,
    "value_counts": VALUE_COUNTS_SQL,
    "global_totals": GLOBAL_TOTALS_SQL,
    "with_subtotals": WITH_SUBTOTALS_SQL,
    "with_grand_total": WITH_GRAND_TOTAL_SQL,
    "merge_counts": MERGE_COUNTS_SQL,
    "row_total": ROW_TOTAL_SQL,
    "sort_within_groups": SORT_WITHIN_GROUPS_SQL,
    "deadline_between": DEADLINE_BETWEEN_SQL,
    "due_by_day": DUE_BY_DAY_SQL,
    "outage_linked": OUTAGE_LINKED_SQL,
    "active_in_queue": ACTIVE_IN_QUEUE_SQL,
    "next_cutoff": NEXT_CUTOFF_SQL,
    "report_label": REPORT_LABEL_SQL,
    "parse_dayfirst": PARSE_DAYFIRST_SQL,
    "project_by_position": PROJECT_BY_POSITION_SQL,
    "relanded_files": RELANDED_FILES_SQL,
    "repeated_sheet_rows": REPEATED_SHEET_ROWS_SQL,
    "technician_breach_ranking": TECHNICIAN_BREACH_RANKING_SQL,
    "backlog_trend": BACKLOG_TREND_SQL,
    "ensure_columns": ENSURE_COLUMNS_SQL,
    "ticket_lifecycle": TICKET_LIFECYCLE_SQL,
    "deadline_extensions": DEADLINE_EXTENSIONS_SQL,
    "technician_reassignments": TECHNICIAN_REASSIGNMENTS_SQL,
    "ticket_history_scd": TICKET_HISTORY_SCD_SQL,
    "ticket_current_upsert": TICKET_CURRENT_UPSERT_SQL,
    "closure_deadline_check": CLOSURE_DEADLINE_CHECK_SQL,
    "export_diff": EXPORT_DIFF_SQL,
    "new_breaches": NEW_BREACHES_SQL,
    "outage_impact": OUTAGE_IMPACT_SQL,
    "breach_rate_by_category": BREACH_RATE_BY_CATEGORY_SQL,
    "normalize_label": NORMALIZE_LABEL_SQL,
    "region_label_variants": REGION_LABEL_VARIANTS_SQL,
    "header_drift": HEADER_DRIFT_SQL,
    "share_percent": SHARE_PERCENT_SQL,
    "metrics_to_rows": METRICS_TO_ROWS_SQL,
    "lookup_metric": LOOKUP_METRIC_SQL,
    "daily_kpi_trend": DAILY_KPI_TREND_SQL,
    "matching_messages": MATCHING_MESSAGES_SQL,
    "newest_messages": NEWEST_MESSAGES_SQL,
    "recent_messages": RECENT_MESSAGES_SQL,
    "spreadsheet_attachments": SPREADSHEET_ATTACHMENTS_SQL,
    "first_match": FIRST_MATCH_SQL,
    "export_delivery_latency": EXPORT_DELIVERY_LATENCY_SQL,
}
