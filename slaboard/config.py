"""Labels and constants of the ticket exports and the deadline report.

The export is produced by the service desk's ticketing tool with Macedonian headers; the report
uses Macedonian labels for its total rows. These values are part of the data contract and are
kept here, in one place, exactly as they appear in the exports.
"""

from __future__ import annotations

# Sheet layout: row 1 is a banner, row 2 the header, data starts on row 3.
HEADER_ROW = 2
FIRST_DATA_ROW = 3
MIN_ROW_WIDTH = 22

# Report columns bound by 0-based cell position: (our name, position, header text in the export).
# The outage-class header uses a Latin "K" in the export tool's own spelling.
POSITIONAL_COLUMNS: list[tuple[str, int, str]] = [
    ("ticket_id", 0, "Пречка"),
    ("line_id", 1, "LineID"),
    ("ticket_status", 2, "Статус"),
    ("reported_at", 4, "Дата на пријава"),
    ("category", 9, "Категорија"),
    ("outage_id", 12, "Групна"),
    ("outage_class", 13, "Групна Kласификација"),
    ("region", 16, "Име на регион"),
    ("last_remark", 17, "Last remark WFM"),
    ("technician", 18, "Техничар"),
    ("order_status", 19, "Статус налог"),
    ("queue", 20, "Доделена група"),
    ("deadline_text", 21, "Посакуван крај"),
]

# The classification column is bound by header name, since files place it differently.
CLASSIFICATION_HEADER = "Класификација"

# Every header name the reports rely on, in sheet order (classification between outage class
# and region, where most exports carry it).
EXPECTED_HEADERS: list[str] = [
    "Пречка",
    "LineID",
    "Статус",
    "Дата на пријава",
    "Категорија",
    "Групна",
    "Групна Kласификација",
    "Класификација",
    "Име на регион",
    "Last remark WFM",
    "Техничар",
    "Статус налог",
    "Доделена група",
    "Посакуван крај",
]

# Cell texts read as missing values (the spreadsheet reader's default NA spellings).
NULL_SPELLINGS: list[str] = [
    "", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>",
]

# Queues and work-order status.
SSOD_QUEUE = "SSOD"
CSOD_QUEUE = "CSOD"
CANCELLED = "ОТКАЖАН"

# Report clock: the cutoff is the next calendar day at this hour.
CUTOFF_DAYS = 1
CUTOFF_HOUR = 16

# Total-row labels of the subtotalled reports.
SUBTOTAL_SUFFIX = " - Вкупно"
GRAND_TOTAL = "ВКУПНО"

# Status labels of a ticket's deadline against the report clock.
STATUS_UNKNOWN = "unknown"
STATUS_OVERDUE = "overdue"
STATUS_DUE_TOMORROW = "will be overdue tomorrow at 4"
STATUS_NOT_OVERDUE = "not overdue"

# Report title prefix; the report date follows as dd-MM-yyyy.
TITLE_PREFIX = "Lista na precki - TT "

# Mailbox selection of the daily export mail.
EXPORT_KEYWORD = "otvoreniprecki"
EXPORT_SENDER = "tt-export@svc.ops-mail.example"
FILE_ATTACHMENT = "#microsoft.graph.fileAttachment"
SPREADSHEET_SUFFIXES = (".xlsx", ".xls")
LOOKBACK_DAYS = 1
NEWEST_MESSAGES = 10

# Local wall clock of the exports relative to UTC, in hours.
LOCAL_UTC_OFFSET_HOURS = 1

# Indicator names of the summary, in display order.
KPI_METRICS = ["open_total", "due_today", "individual_due", "outage_due", "individual_share"]
