"""CLI option definitions. Each option has the same meaning in every command."""

from datetime import UTC, date, datetime

from epitally.cli import inputs
from epitally.streaming import counties, monitors

PREVIEW_ROWS = 100
# Maps each summary table to its source reader and the streaming job that maintains it.
MONITORS = {
    "state_sums": (inputs.stream_records, counties.keep_state_sums),
    "calendar_totals": (inputs.stream_records, counties.keep_calendar_totals),
    "latest_reports": (inputs.stream_records, counties.keep_latest_reports),
    "delivery_audit": (inputs.stream_messages, monitors.audit_deliveries),
    "poll_sessions": (inputs.stream_responses, monitors.keep_poll_sessions),
}


def _date_option(text: str) -> dict:
    return {"help": text, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _number_option(text: str, value_type: type = int) -> dict:
    return {
        "help": f"{text} (default: %(default)s)",
        "type": value_type,
        "metavar": "N",
    }


def _path_option(text: str) -> dict:
    return {"help": text, "metavar": "PATH"}


def _flag_option(text: str) -> dict:
    return {"help": text, "action": "store_true"}


SETTINGS_OPTIONS = {
    "history_dates": _number_option(
        "reporting dates before a date that belong to its window"
    ),
    "per": _number_option("multiplier of both indices", float),
    "latest_population": _flag_option(
        "give each state one row, with its latest population"
    ),
    "trim_names": _flag_option("ignore spaces around state names"),
}

FETCH_OPTIONS = {
    "tasks": _number_option("tasks that ask the feed"),
    "connections": _number_option("requests that each task has open at a time"),
    "attempts": _number_option("tries for a request that fails for a passing reason"),
}

OPTIONS = {
    **SETTINGS_OPTIONS,
    **FETCH_OPTIONS,
    "archive": _path_option("folder of the raw CSV archive"),
    "areas": _path_option("area list: CSV, or a table if the path ends in .parquet"),
    "data": _path_option("folder that holds the input tables as <name>.parquet"),
    "database": {"help": "catalog database for the tables (default: %(default)s)"},
    "days": _number_option("calendar days before today"),
    "files_per_batch": {
        "help": "most input files in one batch; the others wait for the next (default: no limit)",
        "type": int,
        "metavar": "N",
    },
    "folder": _path_option(
        "the job's own folder, for its checkpoint, logs and rejected rows"
    ),
    "history": _path_option("Parquet table of state-level days"),
    "interval": {
        "help": "time between batches, such as '1 hour' (default: catch up and end)"
    },
    "max_date": _date_option("last day, included"),
    "messages": _path_option(
        "topic folder, or a table of messages if the path ends in .parquet"
    ),
    "min_date": _date_option("first day"),
    "name": {"help": "which one to run; without it, all are listed"},
    "output": _path_option(
        f"new Parquet folder for the result (default: preview {PREVIEW_ROWS} rows)"
    ),
    "raw_files": _path_option(
        "folder of county CSV files, or a table of them if it ends in .parquet"
    ),
    "records": _path_option("Parquet table of county records"),
    "rejects": _path_option("folder for rows that cannot be used"),
    "responses": _path_option("Parquet log of the feed's answers"),
    "restate": _flag_option(
        "for a late or corrected day, also rewrite the indices of later dates"
    ),
    "root": _path_option("folder under which every stage keeps its output"),
    "rows": _path_option("Parquet table of positional rows"),
    "run_date": _date_option("the day to analyse"),
    "run_time": {
        "help": "time of the run (default: now)",
        "type": _parse_timestamp,
        "metavar": "UTC",
    },
    "source": _path_option(
        "the records, messages or feed answers that the table summarises"
    ),
    "staged": _path_option(
        "staged CSV file or folder, or a table of files if it ends in .parquet"
    ),
    "state": {"help": "read only the answers for this state"},
    "table": {
        "help": "the table to keep in the job's folder",
        "choices": list(MONITORS),
    },
    "threshold": _number_option("active index from which an alert is raised", float),
    "today": _date_option("the current day, which is left out"),
    "topic": _path_option("topic folder"),
    "url": {
        "help": "URL of one state's day, with {state} and {date} or {timestamp} in it"
    },
    "version": _number_option("edition of the days; a higher one replaces a lower"),
    "warehouse": _path_option("folder of the history, index and area tables"),
}
