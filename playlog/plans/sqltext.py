"""DuckDB expression text used by the reference SQL that tests compare the plans with.

The tests register each log table as a view under its own name and run the
SQL as written; these helpers keep the time parsing identical across files.
"""

from __future__ import annotations

from playlog.functions.time import LOG_TIME_PATTERN


def ts(col: str) -> str:
    """Parsed wall time of a log time column, or NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '{LOG_TIME_PATTERN}') "
            f"THEN try_cast(replace(replace({col}, '/', '-'), ',', '.') AS TIMESTAMP) END)")


def local(col: str, clock: str) -> str:
    """Local wall time of a log time stamped on 'utc' or 'local'."""
    if clock == "local":
        return ts(col)
    return f"timezone('Europe/Paris', timezone('UTC', {ts(col)}))"


def sec(col: str, clock: str) -> str:
    """Floored local epoch second."""
    return f"(epoch_us({local(col, clock)}) // 1000000)"


def ms(col: str, clock: str) -> str:
    """Floored local epoch millisecond."""
    return f"(epoch_us({local(col, clock)}) // 1000)"


def floor_s(expr: str) -> str:
    return f"date_trunc('second', {expr})"


def gateway(col: str) -> str:
    """Service group through its first '_U'; '' when none, NULL for NULL."""
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN strpos({col}, '_U') > 1 "
            f"THEN split_part({col}, '_U', 1) || '_U' ELSE '' END")


def whole(col: str) -> str:
    """Whole number or NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN try_cast({col} AS BIGINT) END)"


def bitrate(col: str) -> str:
    return f"coalesce({whole(col)}, 0)"


def day(col: str) -> str:
    """Calendar day of the parsed, unshifted time."""
    return f"CAST({ts(col)} AS DATE)"
