"""Line formats of web access logs (combined format) and SSH daemon syslog lines.

Parsing runs as JVM regular expressions: one full-match test and one rewrite of the
matched groups into a separator-joined string that ``split`` cuts into fields, instead of
one ``regexp_extract`` per field (which would run the expression once per field).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEP = "\u0001"

# Combined log format: ip identity user [stamp] "method url HTTP/version" status size
# "referrer" "agent", single spaces, the whole line.
ACCESS_LINE = (r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+) (\S+) HTTP/(\S+)" (\d{3}) (\d+|-) '
               r'"([^"]*)" "([^"]*)"\z')
ACCESS_FIELDS = ["ip", "identity", "user", "stamp", "method", "url", "http_version",
                 "status", "size", "referrer", "user_agent"]
ACCESS_STAMP = "dd/MMM/yyyy:HH:mm:ss Z"

# SSH syslog line: month day time host sshd[pid]: message
AUTH_LINE = r"(?s)^([A-Za-z]{3}) +(\d{1,2}) (\d{2}:\d{2}:\d{2}) (\S+) +sshd\[(\d+)\]: (.*)\z"
AUTH_FIELDS = ["month", "day", "time", "host", "pid", "message"]

FAILED_PASSWORD = r"^Failed password for (invalid user +)?(\S+) from (\S+) port (\d+) ssh2\z"
REPEATED_WRAPPER = r"(?s)^message repeated \d+ times: \[ (.*)\]\z"
INVALID_USER = r"^Invalid user (\S*) from (\S+)"
BREAK_IN = (r"^reverse mapping checking getaddrinfo for (\S+) \[([^\]]+)\] failed - "
            r"POSSIBLE BREAK-IN ATTEMPT!\z")
ACCEPTED = r"^Accepted (\S+) for (\S+) from (\S+) port (\d+) ssh2\z"
AUTH_FAILURE_TEXT = "pam_unix(sshd:auth): authentication failure;"
BREAK_IN_TEXT = "POSSIBLE BREAK-IN ATTEMPT!"


WHITESPACE = " \t\n\r\f\u000b"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return (no regular expression needed)."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """Empty or only white space (null counts as blank)."""
    return F.coalesce(F.trim(line, F.lit(WHITESPACE)) == "", F.lit(True))


def match_fields(text: Column, pattern: str, n: int) -> tuple[Column, Column]:
    """(matched, array of the n groups) of a full-match pattern in one regex pass.

    The groups are rewritten into one separator-joined string and split; the rewrite
    only inserts separators when the pattern matched. A text that already contains the
    separator character takes the exact slow path (one extraction per group)."""
    joined = F.regexp_replace(text, pattern, SEP.join(f"${i}" for i in range(1, n + 1)))
    has_sep = text.contains(SEP)
    matched = F.when(has_sep, text.rlike(pattern)).otherwise(joined.contains(SEP))
    parts = F.when(has_sep, F.array(*[F.regexp_extract(text, pattern, i) for i in range(1, n + 1)])).otherwise(
        F.split(joined, SEP, n))
    return F.coalesce(matched, F.lit(False)), parts


def parse_access_lines(lines: DataFrame) -> DataFrame:
    """Classify access lines and parse the accepted ones.

    Adds ``blank`` and ``accepted`` flags plus the typed request fields (null unless
    accepted): ip, ts (an instant; null when the stamp is not a valid time), method, url,
    http_version, status_code, content_length (null for '-'), referrer, user_agent.
    """
    text = strip_one_cr(F.col("line"))
    matched, parts = match_fields(text, ACCESS_LINE, len(ACCESS_FIELDS))
    staged = lines.select("*", is_blank(text).alias("blank"), matched.alias("__m"), parts.alias("__p"))
    field = {name: F.when(F.col("__m"), F.col("__p")[i]) for i, name in enumerate(ACCESS_FIELDS)}
    size = field["size"]
    return staged.select(
        *lines.columns, "blank", (F.col("__m") & ~F.col("blank")).alias("accepted"),
        field["ip"].alias("ip"),
        F.try_to_timestamp(field["stamp"], F.lit(ACCESS_STAMP)).cast("timestamp").alias("ts"),
        field["method"].alias("method"), field["url"].alias("url"),
        field["http_version"].alias("http_version"),
        field["status"].cast("int").alias("status_code"),
        F.when(size != "-", size.try_cast("long")).alias("content_length"),
        field["referrer"].alias("referrer"), field["user_agent"].alias("user_agent"))


def parse_auth_lines(lines: DataFrame) -> DataFrame:
    """Split SSH syslog lines; adds ``matched`` and stamp, host, process_id, message."""
    matched, parts = match_fields(F.col("line"), AUTH_LINE, len(AUTH_FIELDS))
    staged = lines.select("*", matched.alias("matched"), parts.alias("__p"))
    field = {name: F.when(F.col("matched"), F.col("__p")[i]) for i, name in enumerate(AUTH_FIELDS)}
    stamp = F.concat_ws(" ", field["month"], field["day"].cast("int").cast("string"), field["time"])
    return staged.select(
        *lines.columns, "matched",
        F.when(F.col("matched"), stamp).alias("stamp"), field["host"].alias("host"),
        field["pid"].try_cast("int").alias("process_id"),
        field["message"].alias("message"))


def unwrap_repeated(message: Column) -> Column:
    """The inner message of a 'message repeated N times: [ ... ]' wrapper, else itself."""
    inner = F.regexp_extract(message, REPEATED_WRAPPER, 1)
    return F.when(message.rlike(REPEATED_WRAPPER), inner).otherwise(message)
