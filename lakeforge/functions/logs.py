"""Access-log line parsing as native regex expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOST = r"^(\S+)"
# dd/Mon/yyyy:HH:mm:ss and a UTC offset of either sign, inside the first brackets.
TIMESTAMP = r"^[^\[]*\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
QUOTED = r'^[^"]*"([^"]*)"'
REQUEST = r"^(\S+)\s+(\S+)(?:\s+(\S+))?"
STATUS = r"\s(\d{3})\s"
CONTENT_SIZE = r"\s(\d+)$"


def parse_access_log(line) -> list[Column]:
    """host, timestamp, method, endpoint, protocol (text; '' if unmatched),
    status and content_size (int; NULL if unmatched)."""
    v = F.col(line) if isinstance(line, str) else line
    host = F.regexp_extract(v, HOST, 1)
    request = F.regexp_extract(v, QUOTED, 1)
    ok = request.rlike(REQUEST)
    part = lambda i: F.when(ok, F.regexp_extract(request, REQUEST, i)).otherwise(F.lit(""))
    status = F.regexp_extract(v, STATUS, 1)
    size = F.regexp_extract(v, CONTENT_SIZE, 1)
    return [F.when(F.instr(host, ".") > 0, host).otherwise(F.lit("")).alias("host"),
            F.regexp_extract(v, TIMESTAMP, 1).alias("timestamp"),
            part(1).alias("method"), part(2).alias("endpoint"), part(3).alias("protocol"),
            F.when(status != "", status.try_cast("int")).alias("status"),
            F.when(size != "", size.try_cast("int")).alias("content_size")]
