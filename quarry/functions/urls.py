"""Visit URL parsing: host, subject (first host label) and teacher (path without its '/').

The rules follow the generic URL layout ``scheme://[userinfo@]host[:port]/path[?query][#fragment]``:

* scheme: a letter, then letters, digits, '+', '.' or '-', followed by '://';
* host: after the scheme and an optional ``userinfo@``, up to '/', '?', '#' or ':';
* path: after the authority (which ends at '/', '?' or '#'), up to '?' or '#'.

Nothing is trimmed, decoded or case-folded.  A URL is usable when it has a scheme, its host
contains a dot and its path is not empty; otherwise ``reason`` names the first failed rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://"
# Group 1: host, after an optional userinfo part, up to '/', '?', '#' or ':'.
HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"
# Group 1: path, after the whole authority, up to '?' or '#'.
PATH_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)"


def parse_url_columns(url: Column) -> dict[str, Column]:
    """Column expressions for host, subject, teacher, ok and reason of ``url``."""
    has_scheme = url.rlike(SCHEME_PATTERN)
    raw_host = F.regexp_extract(url, HOST_PATTERN, 1)
    raw_path = F.regexp_extract(url, PATH_PATTERN, 1)
    reason = (F.when(url.isNull(), F.lit("null"))
              .when(~has_scheme, F.lit("no_scheme"))
              .when(~raw_host.contains("."), F.lit("no_dot"))
              .when(raw_path == "", F.lit("empty_path")))
    ok = reason.isNull()
    return {
        "host": F.when(ok, raw_host),
        "subject": F.when(ok, F.substring_index(raw_host, ".", 1)),
        "teacher": F.when(ok, F.substring(raw_path, 2, 1 << 30)),
        "ok": ok,
        "reason": reason,
    }
