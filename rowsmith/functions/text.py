"""Text expressions: delimited-field splitting, date tokens, masking and tags.

Splitting follows the line-record convention of the landed files: a line is cut
at every occurrence of the separator (quotes are not special), and trailing
empty fields are dropped. So ``'a,b,,'`` has two fields, ``',,'`` has none and an
empty line has one empty field. Spark's own ``split`` keeps trailing empties, so
trailing separators are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_REGEX_META = ".$|()[]{}^?*+\\"


def _quote(sep: str) -> str:
    """A Java-regex literal for ``sep``.

    A single plain character, or a backslash-escaped metacharacter, keeps Java's
    non-regex fast path for splitting; longer separators are quoted.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return "\\Q" + sep + "\\E"


def _strip_trailing(line: Column, sep: str) -> Column:
    if len(sep) == 1:
        return F.rtrim(line, F.lit(sep))
    return F.regexp_replace(line, "(?:" + _quote(sep) + ")+$", "")


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split ``line`` at every ``sep`` and drop trailing empty fields."""
    line = _col(line)
    stripped = _strip_trailing(line, sep)
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, _quote(sep), -1)
    )


def split_all_fields(line: Column | str, sep: str = ",") -> Column:
    """Split ``line`` at every ``sep``, keeping trailing empty fields."""
    return F.split(_col(line), _quote(sep), -1)


def split_quoted(line: Column | str) -> Column:
    """Split ``line`` at the commas outside double quotes and remove the quotes.

    A comma is inside if an odd number of quotes precedes it. Trailing empty fields stay.
    """
    parts = F.transform(F.split(_col(line), '"', -1), lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit("\0"))).otherwise(p))
    return F.split(F.array_join(parts, ""), "\0", -1)


def field(fields: Column | str, i: int) -> Column:
    """0-based field ``i`` of a split line; null when the line is shorter."""
    return F.get(_col(fields), i)


def year_token(date_text: Column | str) -> Column:
    """Text after the last '/' of a date, or the whole text when it has no '/'."""
    return F.substring_index(_col(date_text), "/", -1)


def month_token(date_text: Column | str) -> Column:
    """Text before the first '/' of a date; null when it has no '/'."""
    d = _col(date_text)
    return F.when(d.contains("/"), F.substring_index(d, "/", 1))


# The URL mask is a fixed character substitution: each character of MASK_FROM is
# replaced by the character at the same position of MASK_TO; all others stay.
MASK_FROM = "lnpqrstuvwxyz0123456789"
MASK_TO = "omkjihgfedcbal*@!/><;&*"


def mask_url(url: Column | str) -> Column:
    """Obfuscate a URL by the fixed substitution (lossy; not a security measure)."""
    return F.translate(_col(url), MASK_FROM, MASK_TO)


def state_network_tag(state: Column | str, network: Column | str) -> Column:
    """``UPPER(state) || '-' || UPPER(network)``; null when either side is null."""
    return F.concat(F.upper(_col(state)), F.lit("-"), F.upper(_col(network)))
