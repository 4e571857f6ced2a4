"""Calendar dates written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.text import _col

US_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_us_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written MM-DD-YYYY."""
    c = _col(c)
    return F.coalesce(c.rlike(US_DATE) & F.try_to_date(c, "MM-dd-yyyy").isNotNull(), F.lit(False))


def txn_date(c: Column | str) -> Column:
    """A date written MM-DD-YYYY or YYYY-MM-DD; null for anything else."""
    c = _col(c)
    return F.when(c.rlike(US_DATE), F.try_to_date(c, "MM-dd-yyyy")).when(
        c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")
    )
