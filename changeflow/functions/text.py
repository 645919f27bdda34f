"""Column expressions over free text.

All of these are built-in Spark expressions (Java regular expressions run
inside whole-stage code generation); none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word character is a Unicode letter, a combining mark, a decimal digit or
# the underscore; every run of anything else separates words.
NON_WORD_RUN = r"[^\p{L}\p{M}\p{Nd}_]+"

# Three dot-terminated groups of 1 to 3 ASCII digits, then the last group of
# 1 to 3 digits, which is the part that gets masked. No range check is made.
IPV4_SHAPE = r"([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.)[0-9]{1,3}"
IPV4_MASK = "$1XXX"


def words(line: Column | str) -> Column:
    """Array of the lower-cased words of a line; no empty words.

    A null line gives an empty array, so null lines contribute no tokens.
    """
    col = F.col(line) if isinstance(line, str) else line
    parts = F.split(F.lower(F.coalesce(col, F.lit(""))), NON_WORD_RUN)
    return F.filter(parts, lambda w: w != F.lit(""))


def mask_ipv4(line: Column | str) -> Column:
    """Replace the last number of every IPv4-shaped address with ``XXX``."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, IPV4_SHAPE, IPV4_MASK)


def first_field(line: Column | str, sep: str = " ") -> Column:
    """Text before the first ``sep`` (the whole line when there is none)."""
    col = F.col(line) if isinstance(line, str) else line
    pos = F.locate(sep, col)
    return F.when(pos == 0, col).otherwise(F.substring(col, F.lit(1), pos - 1))
