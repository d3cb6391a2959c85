"""Tokenising text with Spark built-ins.

The word jobs split a line at every single space character and nothing else:
tabs and newlines stay inside tokens, doubled, leading and trailing spaces give
empty tokens, and case, accents and Unicode form are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_spaces(line: Column | str) -> Column:
    """Array of the pieces of ``line`` between single spaces.

    An empty line is one empty token (``split`` alone returns no pieces for
    it); a null line stays null, so exploding it yields nothing.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(F.split(line, " ", -1))
