"""String expressions: NULL-as-empty concatenation and the change-detection row hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the tracked columns inside the hashed text: one vertical bar.
HASH_SEPARATOR = "|"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_empty(*cols) -> Column:
    """Concatenate, treating NULL as the empty string (two NULLs give '')."""
    return F.concat_ws("", *[_as_column(c) for c in cols])


def row_hash(*tracked) -> Column:
    """Upper-case hex SHA-1 of the tracked columns as text, joined by ``|``, NULL as empty.

    Numbers are rendered by their SQL text form: decimal(10,2) keeps two decimals
    (``60000.00``) and integers their digits. NULL and the empty string hash alike, and the
    separator is not escaped, so free-text columns holding ``|`` can collide.
    """
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit("")) for c in tracked]
    return F.upper(F.sha1(F.concat_ws(HASH_SEPARATOR, *parts)))
