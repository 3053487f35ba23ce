"""Repeatable reading ids.

A reading id is UUID-shaped text derived from the feed name and a source
key by MD5, so re-running a split gives the same ids and ids of different
feeds never collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reading_id(feed: Column, source_key: Column) -> Column:
    """UUID-shaped id (8-4-4-4-12 hex) of ``source_key`` within ``feed``."""
    h = F.md5(F.concat_ws("\u0000", feed, source_key.cast("string")))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
