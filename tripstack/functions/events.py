"""Tagging and routing of monitoring events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNROUTED = "_unrouted"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_if_image_matches(
    tags: Column | str, field: Column | str, regex: str = "postgres", tag: str = "postgres_logs"
) -> Column:
    """Append ``tag`` to ``tags`` when ``field`` matches ``regex`` anywhere (case-sensitive).

    The tag is added once: an array that already holds it is returned as it is,
    and a null array becomes ``[tag]``. A null field never matches, and
    unmatched rows keep their tags unchanged, null and empty arrays included.
    """
    tags, field = _col(tags), _col(field)
    matched = F.coalesce(field.rlike(regex), F.lit(False))
    added = (
        F.when(tags.isNull(), F.array(F.lit(tag)))
        .when(F.array_contains(tags, tag), tags)
        .otherwise(F.concat(tags, F.array(F.lit(tag))))
    )
    return F.when(matched, added).otherwise(tags)


def index_name(beat: Column | str, version: Column | str) -> Column:
    """Routing key ``<beat>-<version>``; ``_unrouted`` when either part is missing."""
    beat, version = _col(beat), _col(version)
    return F.when(
        beat.isNotNull() & version.isNotNull(), F.concat(beat, F.lit("-"), version)
    ).otherwise(F.lit(UNROUTED))


def index_pattern_to_like(pattern: str) -> str:
    """Translate an index wildcard (``*`` for any rest) into a SQL LIKE pattern."""
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")
