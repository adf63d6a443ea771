"""Download manifests: text bodies with one URL per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.functions.text import is_blank, strip_cr

_SURROUNDING_SPACE = r"^\s+|\s+\z"


def split_lines(df: DataFrame, text_col: str = "body", keep=("manifest_id",)) -> DataFrame:
    """One row per non-blank line of each body, with its 0-based position among all lines.

    Bodies split at ``\\n``; one trailing ``\\r`` is removed from each piece.
    Lines are kept exactly as written otherwise, repeats included.
    """
    exploded = df.select(*keep, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("pos", "piece"))
    return exploded.select(*keep, "pos", strip_cr(F.col("piece")).alias("line")).where(~is_blank("line"))


def trim_space(c) -> F.Column:
    """Remove surrounding white space (spaces, tabs and other ASCII blanks)."""
    return F.regexp_replace(c, _SURROUNDING_SPACE, "")


def manifest_urls(manifests: DataFrame) -> DataFrame:
    """Manifest lines with ``url`` set to the line without surrounding white space.

    Notes and other non-URL lines stay, so the download step can report them.
    """
    return split_lines(manifests).select("manifest_id", "pos", trim_space(F.col("line")).alias("url"))


def is_http_url(url) -> F.Column:
    """True for text starting with http:// or https://, case ignored."""
    return F.lower(url).startswith("http://") | F.lower(url).startswith("https://")
