"""Column functions: ``Column -> Column`` building blocks that run inside whole-stage codegen."""

from tripstack.functions.events import index_name, index_pattern_to_like, tag_if_image_matches
from tripstack.functions.times import as_wallclock, format_wallclock, utc_hour, wallclock
from tripstack.functions.trips import computed_total

__all__ = [
    "as_wallclock",
    "computed_total",
    "format_wallclock",
    "index_name",
    "index_pattern_to_like",
    "tag_if_image_matches",
    "utc_hour",
    "wallclock",
]
