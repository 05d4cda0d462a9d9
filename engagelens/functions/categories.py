"""Category names.

Two ways of naming a category id exist: the job's fixed map below, used by the
enrichment step, and a category dimension table, used by the lookup operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The job's fixed category map: id to display name, names exactly as written.
DEFAULT_CATEGORY_NAMES = {
    1: "Film & Animation",
    2: "Autos & Vehicles",
    10: "Music",
    15: "Pets & Animals",
    17: "Sports",
    19: "Travel & Events",
    20: "Gaming",
    22: "People & Blogs",
    23: "Comedy",
    24: "Entertainment",
    25: "News & Politics",
    26: "Howto & Style",
    27: "Education",
    28: "Science & Technology",
    29: "Nonprofits & Activism",
    43: "Shows",
}

OTHER = "Other"


def label(c, mapping: dict[int, str] | None = None, default: str = OTHER) -> Column:
    """Name of a category id by a fixed map, ``default`` for any other id.

    The map becomes a literal ``map<int,string>`` expression, so the lookup is a
    projection, not a join.
    """
    mapping = DEFAULT_CATEGORY_NAMES if mapping is None else mapping
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))
