"""Route projection, the route filter and airport codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import airport_code, text_or_null
from contrail.functions.text import NULL_TEXT
from contrail.schemas import ROUTE_FIELDS


def route_present(from_col: str = "from_raw", to_col: str = "to_raw") -> Column:
    """True when both route ends are present and neither is exactly the text ``null``.

    The test runs before any trimming: empty text, white space, `` null `` and
    ``NULL`` all count as present.  Never NULL itself.
    """
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != F.lit(NULL_TEXT))

    return present(from_col) & present(to_col)


def project_routes(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The eleven route and aircraft fields, the text ``null`` read as NULL.

    ``keep`` names extra columns copied unchanged in front (ids, times); a
    route field named there is projected once, as a route field.
    """
    extra = [c for c in keep if c not in ROUTE_FIELDS]
    return df.select(*extra, *[text_or_null(c).alias(c) for c in ROUTE_FIELDS])


def filter_routes(df: DataFrame) -> DataFrame:
    """Keep the rows that name both an origin and a destination."""
    return df.filter(route_present())


def with_airport_codes(df: DataFrame) -> DataFrame:
    """Add from_airport and to_airport: each end stripped of U+0000-U+0020 and cut to 4 characters."""
    return df.withColumns({
        "from_airport": airport_code("from_raw"),
        "to_airport": airport_code("to_raw"),
    })
