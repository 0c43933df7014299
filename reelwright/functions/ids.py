"""Parsers for the identifiers stored by the crawler."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_numeric_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint; return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def extract_media_id(document_id: Column, review_id: Column) -> Column:
    """Extract the media id from a document key that concatenates the media id and review id.

    Only the length of the review id is used; the suffix is not validated against it.
    """
    prefix_length = F.length(document_id) - F.length(review_id.cast("string"))
    return parse_numeric_id(F.left(document_id, prefix_length))
