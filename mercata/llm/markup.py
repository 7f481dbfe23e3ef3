"""What a web page says about its language: its text, its declared language and its host."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no text of the page, and tags.
_MARKUP = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|nav)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^>]*>")
_LANGUAGE = r"(?is)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*[\"']?\s*([a-z]+)"
_HOST = r"(?s)^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)"


def _text(page: str | None) -> str | None:
    return None if page is None else html.unescape(_MARKUP.sub(" ", page))


def _found(column: str, pattern: str) -> Column:
    return F.nullif(F.lower(F.regexp_extract(column, pattern, 1)), F.lit(""))


def read_pages(pages: DataFrame) -> DataFrame:
    """(page_id, text, lang, host) of each page.

    ``lang`` is what the html element declares, without region (``en`` for
    ``en-GB``). What a page or its address does not say is null. Navigation,
    scripts and styles are not part of the text.
    """
    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return pa.array([_text(page.as_py()) for page in column], pa.string())

    return pages.select("page_id", texts("html").alias("text"), _found("html", _LANGUAGE).alias("lang"), _found("url", _HOST).alias("host"))
