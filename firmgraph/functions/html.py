"""HTML text and anchors from stored pages, without a DOM.

Comments, scripts and styles are removed first, in one pass from left to right, so
that each is read as the browser reads it. Then tags become spaces, and character
references are decoded last (so decoded ``<`` is never mistaken for
markup). All pattern work runs on the JVM; only entity decoding is a Python
helper, applied to already-stripped text.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Attributes up to the end of a tag; a ">" inside a quoted value does not end it.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
TAG = rf"<[A-Za-z/!?]{ATTRIBUTES}>"
_INVISIBLE = rf"(?is)<!--.*?(?:-->|\z)|<(script|style)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\z)"
_BODY = rf"(?is)<body\b{ATTRIBUTES}>(.*?)(?:</body\s*>|\z)"
# An anchor: its attributes and its content up to </a>, the next <a or the end.
ANCHOR = rf"(?is)<a\b({ATTRIBUTES})>(.*?)(?=</a\s*>|<a\b|\z)"
_HREF = r"""(?is)(?:^|\s)href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode named and numeric character references (HTML5 rules)."""
    return s.map(lambda v: _html.unescape(v) if isinstance(v, str) and "&" in v else v)


def unescape_each(values: Column) -> Column:
    """Decode the character references of every string of an array; NULLs stay NULL.

    The strings travel to the helper as one NUL-separated string per row (an
    array would cross Arrow far more slowly). No reference spans a NUL, so
    each piece decodes exactly as it would alone; a one-letter tag per piece
    keeps NULL apart from ''.
    """
    tagged = F.transform(values, lambda v: F.when(v.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), v)))
    pieces = F.split(html_unescape(F.array_join(tagged, "\u0000")), "\u0000")
    return F.when(F.size(values) == 0, values).otherwise(
        F.transform(pieces, lambda p: F.when(p.startswith("1"), F.substring(p, 2, 1 << 30))))


def visible_markup(html: Column) -> Column:
    """The page without comments, scripts and styles."""
    return F.regexp_replace(html, _INVISIBLE, " ")


def collapse_ws(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, r"(?U)\s+", " "), r"^ | $", "")


def markup_to_text(markup: Column) -> Column:
    """Visible markup -> decoded text nodes joined by single spaces, trimmed."""
    return collapse_ws(html_unescape(F.regexp_replace(markup, TAG, " ")))


def body_markup(markup: Column) -> Column:
    """Content of the body element, or the whole document when there is none."""
    return F.when(markup.rlike(r"(?i)<body\b"), F.regexp_extract(markup, _BODY, 1)).otherwise(markup)


def page_text(html: Column) -> Column:
    return markup_to_text(visible_markup(html))


def body_text(html: Column, limit: int | None = 8000) -> Column:
    """Readable text of the body: its first ``limit`` characters, or all of it without a limit."""
    text = markup_to_text(body_markup(visible_markup(html)))
    return text if limit is None else F.substring(text, 1, limit)


def anchors(markup: Column) -> Column:
    """Array of ``struct(position, href, text)`` for the anchors of visible markup.

    ``href`` is NULL when the anchor has no href attribute; ``href`` and ``text``
    are still encoded (decode them with :func:`html_unescape` after exploding).
    """
    attrs = F.regexp_extract_all(markup, F.lit(ANCHOR), 1)
    inner = F.regexp_extract_all(markup, F.lit(ANCHOR), 2)
    pairs = F.arrays_zip(attrs.alias("a"), inner.alias("t"))

    def one(p, i):
        a = p["a"]
        href = F.when(a.rlike(_HREF), F.concat(F.regexp_extract(a, _HREF, 1),
                                              F.regexp_extract(a, _HREF, 2),
                                              F.regexp_extract(a, _HREF, 3)))
        text = F.regexp_replace(p["t"], TAG, " ")
        return F.struct(i.alias("position"), href.alias("href"), text.alias("text"))

    return F.transform(pairs, one)
