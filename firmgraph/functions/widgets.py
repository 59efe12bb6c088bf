"""Chat-widget fingerprints in raw HTML."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Vendor markers, tried in this order; the first vendor with any marker in the
#: raw HTML (case-sensitive substring, anywhere in the page) wins.
WIDGET_SIGNATURES = (
    ("intercom", ("widget.intercom.io", "intercomcdn.com", "Intercom('boot'")),
    ("drift", ("driftt.com", "drift.load(")),
    ("tidio", ("code.tidio.co",)),
    ("zendesk", ("static.zdassets.com", "zendesk.com/embeddable")),
    ("crisp", ("client.crisp.chat", "window.$crisp")),
    ("tawk.to", ("embed.tawk.to",)),
)
#: Generic chat markup: a quoted id, class or src value containing "chat".
GENERIC_CHAT = r"""(?i)(id|class|src)=["'][^"']*chat[^"']*["']"""


def detect_widget(html: Column, signatures: tuple[tuple[str, tuple[str, ...]], ...] = WIDGET_SIGNATURES) -> Column:
    """Vendor label, ``generico`` for generic chat markup, or NULL (also for empty pages)."""
    expr = F.when(F.coalesce(html, F.lit("")) == "", F.lit(None).cast("string"))
    for label, markers in signatures:
        expr = expr.when(reduce(or_, [html.contains(m) for m in markers]), F.lit(label))
    return expr.when(html.rlike(GENERIC_CHAT), F.lit("generico"))
