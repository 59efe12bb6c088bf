"""E-mail addresses in page text and ``mailto:`` links, and their filter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The address pattern searched in page text.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]*[a-zA-Z]"
# Same matches, but a match may only start where a run of local-part characters
# starts (or right after the previous match): an inner start can never match when
# the run start does not, and this keeps long runs linear instead of quadratic.
_EMAIL_SCAN = r"(?:(?<![a-zA-Z0-9_.+\-])|\G)" + EMAIL_PATTERN

#: Address domains of templates, trackers and placeholders, never a real contact.
EXCLUDED_EMAIL_DOMAINS = (
    "sentry.io", "schema.org", "w3.org", "domain.com", "email.com", "example.com",
    "godaddy.com", "wixpress.com", "yourdomain.com",
)
#: Image endings that make strings such as ``logo@2x.png`` look like addresses.
_IMAGE_END = r"(?i)\.(png|jpg|jpeg|gif|svg|webp)\z"


def text_emails(text: Column) -> Column:
    """All pattern matches in a text, in order (an empty array when none)."""
    return F.when(text.contains("@"), F.regexp_extract_all(text, F.lit(_EMAIL_SCAN), 0)) \
        .otherwise(F.array().cast("array<string>"))


def mailto_target(href: Column) -> Column:
    """A decoded ``mailto:`` href -> the value before the first ``?``, trimmed; else NULL."""
    raw = F.substring_index(F.substring(href, 8, 1 << 30), "?", 1)
    value = F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")
    return F.when(href.startswith("mailto:") & (value != ""), value)


def trim_marks(c: Column) -> Column:
    """Remove white space, then ``. , ; :``, at both ends."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""), r"^[.,;:]+|[.,;:]+\z", "")


def email_kept(email: Column, excluded: tuple[str, ...] = EXCLUDED_EMAIL_DOMAINS) -> Column:
    """True for strings that pass the address filter.

    The test copy loses white space, then ``. , ; :``, at its two ends; the
    original string is what is kept.
    """
    probe = trim_marks(email)
    host = F.lower(F.substring_index(probe, "@", -1))
    return ~(probe.rlike(_IMAGE_END) | (F.length(probe) > 254) | host.isin(*excluded))
