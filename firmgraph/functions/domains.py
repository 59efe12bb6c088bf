"""Host keys and URL handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid host key: two or more dot-separated labels of ASCII letters, digits and
# inner hyphens.
_HOST_KEY = r"^[a-z0-9](?:[a-z0-9-]*[a-z0-9])?(?:\.[a-z0-9](?:[a-z0-9-]*[a-z0-9])?)+\z"

# Social networks, search engines and business directories whose pages are never a
# company's own site. Matching is exact, so subdomains such as pt.linkedin.com pass.
BLOCKED_DOMAINS = (
    "emis.com", "facebook.com", "google.com", "instagram.com", "kompass.com", "linkedin.com",
    "portugalio.com", "racius.com", "tiktok.com", "twitter.com", "x.com", "youtube.com",
    "empresite.economia3.com", "cylex.pt", "google.pt", "informacaoempresas.pt",
    "paginasamarelas.pt", "solucoesempresariais.com.pt", "wikipedia.org",
)


def trim_ws(c: Column) -> Column:
    """Trim white space, Unicode spaces included (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalize_domain(c: Column) -> Column:
    """URL or loose host -> lower-case host key without one leading ``www.``, or NULL.

    Trim; drop an optional ``scheme://``; keep the authority up to the first
    ``/``, ``?`` or ``#``; lower-case; cut at the first ``:``; drop one ``www.``.
    Anything that is not two or more clean labels (``user@host``, accents,
    underscores, a trailing dot, ``//host``, a bare ``www.pt``) gives NULL.
    """
    s = F.regexp_replace(trim_ws(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.lower(F.regexp_extract(s, r"^[^/?#]*", 0))
    host = F.substring_index(host, ":", 1)
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(host.rlike(_HOST_KEY), host)


def is_blocked(domain: Column, blocked: tuple[str, ...] = BLOCKED_DOMAINS) -> Column:
    return domain.isin(*blocked)


def resolve_url(base: Column, href: Column) -> Column:
    """Absolute URL of a link: ``http...`` as is, anything else appended to the base."""
    joined = F.concat(F.regexp_replace(base, "/+$", ""), F.lit("/"),
                      F.regexp_replace(href, "^/+", ""))
    return F.when(href.startswith("http"), href).otherwise(joined)


def site_root(domain: Column) -> Column:
    return F.concat(F.lit("https://"), domain)
