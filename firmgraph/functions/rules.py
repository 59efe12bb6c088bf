"""The rule lists of the enrichment phases, which a run can replace."""

from __future__ import annotations

from dataclasses import dataclass

from .domains import BLOCKED_DOMAINS
from .emails import EXCLUDED_EMAIL_DOMAINS
from .widgets import WIDGET_SIGNATURES

#: Paths tried for contact addresses, in rank order ("" is the site root).
CONTACT_PATHS = ("", "/contacto", "/contactos", "/contact", "/contact-us", "/sobre", "/sobre-nos",
                 "/about", "/about-us", "/quem-somos")
#: Link-text keywords that lead to a contact page, in priority order.
CONTACT_KEYWORDS = ("contacto", "contactos", "contact", "sobre", "about", "quem somos")


@dataclass(frozen=True)
class RuleLists:
    """What search candidates, addresses, contact pages and chat widgets are judged by.

    ``dataclasses.replace(DEFAULT_RULES, ...)`` gives a copy with other lists.
    """
    blocked_domains: tuple[str, ...] = BLOCKED_DOMAINS
    excluded_email_domains: tuple[str, ...] = EXCLUDED_EMAIL_DOMAINS
    contact_paths: tuple[str, ...] = CONTACT_PATHS
    contact_keywords: tuple[str, ...] = CONTACT_KEYWORDS
    widgets: tuple[tuple[str, tuple[str, ...]], ...] = WIDGET_SIGNATURES


DEFAULT_RULES = RuleLists()
