"""Default report settings: shard range, event roles, thresholds and labelling rules.

The export uses retail event names for the site's learning events; the roles
below say which export name plays which part in the reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

DEFAULT_START = "20201101"
DEFAULT_END = "20210131"

# Event roles, by export name.
PAGE_VIEW = "page_view"
SESSION_START = "session_start"
USER_ENGAGEMENT = "user_engagement"
SCROLL = "scroll"
MODULE_START = "add_to_cart"
MODULE_COMPLETE = "purchase"
PDF_DOWNLOAD = "begin_checkout"
SEARCH = "view_search_results"

# Session engagement threshold: engaged means strictly more than this many milliseconds.
ENGAGED_MS = 10000

# Content categories: a page takes the label of the first rule whose text occurs
# anywhere in its path, case-sensitively; no match is "Other".
CATEGORY_RULES = (
    ("/journal/", "Clinical Journal"),
    ("/cme/", "CME Module"),
    ("/symposium/", "Symposium"),
    ("/news/", "News & Trials"),
    ("/guide/", "Prescribing Guide"),
    ("/product/", "Product"),
)
OTHER = "Other"

# Default channel groups, first match wins, exact comparisons:
# medium organic -> Organic Search; cpc, paid, ppc -> Paid Search; email -> Email;
# referral -> Referral; social, social-network -> Organic Social;
# source (direct) with medium (none) -> Direct; otherwise Other.
CHANNEL_MEDIUM_RULES = (
    (("organic",), "Organic Search"),
    (("cpc", "paid", "ppc"), "Paid Search"),
    (("email",), "Email"),
    (("referral",), "Referral"),
    (("social", "social-network"), "Organic Social"),
)
DIRECT_SOURCE = "(direct)"
DIRECT_MEDIUM = "(none)"
DIRECT = "Direct"

# The CME funnel: stage order, label and the export event that marks the stage.
CME_FUNNEL = (
    (1, "Stage 1: Content view", PAGE_VIEW),
    (2, "Stage 2: CME module start", MODULE_START),
    (3, "Stage 3: CME module complete", MODULE_COMPLETE),
)

# Export event name -> site event name.
EVENT_NAME_MAP = (
    ("page_view", "page_view"),
    ("session_start", "session_start"),
    ("user_engagement", "user_engagement"),
    ("scroll", "scroll_depth_75"),
    ("add_to_cart", "cme_module_start"),
    ("begin_checkout", "pdf_download"),
    ("purchase", "cme_module_complete"),
    ("view_item", "content_view"),
    ("view_item_list", "content_list_view"),
)

# Events the content report reads.
CONTENT_EVENTS = (PAGE_VIEW, SCROLL, PDF_DOWNLOAD, USER_ENGAGEMENT)


@dataclass(frozen=True)
class ReportConfig:
    """Settings shared by the four reports."""

    start: str = DEFAULT_START
    end: str = DEFAULT_END
    engaged_ms: int = ENGAGED_MS
    min_page_sessions: int = 10
    top_pages: int = 50
    min_source_sessions: int = 20
    category_rules: tuple = field(default=CATEGORY_RULES)
