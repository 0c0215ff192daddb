"""Marketing channel rules applied to a session's first touch.

Eleven ordered rules give ten channel labels; the first rule that matches wins.
Medium and source are lower-cased with NULL read as the empty string and are
not trimmed.  Every pattern is a plain word, so substring and equality tests
express the rules exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word lists of the channel rules, in rule order.
PAID_SEARCH_MEDIUMS = ["cpc", "ppc", "paidsearch"]
SEARCH_ENGINE_WORDS = ["google", "bing", "yahoo", "duckduckgo"]
PAID_SOCIAL_MEDIUMS = ["cpc", "ppc", "paid", "paid_social", "paidsocial", "paid-social"]
PAID_SOCIAL_WORDS = ["facebook", "instagram", "meta", "pinterest", "tiktok", "snapchat"]
PAID_SOCIAL_EXACT_SOURCES = ["fb", "ig"]
DISPLAY_MEDIUMS = ["display", "banner", "cpm", "interstitial"]
ORGANIC_MEDIUM = "organic"
SOCIAL_MEDIUMS = ["social", "social-network", "social-media", "sm"]
SOCIAL_WORDS = ["facebook", "instagram", "pinterest", "tiktok", "linkedin", "twitter", "t.co", "youtube"]
EMAIL_MEDIUM = "email"
EMAIL_WORDS = ["mail", "ometria"]
AFFILIATE_MEDIUMS = ["affiliate", "affiliates"]
REFERRAL_MEDIUM = "referral"
DIRECT_SOURCE = "(direct)"

# Label of each rule number; rules 1 and 2 share a label.
RULE_LABELS = {
    1: "Paid Search",
    2: "Paid Search",
    3: "Paid Social",
    4: "Display",
    5: "Organic Search",
    6: "Organic Social",
    7: "Email",
    8: "Affiliates",
    9: "Referral",
    10: "Direct",
    11: "Other",
}


def _contains_any(text: Column, words: list[str]) -> Column:
    condition = F.lit(False)
    for word in words:
        condition = condition | text.contains(word)
    return condition


def rule_conditions(source: Column, medium: Column, gclid: Column) -> list[tuple[int, Column]]:
    """The (rule number, condition) pairs in evaluation order, without the fallback."""
    m = F.lower(F.coalesce(medium, F.lit("")))
    s = F.lower(F.coalesce(source, F.lit("")))
    return [
        (1, gclid.isNotNull()),
        (2, m.isin(PAID_SEARCH_MEDIUMS) & _contains_any(s, SEARCH_ENGINE_WORDS)),
        (
            3,
            m.isin(PAID_SOCIAL_MEDIUMS)
            & (_contains_any(s, PAID_SOCIAL_WORDS) | s.isin(PAID_SOCIAL_EXACT_SOURCES)),
        ),
        (4, m.isin(DISPLAY_MEDIUMS)),
        (5, m == ORGANIC_MEDIUM),
        (6, m.isin(SOCIAL_MEDIUMS) | _contains_any(s, SOCIAL_WORDS)),
        (7, (m == EMAIL_MEDIUM) | _contains_any(s, EMAIL_WORDS)),
        (8, m.isin(AFFILIATE_MEDIUMS)),
        (9, m == REFERRAL_MEDIUM),
        (10, source.isNull() | (source == DIRECT_SOURCE)),
    ]


def _touch_fields(ts: Column | str) -> tuple[Column, Column, Column]:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts["src"], ts["med"], ts["gclid"]


def channel_rule(ts: Column | str) -> Column:
    """Number (1 to 11) of the first rule matching a first-touch struct."""
    expr = None
    for number, condition in rule_conditions(*_touch_fields(ts)):
        expr = F.when(condition, F.lit(number)) if expr is None else expr.when(condition, F.lit(number))
    return expr.otherwise(F.lit(11))


def channel_of(source: Column, medium: Column, gclid: Column) -> Column:
    """Channel label from separate source, medium and click id columns."""
    expr = None
    for number, condition in rule_conditions(source, medium, gclid):
        label = F.lit(RULE_LABELS[number])
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return expr.otherwise(F.lit(RULE_LABELS[11]))


def channel(ts: Column | str) -> Column:
    """Channel label of a first-touch struct ``(src, med, gclid)``; NULL struct is Direct."""
    return channel_of(*_touch_fields(ts))


def rule_label(rule: Column | str) -> Column:
    """Label of a rule number column."""
    rule = F.col(rule) if isinstance(rule, str) else rule
    mapping = F.create_map(*[item for n, label in RULE_LABELS.items() for item in (F.lit(n), F.lit(label))])
    return mapping[rule]
