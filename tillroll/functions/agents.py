"""Parse the browser family, operating system and device type from a user-agent string.

Well-known products are matched by name. Other user agents fall back to the standard
``Product/version (details; ...)`` format, so new browsers get their own family without a dedicated rule.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, when

UNKNOWN = "Unknown"

# Label -> regex. The first match wins: order matters because browsers also list the products they derive from.
BROWSERS = {
    "Edge": r"\bEdg(e|A|iOS)?/",
    "Opera": r"\b(OPR|Opera)/",
    "Samsung Internet": r"\bSamsungBrowser/",
    "Firefox": r"\b(Firefox|FxiOS)/",
    "Chrome": r"\b(Chrome|CriOS)/",
    "Safari": r"\bSafari/",
    "Internet Explorer": r"\b(MSIE |Trident/)",
}
SYSTEMS = {
    "Windows": r"\bWindows\b",
    "iOS": r"\b(iPhone|iPad|iPod)\b",
    "Android": r"\bAndroid\b",
    "ChromeOS": r"\bCrOS\b",
    "macOS": r"\bMac OS X\b",
    "Linux": r"\bLinux\b",
}
DEVICES = {
    "Tablet": r"\b(Tablet|iPad)\b|\bAndroid\b(?!.*\bMobile\b)",
    "Phone": r"\b(Phone|iPhone|iPod|Mobile)\b",
    "Desktop": r"\b(Desktop|Windows NT|Macintosh|X11)\b",
}

_CRAWLER_NAME = r"(?i)(?<![\w-])([\w-]*?(?:bot|crawler|spider))(?:[/;)]|\z)"
_PRODUCT_NAME = r"\A([A-Za-z][\w.-]*+)/"
_BARE_PRODUCT = r"\A[A-Za-z][\w.-]*+/[^(]*+\z"
_VERSIONED_DETAIL = r"[(;] ?([A-Za-z][A-Za-z ]*?) \d[\d._]*+[;)]"


def _first_matching_label(agent: Column, patterns: dict[str, str]) -> Column:
    return coalesce(
        *[when(agent.rlike(pattern), label) for label, pattern in patterns.items()]
    )


def _extract_or_null(agent: Column, pattern: str) -> Column:
    return nullif(regexp_extract(agent, pattern, 1), lit(""))


def browser_family(agent: Column) -> Column:
    """Return the crawler name or known browser, falling back to the first product name."""
    return coalesce(
        _extract_or_null(agent, _CRAWLER_NAME),
        _first_matching_label(agent, BROWSERS),
        _extract_or_null(agent, _PRODUCT_NAME),
        lit(UNKNOWN),
    )


def operating_system(agent: Column) -> Column:
    """Return the known operating system, falling back to the first versioned name in the details."""
    return coalesce(
        _first_matching_label(agent, SYSTEMS),
        _extract_or_null(agent, _VERSIONED_DETAIL),
        lit(UNKNOWN),
    )


def device_type(agent: Column) -> Column:
    """Classify as ``Crawler``, ``Tablet``, ``Phone``, ``Desktop`` or ``Script`` (a product with no details)."""
    return coalesce(
        _first_matching_label(
            agent, {"Crawler": _CRAWLER_NAME, **DEVICES, "Script": _BARE_PRODUCT}
        ),
        lit(UNKNOWN),
    )


def is_automated(agent: Column) -> Column:
    """Check whether the user agent identifies itself as a crawler or a script."""
    return agent.rlike(_CRAWLER_NAME) | agent.rlike(_BARE_PRODUCT)
