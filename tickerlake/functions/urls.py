"""Parts of web addresses as people type them. ``parse_url`` would find no host without a scheme."""

from functools import reduce

from tickerlake.functions.sql import literal

# The schemes that are removed before an address is split.
WEB_SCHEMES = ("http://", "https://")
HOST_SCHEMES = ("android-app://", *WEB_SCHEMES)


def _strip_schemes(url: str, schemes: tuple[str, ...]) -> str:
    return reduce(
        lambda text, scheme: f"replace({text}, {literal(scheme)})", schemes, url
    )


def url_host(url: str) -> str:
    """Everything before the first slash or question mark, port included."""
    return f"regexp_extract({_strip_schemes(url, HOST_SCHEMES)}, '^[^/?]*', 0)"


def url_path(url: str) -> str:
    """What lies between the first slash and the next question mark; empty without a slash."""
    return f"regexp_extract({_strip_schemes(url, WEB_SCHEMES)}, '/([^?]*)', 1)"


def url_parameter(url: str, name: str) -> str:
    """The undecoded text after the first ``name=``; null if absent or empty."""
    return f"nullif(substring_index(split_part({url}, {literal(name + '=')}, 2), '&', 1), '')"
