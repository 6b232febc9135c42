"""A single-pass, linear-time HTML tokenizer that yields tags and text.

The standard library's parser raises on some malformed pages and takes quadratic time on others,
and web crawls contain both. As in a browser, an unterminated tag or comment extends to the end of
the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""< (?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
            | !-- (?: -?> | .*? (?: --!?> | \Z ) )
            | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)

# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "noframes",
        "iframe",
    )
}

# Truncate numeric character references to eight digits, which already exceeds the maximum code
# point. Thousands of digits would make `unescape` raise.
_LONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    """An HTML start or end tag. Tag and attribute names are lowercased."""

    name: str
    is_end: bool
    attributes: dict[str, str]


def tokenize_html(html: str) -> Iterator[Tag | str]:
    """Yield a page's tags and unescaped text, skipping comments, scripts and styles."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield _decoded(html[position : match.start()])
        position = match.end()
        slash, name, raw_attrs = match.groups()
        if not name:
            continue
        name = name.lower()
        is_self_closing = raw_attrs.endswith("/")
        if slash:
            yield Tag(name, True, {})
        elif name in _RAW_TEXT_END_PATTERNS:
            position = (
                position
                if is_self_closing
                else _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
            )
        else:
            attr_matches = _ATTRIBUTE_PATTERN.findall(raw_attrs) if raw_attrs else ()
            yield Tag(
                name,
                False,
                {key.lower(): "".join(value) for key, *value in attr_matches},
            )
            if is_self_closing:
                yield Tag(name, True, {})
    yield _decoded(html[position:])


def _decoded(text: str) -> str:
    return unescape(_LONG_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
