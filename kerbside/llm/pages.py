"""Single-pass HTML parser that extracts visible text, title, meta tags and links, and tolerates malformed markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Inline elements, which do not break a line of text, and the URL attribute of each linking element.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code del em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split()
)
_LINK_ATTRIBUTES = {
    **dict.fromkeys(("a", "area", "base", "link"), "href"),
    **dict.fromkeys(
        ("audio", "embed", "iframe", "img", "script", "source", "video"), "src"
    ),
    "form": "action",
}
# Elements whose content is not parsed as markup, mapped to the pattern for their end tag.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b|\Z", re.IGNORECASE)
    for name in ("script", "style", "template", "title")
}

# Unclosed tags, comments and quotes match to the end of the input, which avoids backtracking.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")


@dataclass
class Page:
    """Result of :func:`parse_html`. Each link has a ``path`` such as ``A@/href``, a ``url`` and optional ``text``."""

    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)
    lines: list[str] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse an HTML page. Each block element starts a new line; scripts, styles and comments are skipped."""
    page, text_parts, position = Page(), [], 0
    anchor, anchor_start = None, 0
    while tag := _MARKUP.search(html, position):
        if tag.start() > position:
            text_parts.append(_normalize_text_node(html[position : tag.start()]))
        position = tag.end()
        is_closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name not in _INLINE_TAGS:
            text_parts.append("\n")
        elif name == "a" and anchor:
            anchor["text"], anchor = (
                " ".join("".join(text_parts[anchor_start:]).split()),
                None,
            )
        if is_closing:
            continue

        if name == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif name in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[name])
        ):
            page.links.append(
                {"path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}", "url": url}
            )
            if name == "a":
                anchor = page.links[-1]
                anchor_start = len(text_parts)
        if name in _RAW_TEXT_END_PATTERNS:
            start = position
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).start()
            if name == "title" and page.title is None:
                page.title = " ".join(unescape(html[start:position]).split())
                text_parts.append(page.title)

    text_parts.append(_normalize_text_node(html[position:]))
    page.lines = [
        " ".join(words)
        for line in "".join(text_parts).split("\n")
        if (words := line.split())
    ]
    return page


def _normalize_text_node(text: str) -> str:
    return unescape(text).replace("\n", " ")


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(source)
    }
