"""Text blocks of an HTML page, each with the tags and class names it stands under."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
PART = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template svg textarea select iframe head".split())
RAW = frozenset("script style textarea".split())


class Block(NamedTuple):
    text: str
    path: frozenset[str]
    linked: float  # share of the characters inside links


def blocks(page: str) -> list[Block]:
    """The page's blocks in order: references decoded, white space runs turned into one space.

    Scripts, styles, comments and the head hold no text. Missing end tags are tolerated: an end
    tag closes everything opened since its start tag, and a new paragraph closes an open one.
    """
    out, parts, linked, path = [], [], 0, frozenset()
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    hidden = at = 0

    def text(until: int) -> None:
        nonlocal path, linked
        if until > at and not hidden:
            piece = html.unescape(page[at:until])
            if not parts or not path:
                path = stack[-1][1]
            parts.append(piece)
            linked += len(piece) * ("a" in stack[-1][1])

    def close() -> None:
        nonlocal linked, path
        whole = "".join(parts)
        if joined := " ".join(whole.split()):
            out.append(Block(joined, path, min(1.0, linked / len(whole))))
        parts.clear()
        linked, path = 0, frozenset()

    def pop(name: str) -> None:
        nonlocal hidden
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == name:
                hidden -= sum(tag in HIDDEN for tag, _ in stack[depth:])
                del stack[depth:]
                return

    while found := TAG.search(page, at):
        text(found.start())
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        if name == "br" and parts:
            parts.append(" ")
        if name not in INLINE:
            close()
        if found[1] or found[4]:
            pop(name)
        elif name not in VOID:
            if name in ("p", "li") and any(tag == name for tag, _ in stack[-4:]):
                pop(name)
            if name in RAW:
                end = re.compile(f"(?i)</{name}").search(page, at)
                at = end.start() if end else len(page)
            if name == "body" and hidden:
                pop("head")
            own = {name, *(f".{w}" for m in NAMES.findall((found[3] or found[6] or ""))
                           for w in PART.findall(m.lower()))}
            above = stack[-1][1]
            stack.append((name, above if own <= above else above | own))
            hidden += name in HIDDEN
    text(len(page))
    close()
    return out
