"""The text blocks of a web page with the elements they stand in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S
)
#: Elements whose content is no text of the page. The first take all up to their end tag as plain text.
RAW = {"script", "style", "title", "noscript", "iframe", "textarea"}
UNSEEN = RAW | {"template", "object", "svg", "canvas", "audio", "video", "annotation", "annotation-xml"}
#: Elements that stand within a line of text. All others begin and end blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr "
    "math menclose mfrac mi mmultiscripts mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable "
    "mtd mtext mtr munder munderover semantics".split()
)
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Opening one of these ends the last open one of its row.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Block(NamedTuple):
    path: tuple[str, ...]  # the elements around it, each as "tag attributes"
    text: str  # references decoded, white space turned into single spaces
    link_chars: int  # characters in links


def _close(path: list[str], tags: tuple[str, ...], within: tuple[str, ...] = ()) -> None:
    """End the innermost open element of ``tags`` and all in it, unless one of
    ``within`` lies between."""
    for depth in range(len(path) - 1, -1, -1):
        tag = path[depth].partition(" ")[0]
        if tag in tags:
            del path[depth:]
            return
        if tag in within:
            return


def _after_unseen(page: str, at: int, tag: str, path: list[str]) -> int:
    """Where text goes on after the start tag of an unseen element. One that is
    never closed ends with the element around it, unless its content is plain text."""
    closing = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
    if tag in RAW:
        return closing.end() if closing else len(page)
    if closing and not re.compile(rf"<{tag}\b", re.I).search(page, at, closing.start()):
        return closing.end()
    around = path[-1].partition(" ")[0] if path else ""
    end = re.compile(rf"</{re.escape(around)}\b", re.I).search(page, at) if around else None
    return end.start() if end else at


def page_blocks(page: str) -> list[Block]:
    """All non-empty blocks of a page, in page order."""
    blocks: list[Block] = []
    path: list[str] = []
    pieces: list[str] = []
    at = in_link = link_chars = 0

    def end_block() -> None:
        nonlocal link_chars
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(Block(tuple(path), text, min(link_chars, len(text))))
        pieces.clear()
        link_chars = 0

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            pieces.append(html.unescape(page[at : found.start()]))
            link_chars += in_link * (found.start() - at)
        at = found.end()
        if not found["tag"]:
            continue
        tag, ends = found["tag"].lower(), bool(found["end"])
        if tag in UNSEEN and not ends:
            if not found["attributes"].endswith("/"):
                at = _after_unseen(page, at, tag, path)
        elif tag == "br":
            pieces.append(" ")
        elif tag in INLINE:
            in_link = int(not ends) if tag == "a" else in_link
        else:
            end_block()
            if ends:
                _close(path, (tag,))
            elif tag not in VOID:
                _close(path, ("p",), ("td", "th", "li", "div", "article", "section", "blockquote"))
                if tag in _ENDS:
                    _close(path, _ENDS[tag], ("ul", "ol", "dl", "table", "select"))
                path.append(f"{tag} {found['attributes'].strip()}")
    pieces.append(html.unescape(page[at:]))
    end_block()
    return blocks
