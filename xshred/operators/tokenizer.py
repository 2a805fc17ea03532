"""Record boundary scanner for one piece of an XML document.

This is the small per-task helper behind :mod:`xshred.operators.splitter`.
It runs inside Spark tasks (``mapInArrow``), one piece of a document at a
time, and never sees more than the piece it is given.

A *record* is an outermost element named ``row_tag``: one that starts while
no record is open, outside comments, CDATA sections and processing
instructions.  An element of the same name inside a record stays part of it.
A record that lacks its end tag ends where the next record starts (a
``row_tag`` start tag directly inside the open record) or where an end tag of
an element outside the record appears (such as the root's end tag); at the
end of the document it ends there.  Such records are *cut* and always
corrupt.  Every other record is corrupt when it is not well-formed on its
own, which the expat parser decides.

The scanner also keeps the document's *skeleton*: its text outside records,
with each run of neighbouring records replaced by one empty ``row_tag``
element.  The skeleton is small and lets a later step decide whether the
whole document is well-formed without parsing the whole document again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from xml.parsers import expat

# States a piece can end in.  A piece that is not its document's last must
# end ``between`` records, or the cut after it was not a record boundary.
BETWEEN = "between"
IN_RECORD = "record"
IN_MARKUP = "markup"

_NAME = r"[^\s/>!?<=\"']+"
_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*\Z)"
    r"|<!\[CDATA\[(?:.*?\]\]>|.*\Z)"
    r"|<\?(?:.*?\?>|.*\Z)"
    r"|<!(?:[^\[>]|\[.*?\])*(?:>|\Z)"
    r"|<(/?)(" + _NAME + r")((?:\"[^\"<]*\"|'[^'<]*'|[^<>\"'])*)>"
    r"|<(/?)(" + _NAME + r")([^<>]*)>",
    re.S,
)
_TERMINATORS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>", "<!": ">"}
_ATTR = re.compile(r"([^\s=/>]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)')")
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


def _markup_closed(tok: str) -> bool:
    for opener, closer in _TERMINATORS.items():
        if tok.startswith(opener):
            return tok.endswith(closer) and len(tok) >= len(opener) + len(closer)
    return True


def is_wellformed(xml: str) -> bool:
    """True when ``xml`` alone is one well-formed XML element (expat decides)."""
    parser = expat.ParserCreate()
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return False
    return True


def _decode(value: str) -> str:
    out = value
    for ent, ch in _ENTITIES.items():
        out = out.replace(ent, ch)
    out = re.sub(r"&#x([0-9A-Fa-f]+);", lambda m: chr(int(m.group(1), 16)), out)
    out = re.sub(r"&#([0-9]+);", lambda m: chr(int(m.group(1))), out)
    return out.replace("&amp;", "&")


def start_tag_attributes(tag: str) -> dict[str, str]:
    """Attributes of a start tag, values decoded, namespace declarations left out."""
    closed = tag if tag.rstrip().endswith("/>") else tag.rstrip()[:-1] + "/>"
    attrs: dict[str, str] = {}
    parser = expat.ParserCreate()

    def on_start(_name, found):
        attrs.update(found)

    parser.StartElementHandler = on_start
    try:
        parser.Parse(closed, True)
    except expat.ExpatError:
        attrs = {}
        for m in _ATTR.finditer(tag):
            value = m.group(2) if m.group(2) is not None else m.group(3)
            attrs[m.group(1)] = _decode(value)
    return {k: v for k, v in attrs.items() if k != "xmlns" and not k.startswith("xmlns:")}


class PieceScan:
    """Result of scanning one piece.

    ``records`` holds ``(start, end, cut)`` character spans in document order.
    ``wrappers`` names the elements around the document's first record, known
    from its first piece only; ``strays`` holds end tags that would cut a record
    if they turn out to close a wrapper.  ``sound`` holds the starts of records
    already known to be well-formed.
    """

    __slots__ = ("records", "sound", "end_state", "skeleton", "root_name", "root_tag", "wrappers", "strays")

    def __init__(self):
        self.records: list[tuple[int, int, bool]] = []
        self.sound: set[int] = set()
        self.end_state = BETWEEN
        self.skeleton = ""
        self.root_name: str | None = None
        self.root_tag: str | None = None
        self.wrappers: list[str] | None = None
        self.strays: set[str] = set()


class _PlainRecords:
    """Finds the ends of records that are well-formed and hold no element of their own name.

    The parser checks such a record as a whole, so its tokens needn't be looked at.
    """

    def __init__(self, text: str, row_tag: str):
        self.text = text
        self.start_tag = re.compile(f"<{re.escape(row_tag)}[\\s/>]")
        self.end_tag = re.compile(f"</{re.escape(row_tag)}\\s*>")
        self.next_end = (-1, -1)

    def end(self, start: int, inside: int) -> int:
        """The end of the record whose start tag covers ``[start, inside)``, or 0 if it isn't such a record."""
        if self.next_end[0] < inside:
            # looked for once only, however many records lack their end tags
            found = self.end_tag.search(self.text, inside)
            self.next_end = found.span() if found else (len(self.text), 0)
        last, end = self.next_end
        if not end or self.start_tag.search(self.text, inside, last) or not is_wellformed(self.text[start:end]):
            return 0
        return end


def scan_piece(text: str, row_tag: str, at_document_start: bool,
               wrappers: Iterable[str] | None = None) -> PieceScan:
    """Find the records of ``text``, which starts between records.

    Only the end tag of a wrapper, an element that is open where the document's
    first record starts, cuts an open record; any other end tag that doesn't
    match is a fault inside the record.  A later piece needs ``wrappers`` from
    the first one; without them such end tags are reported as ``strays``.

    A record still open at the end of ``text`` is cut there.  ``end_state``
    tells whether the text ended between records; in a piece that is not its
    document's last, anything else means that the piece was cut at a bad place.
    """
    scan = PieceScan()
    records = scan.records
    in_record = False
    stack: list[str] = []
    outside = list(wrappers or ())
    known = at_document_start or wrappers is not None
    start = pos = 0
    plain = _PlainRecords(text, row_tag)
    while m := _TOKEN.search(text, pos):
        tok_start, pos = m.span()
        if m.lastindex is None:
            # comment, CDATA, processing instruction or declaration
            if not _markup_closed(m.group(0)) and not in_record:
                scan.end_state = IN_MARKUP
            continue
        if m.group(2) is not None:
            close, name, attrs = m.group(1), m.group(2), m.group(3)
        else:
            close, name, attrs = m.group(4), m.group(5), m.group(6)
        before_records = at_document_start and not records and not in_record
        if close:
            if not in_record:
                if before_records and name in outside:
                    del outside[len(outside) - 1 - outside[::-1].index(name):]
                continue
            if stack[-1] == name:
                stack.pop()
            elif name in stack:
                del stack[len(stack) - 1 - stack[::-1].index(name):]
            elif name in outside:
                records.append((start, tok_start, True))
                in_record = False
                continue
            elif not known:
                scan.strays.add(name)
            if not stack:
                records.append((start, m.end(), False))
                in_record = False
            continue
        empty = attrs.rstrip().endswith("/")
        if at_document_start and scan.root_name is None:
            scan.root_name, scan.root_tag = name, m.group(0)
        if name != row_tag:
            if in_record and not empty:
                stack.append(name)
            elif before_records and not empty:
                outside.append(name)
            continue
        if in_record:
            if len(stack) > 1:
                if not empty:
                    stack.append(name)
                continue
            # the next record starts directly inside an unclosed one
            records.append((start, tok_start, True))
            in_record = False
        if empty:
            records.append((tok_start, m.end(), False))
        elif end := plain.end(tok_start, m.end()):
            records.append((tok_start, end, False))
            scan.sound.add(tok_start)
            pos = end
        else:
            in_record, stack, start = True, [name], tok_start
    if in_record:
        records.append((start, len(text), True))
        scan.end_state = IN_RECORD
    if at_document_start:
        scan.wrappers = outside
    scan.skeleton = _skeleton(text, records, row_tag)
    return scan


def _skeleton(text: str, records: list[tuple[int, int, bool]], row_tag: str) -> str:
    placeholder = f"<{row_tag}/>"
    parts: list[str] = []
    pos = 0
    after_placeholder = False
    for s, e, _cut in records:
        gap = text[pos:s]
        if not (after_placeholder and not gap.strip()):
            parts.append(gap)
            parts.append(placeholder)
        after_placeholder = True
        pos = e
    parts.append(text[pos:])
    return "".join(parts)


def _strip_trailing_comments(text: str) -> str:
    body = text.rstrip()
    while body.endswith("-->"):
        opener = body.rfind("<!--")
        if opener < 0:
            break
        body = body[:opener].rstrip()
    return body


def skeleton_report(skeleton: str, root_name: str | None) -> tuple[bool, bool, bool]:
    """``(wellformed, closed_ws, closed_ws_comments)`` for a document skeleton.

    ``closed_ws`` is true when the document ends, apart from white space,
    with the root's end tag; ``closed_ws_comments`` also allows trailing
    comments.
    """
    if not skeleton or root_name is None:
        return False, False, False
    ok = is_wellformed(skeleton)
    end_tag = re.compile(r"</\s*" + re.escape(root_name) + r"\s*>\Z")
    closed_ws = bool(end_tag.search(skeleton.rstrip()))
    closed_wc = bool(end_tag.search(_strip_trailing_comments(skeleton)))
    return ok, closed_ws, closed_wc
