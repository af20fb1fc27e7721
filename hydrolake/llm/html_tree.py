"""HTML pages as trees of block elements and the texts in them."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that begin a block of their own. Any other element is part of the text around it.
BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split())
# Elements whose contents aren't text of the page.
HIDDEN = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
# An element that begins also ends an open one of these kinds, unless an element of the second group lies in between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
PARAGRAPH = ({"p"}, {"table", "td", "th", "button"})
# Elements that part a page. One without any of them is a text alone.
LAYOUT = {f"<{tag}>" for tag in "article aside div footer form header main nav section table".split()}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class PageTree(HTMLParser):
    """The block elements of a page in order, parents first, and its texts. Element 0 is the body.

    `parents`, `depths` and `names` (the tag and the words of class, id and role) describe elements, `texts` holds the
    element and the text of each block. White space becomes one space. `link_chars` counts characters of links by element.
    """

    def __init__(self, html: str | None):
        super().__init__()
        self.parents, self.depths, self.names, self.link_chars = [-1], [0], [{"<body>"}], [0]
        self.marks: list[str | None] = [None]
        self.texts: list[tuple[int, str]] = []
        self.open, self.hidden, self.in_link, self.pending = [("", 0)], 0, False, []
        self.feed(html or "")
        self.close()
        self.end_text()
        if not any(names & LAYOUT for names in self.names):
            self.names[0].add("<text>")

    def end_text(self) -> None:
        text = " ".join("".join(self.pending).split())
        self.pending.clear()
        if text:
            self.texts.append((self.open[-1][1], text))

    def leave(self, kinds: set[str], within: set[str] = frozenset()) -> None:
        """End the innermost open element of these kinds, if none of `within` lies inside it."""
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.open[place][0]
            if tag in kinds:
                self.end_text()
                self.hidden -= sum(t in HIDDEN for t, _ in self.open[place:])
                del self.open[place:]
                self.in_link = False
                return
            if tag in within:
                return

    def describe(self, element: int, attributes: list) -> None:
        """Take up an element's names and its mark."""
        values = dict(attributes)
        words = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        self.names[element] |= {w.lower() for w in NAME.findall(words[:1000])}
        self.marks[element] = values.get("data-main")

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in HIDDEN:
            self.open.append((tag, self.open[-1][1]))
            self.hidden += 1
        elif tag in BLOCKS:
            self.leave(*PARAGRAPH)
            if tag in ENDS:
                self.leave(*ENDS[tag])
            self.end_text()
            self.parents.append(self.open[-1][1])
            self.depths.append(self.depths[self.open[-1][1]] + 1)
            self.names.append({f"<{tag}>"})
            self.marks.append(None)
            self.link_chars.append(0)
            self.open.append((tag, len(self.parents) - 1))
            self.describe(-1, attributes)
        elif tag == "body":
            self.leave({"head"})
            self.describe(0, attributes)
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.pending.append(" ")
        elif tag == "hr":
            self.end_text()

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)
        if tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in HIDDEN:
            self.leave({tag})
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pending.append(data)
            if self.in_link:
                self.link_chars[self.open[-1][1]] += len(data.strip())
