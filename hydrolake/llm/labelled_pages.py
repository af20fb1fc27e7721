"""Labelled web pages for learning which parts of a page are its main text.

The pages are made up: layouts of the usual parts, with the names that sites give them, around invented
words. The attribute `data-main` says where main text begins (`1`) and where something else interrupts it (`0`).
"""

from __future__ import annotations

import random

# Words in the class or id of each kind of part that isn't main text.
OTHER_PARTS = {
    "menu": "nav navbar navigation menu topbar breadcrumb breadcrumbs pagination pager toc links skip",
    "header": "header masthead banner logo branding top site",
    "footer": "footer bottom copyright colophon legal imprint",
    "sidebar": "sidebar aside rail widget secondary related recommended popular trending teaser promo archive",
    "notice": "cookie cookies consent gdpr privacy notice alert popup modal overlay warning message",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promotion outbrain taboola",
    "form": "form search login signup subscribe newsletter contact register",
    "comments": "comments comment replies reply responses discussion disqus feedback respond",
    "share": "share sharing social follow buttons",
}
TAGS = {"menu": "nav nav div ul", "header": "header header div", "footer": "footer footer div", "sidebar": "aside aside div section",
        "notice": "div section dialog aside", "advert": "div div aside section", "form": "form form div", "comments": "section div ol",
        "share": "div ul"}
MAIN_NAMES = "content main article post entry story body text page single prose blog news detail"
WRAPPERS = "wrapper container layout row col page site app root inner grid"


class PageWriter:
    """Writes pages from a seeded source of chance."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        text = " ".join("".join(self.draw.choice("aeioulnrstk") for _ in range(self.draw.randint(2, 9)))
                        for _ in range(self.draw.randint(least, most)))
        return text.capitalize() + self.draw.choice(["", ".", ".", ".", "!", "?"])

    def links(self) -> str:
        items = [f'<a href="/x">{self.words(1, 4)}</a>' for _ in range(self.draw.randint(1, 9))]
        return " ".join(items) if self.draw.random() < 0.3 else f"<ul><li>{'</li><li>'.join(items)}</li></ul>"

    def paragraphs(self, least: int, most: int) -> str:
        return "".join(f"<p>{self.words(1, self.draw.choice([6, 30, 120, 600]))}</p>" for _ in range(self.draw.randint(least, most)))

    def named(self, names: str) -> str:
        chosen = self.draw.sample(names.split(), self.draw.randint(1, 2))
        return f' {self.draw.choice(["class", "class", "id"])}="{self.draw.choice("- _").join(chosen)}"'

    def other(self, kind: str, mark: str = "") -> str:
        """A part that isn't main text. Only its tag, its name or its links tell."""
        tag = self.draw.choice(TAGS[kind].split())
        plain = tag in ("nav", "header", "footer", "aside", "form") and self.draw.random() < 0.5
        inner = {"menu": self.links, "share": self.links, "comments": lambda: self.paragraphs(1, 8),
                 "header": lambda: f"<a href='/'>{self.words(1, 3)}</a>" + self.draw.choice(["", f"<p>{self.words(2, 9)}</p>"]),
                 "form": lambda: f"<label>{self.words(1, 4)}</label><input><p>{self.words(1, 12)}</p>"}.get(
            kind, lambda: self.draw.choice([self.words(2, 30), self.paragraphs(1, 3), self.links()]))()
        return f"<{tag}{'' if plain else self.named(OTHER_PARTS[kind])}{mark}>{inner}</{tag}>"

    def main(self) -> str:
        draw, parts = self.draw, []
        if draw.random() < 0.8:
            title = f"<h1>{self.words(1, 12)}</h1>"
            parts.append(draw.choice([title, title, f"<header>{title}<p class='byline'>{self.words(2, 6)}</p></header>"]))
        for _ in range(draw.randint(1, 8)):
            parts.append(draw.choice([
                lambda: self.paragraphs(1, 4), lambda: self.paragraphs(1, 4), lambda: f"<h2>{self.words(1, 8)}</h2>",
                lambda: f"<ul><li>{self.words(1, 20)}</li><li>{self.words(1, 20)}</li></ul>",
                lambda: f"<p>{self.words(3, 20)} <a href='/y'>{self.words(1, 9)}</a></p>",
                lambda: f"<blockquote><p>{self.words(5, 40)}</p></blockquote>", lambda: f"<pre>{self.words(3, 30)}</pre>",
                lambda: f"<figure><figcaption>{self.words(2, 12)}</figcaption></figure>",
                lambda: f"<table><tr><th>{self.words(1, 2)}</th><td>{self.words(1, 5)}</td></tr></table>",
                lambda: f"<div>{self.words(5, 60)}</div>",
                lambda: self.other(draw.choice(["advert", "sidebar", "share", "form", "notice"]), ' data-main="0"')])())
        tag = draw.choice(["article", "article", "main", "div", "div", "section", "td"])
        name = self.named(MAIN_NAMES) if tag in ("div", "section") and draw.random() < 0.8 or draw.random() < 0.3 else ""
        text = f'<{tag}{name} data-main="1">{"".join(parts)}</{tag}>'
        return f"<table><tr>{text}</tr></table>" if tag == "td" else text

    def page(self) -> str:
        draw = self.draw
        if draw.random() < 0.08:  # a text without any layout
            text = draw.choice([self.words(3, 200), self.paragraphs(1, 9), self.words(3, 60) + self.paragraphs(1, 4)])
            return f'<body data-main="1">{text}</body>'
        before = [self.other(k) for k in ("notice", "header", "menu", "advert", "form") if draw.random() < 0.5]
        after = [self.other(k) for k in ("share", "sidebar", "advert", "comments", "menu", "notice") if draw.random() < 0.4]
        after += [self.other("footer")] * (draw.random() < 0.8)
        draw.shuffle(before)
        body = "".join([*before, self.main(), *after])
        for _ in range(draw.randint(0, 2)):
            body = f"<div{self.named(WRAPPERS)}>{body}</div>"
        return f"<html><body>{body}</body></html>"


def labelled_pages(pages: int = 600, seed: int = 1) -> list[str]:
    """Made-up pages whose main text is marked."""
    writer = PageWriter(seed)
    return [writer.page() for _ in range(pages)]
