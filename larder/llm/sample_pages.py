"""Made-up web pages for training: common layouts filled with random words, their main text marked."""

from __future__ import annotations

import random
from collections.abc import Iterator

MARK = "mainmark"  # the class word that marks main text; it is taken off before training

# Usual class and id words of the parts that are not main text, with the elements they come on.
PARTS = {
    "menu": (["nav", "div", "ul"], "nav menu navbar navigation breadcrumb breadcrumbs topnav main-menu skip-links tabs pagination pager"),
    "header": (["header", "div"], "header site-header masthead top-bar branding page-header logo banner"),
    "footer": (["footer", "div"], "footer site-footer page-footer colophon copyright legal bottom"),
    "sidebar": (["aside", "div", "section"], "sidebar side-bar widget widget-area rail complementary aside related related-posts recommended more-stories popular trending tags"),
    "notice": (["div", "section", "aside"], "cookie cookie-banner consent gdpr notice alert popup modal overlay newsletter subscribe paywall disclaimer"),
    "advert": (["div", "aside", "section", "ins"], "ad ads advert advertisement ad-slot sponsored sponsor promo promotion adsbygoogle dfp banner-ad"),
    "form": (["form", "div"], "form search search-form login signup contact-form newsletter-form"),
    "comments": (["section", "div", "ol", "aside"], "comments comment-list comment disqus responses replies discussion reader-comments feedback kommentare commentaires comentarios"),
    "share": (["div", "ul"], "share social social-share sharing buttons follow toolbar"),
}
BODY = "article-body post-content entry-content content story article post text body-text main-content page-content article-content entry prose markdown"
HEADING = "entry-header article-header post-header title-block story-head"
WRAPPERS = "container wrapper page wrap row col layout site main grid inner outer"


class _Writer:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        n = int(low * (high / low) ** self.r.random())
        out = ["".join(self.r.choice("aeiou") + self.r.choice("bcdlmnrstv") for _ in range(self.r.randint(1, 4))) for _ in range(n)]
        return " ".join(w + self.r.choice(["", "", "", "", ",", "."]) for w in out).capitalize() + "."

    def named(self, words: str, share: float = 0.85, mark: bool = False) -> str:
        names = [self.r.choice(words.split())] if self.r.random() < share else []
        if mark:
            return f' class="{" ".join([*names, MARK])}"'
        return f' {self.r.choice(["class", "class", "id"])}="{names[0]}"' if names else ""

    def links(self, count: int) -> str:
        return "".join(f'<li><a href="/{i}">{self.words(1, 4)}</a></li>' for i in range(count))

    def part(self, kind: str) -> str:
        """One part that is not main text."""
        tags, words = PARTS[kind]
        tag = self.r.choice(tags)
        telling = tag in ("nav", "header", "footer", "aside", "form")
        name = self.named(words, 0.5 if telling else 1.0)
        r, prose = self.r, self.words(3, 60)
        inner = {
            "menu": lambda: self.links(r.randint(2, 9)) if tag == "ul" else f"<ul>{self.links(r.randint(2, 9))}</ul>",
            "header": lambda: r.choice([f"<h1>{self.words(1, 5)}</h1>", f"<div>{self.words(1, 8)}</div>", f"<p>{prose}</p>"]) + r.choice(["", f"<nav><ul>{self.links(4)}</ul></nav>"]),
            "footer": lambda: r.choice([f"&copy; {prose}", f"<p>&copy; {prose}</p>", f"<p>{prose}</p><ul>{self.links(3)}</ul>"]),
            "sidebar": lambda: f"<h3>{self.words(1, 4)}</h3>" + r.choice([f"<ul>{self.links(r.randint(2, 8))}</ul>", f"<p>{prose}</p>", f"<p>{prose}</p><p>{self.words(3, 60)}</p>"]),
            "notice": lambda: r.choice([prose, f"<p>{prose}</p>"]) + r.choice(["", "<button>Ok</button>"]),
            "advert": lambda: r.choice([prose, f"<p>{prose}</p>", f'<a href="/x">{prose}</a>', f"<span>{prose}</span>"]),
            "form": lambda: f"<label>{self.words(1, 5)}</label><input name=q><button>{self.words(1, 2)}</button>" + r.choice(["", f"<p>{prose}</p>", "<select><option>A<option>B</select>"]),
            "comments": lambda: f"<h3>{self.words(1, 4)}</h3>" + "".join(r.choice(["<div class=comment><p>{}</p></div>", "<p>{}</p>", "<li>{}</li>", "<article class=comment><p>{}</p></article>"]).format(self.words(3, 80)) for _ in range(r.randint(1, 5))),
            "share": lambda: self.links(r.randint(2, 5)) if tag == "ul" else f'<a href="/s">{self.words(1, 2)}</a> <a href="/t">{self.words(1, 2)}</a>',
        }[kind]()
        return f"<{tag}{name}>{inner}</{tag}>"

    def block(self) -> str:
        """One block of main text; some lack their end tags."""
        r, m = self.r, f' class="{MARK}"'
        return r.choice(
            [
                lambda: f"<p{m}>{self.words(1, 120)}</p>",
                lambda: f"<p{m}>{self.words(1, 120)}</p>",
                lambda: f"<p{m}>{self.words(1, 120)}",
                lambda: f"<p{m}><b>{self.words(1, 120)}<br>",
                lambda: f'<p{m}>{self.words(5, 60)} <a href="/a">{self.words(1, 4)}</a> {self.words(1, 40)}</p>',
                lambda: f"<h2{m}>{self.words(1, 8)}</h2>",
                lambda: f"<blockquote{m}><p{m}>{self.words(3, 60)}</p></blockquote>",
                lambda: f"<ul{m}>" + f"<li{m}>{self.words(1, 25)}</li>" * r.randint(1, 5) + "</ul>",
                lambda: f"<pre{m}>{self.words(1, 40)}</pre>",
                lambda: f"<figure{m}><img src=x><figcaption{m}>{self.words(1, 20)}</figcaption></figure>",
                lambda: f"<table{m}><tr{m}><td{m}>{self.words(1, 5)}<td{m}>{self.words(1, 5)}</table>",
                lambda: f"<div{m}>{self.words(3, 120)}</div>",
            ]
        )()

    def page(self) -> str:
        r = self.r
        some = lambda kinds, most: [self.part(r.choice(kinds)) for _ in range(r.randint(0, most))]
        blocks = [self.block() for _ in range(int(14 ** r.random()))]
        if r.random() < 0.8:
            title = f'<h1 class="{MARK}">{self.words(1, 12)}</h1>'
            if r.random() < 0.35:  # the article's own header
                title = f"<header{self.named(HEADING, 0.5, mark=True)}>{title}</header>"
            blocks.insert(0, title)
        if r.random() < 0.3:
            blocks.insert(r.randint(0, len(blocks)), self.part(r.choice(["advert", "share", "notice", "sidebar", "form"])))
        body = "".join(blocks)
        tag = r.choice(["article", "article", "main", "div", "div", "section", "td"])
        if r.random() < 0.93:
            after = "".join(some(["comments", "share", "sidebar"], 1)) if r.random() < 0.3 else ""
            named = self.named(BODY, 0.3 if tag in ("article", "main") else 0.75, mark=True)
            body = f"<{tag}{named}>{body}{after}</{tag}>"
        before = some(["menu", "header", "notice", "advert", "form", "menu"], 4)
        behind = some(["comments", "sidebar", "footer", "advert", "share", "footer", "form", "notice"], 5)
        inside = r.random() < 0.5  # whether other parts share the wrapper with the main text
        for _ in range(r.randint(0, 3)):
            if inside and r.random() < 0.5:
                body = "".join(some(["advert", "menu", "sidebar"], 1)) + body + "".join(some(["sidebar", "comments", "share"], 1))
            body = f"<div{self.named(WRAPPERS, 0.8)}>{body}</div>"
        end = r.choice(["</body></html>", "</body></html>", ""])
        return f"<!DOCTYPE html><html><head><title>{self.words(1, 9)}</title></head><body>{''.join(before)}{body}{''.join(behind)}{end}"


def sample_pages(count: int) -> Iterator[str]:
    """The same ``count`` pages at every call."""
    for seed in range(count):
        yield _Writer(seed).page()
