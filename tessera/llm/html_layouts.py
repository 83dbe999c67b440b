"""Made-up web pages with known main text, from which the block labeller learns.

A page is a row of parts in random order and wording: an article and what
commonly stands around it, under the element, class and role names that sites
give them. Some pages name nothing, so that the labeller also learns from the
shape of the text.
"""

from __future__ import annotations

import numpy as np

#: Names that sites give the parts of a page, and phrases common in them.
ARTICLE = "article post entry content story main text body article-body post-content entry-content page-content maincontent blog-post news"
PARTS = {
    "nav": ("nav menu navbar navigation breadcrumb breadcrumbs topnav main-menu site-nav links toc pagination pager tabs", "Home|About us|Contact|Next|Previous"),
    "header": ("header masthead site-header top logo branding site-title topbar hero-banner", "Welcome|Sign in|Search"),
    "ad": ("ad ads advert advertisement adsbygoogle ad-slot banner-ad sponsored sponsor promo promotion commercial", "Advertisement|Sponsored|Buy now"),
    "aside": ("sidebar aside widget related related-posts popular recommended recent-posts trending more-stories teaser author-box", "Related articles|Most read|Read more"),
    "notice": ("cookie cookies cookie-banner consent notice gdpr alert newsletter subscribe popup modal overlay paywall message", "We use cookies.|Accept all|Subscribe to our newsletter"),
    "form": ("form search login signup contact-form search-form register feedback", "Your name|E-mail|Send|Search"),
    "comments": ("comments comment comment-list comment-body discussion replies responses disqus respond reviews user-comments", "Reply|Leave a comment|says:"),
    "share": ("share social share-buttons follow tags meta print-tools", "Share|Tweet|Print"),
    "footer": ("footer site-footer bottom copyright colophon legal credits footer-links", "© All rights reserved.|Privacy|Terms of use"),
}
ELEMENTS = {"nav": "nav", "header": "header", "aside": "aside", "form": "form", "footer": "footer"}
ROLES = {"nav": "navigation", "header": "banner", "aside": "complementary", "notice": "dialog", "form": "search", "footer": "contentinfo"}
ORDER = ("notice", "header", "nav", "ad", "ARTICLE", "share", "ad", "comments", "aside", "form", "footer", "notice")


class PageMaker:
    def __init__(self, seed: int):
        self.random = np.random.default_rng(seed)
        # random letters as words, so that no language is learned
        letters, lengths = list("aaeeiioubcdfghlmnprstvéöñ"), self.random.integers(1, 11, 5000)
        self.lexicon = ["".join(self.random.choice(letters, n)) for n in lengths]

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def pick(self, options: str, separator: str | None = None) -> str:
        return str(self.random.choice(options.split(separator)))

    def words(self, low: int, high: int) -> str:
        chosen = self.random.integers(0, len(self.lexicon), self.random.integers(low, high))
        text = " ".join([self.lexicon[i] for i in chosen])
        return text.capitalize() + ("." if high > 9 or self.chance(0.2) else "")

    def element(self, part: str, inside: str, named: bool) -> str:
        """The part in an element that says what it is by tag, class, id or role."""
        names = ARTICLE if part == "ARTICLE" else PARTS[part][0]
        own = {"ARTICLE": self.pick("article main")}.get(part, ELEMENTS.get(part))
        if not named:
            return f"<div>{inside}</div>"
        if own and self.chance(0.6):
            extra = f' class="{self.pick(names)}"' if self.chance(0.4) else ""
            return f"<{own}{extra}>{inside}</{own}>"
        if part in ROLES and self.chance(0.15):
            return f'<div role="{ROLES[part]}">{inside}</div>'
        tag = self.pick("div div div section" + (" ul" if part == "nav" and "<li>" in inside else ""))
        return f'<{tag} {self.pick("class class id")}="{self.pick(names)}">{inside}</{tag}>'

    def around(self, part: str) -> str:
        """The inside of a part that is not the article."""
        links = "".join(f'<li><a href="/x">{self.words(1, 5)}</a></li>' for _ in range(self.random.integers(2, 8)))
        prose = "".join(f"<p>{self.words(3, 45)}</p>" for _ in range(self.random.integers(1, 4)))
        phrase = self.pick(PARTS[part][1], "|") if self.chance(0.5) else self.words(1, 6)
        if part in ("nav", "share"):
            return f"<ul>{links}</ul>" if self.chance(0.8) else links
        if part == "form":
            return f"<label>{phrase}</label><input name=q><button>{self.words(1, 3)}</button>"
        if part == "comments":
            return f"<h3>{phrase}</h3>" + "".join(f'<div class="comment"><b>{self.words(1, 3)}</b>{p}</p></div>' for p in prose.split("</p>")[:-1])
        if part == "aside":
            return f"<h3>{phrase}</h3>" + (f"<ul>{links}</ul>" if self.chance(0.6) else prose)
        plain = self.words(3, 30) if self.chance(0.6) else prose
        return plain if self.chance(0.5) else f"{phrase} {plain}"

    def article(self, main: list[str], named: bool) -> str:
        parts = []

        def text(tag: str, low: int, high: int) -> str:
            main.append(self.words(low, high))
            return f"<{tag}>{main[-1]}</{tag}>"

        title = text("h1", 2, 14)
        parts.append(f"<header>{title}</header>" if named and self.chance(0.15) else title)
        for _ in range(self.random.integers(0, 14)):
            kind = self.random.random()
            if kind < 0.78:
                parts.append(text("p", 1, 70))
            elif kind < 0.84:
                parts.append(text("h2", 1, 8))
            elif kind < 0.9:
                parts.append("<ul>" + "".join(text("li", 1, 20) for _ in range(3)) + "</ul>")
            elif kind < 0.94:
                parts.append(f"<blockquote>{text('p', 4, 40)}</blockquote>")
            elif named:  # articles are interrupted too
                part = self.pick("ad aside share notice nav")
                parts.append(self.element(part, self.around(part), True))
        return "".join(parts)

    def page(self) -> tuple[str, set[str]]:
        """A page and the texts of the blocks that belong to its article."""
        main: list[str] = []
        named = self.chance(0.9)
        parts = []
        for part in ORDER:
            if part == "ARTICLE":
                inside = self.element(part, self.article(main, named), named)
                parts.append(f'<div class="{self.pick(ARTICLE)}">{inside}</div>' if self.chance(0.2) else inside)
            elif self.chance(0.45):
                parts.append(self.element(part, self.around(part), named or part in ("ad", "comments", "notice")))
        body = "".join(parts)
        if self.chance(0.3):
            body = f'<div id="{self.pick("page wrapper container root app")}">{body}</div>'
        return f"<html><body>{body}</body></html>", set(main)
