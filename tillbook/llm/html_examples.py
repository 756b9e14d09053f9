"""Generate synthetic labelled HTML pages for teams that have no training data of their own yet.

Articles of nonsense words are embedded in random layouts with semantic, misleading or missing class
names and ids. The label is the generated article text, so it is independent of any extraction rule.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page component to the tags and class/id keywords that sites commonly use for it.
_PAGE_COMPONENTS = {
    "advert": (
        "div aside",
        "ad ad ads adsbygoogle advert advertisement banner promo sponsored",
    ),
    "article": ("article", "article content entry post story text"),
    "comment": ("article div li", "comment reply response"),
    "comments": (
        "section div",
        "commentlist comments discussion disqus replies responses",
    ),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
    "form": ("form", "login newsletter search signup subscribe"),
    "header": ("header", "branding header masthead topbar"),
    "layout": (
        "main div div",
        "container content grid layout main page row wrap wrapper",
    ),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    ),
    "notice": ("dialog div", "alert consent cookie cookies gdpr modal notice popup"),
    "share": (
        "aside div section",
        "byline meta recommended related share sharing social tags",
    ),
    "sidebar": ("aside", "complementary secondary side sidebar widget"),
}
_SEMANTIC_WORDS = [
    word for _, words in _PAGE_COMPONENTS.values() for word in words.split()
]
_GENERIC_WORDS = (
    "area block body box col inner item left list right section site slot top".split()
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvw" for vowel in "aeiou"]


class _PageGenerator(random.Random):
    """Random page generator that records each page's article text blocks as its label."""

    def page(self) -> tuple[str, str]:
        self.blocks, self.is_brief, self.uses_breaks = (
            [],
            self.odds(0.3),
            self.odds(0.1),
        )
        self.tag_odds, self.name_odds = self.choice((0, 0.9, 1)), self.choice(
            (0, 0.9, 1)
        )
        column = [self.article()]
        if self.odds(0.1):
            return column[0], "\n\n".join(self.blocks)
        if self.odds(0.45):
            column.append(self.comments())
        for render, prob_before, prob_after in (
            (self.advert, 0.3, 0.15),
            (self.share, 0.05, 0.2),
        ):
            column = [
                self.maybe(prob_before, render),
                *column,
                self.maybe(prob_after, render),
            ]
        columns = [self.layout("".join(column)) if self.odds(0.6) else "".join(column)]
        for _ in range(self.choice((0, 0, 1, 1, 2))):
            columns.insert(self.choice((0, len(columns), len(columns))), self.sidebar())
        content = "".join(columns)
        if self.odds(0.12):
            cells = [self.maybe(0.5, self.links), *columns, self.maybe(0.7, self.blurb)]
            content = f"<table><tr><td>{'<td>'.join(cells)}</table>"
        elif self.odds(0.5):
            content = self.layout(content)
        top = "".join(
            map(self.maybe, (0.2, 0.4, 0.6), (self.notice, self.header, self.menu))
        )
        body = top + content + self.maybe(0.15, self.form) + self.maybe(0.1, self.menu)
        body += self.maybe(0.7, self.footer) + self.maybe(0.1, self.notice)
        template = self.choice(
            ("{}", "{}", "{}", "{}", "{}", "<form>{}</form>", self.layout("{}"))
        )
        return f"<html><body>{template.format(body)}</body></html>", "\n\n".join(
            self.blocks
        )

    def odds(self, probability: float) -> bool:
        return self.random() < probability

    def maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.odds(probability) else ""

    def some(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.randint(min_count, max_count)))

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(self.choices(_SYLLABLES, k=self.randint(min_words, max_words)))

    def prose(self) -> str:
        max_words = self.choice(
            (3, 6, 14, 25) if self.is_brief else (12, 40, 40, 90, 90, 250)
        )
        return self.words(max_words // 3, max_words) + "." * self.odds(0.8)

    def named(self, keyword: str) -> str:
        filler = self.choice(_GENERIC_WORDS + _SYLLABLES[:10])
        attr_value = self.choice(
            (keyword, keyword, f"{keyword}-{filler}", f"{filler} {keyword}")
        )
        return f' {self.choice(("class", "class", "id"))}="{attr_value}"'

    def box(self, component: str, inner_html: str, must_tell: bool = False) -> str:
        tags, keywords = (options.split() for options in _PAGE_COMPONENTS[component])
        tag = self.choice(tags) if self.odds(self.tag_odds) else "div"
        attr = (
            self.named(self.choice(keywords))
            if must_tell or self.odds(self.name_odds)
            else ""
        )
        attr = attr or self.named(self.choice(_GENERIC_WORDS)) * self.odds(0.3)
        return f"<{tag}{attr}>{inner_html}</{tag}>"

    def layout(self, inner_html: str) -> str:
        """Wrap HTML in a layout container whose class or id may name another component."""
        if not self.odds(0.3 * self.name_odds):
            return self.box("layout", inner_html)
        prefix = self.choice(
            ("has", "with", "no", "layout", "page", "tag", "container", "content")
        )
        keyword = self.choice(("sidebar", self.choice(_SEMANTIC_WORDS)))
        return f"<div{self.named(f'{prefix} {keyword}')}>{inner_html}</div>"

    def link(self) -> str:
        return f'<a href="/">{self.words(1, self.choice((1, 3, 8)))}</a> '

    def links(self) -> str:
        if self.odds(0.3):
            return self.some(1, 6, self.link)
        return f"<ul>{self.some(2, 12, lambda: f'<li>{self.link()}</li>')}</ul>"

    def blurb(self) -> str:
        text = self.choice((self.words(1, 6), self.words(5, 40) + ".", self.prose()))
        return self.choice(("{}", "<p>{}</p>")).format(
            f"{text} {self.maybe(0.3, self.link)}"
        )

    def menu(self) -> str:
        return self.box("menu", self.links()) if self.odds(0.9) else self.links()

    def header(self) -> str:
        title = self.choice(
            ("<h1>{}</h1>", "<div>{}</div>", "<h1><a href=/>{}</a></h1>")
        )
        rest = self.maybe(0.2, self.blurb) + self.maybe(0.7, self.menu)
        return self.box("header", title.format(self.words(1, 3)) + rest)

    def footer(self) -> str:
        line = f"{'© ' * self.odds(0.5)}{self.blurb()}"
        return self.box("footer", self.maybe(0.3, self.links) + line)

    def notice(self) -> str:
        return self.box("notice", self.blurb())

    def advert(self, must_tell: bool = False) -> str:
        return self.box("advert", self.blurb(), must_tell or self.odds(0.5))

    def share(self, must_tell: bool = False) -> str:
        heading = f"<h3>{self.words(1, 3)}</h3>" * self.odds(0.4)
        return self.box(
            "share", self.choice((heading + self.links(), self.words(2, 6))), must_tell
        )

    def form(self, must_tell: bool = True) -> str:
        fields = self.some(1, 3, lambda: f"<label>{self.words(1, 4)}</label><input>")
        form = f"<form>{self.maybe(0.4, self.blurb)}{fields}</form>"
        wrapped_form = self.box("form", self.maybe(0.5, self.blurb) + form, must_tell)
        return wrapped_form if self.odds(0.4) else form

    def sidebar(self) -> str:
        def render_widget() -> str:
            teaser = (
                f"<article><h3>{self.link()}</h3><p>{self.words(8, 25)}</p></article>"
            )
            inner_html = self.choice(
                (self.links(), self.links(), self.blurb(), self.blurb(), teaser)
            )
            return f"<h3>{self.words(1, 3)}</h3>" * self.odds(0.4) + inner_html

        return self.box("sidebar", self.some(1, 3, render_widget))

    def comments(self) -> str:
        author = self.choice(
            ("<div>{}</div>", "<div><a href=/>{}</a></div>", "<p><b>{}</b></p>")
        )
        has_author = self.odds(0.8)
        template = self.box(
            "comment", author * has_author + "<p>%s</p>", not has_author
        )
        posts = self.some(
            2, 8, lambda: template.format(self.words(1, 4)) % self.prose()
        )
        heading = f"<h3>{self.words(1, 2)}</h3>" * self.odds(0.5 * self.name_odds)
        inner_html = heading + posts + self.maybe(0.2, self.form)
        return self.box(
            "comments", inner_html, must_tell=self.odds(0.8 * self.tag_odds)
        )

    def block(self, tag: str, text: str, attr: str = "") -> str:
        self.blocks.append(text)
        first, _, rest = text.partition(" ")
        if rest and self.odds(0.2):
            styled = f"<span{self.named(self.choice(_SYLLABLES))}>{{}}</span>"
            text = f"{self.choice(('<b>{}</b>', '<a href=/>{}</a>', styled)).format(first)} {rest}"
        if tag == "p" and self.odds(0.04):
            advert_attr = self.named(self.choice(_PAGE_COMPONENTS["advert"][1].split()))
            text += (
                f" <span{advert_attr}>{self.words(1, 14)}{'.' * self.odds(0.5)}</span>"
            )
        return f"<{tag}{attr}>{text}</{tag}>"

    def paragraph(self) -> str:
        paragraph = self.block("p", self.prose())
        return f"{paragraph[3:-4]}<br><br>" if self.uses_breaks else paragraph

    def listing(self) -> str:
        list_tag, item_tag = self.choice(
            (("ul", "li"), ("ol", "li"), ("dl", "dt"), ("dl", "dd"))
        )
        return f"<{list_tag}>{self.some(1, 6, lambda: self.block(item_tag, self.words(1, 12)))}</{list_tag}>"

    def references(self) -> str:
        items = self.some(
            1, 5, lambda: f"<li>{self.block('a', self.words(1, 8), ' href=/')}</li>"
        )
        return f"<ul>{items}</ul>"

    def table(self) -> str:
        num_cols = self.randint(2, 4)
        tags = ["th"] * self.odds(0.5) + ["td"] * self.randint(1, 8)
        rows = (
            "".join(self.block(tag, self.words(1, 2)) for _ in range(num_cols))
            for tag in tags
        )
        return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"

    def display(self) -> str:
        element = self.block(
            self.choice(("blockquote", "div", "figcaption", "pre")), self.prose()
        )
        return f"<figure>{element}</figure>" if self.odds(0.3) else element

    def insert(self) -> str:
        if self.odds(0.2):
            return f"<aside>{self.choice((self.links, self.blurb))()}</aside>"
        if self.odds(0.4):
            component = self.choice(("menu", "notice", "sidebar", "sidebar"))
            return self.box(
                component,
                self.links() if component == "menu" else self.blurb(),
                must_tell=True,
            )
        return self.choice((self.advert, self.advert, self.share, self.form))(
            must_tell=True
        )

    def passages(self, max_extra_blocks: int) -> str:
        renderers = (
            self.paragraph,
            self.listing,
            self.table,
            self.display,
            self.insert,
        )
        sampled = self.choices(
            renderers, (28, 2, 2, 3, 6), k=self.randint(0, max_extra_blocks)
        )
        return "".join(render() for render in (self.paragraph, *sampled))

    def heading(self, tag: str) -> str:
        name = "-".join(
            map(self.choice, (("section", "entry", "post"), ("header", "title")))
        )
        return self.block(
            tag, self.words(1, 9), self.named(name) * self.odds(0.3 * self.name_odds)
        )

    def sections(self) -> str:
        """Render article sections. Their ids mimic heading slugs, so they may contain any keyword."""
        tag = self.choice(("", "", "section", "section", "div"))
        has_ids = self.odds(0.5)
        label_tag = (
            self.choice(("p", "div")) if self.odds(0.4 * self.tag_odds) else None
        )

        def render_section() -> str:
            level = self.choice(("h2", "h2", "h3", "h4"))
            heading = (
                self.block(label_tag, self.words(1, 3))
                if label_tag
                else self.heading(level)
            )
            inner_html = heading + self.passages(2)
            attr = self.named(self.choice(_GENERIC_WORDS)) * self.odds(0.4)
            if has_ids and not label_tag:
                attr = f' id="{self.choice(_SEMANTIC_WORDS)}-{self.choice(_SYLLABLES)}"'
            return f"<{tag}{attr}>{inner_html}</{tag}>" if tag else inner_html

        return self.some(1, 5, render_section)

    def article(self) -> str:
        title = self.maybe(0.85, lambda: self.heading("h1" if self.odds(0.8) else "h2"))
        if title and self.odds(0.2):
            title = self.box("header", title)
        max_extra_blocks = self.choice((0, 2, 3) if self.is_brief else (2, 5, 10))
        intro = self.maybe(0.85, lambda: self.passages(max_extra_blocks))
        body = intro + self.maybe(0.4 if intro else 1, self.sections)
        if self.odds(0.25):
            attr = self.named(self.choice(_PAGE_COMPONENTS["article"][1].split()))
            body = f"<div{attr * self.odds(self.name_odds)}>{body}</div>"
        if self.odds(0.2):
            content = title + (self.box("article", body) if self.odds(0.5) else body)
            return self.maybe(0.3, self.links) + content + self.maybe(0.3, self.links)
        trailing_html = self.maybe(0.1, self.comments) + self.maybe(
            0.1 * int(self.tag_odds), self.footer
        )
        if not trailing_html and self.odds(0.15 * self.tag_odds):
            return f"<article>{title}{body}{self.references()}</article>"
        return self.box("article", title + body + trailing_html)


def generate_synthetic_pages(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages as ``html`` and main-content ``text``, deterministically per seed."""
    generator = _PageGenerator(seed)
    pages, texts = zip(*(generator.page() for _ in range(count)), strict=True)
    return spark.createDataFrame(pa.table({"html": pages, "text": texts}))
