"""Synthetic labelled pages for training main text extraction when no labelled data is available.

Pages are filled with random words and use layouts and element names that are common on real sites.
"""

from __future__ import annotations

import html
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.batches import apply_row_udf

# Maps each page section to its semantic tags and its common class or id names.
_PAGE_SECTIONS = {
    "article": (
        "article article main",
        "article content post entry-content main-content story article-body text "
        "post-body blog-post articleBody main body-text entry prose page-content news-story",
    ),
    "wrapper": (
        "main section div center",
        "wrapper container page site layout row main content wrap outer inner "
        "grid col-md-8 column app root",
    ),
    "header": (
        "header",
        "header masthead site-header topbar top banner branding logo page-head toolbar",
    ),
    "menu": (
        "nav nav menu",
        "nav menu navbar navigation main-menu main-nav breadcrumb breadcrumbs pagination tabs "
        "skip-links links pager",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget rail aside related related-posts recommended popular trending "
        "complementary more-stories related-articles secondary teaser",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom legal copyright colophon contentinfo imprint page-footer",
    ),
    "notice": (
        "dialog aside",
        "cookie cookie-banner cookies consent gdpr notice alert popup modal overlay paywall "
        "disclaimer notification announcement privacy dialog",
    ),
    "advert": (
        "aside",
        "ad ad ads advert advertisement ad-slot sponsor sponsored promo banner adv adsbygoogle "
        "sponsored-content",
    ),
    "share": (
        "footer aside nav",
        "share social sharing tags post-tags author-bio tools share-buttons post-meta",
    ),
    "form": (
        "form",
        "newsletter subscribe signup search login form comment-form contact-form",
    ),
    "comments": (
        "",
        "comments comments comment-list comments-area discussion responses replies disqus_thread "
        "reader-comments feedback reactions thread reviews article-comments post-comments",
    ),
    "comment": (
        "",
        "comment comment comment-body reply response review user-comment comment-content",
    ),
}
# Generic prefixes and suffixes that can appear in the class or id of any section.
_NEUTRAL_NAMES = (
    "box block area section container wrapper inner list item module bar panel site page post article entry content "
    "text body main left right top inline col clearfix"
)
# Class names of inline elements: noise that interrupts a sentence, and content that is part of it.
_INLINE_NOISE = "ad ad ads advert advertisement adsbygoogle sponsor sponsored promo share inline-ad ad-label"
_INLINE_CONTENT = "link external highlight term name note number date price quote inline label comment tag keyword"
# Form control and SVG templates, where @ is the text placeholder.
_WIDGET_TEMPLATES = (
    *(
        "<button>@</button>",
        "<button class='btn'>@</button>",
        "<label>@<input></label>",
    ),
    *(
        "<select><option>@<option>@</select>",
        "<option>@</option>",
        "<datalist><option>@</option></datalist>",
    ),
    *("<svg><desc>@</desc><path/></svg>", "<svg><g><text>@</text></g></svg>"),
)


def generate_synthetic_pages(spark: SparkSession, num_pages: int) -> DataFrame:
    """Generate `num_pages` deterministic (html, main_text) rows."""
    page = apply_row_udf(
        labelled_page, "struct<html string, main_text string>", F.col("id")
    )
    return spark.range(num_pages).select(page.alias("page")).select("page.*")


def labelled_page(seed: int) -> tuple[str, str]:
    """Return (html, main_text) for a page laid out with semantic elements, named or anonymous containers, or tables."""
    return _PageGenerator(Random(seed)).compose()


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random, self.main = rng, []
        self.words = [
            "".join(rng.choices("aeioubcdfghlmnprst", k=rng.randint(2, 9)))
            for _ in range(40)
        ]
        self.style = rng.choice(
            [
                "semantic",
                "semantic",
                "named",
                "named",
                "mixed",
                "mixed",
                "anonymous",
                "table",
            ]
        )
        self.paragraph_tag = rng.choice(["p"] * 9 + ["div", "div", "br"])
        plain_template = self.pick(
            "{} <div>{}</div> <article>{}</article> <article>{}</article> <li>{}</li>"
        )
        self.comment_layout = (
            self.element("comment", "{}") if self.chance(0.5) else plain_template
        )

    def compose(self) -> tuple[str, str]:
        if self.chance(0.055):
            builders = [
                lambda: self.text(3, 200, True),
                lambda: "".join(self.flow(bare=True)),
                self.unclosed_blocks,
            ]
            page = self.random.choices(builders, [3, 7, 4])[0]()
            return self.random.choice(["{}", "<body>{}</body>"]).format(
                page
            ), "\n".join(self.main)
        top = self.some(notice=0.3, header=0.6, menu=0.8, advert=0.4, form=0.1)
        side = self.some(sidebar=0.6, advert=0.2)
        bottom = self.some(advert=0.2, form=0.2, footer=0.9, notice=0.2)
        builders = [str, self.article, self.several_articles, self.unclosed_article]
        weights = (
            [4, 90, 5, 5] if self.style in ("semantic", "mixed") else [4, 96, 0, 0]
        )
        centre = self.random.choices(builders, weights)[0]() + self.some(
            share=0.15, comments=0.4, sidebar=0.15
        )
        columns = self.random.sample(
            [centre if self.style == "table" else self.wrap(centre), side], 2
        )
        if self.style == "table":
            body = f"<table><tr><td>{top}<tr><td>{'</td><td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            body = self.wrap(top + self.wrap("".join(columns)) + bottom)
        if self.chance(0.03):
            body = f'<form id="page">{body}</form>'
        classes = self.random.choice(
            [""] * 6
            + ["single post", "page has-sidebar", "home comments-open", "with-ads"]
        )
        return (
            f'<html><head><title>t</title></head><body class="{classes}">{body}</body></html>',
            "\n".join(self.main),
        )

    def article(self) -> str:
        level = self.random.choice("1111112")
        title = (
            f"<h{level}>{self.text(2, 12, True)}</h{level}>"
            if self.chance(0.85)
            else ""
        )
        blocks = self.flow()
        for _ in range(self.random.choice([0] * 8 + [1, 2, 4])):
            blocks.append(self.topic_section())
        if self.chance(0.15):
            blocks.insert(self.random.randint(0, len(blocks)), self.interruption())
        if self.style in ("semantic", "named", "mixed"):
            for section in (
                "advert",
                "advert",
                "share",
                "sidebar",
                "form",
                "notice",
                "menu",
                "hidden",
            ):
                blocks.insert(
                    self.random.randint(0, len(blocks)), self.some(**{section: 0.16})
                )
            blocks.append(self.some(comments=0.2, footer=0.15))
        layout_draw = self.random.random()
        if layout_draw < 0.12:
            tag = self.random.choice(["section", "div"])
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + 5])}</{tag}>"
                for i in range(0, len(blocks), 5)
            ]
        elif layout_draw < 0.3:
            blocks = [
                f'<div class="{self.pick(_PAGE_SECTIONS["article"][1])}">{"".join(blocks)}</div>'
            ]
        if title and self.chance(0.12):
            title = f'<header class="{self.pick("entry-header post-title headline")}">{title}</header>'
        elif title and self.chance(0.06):
            title = f"<header>{title}</header>"
        elif self.chance(0.06):
            return f"<div>{title}{self.element('article', ''.join(blocks))}</div>"
        elif self.chance(
            0.5 if self.style == "table" else 0.06 * (self.style != "anonymous")
        ):
            return title + "".join(blocks)
        return self.element("article", title + "".join(blocks))

    def topic_section(self) -> str:
        """Generate an article section whose id or class is an arbitrary topic word."""
        heading = f"<h2>{self.text(1, 4, True)}</h2>" if self.chance(0.8) else ""
        tag = self.pick("section section div")
        attribute = self.pick("id id class")
        return f'<{tag} {attribute}="{self.text(1, 1)}">{heading}{"".join(self.flow(bare=True))}</{tag}>'

    def interruption(self) -> str:
        if self.chance(0.5):
            return self.random.choice(_WIDGET_TEMPLATES).replace(
                "@", self.text(1, self.random.choice([3, 25]))
            )
        advert = self.random.choice(["{}", "{}", '<a href="/x">{}</a>']).format(
            self.text(1, 30)
        )
        return '<{0} class="{1}">{2}</{0}>'.format(
            self.pick("span span ins a small"), self.pick(_INLINE_NOISE), advert
        )

    def several_articles(self) -> str:
        template = "<article><h{0}>{{}}</h{0}>{{}}</article>".format(self.pick("1 2"))
        num_articles = self.random.randint(2, 4)
        return "".join(
            template.format(self.text(2, 9, True), "".join(self.flow()))
            for _ in range(num_articles)
        )

    def unclosed_article(self) -> str:
        return f"<article><h1>{self.text(2, 9, True)}</h1>{self.unclosed_blocks()}</article>"

    def unclosed_blocks(self) -> str:
        start_tags = self.pick(
            "<div> <div> <div><p> <section> <section><p> <blockquote>"
        )
        return "".join(
            start_tags + self.text(3, 60, True)
            for _ in range(self.random.choice([2, 5, 12, 30, 90]))
        )

    def flow(self, bare: bool = False) -> list[str]:
        num_blocks = self.random.choice(
            [1, 1, 2, 3] if bare else [1, 1, 2, 3, 4, 6, 9, 16]
        )
        return [
            self.paragraph() if not i or self.chance(0.75) else self.other_block()
            for i in range(num_blocks)
        ]

    def paragraph(self) -> str:
        words = self.text(
            *self.random.choice([(1, 6), (5, 25), (20, 90), (20, 90)]), True
        ).split(" ")
        if self.chance(0.3):
            start = self.random.randrange(len(words))
            end = self.random.randrange(start, min(start + 12, len(words)))
            words[start] = '<a href="/x">' + words[start]
            words[end] += "</a>"
        elif self.chance(0.25):
            start, end = sorted(
                self.random.choices([0, len(words) - 1, *range(len(words))], k=2)
            )
            tag = self.pick("span span a a ins em code small")
            css_class = (
                self.pick(_INLINE_CONTENT) if self.chance(0.3) else self.text(1, 1)
            )
            words[start] = (
                f'<{tag} class="{css_class}"{" href=/x" * (tag == "a")}>{words[start]}'
            )
            words[start if self.chance(0.4) else end] += f"</{tag}>"
        elif self.chance(0.08):
            words[self.random.randrange(len(words))] += (
                self.random.choice(["", " "]) + self.interruption()
            )
        if self.paragraph_tag == "br":
            return f"<hr>{' '.join(words[:9])}<br><br>{' '.join(words[9:])}<hr>"
        css_class = self.random.choice(
            [""] * 8 + [' class="lead"', f' class="{self.text(1, 1)}"']
        )
        return (
            f"<{self.paragraph_tag}{css_class}>{' '.join(words)}</{self.paragraph_tag}>"
        )

    def other_block(self) -> str:
        template, min_words, max_words = self.random.choice(
            [
                ("<h2>@</h2>", 1, 8),
                ("<h2>@</h2>", 1, 8),
                ("<h3>@</h3>", 1, 8),
                ("<h4>@</h4>", 1, 8),
                ("<hr>@<hr>", 3, 60),
                ("<ul><li>@</li><li>@</li><li>@</li></ul>", 1, 15),
                ("<ol><li>@<li>@</ol>", 1, 15),
                ("<blockquote><p>@</p></blockquote>", 5, 40),
                ("<blockquote>@</blockquote>", 5, 40),
                ("<pre><code>@</code></pre>", 2, 30),
                ("<figure><img><figcaption>@</figcaption></figure>", 2, 15),
                ("<table><tr><th>@<th>@<tr><td>@<td>@</table>", 1, 4),
                ("<dl><dt>@<dd>@</dl>", 1, 12),
                (
                    "<table><caption>@</caption><thead><tr><th>@</thead><tbody><tr><td>@<tr><td>@</tbody></table>",
                    1,
                    6,
                ),
            ]
        )
        prefix, *fragments = template.split("@")
        return prefix + "".join(
            self.text(min_words, max_words, True) + fragment for fragment in fragments
        )

    def some(self, **section_probs: float) -> str:
        return "".join(
            self.furniture(section)
            for section, prob in section_probs.items()
            if self.chance(prob)
        )

    def furniture(self, section: str) -> str:
        if section == "hidden":
            hidden_attribute = self.random.choice(["hidden", 'style="display:none"'])
            return "<{0} {1}>{2}</{0}>".format(
                self.pick("div p span"), hidden_attribute, self.text(2, 40)
            )
        is_anonymous = self.style in ("anonymous", "table")
        filler = self.random.choice(["{}", "<p>{}</p>"]).format(
            self.text(2, 20 if is_anonymous else 50)
        )
        if not is_anonymous and self.chance(0.25):
            filler = "".join(
                f"<p>{self.text(10, 90)}</p>" for _ in range(self.random.randint(1, 4))
            )
        elif (
            not is_anonymous
            and section in ("advert", "notice", "share", "footer")
            and self.chance(0.2)
        ):
            return f'<p class="{self.pick(_PAGE_SECTIONS[section][1])}">{self.text(2, 50)}</p>'
        heading = "<h{0}>{1}</h{0}>".format(
            self.pick("2 3 4"), self.text(1, 3)
        ) * self.chance(0.6)
        if section == "header":
            inner_html = "<{0}>{1}</{0}>".format(
                self.pick("h1 div div p h2"), self.text(1, 4)
            )
            inner_html = (
                inner_html * self.chance(0.8)
                + filler * self.chance(0.4)
                + self.some(menu=0.4)
            )
        elif section == "menu":
            inner_html = self.links(1, 2)
        elif section == "sidebar":
            inner_html = heading + self.random.choice(
                [self.links(2, 9)] * 2 + [filler, filler + self.links(1, 5)]
            )
        elif section == "form":
            inner_html = f"{filler * self.chance(0.5)}<label>{self.text(1, 5)}</label><input><button>go</button>"
            return (
                self.element(section, inner_html)
                if self.chance(0.3)
                else f"<form>{inner_html}</form>"
            )
        elif section == "comments":
            inner_html = heading + "".join(
                self.comment() for _ in range(self.random.choice([1, 2, 3, 5, 12]))
            )
            if not heading and self.chance(0.3):
                return "".join(
                    self.element("comment", f"<p>{self.text(3, 70)}</p>")
                    for _ in range(3)
                )
        else:
            inner_html = self.random.choice(
                [filler] * 3 + [filler + self.links(1, 3), self.links(1, 4)]
            )
        return self.element(section, inner_html)

    def comment(self) -> str:
        author = self.random.choice(
            ["", "<b>{}</b>", '<div class="author"><a href="/u">{}</a></div>']
        )
        inner_html = author.format(
            self.text(1, 2)
        ) + f"<p>{self.text(3, 110)}</p>" * self.random.randint(1, 2)
        return self.comment_layout.format(inner_html)

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            f'<a href="/x">{self.text(min_words, max_words)}</a>'
            for _ in range(self.random.randint(1, 7))
        ]
        return (
            f"<ul><li>{'</li><li>'.join(links)}</li></ul>"
            if self.chance(0.6)
            else " | ".join(links)
        )

    def wrap(self, inner_html: str) -> str:
        return self.element("wrapper", inner_html) if self.chance(0.35) else inner_html

    def element(self, section: str, inner_html: str) -> str:
        tags, names = _PAGE_SECTIONS[section]
        style = self.pick("semantic named") if self.style == "mixed" else self.style
        tag = self.pick("div div div div section")
        name = self.pick(names)
        if (
            style == "semantic"
            and tags
            and self.chance(0.2 if section in ("advert", "notice", "share") else 1)
        ):
            tag = self.pick(tags)
            name = name * self.chance(0.3)
        elif style in ("anonymous", "table") and tags:
            name = self.text(1, 1) * self.chance(0.6)
        elif section == "comment":
            tag = self.pick("div div article li")
        if name and self.chance(0.3):
            name += self.random.choice("-_ ") + self.pick(_NEUTRAL_NAMES)
        if name and self.chance(0.15):
            name = self.pick(_NEUTRAL_NAMES) + self.random.choice("-_ ") + name
        attribute = f' {self.pick("class class id")}="{name}"' * bool(name)
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def text(self, min_words: int, max_words: int, is_main: bool = False) -> str:
        text = " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )
        if is_main:
            self.main.append(text := f"{text}.")
        return html.escape(text)

    def pick(self, choices: str) -> str:
        return self.random.choice(choices.split())

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
