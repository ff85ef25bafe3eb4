"""Synthetic training data for bootstrapping HTML extraction: common page layouts with known main text.

The block tree uses only lengths, links and markup hints, not the words themselves, so the layouts are filled with
placeholder text. Labelled pages from the target sites can supplement or replace this dataset.
"""

from functools import partial
from random import Random

from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.html_extraction import BLOCK_SEPARATOR
from chartlake.runtime import create_small_table

# Wrapper tags for each page section in three styles: semantic tags, descriptive class names and generic markup.
_WRAPPER_TAGS = {
    "header": ("header", 'div id="masthead"', "div"),
    "menu": ("nav", 'div class="menu"', "div"),
    "notice": ('div role="dialog"', 'div class="cookie-notice"', 'div class="notice"'),
    "advert": ('aside class="ad"', 'div class="sponsored"', 'div class="ad"'),
    "article": ("article", 'div class="post-content"', "div"),
    "comments": (
        'section id="comments"',
        'div class="comment-list"',
        'div id="replies"',
    ),
    "sidebar": ("aside", 'div class="sidebar"', "div"),
    "form": ("form", "form", "form"),
    "footer": ("footer", 'div id="footer"', "div"),
}
_PLAIN_WRAPPER_INDEX = 2


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 900, seed: int = 0
) -> DataFrame:
    """Generate `n_pages` labelled pages with `html` and `main_text` columns."""
    rng = Random(seed)
    pages = [_PageGenerator(rng, style=i % 3).page() for i in range(n_pages)]
    return create_small_table(spark, pages, "html string, main_text string")


class _PageGenerator:
    def __init__(self, rng: Random, style: int):
        self._dice = rng
        self._style = style
        self._main = []

    def page(self) -> tuple[str, str]:
        before = [
            self._part("header", f"<h2>{self._link(3)}</h2><p>{self._words(2, 7)}</p>"),
            self._part("menu", self._links(2)),
            self._part("notice", self._prose() + "<button>other</button>"),
            self._part("advert", self._prose()),
        ]
        article = self._part("article", self._article())
        after = [
            self._part(
                "comments",
                "".join(f"<article>{self._prose()}</article>" for _ in range(2)),
            ),
            self._part("form", self._prose() + "<label>other</label><input>"),
            self._part("sidebar", f"<h3>{self._words(1, 3)}</h3>{self._links(9)}"),
            self._part(
                "footer",
                f"<p>{self._words(3, 12)} {self._link(2) * self._dice.randint(0, 3)}</p>",
            ),
        ]
        if self._style != _PLAIN_WRAPPER_INDEX:
            # When the article is explicitly marked up, unmarked prose outside it is boilerplate.
            self._dice.choice([before, after]).append(f"<div>{self._prose()}</div>")
        if self._dice.random() < 0.15:
            # Simulate a truncated page.
            after = []
        body = [
            section
            for section in (*before, article, *after)
            if section is article or self._dice.random() < 0.7
        ]
        return f"<html><body>{''.join(body)}</body></html>", BLOCK_SEPARATOR.join(
            self._main
        )

    def _article(self) -> str:
        builder_weights = {
            partial(self._passage, "story"): 14,
            lambda: self._part("advert", self._prose()): 1,
            lambda: self._part("form", self._prose()): 0.5,
            lambda: self._links(8): 0.5,
        }
        builders = self._dice.choices(
            [*builder_weights], [*builder_weights.values()], k=self._dice.randint(1, 9)
        )
        return self._block("story", "h1", 1, 14) + "".join(
            build() for build in builders
        )

    def _prose(self) -> str:
        """Generate boilerplate that resembles a short article and is distinguishable only by its place in the page."""
        return "".join(self._passage("other") for _ in range(self._dice.randint(1, 3)))

    def _passage(self, word: str) -> str:
        """Generate a long paragraph, a short paragraph, a paragraph with a heading, or a list."""
        layouts = [
            [("p", 15, 160)],
            [("p", 1, 14)],
            [("h2", 1, 8), ("p", 10, 90)],
            [("li", 1, 15)] * 3,
        ]
        [layout] = self._dice.choices(layouts, [8, 3, 2, 1])
        return "".join(self._block(word, *block_spec) for block_spec in layout)

    def _block(self, word: str, tag: str, min_words: int, max_words: int) -> str:
        """Generate a text block with up to half its words in a link. Record it as main text if `word` is 'story'."""
        words = [word] * self._dice.randint(min_words, max_words)
        punctuation = "." if tag == "p" else ""
        if word == "story":
            self._main.append(" ".join(words) + punctuation)
        n_link_words = (
            self._dice.randint(0, len(words) // 2) if self._dice.random() < 0.3 else 0
        )
        return f'<{tag}><a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}{punctuation}</{tag}>'

    def _part(self, section: str, inner_html: str) -> str:
        use_plain_wrapper = section != "article" and self._dice.random() < 0.25
        wrapper = _WRAPPER_TAGS[section][
            _PLAIN_WRAPPER_INDEX if use_plain_wrapper else self._style
        ]
        return f"<{wrapper}>{inner_html}</{wrapper.split()[0]}>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(["other"] * self._dice.randint(min_words, max_words))

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._dice.randint(2, 6))]
        if self._dice.random() < 0.3:
            return f"<div>{'| '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
