"""Split an HTML page into text blocks and extract features from each block, its neighbors and the enclosing markup."""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

# Inline elements continue the current block. Any other tag starts a new block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Body text elements. Any other element is a container, whose blocks tend to be kept or dropped together.
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr input link meta param source track".split()
)
# Some end tags are optional before a sibling. Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}, "body": {"head"}}
# Keywords in tag names, roles, IDs and classes that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs button comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer form gdpr header "
    "label login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply respond search select share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
_CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_SEMANTIC_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_][\w-]+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_QUOTED_VALUE = re.compile(r"""=\s*+(?:"[^"]*+"|'[^']*+')""")
_HIDDEN_ATTRIBUTE_NAME = re.compile(r"\shidden(?![^\s=])", re.IGNORECASE)
_HIDDEN_ATTRIBUTE_VALUE = re.compile(
    r"""display\s*:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}")


class BlockContext(NamedTuple):
    """Flags derived from a block's enclosing elements. `in_furniture` indicates boilerplate or hidden content."""

    in_content: bool = False
    in_furniture: bool = False
    in_form: bool = False
    is_heading: bool = False


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    context: BlockContext
    container: int


FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "container_words",
    *BlockContext._fields,
    "outside_marked_content",
    "ends_sentence",
)


def extract_text_blocks(html: str | None) -> list[Block]:
    """Extract non-empty text blocks in document order, decoding character references and collapsing whitespace.

    Comments, scripts, styles and unmatched end tags are ignored. Unclosed elements extend to the end of the page.
    """
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    open_elements = _OpenElementStack()
    parts = [
        *_MARKUP.split(_OVERLONG_REFERENCE.sub("&#0", html or "")),
        None,
        "/",
        "html",
        "",
    ]
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append(unescape(text))
            link_chars += len(" ".join(fragments[-1].split())) if in_link else 0
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag == "br":
            fragments.append(" ")
        elif tag and tag not in _INLINE_TAGS:
            if words := "".join(fragments).split():
                block_text = " ".join(words)
                blocks.append(
                    Block(
                        block_text,
                        len(words),
                        link_chars / len(block_text),
                        *open_elements.innermost(),
                    )
                )
                in_link = in_link and not is_end_tag
            fragments, link_chars = [], 0
            if is_end_tag:
                open_elements.close(tag)
            elif tag not in _VOID_TAGS:
                open_elements.open(tag, attributes)
    return blocks


def extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute a feature vector, ordered as in `FEATURES`, for each block of a single page."""
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    has_marked_content = any(
        block.context.in_content and not block.context.in_furniture for block in blocks
    )
    non_link_words = Counter()
    for block in blocks:
        non_link_words[block.container] += block.words * (1 - block.link_density)

    def get_flags(block: Block) -> tuple[bool, ...]:
        return (
            *block.context,
            has_marked_content and not block.context.in_content,
            block.text[-1] in ".!?:。",
        )

    return [
        (
            *block_stats,
            *prev_stats,
            *next_stats,
            non_link_words[block.container],
            *get_flags(block),
        )
        for block, prev_stats, block_stats, next_stats in zip(
            blocks, stats, stats[1:], stats[2:]
        )
    ]


class _OpenElementStack:
    """Stack of block elements open at the current parse position. Each tag is handled in amortized constant time."""

    def __init__(self):
        self._stack = [("", BlockContext(), 0)]
        self._open = Counter()
        self._numbers = count(1)

    def innermost(self) -> tuple[BlockContext, int]:
        """Return the context and container ID of the innermost open element."""
        return self._stack[-1][1:]

    def open(self, tag: str, attributes: str) -> None:
        while (
            top_tag := self._stack[-1][0]
        ) == "p" or top_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(top_tag)
        parent_context, container_id = self.innermost()
        context = _build_child_context(
            parent_context, tag, attributes, self._open["article"] > 0
        )
        self._stack.append(
            (
                tag,
                context,
                container_id if tag in _TEXT_BLOCK_TAGS else next(self._numbers),
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            self._open[self._stack.pop()[0]] -= 1


def _build_child_context(
    parent: BlockContext, tag: str, attributes: str, in_article: bool
) -> BlockContext:
    keywords = {tag}
    if attributes and tag not in ("html", "body"):
        attribute_text = _MODIFIER_CLASS.sub(
            "", " ".join(_SEMANTIC_ATTRIBUTE.findall(attributes))
        )
        keywords.update(word.lower() for word in _NAME_WORD.findall(attribute_text))
    if tag == "main":
        return BlockContext(in_content=True)
    is_content = not keywords.isdisjoint(_CONTENT_KEYWORDS)
    if in_article or keywords & {"article", "entry", "post"}:
        # An article's header contains its headline, so it is not boilerplate.
        keywords.discard("header")
    is_boilerplate = bool(
        keywords & _BOILERPLATE_KEYWORDS - {"form"}
        or attributes
        and _is_hidden(attributes)
    )
    # Some sites wrap the whole page in a form, so content elements do not inherit `in_form`.
    in_form = "form" in keywords or parent.in_form and not is_content
    is_heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
    return BlockContext(
        parent.in_content or is_content,
        parent.in_furniture or is_boilerplate,
        in_form,
        is_heading,
    )


def _is_hidden(attributes: str) -> bool:
    return bool(
        _HIDDEN_ATTRIBUTE_VALUE.search(attributes)
        or _HIDDEN_ATTRIBUTE_NAME.search(_QUOTED_VALUE.sub(" ", attributes))
    )
