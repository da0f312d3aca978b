"""Generate training pages for the block labeller without manual annotation.

Some real pages identify the article in their markup. A model trained only on those would overfit to that markup, so
their words are also used to build synthetic pages that mark their regions by tag, by class name, or not at all.
"""

import html
from collections.abc import Iterable, Sequence
from random import Random

from pulselake.llm.html_blocks import Block, leaf_blocks, iter_path_spans

# Maps each page region to its semantic HTML tags and the words commonly found in its class or id.
_REGIONS = {
    "article": ("article main", "content post entry article story main text body"),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager topbar",
    ),
    "header": ("header", "header masthead head top logo brand hdr"),
    "footer": ("footer", "footer foot bottom copyright legal colophon contentinfo ftr"),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail related popular recommended trending complementary more",
    ),
    "notice": (
        "dialog div",
        "cookie cookies consent gdpr notice banner alert popup modal overlay disclaimer",
    ),
    "advert": (
        "aside div",
        "ad ads advert advertisement adsbygoogle sponsor sponsored promo promotion",
    ),
    "form": ("form", "form search newsletter subscribe signup login respond"),
    "tools": ("footer nav div", "share sharing social tags toolbar tools meta byline"),
    "comments": (
        "section",
        "comments comment discussion replies reply responses thread disqus feedback",
    ),
}
_NEUTRAL_TAGS = ("div", "div", "div", "div", "div", "section", "td")
_NEUTRAL_NAMES = "wrapper wrap container page row col column inner outer box block grid layout site section".split()
_BOILERPLATE_PHRASES = {
    "footer": (
        "©",
        "Copyright ©",
        "© All rights reserved.",
        "Privacy Terms Contact",
        "Powered by",
    ),
    "notice": (
        "We use cookies.",
        "This site uses cookies. Accept",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now!"),
    "form": (
        "Subscribe to our newsletter",
        "Search",
        "Sign in",
        "Your email",
        "Leave a comment",
    ),
    "sidebar": (
        "Related articles",
        "Most read",
        "Popular posts",
        "About us",
        "Categories",
    ),
    "comments": ("Comments", "Reader comments", "Responses", "Discussion"),
}
_BOILERPLATE_WORDS = (
    "© Reply says: wrote: | › cookies. Advertisement Sponsored Comments".split()
)
_ARTICLE_TAGS = frozenset({"<article>", "<main>"})
_BOILERPLATE_TAGS = frozenset(
    {
        "<nav>",
        "<header>",
        "<footer>",
        "<aside>",
        "<form>",
        "<dialog>",
        "<button>",
        "<select>",
    }
    | {
        name
        for region, (_, names) in _REGIONS.items()
        if region != "article"
        for name in names.split()
    }
)

# A list of (HTML fragment, label) pairs. The label is that of the fragment's single block, or None if it has no block.
type _Markup = list[tuple[str, bool | None]]


def infer_labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Return a main-text label for each block, or None if the markup does not identify an article.

    The article's title counts as main text, even inside a header.
    """

    def is_main_text(path: set[str]) -> bool:
        boilerplate_tags = path & _BOILERPLATE_TAGS - (
            {"<header>", "header", "head"} if "<h1>" in path else set()
        )
        return bool(path & _ARTICLE_TAGS) and not boilerplate_tags

    relevant_tags = _ARTICLE_TAGS | _BOILERPLATE_TAGS | {"<h1>"}
    paths = [set() for _ in blocks]
    for words, start, stop in iter_path_spans(blocks):
        if matched_tags := relevant_tags.intersection(words):
            for path in paths[start:stop]:
                path.update(matched_tags)
    labels = [is_main_text(path) for path in paths]
    return labels if any(labels) else None


class SyntheticPageGenerator:
    """Generates random labelled pages from spans of `words`."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = [html.escape(word) for word in words or _NEUTRAL_NAMES]
        self._random = Random(seed)
        self._styles: Sequence[str] = ()

    def page(self) -> tuple[list[Block], list[bool]]:
        self._styles = self._pick(
            ["tag"],
            ["name"],
            ["tag", "name", "both"],
            ["tag", "name", "none"],
            ["none"],
        )
        page_top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert, self._form
        )
        after_article = self._some(
            self._tools, self._comments, self._advert, self._sidebar, self._form
        )
        before_article = self._some(
            self._menu, self._advert, self._notice, self._sidebar, share=0.12
        )
        main_column = self._wrapped(
            before_article + self._article() + after_article,
            self._pick("div", "div", "section", "main"),
        )
        columns = [
            self._some(self._sidebar, share=0.3),
            main_column,
            self._some(self._sidebar, self._advert),
        ]
        page_bottom = self._some(self._footer, share=0.9) + self._some(
            self._notice, share=0.2
        )
        if self._chance(0.15):
            page_bottom = _build_text_element(
                self._pick("p", "div"),
                f"{self._pick(*_BOILERPLATE_PHRASES['footer'])} {self._run(15)}",
            )
        if self._chance(0.15):
            rows = [
                [page_top],
                columns,
                [self._pick(page_bottom, self._blurb("footer"))],
            ]
            cells = (
                _concat_markup(_wrap_in_tag("td", cell) for cell in row) for row in rows
            )
            page_markup = _wrap_in_tag(
                "table", _concat_markup(_wrap_in_tag("tr", row) for row in cells)
            )
        elif self._chance(0.05):
            page_markup = self._article()
        else:
            page_markup = self._wrapped(
                page_top + self._wrapped(_concat_markup(columns)) + page_bottom
            )
        fragments, labels = zip(*page_markup)
        return leaf_blocks("".join(fragments)), [
            label for label in labels if label is not None
        ]

    def _article(self) -> _Markup:
        paragraph_tag = self._pick("p", "p", "p", "div")
        max_paragraph_words = self._pick(25, 60, 120)

        def build_blocks(tag: str, max_words: int, max_count: int = 1) -> _Markup:
            return _concat_markup(
                _build_text_element(tag, self._prose(max_words), True)
                for _ in self._times(max_count)
            )

        element_builders = (
            lambda: build_blocks(self._pick("h2", "h3", "h4"), 8)
            + build_blocks(paragraph_tag, max_paragraph_words),
            lambda: _wrap_in_tag(
                self._pick("ul", "ol"),
                build_blocks("li", self._pick(12, max_paragraph_words), 4),
            ),
            lambda: build_blocks(self._pick("blockquote", "pre"), max_paragraph_words),
            # Articles can contain boilerplate words too, so the model must recognise paragraphs by their position.
            lambda: _build_text_element(
                paragraph_tag, self._pick(*_BOILERPLATE_WORDS), True
            ),
            lambda: _wrap_in_tag(
                self._pick("blockquote", "section", "div"),
                build_blocks("p", max_paragraph_words, 3),
            ),
            lambda: _wrap_in_tag(
                "table",
                _wrap_in_tag("tr", build_blocks("th", 2, 2))
                + _wrap_in_tag("tr", build_blocks("td", 12, 3)),
            ),
            lambda: _wrap_in_tag("figure", build_blocks("figcaption", 15)),
            lambda: _wrap_in_tag("dl", build_blocks("dt", 3) + build_blocks("dd", 20)),
            lambda: self._pick(
                self._advert, self._advert, self._sidebar, self._form, self._notice
            )(),
        )
        body = build_blocks(paragraph_tag, max_paragraph_words)
        for _ in range(self._pick(0, 0, 1, 2, 3, 5, 8, 14)):
            body += (
                self._pick(*element_builders)()
                if self._chance(0.3)
                else build_blocks(paragraph_tag, max_paragraph_words)
            )
        title = (
            build_blocks(self._pick("h1", "h1", "h1", "h2"), 12)
            if self._chance(0.85)
            else []
        )
        title = _wrap_in_tag("header", title) if self._chance(0.15) else title
        if self._chance(0.06):
            return self._region(
                "article",
                [
                    *title,
                    (
                        "<br><br>".join(
                            self._prose(max_paragraph_words) for _ in range(4)
                        ),
                        True,
                    ),
                ],
            )
        after_body = self._some(self._tools, self._comments, self._form, share=0.15)
        return self._region(
            "article",
            title
            + self._some(self._tools, share=0.1)
            + self._wrapped(body)
            + after_body,
        )

    def _menu(self) -> _Markup:
        return self._region("menu", self._links(2))

    def _tools(self) -> _Markup:
        return self._region("tools", self._links(2))

    def _header(self) -> _Markup:
        site_name = _build_text_element(
            self._pick("h1", "div", "p"), self._pick(self._run, self._link)(4)
        )
        tagline = (
            _build_text_element(self._pick("p", "div"), self._run(15))
            if self._chance(0.4)
            else []
        )
        return self._region("header", site_name + tagline + self._some(self._menu))

    def _footer(self) -> _Markup:
        return self._region(
            "footer",
            self._blurb("footer") + (self._links(2) if self._chance(0.4) else []),
        )

    def _notice(self) -> _Markup:
        button = (
            _build_text_element("button", self._run(2)) if self._chance(0.5) else []
        )
        return self._region("notice", self._blurb("notice") + button)

    def _advert(self) -> _Markup:
        return self._region(
            "advert",
            (
                _build_text_element("div", self._link(12))
                if self._chance(0.3)
                else self._blurb("advert")
            ),
        )

    def _sidebar(self) -> _Markup:
        teasers = _concat_markup(
            _build_text_element("h4", self._link(8))
            + _build_text_element("p", self._run(30))
            for _ in self._times(3)
        )
        content = self._pick(
            self._links(8),
            self._links(8),
            teasers,
            _build_text_element("p", self._prose(60)),
        )
        return self._region("sidebar", self._heading("sidebar") + content)

    def _form(self) -> _Markup:
        options = (
            _wrap_in_tag("select", _build_text_element("option", self._run(2)) * 2)
            if self._chance(0.2)
            else []
        )
        fields = (
            self._blurb("form")
            + _build_text_element("label", self._run(8))
            + options
            + _build_text_element("button", self._run(2))
        )
        return self._region("form", _wrap_in_tag("form", fields))

    def _comments(self) -> _Markup:
        tag = self._pick("div", "div", "li", "article")
        text_tag = self._pick("p", "div")
        thread = []
        has_author = self._chance(0.7)
        has_reply = self._chance(0.4)
        class_attr = (
            ' class="comment"'
            if "none" not in self._styles and self._chance(0.6)
            else ""
        )
        for _ in self._times(4):
            author = (
                _build_text_element(
                    "div", self._link(2) + self._pick(" says:", " wrote:", "")
                )
                if has_author
                else []
            )
            reply = (
                _build_text_element("div", '<a href="#">Reply</a>') if has_reply else []
            )
            thread += _wrap_in_tag(
                tag,
                author + _build_text_element(text_tag, self._prose(80)) + reply,
                class_attr,
            )
        return self._region(
            "comments",
            self._heading("comments")
            + (_wrap_in_tag("ol", thread) if tag == "li" else thread),
        )

    def _region(self, region: str, content: _Markup) -> _Markup:
        style, (tags, class_names) = self._pick(*self._styles), _REGIONS[region]
        tag = (
            self._pick(*tags.split())
            if style in ("tag", "both")
            else self._pick(*_NEUTRAL_TAGS)
        )
        has_region_class = (
            style in ("name", "both") or style == "tag" and tag in ("div", "section")
        )
        class_parts = [self._pick(*class_names.split())] if has_region_class else []
        if self._chance(0.4):
            class_parts.append(self._neutral_name(may_mislead=has_region_class))
        element = _wrap_in_tag(
            tag, self._wrapped(content, share=0.2), f' class="{"-".join(class_parts)}"'
        )
        return (
            _wrap_in_tag("table", _wrap_in_tag("tr", element))
            if tag == "td"
            else element
        )

    def _wrapped(
        self, content: _Markup, tag: str = "div", share: float = 0.4
    ) -> _Markup:
        while self._chance(share):
            class_attr = (
                f' class="{self._neutral_name(may_mislead=True)}"'
                if self._chance(0.7)
                else ""
            )
            content = _wrap_in_tag(tag, content, class_attr)
            tag = "div"
        return content

    def _neutral_name(self, may_mislead: bool) -> str:
        """Return a random class name that does not identify a region.

        With `may_mislead`, it can be an article-like name such as `content`, as real pages also use those elsewhere.
        """
        if may_mislead and self._chance(0.25):
            return self._pick(*_REGIONS["article"][1].split())
        return self._pick(self._pick(*_NEUTRAL_NAMES), f"x{self._random.randrange(30)}")

    def _links(self, max_words: int) -> _Markup:
        links = [self._link(max_words) for _ in range(self._random.randint(2, 5))]
        if self._chance(0.35):
            return _build_text_element(
                self._pick("div", "p"), self._pick(" | ", " ", " › ").join(links)
            )
        list_tag, item_tag = self._pick(("ul", "li"), ("ul", "li"), ("div", "div"))
        return _wrap_in_tag(
            list_tag,
            _concat_markup(_build_text_element(item_tag, link) for link in links),
        )

    def _blurb(self, region: str) -> _Markup:
        phrase = self._pick(*_BOILERPLATE_PHRASES[region]) if self._chance(0.5) else ""
        text = f"{phrase} {self._prose(self._pick(10, 25, 50))}"
        return (
            _build_text_element(self._pick("p", "div"), text)
            if self._chance(0.5)
            else [(text, False)]
        )

    def _heading(self, region: str) -> _Markup:
        text = self._pick(self._pick(*_BOILERPLATE_PHRASES[region]), self._run(3))
        return (
            _build_text_element(self._pick("h2", "h3", "h4"), text)
            if self._chance(0.7)
            else []
        )

    def _prose(self, max_words: int) -> str:
        return (
            f"{self._run(max_words)} {self._link(4)} {self._run(8)}"
            if self._chance(0.2)
            else self._run(max_words)
        )

    def _link(self, max_words: int) -> str:
        return f'<a href="#">{self._run(max_words)}</a>'

    def _run(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        text = " ".join(self._words[start : start + self._random.randint(1, max_words)])
        return text + "." if max_words > 12 and self._chance(0.8) else text

    def _some(self, *builders, share: float = 0.4) -> _Markup:
        return _concat_markup(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(share)
        )

    def _times(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))

    def _pick[T](self, *options: T) -> T:
        return self._random.choice(options)

    def _chance(self, share: float) -> bool:
        return self._random.random() < share


def _wrap_in_tag(tag: str, content: _Markup, attributes: str = "") -> _Markup:
    return [(f"<{tag}{attributes}>", None), *content, (f"</{tag}>", None)]


def _build_text_element(tag: str, text: str, is_main: bool = False) -> _Markup:
    return _wrap_in_tag(tag, [(text, is_main)])


def _concat_markup(markups: Iterable[_Markup]) -> _Markup:
    return [fragment for markup in markups for fragment in markup]
