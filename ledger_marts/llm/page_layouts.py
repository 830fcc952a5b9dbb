"""Generate synthetic layouts from a page's words to augment the block labeller's training data.

Labels come from pages with semantic markup, but the labeller is needed most for pages without it.
Each section is randomly rendered as a semantic tag, a ``div`` with a descriptive class or a generic
``div``, and its label is known in every case.
"""

from collections.abc import Callable, Sequence
from functools import partial
from random import Random

from ledger_marts.llm.html_blocks import CONTENT_WORDS, BOILERPLATE_WORDS

_BOILERPLATE_NAMES = " ".join(sorted(BOILERPLATE_WORDS))
_CONTENT_NAMES = " ".join(sorted(CONTENT_WORDS))


class SyntheticLayout:
    """A randomly generated page, with its ``html`` and its block ``labels`` in document order.

    Methods that take a space-separated string of tags or class names choose one at random.
    """

    def __init__(self, words: Sequence[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._naming = rng.choice([0.0, 0.0, 0.5, 0.8, 1.0])
        self._leaf = self._pick("p p p div")
        self._fullness = 1.0 if self._chance(0.85) else 0.2
        self.labels: list[bool] = []
        top_html = self._some(0.6, self._header, self._menu, self._notice, self._advert)
        middle_html = self._some(0.25, self._sidebar)
        middle_html += (
            "" if self._naming == 1 and self._chance(0.15) else self._article()
        )
        middle_html += self._some(
            0.4, self._sidebar, self._advert, self._comments, self._form
        )
        if self._chance(0.25):
            middle_html = self._part("main", middle_html, _CONTENT_NAMES)
        bottom_html = self._some(0.15, self._comments, self._notice) + self._some(
            0.9, self._footer
        )
        body_html = self._wrap(top_html + self._wrap(middle_html) + bottom_html)
        self.html = (
            self._element("body", body_html) if self._chance(0.85) else body_html
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, options: str) -> str:
        return self._random.choice(options.split())

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        selected = [
            builder
            for builder in builders
            if self._chance(probability * self._fullness)
        ]
        if self._chance(0.4):
            self._random.shuffle(selected)
        return "".join(builder() for builder in selected)

    def _repeat(
        self, min_count: int, max_count: int, builder: Callable[..., str], *args: object
    ) -> str:
        return "".join(
            builder(*args) for _ in range(self._random.randint(min_count, max_count))
        )

    def _text(
        self,
        min_words: int,
        max_words: int,
        link_density: float = 0.0,
        main: bool = False,
    ) -> str:
        """Generate and label a block's text; ``link_density`` is the fraction of linked words."""
        num_words = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        words = [self._words[(start + i) % len(self._words)] for i in range(num_words)]
        if max_words > 12 and self._chance(0.85):
            words[-1] = words[-1].rstrip(".,") + "."
        num_linked = round(link_density * num_words)
        self.labels.append(main)
        return f"<a>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}"

    def _element(self, tags: str, inner_html: str, class_name: str = "") -> str:
        tag = self._pick(tags)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _block(
        self, tags: str, min_words: int, max_words: int, link_density: float = 0.0
    ) -> str:
        return self._element(tags, self._text(min_words, max_words, link_density))

    def _main_block(
        self, tags: str, min_words: int, max_words: int, link_density: float = 0.0
    ) -> str:
        return self._element(
            tags,
            self._text(min_words, max_words, link_density, main=True),
            self._odd_name(0.15),
        )

    def _loose(self, min_words: int, max_words: int, link_density: float = 0.0) -> str:
        """Generate text that is randomly left bare or wrapped in its own element."""
        text = self._text(min_words, max_words, link_density)
        return text if self._chance(0.5) else self._element("p div", text)

    def _odd_name(self, probability: float) -> str:
        return (
            "x" + "".join(self._random.choices("bcdfghjk", k=3))
            if self._chance(probability)
            else ""
        )

    def _anonymous(self, inner_html: str) -> str:
        return self._element("div div div div section", inner_html, self._odd_name(0.6))

    def _wrap(self, inner_html: str) -> str:
        while self._chance(0.35):
            inner_html = self._anonymous(inner_html)
        return (
            f"<table><tr><td>{inner_html}</td></tr></table>"
            if self._chance(0.06)
            else inner_html
        )

    def _part(
        self, tags: str, inner_html: str, class_names: str = _BOILERPLATE_NAMES
    ) -> str:
        if not self._chance(self._naming):
            return self._anonymous(inner_html)
        if tags and self._chance(0.6):
            return self._element(tags, inner_html, self._odd_name(0.3))
        return self._element("div div section", inner_html, self._pick(class_names))

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._block("div", 3, 12, self._random.uniform(0.8, 1))
        return self._element(
            "ul", self._repeat(2, 8, self._block, "li", 1, max_words, 1)
        )

    def _menu(self) -> str:
        return self._part("nav", self._links(2))

    def _header(self) -> str:
        site_name = self._block("h1 h2 div div p", 1, 6, self._chance(0.4))
        return self._part("header", site_name + self._some(0.4, self._menu), "header")

    def _notice(self) -> str:
        text = self._loose(5, 40, 0.1 * self._chance(0.4))
        return self._part(
            "dialog", text + self._repeat(0, 1, self._block, "button", 1, 2)
        )

    def _advert(self) -> str:
        return self._part("aside", self._loose(3, 25, self._chance(0.4)))

    def _sidebar(self) -> str:
        title = self._repeat(0, 1, self._block, "h2 h3 h4", 1, 4)
        blurbs = self._repeat(0, 2, self._block, self._leaf, 5, 50)
        return self._part(
            "aside", title + blurbs + self._repeat(not blurbs, 1, self._links, 8)
        )

    def _form(self) -> str:
        fields = (
            self._block("p", 3, 15)
            + self._block("label", 1, 3)
            + self._block("button", 1, 2)
        )
        return self._element("form", fields)

    def _comments(self) -> str:
        build_author = partial(
            self._block, self._pick("div div p h4"), 1, 4, self._chance(0.4)
        )
        has_author = self._chance(0.8)
        is_list = self._chance(0.25)

        def build_comment() -> str:
            inner_html = (build_author() if has_author else "") + self._block(
                self._leaf, 4, 90
            )
            return (
                self._element("li", inner_html)
                if is_list
                else self._anonymous(inner_html)
            )

        title = self._repeat(0, 1, self._block, "h2 h3", 1, 3)
        thread = self._repeat(1, 6, build_comment)
        return self._part(
            "", title + (self._element("ol ul", thread) if is_list else thread)
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._loose(3, 30) + self._repeat(0, 1, self._links, 2)
        )

    def _article(self) -> str:
        header = self._main_block("h1 h1 h1 h2", 1, 12) if self._chance(0.8) else ""
        header += self._some(0.15, self._inset)
        if self._chance(0.1):
            return self._holder(
                header + self._text(30 if self._fullness == 1 else 1, 400, main=True)
            )
        if self._chance(0.15):
            body = self._repeat(2, 5, lambda: self._anonymous(self._passages(3)))
        else:
            body = self._passages(self._random.choice([2, 6, 12, 30]))
        body = self._anonymous(body) if self._chance(0.25) else body
        inner_html = header + body + self._some(0.2, self._inset)
        return self._holder(inner_html) if self._chance(0.9) else inner_html

    def _holder(self, article_html: str) -> str:
        if self._chance(0.05):
            return f"<table><tr><td>{article_html}</td></tr></table>"
        return self._part("article article main", article_html, _CONTENT_NAMES)

    def _passages(self, max_count: int) -> str:
        weights = {
            self._paragraph: 30,
            self._subheading: 3,
            self._list: 2,
            self._quotation: 2,
            self._table: 1,
            self._inset: 3,
        }
        count = self._random.randint(0, max_count)
        selected = self._random.choices(list(weights), list(weights.values()), k=count)
        return "".join(builder() for builder in [self._paragraph, *selected])

    def _paragraph(self) -> str:
        min_words = 1 if self._chance(0.3) else 15
        return self._main_block(self._leaf, min_words, 200, 0.2 * self._chance(0.15))

    def _subheading(self) -> str:
        return self._main_block("h2 h2 h3 h4 h5", 1, 10) + self._paragraph()

    def _list(self) -> str:
        list_tag, item_tags = self._random.choice(
            [("ul", "li"), ("ol", "li"), ("dl", "dt dd")]
        )
        return self._element(
            list_tag, self._repeat(2, 5, self._main_block, item_tags, 1, 25)
        )

    def _quotation(self) -> str:
        tag_pairs = [
            ("blockquote", "p"),
            ("figure", "figcaption"),
            ("span", "pre blockquote"),
        ]
        outer_tag, inner_tags = self._random.choice(tag_pairs)
        return self._element(outer_tag, self._main_block(inner_tags, 3, 60))

    def _table(self) -> str:
        return f"<table><tr>{self._repeat(2, 6, self._main_block, 'td td th', 1, 8)}</tr></table>"

    def _inset(self) -> str:
        """Generate in-article boilerplate, such as an advert, identifiable only by its markup."""
        if not self._naming:
            return ""
        if self._chance(0.3):
            return self._element("aside footer nav form", self._loose(2, 60))
        return self._element(
            "div div span p", self._text(2, 60), self._pick(_BOILERPLATE_NAMES)
        )
