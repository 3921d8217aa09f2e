"""Generate synthetic training pages that surround article text with menus, adverts, comments and other boilerplate.

A corpus covers a limited set of layouts, and only pages with semantic markup can be labelled. Synthetic
pages augment the training data with varied boilerplate, including layouts built only from generic `div` elements.
"""

import random
from collections.abc import Sequence
from html import escape

from crosstown.llm.html_blocks import CUES, Block, extract_leaf_blocks

# Typical words for each type of boilerplate section.
BOILERPLATE_WORDS = {
    "menu": "Home About Contact News Products Blog Help Next Previous",
    "header": "Welcome Menu Skip to content Sign in",
    "footer": "© Copyright All rights reserved Privacy Terms Imprint",
    "sidebar": "Related Popular posts Tags Archive Share Follow us Read more",
    "notice": "We use cookies Accept Subscribe to our newsletter Close",
    "advert": "Advertisement Sponsored Buy now Sale Offer Click here",
    "form": "Search Email Password Name Submit Send",
    "comments": "Reply says wrote Like Report ago Thanks",
}
# Fallback vocabulary for pages without words. Only the hashes matter, so many distinct words are used.
FILLER_WORDS = [f"word{i}" for i in range(500)]
SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Tag paths for article elements other than plain paragraphs.
INSERT_TAG_PATHS = "h2,h3,h4,pre,blockquote p,ul li,ol li,table td,table th,dl dd,section p,figure figcaption".split(
    ","
)
# Private-use character that identifies article blocks after the page is parsed.
_MARKER = chr(0xE000)


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a page from an article's words and return its blocks and their main content labels."""
    blocks = extract_leaf_blocks(_LayoutGenerator(words or FILLER_WORDS, rng).page())
    return blocks, [_MARKER in block.text for block in blocks]


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._marks_content = rng.random() < 0.7
        self._marks_rest = rng.random() < (0.8 if self._marks_content else 0.5)

    def page(self) -> str:
        before = self._some(
            ["notice", "header", "menu", "advert", "sidebar", "form"], 0.55
        )
        after = self._some(
            ["advert", "comments", "form", "sidebar", "footer", "notice"], 0.55
        )
        if self._marks_content and self._marks_rest and self._chance.random() < 0.3:
            return f"<body>{before}<main>{self._article()}{after}</main></body>"
        return f"<body>{self._maybe_wrapped(before + self._article() + after)}</body>"

    def _article(self) -> str:
        title = f"<h1>{_MARKER}{self._prose(1, 12)}</h1>"
        if self._marks_content and self._chance.random() < 0.2:
            title = f"<header>{title}{self._chance.choice(['', self._plain('header')])}</header>"
        parts = [title] if self._chance.random() < 0.9 else []
        paragraph_tag = self._chance.choice(["p", "p", "p", "p", "div"])
        for _ in range(self._chance.randint(1, 12)):
            tags = (
                paragraph_tag
                if self._chance.random() < 0.7
                else self._chance.choice(INSERT_TAG_PATHS)
            ).split()
            text = (
                self._prose(1, 10)
                if tags[0][0] == "h"
                else self._prose(1 if self._marks_content else 8, 200) + "."
            )
            link = (
                f" <a>{self._prose(1, 3)}</a>" if self._chance.random() < 0.15 else ""
            )
            parts += [
                *(f"<{tag}>" for tag in tags),
                _MARKER,
                text,
                link,
                *(f"</{tag}>" for tag in tags[::-1]),
            ]
            if self._marks_rest:
                parts.append(
                    self._some(["advert", "sidebar", "notice", "form", "menu"], 0.03)
                )
        if self._marks_rest:
            parts.append(self._some(["footer", "comments"], 0.2))
        return self._enclosed("content", "".join(parts), self._marks_content)

    def _some(self, sections: list[str], probability: float) -> str:
        sampled_sections = [
            section for section in sections if self._chance.random() < probability
        ]
        return "".join(
            self._enclosed(section, self._surroundings(section), self._marks_rest)
            for section in sampled_sections
        )

    def _surroundings(self, section: str) -> str:
        parts = []
        if self._chance.random() < 0.4:
            tag = (
                "h1"
                if section == "header" and self._marks_rest
                else self._chance.choice(["h2", "h3", "h4"])
            )
            parts.append(f"<{tag}>{self._stock(section, 3)}</{tag}>")
        if section == "menu" or (
            section in ("header", "footer", "sidebar") and self._chance.random() < 0.6
        ):
            links = [
                f"<a>{self._stock(section, 4)}</a>"
                for _ in range(self._chance.randint(2, 7))
            ]
            parts.append(
                self._chance.choice(
                    [
                        f"<ul><li>{'<li>'.join(links)}</ul>",
                        f"<div>{' | '.join(links)}</div>",
                    ]
                )
            )
        while not parts or self._chance.random() < 0.5:
            parts.append(self._plain(section))
        return "".join(parts)

    def _plain(self, section: str) -> str:
        """Generate boilerplate text, which may resemble article text when the markup identifies it as boilerplate."""
        is_prose = self._marks_rest and self._chance.random() < 0.6
        text = self._prose(3, 150) + "." if is_prose else self._stock(section, 9)
        return self._chance.choice(
            [
                f"{text} ",
                f"<p>{text}</p>",
                f"<div>{text}</div>",
                f"<p>{text} <a>more</a></p>",
            ]
        )

    def _enclosed(
        self, section: str, inner_html: str, use_semantic_markup: bool
    ) -> str:
        inner_html = self._maybe_wrapped(inner_html)
        if (
            use_semantic_markup
            and section in SEMANTIC_TAGS
            and self._chance.random() < 0.5
        ):
            return f"<{SEMANTIC_TAGS[section]}>{inner_html}</{SEMANTIC_TAGS[section]}>"
        tag = self._chance.choice(["div", "div", "section"])
        class_name = (
            self._chance.choice(CUES[section].split()) if use_semantic_markup else ""
        )
        return f'<{tag} class="{class_name} {self._name()}">{inner_html}</{tag}>'

    def _maybe_wrapped(self, inner_html: str) -> str:
        return (
            f'<div class="{self._name()}">{inner_html}</div>'
            if self._chance.random() < 0.3
            else inner_html
        )

    def _name(self) -> str:
        return "".join(
            self._chance.choices("bcdfghjklmnpqrstvwxz", k=self._chance.choice([0, 5]))
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._chance.random())
        return escape(" ".join(self._chance.choices(self._words, k=num_words))).replace(
            _MARKER, ""
        )

    def _stock(self, section: str, max_words: int) -> str:
        if self._chance.random() < 0.5:
            return self._prose(1, max_words)
        return " ".join(
            self._chance.choices(
                BOILERPLATE_WORDS[section].split(), k=self._chance.randint(1, max_words)
            )
        )
