"""Parse HTML into a sequence of leaf text blocks with their tag paths, and compute block features."""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosstown.llm.batches import to_python_list, split_words

# Keywords in a tag, class, id or role that indicate an element's section type.
CUES = {
    "content": "article main content post entry story",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination toolbar",
    "header": "header masthead topbar",
    "footer": "footer contentinfo copyright colophon",
    "sidebar": "aside sidebar complementary widget related recommended share social",
    "notice": "dialog cookie cookies consent notice popup modal newsletter subscribe",
    "advert": "ad ads advert advertisement banner sponsor sponsored promo",
    "form": "form button select label search login signup",
    "comments": "comment comments reply replies discussion",
}
TAGS = (
    "p div section li ul ol dl dt dd table td th pre blockquote figure figcaption address h1 h2 h3 h4 h5 h6 body other"
).split()
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps an open element's tag to the start tags that implicitly close it. Any block closes a paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

NAME_BUCKETS = 20
WORD_BUCKETS = 48
# A path is a bitmask of the cues and tags along it, the block's own tag, and hashed non-cue class names.
_TAGS_AT, _OWN_TAG_AT, _NAMES_AT = (len(CUES) + n * len(TAGS) for n in range(3))
PATH_BYTES = (_NAMES_AT + NAME_BUCKETS + 7) // 8
FEATURES = 8 * PATH_BYTES + WORD_BUCKETS + 3

_CUE_BITS = {
    word: 1 << index
    for index, words in enumerate(CUES.values())
    for word in words.split()
}
_ALL_CUES = 2 ** len(CUES) - 1
_PARAGRAPH_CLOSING_TAGS = {
    *TAGS,
    "article",
    "main",
    "nav",
    "header",
    "footer",
    "aside",
    "form",
}
_TAG_INDEX = {tag: index for index, tag in enumerate(TAGS)}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" describe the page, not the element they are set on.
_MODIFIER_CLASS = re.compile(r"\b(?:has|no|with|without|is|tag|category)-\S*")
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    text: str
    path: int
    linked_share: float

    @property
    def looks_main(self) -> bool:
        """Whether the markup indicates main content: only the content cue is set, ignoring the header cue for titles."""
        is_title = self.path >> (_OWN_TAG_AT + _TAG_INDEX["h1"]) & 1
        return (
            self.path & _ALL_CUES & ~(is_title * _CUE_BITS["header"])
            == _CUE_BITS["content"]
        )


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: int
    is_block: bool
    is_hidden: bool


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Extract visible text between block-level tags, decoding character references and normalizing whitespace.

    Accepts any input and runs in linear time. Unclosed elements are closed with their parents, and
    unmatched end tags are ignored.
    """
    blocks: list[Block] = []
    stack, open_tags = [_Element("", "body", 0, True, False)], Counter()
    text_buffer: list[str] = []
    link_chars = 0

    def flush_block() -> None:
        nonlocal link_chars
        if text_buffer and (text := " ".join("".join(text_buffer).split())):
            own_tag_bit = 1 << (
                _OWN_TAG_AT + _TAG_INDEX.get(stack[-1].block_tag, len(TAGS) - 1)
            )
            blocks.append(
                Block(
                    text,
                    stack[-1].path | own_tag_bit,
                    link_chars / sum(map(len, text_buffer)),
                )
            )
        text_buffer.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            if stack[-1].is_block:
                flush_block()
            open_tags[closed_tag := stack.pop().tag] -= 1
            if closed_tag == tag:
                break

    parts = [*_MARKUP.split(html or ""), None, None, None, None]
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not stack[-1].is_hidden:
            text_buffer.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            link_chars += len(text_buffer[-1]) if open_tags["a"] else 0
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            text_buffer.append(" ")
        elif tag == "hr" or (is_end_tag and tag == "p" and not open_tags["p"]):
            flush_block()
        elif is_end_tag:
            close_element(tag)
        elif (
            tag not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            enclosing_tag = stack[-1].block_tag
            if tag in IMPLICITLY_CLOSED_BY.get(enclosing_tag, ()) or (
                enclosing_tag == "p" and tag in _PARAGRAPH_CLOSING_TAGS
            ):
                close_element(enclosing_tag)
            element = _open_element(tag, attributes, stack[-1])
            if element.is_block:
                flush_block()
            stack.append(element)
            open_tags[tag] += 1
    flush_block()
    return blocks


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a uint8 feature row per block: tag path, hashed term frequencies, length, link density and end punctuation."""
    paths = np.frombuffer(
        b"".join(block.path.to_bytes(PATH_BYTES) for block in blocks), np.uint8
    )
    words = split_words(pa.array([block.text for block in blocks], pa.large_string()))
    vocabulary = to_python_list(pc.utf8_lower(words.distinct).cast(pa.large_binary()))
    buckets = np.fromiter(map(zlib.crc32, vocabulary), np.int64) % WORD_BUCKETS
    counts = np.bincount(
        words.text_numbers * WORD_BUCKETS + buckets[words.codes],
        minlength=len(blocks) * WORD_BUCKETS,
    )
    lengths = np.diff(words.offsets)

    features = np.empty((len(blocks), FEATURES), np.uint8)
    features[:, : 8 * PATH_BYTES] = 255 * np.unpackbits(paths).reshape(
        -1, 8 * PATH_BYTES
    )
    features[:, 8 * PATH_BYTES : -3] = (
        255 * counts.reshape(-1, WORD_BUCKETS) // (lengths[:, None] + 2)
    )
    features[:, -3] = np.minimum(32 * np.log2(lengths), 255)
    features[:, -2] = [255 * block.linked_share for block in blocks]
    features[:, -1] = [255 * (block.text[-1] in ".!?。") for block in blocks]
    return features


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element:
    cue_bits, name_bits = _CUE_BITS.get(tag, 0), 0
    is_hidden = parent.is_hidden or tag in ("svg", "template")
    is_main = tag == "main"
    for name, value in (
        _ATTRIBUTE.findall(attributes)
        if attributes and tag not in ("html", "body")
        else ()
    ):
        name = name.lower()
        is_hidden |= name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        )
        is_main |= name == "role" and "main" in value
        if name in ("class", "id", "role", "itemprop"):
            for word in map(
                str.lower, _NAME_PARTS.findall(_MODIFIER_CLASS.sub("", value))
            ):
                cue_bits |= _CUE_BITS.get(word, 0)
                name_bits |= (
                    0
                    if word in _CUE_BITS
                    else 1 << zlib.crc32(word.encode()) % NAME_BUCKETS
                )

    if tag in INLINE_TAGS and (
        parent.block_tag == "pre" or cue_bits in (0, _CUE_BITS["content"])
    ):
        return _Element(tag, parent.block_tag, parent.path, False, is_hidden)
    # Clear inherited cues at the main element: its ancestors (e.g. a page-wide form) are only layout.
    inherited_path = parent.path & ~_ALL_CUES if is_main else parent.path
    path = (
        inherited_path
        | cue_bits
        | 1 << (_TAGS_AT + _TAG_INDEX.get(tag, len(TAGS) - 1))
        | name_bits << _NAMES_AT
    )
    return _Element(tag, tag, path, not is_hidden, is_hidden)
