"""Tokenize an HTML page into tags and text runs, and find its highest-scoring region."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

# HTML elements grouped by role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "br", "p", "pre"}
ITEM_TAGS = frozenset("dd dl dt li ol table tbody td tfoot th thead tr ul".split())
CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
# Keywords in class names, ids and roles that indicate boilerplate or main content.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier names such as has-sidebar describe an element but do not identify its role.
_MODIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_HINTED, _MAIN, _ARTICLE = 1, 2, 3


class TokenContext(NamedTuple):
    """Context from a token's enclosing elements. Each landmark is (rank, opening tag index)."""

    landmarks: tuple[tuple[int, int], ...] = ()
    furniture: str = ""
    setting: str = "bare"


class Token(NamedTuple):
    """A tag or a run of `text`. For text, `kind` is derived from the context's `setting`."""

    kind: str
    place: TokenContext
    text: str | None = None


def _events(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("<", name, attributes), ("/", name, "") and ("", "", text) parser events.

    Comments, declarations and raw-text elements such as scripts are skipped.
    """
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            yield "", "", html[pos : match.start()]
        pos = match.end()
        if match[2]:
            name = match[2].lower()
            if name not in RAW_TEXT_TAGS:
                yield match[1] or "<", name, match[3]
            elif not match[1] and not match[3].endswith("/"):
                end_tag = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(
                    html, pos
                )
                pos = end_tag.end() if end_tag else len(html)
    yield "", "", html[pos:]


def _tag_kind(name: str) -> str:
    if name in INLINE_TAGS:
        return "link tag" if name == "a" else "inline tag"
    return (
        "prose tag"
        if name in PROSE_TAGS
        else "item tag" if name in ITEM_TAGS else "block tag"
    )


def _parse_attribute_hints(attributes: str) -> tuple[set[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDING_STYLE.search(values.get("style", ""))
    )
    return set(re.findall("[a-z]+", _MODIFIER.sub("", names))), is_hidden


def _enter_element(
    parent: TokenContext, name: str, attributes: str, token_index: int
) -> TokenContext:
    landmarks, boilerplate_tag, text_role = parent
    use_hints = attributes and name not in ("html", "body")
    keywords, is_hidden = (
        _parse_attribute_hints(attributes) if use_hints else (frozenset(), False)
    )
    if name == "main" or (name == "article" and boilerplate_tag == "form"):
        boilerplate_tag = ""
    elif name in HEADING_TAGS and boilerplate_tag == "header" and landmarks:
        boilerplate_tag = ""
    elif is_hidden or name in BOILERPLATE_TAGS or keywords & BOILERPLATE_WORDS:
        boilerplate_tag = boilerplate_tag or name
    hint_rank = (
        _HINTED if keywords & CONTENT_WORDS and _tag_kind(name) == "block tag" else 0
    )
    rank = {"article": _ARTICLE, "main": _MAIN}.get(name, hint_rank)
    if not boilerplate_tag and rank > (landmarks[-1][0] if landmarks else 0):
        landmarks = (*landmarks, (rank, token_index))
    if name == "h1" or (name == "a" and text_role != "title"):
        text_role = "title" if name == "h1" else "link"
    elif text_role != "link" and (name in PROSE_TAGS or name in ITEM_TAGS):
        text_role = "prose" if name in PROSE_TAGS else "item"
    return TokenContext(landmarks, boilerplate_tag, text_role)


def tokenize_html(html: str) -> list[Token]:
    """Tokenize HTML without failing on malformed markup.

    Unmatched end tags close nothing, and unclosed elements end with their parent.
    """
    tokens: list[Token] = []
    stack = [("", TokenContext())]
    open_counts = Counter()

    def close_element(name: str) -> TokenContext:
        while True:
            closed_name, context = stack.pop()
            open_counts[closed_name] -= 1
            if closed_name == name:
                return context

    for event_type, name, content in _events(html):
        if not event_type:
            context = stack[-1][1]
            tokens.append(Token(f"{context.setting} word", context, unescape(content)))
        elif event_type == "/":
            tokens.append(
                Token(
                    _tag_kind(name),
                    close_element(name) if open_counts[name] else stack[-1][1],
                )
            )
        else:
            if open_counts["p"] and name not in INLINE_TAGS and name not in VOID_TAGS:
                close_element("p")
            if name in CLOSED_BY_SIBLING and stack[-1][0] == name:
                close_element(name)
            context = _enter_element(stack[-1][1], name, content, len(tokens))
            tokens.append(Token(_tag_kind(name), context))
            if name not in VOID_TAGS and not (name == "svg" and content.endswith("/")):
                stack.append((name, context))
                open_counts[name] += 1
    return tokens


def _find_main_landmark(
    tokens: list[Token], sizes: list[int]
) -> tuple[int, int] | None:
    """Return the most specific landmark with the page's title or at least a third of its words."""
    word_counts, with_title = Counter(), set()
    for (_, context, text), size in zip(tokens, sizes, strict=True):
        if text and not context.furniture and context.setting != "link":
            for landmark in (None, *context.landmarks):
                word_counts[landmark] += size
            with_title.update(context.landmarks if context.setting == "title" else ())
    total = word_counts.pop(None, 0)
    candidates = [
        lm for lm in word_counts if lm in with_title or 3 * word_counts[lm] >= total
    ]
    return max(
        candidates,
        key=lambda lm: (lm[0], lm in with_title, word_counts[lm]),
        default=None,
    )


class Page:
    """A tokenized page, with each token's size (in words or tags) and zone.

    The zone is `furniture` for boilerplate, `marked` inside the main content element, `beside`
    outside it, or `plain` if the page has no such element. Boilerplate inside it has size zero.
    """

    def __init__(self, html: str):
        tokens = tokenize_html(html)
        sizes = [
            1 if token.text is None else len(token.text.split()) for token in tokens
        ]
        landmark = _find_main_landmark(tokens, sizes)
        self.tokens = tokens
        self.sizes = sizes
        self.zones = []
        for index, (_, context, _) in enumerate(tokens):
            in_main_content = landmark in context.landmarks
            if context.furniture and in_main_content:
                sizes[index] = 0
            zone = "marked" if in_main_content else "beside" if landmark else "plain"
            self.zones.append("furniture" if context.furniture else zone)

    def _shown(self, index: int) -> str:
        kind, context, text = self.tokens[index]
        if text is None:
            return "" if kind in ("inline tag", "link tag") else " "
        return "" if context.furniture else text

    def text(self, region: Iterable[int]) -> str:
        return " ".join("".join(map(self._shown, region)).split())

    def marked_region(self) -> range:
        """Return the token range from the first to the last word of the main content element."""
        indices = [
            i
            for i, zone in enumerate(self.zones)
            if zone == "marked" and self.text([i])
        ]
        return range(indices[0], indices[-1] + 1) if indices else range(0)

    def region_of(self, main_text: str, anchor_length: int = 60) -> range:
        """Find the token range of `main_text`, falling back to matching its prefix and suffix."""
        runs = [
            "".join(self._shown(index).split()) for index in range(len(self.tokens))
        ]
        page_text = "".join(runs)
        target = "".join(main_text.split())
        start = page_text.find(target)
        end = start + len(target)
        if start < 0:
            start = page_text.find(target[:anchor_length])
            end = page_text.rfind(target[-anchor_length:])
            end = end + anchor_length if end >= 0 else -1
        if not 0 <= start < end:
            return range(0)
        char_to_token = [index for index, run in enumerate(runs) for _ in run]
        return range(char_to_token[start], char_to_token[end - 1] + 1)


def find_best_region(scores: Iterable[float]) -> range:
    """Return the first contiguous range with the maximum positive sum (Kadane's algorithm)."""
    best_region, best_sum = range(0), 0.0
    start, current_sum = 0, 0.0
    for index, score in enumerate(scores):
        current_sum += score
        if current_sum <= 0:
            start, current_sum = index + 1, 0.0
        elif current_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = current_sum
    return best_region
