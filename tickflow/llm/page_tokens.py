"""Tokenize HTML into a flat sequence of tags and text runs, tolerating malformed markup.

No visible text is dropped at this stage. Markup hints are encoded as token features, and filtering is left to
the feature weights.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

# HTML element names by category.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt figcaption figure form h1 h2 h3 h4 h5 h6 "
    "head html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_HINTS = frozenset(
    "ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Position and layout words that can accompany a boilerplate keyword without weakening the match.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons container content form global icons inner item items left "
    "link links list main media mobile outer page panel post posts primary right secondary section site slot "
    "stories this thread tools top unit wrap wrapper".split()
)
# Boilerplate hint levels, strongest first: identified by element type, by a class, id or role made up only of the
# words above, or by one that only partially matches, such as "related-work".
CERTAIN = "furniture"
NAMED = "named"
MENTIONED = "mentioned"
# A token's position relative to the article, on pages with article markup.
INSIDE, OUTSIDE = "inside", "outside"

_KNOWN_TAGS = VOID_TAGS | INLINE_TAGS | BLOCK_TAGS | BOILERPLATE_TAGS

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SELF_CLOSING = ("/", " /", '"/', "'/")
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}


class Token(NamedTuple):
    """A tag or a run of ``count`` words, with a ``kind`` such as ``</p>`` or ``link in li`` and a ``block`` index.

    Tags inside boilerplate have a count of 0, so a boilerplate element's penalty does not depend on its contents.
    ``article`` is the 1-based index of the outermost enclosing ``article`` element, or 0 if there is none.
    """

    kind: str
    hint: str
    count: int
    text: str
    block: int
    article: int
    in_main: bool

    def feature(self, marked: range = range(0)) -> str:
        """Return the feature key: kind, hint and, given ``marked`` from ``find_article_blocks``, inside or outside."""
        feature = f"{self.kind}, {self.hint}" if self.hint else self.kind
        return (
            f"{feature}, {INSIDE if self.block in marked else OUTSIDE}"
            if marked
            else feature
        )


def is_tag(feature: str) -> bool:
    return feature.startswith("<")


def find_article_blocks(tokens: Sequence[Token]) -> range:
    """Return the block range of the ``article`` element with the page's main content, falling back to ``main``.

    Teasers and comments also use ``article`` tags, so an element qualifies only if it contains the page title
    plus other text, or failing that, at least half of the page's non-boilerplate words.
    """
    words = [
        token
        for token in tokens
        if token.count and not is_tag(token.kind) and token.hint in ("", MENTIONED)
    ]
    title = next(filter(_in_title, words), None)
    total_words = sum(token.count for token in words)
    for element_key in (attrgetter("article"), attrgetter("in_main")):
        spans = [list(group) for inside, group in groupby(words, element_key) if inside]
        titled_spans = (
            span for span in spans if title in span and not all(map(_in_title, span))
        )
        large_spans = (
            span
            for span in spans
            if 2 * sum(token.count for token in span) >= total_words
        )
        if span := next(chain(titled_spans, large_spans), None):
            return range(span[0].block, span[-1].block + 1)
    return range(0)


def _in_title(token: Token) -> bool:
    return token.kind.endswith(" in h1")


def tokenize(page: str) -> list[Token]:
    return list(_scan(page))


def _scan(page: str) -> Iterator[Token]:
    elements, position, block = _OpenElements(), 0, 0
    while position < len(page):
        markup = _MARKUP.search(page, position)
        text = page[position : markup.start() if markup else len(page)]
        if text:
            text = html.unescape(text)
            yield Token(
                elements.word_kind(),
                elements.hint,
                len(text.split()),
                text,
                block,
                *elements.place(),
            )
        position = markup.end() if markup else len(page)
        if not markup or not markup[2]:
            continue
        closing_slash = markup[1]
        name = markup[2].lower()
        attributes = markup[3]
        if name in RAW_TEXT_TAGS and not closing_slash:
            position = _CLOSING_TAG_PATTERNS[name].search(page, position).end()
            continue
        prev_hint = elements.hint
        if closing_slash:
            elements.close(name)
        elif name not in VOID_TAGS and attributes[-2:] not in _SELF_CLOSING:
            elements.open(name, attributes)
        block += name not in INLINE_TAGS
        kind = f"<{closing_slash}{name if name in _KNOWN_TAGS else 'other'}>"
        count = int(prev_hint in ("", MENTIONED))
        yield Token(
            kind, elements.hint, count, " " * (name == "br"), block, *elements.place()
        )


class _OpenElements:
    """The stack of open elements. A closing tag implicitly closes any unclosed descendants.

    ``hint`` is the strongest boilerplate hint among the open elements. Hints from a form or from a class, id or
    role are provisional, since the element may turn out to wrap the whole page.
    """

    _HINTS = {CERTAIN: CERTAIN, "form": CERTAIN, NAMED: NAMED, MENTIONED: MENTIONED}

    def __init__(self):
        self.hint = ""
        self._stack: list[tuple[str, str]] = []
        self._open: Counter[str] = Counter()
        self._reasons: dict[str, int] = {}
        self._articles = 0
        self._seen_title = False

    def place(self) -> tuple[int, bool]:
        """Return the index of the open article (0 if none) and whether ``main`` is open."""
        return self._articles if self._open["article"] else 0, self._open["main"] > 0

    def word_kind(self) -> str:
        return ("link in " if self._open["a"] else "word in ") + (
            self._stack[-1][1] if self._stack else "body"
        )

    def open(self, name: str, attributes: str) -> None:
        if name not in INLINE_TAGS and self._stack and self._stack[-1][1] == "p":
            self.close("p")
        self._release_wrappers(name)
        if CERTAIN not in self._reasons and (reason := self._reason(name, attributes)):
            self._keep_reasons({reason: len(self._stack), **self._reasons})
        self._seen_title |= name == "h1" and self.hint in ("", MENTIONED)
        self._articles += name == "article" and not self._open["article"]
        enclosing_block = self._stack[-1][1] if self._stack else "body"
        self._stack.append(
            (
                name,
                (
                    enclosing_block
                    if name in INLINE_TAGS
                    else name if name in _KNOWN_TAGS else "other"
                ),
            )
        )
        self._open[name] += 1

    def close(self, name: str) -> None:
        target_count = self._open[name] - 1
        while self._open[name] > max(target_count, 0):
            self._open[self._stack.pop()[0]] -= 1
        if self.hint:
            self._keep_reasons(
                {
                    reason: depth
                    for reason, depth in self._reasons.items()
                    if depth < len(self._stack)
                }
            )

    def _keep_reasons(self, reasons: dict[str, int]) -> None:
        self._reasons = reasons
        self.hint = next(
            (hint for reason, hint in self._HINTS.items() if reason in reasons), ""
        )

    def _release_wrappers(self, name: str) -> None:
        """Clear provisional hints from the ancestors of ``main`` or the first title.

        A title clears a ``NAMED`` hint only if it is inside an article.
        """
        if name == "main" or (name == "h1" and not self._seen_title):
            retained_reasons = (
                (CERTAIN,)
                if name == "main" or self._open["article"]
                else (CERTAIN, NAMED)
            )
            self._keep_reasons(
                {
                    reason: depth
                    for reason, depth in self._reasons.items()
                    if reason in retained_reasons
                }
            )

    def _reason(self, name: str, attributes: str) -> str | None:
        if name == "form":
            return "form"
        # A header inside <article> or <main> contains the title, so it is exempt.
        if name in BOILERPLATE_TAGS and not (
            name == "header" and (self._open["article"] or self._open["main"])
        ):
            return CERTAIN
        if not attributes or name in ("html", "body", "main"):
            return None
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        if "hidden" in values or "display:none" in values.get(
            "style", ""
        ).lower().replace(" ", ""):
            return CERTAIN
        hints = set(
            map(
                _get_boilerplate_hint,
                " ".join(
                    values.get(key, "") for key in ("class", "id", "role")
                ).split(),
            )
        )
        # Headings and inline elements get only a weak hint: their class or id describes a topic or the styled text.
        if (
            NAMED in hints
            and name not in INLINE_TAGS
            and not re.fullmatch("h[1-6]", name)
        ):
            return NAMED
        return MENTIONED if hints - {None} else None


def _get_boilerplate_hint(label: str) -> str | None:
    words = [word.lower() for word in _LABEL_WORD.findall(label)]
    # Labels such as "has-sidebar" describe what a wrapper contains, not the wrapper itself.
    if not words or words[0] in ("has", "no", "with", "tag", "category"):
        return None
    if "".join(words) in BOILERPLATE_HINTS:
        return NAMED
    if BOILERPLATE_HINTS.isdisjoint(words):
        return None
    return (
        NAMED if LAYOUT_WORDS.issuperset(set(words) - BOILERPLATE_HINTS) else MENTIONED
    )
