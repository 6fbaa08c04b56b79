"""Classify HTML elements as article content or boilerplate by tag, ARIA role, class and id."""

import re
from dataclasses import dataclass
from typing import Literal

# A form tag or boilerplate keyword only marks an element "suspect"; its content can override that.
SemanticHint = Literal["article", "main", "boilerplate", "suspect", "unseen"] | None
Attributes = dict[str, str | None]

# Regions that may hold a page's article, from the strongest signal to the weakest.
LANDMARKS = ("headed article", "article", "main")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Inline elements used to embed icons or adverts in text.
_INSERTS = frozenset("a i ins span".split())

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    """aside banner breadcrumb breadcrumbs consent cookie cookies copyright foot footer gdpr login
    menu modal nav navbar navigation newsletter notice pager pagination popup promotion rail
    recommended related responses share sharing side sidebar signup social sponsor subscribe toolbar
    topbar widget""".split()
).union(_ADVERT_WORDS, _COMMENT_WORDS, _HEADER_WORDS)

# Ignore state and layout modifiers, such as "has-sidebar" and "comments-open", and generated
# names, such as "4ad2". Neither identifies the element's purpose.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category|layout|content-sidebar)[-_]\S*"
    r"|(?<!\S)\S*[-_](?:open|closed|enabled|disabled|layout)(?!\S)"
    r"|(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Comment section headings, in the languages that have stop-word lists.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|comentarios?|commentaires?|kommentare?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


@dataclass(eq=False)
class Element:
    """An HTML element with its start and end character offsets in the page's visible text."""

    tag: str
    attributes: Attributes
    parent: "Element | None"
    claim: SemanticHint
    start: int
    end: int = 0
    holds_headline: bool = False
    holds_heading: bool = False
    # The element's region: one of LANDMARKS, "boilerplate" or "unmarked".
    place: str = "unmarked"
    # The landmark whose header contains this element, if any.
    heads: str | None = None


def infer_semantic_hint(tag: str, attributes: Attributes) -> SemanticHint:
    """Infer an element's semantic hint from its own tag and attributes."""
    role = attributes.get("role")
    style = attributes.get("style")
    classes = attributes.get("class")
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or (style and _HIDDEN_STYLE.search(style))
    ):
        return None if tag in ("html", "body") else "unseen"
    if tag == "main" or role == "main":
        return "main"
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return "boilerplate"
    if tag in _INSERTS and attributes.get("aria-hidden") == "true":
        return "unseen"
    if tag == "form" or (
        attributes and tag not in ("html", "body") and _attribute_keywords(attributes)
    ):
        is_advert = (
            tag in _INSERTS and _match_boilerplate_words(classes) & _ADVERT_WORDS
        )
        return "unseen" if is_advert else "suspect"
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return "article"
    return None


def apply_heading_hints(text: str, heading: Element, inner: Element) -> None:
    """Use a heading's text to update the hints of its elements and of the section it opens.

    A section with a comments heading is marked "suspect". An id that is just the heading's slug,
    such as "side-effects", is a link anchor and is no longer treated as a boilerplate signal.
    """
    section = heading.parent
    words = _tokenize_name(text)
    opens_section = section.start == heading.start and section.tag in ("div", "section")
    if heading.tag != "h1" and _COMMENTS_HEADING.fullmatch(text):
        if opens_section:
            section.claim = section.claim or "suspect"
        return

    targets = [heading, inner]
    if opens_section and section.tag == "section" and _is_topic(words):
        targets.append(section)
    for target in targets:
        if (
            target.claim == "suspect"
            and _tokenize_name(target.attributes.get("id") or "") == words
        ):
            target.claim = infer_semantic_hint(
                target.tag, target.attributes | {"id": None}
            )


def assign_region(element: Element, page_length: int) -> None:
    """Set an element's region (`place`). Its ancestors' regions must already be assigned."""
    parent = element.parent
    if element.claim is None:
        element.heads = parent.heads
    elif _is_header(element):
        element.heads = parent.place if parent.place in LANDMARKS else parent.heads
    # Headings belong to the article even when they are inside its header.
    is_title = element.heads and element.tag in HEADINGS
    element.place = element.heads if is_title else _infer_region(element, page_length)


def _infer_region(element: Element, page_length: int) -> str:
    parent = element.parent
    hint = element.claim
    length = element.end - element.start
    # Containing the h1 and most of the page's text overrides a suspect name or boilerplate parent.
    is_main_content = element.holds_headline and 2 * length > page_length
    wraps_page = (
        element.tag == "form" and element.holds_heading and length == page_length
    )
    if hint == "boilerplate" or (
        hint == "suspect" and not (is_main_content or wraps_page)
    ):
        return "boilerplate"
    if hint == "main" and parent.place not in LANDMARKS:
        return "main"
    if hint == "article" and parent.place == "headed article":
        # A nested article is a reader comment or a teaser for another article.
        is_aside = element.tag == "article" and not element.holds_headline
        return "boilerplate" if is_aside else parent.place
    if hint == "article" and (is_main_content or parent.place != "boilerplate"):
        return "headed article" if element.holds_headline else "article"
    return parent.place


def _is_header(element: Element) -> bool:
    keywords = element.claim == "suspect" and _attribute_keywords(element.attributes)
    return element.tag == "header" or (bool(keywords) and keywords <= _HEADER_WORDS)


def _is_topic(words: list[str]) -> bool:
    """Return whether a heading looks topical, unlike "Cookie notice" or "Sponsored content"."""
    no_ad_or_comment_words = _ADVERT_WORDS.isdisjoint(
        words
    ) and _COMMENT_WORDS.isdisjoint(words)
    return no_ad_or_comment_words and not _BOILERPLATE_WORDS.issuperset(words)


def _attribute_keywords(attributes: Attributes) -> frozenset[str]:
    return _match_boilerplate_words(*map(attributes.get, ("class", "id", "itemprop")))


def _match_boilerplate_words(*names: str | None) -> frozenset[str]:
    if not any(names):
        return frozenset()
    filtered_names = _IGNORED_NAME_PATTERN.sub("", " ".join(filter(None, names)))
    return _BOILERPLATE_WORDS.intersection(_tokenize_name(filtered_names))


def _tokenize_name(text: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(text)]
