"""Detect boilerplate (menus, adverts, comments, etc.) from an element's tag, role, classes and id."""

from __future__ import annotations

import re
from enum import IntEnum

_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())

# Words that indicate adverts, user comments and general boilerplate, regardless of the other words in a name.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts sponsored".split()
)
_COMMENT_WORDS = set(
    "comment commentlist comments replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alertdialog breadcrumb breadcrumbs comment commentlist comments consent contentinfo cookie cookiebar cookies"
    " footer gdpr header mainmenu masthead menu menubar nav navbar navigation newsletter pagination popup promo"
    " sidebar sidenav signup submenu subscribe toolbar topbar topnav".split()
)

# Words that indicate boilerplate only in otherwise generic names: 'related-posts' does, but 'related-work' is content.
_AMBIGUOUS_WORDS = set(
    "alert banner complementary dialog login modal notice paywall recommended related replies reply respond search"
    " share sharing social sponsor trending widget".split()
)

# Words that identify the article itself, and filler words that only describe position or structure.
_ARTICLE_WORDS = set("article body content entry main post story text".split())
_FILLER_WORDS = _ARTICLE_WORDS | set(
    "a all area articles bar block bottom box buttons container form global inline inner item items js leave left"
    " links list message page panel posts primary reader right secondary section site slot stories thread top"
    " unit user".split()
)

# Classes such as 'has-sidebar' or 'tag-social' describe an element's contents or topic, not its role.
_MODIFIER_WORDS = set("category has no tag with without".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateLikelihood(IntEnum):
    """Likelihood, based on markup, that an element is boilerplate. A ``PERHAPS`` element may also wrap the article."""

    NO = 0
    PERHAPS = 1
    PLAINLY = 2


def classify_boilerplate(
    tag: str, attributes: dict[str, str], section_kind: str, is_heading: bool
) -> BoilerplateLikelihood:
    """Return a block-level element's boilerplate likelihood. ``section_kind`` is 'article', 'main' or ''."""
    if tag in ("html", "body", "main"):
        return BoilerplateLikelihood.NO
    # Ignore a heading's id, which is an anchor generated from its text.
    word_sets = (
        _names(attributes, "role", "class")
        if is_heading
        else _names(attributes, "role", "class", "id")
    )
    all_words = set().union(*word_sets)
    is_article_context = (
        section_kind == "article"
        or (section_kind and "site" not in all_words)
        or all_words & _ARTICLE_WORDS - {"main"}
    )
    ignored = {"header"} if is_article_context else set()
    if tag in _BOILERPLATE_TAGS - ignored:
        return BoilerplateLikelihood.PLAINLY
    if any(len(words) > 1 and words <= _ARTICLE_WORDS for words in word_sets):
        ignored |= _AMBIGUOUS_WORDS
    return max(
        [
            (
                BoilerplateLikelihood.PERHAPS
                if tag == "form"
                else BoilerplateLikelihood.NO
            ),
            *(_classify_words(words - ignored) for words in word_sets),
        ]
    )


def is_advert(attributes: dict[str, str]) -> bool:
    """Return whether an element's role, class or id marks it as an advert."""
    return any(
        words & _ADVERT_WORDS for words in _names(attributes, "role", "class", "id")
    )


def is_comments_heading(heading: str) -> bool:
    """Return whether a heading is just a comment section title, such as '3 comments' or 'Leave a reply'."""
    words = set(_WORD.findall(heading.lower()))
    return bool(words & _COMMENT_WORDS) and words - _FILLER_WORDS <= _COMMENT_WORDS


def _names(attributes: dict[str, str], *keys: str) -> list[set[str]]:
    """Tokenize each name in the given attributes into lowercase words, skipping names with a modifier prefix."""
    names = (name for key in keys for name in attributes.get(key, "").split())
    tokenized_names = ([word.lower() for word in _WORD.findall(name)] for name in names)
    return [
        set(words)
        for words in tokenized_names
        if words and words[0] not in _MODIFIER_WORDS
    ]


def _classify_words(words: set[str]) -> BoilerplateLikelihood:
    keywords = words - _FILLER_WORDS
    if keywords and not keywords - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS:
        return BoilerplateLikelihood.PLAINLY
    return (
        BoilerplateLikelihood.PERHAPS
        if keywords & _BOILERPLATE_WORDS
        else BoilerplateLikelihood.NO
    )
