"""Split an HTML page into text blocks and annotate each with features derived from the markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | !\[CDATA\[.*?(?:]]>|\Z) | [!?][^>]*+>?
        | (?P<code>script|style|title|textarea|noscript|iframe)(?![\w-]){_ATTRIBUTES}(?<!/)>
          .*?(?:</(?P=code)(?![\w-])[^>]*+>?|\Z)
        | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>? ) | \Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" or "tag-social" describes the page, not the element it is set on.
_PAGE_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dd dt td th tr".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_POST_TAGS = frozenset(("div", "li"))
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo sidebar signup sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Tokens that can indicate either boilerplate or an article's topic.
_AMBIGUOUS_NAMES = frozenset(
    "aside discussion foot rail recommended related replies reply respond share sharing side social".split()
)
# Tokens that only describe position or layout.
_WRAPPER_NAMES = frozenset("container grid layout wrap wrapper".split())
_LAYOUT_NAMES = _WRAPPER_NAMES | frozenset(
    """area article articles bar block body bottom box buttons col column content entry form icons inline inner item
    left links list main page panel post posts primary reader right section site slot stories text thread top unit
    user""".split()
)
# Mastheads and forms have less non-link text than this, so one with more is a layout wrapper around an article.
_MIN_ARTICLE_LENGTH = 300


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    role: str = ""
    block: "_Element | None" = None
    in_link: bool = False
    in_content: bool = False
    is_doubted: bool = False
    is_furniture: bool = False
    has_title: bool = False
    has_main: bool = False
    prose: int = 0
    zone: str = "outside"


def _score_boilerplate_name(name: str) -> int:
    """Score a class or id name: 2 if the whole name indicates boilerplate, 1 if it is ambiguous, otherwise 0."""
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
    if tokens & _WRAPPER_NAMES and tokens & {"content", "main"}:
        return 0
    keywords = tokens - _LAYOUT_NAMES
    return bool(keywords & _BOILERPLATE_NAMES) + bool(
        keywords and not keywords - _BOILERPLATE_NAMES - _AMBIGUOUS_NAMES
    )


def _classify_element(tag: str, raw_attributes: str, in_content: bool) -> str:
    """Return an element's role, based on its tag and attributes.

    The role is ``furniture`` (boilerplate), ``suspect`` (boilerplate unless it wraps the page), ``doubted``
    (ambiguous class or id), ``header``, ``article``, ``main`` or the empty string.
    """
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    role = attributes.get("role", "").lower()
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).lower().replace(" ", "")
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return "furniture"
    if "main" in (tag, role):
        return "main"
    names = (
        _PAGE_MODIFIER_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        if attributes
        else ""
    )
    boilerplate_score = max(map(_score_boilerplate_name, names.split()), default=0)
    if tag == "form" or boilerplate_score == 2 or boilerplate_score and not in_content:
        return "suspect"
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return "article"
    if boilerplate_score:
        return "doubted"
    return (
        "header"
        if tag == "header"
        or "header" in map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
        else ""
    )


def _parse_html(page: str) -> tuple[list[_Element], list[list[tuple[_Element, str]]]]:
    """Parse a page into its elements (parents first) and its blocks, each a list of ``(element, text)`` fragments."""
    current = root = _Element("body")
    root.block = root
    elements, blocks, open_counts, offset = [root], [[]], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.tag] -= 1
            if closed.tag == tag:
                return

    for markup in _MARKUP_PATTERN.finditer(page):
        if markup.start() > offset:
            text = html.unescape(page[offset : markup.start()])
            blocks[-1].append((current, text))
            current.prose += 0 if current.in_link else len(text.strip())
        offset, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in _BLOCK_TAGS:
            if blocks[-1]:
                blocks.append([])
            if not markup["closes"] and (
                current.block.tag == "p"
                or current.block.tag == tag in _IMPLICITLY_CLOSED_TAGS
            ):
                close_tag(current.block.tag)
        if tag == "br":
            blocks[-1].append((current, " "))
        elif markup["closes"]:
            if open_counts[tag]:
                close_tag(tag)
        elif tag not in _VOID_TAGS and tag not in ("", "html", "head", "body"):
            if tag != "a" and markup["attributes"].endswith("/"):
                continue
            current = _Element(
                tag,
                current,
                _classify_element(tag, markup["attributes"], current.in_content),
                current.block,
                current.in_link,
            )
            current.in_content = current.parent.in_content or current.role in (
                "article",
                "main",
            )
            current.in_link |= tag == "a" and "href" in markup["attributes"].lower()
            if tag in _BLOCK_TAGS:
                current.block = current
            open_counts[tag] += 1
            elements.append(current)
    return elements, blocks


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate elements and sum each subtree's non-link, non-boilerplate text length into ``prose``."""
    total_length = sum(element.prose for element in elements)
    for element in reversed(elements[1:]):
        element.has_title |= element.tag == "h1"
        element.has_main |= element.role == "main"
        has_article = (
            element.has_title
            or element.tag == "form"
            and element.prose > total_length / 2
        )
        wraps_page = (
            element.has_main
            or has_article
            and (element.prose > _MIN_ARTICLE_LENGTH or element.tag == "article")
        )
        element.is_furniture = (
            element.role == "furniture" or element.role == "suspect" and not wraps_page
        )
        if not element.is_furniture:
            element.parent.prose += element.prose
            element.parent.has_title |= element.has_title
            element.parent.has_main |= element.has_main
    for element in elements[1:]:
        is_page_header = (
            element.role == "header" and not element.in_content and not element.has_main
        )
        element.is_furniture |= element.parent.is_furniture or is_page_header
        element.is_doubted = (
            element.parent.is_doubted
            or element.role == "doubted"
            and not element.has_title
        )


def _mark_zones(elements: list[_Element]) -> None:
    """Assign each element a zone: ``core`` (the main content), ``near`` or ``outside``.

    The core is the page's declared article or main element, preferring the one with the title if there are several.
    The fallback is the container with the most text of its own; in that case, everything else under the lowest
    common ancestor of that container and the title is ``near``.
    """
    root, *descendants = (element for element in elements if not element.is_furniture)
    for role in ("article", "main"):
        candidates = [
            element for element in descendants if role in (element.role, element.tag)
        ]
        titled_candidates = [element for element in candidates if element.has_title]
        cores = titled_candidates or candidates
        if titled_candidates or 3 * sum(core.prose for core in cores) > root.prose:
            break
    else:
        own_lengths = Counter({root: root.prose})
        container_of = {root: root}
        for element in descendants:
            container_of[element] = container_of[element.parent]
            if element.tag in _CONTAINER_TAGS:
                own_lengths[container_of[element]] -= element.prose
                own_lengths[element], container_of[element] = element.prose, element
        container = max(own_lengths, key=own_lengths.get)
        cores = [container] if own_lengths[container] else []
        while container.parent and not container.has_title:
            container = container.parent
        container.zone = "near"
        for element in descendants:
            if element.tag in _CONTAINER_TAGS and container_of[element.parent] in cores:
                element.zone = "near"
    for core in cores:
        core.zone = "core"
    for element in descendants:
        if element.zone == "outside":
            element.zone = element.parent.zone


def _mark_posts(elements: list[_Element], paragraphs: list[_Element]) -> None:
    """Assign the ``post`` zone to comments and teasers outside the core that no class or id identifies.

    A post is a separate article or one of several sibling containers with the same tag, and has fewer paragraphs
    than the core. An article that continues in a container next to the core matches neither case.
    """
    counts = Counter(paragraphs)
    core_counts = Counter(p for p in paragraphs if p.zone == "core")
    sibling_counts = Counter()
    for element in reversed(elements[1:]):
        counts[element.parent] += counts[element]
        core_counts[element.parent] += core_counts[element]
        sibling_counts[element.parent, element.tag] += (
            element.tag in _POST_TAGS and counts[element] > 0
        )
    for element in elements[1:]:
        is_list_item = (
            sibling_counts[element.parent, element.tag] > 1
            and not core_counts[element.parent]
        )
        is_post = (element.role == "article" or is_list_item) and counts[
            element
        ] < core_counts[elements[0]]
        if element.zone == "outside" and (
            is_post or element.is_doubted or element.parent.zone == "post"
        ):
            element.zone = "post"


def _get_boundary_markers(
    prev_state: tuple[str, bool], state: tuple[str, bool]
) -> list[str]:
    """Return the markers to insert between two adjacent blocks, each given as ``(zone, is_doubted)``."""
    if prev_state == state:
        return []
    core_state = ("core", False)
    needs_fence = prev_state[1] or state[1] or prev_state[0] == "outside"
    return (
        ["edge"] * (prev_state == core_state)
        + ["fence"] * needs_fence
        + ["edge"] * (state == core_state)
    )


def page_blocks(page: str) -> list[dict]:
    """Return a page's non-boilerplate blocks in document order, with ``text``, ``tag``, ``link_chars`` and ``zone``.

    Empty blocks act as boundary markers. Zone ``edge`` marks each start and end of the core. Zone ``fence`` separates
    the article from what precedes it, and surrounds parts of the core with an ambiguous class or id (``doubted``).
    """
    elements, fragments_by_block = _parse_html(page.removeprefix("\N{BYTE ORDER MARK}"))
    _mark_boilerplate(elements)
    _mark_zones(elements)
    text_blocks = []
    for fragments in fragments_by_block:
        fragments = [
            (element, fragment)
            for element, fragment in fragments
            if not element.is_furniture
        ]
        if text := " ".join("".join(fragment for _, fragment in fragments).split()):
            link_chars = sum(
                len(" ".join(fragment.split()))
                for element, fragment in fragments
                if element.in_link
            )
            text_blocks.append((fragments[0][0], text, link_chars))
    if any(element.zone == "outside" for element, _, _ in text_blocks):
        _mark_posts(
            elements,
            [
                element
                for element, _, _ in text_blocks
                if element.block.tag not in _HEADING_TAGS
            ],
        )

    blocks, state = [], ("outside", False)
    for element, text, link_chars in [
        *text_blocks,
        (_Element("", block=elements[0]), "", 0),
    ]:
        is_title = element.block.tag == "h1" and element.zone == "outside"
        prev_state, state = state, (
            "near" if is_title else element.zone,
            element.is_doubted,
        )
        blocks += [
            {"text": "", "tag": "", "link_chars": 0, "zone": marker}
            for marker in _get_boundary_markers(prev_state, state)
        ]
        zone = "doubted" if state == ("core", True) else state[0]
        blocks.append(
            {
                "text": text,
                "tag": element.block.tag,
                "link_chars": link_chars,
                "zone": zone,
            }
        )
    return blocks[:-1]
