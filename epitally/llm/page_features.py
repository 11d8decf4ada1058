"""Extracts hashed features from each DOM node of a page for the content model."""

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

from epitally.llm.dom import HEADING_TAGS, NAMING_ATTRIBUTES, TEXT_TAG, Node, is_hidden

N_FEATURES = 1 << 16
FEATURES_PER_NODE = 7
WRAPPER_MIN_SHARE = 0.95
HEADLINE_RANKS = {"h1": 2, "h2": 1}
# A headline and its body text share an ancestor within this many tree levels.
MAX_HEADLINE_DISTANCE = 3
# Keywords in tags, roles, classes and ids that indicate main content or boilerplate. The model
# learns the weight of each category.
MAIN_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
MAIN_WORDS = frozenset("article body content entry main post story text".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement alert banner bottom breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus "
    "foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo rail related replies reply respond search share side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_WORDS = frozenset(["head", "header", "top"])
MAIN_KINDS = ("article", "main", "named main")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keywords that also match as substrings, as in "commentlist".
JOINED_WORD = re.compile(
    "advert|comment(?!ary)|content|cookie|footer|newsletter|sidebar"
)
# Qualifiers describe an element's contents or topic, not its role, as in "page-with-sidebar".
QUALIFIER = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*", re.IGNORECASE
)
# Headings that introduce a boilerplate section.
BOILERPLATE_HEADING = re.compile(
    r"\W*(?:\d+ )?(?:(?:reader|user)s?\W* )?(?:comments?|replies|leave a (?:comment|reply)"
    r"|advertisement|sponsored(?: \w+)?|(?:more|related) (?:articles|links|posts|stories)"
    r"|most (?:popular|read)|you (?:may|might) also like)[\W\d]*",
    re.IGNORECASE,
)


def extract_node_features(page: list[Node]) -> list[int]:
    """Return a flat list with ``FEATURES_PER_NODE`` feature indices for each node."""
    non_link_chars = max(1, page[0].chars - page[0].link_chars)
    shares = [(node.chars - node.link_chars) / non_link_chars for node in page]
    kinds = _classify_nodes(page, shares)
    zones = _assign_zones(page, kinds)
    main_kind = next((kind for kind in MAIN_KINDS if kind in zones), "")
    features = []
    for node, kind, share, zone, position in zip(
        page, kinds, shares, zones, _get_relative_positions(page, zones)
    ):
        link_density_bin = 3 * node.link_chars // node.chars if node.chars else -1
        if node.tag == TEXT_TAG:
            tag = f"text in {page[node.parent].tag}"
            size = min(4, node.chars.bit_length() // 2)
            form = "sentence" if node.text[-1] in ".!?" else "phrase"
        else:
            tag, size, form = node.tag, int(4 * share), kind
        features += _hash_features(
            tag,
            node.tag == TEXT_TAG,
            size,
            form,
            link_density_bin,
            zone,
            position,
            main_kind,
        )
    return features


@lru_cache(maxsize=N_FEATURES)
def _hash_features(
    tag: str,
    is_text: bool,
    size: int,
    form: str,
    links: int,
    zone: str,
    place: str,
    strongest: str,
) -> tuple[int, ...]:
    names = (
        f"tag {tag}",
        f"size {size} {is_text}",
        f"form {form}",
        f"links {links}",
        f"zone {zone}",
        f"zone {zone} on a page with {strongest}",
        f"zone {zone}, {place}",
    )
    return tuple(zlib.crc32(name.encode()) % N_FEATURES for name in names)


def _iter_self_and_ancestors(page: list[Node], index: int) -> Iterator[int]:
    """Yield the index of a node, followed by those of its ancestors."""
    while index >= 0:
        yield index
        index = page[index].parent


def _classify_nodes(page: list[Node], shares: list[float]) -> list[str]:
    """Classify each node by its markup. Articles other than the primary one are boilerplate."""
    ranks = _rank_headlines(page)
    wrappers = _find_wrappers(page, shares, ranks)
    boilerplate = {
        i
        for i in _find_boilerplate_sections(page) - wrappers
        if ranks[i] < HEADLINE_RANKS["h1"]
    }
    kinds = [
        (
            "furniture"
            if index in boilerplate
            else _classify_element(node, index in wrappers)
        )
        for index, node in enumerate(page)
    ]
    if kinds.count("article") > 1:
        zones = _assign_zones(page, kinds)
        articles = [i for i, kind in enumerate(kinds) if kind == zones[i] == "article"]
        primary = max(articles, key=lambda i: (ranks[i], shares[i]), default=0)
        for index in articles:
            has_enough_text = shares[index] >= WRAPPER_MIN_SHARE * shares[primary]
            if not (
                has_enough_text
                and primary
                in islice(_iter_self_and_ancestors(page, index), MAX_HEADLINE_DISTANCE)
            ):
                kinds[index] = "furniture"
    return kinds


def _is_boilerplate_heading(page: list[Node], node: Node) -> bool:
    tag = page[node.parent].tag
    return (
        tag in HEADING_TAGS
        and tag != "h1"
        and bool(BOILERPLATE_HEADING.fullmatch(node.text))
    )


def _find_boilerplate_sections(page: list[Node]) -> set[int]:
    """Find elements that start with a boilerplate heading such as "3 comments"."""
    headings = (node.parent for node in page if _is_boilerplate_heading(page, node))
    return {index - 1 for index in headings if page[index].parent == index - 1} - {0}


def _rank_headlines(page: list[Node]) -> list[int]:
    """Rank each node: 2 if it contains an ``h1`` headline, 1 for an ``h2``, and 0 otherwise."""
    ranks = [0] * len(page)
    for index in range(len(page) - 1, 0, -1):
        node = page[index]
        if node.tag == TEXT_TAG and not _is_boilerplate_heading(page, node):
            ranks[index] = HEADLINE_RANKS.get(page[node.parent].tag, 0)
        ranks[node.parent] = max(ranks[node.parent], ranks[index])
    return ranks


def _find_wrappers(page: list[Node], shares: list[float], ranks: list[int]) -> set[int]:
    """Find elements that wrap nearly the whole page, its ``main``, or its article's headline.

    Wrappers are not boilerplate, even with a name such as ``sidebar-layout``. A long comment
    thread may also cover nearly the whole page, but it does not contain the headline.
    """
    large_nodes = (
        index for index, share in enumerate(shares) if share >= WRAPPER_MIN_SHARE
    )
    wrappers = {index for index in large_nodes if ranks[index] or not ranks[0]}
    in_article = [False]
    for index, node in enumerate(page[1:], 1):
        in_article.append(in_article[node.parent] or node.tag == "article")
        if node.tag == "main" or (node.tag == "h1" and in_article[index]):
            wrappers.update(_iter_self_and_ancestors(page, index))
            if node.tag == "h1":
                break
    return wrappers


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    unqualified = QUALIFIER.sub("", names)
    return frozenset(
        [
            *map(str.lower, NAME_PART.findall(unqualified)),
            *JOINED_WORD.findall(unqualified.lower()),
        ]
    )


def _classify_element(node: Node, is_wrapper: bool) -> str:
    """Classify an element by its tag and attributes."""
    attributes, words = node.attributes, frozenset()
    if attributes:
        if is_hidden(attributes) or BOILERPLATE_HEADING.fullmatch(
            attributes.get("aria-label") or ""
        ):
            return "furniture"
        words = _tokenize_names(
            " ".join(attributes.get(name) or "" for name in NAMING_ATTRIBUTES)
        )
    if not is_wrapper or node.tag in BOILERPLATE_TAGS - {"form"}:
        if words & BOILERPLATE_WORDS or node.tag in BOILERPLATE_TAGS:
            return "furniture"
        if words & HEADER_WORDS or node.tag == "header":
            return "header"
    if node.tag in MAIN_TAGS:
        return node.tag
    return "named main" if words & MAIN_WORDS else ""


def _assign_zones(page: list[Node], kinds: list[str]) -> list[str]:
    zones = [""]
    for node, kind in zip(page[1:], kinds[1:]):
        zones.append(_resolve_zone(zones[node.parent], kind))
    return zones


def _resolve_zone(parent_zone: str, kind: str) -> str:
    """Determine a node's page zone from its parent's zone and its own kind."""
    if (
        not kind
        or parent_zone == "furniture"
        or (parent_zone == "article" and kind in MAIN_KINDS)
    ):
        return parent_zone
    return (
        f"header of {parent_zone}"
        if kind == "header" and parent_zone in MAIN_KINDS
        else kind
    )


def _find_content_root(page: list[Node], zones: list[str]) -> tuple[int, bool]:
    """Return the index of the content root and whether it has a headline.

    The content root is the element whose own paragraphs contain the most non-link text, expanded
    to an ancestor if needed to include a nearby headline.
    """
    non_link_chars = [0] * len(page)
    headline_ancestors = set()
    for node, zone in zip(page, zones):
        if node.tag == TEXT_TAG and zone not in ("furniture", "header"):
            block = page[node.parent]
            container = (
                max(0, block.parent) if block.chars == node.chars else node.parent
            )
            non_link_chars[container] += node.chars - node.link_chars
            if block.tag in HEADLINE_RANKS:
                headline_ancestors.update(
                    islice(
                        _iter_self_and_ancestors(page, container), MAX_HEADLINE_DISTANCE
                    )
                )
    largest_container = non_link_chars.index(max(non_link_chars))
    candidates = islice(
        _iter_self_and_ancestors(page, largest_container), MAX_HEADLINE_DISTANCE
    )
    headline_root = next(
        (index for index in candidates if index and index in headline_ancestors), None
    )
    return headline_root or largest_container, headline_root is not None


def _get_relative_positions(page: list[Node], zones: list[str]) -> list[str]:
    """Return each node's position relative to the content root."""
    content_root, has_headline = _find_content_root(page, zones)
    ancestors = set(_iter_self_and_ancestors(page, content_root))
    positions = []
    for index, node in enumerate(page):
        if index == content_root or (
            index > content_root and positions[node.parent] == "within"
        ):
            positions.append("within")
        else:
            positions.append(
                "around"
                if index in ancestors
                else "before" if index < content_root else "after"
            )
    return (
        [f"{position} a headed core" for position in positions]
        if has_headline
        else positions
    )
