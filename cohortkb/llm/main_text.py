"""Main text of web pages by scoring the tree of elements.

Paragraphs pass points for their length and commas to the elements around them, the nearest
getting most; an element's points are discounted by the share of its text inside links. From the
best container, the article reaches up to the outermost element around it that is mainly text. All
of that is kept but page furniture and lists of links.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkb.llm.words import slices

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title xmp noframes".split())
DROPPED = RAW | frozenset("head noscript template iframe object svg canvas button select audio video".split())
#: Elements of page furniture, dropped unless the article is in them.
AROUND = frozenset("nav header footer aside form dialog menu".split())
#: Elements that are a menu rather than text if most of their text is in links, unless an article holds them.
LISTING = frozenset("div section ul ol dl table".split())
IN_HEAD = RAW | frozenset("base link meta noscript template".split())
BLOCKS = AROUND | frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
#: A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = AROUND | frozenset("table ul ol dl article section div main body html blockquote".split())
#: Names that only say whether a layout has some part, such as no-sidebar.
LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:no|has|with|without)[_-][\w-]+", re.I)
#: Words in class, id or role that name page furniture.
_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)"
)
FURNITURE = re.compile(rf"(?:^|[\s_-]){_WORDS}(?:$|[\s_-])", re.I)
#: Inside an article such a word must be a whole name: a share-price or related-work is text.
WHOLE = re.compile(rf"(?:^|\s){_WORDS}(?:$|\s)", re.I)
#: There, containers are also known by names made of such words and those for their shape, such as share-buttons.
_SHAPE = r"(?:area|articles|bar|box|buttons?|container|form|icons?|left|links?|list|posts|right|section|slot|stories|unit|wrapper)"
SHAPED = re.compile(rf"(?:^|\s)(?:(?:{_SHAPE}[_-])*(?!header|footer|notice){_WORDS}(?:[_-](?:{_SHAPE}|{_WORDS}))+)(?:$|\s)", re.I)
CONTAINERS = frozenset("div section ul ol span dl table".split())


def _is_furniture(tag: str, names: str, in_article: bool) -> bool:
    names = LAYOUT.sub("", names)
    if not in_article:
        return bool(FURNITURE.search(names))
    return bool(WHOLE.search(names) or tag in CONTAINERS and SHAPED.search(names))


class _Node:
    __slots__ = ("tag", "parent", "children", "points", "text", "linked", "marked", "prose", "titled", "inside")

    def __init__(self, tag: str, parent: _Node | None):
        self.tag, self.parent = tag, parent
        self.children: list[_Node | str] = []
        self.points, self.text, self.linked = 0.0, 0, 0
        self.marked, self.prose, self.titled = False, 0, False
        self.inside = bool(parent) and (parent.inside or parent.tag in ("article", "main"))


def _parse(page: str) -> _Node:
    """The tree of elements, with page furniture marked; texts are decoded, and tags may be missing."""
    root = node = _Node("html", None)
    at = 0
    while True:
        m = _TAG.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text:
            if node.tag == "head" and text.strip():
                node = node.parent
            node.children.append(html.unescape(text))
        if not m:
            return root
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            up = node
            while up is not root and up.tag != tag and not (tag not in BLOCKS | DROPPED and up.tag in BLOCKS):
                up = up.parent
            if up.tag == tag and up is not root:
                node = up.parent
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if node.tag == "head" and tag not in IN_HEAD:
            node = node.parent
        ends = {"p"} if tag in BLOCKS and tag != "p" else {"p"} if tag == "p" else set()
        ends = ends | ENDS.get(tag, set())
        up, last = node, None
        while ends and up is not root:
            if up.tag in ends:
                last = up
            elif up.tag in SCOPES:
                break
            up = up.parent
        if last:
            node = last.parent
        new = _Node(tag, node)
        node.children.append(new)
        names = _NAMES.findall(m[3]) if m[3] and tag not in ("html", "body", "main", "article") else ()
        new.marked = tag in DROPPED | AROUND or any(_is_furniture(tag, "".join(x), new.inside) for x in names)
        if tag not in VOID and not (tag in DROPPED and m[3].endswith("/")):
            node = new


def _prune(root: _Node) -> None:
    """Take marked elements out of the tree, but not one that the article is in.

    That is one with most of the page's text outside links and headings, if it also has the title or
    if hardly any such text is left without it. Long comments below a short article have neither.
    """
    nodes = [root]
    for node in nodes:
        node.children = [x for x in node.children if isinstance(x, str) or x.tag not in DROPPED]
        nodes.extend(x for x in node.children if isinstance(x, _Node))
    for node in reversed(nodes):
        inner = [x for x in node.children if isinstance(x, _Node)]
        node.titled = node.tag in ("h1", "main") or any(x.titled for x in inner)
        if node.tag not in ("a", "h1", "h2", "h3", "h4", "h5", "h6"):
            node.prose = sum(x.prose if isinstance(x, _Node) else len(x.strip()) for x in node.children)
    around = [root]
    for top in around:
        marked, todo = [], [top]
        for node in todo:
            for x in node.children:
                if isinstance(x, _Node):
                    (marked if x.marked else todo).append(x)
        left = top.prose - sum(x.prose for x in marked)
        for x in marked:
            if 2 * x.prose > top.prose and (x.titled or 20 * left < x.prose):
                around.append(x)
            else:
                x.parent.children.remove(x)


def _score(root: _Node) -> list[_Node]:
    """Add up text lengths and pass each paragraph's points upwards; all elements are returned."""
    nodes = [root]
    for node in nodes:
        nodes.extend(x for x in node.children if isinstance(x, _Node))
    own: dict[int, list[str]] = {}
    for node in reversed(nodes):
        for x in node.children:
            if isinstance(x, str):
                node.text += len(x.strip())
            else:
                node.text += x.text
                node.linked += x.linked
        if node.tag == "a":
            node.linked = node.text
        if node.tag in BLOCKS or node is root:
            own[id(node)] = _blocks([node], nested=False)
    for node in nodes:
        text = " ".join(own.get(id(node), ()))
        if not text:
            continue
        points = 1 + text.count(",") + len(text) / 100
        up, share = (node.parent if node.tag in ("p", "pre", "li", "td") or node.tag[0] == "h" else node) or node, 1.0
        while up and share > 1e-3:
            up.points += points * share
            up, share = up.parent, share / 2
    return nodes


def _blocks(nodes: list[_Node], nested: bool = True) -> list[str]:
    """Texts of the blocks inside the nodes, in page order, with white space made single."""
    out: list[list[str]] = [[]]
    todo: list[_Node | str | None] = list(reversed(nodes))
    top = set(map(id, nodes))
    while todo:
        x = todo.pop()
        if x is None:
            out.append([])
        elif isinstance(x, str):
            out[-1].append(x)
        elif x.tag == "br":
            out[-1].append(" ")
        elif x.tag in BLOCKS and not nested and id(x) not in top:
            continue
        else:
            block = x.tag in BLOCKS
            if block:
                out.append([])
                todo.append(None)
            todo.extend(reversed(x.children))
    texts = (" ".join("".join(x).split()) for x in out)
    return [x for x in texts if x]


def main_text(page: str | None) -> str:
    """The article of one page: its blocks joined by line breaks; empty if there is no text."""
    if not page:
        return ""
    root = _parse(page)
    _prune(root)
    nodes = [x for x in _score(root) if x.points > 0 and x.tag in BLOCKS]
    if not nodes:
        return "\n".join(_blocks([root]))
    top = up = max(nodes, key=lambda x: x.points * (1 - x.linked / max(x.text, 1)))
    above = [up]
    while up := up.parent:
        above.append(up)
    named = [x for x in above if x.tag in ("article", "main")]
    for x in named[-1:] or above:
        if not named and 2 * x.linked > x.text:
            break
        top = x
    todo = [top]
    for node in todo:
        node.children = [x for x in node.children if isinstance(x, str) or x.inside or x.tag not in LISTING or 2 * x.linked <= x.text]
        todo.extend(x for x in node.children if isinstance(x, _Node))
    return "\n".join(_blocks([top]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(x) for x in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page, without menus, headers, footers, adverts, forms or comments.

    `pages` has `page_id` (long), `url` and `html`. Returns `page_id`, `url` and `text`, one row
    per page. NULL, empty and textless pages give an empty text; repeated pages stay.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
