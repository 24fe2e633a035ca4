"""Extract the main text of web pages by composite text density.

Text that carries no article content by its markup (scripts, menus, adverts, forms, reader
comments, ...) is taken out first; a class, id or role that names such content takes out its
element only if that does not hold most of the page's articles or text, but reader comments always go.  Then every node of the page's tree gets a density: its
characters per tag, lowered where much of it is links.  The node whose children have the
largest sum of densities is the core of the article.  From there the subtree widens towards
the body as long as the parents are as dense as the path's threshold, the density of the
body itself.  An article or main element around the core is taken whole, and so are the page's
other articles that are as dense as the threshold: parts, chapters or posts of one text.

* A null, empty or text-free page gives an empty string.
* Broken markup is read as browsers do: missing end tags are implied, a cut-off page ends there.
* Repeated pages give repeated results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratecraft.llm.text import free_name, map_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without article text.
OUTSIDE = frozenset("""aside button canvas datalist dialog footer form head header iframe input menu nav noscript object script select
    style svg template textarea title""".split())
#: Words in class, id or role that mark such elements, or a wrapper around the article ("has-sidebar").
MARKS = frozenset("""ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices
    popup promo promoted promotion related search share sharing sidebar social sponsor sponsored subscribe widget""".split())
#: Words that mark reader comments, which are never a wrapper, and neighbouring words that only tell whether a page has some.
COMMENTS = frozenset("comment comments disqus replies reply".split())
STATES = frozenset("closed disabled enabled has hide no off on open show with without".split())
#: Elements that are menus if they hold little but links.
LISTS = frozenset("div dl ol section table ul".split())
#: A start tag of the first kind ends an open element of the second, unless one of the third stands between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
P_ENDS_AT = BLOCK - {"body", "caption", "html", "legend", "tbody", "td", "tfoot", "th", "thead", "tr"}
#: A marked element is a wrapper if it holds this share of all articles' text, or of all text in the article, main or page around it.
ARTICLE_SHARE, TEXT_SHARE = 0.5, 0.8
_TOKENS = re.compile(r"[a-z0-9]+")


def _marks_comments(names: str) -> bool:
    """Whether a class, id or role names reader comments: "comments" and "comment-list", but not "has-comments"."""
    return any(not COMMENTS.isdisjoint(words) and STATES.isdisjoint(words) for words in map(_TOKENS.findall, names.split()))


class _Tree(HTMLParser):
    """The page's nodes in page order, as lists of parents and tags, and its text with the node that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.outside, self.marked = [-1], ["html"], [False], [False]
        self.open, self.counts = [0], Counter()  # open elements, and how many there are of each tag
        self.text: list[tuple[int, str]] = []

    def handle_starttag(self, tag, attrs):
        if tag in P_ENDS_AT:
            self._end({"p"}, {"table", "button", "td", "th"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in ("html", "body") and tag in self.tags:
            return
        parent = self.open[-1]
        names = [v.lower() for k, v in attrs if k in ("class", "id", "role") and v and tag not in ("html", "body", "main")]
        marked = any(not MARKS.isdisjoint(_TOKENS.findall(v)) for v in names)
        self.parents.append(parent)
        self.tags.append(tag)
        self.marked.append(marked)
        page_part = tag in OUTSIDE and not (tag == "header" and self.counts["article"])  # an article's own header has its headline
        self.outside.append(self.outside[parent] or page_part or any(map(_marks_comments, names)) or any(k == "hidden" for k, _ in attrs))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.counts[tag] += 1
        else:
            self.text.append((len(self.tags) - 1, " "))

    def _end(self, tags, borders):
        if not any(self.counts[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[i]]
            if tag in tags:
                if tag in BLOCK:
                    self.text.append((self.open[i], " "))  # so that an empty block parts the text around it
                self.counts.subtract(self.tags[k] for k in self.open[i:])
                del self.open[i:]
                return
            if tag in borders:
                return

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._end({tag}, {"table", "td", "th"} if tag not in ("table", "td", "th", "tr", "tbody", "thead", "tfoot") else set())

    def handle_data(self, data):
        self.text.append((self.open[-1], data))

    def take_out_marked(self):
        """Put marked elements outside, but for wrappers of the page's main part."""
        n = len(self.tags)
        chars, framed, frame = [0] * n, [0] * n, [0] * n  # framed: characters in the outermost articles or mains below a node
        for i, text in self.text:
            chars[i] += (len(text) - text.count(" ")) * (not self.outside[i])
        for i in range(1, n):
            frame[i] = self.parents[i] if self.tags[self.parents[i]] in ("article", "main") else frame[self.parents[i]]
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            framed[self.parents[i]] += chars[i] if self.tags[i] in ("article", "main") and not frame[i] else framed[i]
        for i in range(1, n):
            wrapper = framed[i] > ARTICLE_SHARE * framed[0] or chars[i] >= TEXT_SHARE * chars[frame[i]]
            self.outside[i] = self.outside[i] or self.outside[self.parents[i]] or self.marked[i] and self.tags[i] != "article" and not wrapper


def _densities(tree: _Tree, inside: list[tuple[int, str]]) -> tuple[list[float], list[bool]]:
    """Link-adjusted characters per tag of every node, and which nodes are lists of links."""
    n = len(tree.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    linked = [False] * n
    for i in range(1, n):
        linked[i] = tree.tags[i] == "a" or linked[tree.parents[i]]
    for i, text in inside:
        size = len(text) - text.count(" ")
        chars[i] += size
        link_chars[i] += size * linked[i]
    for i in range(n - 1, 0, -1):
        up = tree.parents[i]
        counted = not tree.outside[i]
        tags[up] += tags[i] + counted
        link_tags[up] += link_tags[i] + (counted and linked[i])
        chars[up] += chars[i]
        link_chars[up] += link_chars[i]
    share = link_chars[0] / max(chars[0], 1)
    found = []
    for c, t, lc, lt in zip(chars, tags, link_chars, link_tags):
        base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
        found.append(c / max(t, 1) * math.log(max(c / max(lc, 1) * max(t, 1) / max(lt, 1), 1)) / math.log(max(base, 1.0) + 1))
    menus = [t in LISTS and lt >= 3 and lc >= 0.9 * c for t, lt, lc, c in zip(tree.tags, link_tags, link_chars, chars)]
    return found, menus


def main_text(html: str | None) -> str:
    """The article's blocks of text, with two line feeds between them."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    tree.take_out_marked()
    inside = [(i, t) for i, t in tree.text if not tree.outside[i]]
    if not any(not t.isspace() for _, t in inside):
        return ""
    density, menus = _densities(tree, inside)
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[tree.parents[i]] += density[i]
    for i, text in inside:  # text right in a node counts like a child of it
        sums[i] += len(text.strip())
    root = max(range(len(sums)), key=lambda i: (sums[i], -i))

    path = [root]
    while path[-1]:
        path.append(tree.parents[path[-1]])
    body = next((i for i in path if tree.tags[i] == "body"), 0)
    frames = [i for i in path if tree.tags[i] == "article"] or [i for i in path if tree.tags[i] == "main"]
    roots = set()
    if frames:
        root = frames[-1]
        border = next((i for i in path if tree.tags[i] == "main"), 0)
        nested, within = [False] * len(density), [not border] * len(density)
        for i in range(1, len(density)):
            up = tree.parents[i]
            nested[i], within[i] = nested[up] or tree.tags[up] == "article", within[up] or i == border
            if tree.tags[i] == "article" and within[i] and not nested[i] and tree.marked[i] <= tree.marked[root] and density[i] >= density[body]:
                roots.add(i)
    else:
        for i in path[1:]:
            if density[i] < density[body]:
                break
            root = i
    roots.add(root)

    core = path[0] if path[0] not in (0, body) else root  # link lists beside the article's own text belong to it
    own, chosen, owner = [False] * len(density), [False] * len(density), list(range(len(density)))  # owner: the nearest block
    for i in range(len(density)):
        own[i] = tree.tags[i] == "article" or i == core and i not in (0, body) or i > 0 and own[tree.parents[i]]
        chosen[i] = i in roots or i > 0 and chosen[tree.parents[i]] and (own[i] or not menus[i])
        if i and tree.tags[i] not in BLOCK:
            owner[i] = owner[tree.parents[i]]
    parts: list[list[str]] = []
    last = None
    for i, text in inside:
        if chosen[i]:
            if owner[i] != last:
                parts.append([])
            parts[-1].append(text)
            last = owner[i]
    return "\n\n".join(t for t in (" ".join("".join(p).split()) for p in parts) if t)


def extract_text(pages: DataFrame, html_col: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with one more column, the main text of each."""
    name, at = free_name(pages, text), pages.columns.index(html_col)

    def extract(batch):
        for low in range(0, len(batch), 200):
            some = batch.slice(low, 200)
            texts = [main_text(h) for h in some.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, name])

    return map_batches(pages, extract, T.StructType([*pages.schema.fields, T.StructField(name, T.StringType())]))
