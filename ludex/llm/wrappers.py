"""Main text of web pages, by wrappers inferred from all pages of a host.

A wrapper is a union-free regular expression over tags and text.  It starts as the token stream of one page and takes
in the other pages one by one.  Where two streams disagree, the difference becomes an optional part, a repeated group,
or a text slot; there are no alternatives.  At each level a wrapper names every kind of element once, so its size is
bounded by the kinds of elements and not by the pages.

The wrapper then decides what is main text on that host: the article without its menus, adverts, forms and comments, or
where no page marks an article, what is neither boilerplate, nor mostly links, nor the same text on every page.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.frames import python_ready, stored

#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav noscript object ol
    optgroup option p pre search section select summary svg table tbody td template tfoot th thead tr ul""".split())
#: Elements whose content is no markup; it ends at their end tag only.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
#: Elements that never hold article text.
NEVER = frozenset("aside button dialog footer menu nav noscript object optgroup option search select svg template".split())
#: Words in a class, id or role that mark menus, adverts, notices, forms and comments.
NOISE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice
    notices pager pagination popup promo related respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget widgets""".split())
#: An open element that the start of another one ends, and where the search for it stops.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
}
#: Elements nested deeper than this lie beside each other instead.
DEPTH = 100
#: Pages on which a text must be the same to count as part of the template.
TEMPLATE_PAGES = 3
#: Hosts whose wrappers a task holds at a time.
HELD_HOSTS = 2_000
#: Wrappers in total characters up to which they are sent to every task; beyond it, pages and wrappers are joined by host.
BROADCAST_CHARS = 16_000_000

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=)*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element:
    """An element of a page: blocks of text and inner elements in order, and how much of its text is in links."""

    __slots__ = ("tag", "noise", "items", "chars", "linked")

    def __init__(self, tag: str, noise: bool = False):
        self.tag, self.noise, self.items, self.chars, self.linked = tag, noise, [], 0, 0

    @property
    def label(self) -> str:
        """What kind of element this is: tag, whether it is marked as boilerplate, whether most of its text is links."""
        return self.tag + "!" * self.noise + "@" * (2 * self.linked > self.chars)


def _is_noise(attributes: str) -> bool:
    return any(w.lower() in NOISE_WORDS for m in MARKS.finditer(attributes) for w in NAME_WORDS.findall(m[1]))


def parse_page(text: str) -> Element:
    """The blocks of a page as a tree.  Unclosed and stray tags are read as browsers do; inline tags leave no trace."""
    stack, held, at, link, linked = [Element("page")], [], 0, False, 0

    def end_block():
        nonlocal linked
        block = " ".join(html.unescape("".join(held)).split())
        if block:
            stack[-1].items.append(block)
            stack[-1].chars += len(block)
            stack[-1].linked += min(linked, len(block))
        held.clear()
        linked = 0

    def close(depth: int):
        while len(stack) > depth:
            done = stack.pop()
            stack[-1].items.append(done)
            stack[-1].chars += done.chars
            stack[-1].linked += done.linked

    def find(tags, stop=frozenset()) -> int:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                return k
            if stack[k].tag in stop:
                break
        return 0

    while at < len(text):
        token = TOKEN.search(text, at)
        piece = text[at : token.start() if token else len(text)]
        held.append(piece)
        linked += len(piece) * link
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        end, tag = token[1], token[2].lower()
        if tag in RAW and not end:
            last = re.compile(f"</{tag}", re.I).search(text, at)
            at = last.start() if last else len(text)
        elif tag == "a":
            link = not end
        elif tag == "br":
            held.append(" ")
        elif tag in BLOCKS:
            end_block()
            if end:
                k = find({tag})
                if k:
                    close(k)
                continue
            k = find({"p"}, {"button", "td", "th", "caption"}) or find(*IMPLIED_END.get(tag, ((), ())))
            if k:
                close(k)
            if tag != "hr" and tag != "body" and len(stack) < DEPTH:
                stack.append(Element(tag, bool(token[3]) and _is_noise(token[3])))
    end_block()
    close(1)
    return stack[0]


class Part:
    """One part of a wrapper: an element, or text (label ``#``), with what the pages seen so far have there.

    ``loops`` are the first and last labels of repeated groups among ``parts``; ``text`` is null once texts differ.
    """

    __slots__ = ("label", "optional", "parts", "loops", "text", "pages")

    def __init__(self, label, optional=False, parts=(), loops=(), text=None, pages=1):
        self.label, self.optional, self.text, self.pages = label, optional, text, pages
        self.parts, self.loops = [Part(*p) for p in parts], [tuple(x) for x in loops]

    def state(self) -> list:
        return [self.label, self.optional, [p.state() for p in self.parts], self.loops, self.text, self.pages]

    def pattern(self) -> str:
        """The wrapper as a readable regular expression."""
        if self.label == "#":
            return "#" if self.text is None else self.text
        place = {p.label: k for k, p in enumerate(self.parts)}
        first, last = {place[a] for a, _ in self.loops}, {place[b] for _, b in self.loops}
        inner = "".join("(" * (k in first) + (f"({p.pattern()})?" if p.optional else p.pattern()) + ")+" * (k in last) for k, p in enumerate(self.parts))
        return f"<{self.label}>{inner}</{self.label}>"


def _tidy(part: Part, spans: list[tuple[int, int]]) -> None:
    """Make repeated groups of ``spans``, which are places among the parts; groups that overlap become one."""
    joined = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([start, end])
    part.loops = [(part.parts[a].label, part.parts[b].label) for a, b in joined]


def from_page(element: Element) -> Part:
    """The wrapper of a single page: an element that follows after one of its own kind closes a repeated group."""
    part, place, spans, last = Part(element.label), {}, [], -1
    for item in element.items:
        new = Part("#", text=item) if isinstance(item, str) else from_page(item)
        k = place.setdefault(new.label, len(part.parts))
        if k == len(part.parts):
            part.parts.append(new)
        else:
            align(part.parts[k], new)
            part.parts[k].pages = 1
            spans.append((k, max(k, last)))
        last = k
    _tidy(part, spans)
    return part


def align(part: Part, other: Part) -> None:
    """Take ``other`` into ``part``: mismatches become optional parts, repeated groups and text slots."""
    part.pages += other.pages
    part.optional |= other.optional
    if part.text != other.text:
        part.text = None
    known = {p.label: p for p in part.parts}
    theirs = {p.label for p in other.parts}
    at, merged = 0, list(part.parts)
    for p in merged:
        p.optional |= p.label not in theirs
    for new in other.parts:
        old = known.get(new.label)
        if old is None:
            new.optional = True
            merged.insert(at, new)
            at += 1
        else:
            align(old, new)
            at = merged.index(old) + 1
    place = {p.label: k for k, p in enumerate(merged)}
    order = [place[p.label] for p in other.parts]
    spans = [(place[a], place[b]) for a, b in part.loops]
    where = {p.label: k for k, p in enumerate(other.parts)}
    spans += [(min(own), max(own)) for a, b in other.loops for own in [order[where[a] : where[b] + 1]]]
    spans += [(b, a) for a, b in zip(order, order[1:]) if b < a]  # the other order: both fit a repeated group
    part.parts = merged
    _tidy(part, spans)


def _tag(label: str) -> str:
    return label.rstrip("!@")


def _holds_article(part: Part) -> bool:
    return any(_tag(p.label) in ("article", "main", "h1") or _holds_article(p) for p in part.parts)


def main_slots(wrapper: Part) -> dict:
    """Which text slots of a wrapper hold main text, nested by label.

    ``#`` says it for text inside an article and outside of one, ``?`` whether the level is inside.
    """
    def decide(part: Part, inside: bool, dropped: bool) -> dict:
        tag = _tag(part.label)
        weak = "!" in part.label or tag == "form"  # a mark on the frame around the whole article means nothing
        dropped |= tag in NEVER or (tag == "header" and not inside) or (weak and not _holds_article(part))
        inside |= tag in ("article", "main") and not dropped
        dropped_outside = dropped or (part.label.endswith("@") and tag not in ("page", "h1"))
        out = {"?": inside}
        for p in part.parts:
            if p.label == "#":
                template = p.text is not None and p.pages >= TEMPLATE_PAGES
                out["#"] = (inside and not dropped, not inside and not dropped_outside and not template)
            else:
                out[p.label] = decide(p, inside, dropped or (dropped_outside and not inside and not _holds_article(p)))
        return out
    return decide(wrapper, False, False)


def main_text(page: Element, slots: dict) -> str:
    """The main text of a page by the slots of its host's wrapper; blocks are lines."""
    blocks: tuple[list[str], list[str]] = ([], [])
    found = False

    def walk(element: Element, level: dict):
        nonlocal found
        found |= level["?"]
        for item in element.items:
            if isinstance(item, str):
                for k in range(2):
                    if level["#"][k]:
                        blocks[k].append(item)
            else:
                walk(item, level[item.label])

    walk(page, slots)
    return "\n".join(blocks[0] if found else blocks[1])


def _wrapper(part: Part) -> str:
    return json.dumps(part.state(), ensure_ascii=False, separators=(",", ":"))


def _infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for the pages of each host that a task sees."""
    held: dict[str, Part] = {}
    for pdf in batches:
        for host, text in zip(pdf["host"], pdf["html"]):
            new = from_page(parse_page(text))
            new.label = "page"
            if host in held:
                align(held[host], new)
            else:
                held[host] = new
            if len(held) >= HELD_HOSTS:
                yield pd.DataFrame([(h, _wrapper(p)) for h, p in held.items()], columns=["host", "wrapper"])
                held = {}
    if held:
        yield pd.DataFrame([(h, _wrapper(p)) for h, p in held.items()], columns=["host", "wrapper"])


def _unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host, from rows sorted by host; only one wrapper is held at a time."""
    host, held = None, None
    for pdf in batches:
        done = []
        for h, text in zip(pdf["host"], pdf["wrapper"]):
            new = Part(*json.loads(text))
            if held is not None and h == host:
                align(held, new)
                continue
            if held is not None:
                done.append((host, _wrapper(held), held.pattern()))
            host, held = h, new
        yield pd.DataFrame(done, columns=["host", "wrapper", "pattern"])
    if held is not None:
        yield pd.DataFrame([(host, _wrapper(held), held.pattern())], columns=["host", "wrapper", "pattern"])


@lru_cache(maxsize=4096)
def _slots(wrapper: str) -> dict:
    return main_slots(Part(*json.loads(wrapper)))


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        texts = [main_text(parse_page(h), _slots(w)) if h else "" for h, w in zip(pdf["html"], pdf["wrapper"])]
        yield pd.DataFrame({"page_id": pdf["page_id"], "url": pdf["url"], "text": texts})


def _by_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return python_ready(pages).select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string").alias("html"), host.alias("host"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for every host of ``pages`` (``url``, ``html``): host, wrapper (as JSON), pattern (readable).

    Pages without a readable address share the empty host name.  Null and empty pages add nothing.
    """
    seen = _by_host(pages).where("html <> ''").select("host", "html").mapInPandas(_infer, "host string, wrapper string")
    return seen.repartition("host").sortWithinPartitions("host", "wrapper").mapInPandas(
        _unite, "host string, wrapper string, pattern string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``): page_id, url, text, n_chars.

    Blocks are lines; white space inside a block is one space.  Null or empty pages, and pages without main text, have
    an empty text.  Repeated rows stay repeated.
    """
    wrappers = stored(infer_wrappers(pages), "wrappers").select("host", "wrapper")
    chars = wrappers.agg(F.coalesce(F.sum(F.length("host") + F.length("wrapper")), F.lit(0))).first()[0]
    if chars <= BROADCAST_CHARS:
        wrappers = F.broadcast(wrappers)
    texts = _by_host(pages).join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper").mapInPandas(
        _extract, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
