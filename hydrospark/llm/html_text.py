"""Main text of web pages, by a graphical model over their element trees.

Every element holds content, none, or both. Its tag, its names and its share of
links speak for one of these, and so does what its parent holds. Messages
passed up and down the tree add up what all elements say about each one. All
weights are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import mul, truediv

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
#: Elements whose text no reader sees.
HIDDEN = {"head", "noscript", "script", "style", "template", "title"}
#: Elements that can stand in a head; any other one ends it, if no end tag did.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Elements around all of a page, which hold content and everything else.
AROUND = {"#page", "html", "body"}
#: Elements that a later one of the same group ends, if no end tag did.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"})
#: Name under which the places of all open elements but inline ones are kept.
_BLOCK = "#block"


class PageTree(HTMLParser):
    """Elements of a page in order, parents first, and its blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.chars, self.linked = ["#page"], [0], [""], [0], [0]
        self.blocks: list[tuple[int, list[str]]] = [(0, [])]
        self._open = [0]
        self._places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self._places[_BLOCK].append(0)
        self.feed(html)
        if re.match("</?[a-zA-Z]|<[!?]", self.rawdata):  # the page breaks off inside a tag or comment
            self.rawdata = ""
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![CDATA[`` are comments in HTML, whatever they contain."""
        return self.parse_bogus_comment(i, report)

    def _last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of these tags; -1 if none is open."""
        return max((self._places[tag][-1] for tag in tags if self._places[tag]), default=-1)

    def _end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        at = self._last(tags)
        if at > self._last(within):
            for node in reversed(self._open[at:]):
                self._places[self.tags[node]].pop()
                if self.tags[node] not in INLINE:
                    self._places[_BLOCK].pop()
            del self._open[at:]

    def _block(self) -> None:
        self.blocks.append((self._open[self._places[_BLOCK][-1]], []))

    def _end_head(self) -> None:
        self._end({"head"})
        self._block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self.tags[self._open[-1]] == "head":
            self._end_head()
        if tag not in INLINE:
            self._end({"p"}, {"table", "button"})
            for group in SIBLINGS:
                if tag in group:
                    self._end(group, {"ul", "ol", "dl", "table", "select"})
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.tags.append(tag)
            self.parents.append(self._open[-1])
            self.names.append(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower())
            self.chars.append(0)
            self.linked.append(0)
            self._places[tag].append(len(self._open))
            if tag not in INLINE:
                self._places[_BLOCK].append(len(self._open))
            self._open.append(len(self.tags) - 1)
        if tag not in INLINE:
            self._block()

    def handle_endtag(self, tag: str) -> None:
        self._end({tag})
        if tag not in INLINE:
            self._block()

    def handle_data(self, data: str) -> None:
        if self.tags[self._open[-1]] == "head" and data.strip():
            self._end_head()
        if self._last(HIDDEN) >= 0:
            return
        node, parts = self.blocks[-1]
        parts.append(data)
        self.chars[node] += len(data)
        self.linked[node] += len(data) * bool(self._places["a"])

    def features(self, node: int) -> list[str]:
        """What speaks for or against an element; inline ones are like the text around them."""
        if self.tags[node] in INLINE:
            return []
        tag, chars = self.tags[node], self.chars[node]
        found = ["name " + word for word in set(re.findall("[a-z]+", self.names[node]))]
        if chars and tag not in AROUND:
            links = f"links {round(2 * self.linked[node] / chars)}"
            found += [links, f"{links} in {tag}"]
        else:
            found.append("tag " + tag)
        return found

    def texts(self) -> Iterator[tuple[int, str]]:
        """Element and text of each block that has any."""
        for node, parts in self.blocks:
            if text := " ".join("".join(parts).split()):
                yield node, text


#: What an element holds: no content, content, or much of both, as a page's body does.
LABELS = range(3)


@dataclass(frozen=True)
class ContentModel:
    """Chances of features under each label, and of labels under the parent's.

    ``pairs[parent][child]`` holds the chance of a label given the parent's.
    """

    weights: dict[str, tuple[float, ...]]
    pairs: tuple[tuple[float, ...], ...]

    def content(self, page: PageTree) -> list[bool]:
        """Whether text of each element is more likely content than not, from the whole tree."""
        scaled = lambda x: [max(v / max(x), 1e-30) for v in x]
        own = []
        for node in range(len(page.tags)):
            known = [self.weights[f] for f in page.features(node) if f in self.weights]
            own.append(scaled([math.prod(w[label] for w in known) for label in LABELS]))
        sent = [[1.0] * len(LABELS)] * len(own)
        for node in range(len(own) - 1, 0, -1):
            sent[node] = [sum(map(mul, row, own[node])) for row in self.pairs]
            own[page.parents[node]] = scaled(list(map(mul, own[page.parents[node]], sent[node])))
        below = tuple(zip(*self.pairs))
        for node in range(1, len(own)):
            rest = scaled(list(map(truediv, own[page.parents[node]], sent[node])))
            own[node] = scaled([x * sum(map(mul, row, rest)) for x, row in zip(own[node], below)])
        return [x[1] > x[0] for x in own]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: Counter = Counter()
        for html, text in zip(batch.html, batch.text):
            page, wanted = PageTree(html), set(text.split("\n"))
            for_content, chars = [0] * len(page.tags), [0] * len(page.tags)
            for node, block in page.texts():
                for_content[node] += len(block) * (block in wanted)
                chars[node] += len(block)
            for node in range(len(page.tags) - 1, 0, -1):
                for_content[page.parents[node]] += for_content[node]
                chars[page.parents[node]] += chars[node]
            labels = [0 if 5 * x <= n else 1 if 5 * x >= 4 * n else 2 for x, n in zip(for_content, chars)]
            for node, label in enumerate(labels):
                seen.update((f, label) for f in ["all", *page.features(node)])
                if node:
                    seen[f"parent {labels[page.parents[node]]}", label] += 1
        yield pd.DataFrame([(f, label, n) for (f, label), n in seen.items()], columns=["feature", "label", "n"])


def fit_content_model(labelled: DataFrame) -> ContentModel:
    """Count the weights on pages (``html``) whose main ``text`` is known.

    A block is content if it is a line of that text. An element has the label
    of four fifths of its text, or holds both. What reaches the driver is one
    count for each tag and name that labelled pages use.
    """
    rows = (labelled.select("html", "text").dropna().mapInPandas(_counted, "feature string, label int, n long")
            .groupBy("feature", "label").agg(F.sum("n").alias("n")).collect())
    n = Counter({(r.feature, r.label): r.n for r in rows})
    share = lambda feature, label: (n[feature, label] + 0.05) / (n["all", label] + 1)
    features = {f for f, _ in n if f != "all" and not f.startswith("parent ")}
    given = lambda label, parent: (n[f"parent {parent}", label] + 1) / (sum(n[f"parent {parent}", x] for x in LABELS) + len(LABELS))
    return ContentModel({f: tuple(share(f, label) for label in LABELS) for f in features},
                        tuple(tuple(given(label, parent) for label in LABELS) for parent in LABELS))


def main_text(html: str | None, model: ContentModel) -> str:
    """Blocks that are more likely content than not, one a line."""
    page = PageTree(html or "")
    content = model.content(page)
    return "\n".join(text for node, text in page.texts() if content[node])


def _extracted(model: ContentModel) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url,
                                "text": [main_text(html, model) for html in batch.html]})
    return run


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Main text of each page: ``page_id``, ``url``, ``text``.

    ``pages`` has these ids and ``html``; other columns are ignored.
    Character references are decoded, and white space inside a block becomes
    one space. A null or empty page, or one without content, has an empty text.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        _extracted(model), f"page_id {kind}, url string, text string")
