"""Main text of web pages by tag-path ratios.

Every piece of text belongs to the path of tags, with their class names, that leads
to it.  Each path's share of the page's text outside links and of its punctuation
are fused into one score; what is called like page furniture hardly counts.
Scores are smoothed by adding them up in containers: the innermost container that
holds most of the page's score is the article, and what it holds stays with it, short
titles included, but for furniture and lists of links that fall short of a
threshold.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag whose quoted attributes may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page; their content is not parsed.
RAW = set("script style title textarea noscript template iframe svg".split())
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
#: A start tag that ends an open element of the second group, up to the container in the third.
CLOSES = {
    **dict.fromkeys(BLOCKS - {"html", "body", "head"}, ({"p"}, BLOCKS - {"p"})),
    "li": ({"li", "p"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd", "p"}, {"dl"}),
    "dd": ({"dt", "dd", "p"}, {"dl"}),
    "td": ({"td", "th", "p"}, {"tr", "table"}),
    "th": ({"td", "th", "p"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: Blocks that hold text rather than other blocks.
TEXT_BLOCKS = set("p li td th dt dd pre blockquote caption figcaption summary legend address h1 h2 h3 h4 h5 h6".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Page furniture by tag, and by words in class, id or role.
FURNITURE_TAGS = set("nav footer aside form button select menu dialog head".split())
FURNITURE_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|menu|nav|navbar|navigation|breadcrumbs?|sidebar|aside|footer"
    r"|masthead|site-header|page-header|topbar|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|sharing|social"
    r"|related|recommended|comments?|comment-list|respond|disqus|replies|widget|toolbar|pagination|pager|contentinfo|complementary)(?:$|[-_\s])",
    re.IGNORECASE,
)
PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")
#: What text in furniture counts, and the share of the best container's score that it needs.
FURNITURE_WEIGHT, THRESHOLD = 0.02, 0.5
#: A block is a list of links if these hold so much of its text.
LINK_SHARE = 0.8


class Step(NamedTuple):
    """An element in a path; elements with the same tag and names are alike."""

    tag: str
    names: str = ""
    furniture: bool = False


Path = tuple[Step, ...]


def _step(name: str, attributes: str, parent: str) -> Step:
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    furniture = name in FURNITURE_TAGS or name == "header" and parent in ("", "html", "body") or bool(names and FURNITURE_NAMES.search(names))
    return Step(name, names, furniture)


def _pieces(page: str) -> Iterator[tuple[int, Path, str]]:
    """(block number, path, text) in page order."""
    path: list[Step] = []
    block = at = 0
    while True:
        tag = MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            yield block, tuple(path), text
        if not tag:
            return
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in BLOCKS:
            block += 1
        if tag[1]:
            if any(step.tag == name for step in path):
                while path.pop().tag != name:
                    pass
        elif name == "br":
            yield block, tuple(path), " "
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            closed, within = CLOSES.get(name, ((), ()))
            for k in range(len(path) - 1, -1, -1):
                if path[k].tag in closed:
                    del path[k:]
                    break
                if path[k].tag in within:
                    break
            path.append(_step(name, tag[3], path[-1].tag if path else ""))


def _content_paths(pieces: list[tuple[int, Path, str]]) -> set[Path]:
    """The paths that belong to the article."""
    length, marks, linked = (defaultdict(float) for _ in range(3))
    for _, path, text in pieces:
        n = len(text.strip())
        if any(step.tag == "a" for step in path):
            linked[path] += n
            length[path] += 0
        else:
            length[path] += n
            marks[path] += len(PUNCTUATION.findall(text))
    weight = {p: FURNITURE_WEIGHT if any(step.furniture for step in p) else 1.0 for p in length}
    all_length = sum(length[p] * w for p, w in weight.items()) or 1
    all_marks = sum(marks[p] * w for p, w in weight.items()) or 1
    fused = {p: w * (length[p] / all_length + marks[p] / all_marks) for p, w in weight.items()}

    below, plain, links = (defaultdict(float) for _ in range(3))
    for path, score in fused.items():
        for k in range(len(path) + 1):
            below[path[:k]] += score
            plain[path[:k]] += length[path]
            links[path[:k]] += linked[path]
    inner = defaultdict(list)
    for path in below:
        if path:
            inner[path[:-1]].append(path)
    best: Path = ()
    while True:
        # A container with a heading of its own is the article, not a frame around it.
        if any(p[-1].tag in HEADINGS for p in inner[best]):
            break
        frames = [p for p in inner[best] if p[-1].tag in BLOCKS - TEXT_BLOCKS and below[p] > THRESHOLD * below[best]]
        if not frames:
            break
        best = max(frames, key=below.get)

    def stays(path: Path) -> bool:
        if path[: len(best)] != best:
            return fused[path] >= THRESHOLD * max(below[best], 1e-9)
        for k in range(len(best) + 1, len(path) + 1):
            part = path[:k]
            menu = part[-1].tag in BLOCKS - TEXT_BLOCKS and links[part] > LINK_SHARE * (plain[part] + links[part])
            if (part[-1].furniture or menu) and below[part] < THRESHOLD * below[best]:
                return False
        return True

    return {p for p in fused if stays(p)}


def main_text(page: str) -> str:
    """The article's blocks in page order, two line feeds between them."""
    pieces = list(_pieces(page))
    content = _content_paths(pieces) if pieces else set()
    blocks: dict[int, list[str]] = defaultdict(list)
    for block, path, text in pieces:
        if path in content:
            blocks[block].append(text)
    joined = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n\n".join(b for b in joined if b)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    A null, empty or text-free page gives an empty text.  Repeated rows and
    null ids are kept; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
            out = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(out, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
