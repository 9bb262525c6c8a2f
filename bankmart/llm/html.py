"""Main text of web pages by wrappers that are inferred from the pages of each host.

A page is a stream of tags and texts.  The streams of a host are aligned one
after another into an expression without alternatives: parts that some page lacks
become optional, parts that follow themselves become repeated groups, and texts
that differ become slots.  Texts that stay the same on every page are constants of
the template.  From this follows, for each layout of the host (pages with the same
slots), which slots hold the article: where the pages name it, those inside an
``article`` or ``main`` element, and elsewhere the element with the most text,
where groups that come and go count more than what every page has once.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What may stand in a tag.  A "<" outside quotes begins a new one, so a tag that is never closed is not read to the end of the page.
_INSIDE = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|template|noscript|svg|iframe|select)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_INSIDE})>|<[!?][^<>]*>",
    re.S | re.I,
)
_TAG_START = re.compile("<[a-zA-Z/!]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: A name such as has-sidebar says what an element has or lacks, not what it is.
_FEATURE = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
_SPACE = re.compile(r"\s+")
#: Elements that do not interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold the article.
TEMPLATE_TAGS = frozenset("nav footer aside form button head menu dialog".split())
#: Words in the class, id or role of elements around, but not in, the article.
TEMPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related
    replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Elements whose start ends an open one of the same kind.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: A text on this many pages of a host, always the same, belongs to the template.
CONSTANT_PAGES = 5
#: That holds if the texts that do change make up this share of a page; otherwise its pages are copies.
CHANGING_SHARE = 0.2


def _digest(path: str, text: str) -> str:
    return hashlib.blake2b(f"{path} {text}".encode("utf-8", "replace"), digest_size=9).hexdigest()


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """The path and the text of every block of a page, in page order.

    A path names the open block elements; a name with one of ``TEMPLATE_WORDS`` shows it.
    """
    # an inline element has an empty label unless a name makes it a block
    open_: list[tuple[str, str]] = []
    path, parts, at = "", [], 0

    def text() -> str:
        return _SPACE.sub(" ", html.unescape("".join(parts))).strip()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        closes, inline = bool(token[2]), name in INLINE
        label, depth = name, None
        if closes:
            depth = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
            if inline and (depth is None or not open_[depth][1]):
                if depth is not None:
                    del open_[depth]
                continue
        elif token[4]:
            names = " ".join(filter(None, (x for m in _NAMES.findall(token[4]) for x in m))).lower()
            words = set(_WORD.findall(_FEATURE.sub(" ", names))) if names else set()
            label += "".join("." + w for w in sorted(TEMPLATE_WORDS & words)) + (".main" if "main" in words else "")
        if inline and not closes and label == name:
            if name not in VOID:
                open_.append((name, ""))
            continue
        if parts and (found := text()):
            yield path, found
        parts = []
        if name in VOID:
            continue
        if closes:
            if depth is not None:
                del open_[depth : depth + 1 if inline else None]
        else:
            last = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] not in INLINE), None)
            if last is not None and (open_[last][0] in _SIBLINGS.get(name, ()) or open_[last][0] == "p" and name in _ENDS_PARAGRAPH):
                del open_[last:]
            open_.append((name, label))
        path = "/".join(label for _, label in open_ if label)
    if at < len(page):
        rest = page[at:]
        parts.append(rest[: rest.rfind("<")] if _TAG_START.search(rest, rest.rfind(">") + 1) else rest)
    if parts and (found := text()):
        yield path, found


@dataclass
class Wrapper:
    """A union-free expression: its slots in order, each a path that may be optional or repeated."""

    slots: list[str] = field(default_factory=list)
    optional: set[str] = field(default_factory=set)
    repeated: set[str] = field(default_factory=set)
    #: Of each slot: characters, pages, and as long as they are always the same: a digest of its text, and how often it follows itself.
    texts: dict[str, list] = field(default_factory=dict)
    #: Digests of the texts that all pages have in the same slot, and the number of pages.
    constants: list[str] = field(default_factory=list)
    pages: int = 0

    @staticmethod
    def of_page(page: str) -> Wrapper:
        out = Wrapper()
        for path, text in blocks(page):
            digest = _digest(path, text)
            out.constants.append(digest)
            if path in out.texts:
                # what comes between two uses of a slot repeats with it
                out.repeated.update(out.slots[out.slots.index(path) :])
                seen = out.texts[path]
                seen[0], seen[2], seen[3] = seen[0] + len(text), None, seen[3] + 1
            else:
                out.slots.append(path)
                out.texts[path] = [len(text), 1, digest, 1]
        out.constants = list(dict.fromkeys(out.constants))
        out.pages = int(bool(out.slots))
        return out

    def align(self, other: Wrapper) -> None:
        """Generalise this wrapper so that it also matches what ``other`` matches."""
        if other.pages:
            theirs = set(other.constants)
            self.constants = [c for c in self.constants if c in theirs] if self.pages else list(other.constants)
            self.pages += other.pages
        if self.slots != other.slots:
            if not self.slots:
                self.slots = list(other.slots)
            else:
                merged: list[str] = []
                for kind, a, b, c, d in SequenceMatcher(None, self.slots, other.slots, autojunk=False).get_opcodes():
                    merged += self.slots[a:b]
                    if kind != "equal":
                        self.optional.update(self.slots[a:b], other.slots[c:d])
                        merged += other.slots[c:d]
                self.slots = list(dict.fromkeys(merged))
        self.optional |= other.optional
        self.repeated |= other.repeated
        for path, (length, pages, text, times) in other.texts.items():
            seen = self.texts.setdefault(path, [0, 0, text, times])
            seen[0], seen[1] = seen[0] + length, seen[1] + pages
            if seen[2] != text:
                seen[2] = None
            if seen[3] != times:
                seen[3] = None

    def facts(self) -> dict[str, list]:
        """Of each slot: characters on a page that has it, whether it repeats unchanged on many pages, and whether it comes and goes.

        It does if some pages lack it, or if it belongs to a group that pages repeat more or less often.
        """
        return {
            p: [n / pages, text is not None and pages >= CONSTANT_PAGES, p in self.optional or p in self.repeated and times is None]
            for p, (n, pages, text, times) in self.texts.items()
        }

    def template(self) -> list[str]:
        """Digests of the texts that belong to the template because many pages have them, and none lacks them."""
        return self.constants if self.pages >= CONSTANT_PAGES else []

    def dump(self) -> str:
        return json.dumps([self.slots, sorted(self.optional), sorted(self.repeated), self.texts, self.constants, self.pages])

    @staticmethod
    def load(text: str) -> Wrapper:
        slots, optional, repeated, *rest = json.loads(text)
        return Wrapper(slots, set(optional), set(repeated), *rest)


def article(slots: dict[str, list]) -> frozenset[str]:
    """The slots of a layout that hold the article, from their ``Wrapper.facts``.

    They lie in an ``article`` or ``main`` element if the layout has one, or else in
    the element that directly holds most of the text; what comes and goes counts twice,
    because an article varies in its parts and a template does not.  What the template marks as
    something else, or repeats unchanged on many pages beside the article, is left out.
    """
    own = [p for p in slots if not _is_template(p)]
    for mark in ("article", "main"):
        inside = [p for p in own if _start(p, mark) is not None]
        if not inside:
            # names around the longest text describe the page, not its article
            inside = [p for p in slots if (k := _start(p, mark)) is not None and not _is_template(p, k)]
            inside = inside if sum(slots[p][0] for p in inside) > sum(slots[p][0] for p in own) else []
        if inside:
            return frozenset(inside)
    changing = [p for p in own if not slots[p][1]]
    # where pages are copies of each other, their article repeats as well
    if sum(slots[p][0] for p in changing) >= CHANGING_SHARE * sum(slots[p][0] for p in own):
        own = changing
    sizes: dict[str, float] = {}
    for path in own:
        parent = path.rpartition("/")[0]
        sizes[parent] = sizes.get(parent, 0) + slots[path][0] * (2 if slots[path][2] else 1)
    if not sizes:
        return frozenset()
    root = max(sizes, key=lambda k: (sizes[k], k))
    return frozenset(p for p in own if p == root or p.startswith(f"{root}/") or not root)


def _without_template(found: list[tuple[str, str]], template: frozenset[str]) -> list[tuple[str, str]]:
    """The blocks of an article without those that the template puts between them, unless hardly anything else is left."""
    own = [(path, text) for path, text in found if _digest(path, text) not in template]
    return own if sum(len(t) for _, t in own) >= CHANGING_SHARE * sum(len(t) for _, t in found) else found


def _start(path: str, mark: str) -> int | None:
    """The place in a path of its first ``article`` or ``main`` element."""
    return next((k for k, x in enumerate(path.split("/")) if x.split(".")[0] == mark or mark == "main" and x.endswith(".main")), None)


def _is_template(path: str, named: int = 0) -> bool:
    """Whether a path leads through the template; names count from place ``named`` on, and never on the whole page."""
    names = [x.split(".") for x in path.split("/")]
    inside = next((k for k, n in enumerate(names) if n[0] == "article"), len(names))
    return any(
        n[0] in TEMPLATE_TAGS or k >= named and n[0] not in ("html", "body") and TEMPLATE_WORDS.intersection(n[1:]) or n[0] == "header" and k < inside
        for k, n in enumerate(names)
    )


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a partition."""
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            wrappers.setdefault(host, Wrapper()).align(Wrapper.of_page(page or ""))
    yield _rows(wrappers, Wrapper.dump)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the wrappers of a host."""
    wrappers: dict[str, Wrapper] = {}
    for batch in batches:
        for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            wrappers.setdefault(host, Wrapper()).align(Wrapper.load(text))
    yield _rows(wrappers, lambda w: json.dumps([[w.facts(), w.template()], w.dump()]))


def _rows(wrappers: dict[str, Wrapper], show) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array(map(show, wrappers.values()), pa.string())], ["host", "wrapper"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    @lru_cache(1000)
    def known(facts: str) -> tuple[dict[str, list], frozenset[str]]:
        slots, template = json.loads(facts)
        return slots, frozenset(template)

    @lru_cache(10_000)
    def of_layout(facts: str, paths: frozenset[str]) -> tuple[frozenset[str], frozenset[str]]:
        """The slots of the article, and the template's texts where no element marks the article."""
        slots, template = known(facts)
        marked = any(_start(p, mark) is not None for p in paths for mark in ("article", "main"))
        return article({p: slots[p] for p in sorted(paths)}), frozenset() if marked else template

    for batch in batches:
        texts = []
        for page, facts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            found = list(blocks(page or ""))
            if facts:
                slots, template = of_layout(facts, frozenset(p for p, _ in found))
            else:
                slots, template = article(Wrapper.of_page(page or "").facts()), frozenset()
            inside = [(path, text) for path, text in found if path in slots]
            texts.append(" ".join(text for _, text in (_without_template(inside, template) if template else inside)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _host() -> Column:
    """The host of a URL, or an empty text."""
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, facts, wrapper`` for every host of ``pages`` (``url, html``): what is known of its slots and constants, and the whole expression, both as JSON.

    Pages without a host have no template in common and are left out.

    Each task aligns its own pages first, so a host with many pages sends one
    small wrapper for each task.
    """
    partial_wrappers = pages.select(_host(), "html").where("host <> ''").mapInArrow(_infer, "host string, wrapper string")
    combined = partial_wrappers.repartition("host").mapInArrow(_combine, "host string, wrapper string")
    return combined.select("host", F.get_json_object("wrapper", "$[0]").alias("facts"), F.get_json_object("wrapper", "$[1]").alias("wrapper"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the article of every page (``page_id, url, html``).

    Character references are decoded, white space inside a block becomes one space,
    and the blocks are joined by one space.  A NULL or empty page, or one without an
    article, gives an empty text.  A page without a host is judged by itself.
    """
    wrappers = infer_wrappers(pages).select(F.col("host").alias("_host"), "facts")
    id_type = pages.schema["page_id"].dataType.simpleString()
    placed = pages.select("page_id", "url", "html", _host()).join(wrappers, F.col("host") == F.col("_host"), "left")
    return placed.select("page_id", "url", "html", "facts").mapInArrow(_extract, f"page_id {id_type}, url string, text string")


def extract_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    texts = extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
