"""Main text of web pages, found with templates induced from each host's pages."""

from __future__ import annotations

import hashlib
import html
import itertools
import json
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from shiftpay.storage import written

# Text that stands in the same slot on this share of a host's pages belongs to its template; on a host
# of fewer than ten pages, that is all of them.
CONSTANT = 0.9
# Two pages may share a paragraph by chance or by copying, so they prove nothing.
MIN_PAGES = 3
# Elements nested deeper belong to the slot around them, unless their markup tells furniture or main text.
DEPTH = 100

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>?|<[!?][^>]*>?""", re.S)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "button", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "input", "ins", "kbd", "label", "mark", "output", "q", "rp", "rt", "ruby", "s", "samp",
          "select", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
# An element of the key ends an open element of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}

FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "fieldset"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog",
                   "alert", "menu", "menubar"}
# Words in class names and ids of what surrounds an article, wherever they stand in the name.
FURNITURE_WORDS = {"ad", "ads", "adv", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored",
                   "promo", "comment", "comments", "disqus", "cookie", "cookies", "gdpr", "newsletter", "subscribe",
                   "signup", "popup", "breadcrumb", "breadcrumbs", "pagination", "pager"}
# Words that can also name an article's subject, as in "market-share"; they tell a part only beside words for parts.
SUBJECT_WORDS = {"consent", "modal", "promotion", "recommended", "related", "respond", "share", "sharing", "skip", "social"}
PART_WORDS = {"area", "article", "articles", "bar", "block", "box", "button", "buttons", "container", "content", "entry",
              "icon", "icons", "inner", "items", "link", "links", "list", "media", "news", "page", "panel", "post", "posts",
              "reading", "section", "stories", "story", "this", "tools", "topics", "wrap", "wrapper"}
# Words that name such a part when the name starts or ends with them.
FURNITURE_ENDS = {"nav", "navbar", "navigation", "menu", "sidebar", "footer", "banner", "notice", "notices", "alert",
                  "widget", "widgets", "toolbar", "login", "search", "masthead", "header", "topbar", "reply", "replies"}
MAIN_NAMES = {"articlebody", "main"}
SENTENCE_ENDS = ".!?…。！？"


def _surrounds(words: set[str]) -> bool:
    """Whether a class name or id of these words belongs to what surrounds an article."""
    return bool(FURNITURE_WORDS & words) or (bool(SUBJECT_WORDS & words) and all(
        len(w) < 3 or w in SUBJECT_WORDS or w in PART_WORDS for w in words))


def _marks(tag: str, attributes: str, in_main: bool) -> tuple[str, str]:
    """What an element's markup says of it ('-' furniture, '+' main text, or nothing), and its label."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
    names = f"{found.get('class', '')} {found.get('id', '')}".lower().split()
    label = tag + "".join(f".{re.sub(r'[0-9]+', '', n)}" for n in names[:2])
    role = found.get("role", "").lower()
    if tag in ("article", "main") or role == "main" or found.get("itemprop", "").lower() in MAIN_NAMES:
        bare = not any(_surrounds(set(re.split(r"[-_]+", n))) for n in names)
        return ("+" if bare else "-"), label
    if tag in ("html", "body"):
        return "", label
    if (tag in FURNITURE_TAGS or role in FURNITURE_ROLES or tag == "header" and not in_main or "hidden" in found
            or re.search(r"display\s*:\s*none", found.get("style", ""))):
        return "-", label
    for name in names:
        words = [w for w in re.split(r"[-_]+", name) if w]
        if _surrounds(set(words)) or (words and words[0] not in ("has", "with", "no")
                                      and {words[0], words[-1]} & FURNITURE_ENDS
                                      and not (in_main and {"header", "banner"} & set(words))):
            return "-", label
    return "", label


class _Node:
    """A place in the page's tree; siblings with one label share it, so lists and paragraphs are one slot."""

    def __init__(self, label: str):
        self.label, self.children, self.number = label, {}, -1

    def child(self, label: str) -> _Node:
        return self.children.setdefault(label, _Node(label))

    def outline(self, numbers: list[int]) -> list:
        self.number = len(numbers)
        numbers.append(self.number)
        return [self.label, [c.outline(numbers) for c in self.children.values()]]


def parse_page(source: str) -> tuple[str, list[tuple[int, str, bool]]]:
    """The page's tree of slots as JSON, and its text blocks: slot, text, whether it is mostly links outside main text.

    A paragraph that ends like a sentence is text, however many links it has.  Furniture inside a line, such as a
    button, is a block of its own, and the line goes on after it.
    """
    root = _Node("")
    # Tag, slot, block element, inside main text, and the line (with its linked characters) that the element interrupts.
    stack = [("", root, False, False, None)]
    blocks, text, linked, links = [], [], 0, 0

    def flush() -> None:
        nonlocal linked
        if line := " ".join("".join(text).split()):
            mostly = not stack[-1][3] and 2 * linked > len(line)
            if mostly and links == 0 and line[-1] in SENTENCE_ENDS:
                mostly = next((e[0] for e in reversed(stack) if e[2]), "") != "p"
            blocks.append((stack[-1][1], line, mostly))
        text.clear()
        linked = 0

    def close(count: int) -> None:
        nonlocal links, text, linked
        while len(stack) > count:
            tag, _, block, _, line = stack[-1]
            if block:
                flush()
            stack.pop()
            links -= tag == "a"
            if line:
                text, linked = line
                text.append(" ")

    at, end = 0, len(source)
    while at < end:
        token = TOKEN.search(source, at)
        piece = source[at:token.start() if token else end]
        if piece:
            piece = html.unescape(piece)
            text.append(piece)
            linked += len(piece) * (links > 0)
        if token is None:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if not tag:
            continue
        block = tag not in INLINE
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
                if stack[i][2] and not block:
                    break
            continue
        if tag in RAW:
            over = re.compile(f"</{tag}", re.I).search(source, at)
            at = over.start() if over else end
            text.append(" " if block else "")
            continue
        if tag in VOID:
            text.append(" " if tag == "br" else "")
            if block:
                flush()
            continue
        if block:
            ended = {"p"} | CLOSES.get(tag, set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ended:
                    close(i)
                    break
                if stack[i][2]:
                    break
            flush()
        mark, label = _marks(tag, attributes, stack[-1][3])
        slot = stack[-1][1]
        telling = (mark == "-" and slot.label[:1] != "-") or (mark == "+" and not stack[-1][3])
        if (block or mark) and (len(stack) < DEPTH or telling):
            slot = slot.child(mark + label)
        line = None
        if mark == "-" and not block:
            line, text, linked = (text, linked), [], 0
        links += tag == "a"
        stack.append((tag, slot, block or bool(mark), stack[-1][3] or mark == "+", line))
    close(1)
    flush()
    outline = json.dumps(root.outline([]), ensure_ascii=False, separators=(",", ":"))
    return outline, [(slot.number, line, mostly) for slot, line, mostly in blocks]


def _numbered(outline: str) -> tuple:
    """Label, preorder number and children of every node."""
    count = itertools.count()

    def number(node: list) -> tuple:
        return node[0], next(count), [number(child) for child in node[1]]

    return number(json.loads(outline))


def match_trees(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes of two ordered trees that pair up, and their numbers.

    Two nodes pair up only with equal labels and paired parents, and siblings
    keep their order.  Siblings of one parent have different labels, so each
    has one possible partner, and the choice among them is the heaviest run of
    partners in rising order.
    """
    if a[0] != b[0]:
        return 0, []
    partners = {child[0]: (place, child) for place, child in enumerate(b[2])}
    # The heaviest run up to a last place, for the places where a longer reach adds weight.
    lasts, weights, runs = [-1], [0], [None]
    for left in a[2]:
        if left[0] not in partners:
            continue
        place, right = partners[left[0]]
        count, pairs = match_trees(left, right)
        at = bisect_left(lasts, place)
        weight = weights[at - 1] + count
        beaten = at
        while beaten < len(lasts) and weights[beaten] <= weight:
            beaten += 1
        lasts[at:beaten], weights[at:beaten], runs[at:beaten] = [place], [weight], [(pairs, runs[at - 1])]
    found, run = [(a[1], b[1])], runs[-1]
    while run:
        found += run[0]
        run = run[1]
    return weights[-1] + 1, found


def content_slots(outline: str, constant: set[int]) -> list[int]:
    """The slots that hold main text: neither furniture nor constant, and inside the main element if there is one."""
    tree = json.loads(outline)
    kept: dict[bool, list[int]] = {False: [], True: []}
    number = 0

    def walk(node: list, furniture: bool, main: bool) -> None:
        nonlocal number
        furniture, main = furniture or node[0][:1] == "-", main or node[0][:1] == "+"
        if not furniture and number not in constant:
            kept[main].append(number)
        number += 1
        for child in node[1]:
            walk(child, furniture, main)

    walk(tree, False, False)
    return kept[True] or kept[False]


def _key(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


PROFILE = StructType([StructField("outline", StringType()), StructField("shape", LongType()), StructField("page", LongType()),
                      StructField("slots", ArrayType(StructType([StructField("slot", IntegerType()),
                                                                 StructField("whole", BooleanType()),
                                                                 StructField("key", LongType())])))])
PAGE = -1  # stands for the page itself among its slots


@F.arrow_udf(PROFILE)
def page_profile(pages: pa.Array) -> pa.Array:
    """A page's outline and its hash, a hash of its longest slot, and hashes of the whole text and of each block in each slot."""
    rows = []
    for source in pages:
        outline, blocks = parse_page(source.as_py() or "")
        texts: dict[int, list[str]] = {}
        for slot, line, _ in blocks:
            texts.setdefault(slot, []).append(line)
        joined = {slot: "\n".join(lines) for slot, lines in texts.items()}
        rows.append({"outline": outline, "shape": _key(outline), "page": _key(max(joined.values(), key=len, default="")),
                     "slots": [{"slot": PAGE, "whole": True, "key": 0},
                               *({"slot": s, "whole": True, "key": _key(t)} for s, t in joined.items()),
                               *({"slot": s, "whole": False, "key": _key(t)} for s, lines in texts.items() for t in set(lines))]})
    return pa.array(rows, pa.struct([("outline", pa.string()), ("shape", pa.int64()), ("page", pa.int64()),
                                     ("slots", pa.list_(pa.struct([("slot", pa.int32()), ("whole", pa.bool_()), ("key", pa.int64())])))]))


@F.arrow_udf(ArrayType(IntegerType()))
def slots_in_template(outlines: pa.Array, templates: pa.Array) -> pa.Array:
    """For each slot of an outline, its number in the template, or null."""
    rows = []
    for outline, template in zip(outlines.to_pylist(), templates.to_pylist()):
        pairs = dict(match_trees(_numbered(outline), _numbered(template))[1])
        rows.append([pairs.get(i) for i in range(max(pairs, default=-1) + 1)])
    return pa.array(rows, pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def main_slots(outlines: pa.Array, places: pa.Array, constants: pa.Array) -> pa.Array:
    """The slots with main text, given each slot's place in the template and the template's constant places."""
    rows = []
    for outline, own, fixed in zip(outlines.to_pylist(), places.to_pylist(), constants.to_pylist()):
        fixed = set(fixed or ())
        rows.append(content_slots(outline, {i for i, place in enumerate(own) if place is not None and place in fixed}))
    return pa.array(rows, pa.list_(pa.int32()))


def host_templates(pages: DataFrame) -> DataFrame:
    """What holds main text, for every ``host`` and ``shape`` of ``pages`` (host, html).

    A shape is the hash of a page's outline, which can be long.

    ``slots`` are the slots with main text, ``places`` each slot's place in the
    host's template, and ``repeated`` the hashes of place and text of single
    blocks that stand on nearly all pages, among others that vary.

    A host's template is its most frequent outline.  Its other outlines are
    aligned with it, so that the texts of a slot are compared over all pages of
    the host.  Pages whose longest slot is equal count once, so copies of one
    article don't make it a template.  Pages are counted before outlines are
    aligned, so the alignment costs as much as the host has outlines.
    """
    profiles = written(pages.select("host", page_profile("html").alias("p")).select("host", "p.*"), "page-profiles")
    counts = written(profiles.select("host", "page", "shape", "slots").dropDuplicates(["host", "page"])
                     .select("host", "shape", F.inline("slots"))
                     .groupBy("host", "shape", "slot", "whole", "key").agg(F.count(F.lit(1)).alias("pages")), "page-slots")
    outlines = profiles.groupBy("host", "shape").agg(F.any_value("outline").alias("outline"), F.count(F.lit(1)).alias("pages"))
    templates = (outlines.groupBy("host").agg(F.max_by("outline", F.struct("pages", "outline")).alias("template")))
    aligned = written(outlines.join(templates, "host")
                      .select("host", "shape", "outline", slots_in_template("outline", "template").alias("places")), "page-outlines")
    places = aligned.select("host", "shape", F.posexplode("places").alias("slot", "place")).filter("place is not null")
    texts = (counts.filter(F.col("slot") != PAGE).join(places, ["host", "shape", "slot"])
             .groupBy("host", "place", "whole", "key").agg(F.sum("pages").alias("pages")))
    totals = counts.filter(F.col("slot") == PAGE).groupBy("host").agg(F.sum("pages").alias("total"))
    constants = (texts.join(totals, "host")
                 .filter((F.col("total") >= MIN_PAGES) & (F.col("pages") >= CONSTANT * F.col("total")))
                 .groupBy("host").agg(F.collect_set(F.when(F.col("whole"), F.col("place"))).alias("constants"),
                                      F.collect_set(F.when(~F.col("whole"), F.xxhash64("place", "key"))).alias("repeated")))
    return written(aligned.join(constants, "host", "left")
                   .select("host", "shape", "places", F.coalesce("repeated", F.array().cast("array<bigint>")).alias("repeated"),
                           main_slots("outline", "places", "constants").alias("slots")), "page-templates")


BLOCK = StructType([StructField("slot", IntegerType()), StructField("text", StringType()),
                    StructField("links", BooleanType()), StructField("key", LongType())])


@F.arrow_udf(StructType([StructField("shape", LongType()), StructField("blocks", ArrayType(BLOCK))]))
def parsed(pages: pa.Array) -> pa.Array:
    found = [parse_page(p.as_py() or "") for p in pages]
    kind = pa.list_(pa.struct([("slot", pa.int32()), ("text", pa.string()), ("links", pa.bool_()), ("key", pa.int64())]))
    return pa.StructArray.from_arrays(
        [pa.array([_key(outline) for outline, _ in found], pa.int64()),
         pa.array([[{"slot": s, "text": t, "links": x, "key": _key(t)} for s, t, x in b] for _, b in found], kind)], ["shape", "blocks"])


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    Blocks stand in page order, one on a line, with character references decoded
    and white space turned into single blanks.  What surrounds the article is
    left out: parts that the markup names as menus, adverts, comments and the
    like, blocks of links outside the main element, and text that stands in the
    same slot on nearly all pages of the host.  Null, empty and text-less pages give an
    empty text; pages without a readable url are treated as one host.  Every row
    gives one row; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    templates = host_templates(pages)
    chosen = F.filter("blocks", lambda b: F.array_contains("slots", b.slot) & ~b.links & ~F.coalesce(
        F.array_contains("repeated", F.xxhash64(F.get("places", b.slot), b.key)), F.lit(False)))
    return (pages.select("page_id", "url", "host", parsed("html").alias("p")).select("page_id", "url", "host", "p.*")
            .join(templates, ["host", "shape"], "left")
            .select("page_id", "url",
                    F.coalesce(F.array_join(F.transform(chosen, lambda b: b.text), "\n"), F.lit("")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
