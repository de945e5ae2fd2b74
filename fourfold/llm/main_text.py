"""The main text of web pages, without what their site repeats around it.

The pages of a host are merged into one style tree. For each branch (an element with its class, below its
parents) it tells how much the content differs between pages, as the entropy of the branch's texts over the
pages of the site. Menus, notices and adverts repeat, so their branches have little entropy and are removed
from every page, and so is a single text that stands in its branch on most pages, inside articles too. What the
markup itself declares as a menu, footer, form, comment section and the like goes as well. Where a page marks its
article, only branches inside it can be main text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fourfold.sources.workspace import checkpointed, new_folder

#: Branches and texts below this share of the greatest possible entropy are removed.
LEAST_ENTROPY = 0.35
#: A marked article is likely to be main text: its branches count as if so many further pages said something else there.
MARKED_PAGES = 1

_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that hold no text for readers, and those that hold none of the article.
_UNSEEN = frozenset("script style noscript template head title svg iframe object textarea select button canvas audio video".split())
_AROUND = frozenset("nav footer aside form menu dialog".split())
#: Words in class names, ids and roles of the parts around an article.
_AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "login menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a block of their own; all others run on inside one.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: What a new element of a kind closes if it is still open.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


def page_blocks(page: str) -> list[tuple[str, tuple[str, ...], str]]:
    """The blocks of text of a page in order, each with its part and the branches above it.

    The part is ``article`` or ``main`` inside such an element, ``around`` in what the markup declares as
    something else, and empty where it tells nothing.
    """
    stack = [("", "", "", False)]  # name, branch, part, unseen
    out: list[tuple[str, tuple[str, ...], str]] = []
    parts: list[str] = []
    at = 0

    def flush() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            out.append((stack[-1][2], tuple(dict.fromkeys(s[1] for s in stack if s[1])), text))

    def close(name: str) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == name:
                del stack[i:]
                return
            if name not in ("body", "html") and stack[i][0] in ("article", "main", "table") and name in ("p", "li", "td", "th", "tr", "dt", "dd"):
                return

    while at < len(page):
        mark = page.find("<", at)
        found = _MARKUP.match(page, mark) if mark >= 0 else None
        if found is None:
            end = len(page) if mark < 0 else mark + 1
            if not stack[-1][3]:
                parts.append(html.unescape(page[at:end]))
            at = end
            continue
        if mark > at and not stack[-1][3]:
            parts.append(html.unescape(page[at:mark]))
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name in _BLOCKS:
            flush()
        elif name == "br":
            parts.append(" ")
        if found[1]:
            close(name)
            continue
        if name in _VOID or found[3].endswith("/") and name not in _BLOCKS and name not in _UNSEEN:
            continue
        if name in _BLOCKS:
            close("p") if stack[-1][0] == "p" or any(s[0] == "p" for s in stack[-4:]) else None
            for other in _CLOSES.get(name, ()):
                if any(s[0] == other for s in stack[-6:]):
                    close(other)
        if name in ("script", "style", "textarea", "title"):
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            stack.append((name, "", stack[-1][2], True))
            continue
        names = " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(found[3])))) if found[3] else ""
        _, branch, part, unseen = stack[-1]
        words = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
        # Class names of the whole page, or of its article, tell what else is there: "has-comments", "content-sidebar".
        holds_all = name in ("html", "body", "main") or name == "article" and all(s[0] != "article" for s in stack)
        if name in _AROUND or words & _AROUND_NAMES and not holds_all or name == "header" and part not in ("article", "main"):
            part = "around"
        elif name == "header":
            part = "article header"
        elif part == "article header" and name in _HEADINGS:
            part = "article"
        elif name in ("article", "main") and part in ("", "main"):
            part = name
        if name in _BLOCKS:
            branch = f"{branch}/{name}" + (f".{'.'.join(sorted(names.split()))}" if names else "")
        stack.append((name, branch, part, unseen or name in _UNSEEN or bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", found[3]))))
    flush()
    return out


def _digest(texts: list[str]) -> int:
    return int.from_bytes(hashlib.md5("\n".join(texts).encode()).digest()[:8], "big", signed=True)


def _text_key(branch: str, text: str) -> str:
    return f"{branch}\n{_digest([text])}"


def style_trees(pages: DataFrame, host: str = "host", page: str = "html") -> DataFrame:
    """``host`` and ``repeated``: the branches of its style tree whose content hardly differs between pages, and
    the single texts that most pages have in a branch, as branch and digest.

    Texts are counted by host, branch and content before anything is brought together, so a host with most of
    the pages is spread over many tasks. Pages with the same article count as one.
    """
    kind = pa.struct([("page", pa.int64()), ("found", pa.list_(pa.struct([("branch", pa.string()), ("content", pa.int64()), ("whole", pa.bool_())])))])

    @arrow_udf("struct<page:bigint,found:array<struct<branch:string,content:bigint,whole:boolean>>>")
    def branches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for p in batch.to_pylist():
                blocks = page_blocks(p or "")
                texts: dict[str, list[str]] = {}
                for _, above, text in blocks:
                    for branch in above:
                        texts.setdefault(branch, []).append(text)
                single = {(above[-1], text) for _, above, text in blocks if above}
                said = [text for part, _, text in blocks if part in ("article", "main")] or [text for *_, text in blocks]
                out.append({"page": _digest(said), "found": [{"branch": b, "content": _digest(t), "whole": True} for b, t in texts.items()]
                            + [{"branch": b, "content": _digest([t]), "whole": False} for b, t in single]})
            yield pa.array(out, kind)

    seen = pages.select(F.col(f"`{host}`").alias("host"), branches(F.col(f"`{page}`")).alias("tree")).select("host", "tree.page", F.inline("tree.found"))
    same = seen.groupBy("host", "branch", "content", "whole").agg(F.count_distinct("page").alias("n"))
    same = checkpointed(same.where(F.col("whole") | (F.col("n") > 1)))
    total = same.where("whole").groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("alike"))
    pages_told = F.col("pages") + F.when(F.col("branch").rlike(r"/(article|main)(?![a-z0-9])"), MARKED_PAGES).otherwise(0)
    total = total.where("pages > 1").withColumn("most", pages_told * F.log(pages_told))
    low = total.where(1 - F.col("alike") / F.col("most") < LEAST_ENTROPY).select("host", "branch")
    # The entropy that the branch would have if all its other texts differed.
    often = same.where(~F.col("whole")).join(total, ["host", "branch"]).where(1 - F.col("n") * F.log("n") / F.col("most") < LEAST_ENTROPY)
    low = low.unionByName(often.select("host", F.concat_ws("\n", "branch", F.col("content").cast("string")).alias("branch")))
    return low.groupBy("host").agg(F.collect_set("branch").alias("repeated"))


def keep_main(blocks: list[tuple[str, tuple[str, ...], str]], repeated: set[str]) -> list[str]:
    """The texts of the blocks that are main text.

    These are the articles of a page, unless more text stands beside them in its main element, as where articles are only
    teasers. A heading that many pages share stays where the text below it does.
    """
    sizes = {inside: sum(len(text) for part, _, text in blocks if part == inside) for inside in ("article", "main")}
    for inside in (*sorted(sizes, key=sizes.get, reverse=True), ""):
        some = [(above, text) for part, above, text in blocks if part == inside]
        if some:
            out, kept = [], False
            for above, text in reversed(some):
                own = above[-1:]
                heading = bool(own) and own[0].rpartition("/")[2].partition(".")[0] in _HEADINGS
                again = bool(own) and (own[0] in repeated or _text_key(own[0], text) in repeated)
                kept = not any(b in repeated for b in above[:-1]) and (not again or heading and kept)
                if kept:
                    out.append(text)
            return out[::-1]
    return []


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole page in ``out``: its blocks in order, joined by line breaks.

    Character references are decoded and white space inside a block becomes one space. A null page has an empty
    text; pages without a host form one site. A column named ``out`` is replaced.
    """
    site = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != out]).alias("_row"), F.col(f"`{page}`").alias("_page"), site.alias("host"))

    @arrow_udf("string")
    def extracted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, low in batches:
            yield pa.array(["\n".join(keep_main(page_blocks(t or ""), set(x or ()))) for t, x in zip(texts.to_pylist(), low.to_pylist())], pa.string())

    # Stored first, so that the planner knows its size: pages are dealt by host only where the trees are too large to send around.
    trees = new_folder(pages.sparkSession, "style-trees")
    style_trees(rows, "host", "_page").write.parquet(trees)
    joined = rows.join(pages.sparkSession.read.parquet(trees), "host", "left")
    return joined.select("_row.*", extracted("_page", "repeated").alias(out))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
