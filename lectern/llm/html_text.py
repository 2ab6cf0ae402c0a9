"""Main text of web pages by wrappers inferred for each host.

A page is read as a stream of tags and texts and reduced to its fields: runs
of text blocks below the same tags, a run of several being a repeated group.
The fields of all pages of a host are aligned one page after another; fields
missing in some pages become optional, and texts that differ become slots.
The result is a regular expression without alternatives, the host's wrapper.
It tells where the host puts its varying text, which decides what is taken
from each of its pages.  Article and main tags are evidence within the wrapper:
they count if most of the varying text lies under them.

Wrappers of parts of a host merge like pages do, so each task folds the pages
that it reads and only these small wrappers are grouped, by parts of a host first.
"""

from __future__ import annotations

import functools
import hashlib
import html as entities
import itertools
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.relational import small_side
from lectern.sources import read_table, write_and_reload
from lectern.workspace import run_folder

# Elements whose content isn't text, and those that never belong to an article.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|math|object"
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "menu", "form"}
# Class and id names that mark page furniture and reader comments: one of these words,
# alone or with words that only say which part of it.
_NAMES = (
    r"(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"side-?bar|menu|nav(?:bar|igation)?|breadcrumbs?|comments?|disqus|respond|share|sharing|social|related|recommended|widget|footer|toolbar|pagination|pager|search)"
)
_PARTS = r"(?:site|page|main|top|bottom|left|right|primary|secondary|area|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|list|posts?|articles?|section|slot|thread|unit|wrap(?:per)?|\d+)"
FURNITURE_NAMES = re.compile(rf"(?:{_PARTS}[-_]+)*{_NAMES}(?:[-_]+(?:{_NAMES}|{_PARTS}))*")
# Most hosts whose wrappers a task keeps before it hands them on, and portions of a host's wrappers.
HOSTS_IN_MEMORY = 10_000
PORTIONS = 1024
LANDMARKS = {"article", "main"}
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# What an opened element closes when it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

TOKEN = re.compile(rf"<!--.*?(?:-->|$)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|([^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


def _furniture(tag: str, attributes: str, in_article: bool) -> str:
    """"sure" for page furniture, "likely" for what could also enclose the article, else empty."""
    if tag == "form":
        return "likely"
    if tag in FURNITURE or (tag == "header" and not in_article):
        return "sure"
    if tag in LANDMARKS or tag in ("html", "body") or not attributes:
        return ""
    likely = ""
    for name, a, b, c in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), (a or b or c).lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in FURNITURE_ROLES):
            return "sure"
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return "sure"
        if name in ("class", "id") and any(map(FURNITURE_NAMES.fullmatch, value.split())):
            likely = "likely"
    return likely


def _enclosing(skipped: list[dict], shown: int, landmark_shown: bool) -> set[int]:
    """Skipped elements that enclose the article: the page's only article or main tags, or most of its text."""
    total, marked = shown + sum(s["chars"] for s in skipped), sum(s["landmark"] for s in skipped)
    if landmark_shown:
        return {s["at"] for s in skipped if s["likely"] and s["main"]}
    return {s["at"] for s in skipped if s["likely"] and (s["landmark"] if marked else s["chars"] * 2 > total)}


def blocks(page: str, enclosing: frozenset[int] = frozenset()) -> list[tuple[str, str]]:
    """(path of enclosing blocks, text) of each text block outside page furniture.

    ``enclosing`` are the places of tags that look like furniture but hold the article.
    """
    found, text, stack, skipping = [], [], [], None
    skipped: list[dict] = []
    landmark_shown = False

    def end_block() -> None:
        joined = " ".join(entities.unescape("".join(text)).split())
        if joined:
            found.append(("/".join(t for t in stack if t != "p"), joined))
        text.clear()

    for at, (_, closing, tag, attributes, content) in enumerate(TOKEN.findall(page)):
        if content:
            if skipping is None:
                text.append(content)
            else:
                skipped[-1]["chars"] += len(content.strip())
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if not tag or (tag not in BLOCKS and not attributes and skipping is None):
            continue
        if tag in BLOCKS and skipping is None:
            end_block()
        if closing:
            if tag in stack:
                while stack.pop() != tag:
                    pass
                if skipping is not None and len(stack) < skipping:
                    text.clear()
                    skipping = None
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS and stack and stack[-1] == "p":
            stack.pop()
        if stack and stack[-1] in CLOSES.get(tag, ()):
            stack.pop()
            if skipping is not None and len(stack) < skipping:
                skipping = None
        furniture = skipping is None and at not in enclosing and _furniture(tag, attributes, bool(LANDMARKS & set(stack)))
        if tag in LANDMARKS and skipping is None:
            landmark_shown = True
        elif tag in LANDMARKS:
            skipped[-1] |= {"landmark": True, "main": skipped[-1]["main"] or tag == "main"}
        if tag in BLOCKS or furniture or skipping is not None:
            stack.append(tag)
            if furniture:
                skipping = len(stack)
                skipped.append({"at": at, "likely": furniture == "likely", "chars": 0, "landmark": False, "main": False})
    if skipping is None:
        end_block()
    more = _enclosing(skipped, sum(len(t) for _, t in found), landmark_shown)
    return blocks(page, enclosing | more) if more else found


def _told_apart(text: str) -> str:
    """The text itself if it is short, else a digest of the whole."""
    return text if len(text) <= 80 else hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def page_wrapper(page: str) -> list[dict]:
    """A page's own wrapper: its fields in order, runs of equal paths as repeated groups."""
    fields: list[dict] = []
    for path, text in blocks(page):
        if fields and fields[-1]["path"] == path:
            fields[-1] |= {"repeated": True, "text": None, "chars": fields[-1]["chars"] + len(text)}
        else:
            fields.append({"path": path, "repeated": False, "optional": False, "text": _told_apart(text), "chars": len(text)})
    return fields


def align(a: list[dict], b: list[dict]) -> list[dict]:
    """The wrapper that covers both: mismatches become optional fields or text slots."""
    merged: list[dict] = []
    matcher = SequenceMatcher(None, [f["path"] for f in a], [f["path"] for f in b], autojunk=False)
    for kind, a0, a1, b0, b1 in matcher.get_opcodes():
        if kind == "equal":
            for x, y in zip(a[a0:a1], b[b0:b1]):
                same = x["text"] is not None and x["text"] == y["text"]
                merged.append({"path": x["path"], "repeated": x["repeated"] or y["repeated"], "optional": x["optional"] or y["optional"], "text": x["text"] if same else None, "chars": x["chars"] + y["chars"]})
        else:
            merged += [f | {"optional": True} for f in a[a0:a1] + b[b0:b1]]
    # Optional fields of one path in a row are one repeated group.
    folded: list[dict] = []
    for f in merged:
        if folded and folded[-1]["path"] == f["path"]:
            folded[-1] |= {"repeated": True, "text": None, "chars": folded[-1]["chars"] + f["chars"], "optional": folded[-1]["optional"] and f["optional"]}
        else:
            folded.append(f)
    return folded


def _landmark(path: str) -> str:
    """The path down to its outermost article or main element; empty if there is none."""
    parts = path.split("/")
    return next(("/".join(parts[: i + 1]) for i, tag in enumerate(parts) if tag in LANDMARKS), "")


def text_regions(wrapper: list[dict]) -> list[str]:
    """Paths below which the host puts its articles.

    These are its article and main elements if they hold most of the varying
    text, else the innermost path that holds all of it.
    """
    slots = [f for f in wrapper if f["text"] is None] or wrapper
    marked = [f for f in slots if _landmark(f["path"])]
    if marked and sum(f["chars"] for f in marked) * 2 >= sum(f["chars"] for f in slots):
        return sorted({_landmark(f["path"]) for f in marked})
    # The first and the last path in order share only what all of them share.
    paths = sorted(f["path"].split("/") for f in slots) or [[]]
    shared = itertools.takewhile(lambda tags: tags[0] == tags[1], zip(paths[0], paths[-1]))
    return ["/".join(tag for tag, _ in shared)]


def main_text(page: str | None, regions: list[str] | None) -> str:
    """Text of the article: what lies in the host's regions, or all text of a page that has none of them."""
    found = blocks(page or "")
    inside = tuple(f"{region}/" for region in (regions if regions is not None else []) if region)
    chosen = [t for path, t in found if f"{path}/".startswith(inside)]
    return "\n".join(chosen or [t for _, t in found])


def _fold_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wrappers: dict[str, list[dict]] = {}

    def done() -> pd.DataFrame:
        return pd.DataFrame({"host": list(wrappers), "wrapper": [json.dumps(w) for w in wrappers.values()]})

    for batch in batches:
        for host, page in zip(batch.host, batch.html):
            own = page_wrapper(page)
            wrappers[host] = align(wrappers[host], own) if host in wrappers else own
        if len(wrappers) > HOSTS_IN_MEMORY:
            yield done()
            wrappers.clear()
    if wrappers:
        yield done()


def _merged(parts: pd.DataFrame) -> list[dict]:
    return functools.reduce(align, map(json.loads, sorted(parts.wrapper)))


def _merge_wrappers(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": [parts.host.iloc[0]], "wrapper": [json.dumps(_merged(parts))]})


def _host_regions(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"host": [parts.host.iloc[0]], "regions": [text_regions(_merged(parts))]})


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(html=[main_text(p, r) for p, r in zip(batch.html, batch.regions)]).drop(columns="regions").rename(columns={"html": "text"})


def extract_text(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """(page_id, url, text) of every page (page_id, url, html).

    Blocks are joined by line breaks; white space inside them becomes one
    space.  NULL and empty pages have an empty text.  Pages without a url
    count as one host.  Repeated rows stay, other columns are left out.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    folded = rows.select("host", "html").mapInPandas(_fold_pages, "host string, wrapper string")
    # A large host has a wrapper from every task, so these are merged in two steps.
    portion = F.pmod(F.spark_partition_id(), F.lit(PORTIONS)).alias("portion")
    merged = folded.select("*", portion).groupBy("host", "portion").applyInPandas(_merge_wrappers, "host string, wrapper string")
    regions = merged.groupBy("host").applyInPandas(_host_regions, "host string, regions array<string>")
    regions = write_and_reload(regions, f"{folder or run_folder(pages.sparkSession, 'extract_text')}/regions")
    known = rows.join(small_side(regions), "host", "left").select("page_id", "url", "html", "regions")
    ids = pages.schema["page_id"].dataType.simpleString()
    return known.mapInPandas(_texts, f"page_id {ids}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
