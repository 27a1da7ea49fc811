"""The main text of web pages by two passes over their blocks.

The first pass decides clear cases: blocks in menus, footers, forms and the like are left out, and outside the article also
those made mostly of links; long blocks are text, and shorter ones if they have the usual share of stop words. The second pass
gives every other block, mostly a short one, the label of the nearest decided block in the same part of the page. On a page
without any decided block, as in a language whose stop words are not known, whole sentences are text.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from pyspark.sql import functions as F

from tidewater.llm.batches import with_text_columns
from tidewater.sources.tables import read_table

# Elements whose content is never text, up to their end tag.
SILENT = "script|style|noscript|template|svg|math|iframe|object|textarea|select|button|title|canvas|audio|video"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({SILENT})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*>?", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
HOLDERS = BLOCKS - frozenset("p hr li dd dt tr td th tbody thead tfoot h1 h2 h3 h4 h5 h6".split())  # their end tags matter
ASIDE = frozenset(("nav", "footer", "aside", "form", "menu", "dialog", "head"))
STORY = frozenset(("article", "main"))
# Words in class names, ids and roles that mark what stands beside the text.
BESIDE = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie
cookies disclaimer footer menu menubar modal nav navbar navigation newsletter notice notices notification pagination popup
promo promotion related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Frequent words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a and as at be by for from in is it of on or that the this to was with
das dem den der des die ein eine ist mit nicht sich und von zu
au aux avec dans de des du en est et la le les par pas pour que qui sur un une
al con del el es las lo los no por se una y""".split())
LONG, SHORT = 140, 40  # letters; a Chinese or Japanese character says as much as three
DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
SENTENCE = re.compile(r"[.!?…。！？।؟][\"'»”’)」』]*$")
STOP_SHARE, LINK_SHARE = 0.1, 0.5


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    part: int  # the article, or whatever else the block stands in
    beside: bool
    story: bool
    marks: int  # elements around it whose names mark them as beside the text
    outer: int  # those of them around the whole article
    article: bool  # in an article element, not only in main


def split_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order, with character references decoded and blanks made single."""
    blocks: list[Block] = []
    # Element, beside the text, in an article, part, marks, marks around the article.
    held: list[tuple[str, bool, bool, int, int, int]] = [("", False, False, 0, 0, 0)]
    words: list[tuple[str, bool]] = []
    own_beside, own_mark, link, parts, at = False, False, 0, 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(w for w, _ in words)).split())
        if text:
            linked = " ".join(html.unescape("".join(w for w, in_link in words if in_link)).split())
            _, beside, story, part, marks, outer = held[-1]
            blocks.append(Block(text, len(linked), part, beside or own_beside, story, marks + own_mark, outer,
                                any(h[0] == "article" for h in held)))
        words.clear()

    for m in MARKUP.finditer(page):
        if m.start() > at:
            words.append((page[at:m.start()], link > 0))
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            link = 0 if m[2] else 1
        elif name == "br":
            words.append((" ", link > 0))
        elif name in BLOCKS:
            close()
            link, own_beside, own_mark = 0, False, False
            if m[2]:
                if any(h[0] == name for h in held):
                    while held.pop()[0] != name:
                        pass
                continue
            _, beside, story, part, marks, outer = held[-1]
            names = {w for value in NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", value.lower())} if m[4] else set()
            aside = name in ASIDE or (name == "header" and not story)
            # An article inside another one is a comment or a teaser, so its names count.
            plain = name in ("html", "body", "main") or name == "article" and all(h[0] != "article" for h in held)
            mark = bool(names & BESIDE) and not plain
            if name in HOLDERS:
                if name in STORY:
                    parts += 1
                    part, story = parts, True
                    if plain:
                        outer = marks
                held.append((name, beside or aside, story, part, marks + mark, outer))
            else:
                own_beside, own_mark = aside, mark
    words.append((page[at:], link > 0))
    close()
    return settle_marks(blocks)


def settle_marks(blocks: list[Block]) -> list[Block]:
    """``blocks`` with marked ones set beside the text. Marks around the whole article, as of a wrapper named no-sidebar,
    say nothing; the article is the least marked one that holds text."""
    if not any(b.marks for b in blocks):
        return blocks
    inner = [b for b in blocks if b.story and not b.beside and b.marks == b.outer]
    free = 0
    if inner and any(b.outer for b in inner):
        free = min([b.outer for b in inner if decide(b, True)] or [b.outer for b in inner])
    return [b._replace(beside=b.beside or b.marks > free) for b in blocks]


def length(text: str) -> int:
    """Length in letters."""
    return len(text) if text.isascii() else len(text) + 2 * len(DENSE.findall(text))


def decide(block: Block, in_story: bool, in_article: bool = False) -> bool | None:
    """Whether a block is text, or None if it cannot be told by itself. ``in_story``: the page has an article or main
    element; ``in_article``: it has an article element, so the rest of main is not the article."""
    size = len(block.text)
    if block.beside or in_story and not block.story:
        return False
    if block.linked > LINK_SHARE * size:  # in the article a linked heading or a list of references
        return None if block.article or block.story and not in_article else False
    size = length(block.text)
    if size < SHORT:
        return None
    if size >= LONG:
        return True
    words = [w.strip(".,;:!?\"'()%#*$&|").lower() for w in block.text.split()]
    share = sum(w in STOP_WORDS for w in words) / len(words)
    return True if share >= STOP_SHARE else None


def main_text(page: str) -> str:
    """The blocks of the main text, one per line."""
    blocks = split_blocks(page)
    in_story = any(b.story and not b.beside for b in blocks)
    in_article = any(b.article and not b.beside for b in blocks)
    first = [decide(b, in_story, in_article) for b in blocks]
    if not in_story and True not in first:
        first = [True if d is None and length(b.text) >= SHORT and SENTENCE.search(b.text) else d for b, d in zip(blocks, first)]
    kept = []
    near: list[list[tuple[int, bool] | None]] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        seen: list[tuple[int, bool] | None] = [None] * len(blocks)
        for i in order:
            if first[i] is not None and not blocks[i].beside:
                last[blocks[i].part] = (i, first[i])
            seen[i] = last.get(blocks[i].part)
        near.append(seen)
    for i, block in enumerate(blocks):
        label = first[i]
        if label is None:
            found = [n for n in (near[0][i], near[1][i]) if n]
            # Of two equally near blocks the one that is text decides; without any, an article's blocks are text.
            label = min(found, key=lambda n: (abs(n[0] - i), not n[1]))[1] if found else block.story
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text; empty for null or empty pages and for pages without any. Repeated rows stay;
    a column named ``text`` is replaced."""
    fields = StructType([StructField("text", StringType(), False)])
    return with_text_columns(pages, fields, lambda found: [[main_text(p) for p in found]], html_column)


def page_texts(spark, base: str) -> DataFrame:
    """The main text of every page."""
    found = extract_main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
