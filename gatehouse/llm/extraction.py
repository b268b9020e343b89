"""Main text of web pages by two passes of block rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from had has have he her his i in is it its not of on or she that the they this to was we were which with you
aber auch auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nicht sich sie sind und von war wie wird zu
au aux avec ce dans de du elle en est et il la le les mais ne ou par pas plus pour que qui se son sur un une
al como con del el ella era fue la las lo los más no para pero por que se si sin su sus una y ya
""".split())

#: Elements without readable text, and elements that hold what surrounds an article.
SILENT = frozenset("script style noscript template svg math iframe object textarea select title canvas audio video".split())
AROUND = frozenset("nav aside footer form button dialog menu".split())
ARTICLE = frozenset(["article", "main"])
#: Words in class, id or role that mark such surroundings.
AROUND_NAMES = frozenset("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget
""".split())
#: Such names on an article itself say that it is a comment or a teaser beside the page's own article.
LESSER_NAMES = frozenset("ad comment promo related reply sponsored".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Blocks shorter than this, in characters, are too short to judge by their words.
SHORT = 70
LEAST_STOP_WORDS, MOST_LINKED = 0.1, 0.4

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'<])*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    text: str
    linked: float
    inside: bool
    around: bool
    heading: bool


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page, in order, with the share of linked characters and where they stand.

    A class or id can name what a wrapper has beside its article, as in "has-sidebar". So
    <main> and the outermost <article> end a mark that only such names gave.

    A link can hold blocks. It ends with the block or paragraph in which it began, if not before.
    """
    found: list[Block] = []
    open_tags: list[tuple[str, bool, bool, bool]] = []  # name, inside an article, around it by element or role, by class or id
    count: Counter[str] = Counter()  # open tags by name
    parts: list[str] = []
    linked = 0
    in_link = heading = in_paragraph = False
    link_depth, link_in_paragraph = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, inside, around, named = open_tags[-1] if open_tags else ("", False, False, False)
            found.append(Block(text, linked / max(1, sum(map(len, parts))), inside, around or named, heading))
        parts.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    # No tag ends after the last ">", so that part is not searched for any.
    at, last = 0, html.rfind(">") + 1
    while (tag := TAG.search(html, at, last)) is not None:
        say(html[at:tag.start()])
        at = tag.end()
        if tag[2] is None:
            if tag[0].startswith("<!--") and not tag[0].endswith("-->"):
                at = len(html)
                break
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name == "a":
            in_link, link_depth, link_in_paragraph = not ends, len(open_tags), in_paragraph
        if name == "br":
            say(" ")
        if name in SILENT and not ends:
            stop = re.compile(f"</{re.escape(name)}\\s*>", re.IGNORECASE).search(html, at)
            at = stop.end() if stop else len(html)
            continue
        if name not in BLOCKS:
            continue
        close()
        in_link = in_link and not link_in_paragraph
        in_paragraph = name == "p" and not ends
        heading = name in ("h1", "h2", "h3", "h4", "h5", "h6") and not ends
        if name in VOID or name == "p" or name in ("html", "body"):
            continue
        if ends:
            while count[name]:
                closed = open_tags.pop()[0]
                count[closed] -= 1
                if closed == name:
                    break
            in_link = in_link and len(open_tags) >= link_depth
        else:
            _, inside, around, named = open_tags[-1] if open_tags else ("", False, False, False)
            roles, names = set(), set()
            for m in NAMES.finditer(tag[3]) if "=" in tag[3] else ():
                (roles if m[1].lower() == "role" else names).update(re.split(r"[^a-z]+", m[2].lower()))
            if name in ARTICLE:
                named = named and (bool(names & LESSER_NAMES) or count["article"] > 0)
            else:
                around = around or name in AROUND or name == "head" or name == "header" and not inside or bool(roles & AROUND_NAMES)
                named = named or bool(names & AROUND_NAMES)
            open_tags.append((name, inside or name in ARTICLE, around, named))
            count[name] += 1
    say(html[at:].partition("<!--")[0])
    close()
    return found


def first_pass(block: Block) -> bool | None:
    """True for article text, False for anything else, None if the block alone does not tell."""
    if block.around:
        return False
    if block.linked > MOST_LINKED:  # an article can hold linked lines, so there the neighbours decide
        return None if block.inside else False
    if len(block.text) < SHORT:
        return None
    words = LETTERS.findall(block.text.lower())
    if words and sum(w in STOP_WORDS for w in words) / len(words) >= LEAST_STOP_WORDS:
        return True
    return None if block.inside else False


def main_text(html: str) -> str:
    """The article of a page, one line for each block.

    The first pass judges blocks by link density, length and stop-word density. In the
    second, each undecided block takes the label of the nearest decided one on its side
    of the article's border; of two equally near ones a heading follows the next and any
    other block the previous. Undecided blocks without such a neighbour are text.
    """
    found = blocks(html)
    labels = [first_pass(b) for b in found]
    final = list(labels)
    for inside in (True, False):
        rows = [i for i, b in enumerate(found) if b.inside == inside and not b.around]
        before: list[tuple[int, bool] | None] = []
        last = None
        for n, i in enumerate(rows):
            if labels[i] is not None:
                last = (n, bool(labels[i]))
            before.append(last)
        last = None
        for n in range(len(rows) - 1, -1, -1):
            i = rows[n]
            if labels[i] is not None:
                last = (n, bool(labels[i]))
                continue
            near = [(abs(m[0] - n), (m[0] < n) == found[i].heading, m[1]) for m in (before[n], last) if m is not None]
            final[i] = min(near)[2] if near else True
    return "\n".join(b.text for b, label in zip(found, final, strict=True) if label)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of the column ``html`` in ``text``; empty for null or empty pages.

    A column ``text`` that is there already is replaced; all others stay.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page or "") for page in batch], dtype="object")

    return pages.withColumn("text", extract("html"))
