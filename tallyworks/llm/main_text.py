"""Extract the main text of web pages.

Markup that says what a part of a page is decides first: an article or main element is kept, and
menus, forms, adverts and the like are dropped anywhere. What is left of every page is then compared
across the pages of its host. Long runs of words that a large part of the host's distinct pages
hold are boilerplate; copied or quoted text, which only some pages share, is kept.

Counting every run would take a row for each word. A few words are therefore picked from each run by
its content alone, so that pages which share a run share its pick. Only runs whose pick is common on
the host are counted; no shared run is missed.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.words import Words, mix, word_slices
from tallyworks.session import materialize

#: Words that pages of a host must share in a row before these count as boilerplate.
SHARED_WORDS = 8
#: Part of the host's distinct pages that must hold them, and how many at least, if the host has so many.
SHARED_PAGES = 0.5
FEWEST_PAGES = 3
#: Distinct pages with an article element that a host must have before anything is cut from an article.
ARTICLE_PAGES = 10
#: Part of an article that may be boilerplate; one that shares more is a near copy and stays whole.
ARTICLE_SHARE = 0.5
#: Words in a pick, and the number of values it is hashed to. Equal values only let more runs be counted.
PICKED_WORDS = 3
PICKS = 1 << 16

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
DROPPED = RAW | frozenset("head nav header footer aside form menu dialog svg math canvas video audio object button select datalist".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark what is not part of the text.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice "
                  "notices notification alert popup modal overlay newsletter subscribe signup comment comments respond reply replies disqus "
                  "sidebar aside widget menu nav navbar navigation navigationbar breadcrumb breadcrumbs header masthead footer toolbar pagination pager share sharing "
                  "social related recommended complementary contentinfo search login".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?=\s|/|$))""", re.I)
_GAP = re.compile(r"\s+")


def _unwanted(name: str, attributes: str) -> bool:
    if name in DROPPED:
        return True
    for key, value in _NAMED.findall(attributes) if attributes and name not in ("html", "body") else ():
        value = value.strip("\"'").lower()
        if key.lower() == "hidden" or (key.lower() == "aria-hidden" and value == "true") or MARKS & set(re.split(r"[^a-z]+", value)):
            return True
    return False


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page in order, and whether an article or main element marks them as its text."""
    blocks: list[tuple[str, bool]] = []
    text: list[str] = []
    open_: list[tuple[str, bool, bool]] = [("", False, False)]  # name, dropped, inside an article

    def end_block() -> None:
        if text:
            joined = _GAP.sub(" ", html.unescape("".join(text))).strip()
            if joined:
                blocks.append((joined, open_[-1][2]))
            text.clear()

    place = 0
    while place < len(page):
        token = _TOKEN.search(page, place)
        stop = token.start() if token else len(page)
        if stop > place and not open_[-1][1]:
            text.append(page[place:stop])
        if not token:
            break
        place, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        elif name not in INLINE and name not in RAW:
            end_block()
        if token[1]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == name:
                    if name in INLINE and any(other not in INLINE for other, _, _ in open_[depth + 1:]):
                        break  # a stray inline end tag closes no block
                    del open_[depth:]
                    break
            continue
        if name in VOID:
            continue
        if name in CLOSES_P:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == "p":
                    del open_[depth:]
                    break
                if open_[depth][0] not in INLINE:
                    break
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, place)
            place = end.end() if end else len(page)
            continue
        _, dropped, inside = open_[-1]
        main = name in ("article", "main") or (token[3] and re.search(r"""role\s*=\s*["']?main\b""", token[3], re.I) is not None)
        open_.append((name, dropped or _unwanted(name, token[3]), inside or bool(main)))
    end_block()
    marked = any(inside for _, inside in blocks)
    return [block for block, inside in blocks if inside or not marked], marked


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_blocks(page or "") for page in batch.column("html").to_pylist()]
        hosts = batch.column("host").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("page_id", "url", "host")), pa.array([marked for _, marked in found], pa.bool_()),
             pa.array(["\n".join(blocks) for blocks, _ in found], pa.string()),
             pa.array([bool(blocks and host) for (blocks, _), host in zip(found, hosts)], pa.bool_())],
            ["page_id", "url", "host", "marked", "text", "compared"])


def _runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index at which each run of ``size`` words starts, and the run's pick: its lowest hash of a few words."""
    few = min(PICKED_WORDS, size)
    starts, hashes = words.windows(few)
    within = size - few
    lowest = hashes[:max(0, len(hashes) - within)]
    for place in range(1, within + 1):
        lowest = np.minimum(lowest, hashes[place:place + len(lowest)])
    whole = np.flatnonzero(starts[within:] - starts[:len(lowest)] == within)
    return starts[whole], (mix(lowest[whole]) % np.uint64(PICKS)).astype(np.int64)


def _picks(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts = batch.column("host").dictionary_encode()
            group = hosts.indices.to_numpy().astype(np.int64) * 2 + batch.column("marked").to_numpy(zero_copy_only=False)
            found = [np.zeros(0, dtype=np.int64)]
            for first, _, words in word_slices(batch.column("text")):
                starts, picks = _runs(words, size)
                of_text = np.unique(words.text_of_word()[starts] * PICKS + picks)
                found.append(group[first + of_text // PICKS] * PICKS + of_text % PICKS)
            values, held = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [hosts.dictionary.take(pa.array(values // PICKS // 2)), pa.array(values // PICKS % 2 == 1),
                 pa.array((values % PICKS).astype(np.int32)), pa.array(held)], ["host", "marked", "pick", "held"])

    return count


def _suffixes(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = batch.column("picks")
            for first, _, words in word_slices(batch.column("text")):
                starts, picks = _runs(words, size)
                text = words.text_of_word()[starts]
                kept = np.zeros(len(starts), dtype=bool)
                edges = np.searchsorted(text, np.arange(len(words.first)))
                for i in range(len(words.first) - 1):
                    kept[edges[i]:edges[i + 1]] = np.isin(picks[edges[i]:edges[i + 1]], common[first + i].values.to_numpy())
                inside, hashes = words.windows(size)
                places = pa.array(first + text[kept])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).take(places) for name in ("host", "marked", "text_id")),
                     pa.array(hashes[np.searchsorted(inside, starts[kept])].view(np.int64)),
                     pa.array((starts - words.first[text])[kept].astype(np.int64))], ["host", "marked", "text_id", "suffix", "word"])

    return cut


def _unique_runs(size: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, places, marked in zip(*(batch.column(name).to_pylist() for name in ("text", "words", "marked"))):
                shared = {word + i for word in places for i in range(size)}
                if marked and len(shared) > ARTICLE_SHARE * len(text.split()):
                    shared = set()
                lines, word = [], 0
                for line in text.split("\n"):
                    parts, kept = line.split(" "), []
                    # A shared run that only reaches into a block is no boilerplate of that block.
                    for common, run in groupby(enumerate(parts, word), lambda item: item[0] in shared):
                        run = [part for _, part in run]
                        if not common or len(run) < min(size, len(parts)):
                            kept += run
                    lines.append(" ".join(kept))
                    word += len(parts)
                texts.append("\n".join(line for line in lines if line))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return keep


def extract_main_text(pages: DataFrame, shared_words: int = SHARED_WORDS) -> DataFrame:
    """Main text of every page: ``page_id, url, text``, blocks in page order on lines of their own.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not read. Character
    references are decoded; white space and line breaks inside a block become one space. A page without text,
    or with null html, has an empty text. Pages whose address names no host are compared with none.
    Pages of a host with equal texts count as one when pages are compared; all are returned. Pages with
    an article or main element are compared with each other, and so are those without.
    """
    rows = pages.select("page_id", "url", "html",
                        F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)), F.lit("")).alias("host"))
    split = rows.mapInArrow(_split, "page_id long, url string, host string, marked boolean, text string, compared boolean")
    return _without_boilerplate(split, shared_words)


def _without_boilerplate(split: DataFrame, size: int) -> DataFrame:
    split = materialize(split)
    kind = ["host", "marked"]
    texts = split.withColumn("text_id", F.when(F.col("compared"), F.xxhash64("text")))
    compared = texts.where("compared")
    pages = compared.groupBy(*kind).agg(F.count_distinct("text_id").alias("pages")).where(
        F.col("pages") >= F.when(F.col("marked"), ARTICLE_PAGES).otherwise(2))
    pages = materialize(pages.select(*kind, F.greatest(F.col("pages") * SHARED_PAGES, F.least("pages", F.lit(FEWEST_PAGES))).alias("enough")))
    picks = compared.select(*kind, "text").mapInArrow(_picks(size), "host string, marked boolean, pick int, held long")
    common = materialize(picks.groupBy(*kind, "pick").agg(F.sum("held").alias("held")).join(pages, kind)
                         .where("held >= enough").groupBy(*kind).agg(F.collect_list("pick").alias("picks")))
    suffixes = compared.join(common, kind).select(*kind, "text_id", "text", "picks").mapInArrow(
        _suffixes(size), "host string, marked boolean, text_id long, suffix long, word long")
    held = suffixes.groupBy(*kind, "suffix").agg(F.count_distinct("text_id").alias("held"))
    shared = held.join(pages, kind).where("held >= enough").select(*kind, "suffix")
    # Written first, so that a short list of places is known to be short and no text is shuffled for it.
    places = materialize(suffixes.join(shared, [*kind, "suffix"]).groupBy(*kind, "text_id").agg(F.collect_set("word").alias("words")))
    found = texts.join(places, [*kind, "text_id"], "left")
    cleaned = found.where("words is not null").select("page_id", "url", "text", "words", "marked").mapInArrow(
        _unique_runs(size), "page_id long, url string, text string")
    return found.where("words is null").select("page_id", "url", "text").union(cleaned)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
