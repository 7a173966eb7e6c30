"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates.  They are grouped by the place that
holds most of the text, which is where the article is.  Within a group, the trees of
neighbouring pages are aligned by simple tree matching: nodes that stay the same
around the varying ones are the template, and everything else is content.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace, number_rows

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
HIDDEN = frozenset("title script style noscript template iframe object svg math canvas audio video".split())
#: Elements that frame an article but are never part of it.
FRAME = frozenset("nav header footer aside form menu dialog button select textarea fieldset".split())
#: Class names, ids and roles of page furniture, adverts, notices and reader comments.
FRAME_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
                        "masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor "
                        "sponsored subscribe toolbar widget".split())
#: Names of comment lists often go on after such a part, as in comment-list.
COMMENT_PARTS = ("comment-", "comment_", "comments-", "comments_")
#: Elements whose start ends an open paragraph, as the HTML standard has it.
CONTAINERS = frozenset("article body div main section td tr table tbody html".split())
#: Share of a site's different pages that have a block of the template, and how many pages that must be if there are as many.
TEMPLATE_SHARE = 0.25
TEMPLATE_PAGES = 3
MAIN_SHARE = 0.5
#: Share of a page's text that a place beside its main place needs to be taken for the article.
BESIDE_SHARE = 0.25
#: Pages that one task aligns in turn, and the parts over which the pages of one tree are spread.
ALIGNED_PAGES = 64
SPREAD = 16


class PageReader(HTMLParser):
    """Collects the text blocks of a page, each with the path of block elements that it lies in.

    Neighbours of one kind share a path, so a page with many paragraphs has the
    same small tree as one with few.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path: list[str] = []
        # Number of each open element, which tells it from siblings of the same name.
        self.elements: list[int] = []
        self.opened = 0
        self.blocks: list[tuple[str, list[int], str, int]] = []
        self.text: list[str] = []
        self.hidden = self.links = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(("/".join(self.path), list(self.elements), text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden += 1
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
        elif not self.hidden and tag != "head":
            # A head may lack its end tag, so what is hidden in it is hidden by itself.
            self.end_block()
            if self.path and self.path[-1].partition(".")[0] == "p":
                self.path.pop()
                self.elements.pop()
            if tag not in VOID:
                names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split()
                named = lambda n: n in FRAME_WORDS or n.startswith(COMMENT_PARTS)
                self.path.append(".".join([tag, *(n.replace("/", "") for n in names if named(n) and tag not in ("html", "body"))]))
                self.opened += 1
                self.elements.append(self.opened)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN:
            self.hidden = max(0, self.hidden - 1)
        elif tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif not self.hidden:
            open_tags = [part.partition(".")[0] for part in self.path]
            if tag in open_tags:
                self.end_block()
                last = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del self.path[last:], self.elements[last:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str) -> list[tuple[str, list[int], str, int]]:
    """Path, numbers of the elements on it, text and linked characters of each text block, in page order."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def _is_frame(path: str, main: str = "") -> bool:
    """Whether a path leads through page furniture below ``main``.  A header inside an article counts as part of the article."""
    inside = False
    for depth, part in enumerate(path.split("/")):
        tag, *words = part.split(".")
        if depth >= len(main.split("/")) * bool(main) and (words or tag in FRAME) and not (inside and tag == "header"):
            return True
        inside = inside or tag in ("article", "main")
    return False


def _is_below(path: str, place: str) -> bool:
    return not place or path == place or path.startswith(f"{place}/")


def _wrapped(sizes: dict[str, int]) -> str:
    """Path of the innermost element that is named like furniture, or is a form, but holds the article; empty if there is none.

    It has most of the text, and the page's article or first heading is in it.
    Without such a sign, next to no text may lie outside.
    """
    place, total = "", sum(sizes.values())
    while True:
        free, frames = {}, {}
        for path, size in sizes.items():
            if _is_below(path, place):
                parts = path.split("/")
                ends = ("/".join(parts[:n]) for n in range(1, len(parts) + 1))
                frame = next((end for end in ends if not _is_below(place, end) and _is_frame(end, place)), "")
                if not frame:
                    free[path] = size
                elif frame.rpartition("/")[2].partition(".")[0] not in FRAME - {"form"}:
                    frames.setdefault(frame, {})[path] = size
        best = max(frames, key=lambda frame: sum(frames[frame].values()), default="")
        inside = frames.get(best, {})
        has = lambda paths, tags: any(part.partition(".")[0] in tags for path in paths for part in path.split("/"))
        signs = ("article", "main", "h1")
        below = [path[len(best):] for path in inside]
        if (sum(inside.values()) <= MAIN_SHARE * total or has((path[len(place):] for path in free), signs)
                or not has(below, signs) and not (has(below, ("p",)) and sum(free.values()) < total / 10)):
            return place
        place = best


def main_place(sizes: dict[str, int], place: str = "") -> str:
    """Path of the innermost container in ``place`` that holds most of the text; ``sizes`` has the unlinked characters of each path."""
    total = sum(sizes.values())
    while True:
        below: dict[str, int] = {}
        for path, size in sizes.items():
            if not place or path.startswith(f"{place}/"):
                child = path[len(place) + 1 if place else 0:].partition("/")[0]
                if child.partition(".")[0] in CONTAINERS:
                    name = f"{place}/{child}" if place else child
                    below[name] = below.get(name, 0) + size
        best = max(below, key=below.get, default="")
        if not best or below[best] <= MAIN_SHARE * total:
            return place
        place = best


def fitting_places(sizes: dict[str, int]) -> list[str]:
    """Places where the article of a page may be: its own main place first, then others that a site's other pages may confirm.

    Those are the places around or in the main place that hold most of the text
    too, and places beside it with a good part of the text: long replies can
    outweigh an article.
    """
    wrapped = _wrapped(sizes)
    free = {path: size for path, size in sizes.items() if _is_below(path, wrapped) and not _is_frame(path, wrapped)}
    main, held = main_place(free, wrapped), {"": sum(free.values())}
    for path, size in free.items():
        parts = path.split("/")
        for n in range(1, len(parts) + 1):
            place = "/".join(parts[:n])
            if _is_below(place, wrapped) and parts[n - 1].partition(".")[0] in CONTAINERS:
                held[place] = held.get(place, 0) + size
    least = lambda place: MAIN_SHARE if _is_below(place, main) or _is_below(main, place) else BESIDE_SHARE
    return [main, *sorted(place for place, size in held.items() if place not in ("", main) and size > least(place) * held[""])]


def _host():
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse(with_text: bool):
    """Reader of pages that adds to each its tree, as a hash of its distinct paths, and its blocks."""
    fields = [("path", pa.string()), ("hash", pa.int64())]
    fields += [("text", pa.string())] if with_text else [("size", pa.int64()), ("elements", pa.list_(pa.int32()))]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                trees, pages = [], []
                for html in batch["html"].to_pylist():
                    blocks = read_blocks(html or "")
                    trees.append(_hash("\n".join(sorted({block[0] for block in blocks}))))
                    pages.append([(path, _hash(f"{path}\n{text}"), *((text,) if with_text else (len(text) - linked, elements)))
                                  for path, elements, text, linked in blocks])
                names = [name for name in batch.schema.names if name != "html"]
                blocks = pa.array([[dict(zip((name for name, _ in fields), b)) for b in page] for page in pages], pa.list_(pa.struct(fields)))
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), pa.array(trees, pa.int64()), blocks], [*names, "tree", "blocks"])

    return parse


def page_tree(blocks: list[dict], shared: set[int], depth: int = 0) -> tuple:
    """Nodes (name, content) of a page below ``depth``.  The content is a hash for a text in ``shared``, or a tuple of nodes.

    It is 0 for whatever holds no shared text.  Such neighbours of one name, like the
    paragraphs of an article, are one slot, so the tree stays small on long pages.
    """
    nodes: list[tuple] = []
    for element, run in groupby(blocks, lambda b: b["elements"][depth] if depth < len(b["elements"]) else 0):
        run = list(run)
        if not element:
            found = [("", b["hash"] if b["hash"] in shared else 0) for b in run]
        else:
            name = run[0]["path"].split("/")[depth]
            found = [(name, page_tree(run, shared, depth + 1) if any(b["hash"] in shared for b in run) else 0)]
        for node in found:
            if node[1] or nodes[-1:] != [node]:
                nodes.append(node)
    return tuple(nodes)


def match_trees(ours: tuple, theirs: tuple) -> tuple[int, list[int]]:
    """Simple tree matching: the largest number of nodes that two trees have in common, in the same order and below the same parents.

    Also gives the leaves of the alignment in page order: the hash of a text that is the
    same in both, 0 for everything that varies.  Equal texts count twice, so that they find each other.
    """
    best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    pairs = {}
    for i, (name, mine) in enumerate(ours):
        for j, (other, yours) in enumerate(theirs):
            score = 0
            if name == other:
                if isinstance(mine, tuple) and isinstance(yours, tuple):
                    score, leaves = match_trees(mine, yours)
                    score += 1
                else:
                    score, leaves = (2, [mine]) if mine and mine == yours else (1, [0])
                pairs[i, j] = leaves
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score)
    i, j, found = len(ours), len(theirs), []
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
            found.append([0])
        elif best[i][j] == best[i][j - 1]:
            j -= 1
            found.append([0])
        else:
            i, j = i - 1, j - 1
            found.append(pairs[i, j])
    if i or j:
        found.append([0])
    return best[-1][-1], [leaf for leaves in reversed(found) for leaf in leaves]


def constant_nodes(ours: list[dict], theirs: list[dict]) -> list[tuple[int, bool]]:
    """Hashes of the texts that stay the same when two pages are aligned, and whether they lie around all that varies.

    Pages that have most of their text in common are copies, which tell nothing about the template.
    """
    shared = {b["hash"] for b in ours} & {b["hash"] for b in theirs}
    size = lambda page, among: sum(b["size"] for b in page if b["hash"] in among)
    if not shared or all(2 * size(page, shared) > size(page, {b["hash"] for b in page}) for page in (ours, theirs)):
        return []
    leaves = match_trees(page_tree(ours, shared), page_tree(theirs, shared))[1]
    varying = [at for at, leaf in enumerate(leaves) if not leaf]
    return [(leaf, not varying or not varying[0] < at < varying[-1]) for at, leaf in enumerate(leaves) if leaf]


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each page with the one before it in its part of the site."""
    before = None
    for batch in batches:
        rows = []
        for site, part, blocks in zip(*(batch[c] for c in ("site", "part", "inside"))):
            key, blocks = (site.as_py(), part.as_py()), blocks.as_py()
            if before and before[0] == key:
                rows += [(key[0], *node) for node in constant_nodes(before[1], blocks)]
            before = key, blocks
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.bool_()))], ["site", "hash", "around"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """For each tree of a host, the paths that hold its article and the hashes of template blocks in them.

    Trees of a host form one group if their text lies in the same main place; a tree
    that fits several groups joins the one with most pages.
    Everything is summed before pages of a host meet, so a host may have any
    number of pages and templates.
    """
    space = Workspace(pages.sparkSession)
    read = space.store(pages.select(_host().alias("host"), "html").mapInArrow(
        _parse(False), "host string, tree long, blocks array<struct<path string, hash long, size long, elements array<int>>>"), "blocks")
    sizes = (read.select("host", "tree", F.posexplode("blocks").alias("at", "block")).groupBy("host", "tree", "block.path")
             .agg(F.sum("block.size").alias("size"), F.count_if(F.col("at") == 0).alias("pages")))
    fitting = F.udf(lambda sizes: fitting_places({s["path"]: s["size"] for s in sizes}), "array<string>")
    # A tree has as many paths as one page has.
    trees = space.store(sizes.groupBy("host", "tree").agg(F.sum("pages").alias("pages"), F.sort_array(F.collect_list(F.struct("path", "size"))).alias("sizes"))
                        .select("host", "tree", "pages", F.col("sizes.path").alias("paths"), fitting("sizes").alias("places")), "trees")
    groups = trees.groupBy("host", F.col("places")[0].alias("main")).agg(F.sum("pages").alias("group_pages"))
    chosen = (trees.select("host", "tree", "paths", F.explode("places").alias("main")).join(groups, ["host", "main"])
              .groupBy("host", "tree").agg(F.max_by(F.struct("main", "paths"), F.struct("group_pages", "main")).alias("best")))
    inside = F.udf(lambda paths, main: [path for path in paths if _is_below(path, main) and not _is_frame(path, main)], "array<string>")
    kept = space.store(chosen.select("host", "tree", F.xxhash64("host", "best.main").alias("site"), inside("best.paths", "best.main").alias("kept")), "kept")
    return kept.join(_templates(_with_wrappers(read, kept), space), "site", "left").select("host", "tree", "kept", "template")


def _inside(blocks: str = "blocks") -> str:
    return f"filter({blocks}, b -> array_contains(kept, b.path))"


def _with_wrappers(pages: DataFrame, wrappers: DataFrame, how: str = "inner") -> DataFrame:
    """Pages joined with what is known of their tree.  The pages of one tree are spread, so that a large host is no large task."""
    parts = wrappers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return pages.withColumn("_part", F.pmod(F.xxhash64("blocks"), F.lit(SPREAD)).cast("int")).join(parts, ["host", "tree", "_part"], how).drop("_part")


def _templates(pages: DataFrame, space: Workspace) -> DataFrame:
    """Hashes of the blocks that belong to a site's template.

    A large share of the site's different pages has such a block, and where pages are
    aligned it lies before or after all that varies.  A block between varying ones,
    like a heading that many articles use, is content.  Of pages with the same longest
    block only one counts.  A block on two pages or more is needed, so a site of one page has no template.
    """
    longest = "array_max(transform(inside, b -> struct(b.size, b.hash))).hash"
    inside = (pages.select("site", F.expr(_inside()).alias("inside")).where("size(inside) > 0")
              .select("site", F.expr(longest).alias("longest"), "inside"))
    found = inside.groupBy("site", "longest").agg(F.max("inside.hash").alias("hashes"))
    totals = found.groupBy("site").agg(F.count(F.lit(1)).alias("all")).where("all > 1")
    counts = (found.select("site", F.explode(F.array_distinct("hashes")).alias("hash")).groupBy("site", "hash")
              .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    least = F.greatest(F.least("all", F.lit(TEMPLATE_PAGES)), F.col("all") * TEMPLATE_SHARE)
    common = space.store(counts.join(totals, "site").where(F.col("n") >= least).select("site", "hash"), "common")
    # Where no block is common there is nothing to align.
    different = (inside.join(common.select("site").distinct(), "site", "left_semi").groupBy("site", "longest")
                 .agg(F.max_by("inside", "inside.hash").alias("inside")))
    different = number_rows(space.store(different, "different"), ["site"], ["longest"], "number")
    # The first page of each part ends the part before it, too, so that every two neighbours meet.
    part = F.expr(f"explode(array_distinct(array(number div {ALIGNED_PAGES}, greatest(number - 1, 0) div {ALIGNED_PAGES})))")
    aligned = (different.select("site", part.alias("part"), "number", "inside").repartition("site", "part").sortWithinPartitions("site", "part", "number")
               .mapInArrow(_align, "site long, hash long, around boolean").groupBy("site", "hash")
               .agg(F.count_if("around").alias("around"), F.count(F.lit(1)).alias("constant")).where("2 * around >= constant"))
    # Pages have few such blocks each, so a site has few as well.
    return common.join(aligned, ["site", "hash"]).groupBy("site").agg(F.collect_list("hash").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: its blocks in page order, one to a line.

    A NULL or empty html gives an empty text.  Pages without a host in their url are
    taken as pages of one site.
    """
    wrappers = induce_wrappers(pages)
    read = pages.select("page_id", "url", _host().alias("host"), "html").mapInArrow(
        _parse(True), "page_id long, url string, host string, tree long, blocks array<struct<path string, hash long, text string>>")
    own = f"filter({_inside()}, b -> template IS NULL OR NOT array_contains(template, b.hash))"
    return (_with_wrappers(read, wrappers, "left").select("page_id", "url", F.expr(f"coalesce(array_join({own}.text, '\n'), '')").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
