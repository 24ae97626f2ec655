"""Main-text extraction from web pages, inferring each host's template from token equivalence classes.

Following Arasu and Garcia-Molina ("Extracting structured data from web pages", 2003), a token's
occurrence vector holds its count on each page of a host, and tokens with the same vector form an
equivalence class. Large, frequent classes rarely arise by chance, so they are attributed to the
host's template. On a page, the ordered and properly nested classes form the template, and the text
between their tokens fills its slots. The main text is the slot with most of the host's prose.

Menus, adverts and comments also fill slots. Where markup or link density identifies them as
boilerplate, they get no weight and are excluded. Pages whose host has no template rely on these
heuristics alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.corpus import materialize_and_free_shuffles
from tillhouse.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
)
from tillhouse.llm.tasks import (
    Batches,
    rows_to_batches,
    batches_to_rows,
    map_batches,
    slices,
)
from tillhouse.operators.joins import skew_join

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
_ROOT_TOKEN = 0
_MENU_LINK_SHARE = 0.7
_COPIED_SHARE = 0.9
_MIN_SLOT_PROSE_SHARE = 0.2
_LONGEST_TITLE, _LONGEST_BYLINE = 200, 60

_OCCURRENCES_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "page": pa.int64(),
        "token": pa.list_(pa.int64()),
        "times": pa.list_(pa.int32()),
        "prose": pa.list_(pa.int32()),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return one row per `host` with a template, with its `classes` and their tokens' `prose`.

    A class lists two or more tokens in page order. It must occur on at least `min_pages` pages and
    at least the fraction `min_share` of the host's pages, which limits a template to the size of a
    few pages. Outer classes come first. `prose` is the mean number of prose characters inside each
    start tag.
    """
    keyed_pages = pages.select(
        _extract_host().alias("host"), xxhash64("page_id", "url", "html"), "html"
    )
    occurrences = map_batches(
        keyed_pages.filter("host != ''"), _count_tokens, _OCCURRENCES_SCHEMA
    )
    # Represent each vector as a sum of hashes, so hosts of any size get map-side aggregation.
    vectors = (
        occurrences.select(
            "host", "page", posexplode(arrays_zip("token", "times", "prose"))
        )
        .groupBy("host", col("col.token").alias("token"))
        .agg(
            count("*").alias("support"),
            F.sum("col.times").alias("times"),
            F.sum(F.hash("page", "col.times")).alias("vector"),
            F.sum("pos").alias("place"),
            avg("col.prose").alias("prose"),
        )
    )
    frequent_tokens = materialize_and_free_shuffles(
        vectors.filter(col("support") >= min_pages)
    )
    page_counts = frequent_tokens.filter(col("token") == _ROOT_TOKEN).selectExpr(
        "host", "support AS pages"
    )
    tokens = sort_array(collect_list(struct("place", "token", "prose"))).alias("tokens")
    member_cols = [col(f"tokens.{name}").alias(name) for name in ("token", "prose")]
    outer_first_key = struct(-col("support"), "times", *member_cols)
    return (
        skew_join(frequent_tokens, page_counts, "host")
        .filter(col("support") >= min_share * col("pages"))
        .groupBy("host", "support", "times", "vector")
        .agg(tokens)
        .filter(F.size("tokens") > 1)
        .groupBy("host")
        .agg(sort_array(collect_list(outer_first_key)).alias("classes"))
        .select("host", col("classes.token").alias("classes"), "classes.prose")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row of `pages`.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by two newlines. By default, `templates` are inferred from `pages`.

    Null or textless `html` yields empty text. A page without a host has no template. If all of a
    host's pages are duplicates, their shared text is kept rather than treated as template text.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input yields
    empty output.
    """
    templates = (
        materialize_and_free_shuffles(infer_templates(pages))
        if templates is None
        else templates
    )
    keyed_pages = pages.select(
        col("page_id").cast("long"), "url", "html", _extract_host().alias("host")
    )
    return map_batches(
        keyed_pages.join(templates, "host", "left").drop("host"),
        _extract_text_batches,
        _EXTRACTED_SCHEMA,
    )


def _extract_host() -> Column:
    return lower(regexp_extract("url", _HOST_PATTERN, 1))


def _count_tokens(batches: Batches) -> Batches:
    def iter_occurrences(batch: pa.RecordBatch) -> Iterator[tuple]:
        for host, page_hash, html in batches_to_rows([batch]):
            page = Page(html or "")
            counts, prose = Counter(page.tokens), Counter()
            count_prose = _ProseCounter(page, _find_content_blocks(page))
            for element in page.elements:
                prose[element.token] += count_prose(element)
            yield host, page_hash, list(counts), list(counts.values()), [
                prose.get(t, 0) for t in counts
            ]

    for batch in slices(batches, "html"):
        yield from rows_to_batches(iter_occurrences(batch), _OCCURRENCES_SCHEMA)


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in slices(batches, "html"):
        rows = (
            (
                page_id,
                url,
                _extract_page_text(Page(html or ""), classes or [], prose or []),
            )
            for page_id, url, html, classes, prose in batches_to_rows([batch])
        )
        yield from rows_to_batches(rows, _EXTRACTED_SCHEMA)


class _ProseCounter:
    """Counts the non-link characters of the selected blocks within an element, using prefix sums."""

    def __init__(self, page: Page, selected_blocks: set[Block]):
        lengths = (
            len(b.text) - b.link_chars if b in selected_blocks else 0
            for b in page.blocks
        )
        self._before = list(accumulate(lengths, initial=0))

    def __call__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.first]


def _find_content_blocks(page: Page) -> set[Block]:
    """Return the blocks that are not boilerplate, such as menus, adverts, forms and comments."""
    count_prose = _ProseCounter(page, set(page.blocks))
    link_prefix_sums = list(
        accumulate((block.link_chars for block in page.blocks), initial=0)
    )

    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    wrappers = {page.root}
    for element in page.elements:
        if element.tag in ("h1", "main"):
            while element not in wrappers:
                wrappers.add(element)
                element = element.parent

    dropped: set[Element | None] = set()
    for element in page.elements[1:]:
        link_chars = link_prefix_sums[element.stop] - link_prefix_sums[element.first]
        is_menu = (
            element.links > 1
            and element.tag not in PROSE_TAGS
            and element.tag != "article"
            and link_chars > _MENU_LINK_SHARE * (link_chars + count_prose(element))
        )
        if element in wrappers:
            has_most_prose = element.stop - element.first > 2 and 2 * count_prose(
                element
            ) > count_prose(page.root)
            is_boilerplate = element.furniture and not has_most_prose
        else:
            is_boilerplate = element.furniture or is_menu
        if is_boilerplate or element.parent in dropped:
            dropped.add(element)
    return {block for block in page.blocks if block.element not in dropped}


def _index_valid_classes(
    tokens: Sequence[int], classes: Sequence[list[int]]
) -> dict[int, int]:
    """Map tokens to class indices, for the classes that are ordered and properly nested on a page.

    A class is ordered if its tokens always appear in the same sequence. It is nested if each
    repetition lies within one slot of the enclosing classes.
    """
    class_by_token = {
        token: class_id for class_id, members in enumerate(classes) for token in members
    }
    positions_by_class = defaultdict(list)
    for pos, token in enumerate(tokens):
        if token in class_by_token:
            positions_by_class[class_by_token[token]].append(pos)
    class_index, occupied = {}, []
    for class_id in sorted(positions_by_class):
        positions, size = positions_by_class[class_id], len(classes[class_id])
        is_ordered = [tokens[pos] for pos in positions] == classes[class_id] * (
            len(positions) // size
        )
        spans = zip(positions[::size], positions[size - 1 :: size])
        if is_ordered and all(
            bisect_left(occupied, a) == bisect_left(occupied, b) for a, b in spans
        ):
            class_index.update(dict.fromkeys(classes[class_id], class_id))
            occupied = sorted(occupied + positions)
    return class_index


def _find_template_blocks(
    blocks: set[Block], class_index: Mapping[int, int]
) -> set[Block]:
    """Return the blocks in the same equivalence class as their element or its parent."""
    return {
        block
        for block in blocks
        if block.token in class_index
        for ancestor in (block.element, block.element.parent)
        if ancestor and class_index.get(ancestor.token) == class_index[block.token]
    }


def _extract_page_text(
    page: Page, classes: Sequence[list[int]], prose: Sequence[list[float]]
) -> str:
    content_blocks = _find_content_blocks(page)
    class_index = _index_valid_classes(page.tokens, classes)
    host_prose = {
        t: size
        for pair in zip(classes, prose)
        for t, size in zip(*pair)
        if t in class_index
    }
    template_blocks = _find_template_blocks(content_blocks, class_index)
    count_content, count_template = _ProseCounter(page, content_blocks), _ProseCounter(
        page, template_blocks
    )

    # An article that barely varies across pages indicates duplicate pages, not template text.
    articles = [
        e for e in page.elements if e.tag == "article" and count_content(e)
    ] or [page.root]
    for article in articles:
        if count_template(article) > _COPIED_SHARE * host_prose.get(
            article.token, count_content(article)
        ):
            template_blocks -= set(page.blocks[article.first : article.stop])
    count_template = _ProseCounter(page, template_blocks)

    weights = {
        e: host_prose.get(e.token, count_content(e)) - count_template(e)
        for e in page.elements
    }
    data_blocks = content_blocks - template_blocks
    data_positions = [
        pos for pos, block in enumerate(page.blocks) if block in data_blocks
    ]
    title_positions = [
        pos for pos in data_positions if page.blocks[pos].element.tag == "h1"
    ]
    slot = _find_main_slot(page.root, weights, class_index, title_positions)

    main_positions = {pos for pos in data_positions if slot.first <= pos < slot.stop}
    if main_positions.isdisjoint(title_positions):
        main_positions.update([pos for pos in title_positions if pos < slot.first][-1:])
    for record_list in _find_trailing_records(page, slot):
        main_positions.difference_update(range(record_list.first, record_list.stop))
    return "\n\n".join(page.blocks[pos].text for pos in sorted(main_positions))


def _find_main_slot(
    element: Element,
    weights: Mapping[Element, float],
    class_index: Mapping[int, int],
    title_positions: list[int],
) -> Element:
    """Find the main slot by descending while a single child holds the non-template prose.

    A child qualifies if it has a minimum share of the host's prose and either is tagged `article`
    or `main` or contains the title. Otherwise it must have most of the prose and not be one of
    several similar sections. `article` and `main` tags that the template does not cover are
    trusted regardless of their share.
    """
    while element.tag != "article":
        prose_children = [child for child in element.children if weights[child] > 0]
        slots = [child for child in prose_children if child.tag in CONTAINER_TAGS]
        semantic_slots = [child for child in slots if child.tag in ("article", "main")]
        min_weight = _MIN_SLOT_PROSE_SHARE * weights[element]
        if len(semantic_slots) == 1 and (
            weights[semantic_slots[0]] >= min_weight
            or semantic_slots[0].token not in class_index
        ):
            element = semantic_slots[0]
            continue
        if not slots or any(
            child.tag in PROSE_TAGS - {"h1"} for child in prose_children
        ):
            break
        titled_slots = [
            child
            for child in slots
            if bisect_left(title_positions, child.first)
            < bisect_left(title_positions, child.stop)
            and weights[child] >= max(min_weight, _LONGEST_TITLE)
        ]
        best = max(titled_slots or slots, key=weights.__getitem__)
        same_label_classes = {
            class_index.get(child.token, child)
            for child in slots
            if child.label == best.label
        }
        is_partial = (
            len(same_label_classes) > 1 or best.tag == "section" and len(slots) > 1
        )
        if is_partial or not titled_slots and 2 * weights[best] <= weights[element]:
            break
        element = best
    return element


def _find_trailing_records(page: Page, slot: Element) -> Iterator[Element]:
    """Yield the lists of records with bylines, such as comments, after a slot's last paragraph."""
    paragraph_ends = [child.stop for child in slot.children if child.tag == "p"]
    for child in slot.children:
        if (
            paragraph_ends
            and child.first >= paragraph_ends[-1]
            and child.tag in ("div", "section")
        ):
            byline_counts = Counter(
                record.label
                for record in child.children
                if record.tag in ("article", "div") and record.stop - record.first > 1
                for first_block in [page.blocks[record.first]]
                if len(first_block.text) <= _LONGEST_BYLINE
                and first_block.element.tag not in HEADING_TAGS
            )
            if max(byline_counts.values(), default=0) > 1:
                yield child
