"""Main-text extraction by inferring each host's template from its pages (Arasu and Garcia-Molina, 2003).

A token is an element or text block, identified by its DOM path. Tokens with the same occurrence count on
each page of a host form an equivalence class. A class is valid if it is frequent, has the same order on every
page and is nested under valid classes. The nested valid classes form the template. Its variable regions are
slots, and the article is the slot that contains most of the host's variable prose.

If a host has several layouts, each also gets its own template, so that common layouts do not dominate rare ones.
Layout templates are stored in the host's template, with every token XORed with the layout hash.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import Columns, map_batches, map_texts, iter_text_slices
from linkloom.llm.html_pages import (
    CONTAINER_TAGS,
    Block,
    Page,
    parse_page,
    subtree_sums,
)
from linkloom.llm.ragged import RaggedArray
from linkloom.operators.skew import lookup_join
from linkloom.runtime.scratch import Snapshot, materialize, snapshot, tidy

_TOKEN_SCHEMA = "token: long, parent: long, is_text: boolean, occurrences: int, chars: int, unlinked: int, prose: int"
_TEMPLATE_SCHEMA = (
    "roles array<struct<role: long, part: long, outer_part: long, pages: long, prose: double, is_menu: boolean>>, "
    "fixed_texts array<long>"
)
# A role is classified as fixed text if this fraction of its characters is repeated, or as a menu if it is link text.
_DOMINANT_FRACTION = 0.9
# Fixed text keeps a small weight, so that the article is still found on a host that only has copies of it.
_FIXED_WEIGHT = 0.05
# Templates with more roles and fixed texts than this are split across multiple rows.
_ENTRIES_PER_ROW = 1_024


class _Role(NamedTuple):
    """A template element: its equivalence class (``part``) and its subtree's variable prose, summed over all pages."""

    part: int
    outer_part: int
    pages: int
    prose: float
    is_menu: bool


class _Template(NamedTuple):
    roles: dict[int, _Role]
    fixed_texts: frozenset[int]


def _extract_page_tokens(page: Page) -> list[tuple]:
    """Return a page's distinct tokens: elements in document order, followed by text blocks."""
    elements, parents = page.elements, {0: -1}
    occurrences, chars, unlinked, prose, direct_prose = (
        defaultdict(int) for _ in range(5)
    )
    for element in elements:
        parents.setdefault(element.role, elements[element.parent].role)
        occurrences[element.role] += 1
    n_roles = len(parents)
    for block in page.blocks:
        role = parents[block.token] = elements[block.element].role
        occurrences[block.token] += 1
        for token in (block.token, role):
            chars[token] += len(block.text)
            unlinked[token] += block.unlinked
        if not page.is_furniture[block.element]:
            prose[block.token] += block.unlinked
            direct_prose[block.element] += block.unlinked
    for element, subtree_prose in zip(elements, subtree_sums(elements, direct_prose)):
        prose[element.role] += subtree_prose
    return [
        (
            token,
            parent,
            position >= n_roles,
            occurrences[token],
            chars[token],
            unlinked[token],
            prose[token],
        )
        for position, (token, parent) in enumerate(parents.items())
    ]


def _hash_layout(page: Page) -> int:
    """Hash the outermost containers that a page's text is split across, ignoring boilerplate."""
    elements = page.elements
    child_containers = defaultdict(list)
    counts = subtree_sums(
        elements,
        {
            block.element: 1
            for block in page.blocks
            if not page.is_furniture[block.element]
        },
    )
    for index, element in enumerate(elements):
        if counts[index] and element.tag in CONTAINER_TAGS:
            child_containers[element.parent].append(index)
    frontier = [0]
    while (
        len(frontier) == 1
        and child_containers[frontier[0]]
        and elements[frontier[0]].tag != "article"
    ):
        frontier = child_containers[frontier[0]]
    return _hash_numbers([elements[index].role for index in frontier])


def _hash_numbers(numbers: list[int]) -> int:
    return xxhash.xxh3_64_intdigest(repr(numbers).encode()) >> 1


def _parse_pages(sources: RaggedArray) -> Iterator[Page]:
    return (parse_page(source.tobytes().decode(errors="replace")) for source in sources)


def _tokenize(sources: RaggedArray) -> Columns:
    """Return the content hash, layout hash and tokens of each page."""
    pages = [*_parse_pages(sources)]
    contents = (
        [block.token for block in page.blocks if not page.is_furniture[block.element]]
        for page in pages
    )
    return (
        [*map(_hash_numbers, contents)],
        [*map(_hash_layout, pages)],
        [*map(_extract_page_tokens, pages)],
    )


def _add_layout_rows(page_tokens: DataFrame, least_pages: int) -> DataFrame:
    """Return ``(host, identity, tokens)`` per page, plus a layout-specific row if its host has several layouts."""
    layouts = materialize(page_tokens.groupBy("host", "layout").count())
    multi_layout_hosts = layouts.groupBy("host").count().filter("count > 1")
    frequent = snapshot(
        layouts.filter(F.col("count") >= least_pages)
        .join(multi_layout_hosts, "host", "semi")
        .drop("count")
    )
    layout_rows = lookup_join(
        page_tokens, frequent.df, frequent.rows, ["host", "layout"], "semi"
    )
    layout = F.col("layout")

    def scope_to_layout(token: Column) -> Column:
        parent = F.when(token.parent >= 0, token.parent.bitwiseXOR(layout)).otherwise(
            token.parent
        )
        return token.withField("token", token.token.bitwiseXOR(layout)).withField(
            "parent", parent
        )

    layout_rows = layout_rows.select(
        "host",
        F.col("identity").bitwiseXOR(layout),
        F.transform("tokens", scope_to_layout),
    )
    return page_tokens.select("host", "identity", "tokens").union(layout_rows)


def _find_token_occurrences(
    page_tokens: DataFrame, tokens: Snapshot, *columns: str
) -> DataFrame:
    """Return ``(host, token, identity, place, *columns)`` for each of the ``tokens`` on each page containing it."""
    positions = page_tokens.select(
        "host", "identity", F.posexplode("tokens.token").alias("place", "token")
    )
    return lookup_join(
        positions,
        tokens.df.select("host", "token", *columns),
        tokens.rows,
        ["host", "token"],
    )


def _find_unordered_classes(page_tokens: DataFrame, frequent: Snapshot) -> DataFrame:
    """Return ``(host, vector)`` for the equivalence classes whose token order differs between pages."""
    order = F.xxhash64(
        F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    )
    orders = (
        _find_token_occurrences(page_tokens, frequent, "vector")
        .groupBy("host", "identity", "vector")
        .agg(order.alias("order"))
    )
    return (
        orders.groupBy("host", "vector")
        .agg((F.min("order") < F.max("order")).alias("varies"))
        .filter("varies")
    )


def _build_outlines(page_tokens: DataFrame, ordered: Snapshot) -> DataFrame:
    """Return ``(host, identity, tokens)`` with the ``ordered`` tokens of each representative (``witness``) page.

    A page containing a token also contains its ancestors and its whole class, so one page is enough to nest it.
    """
    columns = [name for name in ordered.df.columns if name not in ("host", "token")]
    witnesses = snapshot(
        ordered.df.select("host", F.col("witness").alias("identity")).distinct()
    )
    occurrences = _find_token_occurrences(
        lookup_join(
            page_tokens, witnesses.df, witnesses.rows, ["host", "identity"], "semi"
        ),
        ordered,
        *columns,
    )
    tokens = F.collect_list(F.struct("token", *columns)).alias("tokens")
    return materialize(occurrences.groupBy("host", "identity").agg(tokens))


def _nest_tokens(tokens: list[dict]) -> list[tuple[dict, int, int]]:
    """Return ``(token, part, outer_part)`` for tokens reachable from the root, splitting classes that span parts."""
    children = defaultdict(list)
    for token in tokens:
        children[token["parent"]].append(token)
    nested = [(root, 0, 0) for root in children[-1]]
    for parent, part, outer_part in nested:
        for token in children[parent["token"]]:
            if token["vector"] == parent["vector"]:
                nested.append((token, part, outer_part))
            else:
                nested.append((token, _hash_numbers([part, token["vector"]]), part))
    return nested


def _find_template_texts(identity: int, tokens: list[dict]) -> Iterator[tuple]:
    """Yield the texts this page represents that share a class with markup or whose role occurs once per page."""
    reachable = {token["token"]: token for token, _, _ in _nest_tokens(tokens)}
    markup_vectors = {
        token["vector"] for token in reachable.values() if not token["is_text"]
    }
    for text in reachable.values():
        if text["is_text"] and text["witness"] == identity:
            role = reachable[text["parent"]]
            if role["occurrences"] == role["pages"] or text["vector"] in markup_vectors:
                yield text["token"], text["chars"], text["prose"], role["token"], role[
                    "chars"
                ], role["witness"]


def _compute_role_prose(
    identity: int, tokens: list[dict], fixed: list[dict] | None
) -> Iterator[tuple]:
    """Yield a page's roles, each with its subtree's prose from the ``fixed`` roles that this page represents."""
    fixed_prose = Counter({role["role"]: role["prose"] for role in fixed or []})
    for role, part, outer_part in reversed(_nest_tokens(tokens)):
        subtree_total = fixed_prose[role["token"]]
        fixed_prose[role["parent"]] += subtree_total
        if not role["is_text"] and (subtree_total or role["witness"] == identity):
            is_menu = role["unlinked"] < (1 - _DOMINANT_FRACTION) * role["chars"]
            yield role["token"], part, outer_part, role["pages"], role[
                "prose"
            ], is_menu, subtree_total


def _map_outlines(
    outlines: DataFrame, func: Callable[..., Iterable[tuple]], result_schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row's columns other than ``host``, prepending ``host`` to every result."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = ([value.as_py() for value in row] for row in zip(*batch.columns))
            if output_rows := [
                (host, *result) for host, *outline in rows for result in func(*outline)
            ]:
                yield [*zip(*output_rows)]

    return map_batches(outlines, process_batches, f"host string, {result_schema}")


def _build_template_entries(outlines: DataFrame) -> DataFrame:
    """Return ``(host, token, role)`` for all template roles and fixed texts; ``role`` is null for fixed texts."""
    schema = (
        "token long, chars long, prose long, role long, role_chars long, identity long"
    )
    candidate_texts = materialize(_map_outlines(outlines, _find_template_texts, schema))
    sums = (F.sum(name).alias(name) for name in ("chars", "prose"))
    per_role = candidate_texts.groupBy("host", "role", "role_chars", "identity").agg(
        *sums
    )
    fixed = snapshot(
        per_role.filter(F.col("chars") >= _DOMINANT_FRACTION * F.col("role_chars"))
    )
    texts = lookup_join(
        candidate_texts,
        fixed.df.select("host", "role"),
        fixed.rows,
        ["host", "role"],
        "semi",
    )

    per_page = fixed.df.groupBy("host", "identity").agg(
        F.collect_list(F.struct("role", "prose")).alias("fixed")
    )
    schema = "role long, part long, outer_part long, pages long, prose long, is_menu boolean, explained long"
    role_prose = _map_outlines(
        outlines.join(per_page, ["host", "identity"], "left"),
        _compute_role_prose,
        schema,
    )
    roles = role_prose.groupBy("host", "role", *_Role._fields).agg(
        F.sum("explained").alias("explained")
    )
    roles = roles.withColumn(
        "prose", F.col("prose") - (1 - _FIXED_WEIGHT) * F.col("explained")
    )
    roles = roles.select(
        "host",
        F.col("role").alias("token"),
        F.struct("role", *_Role._fields).alias("role"),
    )
    return roles.unionByName(texts.select("host", "token"), allowMissingColumns=True)


def _packed(entries: DataFrame, key: str) -> DataFrame:
    """Aggregate entries by host and ``key`` into ``(host, key, roles, fixed_texts)``."""
    texts = F.collect_list(F.when(F.col("role").isNull(), F.col("token")))
    return entries.groupBy("host", key).agg(
        F.sort_array(F.collect_list("role")).alias("roles"),
        F.sort_array(texts).alias("fixed_texts"),
    )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(
        F.lower("url"), r"^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)", 1
    )
    return pages.select(
        "page_id",
        "url",
        F.nullif(host, F.lit("")).alias("host"),
        F.col("html").alias("text"),
    )


@tidy
def deduce_templates(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """Infer ``(host, roles, fixed_texts)`` templates from each host's pages, deduplicated by content.

    A token is frequent if it occurs on at least ``least_pages`` pages, regardless of host size. Occurrence vectors
    are stored as order-independent hashes, classes are nested page by page, and large templates are sharded
    across rows, so a host's pages or tokens never have to be collected in one task.
    """
    host_pages = _with_host(pages).filter("host is not null")
    tokenized = map_texts(
        host_pages,
        _tokenize,
        f"identity long, layout long, tokens array<struct<{_TOKEN_SCHEMA}>>",
        ["host"],
    )
    deduplicated = materialize(
        tokenized.groupBy("host", "identity", "layout").agg(
            F.min("tokens").alias("tokens")
        )
    )
    page_tokens = _add_layout_rows(deduplicated, least_pages)
    tokens = page_tokens.select("host", "identity", F.inline("tokens")).groupBy(
        "host", "token", "parent", "is_text"
    )
    token_stats = tokens.agg(
        F.bit_xor(F.xxhash64("identity", "occurrences")).alias("vector"),
        F.min("identity").alias("witness"),
        F.count("*").alias("pages"),
        *(
            F.sum(name).alias(name)
            for name in ("occurrences", "chars", "unlinked", "prose")
        ),
    )
    frequent = snapshot(token_stats.filter(F.col("pages") >= least_pages))
    ordered = snapshot(
        frequent.df.join(
            _find_unordered_classes(page_tokens, frequent), ["host", "vector"], "anti"
        )
    )
    entries = materialize(
        _build_template_entries(_build_outlines(page_tokens, ordered))
    )
    sizes = snapshot(
        entries.groupBy("host").agg(
            F.ceil(F.count("*") / _ENTRIES_PER_ROW).alias("n_rows")
        )
    )
    sharded = lookup_join(entries, sizes.df, sizes.rows, ["host"]).withColumn(
        "row", F.pmod("token", "n_rows")
    )
    return materialize(_packed(sharded, "row").drop("row"))


def _select_layout_template(page: Page, template: _Template) -> _Template:
    """Return the page's layout template plus the host-wide fixed texts, falling back to the host template."""
    layout, (roles, fixed_texts) = _hash_layout(page), template
    if layout not in roles:
        return template
    return _Template(
        {
            element.role: roles[element.role ^ layout]
            for element in page.elements
            if element.role ^ layout in roles
        },
        frozenset(
            block.token
            for block in page.blocks
            if fixed_texts & {block.token, block.token ^ layout}
        ),
    )


def _find_article_container(
    page: Page, blocks: list[Block], template: _Template
) -> int:
    """Find the article's element by descending from the root while one container holds most of the variable prose."""
    elements = page.elements
    direct_prose = Counter()
    children = defaultdict(list)
    for block in blocks:
        direct_prose[block.element] += block.unlinked * (
            _FIXED_WEIGHT if block.token in template.fixed_texts else 1
        )
    prose = subtree_sums(elements, direct_prose)
    counts = subtree_sums(elements, Counter(block.element for block in blocks))
    for index in range(1, len(elements)):
        if counts[index]:
            children[elements[index].parent].append(index)

    slot = 0
    while elements[slot].tag != "article":
        weights, parent_stats = Counter({None: direct_prose[slot]}), template.roles.get(
            elements[slot].role
        )
        child_roles = {
            elements[child].role for child in children[slot]
        } & template.roles.keys()
        # Down-weight rare children only if the usual prose containers are present; otherwise they replace them.
        is_typical = (
            child_roles
            and 2 * sum(template.roles[role].prose for role in child_roles)
            > parent_stats.prose
        )
        for child in children[slot]:
            role = elements[child].role
            if role_stats := template.roles.get(role):
                weights[role] = role_stats.prose / (
                    parent_stats.pages if is_typical else role_stats.pages
                )
            else:
                weights[role] += prose[child]
        containers = [
            child for child in children[slot] if elements[child].tag in CONTAINER_TAGS
        ]
        best = max(
            containers, key=lambda child: weights[elements[child].role], default=None
        )
        if best is None:
            break
        _, tag, name, role, _ = elements[best]
        # Siblings with the same tag and name are sections of one text, unless they are unnamed and always co-occur.
        sibling_roles = [
            elements[child].role
            for child in containers
            if elements[child][1:3] == (tag, name)
        ]
        parts = {
            template.roles[sibling].part if sibling in template.roles else None
            for sibling in sibling_roles
        }
        is_section = (
            len(sibling_roles) > 1
            and tag != "article"
            and (name or tag == "section" or len(parts) > 1)
        )
        is_paragraph = (
            counts[best] == 1 and direct_prose[best] and tag == "div" and not name
        )
        if (
            is_section
            or is_paragraph
            or weights[role]
            <= weights.total() * (2 / 3 if len(sibling_roles) > 1 else 1 / 2)
        ):
            break
        slot = best
    return slot


def _strip_template_blocks(
    page: Page, body: list[Block], template: _Template
) -> Iterator[Block]:
    """Filter fixed texts and menus out of an article, always keeping the kind of block that holds most of its text."""
    block_elements = (page.elements[block.element] for block in body)
    kinds = [
        (page.elements[node.parent].role, node.tag, node.name)
        for node in block_elements
    ]
    chars = Counter()
    unlinked = Counter()
    fixed = Counter()
    for kind, block in zip(kinds, body):
        chars[kind] += len(block.text)
        unlinked[kind] += block.unlinked
        fixed[kind] += len(block.text) * (block.token in template.fixed_texts)
    main_kind = max(
        unlinked,
        key=lambda kind: unlinked[kind]
        * (1 - (1 - _FIXED_WEIGHT) * fixed[kind] / chars[kind]),
    )
    # If even the main text is fixed, the host only has versions of this article, so its fixed texts are ignored.
    fixed_texts = (
        template.fixed_texts
        if fixed[main_kind] < _DOMINANT_FRACTION * chars[main_kind]
        else ()
    )
    for kind, block in zip(kinds, body):
        element = page.elements[block.element]
        role_stats = template.roles.get(element.role)
        is_menu = (
            role_stats.is_menu
            if role_stats
            else unlinked[kind] < (1 - _DOMINANT_FRACTION) * chars[kind]
        )
        if kind == main_kind or not (
            block.token in fixed_texts or (is_menu and element.tag != "h1")
        ):
            yield block


def _extract_page_text(page: Page, template: _Template) -> str:
    elements = page.elements
    blocks = [block for block in page.blocks if not page.is_furniture[block.element]]
    article_elements = {_find_article_container(page, blocks, template)}
    for index, element in enumerate(elements):
        if element.parent in article_elements:
            article_elements.add(index)
    body = [block for block in blocks if block.element in article_elements]
    if not body:
        return ""

    # Include a title that precedes the article container, along with any sibling lead paragraphs.
    if not any(elements[block.element].tag == "h1" for block in body):
        preceding = blocks[: blocks.index(body[0])]
        titles = [
            position
            for position, block in enumerate(preceding)
            if elements[block.element].tag == "h1"
        ]
        for block in reversed(preceding[titles[-1] :] if titles else []):
            element = elements[block.element]
            if (
                element.tag not in CONTAINER_TAGS
                and element.parent == elements[preceding[titles[-1]].element].parent
            ):
                body.insert(0, block)
    return "\n".join(
        block.text for block in _strip_template_blocks(page, body, template)
    )


def _extract_lookup_keys(sources: RaggedArray) -> Columns:
    """Return each page's host-level and layout-specific tokens."""

    def get_page_keys(page: Page) -> list[int]:
        tokens = {element.role for element in page.elements} | {
            block.token for block in page.blocks
        }
        return [
            token ^ layout for layout in (0, _hash_layout(page)) for token in tokens
        ]

    return [[*map(get_page_keys, _parse_pages(sources))]]


def _join_templates(
    pages: DataFrame, templates: DataFrame, join_keys: list[str]
) -> DataFrame:
    n_entries = (
        templates.select(F.sum(F.size("roles") + F.size("fixed_texts"))).first()[0] or 0
    )
    return lookup_join(pages, templates, n_entries, join_keys, "left")


def _with_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Join single-row templates in full; for sharded ones, join only the ``excerpt`` matching the page's tokens."""
    large_hosts = snapshot(
        templates.groupBy("host").count().filter("count > 1"), n_rows=F.sum("count")
    )
    if not large_hosts.rows:
        return _join_templates(pages, templates, ["host"]).withColumn(
            "excerpt", F.lit(0)
        )

    def split_by_size(df: DataFrame) -> list[DataFrame]:
        return [
            lookup_join(
                df, large_hosts.df.select("host"), large_hosts.rows, ["host"], how
            )
            for how in ("anti", "semi")
        ]

    (small_host_pages, large_host_pages), (unsharded, sharded) = split_by_size(
        pages
    ), split_by_size(templates)
    roles = sharded.select("host", F.explode("roles").alias("role")).withColumn(
        "token", F.col("role.role")
    )
    entries = roles.unionByName(
        sharded.select("host", F.explode("fixed_texts").alias("token")),
        allowMissingColumns=True,
    )
    large_host_pages = large_host_pages.withColumn("excerpt", F.xxhash64("text"))
    keys = map_texts(
        large_host_pages,
        _extract_lookup_keys,
        "tokens array<long>",
        ["host", "excerpt"],
    ).dropDuplicates(["host", "excerpt"])
    page_tokens = materialize(keys).select(
        "host", "excerpt", F.explode("tokens").alias("token")
    )
    matched_entries = lookup_join(
        page_tokens,
        entries,
        large_hosts.metrics["n_rows"] * _ENTRIES_PER_ROW,
        ["host", "token"],
    )
    with_excerpts = _join_templates(
        large_host_pages,
        materialize(_packed(matched_entries, "excerpt")),
        ["host", "excerpt"],
    )
    return with_excerpts.unionByName(
        _join_templates(small_host_pages, unsharded, ["host"]), allowMissingColumns=True
    )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every row, with one line of text per article block.

    Template text and anything marked up as a menu, form, advert or comment is removed from the article.
    Pages without a template (e.g. a null URL or a small host) are scored on their own prose alone, and
    ties between slots go to the first. HTML is not truncated, and null or empty HTML yields empty text.
    Duplicate rows are preserved, and empty input returns no rows.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, sources in iter_text_slices(batches, 4 << 20):
            template_cache, texts = {}, []
            keys = zip(rows["host"].to_pylist(), rows["excerpt"].to_pylist())
            for index, (key, page) in enumerate(zip(keys, _parse_pages(sources))):
                if key not in template_cache:
                    roles = {
                        role.pop("role"): _Role(**role)
                        for role in rows["roles"][index].as_py() or []
                    }
                    template_cache[key] = _Template(
                        roles, frozenset(rows["fixed_texts"][index].as_py() or [])
                    )
                texts.append(
                    _extract_page_text(
                        page, _select_layout_template(page, template_cache[key])
                    )
                )
            yield rows["page_id"], rows["url"], texts, [*map(len, texts)]

    joined = _with_templates(_with_host(pages), templates)
    return map_batches(
        joined,
        process_batches,
        f"page_id {dict(pages.dtypes)['page_id']}, url string, text string, n_chars long",
    )
