"""Detect each host's constant template blocks by voting across all of its pages.

Tasks induce a wrapper for each partition of a host's pages, and these are merged into one wrapper
per host. Votes are then aggregated per slot. Only page outlines and hashes are shuffled.
"""

import json
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabulearn.llm.batches import apply_arrow_udf
from tabulearn.llm.content_slots import identity
from tabulearn.llm.dom import TEXT_TAG, Node, parse
from tabulearn.llm.furniture import remove_boilerplate
from tabulearn.llm.wrappers import Slot, induce_wrapper
from tabulearn.runtime import persist_as_parquet

_OUTLINE_TYPE = pa.struct(
    {"tree": pa.string(), "identity": pa.int64(), "texts": pa.list_(pa.int64())}
)
_MERGED_SCHEMA = pa.schema(
    {
        "site": pa.int64(),
        "part": pa.int64(),
        "member": pa.int64(),
        "slots": pa.list_(pa.int32()),
        "tree": pa.string(),
    }
)
_PAGE_KEY_COLUMNS = ["site", "page"]
_BATCH_ROWS = 256


def constant_blocks(pages: DataFrame, partition_size: int) -> DataFrame:
    """Find template blocks in rows of ``site``, ``page`` (a hash), ``address`` and ``source``.

    Returns one row per page that has template blocks, with ``site``, ``page``, ``voters`` (the
    host's number of voting pages), ``places`` (the blocks' leaf indices) and their ``votes``.
    """
    outline = apply_arrow_udf(
        lambda: _build_outlines, _OUTLINE_TYPE, F.col("source")
    ).alias("outline")
    outlines = persist_as_parquet(
        pages.select(*_PAGE_KEY_COLUMNS, "address", outline).select(
            *_PAGE_KEY_COLUMNS, "address", "outline.*"
        ),
        "outlines",
    )
    slots = _assign_host_slots(
        outlines.select(*_PAGE_KEY_COLUMNS, "address", "tree").distinct(),
        max(partition_size, 2),
    )
    # Deduplicate versions of the same article so its content is not mistaken for the template.
    first_page = F.min(F.struct("address", "page"))["page"].alias("page")
    voters = persist_as_parquet(
        outlines.groupBy("site", "identity").agg(first_page).drop("identity"), "voters"
    )
    blocks = (
        outlines.select(*_PAGE_KEY_COLUMNS, "texts")
        .repartition(*_PAGE_KEY_COLUMNS)
        .dropDuplicates(_PAGE_KEY_COLUMNS)
        .join(slots.hint("merge"), _PAGE_KEY_COLUMNS)
        .join(
            voters.withColumn("is_voter", F.lit(True)).hint("merge"),
            _PAGE_KEY_COLUMNS,
            "left",
        )
        .select(
            "*", F.posexplode(F.arrays_zip("slots", "texts")).alias("place", "block")
        )
        .selectExpr(
            *_PAGE_KEY_COLUMNS,
            "is_voter",
            "place",
            "block.slots AS slot",
            "block.texts AS text",
        )
    )
    votes = blocks.groupBy("site", "slot", "text").agg(
        F.count("is_voter").alias("votes")
    )
    slot_totals = votes.groupBy("site", "slot").agg(F.sum("votes").alias("total"))
    template_blocks = persist_as_parquet(
        votes.where("votes >= 2")
        .join(slot_totals, ["site", "slot"])
        .where("2 * votes >= total"),
        "templates",
    )
    return persist_as_parquet(
        blocks.join(template_blocks, ["site", "slot", "text"])
        .groupBy(*_PAGE_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("place", "votes")).alias("found"))
        .join(voters.groupBy("site").agg(F.count("*").alias("voters")), "site")
        .selectExpr(
            *_PAGE_KEY_COLUMNS,
            "voters",
            "found.place AS places",
            "found.votes AS votes",
        ),
        "constant-blocks",
    )


def _assign_host_slots(pages: DataFrame, partition_size: int) -> DataFrame:
    """Map each page's leaves to ``slots`` in its host's merged wrapper.

    Trees are merged iteratively, about ``partition_size`` at a time, until one remains per host.
    """
    merged, pending_hosts = _merge_parts(
        pages.withColumnRenamed("page", "member"), partition_size
    )
    slots = merged.where("tree IS NULL").selectExpr(
        "site", "member AS page", "part", "slots"
    )
    while not pending_hosts.isEmpty():
        wrappers = merged.where("tree IS NOT NULL").join(
            pending_hosts, "site", "left_semi"
        )
        merged, pending_hosts = _merge_parts(
            wrappers.selectExpr("site", "part AS member", "'' AS address", "tree"),
            partition_size,
        )
        slot_mapping = merged.where("tree IS NULL").selectExpr(
            "site", "member AS part", "part AS next_part", "slots AS moves"
        )
        slots = slots.join(
            slot_mapping.hint("merge"), ["site", "part"], "left"
        ).selectExpr(
            *_PAGE_KEY_COLUMNS,
            "coalesce(next_part, part) AS part",
            "if(moves IS NULL, slots, transform(slots, slot -> moves[slot])) AS slots",
        )
    return slots.drop("part")


def _merge_parts(trees: DataFrame, partition_size: int) -> tuple[DataFrame, DataFrame]:
    """Return member slots and per-partition wrappers, plus the hosts with multiple partitions."""
    partition_counts = trees.groupBy("site").agg(
        F.ceil(F.count("*") / partition_size).alias("parts")
    )
    split_hosts = persist_as_parquet(partition_counts.where("parts > 1"), "host-parts")

    def merge_trees(batches):
        for rows in batched(_iter_merged_rows(batches), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(rows), _MERGED_SCHEMA)

    merged = (
        trees.join(split_hosts, "site", "left")
        .withColumn("part", F.pmod("member", F.coalesce("parts", F.lit(1))))
        .repartition("site", "part")
        .sortWithinPartitions("site", "part", "address", "member")
        .select("site", "part", "member", "tree")
        .mapInArrow(merge_trees, from_arrow_schema(_MERGED_SCHEMA))
    )
    return persist_as_parquet(merged, "wrappers"), split_hosts


def _iter_merged_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (site, part), members in groupby(rows, itemgetter("site", "part")):
        trees = {
            row["member"]: _deserialize_tree(json.loads(row["tree"])) for row in members
        }
        wrapper = induce_wrapper(list(trees.values()), [False] * len(trees))
        slot_indices = {slot: index for index, slot in enumerate(wrapper.leaves())}
        for member, tree in trees.items():
            slots = [slot_indices[leaf.slot] for leaf in tree.leaves()]
            yield {"site": site, "part": part, "member": member, "slots": slots}
        yield {"site": site, "part": part, "tree": _serialize_tree(wrapper)}


def _build_outlines(sources: pa.Array) -> pa.Array:
    rows = []
    for data in sources.to_pylist():
        source = data.decode(errors="replace")
        page = parse(source)
        article_hash = _hash(repr(identity(source, remove_boilerplate(page))))
        rows.append(
            (
                _serialize_tree(page),
                article_hash,
                [_hash(leaf.text) for leaf in page.leaves()],
            )
        )
    return pa.array(rows, _OUTLINE_TYPE)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def _serialize_tree(tree: Slot | Node) -> str:
    """Serialize a tree's structure to JSON, omitting its text."""

    def to_nested_list(node: Slot | Node) -> list:
        if node.tag == TEXT_TAG:
            return []
        return [node.tag, sorted(node.names), *map(to_nested_list, node.children)]

    return json.dumps(to_nested_list(tree), separators=(",", ":"))


def _deserialize_tree(nested: list) -> Node:
    if not nested:
        return Node(TEXT_TAG, text=TEXT_TAG)
    node = Node(nested[0], frozenset(nested[1]))
    node.children = list(map(_deserialize_tree, nested[2:]))
    return node
