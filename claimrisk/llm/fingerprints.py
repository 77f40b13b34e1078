"""Merkle tree fingerprints for detecting identical documents and locating edits.

The levels below the root are sections, paragraphs (lines) and phrases (the leaves). Boundaries use
content-defined chunking. A section ends at an empty paragraph or one whose digest meets the boundary
condition, so inserting a paragraph changes only one section. Similarly, a phrase ends with its
sentence or at a word selected by a hash of its last characters, which also splits unpunctuated text.
"""

from __future__ import annotations

import itertools
import struct
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_LEVELS = ("sections", "paragraphs", "phrases")
_PARAGRAPHS_PER_SECTION = 4
_WORDS_PER_PHRASE = 16
# One odd multiplier per character in the hash window used to detect phrase boundaries.
_MULTIPLIERS = np.cumprod(np.full(6, 0x9E3779B1, np.uint32), dtype=np.uint32)
# Code point range of scripts without spaces (Thai to CJK), where any character may end a word.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x0E00, 0x9FFF

# (start, end, digest). Offsets are in code points, and the span includes the separator.
Node = tuple[int, int, bytes]
_NODE_FORMAT = "<II16s"

_ARROW_TREE = pa.struct({"root": pa.string(), **dict.fromkeys(_LEVELS, pa.binary())})
_ARROW_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_ARROW_COMPARISON = pa.struct(
    {"likeness": pa.float64(), "removed": _ARROW_SPANS, "added": _ARROW_SPANS}
)


def _build_parent(children: Sequence[Node], level: bytes) -> Node:
    hasher = blake2b(
        b"".join([child[2] for child in children]), digest_size=16, person=level
    )
    return children[0][0], children[-1][1], hasher.digest()


def _find_phrase_ends(lines: str) -> list[int]:
    """Return the phrase end offsets in newline-terminated text. Lines are split independently."""
    window_size = len(_MULTIPLIERS)
    code_points = np.frombuffer(("\n" * window_size + lines).encode("utf-32-le"), "<u4")
    is_unspaced = (code_points >= _FIRST_UNSPACED) & (code_points <= _LAST_UNSPACED)
    word_breaks = np.flatnonzero((code_points <= ord(" ")) | is_unspaced)[window_size:]
    windows = code_points[word_breaks - np.arange(window_size)[:, None]]
    hashes = (windows * _MULTIPLIERS[:, None]).sum(axis=0, dtype=np.uint32)
    is_end = (hashes < 2**32 // _WORDS_PER_PHRASE) & (windows != ord("\n")).all(axis=0)
    for terminator in ".!?":
        is_end |= windows[1] == ord(terminator)
    return (word_breaks[is_end | (windows[0] == ord("\n"))] + 1 - window_size).tolist()


def _tree(text: str) -> dict:
    sections = []
    paragraphs = []
    phrases = []
    section_start = 0
    paragraph_start = 0
    lines = text + "\n"
    for start, end in itertools.pairwise([0, *_find_phrase_ends(lines)]):
        phrases.append(
            (start, end, blake2b(lines[start:end].encode(), digest_size=16).digest())
        )
        if lines[end - 1] != "\n":
            continue
        paragraphs.append(_build_parent(phrases[paragraph_start:], b"paragraph"))
        paragraph_start, (line_offset, _, digest) = len(phrases), paragraphs[-1]
        if (
            end in (line_offset + 1, len(lines))
            or digest[0] % _PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append(_build_parent(paragraphs[section_start:], b"section"))
            section_start = len(paragraphs)
    levels = zip(_LEVELS, (sections, paragraphs, phrases))
    packed = {
        name: b"".join([struct.pack(_NODE_FORMAT, *node) for node in nodes])
        for name, nodes in levels
    }
    return {"root": _build_parent(sections, b"root")[2].hex(), **packed}


def _get_children(packed_level: bytes, parents: Sequence[Node]) -> list[Node]:
    nodes = list(struct.iter_unpack(_NODE_FORMAT, packed_level)) if parents else []
    return [
        node
        for start, end, _ in parents
        for node in nodes[bisect_left(nodes, (start,)) : bisect_left(nodes, (end,))]
    ]


def _find_unmatched_nodes(
    nodes: Sequence[Node], other_nodes: Sequence[Node]
) -> list[Node]:
    """Return the multiset difference of ``nodes`` minus ``other_nodes``, compared by digest."""
    digest_counts = Counter(digest for _, _, digest in other_nodes)
    unmatched = []
    for node in nodes:
        if digest_counts.get(node[2]):
            digest_counts[node[2]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _leaves_to_spans(leaves: Sequence[Node], text_length: int) -> list[tuple[int, int]]:
    spans = []
    for start, end, _ in leaves:
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, min(end, text_length)))
    return spans


def _compare(old: Mapping, new: Mapping) -> dict:
    last_offset = -struct.calcsize(_NODE_FORMAT)
    old_end, new_end = (
        struct.unpack(_NODE_FORMAT, tree["sections"][last_offset:])[1]
        for tree in (old, new)
    )
    removed, added = [(0, old_end, old["root"])], [(0, new_end, new["root"])]
    for level in (*_LEVELS, None):
        removed, added = _find_unmatched_nodes(removed, added), _find_unmatched_nodes(
            added, removed
        )
        if level:
            removed, added = _get_children(old[level], removed), _get_children(
                new[level], added
            )
    changed_chars = sum(end - start for start, end, _ in removed + added)
    return {
        "likeness": 1 - changed_chars / (old_end + new_end),
        "removed": _leaves_to_spans(removed, old_end - 1),
        "added": _leaves_to_spans(added, new_end - 1),
    }


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: a hex ``root`` and packed nodes per level. Null counts as empty."""

    @F.arrow_udf(from_arrow_schema(_ARROW_TREE))
    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array([_tree(text.as_py() or "") for text in texts], _ARROW_TREE)

    return build_trees(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two ``merkle_tree`` values without reading the original texts.

    ``removed`` and ``added`` are the code point spans of phrases found only in the old and only in
    the new text. ``likeness`` is the fraction of both texts outside those spans, from 0 to 1. Moved
    content changes the root but does not reduce ``likeness``.
    """

    @F.arrow_udf(from_arrow_schema(_ARROW_COMPARISON))
    def diff_trees(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees, new_trees)
        return pa.array(
            [_compare(old.as_py(), new.as_py()) for old, new in pairs],
            _ARROW_COMPARISON,
        )

    return diff_trees(old, new)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root as ``fingerprint``. Null counts as empty."""
    with_trees = docs.withColumn("tree", merkle_tree("text"))
    return with_trees.withColumn("fingerprint", F.col("tree.root"))


def compare_versions(docs: DataFrame, *version_columns: str) -> DataFrame:
    """Fingerprint ``text`` and compare it with the text in each of ``version_columns``.

    For each version, adds ``<version>_fingerprint`` and the ``compare_trees`` result as
    ``<version>_changes``.
    """
    result_columns = {}
    for version in version_columns:
        tree = merkle_tree(version)
        result_columns[f"{version}_fingerprint"] = tree["root"]
        result_columns[f"{version}_changes"] = compare_trees("tree", tree)
    return with_fingerprints(docs).withColumns(result_columns)
