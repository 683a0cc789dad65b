"""Near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints are compared exactly, tile against tile, with exclusive-or and
bit counts.  Tiles hold fingerprints of one population count; two tiles whose
counts differ by more than the radius cannot hold a link and are never paired.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from lakestrata.llm.common import map_texts, stored
from lakestrata.llm.components import connected_components

#: Seed of XXH64 for shingles.
SEED = 42
#: Fingerprints in a tile; a pair of tiles is compared at once.
TILE = 1024


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit by bit the majority among the hashes of the text's shingles, as a
    signed number; 0 for a text without words.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` of every whole text."""

    def start():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return map_texts(docs, start, [StructField("fingerprint", LongType())], id_col, text_col)


def _shared_blocks(radius: int) -> list[Column]:
    """Keys of which two fingerprints within the radius share at least one:
    all ways to leave out ``radius`` of ``radius + 2`` blocks of bits."""
    bounds = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:])]
    keys = []
    for n, kept in enumerate(combinations(masks, 2)):
        mask = sum(kept)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(n).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return keys


def _compare(radius: int):
    """For each pair of tiles, a chain of links that joins all fingerprints
    which links between the tiles join."""

    def run(batches):
        for batch in batches:
            links = []
            left, right = batch.column(0), batch.column(1)
            for a, b in zip(left, right):
                a = a.values.to_numpy().view(np.uint64)
                b = b.values.to_numpy().view(np.uint64)
                near = np.bitwise_count(a[:, None] ^ b[None, :]) <= radius
                links.append(_forest(near, a.view(np.int64), b.view(np.int64)))
            found = np.concatenate(links) if links else np.empty((0, 2), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    return run


def _forest(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links with the components of ``near`` (rows: ``a``, columns: ``b``),
    at most one for each row and column."""
    rows, columns = near.any(1), near.any(0)
    links = []
    near = near[np.ix_(rows, columns)]
    a, b = a[rows], b[columns]
    while len(a):
        # all that the first row reaches
        in_a = np.zeros(len(a), bool)
        in_a[0] = True
        while True:
            in_b = near[in_a].any(0)
            grown = near[:, in_b].any(1)
            if (grown == in_a).all():
                break
            in_a = grown
        members = np.concatenate((a[in_a], b[in_b]))
        links.append(np.stack((members[1:], np.full(len(members) - 1, members[0])), 1))
        near, a, b = near[np.ix_(~in_a, ~in_b)], a[~in_a], b[~in_b]
    return np.concatenate(links) if links else np.empty((0, 2), np.int64)


def link_fingerprints(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a``, ``b`` with the components of all pairs of fingerprints
    that differ in at most ``radius`` bits.

    Only fingerprints that share two of ``radius + 2`` blocks of bits can be
    that near, so tiles are formed within such a share; a large share gives
    many tiles of bounded size.
    """
    keyed = distinct.select(
        "fingerprint", F.bit_count("fingerprint").alias("ones"), F.explode(F.array(*_shared_blocks(radius))).alias("key")
    )
    shares = keyed.groupBy("key", "ones").count()
    wanted = (
        shares.groupBy("key")
        .agg(F.sum("count").alias("members"), F.collect_list(F.struct("ones", "count")).alias("sizes"))
        .where("members > 1")
        .select("key", F.explode("sizes").alias("size"))
        .select("key", "size.ones", F.ceil(F.col("size.count") / TILE).alias("tiles"))
    )
    tiles = (
        keyed.join(wanted, ["key", "ones"])
        .groupBy("key", "ones", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    tiles = stored(tiles)
    other = tiles.select("key", F.col("ones").alias("ones2"), F.col("tile").alias("tile2"), F.col("members").alias("members2"))
    pairs = tiles.join(other, "key").where(
        f"ones2 - ones BETWEEN 0 AND {int(radius)} AND (ones2 > ones OR tile2 >= tile)"
        " AND (ones2 > ones OR tile2 > tile OR size(members) > 1)"
    )
    return pairs.select("members", "members2").mapInArrow(_compare(radius), "a long, b long").where("a <> b").distinct()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Label every text with the smallest id among its near duplicates.

    Texts are linked when their fingerprints differ in at most ``radius``
    bits; groups are whatever links reach.  Returns the id, ``fingerprint``
    (signed) and ``component_id`` for each input row.  Null and empty texts
    and those of white space only have fingerprint 0.  Copies and repeated
    rows share a group; null ids never label one unless it has no other id.
    Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    components = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    labels = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = grouped.join(labels, "component").select("fingerprint", "component_id")
    return marked.join(labelled, "fingerprint").select(id_col, "fingerprint", "component_id")
