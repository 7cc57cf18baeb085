"""Near-duplicate documents by MinHash bands, exact confirmation and connected components.

Texts with the same set of shingles are one *class*, represented by its smallest
``doc_id``.  Classes that agree in a whole band of hash minima meet in a bucket.  A bucket
is first compared in a star around its smallest member.  That links whole groups of near
copies with one comparison for each member; only members that are still in different
components are then compared with each other.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from vaultweave.llm.components import connected_components
from vaultweave.llm.tables import read_table, stored, text_slices
from vaultweave.llm.word_arrays import Texts, mix, shingle_set

SHINGLE_WORDS = 5
# Hash minima of a signature, cut into bands of equal length.
MINIMA = 144
# Chance at which two sets that are just alike enough may share no band.
MISSED = 2e-5
# Members of a bucket compared at once; bounds a task's memory.
BLOCK_MEMBERS = 500
# Standard deviations below the wanted similarity at which a signature rules a pair out.
_DOUBT = 5.0


def band_rows(percent: int) -> int:
    """The longest bands that still bring sets of this similarity together."""
    return max((rows for rows in range(2, MINIMA + 1)
                if (1 - (percent / 100) ** rows) ** (MINIMA // rows) <= MISSED), default=1)


def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of ``count`` universal hash functions modulo 2^32."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[:count] | np.uint32(1), seeds[count:]


def signature(shingles: np.ndarray, factors: np.ndarray, summands: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set of shingles."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(small), 1024):
        np.minimum(least, (small[at:at + 1024] * factors + summands).min(axis=0), out=least)
    return least


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles."""
    return np.array([shingles.sum(), mix(shingles.copy()).sum()], np.uint64).tobytes()


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The set of shingles of each text."""
    texts = Texts.of(column, lower=True)
    words = texts.hashes()
    for first, end in zip(texts.word_at[:-1], texts.word_at[1:], strict=True):
        yield shingle_set(words[first:end], SHINGLE_WORDS)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            sets = list(_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(s) for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["set_key", "shingles"])


def sign(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` and hash ``minima`` of every document.

    A text without words has 0 shingles and null ``set_key`` and ``minima``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = _hash_family(MINIMA)
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, keys, minima = [], [], []
                for shingles in _sets(part.column("text")):
                    full = len(shingles) > 0
                    sizes.append(len(shingles))
                    keys.append(_set_key(shingles) if full else None)
                    minima.append(signature(shingles, *family).tobytes() if full else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.binary()), pa.array(minima, pa.binary())],
                    names=["doc_id", "text_key", "n_shingles", "set_key", "minima"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_key binary, minima binary")


def _buckets(classes: DataFrame, percent: int) -> DataFrame:
    """One row per class and band: the ``bucket`` in which alike classes meet."""
    rows = band_rows(percent)
    width = 4 * rows
    bands = F.array(*[F.xxhash64(F.lit(band), F.substring("minima", 1 + band * width, width))
                      for band in range(MINIMA // rows)])
    return classes.select("set_key", "n_shingles", F.explode(bands).alias("bucket"))


def _sizes_fit(left: str, right: str, percent: int) -> Column:
    """Sets whose sizes differ too much can't be alike enough."""
    return (100 * F.least(left, right)) >= (percent * F.greatest(left, right))


def _star_pairs(buckets: DataFrame, percent: int) -> DataFrame:
    """Each member of a bucket with the bucket's smallest member."""
    hubs = (buckets.groupBy("bucket")
            .agg(F.min(F.struct("set_key", "n_shingles")).alias("hub"), F.count(F.lit(1)).alias("members"))
            .where("members > 1").select("bucket", F.col("hub.set_key").alias("a"),
                                         F.col("hub.n_shingles").alias("a_size")))
    return (buckets.join(hubs, "bucket").where("set_key <> a").where(_sizes_fit("a_size", "n_shingles", percent))
            .select("a", F.col("set_key").alias("b")).distinct())


def _open_members(buckets: DataFrame, linked: DataFrame) -> DataFrame:
    """The members of every bucket that the star left in several components.

    Buckets of other bands with just the same members are left out.  Large buckets are cut
    into blocks; ``low`` and ``high`` name the pair of blocks that a row is compared in.
    """
    placed = buckets.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    split = (placed.groupBy("bucket").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count(F.lit(1)).alias("members"),
        F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("who"))
        .where("first <> last").dropDuplicates(["members", "who"])
        .select("bucket", F.ceil(F.col("members") / BLOCK_MEMBERS).alias("blocks")))
    own = F.pmod(F.xxhash64("set_key", F.lit(7)), F.col("blocks"))
    return (placed.join(split, "bucket").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "set_key", "component"))


def _spanning_links(members: pa.Table, percent: int) -> pa.Table:
    """Links between components inside one block, as few as keep their members together."""
    keys = members.column("set_key").to_pylist()
    lists = members.column("shingles").combine_chunks()
    sets = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
    sizes = np.array([len(s) for s in sets])
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[place] > 1
    row, place = row[shared], np.unique(place[shared], return_inverse=True)[1]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(place, (first, first + 4096))
        block = np.zeros((len(sets), 4096), np.float32)
        block[row[a:b], place[a:b] - first] = 1
        both += block @ block.T
    union = sizes[:, None] + sizes[None, :] - both
    component = np.unique(members.column("component").to_pylist(), return_inverse=True)[1]
    linked = (100 * both >= percent * union) | (component[:, None] == component[None, :])
    unseen, pairs = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        queue = [first] if unseen[first] else []
        unseen[first] = False
        while queue:
            at = queue.pop()
            new = np.flatnonzero(linked[at] & unseen)
            unseen[new] = False
            queue.extend(new.tolist())
            pairs += [(keys[at], keys[k]) for k in new if component[at] != component[k]]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()),
                     "b": pa.array([p[1] for p in pairs], pa.binary())})


def _alike(left: str, right: str, percent: int) -> Column:
    """Whether signatures leave room for the wanted similarity."""
    wanted = percent / 100

    @F.pandas_udf(BooleanType())
    def room_left(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=bool)
        a, b = (np.frombuffer(b"".join(side), np.uint32).reshape(len(side), -1) for side in (left, right))
        room = _DOUBT * (wanted * (1 - wanted) / a.shape[1]) ** 0.5
        return pd.Series((a == b).mean(axis=1) >= wanted - room)

    return room_left(left, right)


def _linked(left: str, right: str, percent: int) -> Column:
    """Whether two full sets reach the wanted similarity."""
    both = F.size(F.array_intersect(left, right))
    return 100 * both >= percent * (F.size(left) + F.size(right) - both)


def _attach(pairs: DataFrame, classes: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``a_<column>`` and ``b_<column>`` of its two classes."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("set_key").alias(side), F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def _shingles_of(keys: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The full set of ``shingles`` of each distinct ``set_key`` in ``keys``."""
    named = keys.distinct().join(classes.select("set_key", "doc_id"), "set_key")
    texts = documents.join(named.select(F.col("doc_id").alias("wanted")).distinct(),
                           F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    # Rows that repeat a doc_id may hold other texts; those of no named class go again.
    return stored(texts.select("text").mapInArrow(_full_sets, "set_key binary, shingles array<long>")
                  .join(named.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]),
                  "shingle_sets")


def _star_links(buckets: DataFrame, classes: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs of the stars whose signatures, and then whose full sets, are alike enough."""
    likely = stored(_attach(_star_pairs(buckets, percent), classes, "minima")
                    .where(_alike("a_minima", "b_minima", percent)).select("a", "b"), "likely_pairs")
    sets = _shingles_of(likely.select(F.explode(F.array("a", "b")).alias("set_key")), classes, documents)
    return _attach(likely, sets, "shingles").where(_linked("a_shingles", "b_shingles", percent)).select("a", "b")


def _other_links(buckets: DataFrame, linked: DataFrame, classes: DataFrame, documents: DataFrame,
                 percent: int) -> DataFrame:
    """Links between components that share a bucket, from comparing full sets block by block."""
    members = stored(_open_members(buckets, linked), "open_members")
    sets = _shingles_of(members.select("set_key"), classes, documents)
    return (members.join(sets, "set_key").groupBy("bucket", "low", "high")
            .applyInArrow(lambda block: _spanning_links(block, percent), "a binary, b binary"))


def group_near_duplicates(documents: DataFrame, percent: int = 85, keep_keys: bool = False) -> DataFrame:
    """The near-duplicate component of every document.

    Words are lower-cased in A-Z.  A document's set holds its distinct runs of
    ``SHINGLE_WORDS`` words; a shorter text is one shingle.  Documents are linked when
    their sets have at least ``percent`` percent of their union in common.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` that links lead to) and ``kept`` (whether it is its own component's smallest).
    Null and empty texts have 0 shingles and are linked with nothing.  Repeated rows are
    linked with each other and stay; of null ids only the text counts.  ``keep_keys`` adds
    ``text_key``, a fingerprint that tells rows of one id apart, and ``component``, the key
    of the component itself: ids may be null or shared by unrelated texts.  It is null for
    texts without words.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stored(sign(documents), "signatures")
    classes = stored(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("minima").alias("minima")), "shingle_classes")
    buckets = stored(_buckets(classes, percent), "buckets")
    links = stored(_star_links(buckets, classes, documents, percent), "star_links")
    linked = connected_components(links)
    rest = stored(_other_links(buckets, linked, classes, documents, percent), "other_links")
    if not rest.isEmpty():
        # The first components stand in for all links found so far.
        linked = connected_components(linked.select(F.col("component").alias("a"), F.col("node").alias("b")).union(rest))
    placed = classes.select("set_key", "doc_id").join(
        linked.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select("set_key", "component", "component_id")
    return (signed.join(named, "set_key", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    *["text_key", "component"] * keep_keys))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate component of every document of the corpus, linked from 85 percent upwards."""
    return group_near_duplicates(read_table(spark, source_dir, "documents"), percent=85)


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each component of texts alike by ``percent``, with all its columns.

    The one with the smallest ``doc_id`` stays, once if its row is repeated; without any id,
    one of them stays.  Documents without words are copies of nothing, so all of them stay.
    """
    key = F.xxhash64("text")
    groups = group_near_duplicates(documents, percent, keep_keys=True).where("kept")
    same_text = ["component_id", "text_key"]
    chosen = stored(
        groups.where("component is not null").groupBy("component", "component_id")
        .agg(F.min("text_key").alias("text_key"), F.count(F.lit(1)).alias("copies")).select(*same_text, "copies")
        .union(groups.where("component is null").select(*same_text, F.lit(1).cast("long")).distinct())
        .select(F.col("component_id").alias("chosen_id"), F.col("text_key").alias("chosen_text"), "copies"), "chosen")
    # Packed, because the documents may have columns of any name.
    packed = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), key.alias("own_text"))
    rows = packed.join(chosen, F.col("own_id").eqNullSafe(F.col("chosen_id")) & (F.col("own_text") == F.col("chosen_text")))
    single = rows.where("copies = 1").select("document.*")
    repeated = chosen.where("copies > 1")
    if repeated.isEmpty():
        return single
    return single.union(rows.where("copies > 1").dropDuplicates(["chosen_id", "chosen_text"]).select("document.*"))
