"""Near-duplicate documents: a Jaccard join over word 5-grams.

Every text has a band of MinHash values in each of several trees, kept as one
hash, and texts that agree on a whole band are compared.  Bands are as long as
they can be while a pair at the threshold is still found with the target
probability.
Pairs found are verified on their exact 5-gram sets.

Identical texts are joined once, as a class.  Members of a crowded trie node
are compared block by block inside tasks, and tasks return one row per text
(its links, and the smallest text it is connected to), never a row per pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.store import stored, table

WORDS, TREES, FULL_PREFIX = 5, 24, 16
SIMILARITY, RECALL = 0.8, 0.999
#: Texts of a trie node compared at a time with as many others.
BLOCK = 256
PAIRS_AT_ONCE = 1 << 19
WORD = re.compile(r"\w+")
NODE = ["tree", "prefix", "low", "high"]


def matched_prefix(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix, from FULL_PREFIX down, at which two texts of this
    similarity agree in at least one tree with the probability recall."""
    length = FULL_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return value


def word_hashes(text: str, known: WordHashes) -> np.ndarray:
    return np.array([known[w] for w in WORD.findall(text.lower())], dtype=np.uint64)


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one
    run of its own."""
    words = np.pad(words, (0, max(0, WORDS - len(words))))
    mixed = np.zeros(len(words) - WORDS + 1, dtype=np.uint64)
    for k in range(WORDS):
        mixed = (mixed ^ words[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def prefixes(grams: np.ndarray, factors: np.ndarray, length: int) -> np.ndarray:
    """Per tree, one hash of the first length MinHash values."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(factors), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(short), 4096):
        part = short[None, start : start + 4096] * factors[:, :1] + factors[:, 1:]
        np.minimum(low, part.min(axis=1), out=low)
    path = np.zeros(TREES, dtype=np.uint64)
    for level in low.reshape(TREES, length).T:
        path = (path ^ level) * np.uint64(0xD6E8FEB86659FD93)
        path ^= path >> np.uint64(32)
    return path.astype(np.int64)


def sketch(documents: DataFrame, length: int) -> DataFrame:
    """Per row: doc_id, a 128-bit key of the word sequence, and its prefix in
    every tree.  Texts without words have neither."""
    seeds = np.random.default_rng(7).integers(1, 1 << 32, (TREES * length, 2), dtype=np.uint32)
    seeds[:, 0] |= 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            keys, paths = [], []
            for text in batch.column("text"):
                words = word_hashes(text.as_py() or "", known)
                keys.append(xxhash.xxh3_128_digest(words.tobytes()) if len(words) else None)
                paths.append(prefixes(shingles(words), seeds, length) if len(words) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                ["doc_id", "key", "paths"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, key binary, paths array<long>")


def whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no trie node is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.flatnonzero(_starts(pa.Table.from_batches([batch])))
        same = bool(held) and all(held[-1].column(c)[-1] == batch.column(c)[0] for c in NODE)
        if held and not same:
            yield pa.Table.from_batches(held)
            held = []
        last = int(changed[-1])
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _starts(rows: pa.Table) -> np.ndarray:
    columns = [rows.column(c).to_numpy() for c in NODE]
    first = np.ones(len(columns[0]), dtype=bool)
    first[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return first


def first_meetings(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs that meet in these nodes and in no earlier
    tree, so every pair is compared once.  Two blocks are paired across."""
    begins = np.flatnonzero(_starts(rows))
    size = rows.num_rows
    ends = np.repeat(np.append(begins[1:], size), np.diff(np.append(begins, size)))
    paths = rows.column("paths").combine_chunks().flatten().to_numpy().reshape(size, TREES)
    tree, low, high, block = (rows.column(c).to_numpy() for c in ("tree", "low", "high", "block"))
    partners = ends - np.arange(size) - 1
    total = np.cumsum(partners)
    start = 0
    while start < size:
        stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS_AT_ONCE)))
        count = partners[start:stop]
        left = np.repeat(np.arange(start, stop), count)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        across = (low[left] == high[left]) | (block[left] != block[right])
        left, right = left[across], right[across]
        met = np.argmax(paths[left] == paths[right], axis=1) == tree[left]
        yield left[met], right[met]
        start = stop


def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each node that meet another one there first."""
    for rows in whole_nodes(batches):
        found = np.zeros(rows.num_rows, dtype=bool)
        for left, right in first_meetings(rows):
            found[left] = found[right] = True
        yield from rows.filter(pa.array(found)).to_batches()


def overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the given pairs of sorted sets; pairs of
    one node follow each other."""
    common = np.zeros(len(left), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(node[left])) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(left)]):
        a, b = left[start:stop], right[start:stop]
        if len(a) >= 64:
            common[start:stop] = _crowded_overlaps(sets, a, b)
        else:
            for k, (i, j) in enumerate(zip(a, b), start):
                x, y = sets[i], sets[j]
                common[k] = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
    return common


def _crowded_overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The same for many pairs of few sets, as products of presence matrices
    over the elements that two or more sets hold."""
    used, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    owner = np.repeat(np.arange(len(used)), [len(sets[i]) for i in used])
    _, column, times = np.unique(np.concatenate([sets[i] for i in used]), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(used), len(used)), dtype=np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [begin, begin + 8192])
        has = np.zeros((len(used), 8192), dtype=np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        common += has @ has.T
    return common[place[: len(left)], place[len(left) :]].astype(np.int64)


def verifier(similarity: float):
    """Exact comparison of the members of each node: per member the number of
    documents it links to, and the smallest id it is connected to here."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for rows in whole_nodes(batches):
            words = [word_hashes(t.as_py() or "", known) for t in rows.column("text")]
            # A repeated or reused doc_id may have brought another text along.
            keys = rows.column("key").to_pylist()
            right_text = [xxhash.xxh3_128_digest(w.tobytes()) == k for w, k in zip(words, keys)]
            # Repeated rows bring the same text along more than once.
            seen: set[tuple[int, int]] = set()
            for row, at in enumerate(zip(np.cumsum(_starts(rows)).tolist(), rows.column("member").to_pylist())):
                right_text[row] = right_text[row] and at not in seen
                if right_text[row]:
                    seen.add(at)
            sets = [shingles(w) for w, ok in zip(words, right_text) if ok]
            rows = rows.filter(pa.array(right_text, pa.bool_()))
            if not rows.num_rows:
                continue
            ids, copies = rows.column("member").to_numpy(), rows.column("copies").to_numpy()
            sizes = np.array([len(s) for s in sets])
            links, smallest = np.zeros(len(ids), dtype=np.int64), ids.copy()
            node = np.cumsum(_starts(rows))
            edges = []
            for left, right in first_meetings(rows):
                # Sets of too different sizes cannot be similar enough.
                small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
                able = (ids[left] != ids[right]) & (small >= similarity * large)
                left, right = left[able], right[able]
                common = overlaps(sets, left, right, node)
                close = common >= similarity * (sizes[left] + sizes[right] - common)
                left, right = left[close], right[close]
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                edges.append((left, right))
            while True:
                before = smallest.copy()
                for left, right in edges:
                    np.minimum.at(smallest, left, smallest[right])
                    np.minimum.at(smallest, right, smallest[left])
                if (before == smallest).all():
                    break
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(links[linked]), pa.array(smallest[linked])],
                ["member", "links", "smallest"],
            )

    return verify


def connected(edges: DataFrame) -> DataFrame:
    """(member, root) for every member of an edge list (member, smallest),
    where root is the smallest member connected to it; roots are left out."""
    edges = stored(edges.where("member != smallest").distinct(), "links")
    while True:
        # Each member keeps its smallest neighbour; its other neighbours now
        # point to that one, until every member has one parent.
        least = edges.withColumn("least", F.min("smallest").over(Window.partitionBy("member")))
        if least.where("smallest != least").isEmpty():
            break
        pairs = F.explode(F.array(F.struct("member", "least"), F.struct(F.col("smallest").alias("member"), "least")))
        moved = least.select(pairs.alias("e")).select("e.member", F.col("e.least").alias("smallest"))
        edges = stored(moved.where("member != smallest").distinct(), "links")
    while True:
        above = edges.select(F.col("member").alias("smallest"), F.col("smallest").alias("above"))
        higher = edges.join(above, "smallest", "left")
        if higher.where("above IS NOT NULL").isEmpty():
            return edges.withColumnRenamed("smallest", "root")
        edges = stored(higher.select("member", F.coalesce("above", "smallest").alias("smallest")), "links")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document (doc_id, text): doc_id, class_id, n_links.

    n_links counts the other documents whose 5-gram sets have at least this
    Jaccard similarity, copies included.  class_id is the smallest doc_id
    reachable over such links, the document's own if it has none.  Case and
    punctuation do not count.  NULL, empty and wordless texts link to nothing.
    A doc_id of NULL keeps its row, with links only to exact copies.  Repeated
    rows count as copies.
    """
    rows = stored(sketch(documents, matched_prefix(similarity, recall)), "sketches")
    texts = rows.where("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("member"), F.count("*").alias("copies"), F.any_value("paths").alias("paths")
    )
    texts = stored(texts, "texts")
    nodes = texts.where("member IS NOT NULL").select("member", F.posexplode("paths").alias("tree", "prefix"))
    crowded = nodes.groupBy("tree", "prefix").count().where("count > 1")
    crowded = stored(crowded.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"), "nodes")
    blocked = (
        nodes.join(crowded, ["tree", "prefix"])
        .join(texts, "member")
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    blocked = blocked.select(*NODE, "block", "member", "copies", "key", "paths")
    met = _by_node(blocked).mapInArrow(meeting, blocked.schema)
    met = stored(met, "meetings")
    text = documents.select(F.col("doc_id").cast("long").alias("member"), F.col("text").cast("string").alias("text"))
    full = met.join(text, "member")
    checked = _by_node(full).mapInArrow(verifier(similarity), "member long, links long, smallest long")
    checked = stored(checked, "verified")
    roots = connected(checked.select("member", "smallest"))
    links = checked.groupBy("member").agg(F.sum("links").alias("links"))
    classes = texts.select("key", "member", "copies").join(links, "member", "left").join(roots, "member", "left")
    classes = stored(
        classes.select(
            "key",
            F.coalesce("root", "member").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "classes",
    )
    return rows.select("doc_id", "key").join(classes, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _by_node(rows: DataFrame) -> DataFrame:
    return rows.repartition(*NODE).sortWithinPartitions(*NODE)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and link count of every document."""
    return near_duplicates(table(spark, folder, "documents"))
