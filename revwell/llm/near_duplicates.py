"""Exact set-similarity join of documents by their word shingles, down to groups of linked documents.

Sets are filed under index keys that similar ones share. Each index list is kept
in blocks by set size, so blocks that are too far apart are skipped, and set
profiles rule out most pairs in the others. What is known of one set answers for
those close to it: linked sets need no comparison among themselves, and two sets
whose distances to a third are known often need none either. Similar sets meet in
many lists, but as a rule only the first of these proposes them as a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwell.llm.components import merged_components
from revwell.llm.shingles import mixed, shingle_sets
from revwell.llm.signatures import index_keys, profile, profile_cells
from revwell.llm.storage import discard, stored, unused
from revwell.llm.terms import text_slices

#: Texts shingled at a time, and sets per block of an index list.
TEXTS, BLOCK = 256, 1024
#: Bits (as a power of two) of the filter that holds back texts without a partner: 8 MB, whatever the corpus.
FILTER = 26
#: Lists that a set remembers to be in. Fewer let more pairs be proposed again, but lose none.
FIRST_LISTS = 8


def set_id(elements: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have the same one."""
    total = mixed(elements).sum(dtype=np.uint64) + np.uint64(len(elements))
    return int(mixed(np.array([total])).astype(np.int64)[0])


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_hash, set_id, n`` of every row; ``set_id`` is null without shingles."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(at, TEXTS)
                sets = shingle_sets(rows.column(1).to_pylist(), words)
                ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(2), ids, pa.array([len(s) for s in sets], pa.int64())],
                    ["doc_id", "text_hash", "set_id", "n"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(name, "doc_id long, text_hash long, set_id long, n long")


def new_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[str, np.ndarray, int]]:
    """(text, set, its id) of each set that a task meets for the first time."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            texts = batch.column(0).slice(at, TEXTS).to_pylist()
            for text, elements in zip(texts, shingle_sets(texts, words), strict=True):
                if len(elements) and (own := set_id(elements)) not in seen:
                    seen.add(own)
                    yield text, elements, own


def index_lists(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``list_id, block, ids``: the sets under each key that several share.

    Equal lists come once. ``block`` numbers the parts of a list of over ``BLOCK`` sets, else it is null.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, ids, held = [], [], [], 0
        for _, elements, own in new_sets(batches, words):
            keys.append(index_keys(elements, percent).astype(np.int64))
            sizes.append(np.full(len(keys[-1]), len(elements), np.int32))
            ids.append(np.full(len(keys[-1]), own))
            held += len(keys[-1])
            if held > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, sizes, ids)], ["key", "n", "id"])
                keys, sizes, ids, held = [], [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, sizes, ids)], ["key", "n", "id"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by key, size and id, the lists of two ids or more; a long one leaves in blocks as it comes."""
        rest, blocks_gone = np.empty((2, 0), np.int64), 0

        def blocks(key: int, ids: np.ndarray, gone: int) -> list[tuple[int, int | None, np.ndarray]]:
            if gone or len(ids) > BLOCK:
                return [(key, gone + at // BLOCK, ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
            return [(set_id(ids.view(np.uint64)), None, ids)] if len(ids) > 1 else []

        def batch_of(found: list[tuple[int, int | None, np.ndarray]]) -> pa.RecordBatch:
            ends = np.cumsum([0, *(len(ids) for _, _, ids in found)], dtype=np.int32)
            ids = np.concatenate([rest[1, :0], *(ids for _, _, ids in found)])
            lists, numbers = [f[0] for f in found], [f[1] for f in found]
            return pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int64()), pa.array(numbers, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                ["list_id", "block", "ids"],
            )

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.size:
                continue
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))]
            starts = np.append(0, np.flatnonzero(np.diff(rows[0])) + 1)
            found = []
            sizes = np.diff(starts)
            for at in np.flatnonzero((sizes > 1) | (np.arange(len(sizes)) < (blocks_gone > 0))).tolist():
                ids = rows[1, starts[at] : starts[at + 1]]
                found += blocks(int(rows[0, starts[at]]), ids, 0 if at else blocks_gone)
            if len(starts) > 1:
                blocks_gone = 0
            rest = rows[:, starts[-1] :]
            full = (rest.shape[1] - 1) // BLOCK * BLOCK
            if full:
                found += [(int(rest[0, 0]), blocks_gone + n, rest[1, n * BLOCK : (n + 1) * BLOCK]) for n in range(full // BLOCK)]
                rest, blocks_gone = rest[:, full:], blocks_gone + full // BLOCK
            yield batch_of(found)
        if rest.size:
            yield batch_of(blocks(int(rest[0, 0]), rest[1], blocks_gone))

    postings = docs.select(F.col("text").cast("string")).mapInArrow(file, "key long, n int, id long")
    ordered = postings.repartition("key").sortWithinPartitions("key", "n", "id").select("key", "id")
    return ordered.mapInArrow(shared, "list_id long, block int, ids array<long>").dropDuplicates(["list_id", "block"])


def lists_by_set(lists: DataFrame) -> DataFrame:
    """``set_id, lists``: the smallest ids of lists that hold a set."""
    first = F.slice(F.sort_array(F.collect_list("list_id")), 1, FIRST_LISTS)  # of no more than it has keys
    return lists.select("list_id", F.explode("ids").alias("set_id")).groupBy("set_id").agg(first.alias("lists"))


def id_filter(ids: DataFrame) -> np.ndarray:
    """One bit for each range of ids, set if ``ids`` has any there."""
    cell = F.shiftrightunsigned("set_id", 64 - FILTER)
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    words = ids.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toPandas()  # at most 2 ** (FILTER - 6) rows
    bits = np.zeros(1 << (FILTER - 6), np.int64)
    bits[found["word"].to_numpy("int64")] = found["bits"]
    return bits


def listed_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``set_id, n, profile, lists, text`` of the sets in ``ids`` (``set_id, lists``); any text with the set will do.

    A filter of fixed size spares most other texts the way to the join, which decides.
    """
    bits = docs.sparkSession.sparkContext.broadcast(id_filter(ids))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = bits.value
        for text, _, own in new_sets(batches, words):
            cell = (own & 0xFFFFFFFFFFFFFFFF) >> (64 - FILTER)
            if int(listed[cell >> 6]) >> (cell & 63) & 1:
                yield pa.RecordBatch.from_arrays([pa.array([own]), pa.array([text])], ["set_id", "text"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                rows = batch.slice(at, TEXTS)
                sets = shingle_sets(rows.column(1).to_pylist(), words)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([profile(s, profile_cells(len(s))).tobytes() for s in sets], pa.binary()),
                        rows.column(2),
                        rows.column(1),
                    ],
                    ["set_id", "n", "profile", "lists", "text"],
                )

    texts = docs.select(F.col("text").cast("string")).mapInArrow(name, "set_id long, text string")
    once = texts.join(ids, "set_id").groupBy("set_id").agg(F.first("text").alias("text"), F.first("lists").alias("lists"))
    return once.mapInArrow(describe, "set_id long, n long, profile binary, lists array<long>, text string")


class Members:
    """The sets of one block as arrays, and how far they are apart from others at least."""

    def __init__(self, struct: pa.StructArray):
        self.set_id, self.n, self.component, self.anchor, self.apart = (
            struct.field(name).to_numpy(zero_copy_only=False) for name in ("set_id", "n", "component", "anchor", "apart")
        )
        self._profiles = [np.frombuffer(p, np.uint8).astype(np.int32) for p in struct.field("profile").to_pylist()]
        earlier = struct.field("earlier")
        self._earlier, self._ends = earlier.values.to_numpy(), earlier.offsets.to_numpy()

    def profiles(self, cells: int) -> np.ndarray:
        """All profiles over ``cells`` ranges; finer ones are summed up."""
        return np.stack([p.reshape(cells, -1).sum(1) for p in self._profiles])

    @property
    def cells(self) -> int:
        return min(map(len, self._profiles))

    def earlier(self, at: int) -> list[int]:
        """Lists before this one that hold a set too."""
        return self._earlier[self._ends[at] : self._ends[at + 1]].tolist()


def promising_pairs(a: Members, b: Members, same: bool, percent: int, step: str) -> list[tuple[int, int]]:
    """Positions of pairs from two blocks that may be linked and aren't known to be connected.

    ``leaders`` pairs each set with the first that it may be linked to, ``nearest``
    with the one whose profile is closest, ``all`` with every one.
    """
    cells = min(a.cells, b.cells)
    left, right = a.profiles(cells), b.profiles(cells)
    rough_left, rough_right = a.profiles(32), b.profiles(32)
    pairs = []
    taken = np.zeros(len(right), bool)
    best = np.full(len(right), np.iinfo(np.int64).max)
    mate = np.full(len(right), -1)
    for i in range(len(left)):
        may = (b.component != a.component[i]) & ~taken
        if same:
            may[: i + 1] = False
            if taken[i] and step == "leaders":
                continue
        allowed = (a.n[i] + b.n) * (100 - percent) // (100 + percent)
        known = (b.anchor == a.anchor[i]) & (np.abs(b.apart - a.apart[i]) > allowed)
        at = np.flatnonzero(may & (np.abs(b.n - a.n[i]) <= allowed) & ~known)
        at = at[np.abs(rough_right[at] - rough_left[i]).sum(1) <= allowed[at]]
        gap = np.abs(right[at] - left[i]).sum(1)
        at, gap = at[gap <= allowed[at]], gap[gap <= allowed[at]]
        if step == "nearest":
            closer = gap < best[at]
            best[at[closer]], mate[at[closer]] = gap[closer], i
        else:
            pairs += [(i, j) for j in at.tolist()]
            if step == "leaders":
                taken[at] = True
    return pairs + [(int(mate[j]), j) for j in np.flatnonzero(mate >= 0).tolist()]


def open_lists(lists: DataFrame, state: DataFrame) -> DataFrame:
    """The lists whose sets aren't all connected yet."""
    components = lists.select("list_id", F.explode("ids").alias("set_id")).join(state.select("set_id", "component"), "set_id")
    apart = components.groupBy("list_id").agg((F.min("component") < F.max("component")).alias("apart")).where("apart")
    return lists.join(apart, "list_id", "left_semi")


def proposed_pairs(
    lists: DataFrame, sets: DataFrame, state: DataFrame, percent: int, step: str, compared: DataFrame | None = None
) -> DataFrame:
    """``a, b`` of the promising pairs that aren't ``compared`` yet, proposed by the first list that holds both.

    Later lists propose a pair again only if the ``FIRST_LISTS`` of both have no earlier one in common.
    Where that list has a better partner for a set, it proposes that one, unless a
    list before it does; so no set is left without one.
    """
    member = F.struct("set_id", "n", "component", "anchor", "apart", "profile", "earlier")

    def blocks(listed: DataFrame) -> DataFrame:
        """Blocks with what is known of their members."""
        members = listed.select("list_id", "block", F.explode("ids").alias("set_id"))
        known = members.join(state, "set_id").join(sets.drop("text"), "set_id")
        return known.withColumn("earlier", F.expr("filter(lists, l -> l < list_id)")).groupBy("list_id", "block").agg(
            F.collect_list(member).alias("members"),  # at most BLOCK
            F.min("n").alias("low"),
            F.max("n").alias("high"),
        )

    listed = lists if step == "leaders" else open_lists(lists, state)  # at first no sets are connected
    alone = blocks(listed.where("block is null")).select("members", F.lit(None).alias("other_members"), F.lit(True).alias("same"))
    parts = stored(blocks(listed.where("block is not null")))
    others = parts.select("list_id", *(F.col(c).alias(f"other_{c}") for c in ("block", "members", "low", "high")))
    meet = (F.col("block") <= F.col("other_block")) & (100 * F.col("high") >= percent * F.col("other_low"))
    meet &= 100 * F.col("other_high") >= percent * F.col("low")
    same = (F.col("block") == F.col("other_block")).alias("same")
    met = parts.join(others, "list_id").where(meet).repartition("list_id", "block", "other_block")
    meetings = met.select("members", "other_members", same)

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                same = batch.column("same")[row].as_py()
                a = Members(batch.column("members")[row].values)
                b = a if same else Members(batch.column("other_members")[row].values)
                for i, j in promising_pairs(a, b, same, percent, step):
                    if set(a.earlier(i)).isdisjoint(b.earlier(j)):
                        x, y = int(a.set_id[i]), int(b.set_id[j])
                        found.append((min(x, y), max(x, y)))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    pairs = alone.mapInArrow(propose, "a long, b long").unionByName(meetings.mapInArrow(propose, "a long, b long"))
    if compared is not None:
        pairs = pairs.join(compared, ["a", "b"], "left_anti")
    pairs = stored(pairs)
    discard(parts)
    return pairs


def linked_pairs(pairs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``a, b, apart, linked`` of the distinct ``pairs``, compared element by element."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, 2)):
            texts = [batch.column(c).to_pylist() for c in ("x", "y")]
            distinct = list({*texts[0], *texts[1]})
            elements = dict(zip(distinct, shingle_sets(distinct, words), strict=True))
            apart, linked = [], []
            for x, y in zip(*texts, strict=True):
                x, y = elements[x], elements[y]
                common = len(np.intersect1d(x, y, assume_unique=True))
                apart.append(len(x) + len(y) - 2 * common)
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            columns = [batch.column("a"), batch.column("b"), pa.array(apart, pa.int64()), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "apart", "linked"])

    texts = sets.select(F.col("set_id").alias("a"), F.col("text").alias("x"))
    return stored(
        pairs.distinct()
        .join(texts, "a")
        .join(texts.select(F.col("a").alias("b"), F.col("x").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(compare, "a long, b long, apart long, linked boolean")
    )


def with_labels(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to ``labels`` (one row per key), where one key, or null, may hold most of the rows.

    Keys found in over 1/1000 of the rows are looked up in a broadcast table, so their rows stay where they are.
    """
    keyed = rows.where(F.col(key).isNotNull())
    often = F.col("count") * 1000 > keyed.count()
    frequent = F.broadcast(keyed.groupBy(key).count().where(often).select(key))  # fewer than 1000
    settled = keyed.join(F.broadcast(labels.join(frequent, key)), key)  # fewer than 1000
    known = F.broadcast(labels.join(frequent, key).select(key))
    others = keyed.join(known, key, "left_anti").join(labels, key, "left")
    return settled.unionByName(others).unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def linked_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, text_hash, n, group`` of every row; linked ones share a ``group``, which is null without shingles."""
    named = stored(document_sets(docs, words))
    lists = stored(index_lists(docs, words, percent))
    ids = stored(lists_by_set(lists))
    sets = stored(listed_sets(docs, ids, words))
    labels = stored(sets.select("set_id", F.col("set_id").alias("component")))
    discard(ids)
    anchors = labels.select("set_id", F.col("set_id").alias("anchor"), F.lit(0).cast("long").alias("apart"))
    compared = None
    # the second round of nearest ones leaves few groups apart, whose pairs would all have to be compared
    for step in ("leaders", "nearest", "nearest", "all"):
        proposed = proposed_pairs(lists, sets, labels.join(anchors, "set_id"), percent, step, compared)
        pairs = linked_pairs(proposed, sets, words, percent)
        discard(proposed)
        labels = merged_components(labels, pairs.where("linked").select("a", "b"))
        compared = pairs.select("a", "b").unionByName(compared) if compared else pairs.select("a", "b")
        if step == "leaders":
            known = pairs.select(F.col("b").alias("set_id"), F.struct(F.col("a").alias("anchor"), "apart").alias("to")).unionByName(
                anchors.select("set_id", F.struct("anchor", "apart").alias("to"))
            )
            anchors = stored(known.groupBy("set_id").agg(F.min("to").alias("to")).select("set_id", "to.anchor", "to.apart"))
    discard(lists, sets)
    return stored(
        with_labels(named, labels, "set_id").select("doc_id", "text_hash", "n", F.coalesce("component", "set_id").alias("group"))
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    A document's set holds its distinct runs of ``words`` words (A-Z lower-cased,
    parted by blanks); with fewer words, all of them as one. Documents are linked
    when their sets' intersection is at least ``percent`` % of the union.
    ``component_id`` is the smallest ``doc_id`` that links lead to.

    No link between different sets is missed: the keys leave none out, and the
    last step compares all pairs not yet connected that the profiles allow.
    Shingles and sets are told apart by 64-bit hashes. Null, empty and blank
    texts have no shingles and are linked with nothing, not even each other. Rows
    with equal sets are one group; null ids are never its name unless there is no
    other. Columns besides ``doc_id`` and ``text`` are ignored; no rows give none.
    """
    grouped = linked_documents(docs, words, percent)
    names = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return with_labels(grouped, names, "group").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of linked documents; see ``near_duplicate_groups``.

    The smallest ``doc_id`` stays, null ids last. Rows are told apart by id and
    text, so ids may repeat; of rows that repeat both, one stays. Rows without
    shingles all stay.
    """
    linked = linked_documents(docs, words, percent).where("group is not null")
    rows = stored(linked.groupBy("group", "doc_id", "text_hash").count())
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    firsts = rows.groupBy("group").agg(F.min(order).alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    own_id, own_hash = unused(docs, "judged_id"), unused(docs, "judged_hash")
    judged = with_labels(rows, firsts, "group").select(
        F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash), is_first.alias("is_first"), "count"
    )
    # all rows but those that stay as they are
    others = stored(judged.where("not is_first or count > 1"))
    repeated = stored(others.where("is_first").select(own_id, own_hash))
    same = (F.xxhash64("text") == F.col(own_hash)) & F.col("doc_id").cast("long").eqNullSafe(F.col(own_id))
    once = docs.join(repeated, same, "left_semi").withColumn(own_hash, F.xxhash64("text")).dropDuplicates(["doc_id", own_hash])
    return docs.join(others.select(own_id, own_hash), same, "left_anti").unionByName(once.drop(own_hash))
