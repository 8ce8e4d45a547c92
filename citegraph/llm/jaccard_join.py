"""Exact join of texts whose sets of word shingles are nearly equal.

A set takes part only if enough of it lies in the union of all other sets; most texts
have too many shingles of their own and end here.

The shingles of a set are dealt into parts by their hash, as many as two
similar sets can differ in, plus two: then at least two parts of similar sets
are the same. Parts are the tokens of a token-group matrix. Sets that
share a token form a group, so similar sets are never in different groups.
Large groups are first divided by outlines, about one bit for each shingle: outlines that differ in
more bits than similar sets have different shingles are those of different sets. So whole sets travel
only within groups of sets that are nearly similar.
Within a large group, subgroups store the union of their shingles; a
set is compared with the members of a subgroup only if enough of it lies in that
union.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citegraph.llm.components import connected_components
from citegraph.llm.word_arrays import chunks, hash_runs, mix, signed, split_words
from citegraph.session import new_run_dir, write_table

SUBGROUP_ROWS = 1024
OUTLINE_ROWS = 8192
BUCKET_SHINGLES = 1 << 20
SPARE_PARTS = 1


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles (52-bit hashes, sorted) of all texts in a row, and where each text's begin.

    A text of fewer words than ``size`` has all its words as one shingle.
    """
    words = split_words(texts, fold_case=True)
    counts = words.per_text()
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = hash_runs(words.code, size)
    whole = np.flatnonzero(words.first[1:][owner[: len(runs)]] - np.arange(len(runs)) >= size)
    owners, hashes = [owner[whole]], [runs[whole]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        owners.append(short)
        hashes.append(hash_runs(words.code, length)[words.first[short]])
    text, shingle = np.concatenate(owners).astype(np.uint64), np.concatenate(hashes)
    both = np.sort((text << np.uint64(52)) | (shingle >> np.uint64(12)))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    first = np.searchsorted(both, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(52))
    return both & np.uint64((1 << 52) - 1), first


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper ends of size bands, and in how many shingles similar sets of a band can differ.

    Sets that are ``percent`` similar lie in the same band or in neighbouring ones.
    """
    ends, low = [0], 1
    while low <= largest or len(ends) < 3:
        ends.append(low * 100 // percent)
        low = ends[-1] + 1
    ends.append(low * 100 // percent)
    sizes = np.array(ends, np.int64)
    return sizes, (100 - percent) * 2 * sizes // (100 + percent)


def part_tokens(shingles: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of every set, for its own band and the next, with the set's position.

    Bands in which only equal sets are similar give none. An empty part is the same for very many
    sets; it gives a token only where a set has more than SPARE_PARTS of them.
    """
    sizes = np.diff(first)
    ends, differ = size_bands(percent, int(sizes.max(initial=1)))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    keys, texts = [], []
    for step in (0, 1):
        band = np.searchsorted(ends, sizes) + step
        parts = np.where((differ[band] > 0) & (sizes > 0), differ[band] + 1 + SPARE_PARTS, 0)
        base = np.concatenate([[0], np.cumsum(parts)])
        used = parts[owner] > 0
        text, shingle = owner[used], mix(shingles[used] + band[owner[used]].astype(np.uint64))
        slot = base[text] + ((shingle >> np.uint64(32)) * parts[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        token = np.zeros(base[-1], np.uint64)
        np.add.at(token, slot, mix(shingle))
        filled = np.bincount(slot, minlength=base[-1]) > 0
        text = np.repeat(np.arange(len(sizes)), parts)
        empty = np.bincount(text, weights=~filled, minlength=len(sizes))
        kept = filled | (empty[text] > SPARE_PARTS)
        number = np.arange(base[-1]) - base[text]
        name = mix((band[text].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64) + np.uint64(1))
        keys.append(mix(token + name)[kept])
        texts.append(text[kept])
    return np.concatenate(keys), np.concatenate(texts)


def _fingerprints(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each set."""
    sums = []
    for salt in (1, 2):
        run = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + (np.uint64(salt) << np.uint64(53))))])
        sums.append(run[first[1:]] - run[first[:-1]])
    return sums[0], sums[1]


def _describe(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                shingles, first = shingle_sets(chunk.column("text"), size)
                one, two = _fingerprints(shingles, first)
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.array(np.diff(first)), signed(one), signed(two)],
                    ["doc_id", "n_shingles", "set_1", "set_2"])

    return describe


def _offer(size: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Half of the shingles of every set, dealt to buckets as packed 32-bit codes.

    The other half, by hash, does not travel and counts as shared. So a set is left out only if the first half alone
    has too many shingles that no other set has, and no similar sets are lost.
    A shingle that several sets of one chunk have is known to be shared: they count it in ``shared``,
    and it travels once, without an id. So a very frequent shingle makes few rows.
    """
    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in chunks(batch):
                shingles, first = shingle_sets(chunk.column("text"), size)
                name = _fingerprints(shingles, first)[0]
                new = np.array([not (n in seen or seen.add(n)) for n in name.tolist()], bool)
                text = np.repeat(np.arange(len(new)), np.diff(first))
                shingles, text = shingles[new[text]], text[new[text]]
                sent = shingles < 1 << 51
                kept_back = np.bincount(text[~sent], minlength=len(new))
                shingles, text = shingles[sent], text[sent]
                order = np.argsort(shingles, kind="stable")
                shingles, text = shingles[order], text[order]
                same = shingles[1:] == shingles[:-1]
                begins, again = np.append(True, ~same)[: len(text)], np.append(False, same)[: len(text)]
                often = again | np.append(same, False)[: len(text)]
                shared = kept_back + np.bincount(text[often], minlength=len(new))
                text = np.where(often, len(new), text)[begins]
                shingles = shingles[begins]
                bucket = (shingles % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((text, bucket))
                text, bucket, code = text[order], bucket[order], (shingles[order] >> np.uint64(20)).astype(np.uint32)
                runs = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1]))[: len(text)])
                # What a chunk has for a bucket travels as one row: its codes, how many each set has, and the sets.
                ids = chunk.column("doc_id").fill_null(0).to_numpy()
                named = np.append(chunk.column("doc_id").is_valid().to_numpy(zero_copy_only=False), False)
                ids, name, shared = np.append(ids, 0), np.append(name, np.uint64(0)), np.append(shared, 0) * named
                counted = np.flatnonzero(shared)
                owner = np.concatenate([text[runs], counted])
                lengths = np.concatenate([np.diff(np.append(runs, len(text))), np.zeros(len(counted), np.int64)])
                extra = np.concatenate([np.zeros(len(runs), np.int64), shared[counted]])
                target = np.concatenate([bucket[runs], counted % buckets])
                order = np.argsort(target, kind="stable")
                target, starts = target[order], np.flatnonzero(np.diff(target[order], prepend=-1))
                columns = [c[order] for c in (lengths.astype(np.uint32), ids[owner], name[owner], np.where(named[owner], extra, -1))]
                ends = [*starts[1:], len(target)]
                cuts = np.searchsorted(bucket, np.append(target[starts], buckets))
                packed = [[code[a:b].tobytes() for a, b in zip(cuts[:-1], np.searchsorted(bucket, target[starts], side="right"))]]
                packed += [[c[a:b].tobytes() for a, b in zip(starts, ends)] for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(target[starts]), *[pa.array(c, pa.binary()) for c in packed]], ["bucket", "codes", "lengths", "ids", "names", "shared"])

    return offer


def _shared_shingles(ranges: int) -> Callable[[pa.Table], pa.Table]:
    """How many shingles of each set another set may have too, packed by ranges of documents; equal codes of different shingles can only add to it."""
    def count(table: pa.Table) -> pa.Table:
        code, lengths, ids, names, shared = (
            np.frombuffer(b"".join(table[c].to_pylist()), t)
            for c, t in (("codes", np.uint32), ("lengths", np.uint32), ("ids", np.int64), ("names", np.uint64), ("shared", np.int64)))
        # Sorted as one number each: the code, then the row that has it.
        both = code.astype(np.uint64) << np.uint64(32)
        both |= np.repeat(np.arange(len(ids), dtype=np.uint32), lengths)
        both.sort()
        row = both.astype(np.uint32)
        both >>= np.uint64(32)
        starts = np.flatnonzero(np.append(True, both[1:] != both[:-1])[: len(both)])
        del both
        name, counts = names[row], np.maximum(shared, 0)
        if len(starts):
            again = np.minimum.reduceat(name, starts) != np.maximum.reduceat(name, starts)
            counts += np.bincount(row[np.repeat(again, np.diff(starts, append=len(row)))], minlength=len(ids))
        found = (counts > 0) & (shared >= 0)
        ids, counts = ids[found], counts[found]
        part = (mix(ids.view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        pieces = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
        return pa.table({
            "part": pa.array(part[order][starts]), "ids": pa.array([ids[p].tobytes() for p in pieces], pa.binary()),
            "counts": pa.array([counts[p].tobytes() for p in pieces], pa.binary())})

    return count


def _sum_counts(table: pa.Table) -> pa.Table:
    ids, at = np.unique(np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64), return_inverse=True)
    counts = np.bincount(at, np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64), len(ids))
    return pa.table({"doc_id": ids, "shared": counts.astype(np.int64)})


def _matrix_rows(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of this task: copies would only repeat the same tokens
        for batch in batches:
            for chunk in chunks(batch):
                shingles, first = shingle_sets(chunk.column("text"), size)
                new = []
                for one, two in zip(*(x.tolist() for x in _fingerprints(shingles, first))):
                    new.append((one, two) not in seen)
                    seen.add((one, two))
                keys, text = part_tokens(shingles, first, percent)
                kept = np.array(new, bool)[text]
                yield pa.RecordBatch.from_arrays(
                    [signed(keys[kept]), chunk.column("doc_id").take(pa.array(text[kept]))], ["token", "doc_id"])

    return rows


def outlines(shingles: np.ndarray, first: np.ndarray, band: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its shingles falls on each bit; sets of a band have equally many bits.

    Each shingle that only one of two sets has changes one bit, so outlines differ in no more bits than sets in shingles.
    """
    sizes, bits = np.diff(first), (ends[band] // 64 + 1) * 64
    base = np.concatenate([[0], np.cumsum(bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = (mix(shingles) >> np.uint64(32)) * bits[owner].astype(np.uint64) >> np.uint64(32)
    odd = np.bincount(base[owner] + place.astype(np.int64), minlength=base[-1]) & 1
    packed = np.packbits(odd.astype(bool)).tobytes()
    return [packed[a // 8:b // 8] for a, b in zip(base[:-1], base[1:])]


def _outline_sets(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """An outline of every set for its own size band, and one for the next."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                shingles, first = shingle_sets(chunk.column("text"), size)
                sizes = np.diff(first)
                ends, _ = size_bands(percent, int(sizes.max(initial=1)))
                for step in (0, 1):
                    band = np.searchsorted(ends, sizes) + step
                    yield pa.RecordBatch.from_arrays(
                        [chunk.column("doc_id"), chunk.column("grp"), pa.array(band), pa.array(np.full(len(sizes), step == 0)), pa.array(sizes),
                         pa.array(outlines(shingles, first, band, ends), pa.binary())],
                        ["doc_id", "grp", "band", "own", "size", "outline"])

    return outline


def _near_outlines(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that keep together all sets of two blocks of a band whose outlines allow them to be similar."""
    def near(table: pa.Table) -> pa.Table:
        ids, own, sizes, side = (table[c].to_numpy() for c in ("doc_id", "own", "size", "side"))
        words = np.frombuffer(b"".join(table["outline"].to_pylist()), np.uint64).reshape(len(ids), -1)
        left, right = np.flatnonzero(side <= 0), np.flatnonzero(side != 0)
        # Two sets of the band below have met there.
        work = [(left[own[left]], right), (left[~own[left]], right[own[right]])]
        found = []
        for rows, others in work if (side >= 0).all() else work[:1]:
            for start in range(0, len(rows), 256):
                some = rows[start:start + 256]
                differ = np.zeros((len(some), len(others)), np.int32)
                for word in words.T:
                    differ += np.bitwise_count(word[some][:, None] ^ word[others][None, :])
                a, b = np.nonzero(differ * (100 + percent) <= (sizes[some][:, None] + sizes[others][None, :]) * (100 - percent))
                # A forest of each strip, so that large groups of copies take no room.
                found += _forest(np.arange(len(ids)), some[a], others[b])
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        links = _forest(ids, a, b)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return near


def _divide(texts: DataFrame, members: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Smaller groups (``doc_id``, ``grp``) of the sets in ``members``; no two similar sets are parted, and sets similar to no other are left out."""
    found = write_table(texts.join(members.select("doc_id", "grp"), "doc_id").mapInArrow(
        _outline_sets(size, percent), "doc_id bigint, grp bigint, band bigint, own boolean, size bigint, outline binary"), f"{folder}/outlines")
    blocks = found.groupBy("grp", "band").agg(F.ceil(F.count("*") / OUTLINE_ROWS).cast("int").alias("subgroups"))
    links = _in_pairs(found.join(blocks, ["grp", "band"])).groupBy("grp", "band", "low", "high").applyInArrow(
        _near_outlines(percent), "a bigint, b bigint")
    groups = connected_components(links)
    return groups.union(groups.select("component", "component")).distinct().toDF("doc_id", "grp")


def _in_pairs(members: DataFrame) -> DataFrame:
    """Every row once for each pair of subgroups, ``low`` and ``high``, that has its own; ``side`` is -1 where both are the same, else 0 in the lower one."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("subgroups")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("subgroups") - 1), lambda other: F.struct(
        F.least("subgroup", other).alias("low"), F.greatest("subgroup", other).alias("high"),
        F.when(F.col("subgroup") == other, -1).when(F.col("subgroup") < other, 0).otherwise(1).alias("side")))
    return members.withColumn("subgroup", own).withColumn("pair", F.explode(pairs)).select(*members.columns, "pair.*")


def _with_subgroups(groups: DataFrame) -> DataFrame:
    return groups.join(groups.groupBy("grp").agg(F.ceil(F.count("*") / SUBGROUP_ROWS).cast("int").alias("subgroups")), "grp")


def _store_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                shingles, first = shingle_sets(chunk.column("text"), size)
                sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [chunk.column(c) for c in ("doc_id", "grp", "subgroups")] + [pa.array(sets, pa.binary())],
                    ["doc_id", "grp", "subgroups", "shingles"])

    return store


def overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right."""
    tokens, at = np.unique(np.concatenate(left + right), return_inverse=True)
    sizes = np.array([len(s) for s in left + right])
    row = np.repeat(np.arange(len(sizes)), sizes)
    n = len(left)
    both = np.intersect1d(at[row < n], at[row >= n])
    number = np.full(len(tokens), -1)
    number[both] = np.arange(len(both))
    shared = np.zeros((n, len(right)), np.float32)
    column = number[at]
    for start in range(0, len(both), columns):
        held = (column >= start) & (column < start + columns)
        present = np.zeros((len(sizes), min(columns, len(both) - start)), np.float32)
        present[row[held], column[held] - start] = 1
        shared += present[:n] @ present[n:].T
    return shared.astype(np.int64)


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs, one set from each side, that are ``percent`` similar.

    The union of the right side's shingles bounds what a set on the left can share
    with any of them; sets that cannot reach the threshold are not compared.
    """
    union = np.unique(np.concatenate(right))
    sizes = np.array([len(s) for s in left])
    inside = np.isin(np.concatenate(left), union)
    covered = np.bincount(np.repeat(np.arange(len(left)), sizes), weights=inside, minlength=len(left))
    opened = np.flatnonzero(100 * covered >= percent * sizes)
    if not len(opened):
        return opened, opened
    shared = overlaps([left[i] for i in opened], right)
    either = sizes[opened][:, None] + np.array([len(s) for s in right])[None, :] - shared
    a, b = np.nonzero(100 * shared >= percent * either)
    return opened[a], b


def _forest(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links between ``ids`` that keep together what the pairs ``a``, ``b`` link, one per id at most."""
    root = np.arange(len(ids))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = np.minimum(least, least[least])
        if (least == root).all():
            return [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if i != r]
        root = least


def _link_groups(percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(table: pa.Table) -> pa.Table:
        ids, group, side = (table[c].to_numpy() for c in ("doc_id", "grp", "side"))
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        order = np.lexsort((ids, side, group))
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
        links: list[tuple[int, int]] = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            rows = order[start:end]
            left, right = rows[side[rows] <= 0], rows[side[rows] != 0]
            if side[rows[0]] == -1:  # one subgroup with itself
                left = right = rows
            if len(left) and len(right):
                a, b = similar([sets[i] for i in left], [sets[i] for i in right], percent)
                members = left if left is right else np.concatenate([left, right])
                links += _forest(ids[members], a, b if left is right else b + len(left))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return link


def similar_texts(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that are linked by a Jaccard similarity of at least ``percent`` per cent.

    Reads ``doc_id`` (long) and ``text``; words are compared with A to Z lower-cased. Returns one row per
    input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links reach, itself included. Texts that
    are null or have no words have no shingles and are linked with nothing. Rows that share
    an id are one document with the links of all of them; a row with a null id links nothing
    and reports the component of its copies, if any.

    No similar pair is missed. Equal sets count once however often they occur, and groups are
    compared in pairs of subgroups of about SUBGROUP_ROWS sets.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "similar_texts")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = write_table(
        texts.mapInArrow(_describe(shingle_words), "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint"), f"{folder}/sets")
    same = ["n_shingles", "set_1", "set_2"]
    least = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("least"))
    sets = write_table(
        sets.join(least, same, "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("least")), f"{folder}/copies")

    known = sets.groupBy("doc_id").agg(F.min("n_shingles").alias("n"))
    # There are as many ranges of documents as buckets, so that a range gets about BUCKET_SHINGLES counts at most.
    buckets = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // (2 * BUCKET_SHINGLES) + 1
    covered = (
        texts.where("doc_id is not null")
        .mapInArrow(_offer(shingle_words, buckets), "bucket bigint, codes binary, lengths binary, ids binary, names binary, shared binary")
        .groupBy("bucket").applyInArrow(_shared_shingles(buckets), "part bigint, ids binary, counts binary")
        .groupBy("part").applyInArrow(_sum_counts, "doc_id bigint, shared bigint")
    )
    covered = write_table(
        covered.join(known, "doc_id").where(F.col("shared") * 100 >= F.col("n") * percent).select("doc_id"), f"{folder}/covered")

    tokens = texts.join(covered, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(_matrix_rows(shingle_words, percent), "token bigint, doc_id bigint").where("doc_id is not null")
    first = F.first("doc_id").over(Window.partitionBy("token").orderBy("doc_id"))
    meetings = tokens.select("doc_id", first.alias("other")).where("doc_id != other").distinct()
    copies = sets.where("n_shingles > 0").select("doc_id", "least").distinct()
    meetings = (
        meetings.join(copies, "doc_id").select("other", F.col("least").alias("a"))
        .join(copies.withColumnRenamed("doc_id", "other"), "other").select("a", F.col("least").alias("b"))
    )
    groups = connected_components(meetings)
    groups = groups.union(groups.select("component", "component")).distinct().toDF("doc_id", "grp")

    members = write_table(_with_subgroups(groups), f"{folder}/groups")
    divided = _divide(texts, members.where("subgroups > 1"), shingle_words, percent, folder)
    members = write_table(members.where("subgroups = 1").unionByName(_with_subgroups(divided)), f"{folder}/divided")
    stored = texts.join(members, "doc_id").mapInArrow(
        _store_sets(shingle_words), "doc_id bigint, grp bigint, subgroups int, shingles binary")
    small_groups = max(members.where("subgroups = 1").count() // SUBGROUP_ROWS, 1)
    work = F.when(F.col("subgroups") == 1, F.pmod(F.xxhash64("grp"), F.lit(small_groups))).otherwise(F.col("grp"))
    links = (
        _in_pairs(stored)
        .select("doc_id", "grp", "shingles", "low", "high", "side", work.alias("work"), (F.col("subgroups") > 1).alias("large"))
        .groupBy("large", "work", "low", "high")
        .applyInArrow(_link_groups(percent), "a bigint, b bigint")
    )
    components = connected_components(links).toDF("least", "component")
    return sets.join(components, "least", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "least").alias("component_id"))
