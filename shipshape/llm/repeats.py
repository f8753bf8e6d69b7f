"""Removal of repeated passages with suffix arrays.

Every window of bytes is filed under its smallest hashed gram, so equal windows
of any two documents meet. Neighbouring windows with the same gram form one
segment. Of equal segments the earliest stands for all; the segments filed
under grams that occur more than once are joined in blocks, and the suffix
array of each block shows which windows occur earlier. A gram that stands in too
many surroundings for one block has its windows compared by their hashes instead.

The suffix array is built in two stages: suffixes smaller than their successor
are sorted directly, the others follow from scanning the buckets in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.words import mixed, rows_of, span_hashes
from shipshape.llm.work import BLOCK_BYTES, possible_rows, text_blocks, without_ids, written

#: Bytes of a gram, and bytes of segments whose suffixes are sorted together.
GRAM = 24
SORT_BYTES = 1 << 20
#: Bytes of different segments with one gram that may still be sorted together; a sort takes some 70 times as much memory.
GRAM_BYTES = 4 << 20
#: Window starts that are looked at together; their places take 25 bits beside the hash.
_STRIDE = 1 << 25


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the segments of a block and the hash of the gram that each is filed under."""
    parts = [_segments(data, offsets, length, start) for start in range(0, max(len(data), 1), _STRIDE)]
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _segments(data: np.ndarray, offsets: np.ndarray, length: int, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = data[start : start + _STRIDE + length - 1]
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, np.zeros(0, np.uint64)
    places = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, places, places + GRAM)
    least = grams & ~np.uint64(2 * _STRIDE - 1) | places.astype(np.uint64)
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    chosen = (least & np.uint64(2 * _STRIDE - 1)).astype(np.int64)
    windows = np.arange(len(chosen))
    row_end = offsets[np.searchsorted(offsets, windows + start, side="right")] - start
    windows = windows[windows + length <= row_end]
    chosen = chosen[windows]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (windows[1:] != windows[:-1] + 1))[: len(windows)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows))[: len(first)] - 1
    return windows[first] + start, windows[last] + length + start, grams[chosen[first]]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a text in the order of at least their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # A suffix is smaller than its successor if the next other byte is larger.
    step = np.append(np.diff(text.astype(np.int16)), -1)
    following = np.where(step != 0, np.arange(n), n)
    small = step[np.minimum.accumulate(following[::-1])[::-1]] > 0

    direct = np.flatnonzero(small)
    keys = eight_bytes(text, depth)
    direct = direct[np.argsort(keys[direct], kind="stable")]
    group = np.cumsum(np.append(0, keys[direct[1:]] != keys[direct[:-1]])[: len(direct)])
    for offset in range(8, depth, 8):
        sizes = np.bincount(group)
        tied = np.flatnonzero(sizes[group] > 1)
        if not len(tied):
            break
        part, key = direct[tied], keys[direct[tied] + offset]
        order = np.lexsort((key, group[tied]))
        direct[tied], key = part[order], key[order]
        differs = np.append(False, group[1:] != group[:-1])
        differs[tied[1:]] |= (key[1:] != key[:-1]) & (tied[1:] == tied[:-1] + 1)
        group = np.cumsum(differs)

    # Each bucket holds first the suffixes that follow from earlier ones, then the sorted ones.
    starts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        bucket = []
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == byte) & ~small[before]]
        bucket.append(direct[starts[byte] : starts[byte + 1]])
        whole = np.concatenate(bucket)
        result.append(whole)
        before = whole[whole > 0] - 1
        before = before[~small[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, cuts) if len(before) else []:
            induced[text[part[0]]].append(part)
    return np.concatenate(result)


def eight_bytes(text: np.ndarray, beyond: int) -> np.ndarray:
    """At each place the next eight bytes as one number; zeros follow the text."""
    padded = np.append(text, np.zeros(beyond + 16, np.uint8)).astype(np.uint64)
    pairs = padded[:-1] << np.uint64(8) | padded[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    return fours[:-4] << np.uint64(32) | fours[4:]


def common_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it shares its first ``length`` bytes with the one before."""
    keys = eight_bytes(text, length)
    same = np.arange(1, len(order))
    for offset in [*range(0, length - 7, 8), max(length - 8, 0)]:
        same = same[keys[order[same] + offset] == keys[order[same - 1] + offset]]
    result = np.zeros(len(order), bool)
    result[same] = True
    return result


def all_but_earliest(group: np.ndarray, ids: np.ndarray, twins: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Indices of the windows that occur earlier in their group; the same window given twice is no repeat of itself."""
    rank = np.lexsort((places, twins, ids, group))
    earliest = np.append(True, np.diff(group[rank]) != 0)[: len(rank)]
    head = rank[np.maximum.accumulate(np.where(earliest, np.arange(len(rank)), 0))]
    return rank[(ids[rank] != ids[head]) | (twins[rank] != twins[head]) | (places[rank] != places[head])]


def hashed_windows(
    grams: np.ndarray, ids: np.ndarray, twins: np.ndarray, starts: np.ndarray, texts: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """All windows of segments: a number to deal them by, ids, twins, starts, and gram and window hash as one key.

    Windows that occur earlier in these segments have no key and are dealt
    evenly: a common window is left once here, not once a document.
    """
    sizes = np.array([len(t) for t in texts])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    shift = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    begins = (np.cumsum(sizes) - sizes)[owner] + shift
    hashes = span_hashes(np.frombuffer(b"".join(texts), np.uint8), begins, begins + length)
    pairs = np.stack((grams[owner].view(np.uint64), hashes), axis=1)
    keys = pa.Array.from_buffers(pa.binary(16), len(pairs), [None, pa.py_buffer(pairs)])
    ids, twins, starts = ids[owner], twins[owner], starts[owner] + shift
    repeated = np.zeros(len(owner), bool)
    repeated[all_but_earliest(keys.dictionary_encode().indices.to_numpy(), ids, twins, starts)] = True
    dealt = np.where(repeated, mixed((ids ^ twins).view(np.uint64)) + starts.view(np.uint64), hashes)
    return dealt, ids, twins, starts, pc.if_else(pa.array(repeated), pa.scalar(None, pa.binary()), keys.cast(pa.binary()))


def repeated_windows(
    ids: np.ndarray, twins: np.ndarray, starts: np.ndarray, texts: list[bytes], length: int
) -> tuple[np.ndarray, ...]:
    """Ids, twins, starts and ends of the stretches of segments whose windows occur earlier."""
    sizes = np.array([len(t) for t in texts])
    # No UTF-8 byte is 255, so one more than each leaves 0 to part the segments.
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)
    begins = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_array(text, length)
    segment = np.repeat(np.arange(len(texts)), sizes + 1)
    order = order[order + length <= (begins + sizes)[segment[order]]]
    group = np.cumsum(~common_prefix(text, order, length))
    owner = segment[order]
    place = starts[owner] + order - begins[owner]
    found = np.sort(order[all_but_earliest(group, ids[owner], twins[owner], place)])
    new = np.append(True, np.diff(found) != 1)[: len(found)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found))[: len(first)] - 1
    owner = segment[found[first]]
    shift = starts[owner] - begins[owner]
    return ids[owner], twins[owner], found[first] + shift, found[last] + shift + length


def told_apart(texts: DataFrame, length: int) -> tuple[DataFrame, DataFrame | None]:
    """Give every row of ``id`` and ``text`` a key of its own, ``id`` and ``twin``, in the order of the rows.

    ``twin`` is 0 where no other row has the id, else a hash of the text; it is
    negative for rows without an id, which get the smallest one. Of rows that
    repeat both id and text the first return value holds one; the results of
    the others, which hold nothing new, are the second.
    """
    shared = written(texts.groupBy("id").count().where("id IS NULL OR count > 1").select("id"), "shared-ids")
    if shared.isEmpty():
        return texts.withColumn("twin", F.lit(0).cast("long")), None
    named, ids = texts.where("id IS NOT NULL"), shared.where("id IS NOT NULL")
    spread = F.shiftrightunsigned(F.xxhash64("text"), 1)
    alike = written(
        possible_rows(named, ids, "id")
        .join(ids, "id", "left_semi")
        .unionByName(texts.where("id IS NULL"))
        .withColumn("text", F.coalesce("text", F.lit("")))
        .select(
            F.coalesce("id", F.lit(-(2**63))).alias("id"),
            F.when(F.col("id").isNull(), -1 - spread).otherwise(spread).alias("twin"),
            "text",
        )
        .groupBy("id", "twin")
        .agg(F.first("text").alias("text"), F.count("*").alias("copies")),
        "shared-id-texts",
    )
    size = F.octet_length("text").cast("long")
    gone = size >= length
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("stop")))
    again = alike.where("copies > 1").select(
        F.when(F.col("twin") >= 0, F.col("id")).alias("id"),
        size.alias("n_bytes"),
        F.when(gone, whole).otherwise(F.slice(whole, 1, 0)).alias("spans"),
        F.when(gone, F.lit("")).otherwise(F.col("text")).cast("binary").alias("kept"),
        F.explode(F.sequence(F.lit(2).cast("long"), "copies")).alias("copy"),
    )
    single = without_ids(named, ids, "id").withColumn("twin", F.lit(0).cast("long"))
    return single.unionByName(alike.drop("copies")), again.drop("copy")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Strings are judged on the input, in UTF-8, and never cross documents.
    Returns the id under its own name, ``n_bytes``, ``spans`` (maximal removed
    runs: ``start``, ``stop``) and ``kept`` (the remaining bytes). Null texts
    count as empty. Every row is a document: those without an id come first, and
    rows that share an id follow one another in an order that only their texts
    decide. ``length`` is at least 32.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts, again = told_apart(texts, length)
    texts = texts.select("id", "twin", "text")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, twins = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
            for first, _, data, offsets in text_blocks(batch.column(2)):
                starts, ends, grams = segments(data, offsets, length)
                row = rows_of(offsets, starts)
                hashes = span_hashes(data, starts, ends)
                owners = ids[first + row], twins[first + row]
                columns = (grams.view(np.int64), hashes.view(np.int64), *owners, starts - offsets[row], ends - starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["gram", "hash", "id", "twin", "start", "size"]
                )

    place = F.struct("id", "twin", "start")
    equal = F.min(place).over(Window.partitionBy("gram", "hash"))
    filed = written(
        texts.mapInArrow(file, "gram long, hash long, id long, twin long, start long, size long")
        .withColumn("n", F.count("*").over(Window.partitionBy("gram")))
        .where("n > 1")
        .withColumn("earliest", equal == place)
        .withColumn("crowded", F.sum(F.when(F.col("earliest"), F.col("size"))).over(Window.partitionBy("gram")) > GRAM_BYTES)
        .select("gram", "id", "twin", "start", "size", "earliest", "crowded"),
        "segments",
    )
    total = filed.where("earliest").agg(F.sum("size")).first()[0] or 0
    blocks = 1 + total // SORT_BYTES
    wanted = filed.where("earliest").groupBy("id", "twin").agg(F.collect_list(F.struct("gram", "start", "size", "crowded")).alias("parts"))

    names = ["block", "id", "twin", "start", "window", "segment"]

    def block_of(numbers: np.ndarray) -> pa.Array:
        return pa.array((mixed(numbers.view(np.uint64)) % np.uint64(blocks)).astype(np.int64))

    def by_window(crowded: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        *numbers, pieces = zip(*crowded, strict=True)
        dealt, *places, windows = hashed_windows(*map(np.array, numbers), list(pieces), length)
        return pa.RecordBatch.from_arrays(
            [block_of(dealt), *map(pa.array, places), windows, pa.nulls(len(windows), pa.binary())], names=names
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crowded, held = [], 0
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(3)))
            for row in range(len(batch)):
                key, twin, text = (batch.column(k)[row].as_py() for k in range(3))
                text = text.encode()
                parts = batch.column(3)[row].values
                grams, starts, sizes, many = (parts.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                for k in np.flatnonzero(many).tolist():
                    crowded.append((grams[k], key, twin, starts[k], text[starts[k] : starts[k] + sizes[k]]))
                    held += sizes[k]
                    if held >= BLOCK_BYTES:
                        yield by_window(crowded)
                        crowded, held = [], 0
                grams, starts, sizes = grams[~many], starts[~many], sizes[~many]
                pieces = [text[a : a + b] for a, b in zip(starts.tolist(), sizes.tolist(), strict=True)]
                columns = [block_of(grams), *(pa.array(np.full(len(grams), k)) for k in (key, twin)), pa.array(starts)]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(grams), pa.binary()), pa.array(pieces, pa.binary())], names=names)
        if crowded:
            yield by_window(crowded)

    def sort(table: pa.Table) -> pa.Table:
        def places(part: pa.Table) -> list[np.ndarray]:
            return [part[name].to_numpy() for name in ("id", "twin", "start")]

        found = []
        whole = table.filter(pc.is_valid(table["segment"]))
        if len(whole):
            found.append(repeated_windows(*places(whole), whole["segment"].to_pylist(), length))
        known = table.filter(pc.and_(pc.is_null(table["segment"]), pc.is_null(table["window"])))
        hashed = table.filter(pc.is_valid(table["window"]))
        group = hashed["window"].combine_chunks().dictionary_encode().indices.to_numpy()
        later = hashed.take(pa.array(all_but_earliest(group, *places(hashed))))
        for part in (known, later):
            found.append((*places(part), part["start"].to_numpy() + length))
        return pa.table(dict(zip(("id", "twin", "start", "stop"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    repeats = (
        # A left join like the last one, so that both read the same shuffled texts.
        texts.join(wanted, ["id", "twin"], "left")
        .select("id", "twin", "text", "parts")
        .mapInArrow(cut, "block long, id long, twin long, start long, window binary, segment binary")
        .groupBy("block")
        .applyInArrow(sort, "id long, twin long, start long, stop long")
        .unionByName(filed.where("not earliest").select("id", "twin", "start", (F.col("start") + F.col("size")).alias("stop")))
        .groupBy("id", "twin")
        .agg(F.collect_list(F.struct("start", "stop")).alias("removed"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, twin, text, removed in zip(*batch.columns, strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                spans = np.zeros((0, 2), np.int64)
                keep = np.ones(len(data), bool)
                if removed.is_valid:
                    starts, stops = (removed.values.field(k).to_numpy() for k in range(2))
                    depth = np.cumsum(np.bincount(starts, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1))
                    edges = np.flatnonzero(np.diff(np.append(0, depth > 0)))
                    spans, keep = edges.reshape(-1, 2), depth[:-1] == 0
                rows.append((key.as_py() if twin.as_py() >= 0 else None, len(data), [{"start": a, "stop": b} for a, b in spans.tolist()], data[keep].tobytes()))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.binary())
                arrays = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "n_bytes", "spans", "kept"])

    schema = "id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    rest = texts.join(repeats, ["id", "twin"], "left").select("id", "twin", "text", "removed").mapInArrow(remove, schema)
    return (rest if again is None else rest.unionByName(again)).withColumnRenamed("id", id_col)
