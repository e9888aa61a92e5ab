"""Removing passages that documents repeat, byte by byte.

Every string of ``MATCH_BYTES`` bytes that has an earlier occurrence marks its bytes
for removal. Whole texts are far too many strings to sort, so most are settled first:

1. Strings that overlap mostly share the same smallest 16-byte gram, by a hash order.
   Texts are cut into stretches of strings with one such gram. Equal strings have equal
   grams, so a gram that occurs once clears all strings around it, and a stretch
   that occurs before as a whole is a repeat as a whole.
2. What is left are the strings near the ends of repeated passages. They are dealt into
   buckets, each bucket's suffixes are sorted with a difference cover
   (:mod:`castellan.llm.suffix_order`), one bucket at a time, and equal neighbours are
   the repeats.

A line that very many texts hold brings its grams into all of them, each time with other
text around. The strings of such a gram are dealt out one by one, by a hash of the whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from castellan.llm.corpus import read_corpus, text_bytes
from castellan.llm.suffix_order import equal_strings, run_starts
from castellan.session import checkpoint_root

MATCH_BYTES = 100
GRAM_BYTES = 16
#: Text positions that are hashed at a time.
BLOCK = 1 << 18
#: Text whose stretches one task resolves, and of uncertain text whose strings it sorts.
TASK_BYTES = 16 << 20
SORT_BYTES = 4 << 20
#: Stands for a missing id. Such rows are never changed.
NO_ID = -(1 << 63)
#: Text positions whose suffixes are sorted at a time.
BUCKET_BYTES = 1 << 20
#: Text of which a task holds the stretches, or the uncertain strings, at a time.
CUT_BYTES = 4 << 20
PIECE_BYTES = 4 << 20
#: Stretches of one gram, all different, that a task passes on to the gram's task; of more, only one.
GRAM_STRETCHES = 16
#: One document in so many is searched for grams with more text than a bucket holds.
SAMPLING = 16
#: Classes of grams that tasks are told about, a bit each, in Spark bitmaps of 2^15 bits.
GRAM_CLASSES = 1 << 23
BITMAP_BITS = 1 << 15

MIX = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]
BASE = 0x5851F42D4C957F2D
PLACE = np.uint64((1 << 21) - 1)

STRETCHES = "doc_ids ARRAY<BIGINT>, starts ARRAY<BIGINT>, counts ARRAY<INT>, grams ARRAY<BIGINT>"
#: A place in a text is its byte's number, with a mark of the text above these bits.
PLACE_BITS = 32


def text_mark() -> Column:
    """31 bits of a hash of the text."""
    return F.shiftrightunsigned(F.xxhash64("text"), 33)


def gram_hashes(text: np.ndarray, salt: int) -> np.ndarray:
    padded = np.concatenate([text, np.zeros(GRAM_BYTES, np.uint8)])
    words = np.ndarray(len(text) + 8, "<u8", padded, strides=(1,))
    mixed = (words[: len(text)] + np.uint64(salt)) * np.uint64(MIX[0]) ^ words[8:] * np.uint64(MIX[1])
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(MIX[2])
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(MIX[3])
    return mixed


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :])


def stretches(text: np.ndarray, ends: np.ndarray, match: int, salt: int = 0) -> tuple[np.ndarray, ...]:
    """Cut all strings of ``match`` bytes into runs that share their smallest gram.

    ``ends`` are the ends of the documents that lie one after the other in ``text``; no
    string reaches over one. Returns first position, number of strings, gram hash
    and a hash of the whole run for each.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    block = min(len(text), BLOCK + match)
    powers, inverses = (np.cumprod(np.full(block, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))
    for base in range(0, len(text) - match + 1, BLOCK):
        part = text[base : base + BLOCK + match - 1]
        grams = gram_hashes(part, salt)[: len(part) - GRAM_BYTES + 1]
        leaders = sliding_min(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), match - GRAM_BYTES + 1) & PLACE
        closing = np.unique(ends[np.searchsorted(ends, base, "right") : np.searchsorted(ends, base + len(part))]) - base
        crossing = np.zeros(len(leaders) + 1, np.int32)
        np.add.at(crossing, np.clip(closing - match + 1, 0, len(leaders)), 1)
        np.add.at(crossing, np.clip(closing, 0, len(leaders)), -1)
        whole = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
        if not len(whole):
            continue
        first = np.flatnonzero(np.r_[True, (np.diff(whole) != 1) | (leaders[whole[1:]] != leaders[whole[:-1]])])
        starts, counts = whole[first], np.diff(np.r_[first, len(whole)])
        sums = np.r_[np.uint64(0), np.cumsum(grams * powers[: len(grams)])]
        digests = (sums[starts + counts + match - GRAM_BYTES] - sums[starts]) * inverses[starts] ^ counts.astype(np.uint64)
        found.append((base + starts, counts, grams[leaders[starts].astype(np.int64)], digests))
    return tuple(np.concatenate(column) for column in zip(*found))


def joined_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after the other, and where each ends; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] else np.zeros(0, np.uint8)
    return text, offsets[1:] - offsets[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in turn, with about ``size`` bytes of text at a time."""
    _, ends = joined_text(batch["text"])
    edges = [0, *np.flatnonzero(np.diff(ends // size)) + 1, len(batch)]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def earlier(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which places have a smaller one with an equal key."""
    order = np.lexsort((starts, docs, keys))
    first = order[run_starts(np.diff(keys[order]) != 0)] if len(order) else order
    later = np.zeros(len(keys), bool)
    later[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return later


def by_task(tasks: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row per task number, with the values of each column as a list."""
    order = np.argsort(tasks, kind="stable")
    names, sizes = np.unique(tasks, return_counts=True)
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    lists = {name: pa.ListArray.from_arrays(offsets, pa.array(values[order])) for name, values in columns.items()}
    return pa.record_batch({"task": pa.array(names, pa.int64()), **lists})


def flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in names]


def string_hashes(strings: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    hashes = np.zeros(len(strings), np.uint64)
    for word in padded.view("<u8").T:
        hashes = (hashes ^ word) * np.uint64(MIX[0])
        hashes ^= hashes >> np.uint64(32)
    return hashes


def string_runs(docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first position and length of each run of neighbouring positions."""
    order = np.lexsort((at, docs))
    docs, at = docs[order], at[order]
    head = np.flatnonzero(np.r_[len(docs) > 0, (docs[1:] != docs[:-1]) | (np.diff(at) != 1)])
    return docs[head], at[head], np.diff(np.r_[head, len(docs)]).astype(np.int32)


def repeated_stretches(rows: DataFrame, match: int) -> DataFrame:
    """Stretches that may hold repeats: ``doc_id``, ``start`` and ``count`` of strings.

    In those not ``open`` every string is known to be one. The others have to be sorted.
    A stretch that a task meets again is settled there, so that of a passage in
    many documents each task passes on one copy. Stretches of a gram that a task meets
    often are ``shared``: open without being counted, so only one has to go to the gram's task.
    """
    tasks = text_bytes(rows) // TASK_BYTES + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, CUT_BYTES)):
            text, ends = joined_text(batch["text"])
            starts, counts, grams, digests = stretches(text, ends, match)
            row = np.searchsorted(ends, starts, "right")
            ids = batch["id"].to_numpy()[row]
            local = starts - np.r_[0, ends][row] + (batch["mark"].to_numpy()[row] << PLACE_BITS)
            settled = earlier(digests, ids, local)
            grams, digests = (np.where(settled, 0, values).view(np.int64) for values in (grams, digests))
            fresh = np.flatnonzero(~settled)
            _, one, kind, sizes = np.unique(grams[fresh], return_index=True, return_inverse=True, return_counts=True)
            shared = np.zeros(len(ids), bool)
            shared[fresh] = sizes[kind] > GRAM_STRETCHES
            spread = shared.copy()
            spread[fresh[one]] = False
            yield by_task(
                np.where(settled, ids, np.where(spread, digests, grams)) % tasks,
                {
                    "doc_ids": ids,
                    "starts": local,
                    "counts": counts.astype(np.int32),
                    "grams": grams,
                    "digests": digests,
                    "settled": settled,
                    "shared": shared,
                },
            )

    def settle(table: pa.Table) -> pa.Table:
        ids, starts, counts, grams, digests = flat(table, "doc_ids", "starts", "counts", "grams", "digests")
        settled, shared = flat(table, "settled", "shared")
        fresh = np.flatnonzero(~settled)
        settled[fresh] = earlier(digests[fresh], ids[fresh], starts[fresh])
        first = np.flatnonzero(~settled)
        _, kind, sizes = np.unique(grams[first], return_inverse=True, return_counts=True)
        unsure = np.zeros(len(ids), bool)
        unsure[first] = (sizes[kind] > 1) | np.isin(grams[first], np.unique(grams[shared]))
        kept = settled | unsure
        return pa.table({"doc_id": ids[kept], "start": starts[kept], "count": counts[kept], "open": unsure[kept]})

    named = rows.filter(F.col("id") != NO_ID).select("id", "mark", "text")
    cuts = named.mapInArrow(cut, f"task BIGINT, {STRETCHES}, digests ARRAY<BIGINT>, settled ARRAY<BOOLEAN>, shared ARRAY<BOOLEAN>")
    return cuts.groupBy("task").applyInArrow(settle, "doc_id BIGINT, start BIGINT, count INT, open BOOLEAN")


def uncertain_stretches(batch: pa.RecordBatch, match: int) -> tuple[np.ndarray, ...]:
    """The text of a batch's uncertain ``runs`` end to end, cut anew by other grams than before.

    Returns that text and for each stretch its place there, number of strings, gram
    hash, document and place in the document.
    """
    text, ends = joined_text(batch["text"])
    row = np.repeat(np.arange(len(ends)), batch["runs"].value_lengths().to_numpy())
    runs = batch["runs"].flatten()
    begins, counts = (runs.field(k).to_numpy().astype(np.int64) for k in range(2))
    begins &= (1 << PLACE_BITS) - 1
    order = np.lexsort((begins, row))
    row, begins, counts = row[order], begins[order], counts[order]
    head = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (begins[1:] != (begins + counts)[:-1])])
    row, begins, lengths = row[head], begins[head], np.add.reduceat(counts, head) + match - 1
    source = ranges(np.r_[0, ends][row] + begins, lengths)
    closing = np.cumsum(lengths)
    starts, counts, grams, _ = stretches(text[source], closing, match, salt=1)
    row = row[np.searchsorted(closing, starts, "right")]
    local = source[starts] - np.r_[0, ends][row] + (batch["mark"].to_numpy()[row] << PLACE_BITS)
    return text[source], starts, counts, grams.view(np.int64), batch["id"].to_numpy()[row], local


def same_text() -> Column:
    return (F.col("id") == F.col("doc_id")) & (F.col("mark") == F.col("of_mark"))


def by_text(found: DataFrame) -> GroupedData:
    """Places grouped by the text they lie in."""
    return found.groupBy("doc_id", F.shiftright("start", PLACE_BITS).alias("of_mark"))


def with_runs(rows: DataFrame, unsure: DataFrame) -> DataFrame:
    """The rows that have ``unsure`` stretches, with these as ``runs``."""
    runs = by_text(unsure).agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return rows.join(runs, same_text()).select(*rows.columns, "runs")


def crowded_grams(rows: DataFrame, unsure: DataFrame, match: int, limit: int) -> tuple[np.ndarray, int]:
    """Which classes of grams hold one whose stretches have more than ``limit`` bytes, and about how many strings such grams have.

    Judged by a sample of the documents. What it misses is little, or in few documents. However
    many grams there are, their classes take one megabyte. A gram that shares the class of a
    crowded one is treated like it, which costs time but no repeat.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, PIECE_BYTES)):
            _, _, counts, grams, _, _ = uncertain_stretches(batch, match)
            names, kind = np.unique(grams, return_inverse=True)
            strings, pieces = np.bincount(kind, counts).astype(np.int64), np.bincount(kind)
            yield pa.record_batch({"gram": names, "strings": strings, "bytes": strings + pieces * (match - 1)})

    def sampled(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SAMPLING)) == 0

    sample = with_runs(rows.select("id", "mark", "text").filter(sampled("id")), unsure.filter(sampled("doc_id")))
    sizes = sample.mapInArrow(count, "gram BIGINT, strings BIGINT, bytes BIGINT").groupBy("gram").agg(F.sum("strings").alias("strings"), F.sum("bytes").alias("bytes"))
    kind = F.pmod("gram", F.lit(GRAM_CLASSES))
    crowded = sizes.filter(F.col("bytes") * SAMPLING > limit).select("strings", F.floor(kind / BITMAP_BITS).alias("map"), (kind % BITMAP_BITS).alias("bit"))
    classes, strings = np.zeros((GRAM_CLASSES // BITMAP_BITS, BITMAP_BITS // 8), np.uint8), 0
    for row in crowded.groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits"), F.sum("strings").alias("strings")).collect():
        classes[row["map"]] = np.frombuffer(row["bits"], np.uint8)
        strings += row["strings"] * SAMPLING
    return classes.ravel(), strings


def in_classes(grams: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Whether the bit of each gram's class is set."""
    kind = grams % GRAM_CLASSES
    return classes[kind >> 3] >> (kind & 7).astype(np.uint8) & 1 == 1


def dealt_stretches(rows: DataFrame, unsure: DataFrame, match: int, task_bytes: int = SORT_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The strings of ``unsure`` stretches with their ``bytes``, equal ones with one ``task``.

    Strings go with their gram, or each by itself if the gram has more than a bucket
    holds. Of equal strings by themselves that are met together all but the
    earliest are repeats; they come without bytes.
    """
    size = unsure.agg(F.sum(F.col("count") + match)).first()[0] or 0
    crowded, strings = crowded_grams(rows, unsure, match, bucket_bytes) if size > bucket_bytes else (np.zeros(GRAM_CLASSES // 8, np.uint8), 0)
    tasks = (size + strings * match) // task_bytes + 1

    def pack(text: np.ndarray, begins: np.ndarray, counts: np.ndarray, grams: np.ndarray, ids: np.ndarray, local: np.ndarray) -> pa.RecordBatch:
        task = grams % tasks
        order = np.argsort(task, kind="stable")
        spans = counts[order] + match - 1
        taken = ranges(begins[order], spans)
        cuts = np.r_[0, np.cumsum(spans)][np.r_[0, np.cumsum(np.unique(task, return_counts=True)[1])]]
        packed = by_task(task, {"doc_ids": ids, "starts": local, "counts": counts.astype(np.int32), "grams": grams})
        blobs = [text[taken[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])]
        return pa.RecordBatch.from_arrays([*packed.columns, pa.array(blobs, pa.binary())], names=[*packed.schema.names, "bytes"])

    def single(text: np.ndarray, begins: np.ndarray, ids: np.ndarray, local: np.ndarray) -> Iterator[pa.RecordBatch]:
        strings = text[begins[:, None] + np.arange(match)]
        hashes = string_hashes(strings)
        order = np.lexsort((local, ids, hashes))
        first = order[run_starts(np.diff(hashes[order]) != 0)]
        moved = (ids[order] != ids[first]) | (local[order] != local[first])
        again = np.zeros(len(order), bool)
        again[order] = moved & (strings[order] == strings[first]).all(axis=1)
        new = ~again
        yield pack(text, begins[new], np.ones(new.sum(), np.int64), hashes[new].view(np.int64), ids[new], local[new])
        if again.any():
            docs, starts, counts = string_runs(ids[again], local[again])
            known = by_task(docs % tasks, {"doc_ids": docs, "starts": starts, "counts": counts, "grams": docs})
            yield pa.RecordBatch.from_arrays([*known.columns, pa.nulls(len(known), pa.binary())], names=[*known.schema.names, "bytes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, PIECE_BYTES)):
            text, *columns = uncertain_stretches(batch, match)
            alone = in_classes(columns[2], crowded)
            yield pack(text, *(values[~alone] for values in columns))
            begins, counts, _, ids, local = (values[alone] for values in columns)
            begins, ids, local = ranges(begins, counts), np.repeat(ids, counts), ranges(local, counts)
            for at in range(0, len(begins), PIECE_BYTES // match):
                some = slice(at, at + PIECE_BYTES // match)
                yield from single(text, begins[some], ids[some], local[some])

    return with_runs(rows, unsure).mapInArrow(cut, f"task BIGINT, {STRETCHES}, bytes BINARY")


def sorted_repeats(rows: DataFrame, unsure: DataFrame, match: int) -> DataFrame:
    """Runs of strings in ``unsure`` stretches that occur earlier in another or the same.

    The texts are joined with all their columns, as they are when spans are cut out of
    them later, so that Spark shuffles them once for both.
    """

    def sort(table: pa.Table) -> pa.Table:
        known = flat(table.filter(pc.is_null(table["bytes"])), "doc_ids", "starts", "counts")
        table = table.filter(pc.is_valid(table["bytes"]))
        ids, starts, counts, grams = flat(table, "doc_ids", "starts", "counts", "grams")
        text, _ = joined_text(table["bytes"].combine_chunks())
        spans = counts.astype(np.int64) + match - 1
        places = np.cumsum(spans) - spans
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        order = np.argsort(grams, kind="stable")
        apart = grams[order][1:] != grams[order][:-1]
        # No string occurs twice in a piece, so a piece with a gram of its own has no repeats.
        order = order[~(np.r_[True, apart] & np.r_[apart, True])] if len(order) else order
        ends = np.flatnonzero(np.r_[grams[order][1:] != grams[order][:-1], np.full(min(1, len(order)), True)])
        bucket = np.cumsum(spans[order])[ends] // BUCKET_BYTES
        last = ends[np.r_[bucket[1:] != bucket[:-1], np.full(min(1, len(order)), True)]] + 1
        for a, b in zip(np.r_[0, last[:-1]], last):
            which = order[a:b]
            own, begins = text[ranges(places[which], spans[which])], np.cumsum(spans[which]) - spans[which]
            doc, at = np.repeat(ids[which], counts[which]), ranges(starts[which], counts[which])
            later = earlier(equal_strings(own, ranges(begins, counts[which]), match), doc, at)
            found.append((doc[later], at[later].astype(np.int64)))
        runs = string_runs(*(np.concatenate(column) for column in zip(*found)))
        return pa.table({name: np.concatenate(both) for name, both in zip(("doc_id", "start", "count"), zip(known, runs))})

    pieces = dealt_stretches(rows, unsure, match)
    return pieces.groupBy("task").applyInArrow(sort, "doc_id BIGINT, start BIGINT, count INT")


def repeated_spans(rows: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """Per ``doc_id`` and ``of_mark`` the ``spans`` of bytes to remove, as structs of ``start`` and ``stop``.

    ``rows`` has a ``text``, a long ``id``, never null, and a ``mark`` that tells texts with one id
    apart. Texts without spans have no row. Spans may touch or overlap and are in no order.
    """
    checkpoint_root(rows.sparkSession)
    found = repeated_stretches(rows, match).checkpoint()
    repeats = found.filter("not open").drop("open").unionByName(sorted_repeats(rows, found.filter("open"), match))
    start = F.col("start").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    span = F.struct(start.alias("start"), (start + F.col("count") + match - 1).alias("stop"))
    return by_text(repeats).agg(F.collect_list(span).alias("spans"))


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """The spans in order, with those that touch or overlap made one."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def without_repeats(docs: DataFrame, match: int = MATCH_BYTES, whole_characters: bool = False) -> DataFrame:
    """Every row of ``docs`` as ``row``, without its ``text``, beside what is left of that.

    ``kept`` holds the remaining bytes, on request without those of characters that
    were cut in two; ``n_bytes``, ``n_removed`` and ``n_spans`` what
    there was, what is gone and in how many runs. Earlier means in a smaller id or
    further up in the same text. Different texts that share an id count as parts of one document,
    in a fixed order; of equal rows none is a repeat of another; rows without an id take no part. Null and empty
    texts have nothing to remove, and an empty table gives an empty result.
    """
    rest = [F.col(c) for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text_mark().alias("mark"), "text")
    spans = repeated_spans(rows, match)
    rows = rows.join(spans, same_text(), "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for data, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                data = data or b""
                gone = merged([(s["start"], s["stop"]) for s in found or ()])
                edges = [0, *(at for span in gone for at in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out["kept"].append(kept.decode("utf-8", "ignore").encode() if whole_characters else kept)
                out["n_bytes"].append(len(data))
                out["n_removed"].append(len(data) - len(kept))
                out["n_spans"].append(len(gone))
            columns = [pa.array(out["kept"], pa.binary()), *(pa.array(out[c], pa.int64()) for c in list(out)[1:])]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], names=["row", *out])

    schema = rows.select("row").schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.mapInArrow(cut, schema)


def drop_repeats(docs: DataFrame, match: int = MATCH_BYTES) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of ``text``.

    A character of which some bytes go is dropped whole. A null text becomes empty.
    """
    left = without_repeats(docs, match, whole_characters=True)
    text = F.col("kept").cast("string").alias("text")
    return left.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeat_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much repeats earlier text, and a digest of what is left."""
    left = without_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
