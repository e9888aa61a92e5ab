"""Removing passages that a document shares with an earlier one, word by word.

Every window of ``WINDOW`` words that an earlier document holds too marks its words for
removal. Suffix automata of the earlier text decide: the words of later documents are
led through an automaton, which tells at each word how much of what came before
matches, and which document had it first. No automaton could hold a whole corpus, so

1. windows that occur once are ruled out. Windows that overlap mostly share the same
   smallest gram of ``GRAM`` words, by a hash order, and so do equal windows; a gram in one
   document clears the windows around it. The hashes of the others tell in which document
   a window may have come first;
2. the first copies are the reference. It is cut into cells, dealt into shards of
   bounded size, and a shard goes to every task that has text to match against it:
   to one mostly, to many if very many documents share its passages.

Hashes only decide what meets where. What is removed, an automaton has matched word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from castellan.llm.corpus import read_corpus
from castellan.llm.repeats import by_task, flat, merged, parts, ranges, sliding_min
from castellan.operators.skew import spread_join
from castellan.session import checkpoint_root, job_folder

#: Words in a passage that has to go.
WINDOW = 50
GRAM = 8
#: Text whose words a task holds at a time.
PART_BYTES = 4 << 20
#: Stretches of one gram beyond which their windows are dealt out one by one.
CROWD = 2000
#: Windows that are compared by hash in one task, and those of a cell of the reference.
TASK_WINDOWS = 1 << 20
CELL = 256
#: Reference words in an automaton, and words led through it in one task.
SHARD_WORDS = 100_000
STREAM_WORDS = 2_000_000

MIX = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.uint64((1 << 26) - 1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, one text after the other, and where each text ends."""
    found = [np.fromiter(map(xxhash.xxh64_intdigest, (t or b"").split()), np.uint64) for t in texts.cast(pa.binary()).to_pylist()]
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.cumsum([len(words) for words in found], dtype=np.int64)


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` neighbours."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width if len(out) else 0):
        out = (out ^ words[k : k + len(out)]) * MIX
        out ^= out >> np.uint64(32)
    return out


def leading_grams(words: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and gram of each stretch of windows with one smallest gram."""
    gram = min(GRAM, window)
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = rolling(words, gram)
    placed = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64) & PLACE
    leaders = sliding_min(placed, window - gram + 1) & PLACE
    at = np.arange(len(leaders))
    whole = np.flatnonzero(at + window <= ends[np.searchsorted(ends, at, "right")])
    head = np.flatnonzero(np.r_[len(whole) > 0, (np.diff(whole) != 1) | (np.diff(leaders[whole].astype(np.int64)) != 0)])
    starts = whole[head]
    return starts, np.diff(np.r_[head, len(whole)]), grams[leaders[starts].astype(np.int64)].view(np.int64)


def keyed(docs: DataFrame, rest: Column) -> DataFrame:
    """Rows with their ``id`` and a ``mark``, which tells rows of one id with different texts apart.

    A place in a text is its word's number with the mark above the lower 32 bits.
    """
    mark = F.shiftrightunsigned(F.xxhash64("text"), 33)
    return docs.select(rest.alias("row"), F.col("doc_id").cast("long").alias("id"), mark.alias("mark"), "text")


def stored(words: DataFrame, name: str) -> DataFrame:
    """Keep lists of words as a table in the shared folder; few words make up most text, so they take far less room than a checkpoint."""
    folder = job_folder(words.sparkSession, f"shared_passages/{name}")
    words.write.parquet(folder)
    return words.sparkSession.read.schema(words.schema).parquet(folder)


def shared_stretches(rows: DataFrame, window: int) -> DataFrame:
    """Stretches of windows whose gram several documents hold."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, PART_BYTES)):
            words, ends = word_hashes(batch["text"])
            starts, counts, grams = leading_grams(words, ends, window)
            row = np.searchsorted(ends, starts, "right")
            places = (batch["mark"].to_numpy()[row] << 32) + starts - np.r_[0, ends][row]
            columns = {"gram": grams, "id": batch["id"].to_numpy()[row], "place": places, "count": counts.astype(np.int32)}
            yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})

    cuts = rows.filter("id is not null").select("id", "mark", "text").mapInArrow(cut, "gram BIGINT, id BIGINT, place BIGINT, count INT")
    met = cuts.groupBy("gram").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n"))
    # Kept as a table, the grams leave Spark free to split the rows of a very frequent one among tasks.
    common = met.filter("low < high").select("gram", (F.col("n") > CROWD).alias("crowded")).checkpoint()
    return cuts.join(common, "gram")


def by_document(stretches: DataFrame, name: str) -> DataFrame:
    """One row per ``id`` and ``mark`` with all other columns as a list of structs."""
    rest = [c for c in stretches.columns if c != "id"]
    grouped = stretches.groupBy("id", F.shiftright("place", 32).alias("mark"))
    return grouped.agg(F.collect_list(F.struct(*rest)).alias(name))


def uncertain_words(rows: DataFrame, window: int) -> DataFrame:
    """Per document its shared ``stretches`` and the ``words`` they cover, as runs from ``places`` on."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, PART_BYTES)):
            words, ends = word_hashes(batch["text"])
            out: dict[str, list] = {"places": [], "lengths": [], "words": []}
            for first, found in zip(np.r_[0, ends], batch["stretches"]):
                places, counts = (found.values.field(c).to_numpy() for c in ("place", "count"))
                order = np.argsort(places)
                places, counts = places[order], counts[order].astype(np.int64)
                head = np.flatnonzero(np.r_[True, places[1:] != (places + counts)[:-1]])
                lengths = np.add.reduceat(counts, head) + window - 1
                out["places"].append(places[head])
                out["lengths"].append(lengths)
                out["words"].append(words[ranges(first + (places[head] & 0xFFFFFFFF), lengths)].view(np.int64))
            lists = [pa.array(values, pa.list_(pa.int64())) for values in out.values()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["mark"], batch["stretches"], *lists], names=["id", "mark", "stretches", *out])

    found = by_document(shared_stretches(rows, window), "stretches").withColumnsRenamed({"id": "of", "mark": "of_mark"})
    joined = rows.join(found, (F.col("id") == F.col("of")) & (F.col("mark") == F.col("of_mark"))).select("id", "mark", "text", "stretches")
    joined = joined.dropDuplicates(["id", "mark"])
    schema = joined.drop("text").schema
    for name in ("places", "lengths", "words"):
        schema = schema.add(name, ArrayType(LongType()))
    return joined.mapInArrow(take, schema)


def text_slices(places: np.ndarray, lengths: np.ndarray, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
    """Where the places from ``start`` to ``stop`` lie among the words of the runs: place, begin and end."""
    before = np.cumsum(lengths) - lengths
    for k in range(max(0, np.searchsorted(places, start, "right") - 1), np.searchsorted(places, stop)):
        a, b = max(start, places[k]), min(stop, places[k] + lengths[k])
        if a < b:
            yield int(a), int(before[k] + a - places[k]), int(before[k] + b - places[k])


def window_runs(at: np.ndarray, homes: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run in which ``at`` and ``homes`` go up by one and ``same`` stay as they are."""
    breaks = (np.diff(at) != 1) | (np.diff(homes) != 1)
    for values in same:
        breaks |= values[1:] != values[:-1]
    head = np.flatnonzero(np.r_[len(at) > 0, breaks])
    return head, np.diff(np.r_[head, len(at)])


def first_copies(unsure: DataFrame, tasks: int, window: int) -> DataFrame:
    """Runs of windows that an earlier document may hold, with the place of the first copy.

    A window that its own text holds before is traced to that place instead, and shares its fate.
    A run stays within a cell of the copy. Windows go to the task of their gram, or of
    their own hash if the gram is crowded. Copies that are met together are settled at
    once, so that of a passage in very many documents each task passes on one.
    """
    names = ("ids", "places", "counts", "home_ids", "homes")

    def settle(hashes: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        order = np.lexsort((at, ids, hashes))
        head = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
        first = np.empty(len(order), np.int64)
        first[order] = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
        own = np.flatnonzero(~head & (ids[order] == ids[first[order]]))
        again, before = order[own], order[own - 1]
        first[again] = np.where(at[again] >> 32 == at[before] >> 32, before, again)
        return first

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 256) for whole in batches for k in range(0, len(whole), 256)):
            hashes, ids, at, keys = [], [], [], []
            for row_id, found, places, lengths, words in zip(*(batch[c] for c in ("id", "stretches", "places", "lengths", "words"))):
                places, lengths, words = (c.values.to_numpy() for c in (places, lengths, words))
                order = np.argsort(found.values.field("place").to_numpy())
                starts, counts, grams, crowded = (found.values.field(c).to_numpy(zero_copy_only=False)[order] for c in ("place", "count", "gram", "crowded"))
                run = np.searchsorted(places, starts, "right") - 1
                begin = (np.cumsum(lengths) - lengths)[run] + starts - places[run]
                mine = rolling(words.view(np.uint64), window)[ranges(begin, counts.astype(np.int64))].view(np.int64)
                hashes.append(mine)
                ids.append(np.full(len(mine), row_id.as_py()))
                at.append(ranges(starts, counts.astype(np.int64)))
                keys.append(np.where(np.repeat(crowded, counts), mine, np.repeat(grams, counts)))
            hashes, ids, at, keys = (np.concatenate(c) for c in (hashes, ids, at, keys))
            first = settle(hashes, ids, at)
            known = first != np.arange(len(first))
            task = np.where(known, ids, keys) % tasks
            head, counts = window_runs(at, at[first], task, ids, ids[first], known)
            runs = by_task(task[head], dict(zip(names, (ids[head], at[head], counts, ids[first[head]], at[first[head]]))) | {"known": known[head]})
            order = np.argsort(task[head], kind="stable")
            sent = ranges(head[order], counts[order])
            sizes = np.bincount(np.unique(task, return_inverse=True)[1], ~known).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(hashes[sent][~known[sent]]))
            yield pa.RecordBatch.from_arrays([*runs.columns, lists], names=[*runs.schema.names, "hashes"])

    def find(table: pa.Table) -> pa.Table:
        ids, at, counts, home_ids, homes = flat(table, *names)
        hashes, known = flat(table, "hashes", "known")
        ids, home_ids, known = (np.repeat(c, counts) for c in (ids, home_ids, known))
        at, homes = ranges(at, counts), ranges(homes, counts)
        fresh = np.flatnonzero(~known)
        first = fresh[settle(hashes, ids[fresh], at[fresh])]
        home_ids[fresh], homes[fresh] = ids[first], at[first]
        again = np.flatnonzero((home_ids < ids) | (homes != at))
        again = again[np.lexsort((at[again], ids[again]))]
        ids, at, home_ids, homes = (c[again] for c in (ids, at, home_ids, homes))
        head, counts = window_runs(at, homes, ids, home_ids, homes // CELL)
        return pa.table({"id": ids[head], "place": at[head], "count": counts.astype(np.int32), "home_id": home_ids[head], "home": homes[head]})

    lists = ", ".join(f"{name} ARRAY<BIGINT>" for name in names)
    dealt = unsure.mapInArrow(deal, f"task BIGINT, {lists}, known ARRAY<BOOLEAN>, hashes ARRAY<BIGINT>")
    return dealt.groupBy("task").applyInArrow(find, "id BIGINT, place BIGINT, count INT, home_id BIGINT, home BIGINT")


class SuffixAutomaton:
    """All strings of words in some texts, each with the first document that has it.

    Texts are added in the order of their documents, so the document that made a
    state is the first for all its strings.
    """

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [0]

    def add(self, words: list[int], doc: int) -> None:
        at = 0
        for word in words:
            at = self.extend(at, word, doc)

    def state(self, steps: dict[int, int], link: int, length: int, first: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.link) - 1

    def extend(self, at: int, word: int, doc: int) -> int:
        known = self.steps[at].get(word)
        if known is not None:
            return self.split(at, word, known)
        new = self.state({}, 0, self.length[at] + 1, doc)
        while at >= 0 and word not in self.steps[at]:
            self.steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self.split(at, word, self.steps[at][word])
        return new

    def split(self, at: int, word: int, after: int) -> int:
        """The state for the longest string of ``at`` and ``word``, apart from longer ones in ``after``."""
        if self.length[after] == self.length[at] + 1:
            return after
        copy = self.state(dict(self.steps[after]), self.link[after], self.length[at] + 1, self.first[after])
        self.link[after] = copy
        while at >= 0 and self.steps[at].get(word) == after:
            self.steps[at][word] = copy
            at = self.link[at]
        return copy

    def earlier_windows(self, words: list[int], doc: int, window: int) -> Iterator[int]:
        """Where in ``words`` windows begin that a document before ``doc`` holds."""
        steps, link, length, first = self.steps, self.link, self.length, self.first
        at = matched = 0
        for end, word in enumerate(words, 1):
            while at and word not in steps[at]:
                at = link[at]
                matched = length[at]
            if word in steps[at]:
                at = steps[at][word]
                matched += 1
            if matched >= window:
                while length[link[at]] >= window:
                    at = link[at]
                    matched = length[at]
                if first[at] < doc:
                    yield end - window


def matched_passages(unsure: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """Lead the runs in ``found`` through automata of their first copies: ``id``, ``place`` and ``count`` of windows that match."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 256) for whole in batches for k in range(0, len(whole), 256)):
            out: dict[str, list] = {"shard": [], "piece": [], "id": [], "place": [], "words": []}
            for row_id, wanted, places, lengths, words in zip(*(batch[c] for c in ("id", "wanted", "places", "lengths", "words"))):
                places, lengths, words = (c.values.to_numpy() for c in (places, lengths, words))
                for start, count, shard, piece in zip(*(wanted.values.field(c).to_pylist() for c in ("place", "count", "shard", "piece"))):
                    for place, a, b in text_slices(places, lengths, start, start + count + window - 1):
                        for name, value in zip(out, (shard, piece, row_id.as_py(), place, words[a:b])):
                            out[name].append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.record_batch({name: pa.array(values, t) for (name, values), t in zip(out.items(), types)})

    def match(reference: pa.Table, later: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton()
        for k in np.lexsort((reference["place"].to_numpy(), reference["id"].to_numpy())):
            automaton.add(reference["words"][k].as_py(), reference["id"][k].as_py())
        out = [(np.zeros(0, np.int64),) * 3]
        for row_id, place, words in zip(later["id"].to_pylist(), later["place"].to_pylist(), later["words"]):
            at = np.fromiter(automaton.earlier_windows(words.as_py(), row_id, window), np.int64)
            head = np.flatnonzero(np.r_[len(at) > 0, np.diff(at) != 1])
            out.append((np.full(len(head), row_id), place + at[head], np.diff(np.r_[head, len(at)])))
        return pa.table(dict(zip(("id", "place", "count"), (np.concatenate(c) for c in zip(*out)))))

    found = found.filter("home_id < id").withColumn("home", F.expr(f"home div {CELL}"))
    cells = found.select("home_id", "home").distinct()
    shards = F.lit(cells.count() * CELL // SHARD_WORDS + 1)
    shard = F.pmod(F.xxhash64("home_id", "home"), shards).alias("shard")
    asked = found.select("id", "place", "count", shard)
    load = asked.groupBy("shard").agg((F.sum(F.col("count") + window) / STREAM_WORDS).cast("long").alias("more"))
    dealt = F.pmod(F.xxhash64("id", "place"), F.col("more") + 1).alias("piece")
    asked = spread_join(asked, load, ["shard"]).select("id", "place", "count", "shard", dealt)
    given = cells.select(F.col("home_id").alias("id"), (F.col("home") * CELL).alias("place"), F.lit(CELL).alias("count"), shard, F.lit(-1).alias("piece"))

    wanted = by_document(asked.unionByName(given), "wanted")
    texts = unsure.drop("stretches").join(wanted, ["id", "mark"]).mapInArrow(
        emit, "shard BIGINT, piece BIGINT, id BIGINT, place BIGINT, words ARRAY<BIGINT>"
    )
    texts = stored(texts, "texts")
    pieces = F.explode(F.sequence(F.lit(0).cast("long"), "more")).alias("piece")
    own = [F.col(c).alias(c) for c in ("id", "place", "words")]
    reference = texts.filter("piece < 0").drop("piece").join(load, "shard").select(F.col("shard").alias("shard"), pieces, *own)
    keys = ["shard", "piece"]
    met = reference.groupBy(keys).cogroup(texts.filter("piece >= 0").groupBy(keys))
    return met.applyInArrow(match, "id BIGINT, place BIGINT, count BIGINT")


def removed_words(words: list[bytes], spans: list[dict], window: int) -> list[tuple[int, int]]:
    """Where the words lie that have to go: around matched windows, and around those that repeat one within the text."""
    gone = np.zeros(len(words), bool)
    runs = [(s["place"] & 0xFFFFFFFF, s["count"], s["home"]) for s in spans]
    for place, count, home in runs:
        if home is None:
            gone[place : place + count] = True
    for place, count, home in sorted(run for run in runs if run[2] is not None) if gone.any() else ():
        home &= 0xFFFFFFFF
        if words[place : place + count + window - 1] == words[home : home + count + window - 1]:
            for k in range(0, count, place - home):
                step = min(place - home, count - k)
                gone[place + k : place + k + step] |= gone[home + k : home + k + step]
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
    return merged([(a, b + window - 1) for a, b in edges.tolist()])


def without_shared_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` as ``row``, without its ``text``, beside the words that are left.

    ``kept`` holds them joined by one space; ``n_words`` and ``n_removed`` count what there was
    and what is gone. A word goes if a window around it also occurs in a document with a smaller
    id; what only one document repeats within itself stays. Rows that share an id count as one
    document; rows without an id take no part. Null and blank texts have no words, and an
    empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rest = [F.col(c) for c in docs.columns if c != "text"]
    rows = keyed(docs, F.struct(*rest))
    unsure = stored(uncertain_words(rows, window), "words")
    words = unsure.agg(F.sum(F.size("words"))).first()[0] or 0
    found = first_copies(unsure, words // TASK_WINDOWS + 1, window).checkpoint()
    repeats = found.filter("home_id = id").select("id", "place", "count", "home")
    matched = matched_passages(unsure, found, window).withColumn("home", F.lit(None).cast("long"))
    spans = by_document(matched.unionByName(repeats), "spans").withColumnsRenamed({"id": "of", "mark": "of_mark"})
    rows = rows.join(spans, (F.col("id") == F.col("of")) & (F.col("mark") == F.col("of_mark")), "left").select("row", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, PART_BYTES)):
            kept, n_words, n_removed = [], [], []
            for data, found in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()):
                words = (data or b"").split()
                gone = removed_words(words, found, window) if found else []
                edges = [0, *(at for span in gone for at in span), len(words)]
                left = [word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]
                kept.append(b" ".join(left))
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
            columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], names=["row", "kept", "n_words", "n_removed"])

    return rows.mapInArrow(cut, rows.select("row").schema.add("kept", "string").add("n_words", "long").add("n_removed", "long"))


def shared_passage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many words earlier documents hold too, and a digest of what is left."""
    left = without_shared_passages(read_corpus(spark, data_dir).select("doc_id", "text"))
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
