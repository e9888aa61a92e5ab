"""Who may know whom: suggestions from the contacts that two members have in common."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.operators.ranking import top_k_per_group
from castellan.sources.sinks import cut_lineage
from castellan.sources.tables import read_table

SUGGESTIONS = 10
#: Members with more contacts are hubs: for them, all contacts of all their contacts are counted.
HUB_CONTACTS = 10_000
#: Members of a block with most contacts, from whom the others learn how good a candidate must be.
BUSY_CANDIDATES = 64
#: Groups of members that look for candidates, each in tasks of its own.
MEMBER_GROUPS = 32
#: Contacts that a task holds of its block of candidates.
BLOCK_PAIRS = 8_000_000


def contact_pairs(members: DataFrame, messages: DataFrame) -> DataFrame:
    """``a, b`` in both directions for every two members with a message between them."""
    ends = messages.filter("from_user_id <> to_user_id").select(F.least("from_user_id", "to_user_id").alias("a"), F.greatest("from_user_id", "to_user_id").alias("b"))
    known = members.select("id").distinct()
    pairs = ends.distinct().join(known.withColumnRenamed("id", "a"), "a", "left_semi").join(known.withColumnRenamed("id", "b"), "b", "left_semi")
    return pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _placed(items: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where each of ``items`` stands in the ascending ``among``, -1 if nowhere."""
    at = np.minimum(np.searchsorted(among, items), len(among) - 1)
    return np.where(among[at] == items, at, -1)


def _first_in_all(lists: list[np.ndarray], known: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` smallest numbers, or a few more, that are in all ``lists`` and not in ``known``."""
    found, start, step = [], 0, 64
    while start < len(lists[0]) and sum(map(len, found)) < size:
        part = lists[0][start : start + step]
        for other in (*lists[1:], None):
            if len(part):
                part = part[_placed(part, known) < 0] if other is None else part[_placed(part, other) >= 0]
        found.append(part)
        start, step = start + step, 2 * step
    return np.concatenate(found)


def _best_candidates(lists: list[np.ndarray], known: np.ndarray, sure: int, size: int, people: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` candidates that are in most of ``lists``, and in how many, ties by the smaller number.

    ``lists`` are ascending and the shortest comes first. At least ``size`` candidates are known to
    be in ``sure`` lists or more. Whoever is in none of the other, shorter lists must then be in
    all of the ``sure`` longest, and only the smallest such numbers can be among the best.
    """
    short, long = lists[: len(lists) - sure], lists[len(lists) - sure :]
    met = np.concatenate(short) if short else np.empty(0, np.int64)
    if len(met) > people:
        counts = np.bincount(met, minlength=people)
        who = np.flatnonzero(counts)
        counts = counts[who]
    else:
        who, counts = np.unique(met, return_counts=True)
    for left, other in zip(range(sure, 0, -1), long):
        able = counts + left >= sure
        who, counts = who[able], counts[able]
        if not len(who):
            break
        counts = counts + (_placed(who, other) >= 0)
    fresh = _placed(who, known) < 0
    who, counts = who[fresh], counts[fresh]
    if long:
        first = _first_in_all(long, known, size)
        if len(who):
            first = first[_placed(first, who) < 0]
        who, counts = np.concatenate([who, first]), np.concatenate([counts, np.full(len(first), sure)])
    best = np.lexsort((who, -counts))[:size]
    return who[best], counts[best]


def _suggest_in_block(size: int, hub_contacts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Suggestions for some members from one block of candidates, given the contacts of all their contacts there."""

    def suggest(members: pa.Table, lists: pa.Table) -> pa.Table:
        out: dict[str, list] = {"a": [np.empty(0, np.int64)], "b": [np.empty(0, np.int64)], "met": [np.empty(0, np.int64)]}
        if members.num_rows and lists.num_rows:
            lists = lists.select(["via", "others"]).sort_by("via").combine_chunks()
            vias, others = lists["via"].to_numpy(), lists["others"].combine_chunks()
            people, flat = np.unique(others.flatten().to_numpy(), return_inverse=True)
            lengths = others.value_lengths().to_numpy()
            ends = np.cumsum(lengths)
            # Those with most contacts tell how much the best candidates have in common at least.
            busy = np.argsort(-np.bincount(flat), kind="stable")[:BUSY_CANDIDATES]
            column = np.full(len(people), -1)
            column[busy] = np.arange(len(busy))
            in_busy = np.flatnonzero(column[flat] >= 0)
            knows = np.zeros((len(vias), len(busy)), np.uint8)
            knows[np.searchsorted(ends, in_busy, side="right"), column[flat[in_busy]]] = 1
            names, owned = members["a"].to_numpy(), members["contacts"].combine_chunks()
            contacts, stops = owned.flatten().to_numpy(), np.cumsum(owned.value_lengths().to_numpy())
            as_via, as_person, self_person = _placed(contacts, vias), _placed(contacts, people), _placed(names, people)
            for member, myself, start, stop in zip(names, self_person, np.append(0, stops), stops):
                via = as_via[start:stop]
                via = via[via >= 0]
                if not len(via):
                    continue
                via = via[np.argsort(lengths[via], kind="stable")]
                known = np.append(as_person[start:stop], [myself, len(people)])
                known = np.sort(known[known >= 0])
                sure = 0
                if stop - start <= hub_contacts and len(busy) >= size:
                    shared = knows[via].sum(axis=0, dtype=np.int64)
                    met_already = column[known[:-1]]
                    shared[met_already[met_already >= 0]] = 0
                    sure = int(np.partition(shared, -size)[-size])
                who, counts = _best_candidates([flat[ends[v] - lengths[v] : ends[v]] for v in via], known, sure, size, len(people))
                for name, values in (("a", np.full(len(who), member)), ("b", people[who]), ("met", counts)):
                    out[name].append(values)
        return pa.table({name: np.concatenate(values).astype(np.int64) for name, values in out.items()})

    return suggest


def suggest_contacts(
    members: DataFrame, messages: DataFrame, size: int = SUGGESTIONS, hub_contacts: int = HUB_CONTACTS, block_pairs: int = BLOCK_PAIRS
) -> DataFrame:
    """Up to ``size`` members each member may know, by the number of contacts in common.

    Pairing all contacts of one member gives the square of their number, so no such pairs are
    made. Members are dealt into groups and candidates into blocks. Each group meets each block
    once, with the contacts that its members' contacts have there, and keeps the best of the
    block. A block holds about ``block_pairs`` contacts, however many there are in all.
    """
    known = cut_lineage(contact_pairs(members, messages).groupBy("a").agg(F.sort_array(F.collect_list("b")).alias("contacts")))
    blocks = (known.agg(F.sum(F.size("contacts"))).first()[0] or 0) // block_pairs + 1

    def group(member: str | Column) -> Column:
        return F.pmod(F.xxhash64(member), F.lit(MEMBER_GROUPS)).cast("int")

    def in_block(member: Column) -> Column:
        return F.pmod(F.xxhash64(member, F.lit("block")), F.lit(blocks)) == F.col("block")

    met = known.select("a", "contacts", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = met.select("a", "contacts", group("a").alias("group"), "block")
    # Whoever has one contact introduces nobody. Others do so wherever their contacts ask.
    lists = met.filter(F.size("contacts") > 1).select(
        F.col("a").alias("via"), F.filter("contacts", in_block).alias("others"), "block", F.array_distinct(F.transform("contacts", group)).alias("groups")
    )
    lists = lists.filter(F.size("others") > 0).select("via", "others", "block", F.explode("groups").alias("group"))
    # Twice as many partitions as meetings: few tasks then hold more than one.
    asking, lists = (side.repartition(2 * MEMBER_GROUPS * blocks, "group", "block") for side in (asking, lists))
    meeting = asking.groupBy("group", "block").cogroup(lists.groupBy("group", "block"))
    found = meeting.applyInArrow(_suggest_in_block(size, hub_contacts), "a BIGINT, b BIGINT, met BIGINT")
    best = top_k_per_group(found, ["a"], [F.desc("met"), F.col("b")], size, "b", "place")
    return best.select(F.col("a").alias("id"), "place", F.col("b").alias("suggested_id"), F.col("met").alias("mutual"))


def suggest_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggest_contacts(read_table(spark, data_dir, "members"), read_table(spark, data_dir, "messages"))


# --- reference SQL (DuckDB) ------------------------------------------------------

SUGGEST_CONTACTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT from_user_id AS a, to_user_id AS b FROM messages
  WHERE from_user_id <> to_user_id AND from_user_id IN (SELECT id FROM members) AND to_user_id IN (SELECT id FROM members)
),
e AS (SELECT a, b FROM d UNION SELECT b, a FROM d),
m AS (SELECT x.a, y.b, count(*) AS mutual FROM e x JOIN e y ON x.b = y.a WHERE x.a <> y.b GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY mutual DESC, b) AS place FROM m ANTI JOIN e USING (a, b))
SELECT a AS id, place::INT AS place, b AS suggested_id, mutual FROM r WHERE place <= {SUGGESTIONS}
"""
