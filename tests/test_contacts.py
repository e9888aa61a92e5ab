import pytest

from castellan.plans import contacts
from castellan.sources.tables import read_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("hub_contacts", [0, 12, contacts.HUB_CONTACTS])
def test_every_way_of_counting_gives_the_same_suggestions(spark, data_dir, hub_contacts):
    tables = (read_table(spark, data_dir, name) for name in ("members", "messages"))
    assert_matches_sql(contacts.suggest_contacts(*tables, hub_contacts=hub_contacts), contacts.SUGGEST_CONTACTS_SQL, data_dir)


def test_candidates_in_several_blocks(spark):
    """Made-up members, some of whom write to many: blocks and bounds change nothing."""
    members = spark.range(300).select("id")
    messages = spark.range(900).selectExpr("id % 300 AS from_user_id", "id * id % 307 % (1 + id * 7 % 300) AS to_user_id")
    whole = contacts.suggest_contacts(members, messages, hub_contacts=0).collect()
    assert whole and sorted(contacts.suggest_contacts(members, messages, block_pairs=600).collect()) == sorted(whole)


def test_pairs_of_contacts_are_not_shuffled(spark):
    """Made-up members who each write to 6 of 60 busy ones: 2.4 million pairs have a contact in common."""
    members = spark.range(2060).select("id")
    messages = spark.range(12000).selectExpr("60 + id div 6 AS from_user_id", "(id div 6 * 7 + id % 6 * (1 + id div 6 % 9)) % 60 AS to_user_id")

    def written():
        return spark.sparkContext._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()

    before = written()
    assert len(contacts.suggest_contacts(members, messages).collect()) == 10 * 2060
    assert written() - before < 5_000_000


def test_nobody_writes(spark, sf_small):
    members, messages = (read_table(spark, sf_small, name) for name in ("members", "messages"))
    assert contacts.suggest_contacts(members, messages.limit(0)).count() == 0


def test_contacts_are_dealt_out_once(spark):
    """Made-up messages, some to oneself, to nobody or to strangers: lists go to the search without joins or groupings in between."""
    members = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6)], "id BIGINT")
    ends = [(1, 2), (2, 1), (2, 3), (2, 4), (4, 5), (5, 1), (6, 6), (6, None), (None, 1), (6, 9), (9, 1)]
    found = contacts.suggest_contacts(members, spark.createDataFrame(ends, "from_user_id BIGINT, to_user_id BIGINT"), block_pairs=4)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, 4, 2), (1, 2, 3, 1), (2, 1, 5, 2), (3, 1, 1, 1), (3, 2, 4, 1), (4, 1, 1, 2), (4, 2, 3, 1), (5, 1, 2, 2)
    ]
    # One shuffle each for those who ask, for the lists and for the ranking.
    plan = contacts.suggest_contacts(members, members.selectExpr("id AS from_user_id", "id + 1 AS to_user_id"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan
