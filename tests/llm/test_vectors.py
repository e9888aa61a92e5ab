import numpy as np
import pytest
from pyspark.sql import functions as F

from castellan.llm import embedding_groups
from castellan.llm.components import connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, links INT, block STRING"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: random ones, copies, close ones, and all kinds that have no direction."""
    rng = np.random.default_rng(8)
    rows = []
    centre = rng.standard_normal((3, 24))
    for k in range(400):
        label = k % 3
        near = centre[label] + rng.standard_normal(24) * 0.08
        value = near if k % 4 == 0 else rng.standard_normal(24)
        rows.append((k, [float(np.float32(x)) for x in value], label))
    rows += [(400 + k, rows[k][1], rows[k][2]) for k in range(0, 40, 3)]
    rows += [(500, None, 1), (501, [0.0] * 24, 1), (502, [float("nan")] * 24, 1), (503, [1.0, 2.0], 1), (504, [2.0, 4.0], 1)]
    rows += [(505, rows[0][1], None), (506, [], 1), (507, [None] * 24, 1), (508, [float("inf")] + [0.0] * 23, 1)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)


def has_direction(vector):
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all()) and any(vector)


def test_near_duplicate_vectors_match_brute_force(spark, vectors):
    sound = [r for r in vectors if has_direction(r[1]) and r[2] is not None]
    near = {r[0]: set() for r in vectors}
    for i, (a, x, la) in enumerate(sound):
        for b, y, lb in sound[i + 1 :]:
            if la == lb and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                near[a].add(b)
                near[b].add(a)
    for block in (1024, 16):
        rows = embedding_groups.near_duplicate_vectors(frame(spark, vectors), block=block, plan=(24, 6)).collect()
        found = {r.vec_id: r for r in rows}
        assert len(rows) == len(vectors)
        links = sum(r.n_links for r in rows)
        assert 0.99 * sum(map(len, near.values())) <= links <= sum(map(len, near.values()))
        for k, others in near.items():
            assert found[k].n_links <= len(others) and found[k].kept == (found[k].component_id == k)
            assert others or found[k].component_id == k
            assert all(found[k].component_id == found[o].component_id for o in others)


def test_bands_keep_the_recall_as_labels_grow():
    """Made-up pairs right at the threshold meet in one band at least."""
    assert embedding_groups.band_plan(0, 0.93) == embedding_groups.band_plan(10_000, 0.93) == (12, 10)
    rng = np.random.default_rng(4)
    one, other = rng.standard_normal((2, 3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other = 0.93 * one + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1, keepdims=True)
    for rows in (10_000, 10_000_000):
        bands, bits = embedding_groups.band_plan(rows, 0.93)
        assert rows / 2**bits <= embedding_groups.CHANCE_GROUP
        met = embedding_groups.band_numbers(one, bands, bits) == embedding_groups.band_numbers(other, bands, bits)
        assert met.any(axis=1).mean() >= 0.95


def test_registered_settings_find_nine_links_in_ten(spark, sf_mid):
    table = spark.read.parquet(f"{sf_mid}/embeddings.parquet")
    rows = [r for r in table.select("vec_id", "embedding", "label").collect() if has_direction(r[1]) and r[2] is not None]
    units = np.array([r[1] for r in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    links = near.sum() - len(rows)
    found = embedding_groups.near_duplicate_vectors_job(spark, sf_mid).agg(F.sum("n_links")).first()[0]
    assert 0.9 * links <= found <= links


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(100, 180)]
    star = [(5, k) for k in range(200, 260)] + [(7, 7)]
    links = spark.createDataFrame([*path, *star, (3, None)], "a BIGINT, b BIGINT").orderBy(F.rand(1))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{k: 100 for k in range(101, 181)}, **{k: 5 for k in range(200, 260)}}
