"""The similarity join against all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from shopflow.llm import jaccard_join
from tests.llm.test_duplicates import frame, shingle_set, texts


def groups_of(sets, percent):
    group = {i: i for i in sets}
    near = [(a, b) for a, b in combinations(sets, 2)
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    return group


def random_sets(rng, n):
    """Made-up sets of hashes: families that share most of their members."""
    value = lambda: rng.getrandbits(64)
    families = [[value() for _ in range(rng.choice([1, 3, 9, 10, 11, 12, 19, 60, 400]))] for _ in range(6)]
    made = set()
    for _ in range(n):
        family = rng.choice(families)
        changed = rng.randint(0, max(1, len(family) // 12))
        kept = rng.sample(family, len(family) - min(changed, len(family) - 1))
        made.add(frozenset(kept + [value() for _ in range(rng.randint(0, changed))]))
    return {i: s for i, s in enumerate(made)}


@pytest.mark.parametrize("percent", [80, 90, 100])
def test_sets_within_the_threshold_share_a_key_and_are_linked(percent):
    rng = random.Random(percent)
    classes = jaccard_join.size_classes(percent)
    for _ in range(15):
        sets = random_sets(rng, 60)
        arrays = [np.array(sorted(s), np.uint64) for s in sets.values()]
        keys = [set(jaccard_join.part_keys(a, percent, classes).tolist()) for a in arrays]
        for a, b in combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                assert keys[a] & keys[b]
        links = jaccard_join.linked_sets(arrays, np.arange(len(sets)), percent)
        assert all(100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) for a, b in links)
        group = {i: i for i in sets}
        for _ in sets:
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
        assert group == groups_of(sets, percent)


@pytest.mark.parametrize("part_texts", [250, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, part_texts):
    monkeypatch.setattr(jaccard_join, "PART_TEXTS", part_texts)
    rows = list(enumerate(texts(90, seed=7), start=-3))
    sets = {i: shingle_set(t, 3) for i, t in rows}
    docs = frame(spark, rows + [(None, "one"), rows[0]]).repartition(3)
    found = jaccard_join.similar_documents(docs, 3, 90).collect()
    group = groups_of(sets, 90)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(sets[i]), group[i]) for i in sorted(sets)]


def test_no_documents(spark):
    assert jaccard_join.similar_documents(frame(spark, [])).count() == 0
