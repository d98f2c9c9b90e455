"""Management chains, friend cores and suggestions, against brute force on made-up people."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from quarry.jobs import graph as graph_jobs
from quarry.jobs import staff as staff_jobs
from quarry.operators import graph, hierarchy
from quarry.operators.suggestions import suggest

from tests.compare import duck, rows_of, same_rows


def chart_by_hand(managers):
    """(level, top, staff) per person from their manager, None without one."""
    chains = {}
    for person in managers:
        chain, at = [], managers[person]
        while at in managers and at not in chain:
            chain.append(at)
            at = managers[at]
        chains[person] = chain, at in managers
    below = {p: sum(p in chain and other != p for other, (chain, _) in chains.items()) for p in managers}
    return {p: (None, None, below[p]) if looped else (len(chain), (chain or [p])[-1], below[p])
            for p, (chain, looped) in chains.items()}


@pytest.mark.parametrize("case", range(6))
def test_chains_of_any_shape(spark, scratch_dir, case):
    rng = random.Random(case)
    if case == 0:    # one long chain and a loop of three with a tail
        managers = {i: i - 1 if i > 1 else None for i in range(1, 41)} | {50: 51, 51: 52, 52: 50, 53: 50, 54: 53}
    elif case == 1:  # people managing themselves, absent managers, and nobody else
        managers = {1: 1, 2: 1, 3: 99, 4: None}
    elif case == 2:  # a long loop
        managers = {i: i % 23 + 1 for i in range(1, 24)} | {30: 5, 31: None}
    else:
        managers = {i: rng.choice([None, 999, *range(1, 61), *range(1, 61)]) for i in range(1, 61)}
    rows = [(i, f"p{i}", boss, float(i)) for i, boss in managers.items()]
    staff = spark.createDataFrame(rows + rows[:3], "eid long, ename string, mgr long, sal double")
    found = {r.eid: (r.level, r.top_eid, r.staff) for r in hierarchy.org_chart(spark, staff, scratch_dir).collect()}
    assert found == chart_by_hand(managers)


def test_empty_staff_has_no_chart(spark, scratch_dir):
    staff = spark.createDataFrame([], "eid long, ename string, mgr long, sal double")
    assert hierarchy.org_chart(spark, staff, scratch_dir).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_org_chart_and_suggestions_match_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    same_rows(rows_of(staff_jobs.staff_org_chart(spark, tables)), duck(tables, hierarchy.ORG_CHART_SQL))
    same_rows(rows_of(graph_jobs.friend_suggestions(spark, tables)), duck(tables, graph.FRIEND_SUGGESTIONS_SQL))


def people_of(spark, case):
    rng = random.Random(case)
    names = [f"p{i}" for i in range(50)]
    lists = [(n, "  ".join(rng.choices(names[:rng.choice([8, 50])] + ["star", "P1"], k=rng.randrange(14)))) for n in names]
    lists += [("star", " ".join(names[:25])), ("p1", "p2 p3"), ("p2", None), ("p3", "")]
    return spark.createDataFrame(lists, "person string, friends string"), lists


@pytest.mark.parametrize("case", range(3))
def test_popular_people_in_pieces(spark, case):
    lists, _ = people_of(spark, case)
    whole = sorted(rows_of(graph.friend_suggestions(lists)))
    assert whole and sorted(rows_of(graph.friend_suggestions(lists, piece_size=3))) == whole


def test_paths_between_friends_of_friends_stay_in_their_task(spark):
    # 300 people who list a star who lists 300 others: 90,000 paths from 600 listings.
    lists = [(f"fan{i}", "star") for i in range(300)] + [("star", " ".join(f"idol{i}" for i in range(300)))]
    found = graph.friend_suggestions(spark.createDataFrame(lists, "person string, friends string"))
    first_ten = sorted(f"idol{i}" for i in range(300))[:10]
    assert sorted(rows_of(found)) == sorted((f"fan{i}", pos, name, 1) for i in range(300)
                                            for pos, name in enumerate(first_ten, 1))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroupsInArrow" in plan and plan.count("Join") == 1


@pytest.mark.parametrize("paths", [1, 7, 1000])
def test_suggestions_counted_in_stretches(paths):
    rng = random.Random(paths)
    lists = {f"p{i}": rng.sample([f"p{j}" for j in range(40) if j != i], rng.randrange(1, 15)) for i in range(30)}
    listings = pa.table({"person": [p for p in lists for _ in lists[p]], "friend": [f for p in lists for f in lists[p]]})
    theirs = pa.table({"friend": list(lists), "friends": list(lists.values())})
    want = []
    for person, friends in lists.items():
        via = Counter(name for friend in friends for name in lists.get(friend, []) if name not in {person, *friends})
        best = sorted(via.items(), key=lambda found: (-found[1], found[0]))[:4]
        want += [(person, pos, name, n) for pos, (name, n) in enumerate(best, 1)]
    got = suggest(4, paths)(listings, theirs)
    assert sorted(zip(*(column.to_pylist() for column in got.columns))) == sorted(want)


@pytest.mark.parametrize("case", range(3))
def test_cores_by_peeling(spark, scratch_dir, case):
    frame, lists = people_of(spark, case)
    listed = {}
    for person, names in lists:
        listed.setdefault(person, set()).update(set((names or "").split()) - {person})
    friends = {p: {f for f in names if p in listed.get(f, ())} for p, names in listed.items()}
    cores, left, k = {}, {p: set(f) for p, f in friends.items()}, 0
    while left:
        person = min(left, key=lambda p: len(left[p]))
        k = max(k, len(left[person]))
        cores[person] = k
        for friend in left.pop(person):
            left[friend].discard(person)
    found = {r.person: (r.friends, r.core) for r in graph.friend_cores(spark, frame, scratch_dir).collect()}
    assert found == {p: (len(friends[p]), cores[p]) for p in listed}


def test_core_rounds_broadcast_nothing(spark, scratch_dir, monkeypatch):
    written, write = [], graph.write_once

    def noted(frame, base):
        written.append(frame._jdf.queryExecution().executedPlan().toString())
        return write(frame, base)

    monkeypatch.setattr(graph, "write_once", noted)
    lists = spark.createDataFrame([("a", "b c"), ("b", "a c"), ("c", "a b d"), ("d", "c")], "person string, friends string")
    found = {r.person: r.core for r in graph.friend_cores(spark, lists, scratch_dir).collect()}
    assert found == {"a": 2, "b": 2, "c": 2, "d": 1}
    assert len(written) > 2 and not any("Broadcast" in plan for plan in written)


def test_core_rounds_read_the_one_before_once(spark, scratch_dir, monkeypatch):
    written, write = {}, graph.write_once

    def noted(frame, base):
        written[base.rpartition("/")[2]] = frame._jdf.queryExecution().optimizedPlan().toString()
        return write(frame, base)

    monkeypatch.setattr(graph, "write_once", noted)
    # A chain: each round lowers the next two people from its ends.
    names = [f"p{i:02}" for i in range(12)]
    lists = [(n, f"{names[i - 1] if i else ''} {' '.join(names[i + 1:i + 2])}") for i, n in enumerate(names)]
    people = spark.createDataFrame(lists, "person string, friends string")

    def found():
        return {tuple(r) for r in graph.friend_cores(spark, people, scratch_dir).collect()}

    expected = {(n, 1 if n in ("p00", "p11") else 2, 1) for n in names}
    assert found() == expected
    rounds = [plan for base, plan in written.items() if base.startswith("round=") and base != "round=0"]
    assert len(rounds) == 6 and "Join" not in written["pairs"]
    assert all(plan.count("Join") == 1 and plan.count("] parquet") == 1 for plan in rounds)
    # Everything is there already, so nothing is written again.
    written.clear()
    assert found() == expected and not written


def test_cores_of_odd_lists(spark, scratch_dir):
    def cores(rows, state):
        people = spark.createDataFrame(rows, "person string, friends string")
        return sorted(rows_of(graph.friend_cores(spark, people, f"{scratch_dir}/{state}")), key=str)

    assert cores([], "nobody") == []
    assert cores([("a", None), ("b", "a"), ("b", "a")], "strangers") == [("a", 0, 0), ("b", 0, 0)]
    assert cores([(None, "a"), ("a", "b  b a"), ("b", "a"), ("b", "a c")], "odd") == [
        ("a", 1, 1), ("b", 1, 1), (None, 0, 0)]
