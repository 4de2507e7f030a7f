"""Job families: their quality over stored titles, equal titles together, and the same families from rows in any order."""

import os
from collections import Counter, defaultdict

from jobsift.operators.families import job_families
from jobsift.plans import inputs


def test_families_of_stored_titles(spark, data_dir):
    jobs = inputs.wh_jobs(spark, os.path.join(data_dir, "sf0.01")).select("id", "title")
    found = job_families(jobs).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, job_families(jobs.repartition(7)).collect()))
    family, titles = {r.id: r.family for r in found}, {r.id: " ".join(r.title.lower().split()) for r in jobs.collect()}
    assert family.keys() == titles.keys() and len(found) == len(titles)
    sizes = Counter(family.values())
    assert len(sizes) <= 20 and max(sizes.values()) <= len(titles) / 2
    assert all(r.family_size == sizes[r.family] and r.family_label for r in found)
    by_title = defaultdict(set)
    for i, title in titles.items():
        by_title[title].add(family[i])
    assert all(len(f) == 1 for f in by_title.values())

    def alike(groups):
        """The share of pairs within groups whose titles begin with the same word."""
        pairs = same = 0
        for group in groups:
            pairs += len(group) * (len(group) - 1)
            same += sum(n * (n - 1) for n in Counter(titles[i].split(" ")[0] for i in group).values())
        return same / pairs

    members = defaultdict(list)
    for i, f in family.items():
        members[f].append(i)
    assert alike(members.values()) >= min(1, 3 * alike([list(titles)]))


def test_a_family_of_over_half_is_split(spark):
    """Made-up titles that nearly all begin alike, one of them null."""
    rows = [(i, f"Data {('analyst', 'engineer', 'steward')[i % 3]} {i}") for i in range(150)] + [(200 + i, f"{w} x") for i, w in enumerate("cook nurse pilot".split())] + [(300, None)]
    sizes = Counter(r.family for r in job_families(spark.createDataFrame(rows, "id bigint, title string")).collect())
    assert sum(sizes.values()) == len(rows) and max(sizes.values()) <= len(rows) / 2


def test_no_titles(spark):
    assert job_families(spark.createDataFrame([], "id bigint, title string")).collect() == []
