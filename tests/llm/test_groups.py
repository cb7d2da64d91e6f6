"""Groups of random graphs equal those of a plain search."""

import random

from footfall.llm.groups import connected


def test_groups_of_chains_stars_and_loops(spark):
    r = random.Random(6)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(190, 230)] + [(7, 7)]
    links += [(r.randrange(300, 400), r.randrange(300, 400)) for _ in range(60)]
    want = {x: x for link in links for x in link}
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    got = connected(spark.createDataFrame(links, "src long, dst long")).collect()
    assert sorted(map(tuple, got)) == sorted(want.items())
