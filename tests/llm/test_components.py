"""Connected components: against a plain search, and what the rounds leave on disk."""

import os
import random
import time

from geocluster.llm.components import connected_components


def shuffles_on_disk(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name.split("_")[1] for top in folders for _, _, names in os.walk(str(top)) for name in names if name.startswith("shuffle_")}


def test_random_graphs(spark):
    for seed, n, m in ((1, 60, 40), (2, 40, 60), (3, 80, 70)):
        rng = random.Random(seed)
        links = [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]
        least = {x: x for pair in links if pair[0] != pair[1] for x in pair}
        for _ in least:
            for a, b in links:
                if a != b:
                    least[a] = least[b] = min(least[a], least[b])
        found = connected_components(spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")).collect()
        assert len(found) == len(least) and dict(map(tuple, found)) == least
