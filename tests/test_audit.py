"""Sampling and trial subsets: caps, reproducibility and inclusion rates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldscope.operators import audit as A
from foldscope.tables import read_table


def test_sample_inclusion_rates_over_many_seeds(spark, small):
    inputs = A.input_structures(read_table(spark, small, "structure_files"))
    sizes = {r["dataset"]: r["n"] for r in inputs.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()}
    seeds = range(120)
    draws = reduce(DataFrame.unionByName, [A.sample_inputs(inputs, seed=s).withColumn("seed", F.lit(s)) for s in seeds]).collect()
    per_seed = {}
    for r in draws:
        per_seed.setdefault((r["seed"], r["dataset"]), []).append(r["path"])
    assert all(len(v) <= 8 and len(set(v)) == len(v) for v in per_seed.values())
    for dataset, n in sizes.items():
        expected = min(0.1, 8 / n)
        picked = sum(len(v) for (s, d), v in per_seed.items() if d == dataset)
        assert abs(picked / (n * len(seeds)) - expected) < 0.03
    again = sorted(tuple(r) for r in A.sample_inputs(inputs, seed=7).collect())
    assert again == sorted(tuple(r) for r in A.sample_inputs(inputs.repartition(5), seed=7).collect())


def test_trial_subset_is_the_first_files_by_path_over_the_partitions(spark, small):
    files = read_table(spark, small, "structure_files")
    chosen = A.trial_subset(files, n=5, partitions=3)
    assert chosen.rdd.getNumPartitions() == 3
    got = sorted((r["dataset"], r["position"], r["path"]) for r in chosen.collect())
    expected = []
    for dataset in {r["dataset"] for r in files.select("dataset").collect()}:
        paths = sorted(r["path"] for r in files.filter((F.col("dataset") == dataset) & F.col("path").endswith(".pdb")).collect())
        expected += [(dataset, i + 1, p) for i, p in enumerate(paths[:5])]
    assert got == sorted(expected)
