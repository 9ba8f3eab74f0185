"""Per-structure and per-dataset results from the hit table, on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from foldscope.operators import hits as H

from .rows import cath, hits


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def uneven(spark):
    """Three domains of one structure, rows out of order: one without a confidence, two of one class."""
    return hits(spark, [("P7-F1_merizo_3", "61.5", cath("3.40.50"), 2), ("P7-F1_merizo_1", "", cath("1.20.5"), 0),
                        ("P7-F1_merizo_2", "70.25", cath("3.40.50"), 1)])


def test_blank_confidence_counts_for_the_class_but_not_the_mean(spark):
    row = by_id(H.structure_results(uneven(spark)))["P7-F1"]
    assert row["mean_plddt"] == 65.875
    assert row["class_counts"] == '{"1.20.5":1,"3.40.50":2}'


@pytest.mark.parametrize("tail", [" junk", "]", "}", "] junk", "} junk", ', {"cath":"2"}', ', "b": 1', '}, {"cath":"2"', "]}"])
def test_text_after_the_json_is_rejected(spark, tail):
    rows = H.hit_metadata_rejects(hits(spark, [("a_merizo_1", "1", '{"cath":"1"}' + tail), ("b_merizo_1", "1", ' {"cath":"1"} ')])).collect()
    assert [(r["query"], r["reason"]) for r in rows] == [("a_merizo_1", "not_json")]


def test_dataset_mean_is_a_mean_of_means_with_population_std(spark):
    h = hits(spark, [("a_merizo_1", "100", cath("x")), ("a_merizo_2", "80", cath("x")),
                     ("b_merizo_1", "70", cath("x")), ("c_merizo_1", "50", cath("x"))])
    row = H.dataset_stats(h).collect()[0]
    assert row["mean_plddt"] == pytest.approx(70.0)
    assert row["plddt_std"] == pytest.approx(16.32993161855452)
    assert row["n_structures"] == 3


def test_one_structure_has_zero_spread(spark):
    row = H.dataset_stats(hits(spark, [("a_merizo_1", "90", cath("x"))])).collect()[0]
    assert row["plddt_std"] == 0.0


def test_every_hit_row_counts_even_for_the_same_domain(spark):
    h = hits(spark, [("a_merizo_1", "90", cath("x")), ("a_merizo_1", "70", cath("x"))])
    counts = H.structure_class_counts(h).collect()
    assert [(r["cath"], r["n"]) for r in counts] == [("x", 2)]
    assert by_id(H.structure_mean(h))["a"]["mean_plddt"] == 80.0


def test_redelivered_rows_count_once(spark):
    h = hits(spark, [("a_merizo_1", "90", cath("x"), 0), ("a_merizo_1", "90", cath("x"), 0), ("a_merizo_2", "70", cath("y"), 1)])
    assert by_id(H.structure_results(h))["a"]["class_counts"] == '{"x":1,"y":1}'
    assert H.redelivered_rows(h, h.select("batch_id", "row_no")).filter(F.col("table_name") == "search_hits").count() == 1


def test_structure_id_ends_at_the_first_separator(spark):
    h = hits(spark, [("a_merizo_1_merizo_2", "90", cath("x")), ("plain", "80", cath("x")), ("sp ace_merizo_1", "80", cath("x"))])
    assert sorted(r["id"] for r in H.hit_structure_ids(h).collect()) == ["a", "plain", "sp ace"]


def test_blank_and_text_confidences_are_skipped(spark):
    h = hits(spark, [("a_merizo_1", "90", cath("x")), ("a_merizo_2", "", cath("x")), ("a_merizo_3", "nan", cath("x")),
                     ("b_merizo_1", "", cath("y")), ("c_merizo_1", "90.5000", cath("y"))])
    means = by_id(H.structure_mean(h))
    assert means["a"]["mean_plddt"] == 90.0 and means["a"]["n_values"] == 1
    assert means["b"]["mean_plddt"] is None
    assert means["c"]["mean_plddt"] == 90.5
    assert {r["dataset"]: r["n_structures"] for r in H.dataset_stats(h).collect()} == {"ecoli": 2}
    assert by_id(H.structure_results(h))["b"]["class_counts"] == '{"y":1}'


@pytest.mark.parametrize(
    "meta, reason",
    [("{bad", "not_json"), ("", "not_json"), ("[1, 2]", "not_json"), ('{"x":1}', "no_cath"),
     ('{"cath":null}', "bad_cath"), ('{"cath":5}', "bad_cath"), ('{"name": "n", "cath": {"a": 1}}', "bad_cath")],
)
def test_unusable_metadata_is_quarantined_with_its_reason(spark, meta, reason):
    h = hits(spark, [("a_merizo_1", "90", meta), ("a_merizo_2", "90", '{ "t_len": 3, "cath" : "1.10.8.10" }')])
    rejects = H.hit_metadata_rejects(h).collect()
    assert [(r["query"], r["reason"], r["metadata"]) for r in rejects] == [("a_merizo_1", reason, meta)]
    assert [r["cath"] for r in H.hit_classes(h).collect()] == ["1.10.8.10"]


def test_classes_and_rejects_partition_the_distinct_rows(spark, small):
    from foldscope.tables import read_table

    h = read_table(spark, small, "search_hits")
    distinct = h.dropDuplicates(["batch_id", "row_no"]).count()
    assert H.hit_classes(h).count() + H.hit_metadata_rejects(h).count() == distinct


def test_empty_dataset_gives_no_summary_and_no_stats(spark):
    h = hits(spark, [("a_merizo_1", "90", "{bad")])
    assert H.dataset_class_summary(h).count() == 0
    assert H.dataset_stats(h).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, small, parts):
    from foldscope.tables import read_table

    h = read_table(spark, small, "search_hits")
    base = sorted(tuple(r) for r in H.structure_results(h).collect())
    shuffled = sorted(tuple(r) for r in H.structure_results(h.repartition(parts).orderBy(F.rand(parts))).collect())
    assert base == shuffled
    stats = sorted(tuple(r) for r in H.dataset_stats(h).collect())
    assert stats == sorted(tuple(r) for r in H.dataset_stats(h.repartition(parts).orderBy(F.rand(parts + 1))).collect())
    summary = H.dataset_class_summary(h)
    total = summary.agg(F.sum("n")).first()[0]
    assert total == H.structure_class_counts(h).agg(F.sum("n")).first()[0]


def test_rollup_levels_add_up(spark, small):
    from foldscope.tables import read_table

    roll = H.class_level_rollup(H.dataset_class_summary(read_table(spark, small, "search_hits")))
    per = {(r["dataset"], r["level"]): r["n"] for r in roll.groupBy("dataset", "level").agg(F.sum("n").alias("n")).collect()}
    for (dataset, level), n in per.items():
        if level == 4:
            assert per[(dataset, 0)] == n


def test_approximate_quantiles_are_observed_means_within_rank_error(spark, small):
    from foldscope.tables import read_table

    h = read_table(spark, small, "search_hits")
    means = H.structure_mean(h).filter(F.col("mean_plddt").isNotNull())
    values = {}
    for r in means.collect():
        values.setdefault(r["dataset"], []).append(r["mean_plddt"])
    for r in H.approx_plddt_quantiles(means).collect():
        vs = sorted(values[r["dataset"]])
        n = len(vs)
        assert r["value"] in vs
        ranks = [i + 1 for i, v in enumerate(vs) if v == r["value"]]
        assert any(abs(k / n - r["q"]) <= 0.01 + 1 / n for k in ranks)


def test_approximate_structure_counts_are_close(spark, small):
    from foldscope.tables import read_table

    h = read_table(spark, small, "search_hits")
    exact = {(r["dataset"], r["cath"]): r["n"] for r in H.structure_class_counts(h).groupBy("dataset", "cath").count().withColumnRenamed("count", "n").collect()}
    approx = {(r["dataset"], r["cath"]): r["structures"] for r in H.approx_class_structure_counts(h).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)
    assert not math.isnan(sum(approx.values()))


def test_class_and_id_columns_and_decimal_values(spark):
    from foldscope.functions import decimal_value

    h = hits(spark, [("a_merizo_1", "90.5", cath("x")), ("b_merizo_2", "nan", '{"cath": 3}')])
    rows = {r["query"]: r for r in H.with_class(H.with_structure_id(h)).withColumn("v", decimal_value("dom_plddt")).collect()}
    assert (rows["a_merizo_1"]["id"], rows["a_merizo_1"]["cath"], rows["a_merizo_1"]["reason"], rows["a_merizo_1"]["v"]) == ("a", "x", None, 90.5)
    assert (rows["b_merizo_2"]["id"], rows["b_merizo_2"]["cath"], rows["b_merizo_2"]["reason"], rows["b_merizo_2"]["v"]) == ("b", None, "bad_cath", None)
