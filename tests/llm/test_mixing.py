import pytest
from pyspark.sql import functions as F

from vigil.llm import mixing


def test_targets_reshare_what_full_sources_cannot_take():
    found = mixing.targets({"a": 10, "b": 100, "c": 100, "d": 0}, {"a": 3, "b": 1, "c": 2, "d": 3}, 300, 2)
    assert found == pytest.approx({"a": 20, "b": 280 / 3, "c": 560 / 3, "d": 0})
    assert mixing.targets({"a": 10, "b": 10}, {"a": 3, "b": 1}, 40, 2) == {"a": 20, "b": 20}


def documents(spark):
    rows = [(i, "w " * (i % 97), None if i % 11 == 0 else f"s{i % 7 % 4}") for i in range(4000)]
    return spark.createDataFrame(rows + [(5, None, "s0"), (5, "again", "s0"), (5, "again", "s0"), (None, "x y", "s9")], "doc_id long, text string, source string")


def mixed(spark, **options):
    return mixing.mix(documents(spark), mixing.three_one_two, mixing.n_words(F.col("text")), **options)


@pytest.mark.parametrize("part_documents", [mixing.PART_DOCUMENTS, 50])
def test_mix_meets_its_targets(spark, part_documents):
    rows = mixed(spark, part_documents=part_documents).select("document.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == 4004 and max(r["copies"] for r in rows) <= 2 and min(r["copies"] for r in rows) >= 0
    total = sum(r["size"] for r in rows)
    targets = {}
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        targets[source] = own[0]["target"]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(200, 0.01 * own[0]["target"])
    assert sum(targets.values()) == pytest.approx(1.5 * total)


def test_reruns_agree_whatever_the_order_of_rows(spark):
    docs = documents(spark)
    other = docs.repartition(5, "text").orderBy(F.desc("doc_id"))
    taken = [sorted(map(str, mixing.mix(d, mixing.three_one_two, mixing.n_words(F.col("text"))).select("document.doc_id", "size", "copies").collect())) for d in (docs, other)]
    assert taken[0] == taken[1]


def test_documents_are_repeated_as_rows(spark):
    docs = documents(spark).withColumn("copies", F.lit("own column"))
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    assert out.count() == mixed(spark).agg(F.sum("copies")).first()[0]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
