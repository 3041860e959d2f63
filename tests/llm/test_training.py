"""Tests for the held-out split and the size-limited classifier training sample."""

import zlib

from pytest import approx

from barcast.llm.training import SampleBounds, collect_sample, held_out, labelled_sample
from tests.llm.corpus import (
    make_documents,
    make_labels,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


def test_held_out_selects_one_fifth_by_crc32_of_id(spark):
    actual = collect_sorted_tuples(spark.range(-20, 200).select("id", held_out("id")))
    assert actual == [
        (i, zlib.crc32(str(i).encode()) % 5 == 0) for i in range(-20, 200)
    ]


def test_sample_respects_bounds_and_reweights_to_class_proportions(spark):
    texts = [
        *(generate_text(10, seed) for seed in range(300)),
        *["copy"] * 300,
        None,
        "",
        "unlabelled",
    ]
    labels_df = make_labels(spark, [*[0] * 270, *[1] * 332, None])
    docs_df = with_clashing_columns(make_documents(spark, texts))
    sample_df = labelled_sample(
        docs_df.union(docs_df), labels_df.union(labels_df), SampleBounds(50, 10**6)
    )
    weights_by_label = sample_df.toPandas().groupby("label").weight
    assert weights_by_label.size().to_dict() == {0: 50, 1: 31}
    assert (weights_by_label.sum() / 81).tolist() == approx([270 / 301, 31 / 301])
    repartitioned_sample_df = labelled_sample(
        docs_df.repartition(5), labels_df, SampleBounds(50, 10**6)
    )
    assert collect_sample(repartitioned_sample_df) == collect_sample(sample_df)


def test_sample_respects_byte_limit_with_long_texts(spark):
    docs_df = make_documents(
        spark,
        [
            generate_text(500, 0),
            generate_text(500, 1),
            *(generate_text(5, seed) for seed in range(99)),
        ],
    )
    sample_df = labelled_sample(
        docs_df, make_labels(spark, [0, *[1] * 100]), SampleBounds(1000, 500)
    )
    lengths_by_label = (
        sample_df.toPandas()
        .groupby("label")
        .text.apply(lambda texts: texts.str.len().tolist())
    )
    assert lengths_by_label[0] == [500]
    assert len(lengths_by_label[1]) > 5
    assert sum(lengths_by_label[1]) <= 500
