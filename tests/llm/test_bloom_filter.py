import pytest

from caseload.llm.bloom_filter import possibly_among


@pytest.mark.parametrize(("blocks", "most_others"), [(210, 1_000), (1, 49_000)])
def test_no_false_negatives_even_when_saturated(spark, blocks, most_others):
    df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS key")
    filtered_df = possibly_among(df, df.filter("id < 1000"), "key", blocks)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert filtered_df.columns == df.columns
    assert true_positives == 1_000 and false_positives <= most_others


def test_empty_filter_and_null_keys_never_match(spark):
    df = spark.range(10).selectExpr("if(id < 3, NULL, xxhash64(id)) AS key")
    assert possibly_among(df, df.limit(0), "key").count() == 0
    assert possibly_among(df, df, "key").count() == 7
