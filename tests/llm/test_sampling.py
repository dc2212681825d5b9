import pytest
from pyspark.sql.functions import xxhash64

from hopscope.llm.sampling import sample_by_lowest_hash


@pytest.mark.parametrize(
    "count, most", [(0, 5), (30, 50), (100_000, 1), (100_000, 2_000)]
)
def test_sample_matches_naive_top_k(spark, count, most):
    df = spark.range(count).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    expected = df.distinct().orderBy(xxhash64("value")).limit(most)
    assert (
        sample_by_lowest_hash(df, xxhash64("value"), most).collect()
        == expected.collect()
    )
