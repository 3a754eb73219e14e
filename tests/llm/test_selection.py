"""Tests for filtering documents by ID, regardless of their column types."""

import pytest
from pyspark.sql import functions as F

from pinkslip.llm.selection import keep_group_representatives
from tests.llm.support import documents
from tests.support import LARGE_DATA_SPARK_CONF, create_df, settings, collect_tuples


@pytest.mark.parametrize(
    "limits", [{}, LARGE_DATA_SPARK_CONF], ids=["broadcast", "shuffled"]
)
def test_keeps_one_row_per_group_with_map_column(spark, limits):
    docs_df = documents(
        spark, [(1, "a", "fr"), *[(1, "a", "en")] * 9, (2, "a", "en"), (3, None, "de")]
    )
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("lang"), "lang"))
    groups_df = create_df(
        spark, "doc_id long, component_id long", [*[(1, 1)] * 10, (2, 1), (3, 3)]
    )
    with settings(spark, limits):
        result_df = keep_group_representatives(docs_df, groups_df)
        assert result_df.dtypes == docs_df.dtypes
        assert collect_tuples(result_df.orderBy("doc_id"), "doc_id", "tags") == [
            (1, {"lang": "en"}),
            (3, {"lang": "de"}),
        ]
