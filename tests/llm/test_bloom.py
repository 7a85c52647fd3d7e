from pyspark.sql import functions as F

from meterlake.llm.bloom import filter_maybe_present
from meterlake.llm.corpus import row_key, exclude_documents
from tests.llm.corpora import documents, edge_case_rows
from tests.support import values


def hashed(spark, count):
    return spark.range(count).select(
        "id", F.xxhash64("id").alias("key"), F.lit("x").alias("word")
    )


def test_no_false_negatives_and_few_false_positives(spark):
    filtered_df = filter_maybe_present(
        hashed(spark, 2_000_000), hashed(spark, 1_000_000), "key"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 1e6)", "count_if(id >= 1e6)"
    ).first()
    assert filtered_df.columns == ["id", "key", "word"]
    assert true_positives == 1_000_000 and false_positives < 2_000


def test_empty_key_set_and_null_keys_never_match(spark):
    null_key_df = hashed(spark, 1).withColumn("key", F.lit(None).cast("long"))
    assert filter_maybe_present(hashed(spark, 9), hashed(spark, 0), "key").isEmpty()
    assert filter_maybe_present(null_key_df, null_key_df, "key").isEmpty()


def test_exclusion_without_broadcast_does_not_shuffle_unmatched_documents(
    spark, no_broadcast
):
    docs = documents(spark, [*((n, str(n)) for n in range(500)), *edge_case_rows()])
    excluded_keys = docs.filter("doc_id % 10 = 4").select(row_key().alias("row_key"))
    filtered_df = exclude_documents(docs, row_key(), excluded_keys)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id") == values(
        docs.filter("NOT (doc_id % 10 <=> 4)"), "doc_id"
    )
    bypass_plan = (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("SortMergeJoin")[0]
    )
    assert (
        "LeftAnti" in bypass_plan
        and "Exchange hashpartitioning(row_key" not in bypass_plan
    )
