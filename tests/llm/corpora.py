"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from meterlake.llm.definitions import load_sql_definition
from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, STRING, build_schema
from tests.support import assert_rows_equal

DOCUMENTS_SCHEMA = build_schema(
    {"doc_id": BIGINT, "text": STRING, "lang": STRING, "source": STRING}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row_key",
    "document",
    "kept",
    "size",
    "count",
    "copies",
    "score",
    "node",
    "a.b",
]


def random_text(seed, count=80):
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(4, 7))) for _ in range(count)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add conflicting columns."""
    padded_rows = [(*row, *("en", "site")[len(row) - 2 :]) for row in rows]
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMNS} | {
        "tags": F.create_map(F.lit(1), F.lit(2))
    }
    return create_metadata_df(spark, padded_rows, DOCUMENTS_SCHEMA).withColumns(
        extra_columns
    )


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def edge_case_rows():
    """Return rows covering nulls, empty and blank texts, duplicate rows and IDs, and a long text."""
    return [
        (9001, None, None, None),
        (9002, "", "en", "site"),
        (9003, " \t\n\x0b\x0c\r ", "en", None),
        (None, random_text("no id"), "en", "site"),
        (9004, random_text("twice"), "en", "site"),
        (9004, random_text("twice"), "en", "site"),
        (9005, random_text("one"), "en", "site"),
        (9005, random_text("other"), "de", "other"),
        (9006, "É é 😀 \x1c   x", "fr", "é"),
        (9007, random_text("long", 60_000), "en", "site"),
    ]


def count_shuffles_with_column(df, column_name):
    """Count the shuffles in the physical plan whose input includes the column."""
    explain_mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode
    plan = df._jdf.queryExecution().explainString(explain_mode.fromString("formatted"))
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(f"{column_name}#" in columns for columns in exchange_inputs)


def assert_matches_reference_sql(spark, query, data_dir):
    """Assert that the query returns the same columns and rows as the reference SQL of the same name."""
    result = query(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(load_sql_definition(query.__name__))
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
