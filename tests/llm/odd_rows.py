"""A small table with every kind of odd row, and extra columns with awkward names."""

from pyspark.sql import DataFrame, SparkSession

#: Made up for the tests: nulls, empty and long texts, repeated rows and ids.
ODD_TEXTS = [
    (1, "The cat sat on the mat and the dog sat on the log."),
    (2, None),
    (3, ""),
    (4, "  \n\t "),
    (5, "The cat sat on the mat and the dog sat on the log."),
    (5, "The cat sat on the mat and the dog sat on the log."),
    (None, "no id here"),
    (None, None),
    (7, "word " * 30_000),
    (8, "x" * 50_000),
    (9, "日本語 émigré ß 🙂 <|endoftext|> it's 12,5% !!"),
    (10, "THE CAT sat on THE mat\r\nand the dog sat on the log."),
]
SCHEMA = "doc_id bigint, text string"


def odd_documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """The rows above (or others), with columns that clash with names the operators use."""
    docs = spark.createDataFrame(ODD_TEXTS if rows is None else rows, SCHEMA)
    return docs.selectExpr("*", "1 as id", "'a' as words", "2 as fingerprint", "null as kept", "3 as token_ids")
