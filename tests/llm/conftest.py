import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up rows that every operator must take: nulls, blanks, repeats, one long word, one long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "same words here again"), (4, "same words here again"),
       (5, "x" * 30_000), (6, "one two three four. " * 3_000), (None, "no id at all"), (7, "12 34 !! \x00 é 😀")]


@pytest.fixture()
def odd_docs(spark):
    """Odd rows with further columns whose names operators use themselves."""
    rows = [(i, t, None, None, None) for i, t in ODD]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", "'a' AS fp", "'b' AS score", "'c' AS n_tokens", "'d' AS component_id")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
