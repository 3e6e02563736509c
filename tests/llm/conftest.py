import pytest
from made_up import documents, prose


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls in every column, empty, blank and very long texts, repeated rows and ids."""
    plain = prose(1, 120)
    return [
        (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (4, plain, "en", "a"),
        (4, plain, "en", "a"), (5, plain, None, "b"), (6, prose(2, 60_000), "en", None), (7, "one", "en", "b"),
        (None, prose(3, 80), "en", "b"), (None, None, None, None), (8, "é ö 中文 !", "fr", "b"),
        (9, prose(4, 90), "fr", "c"), (9, prose(5, 90), "fr", "c"), (10, "x" * 300_000, "en", "c"),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return documents(spark, odd_rows).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, []).cache()
