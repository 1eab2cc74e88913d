import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with odd rows, and columns that clash with those the jobs add. All texts are made up for the tests."""
    story = " ".join(f"word{i}" for i in range(120))
    rows = [(1, story), (2, story), (3, story.replace("word60 ", "other ")), (4, None), (5, ""), (6, "  \n\t"), (7, "ßé ñ!  two  blanks\n"), (None, "no id"), (8, "short"), (8, "short"),
            (9, "long " * 30_000)]
    return spark.createDataFrame([(i, text, "x", 0) for i, text in rows], "doc_id long, text string, node string, start int")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
