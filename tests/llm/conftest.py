import pytest

from tidewatch.llm.tokens import vocabulary_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _row int, copy string, text_key string"


@pytest.fixture(scope="session")
def vocabulary():
    return vocabulary_file()


def _row(doc_id, text, lang="en", source="a"):
    return doc_id, text, lang, source, len(text or ""), 7, "x", None


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls everywhere, empty and very long texts, repeated rows, ids out of order."""
    plain = "The cat sat on the mat while it rained. Nobody in the house had seen the dog since noon.\n"
    long = " ".join(f"word{i % 5000}" for i in range(40_000))
    return spark.createDataFrame([
        _row(5, plain * 3), _row(5, plain * 3), _row(2, None), _row(3, ""), _row(4, " \n\t "), _row(9, long, "de", "b"),
        _row(None, plain + "Ünïcode ½ \"quotes\" 'tis <|endoftext|> Σ.", None, None), _row(None, None, None, None),
        _row(7, "!!! ??? ...", "fr", None), _row(1, plain * 60)], COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
