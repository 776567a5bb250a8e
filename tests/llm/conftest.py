import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, name string, n bigint"


@pytest.fixture()
def corpus(spark):
    """Documents from texts (or (id, text) pairs), with further columns whose names the operators use inside."""

    def make(*texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, None, "s", None, 7, "x", None) for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make
