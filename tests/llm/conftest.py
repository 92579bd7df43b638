import pytest

from crashlake.session import local_session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, memory="4g")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (text, source) pairs; ids count from 0."""

    def make(texts, ids=None, lang="en"):
        pairs = [t if isinstance(t, tuple) else (t, "web") for t in texts]
        ids = ids or range(len(pairs))
        rows = [(i, t, lang, s, None if t is None else len(t)) for i, (t, s) in zip(ids, pairs)]
        return spark.createDataFrame(rows, SCHEMA)

    return make
