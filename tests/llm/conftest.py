import random

import pytest

from odd_rows import invented_texts, with_clashes


@pytest.fixture(scope="session")
def texts():
    return {i * 3 + 1: x for i, x in enumerate(invented_texts())}


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = list(texts.items())
    random.Random(1).shuffle(rows)
    return with_clashes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_clashes(spark.createDataFrame([], "doc_id long, text string"))
